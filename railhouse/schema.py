"""Table definitions for the star schema.

File readers, catalog and database DDL, the data dictionary and the constraint checks are all
generated from these definitions.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column with its Spark type and its constraints; ``parent`` makes it a foreign key."""

    name: str
    type: str
    comment: str
    required: bool = False
    max_length: int | None = None
    default: bool | None = None
    parent: "Table | None" = None


@dataclass(frozen=True)
class Table:
    """A table whose first field is its primary key; ``unique`` is an optional unique constraint."""

    name: str
    comment: str
    fields: tuple[Field, ...]
    unique: tuple[str, ...] = ()

    @property
    def id(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def data_fields(self) -> list[Field]:
        """The fields in source files, excluding the audit timestamps added at load time."""
        return [field for field in self.fields if field not in AUDIT_FIELDS]

    @property
    def keys(self) -> list[tuple[str, ...]]:
        return [(self.id,), self.unique] if self.unique else [(self.id,)]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]


CREATED_AT = Field(
    "created_at", "timestamp_ntz", "When the row was first loaded, in UTC"
)
UPDATED_AT = Field("updated_at", "timestamp_ntz", "When the row last changed, in UTC")
AUDIT_FIELDS = (CREATED_AT, UPDATED_AT)

NETWORKS = Table(
    "dim_networks",
    "The networks that operate stations",
    (
        Field("network_id", "bigint", "Key of the network", required=True),
        Field("network_name", "string", "Public name", required=True, max_length=100),
        Field(
            "network_type",
            "string",
            "Underground or Rail",
            required=True,
            max_length=50,
        ),
        CREATED_AT,
        UPDATED_AT,
    ),
    unique=("network_name",),
)

LINES = Table(
    "dim_lines",
    "The lines that trains run on",
    (
        Field("line_id", "bigint", "Key of the line", required=True),
        Field("line_name", "string", "Public name", required=True, max_length=100),
        Field("line_color", "string", "Colour on maps, like #1A2B3C", max_length=7),
        Field("is_night_service", "boolean", "True for a night line", default=False),
        CREATED_AT,
        UPDATED_AT,
    ),
    unique=("line_name",),
)

STATIONS = Table(
    "dim_stations",
    "Stations and the kinds of service that call at them",
    (
        Field("station_id", "bigint", "Key of the station", required=True),
        Field(
            "nlc_code", "string", "Location code; stations may share one", max_length=20
        ),
        Field(
            "station_name",
            "string",
            "Public name; not unique",
            required=True,
            max_length=200,
        ),
        Field(
            "network_id", "bigint", "The operating network, if known", parent=NETWORKS
        ),
        Field(
            "has_london_underground",
            "boolean",
            "Underground trains call here",
            default=False,
        ),
        Field(
            "has_elizabeth_line",
            "boolean",
            "Elizabeth line trains call here",
            default=False,
        ),
        Field(
            "has_overground", "boolean", "Overground trains call here", default=False
        ),
        Field("has_dlr", "boolean", "DLR trains call here", default=False),
        Field("has_night_tube", "boolean", "Trains call here at night", default=False),
        Field("is_active", "boolean", "The station is open", default=True),
        CREATED_AT,
        UPDATED_AT,
    ),
)

DATES = Table(
    "dim_date",
    "The years and months for which ridership is reported",
    (
        Field("date_id", "bigint", "Key of the period", required=True),
        Field("year", "int", "Calendar year", required=True),
        Field("quarter", "int", "1 to 4; null for a whole year"),
        Field("month", "int", "1 to 12; null for a whole year"),
        Field("is_annual", "boolean", "The period is a whole year", default=False),
        Field(
            "period_label",
            "string",
            "Name shown in reports",
            required=True,
            max_length=50,
        ),
        Field("period_start", "date", "First day, inclusive", required=True),
        Field("period_end", "date", "Last day, inclusive", required=True),
        CREATED_AT,
    ),
)

STATION_LINES = Table(
    "fact_station_lines",
    "One row per station, line and spell of service",
    (
        Field("station_line_id", "bigint", "Key of the spell", required=True),
        Field(
            "station_id", "bigint", "The station served", required=True, parent=STATIONS
        ),
        Field(
            "line_id", "bigint", "The line that serves it", required=True, parent=LINES
        ),
        Field(
            "is_interchange",
            "boolean",
            "Passengers can change lines here",
            default=False,
        ),
        Field("effective_from", "date", "First day of service", required=True),
        Field("effective_to", "date", "Last day of service; null while it lasts"),
        CREATED_AT,
    ),
    unique=("station_id", "line_id", "effective_from"),
)

RIDERSHIP = Table(
    "fact_passenger_entry_exit",
    "Passengers counted, one row per station, period and record type",
    (
        Field("entry_exit_id", "bigint", "Key of the record", required=True),
        Field(
            "station_id",
            "bigint",
            "Where they were counted",
            required=True,
            parent=STATIONS,
        ),
        Field(
            "date_id",
            "bigint",
            "The period they were counted in",
            required=True,
            parent=DATES,
        ),
        Field("total_entry_exit", "bigint", "Entries plus exits", required=True),
        Field(
            "estimated_entries", "bigint", "The part of the total taken to be entries"
        ),
        Field("estimated_exits", "bigint", "The part of the total taken to be exits"),
        Field(
            "record_type",
            "string",
            "Kind of figure, like Annual",
            required=True,
            max_length=20,
        ),
        Field("data_source", "string", "Who supplied the figure", max_length=50),
        CREATED_AT,
    ),
    unique=("station_id", "date_id", "record_type"),
)

# In load order: dimensions before facts, parents before children.
STAR_TABLES = (NETWORKS, LINES, STATIONS, DATES, STATION_LINES, RIDERSHIP)
TABLES_BY_NAME = {table.name: table for table in STAR_TABLES}

# The optional geographic extension: a zone dimension and three more station attributes.
ZONES = Table(
    "dim_zones",
    "Fare zones",
    (
        Field("zone_id", "int", "Key of the zone", required=True),
        Field("zone_number", "string", "Number printed on tickets", max_length=10),
        Field("zone_description", "string", "The area that the zone covers"),
    ),
)
STATION_GEOGRAPHY = (
    Field("latitude", "decimal(10,8)", "Degrees north"),
    Field("longitude", "decimal(11,8)", "Degrees east"),
    Field("zone_id", "int", "The fare zone", parent=ZONES),
)
