"""Star schema DDL and reporting views, for databases that other tools will query."""

from dataclasses import dataclass

from railhouse.schema import AUDIT_FIELDS, Field, Table

# Reserved in standard SQL, so these two are always quoted, in lowercase.
_RESERVED_NAMES = ("year", "month")

_SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL syntax and features used by views; unsupported views are skipped."""

    year: str = '"year"'
    line_list: str | None = "LISTAGG(line_name, ', ') WITHIN GROUP (ORDER BY line_name)"
    has_rank: bool = True


SPARK = Dialect(year="year")
POSTGRESQL = Dialect(
    line_list="""STRING_AGG(line_name, ', ' ORDER BY line_name COLLATE "C")"""
)
DERBY = Dialect(line_list=None, has_rank=False)


def detect_dialect(jdbc_url: str) -> Dialect:
    """Return the dialect for a JDBC URL, falling back to standard SQL for unknown databases."""
    return {"postgresql": POSTGRESQL, "derby": DERBY}.get(
        jdbc_url.split(":")[1], Dialect()
    )


def column_name(field: Field) -> str:
    return f'"{field.name}"' if field.name in _RESERVED_NAMES else field.name


def column_type(field: Field) -> str:
    return (
        f"VARCHAR({field.max_length})"
        if field.type == "string"
        else _SQL_TYPES[field.type]
    )


def create_table_statement(table: Table) -> str:
    """Build a ``CREATE TABLE`` statement with defaults and primary, unique and foreign keys."""
    definitions = [*map(_column_definition, table.fields), f"PRIMARY KEY ({table.id})"]
    if table.unique:
        definitions.append(f"UNIQUE ({', '.join(table.unique)})")
    return f"CREATE TABLE {table.name} ({', '.join(definitions)})"


def _column_definition(field: Field) -> str:
    clauses = [column_name(field), column_type(field)]
    if field in AUDIT_FIELDS:
        clauses.append("DEFAULT CURRENT_TIMESTAMP")
    if field.default is not None:
        clauses.append(f"DEFAULT {str(field.default).upper()}")
    if field.required:
        clauses.append("NOT NULL")
    if field.parent:
        clauses.append(f"REFERENCES {field.parent.name}")
    return " ".join(clauses)


def view_queries(dialect: Dialect, schema: str = "") -> dict[str, str]:
    """Return the reporting view queries by view name. They assume that table constraints hold.

    ``schema`` is prefixed to every table name and must end with a dot if it is given.
    """
    year = dialect.year
    annual_facts = f"""
        {schema}fact_passenger_entry_exit
        JOIN (SELECT date_id, {year} FROM {schema}dim_date WHERE is_annual) annual USING (date_id)
        JOIN {schema}dim_stations USING (station_id)"""
    queries = {
        "vw_annual_passenger_stats": f"""
            SELECT {year}, station_name, line_name,
                   SUM(total_entry_exit) AS total_passengers,
                   1E0 * SUM(total_entry_exit) / COUNT(*) AS avg_passengers,
                   MAX(total_entry_exit) AS max_passengers,
                   MIN(total_entry_exit) AS min_passengers
            FROM {annual_facts}
            LEFT JOIN (
                SELECT station_id, line_name
                FROM {schema}fact_station_lines JOIN {schema}dim_lines USING (line_id)
            ) links USING (station_id)
            GROUP BY {year}, station_name, line_name""",
        "vw_line_stats": f"""
            SELECT line_name, line_color,
                   COUNT(station_id) AS number_of_stations,
                   COUNT(at_night) AS night_tube_stations,
                   COUNT(interchange) AS interchange_stations
            FROM {schema}dim_lines
            LEFT JOIN (
                SELECT line_id, station_id,
                       MAX(CASE WHEN has_night_tube THEN 1 END) AS at_night,
                       MAX(CASE WHEN is_interchange THEN 1 END) AS interchange
                FROM {schema}fact_station_lines JOIN {schema}dim_stations USING (station_id)
                GROUP BY line_id, station_id
            ) stops USING (line_id)
            GROUP BY line_name, line_color""",
    }
    if dialect.has_rank:
        # Count ties, rank the totals within narrow log-scale buckets, then offset by the counts of
        # higher buckets. This avoids a single window partition with all the stations of a year.
        queries["vw_busiest_stations"] = f"""
            WITH totals AS (
                SELECT {year}, station_name, SUM(total_entry_exit) AS total_passengers
                FROM {annual_facts}
                GROUP BY {year}, station_name
            ), levels AS (
                SELECT {year}, total_passengers, COUNT(*) AS tied,
                       SIGN(total_passengers) * FLOOR(1000 * LN(1E0 + ABS(total_passengers)))
                           AS band
                FROM totals
                GROUP BY {year}, total_passengers
            ), bands AS (
                SELECT {year}, band,
                       SUM(SUM(tied)) OVER (PARTITION BY {year} ORDER BY band DESC) - SUM(tied)
                           AS above
                FROM levels
                GROUP BY {year}, band
            ), ranks AS (
                SELECT {year}, total_passengers, above + 1 - tied + SUM(tied) OVER (
                           PARTITION BY {year}, band ORDER BY total_passengers DESC) AS place
                FROM levels JOIN bands USING ({year}, band)
            )
            SELECT {year}, station_name, total_passengers, CAST(place AS INTEGER) AS rank_by_year
            FROM totals JOIN ranks USING ({year}, total_passengers)"""
    if dialect.line_list:
        queries["vw_station_summary"] = f"""
            SELECT station_id, station_name, nlc_code, network_name, network_type,
                   has_london_underground, has_elizabeth_line, has_overground, has_dlr,
                   has_night_tube, is_active,
                   COALESCE(line_count, 0) AS number_of_lines, lines_served
            FROM {schema}dim_stations
            LEFT JOIN {schema}dim_networks USING (network_id)
            LEFT JOIN (
                SELECT station_id, COUNT(*) AS line_count, {dialect.line_list} AS lines_served
                FROM (
                    SELECT DISTINCT station_id, line_name
                    FROM {schema}fact_station_lines JOIN {schema}dim_lines USING (line_id)
                    WHERE effective_to IS NULL
                ) current_links
                GROUP BY station_id
            ) served USING (station_id)"""
    return queries
