"""File and table loads with constraint validation."""

from pyspark.sql import DataFrame, SparkSession

from railhouse.jobs import loading
from railhouse.modelling import constraints
from railhouse.plans.defaults import LOAD_TIME
from railhouse.schema import STAR_TABLES, STATIONS, Table
from railhouse.scratch import scratch_folder
from railhouse.sources.catalog import scratch_database
from railhouse.sources.tables import as_source, read_star, read_table
from railhouse.sources.targets import CatalogTarget

_FIELD = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
_RECORDS = f"""(
    SELECT line_no, regexp_full_match(csv_line, '{_FIELD}(?:,{_FIELD}){{9}}') AS well_formed,
           [if(text IN ('', 'nan', 'NaN'), NULL, text) FOR text IN [
               if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw)
               FOR raw IN regexp_extract_all(csv_line || ',', '({_FIELD}),', 1)
           ]] AS fields
    FROM station_csv_lines WHERE split_part(csv_line, ',', 1) NOT IN ('station_id', '"station_id"')
)"""
_FIELD_TEXTS = {
    f.name: f"fields[{n}]" for n, f in enumerate(STATIONS.data_fields, start=1)
}
_CONVERSIONS = {
    "string": "{0}",
    "bigint": "if(regexp_full_match({0}, '-?[0-9]+'), try_cast({0} AS BIGINT), NULL)",
    "boolean": "if(lower({0}) IN ('true', 't', 'false', 'f'), lower({0}) LIKE 't%', NULL)",
}
_FIELD_VALUES = {
    field.name: _CONVERSIONS[field.type].format(_FIELD_TEXTS[field.name])
    for field in STATIONS.data_fields
}


def read_station_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load well-formed station CSV records, casting their fields and adding load timestamps."""
    records = read_table(spark, data_dir, "station_csv_lines")
    output_path = scratch_folder(spark, "stations")
    return loading.load_csv_records(records, STATIONS, output_path, LOAD_TIME).rows


READ_STATION_CSV_SQL = f"""
    SELECT line_no, {", ".join(f"{value} AS {name}" for name, value in _FIELD_VALUES.items())},
           TIMESTAMP '{LOAD_TIME}' AS created_at, TIMESTAMP '{LOAD_TIME}' AS updated_at
    FROM {_RECORDS} WHERE well_formed"""


def column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the station CSV records that violate each constraint, without loading them."""
    return constraints.record_violations(
        read_table(spark, data_dir, "station_csv_lines"), STATIONS
    )


_BREACHES = [
    ("station_id", "required", "fields[1] IS NULL"),
    ("station_name", "required", "fields[3] IS NULL"),
    ("nlc_code", "length", "length(fields[2]) > 20"),
    ("station_name", "length", "length(fields[3]) > 200"),
    *(
        (name, "type", f"{raw_expr} IS NOT NULL AND {_FIELD_VALUES[name]} IS NULL")
        for name, raw_expr in _FIELD_TEXTS.items()
        if name not in ("nlc_code", "station_name")
    ),
]
COLUMN_VIOLATIONS_SQL = f"""
    WITH records AS {_RECORDS}
    SELECT 'csv_line' AS column_name, 'shape' AS rule_name, count(*) AS violations
    FROM records WHERE NOT well_formed""" + "".join(
    f" UNION ALL SELECT '{name}', '{rule}', count(*) FROM records WHERE well_formed AND {predicate}"
    for name, rule, predicate in _BREACHES
)


def load_star_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six star schema tables into a new catalog database and report any rejected ones."""
    target = CatalogTarget(scratch_database(spark))
    return loading.load_star(spark, as_source(spark, data_dir), target)


def _normalize_nulls_sql(name: str) -> str:
    return f"if({name} IN ('', 'nan', 'NaN'), NULL, {name}) AS {name}"


def _validation_ctes(table: Table) -> str:
    """Build CTEs that flag a table's invalid rows as ``bad`` and select the ids to load."""
    columns = [
        _normalize_nulls_sql(f.name) if f.type == "string" else f.name
        for f in table.fields
    ]
    violations = [f"{f.name} IS NULL" for f in table.fields if f.required]
    violations += [
        f"length({f.name}) > {f.max_length}" for f in table.fields if f.max_length
    ]
    for key in table.keys:
        key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key)
        violations.append(
            f"{key_not_null} AND count(*) OVER (PARTITION BY {', '.join(key)}) > 1"
        )
    for key in table.foreign_keys:
        parent_ids = f"(FROM loaded_{key.parent.name})"
        violations.append(f"{key.name} IS NOT NULL AND {key.name} NOT IN {parent_ids}")
    return f"""
    checked_{table.name} AS (
        SELECT {table.id}, ({" OR ".join(violations)}) IS TRUE AS bad
        FROM (SELECT {", ".join(columns)} FROM {table.name})
    ), loaded_{table.name} AS (
        SELECT {table.id} FROM checked_{table.name} QUALIFY NOT bool_or(bad) OVER ()
    )"""


LOAD_STAR_DATABASE_SQL = f"WITH {', '.join(map(_validation_ctes, STAR_TABLES))}" + " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, count(*) AS source_rows, count(*) FILTER (bad) AS bad_rows,
           (SELECT count(*) FROM loaded_{table.name}) AS loaded_rows
    FROM checked_{table.name}""" for table in STAR_TABLES
)


def load_ridership_with_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ridership rows into clean and reject tables and return each id's load status."""
    folder = scratch_folder(spark, "ridership")
    loaded, rejected = loading.load_ridership_with_rejects(
        read_star(spark, data_dir), f"{folder}/clean", f"{folder}/rejects"
    )
    return loaded.selectExpr("entry_exit_id", "'loaded' AS status").unionByName(
        rejected.select("entry_exit_id", "status")
    )


LOAD_RIDERSHIP_WITH_REJECTS_SQL = f"""
    WITH screened AS (
        SELECT *, CASE
            WHEN station_id IS NULL OR date_id IS NULL OR total_entry_exit IS NULL
                OR record_type IS NULL THEN 'missing_value'
            WHEN length(record_type) > 20 OR length(data_source) > 50 THEN 'too_long'
            WHEN station_id NOT IN (SELECT station_id FROM dim_stations) THEN 'unknown_station'
            WHEN date_id NOT IN (SELECT date_id FROM dim_date) THEN 'unknown_date'
        END AS breach
        FROM (
            SELECT DISTINCT * REPLACE ({_normalize_nulls_sql("record_type")}, {_normalize_nulls_sql("data_source")})
            FROM fact_passenger_entry_exit
        )
    )
    SELECT entry_exit_id,
           coalesce(breach, if(row_number() OVER same_key = 1, 'loaded', 'duplicate_key')) AS status
    FROM screened
    WINDOW same_key AS (
        PARTITION BY breach, station_id, date_id, record_type ORDER BY entry_exit_id
    )"""
