"""DuckDB SQL fragments shared across plan queries."""

from railhouse.functions.times import INSTANT_PATTERN
from railhouse.schema import STAR_TABLES, Table

DATED_FACTS = "fact_passenger_entry_exit JOIN dim_date USING (date_id)"
FACTS = f"{DATED_FACTS} JOIN dim_stations USING (station_id)"
LINKS = "fact_station_lines JOIN dim_lines USING (line_id) JOIN dim_stations USING (station_id)"
PASSENGERS = "sum(total_entry_exit)::BIGINT"


def rounded_ratio_sql(numerator: str, denominator: str, decimals: int = 0) -> str:
    """Build SQL for a ratio of integers, rounded half away from zero using exact arithmetic."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)"
    scale = 10**decimals
    scaled_quotient = f"({dividend} * {10 * scale} // {divisor})"
    return (
        f"(({scaled_quotient} + 5 * sign({scaled_quotient})) // 10)::DOUBLE / {scale}"
    )


def percent_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage rounded to two decimal places."""
    return rounded_ratio_sql(f"100 * ({numerator})", denominator, 2)


def parse_timestamp_sql(column: str) -> str:
    """Build SQL that parses a timestamp in the feed's format, returning null if invalid."""
    parse_expr = f"try_strptime({column}, '%Y-%m-%dT%H:%M:%SZ')"
    return f"CASE WHEN regexp_full_match({column}, '{INSTANT_PATTERN}') THEN {parse_expr} END"


def text_round_trip_sql(table: Table) -> str:
    """Build a select list that converts empty strings to null, like a delimited text round trip."""
    return ", ".join(
        (
            f"nullif({field.name}, '') AS {field.name}"
            if field.type == "string"
            else field.name
        )
        for field in table.fields
    )


def per_table_sql(select_list_fn) -> str:
    """Build SQL with one row per star schema table: its name, then ``select_list_fn(table)``."""
    return " UNION ALL ".join(
        f"SELECT '{table.name}' AS table_name, {select_list_fn(table)} FROM {table.name}"
        for table in STAR_TABLES
    )


def train_call_ctes(
    keys: str = "line_name, vehicle_id, station_name", condition: str = "true"
) -> str:
    """Build sessionization CTEs ending in ``outcomes`` (one row per prediction) and ``calls``."""
    return f"""
    timed AS (
        SELECT {keys}, {parse_timestamp_sql("predicted_at")} AS made, {parse_timestamp_sql("expected_arrival")} AS expected
        FROM arrival_archive WHERE {condition}
    ), gaps AS (
        SELECT *, epoch(made - lag(made) OVER (PARTITION BY {keys} ORDER BY made)) AS gap
        FROM timed WHERE COLUMNS(*) IS NOT NULL
    ), numbered AS (
        SELECT *, count(*) FILTER (gap > 600) OVER (PARTITION BY {keys} ORDER BY made) AS call_no
        FROM gaps
    ), outcomes AS (
        SELECT *, first(made) OVER latest AS call_ended, first(expected) OVER latest AS arrival
        FROM numbered
        WINDOW latest AS (PARTITION BY {keys}, call_no ORDER BY made DESC, expected DESC)
    ), calls AS (SELECT DISTINCT {keys}, call_no, arrival FROM outcomes)"""
