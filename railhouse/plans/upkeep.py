"""Maintenance jobs for the arrival archive and service history."""

from pyspark.sql import DataFrame, SparkSession

from railhouse.jobs import upkeep
from railhouse.plans.shared_sql import LINKS, parse_timestamp_sql
from railhouse.scratch import scratch_folder
from railhouse.sources.tables import read_star, read_table


def compact_arrival_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate timestamped archive rows into a typed, day-partitioned table and read it back."""
    archive_df = read_table(spark, data_dir, "arrival_archive")
    output_dir = scratch_folder(spark, "days")
    return upkeep.compact_archive(
        archive_df, f"{output_dir}/table", f"{output_dir}/rejects"
    ).clean


COMPACT_ARRIVAL_ARCHIVE_SQL = f"""
    SELECT *, predicted_at::DATE AS feed_date FROM (
        SELECT * REPLACE (
            {parse_timestamp_sql("expected_arrival")} AS expected_arrival,
            {parse_timestamp_sql("predicted_at")} AS predicted_at,
            {parse_timestamp_sql("time_to_live")} AS time_to_live,
            if(regexp_full_match(time_to_station, '-?[0-9]+'),
               try_cast(time_to_station AS BIGINT), NULL) AS time_to_station)
        FROM (SELECT *, count(*) AS deliveries FROM arrival_archive GROUP BY ALL)
    ) WHERE predicted_at IS NOT NULL"""


def consolidate_service_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping or adjacent station-line periods into a history table and read it back."""
    star = read_star(spark, data_dir)
    output_dir = scratch_folder(spark, "history")
    return upkeep.consolidate_service_history(
        star, f"{output_dir}/table", f"{output_dir}/rejects"
    ).clean


CONSOLIDATE_SERVICE_HISTORY_SQL = f"""
    WITH spells AS (
        SELECT DISTINCT fact_station_lines.* FROM {LINKS}
        WHERE effective_from <= coalesce(effective_to, effective_from)
    ), starts AS (
        SELECT DISTINCT station_id, line_id, effective_from AS run_start FROM spells own
        WHERE NOT EXISTS (
            FROM spells earlier
            WHERE earlier.station_id = own.station_id AND earlier.line_id = own.line_id
              AND earlier.effective_from < own.effective_from
              AND (earlier.effective_to + 1 < own.effective_from) IS NOT TRUE)
    ), placed AS (
        SELECT spells.*, max(run_start) AS run FROM spells JOIN starts USING (station_id, line_id)
        WHERE run_start <= effective_from GROUP BY ALL
    )
    SELECT min(station_line_id) AS station_line_id, station_id, line_id,
           bool_or(is_interchange) IS TRUE AS is_interchange, run AS effective_from,
           if(count(effective_to) = count(*), max(effective_to), NULL) AS effective_to,
           count(*) AS merged_rows
    FROM placed GROUP BY station_id, line_id, run"""
