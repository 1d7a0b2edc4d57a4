"""Shared joins and aggregations for ridership reports.

Reports pre-aggregate facts to a few rows per station before joining station names. This reduces
shuffle size and removes join skew, since hot stations are partially aggregated map-side.
No broadcast hints are used: Spark broadcasts a dimension when its measured size allows it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.sources.tables import StarSchema

# Date dimension filters. Facts exist at both monthly and annual grain; ALL_PERIODS includes both.
ALL_PERIODS = "true"
ANNUAL_PERIODS = "is_annual"


def join_date_dimension(
    star: StarSchema, period_filter: Column | str = ALL_PERIODS
) -> DataFrame:
    """Return ridership rows for periods matching ``period_filter``, with ``year`` and ``month``."""
    dates_df = star.dates.filter(period_filter).select("date_id", "year", "month")
    return star.ridership.join(dates_df, "date_id")


def with_station_name(df: DataFrame, star: StarSchema) -> DataFrame:
    """Add ``station_name``, dropping rows with a null or unmatched ``station_id``."""
    return df.join(star.stations.select("station_id", "station_name"), "station_id")


def aggregate_by_station(
    star: StarSchema, facts_df: DataFrame, *keys: str
) -> DataFrame:
    """Aggregate facts by station and ``keys``, dropping unmatched stations.

    Returns ``facts`` (row count), ``measured`` (non-null count), ``passengers`` (sum), ``highest``
    and ``lowest``. Spark prunes any aggregates that a report does not use.
    """
    summaries_df = facts_df.groupBy("station_id", *keys).agg(
        F.expr("count(*) AS facts"),
        F.expr("count(total_entry_exit) AS measured"),
        F.expr("sum(total_entry_exit) AS passengers"),
        F.expr("max(total_entry_exit) AS highest"),
        F.expr("min(total_entry_exit) AS lowest"),
    )
    return with_station_name(summaries_df, star)


def aggregate_by_station_name(
    star: StarSchema, facts_df: DataFrame, *keys: str
) -> DataFrame:
    """Aggregate as in ``aggregate_by_station``, combining stations that share a name."""
    return roll_up_summaries(
        aggregate_by_station(star, facts_df, *keys), "station_name", *keys
    )


def roll_up_summaries(summaries_df: DataFrame, *keys: str) -> DataFrame:
    """Roll up station summaries by ``keys`` and add their ``mean``."""
    return summaries_df.groupBy(*keys).agg(
        F.expr("sum(facts) AS facts"),
        F.expr("sum(measured) AS measured"),
        F.expr("sum(passengers) AS passengers"),
        F.expr("max(highest) AS highest"),
        F.expr("min(lowest) AS lowest"),
        F.expr("try_divide(sum(passengers), sum(measured)) AS mean"),
    )
