"""Station ridership rankings and distribution statistics.

Unless a report says otherwise, stations are grouped by name, duplicate rows are included, null
totals are ignored, and top-N ties are broken by station name in ascending order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railhouse.analytics.facts import (
    ANNUAL_PERIODS,
    roll_up_summaries,
    join_date_dimension,
    aggregate_by_station,
    aggregate_by_station_name,
    with_station_name,
)
from railhouse.functions.numbers import rounded_ratio
from railhouse.operators.joins import skew_join
from railhouse.operators.numbering import rank_descending
from railhouse.scratch import materialize_parquet
from railhouse.sources.tables import StarSchema


def top_stations_in_year(star: StarSchema, year: int = 2019, n: int = 10) -> DataFrame:
    """Return a year's top ``n`` station names by ridership, across annual and monthly periods."""
    return _rank_station_names(
        star, join_date_dimension(star, F.col("year") == year), n
    )


def top_stations_all_time(star: StarSchema, n: int = 5) -> DataFrame:
    """Return the top ``n`` station names by ridership across all facts, regardless of period."""
    return _rank_station_names(star, star.ridership, n)


def _rank_station_names(star: StarSchema, facts: DataFrame, n: int) -> DataFrame:
    stations = aggregate_by_station(star, facts).withColumnRenamed(
        "passengers", "total_entry_exit"
    )
    return top_station_names(stations, n)


def top_station_names(named_facts: DataFrame, n: int = 10) -> DataFrame:
    """Sum ``total_entry_exit`` by ``station_name`` and return the top ``n`` names."""
    return (
        named_facts.groupBy("station_name")
        .agg(F.sum("total_entry_exit").alias("total_passengers"))
        .orderBy(F.desc("total_passengers"), F.asc_nulls_last("station_name"))
        .limit(n)
    )


def top_fact_rows_in_year(star: StarSchema, year: int = 2019, n: int = 10) -> DataFrame:
    """Return a year's top ``n`` fact rows without aggregating, so station names may repeat."""
    return (
        with_station_name(join_date_dimension(star, F.col("year") == year), star)
        .selectExpr("station_name", "total_entry_exit AS passengers")
        .orderBy(F.desc("passengers"), "station_name")
        .limit(n)
    )


def top_station_years(star: StarSchema, n: int = 10) -> DataFrame:
    """Return the ``n`` busiest (station name, year) pairs with their total and mean ridership."""
    return (
        aggregate_by_station_name(star, join_date_dimension(star), "year")
        .selectExpr(
            "station_name",
            "year",
            "passengers AS total_passengers",
            "mean AS avg_passengers",
        )
        .orderBy(F.desc("total_passengers"), "station_name", "year")
        .limit(n)
    )


def station_rank_by_year(star: StarSchema, year: int | None = None) -> DataFrame:
    """Rank station names by annual ridership per year, or for ``year`` only. Ties leave gaps."""
    period_filter = (
        ANNUAL_PERIODS if year is None else F.col("is_annual") & (F.col("year") == year)
    )
    totals = aggregate_by_station_name(
        star, join_date_dimension(star, period_filter), "year"
    ).selectExpr("year", "station_name", "passengers AS total_passengers")
    return rank_descending(totals, "year", "total_passengers", "rank_by_year")


def top_ranked_per_year(star: StarSchema, k: int = 10) -> DataFrame:
    """Return the top ``k`` station names per year across all periods, including ties.

    The rank filter lets Spark apply a window group limit in each task before shuffling by year.
    """
    rank_window = Window.partitionBy("year").orderBy(F.desc("passengers"))
    return (
        aggregate_by_station_name(star, join_date_dimension(star), "year")
        .select("year", "station_name", "passengers")
        .withColumn("year_rank", F.rank().over(rank_window))
        .filter(F.col("year_rank") <= k)
    )


def station_performance(star: StarSchema) -> DataFrame:
    """Return ridership sum, mean and range by station name; ``years_recorded`` is a row count."""
    return aggregate_by_station_name(star, join_date_dimension(star)).select(
        "station_name",
        F.col("passengers").alias("total_passengers"),
        F.col("mean").alias("avg_annual_passengers"),
        F.col("highest").alias("peak_year_passengers"),
        F.col("lowest").alias("min_year_passengers"),
        F.col("facts").alias("years_recorded"),
        rounded_ratio("passengers", "measured").alias("avg_annual"),
    )


def station_consistency(
    star: StarSchema, min_facts: int = 10, min_mean: int = 1_000_000, n: int = 20
) -> DataFrame:
    """Return the large stations whose annual ridership has the lowest coefficient of variation.

    Uses the population standard deviation.
    """
    total = F.col("total_entry_exit").cast("decimal(19,0)")
    moments = {
        "facts": F.count("*"),
        "measured": F.count("total_entry_exit"),
        "passengers": F.sum("total_entry_exit"),
        "squares": F.sum(total * total),
    }
    station_moments = (
        join_date_dimension(star, ANNUAL_PERIODS)
        .groupBy("station_id")
        .agg(*(moment.alias(name) for name, moment in moments.items()))
    )
    return (
        with_station_name(station_moments, star)
        .groupBy("station_name")
        .agg(*(F.sum(name).alias(name) for name in moments))
        .filter(
            (F.col("facts") >= min_facts)
            & (F.col("passengers") > F.col("measured") * min_mean)
        )
        .withColumn("spread", _count_scaled_stddev())
        .select(
            "station_name",
            rounded_ratio("passengers", "measured").alias("avg_passengers"),
            F.expr("round(spread / measured) AS stddev_passengers"),
            F.expr("round(try_divide(10000 * spread, passengers)) / 100").alias(
                "coefficient_of_variation"
            ),
        )
        .orderBy("coefficient_of_variation", "station_name")
        .limit(n)
    )


def _count_scaled_stddev() -> Column:
    """Compute ``sqrt(n * sum(x^2) - sum(x)^2)``, cancelling the large terms in exact arithmetic.

    The sum of squares is first centred on the integer part of the mean, which avoids overflow and
    keeps the result independent of row order.
    """
    integer_mean = "cast(passengers div measured AS decimal(19,0))"
    remainder = "(passengers % measured)"
    centred_squares = (
        f"cast(squares - {integer_mean} * (passengers + {remainder}) AS double)"
    )
    return F.expr(f"sqrt(measured * {centred_squares} - pow({remainder}, 2))")


def annual_station_line_stats(star: StarSchema) -> DataFrame:
    """Aggregate annual ridership by station name and each of its current or former lines.

    A station's full ridership is counted once per station-line link, so rows are not additive
    across lines; use ``line_ridership_shares`` for that. Stations without a known line get a null
    line name.
    """
    link_counts = (
        star.station_lines.join(
            star.lines.select("line_id", "line_name"), "line_id", "left"
        )
        .groupBy("station_id", "line_name")
        .agg(F.count("*").alias("links"))
    )
    # An outer join cannot split a skewed station's links, so give unlinked stations a placeholder.
    unlinked_stations = star.stations.join(
        star.station_lines.select("station_id").distinct(), "station_id", "left_anti"
    )
    links = link_counts.unionByName(
        unlinked_stations.selectExpr("station_id", "NULL AS line_name", "1 AS links")
    )
    annual_stats = aggregate_by_station(
        star, join_date_dimension(star, ANNUAL_PERIODS), "year"
    )
    weighted_stats = skew_join(annual_stats, links, "station_id").withColumns(
        {
            name: F.col(name) * F.col("links")
            for name in ("facts", "measured", "passengers")
        }
    )
    return roll_up_summaries(
        weighted_stats, "year", "station_name", "line_name"
    ).selectExpr(
        "year",
        "station_name",
        "line_name",
        "passengers AS total_passengers",
        "mean AS avg_passengers",
        "highest AS max_passengers",
        "lowest AS min_passengers",
    )


def line_ridership_shares(star: StarSchema) -> DataFrame:
    """Allocate each station's annual ridership equally to its active lines, and sum by line.

    Unallocated ridership is reported under a null line name, so yearly totals are preserved.
    """
    periods = star.dates.filter(ANNUAL_PERIODS).select(
        "date_id", "year", "period_start", "period_end"
    )
    station_totals = materialize_parquet(
        star.ridership.filter("total_entry_exit IS NOT NULL")
        .join(periods, "date_id")
        .groupBy("station_id", *periods.columns)
        .agg(F.sum("total_entry_exit").alias("passengers"))
    )
    join_keys = ["station_id", "date_id"]
    active_lines = materialize_parquet(
        skew_join(station_totals, _get_service_intervals(star), "station_id")
        .filter("first_day <= period_end AND last_day >= period_start")
        .filter("covered_until IS NULL OR covered_until < period_start")
        .select(*join_keys, "year", "passengers", "line_name")
    )
    line_counts = active_lines.groupBy(*join_keys).agg(F.count("*").alias("claimants"))
    shares = skew_join(active_lines, line_counts, join_keys).selectExpr(
        "year", "line_name", "station_id", "passengers / claimants AS share"
    )
    unallocated = station_totals.join(line_counts, join_keys, "left_anti").selectExpr(
        "year", "NULL AS line_name", "station_id", "passengers AS share"
    )
    return (
        shares.unionByName(unallocated)
        .groupBy("year", "line_name")
        .agg(
            F.sum("share").alias("passengers"),
            F.count_distinct("station_id").alias("station_count"),
        )
    )


def _get_service_intervals(star: StarSchema) -> DataFrame:
    """Return the date intervals during which known lines served each station.

    ``covered_until`` is the latest end date of the earlier intervals for that station and line. A
    period starting by that date is already matched, so filtering on it deduplicates lines without
    a shuffle.
    """
    interval_window = Window.partitionBy("station_id", "line_id").orderBy("first_day")
    preceding_window = interval_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        star.station_lines.filter("effective_from IS NOT NULL")
        .groupBy("station_id", "line_id", F.col("effective_from").alias("first_day"))
        .agg(F.expr("max(coalesce(effective_to, DATE '9999-12-31')) AS last_day"))
        .withColumn("covered_until", F.max("last_day").over(preceding_window))
        .join(star.lines.select("line_id", "line_name"), "line_id")
    )


def ridership_percentiles(
    star: StarSchema,
    percentiles: Sequence[int] = (10, 50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate percentiles of annual ridership per year, using a mergeable sketch.

    Each estimate is an observed value with a rank error of at most ``fact_count / accuracy``.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("total_entry_exit", quantiles, accuracy)
    return (
        join_date_dimension(star, ANNUAL_PERIODS)
        .filter("total_entry_exit IS NOT NULL")
        .groupBy("year")
        .agg(
            F.count("*").alias("fact_count"),
            *(
                estimates[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )
