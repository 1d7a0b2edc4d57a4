"""Year-over-year ridership growth reports.

"Previous" always means the previous year with data, even across a gap. Growth rates from a null or
zero baseline are null. Percentages are rounded exactly to two decimals, half away from zero.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railhouse.analytics.facts import (
    ALL_PERIODS,
    ANNUAL_PERIODS,
    join_date_dimension,
    aggregate_by_station,
    with_station_name,
)
from railhouse.functions.numbers import percentage, percentage_change, rounded_ratio
from railhouse.operators.joins import skew_join
from railhouse.operators.sequences import with_previous_value
from railhouse.sources.tables import StarSchema


def yearly_totals(star: StarSchema) -> DataFrame:
    """Return system-wide annual ridership as a total, in millions and per reporting station id."""
    return (
        join_date_dimension(star, ANNUAL_PERIODS)
        .groupBy("year")
        .agg(
            F.sum("total_entry_exit").alias("total_passengers"),
            F.count_distinct("station_id").alias("station_count"),
        )
        .select(
            "year",
            "total_passengers",
            rounded_ratio("total_passengers", "1000000", decimals=2).alias(
                "passengers_millions"
            ),
            "station_count",
            rounded_ratio("total_passengers", "station_count").alias("avg_per_station"),
        )
    )


def yearly_trend(star: StarSchema) -> DataFrame:
    """Return system-wide annual ridership as a total and in millions; no distinct count is needed."""
    return yearly_totals(star).select("year", "total_passengers", "passengers_millions")


def yearly_average_per_station(star: StarSchema) -> DataFrame:
    """Return average annual ridership per reporting station id."""
    totals_df = yearly_totals(star)
    return totals_df.select(
        "year", "station_count", "total_passengers", "avg_per_station"
    )


def network_yoy_growth(star: StarSchema, annual_only: bool = False) -> DataFrame:
    """Return system-wide YoY growth in percent: ``growth`` unrounded, ``growth_rate`` rounded."""
    previous_total = F.col("prev_year_passengers")
    current_total = F.col("total_passengers")
    # The unpartitioned window is safe because its input has only one row per year.
    return (
        join_date_dimension(star, ANNUAL_PERIODS if annual_only else ALL_PERIODS)
        .groupBy("year")
        .agg(F.sum("total_entry_exit").alias("total_passengers"))
        .withColumn(
            "prev_year_passengers", F.lag(current_total).over(Window.orderBy("year"))
        )
        .withColumn(
            "growth",
            F.try_divide((current_total - previous_total) * 100.0, previous_total),
        )
        .withColumn(
            "growth_rate", percentage_change("prev_year_passengers", "total_passengers")
        )
    )


def station_yoy_growth(star: StarSchema) -> DataFrame:
    """Compare each station's annual ridership with its previous year's total (``prev_year``)."""
    station_years_df = _aggregate_by_station_year(
        star, ANNUAL_PERIODS, previous="prev_year"
    )
    return station_years_df.withColumn(
        "growth_pct", percentage_change("prev_year", "passengers")
    )


def station_growth_since(star: StarSchema, first_year: int = 2017) -> DataFrame:
    """Return each station's YoY growth across all periods, ignoring years before ``first_year``."""
    return (
        _aggregate_by_station_year(
            star, F.col("year") >= first_year, previous="prev_year_passengers"
        )
        .withColumn("growth", F.expr("passengers - prev_year_passengers"))
        .withColumn("growth_pct", percentage("growth", "prev_year_passengers"))
    )


def _aggregate_by_station_year(
    star: StarSchema, period_filter: Column | str, previous: str
) -> DataFrame:
    """Sum passengers by station id and year, so each lag window partition has one row per year."""
    station_window = Window.partitionBy("station_id").orderBy("year")
    return aggregate_by_station(
        star, join_date_dimension(star, period_filter), "year"
    ).select(
        "station_id",
        "station_name",
        "year",
        "passengers",
        F.lag("passengers").over(station_window).alias(previous),
    )


def station_history(star: StarSchema, station_name: str) -> DataFrame:
    """Return all records for stations named ``station_name``, with growth from the previous record.

    The previous record is determined per station, ordering by year and record id.
    """
    stations_df = star.stations.select("station_id", "station_name")
    matching_stations_df = stations_df.filter(F.col("station_name") == station_name)
    records_df = skew_join(
        join_date_dimension(star), matching_stations_df, "station_id"
    ).select("station_id", "station_name", "entry_exit_id", "year", "total_entry_exit")
    history_df = with_previous_value(
        records_df,
        key="station_id",
        period="year",
        row_id="entry_exit_id",
        value="total_entry_exit",
        result="prev_year",
    )
    return history_df.withColumn(
        "growth_pct", percentage_change("prev_year", "total_entry_exit")
    )


def two_year_growth(
    star: StarSchema, earlier: int = 2017, later: int = 2019, n: int = 20
) -> DataFrame:
    """Return the top ``n`` station names by growth in total ridership between two years."""
    totals_df = _pivot_two_years(star, earlier, later, "sum").dropna()
    return _top_n_by_growth(totals_df, earlier, later, "growth_percentage", n)


def two_year_peak_growth(
    star: StarSchema, earlier: int = 2017, later: int = 2019, n: int = 10
) -> DataFrame:
    """Return the top ``n`` station names by growth in their peak record; both must be positive."""
    peaks_df = _pivot_two_years(star, earlier, later, "max").filter(
        f"passengers_{earlier} > 0 AND passengers_{later} > 0"
    )
    return _top_n_by_growth(peaks_df, earlier, later, "growth_pct", n)


def _pivot_two_years(
    star: StarSchema, earlier: int, later: int, agg_func: str
) -> DataFrame:
    """Pivot each year's ridership ``sum`` or ``max`` into ``passengers_<year>`` per station name."""
    year_columns = {year: f"passengers_{year}" for year in (earlier, later)}
    pivoted_df = (
        join_date_dimension(star, F.col("year").isin(earlier, later))
        .groupBy("station_id")
        .agg(
            *(
                F.expr(
                    f"{agg_func}(total_entry_exit) FILTER (WHERE year = {year}) AS {name}"
                )
                for year, name in year_columns.items()
            )
        )
    )
    return (
        with_station_name(pivoted_df, star)
        .groupBy("station_name")
        .agg(
            *(F.expr(f"{agg_func}({name}) AS {name}") for name in year_columns.values())
        )
    )


def _top_n_by_growth(
    pivoted_df: DataFrame, earlier: int, later: int, pct_col: str, n: int
) -> DataFrame:
    return (
        pivoted_df.withColumn(
            "growth", F.expr(f"passengers_{later} - passengers_{earlier}")
        )
        .orderBy(F.desc("growth"), "station_name")
        .limit(n)
        .withColumn(pct_col, percentage("growth", f"passengers_{earlier}"))
    )
