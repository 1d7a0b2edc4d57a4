"""Ridership forecasts from lightweight per-station models fitted with aggregations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railhouse.analytics.facts import join_date_dimension, aggregate_by_station
from railhouse.analytics.seasonality import MONTHS, get_monthly_ridership
from railhouse.sources.tables import StarSchema

_FIT_ITERATIONS = 3


def forecast_annual_trend(
    star: StarSchema,
    last_year: int = 2021,
    years_ahead: Sequence[int] = (1, 5),
    min_years: int = 5,
) -> DataFrame:
    """Extrapolate a least-squares trend fitted per station to annual totals through ``last_year``."""
    facts_df = join_date_dimension(
        star, F.col("is_annual") & (F.col("year") <= last_year)
    )
    annual_totals_df = aggregate_by_station(
        star, facts_df.filter("total_entry_exit IS NOT NULL"), "year"
    )
    year_offset = F.col("year") - last_year
    return (
        annual_totals_df.groupBy("station_id")
        .agg(
            F.count("*").alias("years_used"),
            F.regr_intercept("passengers", year_offset).alias("level"),
            F.regr_slope("passengers", year_offset).alias("slope"),
        )
        .filter(F.col("years_used") >= min_years)
        .selectExpr(
            "station_id",
            "years_used",
            *(
                f"level + slope * {horizon} AS forecast_{last_year + horizon}"
                for horizon in years_ahead
            ),
        )
    )


def forecast_monthly_ridership(star: StarSchema, year: int = 2022) -> DataFrame:
    """Forecast monthly ridership in ``year`` for each station with data in the previous year.

    Ridership is modelled as a yearly level times a monthly seasonal factor. Both are fitted in log
    space by alternating means, so neither is biased by missing months or an unusually low year.
    The forecast carries the latest level forward; only years before ``year`` are used for training.
    ``actual`` is the observed value, if any, and ``baseline`` is the previous year's monthly mean.
    """
    year_window = Window.partitionBy("station_id", "year")
    month_window = Window.partitionBy("station_id", "month")
    fitted_df = (
        get_monthly_ridership(star, F.col("year") <= year)
        .repartition("station_id")
        .selectExpr(
            "*", f"if(year < {year}, ln(figure), NULL) AS observed", "0D AS season"
        )
    )
    level = F.expr("avg(observed - season)").over(year_window)
    seasonal_effect = F.expr("avg(observed - level)").over(month_window)
    for _ in range(_FIT_ITERATIONS):
        fitted_df = fitted_df.withColumn("level", level).withColumn(
            "season", seasonal_effect
        )

    month_structs_sql = ", ".join(
        f"struct({month} AS month,"
        f" max(figure) FILTER (WHERE year = {year} AND month = {month}) AS actual,"
        f" max(season) FILTER (WHERE month = {month}) AS season)"
        for month in MONTHS
    )
    return (
        fitted_df.groupBy("station_id")
        .agg(
            F.expr(f"avg(observed - season) FILTER (WHERE year = {year - 1}) AS level"),
            F.expr(f"avg(figure) FILTER (WHERE year = {year - 1}) AS baseline"),
            F.expr(f"array({month_structs_sql}) AS months"),
        )
        .filter("level IS NOT NULL")
        .selectExpr("*", "inline(months)")
        .selectExpr(
            "station_id",
            "month",
            "actual",
            "exp(level + coalesce(season, 0)) AS forecast",
            "baseline",
        )
    )


def evaluate_monthly_forecast(forecasts_df: DataFrame) -> DataFrame:
    """Return one row with the MAPE, as a fraction, of the model and the baseline."""
    return forecasts_df.agg(
        F.expr("count(actual) AS months_scored"),
        F.expr("avg(abs(forecast - actual) / actual) AS model_error"),
        F.expr("avg(abs(baseline - actual) / actual) AS baseline_error"),
    )
