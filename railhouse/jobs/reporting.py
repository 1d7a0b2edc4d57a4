"""Jobs that compute reports and save them."""

import logging
from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from railhouse.analytics import (
    coverage,
    delays,
    forecasting,
    growth,
    quality,
    ridership,
    words,
)
from railhouse.jobs.concurrency import for_each_concurrently
from railhouse.jobs.exports import export_report_csv
from railhouse.operators.rows import report_frame, union_all
from railhouse.schema import DATES, LINES, RIDERSHIP, STATION_LINES, STATIONS
from railhouse.sources.tables import StarSchema, write_parquet

log = logging.getLogger(__name__)

Report = Callable[[StarSchema], DataFrame]

_DRILL_DOWN_SCHEMA = (
    "report string, chosen string, station_name string, station_id bigint, entry_exit_id bigint,"
    " year int, passengers bigint, prev_year bigint, growth_pct double"
)


def _with_sort_order(report: Report, desc_column: str | None = None) -> Report:
    """Wrap a report to sort by ``desc_column`` descending, if given, then by its first column."""

    def build_sorted_report(star: StarSchema) -> DataFrame:
        df = report(star)
        sort_columns = [F.desc(desc_column)] if desc_column else []
        return df.orderBy(*sort_columns, df.columns[0])

    return build_sorted_report


STANDARD_REPORTS = {
    "busiest_stations": ridership.top_stations_in_year,
    "stations_per_line": _with_sort_order(coverage.stations_per_line, "station_count"),
    "yearly_trend": _with_sort_order(growth.yearly_trend),
    "major_interchanges": coverage.major_interchanges,
    "night_coverage": _with_sort_order(coverage.night_coverage, "row_coverage_pct"),
    "two_year_growth": growth.two_year_growth,
    "service_distribution": coverage.service_distribution,
    "average_per_station": _with_sort_order(growth.yearly_average_per_station),
    "station_consistency": ridership.station_consistency,
    "quality_issues": quality.quality_issues,
}

SAVED_ANALYSES = {
    "busiest_stations": ridership.top_station_years,
    "station_performance": _with_sort_order(
        ridership.station_performance, "total_passengers"
    ),
    "line_coverage": _with_sort_order(coverage.line_coverage, "number_of_stations"),
}


def save_reports(
    star: StarSchema, output_path: str, reports: dict[str, Report] = STANDARD_REPORTS
) -> dict[str, DataFrame]:
    """Write each report to ``<output_path>/<name>`` as Parquet and read the results back."""
    report_dfs = {name: report(star) for name, report in reports.items()}
    return for_each_concurrently(
        report_dfs, lambda name, df: write_parquet(df, f"{output_path}/{name}")
    )


def union_reports(report_dfs: dict[str, DataFrame]) -> DataFrame:
    """Union reports into a common schema.

    ``report`` holds the report name, ``subject`` its first column and ``figures`` the rest as JSON.
    """
    return union_all(
        df.select(
            F.lit(name).alias("report"),
            F.col(df.columns[0]).cast("string").alias("subject"),
            F.to_json(F.struct(*df.columns[1:])).alias("figures"),
        )
        for name, df in report_dfs.items()
    )


def drill_down(star: StarSchema, year: int) -> DataFrame:
    """Report a year's busiest stations, the last-ranked one's history and the stations on its line.

    Uses the line with the highest id among those that have served a station with that name. The
    three reports are unioned, and each row is labelled with its report name (``report``) and the
    parameter value it was run for (``chosen``).
    """
    spark = star.dates.sparkSession
    top_stations = ridership.top_stations_in_year(star, year).collect()
    top_stations_df = report_frame(
        spark, top_stations, "station_name string, passengers bigint"
    )
    report_dfs = {("top_stations_in_year", str(year)): top_stations_df}
    if top_stations:
        station_name = top_stations[-1].station_name
        raw_history_df = growth.station_history(star, station_name)
        history_df = raw_history_df.withColumnRenamed("total_entry_exit", "passengers")
        report_dfs["station_history", station_name] = history_df
        links_df = coverage.get_valid_links(star).filter(
            F.col("station_name") == station_name
        )
        if (
            line_name := links_df.select(F.max_by("line_name", "line_id")).first()[0]
        ) is not None:
            report_dfs["stations_on_line", line_name] = coverage.stations_on_line(
                star, line_name
            )

    combined_df = report_frame(spark, [], _DRILL_DOWN_SCHEMA)
    for (report_name, filter_value), df in report_dfs.items():
        labelled_df = df.withColumns(
            {"report": F.lit(report_name), "chosen": F.lit(filter_value)}
        )
        combined_df = combined_df.unionByName(labelled_df, allowMissingColumns=True)
    return combined_df


def analyse_ridership(star: StarSchema, output_path: str) -> dict[str, DataFrame]:
    """Log table row counts and year-over-year growth, then save the ``SAVED_ANALYSES`` reports."""
    input_tables = (STATIONS, LINES, DATES, RIDERSHIP, STATION_LINES)
    for table_stats in quality.table_row_counts(star, input_tables).collect():
        log.info("%s has %d rows", table_stats.table_name, table_stats.record_count)
    growth_df = growth.network_yoy_growth(star).select(
        "year", "total_passengers", "growth_rate"
    )
    for row in sorted(growth_df.collect()):
        log.info("%d: %s passengers, growth %s%%", *row)
    return save_reports(star, output_path, SAVED_ANALYSES)


def report_word_counts(
    text_df: DataFrame, output_path: str, top_n: int = 20
) -> DataFrame:
    """Return word counts for the ``text`` column, logging the totals and most frequent words.

    Writes Parquet to ``<output_path>/counts`` and sorted CSV to ``<output_path>/report``.
    """
    counts_df = write_parquet(words.count_words(text_df), f"{output_path}/counts")
    export_report_csv(
        counts_df, words.order_by_frequency_desc(), f"{output_path}/report"
    )
    for row in counts_df.orderBy(*words.order_by_frequency_desc()).take(top_n):
        log.info("%r occurs %d times", row.word, row.word_count)
    log.info("Corpus: %s", words.summarize_corpus(counts_df).first().asDict())
    return counts_df


class EvaluationResult(NamedTuple):
    """Saved predictions, with holdout error metrics for the model and a baseline."""

    rows: DataFrame
    errors: Row


def forecast_monthly_demand(
    star: StarSchema, year: int, output_path: str
) -> EvaluationResult:
    """Save a year's monthly forecasts per station and evaluate them against available actuals."""
    forecasts_df = write_parquet(
        forecasting.forecast_monthly_ridership(star, year), output_path
    )
    metrics = forecasting.evaluate_monthly_forecast(forecasts_df).first()
    log.info("Mean relative error of the %d forecast: %s", year, metrics.asDict())
    return EvaluationResult(forecasts_df.drop("baseline"), metrics)


def correct_arrival_times(
    archive_df: DataFrame, train_cutoff: datetime, output_path: str
) -> EvaluationResult:
    """Train on predictions before a UTC cutoff and save corrections for those after it."""
    corrected_df = write_parquet(
        delays.correct_predictions(archive_df, train_cutoff), output_path
    )
    metrics = delays.evaluate_corrections(corrected_df).first()
    log.info("Mean absolute error in seconds on held-out calls: %s", metrics.asDict())
    return EvaluationResult(corrected_df.drop("baseline_delay"), metrics)
