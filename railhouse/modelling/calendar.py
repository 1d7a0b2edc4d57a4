"""The date dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railhouse.schema import DATES

CALENDAR_YEARS = range(2007, 2022)


def build_dates(spark: SparkSession, years: range = CALENDAR_YEARS) -> DataFrame:
    """Build the date dimension with one annual period per year and ids starting at 1."""
    return spark.range(years.start, years.stop, numPartitions=1).selectExpr(
        f"id - {years.start} + 1 AS date_id",
        "cast(id AS int) AS year",
        "cast(NULL AS int) AS quarter",
        "cast(NULL AS int) AS month",
        "true AS is_annual",
        "concat(id, ' Annual') AS period_label",
        "make_date(year, 1, 1) AS period_start",
        "make_date(year, 12, 31) AS period_end",
    )


def add_month_periods(
    dates: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Append any months in the range that are missing from the date dimension.

    New ids continue from the current maximum. The operation is idempotent.
    """
    existing = dates.select(*(field.name for field in DATES.data_fields))
    months = month_range(dates.sparkSession, first_month, last_month)
    return existing.unionByName(missing_month_periods(existing, months))


def month_range(spark: SparkSession, first_month: date, last_month: date) -> DataFrame:
    """Return the ``year`` and ``month`` of every month in the inclusive range."""
    first, last = (day.year * 12 + day.month - 1 for day in (first_month, last_month))
    month_indexes = spark.range(first, last + 1, numPartitions=1)
    return month_indexes.selectExpr(
        "int(id div 12) AS year", "int(id % 12 + 1) AS month"
    )


def missing_month_periods(dates: DataFrame, months: DataFrame) -> DataFrame:
    """Build a dimension row for each ``year`` and ``month`` in ``months`` but not in ``dates``."""
    max_id = dates.agg(F.coalesce(F.max("date_id"), F.lit(0))).scalar()
    distinct_months = months.select("year", "month").dropna().distinct()
    # An unpartitioned window is safe here: it has only one row per new month.
    row_number = F.row_number().over(Window.orderBy("year", "month"))
    return (
        distinct_months.join(dates, ["year", "month"], "left_anti")
        .withColumn("date_id", row_number + max_id)
        .withColumn("start", F.make_date("year", "month", F.lit(1)))
        .selectExpr(
            "date_id",
            "year",
            "quarter(start) AS quarter",
            "month",
            "false AS is_annual",
            "date_format(start, 'yyyy-MM MMMM') AS period_label",
            "start AS period_start",
            "last_day(start) AS period_end",
        )
    )
