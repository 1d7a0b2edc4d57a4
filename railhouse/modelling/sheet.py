"""Transform the wide station sheet into the six star-schema tables.

The sheet has one row per station, with a comma-separated list of lines and one ridership column
per year. Its ``source_row`` column defines the row order used to assign surrogate keys.
"""

import re
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.functions.numbers import plain_decimal
from railhouse.functions.text import stripped
from railhouse.modelling.calendar import CALENDAR_YEARS, build_dates
from railhouse.operators.numbering import RowOrder
from railhouse.operators.rows import with_columns_once
from railhouse.schema import DATES, LINES, NETWORKS, RIDERSHIP, STATION_LINES, STATIONS
from railhouse.scratch import materialize_parquet
from railhouse.sources.delimited import read_with_inferred_schema

# Map colours, keyed by a substring of the line name. The first matching key is used.
LINE_COLORS = {
    "Bakerloo": "#B36305",
    "Central": "#E32017",
    "Circle": "#FFD300",
    "District": "#00782A",
    "Hammersmith": "#F3A9BB",
    "Jubilee": "#A0A5A9",
    "Metropolitan": "#9B0056",
    "Northern": "#000000",
    "Piccadilly": "#003688",
    "Victoria": "#0098D4",
    "Waterloo": "#95CDBA",
    "Elizabeth": "#00AFAD",
    "Overground": "#EE7C0E",
    "DLR": "#00A4A7",
}
DEFAULT_LINE_COLOR = "#Gray"

# Maps each station service flag to its source column in the sheet.
SERVICE_COLUMNS = {
    "has_london_underground": "london_underground",
    "has_elizabeth_line": "elizabeth_line",
    "has_overground": "london_overground",
    "has_dlr": "dlr",
    "has_night_tube": "night_tube",
}

# The sheet has no history, so every station-line link is assumed to be effective from this date.
SERVICE_START = "2017-01-01"

_FILE_ROW = "_file_row"


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the sheet from CSV with schema inference and normalize its column names.

    For example, ``En/Ex 2019`` becomes ``en_ex_2019``. Without a ``source_row`` column, the input
    must be a single file, and its row order is used.
    """
    raw_df = read_with_inferred_schema(spark, path, _FILE_ROW)
    columns = [
        re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")
        for name in raw_df.columns[:-1]
    ]
    sheet_df = raw_df.toDF(*columns, _FILE_ROW).withColumnRenamed("lines", "line_list")
    if "source_row" in columns:
        return sheet_df.drop(_FILE_ROW)
    if len(spark.read.text(path).inputFiles()) > 1:
        raise ValueError(
            "A sheet in several files needs a source_row column to give its order"
        )
    return sheet_df.withColumnRenamed(_FILE_ROW, "source_row")


def year_columns(sheet_df: DataFrame, years: range = CALENDAR_YEARS) -> dict[str, int]:
    """Map each ridership column to its year, in column order.

    Raises ``ValueError`` if there are no ridership columns or a year is not in ``years``.
    """
    year_by_column = {
        name: int(year_match.group())
        for name in sheet_df.columns
        if "en_ex" in name and (year_match := re.search(r"\d{4}", name))
    }
    if not year_by_column:
        raise ValueError("The sheet has no ridership column, such as en_ex_2019")
    if out_of_range := [
        name for name, year in year_by_column.items() if year not in years
    ]:
        raise ValueError(
            f"Columns outside the calendar of {years[0]} to {years[-1]}: {out_of_range}"
        )
    return year_by_column


class SheetModel:
    """Star-schema model of a station sheet, usable directly as a table source for reports.

    Surrogate keys are consecutive from 1. Networks and lines are numbered by name in code-point
    order, and the other tables in sheet order. Station rows are not deduplicated.
    """

    def __init__(
        self,
        sheet_df: DataFrame,
        data_source: str = "Official",
        years: range = CALENDAR_YEARS,
        line_colors: Mapping[str, str] = LINE_COLORS,
        other_line_color: str = DEFAULT_LINE_COLOR,
    ):
        self._sheet = sheet_df
        self._data_source = data_source
        self._years = years
        self._line_colors = line_colors
        self._other_line_color = other_line_color
        self._year_columns = year_columns(sheet_df, years)

    def read(self, name: str) -> DataFrame:
        builders = {
            NETWORKS.name: lambda: self.networks,
            LINES.name: lambda: self.lines,
            STATIONS.name: lambda: self.stations,
            DATES.name: lambda: build_dates(self._sheet.sparkSession, self._years),
            STATION_LINES.name: lambda: self.station_lines,
            RIDERSHIP.name: lambda: self.ridership,
        }
        return builders[name]()

    @cached_property
    def networks(self) -> DataFrame:
        """Network dimension: one row per distinct name, without trimming or case folding."""
        names_df = self._sheet.select(
            _cell_as_text("network").alias("network_name")
        ).dropna()
        return _assign_surrogate_keys(names_df, "network_id").selectExpr(
            "network_id",
            "network_name",
            "if(contains(network_name, 'Underground'), 'Underground', 'Rail') AS network_type",
        )

    @cached_property
    def lines(self) -> DataFrame:
        """Line dimension: one row per distinct line, with its colour and night service flag."""
        name = F.col("line_name")
        colors = [
            F.when(name.contains(text), color)
            for text, color in self._line_colors.items()
        ]
        exploded_df = self._sheet.select(F.explode(_split_line_list()).alias("item"))
        return _assign_surrogate_keys(
            exploded_df.select(stripped("item").alias("line_name")), "line_id"
        ).select(
            "line_id",
            "line_name",
            F.coalesce(*colors, F.lit(self._other_line_color)).alias("line_color"),
            name.contains("Night").alias("is_night_service"),
        )

    @cached_property
    def stations(self) -> DataFrame:
        """Station dimension: one row per sheet row.

        A service flag is true only if its source value is exactly ``Yes``.
        """
        stations_df = self._order.with_ids("station_id").withColumn(
            "network_name", _cell_as_text("network")
        )
        return stations_df.join(self.networks, "network_name", "left").select(
            "station_id",
            plain_decimal(F.col("nlc").try_cast("double")).alias("nlc_code"),
            _cell_as_text("station").alias("station_name"),
            "network_id",
            *(
                _cell_as_text(column).eqNullSafe("Yes").alias(flag)
                for flag, column in SERVICE_COLUMNS.items()
            ),
            F.lit(True).alias("is_active"),
        )

    @cached_property
    def station_lines(self) -> DataFrame:
        """Station-line bridge table: one row per item in each station's line list.

        A station with more than one item is flagged as an interchange.
        """
        line_count = F.coalesce(F.array_size(_split_line_list()), F.lit(0))
        exploded_df = self._order.with_ids(
            "station_id", first_link_id=line_count
        ).select(
            "station_id",
            "first_link_id",
            (line_count > 1).alias("is_interchange"),
            F.posexplode(_split_line_list()).alias("position", "item"),
        )
        station_lines_df = with_columns_once(
            exploded_df, {"line_name": stripped("item")}
        )
        return station_lines_df.join(self.lines, "line_name").selectExpr(
            "first_link_id + position AS station_line_id",
            "station_id",
            "line_id",
            "is_interchange",
            f"DATE '{SERVICE_START}' AS effective_from",
            "cast(NULL AS date) AS effective_to",
        )

    @cached_property
    def ridership(self) -> DataFrame:
        """Ridership fact table: the year columns unpivoted to one row per finite, positive count.

        Entries and exits are each estimated as half the total, rounded down.
        """
        count_exprs = list(map(_cast_count_sql, self._year_columns))
        index_exprs = [
            f"if({_is_valid_count_sql(expr)}, {index}, -1)"
            for index, expr in enumerate(count_exprs)
        ]
        valid_indexes = F.expr(f"array_remove(array({', '.join(index_exprs)}), -1)")
        facts_df = (
            self._order.with_ids("station_id", first_fact_id=F.size(valid_indexes))
            .withColumn("_cells", F.expr(f"array({', '.join(count_exprs)})"))
            .select("*", F.posexplode(valid_indexes).alias("_nth", "_index"))
        )
        date_ids = ", ".join(
            f"{self._years.index(y) + 1}L" for y in self._year_columns.values()
        )
        return facts_df.selectExpr(
            "first_fact_id + _nth AS entry_exit_id",
            "station_id",
            f"array({date_ids})[_index] AS date_id",
            "floor(_cells[_index]) AS total_entry_exit",
            "floor(_cells[_index] / 2) AS estimated_entries",
            "floor(_cells[_index] / 2) AS estimated_exits",
            "'Annual' AS record_type",
        ).withColumn("data_source", F.lit(self._data_source))

    def named_facts(self, year: int) -> DataFrame:
        """Return ``station_name`` and ``total_entry_exit`` for the given year.

        For reports that need no surrogate keys: scans two columns once, with no key assignment
        or join.
        """
        count_exprs = [
            _cast_count_sql(name)
            for name, column_year in self._year_columns.items()
            if column_year == year
        ]
        counts = F.expr(
            f"explode(cast(array({', '.join(count_exprs)}) AS array<double>)) AS cell"
        )
        return (
            self._sheet.select(_cell_as_text("station").alias("station_name"), counts)
            .filter(_is_valid_count_sql("cell"))
            .selectExpr("station_name", "floor(cell) AS total_entry_exit")
        )

    @cached_property
    def _order(self) -> RowOrder:
        return RowOrder(self._sheet, "source_row")


def _cell_as_text(cell: str) -> Column:
    """Cast a column of any inferred type to string, converting empty strings to null."""
    return F.expr(f"nullif(cast({cell} AS string), '')")


def _cast_count_sql(cell: str) -> str:
    return f"try_cast(`{cell}` AS double)"


def _is_valid_count_sql(count_expr: str) -> str:
    """Return a SQL predicate that matches finite, positive counts.

    Spark orders NaN above infinity, so the upper bound also excludes NaN.
    """
    return f"{count_expr} > 0 AND {count_expr} < double('inf')"


def _split_line_list() -> Column:
    """Split ``line_list`` on commas, preserving whitespace, empty items and duplicates."""
    return F.split(_cell_as_text("line_list"), ",")


def _assign_surrogate_keys(names_df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a single-column DataFrame and assign surrogate keys.

    The distinct values are materialized so that the sheet is scanned only once.
    """
    return RowOrder(
        materialize_parquet(names_df.distinct()), names_df.columns[0]
    ).with_ids(id_column)
