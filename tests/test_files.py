"""Tests for delimited file I/O and the import and export jobs."""

import csv
import logging
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from railhouse.analytics.words import order_by_frequency_desc
from railhouse.jobs import exports, imports, reporting
from railhouse.operators.rows import report_frame
from railhouse.plans import coverage, growth, quality, ridership
from railhouse.sources.delimited import TextFormat, read_delimited, write_delimited
from railhouse.sources.filesystem import Folder
from railhouse.sources.tables import ParquetFolder, read_star, write_parquet
from tests.support import assert_matches_sql, assert_same_rows

EDGE_CASE_TEXTS = ["a,b", "a|b", '"', '""', "\\", '\\"', " a "]
EDGE_CASE_TEXTS += ["\n", "a\r\nb", "\r", "#", "\0", "🚆", "nan"]


def read_csv_records(folder):
    records = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records.append(list(csv.reader(csv_file)))
    return records


@pytest.mark.parametrize(
    "layout",
    [TextFormat(), TextFormat(header=False), TextFormat(separator="|")],
    ids=repr,
)
def test_round_trip_preserves_values_except_empty_strings(spark, tmp_path, layout):
    timestamp = datetime(2026, 3, 8, 2, 30, 0, 1)
    rows = [
        (text, 2**40, False, date(2020, 2, 29), timestamp, text)
        for text in EDGE_CASE_TEXTS
    ]
    schema = (
        "a string, n bigint, flag boolean, day date, moment timestamp_ntz, z string"
    )
    df = report_frame(spark, [*rows, ("", None, None, None, None, None)], schema)

    assert_same_rows(write_delimited(df, str(tmp_path), layout), [*rows, (None,) * 6])


def test_single_column_null_rows_are_not_dropped_as_blank_lines(spark, tmp_path):
    rows = [(1,), (None,), (None,)]
    assert_same_rows(
        write_delimited(report_frame(spark, rows, "n int"), str(tmp_path)), rows
    )


def test_writes_standard_csv(spark, tmp_path):
    rows = [[str(row_id), text] for row_id, text in enumerate(EDGE_CASE_TEXTS)]
    write_delimited(
        report_frame(spark, rows, "id string, text string").coalesce(1), str(tmp_path)
    )
    assert read_csv_records(tmp_path) == [[["id", "text"], *rows]]


def test_parses_abbreviated_booleans_and_null_marker(spark, tmp_path):
    (tmp_path / "dump.csv").write_text("1,t\n2,f\n3,True\n\\N,\\N\n")
    layout = TextFormat(header=False, null_text="\\N")
    df = read_delimited(
        spark, str(tmp_path), StructType.fromDDL("id int, flag boolean"), layout
    )
    assert_same_rows(df, [(1, True), (2, False), (3, True), (None, None)])


def test_header_order_mismatch_raises(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("name,code\nAsh,500\n")
    df = read_delimited(
        spark, str(tmp_path), StructType.fromDDL("code string, name string")
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        df.collect()


@pytest.mark.parametrize("record", ["x7,t", "7,maybe", "7", "7,t,more"])
def test_malformed_record_fails_reconciliation(spark, tmp_path, record):
    # Deliberately corrupted for the test.
    (tmp_path / "copy.csv").write_text(f"id,flag\n{record}\n")
    copy_df = read_delimited(
        spark, str(tmp_path), StructType.fromDDL("id int, flag boolean")
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|is not a flag"):
        exports.reconcile("copy", spark.range(1), copy_df)


def test_selects_tables_by_name_and_pattern():
    assert imports.select_tables(exclude=["dim_*", "*_exit"]) == ["fact_station_lines"]
    assert imports.select_tables(["dim_date"]) == ["dim_date"]
    with pytest.raises(ValueError, match="every table"):
        imports.select_tables(exclude=["*"])


@pytest.mark.parametrize("copy", [imports.import_as_text, imports.import_as_parquet])
def test_import_overwrites_target_and_stops_on_first_failure(
    spark, sample_dir, tmp_path, copy
):
    source = ParquetFolder(spark, sample_dir)
    with pytest.raises(AnalysisException):
        copy(source, str(tmp_path), ["dim_lines", "absent", "dim_date"])
    assert [path.stem for path in tmp_path.iterdir()] == ["dim_lines"]

    reimported = copy(source, str(tmp_path), ["dim_lines"])
    assert_same_rows(reimported["dim_lines"], source.read("dim_lines"))


@pytest.mark.parametrize("write", [write_parquet, write_delimited, exports.save_result])
def test_write_rejects_overwriting_its_own_input(spark, tmp_path, write):
    source_df = write_parquet(spark.range(3), str(tmp_path / "my tables" / "numbers"))
    for target in ("my tables/numbers", "my tables/"):
        with pytest.raises(ValueError, match="its own input"):
            write(source_df.filter("id > 0"), f"{tmp_path}/{target}")

    assert (
        write(source_df, str(tmp_path / "my tables" / "number")).count()
        == source_df.count()
        == 3
    )


def test_row_count_mismatch_fails_reconciliation(spark):
    with pytest.raises(
        exports.RowCountMismatchError, match="has 3 records, but its copy has 2"
    ):
        exports.reconcile("numbers", spark.range(3), spark.range(2))


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_save_result_round_trips_in_each_format(spark, tmp_path, file_format):
    rows = [(1, "a,\nb"), (2, None)]
    df = report_frame(spark, rows, "id int, text string")
    assert_same_rows(exports.save_result(df, str(tmp_path), file_format), rows)


def test_word_count_report_writes_single_sorted_file(spark, tmp_path, caplog):
    texts_df = report_frame(spark, [("b a b",), ('"c" a b',)], "text string")
    with caplog.at_level(logging.INFO, "railhouse"):
        reporting.report_word_counts(texts_df, str(tmp_path))

    expected = [["word", "word_count"], ["b", "3"], ["a", "2"], ['"c"', "1"]]
    assert read_csv_records(tmp_path / "report") == [expected]
    assert "'b' occurs 3 times" in caplog.text
    assert "'total_words': 6" in caplog.text


def test_report_export_sorts_in_parallel_and_concatenates_part_files(
    spark, tmp_path, monkeypatch
):
    original_join_files = Folder.join_files
    part_files = []

    def spy_join_files(folder, name, head, parts):
        part_files.extend(parts)
        original_join_files(folder, name, head, parts)

    monkeypatch.setattr(Folder, "join_files", spy_join_files)
    counts_df = spark.range(300).selectExpr("string(id) AS word", "id AS word_count")
    exports.export_report_csv(counts_df, order_by_frequency_desc(), str(tmp_path))

    ((header, *records),) = read_csv_records(tmp_path)
    assert len(part_files) == 8 and header == ["word", "word_count"]
    assert [int(count) for _, count in records] == list(reversed(range(300)))


def test_save_reports_writes_all_ten_reports(spark, awkward_dir, tmp_path):
    from_clause = f"FROM ({growth.YEARLY_TOTALS_SQL})"
    queries = {
        "busiest_stations": ridership.TOP_STATIONS_IN_YEAR_SQL,
        "stations_per_line": coverage.STATIONS_PER_LINE_SQL,
        "yearly_trend": f"SELECT year, total_passengers, passengers_millions {from_clause}",
        "major_interchanges": coverage.MAJOR_INTERCHANGES_SQL,
        "night_coverage": coverage.NIGHT_COVERAGE_SQL,
        "two_year_growth": growth.TWO_YEAR_GROWTH_SQL,
        "service_distribution": coverage.SERVICE_DISTRIBUTION_SQL,
        "average_per_station": (
            f"SELECT year, station_count, total_passengers, avg_per_station {from_clause}"
        ),
        "station_consistency": ridership.STATION_CONSISTENCY_SQL,
        "quality_issues": quality.QUALITY_ISSUES_SQL,
    }
    reports = reporting.save_reports(read_star(spark, awkward_dir), str(tmp_path))

    assert list(reports) == list(queries)
    for name, sql in queries.items():
        assert_matches_sql(reports[name], sql, awkward_dir)
    assert reporting.union_reports(reports).count() == sum(
        df.count() for df in reports.values()
    )


def test_ridership_analysis_fails_on_missing_table(spark, tmp_path):
    with pytest.raises(AnalysisException):
        reporting.analyse_ridership(
            read_star(spark, str(tmp_path)), str(tmp_path / "out")
        )
