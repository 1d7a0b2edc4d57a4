"""Tests for validated loads into the Spark catalog and embedded Derby, and for JDBC reads.

Derby runs inside the test's own JVM and does not open a port.
"""

import math
from datetime import date, datetime

import duckdb
import pytest

from railhouse.jobs import imports, loading
from railhouse.jobs.incremental import append_new_rows, merge_changed_rows, read_merged
from railhouse.jobs.warehouse import REPORTING_VIEWS
from railhouse.modelling.conform import apply_defaults, normalize_nulls
from railhouse.modelling.constraints import column_violations
from railhouse.operators.rows import report_frame
from railhouse.schema import LINES, RIDERSHIP, STAR_TABLES, STATIONS
from railhouse.scratch import unique_name
from railhouse.sources import ddl
from railhouse.sources.catalog import scratch_database
from railhouse.sources.database import JdbcDatabase, RowsRejectedError
from railhouse.sources.delimited import CsvFolder, write_delimited
from railhouse.sources.tables import StarSchema, read_star
from railhouse.sources.targets import CatalogTarget, JdbcTarget
from tests.support import assert_same_rows, make_source, get_physical_plan, make_table

LOADED_AT = datetime(2026, 6, 1, 12, 0, 0, 250)
DAY = date(2017, 1, 1)
VALID_ROWS = {
    "networks": [(1, "Metro", "Underground", LOADED_AT, LOADED_AT)],
    "lines": [(1, "King's", "#112233", False), (2, "Blue", None, None), (3, "Empty")],
    "stations": [
        (1, "0042", 'Ash, "Old"\n', 1, True, False, False, False, True, True),
        (2, None, "Élm"),
        (2**40, None, "Élm"),
    ],
    "dates": [
        (year, year, None, None, True, "Year", DAY, DAY) for year in (2018, 2019)
    ],
    "station_lines": [
        (1, 1, 1, True, DAY),
        (2, 1, 1, False, date(2001, 1, 1), DAY),
        (3, 1, 2, True, DAY),
        (4, 2, 1, False, DAY),
    ],
    "ridership": [
        (row_id, station, year, 100 + row_id, None, None, record_type, None, LOADED_AT)
        for row_id, (station, year, record_type) in enumerate(
            (s, y, t)
            for s in (1, 2, 2**40)
            for y in (2018, 2019)
            for t in ("Annual", "Extra")
        )
    ],
}


def derby(spark) -> JdbcDatabase:
    return JdbcDatabase(
        spark, f"jdbc:derby:memory:{unique_name('star')}", connections=3
    )


@pytest.fixture(scope="module")
def sound(spark):
    return make_source(spark, **VALID_ROWS)


@pytest.fixture(scope="module")
def filled_database(spark, sound):
    database = derby(spark)
    loading.load_star(spark, sound, JdbcTarget(database))
    return database


@pytest.fixture(params=["catalog", "jdbc"])
def target(spark, request):
    is_catalog = request.param == "catalog"
    return (
        CatalogTarget(scratch_database(spark))
        if is_catalog
        else JdbcTarget(derby(spark))
    )


def test_loads_valid_tables_and_cascades_rejection_to_child_tables(
    spark, sound, target
):
    loading.load_star(spark, sound, target)
    for table in STAR_TABLES:
        assert target.read(table.name).dtypes == sound[table.name].dtypes
        assert_same_rows(target.read(table.name), sound[table.name])
    for name in ddl.view_queries(
        ddl.SPARK if isinstance(target, CatalogTarget) else ddl.DERBY
    ):
        assert_same_rows(target.read(name), REPORTING_VIEWS[name](StarSchema(sound)))

    lines = [*VALID_ROWS["lines"], (4, "Long colour", "#1122334")]
    report = loading.load_star(
        spark, make_source(spark, **VALID_ROWS | {"lines": lines}), target
    )
    assert report.collect() == [
        ("dim_networks", 1, 0, 1),
        ("dim_lines", 4, 1, 0),
        ("dim_stations", 3, 0, 3),
        ("dim_date", 2, 0, 2),
        ("fact_station_lines", 4, 4, 0),
        ("fact_passenger_entry_exit", 12, 0, 12),
    ]


def test_missing_file_is_reported_and_invalid_path_leaves_target_unchanged(
    spark, sound, tmp_path
):
    target = CatalogTarget(scratch_database(spark))
    for table in set(STAR_TABLES) - {LINES}:
        write_delimited(sound[table.name], f"{tmp_path}/{table.name}")
    report = loading.load_delivery(
        spark, CsvFolder(spark, str(tmp_path)), target
    ).collect()
    assert [row[1:] for row in report] == [
        ("loaded", 1, 0, 1),
        ("absent", None, None, 0),
        ("loaded", 3, 0, 3),
        ("loaded", 2, 0, 2),
        ("refused", 4, 4, 0),
        ("loaded", 12, 0, 12),
    ]

    with pytest.raises(FileNotFoundError):
        loading.load_star(spark, CsvFolder(spark, str(tmp_path / "mistyped")), target)
    assert target.read(STATIONS.name).count() == 3


def test_monthly_load_extends_date_dimension_and_is_idempotent(spark, sound, target):
    target.reset()
    for table in STAR_TABLES[:4]:
        target.load(table, sound[table.name])
    schema = "entry_exit_id long, station_id long, year int, month int, total_entry_exit long"
    rows = [(51, 1, 2023, 2, 7), (51, 1, 2023, 2, 7), (52, 2, 2022, 12, 8)]
    monthly_df = report_frame(spark, rows, schema).selectExpr(
        "*", "'Monthly' AS record_type"
    )

    assert [
        loading.load_monthly_ridership(target, monthly_df).count() for _ in range(2)
    ] == [2, 0]
    facts_df = StarSchema(target).ridership.join(StarSchema(target).dates, "date_id")
    assert_same_rows(
        facts_df.select("entry_exit_id", "date_id", "period_label"),
        [(51, 2021, "2023-02 February"), (52, 2020, "2022-12 December")],
    )
    assert StarSchema(target).dates.count() == 4


def test_csv_load_applies_types_and_defaults_and_rejects_type_mismatches(
    spark, target, tmp_path
):
    files = {
        "dim_networks": "network_name,network_id,network_type\r\nMetro,1,Rail\r\n",
        "dim_lines": "line_id,line_name,is_night_service\n1,Red,maybe\n2,Blue,t\n",
        "dim_stations": "station_id,station_name,nlc_code,has_dlr\n7,NA,nan,\n",
        "dim_date": "date_id\n1\n",
        "fact_station_lines": "station_line_id\n",
        "fact_passenger_entry_exit": "entry_exit_id\n",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())

    report = loading.load_star(
        spark, CsvFolder(spark, str(tmp_path)), target, LOADED_AT
    )
    assert [row[1:] for row in report.take(4)] == [
        (1, 0, 1),
        (2, 1, 0),
        (1, 0, 1),
        (1, 1, 0),
    ]
    assert target.read("dim_networks").collect() == [
        (1, "Metro", "Rail", LOADED_AT, LOADED_AT)
    ]
    assert target.read("dim_stations").collect() == [
        (
            7,
            None,
            "NA",
            None,
            False,
            False,
            False,
            None,
            False,
            True,
            LOADED_AT,
            LOADED_AT,
        )
    ]


def test_jdbc_load_rolls_back_on_constraint_violation(spark):
    target = JdbcTarget(derby(spark))
    target.reset()
    original_tables = target.database.table_names()
    conflicting_rows = [(line_id, f"Line {line_id}") for line_id in range(50)] + [
        (50, "Line 0")
    ]

    with pytest.raises(RowsRejectedError, match="duplicate key"):
        target.load(LINES, make_table(spark, LINES, conflicting_rows))
    assert target.read(LINES.name).isEmpty()
    assert target.database.table_names() == original_tables


def test_jdbc_load_deduplicates_rows_staged_by_task_retries(spark):
    target = JdbcTarget(derby(spark))
    target.reset()
    lines_df = make_table(spark, LINES, [(1, "Red"), (2, "Blue")])

    target.load(LINES, lines_df.unionByName(lines_df))
    assert_same_rows(target.read(LINES.name), lines_df)


def test_postgresql_views_match_reports_when_run_in_duckdb(sound):
    connection = duckdb.connect()
    for table in STAR_TABLES:
        connection.execute(ddl.create_table_statement(table))
        connection.register("incoming", sound[table.name].toArrow())
        connection.execute(f"INSERT INTO {table.name} FROM incoming")
    for name, query in ddl.view_queries(
        ddl.detect_dialect("jdbc:postgresql://host/star")
    ).items():
        assert_same_rows(
            connection.sql(query).fetchall(), REPORTING_VIEWS[name](StarSchema(sound))
        )


def test_jdbc_read_is_partitioned_and_pushes_down_filters(filled_database, tmp_path):
    facts_df = filled_database.read(RIDERSHIP.name)
    assert facts_df.rdd.getNumPartitions() == 3
    assert "*GreaterThan(ENTRY_EXIT_ID,9)" in get_physical_plan(
        facts_df.filter("entry_exit_id > 9")
    )

    imported_df = imports.import_where(
        filled_database, RIDERSHIP.name, "entry_exit_id > 9", str(tmp_path)
    )
    assert imported_df.count() == 2


@pytest.mark.parametrize(
    ("extract", "argument", "size"),
    [
        (imports.import_passenger_extract, 2019, 6),
        (imports.import_year_facts, 2019, 6),
        (imports.import_year_facts, 1999, 0),
        (imports.import_line_stations, "King's", 2),
        (imports.import_line_stations, "' OR ''='", 0),
    ],
)
def test_pushdown_extract_matches_spark_extract(
    filled_database, sound, tmp_path, extract, argument, size
):
    pushdown_df = extract(filled_database, argument, str(tmp_path / "pushed"))
    local_df = extract(sound, argument, str(tmp_path / "local"))

    assert pushdown_df.dtypes == local_df.dtypes
    assert pushdown_df.count() == size
    assert_same_rows(pushdown_df, local_df)


def test_incremental_loads_read_from_jdbc_source(spark, filled_database, tmp_path):
    facts_df = filled_database.read(RIDERSHIP.name)
    assert append_new_rows(facts_df, str(tmp_path / "appended"), mark=8) == 11
    assert spark.read.parquet(str(tmp_path / "appended")).count() == 3

    merged_path = str(tmp_path / "merged")
    watermark = merge_changed_rows(
        facts_df, merged_path, LOADED_AT, check_column="created_at"
    )
    assert datetime.fromisoformat(watermark) == LOADED_AT
    assert_same_rows(read_merged(spark, merged_path), facts_df)


def test_normalize_nulls_replaces_only_missing_value_markers(spark):
    rows = [("", math.nan), ("nan", 1.0), ("NaN", None), ("NA", 0.0), ("null", 0.0)]
    cleaned_df = normalize_nulls(
        report_frame(spark, rows, "text string, number double")
    )
    assert_same_rows(cleaned_df, [(None, None), (None, 1.0), (None, None), *rows[3:]])


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark):
    df = apply_defaults(
        report_frame(spark, [(None,)], "has_dlr boolean"), STATIONS, LOADED_AT
    )
    assert df.select("has_dlr", "is_active", "created_at").collect() == [
        (None, True, LOADED_AT)
    ]


def test_column_constraints_apply_to_typed_tables(spark):
    lines_df = make_table(spark, LINES, [(1, None, "#1122334"), (None, "é" * 100)])
    assert_same_rows(
        column_violations(lines_df, LINES).filter("violations > 0"),
        [
            ("line_id", "required", 1),
            ("line_name", "required", 1),
            ("line_color", "length", 1),
        ],
    )


def test_skipped_count_includes_malformed_records_but_not_headers(spark, tmp_path):
    lines = ["line_id,line_name,line_color,is_night_service", "1,Red,,t", "2,Blue", ""]
    records_df = report_frame(
        spark, enumerate(lines), "line_no bigint, csv_line string"
    )

    loaded_df, skipped_count = loading.load_csv_records(
        records_df, LINES, str(tmp_path), LOADED_AT
    )
    assert loaded_df.collect() == [(1, 1, "Red", None, True, LOADED_AT, LOADED_AT)]
    assert skipped_count == 2


def test_each_fact_is_loaded_or_rejected_exactly_once_after_rerun(
    spark, awkward_dir, tmp_path
):
    star = read_star(spark, awkward_dir)
    for _ in range(2):
        loaded_df, rejected_df = loading.load_ridership_with_rejects(
            star, str(tmp_path / "clean"), str(tmp_path / "rejects")
        )

    assert loaded_df.columns == RIDERSHIP.columns
    assert rejected_df.columns == [*RIDERSHIP.columns, "status"]
    assert rejected_df.select("status").distinct().count() == 5
    expected_df = normalize_nulls(star.ridership).distinct()
    assert_same_rows(loaded_df.unionByName(rejected_df.drop("status")), expected_df)
