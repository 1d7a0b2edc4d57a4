"""Tests for building the star schema from the station sheet."""

import math
from datetime import date

import pytest

from railhouse.analytics.ridership import top_stations_in_year
from railhouse.jobs.star_build import build_star_schema
from railhouse.jobs.warehouse import register_text_tables
from railhouse.modelling.calendar import add_month_periods, build_dates
from railhouse.modelling.constraints import foreign_key_violations
from railhouse.modelling.sheet import SERVICE_COLUMNS, SheetModel, read_sheet
from railhouse.operators.rows import report_frame
from railhouse.plans.modelling import sheet_to_busiest_stations
from railhouse.sources.catalog import scratch_database
from railhouse.sources.delimited import read_with_inferred_schema
from railhouse.sources.tables import StarSchema, read_table
from tests.support import assert_same_rows, get_physical_plan

SHEET_TYPES = {
    "source_row": "bigint",
    "nlc": "double",
    **dict.fromkeys(
        ["station", "network", "line_list", *SERVICE_COLUMNS.values()], "string"
    ),
    "en_ex_2007": "double",
    "en_ex_2019": "double",
}

SHEET_CSV = (
    "NLC,Station,NETWORK,LINES,London Underground,Elizabeth Line,London Overground,DLR,"
    "Night Tube?,En/Ex 2018,En/Ex 2019\r\n"
    '501,"Zed, ""Upper""",City Underground,"Circle, DLR",Yes,No,,Yes,yes,10,21.5\r\n'
    ",Abbey,,,No,No,No,No,No,,4\r\n"
)


def make_sheet_model(spark, *rows: dict, **model_kwargs) -> SheetModel:
    numbered_rows = [{"source_row": 10 * i, **row} for i, row in enumerate(rows)]
    data = [[row.get(name) for name in SHEET_TYPES] for row in reversed(numbered_rows)]
    schema = ", ".join(f"{name} {dtype}" for name, dtype in SHEET_TYPES.items())
    return SheetModel(report_frame(spark, data, schema), **model_kwargs)


def test_line_lists_keep_empty_and_duplicate_items(spark):
    line_lists = ["District, DLR", None, "A,", "\tA", "A,A"]
    model = make_sheet_model(spark, *({"line_list": text} for text in line_lists))

    expected_lines = [(1, ""), (2, "A"), (3, "DLR"), (4, "District")]
    assert_same_rows(model.lines.select("line_id", "line_name"), expected_lines)
    links = [(1, 4), (1, 3), (3, 2), (3, 1), (4, 2), (5, 2), (5, 2)]
    assert_same_rows(
        model.station_lines,
        [
            (n, s, line, s != 4, date(2017, 1, 1), None)
            for n, (s, line) in enumerate(links, 1)
        ],
    )


def test_line_color_uses_first_matching_rule(spark):
    row = {"line_list": "Victoria Central,Night central"}
    assert_same_rows(
        make_sheet_model(spark, row).lines,
        [
            (1, "Night central", "#Gray", True),
            (2, "Victoria Central", "#E32017", False),
        ],
    )
    custom_model = make_sheet_model(
        spark, row, line_colors={"Night": "#000001"}, other_line_color="#FFFFFF"
    )
    assert_same_rows(
        custom_model.lines.select("line_color"), [("#000001",), ("#FFFFFF",)]
    )


def test_service_flag_requires_exact_yes(spark):
    model = make_sheet_model(
        spark, *({"dlr": text} for text in ["Yes", "yes", "Y", "", None])
    )
    flags_df = model.stations.select("station_id", "has_dlr")
    assert_same_rows(
        flags_df, [(station_id, station_id == 1) for station_id in range(1, 6)]
    )


def test_fact_table_keeps_only_finite_positive_values(spark):
    pairs = [(101.0, 0.5), (0.0, -4.0), (math.nan, math.inf), (None, 7.9)]
    model = make_sheet_model(
        spark, *({"en_ex_2007": a, "en_ex_2019": b} for a, b in pairs)
    )
    assert_same_rows(
        model.ridership.drop("record_type", "data_source"),
        [(1, 1, 1, 101, 50, 50), (2, 1, 13, 0, 0, 0), (3, 4, 13, 7, 3, 3)],
    )


def test_year_outside_date_dimension_raises(spark):
    with pytest.raises(ValueError, match="en_ex_2019"):
        make_sheet_model(spark, {}, years=range(2007, 2019))


def test_csv_sheet_maps_columns_by_header_and_preserves_row_order(spark, tmp_path):
    (tmp_path / "sheet.csv").write_bytes(SHEET_CSV.encode())
    model = SheetModel(read_sheet(spark, str(tmp_path / "sheet.csv")))

    assert_same_rows(
        model.stations,
        [
            (1, "501.0", 'Zed, "Upper"', 1, True, False, False, True, False, True),
            (2, None, "Abbey", None, False, False, False, False, False, True),
        ],
    )
    facts_df = model.ridership.select(
        "entry_exit_id", "station_id", "date_id", "total_entry_exit"
    )
    assert_same_rows(facts_df, [(1, 1, 12, 10), (2, 1, 13, 21), (3, 2, 13, 4)])


@pytest.mark.parametrize(
    "separator", [" ", "\n"], ids=["split among tasks", "line breaks"]
)
def test_large_sheet_is_parsed_once_and_preserves_row_order(spark, tmp_path, separator):
    names = [f"Halt{separator}{i}" for i in range(500)]
    records = "".join(f'"{name}",7\n' for name in names)
    (tmp_path / "sheet.csv").write_text(f"Station,En/Ex 2019\n{records}")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    sheet_df = read_sheet(session, str(tmp_path / "sheet.csv"))

    assert [row[:2] for row in sheet_df.orderBy("source_row").collect()] == [
        (n, 7) for n in names
    ]
    assert "csv" not in get_physical_plan(sheet_df)
    assert (len(sheet_df.inputFiles()) > 1) == (separator == " ")


def test_busiest_stations_uses_single_scan_of_two_columns(spark, sample_dir):
    plan = get_physical_plan(sheet_to_busiest_stations(spark, sample_dir))
    assert (
        plan.count("FileScan") == 1
        and "struct<station:string,en_ex_2019:double>" in plan
    )
    assert "Window" not in plan and "Join" not in plan


def test_multi_file_sheet_requires_source_row_column(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(SHEET_CSV)
    with pytest.raises(ValueError, match="source_row"):
        read_sheet(spark, str(tmp_path))


def test_build_writes_valid_star_schema_and_overwrites_output(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "dim_lines").mkdir()
    (tmp_path / "dim_lines" / "earlier.csv").write_text("line_id\n99\n")
    summary_df = build_star_schema(
        read_table(spark, awkward_dir, "station_sheet"), str(tmp_path)
    )
    database = scratch_database(spark)
    register_text_tables(database, str(tmp_path))

    assert all(row.record_count == row.max_id for row in summary_df.collect())
    assert (
        foreign_key_violations(StarSchema(database)).filter("violations > 0").isEmpty()
    )
    busiest_df = top_stations_in_year(StarSchema(database))
    assert_same_rows(busiest_df, sheet_to_busiest_stations(spark, awkward_dir))
    assert (
        read_with_inferred_schema(spark, str(tmp_path / "data_dictionary")).count()
        == 39
    )


def test_add_month_periods_is_idempotent_and_continues_id_sequence(spark):
    month_range = date(2023, 12, 1), date(2024, 2, 1)
    dates_df = add_month_periods(build_dates(spark, range(2023, 2024)), *month_range)

    assert_same_rows(
        dates_df,
        [
            (
                1,
                2023,
                None,
                None,
                True,
                "2023 Annual",
                date(2023, 1, 1),
                date(2023, 12, 31),
            ),
            (
                2,
                2023,
                4,
                12,
                False,
                "2023-12 December",
                date(2023, 12, 1),
                date(2023, 12, 31),
            ),
            (
                3,
                2024,
                1,
                1,
                False,
                "2024-01 January",
                date(2024, 1, 1),
                date(2024, 1, 31),
            ),
            (
                4,
                2024,
                1,
                2,
                False,
                "2024-02 February",
                date(2024, 2, 1),
                date(2024, 2, 29),
            ),
        ],
    )
    assert_same_rows(add_month_periods(dates_df, *month_range), dates_df)
