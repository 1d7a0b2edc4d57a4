"""Tests for tables, views and maintenance in the Spark catalog."""

import os

import pytest

from railhouse.jobs import warehouse
from railhouse.jobs.exports import RowCountMismatchError
from railhouse.jobs.warehouse import RefreshMode
from railhouse.plans.warehouse import REFRESH_WAREHOUSE_END_TO_END_SQL, data_dictionary
from railhouse.schema import LINES, STAR_TABLES, STATIONS
from railhouse.sources.catalog import scratch_database
from railhouse.sources.delimited import TextFormat
from railhouse.sources.tables import ParquetFolder, read_star, read_table, write_parquet
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_source,
    make_star,
    datetime_from_seconds,
    get_physical_plan,
)


@pytest.fixture
def database(spark):
    db = scratch_database(spark)
    db.create()
    return db


@pytest.mark.parametrize(
    ("header", "line_end"), [(True, "\n"), (False, "\n"), (True, "\r\n")]
)
def test_text_table_applies_schema_and_preserves_source_files(
    database, tmp_path, header, line_end
):
    records = ['1,"Red,\nEast",nan,t,,1970-01-01 00:00:01', "2,Blue,,False,,"]
    csv_bytes = line_end.join([",".join(LINES.columns)] * header + records).encode()
    (tmp_path / "lines.csv").write_bytes(csv_bytes)
    for _ in range(2):
        database.create_text_table(
            LINES, str(tmp_path), TextFormat(header, line_end=line_end)
        )

    lines_df = database.read(LINES.name)
    assert lines_df.dtypes == [(field.name, field.type) for field in LINES.fields]
    assert_same_rows(
        lines_df.drop("created_at"),
        [
            (1, "Red,\nEast", "nan", True, datetime_from_seconds(1)),
            (2, "Blue", None, False, None),
        ],
    )
    assert database.data_dictionary().filter("column_comment IS NULL").isEmpty()
    database.drop()
    assert (tmp_path / "lines.csv").read_bytes() == csv_bytes


def test_table_location_may_be_relative_but_must_exist(database, tmp_path):
    (tmp_path / "lines.csv").write_text("1,Red,,t,,\n")
    database.create_text_table(
        LINES, os.path.relpath(tmp_path), TextFormat(header=False)
    )
    assert database.read(LINES.name).count() == 1

    with pytest.raises(FileNotFoundError, match="absent"):
        database.create_text_table(LINES, str(tmp_path / "absent"), TextFormat())
    assert database.read(LINES.name).count() == 1


def test_refresh_discovers_new_text_table_files(database, tmp_path):
    (tmp_path / "first.csv").write_text("1,Red,,t,,\n")
    database.create_text_table(LINES, str(tmp_path), TextFormat(header=False))
    assert database.read(LINES.name).count() == 1

    (tmp_path / "second.csv").write_text("2,Blue,,f,,\n")
    database.refresh(LINES.name)
    assert database.read(LINES.name).count() == 2


def test_refresh_discovers_new_partitions_and_computes_statistics(spark, database):
    database.save("counts", spark.range(2).selectExpr("id", "2020 AS year"), ["year"])
    spark.range(3).write.parquet(f"{database.location}/counts/year=2021")
    assert database.read("counts").count() == 2

    for _ in range(2):
        database.refresh("counts")
        assert database.read("counts").count() == 5
    details_df = spark.sql(f"DESCRIBE EXTENDED {database.qualified('counts')}")
    assert "5 rows" in details_df.filter("col_name = 'Statistics'").first().data_type


def test_data_dictionary_describes_all_input_columns(spark, sample_dir):
    dictionary_df = data_dictionary(spark, sample_dir)
    expected = [
        (table.name, name, position, dtype)
        for table in STAR_TABLES
        for position, (name, dtype) in enumerate(
            read_table(spark, sample_dir, table.name).dtypes, 1
        )
    ]
    assert_same_rows(dictionary_df.drop("column_comment"), expected)
    assert all(row.column_comment for row in dictionary_df.collect())


def test_year_filter_prunes_to_one_partition(spark, database, sample_dir):
    facts_df = warehouse.partition_facts_by_year(read_star(spark, sample_dir), database)
    assert "InMemoryFileIndex(1 paths)" in get_physical_plan(
        facts_df.filter("year = 2019")
    )
    partitions_df = spark.sql(
        f"SHOW PARTITIONS {database.qualified('fact_passenger_by_year')}"
    )
    assert partitions_df.count() == facts_df.select("year").distinct().count()


def test_geography_columns_are_added_without_rewrite_and_accept_inserts(
    spark, database, sample_dir
):
    database.save(STATIONS.name, read_table(spark, sample_dir, STATIONS.name))
    original_files = database.read(STATIONS.name).inputFiles()
    for _ in range(2):
        warehouse.add_station_geography(database)
    assert database.read(STATIONS.name).inputFiles() == original_files

    spark.sql(
        f"INSERT INTO {database.name}.dim_stations (station_id, zone_id) VALUES (-1, 3)"
    )
    with_zone_df = database.read(STATIONS.name).filter("zone_id IS NOT NULL")
    assert with_zone_df.select("station_id", "zone_id").collect() == [(-1, 3)]
    assert database.read("dim_zones").columns == [
        "zone_id",
        "zone_number",
        "zone_description",
    ]
    assert database.read("dim_zones").isEmpty()


def test_republishing_replaces_views(spark, sample_dir):
    warehouse.publish_views(read_star(spark, sample_dir))
    assert not any(spark.table(name).isEmpty() for name in warehouse.REPORTING_VIEWS)
    warehouse.publish_views(make_star(spark))
    assert all(spark.table(name).isEmpty() for name in warehouse.REPORTING_VIEWS)


def test_stages_run_independently_and_clean_refresh_rebuilds_warehouse(
    spark, database, sample_dir, tmp_path
):
    def refresh(mode, clean=False):
        source = ParquetFolder(spark, sample_dir)
        return warehouse.refresh_warehouse(source, database, str(tmp_path), mode, clean)

    assert refresh(RefreshMode.EXPORT).filter("matches").count() == 6
    assert not database.has_table(STATIONS.name)
    assert refresh(RefreshMode.REGISTER).count() == 6
    assert_matches_sql(
        refresh(RefreshMode.VERIFY), REFRESH_WAREHOUSE_END_TO_END_SQL, sample_dir
    )

    (tmp_path / "dim_lines" / "stray.csv").write_text(
        ",".join(LINES.columns) + "\n99,Stray,,,,\n"
    )
    database.save("leftover", spark.range(1))
    with pytest.raises(RowCountMismatchError, match="dim_lines"):
        refresh(RefreshMode.VERIFY)
    with pytest.raises(ValueError, match="full run"):
        refresh(RefreshMode.VERIFY, clean=True)

    reports_df = refresh(RefreshMode.FULL, clean=True)
    assert_matches_sql(reports_df, REFRESH_WAREHOUSE_END_TO_END_SQL, sample_dir)
    assert not database.has_table("leftover")


def test_refresh_creates_six_external_tables_and_supports_adding_geography(
    spark, database, tmp_path
):
    source = make_source(spark, stations=[(1, None, "Ash", None, True)])
    warehouse.refresh_warehouse(source, database, str(tmp_path))
    table_types = [
        t.tableType
        for t in spark.catalog.listTables(database.name)
        if not t.isTemporary
    ]
    assert table_types == ["EXTERNAL"] * 6

    warehouse.add_station_geography(database)
    station = database.read(STATIONS.name).first()
    assert (station.has_london_underground, station.latitude) == (True, None)


def test_raw_table_for_abbreviated_booleans_is_hidden_and_supports_new_columns(
    database, tmp_path
):
    (tmp_path / "stations.csv").write_text("1,,Ash,,t,f,f,f,f,t,,\n")
    database.create_text_table(STATIONS, str(tmp_path), TextFormat(header=False))
    warehouse.add_station_geography(database)

    station = database.read(STATIONS.name).first()
    assert (station.has_london_underground, station.zone_id) == (True, None)
    documented_tables = {row.table_name for row in database.data_dictionary().collect()}
    assert documented_tables == {STATIONS.name, "dim_zones"}


def test_register_rejects_incomplete_export(spark, database, tmp_path):
    source = make_source(spark)
    warehouse.refresh_warehouse(source, database, str(tmp_path), RefreshMode.EXPORT)
    del source[STATIONS.name]
    with pytest.raises(KeyError):
        warehouse.refresh_warehouse(source, database, str(tmp_path), clean=True)
    with pytest.raises(RuntimeError, match="did not finish"):
        warehouse.register_warehouse(database, str(tmp_path))


def test_data_dictionary_reflects_actual_input_schema(spark, tmp_path):
    tables = make_source(spark)
    tables[LINES.name] = tables[LINES.name].selectExpr(
        "int(line_id) AS line_id", "1.5D AS Km"
    )
    for name, df in tables.items():
        write_parquet(df, f"{tmp_path}/{name}.parquet")

    line_columns_df = data_dictionary(spark, str(tmp_path)).filter(
        f"table_name = '{LINES.name}'"
    )
    assert [row[1:4] for row in line_columns_df.collect()] == [
        ("line_id", 1, "int"),
        ("km", 2, "double"),
    ]
