"""End-to-end tests that chain CLI subcommands the way an operator would run them."""

import shlex

import pytest

from railhouse import cli
from railhouse.cli.arguments import open_source, open_topic
from railhouse.scratch import unique_name
from railhouse.sources.database import JdbcDatabase
from railhouse.streaming.topics import KafkaTopic
from tests.support import make_source


@pytest.fixture
def run(spark, sample_dir, tmp_path):
    """Return a CLI runner that replaces {data}, {out} and {db} with this test's values."""
    placeholders = {"data": sample_dir, "out": tmp_path, "db": unique_name("cli")}
    return lambda line: cli.run(
        spark, [arg.format(**placeholders) for arg in shlex.split(line)]
    )


def test_station_sheet_round_trips_through_database_to_files(run):
    derby_url = "jdbc:derby:memory:{db}"
    assert run("build-star {data}/station_sheet.parquet {out}/star").count() == 6
    load_report = run(f"load-database --csv {{out}}/star {derby_url}")
    assert load_report.filter("table_name = 'dim_date'").first().loaded_rows == 15

    import_report = run(f"import-tables {derby_url} {{out}}/text --tables dim_date")
    assert import_report.collect() == [("dim_date", 15, 15, 1, 15)]
    query_args = (
        "--sql 'SELECT date_id FROM dim_date WHERE date_id > 5' --split-by date_id"
    )
    assert run(f"import-query {derby_url} {{out}}/late {query_args}").count() == 10
    added_row = run(f"add-months {derby_url} --first 2022-01 --last 2022-01").first()
    assert (added_row.date_id, added_row.period_label) == (16, "2022-01 January")
    assert (
        run(f"query add_month_periods {derby_url}").filter("date_id = 16").first().month
        == 1
    )


def test_builds_and_maintains_warehouse(run, tmp_path):
    assert not run("refresh-warehouse {data} {db} {out}/csv --clean").isEmpty()
    assert run("register-warehouse {db} {out}/csv").count() == 6
    run("convert-to-parquet {db}")
    run("partition-by-year catalog:{db} {db}")
    run("refresh-table {db} fact_passenger_by_year")
    run("add-geography {db} --table dim_stations_parquet")
    run("add-geography {db}")
    for num_added in (2, 0):
        assert (
            run("add-months catalog:{db} --first 2022-11 --last 2023-02").count()
            == num_added
        )
    (tmp_path / "may.csv").write_text(
        "entry_exit_id,station_id,year,month\n-1,7,2022,5\n"
    )
    assert run("load-monthly {out}/may.csv catalog:{db}").first().entry_exit_id == -1

    assert run("describe {db}").filter("column_name = 'latitude'").count() == 2
    assert dict(run("query table_row_counts catalog:{db}").collect())["dim_date"] == 65
    assert run("analyse catalog:{db} {out}/analysis").count() == 10


@pytest.mark.parametrize(
    "line",
    [
        "import-tables {data} {out} --format parquet --exclude 'fact_*'",
        "import-year {data} {out} --year 2019 --with-names",
        "import-line-stations {data} {out} --line 'Orrenvale Trunk'",
        "import-where {data} {out} --table dim_date --where is_annual",
        "export-tables {data} {out} --tables dim_lines",
        "load-ridership {data} {out}",
        "append-new {data} {out} --table ridership_changes --version-column updated_at",
        "merge-changes {data} {out} --table ridership_changes --mark 2026-05-30"
        " --start-from {data}/fact_passenger_entry_exit.parquet",
        "sql {data} 'FROM vw_line_stats JOIN dim_lines USING (line_name) SELECT line_id, line_name'"
        " --output {out} --separator | --header",
        "reports {data} {out}",
        "compact-archive {data} {out}/table {out}/rejects",
        "consolidate-history {data} {out}/table {out}/rejects",
        "forecast {data} {out} --year 2022",
        "correct-arrivals {data} {out} --train-before 2026-06-11",
        "query yearly_totals {data} --output {out} --format json",
    ],
    ids=lambda line: line.split()[0],
)
def test_batch_command_writes_output_and_returns_rows(run, tmp_path, line):
    assert not run(line).isEmpty()
    assert any(tmp_path.iterdir())


def test_query_supports_order_by(run):
    years = [
        row.year
        for row in run("query yearly_totals {data} --order-by 'year DESC'").collect()
    ]
    assert years == list(range(2021, 2006, -1))


def test_query_accepts_year_station_or_line_filter(run, spark, tmp_path):
    tables = make_source(
        spark,
        stations=[(1, None, "Ash")],
        lines=[(1, "Red")],
        station_lines=[(1, 1, 1)],
        dates=[(1, 2011)],
        ridership=[(1, 1, 1, 70)],
    )
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    assert run("query top_stations_in_year {out} --year 2011").collect() == [
        ("Ash", 70)
    ]
    assert run("query station_history {out} --station Ash").count() == 1
    assert run("query stations_on_line {out} --line Red").collect() == [("Ash",)]
    with pytest.raises(ValueError, match="takes no --line"):
        run("query yearly_totals {out} --line Red")


def test_word_count_reads_plain_text_files(run, spark, tmp_path):
    (tmp_path / "notice.txt").write_text("mind the gap\nmind the doors\n")
    run("word-count {out}/notice.txt {out}/words")
    assert (
        dict(spark.read.parquet(str(tmp_path / "words" / "counts")).collect())["mind"]
        == 2
    )


def test_every_consumer_reads_all_published_messages(run):
    publish_report = run(
        "publish {data}/arrival_snapshots.parquet {out}/topic --checkpoint {out}/p --raw"
    )
    commands = [
        "archive {out}/topic {out}/archive",
        "upsert {out}/topic {out}/keyed --by direction",
        "split-messages {out}/topic {out}/good {out}/bad",
        "monitor departure-boards {out}/topic {out}/boards",
        "unlisted-stops {out}/topic {data} {out}/unlisted",
    ]
    for i, command in enumerate(commands):
        assert (
            run(f"{command} --checkpoint {{out}}/{i}").collect()
            == publish_report.collect()
        )
    assert run("scan {out}/keyed --limit 2").count() == 2
    assert not run("show-monitor departure-boards {out}/boards").isEmpty()
    assert not run("query line_headways {out} --archive {out}/archive").isEmpty()


@pytest.mark.parametrize(
    "line",
    [
        "archive-calls {data}/arrival_messages.parquet {out}/archive",
        "live {data}/arrival_snapshots.parquet {out}/topic {out}/table",
        "yearly-totals {data}/ridership_changes.parquet {data} {out}/table",
    ],
    ids=lambda line: line.split()[0],
)
def test_streaming_command_returns_output_table(run, line):
    assert not run(line + " --checkpoint {out}/checkpoint").isEmpty()


def test_reads_connection_settings_from_cli_args_and_properties_file(spark, tmp_path):
    # Dummy credentials for testing only.
    (tmp_path / "jdbc").write_text("# warehouse\nuser = reader\npassword=not=real\n\n")
    args = cli.build_parser().parse_args(
        "unlisted-stops kafka://a.invalid:1,b.invalid:2/arrivals jdbc:none table --checkpoint c"
        f" --start latest --connections 9 --jdbc-properties {tmp_path}/jdbc".split()
    )

    database = open_source(spark, args)
    credentials = {"user": "reader", "password": "not=real"}
    assert database == JdbcDatabase(spark, "jdbc:none", credentials, connections=9)
    assert "not=real" not in repr(database)
    assert open_topic(args) == KafkaTopic(
        "a.invalid:1,b.invalid:2", "arrivals", "latest"
    )
