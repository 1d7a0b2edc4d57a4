"""Subcommands for the batch jobs."""

import inspect
from datetime import date, datetime

from railhouse.analytics import quality
from railhouse.cli.arguments import (
    JDBC_ARGS,
    SOURCE_ARGS,
    Commands,
    argument,
    open_database,
    open_source,
)
from railhouse.jobs import (
    exports,
    imports,
    incremental,
    loading,
    reporting,
    star_build,
    upkeep,
    warehouse,
)
from railhouse.modelling.calendar import month_range
from railhouse.modelling.sheet import read_sheet
from railhouse.operators.rows import report_frame
from railhouse.plans.index import PLANS
from railhouse.schema import RIDERSHIP, STATIONS
from railhouse.sources.catalog import CatalogDatabase
from railhouse.sources.delimited import (
    ANY_LINE_END,
    CsvFolder,
    TextFormat,
    write_delimited,
)
from railhouse.sources.tables import ParquetFolder, StarSchema
from railhouse.sources.targets import CatalogTarget, JdbcTarget, LoadTarget

COMMANDS = Commands()

OUTPUT_ARG = argument(
    "output", help="the folder to write to; earlier output is replaced"
)
REJECTS_ARG = argument(
    "rejects", help="the folder for the rows that are set aside; it is replaced"
)
DATABASE = argument("database", help="the name of a database in the Spark catalog")
YEAR_ARG = argument("--year", type=int, required=True)
TABLE_FILTER_ARGS = (
    argument(
        "--tables", nargs="+", default=(), help="only these tables (default: all six)"
    ),
    argument(
        "--exclude",
        nargs="+",
        default=(),
        help="patterns of tables to skip, like 'fact_*'",
    ),
)


@COMMANDS.add(
    argument(
        "sheet",
        help="the station sheet: CSV with a header, or a path ending in .parquet",
    ),
    OUTPUT_ARG,
    argument(
        "--data-source",
        default="Official",
        help="the label to give the ridership facts",
    ),
)
def build_star(spark, args):
    """Transform the wide station sheet into six CSV tables and a data dictionary."""
    is_parquet = args.sheet.endswith(".parquet")
    sheet = (
        spark.read.parquet(args.sheet) if is_parquet else read_sheet(spark, args.sheet)
    )
    return star_build.build_star_schema(sheet, args.output, args.data_source)


@COMMANDS.add(
    *SOURCE_ARGS,
    argument(
        "target", help="catalog:DATABASE or a jdbc: URL; its six tables are recreated"
    ),
    argument("--csv", action="store_true", help="the source is a folder of CSV tables"),
)
def load_database(spark, args):
    """Load each of the six tables atomically, enforcing its constraints."""
    source = CsvFolder(spark, args.source) if args.csv else open_source(spark, args)
    if args.target == args.source:
        raise ValueError("The target is emptied first, so it cannot also be the source")
    return loading.load_delivery(spark, source, _open_target(spark, args))


def _open_target(spark, args) -> LoadTarget:
    if args.target.startswith("jdbc:"):
        return JdbcTarget(open_database(spark, args.target, args))
    return CatalogTarget(CatalogDatabase(spark, args.target.removeprefix("catalog:")))


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


@COMMANDS.add(
    argument("target", help="catalog:DATABASE or a jdbc: URL"),
    *JDBC_ARGS,
    argument(
        "--first",
        type=_parse_month,
        required=True,
        help="the first month, like 2023-01",
    ),
    argument("--last", type=_parse_month, required=True, help="the last month"),
)
def add_months(spark, args):
    """Insert missing months into the date dimension so that monthly ridership can be loaded."""
    months = month_range(spark, args.first, args.last)
    return loading.insert_missing_months(_open_target(spark, args), months)


@COMMANDS.add(
    argument(
        "delivery", help="facts with year and month: CSV, or a path ending in .parquet"
    ),
    argument("target", help="catalog:DATABASE or a jdbc: URL"),
    *JDBC_ARGS,
)
def load_monthly(spark, args):
    """Insert missing months into the date dimension, then append a batch of monthly ridership."""
    if args.delivery.endswith(".parquet"):
        monthly_facts = spark.read.parquet(args.delivery)
    else:
        monthly_facts = spark.read.options(**ANY_LINE_END.strict_options()).csv(
            args.delivery
        )
    return loading.load_monthly_ridership(_open_target(spark, args), monthly_facts)


@COMMANDS.add(*SOURCE_ARGS, OUTPUT_ARG, REJECTS_ARG)
def compact_archive(spark, args):
    """Deduplicate the arrival archive and rewrite it as a typed table partitioned by day."""
    archive = open_source(spark, args).read("arrival_archive")
    return upkeep.compact_archive(archive, args.output, args.rejects).clean


@COMMANDS.add(*SOURCE_ARGS, OUTPUT_ARG, REJECTS_ARG)
def consolidate_history(spark, args):
    """Merge overlapping and adjacent service intervals for each station and line."""
    star = StarSchema(open_source(spark, args))
    return upkeep.consolidate_service_history(star, args.output, args.rejects).clean


@COMMANDS.add(*SOURCE_ARGS, OUTPUT_ARG)
def load_ridership(spark, args):
    """Write valid ridership rows to OUTPUT/clean and rejected rows to OUTPUT/rejects."""
    star = StarSchema(open_source(spark, args))
    output = args.output
    result = loading.load_ridership_with_rejects(
        star, f"{output}/clean", f"{output}/rejects"
    )
    return result.rejected.groupBy("status").count()


@COMMANDS.add(
    *SOURCE_ARGS,
    OUTPUT_ARG,
    *TABLE_FILTER_ARGS,
    argument("--format", choices=["text", "parquet"], default="text"),
)
def import_tables(spark, args):
    """Import each table into its own folder as delimited text or Parquet."""
    import_fn = (
        imports.import_as_text if args.format == "text" else imports.import_as_parquet
    )
    tables = imports.select_tables(args.tables, args.exclude)
    return quality.id_ranges(import_fn(open_source(spark, args), args.output, tables))


@COMMANDS.add(
    *SOURCE_ARGS,
    OUTPUT_ARG,
    YEAR_ARG,
    argument(
        "--with-names", action="store_true", help="join the station names and the year"
    ),
)
def import_year(spark, args):
    """Import one year's ridership rows as delimited text."""
    import_fn = (
        imports.import_passenger_extract
        if args.with_names
        else imports.import_year_facts
    )
    return import_fn(open_source(spark, args), args.year, args.output)


@COMMANDS.add(
    *SOURCE_ARGS,
    OUTPUT_ARG,
    argument("--line", required=True, help="the line's exact name"),
)
def import_line_stations(spark, args):
    """Import a line's current and former stations as Parquet."""
    return imports.import_line_stations(
        open_source(spark, args), args.line, args.output
    )


@COMMANDS.add(
    *SOURCE_ARGS,
    OUTPUT_ARG,
    argument("--table", required=True),
    argument("--where", required=True, help="a Spark SQL condition"),
)
def import_where(spark, args):
    """Import the table rows that match a filter as delimited text."""
    return imports.import_where(
        open_source(spark, args), args.table, args.where, args.output
    )


@COMMANDS.add(
    argument("url", help="a jdbc: URL"),
    *JDBC_ARGS,
    OUTPUT_ARG,
    argument("--sql", required=True, help="a query in the database's own SQL"),
    argument(
        "--split-by", help="an integer column of the result, to read it in parallel"
    ),
)
def import_query(spark, args):
    """Run a query on the source database and import the result as delimited text."""
    database = open_database(spark, args.url, args)
    return imports.import_query(database, args.sql, args.split_by, args.output)


@COMMANDS.add(
    *SOURCE_ARGS,
    argument("target", help="the Parquet folder to append to"),
    argument("--table", default=RIDERSHIP.name),
    argument("--check-column", default=RIDERSHIP.id),
    argument(
        "--version-column",
        help="picks the newest version if the source has several per id",
    ),
    argument(
        "--mark", type=int, help="take ids above this (default: the target's highest)"
    ),
)
def append_new(spark, args):
    """Append rows with an id above the high-water mark."""
    source_df = open_source(spark, args).read(args.table)
    high_water_mark = incremental.append_new_rows(
        source_df, args.target, args.check_column, args.version_column, args.mark
    )
    return report_frame(spark, [(high_water_mark,)], "next_mark bigint")


@COMMANDS.add(
    *SOURCE_ARGS,
    argument("target", help="the folder of the table to merge into"),
    argument(
        "--mark", required=True, help="take rows whose check column is at least this"
    ),
    argument("--table", required=True),
    argument("--check-column", default="updated_at"),
    argument("--merge-key", default=RIDERSHIP.id),
    argument(
        "--start-from", help="Parquet rows to fill the target with if it is still empty"
    ),
)
def merge_changes(spark, args):
    """Upsert rows changed since the high-water mark, keeping the latest version of each key."""
    if args.start_from:
        initial_df = spark.read.parquet(args.start_from)
        incremental.create_merge_target(
            initial_df, args.target, args.merge_key, args.check_column
        )
    source_df = open_source(spark, args).read(args.table)
    high_water_mark = incremental.merge_changed_rows(
        source_df, args.target, args.mark, args.check_column, args.merge_key
    )
    return report_frame(spark, [(high_water_mark,)], "next_mark string")


@COMMANDS.add(
    argument("target", help="the folder of a table that changes are merged into")
)
def compact(spark, args):
    """Compact a merge target into one layer and list unreferenced folders that can be deleted."""
    table = incremental.open_merge_target(spark, args.target)
    table.compact()
    return report_frame(spark, zip(table.unreferenced()), "unreferenced_folder string")


@COMMANDS.add(*SOURCE_ARGS, OUTPUT_ARG, *TABLE_FILTER_ARGS)
def export_tables(spark, args):
    """Export tables to CSV with headers, and fail on a row count mismatch."""
    tables = imports.select_tables(args.tables, args.exclude)
    results = exports.export_tables(open_source(spark, args), args.output, tables)
    return exports.build_reconciliation_report(spark, results)


@COMMANDS.add(
    DATABASE,
    argument(
        "root", help="the folder that holds one folder of delimited text per table"
    ),
    argument("--no-header", action="store_true", help="the files have no header"),
    argument(
        "--null-text", default="", help="how the files write null (default: empty)"
    ),
    argument(
        "--crlf",
        action="store_true",
        help="records end in a carriage return and line feed",
    ),
)
def register_warehouse(spark, args):
    """Register six typed catalog tables over delimited files, and verify them."""
    line_end = "\r\n" if args.crlf else "\n"
    text_format = TextFormat(
        header=not args.no_header, null_text=args.null_text, line_end=line_end
    )
    return warehouse.register_warehouse(
        CatalogDatabase(spark, args.database), args.root, text_format
    )


@COMMANDS.add(
    *SOURCE_ARGS,
    DATABASE,
    OUTPUT_ARG,
    argument(
        "--mode",
        choices=list(warehouse.RefreshMode),
        default=warehouse.RefreshMode.FULL,
    ),
    argument("--clean", action="store_true", help="drop the database first"),
)
def refresh_warehouse(spark, args):
    """Export the source, register the files as tables, verify both and run the final reports."""
    source = open_source(spark, args)
    database = CatalogDatabase(spark, args.database)
    return warehouse.refresh_warehouse(
        source, database, args.output, args.mode, args.clean
    )


@COMMANDS.add(
    DATABASE, argument("--tables", nargs="+", default=[STATIONS.name, RIDERSHIP.name])
)
def convert_to_parquet(spark, args):
    """Create a Parquet copy of each selected catalog table, named <table>_parquet."""
    warehouse.convert_to_parquet(CatalogDatabase(spark, args.database), args.tables)


@COMMANDS.add(*SOURCE_ARGS, DATABASE)
def partition_by_year(spark, args):
    """Store the ridership facts as a catalog table partitioned by year."""
    star = StarSchema(open_source(spark, args))
    warehouse.partition_facts_by_year(star, CatalogDatabase(spark, args.database))


@COMMANDS.add(DATABASE, argument("table"))
def refresh_table(spark, args):
    """Discover a catalog table's new files and partitions, and compute its statistics."""
    CatalogDatabase(spark, args.database).refresh(args.table)


@COMMANDS.add(
    DATABASE, argument("--table", default=STATIONS.name, help="the station table")
)
def add_geography(spark, args):
    """Add coordinates and a zone key to the station table, and create the zone dimension."""
    warehouse.add_station_geography(CatalogDatabase(spark, args.database), args.table)


@COMMANDS.add(DATABASE)
def describe(spark, args):
    """List every column of a catalog database with its type and comment."""
    return CatalogDatabase(spark, args.database).data_dictionary()


@COMMANDS.add(
    *SOURCE_ARGS,
    argument(
        "statement", help="Spark SQL over the six tables and the four reporting views"
    ),
    argument(
        "--output",
        help="replace this folder's content with the result, as delimited text",
    ),
    argument("--separator", default=","),
    argument("--header", action="store_true"),
)
def sql(spark, args):
    """Run ad-hoc SQL on the warehouse, and print or export the result."""
    star = StarSchema(open_source(spark, args))
    warehouse.publish_tables(star)
    warehouse.publish_views(star)
    result = spark.sql(args.statement)
    if args.output:
        return write_delimited(
            result, args.output, TextFormat(args.header, args.separator)
        )
    return result


@COMMANDS.add(*SOURCE_ARGS, OUTPUT_ARG)
def analyse(spark, args):
    """Run the four ridership analyses and save three of them as Parquet."""
    saved_reports = reporting.analyse_ridership(
        StarSchema(open_source(spark, args)), args.output
    )
    return saved_reports["busiest_stations"]


@COMMANDS.add(*SOURCE_ARGS, OUTPUT_ARG)
def reports(spark, args):
    """Save the ten standard ridership, coverage and quality reports as Parquet."""
    saved_reports = reporting.save_reports(
        StarSchema(open_source(spark, args)), args.output
    )
    return quality.profile_tables(saved_reports)


@COMMANDS.add(
    argument(
        "texts",
        help="text files, or a path ending in .parquet with a column named text",
    ),
    OUTPUT_ARG,
)
def word_count(spark, args):
    """Count the words in a corpus and save the counts in descending order."""
    is_parquet = args.texts.endswith(".parquet")
    texts = (
        spark.read.parquet(args.texts) if is_parquet else spark.read.text(args.texts)
    )
    reporting.report_word_counts(
        texts if is_parquet else texts.toDF("text"), args.output
    )


@COMMANDS.add(*SOURCE_ARGS, OUTPUT_ARG, YEAR_ARG)
def forecast(spark, args):
    """Forecast a year's monthly ridership per station, and log the model and baseline errors."""
    star = StarSchema(open_source(spark, args))
    return reporting.forecast_monthly_demand(star, args.year, args.output).rows


@COMMANDS.add(
    *SOURCE_ARGS,
    OUTPUT_ARG,
    argument(
        "--train-before", type=datetime.fromisoformat, required=True, help="a UTC time"
    ),
    argument("--table", default="arrival_archive"),
)
def correct_arrivals(spark, args):
    """Train a delay model on the feed, correct later predictions, and log the held-out error."""
    archive = open_source(spark, args).read(args.table)
    return reporting.correct_arrival_times(archive, args.train_before, args.output).rows


@COMMANDS.add(
    argument("name", choices=PLANS, metavar="name", help=f"one of: {', '.join(PLANS)}"),
    *SOURCE_ARGS,
    argument("--year", type=int, help="for a query about one year"),
    argument("--station", help="the exact name, for a query about one station"),
    argument("--line", help="the exact name, for a query about one line"),
    argument("--output", help="replace this folder's content with the result"),
    argument(
        "--format", default="parquet", help="a Spark file format (default: parquet)"
    ),
    argument(
        "--order-by", help="an SQL sort order, like 'year, total_passengers DESC'"
    ),
)
def query(spark, args):
    """Run a predefined query, and print or save the result."""
    run_plan = PLANS[args.name].run
    source = open_source(spark, args)
    cli_options = {name: vars(args)[name] for name in ("year", "station", "line")}
    query_params = {
        name: value for name, value in cli_options.items() if value is not None
    }
    if unsupported := sorted(
        query_params.keys() - inspect.signature(run_plan).parameters.keys()
    ):
        raise ValueError(f"{args.name} takes no --{unsupported[0]}")
    result = run_plan(
        spark,
        source.path if isinstance(source, ParquetFolder) else source,
        **query_params,
    )
    if args.order_by:
        result = spark.sql(
            f"SELECT * FROM {{result}} ORDER BY {args.order_by}", result=result
        )
    return (
        exports.save_result(result, args.output, args.format) if args.output else result
    )
