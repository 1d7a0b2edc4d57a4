"""Reporting jobs for warehouse tables and text documents."""

from pyspark.sql import DataFrame, SparkSession

from railhouse.analytics import words
from railhouse.jobs import reporting
from railhouse.jobs.warehouse import register_parquet_tables
from railhouse.plans.defaults import LATEST_YEAR, SEARCH_TEXTS
from railhouse.plans.ridership import STATION_PERFORMANCE_SQL
from railhouse.plans.shared_sql import FACTS, LINKS, PASSENGERS, percent_sql
from railhouse.scratch import scratch_folder
from railhouse.sources.catalog import scratch_database
from railhouse.sources.tables import ParquetFolder, StarSchema, read_star, read_table


def ridership_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the four ridership analyses of the catalog tables and return station performance."""
    database = scratch_database(spark)
    register_parquet_tables(database, ParquetFolder(spark, data_dir))
    reports = reporting.analyse_ridership(
        StarSchema(database), scratch_folder(spark, "analysis")
    )
    return reports["station_performance"]


RIDERSHIP_ANALYSIS_SQL = STATION_PERFORMANCE_SQL


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the ten standard reports and return their union."""
    reports = reporting.save_reports(
        read_star(spark, data_dir), scratch_folder(spark, "reports")
    )
    return reporting.union_reports(reports)


def run_chosen_reports(
    spark: SparkSession, data_dir: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Drill down from a year's top ten stations to the lowest-ranked one, then to its line."""
    return reporting.drill_down(read_star(spark, data_dir), year)


RUN_CHOSEN_REPORTS_SQL = f"""
    WITH top AS (
        SELECT station_name, {PASSENGERS} AS passengers FROM {FACTS} WHERE year = {LATEST_YEAR}
        GROUP BY ALL ORDER BY 2 DESC NULLS LAST, 1 LIMIT 10
    ), station AS (
        SELECT station_name FROM top ORDER BY passengers NULLS FIRST, station_name DESC LIMIT 1
    ), line AS (
        SELECT arg_max(line_name, line_id) FROM {LINKS} WHERE station_name IN (FROM station)
    ), history AS (
        SELECT station_name, station_id, entry_exit_id, year, total_entry_exit AS passengers,
               lag(total_entry_exit) OVER (PARTITION BY station_id ORDER BY year, entry_exit_id)
                   AS prev_year
        FROM {FACTS} WHERE station_name IN (FROM station)
    )
    SELECT 'station_history' AS report, station_name AS chosen, *,
           {percent_sql("passengers - prev_year", "prev_year")} AS growth_pct
    FROM history
    UNION ALL BY NAME SELECT 'top_stations_in_year' AS report, '{LATEST_YEAR}' AS chosen, * FROM top
    UNION ALL BY NAME SELECT 'stations_on_line' AS report, line_name AS chosen, station_name
    FROM {LINKS} WHERE line_name IN (FROM line)"""


def word_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word in the documents and save the counts as a sorted report."""
    documents_df = read_table(spark, data_dir, "documents")
    return reporting.report_word_counts(documents_df, scratch_folder(spark, "words"))


WORD_COUNT_REPORT_SQL = """
    SELECT word, count(*) AS word_count
    FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents) GROUP BY word"""


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corpus word totals, the most frequent word and match counts for two search terms."""
    word_counts_df = words.count_words(read_table(spark, data_dir, "documents"))
    return words.summarize_corpus(word_counts_df, SEARCH_TEXTS)


CORPUS_SUMMARY_SQL = f"""
    WITH counts AS ({WORD_COUNT_REPORT_SQL})
    SELECT needle,
           (SELECT coalesce(sum(word_count), 0)::BIGINT FROM counts WHERE contains(word, needle))
               AS mentions,
           (SELECT coalesce(sum(word_count), 0)::BIGINT FROM counts) AS total_words,
           (SELECT count(*) FROM counts) AS unique_words,
           (SELECT word FROM counts ORDER BY word_count DESC, word LIMIT 1) AS top_word,
           (SELECT max(word_count) FROM counts) AS top_count
    FROM unnest({list(SEARCH_TEXTS)}) AS needles(needle)"""
