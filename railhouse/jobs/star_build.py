"""Job that builds six star schema CSV tables and a data dictionary from the station sheet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railhouse.analytics.quality import profile_tables
from railhouse.jobs.concurrency import for_each_concurrently
from railhouse.modelling.sheet import SheetModel
from railhouse.operators.rows import report_frame
from railhouse.schema import STAR_TABLES
from railhouse.sources.catalog import DICTIONARY_SCHEMA
from railhouse.sources.delimited import write_delimited


def build_star_schema(
    sheet_df: DataFrame, output_path: str, data_source: str = "Official"
) -> DataFrame:
    """Overwrite ``<output_path>/<table>`` for each table and write the data dictionary.

    Returns each table's ``record_count`` and ``max_id``, read back from the output. The two are
    equal because ids are contiguous. A year column outside the date dimension's range raises an
    error before anything is written.
    """
    model = SheetModel(sheet_df, data_source)
    written_dfs = for_each_concurrently(
        {table.name: model.read(table.name) for table in STAR_TABLES},
        lambda name, df: write_delimited(df, f"{output_path}/{name}"),
    )
    column_metadata = [
        (
            table.name,
            f.name,
            position,
            f.type,
            f.comment,
            f.required,
            f.parent and f.parent.name,
        )
        for table in STAR_TABLES
        for position, f in enumerate(table.data_fields, start=1)
    ]
    schema = f"{DICTIONARY_SCHEMA}, required boolean, parent_table string"
    dictionary_df = report_frame(sheet_df.sparkSession, column_metadata, schema)
    write_delimited(dictionary_df.coalesce(1), f"{output_path}/data_dictionary")
    return profile_tables(
        written_dfs, lambda df: [F.max(df.columns[0]).alias("max_id")]
    )
