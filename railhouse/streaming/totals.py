"""Yearly ridership totals, maintained incrementally as facts are inserted and updated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railhouse.analytics.facts import ANNUAL_PERIODS
from railhouse.operators.joins import skew_join
from railhouse.operators.numbering import search_sorted, sample_split_points
from railhouse.operators.rows import cached
from railhouse.scratch import unique_name
from railhouse.sources.filesystem import Journal
from railhouse.sources.tables import StarSchema
from railhouse.sources.versioned import BatchId, MergeRule, VersionedTable
from railhouse.streaming.runner import Run, observe_row_counts

_ID_COLUMN = "entry_exit_id"
_FACT_COLUMNS = [_ID_COLUMN, "date_id", "total_entry_exit"]
_INITIAL_BATCH_ID = BatchId("starting facts", 0)
_LATEST_VERSION_RULE = MergeRule.newest([_ID_COLUMN], ["updated_at"])


def track_yearly_totals(
    changes: DataFrame, star: StarSchema, path: str, run: Run
) -> StreamingQuery:
    """Maintain the count and sum of annual facts per year, initialized from the warehouse.

    The change with the latest ``updated_at`` is a fact's current version, regardless of arrival
    order. Each batch retracts the previous versions of its facts and adds the current ones. The
    warehouse's facts are read only on the first run; after that, each batch reads just the affected
    id ranges.
    """
    years_df = star.dates.filter(ANNUAL_PERIODS).select("date_id", "year")
    fact_versions = FactVersions(star.ridership, f"{path}/_facts")
    initial_df = _compute_contributions(fact_versions.starting, years_df, sign=1)
    totals_table = VersionedTable(
        changes.sparkSession, path, _YEARLY_TOTALS_RULE
    ).create(initial_df.schema)
    totals_table.merge(initial_df, _INITIAL_BATCH_ID)

    def apply_changes(batch_df: DataFrame, batch: BatchId) -> None:
        with cached(fact_versions.current(batch_df)) as before_df:
            after_df = _LATEST_VERSION_RULE.combine(before_df.unionByName(batch_df))
            deltas_df = _compute_contributions(after_df, years_df, 1).unionByName(
                _compute_contributions(before_df, years_df, -1)
            )
            # Commit the totals first: a replay cannot recompute the deltas once the versions change.
            totals_table.merge(deltas_df, batch)
        fact_versions.correct(batch_df, batch)

    updates_df = (
        observe_row_counts(changes)
        .filter("updated_at IS NOT NULL")
        .select(*_FACT_COLUMNS, "updated_at")
    )
    return run.for_each_batch(updates_df, apply_changes)


def read_yearly_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read the totals maintained by ``track_yearly_totals``."""
    totals_df = (
        VersionedTable(spark, path, _YEARLY_TOTALS_RULE).read().filter("fact_count > 0")
    )
    total_expr = "if(measured > 0, passengers, NULL) AS total_passengers"
    return totals_df.selectExpr("year", "fact_count", total_expr)


class FactVersions:
    """Fact versions, range-partitioned by id for efficient selective lookups.

    The initial snapshot is written once, with one partition per range. Corrections are sorted by id.
    """

    def __init__(self, facts: DataFrame, path: str):
        spark = facts.sparkSession
        journal = Journal(facts.sparkSession, f"{path}/_journal")
        layout = journal.latest or {
            "copy": unique_name("copy"),
            "points": sample_split_points(facts, _ID_COLUMN),
        }
        self._range = search_sorted(layout["points"], _ID_COLUMN).alias("id_range")

        null_updated_at = F.lit(None).cast("timestamp_ntz").alias("updated_at")
        snapshot_df = facts.select(
            *_FACT_COLUMNS, null_updated_at, self._range
        ).distinct()
        snapshot_path = f"{path}/{layout['copy']}"
        if not journal.latest:
            sorted_df = snapshot_df.hint("rebalance", "id_range").sortWithinPartitions(
                "id_range", _ID_COLUMN
            )
            sorted_df.write.parquet(snapshot_path, partitionBy="id_range")
            journal.add(layout)
        self.starting = spark.read.schema(snapshot_df.schema).parquet(snapshot_path)
        self._corrected = VersionedTable(
            spark, f"{path}/corrected", _LATEST_VERSION_RULE, sorted_by=[_ID_COLUMN]
        )
        self._corrected.create(snapshot_df.schema)

    def current(self, changes: DataFrame) -> DataFrame:
        """Return the latest stored version of each fact in ``changes``."""
        id_ranges = [
            row.id_range for row in changes.select(self._range).distinct().collect()
        ]
        # New facts all fall in the last range, so also filter on min/max id to skip its older files.
        id_bounds = changes.agg(F.min(_ID_COLUMN), F.max(_ID_COLUMN)).first()
        candidates_df = self.starting.unionByName(
            self._corrected.read_uncombined()
        ).filter(
            F.col("id_range").isin(id_ranges) & F.col(_ID_COLUMN).between(*id_bounds)
        )
        history_df = skew_join(
            candidates_df,
            changes.select(_ID_COLUMN).distinct(),
            _ID_COLUMN,
            "left_semi",
        )
        return _LATEST_VERSION_RULE.combine(history_df.drop("id_range"))

    def correct(self, changes: DataFrame, batch: BatchId) -> None:
        self._corrected.merge(changes.select("*", self._range), batch)


def _compute_contributions(facts: DataFrame, years: DataFrame, sign: int) -> DataFrame:
    """Compute each fact's signed contribution to its year's totals.

    ``measured`` counts non-null totals, so that a sum reverts to null once all are retracted.
    """
    return facts.join(years, "date_id").selectExpr(
        "year",
        f"{sign}L AS fact_count",
        f"if(total_entry_exit IS NULL, 0L, {sign}L) AS measured",
        f"{sign}L * total_entry_exit AS passengers",
    )


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in ("fact_count", "measured", "passengers")
    )
    return contributions.groupBy("year").agg(*sum_exprs)


_YEARLY_TOTALS_RULE = MergeRule(["year"], _sum_contributions)
