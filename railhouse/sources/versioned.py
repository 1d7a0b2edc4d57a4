"""Upserts on plain Parquet, which has no ``MERGE`` and cannot be overwritten while it is read.

Each merge writes a new layer, then commits a journal entry listing the table's layers. Readers see
the previous version until that entry exists. The table is merge-on-read: an upsert neither reads
nor rewrites existing rows, and rows that share a key across layers are merged at read time. Layers
of similar size are periodically compacted.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railhouse.operators.joins import skew_join
from railhouse.operators.rows import latest_per_key
from railhouse.scratch import unique_name
from railhouse.sources.filesystem import Folder, Journal

_LAYER = "layer"
_LAYERS_PER_COMPACTION = 8


class BatchId(NamedTuple):
    """Identifies a stream's micro-batch so that a table can detect replays."""

    stream: str
    number: int


@dataclass(frozen=True)
class MergeRule:
    """Defines how to merge rows with the same ``keys``.

    ``combine`` must give the same result whether applied to all rows at once or to partial results.
    """

    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]

    @classmethod
    def newest(cls, keys: Sequence[str], order_by: Sequence[str]) -> "MergeRule":
        """Build a rule that keeps the row with the highest ``order_by`` values for each key."""
        return cls(keys, lambda df: latest_per_key(df, keys, order_by))


class VersionedTable:
    """A single-writer table, opened at its latest committed snapshot.

    Layers are sorted by ``sorted_by`` so that filters on those columns can skip files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: MergeRule,
        sorted_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._rule = rule
        self._sorted_by = sorted_by
        self._folder = Folder(spark, path)
        self._journal = Journal(spark, f"{path}/_journal")
        self._written_here: set[str] = set()
        self._superseded: set[str] = set()

    @property
    def exists(self) -> bool:
        return self._journal.latest is not None

    @property
    def merges(self) -> int:
        """The number of merges committed to the table."""
        return self._state["merges"]

    def create(self, schema: StructType) -> "VersionedTable":
        """Create an empty table if it does not already exist."""
        if not self.exists:
            initial_state = {
                "schema": schema.jsonValue(),
                "layers": {},
                "batches": {},
                "merges": 0,
            }
            self._journal.add(initial_state)
        return self

    def has_applied(self, batch: BatchId | None) -> bool:
        return batch is not None and batch.number <= self._state["batches"].get(
            batch.stream, -1
        )

    def read(self) -> DataFrame:
        """Return the current rows, merged across layers.

        Rows in the largest layer are merged only if their key also appears in another layer. As long
        as Spark can broadcast those keys, the bulk of the table is not shuffled.
        """
        layer_sizes = self._state["layers"]
        if len(layer_sizes) < 2:
            return self.read_uncombined()
        *delta_layers, base_layer = sorted(layer_sizes, key=layer_sizes.get)
        # Wrap the key columns in a struct to make the join null-safe.
        join_key = F.struct(*self._rule.keys).alias("_key")
        base_df = self._scan([base_layer]).select("*", join_key)
        delta_df = self._scan(delta_layers)

        def filter_base(join_type: str) -> DataFrame:
            return skew_join(
                base_df, delta_df.select(join_key), "_key", join_type
            ).drop("_key")

        merged_df = self._rule.combine(filter_base("left_semi").unionByName(delta_df))
        return filter_base("left_anti").unionByName(merged_df)

    def read_uncombined(self) -> DataFrame:
        """Return the unmerged rows of all layers, so that callers can filter before merging."""
        return self._scan(self._state["layers"])

    def merge(self, changes: DataFrame, batch: BatchId | None = None) -> None:
        """Atomically merge rows into the table. Replaying a batch is a no-op."""
        if self.has_applied(batch):
            return
        layers = self._state["layers"] | self._write(changes)
        batches = self._state["batches"] | (
            {batch.stream: batch.number} if batch else {}
        )
        self._commit(layers, batches=batches, merges=self.merges + 1)
        self._compact(_select_layers_to_compact(layers))

    def compact(self) -> None:
        """Rewrite the table as one layer, which reads as fast as plain Parquet."""
        self._compact(list(self._state["layers"]))

    def unreferenced(self) -> list[str]:
        """List the unreferenced layer directories for a retention job to delete.

        A writer deletes only the superseded layers that it wrote. This list includes those left by
        earlier runs, as well as any uncommitted layer of an active writer.
        """
        layer_names = (name for name in self._folder.names() if name.startswith(_LAYER))
        return [
            f"{self._folder.path}/{n}"
            for n in layer_names
            if n not in self._state["layers"]
        ]

    def _compact(self, layer_names: list[str]) -> None:
        if len(layer_names) > 1:
            retained_layers = {
                name: size
                for name, size in self._state["layers"].items()
                if name not in layer_names
            }
            self._commit(retained_layers | self._write(self._scan(layer_names)))

    def _write(self, df: DataFrame) -> dict[str, int]:
        """Write the merged rows as a new layer and return ``{layer name: size in bytes}``."""
        layer_name = unique_name(_LAYER)
        merged_df = self._rule.combine(df)
        output_df = (
            merged_df.orderBy(*self._sorted_by) if self._sorted_by else merged_df
        )
        output_df.to(self._schema).write.parquet(f"{self._folder.path}/{layer_name}")
        self._written_here.add(layer_name)
        return {layer_name: self._folder.size(layer_name)}

    def _commit(self, layers: dict[str, int], **state_updates) -> None:
        """Commit ``layers`` as the current version.

        This writer's superseded layers are deleted one commit later, so in-flight reads can finish.
        """
        dropped_layers = self._state["layers"].keys() - layers.keys()
        self._journal.add({**self._state, "layers": layers, **state_updates})
        for name in self._superseded:
            self._folder.remove(name)
        self._superseded = dropped_layers & self._written_here
        self._written_here -= dropped_layers

    def _scan(self, layer_names: Sequence[str]) -> DataFrame:
        if not layer_names:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return self._spark.range(1).select(*null_columns).limit(0)
        paths = (f"{self._folder.path}/{name}" for name in layer_names)
        return self._spark.read.schema(self._schema).parquet(*paths)

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._state["schema"]).toNullable()

    @property
    def _state(self) -> dict:
        if not self.exists:
            raise FileNotFoundError(f"There is no table at {self._folder.path}")
        return self._journal.latest


def _select_layers_to_compact(layer_sizes: dict[str, int]) -> list[str]:
    """Select as many of the smallest layers as possible, with none larger than the rest combined.

    A row's layer then at least doubles in size each time the row is rewritten, so both write
    amplification and the layer count grow logarithmically with the table size.
    """
    candidates = sorted(layer_sizes, key=layer_sizes.get)
    while candidates and 2 * layer_sizes[candidates[-1]] > sum(
        map(layer_sizes.get, candidates)
    ):
        candidates.pop()
    return candidates if len(candidates) >= _LAYERS_PER_COMPACTION else []
