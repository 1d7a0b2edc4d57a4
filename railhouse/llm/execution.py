"""Helpers to run Arrow and NumPy code on executors with bounded memory and to distribute files."""

import hashlib
import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from importlib import resources
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.scratch import scratch_folder, materialize_parquet
from railhouse.sources.filesystem import Folder

SLICE_BYTES = 2 << 20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_distributed_files: WeakKeyDictionary[SparkContext, set[str]] = WeakKeyDictionary()
_distribution_lock = threading.Lock()


def distribute_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Distribute ``content`` as a local file to every executor, including those added later.

    Returns the name to pass to ``SparkFiles.get``. The file is staged in the shared scratch folder,
    and identical content is distributed only once. A ``.zip`` is also added to the Python path.
    """
    sc = spark.sparkContext
    name = f"railhouse-{hashlib.sha256(content).hexdigest()[:24]}{suffix}"
    with _distribution_lock:
        distributed_names = _distributed_files.setdefault(sc, set())
        if name not in distributed_names:
            folder = Folder(spark, scratch_folder(spark, "side_file"))
            folder.create_file(name, content)
            add_file = sc.addPyFile if suffix == ".zip" else sc.addFile
            add_file(f"{folder.absolute_path}/{name}")
            distributed_names.add(name)
    return name


def apply_arrow_udf(
    df: DataFrame,
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Return a column that applies ``func`` to the given columns of ``df`` as Arrow arrays.

    Each call receives at most ``slice_bytes``, or a single row if that row exceeds the limit. All
    other columns stay in the JVM.
    """
    distribute_file(df.sparkSession, _build_library_archive(), ".zip")

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _split_batches(batches, slice_bytes):
            yield func(*batch.flatten())

    arguments = F.struct(
        *(column.alias(f"c{index}") for index, column in enumerate(columns))
    )
    # Mark the UDF nondeterministic so a filter on its result does not evaluate it a second time.
    return F.arrow_udf(apply, return_type).asNondeterministic()(arguments)


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` over batches of at most ``slice_bytes``, or a single oversized row."""
    distribute_file(df.sparkSession, _build_library_archive(), ".zip")
    return df.mapInArrow(
        lambda batches: func(_split_batches(batches, slice_bytes)), schema
    )


def map_columns(
    df: DataFrame,
    func: Callable[..., dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Run ``map_slices`` with a function that maps a slice's columns to a dict of new columns."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(func(*batch.columns)) for batch in batches)

    return map_slices(df, apply, schema, slice_bytes)


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Run ``materialize_parquet`` and have Spark delete its shuffle files as soon as it finishes.

    A job with several shuffle-heavy steps then needs only enough local disk for the largest one.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize_parquet(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def _split_batches(batches: Iterable, max_bytes: int) -> Iterator:
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            midpoint = len(batch) // 2
            yield from _split_batches((batch[:midpoint], batch[midpoint:]), max_bytes)
        elif len(batch):
            yield batch


@cache
def _build_library_archive() -> bytes:
    """Zip the library's source files so that it does not have to be installed on executors."""
    buffer = io.BytesIO()
    pending = [("railhouse", resources.files("railhouse"))]
    with zipfile.ZipFile(buffer, "w") as archive:
        while pending:
            path, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{path}/{child.name}", child) for child in entry.iterdir()
                ]
            elif path.endswith(".py"):
                archive.writestr(path, entry.read_bytes())
    return buffer.getvalue()
