"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def unique_name(prefix: str) -> str:
    """Generate a folder or database name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """The path of a new folder under ``spark.checkpoint.dir``."""
    return f"{_checkpoint_root(spark)}/{unique_name(prefix)}"


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, truncating its lineage."""
    _checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back, truncating its lineage.

    Unlike ``checkpoint_frame``, this gives compressed, columnar data with accurate size statistics.
    A checkpoint inherits the size estimate of its plan, and joins multiply estimates. In iterative
    self-joins the estimate soon has millions of digits, and planning takes longer than execution.
    """
    path = scratch_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local mode has a temp fallback."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="railhouse-")
    if not current_dir:
        sc.setCheckpointDir(root)
    return root.rstrip("/")
