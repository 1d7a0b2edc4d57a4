"""Spark session setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Performance and housekeeping settings; none is required for correctness.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterations and micro-batches repeat their stages; these two settings enable codegen reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_session(
    app_name: str = "railhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. Master, memory and catalog come from ``settings`` or ``spark-submit``."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
