"""SparkSession builder with configuration tuned for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Applied only if not already set by spark-submit or the cluster.
DEFAULT_SETTINGS = {
    # Accident rows are wide, and the JVM never JIT-compiles generated methods above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The jobs also accept any session created by the caller."""
    builder = (
        SparkSession.builder.appName("kerbstone")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # A job compiles several hundred expressions, and most of them recur in every scan.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # A shared class loader lets streams and their micro-batches reuse the codegen cache too.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config(map=dict(settings or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
