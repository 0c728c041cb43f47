"""SparkSession setup for the CLI and tests. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streams rerun the same plans every micro-batch, and these overflow the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Use concurrent partition writers to avoid sorting rows that may contain large blobs.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def get_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName("marketlens")
    return builder.config(map={**_DEFAULT_SPARK_CONF, **(conf or {})}).getOrCreate()


def build_local_conf(cores: int, memory: str = "4g") -> dict[str, str]:
    """Build the Spark configuration for local mode."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        # A single session needs no artifact isolation, and disabling it speeds up codegen.
        "spark.sql.artifact.isolation.enabled": "false",
    }
