"""Staging of intermediate results for steps with corpus-sized shuffles."""

from pyspark.sql import DataFrame

from marketlens.sources.workspace import new_scratch_path

_ROW_GROUP_BYTES = 8 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage, clean up its shuffle files and read it back.

    Spark otherwise retains shuffle files until garbage collection, so disk usage would accumulate
    across the steps of a job. Shuffle cleanup is enabled for this write only.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            path, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)
    return spark.read.schema(df.schema).parquet(path)
