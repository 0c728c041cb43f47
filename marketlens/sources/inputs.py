"""Read the Parquet input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from marketlens import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_ticks(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the trades and quotes tables."""
    return read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "quotes")


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of CSV or JSON documents, repartitioning if needed to parallelize parsing."""
    return repartition_if_needed(read_table(spark, data_dir, name))


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a newly read DataFrame if its input splits leave at least half the cores idle.

    Text compresses so well that even a few small splits can be expensive to parse.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


def read_stream(
    spark: SparkSession,
    input_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files that land in ``input_dir``, with the named table's declared schema."""
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(str(input_dir))
