"""Salted join of rows to their per-key aggregates, for heavily skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

_SALTS_PER_PARTITION = 4


def salted_join(
    df: DataFrame, groups: DataFrame, join_key: str, count_col: str, salt_by: Column
) -> DataFrame:
    """Inner join ``df`` to ``groups`` on ``join_key``, salting hot keys to mitigate skew.

    ``groups`` should be materialized, with one row per key and its row count in ``count_col``.
    A key is hot if it has more than a quarter of an average partition's rows. Its ``groups`` row is
    replicated once per such quarter, and rows of ``df`` are salted by hashing ``salt_by``. The hot
    keys are safe to broadcast because there are at most four per shuffle partition.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (total_rows,) = groups.agg(F.sum(count_col)).first()
    rows_per_salt = max(1.0, (total_rows or 0) / (n_partitions * _SALTS_PER_PARTITION))
    n_salts = ceil(col(count_col) / rows_per_salt)
    hot_keys = groups.filter(n_salts > 1).select(join_key, n_salts.alias("n_salts"))
    salted = df.join(broadcast(hot_keys), join_key, "left").withColumn(
        "salt", pmod(xxhash64(salt_by), coalesce("n_salts", lit(1)))
    )
    replicated_groups = groups.withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted.join(replicated_groups, [join_key, "salt"]).drop("salt", "n_salts")
