"""Data skew handling: detect groups too large for one task and split them into even slices."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

MIN_HOT_ROWS_SETTING = "spark.marketlens.minHotGroupRows"
DEFAULT_MIN_HOT_ROWS = 20_000

HotGroupSizes = dict[int, int]

_SLICES_PER_TASK = 4
_DRAWS_PER_SLICE = 16
_EXACT_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class HotGroups:
    """The rows and total row count of the skewed groups that must be split across tasks."""

    rows: DataFrame
    n_rows: int

    def with_slices(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Add a ``_slice`` ID, non-decreasing in ``order``, that splits hot rows roughly evenly.

        As in Spark's range partitioning, sampling only determines the boundaries; every row is
        assigned a slice. The boundaries are literals in the query plan, so the assignment is
        deterministic when a task is recomputed.
        """
        sort_key = struct(*order)
        key_schema = df.select(*order).schema
        fraction = min(1.0, _get_slice_count(df) * _DRAWS_PER_SLICE / self.n_rows)
        sorted_keys = sort_array(collect_list(sort_key))
        boundary_keys = F.filter(
            sorted_keys, lambda _, index: index % _DRAWS_PER_SLICE == 0
        )
        (boundaries_json,) = (
            self.rows.sample(fraction, seed=0)
            .agg(to_json(boundary_keys, _EXACT_TIMES))
            .first()
        )
        boundaries = json.loads(boundaries_json)

        # Binary search for the number of boundaries at or below the key, one bit per projection.
        df = df.withColumn("_slice", lit(0))
        for bit in reversed(range(len(boundaries).bit_length())):
            midpoints_json = json.dumps(boundaries[(1 << bit) - 1 :: 2 << bit])
            midpoint = get(
                from_json(lit(midpoints_json), ArrayType(key_schema), _EXACT_TIMES),
                "_slice",
            )
            in_upper_half = when(midpoint <= sort_key, 1).otherwise(0)
            df = df.withColumn("_slice", 2 * col("_slice") + in_upper_half)
        return df


def find_hot_groups(df: DataFrame, keys: Sequence[str]) -> HotGroupSizes:
    """Return the row count of each hot group by key hash. Eagerly runs one aggregation.

    A group is hot if it exceeds both the configured minimum and a quarter of the average rows per
    task, so there are at most four hot groups per shuffle partition.
    """
    min_hot_rows = int(
        df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS))
    )
    group_sizes = df.groupBy(xxhash64(*keys)).count()
    size = col("count")
    rows_per_slice = group_sizes.agg(F.sum(size) / _get_slice_count(df)).scalar()
    return dict(
        group_sizes.filter((size > min_hot_rows) & (size > rows_per_slice)).collect()
    )


def split_hot_groups(
    df: DataFrame, keys: Sequence[str], hot_sizes: HotGroupSizes | None = None
) -> tuple[DataFrame, HotGroups | None]:
    """Split rows into regular and hot groups; the latter is None if no group is hot.

    Steps that use the same grouping can compute ``hot_sizes`` once and reuse it.
    """
    sizes_by_hash = find_hot_groups(df, keys) if hot_sizes is None else hot_sizes
    if not sizes_by_hash:
        return df, None
    is_hot = xxhash64(*keys).isin(list(sizes_by_hash))
    return df.filter(~is_hot), HotGroups(df.filter(is_hot), sum(sizes_by_hash.values()))


def get_shuffle_partition_count(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions configured for the Spark session."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def _get_slice_count(df: DataFrame) -> int:
    return _SLICES_PER_TASK * get_shuffle_partition_count(df)
