"""Pack many small records into a few rows to reduce shuffle overhead.

A Spark row costs tens of bytes, several times the size of an n-gram or an anchor hash. Each task
therefore packs all its records for one receiver into a single compressed row, called a message.
Spark still performs the shuffle and recomputes lost partitions if an executor fails.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from marketlens.llm.arrays import (
    split_batches_by_bytes,
    from_varints,
    counts_to_offsets,
    run_starts,
    to_varints,
)
from marketlens.llm.expressions import text_or_empty

BLOCK_BYTES = 4 << 20
MESSAGE_SCHEMA = "receiver int, sender int, payload binary"

_ROW_BYTES = 32


def count_blocks(docs: DataFrame, block_bytes: int) -> int:
    """Return the number of blocks of roughly ``block_bytes`` needed to hold the texts."""
    (total_bytes,) = docs.agg(F.sum(octet_length(text_or_empty()) + _ROW_BYTES)).first()
    return max(1, math.ceil((total_bytes or 0) / block_bytes))


def group_into_blocks(docs: DataFrame, n_blocks: int) -> GroupedData:
    """Hash-partition ``doc_id`` and ``text`` into blocks, using the block id as ``receiver``.

    A row's block depends only on its content, so assignments are stable across passes.
    """
    rows = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    block_id = pmod(xxhash64("doc_id", "text"), lit(n_blocks)).cast("int")
    return by_receiver(rows.withColumn("receiver", block_id), n_blocks)


def map_blocks_locally(
    docs: DataFrame, block_bytes: int, build_messages: Callable[[pa.Array], pa.Table]
) -> DataFrame:
    """Map blocks of texts to messages without a shuffle, for steps that need no reply."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_bytes(batches, "text", block_bytes):
            yield from build_messages(block["text"]).to_batches()

    return docs.select(text_or_empty().cast("binary").alias("text")).mapInArrow(
        map_partition, MESSAGE_SCHEMA
    )


def sort_block(block: pa.Table) -> pa.Table:
    """Sort a block by ``doc_id`` and ``text`` so that its row order is deterministic."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def by_receiver(rows: DataFrame, n_receivers: int) -> GroupedData:
    """Group by ``receiver``, assigning groups to partitions round-robin to avoid hash skew."""
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionById(min(n_receivers, n_partitions), "receiver").groupBy(
        "receiver"
    )


def empty_messages(spark: SparkSession, n_receivers: int) -> DataFrame:
    """Create one empty message per receiver."""
    return spark.range(n_receivers).select(
        col("id").cast("int").alias("receiver"),
        lit(0).alias("sender"),
        lit(zstandard.compress(b"")).alias("payload"),
    )


def get_receiver_id(group: pa.Table) -> int:
    """Return the receiver id shared by a group of rows."""
    return group["receiver"][0].as_py()


def argsort_by_receiver(receivers: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort records by receiver."""
    min_dtype = np.min_scalar_type(int(receivers.max(initial=0)))
    return np.argsort(receivers.astype(min_dtype), kind="stable")


def pack(
    receivers: np.ndarray, data: np.ndarray, offsets: np.ndarray, sender: int
) -> pa.Table:
    """Pack records into one compressed message per receiver.

    ``offsets`` delimits the records in ``data``, which must already be sorted by receiver.
    """
    group_starts = run_starts(receivers)
    boundaries = np.append(offsets[group_starts], offsets[-1])
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(data[start:end]) for start, end in zip(boundaries, boundaries[1:])
    ]
    return pa.table(
        {
            "receiver": receivers[group_starts].astype(np.int32),
            "sender": np.full(len(group_starts), sender, np.int32),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def unpack(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decompress all payloads into one buffer and return it with the message offsets."""
    payloads = list(
        map(zstandard.ZstdDecompressor().decompress, messages["payload"].to_pylist())
    )
    return np.frombuffer(b"".join(payloads), np.uint8), counts_to_offsets(
        list(map(len, payloads))
    )


def pack_records(receivers: np.ndarray, records: np.ndarray, sender: int) -> pa.Table:
    """Sort fixed-width records by receiver and pack them into messages."""
    order = argsort_by_receiver(receivers)
    offsets = np.arange(len(records) + 1) * records.itemsize
    return pack(receivers[order], records[order].view(np.uint8), offsets, sender)


def unpack_records(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode :func:`pack_records` messages into records and the sender of each record."""
    data, offsets = unpack(messages)
    records = data.view(dtype)
    return records, np.repeat(
        messages["sender"].to_numpy(), np.diff(offsets) // records.itemsize
    )


def pack_numbers(
    receivers: np.ndarray, columns: list[np.ndarray], sender: int = 0
) -> pa.Table:
    """Pack rows of mostly small integers as varints. Rows must already be sorted by receiver."""
    data, offsets = to_varints(np.column_stack(columns).ravel())
    return pack(receivers, data, offsets[:: len(columns)], sender)


def unpack_numbers(messages: pa.Table, n_columns: int) -> np.ndarray:
    """Decode :func:`pack_numbers` messages into columns."""
    return np.ascontiguousarray(
        from_varints(unpack(messages)[0]).reshape(-1, n_columns).T
    )


def unpack_numbers_by_sender(
    messages: pa.Table, n_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode :func:`pack_numbers` messages into columns and the sender of each row."""
    data, offsets = unpack(messages)
    n_rows = np.add.reduceat(data < 128, offsets[:-1], dtype=np.int64) // n_columns
    columns = np.ascontiguousarray(from_varints(data).reshape(-1, n_columns).T)
    return columns, np.repeat(messages["sender"].to_numpy(), n_rows)
