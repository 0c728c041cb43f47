"""Find correlated symbols with locality-sensitive hashing (LSH), avoiding an all-pairs comparison.

Correlation here is the cosine similarity of two symbols' return vectors. A random hyperplane
separates two vectors with a probability proportional to their angle (Charikar, 2002). Symbols
collide only if they fall on the same side of every hyperplane in a band. Band length grows with the
number of symbols and with market-wide correlation, so unrelated symbols rarely collide. Every
reported correlation is computed exactly.
"""

import math
import operator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    pmod,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    xxhash64,
)

from marketlens.functions.temporal import bucket_date
from marketlens.operators.skew import get_shuffle_partition_count
from marketlens.sources.workspace import materialize

_SKETCH_WORDS = 8
_SKETCH_BITS = 64 * _SKETCH_WORDS
_SKETCH_DEVIATIONS = 4
_SYMBOLS_PER_BATCH = 256
_RETURNS_PER_BATCH = 1_000_000
_BUCKETS_PER_CHUNK = 256
_BANDS_PER_CHUNK = 256
_SYMBOLS_PER_TILE = 512
_MAX_EXTRA_BITS = 12
_ROWS_PER_TASK = 150_000


def correlated_pairs(
    returns: DataFrame,
    threshold: float = 0.7,
    min_returns: int = 30,
    miss_rate: float = 0.001,
) -> DataFrame:
    """Return symbol pairs whose bucket returns have a correlation of at least ``threshold``.

    The false negative rate is about ``miss_rate`` at the threshold and far lower for more strongly
    correlated pairs. Returns are not demeaned, and a bucket without a return counts as 0.
    """
    symbol_window = Window.partitionBy("symbol")
    vectors = materialize(
        returns.withColumn("n_returns", count("*").over(symbol_window))
        .withColumn("squares", F.sum(col("log_return") ** 2).over(symbol_window))
        .where((col("n_returns") >= min_returns) & (col("squares") > 0))
        .select("symbol", "bucket_end", "log_return", "squares")
    )
    n_symbols, n_returns = vectors.agg(count_distinct("symbol"), count("*")).first()
    mismatch_prob = math.acos(threshold) / math.pi
    signatures, bands = _build_lsh_signatures(
        vectors, n_symbols, n_returns, mismatch_prob, miss_rate
    )
    candidates = materialize(
        _find_candidate_pairs(signatures, n_symbols * bands, mismatch_prob)
    )
    n_rows = max(n_returns, candidates.count())

    # Collect returns into daily maps so each pair is joined once per date, not once per bucket.
    returns_map = map_from_entries(collect_list(struct("bucket_end", "log_return")))
    by_symbol = _repartition_by_row_count(vectors, n_rows, "symbol")
    daily_vectors = by_symbol.groupBy("symbol", bucket_date()).agg(
        returns_map, F.max("squares")
    )

    # Rows holding a day's returns are wide, so use a shuffle hash join to avoid sorting them.
    def join_daily_vectors(pairs: DataFrame, suffix: str, *keys: str) -> DataFrame:
        build_side = daily_vectors.toDF(
            f"symbol_{suffix}", "day", suffix, f"squares_{suffix}"
        )
        pairs, build_side = (
            _repartition_by_row_count(df, n_rows, *keys) for df in (pairs, build_side)
        )
        return pairs.join(build_side.hint("shuffle_hash"), list(keys))

    products = array_compact(map_values(map_zip_with("a", "b", lambda _, a, b: a * b)))
    dot_product = F.sum(aggregate("products", lit(0.0), operator.add))
    correlation = dot_product / sqrt(F.max("squares_a") * F.max("squares_b"))
    return (
        join_daily_vectors(
            join_daily_vectors(candidates, "a", "symbol_a"), "b", "symbol_b", "day"
        )
        .withColumn("products", products)
        .groupBy("symbol_a", "symbol_b")
        .agg(
            F.sum(size("products")).alias("n_shared"), correlation.alias("correlation")
        )
        .where(col("correlation") >= threshold)
    )


def _repartition_by_row_count(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated ``n_rows``."""
    return df.repartition(
        max(get_shuffle_partition_count(df), math.ceil(n_rows / _ROWS_PER_TASK)), *keys
    )


def _find_candidate_pairs(
    signatures: DataFrame, n_entries: int, mismatch_prob: float
) -> DataFrame:
    """Return pairs that collide in a band and whose sketches pass a Hamming distance filter."""
    cells = signatures.select(
        "symbol", "sketch", posexplode("cells").alias("band", "cell")
    )
    colliding = (
        _repartition_by_row_count(cells, n_entries, "band", "cell")
        .withColumn("count", count("*").over(Window.partitionBy("band", "cell")))
        .where(col("count") > 1)
    )

    # Salt skewed cells: split them into tiles and join each tile to the full cell in its own task.
    n_tiles = ceil(col("count") / _SYMBOLS_PER_TILE)
    join_keys = ["band", "cell", "tile"]
    left, right = (
        _repartition_by_row_count(
            colliding.withColumn("tile", salt), n_entries, *join_keys
        )
        for salt in (
            pmod(xxhash64("symbol"), n_tiles),
            explode(sequence(lit(0), n_tiles - 1)),
        )
    )

    hamming_distance = sum(
        bit_count(col("a.sketch")[word].bitwiseXOR(col("b.sketch")[word]))
        for word in range(_SKETCH_WORDS)
    )
    expected = _SKETCH_BITS * mismatch_prob
    max_distance = expected + _SKETCH_DEVIATIONS * math.sqrt(
        expected * (1 - mismatch_prob)
    )
    return (
        left.alias("a")
        .join(right.alias("b").hint("merge"), join_keys)
        .where((col("a.symbol") < col("b.symbol")) & (hamming_distance <= max_distance))
        .select(col("a.symbol").alias("symbol_a"), col("b.symbol").alias("symbol_b"))
        .distinct()
    )


def _build_lsh_signatures(
    vectors: DataFrame,
    n_symbols: int,
    n_returns: int,
    mismatch_prob: float,
    miss_rate: float,
) -> tuple[DataFrame, int]:
    """Return each symbol's ``sketch`` and ``cells`` at the cheapest banding, and the band count."""
    n_batches = 1 + max(
        n_symbols // _SYMBOLS_PER_BATCH, n_returns // _RETURNS_PER_BATCH
    )
    returns = vectors.select(
        "symbol", xxhash64("bucket_end").alias("bucket"), "log_return"
    )
    batches = returns.groupBy(pmod(xxhash64("symbol"), lit(n_batches)))

    def compute_signatures(bands: int, bits: int) -> DataFrame:
        return batches.applyInPandas(
            lambda batch: _project_onto_hyperplanes(batch, bands, bits),
            "symbol STRING, sketch ARRAY<BIGINT>, cells ARRAY<BIGINT>",
        )

    bits = choose_band_length(
        compute_signatures(bands=0, bits=0), n_symbols, mismatch_prob
    )
    bands = math.ceil(-math.log(miss_rate) / (1 - mismatch_prob) ** bits)
    return materialize(compute_signatures(bands, bits)), bands


def choose_band_length(
    sketches: DataFrame, n_symbols: int, mismatch_prob: float
) -> int:
    """Return the number of bits per band that minimises total LSH entries and collisions.

    Longer bands produce fewer collisions but need more bands to keep the same miss rate. How fast
    collisions fall depends on market-wide correlation, so it is estimated from the data: each word
    of the ``sketch`` serves as a trial band, and its cell sizes give the number of colliding pairs.
    """
    min_bits = max(1, n_symbols.bit_length())
    lengths = range(min_bits, min_bits + _MAX_EXTRA_BITS + 1)
    cells = array(*(col("word").bitwiseAND((1 << bits) - 1) for bits in lengths))
    cell_size = col("count")
    collisions = dict(
        sketches.select(posexplode("sketch").alias("trial", "word"))
        .select("trial", posexplode(cells).alias("extra_bits", "cell"))
        .groupBy("extra_bits", "trial", "cell")
        .count()
        .groupBy(col("extra_bits") + min_bits)
        .agg(F.sum(cell_size * (cell_size - 1) / 2) / _SKETCH_WORDS)
        .collect()
    )
    return min(
        lengths,
        key=lambda bits: (n_symbols + collisions.get(bits, 0))
        / (1 - mismatch_prob) ** bits,
    )


def _project_onto_hyperplanes(
    returns: pd.DataFrame, bands: int, bits: int
) -> pd.DataFrame:
    """Project a batch of symbols onto random hyperplanes, seeded by bucket so all tasks agree."""
    rows, symbols = pd.factorize(returns["symbol"])
    columns, buckets = pd.factorize(returns["bucket"], sort=True)
    matrix = np.zeros((len(symbols), len(buckets)), dtype=np.float32)
    matrix[rows, columns] = returns["log_return"]
    seeds = buckets.to_numpy().view(np.uint64).tolist()

    def compute_sign_bits(first_plane: int, n_planes: int) -> np.ndarray:
        projections = np.zeros((len(symbols), n_planes))
        for start in range(0, len(seeds), _BUCKETS_PER_CHUNK):
            chunk = slice(start, start + _BUCKETS_PER_CHUNK)
            rngs = (np.random.default_rng([seed, first_plane]) for seed in seeds[chunk])
            planes = np.array([rng.standard_normal(n_planes) for rng in rngs])
            projections += matrix[:, chunk] @ planes
        return projections > 0

    sketches = np.packbits(compute_sign_bits(0, _SKETCH_BITS), axis=1).view(np.int64)
    cells = np.zeros((len(symbols), bands), np.int64)
    for first_band in range(0, bands, _BANDS_PER_CHUNK):
        n_bands = min(_BANDS_PER_CHUNK, bands - first_band)
        band_bits = compute_sign_bits(
            _SKETCH_BITS + first_band * bits, n_bands * bits
        ).reshape(-1, n_bands, bits)
        cells[:, first_band : first_band + n_bands] = band_bits @ (1 << np.arange(bits))
    return pd.DataFrame(
        {"symbol": symbols, "sketch": list(sketches), "cells": list(cells)}
    )
