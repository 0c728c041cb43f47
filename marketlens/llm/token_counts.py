"""Incrementally maintained token totals by source, language and tokenizer version.

Totals are additive, so each change is a signed delta: an insert adds a document's counts, a delete
subtracts them, and an update does both. The cost of a batch depends on its own size rather than
the size of the corpus.
"""

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    zeroifnull,
)

from marketlens.llm.expressions import text_or_empty
from marketlens.sources.store import Table
from marketlens.sources.workspace import materialize

KEYS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_docs", "n_tokens", "n_bytes")
# BPE pre-tokenization pattern used by GPT-2 and its successors with 50,000-token vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TOTALS, _JOURNAL = "totals", "journal"


@dataclass(frozen=True)
class Tokenizer:
    """A tiktoken (``.tiktoken``), Hugging Face (``.json``) or SentencePiece (``.model``) file."""

    file_name: str
    content: bytes

    @classmethod
    def load(cls, file_name: str, directory: str | None = None) -> "Tokenizer":
        """Load a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            file_name,
            Path(directory or os.environ["TOKENIZER_DIR"], file_name).read_bytes(),
        )

    @property
    def version(self) -> str:
        """The file name and content hash, so counts from a modified file are tracked separately."""
        return f"{self.file_name}@{hashlib.sha256(self.content).hexdigest()[:12]}"

    def counter(self) -> Callable[[str], int]:
        """Return a token-counting function that treats special tokens as ordinary text."""
        extension = Path(self.file_name).suffix
        if extension == ".tiktoken":
            import tiktoken

            lines = map(bytes.split, self.content.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
            encoding = tiktoken.Encoding(
                self.file_name,
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            return lambda text: len(
                encoding.encode_to_numpy(text, disallowed_special=())
            )
        if extension == ".json":
            import tokenizers

            tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
            tokenizer.encode_special_tokens = True
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
        if extension == ".model":
            import sentencepiece

            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda text: len(processor.encode(text))
        raise ValueError(f"{self.file_name} is not a known kind of tokenizer file")


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count the tokens and bytes in each row's text.

    Returns ``doc_id``, ``source``, ``lang``, ``tokenizer_version``, ``n_tokens`` and ``n_bytes``.
    Null or empty text has zero tokens, long text is not truncated, and other columns are ignored.
    The tokenizer is serialized with the job, so executors do not need a local copy of its file.
    """

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in batches:
            counter = counter or tokenizer.counter()
            counts = np.fromiter(
                (counter(text.as_py()) for text in batch["text"]), np.int64
            )
            yield batch.drop_columns("text").append_column("n_tokens", pa.array(counts))

    texts = docs.select(
        col("doc_id").cast("long"),
        "source",
        "lang",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    schema = "doc_id long, source string, lang string, n_bytes long, n_tokens long"
    version = lit(tokenizer.version).alias("tokenizer_version")
    return texts.mapInArrow(count_batch_tokens, schema).select(
        "doc_id", "source", "lang", version, "n_tokens", "n_bytes"
    )


class TokenRollup:
    """Persisted totals with a journal of per-batch deltas. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, partition=col("section"))

    def totals(self) -> DataFrame:
        """Return ``n_docs``, ``n_tokens`` and ``n_bytes`` for each non-empty group."""
        return self._table.read([_TOTALS]).select(*KEYS, *MEASURES)

    def journal(self) -> DataFrame:
        """Return the net change per batch and group. These deltas sum to the totals."""
        changes = self._table.read([_JOURNAL]).filter(col("n_docs").isNotNull())
        return changes.select("batch_id", *KEYS, *MEASURES)

    def has_applied(self, batch_id: str) -> bool:
        """Return whether ``batch_id`` has already been committed."""
        if not self._table.exists():
            return False
        return (
            not self._table.read([_JOURNAL])
            .filter(col("batch_id") == batch_id)
            .isEmpty()
        )

    def apply(
        self,
        batch_id: str,
        inserted: DataFrame | None = None,
        deleted: DataFrame | None = None,
        revised: tuple[DataFrame, DataFrame] | None = None,
    ) -> bool:
        """Commit a batch of :func:`count_tokens` rows, or return False if its id was already applied.

        ``revised`` is a (before, after) pair of counts; an update may change a document's source,
        language or tokenizer. The totals and journal are updated in one atomic write, so batches
        can be retried after any failure and in any order.

        All rows are counted, including duplicates and rows with a null id, and a null source or
        language forms its own group. Empty batches are also recorded. If a batch subtracts more
        than a group contains, the entire batch is rejected.
        """
        if self.has_applied(batch_id):
            return False
        before, after = revised or (None, None)
        signed_counts = [
            _apply_sign(df, sign)
            for df, sign in ((inserted, 1), (deleted, -1), (before, -1), (after, 1))
            if df is not None
        ]
        if not signed_counts:
            raise ValueError(
                "a batch needs inserted, deleted or revised rows, if only empty ones"
            )
        delta = materialize(_sum_measures(*signed_counts))
        totals = _sum_measures(delta, self.totals()) if self._table.exists() else delta
        invalid_group = totals.filter(
            (least(*MEASURES) < 0) | (col("n_docs") == 0)
        ).first()
        if invalid_group:
            raise ValueError(
                f"batch {batch_id} removes what was never added: {invalid_group}"
            )

        commit_marker = delta.sparkSession.range(1).select()
        entries = delta.unionByName(
            commit_marker, allowMissingColumns=True
        ).withColumns({"section": lit(_JOURNAL), "batch_id": lit(batch_id)})
        totals = totals.withColumn("section", lit(_TOTALS))
        self._table.replace(
            [_TOTALS], entries.unionByName(totals, allowMissingColumns=True)
        )
        self._table.compact(max_folders=32)
        return True


def _apply_sign(counts: DataFrame, sign: int) -> DataFrame:
    counts = counts.select(*KEYS, lit(1).alias("n_docs"), "n_tokens", "n_bytes")
    return counts.select(
        *KEYS, *((sign * zeroifnull(name)).alias(name) for name in MEASURES)
    )


def _sum_measures(*dfs: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in MEASURES)
    is_nonzero = greatest(*(F.abs(name) for name in MEASURES)) > 0
    return (
        reduce(DataFrame.unionByName, dfs).groupBy(*KEYS).agg(*sums).filter(is_nonzero)
    )
