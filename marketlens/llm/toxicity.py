"""Toxicity filtering: fit a recurrent classifier on labelled texts, then score the whole corpus."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from marketlens.llm.arrays import slice_by_weight, flatten_bytes
from marketlens.llm.expressions import document_key, text_or_empty
from marketlens.llm.toxicity_model import ToxicityConfig, ToxicityModel
from marketlens.sources.workspace import materialize

_BATCH_BYTES = 1 << 20
_SCORE_FIELDS = {"score": "double", "n_windows": "long", "worst_position": "long"}


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts_per_class: int = 2000,
    max_bytes_per_class: int = 5 << 20,
    settings: ToxicityConfig = ToxicityConfig(),
) -> ToxicityModel:
    """Train on a hash-based sample of the documents with a ``toxic`` label of 0 or 1.

    Texts are sampled without truncation, up to the count and byte limits for each class. Rows with
    a null id, null label or blank text are excluded, duplicates count once, and an id with
    conflicting labels is treated as toxic. With no toxic examples, the model always predicts clean.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic")).dropna()
    )
    keyed_docs = docs.select(
        document_key().alias("key"), "doc_id", _valid_utf8_text().alias("text")
    )
    candidates = materialize(
        keyed_docs.filter(col("text").rlike(r"\S"))
        .select(
            "doc_id", xxhash64("key").alias("draw"), octet_length("text").alias("size")
        )
        .filter(col("size") <= max_bytes_per_class)
        .distinct()
        .join(doc_labels, "doc_id")
    )
    sampled_keys = []
    for toxic in (False, True):
        class_rows = (
            candidates.filter(col("toxic") == toxic)
            .orderBy("draw")
            .take(max_texts_per_class)
        )
        within_byte_limit = (
            np.cumsum([row.size for row in class_rows]) <= max_bytes_per_class
        )
        sampled_keys += [
            (row.draw, toxic) for row in class_rows[: within_byte_limit.sum()]
        ]
    sampled_keys = docs.sparkSession.createDataFrame(
        sampled_keys, "draw long, toxic boolean"
    )
    sample = (
        keyed_docs.select(xxhash64("key").alias("draw"), "text")
        .join(broadcast(sampled_keys), "draw")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    (toxic_rate,) = candidates.agg(avg(col("toxic").cast("int"))).first()
    return ToxicityModel.fit(
        sample["text"], np.array(sample["toxic"], bool), toxic_rate, settings
    )


def toxicity_column(model: ToxicityModel) -> Column:
    """Score the ``text`` column as a struct of ``score``, ``n_windows`` and ``worst_position``.

    The score ranges from 0 to 1 and is the maximum over all overlapping windows. ``worst_position``
    is the word offset of the highest-scoring window. Null or empty text counts as one empty window.
    """

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = slice_by_weight(np.diff(flatten_bytes(texts)[1]), _BATCH_BYTES)
            columns = map(
                np.concatenate, zip(*(model.score(texts[chunk]) for chunk in chunks))
            )
            yield pa.StructArray.from_arrays(list(columns), list(_SCORE_FIELDS))

    return arrow_udf(score, ", ".join(map(" ".join, _SCORE_FIELDS.items())))(
        _valid_utf8_text()
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the :func:`toxicity_column` fields, which depend only on the text."""
    return docs.select("doc_id", toxicity_column(model).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns."""
    return docs.filter(toxicity_column(model)["score"] < threshold)


def _valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty())
