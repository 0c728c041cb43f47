from collections import Counter

import pytest

import corpus_pipeline
from marketlens.sources.workspace import materialize
from tests.llm.corpus import documents, generate_text, table


def write_inputs(spark, input_dir, doc_rows, labels, benchmark_items):
    documents(spark, doc_rows).write.parquet(f"{input_dir}/documents.parquet")
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )


def test_each_stage_affects_only_targeted_rows(spark, tmp_path):
    # The insult and the password are synthetic test data.
    toxic = {
        i: f"{generate_text(i, 9)} grobnik {generate_text(-i, 9)} grobnik"
        for i in range(200, 240)
    }
    rows = [(i, generate_text(i, 20), ("a", "b", None)[i % 3]) for i in range(100)]
    rows += [(i, text, "a") for i, text in toxic.items()]
    rows += [
        (300, generate_text(300, 3000), "a"),
        (301, generate_text(300, 2999), "b"),
        (302, rows[0][1], "b"),
    ]
    rows += [
        (303, generate_text(303, 40), "a"),
        (304, "my password=hunter22 is", "b"),
        (305, None, None),
    ]
    labels = [(i, int(i in toxic)) for i in (*range(90), *range(200, 230))]
    write_inputs(
        spark, tmp_path, [*rows, rows[1]], labels, [(0, generate_text(303, 12))]
    )

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    id_counts = Counter(row.doc_id for row in docs.collect())
    dtypes = docs.dtypes
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == dtypes
        output_rows = docs.collect()
        id_counts, previous_counts = (
            Counter(row.doc_id for row in output_rows),
            id_counts,
        )
        dropped_ids.append(sorted(previous_counts - id_counts))
    assert dropped_ids == [sorted(toxic), [1, 301, 302], [303], []]
    assert [(r.text, r.n_chars) for r in output_rows if r.doc_id == 304] == [
        ("my [REDACTED] is", 16)
    ]

    word_counts = Counter()
    for row in corpus_pipeline.mix_sources(spark, docs, str(tmp_path)).collect():
        word_counts[row.source] += len(row.text.split())
    # The budget is 5,003 words; b and null are capped at three epochs of 663 and 660 words.
    assert word_counts == pytest.approx({"a": 1034, "b": 1989, None: 1980})


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_inputs(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
