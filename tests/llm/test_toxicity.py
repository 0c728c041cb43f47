import random

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm import gru, queries
from marketlens.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from marketlens.llm.toxicity_model import ToxicityConfig, ToxicityModel
from tests.llm.corpus import documents, generate_text, table, sort_rows

LABELS_SCHEMA = "doc_id long, toxic int"
# These insults are synthetic test data.
INSULTS = ("grobnik", "snarfwit", "blatherox")
SMALL_SETTINGS = ToxicityConfig(window=24, overlap=8, steps_per_round=50)


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(0), []
    for i in range(240):
        words = generate_text(i, rng.randint(3, 80)).split()
        for _ in range(2 * (i % 4 == 0)):
            words.insert(rng.randint(0, len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words)))
    labels = [(i, int(i % 4 == 0)) for i in range(240)] + [
        (0, 0),
        (300, 1),
        (301, None),
        (None, 1),
    ]
    rows += [rows[0], (300, None), (301, "unlabelled"), (None, "nameless")]
    return fit_toxicity(
        documents(spark, rows),
        table(spark, labels, LABELS_SCHEMA),
        settings=SMALL_SETTINGS,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = gru.init_weights(rng, 3, 2)
    weights = {
        name: rng.normal(size=value.shape) for name, value in initial_weights.items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    d_logits = rng.normal(size=4)
    token_mask = np.arange(5)[:, None] < [5, 3, 1, 0]
    gradients, d_inputs = gru.ForwardPass(
        weights, inputs, token_mask, training=True
    ).backward(d_logits)
    for value, gradient in [
        (inputs, d_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        for index in np.ndindex(value.shape):
            base_logits = gru.ForwardPass(weights, inputs, token_mask).logits
            value[index] += 1e-7
            numerical_grad = (
                (gru.ForwardPass(weights, inputs, token_mask).logits - base_logits)
                @ d_logits
                / 1e-7
            )
            value[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_grad, abs=1e-4)


def test_detects_insult_at_any_position_in_long_text(spark, model):
    words = generate_text(999, 20_000).split()
    positions = (0, 15, 16, 9000, 20_000)
    rows = [
        (pos, " ".join([*words[:pos], "Grobnik, snarfwit!", *words[pos:]]))
        for pos in positions
    ]
    for row in score_toxicity(documents(spark, rows), model).collect():
        assert row.score > 0.5
        assert row.doc_id - SMALL_SETTINGS.window < row.worst_position <= row.doc_id + 1


def test_character_features_detect_unseen_spellings(model):
    scores, _, _ = model.score(
        pa.array(["kalo snarfwitz mi grobniks", "kalo wordless mi unheard"])
    )
    assert scores[0] > 0.5 > scores[1]


def test_rare_benign_words_from_duplicated_toxic_text_are_not_flagged():
    benign_words = ["zebra", "quartz", "juniper", "fjord", "whisky", "oxygen"]
    duplicated_text = " ".join([*benign_words, "grobnik", generate_text(7, 10)])
    toxic = [
        f"{generate_text(i, 8)} {INSULTS[i % 3]} {generate_text(-i, 8)}"
        for i in range(100, 140)
    ]
    toxic += [f"{duplicated_text} {generate_text(i, 2)}" for i in range(20)]
    labels = np.arange(240) < len(toxic)
    texts = pa.array(toxic + [generate_text(i, 20) for i in range(200, 380)])
    fitted_model = ToxicityModel.fit(texts, labels, labels.mean(), SMALL_SETTINGS)
    scores, _, _ = fitted_model.score(
        pa.array([" ".join(benign_words), duplicated_text])
    )
    assert scores[0] < 0.5 < scores[1]


def test_learns_stem_from_few_inflected_examples():
    def make_inflected_text(i):
        return " ".join(
            f"vexblurg{suffix} {generate_text(i + n, 3)}"
            for n, suffix in enumerate_suffixes(i)
        )

    def enumerate_suffixes(i):
        return enumerate(f"{letter}{i}" for letter in "xyz")

    toxic = [
        f"{generate_text(i, 8)} {INSULTS[i % 3]} {generate_text(-i, 8)}"
        for i in range(100, 140)
    ]
    toxic += [make_inflected_text(i) for i in (10, 20, 30)]
    labels = np.arange(240) < len(toxic)
    texts = pa.array(toxic + [generate_text(i, 20) for i in range(200, 397)])
    fitted_model = ToxicityModel.fit(texts, labels, labels.mean(), SMALL_SETTINGS)
    scores, _, _ = fitted_model.score(
        pa.array([generate_text(40, 12), make_inflected_text(40)])
    )
    assert scores[0] < 0.5 < scores[1]


def test_scores_are_independent_of_batching(model):
    texts = ["", "grobnik", generate_text(1, 10), generate_text(2, 500)]
    unbatched_scores = [model.score(pa.array([text]))[0][0] for text in texts]
    assert model.score(pa.array(texts))[0] == pytest.approx(unbatched_scores, abs=1e-5)


def test_drop_toxic_keeps_clean_and_edge_case_rows(spark, model):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, generate_text(500, 40)),
        *[(4, generate_text(501, 5000))] * 2,
    ]
    docs = documents(
        spark, [*clean_rows, (4, "you grobnik blatherox"), (None, "snarfwit grobnik")]
    )
    actual = drop_toxic(docs, model).collect()
    assert sort_rows(actual) == sort_rows(documents(spark, clean_rows).collect())


def test_model_fitted_without_labels_drops_no_rows(spark):
    docs = documents(spark, [(1, "grobnik"), (2, None)])
    assert (
        drop_toxic(docs, fit_toxicity(docs, table(spark, [], LABELS_SCHEMA))).count()
        == 2
    )


def test_report_is_accurate_on_held_out_labels(spark, data_dir):
    report = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = report.join(queries.read(spark, data_dir, "labels"), "doc_id").collect()
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.6
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.05
