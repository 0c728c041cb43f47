import os

import pytest
import sentencepiece
import tokenizers

from marketlens.llm.token_counts import Tokenizer, TokenRollup, count_tokens
from marketlens.sources.filesystem import Folder
from tests.llm.corpus import documents, generate_text, table, sort_rows

COUNTS_SCHEMA = (
    "source string, lang string, tokenizer_version string, n_tokens long, n_bytes long"
)
TOKENIZER_FILES = ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model")


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_match_reference_tokenizer(spark, name):
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    if name.endswith(".model"):
        encode = sentencepiece.SentencePieceProcessor(
            model_file=f"{tokenizer_dir}/{name}"
        ).encode
    else:
        reference_tokenizer = tokenizers.Tokenizer.from_file(
            f"{tokenizer_dir}/byte_bpe_50k.json"
        )
        reference_tokenizer.encode_special_tokens = True
        encode = reference_tokenizer.encode
    rows = [
        (1, None),
        (2, ""),
        (3, "a<|endoftext|>😀"),
        (3, "it's"),
        (None, generate_text(0, 20_000)),
    ]
    tokenizer = Tokenizer.load(name)
    expected = [
        (
            i,
            "web",
            None,
            tokenizer.version,
            len(encode(text or "")),
            len((text or "").encode()),
        )
        for i, text in rows
    ]
    actual = count_tokens(documents(spark, rows).coalesce(1), tokenizer)
    assert sort_rows(actual.collect()) == sort_rows(expected)


def test_rollup_applies_inserts_updates_and_deletes_idempotently(spark, tmp_path):
    def make_counts(*rows):
        return table(spark, list(rows), COUNTS_SCHEMA)

    web = ("web", "en", "v1", 10, 40)
    book = ("books", "de", "v1", 7, 30)
    null_key_row = (None, None, "v1", 0, 0)
    rollup = TokenRollup(spark, str(tmp_path))
    assert rollup.apply("b", inserted=make_counts(web, web, web, book, null_key_row))
    revised = make_counts(web, book), make_counts(
        ("web", "en", "v1", 12, 44), ("books", "de", "v2", 5, 30)
    )
    assert rollup.apply("a", deleted=make_counts(web), revised=revised)
    assert not TokenRollup(spark, str(tmp_path)).apply("b", inserted=make_counts(web))
    assert set(rollup.totals().collect()) == {
        ("web", "en", "v1", 2, 22, 84),
        ("books", "de", "v2", 1, 5, 30),
        (None, None, "v1", 1, 0, 0),
    }
    assert ("a", "web", "en", "v1", -1, -8, -36) in rollup.journal().collect()
    with pytest.raises(ValueError, match="never added"):
        rollup.apply("c", deleted=make_counts(book))
    assert not rollup.has_applied("c")


def test_batch_can_be_retried_after_failed_commit(spark, tmp_path, monkeypatch):
    def fail_write(*_):
        raise OSError("lost")

    rollup = TokenRollup(spark, str(tmp_path))
    batch = table(spark, [("a", "b", "v1", 3, 9)], COUNTS_SCHEMA)
    assert rollup.apply("empty", inserted=batch.limit(0))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "create_text", fail_write)
        rollup.apply("first", inserted=batch)
    assert rollup.has_applied("empty") and rollup.totals().collect() == []
    assert rollup.apply("first", inserted=batch)
    assert rollup.totals().collect() == [("a", "b", "v1", 1, 3, 9)]
