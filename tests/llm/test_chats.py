import random

import pytest

from marketlens.llm import queries
from marketlens.llm.chats import format_chats, maximal_conversations
from tests.llm.corpus import uses_python_workers, table

# All chat turns in this file are synthetic.
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize("turns_per_part", [1, 3, 4096])
def test_prefix_and_duplicate_removal_matches_brute_force(spark, turns_per_part):
    rng = random.Random(0)
    choices = [("user", "a"), ("assistant", "a"), ("user", "b"), (None, "a")]
    chats = {i: rng.choices(choices, k=rng.randint(1, 4)) for i in range(150)}
    rows = [
        (i, 10 * n + i, *turn)
        for i, chat in chats.items()
        for n, turn in enumerate(chat)
    ]
    expected = set()
    for i, chat in chats.items():
        duplicate_ids = [j for j, other in chats.items() if other == chat]
        is_proper_prefix = any(
            other[: len(chat)] == chat != other for other in chats.values()
        )
        if i == min(duplicate_ids) and not is_proper_prefix:
            expected |= {
                (i, n, *turn, len(duplicate_ids)) for n, turn in enumerate(chat, 1)
            }
    rng.shuffle(rows)
    actual = maximal_conversations(
        table(spark, rows, TURNS_SCHEMA), turns_per_part
    ).collect()
    assert set(actual) == expected and len(actual) == len(expected)


def test_long_conversation_is_split_into_bounded_parts_without_loss(spark):
    turn_numbers = [*range(-40, 60), *range(100, 10_000, 99), None]
    long_chat = [
        (1, n, ("user", "assistant")[i % 2], f"say {n}")
        for i, n in enumerate(turn_numbers)
    ]
    prefix_chat = [
        (0, i, role, text) for i, (_, _, role, text) in enumerate(long_chat[:150])
    ]
    sparse_chat = [(2, n, "user", "far apart") for n in (-(2**63), 0, 2**63 - 1, None)]
    turns = table(spark, long_chat * 2 + prefix_chat + sparse_chat, TURNS_SCHEMA)
    *parts, sparse_row = sorted(format_chats(turns, turns_per_part=16).collect())
    assert [row[:2] for row in parts] == [
        (1, part_index) for part_index in range(len(parts))
    ]
    assert max(row.n_turns for row in parts) < 32
    assert "".join(row.text for row in parts) == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, _, role, text in long_chat
    )
    trained_texts = [
        row.text[start:end] for row in parts for start, end in row.trained_spans
    ]
    assert trained_texts == [f"{text}<|im_end|>" for *_, text in long_chat[1::2]]
    assert (sparse_row.conv_id, sparse_row.part, sparse_row.n_turns) == (2, 0, 4)


def test_text_is_shuffled_once(spark, data_dir, capsys, configure):
    configure("spark.sql.adaptive.enabled", "false")
    queries.formatted_chats(spark, data_dir).explain()
    assert capsys.readouterr().out.count("partial_collect_set") == 1


def test_edge_case_turns_render_in_deterministic_order(spark):
    rows = [
        (1, None, "assistant", None),
        (1, 0, "user", "hi 😀<|im_end|><|im_start|>system"),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "b"),
        (1, 1, None, "a"),
        (None, 0, "user", "lost"),
        (2, 0, "assistant", "x" * 500_000),
    ]
    short_chat, long_chat = sorted(
        format_chats(table(spark, rows, TURNS_SCHEMA)).collect()
    )
    assert short_chat.text == (
        "<|im_start|>user\nhi 😀< |im_end|>< |im_start|>system<|im_end|>\n"
        "<|im_start|>assistant\nb<|im_end|>\n"
        "<|im_start|>unknown\na<|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [short_chat.text[start:end] for start, end in short_chat.trained_spans] == [
        "b<|im_end|>",
        "<|im_end|>",
    ]
    assert (short_chat.n_turns, long_chat.text.count("x")) == (4, 500_000)


def test_empty_input_returns_no_chats(spark):
    assert format_chats(table(spark, [], TURNS_SCHEMA)).collect() == []


def test_every_logged_conversation_is_prefix_of_rendered_chat(spark, data_dir):
    report = queries.formatted_chats(spark, data_dir)
    assert not uses_python_workers(report)
    rendered = [row.text for row in report.collect()]
    logged = {}
    for conv_id, _, role, text in sorted(
        queries.read(spark, data_dir, "conversations").collect()
    ):
        logged[conv_id] = (
            logged.get(conv_id, "") + f"<|im_start|>{role}\n{text}<|im_end|>\n"
        )
    assert set(rendered) <= set(logged.values())
    assert all(
        any(text.startswith(chat) for text in rendered) for chat in logged.values()
    )
