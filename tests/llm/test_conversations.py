"""Tests for building training examples from chat turns. The turns created here are synthetic."""

import pyarrow.parquet as pq
from ordermill.llm.conversations import build_conversation_examples
from tests.llm.corpus import documents

TURN_SCHEMA = "conv_id bigint, turn int, role string, text string"


def collect_examples(spark, rows, **options):
    examples = build_conversation_examples(
        documents(spark, rows, TURN_SCHEMA), **options
    ).collect()
    return [(row.doc_id, list(map(tuple, row.turns))) for row in examples]


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "bye"),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
        (1, 0, "user", None),
    ]
    assert dict(collect_examples(spark, [*rows, rows[1], (None, 0, None, "lost")])) == {
        1: [("", False), ("a", True), ("b", True), ("bye", False)],
        None: [("lost", None)],
    }
    assert not collect_examples(spark, [])


def test_oversized_conversation_is_split_without_dropping_turns(spark):
    texts = [f"{number:04d}" for number in range(300)]
    rows = [
        (conv_id, turn * (conv_id == 1), "user", text)
        for conv_id in (1, None)
        for turn, text in enumerate(texts)
    ]
    examples = collect_examples(
        spark,
        [*rows, (3, 0, "user", "hi"), (3, 1, "assistant", "ho")],
        example_bytes=2600,
    )

    assert (3, [("hi", False), ("ho", True)]) in examples
    assert max(len(turns) for _, turns in examples) <= 25
    sequential_chunks, tied_chunks = (
        sorted(turns for doc_id, turns in examples if doc_id == conv_id)
        for conv_id in (1, None)
    )
    assert [text for turns in sequential_chunks for text, _ in turns] == texts
    assert sorted(text for turns in tied_chunks for text, _ in turns) == texts
