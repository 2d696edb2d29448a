import re
from collections import Counter

import numpy as np
import pytest

from ordermill.llm import words as word_module
from ordermill.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tests.llm.corpus import documents, random_strings, make_edge_case_rows
from tests.support import to_multiset, get_physical_plan

ITEM_SCHEMA = "item_id bigint, text string"
TEXT_FRAGMENTS = ["a ", "B,", "c\n", "É ", "é-", "7"]


def reference_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text, items, ngram_size):
    words = reference_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = reference_words(item)
        size = min(len(item), ngram_size)
        item_ngrams = (
            [item[start : start + size] for start in range(len(item) - size + 1)]
            if item
            else []
        )
        for start in range(len(words) - size + 1):
            if words[start : start + size] in item_ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
    )


@pytest.mark.parametrize("block_bytes", [10_000, 120])
def test_contamination_matches_brute_force_for_single_and_multiple_blocks(
    spark, block_bytes
):
    items = [
        *enumerate(
            text + "a b c" for text in random_strings(TEXT_FRAGMENTS, 12, 9, seed=5)
        )
    ]
    items += [
        items[0],
        (100, items[0][1]),
        (3, "É É"),
        (None, "77 b"),
        (101, None),
        (102, "?!"),
    ]
    rows = make_edge_case_rows(random_strings(TEXT_FRAGMENTS, 300, 60))
    results = find_contamination(
        documents(spark, rows), documents(spark, items, ITEM_SCHEMA), 4, block_bytes
    ).collect()
    assert Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in results
    ) == Counter(
        (doc_id, *brute_force_contamination(text, items, 4)) for doc_id, text in rows
    )
    for row in results:
        for span in row.spans:
            assert (
                reference_words(row.text[span.start : span.end])
                == reference_words(row.text)[span.first_word : span.end_word]
            )


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    original_window_hashes = word_module.window_hashes
    monkeypatch.setattr(
        word_module,
        "window_hashes",
        lambda hashes, size: original_window_hashes(hashes, size) & np.uint64(1),
    )
    index = BenchmarkIndex(
        ["1", "2", "3"], [b"one two three", b"four five six", b"two three"], 2
    )
    assert index.scan([b"one three five", b"Two; three!", b"three", b"four"])[2] == [
        [],
        ["1", "3"],
        [],
        [],
    ]


def test_removes_contaminated_documents_or_spans(spark, capsys):
    rows = [
        (1, "Né: the RED fox, runs. End", "s"),
        (2, "A red hen", "s"),
        (3, None, "s"),
    ]
    docs_df = documents(spark, rows, "doc_id bigint, text string, spans string")
    benchmark_df = documents(spark, [(1, "the red fox runs")], ITEM_SCHEMA)
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == Counter(rows[1:])
    assert to_multiset(remove_contaminated_spans(docs_df, benchmark_df)) == Counter(
        [(1, "Né: . End", "s"), *rows[1:]]
    )
    assert "Exchange" not in get_physical_plan(
        drop_contaminated(docs_df, benchmark_df), capsys
    )
    assert to_multiset(
        drop_contaminated(docs_df, documents(spark, [], ITEM_SCHEMA))
    ) == Counter(rows)
