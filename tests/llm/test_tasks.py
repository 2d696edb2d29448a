import re

import numpy as np
from pyspark.sql import functions as F

from ordermill.llm.tasks import annotate, iter_chunk_slices
from ordermill.llm.words import NOT_SPACE, Words
from tests.llm.corpus import documents, to_utf8, random_strings
from tests.support import to_multiset, get_physical_plan


def with_sizes(df):
    return annotate(df, "text", "size bigint", lambda texts: [list(map(len, texts))])


def test_annotate_overwrites_matching_columns_and_preserves_others(spark):
    df = documents(
        spark,
        [("né", "old", 1), (None, "old", 2)],
        "text string, SIZE string, `a.b` int",
    )
    assert with_sizes(df).columns == ["text", "a.b", "size"]
    assert set(to_multiset(with_sizes(df))) == {("né", 1, 3), (None, 2, 0)}


def test_invalid_utf8_byte_counts_as_replacement_character(spark):
    # The input is intentionally invalid UTF-8.
    df = spark.range(1).select(F.lit(b"a\xff").cast("string").alias("text"))
    assert with_sizes(df).select("size").first()[0] == 4


def test_filter_on_output_does_not_evaluate_udf_twice(spark, capsys):
    plan = get_physical_plan(
        with_sizes(documents(spark, [(1, "a")])).filter("size > 0"), capsys
    )
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, re.MULTILINE)) == 1
    assert "Exchange" not in plan


def test_chunks_cover_all_rows_and_stay_bounded_for_empty_texts():
    assert [
        len(range(9)[chunk])
        for chunk in iter_chunk_slices(np.array([0, 0, 0, 0, 0, 9000, 0, 0, 0]), 1024)
    ] == [4, 2, 3]
    assert not list(iter_chunk_slices(np.zeros(0), 1024))


def test_word_hashes_match_iff_words_are_equal():
    texts = to_utf8(
        random_strings(["a", "b", "\x00", "é", "12345678", " ", "\n"], 500, 30)
    )
    words = Words(texts, NOT_SPACE)
    expected = [word for text in texts for word in text.split()]
    assert words.spellings(np.arange(len(words))).to_pylist() == expected
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(expected, words.hashes, strict=True)))
        == len(set(expected))
        == len(set(words.hashes))
    )
