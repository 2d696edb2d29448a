"""Helpers for building small test corpora. All text is synthetic."""

import random

from ordermill.sources.literals import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\r\x0b\x0c",
    "\x00",
    "123 ?!",
    "İ ß ǅ 🙂",
    "字" * 3000,
    "x" * 300_000,
]


def random_text(
    seed,
    num_words,
    syllables=("ba", "ko", "ri", "mu", "te", "sol", "né", "vi", "dra", "gu"),
):
    """Generate ``num_words`` random words. Different seeds are unlikely to produce the same sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def random_strings(fragments, count, max_fragments, seed=0):
    """Generate ``count`` random strings, each built from up to ``max_fragments`` edge-case fragments."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def documents(spark, rows, schema=DOCUMENT_SCHEMA):
    return create_small_dataframe(spark, rows, schema)


def make_edge_case_rows(texts=()):
    """Return numbered rows for ``texts`` and the edge cases, plus a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (1, random_text(-1, 30)), (None, random_text(-2, 30))]


def to_utf8(texts):
    return [(text or "").encode() for text in texts]
