from collections import Counter

import numpy as np
import pytest
from ordermill.llm.language import (
    Trigrams,
    fit_profiles,
    identify_languages,
    filter_known_languages,
)
from ordermill.llm.words import splitmix64
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, to_utf8, random_text
from tests.support import to_multiset

LABELLED_SCHEMA = "text string, lang string, score string"
SYLLABLES = {
    "aa": ["ka", "lu", "mi", "to"],
    "bb": ["str", "ön", "eck", "sch"],
    "cc": ["да", "ст", "ви", "ор"],
}


def brute_force_bundle(text, dimensions):
    def encode_letter(letter, rotations):
        bits = np.unpackbits(
            splitmix64(
                ord(letter) * (dimensions // 64) + np.arange(dimensions // 64)
            ).view(np.uint8)
        )
        return np.roll(1 - 2 * bits.astype(int), 64 * rotations)

    letters = "".join(char if char.isalpha() else " " for char in f" {text.lower()} ")
    counts = Counter(
        trigram
        for trigram in zip(letters, letters[1:], letters[2:], strict=False)
        if trigram[1] != " "
    )
    trigram_vectors = (
        count.bit_length()
        * encode_letter(a, 2)
        * encode_letter(b, 1)
        * encode_letter(c, 0)
        for (a, b, c), count in counts.items()
    )
    return sum(trigram_vectors, np.zeros(dimensions))


def test_trigram_bundles_match_brute_force():
    texts = [
        random_text(1, 200),
        "The THE the, the!",
        *(text or "" for text in EDGE_CASE_TEXTS),
    ]
    actual = Trigrams(to_utf8(texts)).bundles(np.arange(len(texts)), 256)
    assert np.array_equal(actual, [brute_force_bundle(text, 256) for text in texts])


def test_rejects_texts_without_letters_or_in_unknown_scripts(spark):
    labelled = [
        (random_text(seed, 40, syllables), lang, "own")
        for lang, syllables in SYLLABLES.items()
        for seed in range(3)
    ]
    unlabelled = (random_text(9, 12, SYLLABLES["cc"]), None, "own")
    greek = (random_text(9, 300, ["κα", "λο", "μη", "τω"]), None, "own")
    df = documents(
        spark,
        [*labelled, unlabelled, greek, (None, "aa", "own"), ("12 ?", "dd", "own")],
        LABELLED_SCHEMA,
    )
    profiles = fit_profiles(df)
    assert profiles.languages == ("aa", "bb", "cc")
    predictions = {
        row.text: (row.lang_pred, row.score)
        for row in identify_languages(df, profiles).collect()
    }
    assert predictions[None] == predictions["12 ?"] == ("und", 0.0)
    assert predictions[unlabelled[0]][0] == "cc"
    assert to_multiset(filter_known_languages(df, profiles)) == Counter(
        [*labelled, unlabelled]
    )


@pytest.mark.parametrize(("labels", "expected"), [([], "und"), (["zz", "yy"], "yy")])
def test_predict_handles_empty_profiles_and_ties(spark, labels, expected):
    profiles = fit_profiles(
        documents(
            spark, [("some words", label, "") for label in labels], LABELLED_SCHEMA
        )
    )
    assert profiles.predict([b"some words"])[0].tolist() == [expected]
