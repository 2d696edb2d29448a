import itertools

from ordermill.functions.text import (
    WHITESPACE,
    currency_code,
    currency_code_or_usd,
    is_null_or_spaces,
    status_code,
    strip,
    strip_to_null,
)
from tests.support import evaluate


def test_strip_matches_python_str_strip(spark):
    edge_chars = ["", "!", "é", "\x00", "\x7f", "\u200b", "🙂", *WHITESPACE]
    texts = [
        left + middle + right
        for left, middle, right in itertools.product(
            edge_chars, ["", "a b"], edge_chars
        )
    ]
    assert evaluate(spark, strip, texts) == {text: text.strip() for text in texts}
    assert evaluate(spark, strip_to_null, texts) == {
        text: text.strip() or None for text in texts
    }


def test_is_null_or_spaces_excludes_other_whitespace(spark):
    expected = {
        None: True,
        "": True,
        "   ": True,
        "\t": False,
        "\u00a0": False,
        "nan": False,
    }
    assert evaluate(spark, is_null_or_spaces, expected) == expected


def test_normalizes_currency_and_status_codes(spark):
    texts = [" eUr\u00a0", "none", "\t", None]
    assert list(evaluate(spark, currency_code, texts).values()) == [
        "EUR",
        "NONE",
        None,
        None,
    ]
    assert list(evaluate(spark, currency_code_or_usd, texts).values()) == [
        "EUR",
        "NONE",
        "USD",
        "USD",
    ]
    assert list(evaluate(spark, status_code, texts).values()) == [
        "eur",
        "none",
        None,
        None,
    ]
