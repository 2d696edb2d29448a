"""Tests for phone and email normalization. All contact data is synthetic."""

from functools import partial

from ordermill.functions.contacts import (
    fill_missing_email,
    phone_shape,
    standardize_phone,
)
from tests.support import evaluate


def test_standardize_phone_removes_non_digits(spark):
    expected = {
        "+99 (555) 010-2030": "995550102030",
        "555-010-2030": "5550102030",
        "+99 20 7946 0000": "992079460000",
        "0055501020": "0055501020",
        "0-800-555-KILN": "0800555",
        "ext. 12": "12",
        "555\n0102": "5550102",
    }
    assert evaluate(spark, standardize_phone, expected) == expected


def test_standardize_phone_keeps_unicode_digits_and_removes_superscripts(spark):
    assert evaluate(spark, standardize_phone, ["๐๘-1٣²"]) == {"๐๘-1٣²": "๐๘1٣"}


def test_phones_without_digits_become_null(spark):
    assert set(
        evaluate(spark, standardize_phone, [None, "", "   ", "nan", "call me"]).values()
    ) == {None}


def test_missing_emails_are_filled_with_placeholder(spark):
    missing = [None, "", "   ", "\t\u00a0", "nan", " NaN "]
    assert set(evaluate(spark, fill_missing_email, missing).values()) == {
        "unknown@domain.com"
    }
    fill_with_custom_placeholder = partial(
        fill_missing_email, placeholder="none@shop.example"
    )
    assert set(evaluate(spark, fill_with_custom_placeholder, missing).values()) == {
        "none@shop.example"
    }


def test_existing_emails_are_stripped_but_not_validated(spark):
    expected = {
        "a@shop.example": "a@shop.example",
        "\u2003A@Shop.example\n": "A@Shop.example",
        "nancy": "nancy",
    }
    assert evaluate(spark, fill_missing_email, expected) == expected


def test_phone_shape_masks_digits_and_letters(spark):
    expected = {
        "+99 (555) 01-KILN x2": "+99 (999) 99-A A9",
        " ๐๘ é²": " 99 A²",
        "": "",
        None: None,
    }
    assert evaluate(spark, phone_shape, expected) == expected
