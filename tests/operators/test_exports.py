"""Tests for export line parsing. The lines are synthetic, and most are intentionally malformed."""

from ordermill.operators.exports import parse_customer_lines, parse_order_lines
from ordermill.sources.literals import create_small_dataframe
from ordermill.sources.schemas import ORDER_EXPORT_SCHEMA
from tests.shop import ORDER_EXPORT_HEADER


def parse_lines(spark, parser, lines, *columns):
    rows = parser(
        create_small_dataframe(
            spark, [(line,) for line in lines], "line string"
        ).repartition(2)
    ).collect()
    return {
        row.line: (
            row[columns[0]]
            if len(columns) == 1
            else tuple(row[name] for name in columns)
        )
        for row in rows
    }


def test_order_fields_are_unquoted_but_not_trimmed(spark):
    expected = {
        "1,007,2024-07-01,-12.50, eur ,done": (
            1,
            7,
            "2024-07-01",
            -12.5,
            " eur ",
            "done",
        ),
        '"1","","a,b","3","""","say ""hi"""': (1, None, "a,b", 3.0, '"', 'say "hi"'),
        ",,,,,": (None,) * 6,
        f"{'9' * 18},,,,,a\\": (10**18 - 1, None, None, None, None, "a\\"),
    }
    assert (
        parse_lines(
            spark,
            parse_order_lines,
            [ORDER_EXPORT_HEADER, "", *expected],
            *ORDER_EXPORT_SCHEMA.names,
        )
        == expected
    )


def test_rejected_order_lines_report_first_failed_check(spark):
    lines_by_reason = {
        "bad_shape": [
            " ",
            "x,2,,3,",
            "1,2,,3,,,",
            '1,2,"open,3,,',
            '1,2,a"b,3,,',
            '1,2,"a" ,3,,',
        ],
        "bad_id": [
            "x,2,,y,,",
            "1,-2,,3,,",
            " 1,2,,3,,",
            "1.0,2,,3,,",
            f"{'1' * 19},2,,3,,",
            "๑,2,,3,,",
        ],
        "bad_amount": [
            "1,2,,1e3,,",
            "1,2,,.5,,",
            "1,2,,5.,,",
            "1,2,,+5,,",
            "1,2,,NaN,,",
            '1,2,,"1,5",,',
        ],
    }
    expected = {
        line: (reason, *[None] * 6)
        for reason, lines in lines_by_reason.items()
        for line in lines
    }
    assert (
        parse_lines(
            spark,
            parse_order_lines,
            expected,
            "reject_reason",
            *ORDER_EXPORT_SCHEMA.names,
        )
        == expected
    )


def test_long_field_is_not_truncated(spark):
    line = '1,2,,3,,"' + 'ab""' * 50_000 + '"'
    assert parse_lines(spark, parse_order_lines, [line], "status") == {
        line: 'ab"' * 50_000
    }


def test_customer_line_must_be_single_json_object(spark):
    invalid_lines = [
        " ",
        "null",
        "7",
        '"text"',
        "[{}]",
        '{"a": 1',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    expected = dict.fromkeys(invalid_lines, "bad_json") | dict.fromkeys(
        ["{}", ' {"a": [1, {"b": 2}]} ']
    )
    assert (
        parse_lines(spark, parse_customer_lines, ["", *expected], "reject_reason")
        == expected
    )


def test_customer_ids_are_digits_with_or_without_quotes(spark):
    valid_ids = {"12": 12, '"012"': 12, "null": None}
    invalid_ids = [
        "-1",
        "-0",
        "1.0",
        "1e3",
        '""',
        '" 1"',
        '"1\\n"',
        "true",
        "[1]",
        "1" * 19,
    ]
    outcomes = {
        text: (value, None) for text, value in valid_ids.items()
    } | dict.fromkeys(invalid_ids, (None, "bad_id"))
    expected = {
        f'{{"customer_id": {text}}}': outcome for text, outcome in outcomes.items()
    }
    assert (
        parse_lines(
            spark, parse_customer_lines, expected, "customer_id", "reject_reason"
        )
        == expected
    )


def test_string_fields_accept_strings_and_integers(spark):
    values = {
        r'" é\"\n"': ' é"\n',
        '""': "",
        '"true"': "true",
        '"{}"': "{}",
        "-55": "-55",
        "5" * 45: "5" * 45,
    }
    values |= dict.fromkeys(
        ["5.0", "5e2", "-1.5E-30", "1e999", "false", "true", "null", "{}", '["5"]']
    )
    expected = {
        f'{{"phone": {text}, "email": "e"}}': (value, "e")
        for text, value in values.items()
    }
    assert (
        parse_lines(spark, parse_customer_lines, expected, "phone", "email") == expected
    )


def test_unknown_json_fields_are_preserved_in_extra_values(spark):
    line = '{"Email": "x", "em\\u0061il": "y", "tags": {"a":[1]}, "gone": null}'
    extra_values = {"Email": "x", "tags": '{"a":[1]}', "gone": None}
    assert parse_lines(
        spark, parse_customer_lines, [line], "email", "extra_values"
    ) == {line: ("y", extra_values)}


def test_duplicate_json_keys_keep_last_value(spark):
    line = '{"phone": true, "phone": "2", "a": 1, "a": 2}'
    assert parse_lines(
        spark, parse_customer_lines, [line], "phone", "extra_values"
    ) == {line: ("2", {"a": "2"})}
