"""Parse the lines of the stores' export files into typed rows.

Both parsers keep every column of their input, add the declared fields, and add a ``reject_reason``
that is null for accepted lines. The fields of a rejected line are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.sources.schemas import CUSTOMER_EXPORT_SCHEMA, ORDER_EXPORT_SCHEMA

# Ids have at most 18 digits, so they always fit in a 64-bit integer.
_ID_PATTERN = "[0-9]{1,18}"
_AMOUNT_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# Matches the parser's string form of a JSON object, array, boolean or float, including one that overflows.
_NON_TEXT_VALUE_PATTERN = (
    r'\A(?:[{\[]|(?:true|false|"-?Infinity"|-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?)\z)'
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _build_order_line_pattern(**field_patterns: str) -> str:
    """Build a regex for a line with the declared fields; each named field must be empty or match its pattern."""
    fields = [
        (
            f'(?:"(?:{field_patterns[name]})?"|{field_patterns[name]})?'
            if name in field_patterns
            else _CSV_FIELD_PATTERN
        )
        for name in ORDER_EXPORT_SCHEMA.names
    ]
    return rf"\A{','.join(fields)}\z"


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV order lines; empty lines and headers are skipped, and nothing is trimmed.

    Reject reasons are ``bad_shape``, ``bad_id`` and ``bad_amount``. Parsing uses regular expressions
    because Spark's CSV parser would silently repair stray quotes and accept amounts such as ``1e3``.
    """
    line = F.col("line")
    reason = (
        F.when(
            line.rlike(
                _build_order_line_pattern(
                    order_id=_ID_PATTERN,
                    customer_id=_ID_PATTERN,
                    total_amount=_AMOUNT_PATTERN,
                )
            ),
            None,
        )
        .when(
            line.rlike(
                _build_order_line_pattern(order_id=_ID_PATTERN, customer_id=_ID_PATTERN)
            ),
            "bad_amount",
        )
        .when(line.rlike(_build_order_line_pattern()), "bad_id")
        .otherwise("bad_shape")
    )
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    fields = F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))
    typed_columns = {
        field.name: _unquote_field(F.col("_om_fields")[position]).cast(field.dataType)
        for position, field in enumerate(ORDER_EXPORT_SCHEMA)
    }
    return (
        lines.filter(~line.isin("", ",".join(ORDER_EXPORT_SCHEMA.names)))
        .withColumn("reject_reason", reason)
        .withColumn("_om_fields", F.when(F.isnull("reject_reason"), fields))
        .withColumns(typed_columns)
        .drop("_om_fields")
    )


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns via a generator. With a projection, Spark would inline them into every later filter."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def _with_json_fields(lines: DataFrame) -> DataFrame:
    """Add the keys (``_om_names``) and values (``_om_texts``), reversed, of each line that is exactly one JSON object."""
    # Spark stops parsing after the first value. Wrapping the line in an array that must end with
    # a sentinel ensures the object is complete and has no trailing content.
    sentinel = F.xxhash64("line").cast("string")
    wrapped = F.concat(F.lit("["), "line", F.lit(',{"mark":'), sentinel, F.lit("}]"))
    parsed = _with_columns_evaluated_once(
        lines,
        _om_objects=F.from_json(
            wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS
        ),
    )
    fields = F.when(
        F.get("_om_objects", 1)["mark"] == sentinel, F.get("_om_objects", 0)
    )
    names = F.reverse(F.map_keys(fields))
    values = F.reverse(F.map_values(fields))
    return _with_columns_evaluated_once(parsed, _om_names=names, _om_texts=values).drop(
        "_om_objects"
    )


def _get_json_field(name: Column) -> Column:
    """Return a JSON field as text, using the last occurrence of a duplicate key."""
    return F.get("_om_texts", (F.array_position("_om_names", name) - 1).cast("int"))


def _get_json_text_field(name: str) -> Column:
    """Return a JSON field as text if it is a string or an integer, otherwise null."""
    text = _get_json_field(F.lit(name))
    # Only values that look like another JSON type need a second parse to check whether they were quoted.
    is_string = (
        F.schema_of_variant(
            F.from_json("line", f"{name} variant", _STRICT_JSON_OPTIONS)[name]
        )
        == "STRING"
    )
    return F.when(~text.rlike(_NON_TEXT_VALUE_PATTERN) | is_string, text)


def parse_customer_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON customer lines; empty lines are skipped.

    Reject reasons are ``bad_json`` and ``bad_id``. Text fields accept strings and integers,
    and are null for any other value. Unknown fields are kept in the ``extra_values`` map, with
    nested values as JSON text.
    """
    customer_id = _get_json_field(F.lit("customer_id"))
    # The parser reads the number -0 as 0, so substitute -1 to detect the sign.
    is_signed = (
        F.get_json_object(F.replace("line", F.lit("-0"), F.lit("-1")), "$.customer_id")
        == "-1"
    )
    is_bad_id = ~customer_id.rlike(rf"\A{_ID_PATTERN}\z") | (
        (customer_id == "0") & is_signed
    )
    unknown_keys = F.sort_array(
        F.array_except("_om_names", F.lit(CUSTOMER_EXPORT_SCHEMA.names))
    )
    fields = {
        "customer_id": customer_id.try_cast(
            CUSTOMER_EXPORT_SCHEMA["customer_id"].dataType
        ),
        **{
            name: _get_json_text_field(name)
            for name in CUSTOMER_EXPORT_SCHEMA.names
            if name != "customer_id"
        },
        "extra_values": F.map_from_arrays(
            unknown_keys, F.transform(unknown_keys, _get_json_field)
        ),
    }
    return (
        _with_json_fields(lines.filter(F.col("line") != ""))
        .withColumn(
            "reject_reason",
            F.when(F.isnull("_om_names"), "bad_json").when(is_bad_id, "bad_id"),
        )
        .withColumns(
            {
                name: F.when(F.isnull("reject_reason"), value)
                for name, value in fields.items()
            }
        )
        .drop("_om_names", "_om_texts")
    )


def get_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the accepted lines as typed rows."""
    return parsed.filter(F.isnull("reject_reason")).drop("line", "reject_reason")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the source, raw text and reject reason of each rejected line."""
    source_columns = [
        name for name in ("line_id", "file_name") if name in parsed.columns
    ]
    return parsed.filter(F.isnotnull("reject_reason")).select(
        *source_columns, "line", "reject_reason"
    )
