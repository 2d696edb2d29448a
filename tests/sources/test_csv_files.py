import itertools
import math

from ordermill.sources.csv_files import read_csv, write_csv
from ordermill.sources.literals import create_small_dataframe
from tests.shop import feed_timestamp


def round_trip(spark, tmp_path, records, schema):
    input_df = create_small_dataframe(
        spark,
        [(i, *record) for i, record in enumerate(records)],
        f"number int, {schema}",
    )
    write_csv(input_df.select(*input_df.columns[1:], "number"), str(tmp_path / "out"))
    result_df = read_csv(
        spark,
        str(tmp_path / "out"),
        input_df.select(*input_df.columns[1:], "number").schema,
    )
    return [
        tuple(row.values())
        for row in result_df.orderBy("number").drop("number").toArrow().to_pylist()
    ]


def test_round_trip_preserves_special_characters_and_long_strings(spark, tmp_path):
    tokens = [
        "0",
        " ",
        "\t",
        "\n",
        "\r",
        '"',
        "\\",
        ",",
        "#",
        "\x00",
        "\ufeff",
        "é🙂",
        "null",
    ]
    records = [
        ("".join(parts),)
        for size in (1, 2, 3)
        for parts in itertools.product(tokens, repeat=size)
    ]
    records.append(("long " * 50_000,))
    assert round_trip(spark, tmp_path, records, "text string") == records


def test_round_trip_converts_empty_string_to_null(spark, tmp_path):
    assert round_trip(spark, tmp_path, [("",), (None,)], "text string") == [
        (None,),
        (None,),
    ]


def test_round_trip_preserves_numbers_timestamps_and_arrays(spark, tmp_path):
    records = [
        (0.1 + 0.2, 2**63 - 1, feed_timestamp(1.0000001), ["a,b", None]),
        (5e-324, -1, None, []),
        (math.inf, None, None, None),
    ]
    assert (
        round_trip(
            spark,
            tmp_path,
            records,
            "x double, id bigint, t timestamp, tags array<string>",
        )
        == records
    )
