"""CSV I/O that round-trips leading and trailing whitespace, quotes, backslashes and line breaks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from ordermill.functions.text import named
from ordermill.sources.outputs import replacing_outputs

# RFC 4180 quoting. Spark's defaults would escape with backslashes, trim values and drop microseconds.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _nested_columns(schema: StructType) -> dict[str, DataType]:
    return {
        f.name: f.dataType
        for f in schema
        if isinstance(f.dataType, ArrayType | MapType | StructType)
    }


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV files to a new folder. Nested columns, which CSV does not support, are serialized as JSON."""
    serialized = df.withColumns(
        {name: F.to_json(named(name)) for name in _nested_columns(df.schema)}
    )
    serialized.write.save(folder, "csv", lineSep="\n", **CSV_OPTIONS)


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType
) -> DataFrame:
    """Read files written by :func:`write_csv`. All values round-trip except empty strings, which become null."""
    nested_types = _nested_columns(schema)
    csv_schema = StructType(
        [
            (
                StructField(field.name, StringType())
                if field.name in nested_types
                else field
            )
            for field in schema
        ]
    )
    df = spark.read.options(**CSV_OPTIONS).csv(
        paths, csv_schema, multiLine=True, lineSep="\n", mode="FAILFAST"
    )
    return df.withColumns(
        {
            name: F.from_json(named(name), data_type)
            for name, data_type in nested_types.items()
        }
    )


def replace_csv_outputs(
    spark: SparkSession, folder: str, outputs: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Overwrite ``<folder>/<name>`` with each output as standard CSV, and read the outputs back.

    All outputs are staged before any is replaced. See :func:`replacing_outputs` for how old outputs are handled.
    """
    with replacing_outputs(spark, folder) as staging:
        for name, df in outputs.items():
            write_csv(df, f"{staging}/{name}")
    return [
        read_csv(spark, f"{folder}/{name}", df.schema) for name, df in outputs.items()
    ]


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read any CSV with a header as strings. Schema inference would turn the phone number ``0123`` into 123."""
    return spark.read.options(**CSV_OPTIONS).csv(
        path, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
