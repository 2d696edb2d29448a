"""Compute exact statistics for every column of a table in a single scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
)

from ordermill.functions.money import coalesce_zero
from ordermill.functions.text import named, strip
from ordermill.sources.literals import create_small_dataframe

# Each value is stored in the struct field for its type, because casting numbers to strings is slow.
_VALUE_FIELD_TYPES = {"whole": "long", "real": "double", "text": "string"}


def _to_value_struct(field: StructField) -> Column:
    value = named(field.name)
    if isinstance(field.dataType, IntegralType):
        field_values = {"whole": value}
    elif isinstance(field.dataType, FloatType | DoubleType):
        field_values = {"real": F.when(~F.isnan(value), value)}
    else:
        field_values = {"text": value}
    return F.struct(
        *(
            field_values.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in _VALUE_FIELD_TYPES.items()
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Count each column's rows, missing values (null or NaN) and distinct non-missing values.

    String columns also get a blank count and a maximum length.
    """
    unpivoted = df.select(
        F.posexplode(F.array(*map(_to_value_struct, df.schema))).alias(
            "position", "cell"
        )
    )
    value_counts = (
        unpivoted.select("position", "cell.*")
        .groupBy("position", *_VALUE_FIELD_TYPES)
        .count()
    )
    is_missing = F.isnull("whole") & F.isnull("real") & F.isnull("text")
    stats = value_counts.groupBy("position").agg(
        F.sum("count").alias("num_rows"),
        F.sum(F.when(is_missing, F.col("count"))).alias("num_null"),
        F.count_if(~is_missing).alias("num_distinct"),
        F.sum(F.when(strip("text") == "", F.col("count"))).alias("num_blank"),
        F.max(F.length("text")).alias("max_length"),
    )
    column_metadata = create_small_dataframe(
        df.sparkSession,
        [
            (position, field.name, isinstance(field.dataType, StringType))
            for position, field in enumerate(df.schema)
        ],
        "position int, column_name string, is_text boolean",
    )
    return column_metadata.join(stats, "position", "left").select(
        "column_name",
        *(
            coalesce_zero(metric).alias(metric)
            for metric in ("num_rows", "num_null", "num_distinct")
        ),
        F.when(F.col("is_text"), coalesce_zero("num_blank")).alias("num_blank"),
        F.when(F.col("is_text"), F.col("max_length")).alias("max_length"),
    )
