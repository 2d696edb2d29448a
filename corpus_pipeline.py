"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. Every stage except the last preserves the document columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.decontamination import drop_contaminated
from ordermill.llm.jobs import PACKING_TOKENIZER, read_corpus
from ordermill.llm.language import fit_profiles, filter_known_languages
from ordermill.llm.line_dedup import dedup_lines
from ordermill.llm.near_duplicates import drop_near_duplicates
from ordermill.llm.packing import list_pieces, pack_documents
from ordermill.llm.tasks import unique_column_name
from ordermill.llm.tokenizing import get_tokenizer_path
from ordermill.llm.training import is_held_out
from ordermill.sources.scratch import Workspace


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or match no labelled language. Without labels, all are dropped."""
    return filter_known_languages(docs, fit_profiles(docs.filter(~is_held_out())))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines shared by many documents and update ``n_chars``. Documents are kept even if left empty."""
    temp_names = {
        name: unique_column_name(docs, name) for name in ("n_lines", "n_dropped")
    }
    cleaned = (
        dedup_lines(docs.withColumnsRenamed(temp_names))
        .drop(*temp_names)
        .toDF(*docs.columns)
    )
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences and return the position of each piece."""
    return list_pieces(pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER)))


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``. Each output is written as Parquet and replaces the previous one."""
    docs = read_corpus(spark, sf_dir)
    with Workspace() as pipeline_workspace:
        for _, stage in STAGES:
            with Workspace() as stage_workspace:
                result = stage_workspace.keep(stage(spark, docs, sf_dir))
            pipeline_workspace.release(docs)
            docs = result
        return pipeline_workspace.keep(docs)
