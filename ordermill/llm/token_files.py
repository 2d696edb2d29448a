"""Compressed storage for a tokenized corpus, sorted by document id.

The corpus is stored as Parquet so that Spark can commit, split and read it on any storage. Each
row is a shard of whole documents: their ids and lengths, and their tokens as one rANS stream.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import rans
from ordermill.llm.tasks import (
    Columns,
    map_partitions,
    small_batches,
    iter_text_chunks,
    to_utf8_bytes,
)
from ordermill.llm.tokenizing import CHUNK_BYTES, END_ID, TOKEN_ID_DTYPE, shared_encoder
from ordermill.llm.words import to_binary_array, counts_to_offsets
from ordermill.sources.scratch import discarding_shuffles

SHARD_TOKENS = 2_000_000

# ``part`` is the range partition that one task wrote, and ``start`` is the shard's token offset within it.
_SHARD_SCHEMA = "part int, start bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, stream binary"
# Shards are large and already compressed, so the writer must check its buffers after every row.
_WRITER_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Encode each ``text`` with the tokenizer JSON at ``tokenizer_path``, append ``end_id``, and write to a new folder.

    Documents are sorted by ``doc_id``, nulls first, with ties broken by a hash of the text. A null or
    empty text encodes to just ``end_id``. The texts are shuffled once, to range-partition them by id.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        start, doc_ids, lengths, tokens = 0, [], [], []

        def build_shard() -> Columns:
            return (
                [partition_id],
                [start],
                [sum(lengths)],
                [doc_ids],
                [lengths],
                [rans.encode(np.concatenate(tokens))],
            )

        for batch in batches:
            for row_slice, texts in iter_text_chunks(
                batch["text"], min(CHUNK_BYTES, shard_tokens)
            ):
                partition_id = batch["part"][0].as_py()
                ids, offsets = shared_encoder(definition).encode(texts)
                tokens.append(np.insert(ids, offsets[1:], end_id))
                doc_ids += batch["doc_id"][row_slice].to_pylist()
                lengths += (np.diff(offsets) + 1).tolist()
                if sum(lengths) >= shard_tokens:
                    yield build_shard()
                    start, doc_ids, lengths, tokens = start + sum(lengths), [], [], []
        if tokens:
            yield build_shard()

    texts = documents.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("tie"), "text"
    )
    sorted_texts = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    partitioned_texts = sorted_texts.select(
        F.spark_partition_id().alias("part"),
        "doc_id",
        to_utf8_bytes("text").alias("text"),
    )
    with discarding_shuffles(documents.sparkSession), small_batches(
        documents.sparkSession, 4 * CHUNK_BYTES
    ):
        map_partitions(
            partitioned_texts, _SHARD_SCHEMA, encode_partition
        ).write.options(**_WRITER_OPTIONS).parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids) for each document in the folder. A corrupt block fails the read.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian 32-bit
    integers. Shards are decoded by the tasks that read them; the driver collects only one total per file.
    """
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(folder)
    token_counts = dict(sorted(shards.groupBy("part").sum("n_tokens").collect()))
    partition_offsets = dict(
        zip(
            token_counts,
            counts_to_offsets(list(token_counts.values())).tolist(),
            strict=False,
        )
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_index in range(len(batch)):
                (shard,) = batch.slice(row_index, 1).to_pylist()
                ids = rans.decode(shard["stream"])
                offsets = counts_to_offsets(shard["lengths"])
                if len(ids) != offsets[-1]:
                    raise rans.CorruptStreamError(
                        "A shard's lengths do not add up to its tokens"
                    )
                packed_ids = to_binary_array(
                    ids, offsets * TOKEN_ID_DTYPE.itemsize
                ).cast(pa.binary())
                starts = (
                    partition_offsets[shard["part"]] + shard["start"] + offsets[:-1]
                )
                yield shard["doc_ids"], starts, shard["lengths"], packed_ids

    return map_partitions(
        shards,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        decode_partition,
    )
