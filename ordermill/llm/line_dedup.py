"""Cross-document line deduplication using LSM-style sorted runs of line hashes.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. Each batch of documents is
sort-merge anti-joined against the existing runs, and the remaining entries are written as a new run:
sorted key hashes, each with the largest ids of the documents that contain it. Only enough ids are kept
to classify a line as repeated, so even the most frequent line takes just a few rows, and adding
a document is idempotent. Full levels are compacted into the next level.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from ordermill.llm.tasks import columns_except, unique_column_name, sanitize_text
from ordermill.operators.joins import (
    join_lookup,
    get_shuffle_partitions,
    force_skew_join_optimization,
)
from ordermill.operators.ranking import top_n_per_group
from ordermill.sources import files
from ordermill.sources.buckets import read_bucketed, write_bucketed
from ordermill.sources.scratch import (
    Workspace,
    discarding_shuffles,
    materialize,
    create_temporary_folder,
)

_RUN_SCHEMA = StructType().add("key", BinaryType()).add("doc_id", LongType())
_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class LineRule:
    """Thresholds for a repeated line: ``min_chars`` code points in its key, found in ``min_documents`` documents."""

    min_chars: int = 40
    min_documents: int = 5


class LineRuns:
    """Sorted runs for a corpus, persisted in a folder that later jobs can reopen. Supports one writer at a time.

    All runs use the same bucketing, so merging them needs no shuffle. A versioned manifest lists the
    active runs by level. It is written last, so a job that fails earlier leaves the active runs unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: LineRule = LineRule(),
        runs_per_level: int = 3,
    ):
        if runs_per_level < 2:
            raise ValueError("A level must hold at least two runs")
        self.spark = spark
        self.folder = folder
        self.rule = rule
        self.runs_per_level = runs_per_level
        names = files.list_folder(spark, folder) if files.exists(spark, folder) else []
        self._version = max(
            (int(name[9:-5]) for name in names if name.startswith("manifest-")),
            default=0,
        )
        state = (
            json.loads(files.read_text(spark, self._manifest(self._version)))
            if self._version
            else {}
        )
        if state.get("rule", asdict(rule)) != asdict(rule):
            raise ValueError(f"The runs in {folder} were built for {state['rule']}")
        self.levels: list[list[str]] = state.get("levels", [])
        self._buckets: int | None = state.get("buckets")

    def _manifest(self, version: int) -> str:
        return f"{self.folder}/manifest-{version:08d}.json"

    def _read(self, runs: list[str]) -> DataFrame:
        run_dfs = (
            read_bucketed(
                self.spark, f"{self.folder}/{run}", _RUN_SCHEMA, "key", self._buckets
            )
            for run in runs
        )
        # Spark 4.1 plans a union of plain scans as if their buckets were aligned, but only aligns them after a filter.
        return reduce(
            DataFrame.union, (df.filter(F.isnotnull("key")) for df in run_dfs)
        )

    def _largest(self, postings: DataFrame) -> DataFrame:
        ranked = top_n_per_group(
            postings.distinct(),
            ["key"],
            [F.desc("doc_id")],
            self.rule.min_documents,
            "rank",
        )
        return ranked.drop("rank")

    def _repeated(self) -> DataFrame:
        """Return (repeated, owner): each key that reaches ``min_documents`` across all runs, and its largest doc id."""
        postings = self._read([run for runs in self.levels for run in runs]).distinct()
        keys = postings.groupBy("key").agg(
            F.count("*").alias("documents"), F.max("doc_id").alias("owner")
        )
        return keys.filter(F.col("documents") >= self.rule.min_documents).select(
            F.col("key").alias("repeated"), "owner"
        )

    def _write(self, postings: DataFrame) -> str:
        run = f"run-{uuid.uuid4().hex}"
        with discarding_shuffles(self.spark):
            write_bucketed(postings, f"{self.folder}/{run}", "key", self._buckets)
        return run

    def add(self, lines: DataFrame) -> None:
        """Write the ``key`` and ``doc_id`` of a batch's lines as a new run, and compact any levels that become full."""
        self._buckets = self._buckets or get_shuffle_partitions(lines)
        levels = [list(runs) for runs in self.levels]
        postings = self._largest(lines.select("key", F.col("doc_id").cast("long")))
        if levels:
            is_redundant = (F.col("key") == F.col("repeated")) & (
                F.col("doc_id") <= F.col("owner")
            )
            postings = postings.join(
                self._repeated().hint("merge"), is_redundant, "left_anti"
            )
        run = self._write(postings)
        for runs in levels:
            runs.append(run)
            if len(runs) < self.runs_per_level:
                break
            run = self._write(self._largest(self._read(runs)))
            runs.clear()
        else:
            levels.append([run])
        state = {"rule": asdict(self.rule), "buckets": self._buckets, "levels": levels}
        files.create_text(
            self.spark, self._manifest(self._version + 1), json.dumps(state)
        )
        self.levels, self._version = levels, self._version + 1

    def surviving(self, lines: DataFrame) -> DataFrame:
        """Drop duplicates from already added lines with a sort-merge anti-join on the repeated keys of all runs."""
        force_skew_join_optimization(lines)
        is_duplicate = (F.col("key") == F.col("repeated")) & ~F.col(
            "doc_id"
        ).eqNullSafe(F.col("owner"))
        return lines.join(
            materialize(self._repeated()).hint("merge"), is_duplicate, "left_anti"
        )

    def unused_runs(self) -> list[str]:
        """Return the paths of compacted or uncommitted runs, which can be deleted."""
        active = {run for runs in self.levels for run in runs}
        names = files.list_folder(self.spark, self.folder)
        return [
            f"{self.folder}/{name}"
            for name in names
            if name.startswith("run-") and name not in active
        ]


def _split_lines() -> Column:
    return F.split(sanitize_text("text"), "\n")


def _strip_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_ASCII_WHITESPACE))


def _row_key() -> Column:
    """Build a join key that distinguishes rows with duplicate or null ids, unless their texts also match."""
    return F.concat_ws(":", "doc_id", F.hex(F.xxhash64("text")))


def _extract_candidate_lines(documents: DataFrame, rule: LineRule) -> DataFrame:
    """Return (row, doc_id, number, key) for each line that is long enough to be deduplicated."""
    rows = documents.select(_row_key().alias("row"), "doc_id", "text")
    lines = rows.select(
        "row",
        "doc_id",
        F.posexplode(F.transform(_split_lines(), _strip_line)).alias("number", "line"),
    )
    # lower() is much faster than translate(), but on non-ASCII lines it would change more than A-Z.
    ascii_lower = F.when(F.length("line") == F.octet_length("line"), F.lower("line"))
    key = F.unhex(
        F.md5(
            ascii_lower.otherwise(
                F.translate("line", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
            )
        )
    )
    return lines.filter(F.length("line") >= rule.min_chars).select(
        "row", "doc_id", "number", key.alias("key")
    )


def _collect_line_numbers(lines: DataFrame) -> DataFrame:
    return lines.groupBy("row").agg(F.collect_set("number").alias("numbers"))


def _rebuild_documents(
    documents: DataFrame, retained: DataFrame, rule: LineRule
) -> DataFrame:
    """Rebuild each text from its short lines and retained long lines. This is the only step that shuffles texts."""
    row_col, numbers_col, lines_col, kept_col = (
        unique_column_name(documents, name)
        for name in ("row", "numbers", "lines", "kept")
    )
    if retained.columns != [row_col, numbers_col]:
        retained = retained.toDF(row_col, numbers_col)
    joined = join_lookup(
        documents.withColumn(row_col, _row_key()), retained, [row_col], "left"
    )
    short_indices = F.transform(
        lines_col,
        lambda line, i: F.when(F.length(_strip_line(line)) < rule.min_chars, i),
    )
    kept_indices = F.sort_array(
        F.concat(F.array_compact(short_indices), F.coalesce(numbers_col, F.array()))
    )
    joined = joined.withColumn(lines_col, _split_lines()).withColumn(
        kept_col, kept_indices
    )
    n_dropped = (F.size(lines_col) - F.size(kept_col)).cast("long")
    deduped_text = F.array_join(
        F.transform(kept_col, lambda i: F.get(lines_col, i)), "\n"
    )
    return joined.withColumn(
        "text", F.when(n_dropped > 0, deduped_text).otherwise(F.col("text"))
    ).select(
        *columns_except(documents, "n_lines", "n_dropped"),
        F.size(lines_col).cast("long").alias("n_lines"),
        n_dropped.alias("n_dropped"),
    )


def dedup_batch(documents: DataFrame, runs: LineRuns) -> DataFrame:
    """Add a batch to persistent runs and deduplicate its lines against all documents added so far.

    The output has the same form as :func:`dedup_lines`. Earlier batches are not updated; reprocessing
    one evaluates it against the current runs. The largest id keeps a line, so a batch whose ids exceed
    all previous ids keeps one copy of it.
    """
    with Workspace() as workspace:
        lines = materialize(_extract_candidate_lines(documents, runs.rule))
        runs.add(lines)
        retained = workspace.keep(_collect_line_numbers(runs.surviving(lines)))
    return _rebuild_documents(documents, retained, runs.rule)


def dedup_lines(
    documents: DataFrame, rule: LineRule = LineRule(), batches: int = 4
) -> DataFrame:
    """Drop every repeated line from ``text``, except in the document with the largest ``doc_id`` that contains it.

    Adds ``n_lines`` (the original line count) and ``n_dropped``. The corpus is added to the runs in
    ``batches``, and lines are filtered after the last one, so the batch count does not affect the result.

    A null or empty text counts as one empty line and is left unchanged. Rows with the same id count as
    one document. So do all rows with a null id, which ranks below every other id.
    """
    spark = documents.sparkSession
    with Workspace() as workspace:
        lines = materialize(_extract_candidate_lines(documents, rule))
        runs = LineRuns(spark, create_temporary_folder(spark).path, rule)
        for batch in range(batches):
            runs.add(lines.filter(F.pmod(F.xxhash64("row"), batches) == batch))
        retained = workspace.keep(_collect_line_numbers(runs.surviving(lines)))
    return _rebuild_documents(documents, retained, rule)
