import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ordermill.llm.line_dedup import LineRule, LineRuns, dedup_batch, dedup_lines
from ordermill.sources import files
from tests.llm.corpus import documents, random_strings, make_edge_case_rows
from tests.support import Stopped, to_multiset, get_physical_plan

BOILERPLATE_LINE = "This line is exactly forty letters long."
RULE = LineRule(min_chars=4, min_documents=3)


def brute_force_line_dedup(rows, rule):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < rule.min_chars
            or len(doc_ids_by_line[normalize(line)]) < rule.min_documents
            or doc_id == max(doc_ids_by_line[normalize(line)] - {None})
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_dedup_lines_matches_brute_force_on_edge_cases(spark):
    rows = make_edge_case_rows(
        random_strings(
            ["ab", "AB", "É", "é", " ", "\t", "\r", "\u00a0", "\n", "\n", "\n"], 400, 40
        )
    )
    assert to_multiset(dedup_lines(documents(spark, rows), RULE)) == Counter(
        brute_force_line_dedup(rows, RULE)
    )


def test_thresholds_are_inclusive_and_temp_columns_do_not_collide(spark):
    short_line = BOILERPLATE_LINE[1:]
    rare_line = BOILERPLATE_LINE.replace("This", "That")
    rows = [
        (
            i,
            "\n".join(
                [
                    BOILERPLATE_LINE,
                    short_line,
                    *[rare_line] * min(i, 2),
                    BOILERPLATE_LINE,
                ]
            ),
            "r",
            "l",
            "n",
        )
        for i in range(5)
    ]
    schema = "doc_id int, text string, row string, lines string, n_lines string"
    deduped_df = dedup_lines(documents(spark, rows, schema), batches=1)
    assert set(to_multiset(deduped_df, "doc_id", "n_dropped", "row", "lines")) == {
        (i, 2 * (i < 4), "r", "l") for i in range(5)
    }


def test_runs_persist_across_jobs_and_are_compacted(spark, tmp_path):
    def process_batch(doc_ids):
        runs = LineRuns(spark, str(tmp_path), RULE, runs_per_level=2)
        deduped_df = dedup_batch(
            documents(spark, [(doc_id, BOILERPLATE_LINE) for doc_id in doc_ids]), runs
        )
        return [row.doc_id for row in deduped_df.collect() if row.n_dropped], list(
            map(len, runs.levels)
        )

    assert process_batch([8, 9]) == ([], [1])
    assert process_batch([8, 9]) == ([], [0, 1])
    assert process_batch([3]) == ([3], [1, 1])
    assert len(LineRuns(spark, str(tmp_path), RULE).unused_runs()) == 2
    with pytest.raises(ValueError, match="were built for"):
        LineRuns(spark, str(tmp_path))


def test_hot_key_rows_are_capped_and_failed_batch_is_not_committed(
    spark, tmp_path, monkeypatch, capsys
):
    def simulate_crash(*args):
        raise Stopped

    lines_df = spark.range(5000).select(
        F.lit(b"hot").alias("key"), F.col("id").alias("doc_id")
    )
    runs = LineRuns(spark, str(tmp_path), RULE)
    runs.add(lines_df)
    stored_df = spark.read.parquet(f"{tmp_path}/{runs.levels[0][0]}")
    assert sorted(row.doc_id for row in stored_df.collect()) == [4997, 4998, 4999]
    assert re.search(
        "SortMergeJoin LeftAnti", get_physical_plan(runs.surviving(stored_df), capsys)
    )
    runs.add(lines_df)
    assert (
        spark.read.schema(stored_df.schema)
        .parquet(f"{tmp_path}/{runs.levels[0][1]}")
        .isEmpty()
    )

    monkeypatch.setattr(files, "create_text", simulate_crash)
    with pytest.raises(Stopped):
        runs.add(lines_df)
    assert (
        LineRuns(spark, str(tmp_path), RULE).levels
        == runs.levels
        == [runs.levels[0][:2]]
    )
