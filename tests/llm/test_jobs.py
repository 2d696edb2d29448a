import duckdb
import pytest

import corpus_pipeline
from ordermill.llm import sql
from tests.llm.corpus import documents

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, n_chars bigint, score string, n_lines string, `a.b` int",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn int, role string, text string",
}


def write_source(spark, source_dir, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        documents(spark, tables.get(name, []), schema).write.parquet(
            f"{source_dir}/{name}.parquet"
        )
    return str(source_dir)


@pytest.fixture(scope="module")
def empty_source(spark, tmp_path_factory):
    return write_source(spark, tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("job", [corpus_pipeline.run])
def test_empty_tables_produce_no_rows(spark, empty_source, job):
    assert job(spark, empty_source).collect() == []
