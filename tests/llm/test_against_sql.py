"""Tests that compare corpus queries with their reference SQL, run in DuckDB on the same tables."""

import duckdb
import pyarrow as pa
import pytest

from deedmill.llm import queries, sql
from tests.compare import assert_same_rows
from tests.llm import corpora

REFERENCE_SQL = {
    queries.exact_dedup: sql.EXACT_DEDUP_SQL,
    queries.line_dedup: sql.LINE_DEDUP_SQL,
    queries.benchmark_decontamination: sql.BENCHMARK_HITS_SQL,
}


@pytest.fixture(scope="module")
def mixed_corpus(tmp_path_factory, small_corpus) -> str:
    """Write typical and edge-case documents, with duplicate rows, a duplicate id and null ids."""
    edge_case_rows = list(corpora.edge_case_texts().items())
    short_rows = [
        (doc_id, text) for doc_id, text in edge_case_rows if len(text or "") < 10_000
    ]
    shared_id_rows = [(doc_id, text) for _, text in short_rows for doc_id in (7, None)]
    rows = (
        corpora.read_pairs(small_corpus, "documents")
        + edge_case_rows
        + short_rows
        + shared_id_rows
    )
    items = corpora.read_pairs(small_corpus, "benchmark") + corpora.BENCHMARK_ROWS
    return corpora.write_corpus(tmp_path_factory.mktemp("mixed-corpus"), rows, items)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, mixed_corpus, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{mixed_corpus}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(REFERENCE_SQL[query]))
    actual = query(spark, mixed_corpus).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
