"""Tests for named queries on edge-case and empty tables, using reference SQL where available."""

import pytest

from starcast.llm import queries, queries_sql
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.corpus import run_sql, read_sample_rows

REFERENCE_SQL = {
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.word_pair_duplicates: queries_sql.WORD_PAIR_DUPLICATES,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
}
ROW_WISE_QUERIES = {
    queries.piece_digests: "documents",
    queries.document_languages: "documents",
    queries.page_texts: "pages",
    queries.section_token_counts: "documents",
    queries.document_quality: "documents",
}


@pytest.mark.parametrize("tables", ["small_tables", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_exact_queries_match_reference_sql(spark, request, query, tables):
    input_dir = request.getfixturevalue(tables)
    columns, expected = run_sql(REFERENCE_SQL[query], input_dir)
    result_df = query(spark, input_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("tables", ["odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("query", ROW_WISE_QUERIES)
def test_row_wise_queries_process_every_row_without_shuffle(
    spark, request, query, tables
):
    input_dir = request.getfixturevalue(tables)
    result_df = query(spark, input_dir)
    plan = physical_plan(result_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    rows = result_df.collect()
    assert {row[0] for row in rows} == read_sample_rows(
        input_dir, ROW_WISE_QUERIES[query]
    ).keys()
    assert all(row[-1] is not None and "extra" not in row for row in rows)
