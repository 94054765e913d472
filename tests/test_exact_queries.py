"""Check that every query with reference SQL returns the same rows as that SQL in DuckDB."""

import importlib
import importlib.util

import pytest

from starcast.plans.catalog import named_queries
from tests.helpers import assert_same_rows, run_sql

QUERIES = named_queries()


def get_reference_sql(name):
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), name.upper(), None)
    return None


EXACT_QUERIES = [name for name in QUERIES if get_reference_sql(name)]

# These queries use joins or row numbering, so they execute differently on large tables.
SCALE_DEPENDENT_QUERIES = [
    "attribute_dictionary",
    "attribute_matrix_by_state",
    "concat_tip_text",
    "frequent_strategies",
    "merge_business_dump",
    "noun_ratings",
    "nouns_by_frequency",
    "refresh_attribute_cells",
    "stream_noun_counts",
    "stream_tip_ingest",
    "tips_outside_state",
    "tokens_by_business",
    "tokens_in_vocabulary",
    "top_nouns_by_business",
    "update_noun_counts",
    "vocabulary_coverage",
]


def assert_query_matches_sql(spark, name, tables_dir):
    columns, expected = run_sql(get_reference_sql(name), tables_dir)
    result_df = QUERIES[name](spark, tables_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), expected)
    return expected


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_sample_tables(spark, medium_tables, name):
    assert assert_query_matches_sql(spark, name, medium_tables)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_edge_cases(spark, awkward_tables, name):
    assert assert_query_matches_sql(spark, name, awkward_tables)


@pytest.mark.parametrize("name", SCALE_DEPENDENT_QUERIES)
def test_matches_sql_without_broadcast_joins(spark, awkward_tables, at_scale, name):
    assert assert_query_matches_sql(spark, name, awkward_tables)
