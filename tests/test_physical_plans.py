"""Tests for physical plan properties that affect performance at scale."""

import pytest

from starcast.plans.catalog import named_queries
from tests.helpers import physical_plan

QUERIES = named_queries()


@pytest.fixture
def plan(spark, small_tables):
    return lambda name: physical_plan(QUERIES[name](spark, small_tables))


@pytest.mark.parametrize(
    "name",
    [
        "assemble_features",
        "attribute_matrix",
        "holdout_split",
        "improve_strategy",
        "index_categorical_slots",
        "mlp_predict",
        "tips_in_state",
        "tokens_in_vocabulary",
        "train_test_split",
    ],
)
def test_query_does_not_shuffle(plan, name):
    assert "Exchange" not in plan(name).replace("BroadcastExchange", "")


@pytest.mark.parametrize(
    "name",
    [
        "attribute_matrix",
        "attribute_rating_lift",
        "category_ratings",
        "noun_ratings",
        "top_nouns_by_business",
        "unlisted_words",
        "vocabulary_coverage",
    ],
)
def test_relational_queries_avoid_python_udfs_cross_joins_and_single_partitions(
    plan, name
):
    forbidden_nodes = ["Python", "Arrow", "Cartesian", "NestedLoop", "SinglePartition"]
    plan_text = plan(name)
    assert [node for node in forbidden_nodes if node in plan_text] == []


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("business_ids_in_state")
    assert "EqualTo(state,PA)" in plan_text
    assert "ReadSchema: struct<business_id:string,state:string>" in plan_text


@pytest.mark.parametrize("name", ["tips_in_state", "tokens_in_vocabulary"])
def test_membership_filter_uses_semi_join_instead_of_in_list(plan, name):
    assert "LeftSemi" in plan(name) and "INSET" not in plan(name)


def test_top_nouns_limit_is_applied_before_shuffle(plan):
    assert "row_number(), 10, Partial" in plan("top_nouns_by_business")
