"""Check that every query runs on empty tables and returns the expected row count."""

import pytest

from starcast.plans.catalog import named_queries

EMPTY_INPUT_ROW_COUNTS = {
    "compare_models": 3,
    "count_examples": 1,
    "forest_cross_validation": 9,
    "forest_feature_importance": 20,
    "mlp_fit": 611,
    "mlp_resume_training": 611,
    "mlp_save_load": 611,
    "mlp_train": 611,
    "rmse": 1,
    "tune_rating_model": 8,
}


@pytest.mark.parametrize(
    ("name", "query"), named_queries().items(), ids=named_queries()
)
def test_row_count_on_empty_tables(spark, empty_tables, name, query):
    assert len(query(spark, empty_tables).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
