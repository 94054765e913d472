"""DuckDB SQL for the columns of the forest queries that do not depend on training."""

from starcast.plans.features_sql import (
    ALL_EXAMPLES,
    STATE_EXAMPLES,
    TOKENS_PER_BUSINESS,
)
from starcast.plans.listings_sql import ASSEMBLE_ATTRIBUTES
from starcast.plans.shared_sql import ALL_LISTINGS, USABLE

USABLE_LABELS = f"SELECT example_id, label FROM ({USABLE})"

LARGE_STATE_EXAMPLES = f"""
    SELECT business_id, state, label FROM ({ALL_EXAMPLES})
    JOIN businesses USING (business_id) WHERE state IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY state) >= 30"""

OTHER_STATE_BASELINES = f"""
    SELECT state, count(*) AS n, avg(stars) AS mean_stars,
        sqrt(avg((stars - (SELECT avg(label) FROM ({STATE_EXAMPLES}))) ^ 2)) AS baseline_rmse
    FROM ({ALL_LISTINGS}) WHERE state IS DISTINCT FROM 'PA' AND isfinite(stars)
    GROUP BY state"""

EXAMPLES_WITH_TIP_FLAG = f"""
    SELECT business_id, label, n_tokens IS NOT NULL AS has_tips
    FROM ({STATE_EXAMPLES}) LEFT JOIN ({TOKENS_PER_BUSINESS}) USING (business_id)"""

UNRATED_BUSINESSES = f"""
    SELECT business_id, state FROM businesses SEMI JOIN ({ASSEMBLE_ATTRIBUTES}) USING (business_id)
    WHERE isfinite(stars) IS NOT TRUE"""
