"""DuckDB SQL for the parts of the feature queries that do not depend on training."""

from starcast.plans.listings_sql import ASSEMBLE_ATTRIBUTES, ATTRIBUTE_MATRIX
from starcast.plans.shared_sql import (
    ALL_LISTINGS,
    STATE_LISTINGS,
    state_attribute_vectors,
)
from starcast.plans.tips_sql import TOKENS_IN_VOCABULARY

STATE_EXAMPLES = f"""
    SELECT business_id, stars AS label, attr_vec FROM ({ATTRIBUTE_MATRIX}) WHERE isfinite(stars)"""

ALL_EXAMPLES = f"""
    SELECT business_id, stars AS label FROM ({ASSEMBLE_ATTRIBUTES}) WHERE isfinite(stars)"""

COUNT_EXAMPLES = f"SELECT count(*) AS n FROM ({STATE_EXAMPLES})"

TOKENS_PER_BUSINESS = f"""
    SELECT business_id, count(*) AS n_tokens FROM ({TOKENS_IN_VOCABULARY}) GROUP BY business_id"""

TOKEN_COUNTS = (
    f"SELECT token, count(*) AS n FROM ({TOKENS_IN_VOCABULARY}) GROUP BY token"
)

CATEGORY_COUNTS = f"""
    SELECT category, count(*) AS n
    FROM (SELECT unnest(categories) AS category FROM ({STATE_LISTINGS}))
    WHERE category IS NOT NULL GROUP BY category"""

OTHER_STATE_LISTINGS = f"""
    SELECT business_id, len(list_filter(categories, lambda c: c IS NOT NULL)) AS n_categories,
        len(list_filter(categories, lambda c: list_contains(known, c))) AS n_known, attr_vec
    FROM (
        SELECT *, (SELECT list(category) FROM ({CATEGORY_COUNTS})) AS known
        FROM ({state_attribute_vectors(f"{ALL_LISTINGS} AND state IS DISTINCT FROM 'PA'")}))"""
