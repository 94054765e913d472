"""DuckDB SQL for the expected contents of the streaming sinks once all input is processed."""

from starcast.plans.ingest_sql import MERGE_BUSINESS_DUMP
from starcast.plans.shared_sql import (
    LISTING_LINES,
    LATEST_LISTING_LINES,
    STATE_IDS,
    STATE_TIPS,
    TIP_LINES,
    HAS_LISTS,
    csv_lines,
    state_attribute_vectors,
    nouns,
    predictions,
)

_VALID_FEATURE_LINES = (
    f"SELECT * FROM ({csv_lines('feature_csv', 59)}) WHERE status = 'ok'"
)

STREAM_TIP_INGEST = f"""
    SELECT line_id, lines.business_id, text, businesses.business_id IS NOT NULL AS is_listed, state
    FROM ({TIP_LINES}) lines LEFT JOIN businesses ON businesses.business_id = lines.business_id
    WHERE status = 'ok'"""

STREAM_NOUN_COUNTS = f"""
    SELECT token, count(*) AS n, min(tip_id) AS first_tip_id FROM ({nouns(STATE_TIPS)})
    GROUP BY token"""

STREAM_MONTHLY_TIPS = """
    SELECT business_id, date_trunc('month', posted_at)::DATE AS month_start,
        count(DISTINCT tip_id) AS n_tips, count(DISTINCT tip_id) FILTER (text <> '') AS n_with_text
    FROM tips WHERE business_id IS NOT NULL AND posted_at IS NOT NULL
    GROUP BY 1, 2"""

STREAM_LISTING_UPSERT = f"""
    SELECT business_id, line_id, state, stars, CASE WHEN {HAS_LISTS} THEN attr_vec END AS attr_vec
    FROM ({state_attribute_vectors(LATEST_LISTING_LINES)})"""

STREAM_MLP_SCORING = f"""
    SELECT line_no, subset, prediction
    FROM ({_VALID_FEATURE_LINES}) JOIN ({predictions(_VALID_FEATURE_LINES, "line_no")}) USING (line_no)"""

_VALID_LABELS = f"""
    SELECT line_no, subset, features[1] AS label FROM ({csv_lines("label_csv", 1)})
    WHERE status = 'ok'"""

STREAM_PREDICTION_ERROR = f"""
    SELECT line_no, subset, label, prediction,
        sqrt(avg((prediction - label) ^ 2) OVER (PARTITION BY subset)) AS subset_rmse
    FROM ({STREAM_MLP_SCORING}) FULL JOIN ({_VALID_LABELS}) USING (line_no, subset)"""

ALL_TIPS = f"""
    SELECT tip_id, business_id, text FROM tips
    UNION ALL
    SELECT line_id, business_id, text FROM ({TIP_LINES})"""

STREAM_STATE_VOCABULARIES = f"""
    SELECT state, token, count(*) AS n, count(DISTINCT business_id) AS n_businesses
    FROM ({nouns(ALL_TIPS)}) JOIN ({MERGE_BUSINESS_DUMP}) USING (business_id)
    GROUP BY state, token"""

SCORABLE_LISTING_LINES = f"""
    SELECT line_id, business_id, stars FROM ({LISTING_LINES}) WHERE {HAS_LISTS}"""

STORED_AND_STREAMED_TEXTS = f"""
    SELECT business_id, text, false AS is_new FROM ({STATE_TIPS})
    UNION ALL
    SELECT business_id, text, true FROM ({TIP_LINES}) WHERE business_id IN ({STATE_IDS})"""
