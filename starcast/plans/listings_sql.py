"""DuckDB SQL for the queries about listings and their attributes."""

from starcast.plans.shared_sql import (
    ALL_LISTINGS,
    STATE_IDS,
    STATE_LISTINGS,
    STATE_TIPS,
    HAS_LISTS,
    attribute_vectors,
    exploded_attributes,
)

_ENTRIES = exploded_attributes(STATE_LISTINGS)
_WITH_STATE = f"{ALL_LISTINGS} AND state IS NOT NULL"

COUNT_BY_STATE = "SELECT state, count(*) AS n FROM businesses GROUP BY state"

TOP_STATE = f"{COUNT_BY_STATE} ORDER BY n DESC, state NULLS LAST LIMIT 1"

LISTING_FUNNEL = f"""
    SELECT state, count(*) AS n_businesses,
        count(*) FILTER (has_lists) AS n_with_lists,
        count(*) FILTER (has_entries) AS n_with_entries,
        count(*) FILTER (has_entries AND isfinite(stars)) AS n_examples,
        count(*) FILTER (has_entries AND isfinite(stars) AND has_tips) AS n_examples_with_tips
    FROM (
        SELECT state, stars, {HAS_LISTS} AS has_lists,
            business_id IN (SELECT business_id FROM ({exploded_attributes(ALL_LISTINGS)}) WHERE kept)
                AS has_entries,
            business_id IN (SELECT business_id FROM tips WHERE text IS NOT NULL) AS has_tips
        FROM businesses)
    GROUP BY state"""

PROJECT_BUSINESS = "SELECT business_id, categories, attributes, stars FROM businesses"

FILTER_BUSINESS = f"""
    SELECT business_id, state, categories, attributes, stars FROM ({STATE_LISTINGS})"""

BUSINESS_IDS_IN_STATE = STATE_IDS

LIMIT_ROWS = """
    SELECT business_id, state, categories, attributes, stars,
        (row_number() OVER (ORDER BY business_id))::INTEGER AS place
    FROM businesses WHERE state = 'PA' QUALIFY place <= 10"""

PREVIEW_ROWS = f"""
    SELECT 'business' AS kind, place, business_id, NULL::BIGINT AS tip_id, NULL::VARCHAR AS text
    FROM ({LIMIT_ROWS})
    UNION ALL
    SELECT 'tip', (row_number() OVER (ORDER BY tip_id))::INTEGER AS place, business_id, tip_id, text
    FROM ({STATE_TIPS}) QUALIFY place <= 100"""

EXPLODE_ATTRIBUTES = f"SELECT business_id, stars, pos, entry FROM ({_ENTRIES})"

ATTRIBUTE_NAME = f"""
    SELECT business_id, pos, entry, split_part(entry, ':', 1) AS name FROM ({_ENTRIES})"""

SPLIT_ATTRIBUTE = f"""
    SELECT business_id, pos, attr_key, string_split(entry, ': ') AS parts FROM ({_ENTRIES})"""

ENCODE_ATTRIBUTE = f"SELECT business_id, pos, entry, attr_value FROM ({_ENTRIES})"

ATTRIBUTE_ENTRIES = (
    f"SELECT business_id, pos, attr_key, attr_value, kept FROM ({_ENTRIES})"
)

DISTINCT_ATTRIBUTE_KEYS = f"SELECT DISTINCT name AS attr_key FROM ({ATTRIBUTE_NAME})"

INDEX_ATTRIBUTE_KEYS = f"""
    SELECT attr_key, (row_number() OVER (ORDER BY attr_key) - 1)::INTEGER AS attr_index
    FROM ({DISTINCT_ATTRIBUTE_KEYS})"""

JOIN_ATTRIBUTE_INDEX = f"""
    SELECT business_id, attr_index, attr_value
    FROM ({_ENTRIES}) JOIN ({INDEX_ATTRIBUTE_KEYS}) USING (attr_key)"""

ATTRIBUTE_SLOTS = f"""
    SELECT (row_number() OVER (ORDER BY attr_key) - 1)::INTEGER AS slot, attr_key
    FROM (SELECT DISTINCT attr_key FROM ({_ENTRIES}) WHERE kept)"""

ATTRIBUTE_DICTIONARY = f"""
    SELECT attr_key, attr_index, slot, n_entries, n_dropped
    FROM (
        SELECT split_part(entry, ':', 1) AS attr_key, count(*) AS n_entries,
            count(*) FILTER (NOT kept) AS n_dropped
        FROM ({_ENTRIES}) GROUP BY 1)
    JOIN ({INDEX_ATTRIBUTE_KEYS}) USING (attr_key)
    LEFT JOIN ({ATTRIBUTE_SLOTS}) USING (attr_key)"""

ATTRIBUTE_MATRIX = f"""
    SELECT business_id, stars, attr_vec
    FROM ({attribute_vectors(STATE_LISTINGS, STATE_LISTINGS)})"""

ASSEMBLE_ATTRIBUTES = f"""
    SELECT business_id, stars, attr_vec FROM ({attribute_vectors(ALL_LISTINGS, ALL_LISTINGS)})"""

ATTRIBUTE_MATRIX_BY_STATE = attribute_vectors(
    _WITH_STATE, _WITH_STATE, same="other.state = business.state"
)

ATTRIBUTE_VALUE_PROFILE = f"""
    SELECT entry, attr_key, coalesce(attr_value, 0) AS attr_value, count(*) AS n_entries,
        count(DISTINCT business_id) AS n_businesses,
        count(*) / sum(count(*)) OVER (PARTITION BY attr_key) AS share_of_key
    FROM ({exploded_attributes("SELECT * FROM businesses")}) WHERE kept
    GROUP BY entry, attr_key, attr_value"""
