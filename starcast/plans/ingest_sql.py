"""DuckDB SQL for the queries that ingest raw lines and apply incremental dumps."""

from starcast.plans.shared_sql import (
    CSV_PAIRS,
    LISTING_LINES,
    LATEST_LISTING_LINES,
    STATE_IDS,
    STATE_LISTINGS,
    STATE_TIPS,
    TIP_LINES,
    HAS_LISTS,
    cells,
    csv_lines,
    nouns,
)

INGEST_BUSINESS_JSON = f"SELECT * EXCLUDE (dumped_at) FROM ({LISTING_LINES})"

INGEST_TIP_JSON = TIP_LINES

INFER_JSON_SCHEMA = """
    WITH objects AS (
        SELECT *, count(*) OVER (PARTITION BY source) AS n_objects
        FROM (
            SELECT 'business_json' AS source, try_cast(line AS JSON) AS record FROM business_json
            UNION ALL SELECT 'tip_json', try_cast(line AS JSON) FROM tip_json)
        WHERE json_type(record) = 'OBJECT')
    SELECT source, field,
        CASE WHEN kind = 'VARCHAR' THEN 'string'
             WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
             ELSE lower(kind) END AS json_type,
        count(*) AS n_lines, count(*) / any_value(n_objects) AS share
    FROM (
        SELECT *, json_type(record, '/' || field) AS kind
        FROM (SELECT *, unnest(json_keys(record)) AS field FROM objects))
    GROUP BY 1, 2, 3"""

SCAN_CSV_MATRIX = csv_lines("feature_csv", 59)

PAIR_FEATURES_LABELS = CSV_PAIRS

MERGE_BUSINESS_DUMP = f"""
    WITH newest AS ({LATEST_LISTING_LINES})
    SELECT business_id, state, categories, attributes, stars, line_id,
        CASE WHEN business_id IN (SELECT business_id FROM businesses)
             THEN 'replaced' ELSE 'inserted' END AS action
    FROM newest
    UNION ALL
    SELECT business_id, state, categories, attributes, stars, NULL, 'kept'
    FROM businesses ANTI JOIN newest USING (business_id)"""

_MERGED_LISTINGS = (
    f"SELECT * FROM ({MERGE_BUSINESS_DUMP}) WHERE state = 'PA' AND {HAS_LISTS}"
)

REFRESH_ATTRIBUTE_CELLS = f"""
    SELECT business_id, attr_key, earlier.value AS old_value, later.value AS new_value,
        CASE WHEN old_value IS NULL THEN 'insert'
             WHEN new_value IS NULL THEN 'delete' ELSE 'update' END AS change
    FROM ({cells(STATE_LISTINGS)}) earlier FULL JOIN ({cells(_MERGED_LISTINGS)}) later
        USING (business_id, attr_key)
    WHERE earlier.value IS DISTINCT FROM later.value"""

_INGESTED_TIPS = f"""
    SELECT line_id AS tip_id, business_id, text FROM ({TIP_LINES})
    WHERE business_id IN ({STATE_IDS})"""

UPDATE_NOUN_COUNTS = f"""
    SELECT token, count(*) FILTER (stored) AS n_before, count(*) FILTER (NOT stored) AS n_added,
        count(*) AS n
    FROM (
        SELECT token, true AS stored FROM ({nouns(STATE_TIPS)})
        UNION ALL SELECT token, false FROM ({nouns(_INGESTED_TIPS)}))
    GROUP BY token"""
