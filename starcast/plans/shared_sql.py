"""Shared fragments of the DuckDB reference SQL used to validate the exact queries."""

HAS_LISTS = "categories IS NOT NULL AND attributes IS NOT NULL"
ALL_LISTINGS = f"SELECT * FROM businesses WHERE {HAS_LISTS}"
STATE_LISTINGS = f"{ALL_LISTINGS} AND state = 'PA'"
STATE_IDS = "SELECT business_id FROM businesses WHERE state = 'PA'"
STATE_TIPS = f"SELECT * FROM tips WHERE business_id IN ({STATE_IDS})"

FINITE_FEATURES = (
    "len(features) = 59 AND len(list_filter(features, lambda x: isfinite(x))) = 59"
)
SCORABLE = (
    f"SELECT example_id, label, features FROM rated_examples WHERE {FINITE_FEATURES}"
)
USABLE = f"{SCORABLE} AND isfinite(label)"


def exploded_attributes(listings_sql: str) -> str:
    """Build SQL returning one row per non-null attribute entry, with its key and value."""
    return f"""
        SELECT *, split_part(entry, ': ', 1) AS attr_key, NOT contains(attr_key, ':') AS kept,
            CASE WHEN contains(entry, 'True') THEN 1
                 WHEN contains(entry, 'False') OR contains(entry, 'none') THEN 0
                 WHEN contains(entry, 'RestaurantsPriceRange')
                     THEN try_cast(regexp_extract(entry, '[0-9]$') AS INTEGER)
                 ELSE 1 END AS attr_value
        FROM (
            SELECT business_id, state, stars, unnest(attributes) AS entry,
                (generate_subscripts(attributes, 1) - 1)::INTEGER AS pos
            FROM ({listings_sql}))
        WHERE entry IS NOT NULL"""


def cells(listings_sql: str) -> str:
    """Build SQL that sums attribute values per business and attribute key."""
    return f"""
        SELECT business_id, state, stars, attr_key, sum(coalesce(attr_value, 0))::BIGINT AS value
        FROM ({exploded_attributes(listings_sql)}) WHERE kept GROUP BY ALL"""


def attribute_vectors(
    listings_sql: str, layout_listings_sql: str, same: str = "true"
) -> str:
    """Build SQL that assembles an attribute vector for each business.

    The vector layout is the sorted, distinct attribute keys of the `layout_listings_sql` rows
    that satisfy the correlated predicate `same`.
    """
    return f"""
        SELECT business_id, state, stars,
            list_transform(layout, lambda k: coalesce(own[k], 0)::DOUBLE) AS attr_vec
        FROM (
            SELECT *, (
                SELECT list(DISTINCT attr_key ORDER BY attr_key)
                FROM ({cells(layout_listings_sql)}) other WHERE {same}) AS layout
            FROM (
                SELECT business_id, state, stars, map(list(attr_key), list(value)) AS own
                FROM ({cells(listings_sql)}) GROUP BY ALL) business)"""


def state_attribute_vectors(listings_sql: str) -> str:
    """Build SQL that adds an `attr_vec` column using the state's vector layout.

    Listings with no attribute in that layout get a zero vector.
    """
    vectors_sql = attribute_vectors(listings_sql, STATE_LISTINGS)
    width_sql = f"SELECT count(DISTINCT attr_key) FROM ({cells(STATE_LISTINGS)})"
    return f"""
        SELECT listing.*, coalesce(attr_vec, repeat([0::DOUBLE], ({width_sql}))) AS attr_vec
        FROM ({listings_sql}) listing LEFT JOIN ({vectors_sql}) USING (business_id)"""


def tagged_tokens(tips_sql: str) -> str:
    """Build SQL returning each token with its original-case word (`written`) and POS tag."""
    return rf"""
        SELECT tokens.*, lexicon.tag IS NOT NULL AS listed,
            CASE WHEN written = '' THEN 'SYM'
                 WHEN lexicon.tag IS NOT NULL THEN lexicon.tag
                 WHEN regexp_matches(written, '^\p{{Lu}}') THEN 'NNP'
                 WHEN written LIKE '%ly' THEN 'RB'
                 WHEN written LIKE '%ing' THEN 'VBG'
                 WHEN written LIKE '%ed' THEN 'VBD'
                 WHEN written LIKE '%ble' THEN 'JJ'
                 WHEN written LIKE '%s' AND written NOT LIKE '%ss' THEN 'NNS'
                 ELSE 'NN' END AS tag
        FROM (
            SELECT *, regexp_extract(token, '\p{{L}}+') AS written
            FROM (
                SELECT business_id, tip_id, unnest(runs) AS token,
                    (generate_subscripts(runs, 1) - 1)::INTEGER AS pos
                FROM (SELECT *, regexp_extract_all(text, '[^ \t\r\n]+') AS runs FROM ({tips_sql})))
        ) tokens LEFT JOIN lexicon ON lexicon.word = lower(written)"""


def nouns(tips_sql: str) -> str:
    """Build SQL returning one row per noun occurrence."""
    return f"SELECT business_id, tip_id, pos, token FROM ({tagged_tokens(tips_sql)}) WHERE tag = 'NN'"


def _json_lines(table: str, type_mismatch_sql: str) -> str:
    return rf"""
        SELECT *, CASE WHEN status = 'ok' THEN record END AS good
        FROM (
            SELECT *,
                CASE WHEN line IS NULL OR regexp_full_match(line, '[ \t\r\n]*') THEN 'blank'
                     WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                     WHEN {type_mismatch_sql} THEN 'wrong_type'
                     WHEN coalesce(record ->> 'business_id', '') = '' THEN 'no_id'
                     ELSE 'ok' END AS status
            FROM (SELECT *, try_cast(line AS JSON) AS record FROM {table}))"""


def _is_not_string(field: str) -> str:
    return f"json_type(record, '$.{field}') NOT IN ('VARCHAR', 'NULL')"


def _is_not_string_list(field: str) -> str:
    return f"""json_type(record, '$.{field}') NOT IN ('ARRAY', 'NULL')
        OR NOT list_has_all(['VARCHAR', 'NULL'], json_type(record, '$.{field}[*]'))"""


_LISTING_TYPE_MISMATCH = f"""{_is_not_string("business_id")} OR {_is_not_string("state")}
    OR {_is_not_string_list("categories")} OR {_is_not_string_list("attributes")}
    OR json_type(record, '$.stars') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')"""

LISTING_LINES = f"""
    SELECT line_id, dumped_at, status, good ->> 'business_id' AS business_id,
        good ->> 'state' AS state, (good -> 'categories')::VARCHAR[] AS categories,
        (good -> 'attributes')::VARCHAR[] AS attributes, (good ->> 'stars')::DOUBLE AS stars
    FROM ({_json_lines("business_json", _LISTING_TYPE_MISMATCH)})"""

LATEST_LISTING_LINES = f"""
    SELECT * FROM ({LISTING_LINES}) WHERE status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY business_id ORDER BY dumped_at DESC NULLS LAST, line_id DESC) = 1"""

_TIP_TYPE_MISMATCH = f"{_is_not_string('business_id')} OR {_is_not_string('text')}"

TIP_LINES = f"""
    SELECT line_id, status, good ->> 'business_id' AS business_id, good ->> 'text' AS text,
        CASE WHEN strftime(moment, '%Y-%m-%d %H:%M:%S') = (good ->> 'posted_at') THEN moment END
            AS posted_at
    FROM (
        SELECT *, try_strptime(good ->> 'posted_at', '%Y-%m-%d %H:%M:%S') AS moment
        FROM ({_json_lines("tip_json", _TIP_TYPE_MISMATCH)}))"""


def csv_lines(table: str, width: int) -> str:
    """Build SQL that parses each line of a CSV table into a status and numeric values."""
    return rf"""
        SELECT line_no, subset,
            CASE WHEN len(parts) = 0 THEN 'blank'
                 WHEN len(parts) <> {width} THEN 'wrong_width'
                 WHEN len(numbers) <> {width} THEN 'bad_number'
                 ELSE 'ok' END AS status,
            len(parts)::INTEGER AS n_cells,
            CASE WHEN status = 'ok' THEN numbers::DOUBLE[] END AS features
        FROM (
            SELECT *, trim(line, E' \t\r\n') AS stripped,
                CASE WHEN stripped <> '' THEN string_split(stripped, ',') ELSE [] END AS parts,
                list_filter(parts, lambda cell: isfinite(try_cast(cell AS DOUBLE))
                    AND regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS numbers
            FROM {table})"""


CSV_PAIRS = f"""
    SELECT line_no, subset, y.features[1] AS label, x.features
    FROM ({csv_lines("feature_csv", 59)}) x JOIN ({csv_lines("label_csv", 1)}) y
        USING (line_no, subset)
    WHERE x.status = 'ok' AND y.status = 'ok'"""

PARAMETERS = """
    SELECT param, i::INTEGER AS i, j::INTEGER AS j,
        coalesce(weight, 0) AS weight, coalesce(velocity, 0) AS velocity
    FROM (
        SELECT 'W1' AS param, i, unnest(range(10)) AS j FROM range(59) inputs(i)
        UNION ALL SELECT unnest(['b1', 'W2']), 0, j FROM range(10) units(j)
        UNION ALL SELECT 'b2', 0, 0)
    LEFT JOIN (SELECT DISTINCT * FROM network_weights) USING (param, i, j)"""


def predictions(features_sql: str, key: str) -> str:
    """Build SQL returning the saved network's (key, prediction) for rows of 59 finite features."""
    return f"""
        WITH parameters AS ({PARAMETERS}),
        inputs AS (
            SELECT {key}, unnest(features) AS x, generate_subscripts(features, 1) - 1 AS i
            FROM ({features_sql})),
        sums AS (
            SELECT {key}, j, sum(x * weight) AS total
            FROM inputs JOIN parameters USING (i) WHERE param = 'W1' GROUP BY ALL)
        SELECT {key}, sum(outgoing.weight * tanh(bias.weight + total))
            + (SELECT weight FROM parameters WHERE param = 'b2') AS prediction
        FROM sums
        JOIN parameters bias ON bias.param = 'b1' AND bias.j = sums.j
        JOIN parameters outgoing ON outgoing.param = 'W2' AND outgoing.j = sums.j
        GROUP BY {key}"""
