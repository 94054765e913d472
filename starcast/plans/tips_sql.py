"""DuckDB SQL for the queries about tips and the nouns in them."""

from starcast.plans.shared_sql import STATE_IDS, STATE_TIPS, nouns, tagged_tokens

TIPS_IN_STATE = f"SELECT tip_id, business_id, text, posted_at FROM ({STATE_TIPS})"

TIPS_OUTSIDE_STATE = f"""
    SELECT tip_id, business_id, text, posted_at FROM tips
    WHERE business_id IS NOT NULL AND business_id NOT IN ({STATE_IDS})"""

CONCAT_TIP_TEXT = f"""
    SELECT business_id, (place // 1000)::INTEGER AS chunk, count(*)::INTEGER AS n_tips,
        string_agg(text, ' ' ORDER BY place) AS text
    FROM (
        SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY tip_id) - 1 AS place
        FROM ({STATE_TIPS}) WHERE text IS NOT NULL)
    GROUP BY 1, 2"""

TOKENIZE_TIPS = f"""
    SELECT business_id, tip_id, (generate_subscripts(pieces, 1) - 1)::INTEGER AS pos,
        unnest(pieces) AS token
    FROM (SELECT *, string_split(text, ' ') AS pieces FROM ({STATE_TIPS}))"""

EXTRACT_NOUNS = nouns(STATE_TIPS)

SINK_TEXT_NOUNS = f"SELECT token FROM ({EXTRACT_NOUNS})"

NOUN_COUNTS = f"SELECT token, count(*) AS n FROM ({EXTRACT_NOUNS}) GROUP BY token"

NOUN_VOCABULARY = f"SELECT DISTINCT token FROM ({EXTRACT_NOUNS})"

NOUNS_BY_FREQUENCY = f"""
    SELECT token, n, row_number() OVER (ORDER BY n DESC, token) AS rank FROM ({NOUN_COUNTS})"""

TOKENS_IN_VOCABULARY = (
    f"SELECT * FROM ({TOKENIZE_TIPS}) WHERE token IN ({NOUN_VOCABULARY})"
)

TOKENS_BY_BUSINESS = f"""
    SELECT business_id, (place // 1000)::INTEGER AS sentence, list(token ORDER BY place) AS tokens
    FROM (
        SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY tip_id, pos) - 1 AS place
        FROM ({TOKENS_IN_VOCABULARY}))
    GROUP BY 1, 2"""

TOP_NOUNS_BY_BUSINESS = f"""
    SELECT business_id,
        (row_number() OVER (PARTITION BY business_id ORDER BY n DESC, token))::INTEGER AS rank,
        token, n
    FROM (
        SELECT business_id, token, count(*) AS n
        FROM ({nouns("SELECT * FROM tips SEMI JOIN businesses USING (business_id)")})
        GROUP BY ALL)
    QUALIFY rank <= 10"""

VOCABULARY_COVERAGE = f"""
    SELECT business_id, coalesce(tips, 0) AS n_tips, coalesce(pieces, 0) AS n_pieces,
        coalesce(kept, 0) AS n_kept, coalesce(distinct_kept, 0) AS n_distinct_kept,
        n_kept / nullif(n_pieces, 0) AS coverage
    FROM ({STATE_IDS})
    LEFT JOIN (SELECT business_id, count(*) AS tips FROM tips GROUP BY 1) USING (business_id)
    LEFT JOIN (
        SELECT business_id, count(*) AS pieces FROM ({TOKENIZE_TIPS}) WHERE token <> '' GROUP BY 1
    ) USING (business_id)
    LEFT JOIN (
        SELECT business_id, count(*) AS kept, count(DISTINCT token) AS distinct_kept
        FROM ({TOKENS_IN_VOCABULARY}) GROUP BY 1
    ) USING (business_id)"""

UNLISTED_WORDS = f"""
    SELECT lower(written) AS word, tag, count(*) AS n, count(DISTINCT business_id) AS n_businesses
    FROM ({tagged_tokens("SELECT * FROM tips")}) WHERE written <> '' AND NOT listed
    GROUP BY ALL"""

LEXICON_TAGS = (
    f"SELECT DISTINCT tip_id, pos, tag FROM ({tagged_tokens(STATE_TIPS)}) WHERE listed"
)

NOUNS_WITH_STATE = f"""
    SELECT token, state, businesses.business_id IS NOT NULL AS is_listed
    FROM ({nouns("SELECT * FROM tips")}) LEFT JOIN businesses USING (business_id)"""
