"""DuckDB SQL for the queries on the factors associated with high ratings."""

from starcast.plans.shared_sql import ALL_LISTINGS, cells, nouns

_RATED = f"{ALL_LISTINGS} AND isfinite(stars)"

CATEGORY_RATINGS = """
    SELECT state, category, count(*) AS n, avg(stars) AS mean_stars,
        any_value(state_mean) AS state_mean
    FROM (
        SELECT state, stars, state_mean, unnest(list_distinct(categories)) AS category
        FROM (
            SELECT *, avg(stars) OVER (PARTITION BY state) AS state_mean
            FROM businesses WHERE isfinite(stars)))
    GROUP BY state, category"""

ATTRIBUTE_RATING_LIFT = f"""
    WITH members AS (
        SELECT business_id, stars, unnest(list_distinct(categories)) AS category FROM ({_RATED})),
    offers AS (
        SELECT business_id, attr_key, true AS offered FROM ({cells(_RATED)}) WHERE value > 0),
    offered_in AS (SELECT DISTINCT category, attr_key FROM members JOIN offers USING (business_id))
    SELECT category, attr_key,
        count(*) FILTER (offered) AS n_with, avg(stars) FILTER (offered) AS mean_with,
        count(*) FILTER (offered IS NULL) AS n_without,
        avg(stars) FILTER (offered IS NULL) AS mean_without
    FROM offered_in JOIN members USING (category) LEFT JOIN offers USING (business_id, attr_key)
    GROUP BY category, attr_key"""

NOUN_RATINGS = f"""
    SELECT token, sum(n)::BIGINT AS n, count(*) AS n_businesses, avg(stars) AS mean_stars
    FROM (
        SELECT business_id, token, count(*) AS n
        FROM ({nouns("SELECT * FROM tips")}) GROUP BY ALL)
    JOIN businesses USING (business_id) WHERE isfinite(stars)
    GROUP BY token"""

FREQUENT_STRATEGIES = f"""
    WITH RECURSIVE traits AS (
        SELECT *, count(*) OVER (PARTITION BY trait) AS n
        FROM (
            SELECT business_id, stars, 'c:' || unnest(list_distinct(categories)) AS trait
            FROM ({_RATED})
            UNION ALL
            SELECT business_id, stars, 'a:' || attr_key || '=' || value
            FROM ({cells(_RATED)}) WHERE value > 0)),
    needed AS (SELECT greatest(5, count(*) / 20) AS n FROM ({_RATED})),
    common AS (SELECT * FROM traits WHERE n >= (SELECT n FROM needed)),
    held AS (
        SELECT business_id, stars, [trait] AS members FROM common
        UNION ALL
        SELECT business_id, held.stars, list_append(members, trait)
        FROM held JOIN common USING (business_id) WHERE len(members) < 4 AND trait > members[-1])
    SELECT array_to_string(members, '|') AS strategy, len(members)::INTEGER AS n_traits,
        count(*) AS n, avg(stars) AS mean_stars
    FROM held GROUP BY members HAVING count(*) >= (SELECT n FROM needed)"""
