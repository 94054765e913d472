"""DuckDB SQL for the queries over the stored training table."""

from starcast.plans.shared_sql import USABLE

_SLOT_VALUES = f"""
    SELECT example_id, label, (generate_subscripts(features, 1) - 1)::INTEGER AS slot,
        unnest(features) AS value
    FROM ({USABLE})"""

_LEVELS = f"""
    SELECT slot, value, count(*) AS n, count(*) OVER (PARTITION BY slot) <= 40 AS is_categorical,
        row_number() OVER (PARTITION BY slot ORDER BY value <> 0, value) - 1 AS code
    FROM ({_SLOT_VALUES}) GROUP BY slot, value"""

SCAN_PARQUET_FEATURES = "SELECT example_id, label, features FROM rated_examples"

EXPORT_TRAINING_SET = USABLE

SINK_PARQUET_FEATURES = USABLE

SINK_CSV_LABELS = f"SELECT example_id, label FROM ({USABLE})"

SINK_CSV_FEATURES = f"SELECT example_id, features FROM ({USABLE})"

CATEGORICAL_SLOTS = f"""
    SELECT slot, is_categorical, list(value ORDER BY code) FILTER (is_categorical) AS levels,
        list(n ORDER BY code) FILTER (is_categorical) AS level_counts
    FROM ({_LEVELS}) GROUP BY slot, is_categorical"""

INDEX_CATEGORICAL_SLOTS = f"""
    SELECT example_id, label,
        list(CASE WHEN is_categorical THEN code ELSE value END ORDER BY slot) AS indexed
    FROM ({_SLOT_VALUES}) JOIN ({_LEVELS}) USING (slot, value)
    GROUP BY example_id, label"""

FEATURE_SLOT_PROFILE = f"""
    SELECT slot, count(*) AS n, count(*) FILTER (value <> 0) AS n_nonzero,
        min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
        stddev_pop(value) AS std_value,
        CASE WHEN min(value) < max(value) AND min(label) < max(label) THEN corr(value, label) END
            AS label_corr
    FROM ({_SLOT_VALUES}) GROUP BY slot"""
