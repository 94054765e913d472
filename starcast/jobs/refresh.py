"""Jobs that incrementally update stored tables from new dumps.

The first run in a directory writes the initial table; each run then adds only its dump's changes.
Updates are atomic and idempotent: an interrupted run leaves either the old or the new table, and
reapplying a dump is a no-op. Invalid lines are written to `<output>/quarantine`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.defaults import STATE
from starcast.jobs.run import JobResult, fingerprint, finish_job, pin_settings
from starcast.operators.attributes import attribute_cells, diff_attribute_cells
from starcast.operators.joins import lookup_join
from starcast.operators.listings import filter_business, latest_listings
from starcast.operators.nouns import noun_counts
from starcast.operators.tips import build_state_lookup, tips_in_state
from starcast.session import checkpoint
from starcast.sources import files, json_dumps, quarantine, tables
from starcast.sources.merge_table import MergeTable, aggregate_by, keep_latest_by
from starcast.sources.seen_log import DeduplicationLog

VERSIONED_LISTING = (
    f"{tables.SCHEMAS['businesses']}, dumped_at timestamp_ntz, line_id bigint"
)
CELL_CHANGE = "business_id string, attr_key string, old_value bigint, new_value bigint, change string"
APPLIED_LINE = "place bigint, hash bigint, business_id string, text string"


def _ingest_dump(parsed_df: DataFrame, output: str) -> tuple[DataFrame, dict]:
    """Quarantine a parsed dump's invalid lines and return its valid lines and status counts.

    The quarantine is partitioned by dump fingerprint, so reprocessing a dump adds no duplicates.
    """
    parsed_df = checkpoint(parsed_df)
    source_id = "dump-" + fingerprint(parsed_df.select("line_id", "line"))
    rejected_df = quarantine.quarantined(parsed_df, "line_id")
    files.write_atomically(
        parsed_df.sparkSession,
        f"{output}/quarantine/source={source_id}",
        rejected_df.write.parquet,
    )
    return parsed_df.filter(
        quarantine.is_accepted()
    ), quarantine.summarize_line_statuses(parsed_df)


def listing_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the `merge_listing_dump` table. `was_listed` flags businesses in the initial load."""
    return MergeTable(
        spark,
        f"{output}/listings",
        f"{VERSIONED_LISTING}, was_listed boolean",
        ["business_id"],
        lambda versions_df: latest_listings(
            versions_df, was_listed=F.max("was_listed")
        ),
    )


def merge_listing_dump(listings: DataFrame, dump: DataFrame, output: str) -> JobResult:
    """Upsert a listing dump into a stored copy of the listings and return the merged table.

    The latest record per business is kept, so parts of a dump may arrive in any order.
    """
    table = listing_table(listings.sparkSession, output)
    if not table.exists():
        initial_metadata = {
            "dumped_at": F.lit(None),
            "line_id": F.lit(None),
            "was_listed": F.lit(True),
        }
        table.replace(listings.withColumns(initial_metadata))
    lines_df, counts = _ingest_dump(json_dumps.parse_listings(dump), output)
    table.add(latest_listings(lines_df).withColumn("was_listed", F.lit(False)))
    action = (
        F.when(F.col("line_id").isNull(), "kept")
        .when(F.col("was_listed"), "replaced")
        .otherwise("inserted")
    )
    result_df = table.read().select(
        *json_dumps.LISTING_FIELDS, "line_id", action.alias("action")
    )
    return finish_job(result_df, output, **counts)


def _cell_table(spark: SparkSession, output: str) -> MergeTable:
    keys = ["business_id", "attr_key"]
    return MergeTable(spark, f"{output}/cells", CELL_CHANGE, keys, keep_latest_by(keys))


def read_attribute_cells(spark: SparkSession, output: str) -> DataFrame:
    """Read the cells maintained by `refresh_attribute_cells` as (business_id, attr_key, value)."""
    cells_df = _cell_table(spark, output).read().filter(F.col("new_value").isNotNull())
    return cells_df.select("business_id", "attr_key", F.col("new_value").alias("value"))


def refresh_attribute_cells(
    listings: DataFrame, dump: DataFrame, output: str, state: str | None = STATE
) -> JobResult:
    """Update one state's stored attribute cells from a listing dump, and return the changes.

    Only businesses that appear in the dump are re-encoded.
    """
    spark = listings.sparkSession
    pin_settings(spark, output, state=state)
    cell_table = _cell_table(spark, output)
    if not cell_table.exists():
        empty_df = read_attribute_cells(spark, output)
        cell_table.replace(
            diff_attribute_cells(
                empty_df, attribute_cells(filter_business(listings, state))
            )
        )

    lines_df, counts = _ingest_dump(json_dumps.parse_listings(dump), output)
    # Retain records from previous dumps, since a late-arriving dump may contain older versions.
    latest_lines_table = MergeTable(
        spark, f"{output}/lines", VERSIONED_LISTING, ["business_id"], latest_listings
    )
    affected_ids_df = latest_lines_table.add(latest_listings(lines_df)).select(
        "business_id"
    )
    old_cells_df = lookup_join(
        read_attribute_cells(spark, output), affected_ids_df, "business_id", "left_semi"
    )
    current_listings_df = lookup_join(
        latest_lines_table.read(), affected_ids_df, "business_id", "left_semi"
    )
    changes_df = cell_table.add(
        diff_attribute_cells(
            old_cells_df, attribute_cells(filter_business(current_listings_df, state))
        )
    )
    return finish_job(changes_df, output, **counts)


def noun_count_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the table of counts maintained by `update_noun_counts`."""
    return MergeTable(
        spark,
        f"{output}/counts",
        "token string, n_before bigint, n_added bigint",
        ["token"],
        aggregate_by(["token"], n_before=F.sum("n_before"), n_added=F.sum("n_added")),
    )


def update_noun_counts(
    listings: DataFrame,
    tips: DataFrame,
    lexicon: DataFrame,
    dump: DataFrame,
    output: str,
    state: str | None = STATE,
) -> JobResult:
    """Add a tip dump to one state's stored noun counts and return (token, n_before, n_added, n).

    `n_before` comes from `tips`, which are tagged on the first run only; `n_added` from all dumps.
    Dumps may overlap, so lines are deduplicated by content and position. The position is the file
    name and line number when available, and `line_id` otherwise.
    """
    spark = listings.sparkSession
    pin_settings(spark, output, state=state)
    table = noun_count_table(spark, output)
    if not table.exists():
        initial_counts_df = noun_counts(tips_in_state(tips, listings, state), lexicon)
        table.replace(
            initial_counts_df.withColumns({"n_before": F.col("n"), "n_added": F.lit(0)})
        )
    lines_df, counts = _ingest_dump(json_dumps.parse_tips(dump), output)
    position_col, *source_cols = (
        ["file_line", "file_name"] if "file_name" in lines_df.columns else ["line_id"]
    )
    dedup_keys = [
        F.col(position_col).alias("place"),
        F.xxhash64("line", *source_cols).alias("hash"),
    ]
    lines_df = lines_df.select(*dedup_keys, "business_id", "text")
    dedup_log = DeduplicationLog(
        spark, f"{output}/applied", APPLIED_LINE, ["place", "hash"]
    )
    # If an interrupted run logged a batch without counting it, replay that batch first.
    first_batch_id = table.next_batch()
    for batch_id in range(
        first_batch_id, first_batch_id + 1 + dedup_log.has(first_batch_id)
    ):
        new_tips_df = dedup_log.admit(lines_df, batch_id)
        added_counts_df = noun_counts(
            tips_in_state(
                new_tips_df, build_state_lookup(new_tips_df, listings), state
            ),
            lexicon,
        )
        table.add(
            added_counts_df.withColumns({"n_before": F.lit(0), "n_added": F.col("n")}),
            batch_id,
        )
    result_df = table.read().withColumn("n", F.col("n_before") + F.col("n_added"))
    return finish_job(result_df, output, **counts)
