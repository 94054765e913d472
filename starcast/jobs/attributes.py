"""Jobs that build and save attribute layouts and attribute matrices."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcast.defaults import STATE
from starcast.functions.literals import empty_table
from starcast.jobs.run import JobResult, finish_job
from starcast.models.layout import AttributeLayout, StateLayouts
from starcast.operators.attributes import count_attribute_names, index_attribute_keys
from starcast.operators.joins import lookup_join
from starcast.operators.listings import filter_business, filter_with_valid_attributes
from starcast.sources import files
from starcast.sources.outputs import read_or_empty, state_partition_name

MATRIX_SCHEMA = "business_id string, state string, stars double, attr_vec array<double>"
LAYOUT_SCHEMA = "state string, attr_keys array<string>"

# Parquet readers ignore directories whose names start with an underscore.
LAYOUT_FOLDER = "_layout/keys"


def build_attribute_dictionary(
    listings: DataFrame, output: str, state: str | None = STATE
) -> JobResult:
    """List a state's attribute names with their feature slots, and save the layout as JSON.

    A name whose entries are all malformed is listed but is not assigned a slot.
    """
    spark = listings.sparkSession
    files.require_absent(spark, output)
    counts_df = index_attribute_keys(
        count_attribute_names(filter_business(listings, state))
    )
    layout = AttributeLayout.from_keys(
        counts_df.filter(F.col("n_entries") > F.col("n_dropped"))
    )
    layout.save(spark, output)
    dictionary_df = lookup_join(
        counts_df, layout.slots(spark), "attr_key", "left"
    ).select("attr_key", "attr_index", "slot", "n_entries", "n_dropped")
    return finish_job(dictionary_df, output, n_slots=len(layout.keys))


def read_state_layouts(spark: SparkSession, output: str) -> DataFrame:
    """Read the current key layout of every state: (state, attr_keys)."""
    if not files.children(spark, f"{output}/matrix"):
        return empty_table(spark, LAYOUT_SCHEMA)
    return spark.read.schema(LAYOUT_SCHEMA).parquet(
        f"{output}/matrix/*/{LAYOUT_FOLDER}"
    )


def read_state_matrices(spark: SparkSession, output: str) -> DataFrame:
    """Read the current matrix of every state: (business_id, state, stars, attr_vec)."""
    return read_or_empty(spark, f"{output}/matrix", MATRIX_SCHEMA)


def build_state_matrices(
    listings: DataFrame, output: str, state: str | None = None
) -> JobResult:
    """Write attribute matrices for all states, or rebuild one state's, using per-state layouts.

    `<output>/matrix` is a plain Parquet table with one partition per state. Each partition also
    contains its layout and is replaced as a unit, so the two stay consistent. Replaced partitions
    are archived under `<output>/superseded`. If a state has too many keys, the job fails only after
    the other states are written.
    """
    spark = listings.sparkSession
    run_id = uuid.uuid4().hex
    matrix_dir = f"{output}/matrix"
    staging_dir = f"{output}/_unfinished-{run_id}"
    filtered_df = filter_business(listings, state).filter(F.col("state").isNotNull())
    layouts = StateLayouts.fit(filtered_df)
    matrix_df = layouts.transform(filter_with_valid_attributes(filtered_df)).to(
        StructType.fromDDL(MATRIX_SCHEMA)
    )
    for name, df in (("rows", matrix_df), ("layouts", layouts.table)):
        rebalanced_df = df.withColumn("folder", state_partition_name()).hint(
            "rebalance", "folder"
        )
        rebalanced_df.write.partitionBy("folder").parquet(f"{staging_dir}/{name}")

    old_partitions = set(files.children(spark, matrix_dir))
    new_partitions = set(files.children(spark, f"{staging_dir}/rows"))
    if state is not None:
        old_partitions &= {
            f"folder={spark.range(1).select(state_partition_name(F.lit(state))).first()[0]}"
        }
    for partition in sorted(old_partitions | new_partitions):
        if partition in new_partitions:
            files.move(
                spark,
                f"{staging_dir}/layouts/{partition}",
                f"{staging_dir}/rows/{partition}/{LAYOUT_FOLDER}",
            )
        if partition in old_partitions:
            files.move(
                spark,
                f"{matrix_dir}/{partition}",
                f"{output}/superseded/{run_id}/{partition}",
            )
        if partition in new_partitions:
            files.move(
                spark, f"{staging_dir}/rows/{partition}", f"{matrix_dir}/{partition}"
            )
    if rejected := layouts.too_wide.first():
        raise ValueError(
            f"state {rejected.state!r} has too many attribute keys: {rejected['count']}"
        )
    return finish_job(
        read_state_matrices(spark, output), output, n_states=len(new_partitions)
    )
