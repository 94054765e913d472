"""Jobs that export a training table as CSV or save its feature metadata."""

from pyspark.sql import DataFrame

from starcast.defaults import EXAMPLE_KEY, EXAMPLE_WIDTH, HOLDOUT_SIZE, SEED
from starcast.jobs.run import JobResult, finish_job
from starcast.models.slot_index import SlotIndex
from starcast.operators.examples import count_usable, filter_usable_examples
from starcast.operators.splits import (
    TEST,
    TRAIN,
    holdout_split_column,
    is_test,
    is_train,
)
from starcast.session import checkpoint, run_concurrently
from starcast.sources import files
from starcast.sources.csv_matrix import read_training_files, write_training_files


def export_training_set(
    examples: DataFrame,
    output: str,
    key: str = EXAMPLE_KEY,
    width: int = EXAMPLE_WIDTH,
    keyed: bool = True,
) -> JobResult:
    """Export usable examples as `labels` and `features` CSV files, and return the rows read back.

    With `keyed`, each line starts with the key. Otherwise, the outputs are aligned by line number.
    """
    spark = examples.sparkSession
    files.require_absent(spark, output)
    write_training_files(
        filter_usable_examples(examples, width), output, key if keyed else None
    )
    key_type = examples.schema[key].dataType.simpleString() if keyed else None
    exported_df = read_training_files(spark, output, width, key, key_type)
    return finish_job(exported_df, output, **count_usable(examples, width))


def write_split_files(split_df: DataFrame, output: str, key: str | None) -> None:
    """Write feature and label CSV files for both splits, under `train` and `test`."""
    write_tasks = [
        lambda: write_training_files(
            split_df.filter(is_train()), f"{output}/{TRAIN}", key
        ),
        lambda: write_training_files(
            split_df.filter(is_test()), f"{output}/{TEST}", key
        ),
    ]
    run_concurrently(split_df.sparkSession, write_tasks)


def export_holdout(
    examples: DataFrame,
    output: str,
    key: str = EXAMPLE_KEY,
    width: int = EXAMPLE_WIDTH,
    holdout: int = HOLDOUT_SIZE,
    seed: int = SEED,
    keyed: bool = True,
) -> JobResult:
    """Hold out an exact number of examples and export train/test features and labels as CSV."""
    files.require_absent(examples.sparkSession, output)
    usable_df = filter_usable_examples(examples, width)
    labels_df = checkpoint(usable_df.select(key, "label"))
    split_col = holdout_split_column(labels_df, key, holdout, seed)
    write_split_files(
        usable_df.withColumn("split", split_col), output, key if keyed else None
    )
    return finish_job(
        labels_df.withColumn("split", split_col), output, n_usable=labels_df.count()
    )


def find_categorical_slots(
    examples: DataFrame, output: str, width: int = EXAMPLE_WIDTH
) -> JobResult:
    """Identify low-cardinality feature slots as categorical and save their levels."""
    files.require_absent(examples.sparkSession, output)
    usable_df = filter_usable_examples(examples, width)
    index = SlotIndex.fit(usable_df)
    index.save(examples.sparkSession, output)
    n_categorical = sum(levels is not None for levels in index.levels)
    return finish_job(index.describe(usable_df), output, n_categorical=n_categorical)
