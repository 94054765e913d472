"""Random forest regression on `features` arrays, backed by MLlib."""

import logging
from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.defaults import SEED
from starcast.functions.literals import empty_table, literal_table
from starcast.operators.sizing import shard_count
from starcast.operators.splits import is_test
from starcast.sources import files

logger = logging.getLogger(__name__)

# MLlib's Poisson bootstrap can draw an empty sample, whose tree would predict 0. To guard against
# this, the first row of each shard is replicated this many times with its weight split evenly.
ANCHOR_PARTS = 32

MIN_SHARD_ROWS = 1_000
MAX_SHARD_ROWS = 500_000

NODE_SCHEMA = (
    "tree_id int, node_id int, depth int, slot int, threshold double, "
    "left_id int, right_id int, prediction double"
)


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters: maximum tree depth and number of trees."""

    max_depth: int = 5
    trees: int = 20


def place(examples: DataFrame, key_col: str, num_rows: int) -> DataFrame:
    """Repartition and sort `num_rows` examples by key for reproducible training.

    MLlib's bootstrap sampling depends on each row's position in its partition. Partitioning and
    sorting by key makes the fitted forest independent of the input partitioning.
    """
    num_partitions = shard_count(num_rows, MAX_SHARD_ROWS, MIN_SHARD_ROWS)
    return examples.repartition(num_partitions, key_col).sortWithinPartitions(key_col)


@dataclass(frozen=True)
class Forest:
    """A fitted random forest. With no training rows, `model` is None and predictions are null."""

    model: RandomForestRegressionModel | None
    n_train: int

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        key_col: str,
        seed: int = SEED,
        params: ForestParams = ForestParams(),
    ) -> Self:
        """Fit the forest on all (key, label, features) rows."""
        n_train = examples.count()
        return cls.fit_placed(place(examples, key_col, n_train), n_train, seed, params)

    @classmethod
    def fit_placed(
        cls, partitioned: DataFrame, n_train: int, seed: int, params: ForestParams
    ) -> Self:
        """Fit the forest on `n_train` rows, either the output of `place` or a subset of it."""
        if n_train == 0:
            logger.warning("no training rows, so the forest predicts nothing")
            return cls(None, 0)
        is_first_row = F.monotonically_increasing_id() % 2**33 == 0
        weights = F.when(
            is_first_row, F.array_repeat(F.lit(1 / ANCHOR_PARTS), ANCHOR_PARTS)
        )
        weighted = partitioned.withColumn(
            "_parts", weights.otherwise(F.array(F.lit(1.0)))
        ).select(
            "label",
            array_to_vector(F.col("features")).alias("_vector"),
            F.explode("_parts").alias("_weight"),
        )
        regressor = RandomForestRegressor(
            featuresCol="_vector",
            weightCol="_weight",
            numTrees=params.trees,
            maxDepth=params.max_depth,
            seed=seed,
        )
        return cls(regressor.fit(weighted), n_train)

    @property
    def width(self) -> int:
        """The number of features the forest was trained on."""
        return 0 if self.model is None else self.model.numFeatures

    def predict(
        self, df: DataFrame, features_col: str = "features", output: str = "prediction"
    ) -> DataFrame:
        """Add a column with the mean prediction across all trees."""
        if self.model is None:
            return df.withColumn(output, F.lit(None).cast("double"))
        vectors = df.withColumn("_vector", array_to_vector(F.col(features_col)))
        return self.model.transform(vectors, {self.model.predictionCol: output}).drop(
            "_vector"
        )

    def predict_held_out(
        self,
        split_df: DataFrame,
        features_col: str = "features",
        output: str = "prediction",
    ) -> DataFrame:
        """Add predictions for the test rows of a train/test split, and null for training rows."""
        scored = self.predict(split_df, features_col, output)
        return scored.withColumn(output, F.when(is_test(), F.col(output)))

    def importances(self, num_features: int) -> list[float]:
        """Return each feature's share of the variance reduction; zeros if there are no splits."""
        if self.model is None:
            return [0.0] * num_features
        return self.model.featureImportances.toArray().tolist()

    def describe(self) -> str:
        """Return the trees as human-readable if/else rules."""
        return "no trees" if self.model is None else self.model.toDebugString

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest and a human-readable `trees.txt` to a new folder."""
        if self.model is not None:
            self.model.save(f"{path}/trees")
        files.write_bytes(spark, f"{path}/trees.txt", self.describe().encode())
        files.write_json(spark, f"{path}/forest.json", {"n_train": self.n_train})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a forest written by `save`."""
        n_train = files.read_json(spark, f"{path}/forest.json")["n_train"]
        return cls(
            RandomForestRegressionModel.load(f"{path}/trees") if n_train else None,
            n_train,
        )


def read_forest_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved forest as one row per node.

    Values <= `threshold` go to the left child, and leaves have null split columns. The node count
    is bounded by the forest's hyperparameters, regardless of data size.
    """
    if not files.read_json(spark, f"{path}/forest.json")["n_train"]:
        return empty_table(spark, NODE_SCHEMA)
    saved_nodes = (
        spark.read.parquet(f"{path}/trees/data").select("treeID", "nodeData").collect()
    )
    rows, depths = [], {}
    # MLlib assigns each parent a lower ID than its children.
    for tree_id, node in sorted(
        saved_nodes, key=lambda row: (row.treeID, row.nodeData.id)
    ):
        depth = depths.get((tree_id, node.id), 0)
        split = [None] * 4
        if node.leftChild >= 0:
            depths[tree_id, node.leftChild] = depths[tree_id, node.rightChild] = (
                depth + 1
            )
            threshold = node.split.leftCategoriesOrThreshold[0]
            split = [
                node.split.featureIndex,
                threshold,
                node.leftChild,
                node.rightChild,
            ]
        rows.append((tree_id, node.id, depth, *split, node.prediction))
    return literal_table(spark, rows, NODE_SCHEMA)
