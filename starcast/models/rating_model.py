"""Predict ratings from raw listings using a listing encoder and a forest."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.defaults import SEED
from starcast.functions.attributes import SEPARATOR, TRUE_MARKER
from starcast.functions.literals import array_literal, literal_table
from starcast.models.encoder import EncodingSettings, ListingEncoder, assemble_features
from starcast.models.forest import Forest, ForestParams
from starcast.operators.numbering import with_position
from starcast.session import checkpoint, run_concurrently

PRICE_KEY = "RestaurantsPriceRange2"
PRICE_LEVELS = (1, 2, 3, 4)


@dataclass(frozen=True)
class RatingModel:
    """An encoder and a forest, saved together because the forest depends on the feature layout."""

    encoder: ListingEncoder
    forest: Forest

    @classmethod
    def fit(
        cls,
        listings: DataFrame,
        seed: int = SEED,
        encoding: EncodingSettings = EncodingSettings(),
        forest_params: ForestParams = ForestParams(),
    ) -> Self:
        """Fit the encoder on all listings and the forest on those that are valid examples."""
        encoder = ListingEncoder.fit(listings, seed, encoding)
        return cls(
            encoder,
            Forest.fit(encoder.examples(listings), "business_id", seed, forest_params),
        )

    def predict(self, listings: DataFrame, key: str = "business_id") -> DataFrame:
        """Add a `prediction` column to listings whose array columns are non-null."""
        scored_df = self.forest.predict(self.encoder.transform(listings, key))
        return scored_df.select(*listings.columns, "prediction")

    def feature_importance(self, spark: SparkSession) -> DataFrame:
        """Return (slot, attr_key, importance) per slot; `attr_key` is null for category slots."""
        keys = self.encoder.slot_keys
        rows = zip(range(len(keys)), keys, self.forest.importances(len(keys)))
        return literal_table(
            spark, rows, "slot int, attr_key string, importance double"
        )

    def rank_strategies(self) -> DataFrame:
        """Rank (category, price level, attribute) strategies for a new business, best first.

        Each strategy is scored by the predicted rating of the equivalent listing.
        """
        attr_keys = [key for key in self.encoder.layout.keys if key != PRICE_KEY]
        attr_entries = F.array(
            F.concat(F.lit(PRICE_KEY + SEPARATOR), "price"),
            F.concat("attr_key", F.lit(SEPARATOR + TRUE_MARKER)),
        )
        strategies_df = (
            self.encoder.embedding.vectors.toDF("category", "category_vec")
            .withColumn("price", F.explode(array_literal(PRICE_LEVELS, "int")))
            .withColumn("attr_key", F.explode(array_literal(attr_keys, "string")))
            .withColumn("attributes", attr_entries)
            .transform(self.encoder.layout.transform)
        )
        encoded_df = assemble_features(strategies_df, "category_vec", "attr_vec")
        strategy_cols = ["category", "price", "attr_key"]
        scored_df = checkpoint(
            self.forest.predict(encoded_df).select(*strategy_cols, "prediction")
        )
        return with_position(
            scored_df, [F.desc("prediction"), *strategy_cols], "rank", start=1
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the encoder and the forest to a new directory."""
        tasks = [
            lambda: self.encoder.save(spark, f"{path}/encoder"),
            lambda: self.forest.save(spark, f"{path}/forest"),
        ]
        run_concurrently(spark, tasks)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        tasks = [
            lambda: ListingEncoder.load(spark, f"{path}/encoder"),
            lambda: Forest.load(spark, f"{path}/forest"),
        ]
        return cls(*run_concurrently(spark, tasks))
