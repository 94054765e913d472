"""Encode listings as feature vectors."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.defaults import CATEGORY_WIDTH, SEED
from starcast.functions.attributes import FALSE_MARKERS
from starcast.models.embedding import Embedding
from starcast.models.layout import AttributeLayout
from starcast.operators.listings import labeled_examples
from starcast.session import run_concurrently


@dataclass(frozen=True)
class EncodingSettings:
    """The category embedding dimension and the strings that mark an attribute entry as false."""

    category_width: int = CATEGORY_WIDTH
    false_markers: Sequence[str] = FALSE_MARKERS


def category_sentences(listings: DataFrame) -> DataFrame:
    """Return each category list as a training sentence, with one token per category name."""
    return listings.select(
        "business_id", F.array_compact("categories").alias("categories")
    )


def fit_category_embedding(
    listings: DataFrame, seed: int = SEED, width: int = CATEGORY_WIDTH
) -> Embedding:
    """Fit an embedding in which co-occurring categories have similar vectors."""
    return Embedding.fit(category_sentences(listings), "categories", width, seed)


def with_category_vector(
    listings: DataFrame, embedding: Embedding, key_col: str = "business_id"
) -> DataFrame:
    """Add `category_vec`, the mean vector of a listing's non-null categories.

    Also adds `n_categories` (non-null count) and `n_known` (in-vocabulary count), which measure the
    embedding's coverage of new listings.
    """
    categories = F.array_compact("categories")
    with_counts = listings.withColumn("n_categories", F.size(categories))
    return embedding.with_mean(
        with_counts, key_col, categories, "category_vec", "n_known"
    )


def assemble_features(df: DataFrame, *vector_cols: str) -> DataFrame:
    """Concatenate the given vector columns into `features`."""
    return df.withColumn("features", F.concat(*vector_cols))


@dataclass(frozen=True)
class ListingEncoder:
    """A feature encoder that combines a category embedding with an attribute layout."""

    embedding: Embedding
    layout: AttributeLayout

    @classmethod
    def fit(
        cls,
        listings: DataFrame,
        seed: int = SEED,
        settings: EncodingSettings = EncodingSettings(),
    ) -> Self:
        """Fit the embedding and layout on listings with non-null arrays. Ratings are not used."""
        fit_tasks = [
            lambda: fit_category_embedding(listings, seed, settings.category_width),
            lambda: AttributeLayout.fit(listings, settings.false_markers),
        ]
        return cls(*run_concurrently(listings.sparkSession, fit_tasks))

    @property
    def slot_keys(self) -> list[str | None]:
        """The attribute key for each feature slot, or None for category slots."""
        return [None] * self.embedding.width + list(self.layout.keys)

    def transform(self, listings: DataFrame, key_col: str = "business_id") -> DataFrame:
        """Add `category_vec`, `attr_vec` and their concatenation, `features`."""
        encoded = self.layout.transform(
            with_category_vector(listings, self.embedding, key_col)
        )
        return assemble_features(encoded, "category_vec", "attr_vec")

    def examples(self, listings: DataFrame, *extra: str) -> DataFrame:
        """Build training examples with columns (business_id, *extra, label, features)."""
        encoded = self.transform(labeled_examples(listings))
        return encoded.select("business_id", *extra, "label", "features")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the embedding and layout to a new folder."""
        self.embedding.save(spark, f"{path}/categories")
        self.layout.save(spark, f"{path}/layout.json")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an encoder written by `save`."""
        return cls(
            Embedding.load(spark, f"{path}/categories"),
            AttributeLayout.load(spark, f"{path}/layout.json"),
        )
