"""Map attribute keys to slots in the attribute vector."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.attributes import FALSE_MARKERS, repeat_keys_by_value
from starcast.functions.evaluation import bind
from starcast.functions.literals import literal_table
from starcast.functions.numeric import zeros
from starcast.operators.attributes import distinct_keys
from starcast.operators.joins import lookup_join
from starcast.operators.listings import filter_with_valid_attributes
from starcast.operators.sizing import collect_bounded
from starcast.session import checkpoint
from starcast.sources import files

# Larger dense vectors are impractical; `attribute_cells` returns the same values in long format.
MAX_KEYS = 100_000


@dataclass(frozen=True)
class AttributeLayout:
    """Attribute keys sorted by code point. Each key's index is its vector slot."""

    keys: tuple[str, ...]
    false_markers: tuple[str, ...] = FALSE_MARKERS

    @classmethod
    def fit(
        cls, listings: DataFrame, false_markers: Sequence[str] = FALSE_MARKERS
    ) -> Self:
        """Build a layout from all keys that have a valid attribute entry in `listings`."""
        return cls(cls.from_keys(distinct_keys(listings)).keys, tuple(false_markers))

    @classmethod
    def from_keys(cls, keys: DataFrame) -> Self:
        """Build a layout from a DataFrame of distinct `attr_key` values."""
        rows = collect_bounded(keys.select("attr_key"), MAX_KEYS, "attribute keys")
        return cls(tuple(sorted(row.attr_key for row in rows)))

    def slots(self, spark: SparkSession) -> DataFrame:
        """Return the layout as a DataFrame of (slot, attr_key)."""
        return literal_table(spark, enumerate(self.keys), "slot int, attr_key string")

    def transform(self, listings: DataFrame) -> DataFrame:
        """Add `attr_vec`, the sum of a listing's values for each key. Unknown keys are ignored.

        Each row is encoded independently, with no explode, pivot or shuffle.
        """
        if not self.keys:
            return listings.withColumn("attr_vec", zeros(0))
        vectorizer = CountVectorizerModel.from_vocabulary(
            list(self.keys), "_keys", "_cells"
        )
        tokens = repeat_keys_by_value("attributes", self.false_markers)
        with_keys = listings.withColumn("_keys", F.coalesce(tokens, F.array()))
        encoded = vectorizer.transform(with_keys).withColumn(
            "attr_vec", vector_to_array(F.col("_cells"))
        )
        return encoded.drop("_keys", "_cells")

    def matrix(self, listings: DataFrame) -> DataFrame:
        """Return (business_id, stars, attr_vec) for listings with a valid attribute entry."""
        return self.transform(filter_with_valid_attributes(listings)).select(
            "business_id", "stars", "attr_vec"
        )

    def widen(self, matrix: DataFrame) -> DataFrame:
        """Expand `attr_vec` into one `attr_<slot>` column per key, with the key as its comment.

        Keys are unsafe as column names: they may be empty, contain dots or differ only in case.
        """
        attr_cols = (
            F.expr(f"attr_vec[{slot}]").alias(f"attr_{slot}", metadata={"comment": key})
            for slot, key in enumerate(self.keys)
        )
        return matrix.select("*", *attr_cols).drop("attr_vec")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the keys and false markers as JSON."""
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a layout written by `save`."""
        return cls(
            **{
                name: tuple(values)
                for name, values in files.read_json(spark, path).items()
            }
        )


@dataclass(frozen=True)
class StateLayouts:
    """Per-state attribute layouts, stored in `table` as (state, attr_keys).

    States with more than MAX_KEYS keys are excluded and listed in `too_wide`.
    """

    table: DataFrame
    too_wide: DataFrame

    @classmethod
    def fit(cls, listings: DataFrame) -> Self:
        """Compute the distinct attribute keys for every state in a single pass."""
        keys = checkpoint(distinct_keys(listings, "state"))
        too_wide = checkpoint(
            keys.groupBy("state").count().filter(F.col("count") > MAX_KEYS)
        )
        sorted_keys = F.sort_array(F.collect_list("attr_key")).alias("attr_keys")
        layouts = (
            lookup_join(keys, too_wide, "state", "left_anti")
            .groupBy("state")
            .agg(sorted_keys)
        )
        return cls(checkpoint(layouts), too_wide)

    def transform(self, listings: DataFrame) -> DataFrame:
        """Add `attr_vec` using the layout for each row's state, independent of other states."""

        def count_keys(tokens: Column) -> Column:
            return F.transform(
                "attr_keys",
                lambda key: F.size(tokens) - F.size(F.array_remove(tokens, key)),
            )

        vector = bind(repeat_keys_by_value("attributes"), count_keys).cast(
            "array<double>"
        )
        with_layout = lookup_join(listings, self.table, "state")
        return with_layout.withColumn("attr_vec", vector).drop("attr_keys")
