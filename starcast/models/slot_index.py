"""Detect low-cardinality feature slots and index them as categorical features."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import VectorIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.literals import array_literal
from starcast.operators.examples import explode_slots
from starcast.sources import files

MAX_LEVELS = 40


def _normalize_zero(value: Column) -> Column:
    """Normalize -0.0 to 0.0 by adding zero, which leaves all other values unchanged."""
    return value + 0.0


@dataclass(frozen=True)
class SlotIndex:
    """Distinct values per slot (0 first, then ascending), or None for high-cardinality slots."""

    levels: list[list[float] | None]

    @classmethod
    def fit(cls, examples: DataFrame, max_levels: int = MAX_LEVELS) -> Self:
        """Fit in one pass, with each task tracking at most `max_levels + 1` values per slot."""
        if examples.isEmpty():
            return cls([])
        vectors = array_to_vector(F.transform("features", _normalize_zero))
        indexer = VectorIndexer(
            maxCategories=max_levels, inputCol="vector", outputCol="indexed"
        )
        model = indexer.fit(examples.select(vectors.alias("vector")))
        levels_by_slot = {
            slot: sorted(codes, key=codes.get)
            for slot, codes in model.categoryMaps.items()
        }
        return cls([levels_by_slot.get(slot) for slot in range(model.numFeatures)])

    def _levels(self) -> Column:
        return array_literal(self.levels, "array<double>")

    def transform(self, examples: DataFrame) -> DataFrame:
        """Add `indexed`: the features with categorical values mapped to indices (-1 if unseen)."""
        levels = self._levels()

        def encode_value(value: Column, slot: Column) -> Column:
            return F.coalesce(
                F.array_position(levels[slot], _normalize_zero(value)) - 1.0, value
            )

        return examples.withColumn("indexed", F.transform("features", encode_value))

    def describe(self, examples: DataFrame) -> DataFrame:
        """Return (slot, is_categorical, levels, level_counts) for the examples used in `fit`."""
        levels = self._levels()[F.col("slot")]
        level = F.when(levels.isNotNull(), _normalize_zero(F.col("value"))).alias(
            "level"
        )
        count_entry = F.when(F.col("level").isNotNull(), F.struct("level", "count"))
        return (
            explode_slots(examples)
            .groupBy("slot", level)
            .count()
            .groupBy("slot")
            .agg(F.map_from_entries(F.collect_list(count_entry)).alias("counts"))
            .select(
                "slot",
                levels.isNotNull().alias("is_categorical"),
                levels.alias("levels"),
                F.transform(levels, lambda value: F.col("counts")[value]).alias(
                    "level_counts"
                ),
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the levels as a JSON list."""
        files.write_json(spark, path, self.levels)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by `save`."""
        return cls(files.read_json(spark, path))
