"""Skip-gram word embeddings with mean pooling and no minimum word frequency."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.defaults import SEED
from starcast.functions.numeric import divide_vector, sum_vectors, zeros
from starcast.models import skip_gram
from starcast.operators.joins import lookup_join
from starcast.operators.sizing import fits_broadcast
from starcast.session import checkpoint
from starcast.sources import files

VECTOR_SCHEMA = "word string, vector array<double>"


def count_words(sentences: DataFrame, words_col: str) -> DataFrame:
    """Return word counts as (word, n) for a column of word arrays."""
    words = sentences.select(F.explode(words_col).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def sum_word_vectors(
    words: DataFrame, vectors: DataFrame, key_col: str, width: int
) -> DataFrame:
    """Count in-vocabulary `word` rows and sum their vectors per key, returning (key, n, total).

    Words are counted first, so each vector is looked up once per key. Sums are partially aggregated
    before the shuffle and can be updated incrementally, so a key can have any number of rows.
    """
    counts = words.groupBy(key_col, "word").agg(F.count("*").alias("uses"))
    return (
        lookup_join(counts, vectors.select("word", "vector"), "word")
        .groupBy(key_col)
        .agg(
            F.sum("uses").alias("n"),
            sum_vectors("vector", width, "uses").alias("total"),
        )
    )


def _sum_broadcast_vectors(
    broadcast_vectors: Broadcast, width: int, words: Column
) -> Column:
    """Return a struct of the in-vocabulary word count and vector sum, using a broadcast lookup."""

    @F.arrow_udf("n bigint, total array<double>")
    def sum_vectors_udf(word_lists: pa.Array) -> pa.Array:
        vocabulary, matrix = broadcast_vectors.value
        word_indices = pc.index_in(word_lists.flatten(), vocabulary)
        row_indices = (
            pc.list_parent_indices(word_lists)
            .filter(word_indices.is_valid())
            .to_numpy()
        )
        totals = np.zeros((len(word_lists), width))
        np.add.at(totals, row_indices, matrix[word_indices.drop_null().to_numpy()])
        total = pa.FixedSizeListArray.from_arrays(totals.ravel(), width)
        fields = [
            np.bincount(row_indices, minlength=len(word_lists)),
            total.cast(pa.list_(pa.float64())),
        ]
        return pa.StructArray.from_arrays(fields, ["n", "total"])

    return sum_vectors_udf(words)


@dataclass(frozen=True)
class Embedding:
    """An embedding table of (word, vector), with vectors of dimension `width`."""

    width: int
    vectors: DataFrame

    @classmethod
    def fit(
        cls, sentences: DataFrame, words_col: str, width: int, seed: int = SEED
    ) -> Self:
        """Train a vector for every word in `words_col`, which must hold arrays without nulls."""
        if width < 1:
            raise ValueError(f"an embedding's width must be positive, not {width}")
        return cls(
            width, checkpoint(skip_gram.train(sentences, words_col, width, seed))
        )

    @cached_property
    def _broadcast(self) -> Broadcast | None:
        """The broadcast vocabulary and embedding matrix, or None if too large to broadcast."""
        if not fits_broadcast(self.vectors):
            return None
        words, vectors = (
            column.combine_chunks() for column in self.vectors.toArrow().columns
        )
        matrix = vectors.flatten().to_numpy().reshape(-1, self.width)
        return self.vectors.sparkSession.sparkContext.broadcast((words, matrix))

    def with_mean(
        self,
        df: DataFrame,
        key_col: str,
        words: Column,
        output_col: str,
        count_col: str | None = None,
    ) -> DataFrame:
        """Add each row's mean word vector and, if `count_col` is set, its in-vocabulary word count.

        Out-of-vocabulary words count as zero vectors, an empty array yields zeros, and word order
        is ignored. If the vectors can be broadcast, no shuffle is needed. Otherwise the sums are
        joined back on `key_col`, which must uniquely identify each row.
        """
        if self._broadcast is not None:
            with_sums = df.withColumn(
                "_sums", _sum_broadcast_vectors(self._broadcast, self.width, words)
            )
        else:
            exploded = df.select(key_col, F.explode(words).alias("word"))
            sums = sum_word_vectors(exploded, self.vectors, key_col, self.width)
            with_sums = df.join(
                sums.select(key_col, F.struct("n", "total").alias("_sums")),
                key_col,
                "left",
            )
        total = F.coalesce("_sums.total", zeros(self.width))
        new_cols = {output_col: divide_vector(total, F.col("_length"))}
        if count_col:
            new_cols[count_col] = F.coalesce("_sums.n", F.lit(0)).cast("int")
        with_length = with_sums.withColumn(
            "_length", F.greatest(F.size(words), F.lit(1))
        )
        return with_length.select(
            *df.columns, *(value.alias(name) for name, value in new_cols.items())
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the embedding to a new folder."""
        self.vectors.write.parquet(f"{path}/vectors")
        files.write_json(spark, f"{path}/embedding.json", {"width": self.width})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an embedding written by `save`."""
        width = files.read_json(spark, f"{path}/embedding.json")["width"]
        return cls(width, spark.read.schema(VECTOR_SCHEMA).parquet(f"{path}/vectors"))
