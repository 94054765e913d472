"""A noun tagger using logistic regression on token context, trained on manually labeled tips."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.evaluation import with_pushdown_barrier
from starcast.functions.text import NOUN_TAG, first_word, split_tokens
from starcast.operators.nouns import tag_tokens
from starcast.operators.sizing import fits_broadcast, shard_count
from starcast.sources import files

FEATURE_BUCKETS = 2**17
ITERATIONS = 15
REG_PARAM = 0.02

# The estimator caches about 180 bytes per token, and each task rescans its shard every iteration.
# That is roughly 50 times the size of the stored tips, so input split size is a poor guide.
MAX_SHARD_TOKENS = 2**19
MIN_SHARD_TOKENS = 2**14

# Offsets, relative to the current token, of the words that make up each feature.
CONTEXT_OFFSETS = ((0,), (-1,), (1,), (-2, -1), (-1, 0), (0, 1), (-1, 1), (1, 2))


def is_usable() -> Column:
    """Return whether a labeled row has non-null text and exactly one tag per token."""
    return (
        F.array_size(split_tokens(F.col("text"))) == F.array_size("tags")
    ).eqNullSafe(True)


def extract_token_features(tips: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Explode `text` into one row per token: `pos`, `token`, lexicon `tag` and hashed `features`."""
    tokens, pos = F.col("_tokens"), F.col("pos")
    exploded_df = (
        tips.withColumn("_tokens", with_pushdown_barrier(split_tokens(F.col("text"))))
        .withColumn(
            "_words", F.transform(tokens, lambda token: F.lower(first_word(token)))
        )
        .select("*", F.posexplode(tokens).alias("pos", "token"))
    )

    def ends_sentence(offset: int) -> Column:
        return (
            F.right(F.get(tokens, pos + offset), F.lit(1)).isin(*".!?").cast("string")
        )

    word_at = {offset: F.get("_words", pos + offset) for offset in range(-2, 3)}
    tag = F.col("tag")
    templates = [[word_at[offset] for offset in offsets] for offsets in CONTEXT_OFFSETS]
    templates += [
        [tag, F.col("listed").cast("string")],
        [tag, word_at[-1]],
        [tag, word_at[1]],
    ]
    templates += [
        [ends_sentence(-1), word_at[1]],
        [word_at[-1], ends_sentence(0)],
        [tag, ends_sentence(0)],
    ]
    feature_names = F.array(
        *(
            F.concat_ws(" ", F.lit(str(i)), *template)
            for i, template in enumerate(templates)
        )
    )
    features_df = tag_tokens(exploded_df, lexicon).select(
        *tips.drop("text").columns, "pos", "token", "tag", feature_names.alias("_names")
    )
    hasher = HashingTF(
        numFeatures=FEATURE_BUCKETS, inputCol="_names", outputCol="features"
    )
    return hasher.transform(features_df).drop("_names")


@dataclass(frozen=True)
class NounTagger:
    """A fitted tagger. Without training data, `model` is None and it falls back to the lexicon."""

    model: LogisticRegressionModel | None

    @classmethod
    def fit(cls, labeled_tips: DataFrame, lexicon: DataFrame) -> Self:
        """Fit on all labeled tokens, given rows of `text` and `tags` that satisfy `is_usable`."""
        label = (F.get("tags", F.col("pos")) == NOUN_TAG).cast("double").alias("label")
        n_tokens = labeled_tips.agg(
            F.sum(F.array_size(F.array_compact("tags")))
        ).first()[0]
        if not n_tokens:
            return cls(None)
        n_shards = shard_count(n_tokens, MAX_SHARD_TOKENS, MIN_SHARD_TOKENS)
        tokens_df = extract_token_features(
            labeled_tips.select("text", "tags").repartition(n_shards), lexicon
        )
        examples = tokens_df.select("features", label).dropna(subset="label")
        if not fits_broadcast(lexicon):
            # A large lexicon requires a shuffle join, which discards the earlier partitioning.
            examples = examples.repartition(n_shards)
        estimator = LogisticRegression(
            maxIter=ITERATIONS, regParam=REG_PARAM, family="binomial"
        )
        return cls(estimator.fit(examples))

    def tag(self, tips: DataFrame, lexicon: DataFrame) -> DataFrame:
        """Explode `text` into one row per token: `pos`, `token` and `is_noun`."""
        tokens_df = extract_token_features(tips, lexicon)
        is_noun = F.col("tag") == NOUN_TAG
        if self.model is not None:
            tokens_df = self.model.transform(tokens_df)
            is_noun = F.col("prediction") == 1
        return tokens_df.select(
            *tips.drop("text").columns, "pos", "token", is_noun.alias("is_noun")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the tagger to a new directory."""
        if self.model is not None:
            self.model.save(f"{path}/weights")
        files.write_json(
            spark, f"{path}/tagger.json", {"is_fitted": self.model is not None}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a tagger written by `save`."""
        is_fitted = files.read_json(spark, f"{path}/tagger.json")["is_fitted"]
        return cls(
            LogisticRegressionModel.load(f"{path}/weights") if is_fitted else None
        )
