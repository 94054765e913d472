"""Encode each business's tips as the mean of their noun embeddings."""

from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.defaults import SEED, TIP_WIDTH
from starcast.functions.numeric import divide_vector, zeros
from starcast.models.embedding import Embedding, sum_word_vectors
from starcast.models.encoder import ListingEncoder, assemble_features
from starcast.operators.context_nouns import parse_nouns_in_context
from starcast.operators.nouns import noun_vocabulary, extract_nouns_by_piece
from starcast.operators.tips import (
    tips_in_state,
    tokenize_tips,
    tokens_by_business,
    tokens_in_vocabulary,
)
from starcast.session import checkpoint, scratch_table


class TipCorpus(NamedTuple):
    """Noun occurrences extracted from tips, and per-business `sentences` of those nouns."""

    nouns: DataFrame
    sentences: DataFrame


def build_corpus(tips: DataFrame, lexicon: DataFrame | None) -> TipCorpus:
    """Extract nouns and group the space-delimited tokens that match a noun by business.

    Both outputs are cheap to reread. Without a lexicon, nouns are tagged from sentence context.
    """
    if lexicon is None:
        nouns = parse_nouns_in_context(tips)
        pieces = scratch_table(
            tokens_in_vocabulary(tokenize_tips(tips), noun_vocabulary(nouns))
        )
    else:
        nouns = scratch_table(extract_nouns_by_piece(tips, lexicon))
        pieces = nouns.filter("is_piece")
    return TipCorpus(nouns, checkpoint(tokens_by_business(pieces)))


def learn_token_vectors(
    sentences: DataFrame, seed: int = SEED, width: int = TIP_WIDTH
) -> Embedding:
    """Fit an embedding for every token in the sentences."""
    return Embedding.fit(sentences, "tokens", width, seed)


def sum_tip_vectors(tips: DataFrame, embedding: Embedding) -> DataFrame:
    """Return the count and vector sum of in-vocabulary tip tokens for each business."""
    words = tokenize_tips(tips).withColumnRenamed("token", "word")
    return sum_word_vectors(words, embedding.vectors, "business_id", embedding.width)


def _mean_tip_vectors(sums: DataFrame) -> DataFrame:
    mean = divide_vector("total", F.col("n"))
    return sums.select(
        "business_id", F.col("n").alias("n_tokens"), mean.alias("tip_vec")
    )


def embed_tips(tips: DataFrame, embedding: Embedding) -> DataFrame:
    """Embed seen or unseen tips without retraining, returning (business_id, n_tokens, tip_vec)."""
    return _mean_tip_vectors(sum_tip_vectors(tips, embedding))


def embed_sentences(sentences: DataFrame, embedding: Embedding) -> DataFrame:
    """Like `embed_tips`, but use corpus sentences, which are cheaper to read than raw tips."""
    words = sentences.select("business_id", F.explode("tokens").alias("word"))
    return _mean_tip_vectors(
        sum_word_vectors(words, embedding.vectors, "business_id", embedding.width)
    )


def append_tip_vectors(df: DataFrame, tip_vectors: DataFrame, width: int) -> DataFrame:
    """Add `n_tokens` and `tip_vec`, zero-filled if missing, and append `tip_vec` to `features`."""
    joined = (
        df.join(tip_vectors, "business_id", "left")
        .fillna({"n_tokens": 0})
        .withColumn("tip_vec", F.coalesce("tip_vec", zeros(width)))
    )
    return assemble_features(joined, "features", "tip_vec")


@dataclass(frozen=True)
class CombinedEncoder:
    """Encodes a business and its tips using a listing encoder and a token embedding."""

    listings: ListingEncoder
    tokens: Embedding

    def transform(self, listings: DataFrame, tips: DataFrame) -> DataFrame:
        """Add `features` and its components to listings with non-null categories and attributes."""
        matched_tips = tips_in_state(tips.select("business_id", "text"), listings, None)
        vectors = embed_tips(matched_tips, self.tokens)
        return append_tip_vectors(
            self.listings.transform(listings), vectors, self.tokens.width
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the listing encoder and token embedding to a new directory."""
        self.listings.save(spark, path)
        self.tokens.save(spark, f"{path}/tokens")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an encoder written by `save`."""
        return cls(
            ListingEncoder.load(spark, path), Embedding.load(spark, f"{path}/tokens")
        )
