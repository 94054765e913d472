"""Queries that train embeddings and build feature vectors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.defaults import CATEGORY_WIDTH, STATE, TIP_WIDTH
from starcast.jobs import features
from starcast.models import encoder, tip_vectors
from starcast.operators import listings
from starcast.operators.tips import tips_in_state
from starcast.plans.listings import filter_business
from starcast.session import scratch_path
from starcast.sources.tables import load, load_tip_inputs


def _attribute_slots(trailing: int = 0) -> Column:
    length = F.size("features") - (CATEGORY_WIDTH + trailing)
    return F.slice("features", CATEGORY_WIDTH + 1, length).alias("attr_vec")


def business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the default state's training table from category embeddings and encoded attributes."""
    examples = features.build_listing_features(
        load(spark, data_dir, "businesses"), scratch_path(spark, "listing-features")
    ).rows
    return examples.select("business_id", "label", _attribute_slots(), "features")


def tip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a noun embedding for each business with tips in the default state."""
    output_path = scratch_path(spark, "tip-features")
    inputs = load_tip_inputs(spark, data_dir)
    return features.build_tip_features(
        *inputs, f"{output_path}/vectors", f"{output_path}/nouns"
    ).rows


def combined_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the default state's training table, appending tip embeddings to listing features."""
    output_path = scratch_path(spark, "combined-features")
    examples = features.build_combined_features(
        *load_tip_inputs(spark, data_dir), output_path
    ).rows
    attr_vec = _attribute_slots(trailing=TIP_WIDTH)
    return examples.select("business_id", "label", "n_tokens", attr_vec, "features")


def category_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an embedding for each category in the default state."""
    return features.learn_category_vectors(
        load(spark, data_dir, "businesses"), scratch_path(spark, "category-vectors")
    ).rows


def noun_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an embedding for each noun in the default state's tips."""
    output_path = scratch_path(spark, "noun-vectors")
    return features.learn_noun_vectors(
        *load_tip_inputs(spark, data_dir), output_path
    ).rows


def apply_feature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode other states' listings in the default state's layout so one model can score them."""
    return features.encode_other_states(
        load(spark, data_dir, "businesses"), scratch_path(spark, "encoder")
    ).rows


def category_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean category vector for each listing in the default state."""
    state_listings = filter_business(spark, data_dir)
    embedded = encoder.with_category_vector(
        state_listings, encoder.fit_category_embedding(state_listings)
    )
    return embedded.select("business_id", "category_vec")


def tip_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean noun vector per business in the default state without saving output."""
    businesses, tips, lexicon = load_tip_inputs(spark, data_dir)
    corpus = tip_vectors.build_corpus(tips_in_state(tips, businesses, STATE), lexicon)
    token_vectors = tip_vectors.learn_token_vectors(corpus.sentences)
    return tip_vectors.embed_sentences(corpus.sentences, token_vectors).drop("n_tokens")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature vector for each listing in the default state, including unrated ones."""
    state_listings = filter_business(spark, data_dir)
    return (
        encoder.ListingEncoder.fit(state_listings)
        .transform(state_listings)
        .select("business_id", "features")
    )


def labeled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table for all states with a shared embedding and attribute layout."""
    valid_listings = listings.filter_business(load(spark, data_dir, "businesses"))
    return encoder.ListingEncoder.fit(valid_listings).examples(valid_listings)


def count_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the default state's training examples without encoding them."""
    return listings.labeled_examples(filter_business(spark, data_dir)).agg(
        F.count("*").alias("n")
    )
