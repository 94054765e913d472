"""Queries about tips and the nouns in them."""

from pyspark.sql import DataFrame, SparkSession

from starcast.defaults import STATE
from starcast.jobs.features import export_nouns
from starcast.jobs.tagging import train_tagger
from starcast.operators import context_nouns, hot_keys, nouns, sketches, tips
from starcast.session import checkpoint, scratch_path, scratch_table
from starcast.sources.tables import load, scan, load_tip_inputs


def _load_state_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    listings_df = scan(spark, data_dir, "businesses")
    return tips.tips_in_state(load(spark, data_dir, "tips"), listings_df, STATE)


def tips_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tips for businesses in the state."""
    listings_df = scan(spark, data_dir, "businesses")
    return tips.tips_in_state(scan(spark, data_dir, "tips"), listings_df, STATE)


def tips_outside_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tips excluded by the state filter, including those with no matching listing."""
    listings_df = scan(spark, data_dir, "businesses")
    return tips.tips_outside_state(scan(spark, data_dir, "tips"), listings_df, STATE)


def concat_tip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each business's tips into documents of up to 1,000 tips."""
    return tips.concat_tip_text(_load_state_tips(spark, data_dir))


def tokenize_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the state's tips on single spaces, returning one row per token."""
    state_tips_df = _load_state_tips(spark, data_dir)
    return tips.tokenize_tips(state_tips_df.select("business_id", "tip_id", "text"))


def extract_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all singular common nouns in the state's tips and export them as text."""
    return export_nouns(
        *load_tip_inputs(spark, data_dir), scratch_path(spark, "nouns")
    ).rows


def sink_text_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the noun list as text and read it back."""
    output_path = scratch_path(spark, "nouns")
    export_nouns(*load_tip_inputs(spark, data_dir), output_path)
    return spark.read.text(output_path).toDF("token")


def parse_nouns_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract nouns from the state's tips using sentence structure instead of a lexicon."""
    return context_nouns.parse_nouns_in_context(_load_state_tips(spark, data_dir))


def train_context_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a POS tagger on hand-labeled tips and return its test predictions and metrics."""
    tagged_tips_df = load(spark, data_dir, "tagged_tips")
    lexicon_df = scan(spark, data_dir, "lexicon")
    return train_tagger(tagged_tips_df, lexicon_df, scratch_path(spark, "tagger")).rows


def noun_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each noun in the state's tips."""
    return nouns.noun_counts(
        _load_state_tips(spark, data_dir), scan(spark, data_dir, "lexicon")
    )


def noun_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct nouns in the state's tips."""
    return nouns.noun_vocabulary(noun_counts(spark, data_dir))


def nouns_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the state's full noun vocabulary by frequency."""
    return nouns.nouns_by_frequency(noun_counts(spark, data_dir))


def tokens_in_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens in the state's tips that exactly match a noun in its vocabulary."""
    tokens_df = tokenize_tips(spark, data_dir)
    vocabulary_df = noun_vocabulary(spark, data_dir)
    return tips.tokens_in_vocabulary(tokens_df, checkpoint(vocabulary_df))


def tokens_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each business's nouns, in order, into training sentences for the tip embedding."""
    noun_tokens_df = nouns.extract_noun_pieces(
        _load_state_tips(spark, data_dir), scan(spark, data_dir, "lexicon")
    )
    return tips.tokens_by_business(scratch_table(noun_tokens_df))


def top_nouns_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent nouns in each listed business's tips."""
    listings_df, tips_df, lexicon_df = load_tip_inputs(spark, data_dir)
    # Detect hot keys before the join to avoid an extra broadcast or shuffle of the listings.
    is_hot = hot_keys.is_hot_key(tips_df, "business_id")
    return nouns.top_nouns_by_business(
        tips.tips_in_state(tips_df, listings_df, None), lexicon_df, is_hot=is_hot
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each business's tip tokens covered by the embedding vocabulary."""
    return nouns.vocabulary_coverage(*load_tip_inputs(spark, data_dir), STATE)


def unlisted_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words missing from the lexicon with their inferred POS tags."""
    return nouns.unlisted_words(
        load(spark, data_dir, "tips"), scan(spark, data_dir, "lexicon")
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct noun count per state, to size an embedding before training."""
    return sketches.approx_vocabulary_size(*load_tip_inputs(spark, data_dir))


def approx_frequent_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent nouns across all tips, with approximate counts."""
    nouns_df = nouns.extract_nouns(
        load(spark, data_dir, "tips"), scan(spark, data_dir, "lexicon")
    )
    return sketches.approx_frequent_nouns(nouns_df)
