"""Filter and tokenize tips, and aggregate their text per business."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.text import split_on_spaces
from starcast.operators.joins import lookup_join
from starcast.operators.listings import business_ids_in_state
from starcast.operators.numbering import collect_in_chunks
from starcast.operators.sizing import fits_broadcast
from starcast.session import checkpoint, scratch_table

TIPS_PER_DOCUMENT = 1000
TOKENS_PER_SENTENCE = 1000


def tips_in_state(tips: DataFrame, listings: DataFrame, state: str | None) -> DataFrame:
    """Return tips for businesses in `state`, or for all listed businesses if it is None."""
    business_ids = business_ids_in_state(listings, state)
    return lookup_join(tips, business_ids, "business_id", "left_semi").select(
        tips.columns
    )


def tips_outside_state(
    tips: DataFrame, listings: DataFrame, state: str | None
) -> DataFrame:
    """Return tips whose non-null `business_id` is not in `state`, including unlisted businesses."""
    tips_with_business = tips.filter(F.col("business_id").isNotNull())
    business_ids = business_ids_in_state(listings, state)
    return lookup_join(
        tips_with_business, business_ids, "business_id", "left_anti"
    ).select(tips.columns)


def build_state_lookup(tips: DataFrame, listings: DataFrame) -> DataFrame:
    """Build a (business_id, state) lookup covering at least the businesses in a batch of tips.

    Listings too large to broadcast are filtered to those businesses, so a small batch only scans
    the listings and never shuffles them.
    """
    state_lookup = listings.select("business_id", "state")
    if fits_broadcast(state_lookup):
        return state_lookup
    business_ids = checkpoint(tips.select("business_id").distinct())
    return checkpoint(
        lookup_join(state_lookup, business_ids, "business_id", "left_semi")
    )


def concat_tip_text(tips: DataFrame, size: int = TIPS_PER_DOCUMENT) -> DataFrame:
    """Concatenate text per business in `tip_id` order: (business_id, chunk, n_tips, text).

    Each chunk holds at most `size` tips, which bounds the row size for popular businesses.
    """
    staged_tips = scratch_table(
        tips.select("business_id", "tip_id", "text").dropna(subset="text")
    )
    return collect_in_chunks(
        staged_tips, "business_id", ["tip_id"], "text", size
    ).select(
        "business_id",
        "chunk",
        F.size("values").alias("n_tips"),
        F.array_join("values", " ").alias("text"),
    )


def tokenize_tips(tips: DataFrame) -> DataFrame:
    """Split `text` on single spaces and replace it with one (pos, token) row per token."""
    return tips.select(
        "*", F.posexplode(split_on_spaces("text")).alias("pos", "token")
    ).drop("text")


def tokens_in_vocabulary(tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Keep rows whose `token` exactly matches a vocabulary token, preserving duplicates."""
    return lookup_join(tokens, vocabulary.select("token"), "token", "left_semi").select(
        tokens.columns
    )


def tokens_by_business(tokens: DataFrame, size: int = TOKENS_PER_SENTENCE) -> DataFrame:
    """Group tokens per business in (tip_id, pos) order: (business_id, sentence, tokens).

    `tokens` is scanned more than once, so materialize it first if it is expensive to compute.
    """
    chunks = collect_in_chunks(tokens, "business_id", ["tip_id", "pos"], "token", size)
    return chunks.toDF("business_id", "sentence", "tokens")
