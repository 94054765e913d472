"""Jobs that build embeddings and training tables from listings and tips."""

from typing import Any

from pyspark.sql import DataFrame

from starcast.defaults import CATEGORY_WIDTH, SEED, STATE, TIP_WIDTH
from starcast.jobs.run import JobResult, finish_job
from starcast.models import tip_vectors
from starcast.models.embedding import Embedding, count_words
from starcast.models.encoder import (
    EncodingSettings,
    ListingEncoder,
    category_sentences,
    fit_category_embedding,
)
from starcast.operators.listings import filter_business, exclude_state
from starcast.operators.nouns import extract_nouns
from starcast.operators.tips import tips_in_state
from starcast.session import checkpoint, run_concurrently
from starcast.sources import files
from starcast.sources.outputs import write_nouns, write_table

# Parquet readers ignore this subdirectory of a table.
ENCODER_FOLDER = "_encoder"


def _write_table_and_model(
    df: DataFrame, output: str, model: Any, model_subdir: str = ENCODER_FOLDER
) -> DataFrame:
    """Atomically write a table together with the model that produced it."""
    spark = df.sparkSession

    def write(staging_dir: str) -> None:
        df.write.parquet(staging_dir)
        model.save(spark, f"{staging_dir}/{model_subdir}")

    files.write_atomically(spark, output, write)
    return spark.read.schema(df.schema).parquet(output)


def build_listing_features(
    listings: DataFrame,
    output: str,
    state: str | None = STATE,
    seed: int = SEED,
    encoding: EncodingSettings = EncodingSettings(),
) -> JobResult:
    """Write a state's training table: (business_id, label, features).

    The features are the mean category embedding followed by one value per attribute key. The
    encoder is saved in `<output>/_encoder`, which Parquet readers ignore, so that new listings can
    be encoded consistently.
    """
    files.require_absent(listings.sparkSession, output)
    filtered_df = filter_business(listings, state)
    encoder = ListingEncoder.fit(filtered_df, seed, encoding)
    examples = _write_table_and_model(encoder.examples(filtered_df), output, encoder)
    return finish_job(
        examples, output, n_examples=examples.count(), width=len(encoder.slot_keys)
    )


def export_nouns(
    listings: DataFrame,
    tips: DataFrame,
    lexicon: DataFrame,
    output: str,
    state: str | None = STATE,
) -> JobResult:
    """Write every noun occurrence in a state's tips as one line of text."""
    files.require_absent(tips.sparkSession, output)
    nouns = checkpoint(extract_nouns(tips_in_state(tips, listings, state), lexicon))
    write_nouns(nouns, output)
    return finish_job(nouns, output)


def build_tip_features(
    listings: DataFrame,
    tips: DataFrame,
    lexicon: DataFrame | None,
    output: str,
    nouns_output: str,
    state: str | None = STATE,
    seed: int = SEED,
    tip_width: int = TIP_WIDTH,
) -> JobResult:
    """Write the extracted nouns and one embedding per business: (business_id, n_tokens, tip_vec).

    Without a lexicon, nouns are identified from sentence context. The token embeddings are saved
    in `<output>/_encoder/tokens`, so that new tips can be embedded consistently.
    """
    spark = tips.sparkSession
    files.require_absent(spark, output, nouns_output)
    corpus = tip_vectors.build_corpus(tips_in_state(tips, listings, state), lexicon)

    def write_embeddings() -> DataFrame:
        embedding = tip_vectors.learn_token_vectors(corpus.sentences, seed, tip_width)
        mean_vectors = tip_vectors.embed_sentences(corpus.sentences, embedding)
        return _write_table_and_model(
            mean_vectors, output, embedding, f"{ENCODER_FOLDER}/tokens"
        )

    vectors, _ = run_concurrently(
        spark, [write_embeddings, lambda: write_nouns(corpus.nouns, nouns_output)]
    )
    return finish_job(vectors, output, n_businesses=vectors.count())


def build_combined_features(
    listings: DataFrame,
    tips: DataFrame,
    lexicon: DataFrame | None,
    output: str,
    state: str | None = STATE,
    seed: int = SEED,
    encoding: EncodingSettings = EncodingSettings(),
    tip_width: int = TIP_WIDTH,
) -> JobResult:
    """Write a training table that concatenates the listing features with the tip vector.

    Load `<output>/_encoder` as a `CombinedEncoder` to encode new businesses consistently.
    """
    spark = listings.sparkSession
    files.require_absent(spark, output)
    filtered_df = filter_business(listings, state)

    def embed_tips() -> tuple[Embedding, DataFrame]:
        corpus = tip_vectors.build_corpus(tips_in_state(tips, listings, state), lexicon)
        embedding = tip_vectors.learn_token_vectors(corpus.sentences, seed, tip_width)
        return embedding, tip_vectors.embed_sentences(corpus.sentences, embedding)

    fit_tasks = [embed_tips, lambda: ListingEncoder.fit(filtered_df, seed, encoding)]
    (embedding, vectors), encoder = run_concurrently(spark, fit_tasks)
    combined_df = tip_vectors.append_tip_vectors(
        encoder.examples(filtered_df), vectors, tip_width
    )
    examples = _write_table_and_model(
        combined_df.drop("tip_vec"),
        output,
        tip_vectors.CombinedEncoder(encoder, embedding),
    )
    return finish_job(examples, output, n_examples=examples.count())


def learn_category_vectors(
    listings: DataFrame,
    output: str,
    state: str | None = STATE,
    seed: int = SEED,
    category_width: int = CATEGORY_WIDTH,
) -> JobResult:
    """Train and write an embedding for each category in a state: (category, n, vector)."""
    files.require_absent(listings.sparkSession, output)
    filtered_df = filter_business(listings, state)
    vectors = fit_category_embedding(filtered_df, seed, category_width).vectors
    vocab_df = count_words(category_sentences(filtered_df), "categories").join(
        vectors, "word"
    )
    return finish_job(
        write_table(vocab_df.withColumnRenamed("word", "category"), output), output
    )


def learn_noun_vectors(
    listings: DataFrame,
    tips: DataFrame,
    lexicon: DataFrame | None,
    output: str,
    state: str | None = STATE,
    seed: int = SEED,
    tip_width: int = TIP_WIDTH,
) -> JobResult:
    """Train and write an embedding for each noun in a state's tips: (token, n, vector)."""
    files.require_absent(tips.sparkSession, output)
    sentences = tip_vectors.build_corpus(
        tips_in_state(tips, listings, state), lexicon
    ).sentences
    vectors = tip_vectors.learn_token_vectors(sentences, seed, tip_width).vectors
    vocab_df = count_words(sentences, "tokens").join(vectors, "word")
    return finish_job(
        write_table(vocab_df.withColumnRenamed("word", "token"), output), output
    )


def encode_other_states(
    listings: DataFrame,
    output: str,
    state: str = STATE,
    seed: int = SEED,
    encoding: EncodingSettings = EncodingSettings(),
) -> JobResult:
    """Fit an encoder on one state, save it, and reload it to encode all other states."""
    spark = listings.sparkSession
    files.require_absent(spark, output)
    ListingEncoder.fit(filter_business(listings, state), seed, encoding).save(
        spark, output
    )
    encoder = ListingEncoder.load(spark, output)
    other_states_df = filter_business(exclude_state(listings, state))
    encoded_df = encoder.transform(other_states_df).select(
        "business_id", "n_categories", "n_known", "category_vec", "attr_vec"
    )
    return finish_job(encoded_df, output, width=len(encoder.slot_keys))
