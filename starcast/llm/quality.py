"""Text quality classifier: a factorisation machine over hashed words, structure and metadata.

Texts are never truncated. Null text is scored as an empty string, and null metadata is treated as
its own category. Rows with a null key or label are excluded from training; with no training data,
every score is 0.5. Duplicate rows are preserved and get the same score. Other columns are passed
through, except that an existing `score` column is overwritten.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcast.defaults import SEED
from starcast.llm import batches, model_files, sampling
from starcast.llm.factorisation import (
    FactorisationMachine,
    FactorisationMachineSettings,
    SparseRows,
)
from starcast.llm.words import Words

MAX_TRAINING_DOCS = 10_000
MAX_TRAINING_CELLS = 4_000_000

WORD_BITS = 17
WORD_BUCKETS = 2**WORD_BITS
BUCKETS_PER_FIELD = 2**12

PROSE_PUNCTUATION = ".,;:?'\"()-"
SYMBOLS = "".join(char for char in string.punctuation if char not in PROSE_PUNCTUATION)
BYTE_CLASSES = (string.ascii_uppercase, string.digits, PROSE_PUNCTUATION, SYMBOLS, "\n")
BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(BYTE_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
SHORT_WORD_BYTES, LONG_WORD_BYTES = 3, 25

# One ratio per byte class, plus the seven word statistics in `_structure_features`.
NUM_STRUCTURE_FEATURES = len(BYTE_CLASSES) + 7

# Structure features generalise to unseen vocabulary, so they are weighted above word features.
STRUCTURE_SCALE = 3


def _structure_features(
    texts: pa.Array, words: Words, keys: np.ndarray, key_counts: tuple
) -> np.ndarray:
    """Return NUM_STRUCTURE_FEATURES ratios per text. `keys` packs each word's text index and bucket."""
    data, offsets = batches.buffers(texts.fill_null(""))
    class_ids = np.frombuffer(data.tobytes().translate(BYTE_TO_CLASS), np.uint8)
    byte_class_counts = [
        np.diff(np.searchsorted(np.flatnonzero(class_ids == class_id), offsets))
        for class_id in range(1, len(BYTE_CLASSES) + 1)
    ]

    count_per_text = partial(np.bincount, minlength=len(texts))
    text_indices = keys >> WORD_BITS
    lengths = words.ends - words.starts
    bigrams = np.sort(
        (keys[:-1] << WORD_BITS | keys[1:] % WORD_BUCKETS)[
            text_indices[:-1] == text_indices[1:]
        ]
    )
    unique_keys, counts = key_counts
    top_word_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_repeats, unique_keys >> WORD_BITS, counts - 1)
    repeated_words = words.counts - count_per_text(unique_keys >> WORD_BITS)
    repeated_bigrams = count_per_text(
        bigrams[1:][bigrams[1:] == bigrams[:-1]] >> 2 * WORD_BITS
    )
    adjacent_repeats = count_per_text(text_indices[1:][keys[1:] == keys[:-1]])
    short_words = count_per_text(text_indices[lengths <= SHORT_WORD_BYTES])
    long_words = count_per_text(text_indices[lengths >= LONG_WORD_BYTES])
    word_stats = [
        top_word_repeats,
        repeated_words,
        repeated_bigrams,
        adjacent_repeats,
        short_words,
        long_words,
    ]
    return np.vstack(
        [
            np.stack([*byte_class_counts, words.counts])
            / np.maximum(np.diff(offsets), 1),
            np.stack(word_stats) / np.maximum(words.counts, 1),
        ]
    ).T


def extract_features(texts: pa.Array, *fields: pa.Array) -> SparseRows:
    """Build sparse rows of sqrt-scaled term frequencies and structure ratios, plus one-hot metadata."""
    words = Words.split(texts)
    buckets = (words.hashed() >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    keys = batches.lengths_to_parent_indices(words.counts) << WORD_BITS | buckets
    unique_keys, counts = key_counts = np.unique(keys, return_counts=True)
    text_indices = unique_keys >> WORD_BITS

    n_fixed = NUM_STRUCTURE_FEATURES + len(fields)
    offsets = batches.lengths_to_offsets(
        np.bincount(text_indices, minlength=len(texts)) + n_fixed
    )
    features = np.empty(offsets[-1], np.int32)
    values = np.ones(offsets[-1], np.float32)
    positions = np.arange(len(unique_keys)) + n_fixed * (text_indices + 1)
    features[positions] = unique_keys % WORD_BUCKETS
    values[positions] = np.sqrt(counts / words.counts[text_indices])
    positions = offsets[:-1, None] + np.arange(NUM_STRUCTURE_FEATURES)
    features[positions] = WORD_BUCKETS + np.arange(NUM_STRUCTURE_FEATURES)
    values[positions] = STRUCTURE_SCALE * np.sqrt(
        _structure_features(texts, words, keys, key_counts)
    )
    for i, field in enumerate(fields):
        features[offsets[:-1] + NUM_STRUCTURE_FEATURES + i] = (
            _num_features(i) + field.to_numpy()
        )
    return SparseRows(features, values, offsets)


def _num_features(fields: int) -> int:
    return WORD_BUCKETS + NUM_STRUCTURE_FEATURES + fields * BUCKETS_PER_FIELD


def _field_buckets(metadata: Sequence[Column | str]) -> list[Column]:
    return [F.pmod(F.xxhash64(field), F.lit(BUCKETS_PER_FIELD)) for field in metadata]


def _feature_lists(texts: pa.Array, *fields: pa.Array) -> pa.Array:
    features, values, offsets = extract_features(texts, *fields)
    return batches.struct_array(
        features=batches.list_array(offsets, features),
        values=batches.list_array(offsets, values),
    )


def _fit_factorisation_machine(
    sample: pa.Table, n_features: int, settings: FactorisationMachineSettings, seed: int
) -> FactorisationMachine:
    flat_columns = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("features", "values")
    )
    rows = SparseRows(
        *flat_columns,
        batches.lengths_to_offsets(pc.list_value_length(sample["values"]).to_numpy()),
    )
    return FactorisationMachine.fit(
        rows, sample["label"].to_numpy(), n_features, settings, seed
    )


def _predict_scores(
    machine: FactorisationMachine, texts: pa.Array, *fields: pa.Array
) -> pa.Array:
    return pa.array(machine.probabilities(extract_features(texts, *fields)))


def size_bucket(text: str = "text") -> Column:
    """Return the bit length of the text's size in bytes, a metadata feature available for any text."""
    return F.length(F.bin(F.coalesce(F.octet_length(text), F.lit(0))))


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the metadata columns it uses as categorical features."""

    machine: FactorisationMachine
    metadata: tuple[Column | str, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[Column | str] = (),
        key: str = "doc_id",
        text: str = "text",
        label: str = "quality",
        max_training_docs: int = MAX_TRAINING_DOCS,
        max_training_cells: int = MAX_TRAINING_CELLS,
        settings: FactorisationMachineSettings = FactorisationMachineSettings(),
        seed: int = SEED,
    ) -> "QualityModel":
        """Train on the documents with a 0/1 label in `labels`, averaging multiple labels per key.

        The training sample is bounded: labelled documents are selected in key hash order, up to
        `max_training_docs` documents or `max_training_cells` sparse feature entries in total.
        """
        labelled_keys = (
            labels.select(
                F.col(key).alias("key"), F.col(label).cast("double").alias("label")
            )
            .dropna()
            .groupBy("key")
            .agg(F.avg("label").alias("label"))
            .join(docs.select(F.col(key).alias("key")), "key", "left_semi")
            .withColumn("draw", sampling.draw("key"))
        )
        candidates = labelled_keys.filter(
            F.col("draw")
            < sampling.sampling_threshold(max_training_docs, labelled_keys.count())
        )
        sampled_keys = candidates.orderBy("draw", "key").limit(max_training_docs)

        field_names = [f"field_{i}" for i in range(len(metadata))]
        inputs = docs.select(key, text, *_field_buckets(metadata)).toDF(
            "key", "text", *field_names
        )
        return_type = "features array<int>, values array<float>"
        features = batches.make_text_udf(
            docs.sparkSession, _feature_lists, return_type
        )("text", *field_names)
        sampled_docs = inputs.join(F.broadcast(sampled_keys), "key").distinct()
        examples = sampled_docs.select("draw", "label", features.alias("row"))
        cumulative_window = Window.orderBy("draw").rowsBetween(
            Window.unboundedPreceding, 0
        )
        sample = (
            examples.withColumn(
                "cells", F.sum(F.array_size("row.features")).over(cumulative_window)
            )
            .filter(F.col("cells") <= max_training_cells)
            .select("label", "row.*")
        )
        machine = _fit_factorisation_machine(
            sample.toArrow(), _num_features(len(metadata)), settings, seed
        )
        pa.default_memory_pool().release_unused()
        return cls(machine, tuple(metadata))

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the probability of label 1, using only the text and metadata."""
        score_udf = batches.make_text_udf(
            spark, partial(_predict_scores, self.machine), "double"
        )
        return score_udf(text, *_field_buckets(self.metadata))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model parameters to a new file, for scoring unlabelled texts later."""
        model_files.save_arrays(spark, path, **vars(self.machine))

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, metadata: Sequence[Column | str] = ()
    ) -> "QualityModel":
        """Load a saved model. `metadata` must have the same order and types as in `fit`."""
        arrays = model_files.load_arrays(spark, path)
        n_fields = (len(arrays["weights"]) - _num_features(0)) // BUCKETS_PER_FIELD
        if n_fields != len(metadata):
            raise ValueError(
                f"{path} takes {n_fields} metadata columns, not {len(metadata)}"
            )
        machine = FactorisationMachine(
            float(arrays["bias"]), arrays["weights"], arrays["factors"]
        )
        return cls(machine, tuple(metadata))


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add a quality `score` column between 0 and 1, without a shuffle."""
    return docs.withColumn("score", model.score(docs.sparkSession, text))
