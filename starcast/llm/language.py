"""Language identification with a byte-level convolutional network trained on labelled text.

Every window of a text is classified, regardless of text length. A language's score is its mean
probability over the windows, weighted by letter count, which approximates its share of the text.

Null texts and texts without letters get `und` with score 0, as do all texts if the training set was
empty. Ties go to the language that sorts first. Duplicate rows are preserved in the output but
deduplicated for training. Other columns are preserved unless an output column has the same name.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcast.defaults import SEED
from starcast.llm import batches, model_files, sampling
from starcast.llm.byte_network import ByteNetwork, NetworkSettings
from starcast.llm.words import SPACE
from starcast.operators.sizing import collect_bounded

UNDETERMINED = "und"
LETTER = r"\p{L}"
WINDOW_BYTES = 64

MAX_TRAINING_DOCS = 16_000
MAX_LANGUAGES = 2000
EXCERPT_CHARS = 400

# Fraction of training windows that are truncated to mimic short texts and the ends of texts.
SHORT_WINDOW_FRACTION = 0.4


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return one window per start offset, right-padded with spaces to WINDOW_BYTES."""
    windows = sliding_window_view(np.pad(data, (0, WINDOW_BYTES)), WINDOW_BYTES)[starts]
    windows[np.arange(WINDOW_BYTES) >= lengths[:, None]] = SPACE
    return windows


def _to_lowercase_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return batches.buffers(batches.prepend_space(pc.utf8_lower(texts)))


def _training_sample(labelled_df: DataFrame, max_docs: int) -> pa.Table:
    """Sample excerpts from at most `max_docs` texts, stratified by language with equal quotas."""
    counts = collect_bounded(
        labelled_df.groupBy("lang").count(), MAX_LANGUAGES, "languages"
    )
    quota = max(1, max_docs // max(1, len(counts)))
    thresholds = F.map_from_arrays(
        F.lit([lang for lang, _ in counts]).cast("array<string>"),
        F.lit([sampling.sampling_threshold(quota, count) for _, count in counts]).cast(
            "array<double>"
        ),
    )
    max_offset = F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0))
    start = (sampling.draw("draw") * max_offset).cast("int") + 1
    excerpts = (
        labelled_df.withColumn("draw", sampling.draw("text"))
        .filter(
            (F.col("draw") < thresholds[F.col("lang")]) & F.col("text").rlike(LETTER)
        )
        .select("lang", "draw", F.substring("text", start, EXCERPT_CHARS).alias("text"))
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    sample = excerpts.withColumn("place", rank).filter(F.col("place") <= quota)
    return sample.toArrow().sort_by([("lang", "ascending"), ("place", "ascending")])


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier, consisting of the language labels and the trained network."""

    languages: tuple[str, ...]
    network: ByteNetwork

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        lang_col: str = "lang",
        max_training_docs: int = MAX_TRAINING_DOCS,
        settings: NetworkSettings = NetworkSettings(),
        seed: int = SEED,
    ) -> "LanguageModel":
        """Train on the rows that have a language label and at least one letter.

        Up to `max_training_docs` texts are sampled by hash, each contributing an excerpt of
        EXCERPT_CHARS from anywhere in the text. The sample is independent of ids and row order.
        """
        labelled_df = docs.select(
            F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")
        )
        sample = _training_sample(
            labelled_df.filter(F.isnotnull("lang")), max_training_docs
        )
        labels = sample["lang"].combine_chunks().dictionary_encode()
        class_ids = labels.indices.to_numpy()
        data, offsets = _to_lowercase_bytes(sample["text"].combine_chunks())
        rng = np.random.default_rng(seed)
        network = ByteNetwork.initial(max(1, len(labels.dictionary)), settings, rng)

        def next_batch() -> tuple[np.ndarray, np.ndarray]:
            rows = rng.integers(len(class_ids), size=settings.batch_size)
            text_lengths = offsets[rows + 1] - offsets[rows]
            short_lengths = rng.integers(network.reach, WINDOW_BYTES // 2, len(rows))
            target_lengths = np.where(
                rng.random(len(rows)) < SHORT_WINDOW_FRACTION,
                short_lengths,
                WINDOW_BYTES,
            )
            lengths = np.minimum(target_lengths, text_lengths)
            starts = offsets[rows] + rng.integers(text_lengths - lengths + 1)
            return _extract_windows(data, starts, lengths), class_ids[rows]

        if len(class_ids):
            network.train(next_batch, settings)
        return cls(tuple(labels.dictionary.to_pylist()), network)

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language of each text and its score."""
        data, offsets = _to_lowercase_bytes(texts)
        # Windows overlap so that the widest filter is applied exactly once at each byte offset.
        stride = WINDOW_BYTES - self.network.reach + 1
        window_counts = -(-np.diff(offsets) // stride)
        text_indices = batches.lengths_to_parent_indices(window_counts)
        starts = offsets[text_indices] + stride * batches.concat_ranges(
            0, window_counts
        )
        windows = _extract_windows(data, starts, offsets[text_indices + 1] - starts)
        prefixes = windows[:, :stride]
        letter_counts = (
            (prefixes >= ord("a")) & (prefixes <= ord("z")) | (prefixes >= 0xC0)
        ).sum(axis=1)
        weighted_probs = self.network.probabilities(windows) * letter_counts[:, None]
        totals = np.add.reduceat(
            weighted_probs, batches.lengths_to_offsets(window_counts)[:-1]
        )
        scores = totals.max(axis=1) / np.maximum(totals.sum(axis=1), 1)

        has_letter = pc.match_substring_regex(texts.fill_null(""), LETTER)
        is_known = has_letter.to_numpy(zero_copy_only=False) & bool(self.languages)
        class_ids = np.where(is_known, totals.argmax(axis=1), len(self.languages))
        return batches.struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(class_ids),
            score=np.where(is_known, scores.round(6), 0.0),
        )

    def prediction(
        self, spark: SparkSession, text_col: Column | str = "text"
    ) -> Column:
        """Return a struct column of `lang_pred` and `score`, computed from the text alone."""
        return batches.make_text_udf(
            spark, self.identify, "lang_pred string, score double"
        )(text_col)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new file for later inference on unlabelled texts."""
        languages = np.array(self.languages, str)
        model_files.save_arrays(
            spark, path, languages=languages, **self.network.weights
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by `save`."""
        weights = model_files.load_arrays(spark, path)
        languages = tuple(weights.pop("languages").tolist())
        return cls(languages, ByteNetwork(weights))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred` and its `score` between 0 and 1, without a shuffle."""
    prediction = model.prediction(docs.sparkSession, text_col)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )
