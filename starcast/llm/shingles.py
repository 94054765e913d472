"""Word shingle sets, either hashed for sketching or dictionary-encoded for exact verification.

Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle
width produces a single shingle of all its words, and a text with no words produces none.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from starcast.llm import batches
from starcast.llm.words import Words, mix64


def _shingle_counts(words: Words, width: int) -> np.ndarray:
    return np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))


def _values_by_position(
    words: Words, values: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield the word values of all shingles one position at a time, zero-padded past a text's end."""
    pad_indices = np.repeat(words.word_offsets[1:], width - 1)
    padded = np.insert(values, pad_indices, 0)
    text_offsets = words.word_offsets[:-1] + (width - 1) * np.arange(len(words.counts))
    starts = batches.concat_ranges(text_offsets, _shingle_counts(words, width))
    return (padded[position:][starts] for position in range(width))


def _sets(words: Words, shingles: np.ndarray, width: int) -> list[np.ndarray]:
    shingles_by_text = np.split(shingles, np.cumsum(_shingle_counts(words, width))[:-1])
    return [
        np.concatenate([ids[:1], ids[1:][ids[1:] != ids[:-1]]])
        for ids in map(np.sort, shingles_by_text)
    ]


def hashed_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, which are stable across tasks."""
    words = Words.split(texts)
    shingles = np.uint64(0)
    for hashes in _values_by_position(words, words.hashed(), width):
        shingles = mix64(shingles + hashes)
    return _sets(words, shingles, width)


def numbered_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Encode each text's shingles as collision-free integer ids, comparable only within this batch."""
    words = Words.split(texts)
    encoded = words.coded()
    shingles = 0
    for word_ids in _values_by_position(
        words, encoded.indices.to_numpy().astype(np.int64) + 1, width
    ):
        prefix_keys = pa.array(shingles * (len(encoded.dictionary) + 1) + word_ids)
        shingles = prefix_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
    return _sets(words, shingles, width)
