"""Vectorised word tokenisation for batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starcast.llm.batches import (
    prepend_space,
    buffers,
    binary_array,
    lengths_to_offsets,
    concat_ranges,
)

SPACE = ord(" ")

# Chunk size for hashing words. The buffer is padded with this many trailing spaces.
CHUNK_BYTES = 8


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that maps separators to spaces and A-Z to a-z."""
    return bytes.maketrans(
        (separators + string.ascii_uppercase).encode(),
        (" " * len(separators) + string.ascii_lowercase).encode(),
    )


WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
NON_ALNUM_TRANSLATION = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges in a shared buffer, where each text is prefixed with a space."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, translation: bytes = WHITESPACE_TRANSLATION
    ) -> "Words":
        """Lowercase A-Z and split on the separators in `translation`. Null texts have no words."""
        raw, text_offsets = buffers(prepend_space(texts))
        data = np.frombuffer(
            raw.tobytes().translate(translation) + b" " * CHUNK_BYTES, np.uint8
        )
        in_word = data != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.word_offsets)

    def coded(self) -> pa.DictionaryArray:
        """Dictionary-encode the words, assigning each distinct word a unique integer."""
        segment_offsets = np.r_[0, np.column_stack([self.starts, self.ends]).ravel()]
        segments = binary_array(self.data, segment_offsets)
        return segments.take(np.arange(1, len(segments), 2)).dictionary_encode()

    def hashed(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        lengths = self.ends - self.starts
        chunk_counts = -(-lengths // CHUNK_BYTES)
        bytes_left = np.repeat(lengths, chunk_counts) - CHUNK_BYTES * concat_ranges(
            0, chunk_counts
        )
        chunk_view = np.ndarray(
            len(self.data) - CHUNK_BYTES, "<u8", self.data, strides=1
        )
        excess_bits = (8 * np.maximum(CHUNK_BYTES - bytes_left, 0)).view(np.uint64)
        values = (
            chunk_view[np.repeat(self.ends, chunk_counts) - bytes_left] << excess_bits
        )
        chunk_hashes = mix64(mix64(values) + bytes_left.view(np.uint64))
        return np.add.reduceat(chunk_hashes, lengths_to_offsets(chunk_counts)[:-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
