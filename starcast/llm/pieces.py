"""SentencePiece encoding and decoding of text columns, for BPE models with byte fallback.

The sentencepiece library only reads the model file. Token ids come from `prefix_table` and match
the library's output with sampling and BOS/EOS ids disabled. Encoding does not require a shuffle.

Null or empty texts encode to no ids, and null or empty id lists decode to an empty string. Texts of
any length are encoded in linear time, without truncation. Duplicate rows are preserved. Other
columns are preserved unless an output column has the same name.
"""

import os
import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from starcast.llm import batches
from starcast.llm.prefix_table import PrefixTableEncoder

DEFAULT_MODEL = "piece_bpe_32k.model"

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# Detects unsupported models: non-BPE or normalising ones encode this differently from the prefix table.
PROBE_TEXT = (
    " The  ﬁrst\tunquestionably disestablished Ｔokenisations, 2048 \U0001f9ff\n"
)

ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return ESCAPED_BYTE.sub("\ufffd", data.decode(errors="surrogateescape"))


@dataclass
class PieceModel:
    """The vocabulary of a SentencePiece model, with SPACE_MARK replaced by literal spaces."""

    pieces: dict[int, tuple[str, float]]
    byte_ids: list[int]
    surfaces: list[bytes]

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a local model file, by default from the directory set in TOKENIZER_DIR."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        pieces, surfaces = {}, []
        for token in range(processor.get_piece_size()):
            if processor.is_byte(token):
                surfaces.append(bytes([byte_ids.index(token)]))
            elif processor.is_control(token) or processor.is_unknown(token):
                surfaces.append(processor.decode([token]).encode())
            else:
                piece = processor.id_to_piece(token).replace(SPACE_MARK, " ")
                pieces[token] = (piece, processor.get_score(token))
                surfaces.append(piece.encode())
        probe_pieces = {
            token: entry
            for token, entry in pieces.items()
            if entry[0] in f" {PROBE_TEXT}"
        }
        probe_ids = cls(probe_pieces, byte_ids, surfaces).encode(pa.array([PROBE_TEXT]))
        if probe_ids.to_pylist() != [processor.encode(PROBE_TEXT)]:
            raise ValueError(
                f"{path} is no BPE model with byte fallback that keeps text as it is"
            )
        return cls(pieces, byte_ids, surfaces)

    def __reduce__(self):
        return PieceModel, (self.pieces, self.byte_ids, self.surfaces)

    @cached_property
    def _encoder(self) -> PrefixTableEncoder:
        return PrefixTableEncoder(self.pieces, self.byte_ids)

    @cached_property
    def _is_border(self) -> np.ndarray:
        """Mask of the byte pairs that are safe to split, because no token or character spans them."""
        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, 0x80:0xC0] = False
        surfaces = map(self.surfaces.__getitem__, self.pieces)
        for pair in {
            pair for surface in surfaces for pair in zip(surface, surface[1:])
        }:
            is_boundary[pair] = False
        return is_boundary.ravel()

    @cached_property
    def _characters(self) -> np.ndarray:
        """The number of UTF-8 characters that start in each token."""
        return np.array(
            [sum(byte >> 6 != 2 for byte in surface) for surface in self.surfaces]
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        """The bytes of every token, followed by their start-of-text forms (dummy prefix removed)."""
        initial_surfaces = [
            surface.removeprefix(b" ") if token in self.pieces else surface
            for token, surface in enumerate(self.surfaces)
        ]
        return pa.array(self.surfaces + initial_surfaces, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts to ids, splitting at safe boundaries and encoding each distinct segment once."""
        texts = pc.replace_substring(texts.fill_null(""), SPACE_MARK, " ")
        prefixed = pc.if_else(pc.equal(texts, ""), texts, batches.prepend_space(texts))
        data, text_offsets = batches.buffers(prefixed)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_border.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = batches.binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = self._encoder.encode(*batches.buffers(segments.dictionary))
        packed = batches.binary_array(ids, id_offsets * ids.itemsize).take(
            segments.indices
        )
        data, offsets = batches.buffers(packed)
        first_segments = np.searchsorted(boundaries, text_offsets)
        return batches.list_array(
            offsets[first_segments] // ids.itemsize, data.view(ids.dtype)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to text. Control ids produce no text; invalid bytes become U+FFFD."""
        ids = id_lists.flatten()
        if ids.null_count or pc.any(pc.less(ids, 0)).as_py():
            raise ValueError("a token id is null or negative")
        ids = ids.to_numpy().astype(np.int64)
        if len(ids) and ids.max() >= len(self.surfaces):
            raise ValueError(f"token id {ids.max()} is not in the vocabulary")
        row_offsets = batches.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        is_control = (pc.binary_length(self._spellings).to_numpy() == 0).take(ids)
        content_positions = np.r_[np.flatnonzero(~is_control), len(ids)]
        first_positions = content_positions[
            np.searchsorted(content_positions, row_offsets[:-1])
        ]
        ids[first_positions[first_positions < row_offsets[1:]]] += len(self.surfaces)
        data, offsets = batches.buffers(self._spellings.take(ids))
        # Split at control ids so that bytes on either side never combine into one character.
        boundaries = np.union1d(row_offsets, np.flatnonzero(is_control))
        parts = list(
            map(
                _decode_utf8,
                batches.binary_array(data, offsets[boundaries]).to_pylist(),
            )
        )
        parts_by_row = batches.list_array(
            np.searchsorted(boundaries, row_offsets), pa.array(parts, pa.string())
        )
        return pc.binary_join(parts_by_row, "")

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text and the text decoded from them."""
        ids = self.encode(texts)
        return batches.struct_array(ids=ids, decoded=self.decode(ids))

    def token_spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's token count and each token's start and end character offsets.

        Every byte token of a character spans that whole character. The dummy prefix space added by
        the model is mapped to the text's first character.
        """
        encoded = self.encode(texts)
        counts = encoded.value_lengths().to_numpy()
        char_counts = self._characters[encoded.flatten().to_numpy()]
        char_offsets = batches.lengths_to_offsets(char_counts)
        ends = char_offsets[1:] - np.repeat(
            char_offsets[batches.lengths_to_offsets(counts)[:-1]] + 1, counts
        )
        return (
            counts,
            np.maximum(ends - np.maximum(char_counts, 1), 0),
            np.maximum(ends, 1),
        )


def encode(docs: DataFrame, model: PieceModel, text_col: str = "text") -> DataFrame:
    """Add an `ids` column with the token ids of each text, without truncation."""
    encode_udf = batches.make_text_udf(docs.sparkSession, model.encode, "array<int>")
    return docs.withColumn("ids", encode_udf(text_col))


def decode(df: DataFrame, model: PieceModel, ids_col: str = "ids") -> DataFrame:
    """Add a `decoded` column with the text of each id list. Out-of-vocabulary ids raise an error."""
    decode_udf = batches.make_text_udf(df.sparkSession, model.decode, "string")
    return df.withColumn("decoded", decode_udf(ids_col))


def encode_and_decode(
    docs: DataFrame, model: PieceModel, text_col: str = "text"
) -> DataFrame:
    """Add both `ids` and their `decoded` text in one pass, to show where tokenization is lossy."""
    return_type = "ids array<int>, decoded string"
    result = batches.make_text_udf(docs.sparkSession, model.round_trip, return_type)(
        text_col
    )
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})
