"""Tests for SentencePiece encoding and decoding against the sentencepiece library and naive BPE."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import pieces, queries
from starcast.llm.prefix_table import PrefixTableEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    collect_sorted,
    generate_text,
    read_sample_rows,
)


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_match_sentencepiece(spark, medium_tables, library):
    expected = []
    for doc_id, doc in sorted(read_sample_rows(medium_tables, "documents").items()):
        ids = library.encode(doc["text"])
        joined_ids = ",".join(map(str, ids))
        expected.append(
            (doc_id, len(ids), sha256(joined_ids), sha256(library.decode(ids)))
        )
    assert collect_sorted(queries.piece_digests(spark, medium_tables)) == expected


def test_edge_case_duplicate_and_long_texts_match_sentencepiece(
    spark, piece_model, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 100_001,
        " " * 5000,
        "th" * 999,
        generate_text(1, 250_000),
    ]
    encoded_df = pieces.encode(documents(spark, texts), piece_model)
    rows = collect_sorted(pieces.decode(encoded_df, piece_model))
    assert [row.ids for row in rows] == [library.encode(text or "") for text in texts]
    assert [row.decoded for row in rows] == [library.decode(row.ids) for row in rows]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" \n▁-=*.aeinthé", max_size=200), min_size=1))
def test_encoding_arbitrary_text_matches_sentencepiece(piece_model, library, texts):
    assert piece_model.encode(pa.array(texts)).to_pylist() == list(
        map(library.encode, texts)
    )


def test_encoding_concatenated_vocabulary_pieces_matches_sentencepiece(
    piece_model, library
):
    rng = random.Random(1)
    vocabulary = [piece for piece, _ in piece_model.pieces.values()]
    texts = [*vocabulary, *("".join(rng.choices(vocabulary, k=8)) for _ in range(5000))]
    assert piece_model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2, 28705]) | st.integers(0, 300)), min_size=1
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(piece_model, library, id_lists):
    decoded = piece_model.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [library.decode(ids) if ids else "" for ids in id_lists]


def merge_by_score(text, scores):
    symbols = list(text)
    while True:
        pairs = [a + b for a, b in zip(symbols, symbols[1:])]
        candidates = [i for i, piece in enumerate(pairs) if piece in scores]
        if not candidates:
            return symbols
        best = max(candidates, key=lambda i: scores[pairs[i]])
        symbols[best : best + 2] = [pairs[best]]


@pytest.mark.parametrize("seed", range(20))
def test_prefix_table_matches_naive_bpe_with_tied_and_unordered_scores(seed):
    rng = random.Random(seed)
    multichar_pieces = (
        "".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(25)
    )
    scores = {piece: float(rng.randrange(5)) for piece in ["a", "b", *multichar_pieces]}
    vocabulary = list(scores)
    encoder = PrefixTableEncoder(dict(enumerate(scores.items())), [0] * 256)
    for length in (1, 7, 40, 64, 65, 200):
        text = "".join(rng.choices("ab", k=length))
        ids, _ = encoder.encode(
            np.frombuffer(text.encode(), np.uint8), np.array([0, length])
        )
        assert [vocabulary[token_id] for token_id in ids] == merge_by_score(
            text, scores
        )


def test_decode_treats_null_array_as_empty_and_rejects_invalid_ids(spark, piece_model):
    df = create_df(spark, [(None, "old")], "ids array<int>, decoded string")
    assert pieces.decode(df, piece_model).collect() == [(None, "")]
    for invalid_id in (-1, None, 32_000):
        with pytest.raises(ValueError, match="token id"):
            piece_model.decode(pa.array([[5, invalid_id]]))
