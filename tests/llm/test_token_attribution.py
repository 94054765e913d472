"""Tests for per-section token counts against a token-by-token reference implementation."""

import os
import random

import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from starcast.llm import token_attribution
from starcast.llm.token_attribution import RULES, JsonTokenizer
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, create_df, generate_text

DOCUMENT_SPANS_SCHEMA = "doc_id bigint, text string, spans array<struct<name: string, start: int, end: int>>"
COUNT_COLUMNS = ["doc_id", "section", "n_tokens", "n_crossing", "token_share"]


def reference_token_counts(tokenizer, doc_id, text, spans, rule):
    _, starts, ends = tokenizer.token_spans(pa.array([text]))
    totals = {section: [0, 0, 0.0] for section in range(len(spans))}
    for start, end in zip(starts.tolist(), ends.tolist()):
        overlaps = {
            i: min(end, span_end) - max(start, span_start)
            for i, (_, span_start, span_end) in enumerate(spans)
        }
        matched = {i: size for i, size in overlaps.items() if size > 0} or {
            None: end - start
        }
        sections = list(matched)
        section_by_rule = {
            "first": sections[0],
            "last": sections[-1],
            "largest": max(sections, key=matched.get),
        }
        for section, size in matched.items():
            total = totals.setdefault(section, [0, 0, 0.0])
            total[0] += section == section_by_rule[rule]
            total[1] += size < end - start
            total[2] += size / (end - start)
    return [(doc_id, section, *total) for section, total in totals.items()]


def test_token_spans_align_with_source_text(piece_model):
    text = "Hello wonderful\n\U0001f9ff é"
    counts, starts, ends = piece_model.token_spans(pa.array([None, text, "7"]))
    assert counts.tolist() == [0, 8, 2]
    token_texts = [text[start:end] for start, end in zip(starts[:8], ends[:8])]
    assert token_texts == ["Hello", " wonderful", "\n", *["\U0001f9ff"] * 4, " é"]
    assert (starts[8:].tolist(), ends[8:].tolist()) == ([0, 0], [1, 1])


@pytest.mark.parametrize("rule", RULES)
def test_random_span_counts_match_reference(spark, piece_model, rule):
    rng, rows = random.Random(3), []
    for doc_id in range(60):
        text = (
            f"{generate_text(doc_id, 12, 'bb')} \U0001f9ff unquestionably international"
        )
        boundaries = sorted(rng.choices(range(len(text) + 1), k=25))
        spans = [
            ("part", *span)
            for span in zip(boundaries, boundaries[1:])
            if rng.random() < 0.8
        ]
        rows.append((doc_id, text, spans))
    docs_df = create_df(spark, rows, DOCUMENT_SPANS_SCHEMA)
    counts_df = token_attribution.tokens_by_span(
        docs_df, piece_model, F.col("spans"), rule
    )
    expected = [
        count
        for row in rows
        for count in reference_token_counts(piece_model, *row, rule)
    ]
    assert_same_rows(counts_df.select(COUNT_COLUMNS).collect(), expected)


def test_section_counts_sum_to_document_total(spark, piece_model):
    texts = [
        *EDGE_CASE_TEXTS,
        "\n\nNo lead\nhere",
        "One. Two.\nThree",
        f"{generate_text(1, 100)}\n" * 3000,
    ]
    counts_pdf = token_attribution.tokens_by_section(
        documents(spark, texts), piece_model
    ).toPandas()
    doc_totals = [len(ids) for ids in piece_model.encode(pa.array(texts)).to_pylist()]
    by_doc = counts_pdf.groupby("doc_id")
    assert (
        by_doc.n_tokens.sum().tolist()
        == by_doc.doc_tokens.first().tolist()
        == doc_totals
    )
    assert by_doc.token_share.sum().tolist() == pytest.approx(doc_totals)
    example = counts_pdf[counts_pdf.doc_id == len(texts) - 2][
        ["name", "start", "end", "n_crossing"]
    ]
    assert example.values.tolist() == [
        ["lead", 0, 5, 1],
        ["paragraph", 5, 10, 1],
        ["paragraph", 10, 15, 0],
    ]


def test_invalid_spans_are_clipped_without_double_counting(spark, piece_model):
    spans = [
        ("late", 4, 99),
        ("early", -5, 7),
        None,
        ("open", None, 3),
        ("backwards", 9, 2),
    ]
    rows = [
        (None, "one two three", spans),
        *[(2, "one", None)] * 2,
        (3, None, spans[:1]),
    ]
    counts_df = token_attribution.tokens_by_span(
        create_df(spark, rows, DOCUMENT_SPANS_SCHEMA), piece_model, F.col("spans")
    )
    expected = [
        (None, "late", 1),
        (None, "early", 2),
        (None, None, 0),
        (None, "open", 0),
    ]
    expected += [(None, "backwards", 0), (2, None, 1), (2, None, 1), (3, "late", 0)]
    assert_same_rows(counts_df.select("doc_id", "name", "n_tokens").collect(), expected)


def test_counts_field_tokens_with_huggingface_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(1, "Why is it", "ching <|endoftext|>"), (2, None, "So")]
    df = create_df(spark, rows, "doc_id int, q string, a string")
    counts_df = token_attribution.tokens_by_field(
        df, JsonTokenizer(path), ["q", "a"], "", "first"
    )
    reference_tokenizer = tokenizers.Tokenizer.from_file(path)
    reference_tokenizer.encode_special_tokens = True
    total = len(reference_tokenizer.encode("Why is itching <|endoftext|>"))
    expected = [(1, "q", 3, 1), (1, "a", total - 3, 1), (2, "q", 0, 0), (2, "a", 1, 0)]
    assert_same_rows(
        counts_df.select("doc_id", "name", "n_tokens", "n_crossing").collect(), expected
    )
