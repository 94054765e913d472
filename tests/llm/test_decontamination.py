"""Tests for benchmark decontamination, checked against brute-force n-gram matching."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starcast.llm import decontamination
from starcast.llm.decontamination import (
    BenchmarkScanner,
    drop_contaminated,
    find_contamination,
)
from starcast.session import scratch_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    collect_sorted,
    generate_text,
)

WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
ITEMS_SCHEMA = "item_id string, question string, answer string"


def tokenize_lowercase(text):
    return [word.encode().lower() for word in WORD_PATTERN.findall(text or "")]


def brute_force_ngram_matches(text, items, ngram_size):
    words = tokenize_lowercase(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        n = min(ngram_size, len(tokenize_lowercase(item_text)))
        ngrams = [
            tokenize_lowercase(item_text)[i : i + n]
            for i in range(len(tokenize_lowercase(item_text)) - n + 1)
        ]
        for i in range(len(words) if n else 0):
            if words[i : i + n] in ngrams:
                hit_positions.update(range(i, i + n))
                matched_ids.add(item_id)
    return len(words), [words[i] for i in sorted(hit_positions)], sorted(matched_ids)


@pytest.mark.parametrize("seed", range(5))
def test_scanner_matches_brute_force_on_small_vocabulary(seed):
    rng = random.Random(seed)

    def generate_random_text(max_words):
        words = rng.choices(
            ["a", "A", "aa", "é", "É", "1", "漢"], k=rng.randint(0, max_words)
        )
        return "".join(
            word + rng.choice([" ", ", ", "\n", "_-", "\x00"]) for word in words
        )

    items = [(str(i), generate_random_text(9)) for i in range(8)]
    texts = [*EDGE_CASE_TEXTS, *(generate_random_text(40).strip() for _ in range(150))]
    for text, result in zip(
        texts, BenchmarkScanner(items, 3).scan(pa.array(texts)).to_pylist()
    ):
        span_words = tokenize_lowercase(
            " ".join(text[span["start"] : span["end"]] for span in result["spans"])
        )
        assert (
            result["n_words"],
            span_words,
            result["item_ids"],
        ) == brute_force_ngram_matches(text, items, 3)
        assert result["n_hit"] == len(span_words)


def test_finds_question_and_answer_spans_in_original_text(spark):
    # Synthetic benchmark items.
    question = "Which river flows past the café and the old mill of Ösby today?"
    benchmark_df = create_df(
        spark, [("q1", question, "The Little Ouse"), ("q2", None, "")], ITEMS_SCHEMA
    )
    reformatted = question.replace(" ", " -\n").replace("river", "RIVER")[:-1]
    texts = [
        f"{generate_text(1, 300_000, 'cc')} «x» {reformatted}!",
        "the little, ouse",
        "The little",
        "ouse",
    ]
    docs_df = documents(spark, texts)
    fields = ["question", "answer"]
    rows = collect_sorted(find_contamination(docs_df, benchmark_df, item_fields=fields))
    passages = [[row.text[start:end] for start, end in row.spans] for row in rows]
    assert passages == [[reformatted], ["the little, ouse"], [], []]
    assert [row.item_ids for row in rows] == [["q1"], ["q1"], [], []]
    clean_rows = collect_sorted(
        drop_contaminated(docs_df, benchmark_df, item_fields=fields)
    )
    assert clean_rows == [(2, "The little"), (3, "ouse")]


def test_sharded_benchmark_matches_unsharded_result(spark):
    # The items overlap in one passage, so hits from different shards must be merged.
    passage = generate_text(1, 40, "cc").split()
    items = [(i, " ".join(passage[i : i + 14])) for i in (0, 0, 7, 26)] + [
        (None, "two spaces")
    ]
    benchmark_df = create_df(spark, items, "item_id int, text string")
    contaminated = f"{generate_text(2, 3000)} « {', '.join(passage)} »"
    texts = [
        *EDGE_CASE_TEXTS,
        contaminated,
        contaminated,
        f"{contaminated} {contaminated}",
        generate_text(3),
    ]
    docs_df = documents(spark, texts).withColumns(
        dict.fromkeys(["_hits", "scan", "spans"], F.lit(1))
    )
    unsharded_df = find_contamination(docs_df, benchmark_df)
    sharded_df = find_contamination(docs_df, benchmark_df, max_benchmark_bytes=200)
    rows = collect_sorted(sharded_df)
    assert (sharded_df.columns, rows) == (
        unsharded_df.columns,
        collect_sorted(unsharded_df),
    )
    assert [row.n_hit for row in rows if row.n_hit] == [2, 35, 35, 70]
    clean_df = drop_contaminated(docs_df, benchmark_df, max_benchmark_bytes=400)
    assert clean_df.columns == docs_df.columns
    assert [row.doc_id for row in collect_sorted(clean_df)] == [
        row.doc_id for row in rows if not row.n_hit
    ]


@pytest.mark.parametrize("texts", [[], [None, "nothing of note"]])
def test_sharded_benchmark_with_no_matches(spark, texts):
    benchmark_df = create_df(
        spark,
        [(1, generate_text(1)), (2, generate_text(2))],
        "item_id int, text string",
    )
    result_df = find_contamination(
        documents(spark, texts), benchmark_df, max_benchmark_bytes=100
    )
    assert [(row.n_hit, row.item_ids) for row in result_df.collect()] == [
        (0, [])
    ] * len(texts)


def test_scans_documents_once_per_shard(spark, monkeypatch):
    plans = []

    def scratch_table_spy(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return scratch_table(df)

    monkeypatch.setattr(decontamination, "scratch_table", scratch_table_spy)
    benchmark_df = create_df(
        spark,
        [(1, generate_text(1)), (2, generate_text(2))],
        "item_id int, text string",
    )
    find_contamination(
        documents(spark, [generate_text(1)]), benchmark_df, max_benchmark_bytes=100
    )
    assert [plan.count("ArrowEvalPython") for plan in plans] == [1, 1, 0]
