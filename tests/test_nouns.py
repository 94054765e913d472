"""Tests for noun extraction. All tips are synthetic."""

import re
from collections import Counter, defaultdict
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from starcast.jobs import tagging
from starcast.models.tagger import NounTagger, is_usable
from starcast.operators.context_nouns import parse_nouns_in_context
from starcast.operators.nouns import extract_nouns, extract_noun_pieces, noun_vocabulary
from starcast.operators.tips import (
    tokenize_tips,
    tokens_by_business,
    tokens_in_vocabulary,
)
from starcast.plans import tips as queries
from starcast.plans.tips_sql import LEXICON_TAGS, NOUNS_WITH_STATE
from starcast.sources.tables import scan
from tests.helpers import assert_same_rows, run_sql, table


def create_tips_df(spark, *texts):
    return table(
        spark, "tips", [(tip_id, "b", text, None) for tip_id, text in enumerate(texts)]
    )


def word_of(token):
    return "".join(re.findall(r"[^\W\d_]+", token)[:1]).lower()


def test_lexicon_overrides_spelling_heuristics(spark):
    lexicon = table(spark, "lexicon", [("bus", "NN"), ("great", "JJ")])
    tips = create_tips_df(spark, " Bus!\tgreat  glass tacos Rome 42 (soup) slowly")
    actual = extract_nouns(tips, lexicon).select("pos", "token").collect()
    assert actual == [(0, "Bus!"), (2, "glass"), (6, "(soup)")]
    plural_and_proper = extract_nouns(tips, lexicon, tags=["NNS", "NNP"])
    assert [row.token for row in plural_and_proper.collect()] == ["tacos", "Rome"]


def test_direct_extraction_matches_vocabulary_join(spark, awkward_tables):
    tips = scan(spark, awkward_tables, "tips")
    lexicon = scan(spark, awkward_tables, "lexicon")
    direct = extract_noun_pieces(tips, lexicon)
    vocabulary = noun_vocabulary(extract_nouns(tips, lexicon))
    joined = tokens_in_vocabulary(tokenize_tips(tips), vocabulary)
    assert_same_rows(direct.collect(), joined.select(direct.columns).collect())


def test_tokens_from_duplicate_tips_are_interleaved(spark):
    tips = create_tips_df(spark, "a b")
    sentences = tokens_by_business(tokenize_tips(tips.union(tips)), size=3)
    assert sorted(sentences.collect()) == [("b", 0, ["a", "a", "b"]), ("b", 1, ["b"])]


def test_context_disambiguates_nouns_from_verbs(spark):
    sentences = {
        "We order soup and the order is late.": [(2, "soup"), (5, "order")],
        "Book a table, they can book it.": [(2, "table,")],
        "The book was very cold.": [(1, "book")],
        "Ask for Maria at the counter": [(5, "counter")],
        "The tacos are a cold mess!": [(5, "mess!")],
    }
    actual = defaultdict(list)
    for row in sorted(
        parse_nouns_in_context(create_tips_df(spark, *sentences, None, "")).collect()
    ):
        actual[row.tip_id].append((row.pos, row.token))
    assert actual == dict(enumerate(sentences.values()))


def test_context_noun_precision_and_recall_on_annotated_sentences(spark):
    annotated = (
        Path(__file__).with_name("tagged_sentences.txt").read_text().splitlines()[1:]
    )
    expected = {
        (tip_id, pos)
        for tip_id, sentence in enumerate(annotated)
        for pos, token in enumerate(sentence.split())
        if token.startswith("*")
    }
    tips = create_tips_df(spark, *(sentence.replace("*", "") for sentence in annotated))
    actual = set(parse_nouns_in_context(tips).select("tip_id", "pos").collect())
    assert len(actual & expected) >= 0.9 * max(len(actual), len(expected))


def test_trained_tagger_classifies_ambiguous_words(spark, medium_tables):
    tagged = (
        scan(spark, medium_tables, "tagged_tips")
        .where("subset = 'train'")
        .where(is_usable())
    )
    noun_flags = defaultdict(list)
    for row in tagged.collect():
        for token, tag in zip(re.findall(r"[^ \t\r\n]+", row.text), row.tags):
            noun_flags[word_of(token)] += [tag == "NN"] * (tag is not None)
    ambiguous = {
        word
        for word, flags in noun_flags.items()
        if flags and 0.2 <= fmean(flags) <= 0.8
    }

    pdf = (
        queries.train_context_tagger(spark, medium_tables)
        .toPandas()
        .dropna(subset="hand_tag")
    )
    is_correct = pdf.is_noun == (pdf.hand_tag == "NN")
    scores = [is_correct[pdf.is_noun].mean(), is_correct[pdf.hand_tag == "NN"].mean()]
    assert [pdf.noun_precision.iloc[0], pdf.noun_recall.iloc[0]] == pytest.approx(
        scores
    )
    assert (
        min(*scores, is_correct[pdf.token.map(word_of).isin(ambiguous)].mean()) >= 0.9
    )


def test_saved_tagger_extracts_nouns_from_new_tips(spark, awkward_tables, tmp_path):
    tagged, lexicon = (
        scan(spark, awkward_tables, name) for name in ("tagged_tips", "lexicon")
    )
    df, report = tagging.train_tagger(tagged, lexicon, f"{tmp_path}/run")
    assert (df.count(), report["n_unusable"], report["noun_recall"]) == (12, 12, 1)
    tips = create_tips_df(spark, "We order the order.", None)
    nouns, _ = tagging.tag_nouns(
        tips, lexicon, f"{tmp_path}/run/model", f"{tmp_path}/nouns"
    )
    assert nouns.collect() == [("b", 0, 3, "order.")]


@pytest.mark.parametrize("has_large_lexicon", [False, True])
def test_shard_size_limit_does_not_change_tagger_model(
    spark, request, monkeypatch, has_large_lexicon
):
    duplicates = [("We order the order.", ["PRP", "VBP", "DT", "NN"])] * 900
    unique = [
        (f"Good soup {'o' * length}", ["JJ", "NN", None]) for length in range(1, 101)
    ]
    rows = [(tip_id, "train", *tip) for tip_id, tip in enumerate(duplicates + unique)]
    tagged = table(spark, "tagged_tips", rows).coalesce(1)
    lexicon = table(spark, "lexicon", [("order", "NN"), ("the", "DT")])
    baseline = NounTagger.fit(tagged, lexicon).model
    partition_sizes = []
    original_fit = LogisticRegression.fit

    def record_sizes_and_fit(estimator, examples):
        partition_ids = examples.select(F.spark_partition_id().alias("task")).collect()
        partition_sizes.extend(Counter(partition_ids).values())
        return original_fit(estimator, examples)

    if has_large_lexicon:
        request.getfixturevalue("at_scale")
    monkeypatch.setattr(LogisticRegression, "fit", record_sizes_and_fit)
    monkeypatch.setattr("starcast.models.tagger.MAX_SHARD_TOKENS", 300, raising=False)
    sharded = NounTagger.fit(tagged, lexicon).model
    assert sum(partition_sizes) == 3800 and max(partition_sizes) <= 300
    assert np.allclose(
        sharded.coefficients.toArray(), baseline.coefficients.toArray(), atol=1e-6
    )
    assert sharded.intercept == pytest.approx(baseline.intercept)


def test_context_nouns_agree_with_held_out_lexicon(spark, medium_tables):
    tags = {
        (tip_id, pos): tag
        for tip_id, pos, tag in run_sql(LEXICON_TAGS, medium_tables)[1]
    }
    rows = queries.parse_nouns_in_context(spark, medium_tables).collect()
    actual = {(row.tip_id, row.pos) for row in rows} & tags.keys()
    expected = {key for key, tag in tags.items() if tag == "NN"}
    assert len(actual & expected) > 0.9 * len(actual)
    assert len(actual & expected) > 0.9 * len(expected)


@pytest.fixture(scope="module", params=["large_tables", "awkward_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def all_nouns(folder):
    return run_sql(NOUNS_WITH_STATE, folder)[1]


def test_approx_vocabulary_size_is_within_tolerance(spark, folder, all_nouns):
    by_state = defaultdict(list)
    for token, state, is_listed in all_nouns:
        if is_listed:
            by_state[state].append(token)
    rows = queries.approx_vocabulary_size(spark, folder).collect()
    assert {row.state: row.n_nouns for row in rows} == {
        s: len(t) for s, t in by_state.items()
    }
    for row in rows:
        exact = len(set(by_state[row.state]))
        assert abs(row.approx_distinct - exact) <= max(2, 0.05 * exact)


def test_approx_frequent_nouns_finds_all_heavy_hitters(spark, folder, all_nouns):
    counts = Counter(row[0] for row in all_nouns)
    total = len(all_nouns)
    rows = queries.approx_frequent_nouns(spark, folder).collect()
    assert {row.token for row in rows} >= {
        token for token, n in counts.items() if n >= total / 500
    }
    for token, estimate, n_total in rows:
        assert n_total == total and counts[token] >= total / 1000
        assert abs(estimate - counts[token]) <= total / 1000
