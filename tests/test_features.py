"""Tests for embeddings and the feature tables built from them."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcast.jobs import features as jobs
from starcast.models import skip_gram
from starcast.models.embedding import Embedding
from starcast.models.encoder import ListingEncoder
from starcast.operators import sizing
from starcast.operators.listings import filter_business
from starcast.plans import features as queries
from starcast.plans import features_sql, tips_sql
from starcast.plans.shared_sql import STATE_LISTINGS
from starcast.sources.tables import scan, load_tip_inputs
from tests.helpers import (
    Stopped,
    assert_columns_match_sql,
    cosine_similarity_matrix,
    read_output_lines,
    run_sql,
    stop,
)


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def category_lists(tables_dir, listings_sql="SELECT * FROM businesses"):
    rows = run_sql(f"SELECT business_id, categories FROM ({listings_sql})", tables_dir)[
        1
    ]
    return {
        business_id: [name for name in names or [] if name is not None]
        for business_id, names in rows
    }


def mean_vector(words, vectors, vector_size):
    known_vectors = [vectors[word] for word in words if word in vectors]
    return (
        np.sum(known_vectors, axis=0) / len(words)
        if known_vectors
        else np.zeros(vector_size)
    )


def validate_vectors(df, vector_size):
    vectors = {row[0]: row.vector for row in df.collect()}
    matrix = np.array(list(vectors.values()))
    assert (
        matrix.shape[1] == vector_size
        and np.isfinite(matrix).all()
        and matrix.any(axis=1).all()
    )
    assert len(np.unique(matrix, axis=0)) == len(matrix)
    return vectors


def test_listing_features_concatenate_category_mean_and_attributes(spark, folder):
    word_vectors_df = queries.category_word_vectors(spark, folder)
    assert_columns_match_sql(word_vectors_df, features_sql.CATEGORY_COUNTS, folder)
    vectors = validate_vectors(word_vectors_df, 20)
    categories = category_lists(folder)
    examples_df = queries.business_features(spark, folder)
    assert_columns_match_sql(examples_df, features_sql.STATE_EXAMPLES, folder)
    for row in examples_df.collect():
        assert np.allclose(
            row.features[:20], mean_vector(categories[row.business_id], vectors, 20)
        )
        assert row.features[20:] == row.attr_vec

    features_by_id = dict(queries.assemble_features(spark, folder).collect())
    assert features_by_id.keys() == category_lists(folder, STATE_LISTINGS).keys()
    assert all(
        features_by_id[row.business_id] == row.features for row in examples_df.collect()
    )
    means = dict(queries.category_embedding(spark, folder).collect())
    assert means == {
        business_id: vector[:20] for business_id, vector in features_by_id.items()
    }


def test_all_states_can_share_one_training_table(spark, folder):
    examples_df = queries.labeled_examples(spark, folder)
    assert_columns_match_sql(examples_df, features_sql.ALL_EXAMPLES, folder)
    assert examples_df.select(F.size("features")).distinct().count() == 1


def test_encodes_other_states_with_saved_embeddings(spark, folder):
    vectors = validate_vectors(queries.category_word_vectors(spark, folder), 20)
    encoded_df = queries.apply_feature_model(spark, folder)
    categories = category_lists(folder)
    assert_columns_match_sql(encoded_df, features_sql.OTHER_STATE_LISTINGS, folder)
    for row in encoded_df.collect():
        assert np.allclose(
            row.category_vec, mean_vector(categories[row.business_id], vectors, 20)
        )
        assert any(row.category_vec) == (row.n_known > 0)


def test_tip_vector_is_mean_of_in_vocabulary_token_vectors(spark, folder):
    word_vectors_df = queries.noun_word_vectors(spark, folder)
    assert_columns_match_sql(word_vectors_df, features_sql.TOKEN_COUNTS, folder)
    vectors = validate_vectors(word_vectors_df, 30)
    tokens_by_id = defaultdict(list)
    for business_id, _, _, token in run_sql(tips_sql.TOKENS_IN_VOCABULARY, folder)[1]:
        tokens_by_id[business_id].append(token)
    tip_features_df = queries.tip_features(spark, folder)
    assert_columns_match_sql(tip_features_df, features_sql.TOKENS_PER_BUSINESS, folder)
    for row in (
        tip_features_df.collect() + queries.tip_embedding(spark, folder).collect()
    ):
        assert np.allclose(
            row.tip_vec, mean_vector(tokens_by_id[row.business_id], vectors, 30)
        )


def test_combined_features_concatenate_listing_and_tip_vectors(spark, folder):
    tip_features = {
        row.business_id: row for row in queries.tip_features(spark, folder).collect()
    }
    expected = []
    for business_id, label, attr_vec, features in queries.business_features(
        spark, folder
    ).collect():
        _, n_tokens, tip_vec = tip_features.get(
            business_id, (business_id, 0, [0.0] * 30)
        )
        expected.append((business_id, label, n_tokens, attr_vec, features + tip_vec))
    assert sorted(queries.combined_features(spark, folder).collect()) == sorted(
        expected
    )


def test_cooccurring_categories_have_similar_embeddings(spark, large_tables):
    top = (
        queries.category_word_vectors(spark, large_tables).orderBy(F.desc("n")).take(40)
    )
    category_sets = [
        set(names) for names in category_lists(large_tables, STATE_LISTINGS).values()
    ]
    similarity = cosine_similarity_matrix(row.vector for row in top)
    groups = defaultdict(list)
    for a, b in combinations(range(40), 2):
        cooccurrences = sum(
            top[a].category in names and top[b].category in names
            for names in category_sets
        )
        groups[cooccurrences >= len(category_sets) / 100].append(similarity[a, b])
    assert np.mean(groups[True]) >= np.mean(groups[False]) + 0.1


def test_cooccurring_nouns_have_similar_embeddings(spark, large_tables):
    top = queries.noun_word_vectors(spark, large_tables).orderBy(F.desc("n")).take(100)
    cooccurrences = Counter(
        frozenset(pair)
        for _, _, tokens in run_sql(tips_sql.TOKENS_BY_BUSINESS, large_tables)[1]
        for distance in range(1, 6)
        for pair in zip(tokens, tokens[distance:])
    )

    def score_cooccurrence(pair):
        a, b = (top[index] for index in pair)
        return cooccurrences[frozenset([a.token, b.token])] / (a.n * b.n)

    similarity = cosine_similarity_matrix(row.vector for row in top)
    ranked = [
        similarity[pair]
        for pair in sorted(combinations(range(100), 2), key=score_cooccurrence)
    ]
    assert np.mean(ranked[-495:]) >= np.mean(ranked[:-495]) + 0.1


def test_businesses_with_shared_categories_have_similar_tip_vectors(
    spark, medium_tables
):
    rows = queries.tip_features(spark, medium_tables).collect()
    categories = category_lists(medium_tables)
    category_sets = [set(categories[row.business_id]) for row in rows]
    similarity = cosine_similarity_matrix(row.tip_vec for row in rows)
    groups = defaultdict(list)
    for a, b in combinations(range(len(rows)), 2):
        groups[min(2, len(category_sets[a] & category_sets[b]))].append(
            similarity[a, b]
        )
    assert np.mean(groups[2]) > np.mean(groups[0]) + 0.1


def test_encoder_is_independent_of_partitioning_and_ratings(spark, medium_tables):
    listings_df = filter_business(scan(spark, medium_tables, "businesses"))
    modified_df = listings_df.repartition(5).withColumn("stars", F.lit(1.0))
    expected_df, actual_df = (
        ListingEncoder.fit(df).examples(listings_df)
        for df in (listings_df, modified_df)
    )
    assert sorted(expected_df.collect()) == sorted(actual_df.collect())


@pytest.fixture(scope="module")
def topic_sentences(spark):
    topics = [["soup", "bowl", "broth"], ["tyre", "wheel", "brake"]]
    rows = [(n, [*topics[n % 2], f"rare{n}"]) for n in range(400)] + [
        (400, []),
        (401, ["alone"]),
    ]
    return spark.createDataFrame(rows, "id int, words array<string>")


def test_rare_word_embeddings_are_learned_from_context(topic_sentences):
    vectors = validate_vectors(Embedding.fit(topic_sentences, "words", 8).vectors, 8)
    rare_vectors = np.array([vectors[f"rare{n}"] for n in range(400)])
    initial_vectors = skip_gram.init_vectors(
        np.arange(400), 8, seed=1, is_context=False
    )
    assert len(vectors) == 407
    assert (
        np.linalg.norm(rare_vectors, axis=1).min()
        > 2 * np.linalg.norm(initial_vectors, axis=1).max()
    )
    similarity = cosine_similarity_matrix(rare_vectors)
    assert similarity[::2, ::2].mean() > similarity[::2, 1::2].mean() + 0.5


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_mean_embeddings_do_not_depend_on_broadcasting(
    spark, topic_sentences, tmp_path, configure, broadcast_limit
):
    configure({sizing.BROADCAST_CONF_KEY: broadcast_limit})
    Embedding.fit(topic_sentences, "words", 8).save(spark, f"{tmp_path}/embedding")
    embedding = Embedding.load(spark, f"{tmp_path}/embedding")
    vectors = validate_vectors(embedding.vectors, 8)
    words_with_oov = F.array_append("words", "unseen")
    for row in embedding.with_mean(
        topic_sentences, "id", words_with_oov, "mean", "known"
    ).collect():
        assert np.allclose(row.mean, mean_vector([*row.words, "unseen"], vectors, 8))
        assert row.known == len(row.words)


def test_large_vocabulary_training_is_complete_and_partition_independent(
    spark, configure
):
    words = F.array(
        F.col("id").cast("string"), F.format_string("topic%d", F.col("id") % 50)
    )

    def fit_and_summarize(num_partitions):
        configure({"spark.sql.shuffle.partitions": str(num_partitions)})
        sentences_df = spark.range(0, 300_000, numPartitions=num_partitions).select(
            words.alias("words")
        )
        vectors_df = Embedding.fit(sentences_df, "words", 4).vectors
        l1_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.abs(x))
        return vectors_df.agg(
            F.count("*"), F.avg(l1_norm), F.bit_xor(F.xxhash64("*"))
        ).first()

    count, mean_norm, _ = baseline = fit_and_summarize(8)
    assert count == 300_050 and mean_norm > 0.5 and fit_and_summarize(3) == baseline


def test_interrupted_feature_job_can_be_rerun(
    spark, awkward_tables, tmp_path, monkeypatch
):
    listings_df = scan(spark, awkward_tables, "businesses")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(ListingEncoder, "save", stop)
        jobs.build_listing_features(listings_df, f"{tmp_path}/examples")
    assert (
        jobs.build_listing_features(listings_df, f"{tmp_path}/examples").report[
            "n_examples"
        ]
        > 0
    )


def test_feature_jobs_write_outputs_and_reject_overwrites(
    spark, small_tables, tmp_path
):
    listings_df, tips_df, lexicon_df = load_tip_inputs(spark, small_tables)
    _, report = jobs.build_listing_features(listings_df, f"{tmp_path}/examples")
    output_df = spark.read.parquet(f"{tmp_path}/examples")
    assert output_df.columns == ["business_id", "label", "features"]
    assert output_df.count() == report["n_examples"] > 0
    encoder = ListingEncoder.load(spark, f"{tmp_path}/examples/_encoder")
    reencoded_df = encoder.examples(filter_business(listings_df, "PA"))
    assert sorted(reencoded_df.collect()) == sorted(output_df.collect())
    jobs.build_tip_features(
        listings_df, tips_df, lexicon_df, f"{tmp_path}/vectors", f"{tmp_path}/nouns"
    )
    nouns = [token for (token,) in run_sql(tips_sql.SINK_TEXT_NOUNS, small_tables)[1]]
    assert sorted(read_output_lines(tmp_path / "nouns")) == sorted(nouns)

    with pytest.raises(FileExistsError):
        jobs.build_listing_features(listings_df, f"{tmp_path}/examples")
    with pytest.raises(FileExistsError):
        jobs.build_tip_features(
            listings_df, tips_df, lexicon_df, f"{tmp_path}/vectors", f"{tmp_path}/new"
        )
