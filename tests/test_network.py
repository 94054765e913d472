"""Test the neural network against a naive, loop-based reference implementation."""

import tracemalloc
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starcast.functions.numeric import deterministic_uniform
from starcast.jobs import network as jobs
from starcast.models import network_math, network_training
from starcast.models.network import Network, parameter_names
from starcast.models.network_scoring import predict
from starcast.models.network_training import TrainingSettings, train_minibatch
from starcast.plans import features_sql
from starcast.plans import network as queries
from starcast.plans.shared_sql import CSV_PAIRS, PARAMETERS, SCORABLE, USABLE
from starcast.sources.tables import load_csv_inputs, scan
from tests.helpers import (
    Stopped,
    assert_beats_mean_baseline,
    assert_columns_match_sql,
    assert_same_rows,
    read_output_lines,
    rmse,
    run_sql,
    stop,
    fail_after,
    table,
)

PARAMETER_NAMES = parameter_names(59, 10)


def flatten_parameters(rows):
    """Return weight and velocity vectors from (param, i, j, weight, velocity) rows."""
    by_name = {tuple(row[:3]): row[3:] for row in rows}
    assert len(rows) == len(PARAMETER_NAMES)
    return np.array([by_name[name] for name in PARAMETER_NAMES]).T


def reference_predict(weights, features):
    params = dict(zip(PARAMETER_NAMES, weights))
    prediction = params["b2", 0, 0]
    for j in range(10):
        pre_activation = params["b1", 0, j] + features @ [
            params["W1", i, j] for i in range(59)
        ]
        prediction = prediction + params["W2", 0, j] * np.tanh(pre_activation)
    return prediction


def reference_gradient(weights, features, labels):
    """Compute the gradient of the sum of squared errors, one parameter at a time."""
    params = dict(zip(PARAMETER_NAMES, weights))
    output_grad = 2 * (reference_predict(weights, features) - labels)
    gradient = {("b2", 0, 0): output_grad.sum()}
    for j in range(10):
        activation = np.tanh(
            params["b1", 0, j] + features @ [params["W1", i, j] for i in range(59)]
        )
        hidden_grad = output_grad * params["W2", 0, j] * (1 - activation**2)
        gradient |= {
            ("W2", 0, j): output_grad @ activation,
            ("b1", 0, j): hidden_grad.sum(),
        }
        gradient |= {("W1", i, j): hidden_grad @ features[:, i] for i in range(59)}
    return np.array([gradient[name] for name in PARAMETER_NAMES])


def reference_update(weights, velocity, gradient):
    velocity = 0.9 * velocity - 0.01 * gradient
    return weights + 0.9 * velocity - 0.01 * gradient, velocity


def load_examples(sql, folder):
    rows = run_sql(f"SELECT features, label FROM ({sql})", folder)[1]
    return np.array([row[0] for row in rows]), np.array([row[1] for row in rows])


@pytest.fixture(params=["small_tables", "awkward_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 0.3, 611)
    features = rng.normal(size=(7, 59))
    labels = rng.normal(size=7)
    loss = network_math.SquaredErrorLoss(
        weights, 10, np.column_stack([features, np.ones(7), labels])
    )
    loss.evaluate()

    def sse(params):
        return np.sum((reference_predict(params, features) - labels) ** 2)

    numeric_grad = [
        (sse(weights + step) - sse(weights - step)) / 2e-6
        for step in np.eye(611) * 1e-6
    ]
    assert np.allclose(2 * loss.half_gradient, numeric_grad, atol=1e-6)


def test_full_batch_updates_match_reference(spark, folder):
    weights, velocity = flatten_parameters(run_sql(PARAMETERS, folder)[1])
    features, labels = load_examples(USABLE, folder)
    for _ in range(10):
        gradient = reference_gradient(weights, features, labels) / len(labels)
        weights, velocity = reference_update(weights, velocity, gradient)
    trained = flatten_parameters(queries.mlp_resume_training(spark, folder).collect())
    assert np.allclose(trained, [weights, velocity], rtol=1e-9, atol=1e-12)


def test_resumed_full_batch_run_matches_uninterrupted(
    spark, small_tables, tmp_path, monkeypatch
):
    examples = scan(spark, small_tables, "rated_examples")
    model_path = f"{small_tables}/network_weights.parquet"
    update = network_training._full_batch_update
    monkeypatch.setattr(network_training, "_full_batch_update", fail_after(4, update))
    with pytest.raises(Stopped):
        jobs.resume_training(examples, model_path, f"{tmp_path}/stopped")
    monkeypatch.setattr(network_training, "_full_batch_update", fail_after(6, update))
    resumed_df, report = jobs.resume_training(
        examples, model_path, f"{tmp_path}/stopped"
    )
    monkeypatch.undo()
    uninterrupted = jobs.resume_training(examples, model_path, f"{tmp_path}/unstopped")
    assert resumed_df.collect() == uninterrupted.rows.collect()
    assert (
        report["losses"] == uninterrupted.report["losses"]
        and len(report["losses"]) == 10
    )


@pytest.mark.parametrize(
    ("size", "shards", "replicas"), [(2000, 1, 1), (100, 8, 1), (7, 8, 8)]
)
def test_minibatch_training_matches_averaged_sgd_replicas(
    spark, medium_tables, tmp_path, size, shards, replicas
):
    usable = run_sql(USABLE, medium_tables)[1]
    # A single outlier must not affect the computation for other rows in its batch.
    examples = table(spark, "rated_examples", [*usable, (-1, 3.0, [1e4] + [0.0] * 58)])
    settings = TrainingSettings(epochs=2, batch_size=size, updates_per_batch=2)
    network = train_minibatch(examples, "example_id", 59, str(tmp_path), settings)

    shuffle_key = deterministic_uniform("example_id", settings.seed, "shuffle")
    pdf = examples.withColumn("draw", shuffle_key).toPandas().sort_values("draw")
    pdf["shard"] = (pdf.draw * shards).astype(int)
    pdf["batch"] = pdf.groupby("shard").cumcount() // size
    averages = np.zeros((2, 2, 611))
    for _, replica_pdf in pdf.groupby([pdf.shard, pdf.batch % replicas]):
        state = Network.initial(59).weights, np.zeros(611)
        for average in averages:
            for (_, batch), _ in product(replica_pdf.groupby("batch"), range(2)):
                gradient = reference_gradient(
                    state[0], np.stack(batch.features), batch.label.values
                )
                state = reference_update(*state, gradient / len(batch))
            average += np.array(state) * len(replica_pdf) / len(pdf)
    assert np.allclose(
        [network.weights, network.velocity], averages[-1], rtol=0, atol=1e-9
    )
    predictions = [
        reference_predict(weights, np.stack(pdf.features)) for weights, _ in averages
    ]
    assert network.losses == pytest.approx(
        [rmse(pred, pdf.label) ** 2 for pred in predictions]
    )


def random_examples(count):
    examples = np.random.default_rng(3).normal(size=(count, 61))
    examples[:, -2] = 1
    return examples


def pack_examples(examples, block_rows):
    blocks = np.split(examples, range(block_rows, len(examples), block_rows))
    return pa.record_batch({"block": [block.tobytes() for block in blocks]})


@pytest.fixture
def train_one_shard(monkeypatch):
    """Return a function that runs one training task on Arrow batches in-process."""
    monkeypatch.setattr(
        network_training, "sum_over_partitions", lambda data, task: task(iter(data))
    )
    network = Network.initial(59)
    settings = TrainingSettings(epochs=2, updates_per_batch=1)
    return lambda batches: network_training._mix_shards(batches, network, settings, 8)


def test_training_task_does_not_copy_shard(train_one_shard):
    shard = pack_examples(random_examples(120_050), 10_000)
    tracemalloc.start()
    try:
        train_one_shard([shard])
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < shard.nbytes / 4
    buffer = np.frombuffer(shard["block"].buffers()[-1])
    assert all(
        np.shares_memory(block, buffer)
        for block in network_math.unpack_blocks([shard], 59)
    )


@pytest.mark.parametrize("count", [2400, 2500, 2537])
@pytest.mark.parametrize("block_rows", [33, 800, 1000])
def test_block_size_does_not_change_model(train_one_shard, count, block_rows):
    examples = random_examples(count)
    blocks = pack_examples(examples, block_rows)
    actual = train_one_shard([blocks.slice(0, 1), blocks.slice(1)])
    expected = train_one_shard([pack_examples(examples, count)])
    assert np.array_equal(
        [actual.weights, actual.velocity], [expected.weights, expected.velocity]
    )


def test_interrupted_training_resumes_from_checkpoint(
    spark, medium_tables, tmp_path, monkeypatch
):
    features, labels = load_csv_inputs(spark, medium_tables)
    mix_shards = network_training._mix_shards
    monkeypatch.setattr(network_training, "_mix_shards", fail_after(3, mix_shards))
    with pytest.raises(Stopped):
        jobs.train_network(features.repartition(3), labels, str(tmp_path))
    monkeypatch.setattr(network_training, "_mix_shards", fail_after(7, mix_shards))
    parameters = jobs.train_network(features, labels, str(tmp_path)).rows.collect()
    monkeypatch.setattr(network_training, "_mix_shards", stop)
    scored, report = jobs.run_network_regression(features, labels, str(tmp_path))
    monkeypatch.undo()

    assert parameters == queries.mlp_train(spark, medium_tables).collect()
    assert_same_rows(
        scored.collect(), queries.mlp_regression(spark, medium_tables).collect()
    )
    test = load_examples(f"{CSV_PAIRS} AND subset = 'test'", medium_tables)
    train = load_examples(f"{CSV_PAIRS} AND subset = 'train'", medium_tables)
    test_rmse = rmse(
        reference_predict(flatten_parameters(parameters)[0], test[0]), test[1]
    )
    assert report["test_rmse"] == pytest.approx(test_rmse)
    assert test_rmse < 0.9 * rmse(train[1].mean(), test[1])
    assert len(read_output_lines(tmp_path / "predictions")) == len(test[1])
    train_rmse = rmse(
        reference_predict(flatten_parameters(parameters)[0], train[0]), train[1]
    )
    assert Network.load(spark, f"{tmp_path}/model").losses[-1] == pytest.approx(
        train_rmse**2
    )
    with pytest.raises(ValueError, match="was started with"):
        jobs.train_network(
            features, labels, str(tmp_path), settings=TrainingSettings(rate=0.1)
        )


def test_cache_eviction_does_not_change_model(spark, small_tables, monkeypatch):
    expected = queries.mlp_fit(spark, small_tables).collect()
    mix_shards = network_training._mix_shards

    def clear_cache_and_mix(*args):
        spark.catalog.clearCache()
        return mix_shards(*args)

    monkeypatch.setattr(network_training, "_mix_shards", clear_cache_and_mix)
    assert queries.mlp_fit(spark, small_tables).collect() == expected


def test_test_set_does_not_leak_into_training(spark, small_tables, tmp_path):
    features, labels = load_csv_inputs(spark, small_tables)
    params_df, _ = jobs.train_network(
        features.where("subset = 'train'"), labels, str(tmp_path)
    )
    assert params_df.collect() == queries.mlp_train(spark, small_tables).collect()


def test_loss_is_recorded_per_epoch_and_decreases(spark, small_tables):
    epochs, losses = zip(*queries.mlp_loss_history(spark, small_tables).collect())
    assert epochs == tuple(range(1, 201)) and losses[-1] < losses[9] < losses[0]


def test_network_fits_stored_examples(spark, small_tables):
    weights, _ = flatten_parameters(queries.mlp_fit(spark, small_tables).collect())
    features, labels = load_examples(USABLE, small_tables)
    assert rmse(reference_predict(weights, features), labels) < 0.5 * labels.std()


def test_single_partial_batch_matches_local_training(spark, awkward_tables):
    settings = TrainingSettings()
    usable = table(spark, "rated_examples", run_sql(USABLE, awkward_tables)[1])
    rows = usable.orderBy(
        deterministic_uniform("example_id", settings.seed, "shuffle")
    ).collect()
    batch = np.array([[*row.features, 1, row.label] for row in rows])
    weights = Network.initial(59).weights
    velocity = np.zeros(611)
    loss = network_math.SquaredErrorLoss(
        weights[None], 10, np.pad(batch, [(0, 38), (0, 0)])[None]
    )
    for step in range(1, 2001):
        loss.evaluate()
        network_math.nesterov_update(
            weights, velocity, 0.02 / 62 * loss.half_gradient[0], 0.9
        )
        if step % 200 == 0:
            # Averaging even a single replica introduces rounding error, which training amplifies.
            weights[:], velocity[:] = weights * 62 / 62, velocity * 62 / 62
    trained = flatten_parameters(queries.mlp_fit(spark, awkward_tables).collect())
    assert np.allclose(trained, [weights, velocity], rtol=0, atol=1e-9)
    assert (
        rmse(reference_predict(weights, batch[:, :59]), batch[:, -1])
        < 0.9 * batch[:, -1].std()
    )


def test_training_handles_extreme_values_and_raises_on_divergence(spark, tmp_path):
    examples = table(
        spark, "rated_examples", [(1, 3.0, [1e60, 1.0]), (2, 4.0, [0.0, 1.0])]
    )
    settings = TrainingSettings(epochs=20, batch_size=2)
    network = train_minibatch(examples, "example_id", 2, f"{tmp_path}/calm", settings)
    assert network.losses[-1] < 1e-6
    with pytest.raises(FloatingPointError):
        train_minibatch(
            examples, "example_id", 2, f"{tmp_path}/wild", replace(settings, rate=1e3)
        )


def test_listings_to_mlp_ratings_end_to_end(spark, medium_tables):
    df = queries.listings_to_mlp_ratings(spark, medium_tables)
    assert_columns_match_sql(df, features_sql.ALL_EXAMPLES, medium_tables)
    assert df.where("split = 'test'").count() == 680
    assert_beats_mean_baseline(df.toPandas())


def test_completed_listing_job_does_not_retrain(
    spark, awkward_tables, tmp_path, monkeypatch
):
    listings = scan(spark, awkward_tables, "businesses")
    first_df, _ = jobs.listings_to_network_ratings(listings, str(tmp_path))
    assert_columns_match_sql(first_df, features_sql.ALL_EXAMPLES, awkward_tables)
    monkeypatch.setattr(jobs, "train_minibatch", stop)
    monkeypatch.setattr(jobs, "write_split_files", stop)
    rerun_df, _ = jobs.listings_to_network_ratings(listings, str(tmp_path))
    assert_same_rows(rerun_df.collect(), first_df.collect())


def test_both_models_beat_mean_baseline(spark, medium_tables):
    _, train = load_examples(f"{CSV_PAIRS} AND subset = 'train'", medium_tables)
    _, test = load_examples(f"{CSV_PAIRS} AND subset = 'test'", medium_tables)
    first, second, last = (
        queries.compare_models(spark, medium_tables).orderBy("rank").collect()
    )
    baseline = rmse(train.mean(), test)
    assert_same_rows([last], [("mean", len(train), len(test), baseline, baseline, 3)])
    assert {first.model, second.model} == {"forest", "mlp"}
    assert first.rmse <= second.rmse < 0.9 * baseline


def test_scoring_requires_saved_network(spark, small_tables, tmp_path):
    csv_inputs = load_csv_inputs(spark, small_tables)
    with pytest.raises(FileNotFoundError):
        jobs.validate_network(*csv_inputs, f"{tmp_path}/absent", f"{tmp_path}/out")
    table(spark, "network_weights", []).write.parquet(f"{tmp_path}/hollow")
    with pytest.raises(ValueError, match="holds no parameters"):
        jobs.validate_network(*csv_inputs, f"{tmp_path}/hollow", f"{tmp_path}/out")


def test_identical_features_yield_identical_predictions(spark):
    features = F.lit(np.random.default_rng(2).normal(size=59).tolist())
    df = spark.range(0, 1003, numPartitions=3).withColumn("features", features)
    assert predict(Network.initial(59), df).select("prediction").distinct().count() == 1


def with_feature_value(features, slot, value):
    updated = np.array(features)
    updated[..., slot] = value
    return updated


def test_uplift_matches_brute_force_scoring(spark, folder):
    weights, _ = flatten_parameters(run_sql(PARAMETERS, folder)[1])
    features, _ = load_examples(SCORABLE, folder)
    expected = []
    for slot in range(20, 59):
        off, on = (
            reference_predict(weights, with_feature_value(features, slot, value)).mean()
            for value in (0, 1)
        )
        expected.append((slot, np.sum(features[:, slot] > 0), off, on, on - off))
    assert_same_rows(queries.mlp_attribute_uplift(spark, folder).collect(), expected)


def test_recommendations_match_reference_greedy_search(spark, folder):
    weights, _ = flatten_parameters(run_sql(PARAMETERS, folder)[1])
    expected = []
    for key, _, initial_features in run_sql(SCORABLE, folder)[1]:
        features, added = np.array(initial_features), []
        baseline = current = reference_predict(weights, features)
        while candidates := [slot for slot in range(20, 59) if features[slot] == 0]:
            scores = reference_predict(
                weights,
                np.array([with_feature_value(features, s, 1) for s in candidates]),
            )
            if scores.max() - current <= 0.1:
                break
            added.append(candidates[scores.argmax()])
            features, current = with_feature_value(features, added[-1], 1), scores.max()
        expected.append((key, baseline, added, current))
    assert any(len(row[2]) > 1 for row in expected)
    assert_same_rows(queries.improve_strategy(spark, folder).collect(), expected)
