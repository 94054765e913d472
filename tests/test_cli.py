import json
from types import SimpleNamespace

import pytest

from starcast import cli
from starcast.models.forest import read_forest_nodes
from starcast.models.tip_vectors import CombinedEncoder
from starcast.plans import network
from starcast.plans.streams_sql import STREAM_MONTHLY_TIPS
from starcast.session import scratch_path
from starcast.sources.tables import scan
from tests.helpers import assert_columns_match_sql, assert_same_rows, read_output_lines


@pytest.fixture
def command(spark, capsys):
    def run(command_line):
        cli.run(spark, cli.build_parser().parse_args(command_line.split()))
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout.startswith("{") else stdout

    return run


@pytest.fixture(scope="module")
def raw(spark, small_tables, tmp_path_factory):
    """Write the sample listings and tips as JSON Lines and return their parent directory."""
    raw_dir = tmp_path_factory.mktemp("raw")
    for name in ("businesses", "tips"):
        scan(spark, small_tables, name).repartition(2).write.json(f"{raw_dir}/{name}")
    return raw_dir


def test_pipeline_from_json_to_predictions(spark, command, raw, small_tables, tmp_path):
    out = tmp_path
    feature_report = command(
        f"business-features --listings {raw}/businesses --output {out}/a --state AZ"
    )
    parquet_path = f"{small_tables}/businesses.parquet"
    command(f"business-features --listings {parquet_path} --output {out}/b --state AZ")
    from_json, from_parquet = (
        spark.read.parquet(f"{out}/{name}").collect() for name in "ab"
    )
    assert sorted(from_json) == sorted(from_parquet) and feature_report[
        "n_examples"
    ] == len(from_json)

    example_args = f"--examples {out}/a --key business_id"
    assert (
        command(f"forest-regression {example_args} --output {out}/forest --seed 3")[
            "test_rmse"
        ]
        > 0
    )
    for key_flag in ("keyed", "no-keyed"):
        csv_dir = f"{out}/{key_flag}"
        command(
            f"export-holdout {example_args} --output {csv_dir} --holdout 9 --{key_flag}"
        )
        input_args = (
            f"--feature-lines train={csv_dir}/train/features test={csv_dir}/test/features "
            f"--label-lines train={csv_dir}/train/labels test={csv_dir}/test/labels --{key_flag}"
        )
        train_report = command(
            f"mlp-train {input_args} --output {csv_dir}/mlp --epochs 3 --hidden 4"
        )
        assert train_report["lines"] == {"ok": feature_report["n_examples"]}
        score_report = command(
            f"mlp-validate --feature-lines {csv_dir}/test/features --label-lines {csv_dir}/test/labels "
            f"--{key_flag} --model {csv_dir}/mlp/model --output {csv_dir}/scores"
        )
        assert (
            score_report["n_predictions"]
            == len(read_output_lines(f"{csv_dir}/scores/predictions"))
            == 9
        )


def test_ingest_pairs_matches_files_in_argument_order(spark, command, tmp_path):
    for name, content in {
        "b": "1,1\n2,2\n",
        "a": "3,3\n",
        "y": "1\n",
        "x": "2\n3\n",
    }.items():
        (tmp_path / name).write_text(content)
    command(
        f"ingest-pairs --feature-lines train={tmp_path}/b train={tmp_path}/a "
        f"--label-lines train={tmp_path}/y train={tmp_path}/x --output {tmp_path}/pairs"
    )
    pairs_df = spark.read.parquet(f"{tmp_path}/pairs").select(
        "line_no", "label", "features"
    )
    assert sorted(pairs_df.collect()) == [(n, n, [n, n]) for n in (1, 2, 3)]


def test_tip_model_uses_custom_options_and_scores_other_states(
    spark, command, raw, tmp_path
):
    input_args = f"--listings {raw}/businesses --tips {raw}/tips"
    model_dir = tmp_path / "model"
    train_report = command(
        f"train-with-tips {input_args} --output {model_dir} --category-width 3 --tip-width 4 "
        "--trees 2 --max-depth 1 --false-markers False no"
    )
    encoder = CombinedEncoder.load(spark, f"{model_dir}/examples/_encoder")
    assert (encoder.listings.embedding.width, encoder.tokens.width) == (3, 4)
    assert encoder.listings.layout.false_markers == ("False", "no")
    assert read_forest_nodes(spark, f"{model_dir}/forest").count() == 6
    score_report = command(
        f"score-with-tips {input_args} --model {model_dir} --output {tmp_path}/scores"
    )
    assert score_report["n_predictions"] > 2 * train_report["n_train"] > 0


def test_saved_forest_ranks_strategies(spark, command, small_tables, tmp_path):
    command(
        f"listings-to-forest --listings {small_tables}/businesses.parquet --output {tmp_path}"
    )
    report = command(
        f"rank-strategies --model {tmp_path}/model --output {tmp_path}/plans"
    )
    strategies_df = spark.read.parquet(f"{tmp_path}/plans")
    assert (
        report["best"]["prediction"]
        == strategies_df.agg({"prediction": "max"}).first()[0]
    )


@pytest.mark.parametrize(
    ("job", "query"),
    [
        ("mlp-predict", network.mlp_predict),
        ("attribute-uplift", network.mlp_attribute_uplift),
        ("suggest-attributes", network.improve_strategy),
    ],
)
def test_saved_mlp_commands_match_queries(
    spark, command, small_tables, tmp_path, job, query
):
    command(
        f"{job} --examples {small_tables}/rated_examples.parquet "
        f"--model {small_tables}/network_weights.parquet --output {tmp_path}/out"
    )
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert_same_rows(output_df.collect(), query(spark, small_tables).collect())


def test_exits_with_message_when_output_path_exists(spark, small_tables, tmp_path):
    listings_path = f"{small_tables}/businesses.parquet"
    with pytest.raises(SystemExit, match="output path already exists"):
        cli.main(
            [
                "business-features",
                "--listings",
                listings_path,
                "--output",
                str(tmp_path),
            ]
        )


@pytest.mark.parametrize("with_lexicon", [True, False])
def test_tip_features_from_json_files(
    command, raw, small_tables, tmp_path, with_lexicon
):
    lexicon_arg = f"--lexicon {small_tables}/lexicon.parquet" if with_lexicon else ""
    report = command(
        f"tip-features --listings {raw}/businesses --tips {raw}/tips {lexicon_arg} --all-states "
        f"--output {tmp_path}/vectors --nouns-output {tmp_path}/nouns"
    )
    assert report["n_businesses"] > 100 and "pizza" in read_output_lines(
        tmp_path / "nouns"
    )


def test_ingest_accepts_json_files_or_tables_of_json_lines(
    command, raw, small_tables, tmp_path
):
    report = command(
        f"ingest-listings --dump {raw}/businesses --output {tmp_path}/a --strict"
    )
    assert report["lines"] == {"ok": 200}
    report = command(
        f"ingest-tips --dump {small_tables}/tip_json.parquet --output {tmp_path}/b"
    )
    assert sum(report["lines"].values()) == 100


def test_stream_processes_available_data_and_terminates(
    spark, command, small_tables, tmp_path
):
    scan(spark, small_tables, "tips").write.parquet(f"{tmp_path}/inbox")
    command(
        f"stream-monthly-tips --arriving-tips {tmp_path}/inbox "
        f"--output {tmp_path}/out --export {tmp_path}/counts"
    )
    exported_df = spark.read.parquet(f"{tmp_path}/counts")
    assert_columns_match_sql(exported_df, STREAM_MONTHLY_TIPS, small_tables)


def test_lists_shows_and_exports_queries(
    spark, command, capsys, small_tables, tmp_path
):
    cli.main(["list"])
    assert "top_state" in capsys.readouterr().out
    assert "|state|" in command(f"query top_state --tables {small_tables}")
    command(f"query top_state --tables {small_tables} --export {tmp_path}/top")
    assert spark.read.parquet(f"{tmp_path}/top").count() == 1


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "rows")
