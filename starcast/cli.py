"""Command-line interface. Each job's options are derived from its function signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starcast.defaults import EXAMPLE_KEY
from starcast.jobs import (
    advice,
    attributes,
    exports,
    features,
    forest,
    ingest,
    network,
    refresh,
    tagging,
    tip_ratings,
    tuning,
)
from starcast.operators.examples import infer_vector_width
from starcast.operators.splits import TEST, TRAIN
from starcast.plans.catalog import named_queries
from starcast.session import build_session
from starcast.sources import arrivals, csv_matrix, inputs, outputs, tables
from starcast.streaming import errors, listings, scoring, tips, vocabularies

JOBS = {
    "ingest-listings": ingest.ingest_listings,
    "ingest-tips": ingest.ingest_tips,
    "ingest-matrix": ingest.ingest_matrix,
    "ingest-pairs": ingest.ingest_pairs,
    "merge-listings": refresh.merge_listing_dump,
    "refresh-cells": refresh.refresh_attribute_cells,
    "update-noun-counts": refresh.update_noun_counts,
    "attribute-dictionary": attributes.build_attribute_dictionary,
    "state-matrices": attributes.build_state_matrices,
    "business-features": features.build_listing_features,
    "tip-features": features.build_tip_features,
    "combined-features": features.build_combined_features,
    "category-vectors": features.learn_category_vectors,
    "noun-vectors": features.learn_noun_vectors,
    "export-nouns": features.export_nouns,
    "train-tagger": tagging.train_tagger,
    "tag-nouns": tagging.tag_nouns,
    "encode-other-states": features.encode_other_states,
    "export-training-set": exports.export_training_set,
    "export-holdout": exports.export_holdout,
    "categorical-slots": exports.find_categorical_slots,
    "forest-regression": forest.run_forest_regression,
    "forest-fit": forest.describe_forest,
    "forest-predict": forest.score_table,
    "forest-by-state": forest.train_forest_by_state,
    "listings-to-forest": forest.listings_to_forest_ratings,
    "score-listings": forest.score_listings,
    "score-unrated": forest.score_unrated_businesses,
    "tune-forest": tuning.tune_rating_model,
    "train-with-tips": tip_ratings.train_with_tips,
    "score-with-tips": tip_ratings.score_with_tips,
    "mlp-train": network.train_network,
    "mlp-fit": network.train_network_on_table,
    "mlp-validate": network.validate_network,
    "mlp-predict": network.score_table,
    "mlp-regression": network.run_network_regression,
    "mlp-resume": network.resume_training,
    "listings-to-mlp": network.listings_to_network_ratings,
    "rank-strategies": advice.rank_strategies,
    "attribute-uplift": advice.estimate_uplift,
    "suggest-attributes": advice.suggest_attributes,
}

STREAMS = {
    "stream-tip-ingest": tips.ingest_tips,
    "stream-noun-counts": tips.count_nouns,
    "stream-monthly-tips": tips.count_monthly_tips,
    "stream-tip-vectors": tips.update_tip_vectors,
    "stream-listing-upsert": listings.upsert_listings,
    "stream-listing-ratings": listings.rate_listings,
    "stream-mlp-scoring": scoring.score_feature_lines,
    "stream-prediction-error": errors.track_prediction_error,
    "stream-state-vocabularies": vocabularies.follow_vocabularies,
}

CSV_PATHS = (
    "a Parquet table of lines, or CSV files as any number of train=PATH and test=PATH"
)

# Maps each streaming job parameter to the table that defines its Parquet schema.
STREAM_SOURCES = {
    "arriving_tips": "tips",
    "arriving_tip_lines": "tip_json",
    "arriving_listing_lines": "business_json",
    "arriving_feature_lines": "feature_csv",
    "arriving_label_lines": "label_csv",
}

OPTIONS = {
    "listings": dict(help="listings, as Parquet or JSON lines"),
    "tips": dict(help="tips, as Parquet or JSON lines"),
    "lexicon": dict(help="a Parquet table of (word, tag)"),
    "tagged_tips": dict(help="a Parquet table of (tagged_id, subset, text, tags)"),
    "dump": dict(help="JSON-lines files, or a Parquet table of raw lines"),
    "examples": dict(help="a Parquet table of label and features"),
    "feature_lines": dict(nargs="+", help=CSV_PATHS),
    "label_lines": dict(nargs="+", help=CSV_PATHS),
    **{name: dict(help="a folder in which files arrive") for name in STREAM_SOURCES},
    "model": dict(help="a saved model"),
    "output": dict(help="where to write"),
    "nouns_output": dict(help="where to write the nouns as text"),
    "state": dict(help="the state to take, compared exactly"),
    "key": dict(
        help="the column that tells examples apart; else example_id, or row positions"
    ),
    "width": dict(
        type=int, default=None, help="slots per example; else the commonest width"
    ),
    "seed": dict(type=int, help="the seed of all random choices"),
    "train_share": dict(type=float, help="an example's chance of being trained on"),
    "holdout": dict(type=int, help="how many examples to hold out"),
    "min_examples": dict(
        type=int, help="the fewest examples for which a state gets a forest"
    ),
    "min_rise": dict(type=float, help="the least rise in stars that is worth a change"),
    "updates": dict(type=int, help="how many full-batch updates to make"),
    "category_width": dict(type=int, help="numbers per category vector"),
    "tip_width": dict(type=int, help="numbers per token vector"),
    "false_markers": dict(nargs="+", help="the texts that make an attribute entry 0"),
    "max_depth": dict(type=int, help="how deep a tree may grow"),
    "trees": dict(type=int, help="how many trees a forest has"),
    "max_levels": dict(type=int, help="the most values that make a slot a category"),
    "widths": dict(type=int, nargs="+", help="the category widths to try"),
    "marker_sets": dict(
        type=json.loads, help="the lists of false markers to try, as JSON"
    ),
    "depths": dict(type=int, nargs="+", help="the tree depths to try"),
    "tree_counts": dict(type=int, nargs="+", help="the numbers of trees to try"),
    "strict": dict(action="store_true", help="fail on the first bad line"),
    "single_file": dict(action="store_true", help="write the predictions as one file"),
    "keyed": dict(
        action=argparse.BooleanOptionalAction, help="CSV lines start with a key"
    ),
}

READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "listings": inputs.read_listings,
    "tips": inputs.read_tips,
    "lexicon": partial(tables.read_parquet, name="lexicon"),
    "dump": inputs.read_dump,
    "tagged_tips": partial(inputs.read_table, name="tagged_tips"),
}


def _flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _add_settings(parser: argparse.ArgumentParser, title: str, defaults: Any) -> None:
    group = parser.add_argument_group(title)
    for field in fields(defaults):
        option = OPTIONS.get(
            field.name, dict(type=field.type, help="default: %(default)s")
        )
        group.add_argument(_flag(field.name), default=field.default, **option)


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job).parameters
    for name, parameter in parameters.items():
        if name == "spark":
            continue
        if is_dataclass(parameter.default):
            _add_settings(parser, name, parameter.default)
        elif parameter.default is not parameter.empty:
            parser.add_argument(
                _flag(name), **{"default": parameter.default, **OPTIONS[name]}
            )
        else:
            is_optional = parameter.annotation == DataFrame | None
            parser.add_argument(_flag(name), required=not is_optional, **OPTIONS[name])
    if "feature_lines" in parameters:
        parser.add_argument("--keyed", default=False, **OPTIONS["keyed"])
    if parameters.keys() & STREAM_SOURCES:
        option = dict(
            action="store_true", help="the files are JSON lines or CSV, not Parquet"
        )
        parser.add_argument("--text-files", **option)
    if "state" in parameters and parameters["state"].annotation == str | None:
        option = dict(
            dest="state", action="store_const", const=None, help="take every state"
        )
        parser.add_argument("--all-states", **option)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each job and stream, plus `query` and `list`."""
    parser = argparse.ArgumentParser(prog="starcast")
    parser.add_argument(
        "--conf", action="append", default=[], help="a Spark setting, KEY=VALUE"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in (JOBS | STREAMS).items():
        job_parser = subparsers.add_parser(
            name, help=_summary(job), description=inspect.getdoc(job)
        )
        _add_job_options(job_parser, job)
        job_parser.add_argument(
            "--export", help="also write the resulting rows here, as Parquet"
        )
        if name in STREAMS:
            job_parser.add_argument(
                "--every", help="keep running at this interval, e.g. '5 minutes'"
            )
    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a folder of standard tables."
    )
    query_parser.add_argument("name", choices=named_queries(), metavar="NAME")
    query_parser.add_argument(
        "--tables", required=True, help="the folder that holds <table>.parquet"
    )
    query_parser.add_argument(
        "--export", help="write the result here as Parquet instead of showing it"
    )
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def _group_paths_by_subset(
    paths: Sequence[str], default_subset: str
) -> dict[str, list[str]]:
    prefixes = (f"{TRAIN}=", f"{TEST}=")
    paths_by_subset = {}
    for spec in paths:
        subset, path = (
            spec.split("=", 1) if spec.startswith(prefixes) else (default_subset, spec)
        )
        paths_by_subset.setdefault(subset, []).append(path)
    return paths_by_subset


def _build_job_arguments(
    spark: SparkSession, job: Callable, options: dict[str, Any]
) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters

    def resolve_argument(name: str) -> Any:
        if name == "spark":
            return spark
        if is_dataclass(param_type := parameters[name].annotation):
            return param_type(*(options[field.name] for field in fields(param_type)))
        if name in STREAM_SOURCES and options["text_files"]:
            return arrivals.read_text_stream(spark, options[name])
        if name in STREAM_SOURCES:
            return tables.read_parquet_stream(
                spark, options[name], STREAM_SOURCES[name]
            )
        if name == "examples":
            return outputs.read_examples(
                spark, options[name], options.get("key", EXAMPLE_KEY)
            )
        if name in ("feature_lines", "label_lines"):
            paths = _group_paths_by_subset(
                options[name], TEST if job is network.validate_network else TRAIN
            )
            return inputs.read_csv_lines(spark, paths, options["keyed"])
        if name in READERS and options[name] is not None:
            return READERS[name](spark, options[name])
        return options[name]

    arguments = {name: resolve_argument(name) for name in parameters}
    if arguments.get("width", 0) is None:
        if "examples" in arguments:
            arguments["width"] = infer_vector_width(arguments["examples"], "features")
        else:
            lines = arguments["feature_lines"]
            arguments["width"] = infer_vector_width(lines, csv_matrix.split_cells())
    return arguments


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = (JOBS | STREAMS)[args.command]
    result = job(**_build_job_arguments(spark, job, vars(args)))
    if args.command in STREAMS:
        result.start(args.every).awaitTermination()
        return result.read()
    print(json.dumps(result.report))
    return result.rows


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Execute a parsed command. Batch job reports are printed as one line of JSON."""
    if args.command == "query":
        result_df = named_queries()[args.name](spark, args.tables)
    else:
        result_df = _run_job(spark, args)
    if args.export:
        result_df.write.parquet(args.export)
    elif args.command == "query":
        result_df.show()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, start Spark and run the command."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:28}{_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starcast").setLevel(logging.INFO)
    try:
        run(build_session(dict(setting.split("=", 1) for setting in args.conf)), args)
    except (FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"starcast: {error}") from None
