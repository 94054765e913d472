"""Convert raw documents to token IDs: filter by quality and language, deduplicate, decontaminate.

Each stage takes (spark, docs, sf_dir), where `docs` is the previous stage's full output and
`sf_dir` is the directory containing the `labels` and `benchmark` tables. The four filter stages
preserve all input columns, regardless of their names. Empty input produces empty output.
"""

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.jobs.run import files_fingerprint, pin_settings
from starcast.llm import decontamination, language, near_duplicates, pieces, queries
from starcast.session import build_session, scratch_path
from starcast.sources import files, tables

INPUTS = ("documents", "labels", "benchmark")

# Language predictions below this score are considered ambiguous.
MIN_LANGUAGE_SCORE = 0.4


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier, or all documents if none is labeled."""
    model = queries.fit_quality_model(docs, queries.scan(spark, sf_dir, "labels"))
    return docs.filter(model.score(spark) >= queries.MIN_QUALITY)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in any language the model recognizes, regardless of their `lang` value.

    Documents with null text or no letters are dropped. If no document has a language label, all
    remaining documents are kept.
    """
    model = queries.fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(language.LETTER))
    return docs.filter(model.prediction(spark)["score"] >= MIN_LANGUAGE_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest `doc_id` in each cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return decontamination.drop_contaminated(
        docs, queries.scan(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode text as SentencePiece `ids` and flag lossless round trips. Null counts as empty."""
    return pieces.encode_and_decode(docs, pieces.PieceModel.load()).select(
        "doc_id",
        "lang",
        "source",
        F.array_size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("is_lossless"),
    )


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on `documents`, materializing each result as Parquet for the next stage.

    Tables are written under `output`, or the shared scratch directory by default. Rerunning with
    the same `output` resumes an interrupted run after its last completed stage. Resuming fails if
    any input file has changed.
    """
    output = output or scratch_path(spark, "corpus")
    fingerprint = files_fingerprint(
        spark, *(tables.table_path(sf_dir, name) for name in INPUTS)
    )
    pin_settings(spark, output, inputs=fingerprint, stages=[name for name, _ in STAGES])
    docs = queries.scan(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output}/{name}"
        input_df = tables.repartition_small_table(docs)
        if not files.exists(spark, path):
            files.write_atomically(
                spark, path, stage(spark, input_df, sf_dir).write.parquet
            )
        docs = spark.read.parquet(path)
    return docs


def report(spark: SparkSession, sf_dir: str, output: str) -> dict:
    """Return a completed run's input document count, per-stage row counts and total tokens."""
    stage_outputs = {name: spark.read.parquet(f"{output}/{name}") for name, _ in STAGES}
    return {
        "documents": queries.scan(spark, sf_dir, "documents").count(),
        "kept": {name: df.count() for name, df in stage_outputs.items()},
        "tokens": stage_outputs["tokens"].agg(F.sum("n_tokens")).first()[0] or 0,
    }


def main() -> None:
    """Run the pipeline from the command line and print its `report` as one line of JSON."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="folder that gets one Parquet table per stage")
    args = parser.parse_args()
    spark = build_session()
    run(spark, args.tables, args.output)
    print(json.dumps(report(spark, args.tables, args.output)))


if __name__ == "__main__":
    main()
