"""Queries that run each operator over its full input table in a folder, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm import (
    decontamination,
    impact_search,
    language,
    main_text,
    near_duplicates,
    pieces,
    quality,
    token_attribution,
    url_filter,
    warc_reader,
    warc_writer,
)
from starcast.llm.sampling import is_held_out
from starcast.session import scratch_path
from starcast.sources import tables

EMBEDDING_SCALE = 256
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5

MIN_QUALITY = 0.3

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def scan(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table without repartitioning, for cheap per-row operations."""
    return spark.read.parquet(tables.table_path(folder, name))


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table partitioned across all cores, for expensive per-row operations."""
    return tables.repartition_small_table(scan(spark, folder, name))


def list_digest(column: str) -> Column:
    """Return the SHA-256 of an array column's comma-joined values."""
    return F.sha2(F.concat_ws(",", F.col(column).cast("array<string>")), 256)


def fit_language_model(docs: DataFrame) -> language.LanguageModel:
    """Fit the language identification model on the training split."""
    return language.LanguageModel.fit(docs.filter(~is_held_out()))


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Fit the quality model on the training split, with text size as the only metadata feature."""
    return quality.QualityModel.fit(
        docs, labels.filter(~is_held_out()), [quality.size_bucket()]
    )


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    docs = pieces.encode_and_decode(
        load(spark, folder, "documents"), pieces.PieceModel.load()
    )
    return docs.select(
        "doc_id",
        F.array_size("ids").cast("bigint").alias("n_tokens"),
        list_digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by quantised inner product."""
    vector = impact_search.quantise_vector(F.col("embedding"), EMBEDDING_SCALE)
    vectors = scan(spark, folder, "embeddings").select("vec_id", vector.alias("vector"))
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return impact_search.top_k(vectors, queries, NUM_NEIGHBOURS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag documents held out from training."""
    model = fit_language_model(scan(spark, folder, "documents"))
    docs = language.identify_languages(load(spark, folder, "documents"), model)
    return docs.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, matched rule and allow/block verdict."""
    rules = spark.createDataFrame(URL_RULES, url_filter.RULE_SCHEMA).coalesce(1)
    pages = url_filter.apply_url_rules(scan(spark, folder, "pages"), rules)
    return pages.select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = main_text.extract_main_text(load(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the SentencePiece tokens in each document's lead sentence and paragraphs."""
    docs = load(spark, folder, "documents")
    return token_attribution.tokens_by_section(docs, pieces.PieceModel.load())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's quality score and class, and flag documents held out from training."""
    model = fit_quality_model(
        scan(spark, folder, "documents"), scan(spark, folder, "labels")
    )
    return quality.score_quality(load(spark, folder, "documents"), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC to shared scratch storage, then read back and summarise each record."""
    archive_path = scratch_path(spark, "archive")
    warc_writer.write_packages(load(spark, folder, "pages"), archive_path)
    header = warc_reader.header
    is_revisit = F.col("record_type") == "revisit"
    declared_size = header("http", "Content-Length").cast("bigint")
    declared_digest = F.substring_index("payload_digest", ":", -1)
    return warc_reader.read_packages(spark, archive_path).select(
        header("warc", warc_writer.PAGE_FIELD).cast("bigint").alias("page_id"),
        F.when(is_revisit, declared_size)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.sha1("payload"))
        .alias("payload_digest"),
        "record_type",
        header("warc", warc_writer.ORIGINAL_FIELD).cast("bigint").alias("refers_to"),
    )


def word_pair_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using two-word shingles."""
    settings = near_duplicates.DuplicateSettings(shingle_words=2)
    return near_duplicates.cluster_duplicates(
        load(spark, folder, "documents"), settings
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    benchmark = scan(spark, folder, "benchmark")
    return decontamination.find_contamination(
        load(spark, folder, "documents"), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("item_ids").cast("bigint").alias("n_items"),
        list_digest("item_ids").alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
