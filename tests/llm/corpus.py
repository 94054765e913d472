"""Synthetic texts and tables for the corpus tests."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

TABLES = ("documents", "embeddings", "pages", "benchmark", "labels")

# Synthetic languages, each with a distinct set of syllables.
SYLLABLES = {
    "aa": "ka lo mi nu ta ri so ve".split(),
    "bb": "sch ung ei ber zu keit pf äu".split(),
    "cc": "ст ко ра ни во ем ль да".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "12 34 !?",
    "  two  spaces  ",
    "nul\x00byte and no-break space",
    "Ünïcödé İstanbul ß ▁ mark � \U0001f9ff 漢字かな",
    "<s> <unk> <0x41> </s>",
]


def words(seed, n_words, lang="aa"):
    """Generate `n_words` random words in a synthetic language."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(seed, n_words=60, lang="aa"):
    return " ".join(words(seed, n_words, lang)).capitalize() + "."


def documents(spark, texts):
    """Create a (doc_id, text) DataFrame with sequential IDs starting at 0."""
    columns = {
        "doc_id": pa.array(range(len(texts)), "int64"),
        "text": pa.array(texts, "string"),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def create_df(spark, rows, schema):
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def collect_sorted(df, key="doc_id"):
    return sorted(df.collect(), key=lambda row: row[key])


def read_sample_rows(data_dir, name):
    """Read a sample table into a dict of rows keyed by the first column."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table.to_pylist()))


def run_sql(sql, data_dir):
    """Run DuckDB SQL over the corpus tables and return the column names and rows."""
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = conn.sql(sql)
        return result.columns, result.fetchall()
