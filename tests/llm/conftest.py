import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starcast.llm.pieces import PieceModel
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

SCHEMAS = {
    "documents": dict(
        doc_id="int64", text="string", lang="string", source="string", n_chars="int64"
    ),
    "embeddings": dict(vec_id="int64", embedding=pa.list_(pa.float32())),
    "pages": dict(page_id="int64", url="string", html="string"),
    "benchmark": dict(item_id="int64", text="string"),
    "labels": dict(doc_id="int64", quality="int32"),
}

# Extra columns added to every table: names the operators or Spark use, and names that need quoting.
CONFLICTING_COLUMNS = "id ids key score label root host rule kept group size draw name n_hit vector".split()
CONFLICTING_COLUMNS += ["_metadata", "Verdict", "dotted.name", "back`tick"]

LONG_PAGE = f"<article><p>{generate_text(1, 300)}</p></article>"
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    generate_text(1),
    generate_text(1).upper(),
    generate_text(1) + " end",
    generate_text(2, 30_000),
]
EDGE_CASE_ROWS = {
    "documents": [(i - 3, text, [None, "aa"][i % 2]) for i, text in enumerate(TEXTS)],
    "embeddings": [
        *enumerate(
            [[1, -0.5], [0.5, 0.5], [0.5, 0.5], [-1e-9, 0], [], [1, 2, 3], None]
        ),
        *zip(
            range(50, 300, 50), [[0, 0], [1, None], [math.nan, 1], [-math.inf, 1], None]
        ),
        (-50, [-3, 0.001]),
    ],
    "pages": [
        (1, None, None),
        (2, "", ""),
        (3, "example.com/en/", LONG_PAGE),
        (4, "HTTP://WWW.Example.COM/en/x?a=://b", LONG_PAGE),
        (5, "https://Ünï.example.com/en/ a\r\nb#c", LONG_PAGE),
        (6, "https://example.com", "é" * 500),
        (7, "https://notexample.com/en/", "é" * 500),
        (8, "://a.net/fr/", "x" * 999),
        (-9, "ftp://a.net:21/es/", "x" * 999),
    ],
    "benchmark": [
        *[(2, generate_text(1))] * 2,
        (10, generate_text(1, 12)),
        (3, None),
        (None, "two spaces"),
    ],
    "labels": [(doc_id, [0, 1, None][doc_id % 3]) for doc_id in range(-5, 40)],
}


def write_tables(output_dir, rows_by_table):
    for name, fields in SCHEMAS.items():
        records = [dict(zip(fields, row)) for row in rows_by_table.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(fields))
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array(["extra"] * len(table), "string")
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd-corpus"), EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(scope="session")
def piece_model():
    return PieceModel.load()
