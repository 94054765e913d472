"""Fuzz the line parsers with randomly corrupted input and compare with Python's parsers."""

import json
import math
import random
import re

from starcast.sources import csv_matrix, json_dumps
from tests.helpers import assert_same_rows, table

NUM_LINES = 4000
DECIMAL_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
JSON_VALUES = [
    None,
    True,
    4,
    4.5,
    1e300,
    "",
    "PA",
    'é"\\\n',
    [],
    ["a", None],
    ["a", 1],
    {"a": "b"},
]


def corrupt_line(line, alphabet, rng):
    for _ in range(rng.choice([0, 0, 1, 1, 2])):
        pos = rng.randrange(len(line) + 1)
        line = line[:pos] + rng.choice(["", *alphabet]) + line[pos + rng.randrange(2) :]
    return line


def refuse(constant):
    raise ValueError(constant)


def reference_parse_listing(line):
    nulls = [None] * 5
    if not line.strip(" \t\r\n"):
        return "blank", *nulls
    try:
        record = json.loads(line, parse_constant=refuse, parse_int=float)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return "malformed", *nulls
    key, state, categories, attributes, stars = map(
        record.get, json_dumps.LISTING_FIELDS
    )
    arrays = [value for value in (categories, attributes) if value is not None]
    if not all(isinstance(value, list) for value in arrays) or not isinstance(
        stars, float | None
    ):
        return "wrong_type", *nulls
    if not all(isinstance(text, str | None) for text in sum(arrays, [key, state])):
        return "wrong_type", *nulls
    return (
        ("ok", key, state, categories, attributes, stars) if key else ("no_id", *nulls)
    )


def reference_parse_vector(line, width):
    stripped = line.strip(" \t\r\n")
    cells = stripped.split(",") if stripped else []
    if len(cells) != width:
        return "wrong_width" if cells else "blank", len(cells), None
    if all(
        DECIMAL_PATTERN.fullmatch(cell) and math.isfinite(float(cell)) for cell in cells
    ):
        return "ok", width, [float(cell) for cell in cells]
    return "bad_number", width, None


def test_json_parser_matches_reference(spark):
    rng, lines = random.Random(1), []
    valid = {
        "business_id": "b1",
        "state": "PA",
        "categories": ["a"],
        "attributes": [],
        "stars": 3.5,
    }
    for _ in range(NUM_LINES):
        record = valid | {
            rng.choice([*valid, "other", "other"]): rng.choice(JSON_VALUES)
        }
        line = json.dumps(record, ensure_ascii=rng.random() < 0.5)
        lines.append(corrupt_line(line, "{}[]\",:\\ \t\n\x00\x0c0.-eN'", rng))
    parsed = json_dumps.parse_listings(table(spark, "tip_json", list(enumerate(lines))))
    expected = [
        (line_id, *reference_parse_listing(line)) for line_id, line in enumerate(lines)
    ]
    assert {row[1] for row in expected} >= {"ok", "malformed", "wrong_type", "no_id"}
    assert_same_rows(parsed.drop("line").collect(), expected)


def test_csv_parser_matches_reference(spark):
    rng = random.Random(2)
    cells = ["3", "-.5", "1.0E-4", "+7.", "0.30000000000000004", "1e308", "00"]
    lines = [
        corrupt_line(",".join(rng.choices(cells, k=3)), ',.+-eE9 \t\r\n\x00dfx_"', rng)
        for _ in range(NUM_LINES)
    ]
    df = table(
        spark, "feature_csv", [(n, "train", line) for n, line in enumerate(lines)]
    )
    parsed = csv_matrix.parse_matrix(df, 3).select(
        "line_no", "status", "n_cells", "features"
    )
    expected = [
        (line_no, *reference_parse_vector(line, 3))
        for line_no, line in enumerate(lines)
    ]
    assert {row[1] for row in expected} >= {"ok", "wrong_width", "bad_number"}
    assert sorted(parsed.collect()) == expected
