"""Small edge-case tables for tests. All data, including the malformed records, is synthetic."""

import json
import math
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from starcast.models.network import parameter_names

TEXT = pa.string()
TEXTS = pa.list_(pa.string())
TIME = pa.timestamp("us")
INT = pa.int32()
LONG = pa.int64()
DOUBLE = pa.float64()

COLUMNS = {
    "businesses": dict(
        business_id=TEXT, state=TEXT, categories=TEXTS, attributes=TEXTS, stars=DOUBLE
    ),
    "tips": dict(tip_id=LONG, business_id=TEXT, text=TEXT, posted_at=TIME),
    "lexicon": dict(word=TEXT, tag=TEXT),
    "business_json": dict(line_id=LONG, dumped_at=TIME, line=TEXT),
    "tip_json": dict(line_id=LONG, line=TEXT),
    "rated_examples": dict(example_id=LONG, label=DOUBLE, features=pa.list_(DOUBLE)),
    "feature_csv": dict(line_no=LONG, subset=TEXT, line=TEXT),
    "label_csv": dict(line_no=LONG, subset=TEXT, line=TEXT),
    "network_weights": dict(param=TEXT, i=INT, j=INT, weight=DOUBLE, velocity=DOUBLE),
    "tagged_tips": dict(tagged_id=LONG, subset=TEXT, text=TEXT, tags=TEXTS),
}

JAN = datetime(2024, 1, 31, 23, 59, 59)
FEB = datetime(2024, 2, 1)
PRICE = "RestaurantsPriceRange2"

BUSINESSES = [
    ("b1", "PA", ["Pizza", "Wine Bars"], ["WiFi: free", f"{PRICE}: 2"], 4.5),
    ("B1", "PA", ["Wine Bars", "Pizza"], [f"{PRICE}: 2", "WiFi: free"], 1.5),
    (
        "b2",
        "PA",
        ["Cafés", None, "", "Cafés"],
        ["WiFi: free", None, "WiFi: paid", ""],
        3.0,
    ),
    ("b3", "PA", [], ["WiFi: no", "Wifi: True", "Seats.Out: False", "a`b: none"], 2.0),
    ("b4", "PA", ["Delis"], [], 4.0),
    ("b5", "PA", None, ["Hidden: True"], 3.5),
    ("b6", "PA", ["Pizza"], None, 1.0),
    ("b7", "PA", ["Pizza"], [f"{PRICE}: None", f"{PRICE}: 10", f"{PRICE}: ٣"], 2.5),
    ("b8", "PA", [None], ["Music:True", "Opens:09:30", "a:b: c", None], 5.0),
    (
        "b9",
        "PA",
        ["Pizza"],
        ["TrueVegan: False", "Patio", "😀: 1", "ｚ: 1", ": x"],
        None,
    ),
    (
        "b10",
        "PA",
        ["Pizza"],
        ["Parking: {'a': False, 'b': True}", "Patio", "Patio"],
        math.nan,
    ),
    ('b,"11"\n', "PA", ["a|b"], ["WiFi:free", "WiFi: ", f"{PRICE}: 3 "], 3.0),
    ("", "PA", ["Pizza"], ["WiFi: free"], 3.5),
    ("c1", "AZ", ["Pizza", "Tacos"], ["Shade: True", "WiFi: free"], 5.0),
    ("c2", "pa", ["Tacos"], ["Shade: True"], 2.0),
    ("c3", "PA ", [], [], 1.0),
    ("c4", "", ["Pizza"], ["WiFi: free"], math.inf),
    ("c5", None, ["Pizza", None], ["WiFi: free", "Lawn: True"], 4.0),
    ("c6", "../a=b%", ["Pizza"], ["Patio"], 3.0),
]

LEXICON = [
    ("pizza", "NN"),
    ("bus", "NN"),
    ("café", "NN"),
    ("great", "JJ"),
    ("the", "DT"),
]

TIPS = [
    (1, "b1", "great pizza thin crust", JAN),
    (1, "b1", "great pizza thin crust", JAN),
    (2, "b1", "Pizza pizza!  pizza\tcrust\r\nBUS Crust", FEB),
    (-(2**63), "b1", " (Café) crust pizza café 拉面 🙂 12 2nd glass ", None),
    (2**63 - 1, "b2", "quickly eating baked edible tacos The", FEB),
    (3, "b3", None, JAN),
    (4, "b3", "", JAN),
    (5, "b3", "  ", JAN),
    (6, "b5", "crust", datetime(1999, 12, 31)),
    (7, "c1", "pizza salsa", JAN),
    (8, "c5", "salsa", JAN),
    (9, "nowhere", "pizza stray", JAN),
    (10, None, "pizza orphan", JAN),
    (11, "b4", "oven " * 2500 + "ending crumb", JAN),
    *[(12, "b7", "copy cat", FEB)] * 1500,
    *[(100 + n, "b7", f"slice{n % 13} {n}", FEB) for n in range(700)],
]


def _json_line(**fields):
    return json.dumps(fields)


BAD_JSON = [
    None,
    "",
    " \t\r\n",
    "null",
    "17",
    '"business_id"',
    '[{"business_id": "b1"}]',
    '{"business_id": "b1"',
    '{"business_id": "b1"} trailing',
    '{"business_id": "b1"}{"business_id": "b2"}',
    '{"business_id": "b1"}, {"business_id": "b2"}',
    '{"business_id": "b1"}]',
    "{'business_id': 'b1'}",
    "{}",
    _json_line(business_id=None),
    _json_line(business_id=""),
    _json_line(business_id=7),
    _json_line(Business_Id="b1"),
]

LISTING_LINES = [
    (
        FEB,
        _json_line(
            business_id="b1",
            state="PA",
            categories=[],
            attributes=["WiFi: none", "New"],
        ),
    ),
    (
        JAN,
        _json_line(business_id="b1", state="AZ", categories=[], attributes=[], stars=1),
    ),
    (None, _json_line(business_id="b1", state="NV")),
    (
        JAN,
        _json_line(
            business_id="b2", state="PA", categories=[], attributes=["Patio"], stars=2.5
        ),
    ),
    (
        JAN,
        _json_line(
            business_id="b2",
            state="AZ",
            categories=["é"],
            attributes=["Patio"],
            stars=3,
        ),
    ),
    (
        None,
        _json_line(business_id="b3", state="PA", categories=None, attributes=["Patio"]),
    ),
    (
        JAN,
        _json_line(
            business_id="n1", state="PA", categories=[None], attributes=[None, "Patio"]
        ),
    ),
    (
        JAN,
        _json_line(
            business_id="n2", categories=["Pizza"], attributes=[], extra={"stars": "x"}
        ),
    ),
    (JAN, ' {"stars": 45e-1, "open": true, "\\u0062usiness_id": "n\\u00e9\\n"}\r\n'),
    (JAN, _json_line(business_id="x", stars="4.0")),
    (JAN, _json_line(business_id="x", stars=True)),
    (JAN, _json_line(business_id="x", state=1)),
    (JAN, _json_line(business_id="x", categories="Pizza")),
    (JAN, _json_line(business_id="x", categories=["Pizza", 1])),
    (JAN, _json_line(business_id="x", categories=[["Pizza"]])),
    (JAN, _json_line(attributes={"WiFi": "free"})),
    *[(JAN, line) for line in BAD_JSON],
]

TIP_LINES = [
    *[_json_line(business_id="b1", text="pizza dough", posted_at="2024-02-29 18:05:00")]
    * 2,
    _json_line(
        business_id="b6", text="crust\tcrumb crust", posted_at="2023-02-29 18:05:00"
    ),
    _json_line(business_id="b1", posted_at=1704067200),
    _json_line(business_id="c5", text=None, posted_at="2024-01-31T18:05:00"),
    _json_line(business_id="c1", text="pizza", posted_at="2024-1-31 18:05:00"),
    _json_line(business_id="nowhere", text="pizza 🙂", posted_at="2024-01-31 24:00:00"),
    _json_line(business_id="b1", text="", posted_at="2024-01-31 18:05:00\n"),
    _json_line(business_id="b1", text="", posted_at="2024-03-10 02:30:00"),
    _json_line(business_id="b1", text=10),
    _json_line(business_id="b1", text=["pizza"]),
    *BAD_JSON,
]

_rng = np.random.default_rng(7)


def _vector(n):
    """Build the feature vector for example n.

    Across examples, feature 20 has 40 distinct values, 21 has 41, 22 includes both 0.0 and -0.0,
    23 is never 0 and 24 is constant.
    """
    edge_case_features = [
        n % 40 - 3.0,
        n % 41 + 0.0,
        (0.0, -0.0, -1.0)[n % 3],
        n % 2 + 1.0,
        0.1,
    ]
    binary_features = _rng.integers(0, 2, 34).astype(float)
    return [
        *_rng.normal(0, 0.2, 20).tolist(),
        *edge_case_features,
        *binary_features.tolist(),
    ]


VECTORS = [_vector(n) for n in range(60)]

EXAMPLES = [
    *[(3 * n - 5, 1 + n % 9 / 2, vector) for n, vector in enumerate(VECTORS)],
    (2**62, 1.0, VECTORS[0]),
    (1000, 3.0, [5e-324, 1e-4, 0.1 + 0.2, *VECTORS[1][3:]]),
    *[
        (1001 + n, label, VECTORS[2])
        for n, label in enumerate([None, math.nan, -math.inf])
    ],
    *[
        (1010 + n, 3.0, invalid)
        for n, invalid in enumerate([None, [], VECTORS[3][1:], [0.0] * 60])
    ],
    *[
        (1020 + n, 3.0, [*VECTORS[4][:-1], invalid])
        for n, invalid in enumerate([None, math.nan, math.inf, -math.inf])
    ],
]


def _csv_line(first_cell):
    return ",".join([first_cell, *map(repr, VECTORS[5][1:])])


FEATURE_LINES = [
    *[",".join(map(repr, vector)) for vector in VECTORS[:20]],
    *map(_csv_line, ["3", "-.5", "+1.", "1.0E-4", "1e+2", " \t7", "1e-999"]),
    *map(
        _csv_line,
        [
            "",
            "x",
            "NaN",
            "-Infinity",
            "1e999",
            "1d",
            "0x1p3",
            '"1"',
            "1 ",
            "٣",
            ".",
            "1e",
        ],
    ),
    *[_csv_line("1") + suffix for suffix in ["\r\n", ",", ",1"]],
    *[None, "", " \r", "1;2", ","],
]
LABEL_LINES = ["4", " 3.5\r", None, "", "good", "NaN", "3,5", *["2.5", "4.5", "1"] * 15]


def _subset(n):
    return "test" if n % 3 == 0 else "train"


WEIGHTS = [
    *[(*name, *_rng.normal(0, [0.3, 0.01])) for name in parameter_names(59, 10)[5:]],
    *[
        (*name, 9.0, 9.0)
        for name in [("W1", 59, 0), ("W1", 0, -1), ("b1", 1, 0), ("W3", 0, 0)]
    ],
]

TAGGED_TEXTS = [
    ("We order\tthe  order.", ["PRP", "VB", "DT", "NN"]),
    ("pizza 🙂", ["NN", None]),
    ("too few", ["RB"]),
    ("untagged", None),
    (None, []),
    ("", []),
]

EDGE_CASE_TABLES = {
    "businesses": BUSINESSES,
    "tips": TIPS,
    "lexicon": LEXICON,
    "business_json": [(n, *line) for n, line in enumerate(LISTING_LINES)],
    "tip_json": list(enumerate(TIP_LINES)),
    "rated_examples": EXAMPLES,
    "feature_csv": [
        (n, _subset(n), line) for n, line in enumerate(FEATURE_LINES) if n != 8
    ],
    "label_csv": [
        (n, "Train" if n == 11 else _subset(n), line)
        for n, line in enumerate(LABEL_LINES)
        if n != 10
    ],
    "network_weights": WEIGHTS,
    "tagged_tips": [
        (n, "train" if n < 12 else "test", *row)
        for n, row in enumerate(TAGGED_TEXTS * 4)
    ],
}

EMPTY_TABLES = {name: [] for name in COLUMNS} | {
    "lexicon": LEXICON,
    "network_weights": WEIGHTS,
}


def write_table(path, name, rows):
    records = [dict(zip(COLUMNS[name], row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(COLUMNS[name])), path)


def write(output_dir, tables):
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)
