import pytest
from pyspark.sql import functions as F

from starcast.functions.attributes import attribute_key, attribute_value, is_well_formed
from starcast.jobs.attributes import (
    build_attribute_dictionary,
    build_state_matrices,
    read_state_layouts,
    read_state_matrices,
)
from starcast.models import layout
from starcast.models.layout import AttributeLayout
from starcast.plans import listings as queries
from starcast.sources import files
from tests.helpers import Stopped, get_file_mtimes, stop, table

ATTRIBUTE_CASES = [
    ("BikeParking: True", "BikeParking", 1, True),
    ("BikeParking: False", "BikeParking", 0, True),
    ("BikeParking: false", "BikeParking", 1, True),
    ("Alcohol: none", "Alcohol", 0, True),
    ("Alcohol: None", "Alcohol", 1, True),
    ("WiFi: no", "WiFi", 1, True),
    ("Parking: {'lot': False, 'street': True}", "Parking", 1, True),
    ("Parking: {'lot': False, 'street': False}", "Parking", 0, True),
    ("RestaurantsPriceRange2: 3", "RestaurantsPriceRange2", 3, True),
    ("RestaurantsPriceRange2: 10", "RestaurantsPriceRange2", 0, True),
    ("RestaurantsPriceRange2: None", "RestaurantsPriceRange2", None, True),
    ("TrueVegan: False", "TrueVegan", 1, True),
    ("Patio", "Patio", 1, True),
    ("", "", 1, True),
    ("Music:True", "Music:True", 1, False),
    (None, None, None, None),
]

LISTINGS = [
    ("a", "PA", [], ["WiFi: free", "WiFi: paid", "Music:True"], 4.0),
    ("b", "PA", [], ["a.b: True", "Wifi: none"], None),
    ("c", "pa", [], ["Patio"], 3.0),
    ("d", "", [], ["Lawn"], 2.0),
]


def test_parses_entries_into_keys_and_numeric_values(spark):
    entry = F.col("entry")
    encoded_df = spark.createDataFrame(
        [row[:1] for row in ATTRIBUTE_CASES], "entry string"
    ).select(entry, attribute_key(entry), attribute_value(entry), is_well_formed(entry))
    assert encoded_df.collect() == ATTRIBUTE_CASES


def test_supports_custom_false_markers(spark):
    value = attribute_value(F.lit("WiFi: no"), false_markers=("False", "none", ": no"))
    assert spark.range(1).select(value).first() == (0,)
    listings_df = table(spark, "businesses", LISTINGS[:1])
    assert AttributeLayout.fit(listings_df, [": paid"]).transform(
        listings_df
    ).first().attr_vec == [1]


def test_saved_layout_ignores_unseen_keys(spark, tmp_path):
    listings_df = table(spark, "businesses", LISTINGS)
    build_attribute_dictionary(listings_df, f"{tmp_path}/layout.json")
    loaded = AttributeLayout.load(spark, f"{tmp_path}/layout.json")
    assert loaded.keys == ("WiFi", "Wifi", "a.b")
    vectors = dict(
        loaded.transform(listings_df).select("business_id", "attr_vec").collect()
    )
    assert vectors == {"a": [2, 0, 0], "b": [0, 0, 1], "c": [0, 0, 0], "d": [0, 0, 0]}


def test_exceeding_max_keys_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(layout, "MAX_KEYS", 4)
    with pytest.raises(ValueError, match="more than 4 attribute keys"):
        AttributeLayout.fit(table(spark, "businesses", LISTINGS))


def test_wide_matrix_has_one_column_per_key(spark, awkward_tables):
    wide_df = queries.attribute_matrix_wide(spark, awkward_tables)
    keys = [
        row.attr_key for row in queries.attribute_slots(spark, awkward_tables).collect()
    ]
    assert [field.metadata["comment"] for field in wide_df.schema.fields[2:]] == keys
    vectors_df = queries.attribute_matrix(spark, awkward_tables).select(
        "business_id", "attr_vec"
    )
    assert {row[0]: list(row[2:]) for row in wide_df.collect()} == dict(
        vectors_df.collect()
    )


def test_rebuilding_one_state_preserves_other_partitions(spark, tmp_path):
    build_state_matrices(table(spark, "businesses", LISTINGS), str(tmp_path))
    assert len(list(tmp_path.glob("matrix/folder=*"))) == 3
    mtimes = {
        path: get_file_mtimes(path) for path in tmp_path.glob("matrix/folder=[!P]*")
    }

    updated_df = table(
        spark,
        "businesses",
        [("e", "PA", [], ["Bar"], 1.0), ("f", "pa", [], ["X"], 1.0)],
    )
    matrix_df, _ = build_state_matrices(updated_df, str(tmp_path), state="PA")
    assert sorted(row.business_id for row in matrix_df.collect()) == ["c", "d", "e"]
    assert spark.read.parquet(f"{tmp_path}/matrix").count() == 3
    layouts_df = read_state_layouts(spark, str(tmp_path))
    assert dict(layouts_df.collect()) == {"PA": ["Bar"], "pa": ["Patio"], "": ["Lawn"]}
    assert len(mtimes) == 2 and mtimes == {
        path: get_file_mtimes(path) for path in mtimes
    }

    matrix_df, _ = build_state_matrices(updated_df, str(tmp_path), state="")
    assert sorted(row.business_id for row in matrix_df.collect()) == ["c", "e"]


def test_interrupted_state_rebuild_is_not_visible_to_readers(
    spark, tmp_path, monkeypatch
):
    listings_df = table(spark, "businesses", LISTINGS)
    original_rows = build_state_matrices(listings_df, str(tmp_path)).rows.collect()
    monkeypatch.setattr(files, "move", stop)
    with pytest.raises(Stopped):
        build_state_matrices(
            table(spark, "businesses", LISTINGS[:1]), str(tmp_path), "PA"
        )
    assert sorted(read_state_matrices(spark, str(tmp_path)).collect()) == sorted(
        original_rows
    )


def test_state_exceeding_max_keys_does_not_block_other_states(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "MAX_KEYS", 2)
    with pytest.raises(ValueError, match="'PA' has too many attribute keys"):
        build_state_matrices(table(spark, "businesses", LISTINGS), str(tmp_path))
    assert {
        row.state for row in read_state_matrices(spark, str(tmp_path)).collect()
    } == {"pa", ""}
