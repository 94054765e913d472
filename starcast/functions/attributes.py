"""Column expressions for parsing free-form `Key: value` attribute entries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.functions.evaluation import bind

# Substrings that determine an entry's numeric value, in order of precedence.
TRUE_MARKER = "True"
FALSE_MARKERS = ("False", "none")
PRICE_MARKER = "RestaurantsPriceRange"

SEPARATOR = ": "


def attribute_name(entry: Column) -> Column:
    """Return the text before the first colon, or the whole entry if there is none."""
    return F.substring_index(entry, ":", 1)


def attribute_key(entry: Column) -> Column:
    """Return the text before the first `SEPARATOR`, or the whole entry if there is none."""
    return F.substring_index(entry, SEPARATOR, 1)


def attribute_parts(entry: Column) -> Column:
    """Split the entry on every `SEPARATOR`. The first element is the key."""
    return F.split(entry, SEPARATOR)


def is_well_formed(entry: Column) -> Column:
    """Check that the entry's key has no colon: `Patio` and `WiFi: no` pass, `WiFi:no` fails."""
    return ~attribute_key(entry).contains(":")


def attribute_value(
    entry: Column, false_markers: Sequence[str] = FALSE_MARKERS
) -> Column:
    """Encode an entry as 1 (present), 0 (absent) or the last digit of a price range.

    Markers are case-sensitive and match anywhere in the entry, so `WiFi: no` and
    `TrueVegan: False` both encode as 1. A price range with no trailing digit yields null.
    """
    last_char = F.substring(entry, -1, 1)
    value = F.when(entry.contains(TRUE_MARKER), 1)
    for marker in false_markers:
        value = value.when(entry.contains(marker), 0)
    price = F.when(last_char.between("0", "9"), last_char.cast("int"))
    return value.when(entry.contains(PRICE_MARKER), price).when(entry.isNotNull(), 1)


def cell_value(entry: Column, false_markers: Sequence[str] = FALSE_MARKERS) -> Column:
    """Return the entry's contribution to its key's feature value, or 0 for an invalid price."""
    return F.coalesce(attribute_value(entry, false_markers), F.lit(0))


def has_well_formed_entry(entries: Column | str) -> Column:
    """Check whether the array contains at least one well-formed entry."""
    return F.exists(entries, is_well_formed)


def repeat_keys_by_value(
    entries: Column | str, false_markers: Sequence[str] = FALSE_MARKERS
) -> Column:
    """Repeat each entry's key by its value, so that key counts equal the feature values.

    Malformed keys are not filtered out; they can be identified by the colon they contain.
    """

    def repeat_key(entry: Column) -> Column:
        return F.array_repeat(attribute_key(entry), cell_value(entry, false_markers))

    return F.flatten(F.transform(entries, repeat_key))


def parse_attribute_cells(entries: Column | str) -> Column:
    """Return one (attr_key, value) struct per distinct well-formed key, summing its values."""
    keys = F.filter(
        F.array_distinct(F.transform(entries, attribute_key)), is_well_formed
    )

    def count_keys(repeated_keys: Column) -> Column:
        def build_cell(key: Column) -> Column:
            value = F.size(repeated_keys) - F.size(F.array_remove(repeated_keys, key))
            return F.struct(key.alias("attr_key"), value.cast("bigint").alias("value"))

        return F.transform(keys, build_cell)

    return bind(repeat_keys_by_value(entries), count_keys)
