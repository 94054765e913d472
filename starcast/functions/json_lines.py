"""Strict JSON Lines parsing.

`from_json` coerces numbers and objects to text when the schema specifies a string, which hides
type drift. Lines are therefore parsed as variants, which preserve each value's original type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.functions.evaluation import bind

# Variant types that each column type accepts without coercion. VOID is JSON null.
COMPATIBLE_VARIANT_TYPES = {
    "string": r"^(VOID|STRING)$",
    "double": r"^(VOID|BIGINT|DOUBLE|DECIMAL)",
    "array<string>": r"^(VOID|ARRAY<(VOID|STRING)>)$",
}

# Maps variant type prefixes to JSON type names. All other variant types are numbers.
JSON_TYPES = {
    "VOID": "null",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
}

TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d\z"


def is_blank(line: Column) -> Column:
    """Check whether a line is null, empty or only JSON whitespace."""
    return line.isNull() | ~line.rlike(r"[^ \t\r\n]")


def parse_object(line: Column) -> Column:
    """Parse a line as a variant, returning null unless it is exactly one valid JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, this parses
    `[line,sentinel]` and checks that the second element is the sentinel, a hash of the line.
    Objects with duplicate keys are also rejected, since the intended value is ambiguous.
    """
    sentinel = F.xxhash64(line)
    parsed_pair = F.try_parse_json(
        F.concat(F.lit("["), line, F.lit(","), sentinel, F.lit("]"))
    )

    def extract_object(pair: Column) -> Column:
        sentinel_matches = F.try_variant_get(pair, "$[1]", "bigint") == sentinel
        return F.when(sentinel_matches, F.variant_get(pair, "$[0]", "variant"))

    return F.when(line.rlike(r"\A[ \t\r\n]*\{"), bind(parsed_pair, extract_object))


def _variant_type(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value), F.lit("VOID"))


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant."""
    variant_type = F.substring_index(_variant_type(value), "<", 1)
    type_map = F.create_map(
        *[F.lit(text) for pair in JSON_TYPES.items() for text in pair]
    )
    return F.coalesce(type_map[variant_type], F.lit("number"))


def field_matches_type(record: Column, name: str, column_type: str) -> Column:
    """Check whether a field is missing, null or of the given type. Quoted numbers are strings."""
    value = F.variant_get(record, f"$.{name}", "variant")
    return _variant_type(value).rlike(COMPATIBLE_VARIANT_TYPES[column_type])


def field_value(record: Column, name: str, column_type: str) -> Column:
    """Extract a top-level field as `column_type`, or null if it is missing or cannot be cast."""
    return F.try_variant_get(record, f"$.{name}", column_type)


def parse_timestamp(text: Column) -> Column:
    """A real time written exactly like `2024-01-31 18:05:00`, without a zone; else null."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
