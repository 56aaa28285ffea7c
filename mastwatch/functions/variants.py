"""Strict JSON parsing using Spark's variant type."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    crc32,
    create_map,
    lit,
    schema_of_variant,
    substring,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)


def parse_strict_json_object(text: Column) -> Column:
    """Parse a JSON object into a map of variants. Returns null unless `text` is exactly one valid JSON object.

    Spark's parser ignores anything after the first value, so the text is wrapped in an array that ends with
    its own checksum. Trailing content then either invalidates the array or shifts the checksum's position.
    """
    checksum = crc32(text.cast("binary"))
    parsed = try_parse_json(
        concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    )
    objects = transform(
        F.array(parsed),
        lambda array: when(
            try_variant_get(array, "$[1]", "bigint") == checksum,
            try_variant_get(array, "$[0]", "map<string,variant>"),
        ),
    )
    return objects[0]


def json_type(value: Column) -> Column:
    """Return the JSON type: 'null', 'boolean', 'number', 'string', 'array' or 'object'. Missing values are 'null'."""
    type_names = {
        "VOI": "null",
        "BOO": "boolean",
        "STR": "string",
        "ARR": "array",
        "OBJ": "object",
    }
    type_prefix = substring(coalesce(schema_of_variant(value), lit("VOID")), 1, 3)
    type_map = create_map(*(lit(text) for pair in type_names.items() for text in pair))
    return coalesce(type_map[type_prefix], lit("number"))


def json_number(value: Column) -> Column:
    """Cast a JSON number to double. Any other value, including a quoted number, returns null."""
    return when(json_type(value) == "number", value.try_cast("double"))
