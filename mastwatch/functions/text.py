"""Expressions that parse the CSV export format into lines, fields and numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    expr,
    from_csv,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    try_validate_utf8,
    when,
)

from mastwatch.schema import EXPORT_DDL, EXPORT_FIELDS

# In a Java regex, \v matches LF, VT, FF, CR, U+0085, U+2028 and U+2029.
_LINE_BREAK_PATTERN = r"[\v\x1C-\x1E]"
_NON_WHITESPACE_PATTERN = r"\P{IsWhite_Space}"

# Matches a field and its leading comma. Commas inside quotes are not treated as delimiters.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'
_QUOTED_FIELD_PATTERN = r'\A"((?:[^"]++|"")*+)"?'

# Stricter than a cast, which would also accept 5d, 0x1p3 or infinity.
_NUMBER_PATTERN = (
    r"\A *+(?:[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|NaN|-?Inf) *+\z"
)

# Fast path for most lines: all fields are present, none is quoted, and every number is a plain decimal.
_SIMPLE_FIELD_PATTERNS = {"string": r'[^,"]*+', "double": r"(?:-?+\d++\.?+\d*+)?+"}
_SIMPLE_LINE_PATTERN = (
    rf"\A{','.join(_SIMPLE_FIELD_PATTERNS[field.type] for field in EXPORT_FIELDS)}\z"
)


def decode(body: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(body.cast("string"))


def non_blank_lines(text: Column) -> Column:
    """Split text into an array of non-blank lines. A line break ends a line even inside quotes."""
    return F.filter(
        split(text, _LINE_BREAK_PATTERN),
        lambda line: line.rlike(_NON_WHITESPACE_PATTERN),
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_replace(field, _QUOTED_FIELD_PATTERN, "$1"), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    unquoted_fields = transform(
        regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN)), unquote
    )
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, ","))


def is_simple_line(line: Column) -> Column:
    """Check for a fast-path line, which is guaranteed 68 valid fields. Only other lines need per-field validation."""
    return line.rlike(_SIMPLE_LINE_PATTERN)


def is_invalid_number(field: Column, index: Column) -> Column:
    """Check whether the field at `index` is numeric in the schema but contains non-numeric text."""
    return _is_numeric_field(index) & (field != "") & ~field.rlike(_NUMBER_PATTERN)


def parse_line(line: Column) -> Column:
    """Parse a line by position into a struct of the 68 typed fields. Missing, empty and invalid fields are null.

    Spark's CSV parser is fast but lenient about numbers and quotes, so lines that miss the fast path are
    normalized first: invalid numbers are blanked and string fields are quoted.
    """

    def normalize_field(field: Column, index: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(
            _is_numeric_field(index), trim(regexp_extract(field, _NUMBER_PATTERN, 0))
        ).otherwise(quoted)

    normalized_line = array_join(
        transform(F.slice(split_fields(line), 1, len(EXPORT_FIELDS)), normalize_field),
        ",",
    )
    return from_csv(
        when(is_simple_line(line), line).otherwise(normalized_line),
        EXPORT_DDL,
        {"escape": '"'},
    )


def _is_numeric_field(index: Column) -> Column:
    return get(
        expr(
            f"array({', '.join(str(field.type == 'double') for field in EXPORT_FIELDS)})"
        ),
        index,
    )
