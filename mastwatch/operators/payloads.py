"""Parse delivered files into readings.

The input is one row per delivery: `batch_id`, `file_name`, `received_at` and the file's `body`. A file's
first non-blank line is treated as its header regardless of content, as is every exact duplicate of it.
Lines are split and numbered within the file's own row, so parsing needs no window or join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    format_string,
    get,
    inline,
    isnull,
    lit,
    octet_length,
    posexplode,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from mastwatch.functions.dates import parse_export_date
from mastwatch.functions.text import (
    decode,
    is_simple_line,
    is_invalid_number,
    non_blank_lines,
    parse_line,
    split_fields,
)
from mastwatch.functions.values import evaluate_once
from mastwatch.operators.skew import lookup_join, repartition_for_parsing
from mastwatch.schema import EXPORT_COLUMNS, EXPORT_HEADERS
from mastwatch.session import checkpoint

_DECODE_ERROR = "the body is not valid UTF-8"

_DELIVERY_COLUMNS = ("batch_id", "file_name", "received_at")


def _with_lines(files: DataFrame) -> DataFrame:
    """Add `lines`, the file's non-blank lines; null if the file can't be decoded."""
    return files.withColumn(
        "lines", evaluate_once(non_blank_lines(decode(col("body"))))
    )


def explode_data_lines(files: DataFrame) -> DataFrame:
    """Return one row per data `line`, with its `line_no` among the file's non-blank lines (the header is 1)."""
    with_header = _with_lines(files).select(
        *_DELIVERY_COLUMNS, get("lines", 0).alias("header"), "lines"
    )
    numbered_lines = with_header.select(
        *_DELIVERY_COLUMNS, "header", posexplode("lines").alias("index", "line")
    )
    return numbered_lines.filter(col("line") != col("header")).select(
        *_DELIVERY_COLUMNS, (col("index") + 1).alias("line_no"), "line"
    )


def parse_files(
    files: DataFrame, date_range: tuple[date, date] | None = None
) -> DataFrame:
    """Parse each data line into a reading, mapping fields to the 68 columns by position. `files` may be a stream.

    Malformed lines are kept: missing, empty and unparseable fields are null, and extra ones are ignored.
    If an inclusive `date_range` is given, lines outside it are filtered out before parsing. The `row_id`
    is a hash of `batch_id` and `line_no`.
    """
    lines = explode_data_lines(files)
    if date_range:
        first_field = get(split_fields(substring_index("line", ",", 1)), 0)
        lines = lines.withColumn(
            "day", evaluate_once(parse_export_date(first_field))
        ).filter(col("day").between(*date_range))
    return _parse_lines(lines, files)


def parse_files_with_metadata(files: DataFrame, keep_bodies: bool = False) -> DataFrame:
    """Return the rows of `parse_files` plus one metadata row per file, in a single pass over the bodies.

    Only metadata rows populate the `file` struct: the columns of `file_status`, and the `body` if it can't be
    decoded or `keep_bodies` is set. Their `line_no` and 68 fields are null.
    """
    file_metadata = struct(
        *_status_columns(),
        when(isnull("lines") | lit(keep_bodies), col("body")).alias("body"),
    )

    def build_record(
        line_no: Column = lit(None),
        line: Column = lit(None),
        metadata: Column = lit(None),
    ) -> Column:
        return struct(
            line_no.alias("line_no"), line.alias("line"), metadata.alias("file")
        )

    line_records = transform(
        coalesce("lines", array()), lambda line, index: build_record(index + 1, line)
    )
    records = concat(
        array(build_record(metadata=file_metadata)),
        F.filter(line_records, lambda record: record["line"] != get("lines", 0)),
    )
    return _parse_lines(
        _with_lines(files).select(*_DELIVERY_COLUMNS, inline(records)), files, "file"
    )


def file_status(files: DataFrame) -> DataFrame:
    """Return each delivery's `status`, `n_rows`, `n_bytes` and, if it can't be decoded, its `error`.

    The status is 'error', 'empty', 'header_only', 'no_rows' (only the first line and any duplicates of it) or 'ok'.
    """
    return _with_lines(files).select(*_DELIVERY_COLUMNS, *_status_columns())


def _parse_lines(
    lines: DataFrame, files: DataFrame, *passthrough_cols: str
) -> DataFrame:
    parsed = repartition_for_parsing(lines, files, "batch_id", "line_no").withColumn(
        "parsed", evaluate_once(parse_line(col("line")))
    )
    return parsed.select(
        xxhash64("batch_id", "line_no").alias("row_id"),
        *_DELIVERY_COLUMNS,
        "line_no",
        "parsed.*",
        *passthrough_cols,
    )


def _status_columns() -> list[Column]:
    header = get("lines", 0)
    n_rows = when(
        array_size("lines") > 0, array_size(array_remove("lines", header))
    ).otherwise(0)
    status = (
        when(isnull("lines"), "error")
        .when(array_size("lines") == 0, "empty")
        .when(
            (array_size("lines") == 1) & header.startswith(EXPORT_HEADERS[0]),
            "header_only",
        )
        .when(n_rows == 0, "no_rows")
        .otherwise("ok")
    )
    return [
        status.alias("status"),
        n_rows.cast("long").alias("n_rows"),
        octet_length("body").cast("long").alias("n_bytes"),
        when(isnull("lines"), _DECODE_ERROR).alias("error"),
    ]


def find_malformed_lines(files: DataFrame) -> DataFrame:
    """Return the data lines that `parse_files` has to pad, truncate or partly set to null.

    `n_fields` is the line's field count, `n_bad` counts its invalid numbers, `first_bad` names the first
    invalid column, and `reason` is a human-readable description.
    """
    candidates = repartition_for_parsing(
        explode_data_lines(files).filter(~is_simple_line(col("line"))),
        files,
        "batch_id",
        "line_no",
    )
    column_names = split(lit(",".join(EXPORT_COLUMNS)), ",")
    invalid_columns = F.filter(
        column_names, lambda _, index: is_invalid_number(get("fields", index), index)
    )
    checked = candidates.withColumn(
        "fields", evaluate_once(split_fields(col("line")))
    ).withColumn("bad", invalid_columns)
    n_fields = array_size("fields")
    n_bad = array_size("bad")
    has_wrong_field_count = n_fields != len(EXPORT_COLUMNS)
    reason = concat_ws(
        "; ",
        when(
            has_wrong_field_count,
            format_string(f"%d fields instead of {len(EXPORT_COLUMNS)}", n_fields),
        ),
        when(n_bad > 0, concat(lit("no number in "), array_join("bad", ", "))),
    )
    return checked.filter(has_wrong_field_count | (n_bad > 0)).select(
        *_DELIVERY_COLUMNS,
        "line_no",
        "line",
        n_fields.alias("n_fields"),
        n_bad.alias("n_bad"),
        get("bad", 0).alias("first_bad"),
        reason.alias("reason"),
    )


def check_headers(files: DataFrame) -> DataFrame:
    """Validate each file's header against the expected names, since positional parsing can't detect swapped columns.

    The `verdict` is 'match', 'reordered', 'absent' (none of the expected names) or 'changed'. `n_wrong` counts
    the expected positions with a different or missing name, and `first_wrong` is the first of them (1-based).
    """
    expected_names = split(lit(",".join(EXPORT_HEADERS)), ",")
    headers = (
        _with_lines(files)
        .filter(array_size("lines") > 0)
        .withColumn("names", split(get("lines", 0), ","))
    )
    mismatched_positions = F.filter(
        sequence(lit(1), lit(len(EXPORT_HEADERS))),
        lambda position: ~try_element_at("names", position).eqNullSafe(
            element_at(expected_names, position)
        ),
    )
    verdict = (
        when(col("names") == expected_names, "match")
        .when(sort_array("names") == sort_array(expected_names), "reordered")
        .when(~arrays_overlap("names", expected_names), "absent")
        .otherwise("changed")
    )
    return headers.withColumn("wrong", mismatched_positions).select(
        *_DELIVERY_COLUMNS,
        array_size("names").alias("n_fields"),
        array_size("wrong").alias("n_wrong"),
        get("wrong", 0).alias("first_wrong"),
        verdict.alias("verdict"),
    )


def deduplicate_files(files: DataFrame) -> DataFrame:
    """Deduplicate files with identical bytes, keeping the one with the lowest `batch_id`.

    Digests are shuffled rather than bodies, and the list of duplicates is usually small enough to broadcast.
    """
    digests = checkpoint(files.select("batch_id", sha2("body", 256).alias("digest")))
    originals = digests.groupBy("digest").agg(F.min("batch_id").alias("batch_id"))
    duplicate_ids = digests.join(originals, "batch_id", "left_anti").select("batch_id")
    return lookup_join(files, duplicate_ids, ["batch_id"], "left_anti")
