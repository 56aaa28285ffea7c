"""Parse and validate JSON documents for ingestion. Inputs have `document_id`, `received_at` and the `document` text."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    map_filter,
    replace,
    size,
    split,
    struct,
    to_json,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from mastwatch.functions.dates import parse_iso_timestamp, to_utc_date
from mastwatch.functions.geo import is_valid_coordinate, make_location
from mastwatch.functions.values import evaluate_once
from mastwatch.functions.variants import (
    json_number,
    json_type,
    parse_strict_json_object,
)
from mastwatch.operators.skew import repartition_for_parsing
from mastwatch.schema import EXPORT_FIELDS
from mastwatch.session import checkpoint, setting

# JSON allows duplicate keys, and the last value wins. Spark only accepts them with this setting enabled, so
# results must be materialized while it is set.
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_DECLARED_FIELDS = ("Date", "location")


def _with_members(documents: DataFrame) -> DataFrame:
    """Parse each document into a `members` map, which is null unless the document is a single strict JSON object."""
    members = evaluate_once(parse_strict_json_object(col("document")))
    return repartition_for_parsing(documents, documents, "document_id").withColumn(
        "members", members
    )


def _validate_documents(documents: DataFrame) -> DataFrame:
    """Add the two schema-enforced fields, `ts` and `location`, and a rejection `reason` for invalid documents.

    A null or missing date or location is valid.
    """
    raw_date = col("members")["Date"]
    raw_location = col("members")["location"]
    lat, lon = (
        json_number(try_variant_get(raw_location, path, "variant"))
        for path in ("$.lat", "$.lon")
    )
    extracted_df = _with_members(documents).withColumns(
        {
            "date_json": when(json_type(raw_date) == "string", raw_date.cast("string")),
            "lat": lat,
            "lon": lon,
        }
    )
    location = when(
        is_valid_coordinate("lat", "lon"), make_location(col("lat"), col("lon"))
    )
    typed_df = extracted_df.withColumn(
        "typed",
        evaluate_once(
            struct(
                parse_iso_timestamp("date_json").alias("ts"), location.alias("location")
            )
        ),
    ).select(*documents.columns, "members", "typed.*")
    return typed_df.withColumn(
        "reason",
        when(isnull("members"), "bad_json")
        .when(isnull("ts") & (json_type(raw_date) != "null"), "bad_date")
        .when(isnull("location") & (json_type(raw_location) != "null"), "bad_location"),
    )


@contextmanager
def parsing_documents(documents: DataFrame) -> Iterator[DataFrame]:
    """Yield documents parsed into the cleaned readings schema, for use by a single action inside the `with` block.

    Rejected rows keep their `document` and have a `reason`: 'bad_json', 'bad_date' or 'bad_location'. Unknown fields
    and values that don't match their column's type are preserved as JSON strings in the `other_fields` map, which
    is null if there are none.
    """
    fields_by_type = {
        dtype: [field for field in EXPORT_FIELDS if field.type == dtype]
        for dtype in ("double", "string")
    }
    headers_by_type = {
        dtype: [field.header for field in fields]
        for dtype, fields in fields_by_type.items()
    }
    field_exprs = {
        field: f"typed.{dtype}s[{index}]"
        for dtype, fields in fields_by_type.items()
        for index, field in enumerate(fields)
    }

    def extract_values(dtype: str) -> Column:
        return transform(
            split(lit("\n".join(headers_by_type[dtype])), "\n"),
            lambda name: col("members")[name],
        )

    def is_unmapped_field(name: Column, value: Column) -> Column:
        is_type_mismatch = (
            json_number(value).isNull() & value.isNotNull() & ~is_variant_null(value)
        )
        return when(name.isin(headers_by_type["double"]), is_type_mismatch).otherwise(
            ~name.isin(*headers_by_type["string"], "location")
        )

    typed_values = struct(
        transform(extract_values("double"), json_number).alias("doubles"),
        extract_values("string").cast("array<string>").alias("strings"),
        transform_values(
            map_filter("members", is_unmapped_field), lambda _, value: to_json(value)
        ).alias("left_over"),
    )
    with setting(documents.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF, "true"):
        yield _validate_documents(documents).withColumn(
            "typed", evaluate_once(typed_values)
        ).select(
            xxhash64("document_id").alias("row_id"),
            "document_id",
            "received_at",
            *(
                expr(f"{field_exprs[field]} AS {field.column}")
                for field in EXPORT_FIELDS
            ),
            "ts",
            "location",
            lit(False).alias("geo_imputed"),
            when(size("typed.left_over") > 0, col("typed.left_over")).alias(
                "other_fields"
            ),
            to_utc_date("ts").alias("day"),
            "reason",
            when(isnotnull("reason"), col("document")).alias("document"),
        )


def documents_as_readings(documents: DataFrame) -> DataFrame:
    """Return the output of `parsing_documents`, checkpointed for reuse across actions."""
    with parsing_documents(documents) as readings:
        return checkpoint(readings)


def document_fields(documents: DataFrame) -> DataFrame:
    """List each top-level `field` and `json_type` in the valid documents. `conflict` marks fields with mixed types."""
    with setting(documents.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF, "true"):
        members_df = _with_members(documents).select(
            "document_id", explode("members").alias("field", "value")
        )
        field_types_df = members_df.groupBy(
            "field", json_type(col("value")).alias("json_type")
        ).agg(
            count("*").alias("n_documents"),
            F.min("document_id").alias("first_document_id"),
        )
        n_types = count_if(col("json_type") != "null").over(Window.partitionBy("field"))
        return checkpoint(field_types_df.withColumn("conflict", n_types > 1))


def extract_undeclared_fields(documents: DataFrame) -> DataFrame:
    """Parse each document once into `ts`, `location` and a `fields` map of its remaining non-null members.

    Each entry holds the `value` and its `type`: 'double', 'string', 'boolean', 'array' or 'object'. If a document
    is not a single strict JSON object, `fields` is null and the raw text is kept in `document`.
    """

    def to_typed_entry(_: Column, value: Column) -> Column:
        type_name = replace(json_type(value), lit("number"), lit("double"))
        return struct(type_name.alias("type"), value.alias("value"))

    def is_undeclared_field(name: Column, value: Column) -> Column:
        return (
            ~name.isin(*_DECLARED_FIELDS) & value.isNotNull() & ~is_variant_null(value)
        )

    fields = transform_values(
        map_filter("members", is_undeclared_field), to_typed_entry
    )
    malformed_document = when(isnull("members"), col("document"))
    with setting(documents.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF, "true"):
        parsed_df = _validate_documents(documents).withColumns(
            {"fields": fields, "document": malformed_document}
        )
        return checkpoint(
            parsed_df.select(
                "document_id", "received_at", "ts", "location", "fields", "document"
            )
        )


def get_undeclared_field(name: str, sql_type: str) -> Column:
    """Return a stored reading's undeclared field `name` cast to `sql_type`, or null if it is missing or the cast fails."""
    return try_variant_get(try_parse_json(col("other_fields")[name]), "$", sql_type)
