"""A JSON document store with schema evolution: each undeclared field gets a typed column when it first appears."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_replace,
    sha2,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from mastwatch.functions.values import finite_or_null
from mastwatch.operators.documents import extract_undeclared_fields
from mastwatch.operators.skew import lookup_join
from mastwatch.session import checkpoint, run_concurrently
from mastwatch.sources.table import Step, Table

MAX_COLUMNS = 1000

_DOCUMENT_DDL = "document_id bigint, received_at timestamp, ts timestamp, location struct<lat: double, lon: double>"
# Arrays and objects are stored as JSON strings.
_SQL_TYPES = {
    "double": "double",
    "string": "string",
    "boolean": "boolean",
    "array": "string",
    "object": "string",
}
_OVERFLOW_COLUMNS = {"double": "number", "string": "text", "boolean": "flag"}


class TypedStore:
    """Opens the store at `path`, creating it if it does not exist.

    `fields` maps each field to its type and its `column_name` in `documents`. Field names can't be used as column
    names because they may differ only in case or contain any character. To bound the table width, only the first
    `max_columns` fields get a column; values of later fields are stored as typed rows in `overflow`. `conflicts` holds
    values that don't match their field's type, as JSON. `rejected` holds documents that aren't one strict JSON object.
    """

    def __init__(self, spark: SparkSession, path: str, max_columns: int = MAX_COLUMNS):
        def create_table(name: str, ddl: str, sparse: bool = True) -> Table:
            return Table(spark, f"{path}/{name}", sparse=sparse).create(ddl)

        self.spark = spark
        self.fields = create_table(
            "fields", "field string, field_type string, column_name string"
        )
        self.documents = create_table("documents", _DOCUMENT_DDL, sparse=False)
        self.overflow = create_table(
            "overflow",
            "document_id bigint, field string, number double, text string, flag boolean",
        )
        self.conflicts = create_table(
            "conflicts", "document_id bigint, field string, value string"
        )
        self.rejected = create_table(
            "rejected", "document_id bigint, received_at timestamp, document string"
        )
        self._max_columns = max_columns
        self._add_columns()

    def load(self, documents: DataFrame, load_id: Step | None = None) -> None:
        """Append `documents`. A new field's type is inferred from its earliest non-null value and never changes.

        With a `load_id`, the load is idempotent and can be retried after an interruption.
        """
        parsed_df = extract_undeclared_fields(documents)
        values_df = parsed_df.select(
            "document_id", "received_at", explode("fields").alias("field", "entry")
        )
        self._declare(values_df)
        typed_df = parsed_df.filter(isnotnull("fields")).select(
            *StructType.fromDDL(_DOCUMENT_DDL).names, *map(_typed_column, self._columns)
        )
        type_matches = col("entry.type") == col("field_type")
        unmapped_df = checkpoint(
            lookup_join(values_df, self.fields.read(), ["field"]).filter(
                ~type_matches | isnull("column_name")
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.documents.append(typed_df, load_id),
            lambda: self.overflow.append(
                unmapped_df.filter(type_matches).withColumns(_overflow_values()),
                load_id,
            ),
            lambda: self.conflicts.append(
                unmapped_df.filter(~type_matches).withColumn(
                    "value", to_json("entry.value")
                ),
                load_id,
            ),
            lambda: self.rejected.append(parsed_df.filter(isnull("fields")), load_id),
        )

    def field_statistics(self) -> DataFrame:
        """Profile the stored values of each field: `n_values` and `n_conflicts`, plus `n_distinct` for string fields
        and the min, max and mean of the finite values for numeric fields."""
        value_structs = array(*map(_field_value_struct, self._columns)).cast(
            "array<struct<field: string, is_set: boolean, text: string, number: double>>"
        )
        values_df = (
            self.documents.read()
            .select(inline(value_structs))
            .filter("is_set")
            .drop("is_set")
        )
        stats_df = (
            values_df.union(
                self.overflow.read().select("field", "text", finite_or_null("number"))
            )
            .groupBy("field")
            .agg(
                count("*").alias("n_values"),
                count_distinct("text").alias("n_texts"),
                F.min("number").alias("min_number"),
                F.max("number").alias("max_number"),
                avg("number").alias("mean_number"),
            )
        )
        conflict_counts = (
            self.conflicts.read().groupBy("field").agg(count("*").alias("n_conflicts"))
        )
        return (
            self.fields.read()
            .join(stats_df, "field")
            .join(conflict_counts, "field", "left")
            .selectExpr(
                "field",
                "field_type",
                "n_values",
                "coalesce(n_conflicts, 0) AS n_conflicts",
                "IF(field_type = 'string', n_texts, NULL) AS n_distinct",
                "min_number",
                "max_number",
                "mean_number",
            )
        )

    def _declare(self, values_df: DataFrame) -> None:
        """Register new fields, assigning the remaining column slots to those with the most values."""
        earliest_type = F.min(struct("received_at", "document_id", "entry.type"))[
            "type"
        ]
        observed_fields = values_df.groupBy("field").agg(
            earliest_type.alias("field_type"), count("*").alias("n_values")
        )
        new_fields = checkpoint(
            observed_fields.join(self.fields.read(), "field", "left_anti")
        )
        sanitized_name = lower(
            substring(regexp_replace("field", "[^A-Za-z0-9]+", "_"), 1, 40)
        )
        column_name = concat_ws(
            "_", lit("f"), sanitized_name, substring(sha2("field", 256), 1, 16)
        )
        top_fields = new_fields.orderBy(desc("n_values"), "field").limit(
            max(0, self._max_columns - len(self._columns))
        )
        self.fields.append(
            new_fields.join(
                top_fields.select("field", column_name.alias("column_name")),
                "field",
                "left",
            )
        )
        self._add_columns()

    def _add_columns(self) -> None:
        self._columns = self.fields.read().filter(isnotnull("column_name")).collect()
        ddl = ", ".join(
            f"{field.column_name}: {_SQL_TYPES[field.field_type]}"
            for field in self._columns
        )
        self.documents.add_columns(StructType.fromDDL(f"struct<{ddl}>"))


def _overflow_values() -> dict[str, Column]:
    def cast_if_type_matches(sql_type: str) -> Column:
        field_types = [
            field_type
            for field_type in _SQL_TYPES
            if _SQL_TYPES[field_type] == sql_type
        ]
        return when(
            col("field_type").isin(field_types), col("entry.value").try_cast(sql_type)
        )

    return {
        name: cast_if_type_matches(sql_type)
        for sql_type, name in _OVERFLOW_COLUMNS.items()
    }


def _typed_column(field: Row) -> Column:
    entry = col("fields")[field.field]
    value = when(
        entry["type"] == field.field_type,
        entry["value"].try_cast(_SQL_TYPES[field.field_type]),
    )
    return value.alias(field.column_name)


def _field_value_struct(field: Row) -> Column:
    """Wrap a field's value in a common struct schema, so all fields can be profiled in one scan and aggregation."""
    name = field.column_name
    text = col(name) if field.field_type == "string" else lit(None).cast("string")
    number = (
        finite_or_null(name)
        if field.field_type == "double"
        else lit(None).cast("double")
    )
    return struct(
        lit(field.field).alias("field"),
        isnotnull(name).alias("is_set"),
        text.alias("text"),
        number.alias("number"),
    )
