"""The readings store: a typed catalog table partitioned by day and load, with its view and rejects table."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    lit,
    struct,
    when,
    xxhash64,
)

from mastwatch.functions.geo import out_of_range_coordinate
from mastwatch.operators.cleaning import has_reading_key
from mastwatch.operators.filters import TimeRange, filter_time_range
from mastwatch.operators.skew import top_n_per_key
from mastwatch.schema import EXPORT_DDL, READING_KEY
from mastwatch.session import run_concurrently, sql_string_literal
from mastwatch.sources.table import (
    OUTCOME_COLUMN,
    STORED,
    RoutedLoad,
    Step,
    Table,
    stage_routed,
)

_READING_DDL = (
    f"row_id bigint, source string, source_id bigint, line_no int, received_at timestamp, {EXPORT_DDL}, ts timestamp, "
    "location struct<lat: double, lon: double>, geo_imputed boolean, other_fields map<string, string>"
)
REJECTED = "rejected"

# Every stored reading records its lineage. The source type is inferred from which ID column is present.
_SOURCE_BY_ID_COLUMN = {
    "batch_id": "file",
    "document_id": "document",
    "row_id": "table",
}
_LINEAGE_COLUMNS = ("source", "source_id", "line_no", "row_id")
_TIME_FIELD = "time_field"


@dataclass(frozen=True)
class DataView:
    """A catalog view that records its time filter column in a table property, so readers need only its name.

    The view stores no file list, so each query sees all loads committed by the time it runs.
    """

    spark: SparkSession
    name: str

    @classmethod
    def create(cls, table: Table, time_field: str) -> "DataView":
        """Create the view `<table>_view` if it doesn't exist. An existing view is never redefined."""
        name = f"{table.name}_view"
        properties = f"{_TIME_FIELD} = {sql_string_literal(time_field)}"
        table.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {name} TBLPROPERTIES ({properties}) AS SELECT * FROM {table.name}"
        )
        return cls(table.spark, name)

    @property
    def time_field(self) -> str:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())[
            _TIME_FIELD
        ]

    def rows(self, time_range: TimeRange | None = None) -> DataFrame:
        """Return the readings, optionally filtered to `time_range`. Other days' partitions are pruned before listing."""
        df = self.spark.table(self.name)
        return filter_time_range(df, time_range, self.time_field) if time_range else df


class ReadingStore:
    """The readings store at `path`, created if it doesn't exist. Opening an existing store leaves it unchanged.

    If `name` is given, the readings are registered under that table name, along with `<name>_view` and
    `<name>_rejects`. All write methods expect cleaned readings. Merges, rebuilds and loads with a `step` are
    idempotent, so they are safe to retry after an interruption.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str | None = None,
        rejects_path: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.readings = Table(
            spark,
            f"{path}/readings",
            "day",
            sort_by=["location.lat", "location.lon"],
            name=name,
        )
        self.readings.create(f"{_READING_DDL}, day date")
        rejects = (
            Table(spark, rejects_path, sparse=True)
            if rejects_path
            else self.beside("rejects")
        )
        self.rejects = rejects.create(f"{_READING_DDL}, reason string")
        self.view = DataView.create(self.readings, "ts")

    def beside(self, suffix: str) -> Table:
        """Return the side table `<name>_<suffix>` in the store's directory, for rows that a job quarantines."""
        name = self.readings.chosen_name
        return Table(
            self.spark,
            f"{self.path}/{suffix}",
            sparse=True,
            name=name and f"{name}_{suffix}",
        )

    def append(self, cleaned_df: DataFrame, step: Step | None = None) -> None:
        """Append readings without validation. With a `step`, replaying the same load is a no-op."""
        self.readings.append(_with_lineage_columns(cleaned_df), step)

    def load(
        self, cleaned_df: DataFrame, step: Step | None = None, **side_tables: Table
    ) -> None:
        """Like `append`, but route readings with an out-of-range location to the rejects table, with a reason."""
        if not self.readings.has_done(step):
            self.stage(cleaned_df, step, **side_tables).publish()

    def stage(
        self, cleaned_df: DataFrame, step: Step | None = None, **side_tables: Table
    ) -> RoutedLoad:
        """Run the first phase of `load`: write all rows in a single pass without publishing them.

        The same pass can populate `side_tables`. Rows whose `outcome` names one are routed to it with their `reason`.
        """
        invalid_coordinate = out_of_range_coordinate("location.lat", "location.lon")
        routing_columns = {
            OUTCOME_COLUMN: when(invalid_coordinate.isNull(), STORED).otherwise(
                REJECTED
            ),
            "reason": concat(lit("out of range: "), invalid_coordinate),
        }
        if side_tables:
            routing_columns = {
                name: coalesce(name, value) for name, value in routing_columns.items()
            }
        tables = {STORED: self.readings, REJECTED: self.rejects, **side_tables}
        return stage_routed(
            _with_lineage_columns(cleaned_df).withColumns(routing_columns), tables, step
        )

    def merge(self, cleaned_df: DataFrame) -> None:
        """Upsert readings, keeping the latest received per radio cell and day. Only affected days are rewritten.

        Ties are broken by source (files over tables), then higher source ID, then later line, so the result is
        independent of merge order. Readings without a cell or day are written to the rejects table exactly once.
        """
        incoming = _with_lineage_columns(cleaned_df).to(self.readings.schema)
        has_key = has_reading_key()
        missing_key_df = incoming.filter(~has_key).withColumn(
            "reason", lit("no day, site or local cell")
        )
        run_concurrently(
            self.spark,
            lambda: self._merge_keyed(incoming.filter(has_key)),
            lambda: self._reject_once(missing_key_df),
        )

    def rebuild_days(
        self, cleaned_df: DataFrame, first_day: date, last_day: date
    ) -> None:
        """Overwrite the partitions from `first_day` to `last_day` inclusive. Days with no new readings are emptied."""
        days = [
            first_day + timedelta(offset)
            for offset in range((last_day - first_day).days + 1)
        ]
        self.readings.replace(
            _with_lineage_columns(cleaned_df).filter(
                col("day").between(first_day, last_day)
            ),
            days,
        )

    def _merge_keyed(self, incoming: DataFrame) -> None:
        # A new store has no partitions to replace, so skip the extra scan that collects the incoming days.
        days = (
            self.readings.partitions_of(incoming) if self.readings.has_loads() else []
        )
        # Stored readings without a key must survive deduplication, so use file path and row index as a surrogate key.
        surrogate_key = when(
            ~has_reading_key(), struct("_metadata.file_path", "_metadata.row_index")
        )
        stored = self.readings.read(days).withColumn("place", surrogate_key)
        newest_first = [
            desc("received_at"),
            (col("source") != "table").desc(),
            desc("source_id"),
            desc("line_no"),
        ]
        versions = stored.unionByName(incoming, allowMissingColumns=True)
        keys = [*READING_KEY, "place"]
        # Sorting is fastest with a high-cardinality leading column, so lead with a key hash rather than the day.
        latest = top_n_per_key(
            versions.withColumn("key_hash", xxhash64(*keys)),
            ["key_hash", *keys],
            newest_first,
        )
        self.readings.replace(latest.drop("key_hash", "place"), days)

    def _reject_once(self, rejected: DataFrame) -> None:
        lineage_key = struct(*_LINEAGE_COLUMNS).alias("origin")
        existing_keys = self.rejects.read().select(lineage_key)
        self.rejects.append(
            rejected.select("*", lineage_key).join(existing_keys, "origin", "left_anti")
        )


def _with_lineage_columns(cleaned_df: DataFrame) -> DataFrame:
    """Add any missing lineage columns and `other_fields`, with default values."""
    columns = cleaned_df.columns
    id_column = next(
        (name for name in _SOURCE_BY_ID_COLUMN if name in columns), "row_id"
    )
    defaults = {
        "source": lit(_SOURCE_BY_ID_COLUMN[id_column]),
        "source_id": col(id_column),
        "line_no": lit(None).cast("int"),
        "other_fields": lit(None).cast("map<string, string>"),
    }
    return cleaned_df.withColumns(
        {name: default for name, default in defaults.items() if name not in columns}
    )
