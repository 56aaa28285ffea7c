"""Output tables: partitioned tables in the session catalog with atomic, idempotent loads.

Each load is written to a new directory with Spark's standard writer, then published by a single
`ALTER TABLE ... ADD PARTITION`, with its name as the `load_name` partition value. Readers need only the table name.
Files are never overwritten.

    <path>/data/load_name=july/write=<id>/outcome=stored/day=2024-07-18/part-*.parquet
    <path>/loads/load_name=july.json
    <path>/table.json

Just before that statement, the load writes a commit marker under `loads`. The marker makes a replay a no-op, even
after the load's rows have been compacted. Together with the table definition, the markers also allow the table to be
restored in a catalog that doesn't have it, such as Spark's default catalog in a new process.
"""

import hashlib
import json
import re
import threading
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, when
from pyspark.sql.types import DateType, StructType

from mastwatch.session import observe_total, setting, sql_string_literal
from mastwatch.sources.folders import Folder

Partitions = Collection[date | int | None]

LOAD_COLUMN = "load_name"
OUTCOME_COLUMN = "outcome"
STORED = "stored"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MARKER_DDL = "load string, value string, folder string"
# By default Spark adds partitions in batches of 100, which would expose a partial load to readers.
_ADD_PARTITION_BATCH_SIZE_CONF = "spark.sql.addPartitionInBatch.size"
_ALTER_TABLE_LOCK = threading.Lock()


class Step(NamedTuple):
    """The idempotency key of a load: a delivery, or the n-th micro-batch of a stream."""

    name: str
    number: int = 0

    @property
    def load(self) -> str:
        return f"{self.name} #{self.number}" if self.number else self.name


class _Partition(NamedTuple):
    """A catalog partition: a load name and a `partition_by` value, formatted as in the directory name."""

    load: str
    value: str


@dataclass(frozen=True)
class StagedLoad:
    """A load whose files are written but not visible to readers until it is published."""

    table: "Table"
    load: str
    folder: str

    def rows(self) -> DataFrame:
        return self.table._scan(self.table._folders_of(self).values())

    def publish(self) -> None:
        """Commit the load, unless one with the same name is already committed."""
        if not self.table.has_done(Step(self.load)):
            self.table._publish(self)


class Table:
    """A Parquet (or text) table at `path`, partitioned by load and optionally by one date or integer column.

    The table is registered under the `name` it was created with, or a name derived from the path. Rows within a
    partition's files are sorted by `sort_by`, so filters on those columns can skip row groups. Use `sparse` for tables
    that get only a few rows per task, such as a quarantine; writes are rebalanced to avoid one small file per task.

    Concurrent appends are safe, but only one job at a time may replace rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        sparse: bool = False,
        file_format: str = "parquet",
        name: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._folder = Folder(spark, self.path)
        self._definition = {
            "name": name,
            "partition_by": partition_by,
            "format": file_format,
        }
        self._given_name = name
        self._sort_by = sort_by
        self._sparse = sparse
        self._schema: StructType | None = None
        self._is_current = False
        self._own_loads: list[StagedLoad] = []

    @property
    def chosen_name(self) -> str | None:
        self.exists()
        return self._given_name or self._definition["name"]

    @property
    def name(self) -> str:
        slug = re.sub("[^a-z0-9]+", "_", self._folder.path.lower().rpartition("/")[2])[
            :60
        ]
        return (
            self.chosen_name
            or f"mastwatch_{slug}_{hashlib.sha256(self._folder.path.encode()).hexdigest()[:12]}"
        )

    @property
    def partition_by(self) -> str | None:
        self.exists()
        return self._definition["partition_by"]

    @property
    def key(self) -> Column:
        """The partition column, or a null literal if the table has no `partition_by`."""
        return col(self.partition_by) if self.partition_by else lit(None).cast("int")

    @property
    def schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"There is no table at {self.path}")
        return self._schema

    def exists(self) -> bool:
        if self._schema is None and self._folder.has("table.json"):
            self._definition = json.loads(self._folder.read("table.json"))
            self._schema = StructType.fromJson(self._definition["schema"])
        return self._schema is not None

    def create(self, schema: StructType | str) -> "Table":
        """Create an empty table if it doesn't exist. An existing table keeps its rows and schema."""
        if not self.exists():
            input_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            table_schema = StructType(
                [
                    column
                    for column in input_schema.toNullable()
                    if column.name != LOAD_COLUMN
                ]
            )
            self._folder.publish(
                "table.json",
                json.dumps({**self._definition, "schema": table_schema.jsonValue()}),
            )
        self._attach()
        return self

    def refresh(self) -> None:
        """Sync the table and its committed loads to the catalog. This runs automatically on first use and after a
        failure; call it explicitly to see loads from a process that doesn't share this session's catalog.
        """
        self._register()
        if self._folder.has("loads"):
            registered = self._listed()
            committed = self._finished()
            self._alter(
                {part: committed[part] for part in committed.keys() - registered},
                registered - committed.keys(),
            )
        self._is_current = True

    def add_columns(self, columns: StructType) -> None:
        """Add any of `columns` missing from the schema. They are null in existing rows, and no files are rewritten."""
        self._attach()
        existing_names = set(self.spark.table(self.name).columns)
        if new_columns := [
            column
            for column in columns.toNullable()
            if column.name not in existing_names
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(new_columns).toDDL()})"
            )
        self._schema = StructType(
            [
                column
                for column in self.spark.table(self.name).schema
                if column.name != LOAD_COLUMN
            ]
        )

    def has_loads(self) -> bool:
        """Return whether any process has ever committed a load."""
        return self._folder.has("loads")

    def has_done(self, step: Step | None) -> bool:
        """Return whether a load with this ID was ever committed. The cost is independent of the number of loads."""
        if step is None or not self._folder.has(_commit_marker_path(step.load)):
            return False
        self._attach()
        return True

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the table, or only the given partitions. Each query sees the catalog's state at execution time."""
        self._attach()
        # Without a filter on a partition column, the optimizer would treat the table size as unknown.
        df = self.spark.table(self.name).filter(isnotnull(LOAD_COLUMN))
        if partitions is not None and self.partition_by:
            partition_type = self.schema[self.partition_by].dataType.simpleString()
            values = ", ".join(
                f"CAST('{value}' AS {partition_type})"
                for value in partitions
                if value is not None
            )
            in_partitions = expr(f"{self.partition_by} IN ({values or 'NULL'})")
            df = df.filter(
                in_partitions | self.key.isNull()
                if None in partitions
                else in_partitions
            )
        return df.selectExpr(*(f"`{name}`" for name in self.schema.names))

    def snapshot(self, partitions: Partitions | None = None) -> DataFrame:
        """Like `read`, but pinned to the current files, so repeated queries stay consistent during concurrent loads."""
        committed = self._finished()
        return self._scan(committed[part] for part in _within(committed, partitions))

    def stage(
        self, df: DataFrame, step: Step | None = None, arranged: bool = False
    ) -> StagedLoad:
        """Write `df` for a later `publish`, creating the table if needed. Columns not in the schema are dropped.

        Set `arranged` to skip the shuffle if `df` is already partitioned: each task writes one file per table
        partition it holds.
        """
        return self._save(self._gathered(df, arranged), step)

    def append(
        self, df: DataFrame, step: Step | None = None, arranged: bool = False
    ) -> None:
        if not self.has_done(step):
            self.stage(df, step, arranged).publish()

    def replace(
        self,
        df: DataFrame,
        partitions: Partitions | None = None,
        step: Step | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with `df`. Partitions with no new rows are emptied.

        Old rows are dropped only if the row count of the new files matches the input. The catalog is refreshed first
        to pick up other processes' loads, except after a stream's first micro-batch, so a stream must be the table's
        only writer.
        """
        if self.has_done(step):
            return
        if (
            self._is_current
            and not (step and step.number)
            and self._folder.has("loads")
        ):
            self.refresh()
        prepared_df = self._gathered(df)
        if not (replaced := _within(self._listed(), partitions)):
            return self._publish(self._save(prepared_df, step))
        observed_df, get_row_count = observe_total(prepared_df, count("*"))
        staged = self._save(observed_df, step)
        self._publish_if_equal(staged, replaced, staged.rows().count(), get_row_count())

    def upsert(
        self, changes: DataFrame, keys: Sequence[str], step: Step | None = None
    ) -> None:
        """Update or insert one row per key, rewriting only the affected partitions. Keys must not be null."""
        self.create(changes.schema)
        affected_partitions = self.partitions_of(changes) if self.partition_by else None
        unchanged = self.read(affected_partitions).join(
            changes, list(keys), "left_anti"
        )
        self.replace(unchanged.unionByName(changes), affected_partitions, step)

    def rewrite(self, arranged: DataFrame, partitions: Partitions) -> None:
        """Rewrite `partitions` with the same rows in a new layout: one file per table partition per task of `arranged`.

        Row counts are validated first. Nothing is replaced unless every partition has the same count as before.
        """

        def count_by_partition(df: DataFrame) -> dict:
            return dict(df.groupBy(self.key.cast("string")).count().collect())

        committed = self._finished()
        staged = self._save(arranged, None)
        replaced = _within(committed, partitions)
        self._publish_if_equal(
            staged,
            replaced,
            count_by_partition(staged.rows()),
            count_by_partition(self._scan(map(committed.get, replaced))),
        )

    def partitions(self) -> Partitions:
        """Return the values of the non-empty partitions, according to the catalog."""
        self._attach()
        parse = (
            date.fromisoformat
            if self.schema[self.partition_by].dataType == DateType()
            else int
        )
        return {
            None if part.value == _NULL_PARTITION else parse(part.value)
            for part in self._listed()
        }

    def partitions_of(self, df: DataFrame) -> Partitions:
        """Return the distinct partition values in `df`."""
        return [row[0] for row in df.select(self.key).distinct().collect()]

    def superseded(self) -> list[str]:
        """List directories of replaced rows and aborted loads. A retention job may delete them while no write runs."""
        folders = ["data"]
        for _ in range(4 if self.partition_by else 3):
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in self._folder.names_in(folder)
            ]
        return sorted(
            f"{self.path}/{folder}"
            for folder in set(folders) - set(self._finished().values())
        )

    def remove_own_superseded(self) -> None:
        """Delete the superseded directories written by this instance, never those of another run.

        In-flight queries that are reading those directories will fail.
        """
        live_folders = set(self._finished().values())
        for staged in self._own_loads:
            folders = set(self._folders_of(staged).values())
            for folder in (
                folders - live_folders if folders & live_folders else [staged.folder]
            ):
                self._folder.remove(folder)

    def _attach(self) -> None:
        if not self._is_current:
            self.refresh()

    def _register(self) -> None:
        name = self.name
        location = f"{self._folder.path}/data"
        columns_ddl = self.schema.toDDL()
        if self.spark.catalog.tableExists(name):
            details = {
                row[0]: row[1]
                for row in self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
            }
            if details.get("Location") != location:
                raise ValueError(
                    f"The name {name} is taken by a table that isn't at {self.path}."
                )
            return
        if namespace := name.rpartition(".")[0]:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}, {LOAD_COLUMN} string) USING {self._definition['format']} "
            f"PARTITIONED BY ({', '.join(filter(None, [self.partition_by, LOAD_COLUMN]))}) LOCATION {sql_string_literal(location)}"
        )

    def _listed(self) -> set[_Partition]:
        """Return the partitions registered in the catalog."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        specs = (
            dict(entry.split("=") for entry in row[0].split("/"))
            for row in partition_rows
        )
        return {
            _Partition(
                unquote(spec[LOAD_COLUMN]), spec.get(self.partition_by, _NULL_PARTITION)
            )
            for spec in specs
        }

    def _finished(self) -> dict[_Partition, str]:
        """Map each live committed partition to its directory.

        A partition is live if it appears in exactly one commit marker; a second entry is a tombstone.
        """
        if not self._folder.has("loads"):
            return {}
        markers = self.spark.read.schema(_MARKER_DDL).json(
            f"{self.path}/loads", mode="FAILFAST"
        )
        marker_counts = markers.groupBy("load", "value").agg(
            count("*").alias("times"), F.max("folder").alias("folder")
        )
        return {
            _Partition(load, value): folder
            for load, value, _, folder in marker_counts.filter("times = 1").collect()
        }

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        if not (paths := [f"{self.path}/{folder}" for folder in folders]):
            return self.read().limit(0)
        path_columns = StructType.fromDDL(
            f"{LOAD_COLUMN} string, write string, {OUTCOME_COLUMN} string"
        )
        reader = self.spark.read.format(self._definition["format"]).option(
            "basePath", f"{self.path}/data"
        )
        df = reader.schema(StructType([*self.schema, *path_columns])).load(paths)
        return df.selectExpr(*(f"`{name}`" for name in self.schema.names))

    def _gathered(self, df: DataFrame, arranged: bool = False) -> DataFrame:
        df = df.to(self.create(df.schema).schema)
        if arranged:
            return df
        if self.partition_by:
            # One task per partition keeps the file count low; the rebalance splits any partition too large for one task.
            return df.hint("rebalance", self.partition_by)
        return df.hint("rebalance") if self._sparse else df

    def _new_load(self, step: Step | None, outcome: str = STORED) -> StagedLoad:
        write_id = uuid.uuid4().hex
        load_name = step.load if step else write_id
        self._own_loads.append(
            StagedLoad(
                self,
                load_name,
                f"data/{_load_folder_name(load_name)}/write={write_id}/{OUTCOME_COLUMN}={outcome}",
            )
        )
        return self._own_loads[-1]

    def _save(self, df: DataFrame, step: Step | None) -> StagedLoad:
        staged, writer = self._new_load(step), df.write
        if self.partition_by:
            writer = df.sortWithinPartitions(
                self.partition_by, *self._sort_by
            ).write.partitionBy(self.partition_by)
        writer.format(self._definition["format"]).save(f"{self.path}/{staged.folder}")
        return staged

    def _folders_of(self, staged: StagedLoad) -> dict[_Partition, str]:
        if not self.partition_by:
            return (
                {_Partition(staged.load, _NULL_PARTITION): staged.folder}
                if self._folder.has(staged.folder)
                else {}
            )
        names = self._folder.names_in(staged.folder)
        return {
            _Partition(staged.load, name.partition("=")[2]): f"{staged.folder}/{name}"
            for name in names
        }

    def _publish_if_equal(
        self,
        staged: StagedLoad,
        replaced: set[_Partition],
        actual: object,
        expected: object,
    ) -> None:
        if actual != expected:
            raise RuntimeError(
                f"The new files of {self.path} hold other numbers of rows, so the old ones stay."
            )
        self._publish(staged, replaced)

    def _publish(
        self, staged: StagedLoad, replaced: Collection[_Partition] = ()
    ) -> None:
        """Write the commit marker, then update the catalog.

        The marker has one line per added partition and one tombstone (a line with a null folder) per dropped partition.
        """
        self._attach()
        added = self._folders_of(staged)
        lines = (
            json.dumps({**part._asdict(), "folder": added.get(part)}) + "\n"
            for part in [*added, *replaced]
        )
        self._is_current = False
        self._folder.publish(_commit_marker_path(staged.load), "".join(lines))
        self._alter(added, replaced)
        self._is_current = True

    def _alter(
        self, added: Mapping[_Partition, str], dropped: Collection[_Partition]
    ) -> None:
        """Drop and add catalog partitions. The table is external, so dropping a partition doesn't delete its files."""
        key, root = self.partition_by, self._folder.path

        def format_spec(part: _Partition) -> str:
            value = (
                "NULL"
                if part.value == _NULL_PARTITION
                else sql_string_literal(part.value)
            )
            return f"PARTITION ({f'{key} = {value}, ' if key else ''}{LOAD_COLUMN} = {sql_string_literal(part.load)})"

        with _ALTER_TABLE_LOCK, setting(
            self.spark, _ADD_PARTITION_BATCH_SIZE_CONF, str(len(added) + 1)
        ):
            if dropped:
                self.spark.sql(
                    f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(map(format_spec, dropped))}"
                )
            if added:
                add_clauses = (
                    f"{format_spec(part)} LOCATION {sql_string_literal(f'{root}/{folder}')}"
                    for part, folder in added.items()
                )
                self.spark.sql(
                    f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(add_clauses)}"
                )


class RoutedLoad(dict[str, StagedLoad]):
    """The staged loads produced by a single write, keyed by outcome."""

    def publish(self) -> None:
        """Publish all loads, with the 'stored' one last so that once it is visible, all the others are too."""
        for outcome in sorted(self, key=STORED.__eq__):
            self[outcome].publish()


def stage_routed(
    df: DataFrame, tables: Mapping[str, Table], step: Step | None = None
) -> RoutedLoad:
    """Stage `df` into several existing Parquet tables in a single pass, routing each row by its `outcome`.

    All rows are written once, partitioned by outcome, under the partitioned 'stored' table. The directories of the
    other outcomes are then moved to their own tables, which must be unpartitioned and on the same file system.
    """
    step, main_table = step or Step(uuid.uuid4().hex), tables[STORED]
    routed_load = RoutedLoad(
        {outcome: table._new_load(step, outcome) for outcome, table in tables.items()}
    )
    write_folder = routed_load[STORED].folder.rpartition("/")[0]
    partition_columns = [OUTCOME_COLUMN, main_table.partition_by]
    columns = {
        column.name: column for table in tables.values() for column in table.schema
    }
    routed_df = df.withColumn(
        main_table.partition_by, when(col(OUTCOME_COLUMN) == STORED, main_table.key)
    )
    routed_df = routed_df.to(
        StructType(list(columns.values())).add(OUTCOME_COLUMN, "string")
    ).hint("rebalance", *partition_columns)
    routed_df.sortWithinPartitions(
        *partition_columns, *main_table._sort_by
    ).write.partitionBy(*partition_columns).parquet(f"{main_table.path}/{write_folder}")
    for name in main_table._folder.names_in(write_folder):
        if (staged := routed_load[name.partition("=")[2]]) is not routed_load[STORED]:
            main_table._folder.move(
                f"{write_folder}/{name}/{main_table.partition_by}={_NULL_PARTITION}",
                staged.table._folder,
                staged.folder,
            )
    return routed_load


def _load_folder_name(load_name: str) -> str:
    return f"{LOAD_COLUMN}={quote(load_name, safe='')}"


def _commit_marker_path(load_name: str) -> str:
    return f"loads/{_load_folder_name(load_name)}.json"


def _within(
    candidates: Iterable[_Partition], partitions: Partitions | None
) -> set[_Partition]:
    if partitions is None:
        return set(candidates)
    values = {_NULL_PARTITION if value is None else str(value) for value in partitions}
    return {part for part in candidates if part.value in values}
