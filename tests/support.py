"""Helpers for building small test inputs and comparing results."""

import itertools
import math
import os
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mastwatch.schema import EXPORT_COLUMNS, EXPORT_HEADERS
from mastwatch.sources.catalog import SCHEMAS

HEADER = ",".join(EXPORT_HEADERS)
RECEIVED_AT = datetime(2024, 8, 1, tzinfo=timezone.utc)
NAN, INF = math.nan, math.inf


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(rows: Iterable[Mapping | tuple], ddl: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Columns missing from a dict are null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, Mapping) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], ddl: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, ddl), StructType.fromDDL(ddl))


def with_ingest_metadata(rows: Iterable[Mapping], first_id: int = 1) -> list[dict]:
    """Add default `row_id` and `received_at` values to readings that lack them."""
    return [
        {"row_id": row_id, "received_at": RECEIVED_AT, **row}
        for row_id, row in zip(itertools.count(first_id), rows)
    ]


def readings(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, with_ingest_metadata(rows), SCHEMAS["cell_kpis"])


def date_text(offset: int, start: date = date(2024, 4, 1)) -> str:
    """Return the date `offset` days after `start` in the export's date format. The default `start` is a Monday."""
    return f"{start + timedelta(offset):%m-%d-%Y}"


def csv_line(**fields: object) -> str:
    return ",".join(str(fields.get(column, "")) for column in EXPORT_COLUMNS)


def export(*lines: str) -> bytes:
    return "\n".join([HEADER, *lines]).encode()


def make_deliveries(bodies: Iterable[bytes], first_id: int = 1) -> list[tuple]:
    return [
        (batch_id, f"file_{batch_id}.csv", RECEIVED_AT, body)
        for batch_id, body in zip(itertools.count(first_id), bodies)
    ]


def files(spark: SparkSession, *bodies: bytes) -> DataFrame:
    return make_df(spark, make_deliveries(bodies), SCHEMAS["kpi_files"])


def make_swiss_roll_features(rng: np.random.Generator, n_samples: int) -> np.ndarray:
    """Sample six features from a Swiss roll manifold, which no 2D linear projection can capture."""
    u, v = rng.uniform(-1, 1, (2, n_samples))
    features = np.column_stack([np.cos(2.5 * u), np.sin(2.5 * u), u, v, v**2, v + u**2])
    return features + rng.normal(0, 0.02, features.shape)


def stop(*_: object) -> None:
    """Simulate a job failure when patched in place of a step."""
    raise InterruptedError


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def write_part(
    base_dir: Path, table_name: str, rows: Iterable[Mapping | tuple]
) -> None:
    """Append a Parquet part file to the input table `table_name` in `base_dir`."""
    table_dir = base_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, SCHEMAS[table_name]),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def run_sql(sql: str, base_dir: str | Path) -> pa.Table:
    """Run a DuckDB statement with the input tables in `base_dir` registered as views."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(base_dir) / f"{table_name}.parquet"
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM read_parquet('{pattern}')"
                )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps converted to naive UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and comparing doubles with a 1e-9 tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def explain_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
            "formatted"
        )
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(
        *(
            [_normalise_value(value) for value in column.to_pylist()]
            for column in table.columns
        )
    )
    return sorted(rows, key=_sort_key)


def _sort_key(value: object) -> tuple:
    """Return a key that sorts nulls last and rounds doubles so that floating-point error doesn't affect the order."""
    if isinstance(value, tuple):
        return (0, tuple(map(_sort_key, value)))
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (0, round(value, 6))
    return (2,) if value is None else (0, value)


def _normalise_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, dict | list):
        return tuple(
            map(_normalise_value, value.values() if isinstance(value, dict) else value)
        )
    return value


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_values_equal, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
