"""Check that retrying partially completed tasks does not lose or duplicate rows."""

from pyspark import TaskContext

from mastwatch.operators.cleaning import clean
from mastwatch.operators.monitoring import top_cells
from mastwatch.operators.trends import weekly_load_change
from mastwatch.sources.store import ReadingStore
from mastwatch.sources.table import Table
from tests.odd_data import make_edge_case_readings
from tests.support import assert_same_rows, readings


def fail_first_attempt(df):
    """Return the same rows, but fail each task's first attempt halfway through its first batch."""

    def inject_failure(batches):
        for batch in batches:
            yield batch.slice(0, len(batch) // 2)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("failing on purpose")
            yield batch.slice(len(batch) // 2)

    return df.mapInArrow(inject_failure, df.schema)


def test_retried_appends_write_each_row_exactly_once(spark, tmp_path):
    cleaned_df = clean(readings(spark, make_edge_case_readings()))
    table = Table(spark, str(tmp_path / "table"))
    store = ReadingStore(spark, str(tmp_path / "store"))
    table.append(fail_first_attempt(cleaned_df))
    store.append(fail_first_attempt(cleaned_df))
    assert_same_rows(table.read(), cleaned_df)
    assert_same_rows(
        store.readings.read().select("row_id"), cleaned_df.select("row_id")
    )


def test_hot_key_splitting_is_deterministic_under_retries(spark, as_if_huge):
    df = readings(spark, make_edge_case_readings()).select(
        "date_text", "cell_name", "prb_load_dl"
    )
    assert_same_rows(top_cells(fail_first_attempt(df), 3), top_cells(df, 3))
    assert_same_rows(weekly_load_change(fail_first_attempt(df)), weekly_load_change(df))
