"""Jobs that load export files and JSON documents into the readings store."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from mastwatch.operators.cleaning import clean
from mastwatch.operators.documents import parsing_documents
from mastwatch.operators.monitoring import top_cells
from mastwatch.operators.payloads import (
    parse_files_with_metadata,
    parse_files,
    deduplicate_files,
)
from mastwatch.session import cached
from mastwatch.sources.catalog import SCHEMAS
from mastwatch.sources.store import ReadingStore
from mastwatch.sources.table import OUTCOME_COLUMN, Step, Table


def load_files(
    files_df: DataFrame, store: ReadingStore, load_id: Step | None = None
) -> None:
    """Parse, clean and append export files. Undecodable files are quarantined in the `undecodable_files` table."""
    undecodable_table = store.beside("undecodable_files").create(
        f"{SCHEMAS['kpi_files']}, reason string"
    )
    is_undecodable = isnotnull("file.error")
    cleaned_df = clean(
        parse_files_with_metadata(files_df).filter(isnull("file") | is_undecodable)
    ).withColumns(
        {
            OUTCOME_COLUMN: when(is_undecodable, "undecodable"),
            "reason": col("file.error"),
            "body": col("file.body"),
        }
    )
    store.load(cleaned_df, load_id, undecodable=undecodable_table)


def load_and_rank_cells(
    files_df: DataFrame, store_path: str, n: int = 5, load_id: Step | None = None
) -> DataFrame:
    """Load raw export files, then return the top `n` cells across all stored readings, as in the bar panel."""
    store = ReadingStore(files_df.sparkSession, store_path)
    load_files(files_df, store, load_id)
    return top_cells(store.readings.read(), n)


def upsert_files(files_df: DataFrame, store: ReadingStore) -> None:
    """Upsert export files into the store, so that resent and corrected readings replace older versions."""
    with cached(parse_files(files_df)) as parsed_df:
        store.merge(clean(parsed_df))


def backfill(
    archived_files_df: DataFrame, store: ReadingStore, start_date: date, end_date: date
) -> None:
    """Rebuild the days from `start_date` to `end_date` from the archive, deduplicating files by content."""
    store.rebuild_days(
        clean(
            parse_files(deduplicate_files(archived_files_df), (start_date, end_date))
        ),
        start_date,
        end_date,
    )


def rejected_documents(store: ReadingStore) -> Table:
    """Return the quarantine table where `index_documents` writes rejected documents and their rejection reason."""
    return store.beside("rejected_documents").create(
        f"{SCHEMAS['kpi_documents']}, reason string"
    )


def index_documents(
    documents_df: DataFrame, store: ReadingStore, load_id: Step | None = None
) -> Table:
    """Append JSON documents, quarantining those with invalid JSON, dates or locations. Returns the quarantine table."""
    rejected_table = rejected_documents(store)
    with parsing_documents(documents_df) as validated_df:
        store.load(
            validated_df.withColumn(
                OUTCOME_COLUMN, when(isnotnull("reason"), "refused")
            ),
            load_id,
            refused=rejected_table,
        )
    return rejected_table
