"""Synthetic documents and vectors for the tests, and reference implementations to compare results against."""

import random
import re
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import data_dir, make_df

# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMNS = "key owner id size count group score node row slots copies component_id n_words host rule pos".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "one",
    "ONE",
    "naïve café \x00 \U0001f600",
    "x" * 70_000,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(count: int, seed: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(chr(97 + int(digit)) for digit in str(rng.randrange(vocab_size)))
        for _ in range(count)
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, enumerate(texts), "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(result: DataFrame, *overwritten: str) -> None:
    assert len(set(result.columns)) == len(result.columns)
    assert set(
        map(
            tuple,
            result.select(
                [name for name in CONFLICTING_COLUMNS if name not in overwritten]
            ).collect(),
        )
    ) == {("theirs",) * (len(CONFLICTING_COLUMNS) - len(overwritten))}


def load_sample_rows(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(Path(data_dir(scale)) / f"{name}.parquet").to_pylist()


def reference_connected_components(
    items: Sequence, has_edge: Callable[[object, object], bool]
) -> list[int]:
    """Label each item with the lowest index in its connected component."""
    labels = list(range(len(items)))
    for i in range(len(items)):
        for j in range(i):
            if labels[i] != labels[j] and has_edge(items[i], items[j]):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels


def reference_periodic_runs(
    words: list[str], min_length: int = 12
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each maximal periodic run of at least `min_length` words and two periods.

    Each run is reported only with its smallest period.
    """
    token_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = []
    for lag in range(1, len(words) // 2 + 1):
        bounds = np.flatnonzero(
            np.diff(token_ids[lag:] == token_ids[:-lag], prepend=False, append=False)
        ).reshape(-1, 2)
        for start, end in bounds[
            bounds[:, 1] - bounds[:, 0] + lag >= max(min_length, 2 * lag)
        ].tolist():
            span = words[start : end + lag]
            if not any(
                span[period:] == span[:-period]
                for period in range(1, lag)
                if lag % period == 0
            ):
                runs.append((start, len(span), lag))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def remove_repeats(words: list[str], runs: Iterable[tuple[int, int, int]]) -> list[str]:
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return [word for index, word in enumerate(words) if index not in dropped_indices]
