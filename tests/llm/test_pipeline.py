import os
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    random_words,
    load_sample_rows,
    with_conflicting_columns,
    words_of,
)
from tests.llm.test_packing import reference_token_ids
from tests.llm.test_substrings import reference_substring_dedup
from tests.support import data_dir, make_df, collect_sorted_rows

DDL = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    """Run the pipeline as a script, from a directory where the executors can't import the package."""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    env["PYSPARK_SUBMIT_ARGS"] = (
        "--master local[2] --conf spark.sql.shuffle.partitions=4 pyspark-shell"
    )
    command = [
        sys.executable,
        corpus_pipeline.__file__,
        data_dir("sf0.01"),
        str(tmp_path / "out"),
    ]
    process = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=1500
    )
    assert process.returncode == 0, process.stderr[-2000:]
    filtered, deduped, substring_deduped, mixed, packed = (
        spark.read.parquet(str(Path(tmp_path, "out", name))).collect()
        for name, _ in corpus_pipeline.STAGES
    )
    retained_ids = {row.doc_id for row in filtered}
    assert all(
        (label["doc_id"] in retained_ids) == label["quality"]
        for label in load_sample_rows("labels")
    )
    assert set(deduped) < set(filtered) and len({row.text for row in deduped}) == len(
        deduped
    )
    expected = dict(
        zip(
            (row.doc_id for row in deduped),
            reference_substring_dedup([row.text for row in deduped], 35),
        )
    )
    assert {row.doc_id: words_of(row.text) for row in substring_deduped} == {
        doc_id: words for doc_id, words in expected.items() if words
    }
    assert all(row.n_chars == len(row.text) for row in substring_deduped)
    assert set(mixed) < set(substring_deduped) and 1 < max(Counter(mixed).values()) <= 3
    assert sum(len(words_of(row.text)) for row in mixed) == pytest.approx(
        sum(map(len, expected.values())), rel=0.01
    )
    assert sum(row.length for row in packed) == sum(
        map(len, reference_token_ids(row.text for row in mixed))
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_conflicting_columns_and_empty_input(
    spark, name, stage
):
    quality_ids = {
        label["doc_id"] for label in load_sample_rows("labels") if label["quality"]
    }
    text = next(
        doc["text"]
        for doc in load_sample_rows("documents")
        if doc["doc_id"] in quality_ids and doc["n_chars"] > 500
    )
    rows = [
        (doc_id, edge_case, None, None, None)
        for doc_id, edge_case in enumerate(EDGE_CASE_TEXTS[:-1])
    ]
    docs = with_conflicting_columns(
        make_df(
            spark,
            [
                *rows,
                *[(50, text, "en", "a", len(text))] * 2,
                (None, "no id", "en", "b", 5),
            ],
            DDL,
        )
    )
    result = stage(spark, docs, data_dir("sf0.01")).checkpoint()
    assert stage(spark, docs.limit(0), data_dir("sf0.01")).collect() == []
    if name == "packing":
        assert result.filter("start = 0").count() == docs.count()
        return
    assert result.dtypes == docs.dtypes and set(
        collect_sorted_rows(result, *CONFLICTING_COLUMNS)
    ) == {("theirs",) * len(CONFLICTING_COLUMNS)}
    counts = Counter(doc_id for doc_id, in collect_sorted_rows(result, "doc_id"))
    assert (counts[0], counts[50]) == {
        "quality": (0, 2),
        "near_duplicates": (1, 1),
        "substring_dedup": (1, 0),
        "mixing": (0, 2),
    }[name]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_minimal_schema_and_very_long_texts(spark, name, stage):
    quality_ids = {
        label["doc_id"] for label in load_sample_rows("labels") if label["quality"]
    }
    text = next(
        doc["text"]
        for doc in load_sample_rows("documents")
        if doc["doc_id"] in quality_ids and doc["n_chars"] > 500
    )
    long_doc_words = random_words(150_000, 1, 10**6)
    rows = [
        (1, " ".join(long_doc_words + long_doc_words[:40]), "a"),
        (2, text, "a"),
        (3, EDGE_CASE_TEXTS[-1], "a"),
    ]
    docs = make_df(spark, rows, "doc_id long, text string, source string")
    result = stage(spark, docs, data_dir("sf0.01"))
    if name == "packing":
        assert sum(length for length, in collect_sorted_rows(result, "length")) == sum(
            map(len, reference_token_ids(row[1] for row in rows))
        )
        return
    words_by_id = {
        doc_id: words_of(text) for doc_id, text, _ in collect_sorted_rows(result)
    }
    assert result.dtypes == docs.dtypes and 2 in words_by_id
    assert name == "quality" or words_by_id[1] == (
        long_doc_words[40:]
        if name == "substring_dedup"
        else long_doc_words + long_doc_words[:40]
    )
