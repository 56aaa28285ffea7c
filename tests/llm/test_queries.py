"""Tests for the named queries, run against the sample tables."""

import html
import os
import re
import subprocess
import sys
import zlib
from collections import Counter
from itertools import cycle
from pathlib import Path

import duckdb
import numpy as np
import pytest

from mastwatch.llm import queries
from mastwatch.llm.settings import BLOCKED_HOSTS
from mastwatch.plans.index import load_query_sql
from tests.llm.samples import load_sample_rows, words_of
from tests.llm.test_packing import reference_token_ids
from tests.support import assert_same_rows, data_dir, collect_sorted_rows

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from mastwatch.llm import queries
from mastwatch.llm.periodic import collapse_runs
from mastwatch.session import build_session

spark = build_session("local[2]", {"spark.sql.shuffle.partitions": "2"})
for name in sys.argv[3:]:
    assert getattr(queries, name)(spark, sys.argv[2]).collect(), name
assert collapse_runs(queries.read_table(spark, sys.argv[2], "documents")).collect()
"""


@pytest.mark.parametrize(
    "query",
    [
        queries.shingle_components,
        queries.repeated_passages,
        queries.vector_search,
        queries.top_scores,
    ],
)
def test_queries_match_reference_sql(spark, query):
    input_dir = data_dir("sf0.01")
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'"
            )
        assert_same_rows(
            query(spark, input_dir),
            connection.sql(load_query_sql(query)).to_arrow_table(),
        )


@pytest.mark.parametrize(
    "query, label, verdict, least",
    [
        (queries.quality_scores, "quality", "predicted", 0.99),
        (queries.toxicity_scores, "toxic", "toxic", 0.95),
    ],
)
def test_classifiers_are_accurate_on_held_out_labels(
    spark, query, label, verdict, least
):
    predictions = {row.doc_id: row for row in query(spark, data_dir("sf0.1")).collect()}
    assert len(predictions) == len(load_sample_rows("documents", "sf0.1"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    held_out = [
        row
        for row in load_sample_rows("labels", "sf0.1")
        if predictions[row["doc_id"]].held_out
    ]
    assert (
        np.mean([predictions[row["doc_id"]][verdict] == row[label] for row in held_out])
        >= least
    )
    assert (
        np.mean([predictions[row["doc_id"]][verdict] for row in held_out if row[label]])
        >= 0.9
    )
    assert (
        np.mean(
            [predictions[row["doc_id"]][verdict] for row in held_out if not row[label]]
        )
        <= 0.02
    )
    for score_col in (
        name
        for name in next(iter(predictions.values())).asDict()
        if name.endswith("score")
    ):
        assert np.ptp([predictions[row["doc_id"]][score_col] for row in held_out]) > 0.9


def test_packed_chunk_checksums_match_reference_token_ids(spark):
    docs = load_sample_rows("documents")
    chunks = queries.packed_sequences(spark, data_dir("sf0.01")).collect()
    token_ids = dict(
        zip(
            (doc["doc_id"] for doc in docs),
            reference_token_ids(doc["text"] for doc in docs),
        )
    )
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(token_ids[chunk.doc_id][chunk.start :][: chunk.length], "<u4")
        )
    total_tokens = sum(chunk.length for chunk in chunks)
    assert total_tokens == sum(map(len, token_ids.values()))
    assert (
        4096 * (len({chunk.sequence_id for chunk in chunks}) - 12)
        < 1.002 * total_tokens
    )


def reference_mixing_targets(docs):
    """Return each source's target word count, bisecting on the weight scale until the capped targets sum to the corpus size."""
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(words_of(doc["text"]))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((1, 2, 3))
        )
    )
    low, high = 0, sizes.total()
    for _ in range(80):
        scale = (low + high) / 2
        targets = {
            source: min(scale * weight, 3 * sizes[source])
            for source, weight in weights.items()
        }
        low, high = (
            (scale, high) if sum(targets.values()) < sizes.total() else (low, scale)
        )
    return targets


def test_source_mix_meets_per_source_targets(spark):
    mixed = queries.source_mix(spark, data_dir("sf0.01")).collect()
    sampled_words = Counter()
    assert {row.doc_id: row.size for row in mixed} == {
        doc["doc_id"]: len(words_of(doc["text"]))
        for doc in load_sample_rows("documents")
    }
    for row in mixed:
        assert row.taken <= 3 * row.size
        sampled_words[row.source, row.target] += row.taken
    assert dict(sampled_words.keys()) == pytest.approx(
        reference_mixing_targets(load_sample_rows("documents"))
    )
    assert sum(target for _, target in sampled_words) == pytest.approx(
        sum(row.size for row in mixed)
    )
    assert all(
        word_count == pytest.approx(target, rel=0.01)
        for (_, target), word_count in sampled_words.items()
    )


def test_page_texts_extracts_article_content(spark):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = [
        (page["page_id"], text := extract_article(page["html"]), len(text))
        for page in load_sample_rows("pages")
    ]
    assert collect_sorted_rows(
        queries.page_texts(spark, data_dir("sf0.01")), "page_id", "text", "n_chars"
    ) == sorted(expected)


def test_unmatched_urls_are_blocked_only_by_blocklist_without_external_links(spark):
    classified = queries.url_verdicts(spark, data_dir("sf0.01")).collect()
    assert len(classified) == len(load_sample_rows("pages"))
    unmatched = [row for row in classified if row.rule is None]
    assert {row.verdict for row in unmatched} == {"allow", "block"}
    blocked_suffixes = tuple(f".{host}" for host in BLOCKED_HOSTS)
    assert all(
        (row.verdict == "block") == f".{row.host}".endswith(blocked_suffixes)
        for row in unmatched
    )


def test_sample_vectors_have_no_near_duplicates(spark):
    rows = load_sample_rows("embeddings")
    vectors = np.array([row["embedding"] for row in rows])
    assert np.triu(vectors @ vectors.T, 1).max() < 0.9
    assert collect_sorted_rows(
        queries.vector_components(spark, data_dir("sf0.01"))
    ) == sorted((row["vec_id"], 0, row["vec_id"], True) for row in rows)


def test_udfs_run_when_executors_cannot_import_package(tmp_path):
    query_names = [
        "packed_sequences",
        "toxicity_scores",
        "page_texts",
        "vector_search",
        "vector_components",
    ]
    query_names += ["token_alignment", "top_scores"]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [
        sys.executable,
        "-c",
        SCRIPT,
        str(Path(queries.__file__).parents[2]),
        data_dir("sf0.001"),
        *query_names,
    ]
    process = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=900
    )
    assert process.returncode == 0, process.stderr[-2000:]
