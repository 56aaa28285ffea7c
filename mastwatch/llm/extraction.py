"""Main-text extraction from web pages: score DOM nodes with boosted trees and keep the highest-scoring subtree."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, xxhash64

from mastwatch.llm.boosting import BoostedTrees, GradientBoosting
from mastwatch.llm.dom import DomForest
from mastwatch.llm.layouts import SyntheticPage
from mastwatch.llm.words import slices

_SLICE_BYTES = 2**19


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int = 2000, first: int = 0
) -> DataFrame:
    """Generate labelled pages in a variety of layouts, with columns `html` and `main_text`."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [SyntheticPage(page_id) for page_id in batch["id"].to_pylist()]
            yield pa.record_batch(
                {
                    "html": [page.html for page in pages],
                    "main_text": [page.main_text for page in pages],
                }
            )

    return spark.range(first, first + num_pages).mapInArrow(
        generate_batches, "html string, main_text string"
    )


def fit_extractor(
    labelled_df: DataFrame,
    max_nodes: int = 150_000,
    boosting: GradientBoosting = GradientBoosting(),
) -> BoostedTrees:
    """Train a main-text node classifier on pages with `html` and `main_text` (one expected text block per line).

    Training uses at most `max_nodes` nodes, sampled by hash. Nulls are treated as empty strings, and at least one
    page must contain text.
    """

    def featurise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices(batch["html"], _SLICE_BYTES):
                forest = DomForest(_decode_utf8(batch["html"][chunk]))
                expected_blocks = [
                    set(text.split("\n")) - {""}
                    for text in _decode_utf8(batch["main_text"][chunk])
                ]
                page_indices = (
                    np.searchsorted(forest.roots, np.arange(len(forest.text)), "right")
                    - 1
                )
                labels = _any_in_subtree(
                    forest,
                    [
                        text in expected_blocks[page_idx]
                        for text, page_idx in zip(forest.text, page_indices)
                    ],
                )
                non_empty_nodes = np.flatnonzero(
                    _any_in_subtree(forest, list(map(bool, forest.text)))
                )
                features = [row.tobytes() for row in forest.features()[non_empty_nodes]]
                yield pa.record_batch(
                    {
                        "features": pa.array(features, pa.binary()),
                        "label": labels[non_empty_nodes],
                    }
                )

    nodes_df = labelled_df.select("html", "main_text").mapInArrow(
        featurise_batches, "features binary, label boolean"
    )
    sort_keys = [xxhash64("features", "label"), "label"]
    sample = nodes_df.orderBy(*sort_keys).limit(max_nodes).toArrow()
    if not len(sample):
        raise ValueError("No labelled page has any text.")
    feature_matrix = np.frombuffer(
        b"".join(sample["features"].to_pylist()), np.float32
    ).reshape(len(sample), -1)
    return boosting.fit(feature_matrix, sample["label"].to_numpy().astype(float))


def extract_text(
    pages_df: DataFrame,
    model: BoostedTrees,
    html_column: str = "html",
    output_column: str = "text",
) -> DataFrame:
    """Add or replace `output_column` with each page's main text blocks in order, one per line. Does not shuffle.

    Character references are decoded, and whitespace within a block, including `<br>`, collapses to a single space.
    Hidden text and inline boilerplate are removed without splitting the block. Unclosed and stray tags are
    tolerated, with no limit on nesting depth or page length. Null or empty pages, and pages without main text,
    produce an empty string. The output is deterministic, and empty input returns an empty DataFrame.
    """

    @arrow_udf("string")
    def extract_main_text(html: pa.Array) -> pa.Array:
        chunks = slices(html, _SLICE_BYTES)
        return pa.concat_arrays(
            [
                pa.array(
                    extract_main_texts(_decode_utf8(html[chunk]), model), pa.string()
                )
                for chunk in chunks
            ]
        )

    return pages_df.withColumn(
        output_column, extract_main_text(col(html_column).cast("string"))
    )


def extract_main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    if not pages:
        return []
    forest = DomForest(pages)
    blocks = forest.blocks(
        select_consistent_nodes(forest.parent, model.logits(forest.features()).tolist())
    )
    return [
        "\n".join(filter(None, blocks[root : forest.end[root]]))
        for root in forest.roots
    ]


def select_consistent_nodes(parents: list[int], logits: list[float]) -> list[bool]:
    """Return a mask of the most likely node set that includes every kept node's parent. Parents must precede children.

    A node's score is its logit plus the positive scores of its children. Confident descendants can therefore retain
    an uncertain ancestor, and a strongly negative ancestor drops uncertain descendants. Nodes scoring zero are dropped.
    """
    scores = list(logits)
    for node in reversed(range(len(parents))):
        if scores[node] > 0 and parents[node] != node:
            scores[parents[node]] += scores[node]
    keep_mask = []
    for node, parent in enumerate(parents):
        keep_mask.append(scores[node] > 0 and (parent == node or keep_mask[parent]))
    return keep_mask


def _decode_utf8(values: pa.Array) -> list[str]:
    return [
        (value or b"").decode(errors="replace")
        for value in values.cast(pa.large_binary()).to_pylist()
    ]


def _any_in_subtree(forest: DomForest, mask: list[bool]) -> np.ndarray:
    prefix_sums = np.concatenate([[0], np.cumsum(mask)])
    return prefix_sums[forest.end] > prefix_sums[:-1]
