import random

import numpy as np
import pyarrow as pa
import pytest

from mastwatch.llm.jaccard import PartEnum, drop_near_duplicates, near_duplicates
from mastwatch.llm.verification import JaccardVerifier
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    reference_connected_components,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import make_df, collect_sorted_rows


def shingles(text, width=5):
    words = [word.encode().lower() for word in words_of(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    } - {()}


def apply_random_edits(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = random_words(
            rng.randint(0, 2), rng.randrange(10**9)
        )
    return " ".join(words)


def make_near_duplicate_texts():
    """Return clusters with similarities around the threshold, chains of similar texts, and texts sharing a passage."""
    rng, texts = random.Random(3), []
    for size in (6, 8, 9, 12, 20, 45, 60, 150, 400):
        base_words = random_words(size, size)
        texts += [
            apply_random_edits(base_words, rng.randint(0, 1 + size // 50), rng)
            for _ in range(8)
        ]
        texts += [
            " ".join(base_words[: size - n_trimmed])
            for n_trimmed in range(0, size // 2, 1 + size // 9)
        ]
    texts += [
        apply_random_edits(random_words(150, 1), rng.randint(1, 4), rng)
        for _ in range(70)
    ]
    texts += [
        " ".join(random_words(80, 2) + random_words(rng.randint(5, 40), seed))
        for seed in range(100, 130)
    ]
    return texts + [
        " ".join(random_words(30_000, 4)),
        " ".join(random_words(25_000, 4)),
        "a " * 500,
        "A " * 6,
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize(
    "scheme",
    [PartEnum(block_rows=6), PartEnum(width=2, percent=65, parts=4, tolerance=2)],
    ids=str,
)
def test_components_match_all_pairs_reference(spark, scheme):
    texts = make_near_duplicate_texts()
    shingle_sets = [shingles(text, scheme.width) for text in texts]
    expected_components = reference_connected_components(
        shingle_sets, lambda a, b: a and 100 * len(a & b) >= scheme.percent * len(a | b)
    )
    result_df = near_duplicates(documents(spark, texts), scheme)
    assert collect_sorted_rows(
        result_df, "doc_id", "n_shingles", "component_id"
    ) == list(zip(range(len(texts)), map(len, shingle_sets), expected_components))


def make_templated_texts(count, edits=(4,)):
    rng, texts = random.Random(count), []
    for doc_id in range(count):
        words = random_words(200, 5, 10**6)
        for position in rng.sample(range(200), rng.choice(edits)):
            words[position] = f"own{doc_id}_{position}"
        texts.append(" ".join(words))
    return texts


def reference_template_components(texts):
    """Return the expected (doc_id, component_id) pairs for templated texts.

    The texts share only template shingles, so one matrix product gives all intersection sizes.
    """
    shingle_sets = list(map(shingles, texts))
    template_shingles = shingles(" ".join(random_words(200, 5, 10**6)))
    membership = np.array(
        [
            [shingle in shingle_set for shingle in template_shingles]
            for shingle_set in shingle_sets
        ],
        np.float32,
    )
    left, right = np.nonzero(
        180 * (membership @ membership.T) >= 80 * 2 * len(template_shingles)
    )
    component_ids = np.arange(len(texts))
    while (component_ids[left] != component_ids[right]).any():
        np.minimum.at(component_ids, left, component_ids[right])
    return list(enumerate(component_ids.tolist()))


def test_templated_pages_are_compared_once_and_unmatchable_pages_are_pruned(
    spark, monkeypatch
):
    original_links = JaccardVerifier._links
    input_counts = []
    monkeypatch.setattr(
        JaccardVerifier,
        "_links",
        lambda *args: input_counts.append(args[1].count()) or original_links(*args),
    )
    texts = make_templated_texts(3000, edits=(4, 7))
    result_df = near_duplicates(documents(spark, texts), PartEnum(block_rows=100))
    assert collect_sorted_rows(
        result_df, "doc_id", "component_id"
    ) == reference_template_components(texts)
    # About 1,500 pages are match candidates. They fill three blocks in one merged pool rather than a dozen groups.
    assert 0 < input_counts[1] < 3 * 1700


@pytest.mark.parametrize("size", [4, 8, 12, 36, 100, 228, 1000])
def test_sets_exactly_at_the_threshold_share_a_signature(size):
    scheme = PartEnum(width=1)
    for seed in range(60):
        words = [f"w{seed}_{i}" for i in range(size + size // 4)]
        shingle_sets = (
            scheme.shingle_sets(pa.array([" ".join(doc_words)]))
            for doc_words in (words, words[:size])
        )
        assert len(
            np.intersect1d(
                *(
                    np.hstack(list(scheme.signatures(*shingle_set)))[0]
                    for shingle_set in shingle_sets
                )
            )
        )


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    base_text = " ".join(random_words(60, 1))
    other_text = " ".join(random_words(60, 2))
    rows = [
        (None, base_text),
        (7, base_text.upper()),
        (7, base_text.upper()),
        (9, f"{base_text} more"),
        (7, other_text),
        (None, "alone"),
        (3, None),
    ]
    docs = with_conflicting_columns(make_df(spark, rows, "doc_id long, text string"))
    result_df = near_duplicates(docs).checkpoint()
    assert_conflicting_columns_preserved(result_df, "component_id")
    assert collect_sorted_rows(
        result_df, "doc_id", "n_shingles", "component_id", "is_first"
    ) == [
        (3, 0, 3, True),
        *[(7, 56, 7, True)] * 3,
        (9, 57, 7, False),
        (None, 1, None, True),
        (None, 56, 7, False),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert (
        set(collect_sorted_rows(deduplicated_df, "doc_id", "text"))
        == {rows[1], *rows[4:]}
        and deduplicated_df.count() == 4
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).collect() == []
