"""Compare the bit-sliced top-k search with a brute-force sort of all inner products, using arbitrary-precision integers."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from mastwatch.llm.bitslices import SlicedIndex
from mastwatch.llm.topk import exact_top_k
from tests.llm.samples import with_conflicting_columns
from tests.support import INF, NAN, make_df, explain_plan, collect_sorted_rows

DDL = "vec_id long, embedding array<double>"


def reference_top_k(queries, candidates, k):
    """Return the top `k` candidates per query by brute force. Both inputs hold (id, integer vector) pairs."""
    rows = []
    for query_id, weights in queries:
        scored = [
            (-sum(a * b for a, b in zip(weights, codes)), candidate_id)
            for candidate_id, codes in candidates
        ]
        top_k = sorted(entry for entry in scored if entry[1] != query_id)[:k]
        rows += [
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(top_k, 1)
        ]
    return sorted(rows)


def quantise_vectors(rows):
    return [
        (vec_id, [math.floor(1024 * value) for value in vector])
        for vec_id, vector in rows
    ]


@given(
    st.integers(1, 200),
    st.integers(1, 9),
    st.sampled_from([0, 1, 500, 2**29]),
    st.integers(1, 12),
    st.integers(0),
)
def test_bit_sliced_index_matches_brute_force(count, dimension, max_abs, k, seed):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(count) - 3
    codes = rng.integers(-max_abs, max_abs + 1, (count, dimension))
    query_indices, candidate_ids, scores = SlicedIndex.of(ids, codes).top(
        codes[:5], ids[:5], k
    )
    rows = list(zip(ids.tolist(), codes.tolist()))
    assert sorted(
        zip(ids[query_indices].tolist(), candidate_ids.tolist(), scores.tolist())
    ) == sorted(
        (query_id, candidate_id, score)
        for query_id, _, candidate_id, score in reference_top_k(rows[:5], rows, k)
    )


@pytest.mark.parametrize("block_values", [2**21, 64 * 25])
def test_handles_heavily_duplicated_vector(spark, block_values):
    vectors = np.random.default_rng(1).normal(0, 0.2, (600, 20))
    vectors[::3] = 3 * vectors[0]
    rows = list(enumerate(vectors.tolist()))
    df = with_conflicting_columns(make_df(spark, rows, DDL))
    result = exact_top_k(df.filter("vec_id % 10 = 0"), df, block_values=block_values)
    assert collect_sorted_rows(result) == reference_top_k(
        quantise_vectors(rows[::10]), quantise_vectors(rows), 10
    )
    assert "Join" not in explain_plan(result) and "Cartesian" not in explain_plan(
        result
    )


def test_handles_edge_case_rows(spark):
    valid = [
        (-1, [0.0, 0.0]),
        (1, []),
        (2, [1.0, -1e-9]),
        (3, [0.5]),
        (4, [1e9, 2.0]),
        (5, [0.25] * 20_000),
    ]
    invalid = [
        (6, None),
        (7, [1.0, None]),
        (8, [NAN, 1.0]),
        (9, [-INF, 1.0]),
        (None, [1.0, 1.0]),
    ]
    df = make_df(spark, [*valid, *valid, (3, [0.75]), *invalid], DDL)
    assert collect_sorted_rows(exact_top_k(df, df)) == reference_top_k(
        quantise_vectors(valid), quantise_vectors(valid), 10
    )


def test_empty_or_single_row_input_returns_no_rows(spark):
    empty_df = make_df(spark, [], DDL)
    single_row_df = make_df(spark, [(0, [1.0])], DDL)
    assert all(
        exact_top_k(*inputs).isEmpty()
        for inputs in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    )
    with pytest.raises(ValueError):
        exact_top_k(single_row_df, single_row_df, k=0)


@pytest.mark.parametrize("value", [1e9, 1e30])
def test_raises_on_integer_overflow(spark, value):
    df = make_df(spark, [(0, [value]), (1, [value])], DDL)
    with pytest.raises(PythonException, match="OverflowError"):
        exact_top_k(df, df).collect()
