from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from mastwatch.llm import caps
from mastwatch.llm.caps import ProductCodes, find_near_duplicate_vectors
from mastwatch.llm.neighbours import Quantised, nearest_neighbours
from mastwatch.llm.queries import vector_components
from mastwatch.llm.vectors import normalise_rows
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import INF, NAN, make_df, collect_sorted_rows

DDL = "vec_id long, embedding array<float>, label int"
INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [1.0, -INF]]


@pytest.fixture
def random():
    return np.random.default_rng(5)


def test_int8_inner_product_bounds_are_valid_and_tight(random):
    left, right = (
        random.normal(size=(60, 48)) * 10.0 ** random.integers(-20, 20, (60, 1))
        for _ in range(2)
    )
    ((_, lower, upper),) = Quantised.of(left).tiles(Quantised.of(right))
    assert (lower <= left @ right.T).all() and (left @ right.T <= upper).all()
    assert (
        upper - lower
        < 0.05 * np.outer(*(np.linalg.norm(matrix, axis=1) for matrix in (left, right)))
    ).all()


@pytest.mark.parametrize("block_values", [2**19, 2**15, 2**12])
def test_nearest_neighbours_match_brute_force_with_ties_and_varying_norms(
    spark, random, block_values
):
    vectors = (
        random.normal(size=(2600, 16)) * random.uniform(0.5, 2, (2600, 1))
    ).astype(np.float32)
    vectors[100:900] = 2 * vectors[100]
    df = make_df(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
        DDL,
    )
    result = nearest_neighbours(
        df.where("vec_id % 20 = 0"), df, block_values=block_values
    )
    expected = []
    for query_id in range(0, 2600, 20):
        scores = np.cumsum(vectors.astype(float) * vectors[query_id], axis=1)[:, -1]
        top_k = [
            candidate_id
            for candidate_id in np.argsort(-scores, kind="stable").tolist()
            if candidate_id != query_id
        ][:20]
        expected += [
            (query_id, rank, candidate_id, scores[candidate_id])
            for rank, candidate_id in enumerate(top_k, 1)
        ]
    assert collect_sorted_rows(result) == expected


def test_nearest_neighbours_handles_edge_cases_and_empty_input(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [2.0, 1.0]),
        (1, [5.0, 0.0]),
        (2, [-1.0, 0.0]),
        (3, [1.0]),
        (None, [9.0, 9.0]),
    ]
    df = with_conflicting_columns(
        make_df(
            spark,
            [*rows, *enumerate(INVALID_VECTORS, 10)],
            "vec_id long, embedding array<float>",
        )
    )
    assert collect_sorted_rows(
        nearest_neighbours(df.where("vec_id NOT IN (1, 2)"), df)
    ) == [(0, 1, 1, 2.0), (0, 2, 2, -1.0)]
    assert (
        nearest_neighbours(df.limit(0), df).collect()
        == nearest_neighbours(df, df.limit(0)).collect()
        == []
    )


def test_list_decoding_returns_exactly_the_filters_above_threshold(random):
    inner_products = random.normal(size=(3, 20, 6))
    expected = [
        (vector_index, filter_id)
        for vector_index in range(20)
        for filter_id, codewords in enumerate(product(range(6), repeat=3))
        if inner_products[range(3), vector_index, codewords].sum() >= 2.5
    ]
    assert list(zip(*ProductCodes(3, 6, 2.5, 1, 0).decode(inner_products))) == expected


@pytest.mark.parametrize(
    "vectors, dimension", [(100, 64), (10**6, 64), (10**9, 300), (1000, 8)]
)
def test_pairs_at_similarity_threshold_share_a_filter_across_dataset_sizes(
    random, vectors, dimension
):
    left, noise = (
        normalise_rows(random.normal(size=(1000, dimension))) for _ in range(2)
    )
    right = 0.93 * left + np.sqrt(1 - 0.93**2) * normalise_rows(
        noise - (noise * left).sum(axis=1, keepdims=True) * left
    )
    codes = ProductCodes.design(vectors, 0.93, 0.995)
    filter_ids = [
        codes.filters(pa.array(matrix.tolist())).to_pylist() for matrix in (left, right)
    ]
    assert np.mean([bool(set(a) & set(b)) for a, b in zip(*filter_ids)]) > 0.98
    assert np.mean(list(map(len, filter_ids[0]))) < 100


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_link_counts_and_components_match_brute_force(spark, random, block_rows):
    centres = random.normal(size=(60, 32))[np.minimum(random.integers(0, 90, 300), 59)]
    vectors = (centres + random.normal(0, 0.25, (300, 32))).astype(np.float32)
    vectors[280:] = vectors[:4].repeat(5, axis=0)
    labels = random.integers(0, 2, 300)
    unit_vectors = normalise_rows(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = reference_connected_components(
        range(300), lambda a, b: adjacency[a, b]
    )
    df = make_df(spark, zip(range(300), vectors.tolist(), labels.tolist()), DDL)
    result = find_near_duplicate_vectors(
        df, within="label", recall=1 - 1e-9, block_rows=block_rows
    )
    assert collect_sorted_rows(result, "vec_id", "n_links", "component_id", "kept") == [
        (
            vec_id,
            adjacency[vec_id].sum() - 1,
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in range(300)
    ]


def test_vector_components_finds_near_duplicates_and_skips_dense_cluster_comparisons(
    spark, random, tmp_path, monkeypatch
):
    vectors = random.normal(size=(6000, 64))
    vectors[:3000] = vectors[0] + random.normal(0, 0.05, (3000, 64))
    vectors[3000:3020] = vectors[0] + random.normal(0, 0.35, (20, 64))
    vectors[4000:5000] = vectors[5000:] + random.normal(0, 0.33, (1000, 64))
    vectors[10:30] = vectors[5]
    vectors = vectors.astype(np.float32)
    make_df(spark, zip(range(6000), vectors.tolist(), [0] * 6000), DDL).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    original_for_each_group = caps.for_each_group
    captured_dfs = []
    monkeypatch.setattr(
        caps,
        "for_each_group",
        lambda *args: captured_dfs.append(args[0]) or original_for_each_group(*args),
    )
    result = vector_components(spark, str(tmp_path)).orderBy("vec_id").toPandas()

    unit_vectors = normalise_rows(vectors.astype(float))
    expected_links = (unit_vectors @ unit_vectors.T >= 0.93).sum(axis=1) - 1
    assert (result.n_links <= expected_links).all() and result.n_links[
        4000:
    ].sum() >= 0.99 * expected_links[4000:].sum() > 1000
    assert (result.n_links[:3000] >= 2999).all() and set(
        result.component_id[:3000]
    ) == {0}
    assert result.n_links[3000:3020].sum() >= 0.95 * expected_links[3000:3020].sum()
    assert (
        captured_dfs[0]
        .where("node < 3000")
        .groupBy("node", "filter")
        .count()
        .groupBy()
        .avg("count")
        .first()[0]
        < 1.1
    )


def test_vector_dedup_handles_edge_cases_and_empty_input(spark):
    rows = [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (None, [3.0, 0.0], 0),
        (2, [1.0, 0.0], None),
        (3, [1.0, 0.0], None),
        (4, [1.0], 0),
    ]
    df = with_conflicting_columns(
        make_df(
            spark,
            [
                *rows,
                *((10 + n, vector, 0) for n, vector in enumerate(INVALID_VECTORS * 2)),
            ],
            DDL,
        )
    )
    result = find_near_duplicate_vectors(df, within="label").checkpoint()
    assert_conflicting_columns_preserved(result, "component_id")
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (2, 3, 4, *range(10, 22))]
    assert collect_sorted_rows(result, "vec_id", "n_links", "component_id", "kept") == [
        *[(1, 2, 1, True)] * 2,
        *singletons,
        (None, 2, 1, False),
    ]
    assert find_near_duplicate_vectors(df.limit(0)).collect() == []
