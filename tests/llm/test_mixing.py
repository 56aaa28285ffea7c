import random
from collections import Counter
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from mastwatch.llm.flow import min_cost_max_flow
from mastwatch.llm.mixing import (
    MixConfig,
    mix_sources,
    named_weights,
    cyclic_weights,
    compute_source_targets,
)
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

DDL = "doc_id long, text string, source string"
MULTI_SOURCE_DDL = "doc_id long, text string, source array<string>"
SOURCE_SIZES_DDL = "source string, source_size long"


def reference_capped_allocation(weights, caps, budget):
    """Allocate the budget by weight, repeatedly capping over-allocated sources and redistributing the excess."""
    capped = {}
    while uncapped_weights := {
        source: weight for source, weight in weights.items() if source not in capped
    }:
        budget_per_weight = (budget - sum(capped.values())) / sum(
            uncapped_weights.values()
        )
        allocations = {
            source: budget_per_weight * weight
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: caps[source]
                for source in allocations
                if allocations[source] > caps[source]
            }
        ):
            return capped | allocations
        capped |= newly_capped
    return capped


def test_excess_over_caps_is_fully_redistributed(spark):
    weights = {"a": 1, "b": 2, "c": 3, "d": 0}
    caps = {"a": 900, "b": 50, "c": 30, "d": 70}
    targets = compute_source_targets(
        make_df(spark, caps.items(), SOURCE_SIZES_DDL),
        120,
        MixConfig(named_weights(weights), max_epochs=1),
    )
    assert dict(collect_sorted_rows(targets, "source", "target")) == pytest.approx(
        {"a": 40, "b": 50, "c": 30, "d": 0}
    )


@pytest.mark.parametrize("share", [1, 4])
def test_targets_match_reference_when_sources_span_multiple_tasks(
    spark, as_if_huge, share
):
    rng = random.Random(4)
    weight_cycle = (0.1, 2, 3.5)
    sizes = {
        source: rng.choice([0, 7, rng.randrange(5000)])
        for source in [*(f"{n:03}" for n in range(400)), None]
    }
    weights = {
        source: weight_cycle[position % 3] for position, source in enumerate(sizes)
    }
    budget = share * sum(sizes.values())
    targets = compute_source_targets(
        make_df(spark, sizes.items(), SOURCE_SIZES_DDL),
        budget,
        MixConfig(cyclic_weights(*weight_cycle)),
    )
    expected = reference_capped_allocation(
        weights, {source: 3 * size for source, size in sizes.items()}, budget
    )
    assert dict(collect_sorted_rows(targets, "source", "target")) == pytest.approx(
        expected
    )


def test_source_count_may_exceed_max_patterns(spark):
    n_sources = 120_000
    config = MixConfig(cyclic_weights(1, 2, 3))
    docs = spark.range(2 * n_sources).selectExpr(
        "id AS doc_id",
        "'one two' AS text",
        f"format_string('site%06d', id % {n_sources}) AS source",
    )
    copies_by_source = mix_sources(docs, config).groupBy("source").sum("copies")
    assert n_sources > config.max_patterns and [
        copies for _, copies in collect_sorted_rows(copies_by_source)
    ] == [1, 2, 3] * (n_sources // 3)


def test_per_component_flows_match_single_global_flow(spark):
    patterns = [
        (["a", "b"], 40),
        (["a"], 16),
        (["b", None], 24),
        (["c", "d"], 8),
        (["d"], 48),
        (["e"], 32),
    ]
    rows = enumerate(sources for sources, n_words in patterns for _ in range(n_words))
    docs = make_df(spark, [(n, "w", sources) for n, sources in rows], MULTI_SOURCE_DDL)
    mixed = mix_sources(
        docs, MixConfig(cyclic_weights(1, 2, 3), max_patterns=3)
    ).collect()
    # Source c is capped at three epochs of its 8 words, which leaves 16 words per unit of weight for the others.
    flows = min_cost_max_flow(
        patterns,
        {"a": 16, "b": 32, "c": 24, "d": 16, "e": 32, None: 48},
        epochs=3,
        steps=8,
    )
    copies_by_pattern = [
        sum(row.copies for row in mixed if row.source == sources)
        for sources, _ in patterns
    ]
    assert (
        copies_by_pattern == [sum(flow.values()) for flow in flows]
        and sum(copies_by_pattern) == 168
    )
    with pytest.raises(ValueError, match="max_patterns"):
        mix_sources(docs, MixConfig(cyclic_weights(1), max_patterns=2))


@given(
    st.lists(
        st.tuples(st.lists(st.sampled_from("abc"), unique=True), st.integers(0, 2)),
        min_size=1,
        max_size=4,
    ),
    st.fixed_dictionaries(dict.fromkeys("abc", st.integers(0, 5))),
)
def test_min_cost_max_flow_matches_brute_force(patterns, quotas):
    def compute_objective(supplies):
        return sum(supplies), -sum(
            1 + word_index // n_words
            for supply, (_, n_words) in zip(supplies, patterns)
            for word_index in range(supply)
        )

    def is_feasible(supplies):
        subsets = [
            {source for source, is_included in zip("abc", mask) if is_included}
            for mask in product((0, 1), repeat=3)
        ]
        return all(
            sum(
                supply
                for supply, (sources, _) in zip(supplies, patterns)
                if set(sources) <= subset
            )
            <= sum(map(quotas.get, subset))
            for subset in subsets
        )

    flows = min_cost_max_flow(patterns, quotas, epochs=2, steps=1)
    assert all(
        0 <= sum(flow.get(source, 0) for flow in flows) <= quotas[source]
        for source in quotas
    )
    assert all(n_words >= 0 for flow in flows for n_words in flow.values())
    candidate_supplies = product(*(range(2 * n_words + 1) for _, n_words in patterns))
    assert compute_objective([sum(flow.values()) for flow in flows]) == max(
        map(compute_objective, filter(is_feasible, candidate_supplies))
    )


def test_sampled_sizes_are_close_to_targets_regardless_of_partitioning(spark, any_size):
    rng = random.Random(1)
    sources = ["big"] * 2500 + ["Z"] * 40 + ["é"] * 400 + [None] * 400
    rows = [
        (doc_id, "w " * rng.choice([1, 5, 30, 200]), source)
        for doc_id, source in enumerate(sources)
    ]
    docs = make_df(spark, [*rows, (9000, "w " * 40_000, "big")], DDL)
    config = MixConfig(cyclic_weights(1, 2, 3))
    mixed = mix_sources(docs, config).checkpoint()
    totals = collect_sorted_rows(
        mixed.selectExpr("inline(quotas)", "size * copies AS taken")
        .groupBy("source", "source_size", "target")
        .sum("taken")
    )
    (
        (_, small_size, small_target, _),
        (_, _, big_target, _),
        (_, accented_size, accented_target, _),
        (_, _, null_source_target, _),
    ) = totals
    assert (small_target, accented_target) == (
        3 * small_size,
        3 * accented_size,
    ) and big_target == pytest.approx(2 * null_source_target)
    assert sum(target for _, _, target, _ in totals) == pytest.approx(
        sum(size for _, size, _, _ in totals)
    )
    assert all(abs(sampled_size - target) <= 5 for _, _, target, sampled_size in totals)
    assert set(collect_sorted_rows(mixed.filter("source = 'big'"), "copies")) <= {
        (0,),
        (1,),
    }
    assert collect_sorted_rows(
        mix_sources(docs.repartition(5), config), "doc_id", "copies"
    ) == collect_sorted_rows(mixed, "doc_id", "copies")


def test_multi_source_documents_are_assigned_to_minimize_upsampling(spark):
    memberships = [["a"]] * 300 + [["b", "a", "b"]] * 200 + [["b"]] * 100 + [[], None]
    docs = make_df(
        spark,
        [(n, "w " * 10, sources) for n, sources in enumerate(memberships)],
        MULTI_SOURCE_DDL,
    )
    mixed = mix_sources(
        docs, MixConfig(named_weights({"a": 1, "b": 1}), share=600 / 602)
    ).collect()
    assert Counter(row.copies for row in mixed) == {1: 600, 0: 2}
    assert Counter(source for row in mixed for source in row.taken_for) == {
        "a": 300,
        "b": 300,
    }


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    rows = [
        (1, None, "a"),
        (2, " \n", "a"),
        (None, "x y", "b"),
        (3, "x y z", "b"),
        (3, "x y z", "b"),
    ]
    docs = with_conflicting_columns(make_df(spark, rows, DDL))
    config = MixConfig(cyclic_weights(1))
    mixed = mix_sources(docs, config).checkpoint()
    assert_conflicting_columns_preserved(mixed, "size", "copies")
    assert collect_sorted_rows(mixed, "doc_id", "size", "copies") == [
        (1, 0, 0),
        (2, 0, 0),
        (3, 3, 1),
        (3, 3, 1),
        (None, 2, 1),
    ]
    assert mix_sources(docs.limit(0), config).collect() == []
