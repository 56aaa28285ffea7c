"""Tests that PageRank stays within its error bound and that iterations do not shuffle the edges."""

import numpy as np
import pytest

from mastwatch.llm import pagerank
from mastwatch.llm.frames import settle
from tests.support import make_df, collect_sorted_rows

ARCS = "walk string, node long, next long"
SEEDS = "walk string, node long"


@pytest.fixture
def rounds(monkeypatch):
    """Record the physical plan of each PageRank iteration."""
    plans = []

    def record_plan_and_settle(df, size=None):
        plan = df._jdf.queryExecution().executedPlan().toString()
        if "nexts" in plan:
            plans.append(plan)
        return settle(df, size)

    monkeypatch.setattr(pagerank, "settle", record_plan_and_settle)
    return plans


def pagerank_l1_error(spark, adjacency, seeds, damping, tolerance):
    edges_df = make_df(
        spark,
        [("on", int(src), int(dst)) for src, dst in zip(*np.nonzero(adjacency))],
        ARCS,
    )
    ranks_df = pagerank.personalised_pagerank(
        edges_df,
        make_df(spark, [("on", seed) for seed in seeds], SEEDS),
        damping,
        tolerance,
    )
    actual_ranks = dict(collect_sorted_rows(ranks_df, "node", "rank"))
    nodes = np.arange(len(adjacency))
    damped_transitions = (
        damping * adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
    )
    exact_ranks = np.linalg.solve(
        np.eye(len(adjacency)) - damped_transitions.T, np.isin(nodes, seeds)
    )
    return np.abs(exact_ranks - [actual_ranks.get(node, 0) for node in nodes]).sum()


def test_hub_graph_converges_quickly_without_shuffling_edges(spark, as_if_huge, rounds):
    adjacency = np.random.default_rng(3).random((50, 50)) < 0.12
    adjacency[0, :] = adjacency[:, 0] = True
    assert pagerank_l1_error(spark, adjacency, range(10), 0.85, 1e-3) < 1e-3
    # Summing the power series until the remainder is within tolerance would take 68 iterations.
    assert 0 < len(rounds) <= 16
    for plan in rounds:
        lines = plan.splitlines()
        scan_index = next(
            i for i, line in enumerate(lines) if "Scan" in line and "nexts" in line
        )
        join_index = max(
            i for i, line in enumerate(lines[:scan_index]) if "SortMergeJoin" in line
        )
        assert not any("Exchange" in line for line in lines[join_index:scan_index])


@pytest.mark.parametrize("damping", [0, 0.4])
def test_error_bound_holds_on_cycle_with_oscillating_rank_updates(spark, damping):
    assert (
        pagerank_l1_error(spark, np.roll(np.eye(5), 1, axis=1), [0], damping, 1e-3)
        < 1e-3
    )


def test_empty_seed_set_returns_no_ranks(spark):
    assert pagerank.personalised_pagerank(
        make_df(spark, [("on", 1, 2)], ARCS), make_df(spark, [], SEEDS), 0.85, 1
    ).isEmpty()
