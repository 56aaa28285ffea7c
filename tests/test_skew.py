"""Compare the skew-resistant operators with brute-force results, with and without hot-key splitting."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import asc, desc, spark_partition_id

from mastwatch.operators import skew
from mastwatch.operators.percentiles import percentiles
from tests.conftest import settings
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_df,
    explain_plan,
    collect_sorted_rows,
)


def make_skewed_rows(count: int = 900) -> list[tuple]:
    """Return (key, id, value) rows where one hot key has about half the rows and about a third of the values tie."""
    rng = random.Random(1)
    return [
        (
            rng.choice(["hot"] * 5 + list("abcd") + [f"single{row_id}"]),
            row_id,
            rng.choice([7.0, rng.gauss(0, 4), rng.gauss(0, 4)]),
        )
        for row_id in range(count)
    ]


def group_by_key(rows: list[tuple]) -> dict[str, list[tuple]]:
    return {
        key: [row for row in rows if row[0] == key] for key in {row[0] for row in rows}
    }


def table(spark, rows):
    return make_df(spark, rows, "key string, id bigint, value double")


def test_running_totals(spark, any_size):
    rows = [
        (None if key == "a" else key, row_id, value)
        for key, row_id, value in make_skewed_rows()
    ]
    expected = {}
    for group in group_by_key(rows).values():
        ids = [
            row_id for _, row_id, _ in sorted(group, key=lambda row: (-row[2], row[1]))
        ]
        expected |= {
            row_id: (running_total, sum(ids))
            for row_id, running_total in zip(ids, itertools.accumulate(ids))
        }
    totals_df = skew.with_running_totals(
        table(spark, rows), ["key"], [desc("value"), asc("id")], ["id"]
    )
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(totals_df, "id", "id_so_far", "id_total")
    } == expected


def test_hot_key_is_split_across_partitions(spark, as_if_huge):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = skew.with_row_number(
            table(spark, make_skewed_rows()), ["key"], [asc("id")]
        )
        counts_df = (
            numbered_df.withColumn("task", spark_partition_id())
            .filter("key = 'hot'")
            .groupBy("task")
            .count()
        )
        assert max(count for _, count in collect_sorted_rows(counts_df)) < 250


def test_tied_values_share_a_rank(spark, any_size):
    rows = make_skewed_rows() + [("hot", -1, None)]
    groups = group_by_key(rows[:-1])
    expected = {
        row_id: 1 + sum(other > value for _, _, other in groups[key])
        for key, row_id, value in rows[:-1]
    }
    ranked_df = skew.with_rank(table(spark, rows), ["key"], "value", "rank")
    assert dict(collect_sorted_rows(ranked_df, "id", "rank")) == expected | {-1: None}


@pytest.mark.parametrize("one_in", [2, 20, 100])
def test_flags_exact_top_fraction_per_key(spark, any_size, one_in):
    rows, expected = make_skewed_rows(), set()
    for group in group_by_key(rows).values():
        ranked = sorted(group, key=lambda row: (-row[2], row[1]))
        expected |= {
            row_id for _, row_id, _ in ranked[: math.ceil(len(group) / one_in)]
        }
    flags = collect_sorted_rows(
        skew.flag_top_fraction(
            table(spark, rows), ["key"], {"flag": "value"}, "id", one_in
        ),
        "id",
        "flag",
    )
    assert flags == [(row_id, row_id in expected) for row_id in range(len(rows))]


@pytest.mark.parametrize("n", [2, 1100])
def test_top_n_per_key(spark, as_if_huge, n):
    rows = make_skewed_rows(2500)
    top_n_df = skew.top_n_per_key(
        table(spark, rows), ["key"], [desc("id")], n, position="place"
    )
    expected = [
        (row[1], rank)
        for group in group_by_key(rows).values()
        for rank, row in enumerate(group[::-1][:n], 1)
    ]
    assert collect_sorted_rows(top_n_df, "id", "place") == sorted(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, how):
    fact_df = table(spark, [*make_skewed_rows(), (None, -1, 0.0)])
    lookup_df = make_df(
        spark,
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)],
        "key string, label int",
    )
    salted_df = skew.lookup_join(fact_df, lookup_df, ["key"], how)
    assert "_salt" in explain_plan(salted_df)
    assert_same_rows(salted_df, fact_df.join(lookup_df, "key", how))


def test_salted_join_matches_int_and_bigint_keys(spark, as_if_huge):
    fact_df = make_df(
        spark, [(7, row_id) for row_id in range(400)], "key bigint, id int"
    )
    assert (
        skew.lookup_join(
            fact_df, make_df(spark, [(7, "x")], "key int, label string"), ["key"]
        ).count()
        == 400
    )


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(
    spark, as_if_huge
):
    fact_df = table(spark, make_skewed_rows())
    lookup_df = make_df(spark, [("hot", "x" * 1000)], "key string, label string")
    for threshold, is_salted in (("2000", False), ("500", True)):
        spark.conf.set(skew.BROADCAST_BYTES_CONF, threshold)
        assert (
            "_salt" in explain_plan(skew.lookup_join(fact_df, lookup_df, ["key"]))
        ) == is_salted


@pytest.mark.parametrize(
    "values",
    [
        [99.9 + i * 1e-9 for i in range(500)],
        [sign * 10.0**power for sign in (-1, 1) for power in range(-300, 300, 3)]
        + [0.0, -0.0, 5e-324],
    ],
    ids=["all in one narrow range", "over all magnitudes"],
)
def test_percentile_range_narrowing_preserves_precision(spark, as_if_huge, values):
    df = table(spark, [("hot", row_id, value) for row_id, value in enumerate(values)])
    result = collect_sorted_rows(
        percentiles(df, [], "value", {"low": 10, "median": 50, "high": 99}),
        "low",
        "median",
        "high",
    )
    assert result == [
        pytest.approx(tuple(np.percentile(values, [10, 50, 99])), rel=1e-12, abs=0)
    ]


def test_percentiles_are_exact(spark, any_size):
    rows = make_skewed_rows()
    levels = {"low": 0, "median": 50, "high": 97.5, "top": 100}
    invalid_rows = [("hot", -1, NAN), ("hot", -2, INF), ("void", -3, None)]
    result = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            percentiles(table(spark, rows + invalid_rows), ["key"], "value", levels)
        )
    }
    assert result.pop("void") == (1, 0, None, None, None, None)
    for key, group in group_by_key(rows).items():
        expected = np.percentile(
            [value for _, _, value in group], list(levels.values())
        )
        assert result[key] == pytest.approx(
            (len(group) + 2 * (key == "hot"), len(group), *expected)
        )
