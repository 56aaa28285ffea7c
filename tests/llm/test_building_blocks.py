import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from mastwatch.llm.components import connected_components, intersection_counts, roots
from mastwatch.llm.frames import for_each_group, settle
from mastwatch.llm.repeats import make_entries, find_duplicate_entries
from mastwatch.llm.words import TokenizedTexts, slices
from tests.conftest import settings
from tests.llm.samples import reference_connected_components, words_of
from tests.support import make_df, collect_sorted_rows


@given(
    st.lists(
        st.none()
        | st.text("ab\x00é \t\n\x0b\x0c\r\x1c ", max_size=40)
        | st.text("a", max_size=30)
    )
)
def test_tokenization_and_word_hashes_match_reference(texts):
    array = pa.array(["skipped", *texts], pa.string())[1:]
    words = TokenizedTexts(array)
    expected = [word.encode() for text in texts for word in words_of(text)]
    assert words.spelled().to_pylist() == expected
    assert list(words.counts) == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )
    assert [
        text
        for batch_slice in slices(array, 16)
        for text in array[batch_slice].to_pylist()
    ] == texts


@given(st.lists(st.sets(st.integers(0, 12)), min_size=1, max_size=9))
def test_intersection_counts_and_roots_match_set_operations(sets):
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    overlaps = intersection_counts(
        len(sets),
        set_ids,
        np.array([member for members in sets for member in members], int),
    )
    assert all(
        overlaps[a, b] == len(sets[a] & sets[b])
        for a in range(len(sets))
        for b in range(a)
    )
    assert list(
        roots(len(sets), *np.nonzero(overlaps > 1))
    ) == reference_connected_components(sets, lambda a, b: len(a & b) > 1)


def test_connected_components_handles_long_chain_star_and_self_loops(spark):
    edges = (
        [(node, node + 1) for node in range(60)]
        + [(999, node) for node in range(100, 150)]
        + [(7, 7), (500, 500)]
    )
    labels = dict(
        collect_sorted_rows(
            connected_components(make_df(spark, edges * 2, "x long, y long"))
        )
    )
    assert sorted(Counter(labels.values()).values()) == [51, 61]
    assert labels[0] == labels[60] != labels[999] and all(
        labels[label] == label for label in labels.values()
    )


@pytest.mark.parametrize(
    "copies_count, expected",
    [(True, 9_000_000), (False, 0), (False, 10**9), (True, 10**12)],
)
def test_finds_duplicate_entries_within_and_across_partitions(
    spark, monkeypatch, copies_count, expected
):
    # Exercise the shuffle stages of a huge corpus without launching hundreds of thousands of tasks.
    monkeypatch.setattr("mastwatch.llm.repeats._BUCKETS_PER_TASK", 10**5)
    rng = random.Random(1)
    entries = [
        (rng.randrange(-900, 900), owner, rng.randrange(9))
        for owner in range(-400, 400)
    ]
    entries += [(5000, owner, 0) for owner in range(300)] + [(6000, 1, 1)] * 9

    def generate_entries(batch):
        yield make_entries(*(column.to_numpy() for column in batch.columns))

    entries_df = make_df(spark, entries, "key long, owner long, slot long").repartition(
        4
    )
    duplicates = find_duplicate_entries(
        entries_df, generate_entries, expected, copies_count
    ).collect()
    assert len({row.owner for row in duplicates}) == len(duplicates)
    key_counts = Counter(
        key for key, _, _ in (entries if copies_count else set(entries))
    )
    assert {
        (key, row.owner, slot)
        for row in duplicates
        for key, slot in zip(row["keys"], row.slots)
    } == {entry for entry in entries if key_counts[entry[0]] > 1}


def test_for_each_group_passes_complete_groups_across_arrow_batches(spark):
    def count_rows(group):
        return {"key": group["key"][:1], "n": np.array([len(group)])}

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        counts_df = for_each_group(
            spark.range(300).selectExpr("id % 30 AS key"),
            ["key"],
            count_rows,
            "key long, n long",
        )
        assert collect_sorted_rows(counts_df) == [(key, 10) for key in range(30)]


def test_settle_preserves_session_conf_and_keeps_input_usable(spark):
    df = spark.range(50).repartition(4)
    original_conf = dict(spark.conf.getAll)
    assert settle(df).count() == df.count() == 50
    assert dict(spark.conf.getAll) == original_conf
