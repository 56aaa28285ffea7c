"""Tests for periodic run detection against a brute-force reference that scans every period."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from mastwatch.llm import periodic
from mastwatch.llm.periodic import collapse_runs, find_runs
from mastwatch.llm.words import TokenizedTexts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    reference_periodic_runs,
    random_words,
    with_conflicting_columns,
    remove_repeats,
    words_of,
)
from tests.support import explain_plan, collect_sorted_rows


def collect_periodic_runs(texts, min_length=12):
    words = TokenizedTexts(pa.array(texts, pa.string()))
    runs_by_text = [[] for _ in texts]
    text_indices = words.owners()
    for start, period, end in find_runs(words, min_length).tolist():
        runs_by_text[text_indices[start]].append(
            (start - words.bounds[text_indices[start]], end - start, period)
        )
    return runs_by_text


def fibonacci_word(length):
    previous, word = "a", "ab"
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


repeated_strings = st.tuples(
    st.text("abc", min_size=1, max_size=9), st.integers(1, 8)
).map(lambda pair: pair[0] * pair[1])
nested_repeated_strings = st.tuples(
    st.lists(repeated_strings, max_size=5), st.integers(1, 3)
).map(lambda pair: "".join(pair[0]) * pair[1])


@given(
    st.lists(
        nested_repeated_strings | st.text("ab", max_size=60), min_size=1, max_size=4
    ),
    st.sampled_from([2, 3, 7, 12, 13, 40]),
)
def test_finds_all_runs_without_crossing_text_boundaries(letters, min_length):
    texts = [" ".join(text) for text in letters * 2]
    assert collect_periodic_runs(texts, min_length) == [
        reference_periodic_runs(words_of(text), min_length) for text in texts
    ]


def test_finds_minimum_length_run_for_every_period_and_alignment():
    texts = []
    for period in range(1, 140):
        for length in (max(12, 2 * period) - 1, max(12, 2 * period)):
            prefix = [f"x{i}" for i in range(random.Random(period).randrange(70))]
            texts.append(
                " ".join([*prefix, *(f"w{i % period}" for i in range(length))])
            )
    for shift in range(8):
        runs_by_text = collect_periodic_runs(["y " * shift, *texts])[1:]
        assert [[run[2] for run in runs] for runs in runs_by_text] == [
            periods for q in range(1, 140) for periods in ([], [q])
        ]


@pytest.mark.parametrize(
    "letters",
    [
        fibonacci_word(3000),
        "".join("ab"[i.bit_count() % 2] for i in range(8192)),
        ("a" * 300 + "b") * 6,
    ],
    ids=["Fibonacci", "Thue-Morse, on which polynomial hashes collide", "nested"],
)
def test_runs_in_highly_repetitive_texts_match_reference(letters):
    assert collect_periodic_runs([" ".join(letters)]) == [
        reference_periodic_runs(list(letters))
    ]


@pytest.mark.parametrize(
    "letters, runs",
    [
        ("a" * 300_000, [(0, 300_000, 1)]),
        ("a" * 100_000 + "b" + "a" * 100_000, [(0, 100_000, 1), (100_001, 100_000, 1)]),
    ],
    ids=["one word", "two stretches of it"],
)
def test_long_single_word_runs_are_extended_only_once(monkeypatch, letters, runs):
    original_common_prefix = periodic._common_prefix
    calls = []
    monkeypatch.setattr(
        periodic,
        "_common_prefix",
        lambda *args: calls.append(1) or original_common_prefix(*args),
    )
    assert collect_periodic_runs([" ".join(letters)]) == [runs]
    assert len(calls) == 2 * len(runs)


def test_collapse_removes_only_repeated_periods_and_preserves_whitespace(spark):
    text = " Intro:\n\n" + "buy now\t" * 6 + "buy\n\nThe  end "
    assert collect_sorted_rows(
        collapse_runs(documents(spark, [text])),
        "runs",
        "n_words",
        "n_dropped",
        "collapsed",
    ) == [(((1, 13, 2),), 16, 11, " Intro:\n\nbuy now\n\nThe  end ")]


def test_handles_edge_case_long_and_duplicate_rows(spark):
    long_text = " ".join(
        [
            *random_words(3000, 1),
            *random_words(2500, 2) * 2,
            *["naïve"] * 12,
            *random_words(7, 3) * 4,
        ]
    )
    texts = [*EDGE_CASE_TEXTS, long_text, long_text, "A a " * 6, "a " * 11]
    result_df = collapse_runs(with_conflicting_columns(documents(spark, texts)))
    assert_conflicting_columns_preserved(result_df, "n_words")
    for text, runs, n_dropped, collapsed in collect_sorted_rows(
        result_df, "text", "runs", "n_dropped", "collapsed"
    ):
        expected_words = remove_repeats(words_of(text), runs)
        assert list(runs) == reference_periodic_runs(
            words_of(text)
        ) and n_dropped == len(words_of(text)) - len(expected_words)
        assert words_of(collapsed) == expected_words and (runs or collapsed == text)
    assert result_df.count() == len(texts)


def test_handles_empty_input_avoids_shuffle_and_validates_min_length(spark):
    assert collapse_runs(documents(spark, [])).isEmpty()
    assert "Exchange" not in explain_plan(
        collapse_runs(spark.range(3).selectExpr("string(id) AS text"))
    )
    with pytest.raises(ValueError):
        collapse_runs(documents(spark, []), min_length=1)
