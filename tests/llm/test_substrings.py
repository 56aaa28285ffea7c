import random
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mastwatch.llm.substrings import (
    Recompression,
    parse_levels,
    remove_duplicate_substrings,
)
from mastwatch.llm.words import TokenizedTexts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import make_df, collect_sorted_rows


def reference_substring_dedup(texts, window):
    tokenized = list(map(words_of, texts))
    ngrams_by_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for words, ngrams in zip(tokenized, ngrams_by_doc):
        removed = {
            pos
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for pos in range(start, start + window)
        }
        yield [word for pos, word in enumerate(words) if pos not in removed]


@settings(deadline=None, max_examples=300)
@given(
    st.sampled_from([1, 3, 12, 35, 80]),
    st.randoms(use_true_random=True),
    st.sampled_from([1, 2, 3, 500]),
)
def test_identical_windows_share_anchor_key_in_distinct_spans(window, rng, vocab_size):
    def random_run():
        return random_words(
            rng.choice([1, 2, 3, 7, 40]), rng.randrange(10**9), vocab_size
        ) * rng.choice([1, 1, 2, 5, 30])

    shared = random_run() + random_run() + random_run()
    texts = [
        " ".join(
            random_run()[: rng.randint(0, 9)]
            + shared
            + random_run()[: rng.randint(0, 9)]
        )
        for _ in range(3)
    ]
    words = [word for text in texts for word in text.split()]
    anchors = defaultdict(list)
    for span_id, (key, first_start, count) in enumerate(
        zip(*Recompression(window).anchors(TokenizedTexts(pa.array(texts))))
    ):
        assert count <= window
        for start in range(first_start, first_start + count):
            anchors[tuple(words[start : start + window])].append((key, span_id))
    assert sum(map(len, anchors.values())) == sum(
        max(0, len(text.split()) - window + 1) for text in texts
    )
    for occurrences in anchors.values():
        assert len({key for key, _ in occurrences}) == 1 and len(
            {span_id for _, span_id in occurrences}
        ) == len(occurrences)

    starts = np.arange(max(0, len(words) - window + 1))
    signatures = (
        Recompression(window)
        .signatures(TokenizedTexts(pa.array(texts)), starts)
        .tolist()
    )
    ngrams = [tuple(words[start : start + window]) for start in starts]
    assert len(set(zip(signatures, ngrams))) == len(set(signatures)) == len(set(ngrams))


def test_high_level_symbols_yield_sparse_unique_anchors():
    words = TokenizedTexts(pa.array([" ".join(random_words(50_000, 1))]))
    keys, _, _ = Recompression(35).anchors(words)
    # Without symbol merging, every window would have its own anchor. Anchors that are too short would produce duplicate keys.
    assert len(set(keys)) == len(keys) < 0.3 * 50_000
    assert (
        np.diff(next(islice(parse_levels(words.hashes()), 8, None)).starts).mean() > 7
    )


@pytest.mark.parametrize("window", [35, 4])
def test_substring_dedup_matches_brute_force(spark, window):
    rng, texts = random.Random(window), []
    for size in (window - 1, window, window + 1, 90):
        passage = random_words(size, size)
        texts += [
            " ".join(
                random_words(rng.randint(0, 50), rng.randrange(10**9))
                + passage
                + [f"end{n}"] * n
            )
            for n in range(3)
        ]
    texts += [
        "la " * window,
        "lo " * (window + 1),
        "a b c " * 40,
        " ".join(random_words(50, 7) * 2),
        " ".join(random_words(400, 8, 2)),
    ]
    texts += [
        " ".join(random_words(200_000, 9, 10**6) + random_words(90, 90)),
        " ".join(random_words(90, 90)).upper(),
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_sorted_rows(
        remove_duplicate_substrings(documents(spark, texts), window)
    )
    assert [
        (words_of(text), n_words, n_words - n_removed)
        for _, text, n_words, n_removed in actual
    ] == [
        (remaining, len(words_of(text)), len(remaining))
        for text, remaining in zip(texts, reference_substring_dedup(texts, window))
    ]
    assert all(
        text == texts[doc_id] for doc_id, text, _, n_removed in actual if not n_removed
    )


def test_preserves_whitespace_and_treats_identical_rows_as_duplicates(spark):
    rows = [
        (1, " Top\nline: a b\tc\n\nRest  é\n"),
        (None, "a b c"),
        (1, None),
        (2, "x y z"),
        (2, "x y z"),
    ]
    result = remove_duplicate_substrings(
        with_conflicting_columns(make_df(spark, rows, "doc_id long, text string")), 3
    ).checkpoint()
    assert_conflicting_columns_preserved(result, "n_words")
    assert collect_sorted_rows(result, "doc_id", "text", "n_words", "n_removed") == [
        (1, " Top\nline: Rest  é\n", 7, 3),
        (1, None, 0, 0),
        *[(2, "", 3, 3)] * 2,
        (None, "", 3, 3),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
