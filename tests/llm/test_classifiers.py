import random

import numpy as np
import pyarrow as pa
import pytest

from mastwatch.llm.quality import (
    STATISTICS,
    fit_quality_model,
    score_quality,
    text_statistics,
)
from mastwatch.llm.toxicity import (
    fit_toxicity_chain,
    sample_labelled_documents,
    score_toxicity,
    add_learned_categories,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows


def make_quality_examples(count):
    """Return synthetic plain texts, with every fourth one corrupted in one of three ways."""
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text[:6] * 60,
    ]
    texts = [" ".join(random_words(20 + 7 * i % 300, i)) for i in range(count)]
    return [text if i % 4 else corruptions[i % 3](text) for i, text in enumerate(texts)]


def test_text_statistics_match_hand_computed_values():
    stats = dict(
        zip(
            STATISTICS,
            text_statistics(pa.array(["other", "Go go go go go\n42 ###"]))[1],
        )
    )
    assert np.expm1(
        [stats["words"], stats["word_length"], stats["words_per_line"]]
    ) == pytest.approx([7, 55 / 15, 3.5])
    ratios = {name: np.sin(value) ** 2 for name, value in stats.items()}
    assert [
        55 * ratios[name] for name in ("capitals", "digits", "symbols")
    ] == pytest.approx([1, 2, 3])
    assert [15 * ratios[name] for name in STATISTICS[-3:]] == pytest.approx([1, 3, 1])


def test_quality_scores_match_regularized_qda_and_generalize_to_unseen_texts(spark):
    texts = make_quality_examples(240)
    label_rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(120)]
    labels = make_df(
        spark,
        [*label_rows, *label_rows[:9], (None, 1), (121, None), (122, 0), (122, 1)],
        "doc_id long, quality int",
    )
    docs = documents(spark, texts)
    scores = np.array(
        [
            score
            for _, score in collect_sorted_rows(
                score_quality(docs, fit_quality_model(docs, labels)), "doc_id", "score"
            )
        ]
    )
    assert list(scores[120:] >= 0.7) == [doc_id % 4 > 0 for doc_id in range(120, 240)]

    x = text_statistics(pa.array(texts))
    is_good = np.arange(120) % 4 > 0
    features_by_class = [x[:120][~is_good], x[:120][is_good]]
    pooled_cov = (
        sum(len(rows) * np.cov(rows.T, ddof=0) for rows in features_by_class) / 120
    )
    log_densities = []
    for rows in features_by_class:
        cov = 0.9 * (0.8 * np.cov(rows.T, ddof=0) + 0.2 * pooled_cov) + 0.1 * np.diag(
            np.maximum(x[:120].var(axis=0), 1e-3)
        )
        centred = np.clip(x, x[:120].min(axis=0), x[:120].max(axis=0)) - rows.mean(
            axis=0
        )
        mahalanobis_sq = np.einsum("ij,jk,ik->i", centred, np.linalg.inv(cov), centred)
        log_densities.append(
            np.log(len(rows) + 1) - (np.linalg.slogdet(cov)[1] + mahalanobis_sq) / 2
        )
    assert scores == pytest.approx(
        np.exp(log_densities[1] - np.logaddexp(*log_densities)), rel=1e-6
    )


def test_quality_model_handles_edge_case_rows_and_missing_training_data(spark):
    docs = documents(spark, make_quality_examples(40))
    labels = docs.selectExpr("doc_id", "int(doc_id % 4 > 0) AS quality")
    model = fit_quality_model(
        with_conflicting_columns(docs), with_conflicting_columns(labels)
    )
    text_with_noisy_suffix = " ".join(random_words(200_000, 1)) + " ###" * 300_000
    scored = score_quality(
        with_conflicting_columns(
            documents(spark, [*EDGE_CASE_TEXTS, text_with_noisy_suffix])
        ),
        model,
    )
    assert_conflicting_columns_preserved(scored, "score")
    scores = [score for _, score in collect_sorted_rows(scored, "doc_id", "score")]
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1]
        and scores[3] == scores[4]
        and scores[-1] < 0.1
    )
    assert score_quality(docs.limit(0), model).collect() == []
    for train_labels, prior in (
        (labels.limit(0), 0.5),
        (labels.where("quality = 1"), 31 / 32),
    ):
        assert [
            row.score
            for row in score_quality(
                docs, fit_quality_model(docs, train_labels)
            ).collect()
        ] == pytest.approx([prior] * 40)


def make_toxicity_examples(count):
    """Yield synthetic labelled rows where "zonk" words mark insults and "quarg" words threats, with varying suffixes."""
    rng = random.Random(0)
    for doc_id in range(count):
        words = random_words(60, doc_id)
        is_insult = rng.random() < 0.15
        is_threat = rng.random() < 0.1
        words += [f"Zonky{rng.choice(['', 'ish', 'er'])}!"] * is_insult + [
            f"quarg{random_words(1, doc_id)[0]},"
        ] * is_threat
        yield doc_id, " ".join(words), int(is_insult), int(is_threat), int(
            is_insult or is_threat
        )


def test_toxicity_chain_classifies_unseen_texts_and_uses_earlier_predictions(spark):
    rows = list(make_toxicity_examples(900))
    docs = make_df(
        spark,
        [*rows, (None, None, 0, 0, 0), (1, "x", None, 0, 0)],
        "doc_id long, text string, insult int, threat int, toxic int",
    )
    chain = fit_toxicity_chain(
        with_conflicting_columns(docs).where("doc_id < 600 OR doc_id IS NULL"),
        ["insult", "threat", "toxic"],
        max_rows=500,
    )
    scored = score_toxicity(docs.where("doc_id >= 600"), chain).select(
        "doc_id", "toxicity.*"
    )
    assert [
        tuple(round(p) for p in row[1:]) for row in collect_sorted_rows(scored)
    ] == [row[2:] for row in rows[600:]]
    assert [len(weights) - len(chain.vocabulary) for weights in chain.weights] == [
        1,
        2,
        3,
    ]
    assert (chain.weights[2][-2:] > 0).all()

    edge_case_df = score_toxicity(
        with_conflicting_columns(
            documents(
                spark, [*EDGE_CASE_TEXTS, " ".join(random_words(300_000, 1)) + " zonky"]
            )
        ),
        chain,
    )
    assert_conflicting_columns_preserved(edge_case_df)
    assert [
        p > 0.5
        for _, p in collect_sorted_rows(edge_case_df, "doc_id", "toxicity.toxic")
    ] == [False] * len(EDGE_CASE_TEXTS) + [True]
    assert score_toxicity(docs.limit(0), chain).collect() == []


def test_near_duplicates_of_toxic_text_do_not_make_neutral_words_toxic(spark):
    neutral_words = random_words(80, 1, 10**6)
    near_duplicate_rows = [
        (1000 + n, " ".join([*neutral_words, "zonky", *random_words(1, n)]), 1, 0, 1)
        for n in range(200)
    ]
    docs = make_df(
        spark,
        [*make_toxicity_examples(400), *near_duplicate_rows],
        "doc_id long, text string, insult int, threat int, toxic int",
    )
    assert (
        fit_toxicity_chain(docs, ["insult", "toxic"]).probabilities(
            pa.array([" ".join(neutral_words)])
        )[-1]
        < 0.5
    )


def test_toxicity_chain_matches_dense_reference_with_out_of_fold_terms_and_weights(
    spark,
):
    """Four short words per text rule out stems and near-duplicates. Rare cue words are significant only in some folds."""
    rng, rows = random.Random(1), set()
    while len(rows) < 600:
        in_first_category = rng.random() < 0.2
        in_second_category = rng.random() < 0.2
        cue_words = [
            f"x{rng.choice('aaabcdefghij')}" * in_first_category,
            "yy" * (in_second_category and rng.random() < 0.8),
        ]
        rows.add(
            (
                " ".join([*cue_words, *random_words(2, rng.random(), 900)]),
                int(in_first_category),
                int(in_first_category or in_second_category),
            )
        )
    docs = make_df(spark, sorted(rows), "text string, first int, any int")
    docs_pdf = docs.selectExpr("*", "pmod(xxhash64(text), 4) AS fold").toPandas()
    vocabulary = sorted({word for text in docs_pdf.text for word in text.split()})
    term_matrix = np.array(
        [np.isin(vocabulary, text.split()) for text in docs_pdf.text], float
    )
    labels = docs_pdf[["first", "any"]].to_numpy()
    fold = docs_pdf.fold.to_numpy()

    def select_terms(train_mask):
        doc_freq = term_matrix[train_mask].sum(axis=0)[:, None]
        positive_freq = term_matrix[train_mask].T @ labels[train_mask]
        positive_rate = labels[train_mask].mean(axis=0)
        cells = (
            (positive_freq, doc_freq * positive_rate),
            (doc_freq - positive_freq, doc_freq * (1 - positive_rate)),
        )
        g_statistic = 2 * sum(
            observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
            for observed, expected in cells
        )
        return ((g_statistic >= 16) & (positive_freq > doc_freq * positive_rate))[:, 1]

    def fit_logistic_regression(train_mask, label, *earlier_probabilities):
        def build_features(*probabilities):
            return np.column_stack(
                [
                    term_matrix[:, select_terms(train_mask)],
                    np.ones(len(term_matrix)),
                    *probabilities,
                ]
            )

        x = build_features(*earlier_probabilities)[train_mask]
        weights = np.zeros(x.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ weights))
            hessian = (x.T * p * (1 - p)) @ x + 0.3 * np.eye(len(weights))
            weights += np.linalg.solve(
                hessian, x.T @ (label[train_mask] - p) - 0.3 * weights
            )
        return lambda *probabilities: 1 / (
            1 + np.exp(-build_features(*probabilities) @ weights)
        )

    assert len({tuple(select_terms(fold != held_out)) for held_out in range(5)}) > 2
    out_of_fold_probabilities = np.choose(
        fold,
        [
            fit_logistic_regression(fold != held_out, labels[:, 0])()
            for held_out in range(4)
        ],
    )
    in_first_category = fit_logistic_regression(fold >= 0, labels[:, 0])()
    expected = np.array(
        [
            in_first_category,
            fit_logistic_regression(fold >= 0, labels[:, 1], out_of_fold_probabilities)(
                in_first_category
            ),
        ]
    )
    actual = fit_toxicity_chain(docs, ["first", "any"]).probabilities(
        pa.array(list(docs_pdf.text))
    )
    assert np.array(actual) == pytest.approx(expected, abs=1e-3)


def test_learns_toxicity_categories_without_category_labels(spark):
    cue_words = ["zonk", "zonk", "quarg", *[""] * 9] * 30
    rows = [
        (n, " ".join([*random_words(30, n), cue]), int(bool(cue)))
        for n, cue in enumerate(cue_words)
    ]
    docs = make_df(
        spark,
        [*rows, (-1, None, 1), (-2, "zonk", None)],
        "doc_id long, text string, toxic int",
    )
    assert collect_sorted_rows(
        add_learned_categories(docs, ["common", "rare", "none"]),
        "doc_id",
        "common",
        "rare",
        "none",
    ) == [
        (-2, None, None, None),
        (-1, 0, 0, 0),
        *(
            (n, int(text.endswith("zonk")), int(text.endswith("quarg")), 0)
            for n, text, _ in rows
        ),
    ]


def test_sampling_respects_max_rows_and_chain_handles_empty_training_set(spark):
    docs = documents(spark, ["You ZONK.", "zonked", "a zonk", None, "unlabelled"])
    labels = make_df(
        spark,
        [(0, 1), (0, 0), (1, 1), (2, 0), (3, 1), (4, None), (None, 1)],
        "doc_id long, toxic int",
    )
    examples = sample_labelled_documents(docs, labels)
    assert collect_sorted_rows(examples, "doc_id", "toxic") == [
        (0, 1),
        (1, 1),
        (2, 0),
        (3, 1),
    ]
    assert sample_labelled_documents(docs, labels, max_rows=2).count() == 2
    untrained_chain = fit_toxicity_chain(
        add_learned_categories(examples.limit(0), ["insult"]), ["insult", "toxic"]
    )
    assert set(
        collect_sorted_rows(score_toxicity(docs, untrained_chain), "toxicity.*")
    ) == {(0.5, 0.5)}
