"""Toxicity scoring with classifier chains (Read and others, 2011): one logistic regression per category, each of
which also uses the predicted probabilities of the preceding categories as features."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc,
    broadcast,
    col,
    desc,
    explode,
    forall,
    getbit,
    greatest,
    lit,
    log,
    pmod,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from mastwatch.llm.frames import settle
from mastwatch.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    ascii_lowercase_table,
    mix64,
    slices,
    hash_spans,
    window_hashes,
)
from mastwatch.operators.skew import top_n_per_key

_STEM_LENGTHS = (5, 7)
_SHINGLE_WORDS, _MIN_HASHES = 5, 4
_PAIRS_PER_COUNT = 2_000_000
# Minimum G statistic for a term to be associated with a category. About one term in 30,000 reaches it by chance.
_SIGNIFICANCE_THRESHOLD = 16
_NEWTON_STEPS, _GRADIENT_STEPS = 25, 30
_CLUSTERINGS, _CLUSTERING_STEPS = 8, 15


class Design(NamedTuple):
    """A sparse design matrix with `size` rows, in coordinate (COO) format."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.size)

    def transposed_times(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], n_features
        )

    def without(self, columns: np.ndarray) -> "Design":
        keep_mask = ~np.isin(self.columns, columns)
        return Design(self.size, *(values[keep_mask] for values in self[1:]))

    def with_column(self, column: int, values: np.ndarray) -> "Design":
        new_entries = (np.arange(self.size), np.full(self.size, column), values)
        return Design(self.size, *map(np.concatenate, zip(self[1:], new_entries)))


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain.

    Each category's `weights` cover the sorted `vocabulary`, an intercept and the preceding categories, in that order.
    """

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    weights: tuple[np.ndarray, ...]

    def probabilities(self, texts: pa.Array) -> list[np.ndarray]:
        design = _build_design_matrix(
            _lookup_term_indices(texts, self.vocabulary), len(self.vocabulary)
        )
        predictions = []
        for weights in self.weights:
            predictions.append(_sigmoid(design.times(weights)))
            design = design.with_column(len(weights), predictions[-1])
        return predictions


def add_learned_categories(
    examples: DataFrame,
    categories: Sequence[str],
    label_column: str = "toxic",
    text_column: str = "text",
    max_rows: int = 20_000,
    max_terms: int = 1000,
) -> DataFrame:
    """Add a 0/1 column for each of `categories` by clustering toxic texts, for data with only a binary toxicity label.

    The toxic texts in a sample of at most `max_rows` examples are clustered by the presence of the `max_terms` terms
    most associated with toxicity. Category names are assigned in descending order of cluster size. Each toxic text is
    assigned to the nearest cluster, or to none if it contains none of those terms. A null label gives nulls. If there
    are fewer clusters than categories, the last categories have no members.
    """
    training_df = _sample_training_rows(
        examples, [label_column], text_column, max_rows, folds=1
    )
    vocabulary = _select_vocabularies(training_df, 1, max_terms, folds=1)[-1]
    toxic_df = training_df.filter("labels[0] = 1").select(
        _term_indices_column(vocabulary, col("text")).alias("terms")
    )
    term_indices = settle(toxic_df).orderBy("terms").toArrow()["terms"].combine_chunks()
    centroids = _spherical_kmeans(
        _build_design_matrix(term_indices, len(vocabulary)).without([len(vocabulary)]),
        len(vocabulary),
        len(categories),
    )

    @arrow_udf("int")
    def assign_cluster(texts: pa.Array) -> pa.Array:
        design = _build_design_matrix(
            _lookup_term_indices(texts, vocabulary), len(vocabulary)
        ).without([len(vocabulary)])
        similarity = np.array([design.times(centroid) for centroid in centroids])
        return pa.array(
            np.where(similarity.max(axis=0) > 0, similarity.argmax(axis=0), -1),
            pa.int32(),
        )

    label = col(label_column).cast("int")
    cluster = assign_cluster(col(text_column).cast("string"))
    return examples.withColumns(
        {
            name: label * (cluster == cluster_id).cast("int")
            for cluster_id, name in enumerate(categories)
        }
    )


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_rows: int = 20_000,
    id_column: str = "doc_id",
) -> DataFrame:
    """Sample at most `max_rows` labelled ids by hash and join them to `docs`. Conflicting labels resolve to 1."""
    unique_labels = (
        labels.select(id_column, label_column)
        .dropna()
        .groupBy(id_column)
        .agg(F.max(label_column).alias(label_column))
    )
    sampled_labels = unique_labels.orderBy(xxhash64(id_column), id_column).limit(
        max_rows
    )
    return docs.drop(label_column).join(broadcast(sampled_labels), id_column)


def fit_toxicity_chain(
    examples: DataFrame,
    categories: Sequence[str],
    text_column: str = "text",
    max_rows: int = 20_000,
    terms_per_category: int = 1000,
    folds: int = 4,
    ridge: float = 0.3,
) -> ToxicityChain:
    """Fit a classifier chain on at most `max_rows` distinct `examples`.

    `categories` lists the 0/1 label columns in chain order. The features are binary indicators for the words and stems
    most strongly associated with a category, plus the probabilities of the preceding categories. Those probabilities
    are out-of-fold predictions, with the row's fold held out of both term selection and fitting, so that later models
    don't rely on them more than they can on unseen text.

    Near-duplicates with equal labels count once, and rows with a null label are ignored. A category with no positive
    examples gets probabilities near 0. With no examples at all, every category gets 0.5.
    """
    training_df = _sample_training_rows(
        examples, categories, text_column, max_rows, folds
    )
    vocabularies = _select_vocabularies(
        training_df, len(categories), terms_per_category, folds
    )
    vocabulary = np.unique(np.concatenate(vocabularies))
    *excluded_by_fold, excluded = (
        np.flatnonzero(~np.isin(vocabulary, terms)) for terms in vocabularies
    )
    grouped_df = training_df.groupBy(
        _term_indices_column(vocabulary, col("text")).alias("terms"), "labels", "fold"
    ).count()
    table = settle(grouped_df).orderBy("terms", "labels", "fold").toArrow()
    design = _build_design_matrix(table["terms"].combine_chunks(), len(vocabulary))
    labels = np.array(table["labels"].to_pylist()).reshape(-1, len(categories))
    counts = table["count"].to_numpy()
    fold_ids = table["fold"].to_numpy()
    weights = []
    for category_idx, label in enumerate(labels.T):
        n_features = len(vocabulary) + 1 + category_idx
        weights.append(
            _fit_logistic_regression(
                design.without(excluded), label, counts, n_features, ridge
            )
        )
        out_of_fold_probs = np.zeros(design.size)
        for held_out, fold_excluded in enumerate(
            excluded_by_fold if category_idx + 1 < len(categories) else []
        ):
            fold_weights = _fit_logistic_regression(
                design.without(fold_excluded),
                label,
                counts * (fold_ids != held_out),
                n_features,
                ridge,
            )
            out_of_fold_probs[fold_ids == held_out] = _sigmoid(
                design.times(fold_weights)
            )[fold_ids == held_out]
        design = design.with_column(n_features, out_of_fold_probs)
    return ToxicityChain(tuple(categories), vocabulary, tuple(weights))


def score_toxicity(
    docs: DataFrame,
    chain: ToxicityChain,
    text_column: str = "text",
    output_column: str = "toxicity",
) -> DataFrame:
    """Add or replace `output_column` with a struct of each category's probability for the whole text.

    Null texts are scored as empty, and equal texts get equal scores. Empty input gives empty output. No shuffle.
    """

    @arrow_udf(", ".join(f"`{category}` double" for category in chain.categories))
    def predict_probabilities(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(chain.probabilities(texts), chain.categories)

    return docs.withColumn(
        output_column, predict_probabilities(col(text_column).cast("string"))
    )


def _sample_training_rows(
    examples: DataFrame,
    categories: Sequence[str],
    text_column: str,
    max_rows: int,
    folds: int,
) -> DataFrame:
    """Sample at most `max_rows` distinct examples by hash, drop near-duplicates, and return `text`, `labels`, `fold`."""
    labels = array(*(col(name).cast("int") for name in categories))
    df = examples.select(
        col(text_column).cast("string").alias("text"), labels.alias("labels")
    )
    df = settle(df.filter(forall("labels", lambda label: label.isin(0, 1))).distinct())
    if df.count() > max_rows:
        df = df.withColumn("draw", xxhash64("text", "labels"))
        hash_cutoff = (
            df.select("draw")
            .orderBy("draw")
            .limit(max_rows)
            .agg(F.max("draw"))
            .first()[0]
        )
        df = df.filter(col("draw") <= hash_cutoff).drop("draw")
    return _drop_near_duplicates(df).withColumn(
        "fold", pmod(xxhash64("text"), lit(folds))
    )


def _term_indices_column(vocabulary: np.ndarray, text: Column) -> Column:
    @arrow_udf("array<int>")
    def lookup_terms(texts: pa.Array) -> pa.Array:
        return _lookup_term_indices(texts, vocabulary)

    return lookup_terms(text)


def _spherical_kmeans(design: Design, n_features: int, n_clusters: int) -> np.ndarray:
    """Run spherical k-means from several seeds and return the best run's centroids, largest cluster first."""
    unit_vectors = design._replace(
        values=np.bincount(design.rows, minlength=design.size)[design.rows] ** -0.5
    )
    results = []
    for seed in range(_CLUSTERINGS):
        assignments = np.random.default_rng(seed).integers(n_clusters, size=design.size)
        for _ in range(_CLUSTERING_STEPS):
            centroids = np.array(
                [
                    unit_vectors.transposed_times(assignments == cluster_id, n_features)
                    for cluster_id in range(n_clusters)
                ],
                float,
            )
            centroids /= np.maximum(
                np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12
            )
            similarity = np.array(
                [unit_vectors.times(centroid) for centroid in centroids]
            )
            assignments = similarity.argmax(axis=0)
        sizes = np.bincount(assignments, similarity.max(axis=0) > 0, n_clusters)
        results.append(
            (similarity.max(axis=0).sum(), centroids[np.argsort(-sizes, kind="stable")])
        )
    return max(results, key=lambda result: result[0])[1]


def _drop_near_duplicates(df: DataFrame) -> DataFrame:
    """Drop rows that share their labels and any MinHash value with a row that has a smaller row hash.

    Otherwise, many copies of one toxic text would make all its words look toxic and would leak across folds.
    Expects a bounded sample, since the hashes of the duplicate rows are broadcast.
    """

    @arrow_udf("array<long>")
    def compute_min_hashes(texts: pa.Array) -> pa.Array:
        signatures = []
        for words in (TokenizedTexts(texts[chunk]) for chunk in slices(texts)):
            hashes, text_idx = words.hashes(), words.owners()
            is_full_shingle = (
                np.arange(len(hashes)) + _SHINGLE_WORDS <= words.bounds[text_idx + 1]
            )
            shingle_hashes = window_hashes(hashes, _SHINGLE_WORDS)[is_full_shingle]
            text_idx = text_idx[is_full_shingle]
            min_hashes = np.full((len(words.counts), _MIN_HASHES), 2**64 - 1, np.uint64)
            np.minimum.at(
                min_hashes,
                (text_idx, shingle_hashes % np.uint64(_MIN_HASHES)),
                shingle_hashes,
            )
            signatures += [row[row < 2**64 - 1].view(np.int64) for row in min_hashes]
        return pa.array(signatures, pa.list_(pa.int64()))

    row_hash = xxhash64("text", "labels").alias("name")
    min_hash_df = df.select(
        row_hash, "labels", explode(compute_min_hashes("text")).alias("hash")
    )
    is_duplicate = col("name") > F.min("name").over(
        Window.partitionBy("hash", "labels")
    )
    duplicates_df = (
        min_hash_df.withColumn("is_later", is_duplicate)
        .filter("is_later")
        .select("name")
        .distinct()
    )
    return settle(
        df.select("*", row_hash)
        .join(broadcast(duplicates_df), "name", "anti")
        .drop("name")
    )


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and stem. Words are lowercased and split on ASCII non-letters."""
    translation_table = ascii_lowercase_table()
    translation_table[
        (translation_table < 0x80)
        & ((translation_table < ord("a")) | (translation_table > ord("z")))
    ] = ord(" ")
    words = TokenizedTexts(texts, translation_table)
    text_idx = [words.owners()]
    terms = [words.hashes()]
    for stem_length in _STEM_LENGTHS:
        long_words = np.flatnonzero(words.ends - words.starts >= stem_length)
        text_idx.append(text_idx[0][long_words])
        terms.append(
            mix64(
                hash_spans(
                    words.data,
                    words.starts[long_words],
                    np.full(len(long_words), stem_length),
                )
            )
        )
    return np.concatenate(text_idx), np.concatenate(terms).view(np.int64)


def _lookup_term_indices(texts: pa.Array, vocabulary: np.ndarray) -> pa.Array:
    """Return the sorted `vocabulary` indices of the terms in each text."""
    stride, flat_indices = len(vocabulary) + 1, []
    prefilter = np.zeros(2**16, bool)
    prefilter[vocabulary & 0xFFFF] = True
    for chunk in slices(texts):
        text_idx, terms = _hash_terms(texts[chunk])
        candidates = np.flatnonzero(prefilter[terms & 0xFFFF])
        term_idx = np.searchsorted(vocabulary, terms[candidates])
        is_match = np.append(vocabulary, 0)[term_idx] == terms[candidates]
        flat_indices.append(
            np.unique(
                (chunk.start + text_idx[candidates][is_match]) * stride
                + term_idx[is_match]
            )
        )
    row_idx, term_idx = np.divmod(np.concatenate(flat_indices), stride)
    offsets = lengths_to_offsets(np.bincount(row_idx, minlength=len(texts)))
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), term_idx.astype(np.int32)
    )


def _select_vocabularies(
    df: DataFrame, n_categories: int, terms_per_category: int, folds: int
) -> list[np.ndarray]:
    """Select the terms whose document frequency is significantly higher in a category than outside it.

    A term must also be significant for all categories combined; otherwise a category dominated by one language would
    select every common word of that language. A single counting pass produces one vocabulary per held-out fold,
    followed by one for all rows.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            labels = batch["labels"].flatten().to_numpy().reshape(len(batch), -1)
            patterns = labels @ (1 << np.arange(n_categories)) + (
                batch["fold"].to_numpy() << n_categories
            )
            for chunk in slices(batch["text"]):
                text_idx, terms = _hash_terms(batch["text"][chunk])
                _, unique_idx = np.unique(terms + text_idx, return_index=True)
                buffer.append(
                    pa.table(
                        {
                            "term": terms[unique_idx],
                            "pattern": patterns[chunk][text_idx[unique_idx]],
                        }
                    )
                )
                n_buffered += len(unique_idx)
                if n_buffered >= _PAIRS_PER_COUNT:
                    yield from aggregate_counts(buffer)
                    buffer, n_buffered = [], 0
        yield from aggregate_counts(buffer)

    def aggregate_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        if not tables:
            return []
        groups = (
            pa.concat_tables(tables)
            .group_by(["term", "pattern"], use_threads=False)
            .aggregate([([], "count_all")])
        )
        return groups.rename_columns({"count_all": "texts"}).to_batches(50_000)

    def count_by_split(fold: Column, weight: Column, labels: list[Column]) -> Column:
        """Count the texts of each training split: in total, in any category, and in each category."""
        split_weights = (
            when(fold != held_out, weight).otherwise(0) for held_out in range(folds + 1)
        )
        groups = [lit(1), greatest(lit(0), *labels), *labels]
        return array(
            *(
                array(*(F.sum(split_weight * group) for group in groups))
                for split_weight in split_weights
            )
        )

    def score_association(group: Column) -> Column:
        return _g_statistic(
            col("sums")[group], col("sums")[0], base_rates[col("choice")][group]
        )

    category_ids = range(n_categories)
    split_counts = count_by_split(
        shiftright("pattern", n_categories),
        col("texts"),
        [getbit("pattern", lit(i)) for i in category_ids],
    )
    counts_df = (
        df.mapInArrow(count_terms, "term long, pattern long, texts long")
        .groupBy("term")
        .agg(split_counts.alias("sums"))
    )
    totals = df.agg(
        count_by_split(col("fold"), lit(1), [col("labels")[i] for i in category_ids])
    ).first()[0]
    base_rates = lit(
        [
            [(count or 0) / (group_counts[0] or 1) for count in group_counts]
            for group_counts in totals
        ]
    )
    toxic_terms = counts_df.selectExpr(
        "term", "posexplode(sums) AS (choice, sums)"
    ).filter(score_association(lit(1)) >= _SIGNIFICANCE_THRESHOLD)
    scored_terms = toxic_terms.withColumn(
        "link", explode(lit(list(category_ids)))
    ).withColumn("g", score_association(col("link") + 2))
    significant_terms = scored_terms.filter(col("g") >= _SIGNIFICANCE_THRESHOLD).drop(
        "sums"
    )
    top_terms = top_n_per_key(
        significant_terms,
        ["choice", "link"],
        [desc("g"), asc("term")],
        terms_per_category,
    ).toArrow()
    terms = top_terms["term"].to_numpy()
    split_ids = top_terms["choice"].to_numpy()
    return [np.unique(terms[split_ids == split_id]) for split_id in range(folds + 1)]


def _g_statistic(positives: Column, total: Column, base_rate: float) -> Column:
    """Return the G statistic for `positives` out of `total` against `base_rate`, or 0 if not above the expected count."""

    def log_ratio_term(observed: Column, expected: Column) -> Column:
        return when(
            observed > 0, observed * log(try_divide(observed, expected))
        ).otherwise(0.0)

    statistic = 2 * (
        log_ratio_term(positives, total * base_rate)
        + log_ratio_term(total - positives, total * (1 - base_rate))
    )
    return when(positives > total * base_rate, statistic).otherwise(0.0)


def _build_design_matrix(term_indices: pa.Array, vocabulary_size: int) -> Design:
    rows = np.repeat(
        np.arange(len(term_indices)), term_indices.value_lengths().to_numpy()
    )
    indicators = Design(
        len(term_indices), rows, term_indices.flatten().to_numpy(), np.ones(len(rows))
    )
    return indicators.with_column(vocabulary_size, np.ones(len(term_indices)))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    design: Design,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    n_features: int,
    ridge: float,
) -> np.ndarray:
    """Fit ridge logistic regression by damped Newton steps, each solved by preconditioned conjugate gradients."""

    def loss(weights: np.ndarray) -> float:
        return (
            sample_weights @ np.logaddexp(0, (1 - 2 * labels) * design.times(weights))
            + ridge * weights @ weights / 2
        )

    weights = np.zeros(n_features)
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design.times(weights))
        residual = (
            design.transposed_times(sample_weights * (labels - probs), n_features)
            - ridge * weights
        )
        if np.abs(residual).max() < 1e-2:
            break
        curvature = sample_weights * probs * (1 - probs)
        preconditioner = design.transposed_times(curvature, n_features) + ridge
        step = np.zeros(n_features)
        direction = residual / preconditioner
        sq_norm = initial_sq_norm = residual @ direction
        for _ in range(_GRADIENT_STEPS):
            hessian_product = (
                design.transposed_times(curvature * design.times(direction), n_features)
                + ridge * direction
            )
            step_size = sq_norm / (direction @ hessian_product)
            prev_sq_norm = sq_norm
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            if (
                sq_norm := residual @ (residual / preconditioner)
            ) < 0.01 * initial_sq_norm:
                break
            direction = residual / preconditioner + sq_norm / prev_sq_norm * direction
        current_loss = loss(weights)
        while loss(weights + step) > current_loss and np.abs(step).max() > 1e-9:
            step /= 2
        weights = weights + step
    return weights
