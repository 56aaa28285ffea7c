"""Text quality classifier using regularised quadratic discriminant analysis on document-level features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, lit

from mastwatch.llm.words import TokenizedTexts, slices, segment_sums, window_hashes

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "capitals",
    "digits",
    "symbols",
    "short_words",
    "words_ending_in_symbols",
    "words_repeating_the_last",
    "repeated_trigrams",
)
# Punctuation of ordinary prose. Other ASCII punctuation counts as symbols.
_PROSE_PUNCTUATION = b".,;:'\"()-?"
_CAPITAL, _DIGIT, _SYMBOL, _OTHER = range(4)
# Pseudo-counts that smooth the ratio features, so that very short texts don't get extreme values.
_PRIOR_BYTES, _PRIOR_WORDS = 40, 8
# Variance floor, so that a feature that was constant in training cannot dominate the score.
_MIN_VARIANCE = 1e-3


@dataclass(frozen=True)
class Gaussian:
    """Class-conditional Gaussian. `whitener` is the inverse Cholesky factor of the covariance, computed at fit time."""

    mean: np.ndarray
    whitener: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density plus the log prior, up to an additive constant."""
        mahalanobis = np.square((features - self.mean) @ self.whitener.T).sum(axis=1)
        return self.log_prior + np.log(np.diag(self.whitener)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Fitted classifier. Features are clipped to the training range, `lowest` to `highest`, because far outside it
    the class with the larger variance would always be predicted, regardless of the other features. `discriminates`
    is false if either class had no training examples, in which case all texts get the same score.
    """

    bad: Gaussian
    good: Gaussian
    lowest: np.ndarray | float = 0.0
    highest: np.ndarray | float = 0.0
    discriminates: bool = True

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        features = np.clip(text_statistics(texts), self.lowest, self.highest)
        return np.exp(
            -np.logaddexp(
                0, self.bad.log_density(features) - self.good.log_density(features)
            )
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = 0.2,
    shrinkage: float = 0.1,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit the model on all documents labelled 0 or 1. Only feature sums, minima and maxima reach the driver.

    Each class covariance is shrunk towards the pooled covariance by `pooling`, then towards the diagonal of overall
    variances by `shrinkage` (Friedman, 1989). Null ids, null labels and ids with conflicting labels are ignored, and
    duplicate labels count once. If either class has no examples, every text is scored with the smoothed fraction of
    good examples, which is 0.5 when there are no examples at all.
    """
    if not 0 <= pooling <= 1 or not 0 < shrinkage <= 1:
        raise ValueError("Needs 0 <= pooling <= 1 and 0 < shrinkage <= 1.")
    n_features = len(STATISTICS)

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(
            text_statistics(texts).ravel(), n_features
        ).cast(pa.list_(pa.float64()))

    doc_labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("top"))
    )
    doc_features = docs.select(
        col(id_column).alias("id"),
        extract_features(col(text_column).cast("string")).alias("x"),
    )
    terms = [lit(1.0), *(col("x")[i] for i in range(n_features))]
    upper_indices = np.triu_indices(n_features + 1)
    moment_aggs = array(*(F.sum(terms[i] * terms[j]) for i, j in zip(*upper_indices)))
    min_max_aggs = (array(*map(agg_fn, terms[1:])) for agg_fn in (F.min, F.max))
    moments = np.zeros((2, n_features + 1, n_features + 1))
    extremes = []
    for label, class_moments, *class_extremes in (
        doc_features.join(doc_labels.filter("label = top"), "id")
        .groupBy("label")
        .agg(moment_aggs, *min_max_aggs)
        .collect()
    ):
        moments[label][upper_indices] = moments[label].T[upper_indices] = class_moments
        extremes += class_extremes
    return _fit_discriminant(moments, np.array(extremes), pooling, shrinkage)


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text", name: str = "score"
) -> DataFrame:
    """Add or replace the column `name` with the probability that the full text is good quality. Does not shuffle.

    Null texts are scored as empty strings, identical texts get the same score, and empty input gives empty output.
    """

    @arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return docs.withColumn(name, predict_probability(col(text_column).cast("string")))


def _fit_discriminant(
    moments: np.ndarray, extremes: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    """Build the model from `moments`, the per-class sums of the outer products of (1, features)."""
    counts = moments[:, 0, 0]
    n_features = len(STATISTICS)
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        fallback_gaussians = (
            Gaussian(np.zeros(n_features), np.eye(n_features), log_prior)
            for log_prior in log_priors
        )
        return QualityModel(*fallback_gaussians, discriminates=False)

    def covariance(sums: np.ndarray) -> np.ndarray:
        return (
            sums[1:, 1:] / sums[0, 0]
            - np.outer(sums[0, 1:], sums[0, 1:]) / sums[0, 0] ** 2
        )

    pooled_cov = np.average(
        [covariance(sums) for sums in moments], axis=0, weights=counts
    )
    diagonal_cov = np.diag(
        np.maximum(np.diag(covariance(moments.sum(axis=0))), _MIN_VARIANCE)
    )
    gaussians = []
    for sums, log_prior in zip(moments, log_priors):
        shrunk_cov = (1 - shrinkage) * (
            (1 - pooling) * covariance(sums) + pooling * pooled_cov
        ) + shrinkage * diagonal_cov
        gaussians.append(
            Gaussian(
                sums[0, 1:] / sums[0, 0],
                np.linalg.inv(np.linalg.cholesky(shrunk_cov)),
                log_prior,
            )
        )
    return QualityModel(*gaussians, extremes.min(axis=0), extremes.max(axis=0))


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text, variance-stabilised with log (counts) or arcsine square root (ratios)."""
    return np.vstack(
        [
            _compute_statistics(TokenizedTexts(texts[batch_slice]))
            for batch_slice in slices(texts)
        ]
    )


def _compute_statistics(words: TokenizedTexts) -> np.ndarray:
    byte_classes = _build_byte_class_table()[words.data]
    lengths = words.ends - words.starts
    hashes = words.hashes()
    text_ids = words.owners()
    position = np.arange(len(hashes)) - words.bounds[text_ids]

    def count_bytes_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.byte_bounds))

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return segment_sums(word_values, words.bounds)

    starts_trigram = position + 3 <= words.counts[text_ids]
    text_id_bits = np.uint64(max(1, len(words.counts).bit_length()))
    trigrams = np.sort(
        (
            text_ids.astype(np.uint64) << 64 - text_id_bits
            | window_hashes(hashes, 3) >> text_id_bits
        )[starts_trigram]
    )
    repeat_text_ids = trigrams[1:][trigrams[1:] == trigrams[:-1]] >> 64 - text_id_bits
    n_word_bytes = sum_per_text(lengths)
    byte_counts = [
        count_bytes_per_text(byte_classes == byte_class)
        for byte_class in (_CAPITAL, _DIGIT, _SYMBOL)
    ]
    word_counts = [
        sum_per_text(lengths <= 3) + _PRIOR_WORDS / 3,
        sum_per_text(byte_classes[words.ends - 1] == _SYMBOL),
        sum_per_text((hashes == np.roll(hashes, 1)) & (position > 0)),
        np.bincount(repeat_text_ids.astype(np.int64), minlength=len(words.counts)),
    ]
    size_features = [
        words.counts,
        (n_word_bytes + _PRIOR_BYTES) / (words.counts + _PRIOR_WORDS),
        words.counts / count_bytes_per_text(words.data == 0x0A),
    ]
    ratio_features = [count / (n_word_bytes + _PRIOR_BYTES) for count in byte_counts]
    ratio_features += [count / (words.counts + _PRIOR_WORDS) for count in word_counts]
    return np.column_stack(
        [*np.log1p(size_features), *np.arcsin(np.sqrt(ratio_features))]
    )


def _build_byte_class_table() -> np.ndarray:
    table = np.full(256, _OTHER, np.uint8)
    table[0x21:0x7F] = _SYMBOL
    table[list(_PROSE_PUNCTUATION)] = _OTHER
    for first, last, byte_class in (
        ("a", "z", _OTHER),
        ("A", "Z", _CAPITAL),
        ("0", "9", _DIGIT),
    ):
        table[ord(first) : ord(last) + 1] = byte_class
    return table
