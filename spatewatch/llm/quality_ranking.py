"""Quality classifier trained on pairwise comparisons (Bradley and Terry, 1952).

A document's *strength* is a weighted sum of its text features, and the log odds that it is preferred
to another are the difference of their strengths. The corpus is then filtered at a strength quantile.
"""

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, rint, struct, xxhash64

from spatewatch.functions.draws import DEFAULT_SEED
from spatewatch.llm.batches import apply_to_texts
from spatewatch.llm.columns import logistic
from spatewatch.llm.text_features import FEATURES, extract_text_features

DEFAULT_MAX_EXAMPLES = 20_000
PAIRS_PER_EXAMPLE = 4

# Score of a document whose strength is exactly at the cutoff.
QUALITY_THRESHOLD = 0.3

# Quantiles are computed from a histogram of all documents with at most 2 * 64 * 256 + 1 bins.
_STRENGTH_LIMIT = 64
_BINS_PER_UNIT = 256

_RIDGE_PENALTY = 0.01
_MIN_FEATURE_SCALE = 0.02
_MAX_NEWTON_ITERATIONS = 50


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model. If fitted on labels, it also stores the sorted strengths of the positive and negative examples."""

    weights: np.ndarray
    offset: float
    good: np.ndarray = field(default_factory=lambda: np.empty(0))
    poor: np.ndarray = field(default_factory=lambda: np.empty(0))

    def strength(self, text: Column | str) -> Column:
        weights, offset = self.weights, self.offset
        return apply_to_texts(
            lambda texts: pa.array(
                _predict_strengths(extract_text_features(texts), weights, offset)
            ),
            text,
            "double",
        )

    def best_of(self, cutoffs: np.ndarray) -> int:
        """Return the index of the cutoff that misclassifies the fewest examples, breaking ties by largest margin."""
        errors = (
            np.searchsorted(self.good, cutoffs)
            + len(self.poor)
            - np.searchsorted(self.poor, cutoffs)
        )
        strengths = np.sort(np.concatenate([[-np.inf], self.good, self.poor, [np.inf]]))
        upper_indices = np.searchsorted(strengths, cutoffs)
        return int(
            np.lexsort(
                [
                    -np.minimum(
                        strengths[upper_indices] - cutoffs,
                        cutoffs - strengths[upper_indices - 1],
                    ),
                    errors,
                ]
            )[0]
        )


def fit_ranker_from_preferences(
    preferences: DataFrame,
    better: str = "better",
    worse: str = "worse",
    max_pairs: int = DEFAULT_MAX_EXAMPLES,
) -> Ranker:
    """Fit a ranker on up to ``max_pairs`` preference pairs, sampled by lowest hash. Null text is treated as empty."""
    sampled_pairs = (
        preferences.select(better, worse)
        .orderBy(xxhash64(better, worse))
        .limit(max_pairs)
    )
    pair_features = sampled_pairs.select(
        _extract_features(better).alias("better"),
        _extract_features(worse).alias("worse"),
    ).toArrow()
    winners = _to_feature_matrix(pair_features["better"])
    losers = _to_feature_matrix(pair_features["worse"])
    return Ranker(*_fit_pairs(winners, losers))


def fit_ranker_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    most_examples: int = DEFAULT_MAX_EXAMPLES,
    identifier: str = "doc_id",
    text: str = "text",
) -> Ranker:
    """Fit a ranker on pairs in which a document labelled 1 is preferred to one labelled 0.

    Samples up to ``most_examples`` labelled documents by lowest hash and pairs each with a few random
    examples of the opposite class. Features come from the text only. Null labels, null ids and ids with
    conflicting labels are ignored, and duplicate rows count once. If either class is missing, the
    ranker passes every document.
    """
    non_null_labels = labels.select(
        col(identifier).alias("id"), col(label).cast("int").alias("mark")
    ).dropna()
    consistent_labels = (
        non_null_labels.groupBy("id")
        .agg(avg("mark").alias("mark"))
        .filter("mark IN (0, 1)")
    )
    sampled_labels = broadcast(
        consistent_labels.orderBy(xxhash64("id"), "id").limit(most_examples)
    )
    texts = docs.select(col(identifier).alias("id"), col(text).alias("text")).join(
        sampled_labels, "id"
    )
    labelled_features = texts.select(
        "id", "mark", _extract_features("text").alias("features")
    ).distinct()
    examples = (
        labelled_features.orderBy(xxhash64("id", "features"), "id")
        .limit(most_examples)
        .toArrow()
    )

    features = _to_feature_matrix(examples["features"])
    is_positive = examples["mark"].to_numpy() == 1
    positives = features[is_positive]
    negatives = features[~is_positive]
    if not len(positives) or not len(negatives):
        return Ranker(np.zeros(len(FEATURES)), 0.0)
    n_pairs = PAIRS_PER_EXAMPLE * max(len(positives), len(negatives))
    rng = np.random.default_rng(DEFAULT_SEED)
    weights, offset = _fit_pairs(
        *(
            subset[rng.permutation(n_pairs) % len(subset)]
            for subset in (positives, negatives)
        )
    )
    return Ranker(
        weights,
        offset,
        *(
            np.sort(_predict_strengths(subset, weights, offset))
            for subset in (positives, negatives)
        ),
    )


def with_quality_scores(
    docs: DataFrame,
    ranker: Ranker,
    reject_share: float | None = None,
    text: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1, increasing with strength) and ``predicted`` (1 if ``score >= QUALITY_THRESHOLD``).

    The threshold corresponds to the ``reject_share`` quantile of strength across ``docs``. It defaults
    to the quantile that misclassifies the fewest of the ranker's labelled examples, so an already clean
    corpus does not lose a fixed fraction of its rows. Documents tied at the cutoff all pass.

    Null text is treated as empty. Duplicate rows are preserved, empty input gives empty output, and
    existing columns with the output names are overwritten. The texts are read twice and never shuffled.
    """
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError("The share to reject must lie between 0 and 1")
    quantile_levels, cutoffs = _quantiles(
        docs.select(ranker.strength(text).alias("strength"))
    )
    if reject_share is None:
        reject_share = quantile_levels[ranker.best_of(cutoffs)]
    cutoff = float(cutoffs[np.searchsorted(quantile_levels, reject_share, "right") - 1])
    score = logistic(
        ranker.strength(text)
        - cutoff
        + math.log(QUALITY_THRESHOLD / (1 - QUALITY_THRESHOLD))
    )
    return docs.withColumn("score", score).withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def filter_by_quality(
    docs: DataFrame,
    ranker: Ranker,
    reject_share: float | None = None,
    text: str = "text",
) -> DataFrame:
    """Return the rows that pass ``with_quality_scores``, with their original columns unchanged."""
    wrapped = docs.select(col(text).alias("text"), struct("*").alias("row"))
    return (
        with_quality_scores(wrapped, ranker, reject_share)
        .filter("predicted = 1")
        .select("row.*")
    )


def _quantiles(strengths: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return every attainable quantile level from 0 to 1 and the corresponding strength cutoffs."""
    histogram = sorted(
        strengths.groupBy(rint(col("strength") * _BINS_PER_UNIT)).count().collect()
    ) or [(0.0, 1)]
    bins, counts = np.array(histogram).T
    cutoffs = np.concatenate(
        [[bins[0] - 0.5], (bins[:-1] + bins[1:]) / 2, [bins[-1] + 0.5]]
    )
    return (
        np.concatenate([[0], np.cumsum(counts)]) / counts.sum(),
        cutoffs / _BINS_PER_UNIT,
    )


def _fit_pairs(winners: np.ndarray, losers: np.ndarray) -> tuple[np.ndarray, float]:
    """Minimize the mean of log(1 + exp(-w @ (winner - loser))) plus a ridge penalty using Newton's method.

    Features are scaled by a robust standard deviation of the winners, so the penalty favours features
    with low variance among high-quality texts. Comparisons identify strengths only up to an additive
    constant; the offset puts 0 midway between the median winner and the median loser.
    """
    weights = np.zeros(len(FEATURES))
    if not len(winners):
        return weights, 0.0
    scale = (
        1.5 * np.median(np.abs(winners - np.median(winners, axis=0)), axis=0)
    ).clip(min=_MIN_FEATURE_SCALE)
    differences = (winners - losers) / scale
    for _ in range(_MAX_NEWTON_ITERATIONS):
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = _RIDGE_PENALTY * weights - error_probs @ differences / len(
            error_probs
        )
        hessian = _RIDGE_PENALTY * np.eye(len(weights)) + (
            differences.T * error_probs * (1 - error_probs)
        ) @ differences / len(error_probs)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    weights /= scale
    return (
        weights,
        -float(np.median(winners @ weights) + np.median(losers @ weights)) / 2,
    )


def _predict_strengths(
    features: np.ndarray, weights: np.ndarray, offset: float
) -> np.ndarray:
    return ((features * weights).sum(axis=1) + offset).clip(
        -_STRENGTH_LIMIT, _STRENGTH_LIMIT
    )


def _extract_features(text: str) -> Column:
    def to_feature_lists(texts: pa.Array) -> pa.Array:
        flat_features = pa.array(extract_text_features(texts).ravel())
        return pa.FixedSizeListArray.from_arrays(flat_features, len(FEATURES)).cast(
            pa.list_(pa.float64())
        )

    return apply_to_texts(to_feature_lists, text, "array<double>")


def _to_feature_matrix(feature_lists: pa.ChunkedArray) -> np.ndarray:
    return (
        feature_lists.combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    )
