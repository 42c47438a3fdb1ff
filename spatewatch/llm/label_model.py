"""Estimate each labelling rule's accuracy from its agreement with the others, without ground truth labels.

This is the two-class model of Dawid and Skene (1979): the rules vote independently given whether a
document is good, and each has one accuracy on good documents and another on poor ones.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from spatewatch.llm.columns import logistic
from spatewatch.workspace import materialize

GOOD, ABSTAIN, POOR = 1, 0, -1

# Priors, and their weight as a pseudo-count of documents. They prevent label switching between the
# two classes and determine the estimates when the corpus is tiny or contains only one class.
_BELIEVED_GOOD_SHARE = 0.8
_BELIEVED_ON_GOOD = 0.99
_BELIEVED_ON_POOR = 0.4
_PRIOR_WEIGHT = 20.0

_TOLERANCE = 1e-4
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and poor ones, excluding abstentions."""

    good_share: float
    accuracy_on_good: Sequence[float]
    accuracy_on_poor: Sequence[float]

    def posterior(self, vote_cols: Sequence[str]) -> Column:
        """Return the posterior probability that a document is good, given its vote columns.

        Each vote adds its log-likelihood ratio. Abstentions and rules that are worse than chance contribute nothing.
        """
        terms = [f"{math.log(self.good_share / (1 - self.good_share))}D"]
        for vote, good_acc, poor_acc in zip(
            vote_cols, self.accuracy_on_good, self.accuracy_on_poor, strict=True
        ):
            good_llr = max(math.log(good_acc / (1 - poor_acc)), 0)
            poor_llr = min(math.log((1 - good_acc) / poor_acc), 0)
            terms.append(
                f"CASE {vote} WHEN {GOOD} THEN {good_llr}D WHEN {POOR} THEN {poor_llr}D ELSE 0 END"
            )
        return logistic(expr(" + ".join(terms)))

    def distance_to(self, other: "LabelModel") -> float:
        return math.dist(
            *(
                [model.good_share, *model.accuracy_on_good, *model.accuracy_on_poor]
                for model in (self, other)
            )
        )


def fit_label_model(df: DataFrame, vote_exprs: Sequence[str]) -> LabelModel:
    """Fit the model to the votes of all rows using expectation-maximisation.

    Rows are first aggregated to a count per vote pattern, of which there are at most 3^rules.
    Each iteration is then one small aggregation, regardless of corpus size.
    """
    vote_cols = [f"vote_{i}" for i in range(len(vote_exprs))]
    pattern_counts = materialize(
        df.selectExpr(*vote_exprs).toDF(*vote_cols).groupBy(*vote_cols).count()
    )
    estimate_exprs = [
        _smoothed_rate_sql("good", "count", _BELIEVED_GOOD_SHARE),
        _rule_accuracies_sql(vote_cols, "good", GOOD, _BELIEVED_ON_GOOD),
        _rule_accuracies_sql(vote_cols, "count - good", POOR, _BELIEVED_ON_POOR),
    ]
    model = LabelModel(
        _BELIEVED_GOOD_SHARE,
        [_BELIEVED_ON_GOOD] * len(vote_exprs),
        [_BELIEVED_ON_POOR] * len(vote_exprs),
    )
    for _ in range(_MAX_ITERATIONS):
        expected_counts = pattern_counts.withColumn(
            "good", col("count") * model.posterior(vote_cols)
        )
        previous_model = model
        model = LabelModel(*expected_counts.selectExpr(*estimate_exprs).first())
        if model.distance_to(previous_model) < _TOLERANCE:
            break
    return model


def _rule_accuracies_sql(
    vote_cols: Sequence[str], weight: str, correct_vote: int, prior: float
) -> str:
    """Build a SQL aggregate for each rule's smoothed accuracy, weighted by ``weight`` and excluding abstentions."""
    accuracy_exprs = (
        _smoothed_rate_sql(
            f"if({vote} = {correct_vote}, {weight}, 0)",
            f"if({vote} != {ABSTAIN}, {weight}, 0)",
            prior,
        )
        for vote in vote_cols
    )
    return f"array({', '.join(accuracy_exprs)})"


def _smoothed_rate_sql(successes: str, trials: str, prior: float) -> str:
    return f"(ifnull(sum({successes}), 0) + {prior * _PRIOR_WEIGHT}D) / (ifnull(sum({trials}), 0) + {_PRIOR_WEIGHT}D)"
