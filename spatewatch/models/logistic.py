"""Logistic regression that is fitted in Spark and applied as a native column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, exp

from spatewatch.sinks.tables import VersionedTable
from spatewatch.workspace import create_report_df

INTERCEPT = "intercept"
COEFFICIENT_SCHEMA = {"term": "string", "coefficient": "double"}

# Newton's method converges quadratically, so a step this small leaves little more than rounding error.
_STEP_TOLERANCE = 1e-5
_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression coefficients keyed by feature name, plus an ``INTERCEPT`` entry."""

    coefficients: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        weight_col: str,
        **options: float | bool,
    ) -> "LogisticModel":
        """Fit on non-empty, weighted training data. ``options`` are passed to MLlib's ``LogisticRegression``."""
        assembled_df = train_df.withColumn(
            "features", array_to_vector(array(*feature_cols).cast("array<double>"))
        )
        model = LogisticRegression(
            labelCol=label_col, weightCol=weight_col, family="binomial", **options
        ).fit(assembled_df)
        return cls(
            {
                INTERCEPT: model.intercept,
                **dict(zip(feature_cols, model.coefficients.toArray().tolist())),
            }
        )

    @classmethod
    def fit_exactly(
        cls,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        l2_penalty: float,
    ) -> "LogisticModel":
        """Minimize mean log loss plus ``l2_penalty`` times the sum of squared weights, for a small feature set.

        Uses Newton's method with one aggregation per iteration, typically converging in under ten.
        Backtracks by halving any step that increases the loss. Both classes must be present.
        """
        terms = ["1", *feature_cols]
        ridge = np.diag([0.0] + [2 * l2_penalty] * len(feature_cols))
        hessian_indices = list(zip(*np.triu_indices(len(terms))))
        loss_and_derivatives = [
            f"greatest(margin, 0) + log1p(exp(-abs(margin))) - {label_col} * margin",
            *(f"(chance - {label_col}) * {term}" for term in terms),
            *(
                f"chance * (1 - chance) * {terms[row]} * {terms[column]}"
                for row, column in hessian_indices
            ),
        ]
        best_weights = np.zeros(len(terms))
        step = np.zeros(len(terms))
        best_loss = np.inf
        for _ in range(_MAX_ITERATIONS):
            candidate_weights = best_weights - step
            margin = " + ".join(
                f"{float(weight)!r}D * {term}"
                for weight, term in zip(candidate_weights, terms)
            )
            scored_df = train_df.selectExpr(
                "*", f"{margin} AS margin", "1 / (1 + exp(-margin)) AS chance"
            )
            loss, *derivatives = scored_df.selectExpr(
                *(f"avg({expr})" for expr in loss_and_derivatives)
            ).first()
            loss += candidate_weights @ ridge @ candidate_weights / 2
            if loss > best_loss + 1e-12:
                step /= 2
                continue
            hessian = np.zeros_like(ridge)
            for (row, column), value in zip(hessian_indices, derivatives[len(terms) :]):
                hessian[row, column] = hessian[column, row] = value
            best_weights, best_loss = candidate_weights, loss
            step = np.linalg.solve(
                hessian + ridge, derivatives[: len(terms)] + ridge @ best_weights
            )
            if np.abs(step).max() < _STEP_TOLERANCE:
                break
        return cls(
            dict(zip([INTERCEPT, *feature_cols], (best_weights - step).tolist()))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        """Load the latest model version from ``path``."""
        coefficients = dict(
            VersionedTable(spark, path, COEFFICIENT_SCHEMA).read().collect()
        )
        if not coefficients:
            raise FileNotFoundError(f"There is no model at {path}")
        return cls(coefficients)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version at ``path``."""
        rows = [
            dict(zip(COEFFICIENT_SCHEMA, pair)) for pair in self.coefficients.items()
        ]
        VersionedTable(spark, path, COEFFICIENT_SCHEMA).replace(
            create_report_df(spark, rows, COEFFICIENT_SCHEMA)
        )

    def probability(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted probability, given an expression for each of the model's features."""
        margin = (
            sum(value * self.coefficients[name] for name, value in features.items())
            + self.coefficients[INTERCEPT]
        )
        return 1 / (1 + exp(-margin))
