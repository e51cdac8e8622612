"""Lasso (L1-regularized) regression over the full vocabulary, using a working set method.

At the optimum, the number of nonzero weights is at most about the number of days. On each pass,
Spark checks the optimality condition for every term and adds the largest violators to the terms
with nonzero weights. The subproblem on that working set is solved, and this repeats until no term
violates the condition.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.cluster import materialize
from wordtide.operators.profiles import (
    collect_day_vectors,
    to_dense_matrix,
    standardize,
    build_term_profiles,
)
from wordtide.sources.tables import create_empty_df

MAX_NEW_TERMS_PER_PASS = 256

_SCHEMA = "term string, weight double, gradient double"
_MAX_PASSES = 200
_MAX_ITERATIONS = 500_000


def _solve(
    columns: np.ndarray,
    label: np.ndarray,
    weights: np.ndarray,
    penalty: float,
    tolerance: float,
) -> np.ndarray:
    """Run accelerated proximal gradient descent with restarts (O'Donoghue and Candes 2015)."""
    step = len(label) / np.linalg.norm(columns, 2) ** 2
    lookahead, k = weights, 0
    for _ in range(_MAX_ITERATIONS):
        updated = lookahead + step * (columns @ (label - lookahead @ columns)) / len(
            label
        )
        new_weights = np.sign(updated) * np.maximum(np.abs(updated) - step * penalty, 0)
        if np.linalg.norm(new_weights - lookahead) <= step * tolerance:
            return new_weights
        k = 0 if (lookahead - new_weights) @ (new_weights - weights) > 0 else k + 1
        lookahead = new_weights + k / (k + 3) * (new_weights - weights)
        weights = new_weights
    raise RuntimeError(
        "The lasso did not converge; raise the penalty or the tolerance."
    )


def _compute_gradients(
    profiles: DataFrame,
    weights: dict[str, float],
    residual: np.ndarray,
    threshold: float,
) -> DataFrame:
    """Return the weight and gradient of each non-constant term.

    ``column`` holds the standardized counts if the absolute gradient exceeds ``threshold``, and is
    null otherwise.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            has_variance, scaled = standardize(to_dense_matrix(batch, len(residual)))
            terms = batch["term"].filter(has_variance)
            gradients = scaled @ residual / len(residual)
            columns = [
                row if abs(g) > threshold else None for row, g in zip(scaled, gradients)
            ]
            yield pa.record_batch(
                {
                    "term": terms,
                    "weight": np.array(
                        [weights.get(term, 0.0) for term in terms.to_pylist()]
                    ),
                    "gradient": gradients,
                    "column": pa.array(columns, pa.list_(pa.float64())),
                }
            )

    return profiles.mapInArrow(process_batches, f"{_SCHEMA}, column array<double>")


def term_weights(
    counts: DataFrame, train: DataFrame, penalty: float, tolerance: float = 1e-5
) -> DataFrame:
    """Return ``(term, weight, gradient)`` for each term that varies over the training days.

    With the label and counts standardized, the weights minimize half the mean squared residual plus
    ``penalty`` times their L1 norm. ``gradient``, the mean of count times residual, certifies
    optimality: within ``tolerance``, its magnitude equals ``penalty`` for nonzero weights and is at
    most ``penalty`` otherwise.
    """
    labels = collect_day_vectors(train, "label")
    if not labels.size or not np.ptp(labels):
        return create_empty_df(train.sparkSession, _SCHEMA)
    (label,) = standardize(labels)[1]
    profiles = materialize(build_term_profiles(counts, train))

    terms = np.empty(0, dtype=object)
    columns = np.empty((0, len(label)))
    weights = np.empty(0)
    for _ in range(_MAX_PASSES):
        residual = label - weights @ columns
        gradients = _compute_gradients(
            profiles, dict(zip(terms, weights)), residual, penalty + tolerance
        )
        violators = (
            gradients.where("column IS NOT NULL")
            .orderBy(F.abs("gradient").desc(), "term")
            .limit(MAX_NEW_TERMS_PER_PASS)
            .toArrow()
        )
        if not len(violators):
            return gradients.drop("column")
        terms = np.append(terms, violators["term"].to_numpy())
        columns = np.vstack([columns, *violators["column"].to_numpy()])
        initial_weights = np.append(weights, np.zeros(len(violators)))
        weights = _solve(columns, label, initial_weights, penalty, tolerance / 2)
        terms = terms[weights != 0]
        columns = columns[weights != 0]
        weights = weights[weights != 0]
    raise RuntimeError(
        "The lasso did not converge; raise the penalty or the tolerance."
    )
