"""Forward stepwise selection: greedily add the term that most reduces the training error."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wordtide.cluster import materialize
from wordtide.functions.statistics import EPSILON, score_sort_key
from wordtide.functions.vectors import nested_literal
from wordtide.operators.profiles import (
    collect_day_vectors,
    to_dense_matrix,
    build_term_profiles,
)

# A vector is treated as collinear with the basis if its relative residual norm is below this.
_COLLINEARITY_TOLERANCE = 1e-10


def _orthogonalize(
    vectors: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of rows linearly independent of ``basis``, and their unit-norm residuals.

    The basis is orthonormal and includes the constant vector, so shifting a row does not change
    its residual. The second projection removes floating-point error left by the first.
    """
    shifted = vectors - vectors[:, :1]
    residuals = shifted - shifted @ basis.T @ basis
    residuals -= residuals @ basis.T @ basis
    norms = np.linalg.norm(residuals, axis=1)
    is_independent = norms > _COLLINEARITY_TOLERANCE * np.linalg.norm(shifted, axis=1)
    return is_independent, residuals[is_independent] / norms[is_independent, None]


def _find_best_term(
    profiles: DataFrame, basis: np.ndarray, residual: np.ndarray
) -> Row | None:
    """Find the term that most reduces the residual sum of squares, in a single pass."""
    unit_residual = residual / np.linalg.norm(residual)

    def find_best_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_independent, directions = _orthogonalize(
                to_dense_matrix(batch, len(residual)), basis
            )
            if is_independent.any():
                terms = batch["term"].filter(is_independent).to_pylist()
                gains = np.minimum((directions @ unit_residual) ** 2, 1)
                *_, best_idx = max(zip(np.rint(gains * 1e9), terms, range(len(terms))))
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "term": terms[best_idx],
                            "gain": gains[best_idx],
                            "direction": directions[best_idx],
                        }
                    ]
                )

    return (
        profiles.mapInArrow(
            find_best_per_batch, "term string, gain double, direction array<double>"
        )
        .orderBy(score_sort_key("gain").desc(), F.desc("term"))
        .first()
    )


def forward_selection(counts: DataFrame, train: DataFrame, max_steps: int) -> DataFrame:
    """Select terms greedily and return ``(step, term, gain, train_rmse)``.

    The initial model has an intercept and the day's value. ``gain`` is the fraction of the residual
    sum of squares removed by adding the term. Maintaining an orthonormal basis of the selected
    features gives the gain of every candidate without refitting.
    """
    value, label = collect_day_vectors(train, "value", "label")
    selected = []
    if len(label):
        profiles = materialize(build_term_profiles(counts, train))
        basis = np.full((1, len(label)), len(label) ** -0.5)
        basis = np.vstack([basis, _orthogonalize(value[None], basis)[1]])
        while len(selected) < max_steps and (residual := _residual(label, basis)).any():
            best = _find_best_term(profiles, basis, residual)
            if best is None or best.gain <= EPSILON:
                break
            basis = np.vstack([basis, best.direction])
            rmse = float(np.sqrt(np.mean(_residual(label, basis) ** 2)))
            selected.append(
                {
                    "step": len(selected) + 1,
                    "term": best.term,
                    "gain": best.gain,
                    "train_rmse": rmse,
                }
            )
    return train.sparkSession.tvf.inline(
        nested_literal(
            selected,
            "array<struct<step int, term string, gain double, train_rmse double>>",
        )
    )


def _residual(label: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return the residual of ``label`` projected onto ``basis``; exactly zero for a perfect fit."""
    _, direction = _orthogonalize(label[None], basis)
    return (direction @ (label - label[0])) @ direction
