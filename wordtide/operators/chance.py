"""Circular-shift permutation test for the correlation between term counts and labels.

Case counts and term counts are both autocorrelated, so days are not independent and F-test p-values
are far too small. A circular shift preserves the autocorrelation and breaks only the alignment.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.cluster import materialize
from wordtide.functions.statistics import EPSILON, snap_to_zero
from wordtide.operators.profiles import (
    collect_day_vectors,
    to_dense_matrix,
    standardize,
    build_term_profiles,
)
from wordtide.sources.tables import create_empty_df

_SCHEMA = "term string, r2 double, p_term double, p_any double"


def _score_label_shifts(
    batch: pa.RecordBatch, label: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return a batch's non-constant terms and their squared correlation with each label shift."""
    n_days = len(label)
    has_variance, scaled = standardize(to_dense_matrix(batch, n_days))
    cross_correlation = np.fft.irfft(
        np.fft.rfft(scaled).conj() * np.fft.rfft(label), n_days
    )
    return batch["term"].filter(has_variance), np.minimum(
        (cross_correlation / n_days) ** 2, 1
    )


def shift_test(counts: DataFrame, days: DataFrame) -> DataFrame:
    """Return ``(term, r2, p_term, p_any)`` for each term whose count varies over ``days``.

    ``days`` must be materialized and indexed by ``step``. ``p_term`` is the fraction of all shifts
    where the term scores at least its observed ``r2``. ``p_any`` is the fraction where any term
    does, which corrects for multiple comparisons. The result is empty if the label is constant or
    there are fewer than three days.
    """
    labels = collect_day_vectors(days, "label")
    if labels.size < 3 or not np.ptp(labels):
        return create_empty_df(days.sparkSession, _SCHEMA)
    (label,) = standardize(labels)[1]
    profiles = materialize(build_term_profiles(counts, days))

    def compute_max_r2(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        max_r2 = np.zeros(len(label))
        for batch in batches:
            max_r2 = np.maximum(
                max_r2, _score_label_shifts(batch, label)[1].max(axis=0, initial=0)
            )
        yield pa.record_batch({"step": np.arange(len(label)), "r2": max_r2})

    by_shift = profiles.mapInArrow(compute_max_r2, "step long, r2 double").groupBy(
        "step"
    )
    (max_r2_by_shift,) = collect_day_vectors(
        by_shift.agg(F.max("r2").alias("r2")), "r2"
    )

    def compute_p_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, scores = _score_label_shifts(batch, label)
            threshold = scores[:, :1] - EPSILON
            p_values = [
                (null_dist >= threshold).mean(axis=1)
                for null_dist in (scores, max_r2_by_shift)
            ]
            yield pa.record_batch(
                [terms, scores[:, 0], *p_values], ["term", "r2", "p_term", "p_any"]
            )

    return profiles.mapInArrow(compute_p_values, _SCHEMA).withColumns(
        snap_to_zero("r2")
    )
