"""Term profiles: one row per term, holding its daily counts for one series.

A vocabulary has far more terms than the series has days. Methods that process many terms at once
therefore partition by term, and each task processes its block as a dense matrix.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.cluster import broadcast_if_small


def build_term_profiles(counts: DataFrame, days: DataFrame) -> DataFrame:
    """Return ``(term, uses)`` with the non-zero ``(step, n)`` over ``days``, at most one per day."""
    return (
        counts.where("term IS NOT NULL AND n != 0")
        .join(broadcast_if_small(days.select("day", "step")), "day")
        .groupBy("term")
        .agg(F.expr("collect_list(struct(step, n)) AS uses"))
    )


def collect_day_vectors(days: DataFrame, *columns: str) -> np.ndarray:
    """Collect each of ``columns`` as a vector in ``step`` order, for tasks to compare to profiles."""
    rows = days.coalesce(1).sortWithinPartitions("step").select(*columns).collect()
    return np.array(rows, dtype=float).reshape(len(rows), len(columns)).T


def to_dense_matrix(profiles: pa.Table | pa.RecordBatch, n_days: int) -> np.ndarray:
    """Convert a block of sparse profiles to a dense terms-by-days matrix."""
    entries = pc.list_flatten(profiles["uses"])
    row_idx = np.repeat(
        np.arange(len(profiles)), pc.list_value_length(profiles["uses"]).to_numpy()
    )
    matrix = np.zeros((len(profiles), n_days))
    matrix[row_idx, pc.struct_field(entries, "step").to_numpy()] = pc.struct_field(
        entries, "n"
    ).to_numpy()
    return matrix


def standardize(
    matrix: np.ndarray, n_train: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the rows that vary over the first ``n_train`` days, and their z-scores.

    Over those days, each returned row has mean 0 and population standard deviation 1.
    """
    shifted = matrix - matrix[:, :1]
    is_varying = shifted[:, :n_train].any(axis=1)
    varying_rows = shifted[is_varying]
    train = varying_rows[:, :n_train]
    return is_varying, (varying_rows - train.mean(axis=1, keepdims=True)) / train.std(
        axis=1, keepdims=True
    )
