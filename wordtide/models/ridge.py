"""Ridge regression over the full vocabulary, solved in dual form.

The dual form suits data with more terms than days because it needs only the Gram matrix of inner
products between days. Each task computes a partial Gram matrix over its own terms, so the linear
system is days by days regardless of vocabulary size.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.cluster import materialize
from wordtide.functions.vectors import nested_literal, dot
from wordtide.operators.profiles import (
    collect_day_vectors,
    to_dense_matrix,
    standardize,
    build_term_profiles,
)

_FITS_SCHEMA = "array<struct<penalty double, weights array<double>>>"


def _compute_gram_matrix(counts: DataFrame, days: DataFrame, n_train: int) -> DataFrame:
    """Compute inner products of standardised features for each ``step`` and training day."""
    n_days = days.count()

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            _, scaled = standardize(to_dense_matrix(batch, n_days), n_train)
            products = scaled.T @ scaled[:, :n_train]
            total = products if total is None else total + products
        if total is not None:
            yield pa.record_batch(
                {"step": np.arange(n_days, dtype="int32"), "part": list(total)}
            )

    value_profile = days.selectExpr("collect_list(struct(step, value AS n)) AS uses")
    return (
        build_term_profiles(counts, days)
        .select("uses")
        .unionByName(value_profile)
        .mapInArrow(compute_partial_gram, "step int, part array<double>")
        .selectExpr("step", "posexplode(part) AS (other, product)")
        .groupBy("step", "other")
        .agg(F.expr("sum(product) AS product"))
        .groupBy("step")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(other, product))).product AS likeness"
            )
        )
    )


def forecast(
    counts: DataFrame, days: DataFrame, penalties: Sequence[float]
) -> DataFrame:
    """Return one ``prediction`` per test day and ``penalty``.

    ``days`` must be materialized and have a train/test split. The features are all terms in
    ``counts`` plus the day's value, standardised over the training days.
    """
    test = days.where("is_test")
    (label,) = collect_day_vectors(days.where("NOT is_test"), "label")
    if not len(label):
        return test.selectExpr("*", "0D AS penalty", "0D AS prediction").where("false")

    gram_df = materialize(_compute_gram_matrix(counts, days, len(label)))
    train_rows = gram_df.where(f"step < {len(label)}").toArrow().sort_by("step")
    train_gram = np.vstack(train_rows["likeness"].to_numpy())
    fits = [
        {
            "penalty": penalty,
            "weights": np.linalg.solve(
                train_gram + penalty * np.eye(len(label)), label - label.mean()
            ).tolist(),
        }
        for penalty in penalties
    ]
    prediction = dot("likeness", "weights") + float(label.mean())
    return (
        test.join(gram_df, "step")
        .select("*", F.inline(nested_literal(fits, _FITS_SCHEMA)))
        .select(*days.columns, "penalty", prediction.alias("prediction"))
    )
