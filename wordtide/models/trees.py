"""Ensembles of MLlib tree models, one per shard, fitted in parallel.

MLlib builds trees from histograms aggregated across tasks, so shards can be arbitrarily large.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wordtide.cluster import run_in_parallel, materialize
from wordtide.defaults import NUM_BOOSTED_TREES, SEED, NUM_SHARDS, NUM_TREES
from wordtide.functions.vectors import nested_literal
from wordtide.operators.examples import assign_shards_by_step

MAX_TREE_DEPTH = 30

Learner = RandomForestRegressor | GBTRegressor


def random_forest(
    trees: int = NUM_TREES, max_depth: int = MAX_TREE_DEPTH
) -> RandomForestRegressor:
    """Create a random forest without feature subsampling, defaulting to MLlib's maximum depth."""
    return RandomForestRegressor(
        numTrees=trees, maxDepth=max_depth, featureSubsetStrategy="all"
    )


def boosted_trees(
    trees: int = NUM_BOOSTED_TREES, max_depth: int = 3, step_size: float = 0.15
) -> GBTRegressor:
    """Create a gradient-boosted regressor with shallow trees and squared-error loss."""
    return GBTRegressor(maxIter=trees, maxDepth=max_depth, stepSize=step_size)


def _task_count(n_rows: int) -> int:
    """Return the partition count for a shard, favouring larger partitions once there are 16.

    Every task shuffles a full set of histograms per tree level, so tasks with small partitions
    would shuffle more data than they read.
    """
    return max(min(math.ceil(n_rows / 20_000), 16), math.ceil(n_rows / 500_000))


class EnsembleMember(NamedTuple):
    """A shard's model, fitted on labels minus ``centre``, the floor of the shard's mean label.

    On a small shard, MLlib's bootstrap can give a tree an empty sample, and that tree predicts 0.
    Centring turns this into roughly the mean label instead of a value outside the training range.
    """

    model: RandomForestRegressionModel | GBTRegressionModel
    centre: int


@dataclass(frozen=True)
class TreeEnsemble:
    """One fitted model per non-empty shard. An empty ensemble returns no predictions."""

    members: Sequence[EnsembleMember]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        estimator: Learner,
        seed: int = SEED,
        key_cols: Sequence[str] = ("day",),
        split_points: int | None = None,
    ) -> "TreeEnsemble":
        """Fit ``estimator`` on each ``shard`` of materialized examples keyed by ``key_cols``.

        By default, trees can split between any two feature values, which suits shards bounded by
        the number of days. For larger shards, ``split_points`` limits splits to that many quantiles.

        Sampling depends on row position, so rows are partitioned and sorted by key to make results
        reproducible for a given seed on any cluster. The sorted rows are materialized because Spark
        may refuse to retry a lost stage that samples directly from shuffle output.
        """

        def fit_shard(summary: Row) -> EnsembleMember:
            shard, n_rows, centre = summary
            shard_df = (
                train.where(f"shard = {shard}")
                .repartition(_task_count(n_rows), *key_cols)
                .sortWithinPartitions(*key_cols)
                .select(
                    array_to_vector("features").alias("vector"),
                    (F.col("label") - centre).alias("label"),
                )
            )
            param_map = {
                estimator.featuresCol: "vector",
                estimator.maxBins: (
                    max(n_rows, 2) if split_points is None else split_points + 1
                ),
                estimator.predictionCol: f"member_{shard}",
                estimator.seed: seed * 1_000_003 + shard * 10_007,
            }
            return EnsembleMember(
                estimator.fit(materialize(shard_df), param_map), centre
            )

        summaries = (
            train.groupBy("shard").agg(F.count("*"), F.floor(F.avg("label"))).collect()
        )
        return cls(run_in_parallel(train.sparkSession, fit_shard, sorted(summaries)))

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add ``prediction``, the mean of the members' predictions."""
        if not self.members:
            return examples.selectExpr("*", "CAST(NULL AS double) AS prediction").where(
                "false"
            )
        scored = examples.withColumn("vector", array_to_vector("features"))
        for model, _ in self.members:
            scored = model.transform(scored)
        member_exprs = [
            f"{model.getPredictionCol()} + {centre}" for model, centre in self.members
        ]
        mean_expr = f"({' + '.join(member_exprs)}) / {len(member_exprs)}"
        return scored.selectExpr(*examples.columns, f"{mean_expr} AS prediction")

    def importances(self, spark: SparkSession, terms: Sequence[str]) -> DataFrame:
        """Return normalised impurity-based feature importances as ``(pos, term, importance)``.

        The last row is the day's value and has a null term. Members with no splits are ignored.
        """
        total = np.zeros(len(terms) + 1)
        for model, _ in self.members:
            total += model.featureImportances.toArray()
        normalized = total / total.sum() if total.any() else total
        rows = [
            {"pos": pos, "term": term, "importance": importance}
            for pos, (term, importance) in enumerate(
                zip([*terms, None], normalized.tolist()), start=1
            )
        ]
        return spark.tvf.inline(
            nested_literal(
                rows, "array<struct<pos int, term string, importance double>>"
            )
        )


def fit_shards(
    examples: DataFrame, estimator: Learner, shards: int = NUM_SHARDS, seed: int = SEED
) -> TreeEnsemble:
    """Fit an ensemble on the training split of a single series' materialized examples."""
    return TreeEnsemble.fit(
        assign_shards_by_step(examples.where("NOT is_test"), shards), estimator, seed
    )
