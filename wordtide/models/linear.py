"""Linear model ensembles that fit one model per shard of days and average the predictions."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.defaults import SEED, NUM_SHARDS
from wordtide.functions.statistics import rms_difference
from wordtide.functions.vectors import nested_literal, dot
from wordtide.models.least_squares import fit_groups, fit_expanding_windows
from wordtide.operators.examples import assign_shards_by_step
from wordtide.sources.tables import publish_version, read_published

_MEMBER_SCHEMA = "shard int, intercept double, slopes array<double>"


@dataclass(frozen=True)
class LinearEnsemble:
    """A fitted ensemble with per-member coefficients stored on the driver, like an MLlib model.

    The coefficients are embedded in the query plan as literals, so scoring needs no join or
    shuffle. An ensemble fitted on empty input has no members and returns no predictions.
    """

    members: Sequence[dict]

    @classmethod
    def of(cls, models: DataFrame) -> "LinearEnsemble":
        """Build an ensemble from a DataFrame with one model per ``shard``."""
        rows = models.selectExpr("shard", "intercept", "slopes").collect()
        return cls([row.asDict() for row in sorted(rows)])

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the ensemble mean as ``prediction``, computed from the averaged coefficients."""
        if not self.members:
            return examples.selectExpr("*", "CAST(NULL AS double) AS prediction").where(
                "false"
            )
        intercept = float(np.mean([member["intercept"] for member in self.members]))
        slopes = np.mean([member["slopes"] for member in self.members], axis=0).tolist()
        prediction = (
            dot("features", nested_literal(slopes, "array<double>")) + intercept
        )
        return examples.withColumn("prediction", prediction)

    def predict_each(self, examples: DataFrame) -> DataFrame:
        """Add ``prediction`` and a ``members`` array of ``(shard, member_prediction)`` structs."""
        member_predictions = F.transform(
            nested_literal(list(self.members), f"array<struct<{_MEMBER_SCHEMA}>>"),
            lambda member: F.struct(
                member.shard.alias("shard"),
                (dot("features", member.slopes) + member.intercept).alias(
                    "member_prediction"
                ),
            ),
        )
        return self.predict(examples).withColumn("members", member_predictions)


def fit_shards(train: DataFrame, shards: int = NUM_SHARDS) -> DataFrame:
    """Shard the days of a single series and fit one model per non-empty shard."""
    return fit_groups(assign_shards_by_step(train, shards), ["shard"])


def fit(examples: DataFrame, shards: int = NUM_SHARDS) -> LinearEnsemble:
    """Fit an ensemble on the training split of a single series."""
    return LinearEnsemble.of(fit_shards(examples.where("NOT is_test"), shards))


def forecast(examples: DataFrame, shards: int = NUM_SHARDS) -> DataFrame:
    """Fit on the training split of materialized ``examples`` and predict the test split."""
    return fit(examples, shards).predict(examples.where("is_test"))


def save(models: DataFrame, terms: Sequence[str], path: str) -> DataFrame:
    """Publish the models along with the terms that correspond to their slopes."""
    return publish_version(
        models.withColumn("terms", nested_literal(list(terms), "array<string>")), path
    )


class SavedEnsemble(NamedTuple):
    """An ensemble with its feature terms and last training day."""

    ensemble: LinearEnsemble
    terms: list[str]
    last_day: date


def load(spark: SparkSession, path: str) -> SavedEnsemble:
    """Load the latest ensemble saved to ``path``."""
    models = read_published(
        spark, path, f"{_MEMBER_SCHEMA}, terms array<string>, last_day date"
    )
    latest = models.select("terms", "last_day").orderBy(F.desc("last_day")).first()
    return SavedEnsemble(LinearEnsemble.of(models), *(latest or ([], date.min)))


def coefficients(saved_models: DataFrame) -> DataFrame:
    """Return coefficients in long format: intercept at ``pos`` 0, then terms, then the value."""
    return saved_models.selectExpr(
        "*", "posexplode(array_prepend(slopes, intercept)) AS (pos, coef)"
    ).selectExpr("shard", "pos", "get(terms, pos - 1) AS term", "coef", "n_rows")


def explode_member_predictions(predictions: DataFrame) -> DataFrame:
    """Explode ``predict_each`` output to one row per member, adding the stddev as ``spread``."""
    sum_of_squares = "aggregate(members, 0D, (sum, m) -> sum + pow(m.member_prediction - prediction, 2))"
    return predictions.selectExpr(
        "*", f"sqrt({sum_of_squares} / size(members)) AS spread"
    ).selectExpr("*", "inline(members)")


def _joined_prediction() -> Column:
    return dot("features", "slopes") + F.col("intercept")


def forecast_groups(examples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit one model per series on its ``n_train`` training rows and predict its test rows."""
    # Repartition explicitly: sparse vectors shuffle so few bytes that Spark would use 1-2 tasks.
    num_partitions = examples.sparkSession.sparkContext.defaultParallelism
    models = fit_groups(
        examples.where("NOT is_test").repartition(num_partitions, *by), by
    )
    return (
        examples.where("is_test")
        .join(models, list(by))
        .select(
            *examples.columns,
            F.expr("n_rows AS n_train"),
            _joined_prediction().alias("prediction"),
        )
    )


def sweep_ensemble_sizes(
    examples: DataFrame, shard_counts: Sequence[int], term_counts: Sequence[int]
) -> DataFrame:
    """Compute test ``rmse`` per ``(n_shards, n_terms)``, using the leading terms plus the value."""
    param_cols = ["n_shards", "n_terms"]
    param_grid = [
        dict(zip(param_cols, sizes)) for sizes in product(shard_counts, term_counts)
    ]
    term_features = "slice(features, 1, least(n_terms, size(features) - 1))"
    trials = examples.select(
        "*",
        F.inline(
            nested_literal(param_grid, "array<struct<n_shards int, n_terms int>>")
        ),
    ).withColumn(
        "features", F.expr(f"array_append({term_features}, element_at(features, -1))")
    )
    train = trials.where("NOT is_test").selectExpr("*", "step % n_shards AS shard")
    return (
        trials.where("is_test")
        .selectExpr("*", "explode(sequence(0, n_shards - 1)) AS shard")
        .join(fit_groups(train, [*param_cols, "shard"]), [*param_cols, "shard"])
        .groupBy(*param_cols, "day", "label")
        .agg(F.avg(_joined_prediction()).alias("prediction"))
        .groupBy(*param_cols)
        .agg(rms_difference("prediction", "label").alias("rmse"))
    )


def backtest(examples: DataFrame, shards: int = NUM_SHARDS) -> DataFrame:
    """Run a walk-forward backtest, predicting each test day from all ``n_train`` preceding days.

    Each new day updates only its own shard, so one fit per day is enough. The ensemble for a given
    day consists of the models fitted after each of the previous ``shards`` days.
    """
    history = assign_shards_by_step(examples, shards).selectExpr(
        "*", f"step >= n_train - {shards} AS wanted"
    )
    return (
        examples.where("is_test")
        .selectExpr("day", "step AS n_train", "value", "label", "features")
        .selectExpr("*", f"explode(sequence(n_train - {shards}, n_train - 1)) AS step")
        .join(fit_expanding_windows(history), "step")
        .groupBy("day", F.expr("bigint(n_train) AS n_train"), "value", "label")
        .agg(F.avg(_joined_prediction()).alias("prediction"))
    )


def bagged_forecast(
    examples: DataFrame, members: int, trimmed: int, seed: int = SEED
) -> DataFrame:
    """Predict the test days with members fitted on bootstrap samples of the training days.

    ``lo`` and ``hi`` are the min and max member predictions after dropping ``trimmed`` values from
    each tail. Sampling uses a seeded hash, so it is deterministic across task retries and reruns.
    """
    if members <= 2 * trimmed:
        raise ValueError("members must leave at least one prediction after trimming")
    train = examples.where("NOT is_test")
    sampled_steps = train.selectExpr(
        "step AS draw", "n_train", f"explode(sequence(0, {members - 1})) AS shard"
    ).selectExpr("shard", f"int(pmod(xxhash64({seed}L, shard, draw), n_train)) AS step")
    ensemble = LinearEnsemble.of(
        fit_groups(sampled_steps.join(train, "step"), ["shard"])
    )
    return (
        ensemble.predict_each(examples.where("is_test"))
        .selectExpr("*", "sort_array(members.member_prediction) AS ordered")
        .selectExpr(
            *examples.columns,
            "prediction",
            f"element_at(ordered, {trimmed + 1}) AS lo",
            f"element_at(ordered, -{trimmed + 1}) AS hi",
        )
    )
