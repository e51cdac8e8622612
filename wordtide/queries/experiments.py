"""Experiments on the national models: ensemble members, hyperparameters, limitations and alternatives."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wordtide import defaults
from wordtide.cluster import run_in_parallel, materialize
from wordtide.models import baseline, linear, ridge, trees
from wordtide.operators import evaluation
from wordtide.operators.cleaning import parse_valid_unigrams
from wordtide.operators.counts import (
    counts_known_next_day,
    filter_listed_terms,
    sum_listed_terms,
    zero_rare_counts,
)
from wordtide.operators.examples import (
    build_count_examples,
    build_text_examples,
    with_value_feature,
)
from wordtide.operators.ranking import top_terms_by_score
from wordtide.operators.scoring import term_scores
from wordtide.operators.series import labelled_days, split_by_fraction
from wordtide.plans.selection import counts_and_split_days
from wordtide.queries.study import START_DATE, split_examples
from wordtide.sources.dataset import Dataset
from wordtide.sources.term_lists import read_feature_terms


def _linear_and_baseline_predictions(dataset: Dataset, start: date) -> DataFrame:
    examples = split_examples(dataset, start)
    predictions = {
        "linear": linear.forecast(examples),
        "ar1": baseline.forecast(examples),
    }
    return evaluation.union_by_model(predictions)


def _vocabulary_counts_and_days(
    dataset: Dataset, start: date
) -> tuple[DataFrame, DataFrame]:
    return counts_and_split_days(
        dataset.spark,
        dataset.unigrams,
        dataset.daily_cases,
        dataset.candidate_terms,
        start,
    )


def ensemble_member_predictions(
    spark: SparkSession,
    folder: str,
    *,
    start: date = START_DATE,
    shards: int = defaults.NUM_SHARDS,
) -> DataFrame:
    """Return each linear ensemble member's test predictions and the spread across members."""
    examples = split_examples(Dataset(spark, folder), start)
    ensemble = linear.fit(examples, shards)
    predictions = linear.explode_member_predictions(
        ensemble.predict_each(examples.where("is_test"))
    )
    return predictions.select(
        "day", "shard", "label", "member_prediction", "prediction", "spread"
    )


def forecast_hit_rates(
    spark: SparkSession, folder: str, *, start: date = START_DATE
) -> DataFrame:
    """Compute hit rates at 10%, 40% and 50% tolerance for the linear ensemble and the baseline."""
    return evaluation.hit_rates(
        _linear_and_baseline_predictions(Dataset(spark, folder), start), by=["model"]
    )


def forecast_lag_diagnostic(
    spark: SparkSession, folder: str, *, start: date = START_DATE
) -> DataFrame:
    """Correlate linear ensemble and baseline predictions with current and next-day cases to detect lag."""
    predictions = _linear_and_baseline_predictions(Dataset(spark, folder), start)
    lag_metrics = evaluation.lag_diagnostic(predictions, by=["model"])
    return lag_metrics.select("model", "r_today", "r_tomorrow", "r_actual")


def ensemble_size_sweep(
    spark: SparkSession, folder: str, *, start: date = START_DATE
) -> DataFrame:
    """Compute the linear ensemble's test error over a grid of shard and term counts."""
    examples = split_examples(Dataset(spark, folder), start)
    return linear.sweep_ensemble_sizes(
        examples, shard_counts=(1, 2, 4, 8), term_counts=(10, 25, 50, 100)
    )


def rolling_origin_backtest(
    spark: SparkSession,
    folder: str,
    *,
    start: date = START_DATE,
    shards: int = defaults.NUM_SHARDS,
) -> DataFrame:
    """Backtest the linear ensemble, refitting on all earlier days for each forecast as in production."""
    return linear.backtest(split_examples(Dataset(spark, folder), start), shards)


def point_in_time_forecast(
    spark: SparkSession, folder: str, *, start: date = START_DATE
) -> DataFrame:
    """Compare linear test forecasts from counts received by the next day and from final counts.

    Evaluating on final counts introduces look-ahead bias, because late-arriving files are not yet
    available in production.
    """
    dataset = Dataset(spark, folder)
    terms = read_feature_terms(spark, dataset.feature_terms)
    counts = materialize(
        counts_known_next_day(
            filter_listed_terms(parse_valid_unigrams(dataset.unigrams), terms)
        )
    )
    days = labelled_days(dataset.daily_cases, start=start)
    final_examples, as_of_examples = (
        build_count_examples(counts.withColumnRenamed(count_col, "n"), days, terms)
        for count_col in ("n_final", "n_known")
    )
    examples = materialize(split_by_fraction(final_examples))
    ensemble = linear.fit(examples)
    return (
        ensemble.predict(examples.where("is_test"))
        .select("day", "label", "prediction")
        .join(
            ensemble.predict(as_of_examples).selectExpr("day", "prediction AS on_time"),
            "day",
        )
        .selectExpr("*", "on_time - prediction AS shift")
    )


def selection_leakage_report(
    spark: SparkSession,
    folder: str,
    *,
    start: date = START_DATE,
    size: int = defaults.SELECTION_SIZE,
) -> DataFrame:
    """Compare the linear ensemble's test error with terms selected on all days vs. training days only.

    The difference measures the optimistic bias from leaking test data into feature selection.
    """
    counts, days = _vocabulary_counts_and_days(Dataset(spark, folder), start)

    def select_terms_and_forecast(selection_days: DataFrame) -> DataFrame:
        scores = term_scores(zero_rare_counts(counts), selection_days)
        terms = read_feature_terms(spark, top_terms_by_score(scores, "f_value", size))
        examples = build_text_examples(
            sum_listed_terms(counts, terms), days, terms, daily_minimum=0
        )
        return linear.forecast(materialize(with_value_feature(examples)))

    selection_sets = {"all_days": days, "training_days": days.where("NOT is_test")}
    forecasts = run_in_parallel(
        spark, select_terms_and_forecast, selection_sets.values()
    )
    metrics = evaluation.accuracy_metrics(
        evaluation.union_by_model(dict(zip(selection_sets, forecasts))), by=["model"]
    )
    return metrics.selectExpr("model AS selected_on", "n_test", "bias", "rmse")


def forecast_bootstrap_bagging(
    spark: SparkSession,
    folder: str,
    *,
    start: date = START_DATE,
    members: int = 50,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Return the mean and central 90% interval of predictions from bagged linear models."""
    examples = split_examples(Dataset(spark, folder), start)
    predictions = linear.bagged_forecast(
        examples, members, trimmed=members // 20, seed=seed
    )
    return predictions.select("day", "label", "prediction", "lo", "hi")


def forecast_ridge(
    spark: SparkSession, folder: str, *, start: date = START_DATE
) -> DataFrame:
    """Forecast from the full vocabulary, using L2 regularization instead of term selection."""
    counts, days = _vocabulary_counts_and_days(Dataset(spark, folder), start)
    predictions = ridge.forecast(counts, days, penalties=(10, 100, 1000))
    return predictions.selectExpr(
        "int(penalty) AS penalty", "day", "label", "prediction"
    )


def forecast_boosted_trees(
    spark: SparkSession,
    folder: str,
    *,
    start: date = START_DATE,
    tree_count: int = defaults.NUM_BOOSTED_TREES,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Return training and test predictions from an ensemble of gradient-boosted tree models."""
    examples = split_examples(Dataset(spark, folder), start)
    ensemble = trees.fit_shards(examples, trees.boosted_trees(tree_count), seed=seed)
    return ensemble.predict(examples).select(
        "day", "is_test", "value", "label", "prediction"
    )


def forest_term_importance(
    spark: SparkSession,
    folder: str,
    *,
    start: date = START_DATE,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Return the forest ensemble's feature importances for the terms and the current case count."""
    dataset = Dataset(spark, folder)
    ensemble = trees.fit_shards(
        split_examples(dataset, start), trees.random_forest(), seed=seed
    )
    return ensemble.importances(spark, read_feature_terms(spark, dataset.feature_terms))


def forest_extrapolation_report(
    spark: SparkSession,
    folder: str,
    *,
    start: date = START_DATE,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Compute the forest ensemble's test error for labels above, within and below the training range."""
    examples = split_examples(Dataset(spark, folder), start)
    test = evaluation.with_label_range(examples).where("is_test")
    predictions = trees.fit_shards(examples, trees.random_forest(), seed=seed).predict(
        test
    )
    return evaluation.accuracy_metrics(
        predictions, by=["band", "train_lo", "train_hi"]
    ).selectExpr(
        "band",
        "n_test AS n_days",
        "train_lo",
        "train_hi",
        "label_mean",
        "prediction_mean",
        "rmse",
    )
