"""Jobs that forecast a single national time series and evaluate on its most recent days."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wordtide import defaults
from wordtide.cluster import materialize
from wordtide.models import baseline, linear, trees
from wordtide.models.estimators import Estimator
from wordtide.operators.cleaning import skipped_rows
from wordtide.operators.counts import post_counts, tally_unigrams, filter_valid_counts
from wordtide.operators.evaluation import (
    accuracy_metrics,
    union_by_model,
    hit_rates,
    lag_diagnostic,
)
from wordtide.operators.examples import build_count_examples, build_text_examples
from wordtide.operators.sampling import sample_rows
from wordtide.operators.series import (
    labelled_days,
    split_at,
    split_by_fraction,
    with_step,
)
from wordtide.plans.reports import store_forecast
from wordtide.sources.layouts import DAILY_CASES, POSTS, UNIGRAMS
from wordtide.sources.readers import Source, read_input, read_stop_words
from wordtide.sources.tables import write_reports, write_table
from wordtide.sources.term_lists import read_feature_terms


def _build_examples_and_skip_counts(
    spark: SparkSession,
    unigrams: Source,
    cases: Source,
    terms: Source,
    start: date | None,
    train_fraction: float,
) -> tuple[DataFrame, DataFrame]:
    """Return train/test examples for a term list and skipped-row counts, using a single scan."""
    feature_terms = read_feature_terms(spark, terms)
    counts_by_status = tally_unigrams(
        read_input(spark, unigrams, UNIGRAMS), feature_terms
    )
    days = labelled_days(read_input(spark, cases, DAILY_CASES), start=start)
    examples = build_count_examples(
        filter_valid_counts(counts_by_status), days, feature_terms
    )
    return materialize(split_by_fraction(examples, train_fraction)), skipped_rows(
        counts_by_status
    )


def build_examples(
    spark: SparkSession,
    *,
    unigrams: Source,
    cases: Source,
    terms: Source,
    output: str,
    start: date | None = None,
    train_fraction: float = defaults.TRAIN_FRACTION,
) -> DataFrame:
    """Write the labelled feature vectors, split into training and test sets."""
    examples, skip_counts = _build_examples_and_skip_counts(
        spark, unigrams, cases, terms, start, train_fraction
    )
    write_reports(spark, output, {"skipped_rows": skip_counts})
    return write_table(examples, output, "examples")


def forecast_baseline(
    spark: SparkSession,
    *,
    cases: Source,
    output: str,
    start: date | None = None,
    train_fraction: float = defaults.TRAIN_FRACTION,
) -> DataFrame:
    """Forecast next-day cases from today's cases only, as a baseline for the text-based models."""
    days = labelled_days(read_input(spark, cases, DAILY_CASES), start=start)
    examples = materialize(split_by_fraction(days, train_fraction))
    predictions = baseline.forecast(examples)
    return store_forecast(examples, predictions, output, line=baseline.fit(examples))


def forecast_linear(
    spark: SparkSession,
    *,
    unigrams: Source,
    cases: Source,
    terms: Source,
    output: str,
    start: date | None = None,
    train_fraction: float = defaults.TRAIN_FRACTION,
    shards: int = defaults.NUM_SHARDS,
) -> DataFrame:
    """Forecast next-day cases from word counts and today's cases with averaged linear models."""
    examples, skip_counts = _build_examples_and_skip_counts(
        spark, unigrams, cases, terms, start, train_fraction
    )
    predictions = linear.forecast(examples, shards)
    return store_forecast(
        examples, predictions, output, shards, skipped_rows=skip_counts
    )


def forecast_forest(
    spark: SparkSession,
    *,
    unigrams: Source,
    cases: Source,
    terms: Source,
    output: str,
    start: date | None = None,
    train_fraction: float = defaults.TRAIN_FRACTION,
    shards: int = defaults.NUM_SHARDS,
    tree_count: int = defaults.NUM_TREES,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Forecast next-day cases from word counts and today's cases with averaged random forests."""
    examples, skip_counts = _build_examples_and_skip_counts(
        spark, unigrams, cases, terms, start, train_fraction
    )
    forest_ensemble = trees.fit_shards(
        examples, trees.random_forest(tree_count), shards, seed
    )
    predictions = forest_ensemble.predict(examples.where("is_test"))
    return store_forecast(
        examples, predictions, output, shards, skipped_rows=skip_counts
    )


def compare_models(
    spark: SparkSession,
    *,
    unigrams: Source,
    cases: Source,
    terms: Source,
    output: str,
    start: date | None = None,
    train_fraction: float = defaults.TRAIN_FRACTION,
    shards: int = defaults.NUM_SHARDS,
    tree_count: int = defaults.NUM_TREES,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Evaluate the baseline, linear ensemble and random forest ensemble on the same test days."""
    examples, skip_counts = _build_examples_and_skip_counts(
        spark, unigrams, cases, terms, start, train_fraction
    )
    forest_ensemble = trees.fit_shards(
        examples, trees.random_forest(tree_count), shards, seed
    )
    predictions = {
        "ar1": baseline.forecast(examples),
        "linear": linear.forecast(examples, shards),
        "forest": forest_ensemble.predict(examples.where("is_test")),
    }
    stored = write_table(union_by_model(predictions), output, "predictions")
    reports = {
        "accuracy": accuracy_metrics(stored, ["model"]),
        "hit_rates": hit_rates(stored, ["model"]),
        "lag": lag_diagnostic(stored, ["model"]),
        "skipped_rows": skip_counts,
    }
    write_reports(spark, output, reports)
    return reports["accuracy"]


def store_text_forecast(
    counts: DataFrame,
    days: DataFrame,
    feature_terms: Sequence[str],
    output: str,
    cutoff: date,
    daily_minimum: int,
    estimator: Estimator,
) -> DataFrame:
    """Train an ensemble on term counts from posts before ``cutoff`` and write its forecast.

    The ``fit_chart`` report also includes predictions for the training days.
    """
    examples = build_text_examples(counts, days, feature_terms, daily_minimum)
    examples = materialize(split_at(with_step(examples), cutoff))
    predictions = estimator.fit(examples).predict(examples)
    return store_forecast(
        examples,
        predictions.where("is_test"),
        output,
        estimator.shards,
        test_vectors=examples.where("is_test").select("day", "features"),
        fit_chart=predictions.select("day", "is_test", "label", "prediction"),
    )


def forecast_from_text(
    spark: SparkSession,
    *,
    posts: Source,
    cases: Source,
    terms: Source,
    output: str,
    cutoff: date,
    stop_words: Source | None = None,
    term_count: int = defaults.TEXT_FEATURE_COUNT,
    daily_minimum: int = defaults.MIN_DAILY_COUNT,
    estimator: str = "linear",
    shards: int = defaults.NUM_SHARDS,
    tree_count: int = defaults.NUM_TREES,
    fraction: float = 1.0,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Forecast next-day cases from raw posts only, without using today's cases as a feature."""
    estimator_config = Estimator(estimator, shards, tree_count, seed)
    feature_terms = read_feature_terms(spark, terms, term_count)
    sampled_posts = sample_rows(read_input(spark, posts, POSTS), fraction, seed)
    counts = post_counts(
        sampled_posts, read_stop_words(spark, stop_words), feature_terms
    )
    days = labelled_days(read_input(spark, cases, DAILY_CASES))
    return store_text_forecast(
        counts, days, feature_terms, output, cutoff, daily_minimum, estimator_config
    )
