"""Jobs that model the time series of all reporting areas in a single run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wordtide import defaults
from wordtide.cluster import materialize
from wordtide.functions.statistics import snap_to_zero
from wordtide.models import baseline, linear
from wordtide.models.least_squares import fit_large_shards
from wordtide.models.linear import LinearEnsemble
from wordtide.models.trees import TreeEnsemble, random_forest
from wordtide.operators.evaluation import (
    accuracy_metrics,
    union_by_model,
    with_errors,
    with_identity_line,
)
from wordtide.operators.examples import (
    AREA_DAY_KEY,
    build_area_examples,
    assign_shards_by_day,
    assign_shards_within_area,
    shard_sizes,
)
from wordtide.operators.series import (
    AREA_KEY,
    labelled_days,
    split_at,
    split_by_fraction,
)
from wordtide.sources.layouts import AREA_CASES, AREA_POSTS
from wordtide.sources.readers import Source, read_input, read_stop_words
from wordtide.sources.tables import publish_version, write_reports, write_table
from wordtide.sources.term_lists import read_feature_terms


def fit_area_baselines(
    spark: SparkSession,
    *,
    cases: Source,
    output: str,
    start: date | None = None,
    train_fraction: float = defaults.TRAIN_FRACTION,
) -> DataFrame:
    """Fit a baseline on each area's training days and publish its coefficients and first test day."""
    days = labelled_days(read_input(spark, cases, AREA_CASES), AREA_KEY, start)
    coefficients = baseline.fit(
        split_by_fraction(days, train_fraction, AREA_KEY), AREA_KEY
    )
    return publish_version(
        coefficients.withColumns(snap_to_zero("slope", "intercept", "train_rmse")),
        output,
    )


def forecast_area_baselines(
    spark: SparkSession,
    *,
    cases: Source,
    output: str,
    start: date | None = None,
    train_fraction: float = defaults.TRAIN_FRACTION,
) -> DataFrame:
    """Write the baseline predictions and errors for each area's test days."""
    days = labelled_days(read_input(spark, cases, AREA_CASES), AREA_KEY, start)
    predictions = baseline.forecast(
        split_by_fraction(days, train_fraction, AREA_KEY), AREA_KEY
    )
    errors = with_errors(
        predictions.selectExpr("area_id", "day", "value", "label", "prediction")
    )
    errors = errors.withColumns(snap_to_zero("prediction", "diff", "ratio"))
    return write_table(with_identity_line(errors, AREA_KEY), output, "predictions")


def split_area_examples(
    spark: SparkSession,
    posts: Source,
    stop_words: Source | None,
    cases: Source,
    terms: Source,
    cutoff: date,
    term_count: int = defaults.TEXT_FEATURE_COUNT,
) -> DataFrame:
    """Build and materialize examples for all areas, with a train/test split at ``cutoff``."""
    examples = build_area_examples(
        read_input(spark, posts, AREA_POSTS),
        read_stop_words(spark, stop_words),
        labelled_days(read_input(spark, cases, AREA_CASES), AREA_KEY).drop("label_day"),
        read_feature_terms(spark, terms, term_count),
    )
    return materialize(split_at(examples, cutoff))


def _fit_pooled_linear(train: DataFrame) -> LinearEnsemble:
    return LinearEnsemble.of(fit_large_shards(train))


def _store_pooled(
    ensemble: LinearEnsemble | TreeEnsemble,
    train: DataFrame,
    examples: DataFrame,
    output: str,
) -> DataFrame:
    predictions = ensemble.predict(examples.where("is_test")).drop(
        "features", "is_test"
    )
    stored = write_table(predictions, output, "predictions")
    reports = {"shards": shard_sizes(train), "accuracy": accuracy_metrics(stored)}
    write_reports(examples.sparkSession, output, reports)
    return stored


def forecast_pooled_linear(
    spark: SparkSession,
    *,
    posts: Source,
    cases: Source,
    terms: Source,
    output: str,
    cutoff: date,
    stop_words: Source | None = None,
    term_count: int = defaults.TEXT_FEATURE_COUNT,
    shards: int = defaults.NUM_SHARDS,
) -> DataFrame:
    """Train one linear ensemble on the posts and cases of all areas, and forecast each area."""
    examples = split_area_examples(
        spark, posts, stop_words, cases, terms, cutoff, term_count
    )
    train = assign_shards_by_day(examples.where("NOT is_test"), shards)
    return _store_pooled(_fit_pooled_linear(train), train, examples, output)


def forecast_pooled_forest(
    spark: SparkSession,
    *,
    posts: Source,
    cases: Source,
    terms: Source,
    output: str,
    cutoff: date,
    stop_words: Source | None = None,
    term_count: int = defaults.TEXT_FEATURE_COUNT,
    shards: int = defaults.NUM_SHARDS,
    tree_count: int = defaults.NUM_TREES,
    max_depth: int = 5,
    split_points: int = defaults.POOLED_SPLIT_POINTS,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Train one random forest ensemble on the posts and cases of all areas, and forecast each area.

    Tree depth and candidate split points are capped because fully grown trees with exact splits
    would be as large as the training data.
    """
    examples = split_area_examples(
        spark, posts, stop_words, cases, terms, cutoff, term_count
    )
    train = assign_shards_within_area(examples.where("NOT is_test"), shards)
    learner = random_forest(tree_count, max_depth)
    ensemble = TreeEnsemble.fit(train, learner, seed, AREA_DAY_KEY, split_points)
    return _store_pooled(ensemble, train, examples, output)


def compare_area_models(
    spark: SparkSession,
    *,
    posts: Source,
    cases: Source,
    terms: Source,
    output: str,
    cutoff: date,
    stop_words: Source | None = None,
    term_count: int = defaults.TEXT_FEATURE_COUNT,
    shards: int = defaults.NUM_SHARDS,
) -> DataFrame:
    """Evaluate four models on the same test days in each area and write their predictions.

    ``repeat`` is the naive forecast (today's value), ``ar1`` is the per-area baseline, ``own`` is a
    per-area linear model of posts and cases, and ``pooled`` is the linear ensemble trained on all
    areas. Areas without training data get only ``repeat`` and ``pooled`` predictions.
    """
    examples = split_area_examples(
        spark, posts, stop_words, cases, terms, cutoff, term_count
    )
    test = examples.where("is_test")
    pooled_model = _fit_pooled_linear(
        assign_shards_by_day(examples.where("NOT is_test"), shards)
    )
    predictions = {
        "repeat": test.selectExpr("*", "double(value) AS prediction"),
        "ar1": baseline.forecast(examples, AREA_KEY),
        "own": linear.forecast_groups(examples, AREA_KEY),
        "pooled": pooled_model.predict(test),
    }
    stored = write_table(union_by_model(predictions, AREA_KEY), output, "predictions")
    write_reports(spark, output, {"accuracy": accuracy_metrics(stored, ["model"])})
    return write_table(
        accuracy_metrics(stored, [*AREA_KEY, "model"]), output, "area_accuracy"
    )
