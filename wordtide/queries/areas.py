"""Forecasting and evaluation queries over the time series of each reporting area."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide import defaults
from wordtide.cluster import joins_in_place, materialize, new_scratch_path, small_tasks
from wordtide.functions.statistics import snap_to_zero
from wordtide.models import baseline, linear
from wordtide.operators import evaluation, revisions, scoring, sketches
from wordtide.operators.counts import vocabulary_post_counts
from wordtide.operators.examples import AREA_DAY_KEY
from wordtide.operators.series import (
    AREA_KEY,
    build_case_series,
    label_series,
    labelled_days,
    split_by_fraction,
)
from wordtide.plans import areas
from wordtide.queries.study import POSTS_CUTOFF, START_DATE
from wordtide.sources.dataset import Dataset


def _split_days(dataset: Dataset, start: date) -> DataFrame:
    return split_by_fraction(
        labelled_days(dataset.area_cases, AREA_KEY, start), by=AREA_KEY
    )


def _baseline_predictions(dataset: Dataset, start: date) -> DataFrame:
    return baseline.forecast(_split_days(dataset, start), AREA_KEY)


def _text_inputs(dataset: Dataset, cutoff: date) -> dict:
    return {
        "posts": dataset.posts,
        "stop_words": dataset.stop_words,
        "cases": dataset.area_cases,
        "terms": dataset.feature_terms,
        "cutoff": cutoff,
    }


def area_next_day_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label each area's daily rows with its next reported value."""
    return labelled_days(Dataset(spark, folder).area_cases, AREA_KEY)


def area_split_summary(
    spark: SparkSession, folder: str, *, start: date = START_DATE
) -> DataFrame:
    """Summarize each area's chronological 80:20 split, with label statistics to put errors in context."""
    summary = evaluation.split_summary(
        _split_days(Dataset(spark, folder), start), AREA_KEY
    )
    return summary.withColumns(
        snap_to_zero("test_mean", "test_sd", "all_mean", "all_sd")
    )


def current_value_f_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Run a per-area F-test of current cases as a predictor of next-day cases."""
    scores = scoring.score_value_feature(area_next_day_labels(spark, folder), AREA_KEY)
    return scores.withColumns(snap_to_zero("f_value"))


def area_ar1_fit(
    spark: SparkSession, folder: str, *, start: date = START_DATE
) -> DataFrame:
    """Fit and publish one AR(1) baseline per area."""
    cases = Dataset(spark, folder).area_cases
    output = new_scratch_path(spark, "area-lines")
    return areas.fit_area_baselines(
        spark, cases=cases, output=output, start=start
    ).drop("cutoff")


def area_ar1_forecast(
    spark: SparkSession, folder: str, *, start: date = START_DATE
) -> DataFrame:
    """Write baseline predictions and errors for each area's test set."""
    cases = Dataset(spark, folder).area_cases
    output = new_scratch_path(spark, "area-baselines")
    return areas.forecast_area_baselines(spark, cases=cases, output=output, start=start)


def area_forecast_accuracy(
    spark: SparkSession, folder: str, *, start: date = START_DATE
) -> DataFrame:
    """Compute each area's baseline RMSE and count predictions within 10%, 40% and 50% of actuals."""
    return (
        evaluation.accuracy_metrics(
            _baseline_predictions(Dataset(spark, folder), start), AREA_KEY
        )
        .withColumns(snap_to_zero("rmse"))
        .select("area_id", "n_test", "rmse", "within_10", "within_40", "within_50")
    )


def area_ratio_histogram(
    spark: SparkSession, folder: str, *, start: date = START_DATE
) -> DataFrame:
    """Build a ten-bin histogram of predicted-to-actual ratios for each area's baseline."""
    predictions = _baseline_predictions(Dataset(spark, folder), start)
    return evaluation.ratio_histogram(predictions, AREA_KEY).withColumns(
        snap_to_zero("lo", "hi")
    )


def area_lag_diagnostic(
    spark: SparkSession, folder: str, *, start: date = START_DATE
) -> DataFrame:
    """Check whether each area's baseline lags the actuals and whether it beats a naive forecast."""
    metric_cols = ("to_today", "to_tomorrow", "naive_rmse", "r_actual")
    lag_metrics = evaluation.lag_diagnostic(
        _baseline_predictions(Dataset(spark, folder), start), AREA_KEY
    )
    return lag_metrics.withColumns(snap_to_zero(*metric_cols)).select(
        "area_id", *metric_cols, "lagging"
    )


def area_forecast_trend(
    spark: SparkSession, folder: str, *, start: date = START_DATE
) -> DataFrame:
    """Return actual and predicted cases by time step in each area's test period."""
    trend = evaluation.trend(
        _baseline_predictions(Dataset(spark, folder), start), AREA_KEY
    )
    return trend.withColumns(snap_to_zero("cases"))


def approx_ratio_quantiles(
    spark: SparkSession, folder: str, *, start: date = START_DATE
) -> DataFrame:
    """Compute approximate daily quantiles of baseline predicted-to-actual ratios across areas."""
    errors = evaluation.with_errors(
        _baseline_predictions(Dataset(spark, folder), start)
    )
    quantiles = sketches.percentiles(errors, "ratio", percents=(10, 50, 90), by=["day"])
    return quantiles.withColumnRenamed("n", "n_areas")


def area_walk_forward_ar1(
    spark: SparkSession, folder: str, *, start: date = START_DATE
) -> DataFrame:
    """Run walk-forward validation of each area's baseline, refitting daily on earlier data only."""
    days = labelled_days(Dataset(spark, folder).area_cases, AREA_KEY, start)
    return (
        baseline.walk_forward(days, AREA_KEY)
        .withColumns(snap_to_zero("prediction"))
        .select("area_id", "day", "n_train", "value", "label", "prediction")
    )


def area_weekday_errors(
    spark: SparkSession, folder: str, *, start: date = START_DATE
) -> DataFrame:
    """Compute each area's walk-forward baseline error by target weekday.

    Monday is 1. Bias on particular weekdays indicates weekly seasonality in reporting that the
    AR(1) model cannot capture.
    """
    days = labelled_days(Dataset(spark, folder).area_cases, AREA_KEY, start)
    predictions = baseline.walk_forward(days, AREA_KEY).withColumn(
        "weekday", F.weekday("label_day") + 1
    )
    return (
        evaluation.accuracy_metrics(predictions, by=["area_id", "weekday"])
        .withColumns(snap_to_zero("bias", "rmse"))
        .select("area_id", "weekday", "n_test", "label_mean", "bias", "rmse")
    )


def area_revision_impact(
    spark: SparkSession, folder: str, *, start: date = START_DATE
) -> DataFrame:
    """Fit each area's baseline separately on its ``first`` and ``revised`` case counts.

    A large difference between the fits means revisions have made the stored model stale.
    """
    dataset = Dataset(spark, folder)
    group_cols = ["area_id", "figures"]
    series = revisions.first_and_revised_series(
        dataset.area_cases, dataset.case_revisions
    )
    days = split_by_fraction(label_series(series, group_cols, start), by=group_cols)
    models = baseline.fit(days, group_cols).drop("cutoff")
    return models.withColumns(snap_to_zero("slope", "intercept", "train_rmse"))


def area_as_of_backtest(
    spark: SparkSession, folder: str, *, start: date = START_DATE
) -> DataFrame:
    """Backtest each area's baseline against final values, using the data available as of each Sunday.

    Late-arriving reports and later revisions are excluded, as they would be unavailable in production.
    """
    dataset = Dataset(spark, folder)
    origins = revisions.reported_sundays(dataset.area_cases, start)
    as_of_series = revisions.point_in_time_series(
        dataset.area_cases, dataset.case_revisions, origins, start
    )
    forecasts = baseline.forecast_latest(
        as_of_series, [*AREA_KEY, "origin"], ["next_final"], labelled=True
    )
    return forecasts.withColumns(snap_to_zero("prediction")).selectExpr(
        *AREA_KEY,
        "origin",
        "n_train",
        "last_day",
        "value",
        "prediction",
        "next_final AS actual"
    )


def area_recursive_forecast(
    spark: SparkSession,
    folder: str,
    *,
    start: date = START_DATE,
    days_ahead: int = defaults.DAYS_AHEAD
) -> DataFrame:
    """Generate a recursive multi-step baseline forecast from each area's last observation."""
    series = build_case_series(Dataset(spark, folder).area_cases, AREA_KEY)
    forecasts = baseline.project(series, horizons=days_ahead, by=AREA_KEY, start=start)
    return forecasts.withColumns(snap_to_zero("prediction"))


def area_term_selection(
    spark: SparkSession, folder: str, *, size: int = defaults.SELECTION_SIZE
) -> DataFrame:
    """Select the vocabulary terms in each area's posts that best predict its next-day cases."""
    dataset = Dataset(spark, folder)
    with small_tasks(spark, dataset.posts, dataset.area_cases), joins_in_place(spark):
        counts = vocabulary_post_counts(
            dataset.posts, dataset.stop_words, dataset.candidate_terms, AREA_DAY_KEY
        )
        days = labelled_days(dataset.area_cases, AREA_KEY)
        return materialize(
            scoring.top_terms_per_series(materialize(counts), days, AREA_KEY, size)
        )


def area_text_forecast(
    spark: SparkSession, folder: str, *, cutoff: date = POSTS_CUTOFF
) -> DataFrame:
    """Forecast each area's test set with a linear model trained on its own posts and cases."""
    examples = areas.split_area_examples(
        spark, **_text_inputs(Dataset(spark, folder), cutoff)
    )
    return (
        linear.forecast_groups(examples, AREA_KEY)
        .withColumns(snap_to_zero("prediction"))
        .select("area_id", "day", "n_train", "label", "prediction")
    )


def pooled_area_linear(
    spark: SparkSession, folder: str, *, cutoff: date = POSTS_CUTOFF
) -> DataFrame:
    """Forecast all areas' test sets with one linear ensemble fitted on their pooled training data."""
    inputs = _text_inputs(Dataset(spark, folder), cutoff)
    output = new_scratch_path(spark, "pooled-linear")
    return areas.forecast_pooled_linear(spark, **inputs, output=output)


def pooled_area_forest(
    spark: SparkSession,
    folder: str,
    *,
    cutoff: date = POSTS_CUTOFF,
    seed: int = defaults.SEED
) -> DataFrame:
    """Forecast all areas' test sets with one forest ensemble fitted on their pooled training data."""
    inputs = _text_inputs(Dataset(spark, folder), cutoff)
    output = new_scratch_path(spark, "pooled-forest")
    return areas.forecast_pooled_forest(spark, **inputs, output=output, seed=seed)


def area_model_comparison(
    spark: SparkSession, folder: str, *, cutoff: date = POSTS_CUTOFF
) -> DataFrame:
    """Compare each area's test error with and without text features to show where posts help."""
    inputs = _text_inputs(Dataset(spark, folder), cutoff)
    output = new_scratch_path(spark, "area-comparison")
    return (
        areas.compare_area_models(spark, **inputs, output=output)
        .withColumns(snap_to_zero("bias", "rmse"))
        .select("area_id", "model", "n_test", "bias", "rmse")
    )
