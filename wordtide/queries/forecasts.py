"""Queries that run end-to-end forecasting jobs on the national series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide import defaults
from wordtide.cluster import new_scratch_path
from wordtide.operators.counts import post_counts
from wordtide.operators.examples import build_text_examples
from wordtide.operators.series import labelled_days, split_at, full_series_window
from wordtide.plans import forecast, runs, serving
from wordtide.queries.study import POSTS_CUTOFF, START_DATE
from wordtide.sources.dataset import Dataset
from wordtide.sources.term_lists import read_feature_terms

_FORECAST_COLUMNS = (
    "day",
    "value",
    "label",
    "prediction",
    "diff",
    "ratio",
    "n_train",
    "rmse",
)
_TEXT_FORECAST_COLUMNS = ("day", "label", "prediction", "ratio", "rmse")


def _count_job_kwargs(spark: SparkSession, folder: str, name: str, start: date) -> dict:
    """Build the keyword arguments for a job that trains on word counts of the feature terms."""
    dataset = Dataset(spark, folder)
    return {
        "unigrams": dataset.unigrams,
        "cases": dataset.daily_cases,
        "terms": dataset.feature_terms,
        "output": new_scratch_path(spark, name),
        "start": start,
    }


def _text_job_kwargs(spark: SparkSession, folder: str, name: str, cutoff: date) -> dict:
    """Build the keyword arguments for a job that trains on the feature terms in raw posts."""
    dataset = Dataset(spark, folder)
    return {
        "posts": dataset.posts,
        "stop_words": dataset.stop_words,
        "cases": dataset.daily_cases,
        "terms": dataset.feature_terms,
        "output": new_scratch_path(spark, name),
        "cutoff": cutoff,
    }


def training_examples(
    spark: SparkSession, folder: str, *, start: date = START_DATE
) -> DataFrame:
    """Write the daily training and test feature vectors shared by the linear and forest models."""
    examples = forecast.build_examples(
        spark, **_count_job_kwargs(spark, folder, "examples", start)
    )
    return examples.select("day", "step", "features", "label", "is_test")


def text_training_examples(
    spark: SparkSession, folder: str, *, cutoff: date = POSTS_CUTOFF
) -> DataFrame:
    """Return daily raw-text feature vectors with the overall label mean and standard deviation."""
    dataset = Dataset(spark, folder)
    terms = read_feature_terms(
        spark, dataset.feature_terms, defaults.TEXT_FEATURE_COUNT
    )
    counts = post_counts(dataset.posts, dataset.stop_words, terms)
    examples = build_text_examples(counts, labelled_days(dataset.daily_cases), terms)
    return split_at(examples, cutoff).select(
        "day",
        "features",
        "label",
        "is_test",
        F.avg("label").over(full_series_window()).alias("label_mean"),
        F.stddev_pop("label").over(full_series_window()).alias("label_sd"),
    )


def forecast_ar1(
    spark: SparkSession, folder: str, *, start: date = START_DATE
) -> DataFrame:
    """Forecast the test set with the AR(1) baseline, which uses no text features."""
    cases = Dataset(spark, folder).daily_cases
    output = new_scratch_path(spark, "baseline")
    predictions = forecast.forecast_baseline(
        spark, cases=cases, output=output, start=start
    )
    return predictions.select(*_FORECAST_COLUMNS)


def forecast_linear(
    spark: SparkSession, folder: str, *, start: date = START_DATE
) -> DataFrame:
    """Forecast the test set by averaging four linear models trained on word counts and current cases."""
    predictions = forecast.forecast_linear(
        spark, **_count_job_kwargs(spark, folder, "linear", start)
    )
    return predictions.select(*_FORECAST_COLUMNS)


def forecast_forest(
    spark: SparkSession,
    folder: str,
    *,
    start: date = START_DATE,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Forecast the test set by averaging four random forests trained on word counts and current cases."""
    job_kwargs = _count_job_kwargs(spark, folder, "forest", start)
    return forecast.forecast_forest(spark, **job_kwargs, seed=seed).select(
        *_FORECAST_COLUMNS
    )


def compare_models(
    spark: SparkSession,
    folder: str,
    *,
    start: date = START_DATE,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Compare baseline, linear ensemble and forest ensemble errors on the same test set."""
    job_kwargs = _count_job_kwargs(spark, folder, "comparison", start)
    metrics = forecast.compare_models(spark, **job_kwargs, seed=seed)
    return metrics.select("model", "n_test", "label_mean", "label_sd", "rmse")


def forecast_from_text(
    spark: SparkSession, folder: str, *, cutoff: date = POSTS_CUTOFF
) -> DataFrame:
    """Forecast the test set by averaging four linear models trained on 50 terms from raw posts."""
    predictions = forecast.forecast_from_text(
        spark, **_text_job_kwargs(spark, folder, "text", cutoff)
    )
    return predictions.select(*_TEXT_FORECAST_COLUMNS)


def forecast_from_text_sampled(
    spark: SparkSession,
    folder: str,
    *,
    cutoff: date = POSTS_CUTOFF,
    fraction: float = defaults.POST_SAMPLE_FRACTION,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Run ``forecast_from_text`` on a sample of the posts to reduce runtime."""
    job_kwargs = _text_job_kwargs(spark, folder, "sampled-text", cutoff)
    predictions = forecast.forecast_from_text(
        spark, **job_kwargs, fraction=fraction, seed=seed
    )
    return predictions.select(*_TEXT_FORECAST_COLUMNS)


def forecast_text_forest(
    spark: SparkSession,
    folder: str,
    *,
    cutoff: date = POSTS_CUTOFF,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Score the training and test sets by averaging four random forests on 50 terms from raw posts."""
    job_kwargs = _text_job_kwargs(spark, folder, "text-forest", cutoff)
    forecast.forecast_from_text(spark, **job_kwargs, estimator="forest", seed=seed)
    return spark.read.parquet(f"{job_kwargs['output']}/reports/fit_chart")


def sharded_ols_coefficients(
    spark: SparkSession, folder: str, *, start: date = START_DATE
) -> DataFrame:
    """Publish the linear ensemble fitted on the training set and return each shard's coefficients."""
    job_kwargs = _count_job_kwargs(spark, folder, "ensemble", start)
    return serving.train_ensemble(
        spark, **job_kwargs, train_fraction=defaults.TRAIN_FRACTION
    )


def forecast_unlabelled_days(
    spark: SparkSession, folder: str, *, start: date = START_DATE
) -> DataFrame:
    """Publish an ensemble trained on the full history, then use it to forecast the unlabelled days."""
    train_kwargs = _count_job_kwargs(spark, folder, "ensemble", start)
    serving.train_ensemble(spark, **train_kwargs)
    return serving.forecast_open_days(
        spark,
        unigrams=train_kwargs["unigrams"],
        cases=train_kwargs["cases"],
        models=train_kwargs["output"],
        output=new_scratch_path(spark, "open-days"),
        start=start,
    )


def counts_to_forecast_run(
    spark: SparkSession, folder: str, *, start: date = START_DATE
) -> DataFrame:
    """Run the full pipeline on word counts: vocabulary, term selection and linear forecast."""
    dataset = Dataset(spark, folder)
    predictions = runs.run_from_counts(
        spark,
        unigrams=dataset.path("unigrams"),
        cases=dataset.path("daily_cases"),
        output=new_scratch_path(spark, "counts-run"),
        start=start,
    )
    return predictions.select("day", "value", "label", "prediction")


def posts_to_forecast_run(
    spark: SparkSession, folder: str, *, cutoff: date = POSTS_CUTOFF
) -> DataFrame:
    """Run the full pipeline on raw posts, excluding test days from the vocabulary and term selection."""
    dataset = Dataset(spark, folder)
    predictions = runs.run_from_posts(
        spark,
        posts=dataset.path("posts"),
        stop_words=dataset.path("stop_words"),
        cases=dataset.path("daily_cases"),
        output=new_scratch_path(spark, "posts-run"),
        cutoff=cutoff,
    )
    return predictions.select("day", "label", "prediction")


def mixed_sources_forecast_run(
    spark: SparkSession, folder: str, *, cutoff: date = POSTS_CUTOFF
) -> DataFrame:
    """Run the full pipeline using posts for the vocabulary and forecast, and counts for term selection."""
    dataset = Dataset(spark, folder)
    predictions = runs.run_from_both_sources(
        spark,
        posts=dataset.path("posts"),
        stop_words=dataset.path("stop_words"),
        unigrams=dataset.path("unigrams"),
        cases=dataset.path("daily_cases"),
        output=new_scratch_path(spark, "mixed-run"),
        cutoff=cutoff,
    )
    return predictions.select(*_TEXT_FORECAST_COLUMNS)
