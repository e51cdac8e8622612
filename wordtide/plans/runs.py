"""Resumable pipelines from raw input through vocabulary and feature selection to a forecast.

Stages exchange data only through their stored outputs. Each pipeline returns its stored predictions,
or ``None`` if ``stage`` targets an earlier stage. ``fraction`` samples the text rows; sampled
counts are not rescaled before the daily minimum is applied.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide import defaults
from wordtide.cluster import broadcast_if_small, materialize
from wordtide.models import linear
from wordtide.models.estimators import Estimator
from wordtide.operators.cleaning import IS_VALID, classify_for_vocabulary, skipped_rows
from wordtide.operators.counts import (
    filter_listed_terms,
    post_counts,
    sum_counts,
    sum_listed_terms,
    zero_rare_counts,
)
from wordtide.operators.examples import build_count_examples
from wordtide.operators.ranking import top_terms_by_count
from wordtide.operators.sampling import sample_rows
from wordtide.operators.series import labelled_days, split_by_fraction
from wordtide.plans.forecast import forecast_from_text, store_text_forecast
from wordtide.plans.reports import store_forecast
from wordtide.plans.selection import publish_selection, select_terms
from wordtide.plans.stages import StageRunner, fingerprint
from wordtide.plans.vocabulary import build_text_vocabulary
from wordtide.sources.layouts import DAILY_CASES, POSTS, UNIGRAMS
from wordtide.sources.readers import read_input, read_stop_words
from wordtide.sources.tables import publish_version, write_reports, write_table
from wordtide.sources.term_lists import read_feature_terms, read_term_list

_PIPELINE_STAGES = ("vocabulary", "selection", "forecast")
_COUNT_SCHEMA = "day date, term string, n bigint"


def _read_predictions(
    spark: SparkSession, runner: StageRunner, stage: str | None
) -> DataFrame | None:
    if stage not in (None, "forecast"):
        return None
    return spark.read.parquet(f"{runner.path('forecast')}/predictions")


def _sampling_config(fraction: float, seed: int) -> tuple[float, int] | None:
    """Return a stage's sampling settings, or ``None`` if it uses all rows and the seed is irrelevant."""
    return None if fraction == 1 else (fraction, seed)


def run_from_counts(
    spark: SparkSession,
    *,
    unigrams: str,
    cases: str,
    output: str,
    stage: str | None = None,
    start: date | None = None,
    vocabulary_size: int = defaults.COUNT_VOCABULARY_SIZE,
    term_count: int = defaults.SELECTION_SIZE,
    daily_minimum: int = defaults.MIN_DAILY_COUNT,
    train_fraction: float = defaults.TRAIN_FRACTION,
    shards: int = defaults.NUM_SHARDS,
    fraction: float = 1.0,
    seed: int = defaults.SEED,
) -> DataFrame | None:
    """Run the counts, vocabulary, selection and linear forecast stages on word counts.

    Only the first stage reads the raw word-count files; the rest use its totals by day and term.
    """
    runner = StageRunner(spark, output, ("counts", *_PIPELINE_STAGES), stage)

    def read_daily_counts() -> DataFrame:
        schema = f"status string, {_COUNT_SCHEMA}, n_complete bigint"
        return spark.read.schema(schema).parquet(f"{runner.path('counts')}/daily")

    def aggregate_counts(stage_dir: str) -> None:
        sampled_unigrams = sample_rows(
            read_input(spark, unigrams, UNIGRAMS), fraction, seed
        )
        counts_by_status = (
            classify_for_vocabulary(sampled_unigrams)
            .groupBy("status", "day", "term")
            .agg(
                F.expr("sum(n) AS n"),
                F.expr("sum(n_complete) AS n_complete"),
                F.expr("count(*) AS n_rows"),
            )
        )
        stored = write_table(
            counts_by_status, stage_dir, "daily", partition_by=["status"]
        )
        write_reports(spark, stage_dir, {"skipped_rows": skipped_rows(stored)})

    def build_vocabulary(stage_dir: str) -> None:
        complete_counts = (
            read_daily_counts()
            .selectExpr("term", "n_complete AS n")
            .where("n IS NOT NULL")
        )
        publish_version(
            top_terms_by_count(sum_counts(complete_counts, by=()), vocabulary_size),
            stage_dir,
        )

    def select_features(stage_dir: str) -> None:
        vocabulary = read_term_list(spark, runner.path("vocabulary"))
        counts = materialize(
            sum_listed_terms(read_daily_counts().where(IS_VALID), vocabulary)
        )
        days = labelled_days(read_input(spark, cases, DAILY_CASES))
        publish_selection(
            zero_rare_counts(counts, daily_minimum), days, stage_dir, term_count, "r2"
        )

    def run_forecast(stage_dir: str) -> None:
        feature_terms = read_feature_terms(spark, runner.path("selection"))
        counts = filter_listed_terms(read_daily_counts().where(IS_VALID), feature_terms)
        days = labelled_days(read_input(spark, cases, DAILY_CASES), start=start)
        examples = build_count_examples(counts, days, feature_terms)
        examples = materialize(split_by_fraction(examples, train_fraction))
        store_forecast(examples, linear.forecast(examples, shards), stage_dir, shards)

    runner.run(
        "counts",
        aggregate_counts,
        inputs=fingerprint(spark, unigrams),
        sample=_sampling_config(fraction, seed),
    )
    runner.run("vocabulary", build_vocabulary, size=vocabulary_size)
    runner.run(
        "selection",
        select_features,
        cases=fingerprint(spark, cases),
        size=term_count,
        minimum=daily_minimum,
    )
    runner.run(
        "forecast",
        run_forecast,
        start=start,
        train_fraction=train_fraction,
        shards=shards,
    )
    return _read_predictions(spark, runner, stage)


def run_from_posts(
    spark: SparkSession,
    *,
    posts: str,
    cases: str,
    output: str,
    cutoff: date,
    stop_words: str | None = None,
    stage: str | None = None,
    vocabulary_size: int = defaults.TEXT_VOCABULARY_SIZE,
    term_count: int = defaults.TEXT_FEATURE_COUNT,
    daily_minimum: int = defaults.MIN_DAILY_COUNT,
    estimator: str = "linear",
    shards: int = defaults.NUM_SHARDS,
    tree_count: int = defaults.NUM_TREES,
    fraction: float = 1.0,
    seed: int = defaults.SEED,
) -> DataFrame | None:
    """Run the counts, vocabulary, selection and forecast stages on raw posts.

    Posts are tokenized once. To prevent test data leakage, the vocabulary and selection stages use
    only the training days, which are the labelled days before ``cutoff``.
    """
    estimator_config = Estimator(estimator, shards, tree_count, seed)
    runner = StageRunner(spark, output, ("counts", *_PIPELINE_STAGES), stage)

    def read_daily_counts() -> DataFrame:
        return spark.read.schema(_COUNT_SCHEMA).parquet(
            f"{runner.path('counts')}/daily"
        )

    def read_labelled_days() -> DataFrame:
        return labelled_days(read_input(spark, cases, DAILY_CASES))

    def read_training_days() -> DataFrame:
        return read_labelled_days().where(F.col("day") < cutoff)

    def aggregate_counts(stage_dir: str) -> None:
        sampled_posts = sample_rows(read_input(spark, posts, POSTS), fraction, seed)
        stop_words_df = read_stop_words(spark, stop_words)
        counts = post_counts(
            sampled_posts, stop_words_df, min_length=defaults.VOCABULARY_MIN_LENGTH
        )
        write_table(counts, stage_dir, "daily")

    def build_vocabulary(stage_dir: str) -> None:
        training_days = broadcast_if_small(read_training_days().select("day"))
        counts = (
            read_daily_counts()
            .where("term IS NOT NULL")
            .join(training_days, "day", "left_semi")
        )
        publish_version(
            top_terms_by_count(sum_counts(counts, by=()), vocabulary_size), stage_dir
        )

    def select_features(stage_dir: str) -> None:
        vocabulary = read_term_list(spark, runner.path("vocabulary"))
        counts = zero_rare_counts(
            materialize(sum_listed_terms(read_daily_counts(), vocabulary)),
            daily_minimum,
        )
        publish_selection(counts, read_training_days(), stage_dir, term_count, "r2")

    def run_forecast(stage_dir: str) -> None:
        feature_terms = read_feature_terms(spark, runner.path("selection"))
        counts = sum_listed_terms(read_daily_counts(), feature_terms)
        store_text_forecast(
            counts,
            read_labelled_days(),
            feature_terms,
            stage_dir,
            cutoff,
            daily_minimum,
            estimator_config,
        )

    text_fingerprints = [fingerprint(spark, path) for path in (posts, stop_words)]
    runner.run(
        "counts",
        aggregate_counts,
        inputs=text_fingerprints,
        sample=_sampling_config(fraction, seed),
    )
    runner.run("vocabulary", build_vocabulary, size=vocabulary_size, cutoff=cutoff)
    runner.run(
        "selection",
        select_features,
        cases=fingerprint(spark, cases),
        size=term_count,
        minimum=daily_minimum,
    )
    runner.run("forecast", run_forecast, estimator=estimator_config)
    return _read_predictions(spark, runner, stage)


def run_from_both_sources(
    spark: SparkSession,
    *,
    posts: str,
    unigrams: str,
    cases: str,
    output: str,
    cutoff: date,
    stop_words: str | None = None,
    stage: str | None = None,
    vocabulary_size: int = defaults.TEXT_VOCABULARY_SIZE,
    size: int = defaults.SELECTION_SIZE,
    term_count: int = defaults.TEXT_FEATURE_COUNT,
    daily_minimum: int = defaults.MIN_DAILY_COUNT,
    estimator: str = "linear",
    shards: int = defaults.NUM_SHARDS,
    tree_count: int = defaults.NUM_TREES,
    fraction: float = 1.0,
    seed: int = defaults.SEED,
) -> DataFrame | None:
    """Build a vocabulary from posts, select features on word counts, then forecast from posts.

    Use this when the word counts have a longer history than the posts, so that terms are scored on
    more days. The vocabulary is always built from all posts.
    """
    estimator_config = Estimator(estimator, shards, tree_count, seed)
    sampling_config = _sampling_config(fraction, seed)
    runner = StageRunner(spark, output, _PIPELINE_STAGES, stage)

    def build_vocabulary(stage_dir: str) -> None:
        build_text_vocabulary(
            spark,
            posts=posts,
            stop_words=stop_words,
            output=stage_dir,
            size=vocabulary_size,
        )

    def select_features(stage_dir: str) -> None:
        select_terms(
            spark,
            unigrams=unigrams,
            cases=cases,
            vocabulary=runner.path("vocabulary"),
            output=stage_dir,
            size=size,
            daily_minimum=daily_minimum,
            fraction=fraction,
            seed=seed,
        )

    def run_forecast(stage_dir: str) -> None:
        forecast_from_text(
            spark,
            posts=posts,
            stop_words=stop_words,
            cases=cases,
            terms=runner.path("selection"),
            output=stage_dir,
            cutoff=cutoff,
            term_count=term_count,
            daily_minimum=daily_minimum,
            estimator=estimator,
            shards=shards,
            tree_count=tree_count,
            fraction=fraction,
            seed=seed,
        )

    text_fingerprints = [fingerprint(spark, path) for path in (posts, stop_words)]
    count_fingerprints = [fingerprint(spark, path) for path in (unigrams, cases)]
    runner.run(
        "vocabulary", build_vocabulary, inputs=text_fingerprints, size=vocabulary_size
    )
    runner.run(
        "selection",
        select_features,
        inputs=count_fingerprints,
        size=size,
        minimum=daily_minimum,
        sample=sampling_config,
    )
    runner.run(
        "forecast",
        run_forecast,
        cutoff=cutoff,
        term_count=term_count,
        estimator=estimator_config,
    )
    return _read_predictions(spark, runner, stage)
