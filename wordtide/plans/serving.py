"""Production forecasting: one job trains and saves the ensemble, and another runs batch inference."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide import defaults
from wordtide.models import linear
from wordtide.operators.counts import listed_unigram_counts
from wordtide.operators.examples import build_count_examples
from wordtide.operators.series import (
    build_case_series,
    labelled_days,
    filter_since,
    split_by_fraction,
    with_next_report,
)
from wordtide.sources.dated_table import DatedTable
from wordtide.sources.layouts import DAILY_CASES, UNIGRAMS
from wordtide.sources.readers import Source, read_input
from wordtide.sources.term_lists import read_feature_terms


def train_ensemble(
    spark: SparkSession,
    *,
    unigrams: Source,
    cases: Source,
    terms: Source,
    output: str,
    start: date | None = None,
    train_fraction: float = 1.0,
    shards: int = defaults.NUM_SHARDS,
) -> DataFrame:
    """Fit the linear ensemble, on the full history by default, and publish it with its feature terms.

    Returns the fitted coefficients.
    """
    feature_terms = read_feature_terms(spark, terms)
    counts = listed_unigram_counts(read_input(spark, unigrams, UNIGRAMS), feature_terms)
    days = labelled_days(read_input(spark, cases, DAILY_CASES), start=start)
    examples = split_by_fraction(
        build_count_examples(counts, days, feature_terms), train_fraction
    )
    models = linear.fit_shards(examples.where("NOT is_test"), shards)
    return linear.coefficients(linear.save(models, feature_terms, output))


def forecast_open_days(
    spark: SparkSession,
    *,
    unigrams: Source,
    cases: Source,
    models: str,
    output: str,
    start: date | None = None,
) -> DataFrame:
    """Apply a saved ensemble to days with no next-day label and upsert the forecasts by day.

    Forecasts from earlier runs are retained so they can be compared with actuals later.
    """
    ensemble, feature_terms, _ = linear.load(spark, models)
    counts = listed_unigram_counts(read_input(spark, unigrams, UNIGRAMS), feature_terms)
    series = filter_since(
        build_case_series(read_input(spark, cases, DAILY_CASES)), start
    )
    unlabelled_days = with_next_report(series).where(
        "value IS NOT NULL AND label IS NULL"
    )
    # Filter on literal dates to enable partition pruning on tables partitioned by day.
    counts = counts.where(
        F.col("day").isin([row.day for row in unlabelled_days.collect()])
    )
    forecasts = ensemble.predict(
        build_count_examples(counts, unlabelled_days, feature_terms)
    )

    schema = "day date, value bigint, prediction double"
    table = DatedTable(spark, f"{output}/forecasts", schema, ["day"], period="month")
    table.apply(table.next_change(), forecasts)
    return table.read()
