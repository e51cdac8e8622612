"""Diagnostic reports for the national linear forecast, computed individually without writing output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wordtide import defaults
from wordtide.models import linear
from wordtide.operators import evaluation, examples
from wordtide.queries.study import START_DATE, split_examples
from wordtide.sources.dataset import Dataset


def _test_predictions(dataset: Dataset, start: date) -> DataFrame:
    return linear.forecast(split_examples(dataset, start))


def split_summary(
    spark: SparkSession, folder: str, *, start: date = START_DATE
) -> DataFrame:
    """Return the 80:20 split's cutoff and sizes, with label statistics to put errors in context."""
    summary = evaluation.split_summary(split_examples(Dataset(spark, folder), start))
    return summary.where("n_test > 0")


def shard_sizes(
    spark: SparkSession,
    folder: str,
    *,
    start: date = START_DATE,
    shards: int = defaults.NUM_SHARDS
) -> DataFrame:
    """Count the training days in each ensemble member's shard."""
    train = split_examples(Dataset(spark, folder), start).where("NOT is_test")
    return examples.shard_sizes(examples.assign_shards_by_step(train, shards))


def lag_diagnostic(
    spark: SparkSession, folder: str, *, start: date = START_DATE
) -> DataFrame:
    """Return current cases with the actual and predicted next values, to check for forecast lag."""
    predictions = _test_predictions(Dataset(spark, folder), start)
    return predictions.select("day", "value", "label", "prediction")


def predicted_vs_actual(
    spark: SparkSession, folder: str, *, start: date = START_DATE
) -> DataFrame:
    """Return predicted and actual cases with the endpoints of the identity line."""
    predictions = _test_predictions(Dataset(spark, folder), start)
    return evaluation.with_identity_line(
        predictions.select("day", "label", "prediction")
    )


def ratio_histogram(
    spark: SparkSession, folder: str, *, start: date = START_DATE
) -> DataFrame:
    """Build a ten-bin histogram of predicted-to-actual case ratios."""
    return evaluation.ratio_histogram(_test_predictions(Dataset(spark, folder), start))


def forecast_trend(
    spark: SparkSession, folder: str, *, start: date = START_DATE
) -> DataFrame:
    """Return actual and predicted cases by time step in the test period."""
    return evaluation.trend(_test_predictions(Dataset(spark, folder), start))
