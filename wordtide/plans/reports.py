"""Write the predictions and evaluation reports common to all single-series forecasts."""

from pyspark.sql import DataFrame

from wordtide.operators import evaluation
from wordtide.operators.examples import assign_shards_by_step, shard_sizes
from wordtide.sources.tables import write_reports, write_table


def store_forecast(
    examples: DataFrame,
    predictions: DataFrame,
    output: str,
    shards: int | None = None,
    **reports: DataFrame,
) -> DataFrame:
    """Write predictions with their errors, then the reports, and return the stored predictions.

    The ``*_chart`` tables back four charts: today's value vs. the actual and predicted next value,
    predicted vs. actual, the ratio histogram, and predicted and actual values over time.
    """
    stored = write_table(
        evaluation.with_rmse(
            evaluation.with_errors(predictions.drop("features", "is_test"))
        ),
        output,
        "predictions",
    )
    reports |= {
        "split": evaluation.split_summary(examples),
        "accuracy": evaluation.accuracy_metrics(stored),
        "lag_chart": stored.selectExpr("day", "value", "label", "prediction"),
        "calibration_chart": evaluation.with_identity_line(
            stored.selectExpr("day", "label", "prediction")
        ),
        "ratio_chart": evaluation.ratio_histogram(stored),
        "trend_chart": evaluation.trend(stored),
    }
    if shards is not None:
        reports["shards"] = shard_sizes(
            assign_shards_by_step(examples.where("NOT is_test"), shards)
        )
    write_reports(examples.sparkSession, output, reports)
    return stored
