"""Prediction error metrics and the data for diagnostic charts."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.defaults import HISTOGRAM_BINS, TOLERANCES
from wordtide.functions.statistics import EPSILON, correlation, rms_difference
from wordtide.operators.series import full_series_window, with_step


def union_by_model(
    predictions: Mapping[str, DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Union the predictions of several models, adding a ``model`` column to identify each."""
    model_dfs = [
        df.select(
            *by, F.lit(model).alias("model"), "day", "value", "label", "prediction"
        )
        for model, df in predictions.items()
    ]
    return reduce(DataFrame.unionByName, model_dfs)


def with_errors(predictions: DataFrame) -> DataFrame:
    """Add ``diff`` and ``ratio`` of prediction to label; the ratio is null for a label of 0."""
    return predictions.selectExpr(
        "*", "prediction - label AS diff", "try_divide(prediction, label) AS ratio"
    )


def with_rmse(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the series' root mean squared error to each of its rows."""
    return predictions.withColumn(
        "rmse", rms_difference("prediction", "label", full_series_window(by))
    )


def split_summary(examples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the train/test cutoff and sizes, with label statistics to put errors in context."""
    return examples.groupBy(*by).agg(
        F.expr("min(if(is_test, day, NULL)) AS cutoff"),
        F.expr("count_if(NOT is_test) AS n_train"),
        F.expr("count_if(is_test) AS n_test"),
        F.expr("int(100 * count_if(NOT is_test) div nullif(count(*), 0)) AS train_pct"),
        F.expr("avg(if(is_test, label, NULL)) AS test_mean"),
        F.expr("stddev_pop(if(is_test, label, NULL)) AS test_sd"),
        F.expr("avg(label) AS all_mean"),
        F.expr("stddev_pop(label) AS all_sd"),
    )


def accuracy_metrics(
    predictions: DataFrame,
    by: Sequence[str] = (),
    tolerances: Sequence[int] = TOLERANCES,
    epsilon: float = EPSILON,
) -> DataFrame:
    """Compute error metrics, with a count such as ``within_10`` for each percentage tolerance.

    An error may exceed a tolerance by ``epsilon``, so rounding does not exclude boundary values.
    """
    hit_counts = [
        F.expr(
            f"count_if(abs(prediction - label) <= abs(double(label)) * {percent} / 100"
            f" + {epsilon}) AS within_{percent}"
        )
        for percent in tolerances
    ]
    return predictions.groupBy(*by).agg(
        F.expr("count(*) AS n_test"),
        F.expr("avg(label) AS label_mean"),
        F.expr("stddev_pop(label) AS label_sd"),
        F.expr("avg(prediction) AS prediction_mean"),
        F.expr("avg(prediction - label) AS bias"),
        rms_difference("prediction", "label").alias("rmse"),
        *hit_counts,
    )


def hit_rates(
    predictions: DataFrame,
    by: Sequence[str] = (),
    tolerances: Sequence[int] = TOLERANCES,
    epsilon: float = 0.0,
) -> DataFrame:
    """Return one row per tolerance ``pct`` with the count and fraction of predictions within it."""
    structs_sql = ", ".join(
        f"struct({pct} AS pct, within_{pct} AS hits)" for pct in tolerances
    )
    return (
        accuracy_metrics(predictions, by, tolerances, epsilon)
        .selectExpr(*by, "n_test", f"inline(array({structs_sql}))")
        .selectExpr(
            *by, "pct", "n_test", "hits", "try_divide(hits, n_test) AS hit_rate"
        )
    )


def lag_diagnostic(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Check whether predictions are closer to the current value than to the label.

    A ``lagging`` model just tracks the current value; it is still useful if it beats ``naive_rmse``.
    """
    return (
        predictions.groupBy(*by)
        .agg(
            rms_difference("prediction", "value").alias("to_today"),
            rms_difference("prediction", "label").alias("to_tomorrow"),
            rms_difference("value", "label").alias("naive_rmse"),
            correlation("prediction", "value").alias("r_today"),
            correlation("prediction", "label").alias("r_tomorrow"),
            correlation("value", "label").alias("r_actual"),
        )
        .selectExpr("*", f"to_tomorrow - to_today > {EPSILON} AS lagging")
    )


def with_identity_line(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``line_lo`` and ``line_hi``, the identity line endpoints for a predicted vs. actual plot."""
    window = full_series_window(by)
    return predictions.withColumns(
        {"line_lo": F.min("label").over(window), "line_hi": F.max("label").over(window)}
    )


def ratio_histogram(
    predictions: DataFrame, by: Sequence[str] = (), bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Return an equal-width histogram of prediction/label ratios as ``(by..., bin, lo, hi, n)``.

    Bins span the minimum to the maximum ratio, and the last bin includes its upper edge. Empty
    bins are included, and a zero-width range is padded by 0.5 on each side.
    """
    window = full_series_window(by)
    margin = f"if(largest - smallest < {EPSILON}, 0.5D, 0D)"
    counts_sql = ", ".join(f"count_if(bin = {bin_id})" for bin_id in range(1, bins + 1))
    return (
        with_errors(predictions.selectExpr(*by, "day", "prediction", "label"))
        .where("ratio IS NOT NULL")
        .withColumns(
            {
                "smallest": F.min("ratio").over(window),
                "largest": F.max("ratio").over(window),
            }
        )
        .selectExpr(
            *by,
            "ratio",
            f"smallest - {margin} AS origin",
            f"((largest + {margin}) - (smallest - {margin})) / {bins} AS width",
        )
        .selectExpr(
            "*",
            f"least({bins}, 1 + floor((ratio - origin) / width + {EPSILON})) AS bin",
        )
        .groupBy(*by, "origin", "width")
        .agg(F.expr(f"array({counts_sql}) AS counts"))
        .selectExpr("*", "posexplode(counts) AS (place, n)")
        .selectExpr(
            *by,
            "place + 1 AS bin",
            "origin + place * width AS lo",
            "origin + (place + 1) * width AS hi",
            "n",
        )
    )


def trend(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot each test day's actual and predicted values to ``(by..., step, day, kind, cases)``."""
    return (
        with_step(predictions, by)
        .selectExpr(
            *by, "step", "day", "double(label) AS actual", "prediction AS predicted"
        )
        .unpivot([*by, "step", "day"], ["actual", "predicted"], "kind", "cases")
    )


def with_label_range(examples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the range of the training labels, and whether a label lies above, below or within it."""
    window = full_series_window(by)
    train_label = F.expr("if(is_test, NULL, label)")
    return examples.withColumns(
        {
            "train_lo": F.min(train_label).over(window),
            "train_hi": F.max(train_label).over(window),
        }
    ).selectExpr(
        "*",
        """CASE WHEN label > train_hi THEN 'above'
                WHEN label < train_lo THEN 'below'
                ELSE 'within' END AS band""",
    )
