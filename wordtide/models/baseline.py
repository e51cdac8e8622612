"""AR(1) baseline without text features: a least-squares fit of the next value on the current one.

It uses only aggregations and window functions, so any number of series are fitted in one pass.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.statistics import line_intercept, line_rmse, line_slope, moments
from wordtide.operators.series import (
    date_window,
    filter_since,
    full_series_window,
    with_next_report,
)

LINE_SCHEMA = "area_id bigint, cutoff date, slope double, intercept double"

_TRAINING_PAIR = ("if(is_test, NULL, value)", "if(is_test, NULL, label)")


def _line_coefficients() -> list[Column]:
    return [line_slope().alias("slope"), line_intercept().alias("intercept")]


def apply_line(df: DataFrame) -> DataFrame:
    """Compute ``prediction`` from each row's ``slope`` and ``intercept``, then drop both."""
    predictions = df.selectExpr("*", "intercept + slope * value AS prediction")
    return predictions.drop("slope", "intercept")


def fit(split_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit each series that has training data.

    Return its coefficients, ``train_rmse`` and ``cutoff`` (the first test day).
    """
    return (
        split_df.groupBy(*by)
        .agg(*moments(*_TRAINING_PAIR), F.expr("min(if(is_test, day, NULL)) AS cutoff"))
        .where("n_days > 0")
        .select(
            *by,
            F.expr("n_days AS n_train"),
            *_line_coefficients(),
            line_rmse().alias("train_rmse"),
            "cutoff",
        )
    )


def forecast(split_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the test rows with a ``prediction`` for each series that has training data."""
    fitted = (
        split_df.select("*", *moments(*_TRAINING_PAIR, full_series_window(by)))
        .where("is_test AND n_days > 0")
        .select(*split_df.columns, *_line_coefficients())
    )
    return apply_line(fitted)


def walk_forward(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Predict each labelled day from a model fitted to the preceding ``n_train`` days.

    Running moments keep the cost linear in the length of the series.
    """
    history_window = date_window(by).rowsBetween(Window.unboundedPreceding, -1)
    fitted = (
        df.select("*", *moments("value", "label", history_window))
        .where("n_days > 0")
        .select(*df.columns, F.expr("n_days AS n_train"), *_line_coefficients())
    )
    return apply_line(fitted)


def forecast_latest(
    series: DataFrame,
    by: Sequence[str] = (),
    keep_cols: Sequence[str] = (),
    labelled: bool = False,
) -> DataFrame:
    """Return a ``prediction`` from the value on ``last_day`` for each series with labelled days.

    ``last_day`` is the latest day with a non-null value, and ``keep_cols`` come from that day too.
    Set ``labelled`` if the series already has labels (e.g. from ``with_next_report``) to aggregate
    it without a sort.
    """
    latest_aggs = [F.max("day").alias("last_day")]
    latest_aggs += [F.max_by(name, "day").alias(name) for name in ("value", *keep_cols)]
    fitted = (
        (series if labelled else with_next_report(series, by))
        .where("value IS NOT NULL")
        .groupBy(*by)
        .agg(*moments("if(label IS NULL, NULL, value)", "label"), *latest_aggs)
        .where("n_days > 0")
        .select(
            *by,
            F.expr("n_days AS n_train"),
            "last_day",
            "value",
            *keep_cols,
            *_line_coefficients(),
        )
    )
    return fitted.selectExpr("*", "intercept + slope * value AS prediction")


def project(
    series: DataFrame, horizons: int, by: Sequence[str] = (), start: date | None = None
) -> DataFrame:
    """Recursively forecast each series ``horizons`` days past its last observation.

    The model is fitted to all labelled days from ``start`` onwards.
    """
    if horizons < 1:
        raise ValueError("a projection must look at least one day ahead")
    forecast_sql = f"""aggregate(
        sequence(1, {horizons}),
        array(double(value)),
        (path, horizon) -> array_append(path, intercept + slope * element_at(path, -1)))"""
    return (
        forecast_latest(filter_since(series, start), by)
        .selectExpr(
            *by, "last_day", f"posexplode({forecast_sql}) AS (horizon, prediction)"
        )
        .where("horizon > 0")
        .selectExpr(*by, "horizon", "date_add(last_day, horizon) AS day", "prediction")
    )
