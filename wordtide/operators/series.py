"""Daily case series: parsing, labelling with the next value, and splitting by date.

Reports are deduplicated by an aggregation before any window function runs. A window therefore sees
at most one row per calendar day, regardless of how many input rows its area has.
"""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wordtide.defaults import TRAIN_FRACTION
from wordtide.functions.parsing import parse_compact_day

AREA_KEY = ("area_id",)


def date_window(by: Sequence[str] = ()) -> WindowSpec:
    """Return a window partitioned by series and ordered by day."""
    return Window.partitionBy(*by).orderBy("day")


def full_series_window(by: Sequence[str] = ()) -> WindowSpec:
    """Return an unbounded window over each series. It shares its sort with ``date_window``."""
    return date_window(by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def build_case_series(reports: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate raw reports into ``(by..., day, value, copies)``, keeping the maximum value."""
    return (
        reports.groupBy(*by, "report_date")
        .agg(F.expr("max(positive_increase) AS value"), F.expr("count(*) AS copies"))
        .select(*by, parse_compact_day("report_date").alias("day"), "value", "copies")
    )


def with_next_report(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the next row's value and day as ``label`` and ``label_day``, regardless of date gaps."""
    window = date_window(by)
    return series.withColumns(
        {"label": F.lead("value").over(window), "label_day": F.lead("day").over(window)}
    )


def filter_labelled(days: DataFrame) -> DataFrame:
    """Keep the days with both a value and a label. Null labels are not filled from later days."""
    return days.where("value IS NOT NULL AND label IS NOT NULL")


def filter_since(days: DataFrame, start: date | None) -> DataFrame:
    """Keep the rows on or after ``start``, or all rows if ``start`` is None."""
    return days if start is None else days.where(F.col("day") >= start)


def label_series(
    series: DataFrame, by: Sequence[str] = (), start: date | None = None
) -> DataFrame:
    """Label a series from ``start`` onwards, keeping the days with a value and a ``label``."""
    return filter_labelled(with_next_report(filter_since(series, start), by))


def labelled_days(
    reports: DataFrame, by: Sequence[str] = (), start: date | None = None
) -> DataFrame:
    """Build ``(by..., day, value, label, label_day)`` from raw reports."""
    return label_series(build_case_series(reports, by).drop("copies"), by, start)


def with_step(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``step``, the 0-based index of each row in its series, ordered by date."""
    return days.withColumn("step", F.row_number().over(date_window(by)) - 1)


def split_by_fraction(
    days: DataFrame, train_fraction: float = TRAIN_FRACTION, by: Sequence[str] = ()
) -> DataFrame:
    """Split each series chronologically, adding ``step``, ``n_train`` and ``is_test``.

    For a series of m days, the first floor(train_fraction * m) form the training set.
    """
    if not 0 <= train_fraction <= 1:
        raise ValueError("train_fraction must lie between 0 and 1")
    ratio = Fraction(train_fraction).limit_denominator(10**6)
    return (
        with_step(days, by)
        .withColumn("n_train", F.count("*").over(full_series_window(by)))
        .withColumn(
            "n_train", F.expr(f"n_train * {ratio.numerator} div {ratio.denominator}")
        )
        .selectExpr("*", "step >= n_train AS is_test")
    )


def split_at(days: DataFrame, cutoff: date) -> DataFrame:
    """Add ``is_test``, which is true on or after ``cutoff``."""
    return days.withColumn("is_test", F.col("day") >= cutoff)
