"""Univariate term scoring, based on the correlation of daily counts with the label.

The dense days-by-terms matrix is never built. Label moments are computed over all days, each
term's sums only over the days on which it occurs, and zero counts are handled analytically. Cost
scales with the number of non-zero counts, and parallelism with the number of terms.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.cluster import (
    materialize_lookup,
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)
from wordtide.defaults import SELECTION_SIZE
from wordtide.functions.statistics import (
    f_value,
    moments,
    p_value,
    pearson_r,
    r_squared,
    sparse_moment,
    snap_to_zero,
)
from wordtide.operators.counts import merge_counts
from wordtide.operators.ranking import top_terms_by_score


def days_with_input(
    days: DataFrame, counts: DataFrame, on: Sequence[str] = ("day",)
) -> DataFrame:
    """Return the ``days`` with at least one row in ``counts``, including null-term rows."""
    return days.join(counts.select(*on).distinct(), list(on), "left_semi")


def compute_term_moments(
    counts: DataFrame,
    days: DataFrame,
    by: Sequence[str] = (),
    on: Sequence[str] = ("day",),
    partitioned: bool = False,
) -> DataFrame:
    """Compute each term's moments against ``label``, total count and number of active days.

    ``days`` holds the labelled days to score over, and ``by`` names the columns that group them
    into separate samples. A term missing from ``counts`` on a day counts as 0. If ``counts`` is
    ``partitioned`` by sample, a shuffle hash join lets each task hold only its own samples' days.
    """
    keys = list(dict.fromkeys([*by, *on]))
    # The label is centred over all days, so days without the term add nothing to the cross products.
    targets = days.select(
        *keys, "label", *moments("label", "label", Window.partitionBy(*by))
    )
    targets = targets.selectExpr(
        *keys, "n_days", "syy", "n_days * double(label) - sum_y AS y"
    )
    targets = materialize_lookup(targets)
    return (
        counts.where("term IS NOT NULL")
        .join(targets.hint("shuffle_hash") if partitioned else targets, list(on))
        .groupBy(*by, "term")
        .agg(
            F.expr("sum(n) AS total"),
            F.expr("count_if(n > 0) AS active_days"),
            F.expr("max(n_days) AS n_days"),
            sparse_moment("n", "n").alias("sxx"),
            F.expr("max(syy) AS syy"),
            F.expr(
                "rint(count(*) * covar_pop(n, y) + sum(double(n)) * sum(y) / count(*)) AS sxy"
            ),
        )
    )


def with_f_test(moments_df: DataFrame) -> DataFrame:
    """Add ``f_value`` and ``p_value`` to rows that have the moment columns."""
    return moments_df.withColumn("f_value", f_value()).withColumn("p_value", p_value())


def term_scores(counts: DataFrame, days: DataFrame) -> DataFrame:
    """Return ``(term, active_days, r2, f_value, p_value)`` over ``days``; null scores if constant.

    The squared correlation ``r2`` ranks terms the same way as F, but needs only two days.
    """
    scores = with_f_test(compute_term_moments(counts, days))
    return scores.select(
        "term", "active_days", r_squared().alias("r2"), "f_value", "p_value"
    )


def score_value_feature(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run the F-test with the current day's value as predictor, as a baseline for term scores."""
    scores = with_f_test(days.groupBy(*by).agg(*moments("value", "label")))
    return scores.selectExpr(*by, "n_days", "f_value", "p_value")


def train_and_test_scores(counts: DataFrame, split_days: DataFrame) -> DataFrame:
    """Return each term's F statistic on the train and test sets as ``(term, train_f, test_f)``."""
    return (
        compute_term_moments(counts, split_days, by=["is_test"])
        .withColumn("f_value", f_value())
        .groupBy("term")
        .agg(
            F.expr("max(if(is_test, NULL, f_value)) AS train_f"),
            F.expr("max(if(is_test, f_value, NULL)) AS test_f"),
        )
    )


def _salt_skewed_series(
    counts: DataFrame, days: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column ``lot`` to both inputs, and repartition ``counts`` by series and salt.

    A series uses one salt bucket unless it has over twice the rows of an average partition. In
    that case its terms are hashed into several buckets, and its days are replicated to each.
    """
    n_partitions = get_shuffle_partitions(counts.sparkSession)
    series_sizes, metrics = materialize_with_metrics(
        counts.groupBy(*by).count(), total=F.sum("count")
    )
    rows_per_partition = (metrics["total"] or 1) / n_partitions
    n_salts = F.ceil(F.col("count") / (2 * rows_per_partition))
    # Safe to broadcast: fewer than n_partitions series can exceed the average partition size.
    skewed_series = F.broadcast(
        series_sizes.select(*by, n_salts.alias("n_lots")).where("n_lots > 1")
    )

    def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        return df.join(skewed_series, list(by), "left").selectExpr(
            *df.columns, f"{salt_sql} AS lot"
        )

    counts = with_salt(counts, "pmod(hash(term), nvl(n_lots, 1))")
    days = with_salt(days, "explode(sequence(0, nvl(n_lots, 1) - 1))")
    return counts.repartition(n_partitions, *by, "lot"), days


def top_terms_per_series(
    counts: DataFrame, days: DataFrame, by: Sequence[str], k: int = SELECTION_SIZE
) -> DataFrame:
    """Return the top ``k`` terms by ``r2`` for each series with at least three days of input.

    ``counts`` must be materialized aggregates with a null term for every day with input, as in
    ``post_counts``. Under ``joins_in_place``, a single shuffle of them serves the join, the moment
    aggregation and the top-k limit per salt bucket.
    """
    days = days_with_input(days, counts.where("term IS NULL"), [*by, "day"])
    counts, days = _salt_skewed_series(counts, days, by)
    scores = (
        compute_term_moments(
            counts, days, by=[*by, "lot"], on=[*by, "lot", "day"], partitioned=True
        )
        .where("n_days >= 3")
        .select(*by, "term", r_squared().alias("r2"), "n_days")
        .withColumns(snap_to_zero("r2"))
    )
    return top_terms_by_score(scores, "r2", k, by).selectExpr(
        *by, "rank", "term", "r2", "n_days"
    )


def select_terms_by_month(
    counts: DataFrame, days: DataFrame, k: int = SELECTION_SIZE
) -> DataFrame:
    """Select the top ``k`` terms over a monthly expanding window, with a running selection count."""
    remaining_months_window = Window.orderBy(F.desc("month"))
    samples = (
        days.selectExpr("day", "label", "date_format(day, 'yyyy-MM') AS month")
        .withColumn("months", F.collect_set("month").over(remaining_months_window))
        .selectExpr("day", "label", "explode(months) AS month")
    )
    scores = compute_term_moments(counts, samples, by=["month"]).withColumn(
        "f_value", f_value()
    )
    times_selected = F.row_number().over(Window.partitionBy("term").orderBy("month"))
    return top_terms_by_score(scores, "f_value", k, by=["month"]).select(
        "month", "rank", "term", "f_value", times_selected.alias("times_selected")
    )


def lead_correlations(
    counts: DataFrame, series: DataFrame, longest_lead: int
) -> DataFrame:
    """Correlate each term's count with the value 1 to ``longest_lead`` calendar days later."""
    if longest_lead < 1:
        raise ValueError("a lead must be at least one day")
    samples = (
        series.where("value IS NOT NULL")
        .selectExpr(
            "day", "value", f"explode(sequence(1, {longest_lead})) AS lead_days"
        )
        .selectExpr("date_sub(day, lead_days) AS day", "lead_days", "value AS label")
    )
    return (
        compute_term_moments(counts, days_with_input(samples, counts), by=["lead_days"])
        .select("term", "lead_days", "n_days", pearson_r().alias("r"))
        .where("r IS NOT NULL AND n_days >= 3")
        .withColumns(snap_to_zero("r"))
    )


def compare_sources(in_text: DataFrame, counted: DataFrame) -> DataFrame:
    """Return each term's total in both sources and the correlation ``r`` of their daily counts.

    Only the ``n_days`` days on which both sources have input are compared. ``r`` is null if the
    term's count is constant in either source, for example when it is missing from one.
    """
    in_text = materialize(in_text)
    counted = materialize(counted)
    common_days = days_with_input(in_text.select("day").distinct(), counted)
    common_days = materialize_lookup(
        common_days.withColumn("n_days", F.count("*").over(Window.partitionBy()))
    )
    return (
        merge_counts({"x": in_text, "y": counted})
        .where("term IS NOT NULL")
        .join(common_days, "day")
        .groupBy("term")
        .agg(
            F.max("n_days").alias("n_days"),
            F.sum("x").alias("n_text"),
            F.sum("y").alias("n_counted"),
            sparse_moment("x", "x").alias("sxx"),
            sparse_moment("y", "y").alias("syy"),
            sparse_moment("x", "y").alias("sxy"),
        )
        .select("term", "n_days", "n_text", "n_counted", pearson_r().alias("r"))
    )
