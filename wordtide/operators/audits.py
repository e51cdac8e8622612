"""Data quality checks for input that labelling and joins would silently distort or drop."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.parsing import parse_compact_day
from wordtide.operators.cleaning import (
    classify_posts,
    classify_unigrams,
    filter_dated_posts,
    parse_valid_unigrams,
)
from wordtide.operators.counts import Terms, filter_listed_terms, sum_counts
from wordtide.operators.series import AREA_KEY, build_case_series, with_next_report
from wordtide.operators.tokens import drop_stop_words, explode_terms


def series_gaps(reports: DataFrame, by: Sequence[str] = AREA_KEY) -> DataFrame:
    """Report each series' date range, missing days, nulls, negative values and duplicate rows."""
    return (
        with_next_report(build_case_series(reports, by), by)
        .selectExpr("*", "coalesce(datediff(label_day, day) - 1, 0) AS gap")
        .groupBy(*by)
        .agg(
            F.expr("min(day) AS first_day"),
            F.expr("max(day) AS last_day"),
            F.expr("count(*) AS n_days"),
            F.expr("sum(gap) AS missing_days"),
            F.expr("max(gap) AS longest_gap"),
            F.expr("count_if(value IS NULL) AS null_values"),
            F.expr("count_if(value < 0) AS negative_values"),
            F.expr("sum(copies - 1) AS repeated_rows"),
            F.expr(
                "count_if(gap > 0 AND value IS NOT NULL AND label IS NOT NULL) AS labels_across_gap"
            ),
        )
    )


def count_rows_by_status(posts: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Count rows by text ``source`` and ``status``, with one ``example`` of a malformed field."""
    post_statuses = classify_posts(posts).selectExpr(
        "'posts' AS source",
        "status",
        "if(status = 'bad_date', post_date, NULL) AS example",
    )
    unigram_statuses = classify_unigrams(unigrams).selectExpr(
        "'unigrams' AS source",
        "status",
        "CASE status WHEN 'bad_date' THEN raw_date WHEN 'bad_count' THEN raw_n END AS example",
    )
    return (
        post_statuses.unionByName(unigram_statuses)
        .groupBy("source", "status")
        .agg(F.expr("count(*) AS n_rows"), F.expr("min(example) AS example"))
    )


def count_nulls_by_column(
    df: DataFrame, column_names: Sequence[str], file_name: Column
) -> DataFrame:
    """Count total rows, complete rows and nulls for each file and column.

    ``column_names`` are the source file's names for the columns of ``df``. ``n_only`` counts the
    rows in which this column is the only null.
    """
    null_flags = [F.isnull(f"`{field}`") for field in df.columns]
    n_nulls = sum(is_null.cast("int") for is_null in null_flags)
    rows = df.select(file_name.alias("file_name"), "*", n_nulls.alias("n_nulls"))
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(F.col("n_nulls") == 0).alias("n_complete"),
            F.count_if(is_null).alias("n_null"),
            F.count_if(is_null & (F.col("n_nulls") == 1)).alias("n_only"),
        )
        for name, is_null in zip(column_names, null_flags)
    ]
    file_stats = rows.groupBy("file_name").agg(F.array(*column_stats).alias("columns"))
    return file_stats.select("file_name", F.inline("columns"))


def day_coverage(
    posts: DataFrame, unigrams: DataFrame, reports: DataFrame
) -> DataFrame:
    """Count valid rows for each day in any source, and flag days with text but no label."""
    sources = [
        filter_dated_posts(posts).groupBy("day").agg(F.expr("count(*) AS post_rows")),
        parse_valid_unigrams(unigrams)
        .groupBy("day")
        .agg(F.expr("count(*) AS unigram_rows")),
        with_next_report(build_case_series(reports)).selectExpr(
            "day", "value IS NOT NULL AND label IS NOT NULL AS labelled"
        ),
    ]
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            sources,
        )
        .groupBy("day")
        .agg(
            F.expr("coalesce(sum(post_rows), 0) AS post_rows"),
            F.expr("coalesce(sum(unigram_rows), 0) AS unigram_rows"),
            F.expr("count(labelled) > 0 AS reported"),
            F.expr("count_if(labelled) > 0 AS labelled"),
        )
        .selectExpr("*", "post_rows + unigram_rows > 0 AND NOT labelled AS lost")
    )


def arrival_delays(
    posts: DataFrame, unigrams: DataFrame, reports: DataFrame
) -> DataFrame:
    """Count valid rows by ``source`` and ``delay_days``, the lag from event date to arrival.

    ``share_arrived`` is the cumulative fraction of the source's rows received within that delay.
    Case reports are deduplicated, keeping the earliest arrival.
    """
    first_reports = reports.groupBy(*AREA_KEY, "report_date").agg(
        F.min("received_at").alias("first")
    )
    sources = {
        "posts": filter_dated_posts(posts),
        "unigrams": parse_valid_unigrams(unigrams),
        "area_cases": first_reports.select(
            parse_compact_day("report_date").alias("day"),
            F.col("first").alias("received_at"),
        ),
    }
    delays = [
        df.groupBy(F.expr("datediff(date(received_at), day) AS delay_days"))
        .agg(F.count("*").alias("n_rows"))
        .select(F.lit(source).alias("source"), "delay_days", "n_rows")
        for source, df in sources.items()
    ]
    source_window = Window.partitionBy("source")
    running_total = F.sum("n_rows").over(source_window.orderBy("delay_days"))
    return reduce(DataFrame.unionByName, delays).withColumn(
        "share_arrived", running_total / F.sum("n_rows").over(source_window)
    )


def account_concentration(
    posts: DataFrame, stop_words: DataFrame, terms: Terms
) -> DataFrame:
    """Compute each listed term's account count and top account share, ignoring null accounts.

    ``effective_accounts`` is the number of equally active accounts with the same concentration.
    Counts are aggregated by account first, so even a dominant account yields one row per term.
    """
    occurrences = explode_terms(
        posts.where("user_name IS NOT NULL"), keep=["user_name"]
    )
    return (
        drop_stop_words(
            filter_listed_terms(sum_counts(occurrences, by=["user_name"]), terms),
            stop_words,
        )
        .groupBy("term")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("count(*) AS n_accounts"),
            F.expr("min(struct(-n AS descending, user_name)).user_name AS top_account"),
            F.expr("max(n) / sum(n) AS top_share"),
            F.expr("pow(sum(n), 2) / sum(pow(n, 2)) AS effective_accounts"),
        )
    )
