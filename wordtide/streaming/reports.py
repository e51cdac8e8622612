"""Streaming jobs that derive labels, training examples and baseline errors from area case reports.

Each job maintains a table of all reports, each linked to the next report for its area. A late
report is inserted between two linked reports and changes the earlier one's label. Output tables
are derived from the linked reports and receive only the rows whose links changed.
"""

from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide import defaults
from wordtide.cluster import run_in_parallel, materialize
from wordtide.functions.statistics import snap_to_zero
from wordtide.models import baseline
from wordtide.operators.counts import post_counts
from wordtide.operators.evaluation import accuracy_metrics
from wordtide.operators.examples import AREA_DAY_KEY, with_area_vectors
from wordtide.operators.series import AREA_KEY, build_case_series, filter_labelled
from wordtide.sources.dated_table import DatedTable, validate_period
from wordtide.sources.layouts import AREA_CASES, AREA_POSTS
from wordtide.sources.readers import Source, read_stop_words, read_stream
from wordtide.sources.tables import get_latest_version_path, read_published
from wordtide.sources.term_lists import read_feature_terms
from wordtide.streaming.batches import (
    start_foreach_batch_query,
    record_or_validate_settings,
    read_once,
    get_stream_table,
)
from wordtide.streaming.links import LINK_SCHEMA, link_reports

_UNLABELLED_CONDITION = "value IS NULL OR label IS NULL"


def get_labels_table(spark: SparkSession, output: str) -> DatedTable:
    """Return the table maintained by ``follow_labels``."""
    return get_stream_table(spark, output, "labels", LINK_SCHEMA, AREA_DAY_KEY)


def follow_labels(
    spark: SparkSession,
    *,
    cases: Source,
    output: str,
    period: str = defaults.PERIOD,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Label each area's days as reports arrive; a late report corrects or removes a label."""
    record_or_validate_settings(spark, output, period=validate_period(period))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        relinked_df = link_reports(
            build_case_series(batch_df, AREA_KEY), output, batch_id
        ).changed_by(batch_id)
        get_labels_table(batch_df.sparkSession, output).apply(
            batch_id, relinked_df, F.expr(_UNLABELLED_CONDITION)
        )

    reports_df = read_stream(spark, cases, AREA_CASES, files_per_batch)
    return start_foreach_batch_query(reports_df, process_batch, output, every)


def get_errors_table(spark: SparkSession, output: str) -> DatedTable:
    """Return the table maintained by ``follow_baseline_errors``."""
    schema = "day date, n_areas bigint, bias double, rmse double"
    return get_stream_table(spark, output, "errors", schema, ["day"])


def follow_baseline_errors(
    spark: SparkSession,
    *,
    cases: Source,
    models: str,
    output: str,
    period: str = defaults.PERIOD,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Update the daily bias and RMSE of the stored area baselines as actual values arrive.

    Changed days are fully recomputed rather than adjusted, so corrections do not cause drift.
    """
    baselines_df = read_published(spark, models, baseline.LINE_SCHEMA)
    record_or_validate_settings(
        spark,
        output,
        period=validate_period(period),
        models=get_latest_version_path(spark, models),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        test_df = (
            build_case_series(batch_df, AREA_KEY)
            .join(baselines_df, "area_id")
            .where("day >= cutoff")
        )
        links_table = link_reports(test_df, output, batch_id)
        changed_days_df = materialize(
            links_table.changed_by(batch_id).select("day").distinct()
        )
        labelled_df = filter_labelled(links_table.read_matching(changed_days_df))
        errors_df = (
            accuracy_metrics(
                baseline.apply_line(labelled_df.join(baselines_df, "area_id")),
                by=["day"],
            )
            .withColumnRenamed("n_test", "n_areas")
            .withColumns(snap_to_zero("bias", "rmse"))
        )
        errors_df = changed_days_df.join(errors_df, "day", "left")
        get_errors_table(batch_df.sparkSession, output).apply(
            batch_id, errors_df, F.isnull("n_areas")
        )

    reports_df = read_stream(spark, cases, AREA_CASES, files_per_batch)
    return start_foreach_batch_query(reports_df, process_batch, output, every)


def get_examples_table(spark: SparkSession, output: str) -> DatedTable:
    """Return the table maintained by ``follow_area_examples``."""
    schema = (
        "area_id bigint, day date, n_rows bigint, "
        "features array<double>, value bigint, label bigint"
    )
    return get_stream_table(spark, output, "examples", schema, AREA_DAY_KEY)


def follow_area_examples(
    spark: SparkSession,
    *,
    posts: Source,
    cases: Source,
    terms: Source,
    output: str,
    stop_words: Source | None = None,
    term_count: int = defaults.TEXT_FEATURE_COUNT,
    period: str = defaults.PERIOD,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Join the post and case report streams to keep each area's training examples up to date.

    Either side may arrive first, with any delay. Both run as one query with one checkpoint, and
    each side is buffered in its own state table, aggregated to one row per area, day and term.
    """
    feature_terms = read_feature_terms(spark, terms, term_count)
    record_or_validate_settings(
        spark, output, period=validate_period(period), terms=feature_terms
    )
    count_schema = "area_id bigint, day date, term string, n bigint"
    count_key = (*AREA_DAY_KEY, "term")
    input_cols = [
        "area_id",
        "post_date",
        "text",
        "report_date",
        "positive_increase",
        "is_report",
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        counts_table = get_stream_table(
            session, output, "post_counts", count_schema, count_key, "sum"
        )

        def upsert_post_counts() -> None:
            new_counts_df = post_counts(
                cached_df,
                read_stop_words(session, stop_words),
                feature_terms,
                AREA_DAY_KEY,
            )
            counts_table.apply(batch_id, new_counts_df)

        def upsert_reports() -> DatedTable:
            return link_reports(
                build_case_series(cached_df.where("is_report"), AREA_KEY),
                output,
                batch_id,
            )

        with read_once(
            batch_df.where("is_report OR area_id IS NOT NULL").select(input_cols)
        ) as cached_df:
            _, links_table = run_in_parallel(
                session, call, [upsert_post_counts, upsert_reports]
            )
        # An example needs both sides of the join, so skip partitions present in only one table.
        common_periods = counts_table.periods() & links_table.periods()
        count_keys_df = counts_table.changed_by(batch_id, common_periods).select(
            *AREA_DAY_KEY
        )
        link_keys_df = links_table.changed_by(batch_id, common_periods).select(
            *AREA_DAY_KEY
        )
        keys_df = materialize(count_keys_df.union(link_keys_df).distinct())
        links_df = links_table.read_matching(keys_df)
        counts_df = counts_table.read_matching(keys_df)
        examples_df = with_area_vectors(
            links_df, counts_df, feature_terms
        ).withColumnRenamed("n_posts", "n_rows")
        get_examples_table(session, output).apply(
            batch_id, examples_df, F.expr(_UNLABELLED_CONDITION)
        )

    reports_df = read_stream(spark, cases, AREA_CASES, files_per_batch)
    combined_df = read_stream(spark, posts, AREA_POSTS, files_per_batch).unionByName(
        reports_df.selectExpr("*", "true AS is_report"), allowMissingColumns=True
    )
    return start_foreach_batch_query(combined_df, process_batch, output, every)
