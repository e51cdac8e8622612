"""Streaming jobs for daily term counts, the vocabulary, and count-based forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide import defaults
from wordtide.cluster import materialize
from wordtide.models import linear
from wordtide.operators.counts import listed_unigram_counts, post_counts
from wordtide.operators.examples import build_count_examples
from wordtide.operators.ranking import top_terms_by_count
from wordtide.operators.series import build_case_series, labelled_days
from wordtide.operators.vocabulary import count_vocabulary, unigram_totals
from wordtide.sources.dated_table import DatedTable, validate_period
from wordtide.sources.layouts import DAILY_CASES, POSTS, UNIGRAMS
from wordtide.sources.readers import Source, read_input, read_stop_words, read_stream
from wordtide.sources.tables import publish_version, get_latest_version_path
from wordtide.streaming.batches import (
    start_foreach_batch_query,
    record_or_validate_settings,
    get_stream_table,
    with_heartbeat,
)

_COUNT_SCHEMA = "day date, term string, n bigint"
_COUNT_KEY = ("day", "term")


def get_term_counts_table(spark: SparkSession, output: str) -> DatedTable:
    """Return the table maintained by ``follow_term_counts``."""
    return get_stream_table(
        spark, output, "term_counts", _COUNT_SCHEMA, _COUNT_KEY, "sum"
    )


def follow_term_counts(
    spark: SparkSession,
    *,
    posts: Source,
    output: str,
    stop_words: Source | None = None,
    period: str = defaults.PERIOD,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update daily term counts from a stream of posts.

    Running totals are stored in the output table, so the query is stateless and avoids state growth.
    """
    record_or_validate_settings(spark, output, period=validate_period(period))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        counts = post_counts(batch_df, read_stop_words(session, stop_words)).where(
            "term IS NOT NULL"
        )
        get_term_counts_table(session, output).apply(batch_id, counts)

    return start_foreach_batch_query(
        read_stream(spark, posts, POSTS, files_per_batch), process_batch, output, every
    )


def follow_vocabulary(
    spark: SparkSession,
    *,
    unigrams: Source,
    output: str,
    size: int = defaults.COUNT_VOCABULARY_SIZE,
    state_partitions: int | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Publish a new vocabulary version after each micro-batch of unigram count files.

    Spark's state store holds every term's total, and update mode emits only the changed totals.
    Totals never decrease, so only the previous vocabulary and the updated terms need to be ranked,
    and the cost per batch does not grow with the history.
    """
    record_or_validate_settings(spark, output, size=size)

    def process_batch(updated_totals: DataFrame, _: int) -> None:
        session = updated_totals.sparkSession
        candidates = count_vocabulary(updated_totals, size).drop("rank")
        if previous_path := get_latest_version_path(session, output):
            previous_vocab = session.read.schema(candidates.schema).parquet(
                previous_path
            )
            candidates = (
                candidates.unionByName(previous_vocab)
                .groupBy("term")
                .agg(F.expr("max(n) AS n"))
            )
        publish_version(top_terms_by_count(candidates, size), output)

    totals = unigram_totals(read_stream(spark, unigrams, UNIGRAMS, files_per_batch))
    return start_foreach_batch_query(
        totals, process_batch, output, every, "update", state_partitions
    )


def get_live_forecasts_table(spark: SparkSession, output: str) -> DatedTable:
    """Return the table maintained by ``follow_forecasts``."""
    schema = "day date, value bigint, n_listed bigint, prediction double"
    return DatedTable(
        spark, f"{output}/live_forecasts", schema, ["day"], period="month"
    )


def follow_forecasts(
    spark: SparkSession,
    *,
    unigrams: Source,
    cases: Source,
    models: str,
    output: str,
    labelled_only: bool = False,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Update daily forecasts with a saved linear ensemble as unigram counts arrive.

    Each day after the training period is scored once it has a case value and a vocabulary term.
    With ``labelled_only``, a label is also required, which replays a test period as a backtest.

    Accumulated counts are persisted, and case data is reloaded at startup and on every batch and
    poll, so the inputs can arrive in either order. A restart loads a retrained ensemble, provided
    it uses the same terms.
    """
    ensemble, features, last_training_day = linear.load(spark, models)
    record_or_validate_settings(spark, output, terms=sorted(features))

    def get_feature_counts_table(session: SparkSession) -> DatedTable:
        path = f"{output}/listed_counts"
        return DatedTable(session, path, _COUNT_SCHEMA, _COUNT_KEY, "sum", period=None)

    def upsert_forecasts(session: SparkSession) -> None:
        counts = materialize(
            get_feature_counts_table(session)
            .read()
            .where(f"day > DATE '{last_training_day}'")
        )
        case_reports = read_input(session, cases, DAILY_CASES)
        series = (
            labelled_days(case_reports)
            if labelled_only
            else build_case_series(case_reports)
        )
        daily_totals = counts.groupBy("day").agg(F.expr("sum(n) AS n_listed"))
        forecast_days = daily_totals.join(series.where("value IS NOT NULL"), "day")
        table = get_live_forecasts_table(session, output)
        existing = table.read()
        forecasts = ensemble.predict(
            build_count_examples(counts, forecast_days, features)
        ).select(existing.columns)
        if not (updates := materialize(forecasts.subtract(existing))).isEmpty():
            table.apply(table.next_change(), updates)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        get_feature_counts_table(batch_df.sparkSession).apply(
            batch_id, listed_unigram_counts(batch_df, features)
        )
        upsert_forecasts(batch_df.sparkSession)

    unigram_stream = with_heartbeat(
        read_stream(spark, unigrams, UNIGRAMS, files_per_batch)
    )
    return start_foreach_batch_query(unigram_stream, process_batch, output, every)
