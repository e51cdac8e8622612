"""Build vocabularies and measure their coverage of the data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.cluster import broadcast_if_small, is_broadcastable, materialize, spread
from wordtide.defaults import (
    COUNT_VOCABULARY_SIZE,
    TEXT_VOCABULARY_SIZE,
    VOCABULARY_MIN_LENGTH,
)
from wordtide.operators.cleaning import (
    IS_VALID,
    VOCABULARY_SKIP_REASONS,
    classify_for_vocabulary,
)
from wordtide.operators.counts import sum_counts
from wordtide.operators.ranking import top_terms_by_count, top_rows
from wordtide.operators.tokens import (
    count_terms_per_row,
    drop_stop_words,
    explode_terms,
)


def corpus_frequencies(
    posts: DataFrame, stop_words: DataFrame, min_length: int = VOCABULARY_MIN_LENGTH
) -> DataFrame:
    """Return each term's total count (``n``) and number of distinct post IDs (``n_posts``).

    Posts with a unique ID are aggregated map-side, so only duplicate IDs are shuffled for the
    distinct count. If there are too many duplicate IDs to broadcast, all IDs are shuffled.
    """
    duplicate_ids = materialize(
        posts.groupBy("post_id").count().where("count > 1").drop("count")
    )
    needs_dedup = (
        F.col("post_id").isin(F.broadcast(duplicate_ids))
        if is_broadcastable(duplicate_ids)
        else F.lit(True)
    )
    flagged_posts = spread(posts).withColumn(
        "repeated_id", F.when(needs_dedup, F.col("post_id"))
    )
    totals = (
        count_terms_per_row(flagged_posts, min_length, keep=["repeated_id"])
        .groupBy("term")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr(
                "count_if(repeated_id IS NULL) + count(DISTINCT repeated_id) AS n_posts"
            ),
        )
    )
    return drop_stop_words(totals, stop_words)


def text_vocabulary(
    posts: DataFrame,
    stop_words: DataFrame,
    size: int = TEXT_VOCABULARY_SIZE,
    min_length: int = VOCABULARY_MIN_LENGTH,
) -> DataFrame:
    """Return ``(rank, term, n)`` for the most frequent terms in all posts, including undated ones."""
    totals = sum_counts(explode_terms(posts, min_length), by=())
    return top_terms_by_count(drop_stop_words(totals, stop_words), size)


def unigram_totals(unigrams: DataFrame) -> DataFrame:
    """Aggregate all days into ``(status, term, n, n_rows)``, with a null term for invalid rows."""
    return (
        classify_for_vocabulary(unigrams)
        .selectExpr("vocabulary_status AS status", "term", "n_complete AS n")
        .groupBy("status", F.expr(f"if({IS_VALID}, term, NULL) AS term"))
        .agg(F.expr("sum(n) AS n"), F.expr("count(*) AS n_rows"))
    )


def count_vocabulary(totals: DataFrame, size: int = COUNT_VOCABULARY_SIZE) -> DataFrame:
    """Return ``(rank, term, n)`` for the most frequent terms in ``unigram_totals``."""
    return top_terms_by_count(totals.where(IS_VALID).select("term", "n"), size)


def top_unigram_totals(totals: DataFrame, size: int) -> DataFrame:
    """Limit ``unigram_totals`` to the invalid-row totals and the most frequent terms."""
    invalid_first_order = [F.expr(IS_VALID), F.desc("n"), F.asc("term")]
    return totals.orderBy(*invalid_first_order).limit(
        size + len(VOCABULARY_SKIP_REASONS)
    )


def side_by_side(text_vocab: DataFrame, count_vocab: DataFrame) -> DataFrame:
    """Full outer join two vocabularies on term, with the rank and total from each (null if absent)."""
    return text_vocab.selectExpr("term", "rank AS text_rank", "n AS text_n").join(
        count_vocab.selectExpr("term", "rank AS count_rank", "n AS count_n"),
        "term",
        "full",
    )


def daily_coverage(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each day's token coverage and top out-of-vocabulary term from aggregated counts."""
    vocabulary_terms = broadcast_if_small(vocabulary.select("term"))
    return (
        counts.withColumn("listed", F.col("term").isin(vocabulary_terms))
        .groupBy("day")
        .agg(
            F.expr("sum(n) AS n_all"),
            F.expr("sum(if(listed, n, 0)) AS n_listed"),
            F.expr("count_if(listed) AS terms_listed"),
            F.expr("try_divide(sum(if(listed, n, 0)), sum(n)) AS coverage"),
            F.expr(
                "min(if(listed, NULL, struct(-n AS descending, term))).term AS top_unlisted"
            ),
        )
    )


def top_terms_per_day(counts: DataFrame, size: int) -> DataFrame:
    """Return each day's top ``size`` terms in aggregated counts, with their share of the daily total."""
    daily_totals = counts.groupBy("day").agg(F.sum("n").alias("volume"))
    return (
        top_terms_by_count(counts, size, by=["day"])
        .join(daily_totals, "day")
        .selectExpr("day", "rank", "term", "n", "try_divide(n, volume) AS share")
    )


def trending_terms_per_week(
    counts: DataFrame, vocabulary: DataFrame, size: int, lookback_weeks: int = 4
) -> DataFrame:
    """Return each week's top ``size`` out-of-vocabulary terms by increase of ``n`` over ``usual``.

    ``usual`` is the mean count over the previous ``lookback_weeks`` calendar weeks, treating missing
    weeks as zero. Weeks start on Monday, and ties are broken by term in ascending order.
    """
    weekly_counts = sum_counts(
        counts.withColumn("week", F.trunc("day", "week")), by=["week"]
    )
    oov_counts = weekly_counts.join(
        broadcast_if_small(vocabulary.select("term")), "term", "left_anti"
    )
    term_window = Window.partitionBy("term").orderBy(F.unix_date("week"))
    lookback_window = term_window.rangeBetween(-7 * lookback_weeks, -1)
    trailing_mean = (
        F.coalesce(F.sum("n").over(lookback_window), F.lit(0)) / lookback_weeks
    )
    deltas = oov_counts.withColumn("usual", trailing_mean).selectExpr(
        "*", "n - usual AS rise"
    )
    trending = top_rows(
        deltas.where("rise > 0"), [F.desc("rise"), F.asc("term")], size, by=["week"]
    )
    return trending.select("week", "rank", "term", "n", "usual", "rise")
