"""Aggregate, filter and reshape term counts.

Counts stay in long format, one row per key and term. Spark applies map-side partial aggregation
before the shuffle, so a high-volume term or day does not cause skew.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.cluster import broadcast_if_small, is_broadcastable, materialize
from wordtide.defaults import BAG_MIN_LENGTH, MIN_DAILY_COUNT
from wordtide.operators.cleaning import (
    IS_VALID,
    classify_unigrams,
    filter_dated_posts,
    parse_valid_unigrams,
)
from wordtide.operators.tokens import drop_stop_words, explode_terms

Terms = DataFrame | Sequence[str]


def sum_counts(counts: DataFrame, by: Sequence[str] = ("day",)) -> DataFrame:
    """Sum counts per key and term, returning ``(by..., term, n)``."""
    return counts.groupBy(*by, "term").agg(F.sum("n").alias("n"))


def filter_listed_terms(counts: DataFrame, terms: Terms) -> DataFrame:
    """Keep rows whose term exactly matches one in a list or in a DataFrame's ``term`` column.

    Apply this after aggregating. Spark pushes the filter below the aggregation unless the join
    needs a shuffle, so high-frequency terms are never shuffled unaggregated.
    """
    if isinstance(terms, DataFrame):
        matched = counts.join(
            broadcast_if_small(terms.select("term")), "term", "left_semi"
        )
        return matched.select(counts.columns)
    return counts.where(F.col("term").isin(list(terms)))


def sum_listed_terms(
    counts: DataFrame, terms: Terms, by: Sequence[str] = ("day",)
) -> DataFrame:
    """Aggregate to ``(by..., term, n, n_rows)``, grouping all unlisted terms under a null term.

    This yields both the listed terms' counts and every key present in the input in a single pass.
    """
    counts = counts.selectExpr(*by, "term", "n", "1L AS n_rows")
    agg_exprs = [F.expr("sum(n) AS n"), F.expr("sum(n_rows) AS n_rows")]
    if not isinstance(terms, DataFrame):
        term_lookup = list(terms)
    elif is_broadcastable(term_lookup := terms.select("term")):
        term_lookup = F.broadcast(term_lookup)
    else:
        # The join shuffles by term, so pre-aggregate to avoid skew from high-frequency terms.
        counts = counts.groupBy(*by, "term").agg(*agg_exprs)
    flagged = counts.withColumn("listed", F.col("term").isin(term_lookup))
    return flagged.groupBy(*by, F.expr("if(listed, term, NULL) AS term")).agg(
        *agg_exprs
    )


def listed_unigram_counts(unigrams: DataFrame, terms: Terms) -> DataFrame:
    """Return daily counts for the listed terms. Other terms are filtered out before parsing."""
    return filter_listed_terms(sum_counts(parse_valid_unigrams(unigrams)), terms)


def tally_unigrams(unigrams: DataFrame, terms: Terms) -> DataFrame:
    """Aggregate raw unigrams to ``(status, day, term, n, n_rows)`` for ``terms`` in a single scan.

    The small result is materialized for reuse by ``filter_valid_counts`` and ``skipped_rows``.
    """
    return materialize(
        sum_listed_terms(classify_unigrams(unigrams), terms, ["status", "day"])
    )


def filter_valid_counts(status_counts: DataFrame) -> DataFrame:
    """Return ``(day, term, n)`` for the rows that passed validation."""
    return status_counts.where(IS_VALID).selectExpr("day", "term", "n")


def _post_occurrences(
    posts: DataFrame, by: Sequence[str], min_length: int = BAG_MIN_LENGTH
) -> DataFrame:
    """Explode dated posts with non-null ``by`` keys into terms, plus one null term per post."""
    valid_posts = filter_dated_posts(posts).where(
        " AND ".join(f"{key} IS NOT NULL" for key in by)
    )
    return explode_terms(valid_posts, min_length, by, mark_posts=True)


def post_counts(
    posts: DataFrame,
    stop_words: DataFrame,
    terms: Sequence[str] | None = None,
    by: Sequence[str] = ("day",),
    min_length: int = BAG_MIN_LENGTH,
) -> DataFrame:
    """Count terms in dated posts as ``(by..., term, n)``, optionally restricted to ``terms``.

    Each key also gets a null-term row whose ``n`` is the number of posts for that key.
    """
    occurrences = _post_occurrences(posts, by, min_length)
    if terms is not None:
        occurrences = occurrences.where(
            F.isnull("term") | F.col("term").isin(list(terms))
        )
    return drop_stop_words(sum_counts(occurrences, by), stop_words)


def vocabulary_post_counts(
    posts: DataFrame,
    stop_words: DataFrame,
    vocabulary: DataFrame,
    by: Sequence[str] = ("day",),
) -> DataFrame:
    """Count terms like ``post_counts``, for a vocabulary of any size.

    Null-term rows only mark the keys that have posts; their ``n`` is not a post count.
    """
    counts = sum_listed_terms(_post_occurrences(posts, by), vocabulary, by).drop(
        "n_rows"
    )
    return drop_stop_words(counts, stop_words)


def zero_rare_counts(counts: DataFrame, min_count: int = MIN_DAILY_COUNT) -> DataFrame:
    """Set aggregated counts below ``min_count`` to 0, keeping the rows so no day is dropped."""
    return counts.withColumn("n", F.expr(f"if(n >= {min_count}, n, 0)"))


def daily_bags(counts: DataFrame, min_count: int = MIN_DAILY_COUNT) -> DataFrame:
    """Keep aggregated counts of at least ``min_count``; emit ``(day, null, 0)`` for empty days."""
    is_frequent = f"term IS NOT NULL AND n >= {min_count}"
    thresholded = counts.selectExpr(
        "day", f"if({is_frequent}, term, NULL) AS term", f"if({is_frequent}, n, 0) AS n"
    )
    thresholded = materialize(thresholded.distinct())
    empty_days = (
        thresholded.groupBy("day")
        .agg(F.count("term").alias("n"))
        .where("n = 0")
        .selectExpr("day", "CAST(NULL AS string) AS term", "n")
    )
    return thresholded.where("term IS NOT NULL").unionByName(empty_days)


def merge_counts(
    sources: Mapping[str, DataFrame], by: Sequence[str] = ("day",)
) -> DataFrame:
    """Merge counts by key and term into one column per source (0 if absent) and a total ``n``."""
    aligned_dfs = [
        counts.selectExpr(
            *by,
            "term",
            *[f"{'n' if name == source_name else '0L'} AS {name}" for name in sources],
        )
        for source_name, counts in sources.items()
    ]
    return (
        reduce(DataFrame.unionByName, aligned_dfs)
        .groupBy(*by, "term")
        .agg(*[F.sum(name).alias(name) for name in sources])
        .selectExpr("*", f"{' + '.join(sources)} AS n")
    )


def summarize_terms(counts: DataFrame) -> DataFrame:
    """Compute each term's total, day count, date range and peak from aggregated daily counts.

    Ties for the peak resolve to the earliest day.
    """
    return counts.groupBy("term").agg(
        F.expr("sum(n) AS n"),
        F.expr("count(*) AS n_days"),
        F.expr("min(day) AS first_day"),
        F.expr("max(day) AS last_day"),
        F.expr("min(struct(-n AS descending, day)).day AS peak_day"),
        F.expr("max(n) AS peak_n"),
    )


def counts_known_next_day(df: DataFrame) -> DataFrame:
    """Return the count received by the end of the next day and the final count per day and term."""
    return df.groupBy("day", "term").agg(
        F.expr("sum(if(datediff(date(received_at), day) <= 1, n, 0)) AS n_known"),
        F.expr("sum(n) AS n_final"),
        F.expr("date(max(received_at)) AS complete_on"),
    )
