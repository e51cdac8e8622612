"""Tokenize post text into terms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.cluster import broadcast_if_small, spread
from wordtide.defaults import BAG_MIN_LENGTH
from wordtide.functions.text import split_tokens, trim_token, terms_of


def drop_stop_words(counts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop the rows whose ``term`` matches a ``word`` in ``stop_words``.

    This is cheapest on aggregated counts. It uses an outer join because Spark would push an anti
    join below the aggregation and look up every individual occurrence.
    """
    stop_lookup = broadcast_if_small(
        stop_words.selectExpr("word AS term", "true AS is_stop")
    )
    return (
        counts.join(stop_lookup, "term", "left")
        .where("is_stop IS NULL")
        .select(*counts.columns)
    )


def explode_terms(
    posts: DataFrame,
    min_length: int = BAG_MIN_LENGTH,
    keep: Sequence[str] = (),
    mark_posts: bool = False,
) -> DataFrame:
    """Return one ``(keep..., term, n = 1)`` row per term occurrence, including stop words.

    With ``mark_posts``, each post also emits a sentinel row with a null term. When summed, these
    rows give the post count and preserve days on which no post contains a selected term.
    """
    terms = terms_of("text", min_length)
    if mark_posts:
        terms = F.concat(terms, F.expr("array(CAST(NULL AS string))"))
    return spread(posts).select(
        *keep, F.explode(terms).alias("term"), F.expr("1L AS n")
    )


def annotated_tokens(
    posts: DataFrame, stop_words: DataFrame, min_length: int = BAG_MIN_LENGTH
) -> DataFrame:
    """Return ``(post_id, pos, token, status)``, where status is ``short``, ``stop`` or ``kept``.

    ``pos`` indexes all space-delimited segments, including those that contain no token.
    """
    stop_lookup = broadcast_if_small(stop_words.select("word"))
    return (
        spread(posts)
        .select("post_id", F.posexplode(split_tokens("text")).alias("pos", "piece"))
        .where("piece RLIKE '[a-z0-9]'")
        .withColumn("token", trim_token("piece"))
        .withColumn("is_stop", F.col("token").isin(stop_lookup))
        .selectExpr(
            "post_id",
            "pos",
            "token",
            f"""CASE WHEN length(token) < {min_length} THEN 'short'
                     WHEN is_stop THEN 'stop'
                     ELSE 'kept' END AS status""",
        )
    )


def count_terms_per_row(
    posts: DataFrame, min_length: int, keep: Sequence[str]
) -> DataFrame:
    """Return term counts ``(keep..., term, n)`` for each row of ``posts``, including stop words.

    Each post's terms are sorted and run-length encoded, which avoids a shuffle.
    """
    # An inner explode would make Spark add a filter that tokenizes the text again for every term.
    return (
        posts.select(*keep, F.sort_array(terms_of("text", min_length)).alias("terms"))
        .selectExpr(
            "*",
            "transform(terms, (t, i) -> if(t = get(terms, i + 1), 0, i + 1)) AS ends",
        )
        .selectExpr(*keep, "terms", "array_remove(ends, 0) AS ends")
        .selectExpr("*", "posexplode_outer(ends) AS (run, run_end)")
        .where("run_end IS NOT NULL")
        .selectExpr(
            *keep,
            "terms[run_end - 1] AS term",
            "bigint(run_end - coalesce(get(ends, run - 1), 0)) AS n",
        )
    )


def bag_per_post(
    posts: DataFrame, stop_words: DataFrame, min_length: int = BAG_MIN_LENGTH
) -> DataFrame:
    """Return each post's bag of words as ``(post_id, term, n)``; duplicate ids are not merged."""
    return drop_stop_words(
        count_terms_per_row(spread(posts), min_length, ["post_id"]), stop_words
    )
