"""Count bigrams in posts, which can carry a signal that neither word has alone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.cluster import spread
from wordtide.defaults import BAG_MIN_LENGTH
from wordtide.functions.text import terms_of
from wordtide.operators.cleaning import filter_dated_posts
from wordtide.operators.tokens import drop_stop_words


def phrase_counts(
    posts: DataFrame, stop_words: DataFrame, min_length: int = BAG_MIN_LENGTH
) -> DataFrame:
    """Return bigram counts as ``(day, term, n)``, with the two tokens joined by a space.

    Short tokens and stop words are filtered after pairing, so no bigram contains or spans them.
    """
    # An inner explode would make Spark add a filter that tokenizes the text a second time.
    bigrams = (
        spread(filter_dated_posts(posts))
        .select("day", terms_of("text").alias("tokens"))
        .selectExpr("*", "posexplode_outer(tokens) AS (pos, first)")
        .selectExpr("day", "first", "get(tokens, pos + 1) AS second")
        .where(f"length(first) >= {min_length} AND length(second) >= {min_length}")
        .groupBy("day", "first", "second")
        .agg(F.count("*").alias("n"))
    )
    for token_col in ("first", "second"):
        bigrams = drop_stop_words(
            bigrams.withColumn("term", F.col(token_col)), stop_words
        )
    return bigrams.selectExpr("day", "concat_ws(' ', first, second) AS term", "n")
