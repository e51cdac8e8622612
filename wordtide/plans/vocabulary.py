"""Jobs that publish the most frequent terms of a corpus, as candidates for term selection."""

from pyspark.sql import DataFrame, SparkSession

from wordtide import defaults
from wordtide.cluster import materialize
from wordtide.operators.cleaning import skipped_rows
from wordtide.operators.vocabulary import (
    count_vocabulary,
    top_unigram_totals,
    text_vocabulary,
    unigram_totals,
)
from wordtide.sources.layouts import POSTS, UNIGRAMS
from wordtide.sources.readers import Source, read_input, read_stop_words
from wordtide.sources.tables import publish_version, write_reports


def build_text_vocabulary(
    spark: SparkSession,
    *,
    posts: Source,
    output: str,
    stop_words: Source | None = None,
    size: int = defaults.TEXT_VOCABULARY_SIZE,
    min_length: int = defaults.VOCABULARY_MIN_LENGTH,
) -> DataFrame:
    """Publish the most frequent terms in raw posts."""
    posts_with_text = read_input(spark, posts, POSTS).where("text IS NOT NULL")
    vocabulary = text_vocabulary(
        posts_with_text, read_stop_words(spark, stop_words), size, min_length
    )
    return publish_version(vocabulary, output)


def build_count_vocabulary(
    spark: SparkSession,
    *,
    unigrams: Source,
    output: str,
    size: int = defaults.COUNT_VOCABULARY_SIZE,
) -> DataFrame:
    """Publish the terms with the highest totals in the word-count files.

    Also writes a report of skipped row counts by reason.
    """
    totals = unigram_totals(read_input(spark, unigrams, UNIGRAMS))
    top_totals = materialize(top_unigram_totals(totals, size))
    write_reports(spark, output, {"skipped_rows": skipped_rows(top_totals)})
    return publish_version(count_vocabulary(top_totals, size), output)
