"""Readers for the ordered term lists that jobs pass downstream."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.sources.layouts import TERM_LIST
from wordtide.sources.readers import Source, read_input
from wordtide.sources.tables import get_latest_version_path


def read_term_list(spark: SparkSession, source: Source) -> DataFrame:
    """Read ``(term, term_pos)`` from a published term list or a manually maintained table."""
    if isinstance(source, str) and (path := get_latest_version_path(spark, source)):
        source = spark.read.schema("rank int, term string").parquet(path)
    return read_input(spark, source, TERM_LIST)


def read_feature_terms(
    spark: SparkSession, source: Source, first: int | None = None
) -> list[str]:
    """Collect the terms in dense feature vector order, optionally limited to ``first`` terms.

    A model holds one weight per term, so the collected list is bounded by the model size,
    regardless of the input size.
    """
    terms_df = read_term_list(spark, source).select("term_pos", "term")
    if first is not None:
        terms_df = terms_df.orderBy("term_pos", "term").limit(first)
    sorted_df = terms_df.coalesce(1).sortWithinPartitions("term_pos", "term")
    return [row.term for row in sorted_df.collect()]
