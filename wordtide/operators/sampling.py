"""Deterministic row sampling, for quick runs on a subset of the input."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.defaults import SEED
from wordtide.operators.cleaning import parse_valid_unigrams
from wordtide.operators.counts import filter_listed_terms

_HASH_BUCKETS = 2**40


def sample_rows(df: DataFrame, fraction: float, seed: int = SEED) -> DataFrame:
    """Sample each row independently with probability ``fraction``, including duplicate rows.

    Apply this directly to a scan; it does not shuffle. Parquet rows are sampled by their position
    in the file, so a seed selects the same rows on any cluster. Other rows are sampled by their
    position in the partition, which is reproducible as long as the input splits are the same.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    if fraction == 1:
        return df
    if (row_id := _scan_row_id(df)) is None:
        return df.sample(fraction=float(fraction), seed=seed)
    return df.where(
        F.pmod(F.xxhash64(F.lit(seed), row_id), _HASH_BUCKETS)
        < fraction * _HASH_BUCKETS
    )


def _scan_row_id(df: DataFrame) -> Column | None:
    """Return a unique row id from the scan's file metadata, or None if unavailable."""
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return None
    if "row_index" not in df.select(metadata).schema[0].dataType.names:
        return None
    return F.struct(metadata.file_name, metadata.file_size, metadata.row_index)


def estimate_totals(
    unigrams: DataFrame, vocabulary: DataFrame, fraction: float, seed: int = SEED
) -> DataFrame:
    """Return the sampled row count and the extrapolated total for each vocabulary term."""
    sampled = (
        parse_valid_unigrams(sample_rows(unigrams, fraction, seed))
        .groupBy("term")
        .agg(F.expr("count(*) AS sampled_rows"), F.expr("sum(n) AS n"))
    )
    return vocabulary.join(
        filter_listed_terms(sampled, vocabulary), "term", "left"
    ).selectExpr(
        "term",
        "coalesce(sampled_rows, 0) AS sampled_rows",
        f"bigint(rint(coalesce(n, 0) / double({fraction}))) AS estimate",
    )
