"""Data quality queries for missing, late-arriving and revised input data."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators import audits, counts, revisions
from wordtide.operators.cleaning import parse_valid_unigrams
from wordtide.sources.dataset import Dataset


def series_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report gaps, nulls, negative values and duplicates that distort next-day labels, by area."""
    return audits.series_gaps(Dataset(spark, folder).area_cases)


def row_status_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each text source's valid rows, and its skipped rows by reason."""
    dataset = Dataset(spark, folder)
    return audits.count_rows_by_status(dataset.posts, dataset.unigrams)


def day_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily coverage by source, flagging days dropped when joining text to case labels."""
    dataset = Dataset(spark, folder)
    return audits.day_coverage(dataset.posts, dataset.unigrams, dataset.daily_cases)


def arrival_delay_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each source's arrival delays in days, to estimate when a day's data is complete."""
    dataset = Dataset(spark, folder)
    return audits.arrival_delays(dataset.posts, dataset.unigrams, dataset.area_cases)


def term_account_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how concentrated each feature term is in a few accounts, e.g. bots reposting figures.

    Such terms do not represent the public and lose their signal when those accounts stop posting.
    """
    dataset = Dataset(spark, folder)
    return audits.account_concentration(
        dataset.posts, dataset.stop_words, dataset.feature_terms
    )


def point_in_time_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return feature term counts as of each day's forecast time, alongside the final counts."""
    dataset = Dataset(spark, folder)
    as_of_counts = counts.counts_known_next_day(parse_valid_unigrams(dataset.unigrams))
    return counts.filter_listed_terms(as_of_counts, dataset.feature_terms)


def relabel_after_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return labelled days added, removed or changed by revisions, for updating stored examples."""
    dataset = Dataset(spark, folder)
    return revisions.label_changes(dataset.area_cases, dataset.case_revisions)
