"""Feature selection jobs that publish a vocabulary's most predictive terms as a ranked list."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide import defaults
from wordtide.cluster import materialize
from wordtide.functions.statistics import r_squared, snap_to_zero
from wordtide.models import lasso
from wordtide.operators.cleaning import filter_dated_posts, skipped_rows
from wordtide.operators.counts import (
    tally_unigrams,
    filter_valid_counts,
    zero_rare_counts,
)
from wordtide.operators.phrases import phrase_counts
from wordtide.operators.ranking import top_terms_by_score
from wordtide.operators.sampling import sample_rows
from wordtide.operators.scoring import (
    days_with_input,
    compute_term_moments,
    term_scores,
    train_and_test_scores,
    score_value_feature,
)
from wordtide.operators.series import labelled_days, split_by_fraction
from wordtide.sources.layouts import DAILY_CASES, POSTS, UNIGRAMS
from wordtide.sources.readers import Source, read_input, read_stop_words
from wordtide.sources.tables import publish_version, write_reports
from wordtide.sources.term_lists import read_term_list


def publish_selection(
    counts: DataFrame,
    days: DataFrame,
    output: str,
    size: int,
    score_column: str,
    **reports: DataFrame,
) -> DataFrame:
    """Score terms in materialized ``counts`` over the ``days`` with input and publish the top terms.

    ``score_column`` is the ``term_scores`` output column to rank by. Also reports every term's
    scores and the unranked score of the current day's value as a feature.
    """
    days = materialize(days_with_input(days, counts))
    scores = materialize(term_scores(counts, days).where(F.isnotnull(score_column)))
    reports |= {"term_scores": scores, "value_score": score_value_feature(days)}
    write_reports(counts.sparkSession, output, reports)
    return publish_version(top_terms_by_score(scores, score_column, size), output)


def select_terms(
    spark: SparkSession,
    *,
    unigrams: Source,
    cases: Source,
    vocabulary: Source,
    output: str,
    size: int = defaults.SELECTION_SIZE,
    daily_minimum: int = defaults.MIN_DAILY_COUNT,
    fraction: float = 1.0,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Publish the vocabulary terms whose daily counts best predict next-day cases, by F-test.

    Scoring uses all days, including those in a downstream forecast's test set. When sampling with
    ``fraction``, the daily minimum is applied to the sampled counts without rescaling.
    """
    sampled_unigrams = sample_rows(
        read_input(spark, unigrams, UNIGRAMS), fraction, seed
    )
    counts_by_status = tally_unigrams(
        sampled_unigrams, read_term_list(spark, vocabulary)
    )
    counts = zero_rare_counts(filter_valid_counts(counts_by_status), daily_minimum)
    days = labelled_days(read_input(spark, cases, DAILY_CASES))
    skip_counts = skipped_rows(counts_by_status)
    return publish_selection(
        counts, days, output, size, "f_value", skipped_rows=skip_counts
    )


def select_phrases(
    spark: SparkSession,
    *,
    posts: Source,
    cases: Source,
    output: str,
    stop_words: Source | None = None,
    size: int = defaults.SELECTION_SIZE,
    min_uses: int = defaults.PHRASE_MIN_COUNT,
) -> DataFrame:
    """Publish the bigrams in raw posts whose daily counts correlate most with next-day cases.

    There are too many bigrams for a vocabulary to cover, so all are scored, by squared correlation.
    """
    posts_df = read_input(spark, posts, POSTS)
    days = days_with_input(
        labelled_days(read_input(spark, cases, DAILY_CASES)),
        filter_dated_posts(posts_df),
    )
    scores = (
        compute_term_moments(
            phrase_counts(posts_df, read_stop_words(spark, stop_words)), days
        )
        .where(f"n_days >= 3 AND total >= {min_uses}")
        .select("term", F.col("total").alias("n"), r_squared().alias("r2"))
    )
    return publish_version(
        top_terms_by_score(scores.withColumns(snap_to_zero("r2")), "r2", size), output
    )


def counts_and_split_days(
    spark: SparkSession,
    unigrams: Source,
    cases: Source,
    vocabulary: Source,
    start: date | None,
    train_fraction: float = defaults.TRAIN_FRACTION,
) -> tuple[DataFrame, DataFrame]:
    """Return daily vocabulary counts and a chronological train/test split of labelled days with input."""
    unigrams_df = read_input(spark, unigrams, UNIGRAMS)
    counts = filter_valid_counts(
        tally_unigrams(unigrams_df, read_term_list(spark, vocabulary))
    )
    days = labelled_days(read_input(spark, cases, DAILY_CASES), start=start)
    return counts, materialize(
        split_by_fraction(days_with_input(days, counts), train_fraction)
    )


def select_terms_on_training_days(
    spark: SparkSession,
    *,
    unigrams: Source,
    cases: Source,
    vocabulary: Source,
    output: str,
    start: date | None = None,
    train_fraction: float = defaults.TRAIN_FRACTION,
    size: int = defaults.SELECTION_SIZE,
    daily_minimum: int = defaults.MIN_DAILY_COUNT,
) -> DataFrame:
    """Publish the top terms by F-test, using only training days to prevent test data leakage.

    Each term's test score is included to show how well it generalizes.
    """
    counts, days = counts_and_split_days(
        spark, unigrams, cases, vocabulary, start, train_fraction
    )
    scores = train_and_test_scores(zero_rare_counts(counts, daily_minimum), days)
    return publish_version(top_terms_by_score(scores, "train_f", size), output)


def select_terms_by_lasso(
    spark: SparkSession,
    *,
    unigrams: Source,
    cases: Source,
    vocabulary: Source,
    output: str,
    start: date | None = None,
    train_fraction: float = defaults.TRAIN_FRACTION,
    penalty: float = defaults.LASSO_PENALTY,
    daily_minimum: int = defaults.MIN_DAILY_COUNT,
) -> DataFrame:
    """Publish the terms with nonzero lasso (L1) weights, ranked by descending absolute weight.

    Unlike the F-test, lasso drops redundant terms. Returns all weights, including zeros.
    """
    counts, days = counts_and_split_days(
        spark, unigrams, cases, vocabulary, start, train_fraction
    )
    train = days.where("NOT is_test")
    weights = materialize(
        lasso.term_weights(zero_rare_counts(counts, daily_minimum), train, penalty)
    )
    rank = F.row_number().over(Window.orderBy(F.abs("weight").desc(), "term"))
    publish_version(
        weights.where("weight != 0").select(rank.alias("rank"), "term", "weight"),
        output,
    )
    return weights
