"""Feature selection queries that find terms predictive of future case counts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wordtide import defaults
from wordtide.cluster import materialize, new_scratch_path
from wordtide.models.stepwise import forward_selection
from wordtide.operators import scoring
from wordtide.operators.chance import shift_test
from wordtide.operators.cleaning import parse_valid_unigrams
from wordtide.operators.counts import (
    sum_counts,
    sum_listed_terms,
    tally_unigrams,
    filter_valid_counts,
    vocabulary_post_counts,
    zero_rare_counts,
)
from wordtide.operators.redundancy import find_most_correlated_terms
from wordtide.operators.series import (
    build_case_series,
    labelled_days,
    filter_since,
    with_step,
)
from wordtide.plans import selection
from wordtide.queries.study import START_DATE
from wordtide.sources.dataset import Dataset

_RANKING_COLUMNS = ("rank", "term", "f_value", "p_value")


def _inputs(dataset: Dataset) -> dict[str, DataFrame]:
    return {
        "unigrams": dataset.unigrams,
        "cases": dataset.daily_cases,
        "vocabulary": dataset.candidate_terms,
    }


def _candidate_counts(dataset: Dataset) -> DataFrame:
    return zero_rare_counts(
        filter_valid_counts(tally_unigrams(dataset.unigrams, dataset.candidate_terms))
    )


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the top 100 vocabulary terms by F-statistic against next-day cases."""
    output = new_scratch_path(spark, "selection")
    top_terms = selection.select_terms(
        spark, **_inputs(Dataset(spark, folder)), output=output
    )
    return top_terms.select(*_RANKING_COLUMNS)


def select_features_sampled(
    spark: SparkSession,
    folder: str,
    *,
    fraction: float = defaults.UNIGRAM_SAMPLE_FRACTION,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Select terms as in ``select_features``, sampling the unigram rows to reduce run time."""
    inputs = _inputs(Dataset(spark, folder))
    output = new_scratch_path(spark, "sampled-selection")
    top_terms = selection.select_terms(
        spark, **inputs, output=output, fraction=fraction, seed=seed
    )
    return top_terms.select(*_RANKING_COLUMNS)


def select_features_train_only(
    spark: SparkSession, folder: str, *, start: date = START_DATE
) -> DataFrame:
    """Publish the top 100 terms on the training set, with their scores on the test set."""
    inputs = _inputs(Dataset(spark, folder))
    output = new_scratch_path(spark, "training-selection")
    return selection.select_terms_on_training_days(
        spark, **inputs, output=output, start=start
    )


def select_phrases(
    spark: SparkSession, folder: str, *, size: int = defaults.SELECTION_SIZE
) -> DataFrame:
    """Publish the ``size`` bigrams from the posts that best predict next-day cases."""
    dataset = Dataset(spark, folder)
    top_phrases = selection.select_phrases(
        spark,
        posts=dataset.posts,
        stop_words=dataset.stop_words,
        cases=dataset.daily_cases,
        output=new_scratch_path(spark, "phrases"),
        size=size,
    )
    return top_phrases.withColumnRenamed("term", "phrase")


def term_chance_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test each vocabulary term's correlation with next-day cases against time-shifted labels."""
    dataset = Dataset(spark, folder)
    counts = _candidate_counts(dataset)
    days = scoring.days_with_input(labelled_days(dataset.daily_cases), counts)
    return shift_test(counts, materialize(with_step(days)))


def term_f_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Run the F-test for every term in the corpus, including out-of-vocabulary terms."""
    dataset = Dataset(spark, folder)
    unigrams = parse_valid_unigrams(dataset.unigrams)
    counts = zero_rare_counts(sum_counts(unigrams))
    days = scoring.days_with_input(labelled_days(dataset.daily_cases), unigrams)
    return scoring.term_scores(counts, days).drop("r2")


def current_value_f_score(spark: SparkSession, folder: str) -> DataFrame:
    """Run a baseline F-test of current-day national cases over the days used to score terms."""
    dataset = Dataset(spark, folder)
    days = scoring.days_with_input(
        labelled_days(dataset.daily_cases), parse_valid_unigrams(dataset.unigrams)
    )
    return scoring.score_value_feature(days).where("n_days > 0")


def selection_stability(
    spark: SparkSession,
    folder: str,
    *,
    start: date = START_DATE,
    size: int = defaults.SELECTION_SIZE,
) -> DataFrame:
    """Rerun term selection at each month end over an expanding window to assess its stability."""
    dataset = Dataset(spark, folder)
    counts = _candidate_counts(dataset)
    days = scoring.days_with_input(
        labelled_days(dataset.daily_cases, start=start), counts
    )
    return scoring.select_terms_by_month(counts, days, size)


def term_lead_correlations(
    spark: SparkSession, folder: str, *, days_ahead: int = defaults.DAYS_AHEAD
) -> DataFrame:
    """Correlate each vocabulary term with cases at each lead time to find leading indicators."""
    dataset = Dataset(spark, folder)
    series = build_case_series(dataset.daily_cases)
    return scoring.lead_correlations(
        _candidate_counts(dataset), series, longest_lead=days_ahead
    )


def source_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each vocabulary term's daily counts in the posts with its daily unigram counts.

    A term selected on one source is only useful on the other if its counts in the two agree.
    """
    dataset = Dataset(spark, folder)
    return scoring.compare_sources(
        in_text=vocabulary_post_counts(
            dataset.posts, dataset.stop_words, dataset.candidate_terms
        ),
        counted=sum_listed_terms(
            parse_valid_unigrams(dataset.unigrams), dataset.candidate_terms
        ),
    )


def redundant_terms(
    spark: SparkSession, folder: str, *, start: date = START_DATE
) -> DataFrame:
    """Find the most correlated other term for each vocabulary term, based on daily counts."""
    return find_most_correlated_terms(
        filter_since(_candidate_counts(Dataset(spark, folder)), start)
    )


def forward_term_selection(
    spark: SparkSession, folder: str, *, start: date = START_DATE, size: int = 10
) -> DataFrame:
    """Run forward stepwise selection of up to ``size`` terms, controlling for current-day cases."""
    inputs = _inputs(Dataset(spark, folder))
    counts, days = selection.counts_and_split_days(spark, **inputs, start=start)
    return forward_selection(
        zero_rare_counts(counts), days.where("NOT is_test"), max_steps=size
    )


def lasso_term_weights(
    spark: SparkSession,
    folder: str,
    *,
    start: date = START_DATE,
    penalty: float = defaults.LASSO_PENALTY,
) -> DataFrame:
    """Return lasso weights for all non-constant terms and publish those with a nonzero weight."""
    inputs = _inputs(Dataset(spark, folder))
    output = new_scratch_path(spark, "lasso-selection")
    return selection.select_terms_by_lasso(
        spark, **inputs, output=output, start=start, penalty=penalty
    )
