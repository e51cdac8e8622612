"""Default dates, chosen for the 2020 data, and train/test examples shared by the analyses."""

from datetime import date

from pyspark.sql import DataFrame

from wordtide.cluster import materialize
from wordtide.operators.counts import listed_unigram_counts
from wordtide.operators.examples import build_count_examples
from wordtide.operators.series import labelled_days, split_by_fraction
from wordtide.sources.dataset import Dataset
from wordtide.sources.term_lists import read_feature_terms

# Case counts before this date are too low to train on.
START_DATE = date(2020, 3, 1)

# First test day for models of raw posts; gives their shorter history a roughly 80/20 split.
POSTS_CUTOFF = date(2020, 8, 17)


def split_examples(dataset: Dataset, start: date) -> DataFrame:
    """Build and materialize train/test examples from feature term counts, from ``start`` on."""
    terms = read_feature_terms(dataset.spark, dataset.feature_terms)
    counts = listed_unigram_counts(dataset.unigrams, terms)
    days = labelled_days(dataset.daily_cases, start=start)
    return materialize(split_by_fraction(build_count_examples(counts, days, terms)))
