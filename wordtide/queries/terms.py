"""Token, term count and vocabulary queries over the posts and unigram sources."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.cluster import new_scratch_path
from wordtide.operators import counts, tokens, vocabulary
from wordtide.operators.cleaning import filter_dated_posts, parse_valid_unigrams
from wordtide.plans.vocabulary import build_count_vocabulary, build_text_vocabulary
from wordtide.sources.dataset import Dataset


def _daily_unigram_counts(dataset: Dataset) -> DataFrame:
    return counts.sum_counts(parse_valid_unigrams(dataset.unigrams))


def vocabulary_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the 2,000 most frequent terms in the posts."""
    dataset = Dataset(spark, folder)
    return build_text_vocabulary(
        spark,
        posts=dataset.posts,
        stop_words=dataset.stop_words,
        output=new_scratch_path(spark, "text-vocabulary"),
    )


def vocabulary_from_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the top 5,000 unigrams by total count."""
    output = new_scratch_path(spark, "count-vocabulary")
    return build_count_vocabulary(
        spark, unigrams=Dataset(spark, folder).unigrams, output=output
    )


def compare_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """Compare both sources' vocabularies, since a list built from one is applied to the other."""
    dataset = Dataset(spark, folder)
    return vocabulary.side_by_side(
        vocabulary.text_vocabulary(dataset.posts, dataset.stop_words),
        vocabulary.count_vocabulary(vocabulary.unigram_totals(dataset.unigrams)),
    )


def vocabulary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the stored vocabulary's share of daily word volume, to tell when to refresh it."""
    dataset = Dataset(spark, folder)
    return vocabulary.daily_coverage(
        _daily_unigram_counts(dataset), dataset.candidate_terms
    )


def emerging_terms(spark: SparkSession, folder: str, *, size: int = 20) -> DataFrame:
    """Return each week's top trending out-of-vocabulary terms as candidates to add."""
    dataset = Dataset(spark, folder)
    return vocabulary.trending_terms_per_week(
        parse_valid_unigrams(dataset.unigrams), dataset.candidate_terms, size
    )


def post_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return every token of every post, with its position and the filter, if any, that drops it."""
    dataset = Dataset(spark, folder)
    return tokens.annotated_tokens(dataset.posts, dataset.stop_words)


def post_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Build a bag of words for each post."""
    dataset = Dataset(spark, folder)
    return tokens.bag_per_post(dataset.posts, dataset.stop_words)


def corpus_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute term frequencies across all posts, for building a vocabulary of any size."""
    dataset = Dataset(spark, folder)
    return vocabulary.corpus_frequencies(dataset.posts, dataset.stop_words)


def unigram_term_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total count, date range and peak day of each unigram."""
    return counts.summarize_terms(_daily_unigram_counts(Dataset(spark, folder)))


def daily_bags_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Build daily bags of words from the posts, dropping terms with a daily count below five."""
    dataset = Dataset(spark, folder)
    return counts.daily_bags(counts.post_counts(dataset.posts, dataset.stop_words))


def daily_bags_from_unigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Build daily bags of words from the unigrams, dropping terms with a daily count below five."""
    return counts.daily_bags(_daily_unigram_counts(Dataset(spark, folder)))


def merge_daily_bags(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily term counts for each source, along with their combined total."""
    dataset = Dataset(spark, folder)
    occurrences = tokens.explode_terms(filter_dated_posts(dataset.posts), keep=["day"])
    post_terms = tokens.drop_stop_words(occurrences, dataset.stop_words)
    return counts.merge_counts(
        {"n_text": post_terms, "n_counted": parse_valid_unigrams(dataset.unigrams)}
    )


def daily_top_terms(spark: SparkSession, folder: str, *, size: int = 20) -> DataFrame:
    """Return each day's most frequent terms and their share of its volume, excluding stop words."""
    dataset = Dataset(spark, folder)
    term_counts = tokens.drop_stop_words(
        _daily_unigram_counts(dataset), dataset.stop_words
    )
    return vocabulary.top_terms_per_day(term_counts, size)
