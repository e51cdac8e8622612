"""Build model feature vectors by joining daily term counts to labelled days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.cluster import materialize_lookup
from wordtide.defaults import MIN_DAILY_COUNT, NUM_SHARDS
from wordtide.functions.vectors import nested_literal, dense_vector
from wordtide.operators.counts import post_counts, zero_rare_counts
from wordtide.operators.series import with_step

AREA_DAY_KEY = ("area_id", "day")


def build_feature_vectors(
    counts: DataFrame, terms: Sequence[str], by: Sequence[str] = ("day",)
) -> DataFrame:
    """Build ``(by..., features, n_unlisted)`` from aggregated counts, in time linear in ``terms``.

    ``features`` holds the count of each of ``terms``, and ``n_unlisted`` is the null term's count.
    """
    term_index = counts.sparkSession.tvf.posexplode(
        nested_literal(list(terms), "array<string>")
    )
    entries = F.expr("collect_list(if(pos IS NULL, NULL, struct(pos, n)))")
    # Safe to broadcast: the term list is a plan literal, so every task receives it anyway.
    indexed_counts = counts.join(
        F.broadcast(term_index.toDF("pos", "term")), "term", "left"
    )
    return indexed_counts.groupBy(*by).agg(
        dense_vector(entries, len(terms)).alias("features"),
        F.expr("sum(if(term IS NULL, n, 0)) AS n_unlisted"),
    )


def with_value_feature(examples: DataFrame) -> DataFrame:
    """Append the current day's ``value`` as the last feature."""
    return examples.withColumn(
        "features", F.expr("array_append(features, double(value))")
    )


def build_count_examples(
    counts: DataFrame, days: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """Add ``features`` to ``days``: the counts of ``terms`` followed by the day's value.

    ``counts`` must be aggregated and restricted to ``terms``. Days with none of them are dropped.
    """
    vectors = build_feature_vectors(counts.where("term IS NOT NULL"), terms)
    return with_value_feature(days.join(vectors.select("day", "features"), "day"))


def build_text_examples(
    counts: DataFrame,
    days: DataFrame,
    terms: Sequence[str],
    daily_minimum: int = MIN_DAILY_COUNT,
) -> DataFrame:
    """Add ``features`` to ``days``: only the counts of ``terms``, with rare counts set to 0.

    ``counts`` must be aggregated and restricted to ``terms``. Every day with posts is kept, even
    if all its features are zero.
    """
    vectors = build_feature_vectors(zero_rare_counts(counts, daily_minimum), terms)
    return days.join(vectors.select("day", "features"), "day")


def with_area_vectors(
    days: DataFrame, counts: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """Inner join per-area ``days`` to ``n_posts`` and ``features`` built from ``post_counts``.

    Uses a sort-merge join to avoid a broadcast: both sides grow with the number of areas, but
    compress well enough for Spark to underestimate their size.
    """
    vectors = build_feature_vectors(counts, terms, AREA_DAY_KEY).withColumnRenamed(
        "n_unlisted", "n_posts"
    )
    return days.join(vectors.hint("merge"), list(AREA_DAY_KEY))


def build_area_examples(
    posts: DataFrame, stop_words: DataFrame, days: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """Return each area's ``days`` that have posts, with term counts and the value as ``features``."""
    counts = post_counts(posts, stop_words, terms, AREA_DAY_KEY)
    return with_value_feature(with_area_vectors(days, counts, terms).drop("n_posts"))


def assign_shards_by_step(train: DataFrame, n_shards: int = NUM_SHARDS) -> DataFrame:
    """Assign ``shard`` round-robin by ``step``, so each shard spans the full time range.

    The shard is a column rather than a physical partition, so results do not depend on the
    cluster or on how Spark schedules its tasks.
    """
    if n_shards < 1:
        raise ValueError("shards must be at least 1")
    return train.selectExpr("*", f"step % {n_shards} AS shard")


def assign_shards_by_day(train: DataFrame, n_shards: int = NUM_SHARDS) -> DataFrame:
    """Shard materialized multi-area rows round-robin by day, so all rows of a day share a shard."""
    day_shards = assign_shards_by_step(
        with_step(train.select("day").distinct()), n_shards
    )
    return train.join(materialize_lookup(day_shards.drop("step")), "day")


def assign_shards_within_area(
    train: DataFrame, n_shards: int = NUM_SHARDS
) -> DataFrame:
    """Assign shards round-robin from a per-area offset, so high-volume days do not cause skew."""
    shard_offset = F.pmod(F.hash("area_id"), n_shards)
    steps = train.withColumn(
        "step", F.pmod(shard_offset + F.unix_date("day"), n_shards)
    )
    return assign_shards_by_step(steps, n_shards).drop("step")


def shard_sizes(train: DataFrame) -> DataFrame:
    """Return ``(shard, n_rows)`` for each non-empty shard."""
    return train.groupBy("shard").agg(F.expr("count(*) AS n_rows"))
