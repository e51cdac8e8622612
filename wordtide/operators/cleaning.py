"""Validate raw rows and tag invalid ones with a rejection reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.parsing import parse_count, parse_day

IS_VALID = "status = 'ok'"
VOCABULARY_SKIP_REASONS = ("missing_field", "bad_count")

_UNIGRAM_RENAMES = {"word1": "term", "n": "raw_n", "count_date": "raw_date"}


def classify_posts(posts: DataFrame) -> DataFrame:
    """Add the parsed ``day`` and a validation ``status``.

    The status is the first match among no_text, no_date, bad_date, bad_field and ok. bad_field
    means that a non-blank ``raw_<name>`` value could not be cast to its target type.
    """
    typed_cols = [name for name in posts.columns if f"raw_{name}" in posts.columns]
    cast_failures = [
        f"({name} IS NULL AND trim(raw_{name}) != '')" for name in typed_cols
    ]
    return posts.withColumn("day", parse_day(F.col("post_date"), " ")).selectExpr(
        "*",
        f"""CASE WHEN text IS NULL THEN 'no_text'
                 WHEN post_date IS NULL THEN 'no_date'
                 WHEN day IS NULL THEN 'bad_date'
                 WHEN {" OR ".join(cast_failures) or "false"} THEN 'bad_field'
                 ELSE 'ok' END AS status""",
    )


def filter_dated_posts(posts: DataFrame) -> DataFrame:
    """Keep posts with non-null text and a valid date, adding the parsed date as ``day``."""
    return (
        classify_posts(posts)
        .where("text IS NOT NULL AND day IS NOT NULL")
        .drop("status")
    )


def _with_count_and_day(df: DataFrame) -> DataFrame:
    """Add ``n`` and ``day``, parsing only the source columns that are still strings.

    Stored counts are already aggregated and may have more digits than any raw count.
    """
    raw_n = F.col("raw_n")
    raw_date = F.col("raw_date")
    string_cols = {
        name for name, dtype in df.select(raw_n, raw_date).dtypes if dtype == "string"
    }
    parsed_cols = [
        (
            parse_count(raw_n) if "raw_n" in string_cols else F.when(raw_n >= 0, raw_n)
        ).alias("n"),
        (parse_day(raw_date, "T") if "raw_date" in string_cols else raw_date).alias(
            "day"
        ),
    ]
    if not string_cols:
        return df.select("*", *parsed_cols)
    # The generator blocks predicate pushdown, which would make Spark parse each row repeatedly.
    return df.select("*", F.inline(F.array(F.struct(*parsed_cols))))


def classify_unigrams(unigrams: DataFrame) -> DataFrame:
    """Parse unigram rows into ``term``, ``n`` and ``day``, keeping ``raw_n`` and ``raw_date``.

    ``status`` is the first match among missing_field, bad_count, bad_date and ok. Terms are used
    verbatim because the source is already tokenized.
    """
    return _with_count_and_day(
        unigrams.withColumnsRenamed(_UNIGRAM_RENAMES)
    ).selectExpr(
        "*",
        """CASE WHEN term IS NULL OR raw_n IS NULL OR raw_date IS NULL THEN 'missing_field'
                WHEN n IS NULL THEN 'bad_count'
                WHEN day IS NULL THEN 'bad_date'
                ELSE 'ok' END AS status""",
    )


def parse_valid_unigrams(unigrams: DataFrame) -> DataFrame:
    """Parse unigram rows and keep those with a term, a valid count and a valid date."""
    is_complete = "term IS NOT NULL AND n IS NOT NULL AND day IS NOT NULL"
    return (
        classify_unigrams(unigrams)
        .where(is_complete)
        .drop("status", "raw_n", "raw_date")
    )


def classify_for_vocabulary(unigrams: DataFrame) -> DataFrame:
    """Apply ``classify_unigrams`` and add ``vocabulary_status`` and ``n_complete``.

    The vocabulary ignores dates, so any date format is accepted, but every field must be present.
    ``n_complete`` is the count a row contributes to the vocabulary, and is null unless
    ``vocabulary_status`` is ok. Pre-aggregated input supplies its own ``n_complete``.
    """
    classified = classify_unigrams(unigrams)
    if "n_complete" in unigrams.columns:
        is_complete = F.isnotnull("n_complete")
        count = F.col("n_complete")
    elif "complete" in unigrams.columns:
        is_complete, count = F.col("complete"), F.col("n")
    else:
        fields = [_UNIGRAM_RENAMES.get(name, name) for name in unigrams.columns]
        is_complete = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in fields))
        count = F.col("n")
    missing_field, bad_count = VOCABULARY_SKIP_REASONS
    status = (
        F.when(~is_complete, missing_field)
        .when(F.isnull(count), bad_count)
        .otherwise("ok")
    )
    return classified.withColumns(
        {"vocabulary_status": status, "n_complete": F.when(is_complete, count)}
    )


def skipped_rows(status_counts: DataFrame) -> DataFrame:
    """Sum ``n_rows`` for each invalid ``status`` and return ``(reason, n_rows)``."""
    return (
        status_counts.where(f"NOT {IS_VALID}")
        .groupBy(F.col("status").alias("reason"))
        .agg(F.sum("n_rows").alias("n_rows"))
    )
