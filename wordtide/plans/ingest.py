"""Ingest raw CSV into typed Parquet tables and quarantine invalid rows.

CSV parsing dominates the cost, so each load reads its input once and writes one dataset partitioned
by status and day. ``status=ok`` holds the valid rows, partitioned by day; the other statuses hold
quarantined rows, which retain their raw fields. Loads are idempotent: each one overwrites the
previous output.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators.audits import count_nulls_by_column
from wordtide.operators.cleaning import (
    IS_VALID,
    classify_posts,
    classify_unigrams,
    skipped_rows,
)
from wordtide.operators.series import AREA_KEY, build_case_series, with_step
from wordtide.sources.csv_files import source_file_name, scan_csv
from wordtide.sources.files import Files, base_name, literal_path
from wordtide.sources.layouts import AREA_CASES, RAW_POSTS, UNIGRAM_FILES
from wordtide.sources.readers import Source, read_input
from wordtide.sources.tables import write_reports, write_table


class BadCountError(ValueError):
    """Raised in strict mode when a count is not a plain string of digits."""


def _check_no_unrelated_files(spark: SparkSession, path: str) -> None:
    """Refuse to overwrite unrelated files, as the raw input directory may well have the same name."""
    for name in map(base_name, Files(spark).matches(f"{literal_path(path)}/*")):
        if not name.startswith(("status=", "_", ".")):
            raise FileExistsError(
                f"{path} holds {name}, which no load wrote; use another output"
            )


def _store_by_status(df: DataFrame, path: str) -> DataFrame:
    """Write classified rows and read them back. Only quarantined rows retain ``raw_*`` values.

    The rebalance hint avoids small files and splits skewed days across multiple tasks.
    """
    _check_no_unrelated_files(df.sparkSession, path)
    raw_columns = [name for name in df.columns if name.startswith("raw_")]
    df = df.withColumns(
        {"day": F.expr(f"if({IS_VALID}, day, NULL)")}
        | {name: F.expr(f"if({IS_VALID}, NULL, {name})") for name in raw_columns}
    )
    writer = df.hint("rebalance", "status", "day").write.partitionBy("status", "day")
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ingest_posts(spark: SparkSession, *, posts: Source, output: str) -> DataFrame:
    """Load posts into ``output/posts`` with their text unchanged, and return all stored rows.

    Also reports quarantined row counts by reason.
    """
    classified = classify_posts(read_input(spark, posts, RAW_POSTS))
    stored = _store_by_status(classified, f"{output}/posts")
    skip_counts = skipped_rows(stored.selectExpr("status", "1L AS n_rows"))
    write_reports(spark, output, {"skipped_posts": skip_counts})
    return classify_posts(stored.drop("status"))


def ingest_unigrams(
    spark: SparkSession, *, unigrams: Source, output: str, strict: bool = False
) -> DataFrame:
    """Load word-count files into ``output/unigrams`` and write a summary by file and status.

    In ``strict`` mode, an invalid count fails the job before anything is written.
    """
    classified = classify_unigrams(read_input(spark, unigrams, UNIGRAM_FILES))
    if strict and (invalid_row := classified.where("status = 'bad_count'").first()):
        raise BadCountError(
            f"{invalid_row.file_name} counts {invalid_row.term!r} as {invalid_row.raw_n!r}"
        )
    stored = _store_by_status(classified, f"{output}/unigrams")
    return write_table(_summarize_files(stored), output, "file_account")


def _summarize_files(df: DataFrame) -> DataFrame:
    return df.groupBy("file_name", "status").agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"if({IS_VALID}, sum(n), NULL) AS n_sum"),
        F.expr(f"if({IS_VALID}, count(DISTINCT term), NULL) AS n_terms"),
        F.expr("min(day) AS first_day"),
        F.expr("max(day) AS last_day"),
    )


def audit_null_fields(spark: SparkSession, *, unigrams: str, output: str) -> DataFrame:
    """Count the nulls that exclude word-count rows from the vocabulary, by CSV file and column.

    Each file is audited against its own header, including columns that no job uses.
    """
    null_counts = [
        count_nulls_by_column(scan.fields, scan.header.names, source_file_name())
        for scan in scan_csv(spark, [unigrams])
    ]
    # Part files from one delivery may have different headers and therefore span several scans.
    grouped = reduce(DataFrame.unionByName, null_counts).groupBy(
        "file_name", "column_name"
    )
    agg_exprs = [
        F.sum(name).alias(name) for name in ("n_rows", "n_complete", "n_null", "n_only")
    ]
    return write_table(grouped.agg(*agg_exprs), output, "null_fields")


def ingest_cases(spark: SparkSession, *, cases: Source, output: str) -> DataFrame:
    """Load unordered case reports into ``output/series``, numbered by date within each area."""
    series = build_case_series(read_input(spark, cases, AREA_CASES), AREA_KEY).drop(
        "copies"
    )
    return write_table(with_step(series, AREA_KEY), output, "series")
