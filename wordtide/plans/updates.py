"""Incremental jobs that merge new input into stored tables. Each is idempotent and restartable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide import defaults
from wordtide.cluster import materialize
from wordtide.functions.vectors import nested_literal
from wordtide.operators.cleaning import IS_VALID, classify_for_vocabulary, skipped_rows
from wordtide.operators.examples import AREA_DAY_KEY
from wordtide.operators.revisions import (
    VERSION_SCHEMA,
    get_latest_versions,
    reports_to_versions,
    revisions_to_versions,
    with_current_value,
)
from wordtide.sources.dated_table import DatedTable
from wordtide.sources.layouts import AREA_CASES, CASE_REVISIONS, UNIGRAM_FILES
from wordtide.sources.readers import Source, read_input, read_new_files
from wordtide.sources.tables import create_empty_df, write_table


def daily_counts_table(spark: SparkSession, output: str) -> DatedTable:
    """Return the table maintained by ``merge_unigram_files``.

    ``n_complete`` is the part of ``n`` that counts towards vocabulary totals. Those totals ignore
    dates, so counts from rows with invalid dates are also stored, under a null day.
    """
    schema = "day date, term string, n bigint, n_files bigint, n_complete bigint"
    return DatedTable(spark, f"{output}/daily_counts", schema, ["day", "term"], "sum")


def daily_counts(spark: SparkSession, output: str) -> DataFrame:
    """Return ``(day, term, n, n_files)`` for all dated rows loaded by ``merge_unigram_files``."""
    return (
        daily_counts_table(spark, output)
        .read()
        .where("day IS NOT NULL")
        .drop("n_complete")
    )


def merge_unigram_files(
    spark: SparkSession, *, unigrams: Source, output: str
) -> DataFrame:
    """Incrementally load new word-count files into the stored totals by day and term.

    New totals are appended alongside existing ones. Returns this load's skipped row counts by reason.

    ``output/loaded_files`` records each load's files before its totals are merged. An entry takes
    effect only once the table commits the change with the same number, so an interrupted load is
    retried from scratch.
    """
    table = daily_counts_table(spark, output)
    load_id = table.next_change()
    new_rows = read_new_files(
        spark, unigrams, UNIGRAM_FILES, _read_loaded_files(spark, output, load_id)
    )
    sum_exprs = F.expr("sum(n) AS n"), F.expr("sum(n_complete) AS n_complete")
    file_term_counts = materialize(
        classify_for_vocabulary(new_rows)
        .groupBy("file_name", "status", "day", "term")
        .agg(*sum_exprs, F.expr("count(*) AS n_rows"))
    )
    file_stats = file_term_counts.groupBy("file_name", "status").agg(
        F.expr("sum(n_rows) AS n_rows")
    )
    manifest = write_table(file_stats, output, f"loaded_files/load={load_id}")
    grouped_counts = file_term_counts.where(
        f"{IS_VALID} OR n_complete IS NOT NULL"
    ).groupBy("day", "term")
    table.apply(load_id, grouped_counts.agg(*sum_exprs, F.expr("count(*) AS n_files")))
    return skipped_rows(manifest)


def _read_loaded_files(
    spark: SparkSession, output: str, before_load_id: int
) -> DataFrame:
    schema = "file_name string, load bigint"
    if before_load_id == 0:
        return create_empty_df(spark, schema)
    manifest = spark.read.schema(schema).parquet(f"{output}/loaded_files")
    return manifest.where(f"load < {before_load_id}")


def merge_case_reports(
    spark: SparkSession, *, cases: Source, output: str, period: str = defaults.PERIOD
) -> DataFrame:
    """Upsert initial area reports into the stored series without overwriting revisions."""
    return _merge_versions(
        reports_to_versions(read_input(spark, cases, AREA_CASES)), output, period
    )


def merge_case_revisions(
    spark: SparkSession,
    *,
    revisions: Source,
    output: str,
    period: str = defaults.PERIOD,
) -> DataFrame:
    """Upsert revisions into the stored series, keeping the latest issued regardless of arrival order."""
    versions = revisions_to_versions(read_input(spark, revisions, CASE_REVISIONS))
    return _merge_versions(versions, output, period)


def _merge_versions(versions: DataFrame, output: str, period: str) -> DataFrame:
    schema = f"{VERSION_SCHEMA}, value bigint, action string"
    path = f"{output}/case_series"
    table = DatedTable(versions.sparkSession, path, schema, AREA_DAY_KEY, period=period)
    incoming = materialize(get_latest_versions(versions))
    existing = table.read_matching(incoming.select(*AREA_DAY_KEY)).select(
        incoming.columns
    )
    table.apply(
        table.next_change(),
        with_current_value(get_latest_versions(existing.union(incoming))),
    )
    return table.read()


def _require_table(spark: SparkSession, table: str) -> DatedTable:
    if dated_table := DatedTable.open(spark, table):
        return dated_table
    raise FileNotFoundError(f"No merge or stream has stored a table in {table}")


def export_table(spark: SparkSession, *, table: str, output: str) -> DataFrame:
    """Export the current snapshot of a merged or streamed table to plain Parquet in ``output/rows``."""
    return write_table(_require_table(spark, table).read(), output, "rows")


def list_unused_folders(spark: SparkSession, *, table: str, output: str) -> DataFrame:
    """Write the paths of a merged or streamed table's unused folders to ``output/unused``."""
    paths = nested_literal(
        _require_table(spark, table).unused_folders(), "array<string>"
    )
    return write_table(spark.tvf.explode(paths).toDF("path"), output, "unused")
