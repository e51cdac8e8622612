"""Parquet outputs: plain tables, and versioned tables that other jobs can read at any time."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from wordtide.cluster import run_in_parallel
from wordtide.sources.files import Files, base_name, literal_path

logger = logging.getLogger(__name__)

_VERSION_GLOB = "v" + "[0-9]" * 10
_PUBLISHED = "_PUBLISHED"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table ``name`` in ``folder`` and return the stored rows."""
    path = f"{folder}/{name}"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    logger.info("Stored %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_reports(
    spark: SparkSession, folder: str, reports: Mapping[str, DataFrame]
) -> None:
    """Overwrite small, independent tables under ``folder/reports`` in parallel."""

    def write_report(name: str) -> None:
        reports[name].write.mode("overwrite").parquet(f"{folder}/reports/{name}")

    run_in_parallel(spark, write_report, reports)


def read_reports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the tables that ``write_reports`` wrote to ``folder``, keyed by name."""
    paths = Files(spark).matches(f"{literal_path(folder)}/reports/*")
    return {base_name(path): spark.read.parquet(path) for path in paths}


def publish_version(df: DataFrame, folder: str) -> DataFrame:
    """Atomically publish ``df`` as the next version in ``folder`` and return the stored rows.

    The new version becomes visible only once its marker is written. Until then readers get the
    previous version, so they never see a partial write, even if this job is interrupted.
    Concurrent publishers to the same folder are not supported.
    """
    spark = df.sparkSession
    files = Files(spark)
    latest_path = files.last_match(f"{literal_path(folder)}/{_VERSION_GLOB}")
    path = f"{folder}/v{int(latest_path[-10:]) + 1 if latest_path else 1:010d}"
    df.write.parquet(path)
    files.write_marker(f"{path}/{_PUBLISHED}", {})
    logger.info("Published %s", path)
    return spark.read.schema(df.schema).parquet(path)


def get_latest_version_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest published version in ``folder``, or None if there is none."""
    marker = Files(spark).last_match(
        f"{literal_path(folder)}/{_VERSION_GLOB}/{_PUBLISHED}"
    )
    return marker.removesuffix(f"/{_PUBLISHED}") if marker else None


def read_published(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the latest published version in ``folder`` with the given schema."""
    path = get_latest_version_path(spark, folder)
    if path is None:
        raise FileNotFoundError(f"Nothing has been published to {folder}")
    return spark.read.schema(schema).parquet(path)
