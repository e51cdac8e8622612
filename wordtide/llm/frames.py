"""Helpers for checkpointing DataFrames and passing a caller's columns through an operator."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide import cluster

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query planned in this context once it finishes.

    Disk usage of a multi-step job is then bounded by its largest step, not the sum of all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stored(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory and clean up its upstream shuffle files."""
    with _shuffle_cleanup_enabled(frame.sparkSession):
        return cluster.materialize(frame.select("*"))


def checkpoint_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint like ``stored``, and also return the values of ``aggregates`` over all rows."""
    with _shuffle_cleanup_enabled(frame.sparkSession):
        return cluster.materialize_with_metrics(frame, **aggregates)


def checkpoint_for_join(frame: DataFrame) -> DataFrame:
    """Checkpoint like ``stored``, for a broadcast join if small, or a skew join otherwise."""
    with _shuffle_cleanup_enabled(frame.sparkSession):
        return cluster.materialize_lookup(frame)


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(frame: DataFrame, results: dict[str, Column]) -> DataFrame:
    """Unpack the ``pack_row`` struct and add ``results``, replacing columns of the same name."""
    names = frame.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    columns |= {name.lower(): result.alias(name) for name, result in results.items()}
    return frame.select(*columns.values())
