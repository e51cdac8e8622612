"""Distributed prefix sums for groups too large for one task, and a sort key for write order."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.llm.frames import stored

# Spark output file names contain the writing task's number, followed by a per-task file counter.
_FILE_NUMBER_PATTERNS = {"part": r"^part-(\d+)", "file": r"[-.]c(\d+)\."}


def write_order_key(df: DataFrame) -> Column:
    """Return a ``(part, file, row)`` key that sorts the rows of a Parquet table in write order.

    Spark reads the largest files first and packs several into a task, so a sorted table is read
    back out of order. This key restores the order without storing an extra column. Rows that are
    not read from Parquet are numbered in their current order, with their partition id as ``part``.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        df.select(metadata["row_index"])
    except AnalysisException:
        fields = [F.spark_partition_id(), F.lit(0), F.monotonically_increasing_id()]
    else:
        fields = [
            F.regexp_extract(metadata["file_name"], p, 1)
            for p in _FILE_NUMBER_PATTERNS.values()
        ]
        fields.append(metadata["row_index"])
    names = [*_FILE_NUMBER_PATTERNS, "row"]
    return F.struct(
        *[field.try_cast("long").alias(name) for field, name in zip(fields, names)]
    )


def with_exclusive_prefix_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **values: Column
) -> DataFrame:
    """Add a column for each entry in ``values``, summing it over the group's preceding rows.

    Rows are range-partitioned, so a large group spans many partitions. Each partition computes a
    local running sum, offset by the total of the preceding partitions. Null is a valid group key.
    """
    group_key = F.struct(F.lit(0).alias("all"), *group_by)
    partitioned = stored(
        df.repartitionByRange(*group_by, *order_by).withColumns(
            {"_range": F.spark_partition_id(), "_group": group_key}
            | {name: value.cast("long") for name, value in values.items()}
        )
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_partitions = preceding.partitionBy("_group").orderBy("_range")
    preceding_rows = preceding.partitionBy("_range", "_group").orderBy(*order_by)

    subtotals = partitioned.groupBy("_range", "_group").agg(
        *[F.sum(name).alias(name) for name in values]
    )
    offset = F.struct(
        *[F.sum(name).over(preceding_partitions).alias(name) for name in values]
    )
    offsets = subtotals.select(
        "_range",
        "_group",
        F.when(F.count("*").over(preceding_partitions) > 0, offset).alias("_start"),
    )
    # Only a partition's first group can start earlier, so this has at most one row per partition.
    offsets = F.broadcast(offsets.where(F.col("_start").isNotNull()))

    prefix_sums = {
        name: F.coalesce(F.col("_start")[name], F.lit(0))
        + F.coalesce(F.sum(name).over(preceding_rows), F.lit(0))
        for name in values
    }
    joined = partitioned.join(offsets, ["_range", "_group"], "left")
    return joined.withColumns(prefix_sums).drop("_range", "_group", "_start")
