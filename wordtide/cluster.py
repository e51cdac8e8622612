"""Cluster utilities: shared scratch storage, checkpointing, broadcasts and parallel actions."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

logger = logging.getLogger(__name__)

BROADCAST_BYTES = 32 * 1024 * 1024
MAX_PARALLEL_ACTIONS = 12
# Compressed file or shuffle bytes per task. The data grows about 20x when held as aggregation keys.
SMALL_TASK_BYTES = 8 * 1024 * 1024

_PARTITION_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_CO_PARTITION_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wordtide-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/wordtide/{name}-{uuid.uuid4().hex}"


@contextmanager
def configured(spark: SparkSession, settings: dict[str, int]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_tasks(spark: SparkSession, *inputs: DataFrame) -> Iterator[None]:
    """Temporarily cap partition sizes so larger ``inputs`` produce more tasks, not larger ones.

    Intended for high-cardinality aggregations, where a task holds its entire input in memory.
    """
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    size_limits = {
        key: min(parse_bytes(spark.conf.get(key)), SMALL_TASK_BYTES)
        for key in _PARTITION_SIZE_CONFS
    }
    with configured(spark, size_limits):
        n_splits = sum(df.select("*").rdd.getNumPartitions() for df in inputs)
        # Shuffle data is less compact than the source files. AQE coalesces undersized partitions.
        with configured(
            spark,
            {
                _SHUFFLE_PARTITIONS_CONF: max(
                    int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF)), 3 * n_splits
                )
            },
        ):
            yield


@contextmanager
def joins_in_place(spark: SparkSession) -> Iterator[None]:
    """Temporarily let joins skip the shuffle for inputs partitioned by a subset of the join keys."""
    with configured(spark, {_CO_PARTITION_KEYS_CONF: False}):
        yield


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's current number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so it is computed once and survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and return it with the values of ``aggregates`` observed during the write."""
    observation = Observation()
    metric_cols = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(df.observe(observation, *metric_cols)), observation.get


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Return an upper bound on the bytes that a value occupies in a row."""
    base_bytes = F.lit(16).cast("long")
    if isinstance(kind, (StringType, BinaryType)):
        return base_bytes + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            base_bytes,
        )
    if isinstance(kind, ArrayType):
        total = F.aggregate(
            value,
            base_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
        return F.coalesce(total, base_bytes)
    return base_bytes if isinstance(kind, AtomicType) else base_bytes + BROADCAST_BYTES


def _estimate_table_bytes(df: DataFrame) -> Column:
    sizes = [
        _estimate_value_bytes(F.col(f"`{field.name}`"), field.dataType)
        for field in df.schema
    ]
    return F.coalesce(F.sum(sum(sizes[1:], sizes[0])), F.lit(0))


def _fits_broadcast(df: DataFrame, size: int) -> bool:
    if size > BROADCAST_BYTES:
        logger.info("Not broadcasting %d bytes of %s", size, ", ".join(df.columns))
    return size <= BROADCAST_BYTES


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether ``df`` is small enough to broadcast. This scans it, so materialize it first."""
    return _fits_broadcast(df, df.select(_estimate_table_bytes(df)).first()[0])


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise fall back to a shuffle join."""
    return F.broadcast(df) if is_broadcastable(df) else df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint one side of a join, adding a broadcast hint if it is small enough.

    A larger table is shuffled. Because it is checkpointed, AQE can then split skewed partitions
    on the other side, which it cannot do when joining directly to an aggregation.
    """
    checkpointed_df, metrics = materialize_with_metrics(
        df, size=_estimate_table_bytes(df)
    )
    return (
        F.broadcast(checkpointed_df)
        if _fits_broadcast(df, metrics["size"])
        else checkpointed_df
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if too few input files would leave most cores idle.

    A multi-line CSV file is read by a single task regardless of its size. An input with enough
    files or splits is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or len(df._jdf.inputFiles()) >= parallelism:
        return df
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, inheriting the caller's job group and tags."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
