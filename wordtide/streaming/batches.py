"""Helpers for running ``foreachBatch`` streaming queries."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordtide.defaults import PERIOD
from wordtide.sources.dated_table import DatedTable
from wordtide.sources.files import Files

_SETTINGS_FILE = "_settings.json"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class SettingsChangedError(ValueError):
    """Raised when a stream is resumed with settings incompatible with its stored state."""


def record_or_validate_settings(
    spark: SparkSession, output: str, **settings: object
) -> None:
    """Record the settings that a stream's state depends on, or validate them on restart.

    A stream never reprocesses a file, so it cannot recover rows dropped under earlier settings.
    """
    files = Files(spark)
    marker = f"{output}/{_SETTINGS_FILE}"
    recorded = files.read_marker(marker)
    if not recorded:
        files.write_marker(marker, settings)
    elif changed := [
        name for name, value in settings.items() if recorded.get(name) != value
    ]:
        raise SettingsChangedError(
            f"The stream in {output} was started with different {', '.join(changed)}. "
            "Resume it as it was, or start it afresh in a new output folder."
        )


def get_stream_table(
    spark: SparkSession,
    output: str,
    name: str,
    schema: str,
    key: Sequence[str],
    rule: str = "latest",
) -> DatedTable:
    """Return the table ``name`` in ``output``, partitioned by the stream's recorded ``period``."""
    period = (
        Files(spark).read_marker(f"{output}/{_SETTINGS_FILE}").get("period", PERIOD)
    )
    return DatedTable(spark, f"{output}/{name}", schema, key, rule, period)


def with_heartbeat(stream_df: DataFrame) -> DataFrame:
    """Force a micro-batch, possibly empty, on every start and trigger without adding rows."""
    heartbeat = stream_df.sparkSession.readStream.format("rate-micro-batch")
    heartbeat = (
        heartbeat.load(rowsPerBatch=1, numPartitions=1).where("value < 0").select()
    )
    return stream_df.unionByName(heartbeat, allowMissingColumns=True)


@contextmanager
def read_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch to executor disk so that each action does not reread its files."""
    cached_df = batch.persist(StorageLevel.DISK_ONLY)
    try:
        # Populate the cache eagerly; otherwise concurrent actions would each load the batch.
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily override the session's shuffle partition count.

    There is no per-query option for this; a stream copies the session's setting when it starts.
    """
    previous = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, partitions or previous)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, previous)


def start_foreach_batch_query(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    trigger_interval: str | None,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start or resume a query that runs every ``trigger_interval``, or until caught up if unset.

    Every batch commits files for each of the ``state_partitions``, a count fixed on first start.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{output}/_checkpoint")
        .trigger(**trigger)
    )
    with _override_shuffle_partitions(stream_df.sparkSession, state_partitions):
        return writer.start()
