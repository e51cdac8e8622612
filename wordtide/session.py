"""Spark session setup and default configuration. Results do not depend on these settings."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

DEFAULT_SPARK_CONF = {
    "spark.app.name": "wordtide",
    "spark.ui.enabled": "false",
    # Clean up unreferenced checkpoint files; long-running streams rely on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep the streaming vocabulary's aggregation state on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    # Split inputs of only a few megabytes across multiple tasks; larger inputs are unaffected.
    "spark.sql.files.openCostInBytes": "512k",
    # Each micro-batch reuses more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session() -> SparkSession:
    """Return the active session, or create one using ``DEFAULT_SPARK_CONF`` for unset keys."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    # Settings from spark-submit and spark-defaults.conf are only visible once the JVM has started.
    SparkContext._ensure_initialized()
    conf = SparkConf()
    for key, value in DEFAULT_SPARK_CONF.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
