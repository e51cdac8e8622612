"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_dataset import write_edge_case_dataset
from tests.support import Stopped
from wordtide.session import DEFAULT_SPARK_CONF
from wordtide.sources.files import Files

# The tests run hundreds of tiny jobs, which don't benefit from the optimizing JIT compiler or a
# large young generation.
SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=DEFAULT_SPARK_CONF)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", SHORT_JOB_JVM_OPTIONS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_folder():
    """Return the path to the medium-sized sample dataset (sf0.01)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    """Write a small dataset with many edge-case rows and return its path."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["sample_folder", "odd_folder"])
def folder(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def stop_before(monkeypatch):
    """Inject a one-time failure before the next marker file write with a given path suffix."""
    original_write_marker = Files.write_marker

    def inject_failure(suffix: str) -> None:
        def write_or_raise(files, path, content):
            if path.endswith(suffix):
                monkeypatch.setattr(Files, "write_marker", original_write_marker)
                raise Stopped(path)
            original_write_marker(files, path, content)

        monkeypatch.setattr(Files, "write_marker", write_or_raise)

    return inject_failure
