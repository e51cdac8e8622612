"""Fixtures for the corpus operator tests."""

import pytest

from wordtide import cluster
from wordtide.llm.queries import PIECE_MODEL
from wordtide.llm.tokenizer_files import TokenizerFile


@pytest.fixture(scope="session")
def piece_model():
    return TokenizerFile.read(PIECE_MODEL)


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable size-based broadcast joins to exercise the query plans used for a large corpus."""
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    monkeypatch.setattr(cluster, "BROADCAST_BYTES", -1)
    spark.conf.set(conf_key, "-1")
    yield
    spark.conf.unset(conf_key)
