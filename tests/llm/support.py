"""Synthetic text generation and helpers for the corpus operator tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

DOC_SCHEMA = "doc_id long, text string"
DOC_WITH_SOURCE_SCHEMA = "doc_id long, source string, text string"

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "id",
    "name",
    "key",
    "n",
    "size",
    "count",
    "digest",
    "terms",
    "lines",
    "site",
]
CONFLICTING_COLUMNS += ["rest", "version", "origin", "_range", "a.b"]


class TextGenerator:
    """Seeded generator of synthetic words and texts."""

    def __init__(self, seed: int = 0) -> None:
        self.random = random.Random(seed)

    def words(self, n_words: int) -> list[str]:
        return [
            "".join(self.random.choices("abcdefghijklmnopé", k=7))
            for _ in range(n_words)
        ]

    def text(self, n_words: int) -> str:
        return " ".join(self.words(n_words))

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), n_edits):
            (words[index],) = self.words(1)
        return " ".join(words)


def words_of(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ``A-Z``."""
    return re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )


def make_documents_df(spark, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return make_df(spark, DOC_SCHEMA, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def assert_extra_columns_preserved(df: DataFrame) -> None:
    assert {row[name] for row in df.collect() for name in CONFLICTING_COLUMNS} == {
        "extra"
    }


def brute_force_components(ids: list, has_edge) -> list[tuple[int, int]]:
    """Return each row's degree and the minimum id in its connected component.

    Edges are found by comparing all pairs of rows.
    """
    nodes = range(len(ids))
    neighbours = [[j for j in nodes if i != j and has_edge(i, j)] for i in nodes]
    component_ids = {}
    for root in sorted(nodes, key=lambda i: (ids[i] is None, ids[i] or 0)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = ids[root]
                stack += neighbours[node]
    return [(len(neighbours[i]), component_ids[i]) for i in nodes]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
