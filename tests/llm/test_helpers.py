"""Tests for prefix sums, connected components and binary search against reference results."""

import random
from bisect import bisect_right
from itertools import pairwise

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.llm.support import brute_force_components
from tests.support import assert_rows, make_df
from wordtide.llm.components import connected_components
from wordtide.llm.expressions import count_at_most
from wordtide.llm.frames import stored
from wordtide.llm.ordering import with_exclusive_prefix_sums


def test_prefix_sums_across_range_partitions_match_window_function(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, id % 7, NULL) AS key", "id % 5 AS n"
    )
    window_spec = Window.partitionBy("key").orderBy(F.desc("id"))
    expected_df = df.withColumn("before", F.sum("n").over(window_spec) - F.col("n"))
    assert_rows(
        with_exclusive_prefix_sums(df, ["key"], [F.desc("id")], before=F.col("n")),
        expected_df,
    )


def test_connected_components_of_long_chain_star_and_disjoint_pairs(spark):
    nodes = random.Random(1).sample(range(10_000), 200)
    edges = [*pairwise(nodes[:60]), *[(nodes[60], node) for node in nodes[61:180]]]
    edges += zip(nodes[180:190], nodes[190:])
    undirected_edges = {*edges, *[(b, a) for a, b in edges]}
    expected = brute_force_components(
        nodes, lambda i, j: (nodes[i], nodes[j]) in undirected_edges
    )
    edges_df = make_df(
        spark, "a long, b long", [*edges, edges[0], (-1, -1), (-2, None)]
    )
    assert_rows(
        connected_components(edges_df, "a", "b"),
        [(node, component_id) for node, (_, component_id) in zip(nodes, expected)],
    )


def test_binary_search_matches_bisect(spark):
    cases = [
        (list(range(0, 2 * n, 2)), value)
        for n in range(18)
        for value in range(-1, 2 * n + 1)
    ]
    df = make_df(spark, "items array<int>, value int", [*cases, (None, 1), ([1], None)])
    actual = [
        row[0]
        for row in df.select(count_at_most(F.col("items"), F.col("value"))).collect()
    ]
    assert actual == [bisect_right(*case) for case in cases] + [0, 0]


def test_materializing_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    assert stored(spark.range(10).distinct()).count() == 10
    assert spark.conf.getAll == original_conf
