"""Verification and clustering for similarity joins: candidate buckets to link counts and clusters.

Candidate pairs are never materialised as a table. Identical items are deduplicated into one node.
Nodes that share a bucket are packed into blocks of bounded size, and tasks compare two blocks at a
time, emitting only each node's link count and one edge that preserves connectivity.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.components import connected_components
from wordtide.llm.frames import stored, checkpoint_for_join

# Approximate per-block limits on values (tokens or vector components) and nodes.
BLOCK_VALUES = 1 << 17
BLOCK_NODES = 1 << 9

Comparator = Callable[[pa.StructArray, pa.StructArray], np.ndarray]
HalfDistancePredicate = Callable[[Column, Column], Column]


def row_sort_key(row_id: Column, *tie_breakers: Column) -> Column:
    """Build the sort key that selects a cluster's representative: ascending id, nulls last."""
    id_is_null = row_id.isNull().alias("unnamed")
    return F.struct(id_is_null, row_id.alias("id"), *tie_breakers).alias("name")


def deduplicate_by_digest(df: DataFrame) -> DataFrame:
    """Deduplicate ``(name, digest, item)`` rows into one numbered ``node`` per non-null digest."""
    nodes = (
        df.where(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.min("name").alias("name"),
            F.first("item", ignorenulls=True).alias("item"),
        )
    )
    return stored(nodes.withColumn("node", F.monotonically_increasing_id()))


def _assign_groups(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each node's ``group``, and the group pairs ``(one, other)`` that share a bucket.

    Nodes are grouped by their largest bucket. Near-duplicates usually have the same one, so even a
    very large bucket spans only a few groups.
    """
    buckets = postings.groupBy("key").agg(
        F.count("*").alias("n"), F.max("home").alias("lived_in")
    )
    shared_buckets = checkpoint_for_join(
        buckets.where("n > 1 AND lived_in").select("key", "n")
    )
    shared_postings = stored(postings.join(shared_buckets, "key"))
    largest_bucket = F.max(F.struct("n", "key"))["key"]
    groups = checkpoint_for_join(
        shared_postings.groupBy("node").agg(largest_bucket.alias("group"))
    )

    bucket_groups = (
        shared_postings.join(groups, "node")
        .groupBy("key", "group")
        .agg(F.max("home").alias("home"))
    )
    group_pairs = (
        bucket_groups.toDF("key", "one", "one_home")
        .join(bucket_groups.toDF("key", "other", "other_home"), "key")
        .where("one = other OR one < other AND (one_home OR other_home)")
    )
    return groups, group_pairs.select("one", "other").distinct()


def _mark_core_nodes(
    members: DataFrame, within_half_distance: HalfDistancePredicate
) -> DataFrame:
    """Flag nodes within half the link distance of their group's centre, in multi-block groups.

    By the triangle inequality, these core nodes are all linked, so comparisons between them can be
    skipped. This keeps the cost linear for a very large cluster of near-duplicates.
    """
    group_stats = members.groupBy("group").agg(
        F.sum("load").alias("load"), F.min_by("node", F.xxhash64("node")).alias("node")
    )
    centres = members.join(
        checkpoint_for_join(group_stats.where("load > 1").select("node")), "node"
    )
    centres = checkpoint_for_join(
        centres.select("group", F.col("item").alias("centre"))
    )
    large_groups = members.join(centres, "group")
    large_groups = large_groups.withColumn(
        "core", within_half_distance(F.col("item"), F.col("centre"))
    ).drop("centre")
    small_groups = members.join(centres, "group", "anti").withColumn(
        "core", F.lit(False)
    )
    return stored(large_groups.unionByName(small_groups))


def _build_block_pairs(
    members: DataFrame, parts: DataFrame, group_pairs: DataFrame
) -> DataFrame:
    """Return the block pairs ``(left, right)`` to compare; ``right`` is null for a self-pair."""
    slot = F.pmod(F.xxhash64("node"), F.col("slots"))
    blocks = stored(
        members.join(parts.select("group", "core", "slots"), ["group", "core"])
        .groupBy(F.struct("group", "core", slot.alias("slot")).alias("block"))
        .agg(F.collect_list(F.struct("node", "copies", "item")).alias("nodes"))
    )

    def alias_parts(side: str) -> DataFrame:
        return parts.select("group", "core", "slots").toDF(
            side, f"{side}_core", f"{side}_slots"
        )

    pairs = group_pairs.join(alias_parts("one"), "one").join(
        alias_parts("other"), "other"
    )
    pairs = pairs.where("one != other OR NOT one_core")
    for side in ("one", "other"):
        slots = F.explode(F.sequence(F.lit(0), F.col(f"{side}_slots") - 1))
        block = F.struct(
            F.col(side).alias("group"), F.col(f"{side}_core").alias("core"), "slot"
        )
        pairs = pairs.withColumn("slot", slots).withColumn(f"{side}_block", block)
        pairs = pairs.join(
            blocks.toDF(f"{side}_block", f"{side}_nodes"), f"{side}_block"
        )
    return pairs.where("one_block <= other_block").selectExpr(
        "one_nodes AS left", "if(one_block = other_block, NULL, other_nodes) AS right"
    )


def _find_local_roots(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> list[np.ndarray]:
    """Return the smallest node id reachable from each row and column of an adjacency matrix."""
    unreachable = np.iinfo(np.int64).max
    while True:
        right = np.minimum(
            right, np.where(adjacency, left[:, None], unreachable).min(axis=0)
        )
        next_left = np.minimum(
            left, np.where(adjacency, right, unreachable).min(axis=1)
        )
        if np.array_equal(next_left, left):
            return [left, right]
        left = next_left


def _link_block_pair(
    left: pa.StructArray, right: pa.StructArray | None, compare: Comparator
) -> np.ndarray:
    """Return ``(node, root, links)`` for each node that has a link within this block pair."""
    sides = [left, left if right is None else right]
    nodes, copies = (
        [side.field(name).to_numpy() for side in sides] for name in ("node", "copies")
    )
    self_pairs = nodes[0][:, None] == nodes[1]
    adjacency = compare(sides[0].field("item"), sides[1].field("item")) & ~self_pairs
    roots = _find_local_roots(adjacency | self_pairs, *nodes)
    rows = [np.column_stack([nodes[0], roots[0], adjacency @ copies[1]])]
    if right is not None:
        rows.append(np.column_stack([nodes[1], roots[1], copies[0] @ adjacency]))
    rows = np.concatenate(rows)
    return rows[rows[:, 2] > 0]


def find_links(
    items: DataFrame,
    postings: DataFrame,
    compare: Comparator,
    within_half_distance: HalfDistancePredicate,
) -> DataFrame:
    """Compare all nodes that share a bucket, and return ``(node, root, links)`` rows.

    ``items`` has columns ``node``, ``copies``, ``item`` and ``values`` (the item's size).
    ``postings`` has ``key``, ``node`` and ``home``: two nodes are candidates if they share a key
    where ``home`` is true for either. ``compare`` returns the adjacency matrix of two item arrays.
    ``within_half_distance`` checks whether two items are within half the link distance, which must
    be a metric. In the result, a node is connected to each of its roots, and its ``links`` sum to
    the number of rows linked to it.
    """
    groups, group_pairs = _assign_groups(postings)
    load = F.greatest(F.col("values") / BLOCK_VALUES, F.lit(1 / BLOCK_NODES)).alias(
        "load"
    )
    members = items.join(groups, "node").select("group", "node", "copies", "item", load)
    members = _mark_core_nodes(members, within_half_distance)
    parts = checkpoint_for_join(
        members.groupBy("group", "core").agg(
            F.ceil(F.sum("load")).alias("slots"),
            F.min("node").alias("root"),
            F.sum("copies").alias("rows"),
        )
    )

    def link_block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["left"], batch["right"])
            if results := [
                _link_block_pair(left.values, right.values, compare)
                for left, right in pairs
            ]:
                yield pa.record_batch(
                    list(np.concatenate(results).T), ["node", "root", "links"]
                )

    block_pairs = _build_block_pairs(members, parts, group_pairs)
    block_links = block_pairs.mapInArrow(
        link_block_pairs, "node long, root long, links long"
    )
    core_nodes = members.where("core").join(parts, ["group", "core"])
    return stored(
        block_links.unionByName(
            core_nodes.selectExpr("node", "root", "rows - copies AS links")
        )
    )


def assign_clusters(df: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links``, counting exact duplicates, and ``leader``, the cluster's lowest ``name``."""
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    graph = degrees.join(connected_components(links, "node", "root"), "node")
    linked_nodes = stored(
        nodes.join(graph, "node", "left")
        .selectExpr(
            "digest",
            "name",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component, node) AS component",
        )
        .where("n_links > 0")
    )
    representatives = checkpoint_for_join(
        linked_nodes.groupBy("component").agg(F.min("name").alias("leader"))
    )
    clusters = linked_nodes.join(representatives, "component").select(
        "digest", "n_links", "leader"
    )
    return df.join(checkpoint_for_join(clusters), "digest", "left").withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "leader": F.coalesce("leader", "name"),
        }
    )
