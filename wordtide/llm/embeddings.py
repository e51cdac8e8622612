"""Near-duplicate vector detection using locality-sensitive hashing (LSH) on the E8 lattice.

Each table projects a unit vector to a few blocks of eight dimensions and decodes every block to its
nearest lattice point (Conway and Sloane, 1982). Together, the points identify the vector's home
cell. A vector also probes the neighbouring cells with the closest boundaries (multi-probe LSH), and
is compared with the vectors assigned to them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm import linking
from wordtide.llm.frames import stored
from wordtide.llm.shingles import to_list_array, splitmix64

# Number of vectors that a task hashes per batch.
_BATCH_ROWS = 512

# The 240 offsets from an E8 lattice point to its nearest neighbours.
E8_ROOTS = np.array(
    [step for step in product((-1, 0, 1), repeat=8) if step.count(0) == 6]
    + [step for step in product((-0.5, 0.5), repeat=8) if sum(step) % 2 == 0]
)


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    """Return the nearest points of D8, the integer vectors with an even sum.

    If rounding gives an odd sum, the coordinate with the largest error is rounded the other way.
    """
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1, keepdims=True)
    parity = rounded.sum(axis=-1, keepdims=True) % 2
    return rounded + parity * is_max_error * np.where(errors < 0, -1, 1)


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest points of E8, the union of D8 and D8 shifted by 0.5 on every axis."""
    d8 = _nearest_d8(points)
    shifted_d8 = _nearest_d8(points - 0.5) + 0.5
    error_diff = ((points - d8) ** 2 - (points - shifted_d8) ** 2).sum(
        axis=-1, keepdims=True
    )
    return np.where(error_diff > 0, shifted_d8, d8)


@dataclass(frozen=True)
class LatticeIndex:
    """Parameters of the LSH tables.

    The defaults give about 99.7% recall for pairs exactly at the threshold, and more for closer
    pairs. ``width`` is the cell size as a multiple of the link distance. Each additional block
    makes random collisions thousands of times rarer at a threshold of 0.98, but requires twice as
    many tables.
    """

    tables: int = 8
    blocks: int = 2
    probes: int = 4
    width: float = 6.0
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.tables, self.blocks, self.width) <= 0 or not 0 <= self.probes < len(
            E8_ROOTS
        ):
            raise ValueError(
                "tables, blocks and width must be positive, and probes from 0 to 239"
            )

    def cells(self, unit_vectors: np.ndarray, link_distance: float) -> np.ndarray:
        """Return cell hashes per vector and table: the home cell, then the probed cells."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.blocks, 8)
        shifts = rng.uniform(0, 2, shape)
        factors = rng.integers(-(2**63), 2**63, shape) | 1
        table_hashes = rng.integers(-(2**63), 2**63, self.tables)
        projection = rng.standard_normal((unit_vectors.shape[1], *shape))

        points = (
            np.tensordot(unit_vectors, projection, 1) / (self.width * link_distance)
            + shifts
        )
        centres = nearest_e8(points)
        # The hash is linear in the doubled coordinates, so a step to a neighbour adds a constant.
        home_hashes = ((2 * centres).astype(np.int64) * factors).sum(
            axis=(2, 3)
        ) + table_hashes
        deltas = (factors @ (2 * E8_ROOTS).astype(np.int64).T).reshape(
            1, self.tables, -1
        )
        scores = ((points - centres).reshape(-1, 8) @ E8_ROOTS.T).reshape(
            len(unit_vectors), self.tables, -1
        )
        closest = np.argpartition(-scores, self.probes, axis=2)[:, :, : self.probes]
        probe_deltas = np.pad(
            np.take_along_axis(deltas, closest, axis=2), ((0, 0), (0, 0), (1, 0))
        )
        return splitmix64(
            (home_hashes[:, :, None] + probe_deltas).view(np.uint64)
        ).view(np.int64)


def _to_normalised_matrices(*items: pa.StructArray) -> Iterator[np.ndarray]:
    """Yield each array's vectors as an L2-normalised double matrix, zero-padded to equal width."""
    lengths = [array.field("vector").value_lengths().to_numpy() for array in items]
    width = max(sizes.max(initial=1) for sizes in lengths)
    for array, sizes in zip(items, lengths):
        matrix = np.zeros((len(array), width))
        matrix[np.arange(width) < sizes[:, None]] = (
            array.field("vector").flatten().to_numpy()
        )
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _adjacency_matrix(
    left: pa.StructArray, right: pa.StructArray, threshold: float
) -> np.ndarray:
    left_matrix, right_matrix = _to_normalised_matrices(left, right)
    same_scope = (
        left.field("scope").to_numpy()[:, None] == right.field("scope").to_numpy()
    )
    return same_scope & (left_matrix @ right_matrix.T >= threshold)


def _is_within_half_distance(one: Column, other: Column, threshold: float) -> Column:
    @F.arrow_udf("double")
    def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(np.einsum("ij,ij->i", *_to_normalised_matrices(left, right)))

    # The epsilon prevents rounding errors from linking a pair below the threshold.
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-12
    return (one["scope"] == other["scope"]) & (cosine(one, other) >= min_cosine)


def _build_postings(
    nodes: DataFrame, index: LatticeIndex, threshold: float
) -> DataFrame:
    """Return ``(node, key, home)`` for each vector's home and probed cells, within its scope."""

    @F.arrow_udf("array<long>")
    def cell_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                items = batch.slice(start, _BATCH_ROWS)
                cells = index.cells(
                    *_to_normalised_matrices(items), math.sqrt(2 - 2 * threshold)
                )
                keys = (
                    cells.reshape(len(items), -1)
                    ^ items.field("scope").to_numpy()[:, None]
                )
                yield to_list_array(
                    keys.ravel(), np.arange(len(items) + 1) * keys.shape[1]
                )

    keyed = stored(nodes.select("node", cell_keys("item").alias("keys")))
    exploded = keyed.select("node", F.posexplode("keys").alias("place", "key"))
    return exploded.select(
        "node", "key", (F.col("place") % (index.probes + 1) == 0).alias("home")
    )


def cluster_by_cosine(
    vectors: DataFrame,
    threshold: float = 0.98,
    index: LatticeIndex = LatticeIndex(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
) -> DataFrame:
    """Cluster ``vectors`` and return ``(id, n_links, component_id, kept)`` for every row.

    Candidate pairs from ``index`` are linked if their cosine similarity, in double precision, is at
    least ``threshold``. With ``label_col``, only vectors with the same label are compared.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest id in the
    connected component, and ``kept`` marks the row with that id.

    A vector is never linked if it is null, empty or zero, contains a null or non-finite value, or
    has a null label. Vectors of different dimensions are never linked. Identical vectors always
    are, including duplicate rows, and null ids sort last. Other columns are ignored. Empty input
    gives empty output.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    label = F.col(label_col) if label_col else F.lit(0)
    rows = vectors.select(
        linking.row_sort_key(F.col(id_col)),
        F.col(vector_col).alias("vector"),
        label.alias("label"),
    )
    is_valid = (
        F.col("label").isNotNull()
        & F.forall("vector", lambda value: F.abs(value) < math.inf)
        & F.exists("vector", lambda value: value != 0)
    )
    scope = F.xxhash64("label", F.size("vector")).alias("scope")
    digest = F.struct(
        *[F.xxhash64(F.lit(salt), scope, "vector").alias(salt) for salt in "ab"]
    )
    rows = rows.select(
        "name",
        F.when(is_valid, digest).alias("digest"),
        F.struct(scope, "vector").alias("item"),
    )

    nodes = linking.deduplicate_by_digest(rows)
    links = linking.find_links(
        nodes.withColumn("values", F.size("item.vector")),
        _build_postings(nodes, index, threshold),
        partial(_adjacency_matrix, threshold=threshold),
        partial(_is_within_half_distance, threshold=threshold),
    )
    return linking.assign_clusters(rows, nodes, links).select(
        F.col("name.id").alias(id_col),
        "n_links",
        F.col("leader.id").alias("component_id"),
        (F.col("name") == F.col("leader")).alias("kept"),
    )
