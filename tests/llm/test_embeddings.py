"""Tests for E8 lattice hashing against brute-force comparison. All vectors are synthetic."""

import math

import numpy as np

from tests.llm.support import brute_force_components, with_conflicting_columns
from tests.support import assert_rows, make_df
from wordtide.llm import linking, queries
from wordtide.llm.embeddings import E8_ROOTS, cluster_by_cosine, nearest_e8

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def random_vector_at_cosine(rng, vector, cosine):
    """Return a random unit vector with exactly the given cosine similarity to ``vector``."""
    unit_vector = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ unit_vector) * unit_vector
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def cluster_vectors(spark, rows):
    return cluster_by_cosine(
        with_conflicting_columns(make_df(spark, VECTOR_SCHEMA, rows)), label_col="label"
    )


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).uniform(-5, 5, (3000, 8))
    decoded = nearest_e8(points)
    assert len(E8_ROOTS) == 240 and (decoded.sum(axis=1) % 2 == 0).all()
    assert (np.ptp(decoded % 1, axis=1) == 0).all() and set((decoded % 1).flat) == {
        0,
        0.5,
    }
    assert ((points - decoded) @ E8_ROOTS.T <= 1 + 1e-12).all()


def test_matches_pairs_just_above_threshold_but_none_below(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((800, 64))
    near_duplicates = [
        random_vector_at_cosine(rng, base, 0.9801 if i < 500 else 0.9799)
        for i, base in enumerate(base_vectors)
    ]
    result_df = cluster_vectors(
        spark,
        [(i, v.tolist(), 0) for i, v in enumerate([*base_vectors, *near_duplicates])],
    )
    matches = {
        row.vec_id - 800: row.component_id
        for row in result_df.where("NOT kept").collect()
    }
    assert all(
        duplicate_index == base_id < 500 for duplicate_index, base_id in matches.items()
    )
    assert len(matches) >= 0.98 * 500


def test_cluster_spanning_many_blocks_matches_brute_force(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(linking, "BLOCK_NODES", 16)
    rng = np.random.default_rng(2)
    centre = rng.standard_normal(32)
    chain = [rng.standard_normal(32)]
    for _ in range(12):
        chain.append(random_vector_at_cosine(rng, chain[-1], 0.988))
    near_duplicates = [
        random_vector_at_cosine(rng, centre, c)
        for c in [0.9995] * 90 + [0.993] * 25 + [0.984] * 15
    ]
    vectors = np.array(
        [
            *near_duplicates,
            *chain,
            *near_duplicates[:5],
            *rng.standard_normal((100, 32)),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    labels = [int(i % 10 == 0 and i < 130) for i in range(len(ids))]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.98
    expected = brute_force_components(
        ids, lambda i, j: is_similar[i, j] and labels[i] == labels[j]
    )
    assert_rows(
        cluster_vectors(spark, list(zip(ids, vectors.tolist(), labels))),
        [
            (i, degree, component_id, i == component_id)
            for i, (degree, component_id) in zip(ids, expected)
        ],
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [3.0, 4.0], None), (21, [3.0, 4.0], None), (22, [3.0, 4.0, 0.0], 1)]
    expected = [(row[0], 0, row[0], True) for row in rows]
    rows += [(30, [3e300, 4e300], 1), (31, [3e-300, 4e-300], 1), (None, [3.0, 4.0], 1)]
    rows += [(40, [1.0, 0.0], 2)] * 2
    expected += [(30, 2, 30, True), (31, 2, 30, False), (None, 2, 30, False)]
    expected += [(40, 1, 40, True)] * 2
    assert_rows(cluster_vectors(spark, rows), expected)


def test_empty_input_returns_no_rows(spark):
    assert cluster_vectors(spark, []).collect() == []


def test_query_matches_brute_force(spark, sample_folder):
    rows = spark.read.parquet(f"{sample_folder}/embeddings.parquet").collect()
    vectors = np.array([row.embedding for row in rows])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.98
    ids = [row.vec_id for row in rows]
    expected = brute_force_components(
        ids, lambda i, j: is_similar[i, j] and rows[i].label == rows[j].label
    )
    assert_rows(
        queries.embedding_duplicates(spark, sample_folder),
        [
            (i, degree, component_id, i == component_id)
            for i, (degree, component_id) in zip(ids, expected)
        ],
    )
