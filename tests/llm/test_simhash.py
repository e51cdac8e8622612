"""Tests for SimHash and Hamming search against brute-force references. All texts are synthetic."""

import random
import re
from collections import Counter

import pytest
import xxhash

from tests.llm.support import (
    DOC_SCHEMA,
    TextGenerator,
    make_documents_df,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df
from wordtide.llm import simhash

FINGERPRINT_SCHEMA = "doc_id long, fingerprint long"


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    bit_weights = [0] * 64
    for term, count in Counter(re.findall(r"[^ \t-\r]+", (text or "").lower())).items():
        term_hash = xxhash.xxh64_intdigest(term.encode(), 42)
        weight = count.bit_length() * min(len(term), 12)
        for bit in range(64):
            bit_weights[bit] += weight if term_hash >> bit & 1 else -weight
    return to_signed_int64(sum(1 << bit for bit in range(64) if bit_weights[bit] > 0))


def test_fingerprints_match_reference_simhash(spark):
    generator = TextGenerator()
    long_text = generator.text(30_000)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ab cd",
        "The the THE\tÉté été 😀 " * 3,
        long_text,
        long_text,
        long_text + " x",
    ]
    rows = [*enumerate(texts), (None, "nameless"), (3, "shared id")]
    result_df = simhash.compute_fingerprints(
        with_conflicting_columns(make_df(spark, DOC_SCHEMA, rows + rows[:4]))
    )
    assert_rows(result_df, [(doc_id, reference_simhash(text)) for doc_id, text in rows])
    plan = get_physical_plan(result_df)
    assert (
        plan.split("Initial Plan")[0].count("regexp_extract_all") <= 1
        and "Python" not in plan
    )


def test_hamming_distance_increases_as_texts_diverge(spark):
    generator = TextGenerator()
    base_text = generator.text(600)
    texts = [
        base_text,
        generator.edited(base_text, 3),
        generator.edited(base_text, 200),
        generator.text(600),
    ]
    fingerprints = dict(
        simhash.compute_fingerprints(make_documents_df(spark, texts)).collect()
    )
    near, middle, far = (
        reference_hamming_distance(fingerprints[0], fingerprints[i]) for i in (1, 2, 3)
    )
    assert near <= 5 < middle < far


@pytest.fixture(scope="module")
def clustered():
    rng = random.Random(2)
    centres = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(6)]]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for _ in range(400)
    ]
    return [
        (i, to_signed_int64(centres[i % 8 if i % 3 else 2] ^ mask))
        for i, mask in enumerate(flip_masks)
    ]


@pytest.mark.parametrize(("radius", "blocks"), [(0, 1), (3, 6), (4, 5)])
def test_neighbours_within_radius_match_brute_force(
    spark, clustered, monkeypatch, nothing_is_small, radius, blocks
):
    monkeypatch.setattr(simhash, "CHUNK_SIZE", 16)
    neighbours = {
        i: [j for j, b in clustered if reference_hamming_distance(a, b) <= radius]
        for i, a in clustered
    }
    result_df = simhash.with_neighbours(
        make_df(spark, FINGERPRINT_SCHEMA, clustered), radius, blocks
    )
    assert_rows(
        result_df,
        [(i, a, len(neighbours[i]) - 1, min(neighbours[i])) for i, a in clustered],
    )


def test_pairs_use_lowest_doc_id_per_fingerprint(spark, clustered):
    min_doc_ids = {fingerprint: i for i, fingerprint in reversed(clustered)}
    pairs = [
        (i, j, reference_hamming_distance(a, b))
        for a, i in min_doc_ids.items()
        for b, j in min_doc_ids.items()
        if i < j
    ]
    expected = [pair for pair in pairs if pair[2] <= 3]
    assert_rows(
        simhash.find_near_duplicate_pairs(
            make_df(spark, FINGERPRINT_SCHEMA, clustered)
        ),
        expected,
    )


def test_neighbour_search_handles_nulls_and_duplicate_rows(spark):
    rows = [(None, 8), (5, 9), (5, 9), (6, None), (7, None)]
    result_df = simhash.with_neighbours(
        with_conflicting_columns(make_df(spark, FINGERPRINT_SCHEMA, rows))
    )
    expected = [(None, 2, 5), (5, 2, 5), (5, 2, 5), (6, 0, 6), (7, 0, 7)]
    assert_rows(result_df.select("doc_id", "n_near", "first_near_id"), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        simhash.with_neighbours(
            simhash.compute_fingerprints(make_documents_df(spark, []))
        ).collect()
        == []
    )


def test_block_count_must_exceed_radius():
    with pytest.raises(ValueError, match="blocks must exceed"):
        simhash.table_masks(radius=3, blocks=3)


def test_scaling_weights_to_fractions_preserves_fingerprints(spark):
    docs_df = make_documents_df(
        spark, [None, "a tie", "one one two three", TextGenerator().text(300)]
    )
    expected_df = simhash.compute_fingerprints(
        docs_df, weight=lambda term, count: count
    )
    assert_rows(
        simhash.compute_fingerprints(docs_df, weight=lambda term, count: count / 4),
        expected_df,
    )
