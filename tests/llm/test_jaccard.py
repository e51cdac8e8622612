"""Tests for the Jaccard similarity join against brute-force comparison. All texts are synthetic."""

from fractions import Fraction

import pytest

from tests.llm.support import (
    DOC_SCHEMA,
    TextGenerator,
    assert_extra_columns_preserved,
    brute_force_components,
    make_documents_df,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_matches_sql, assert_rows, make_df
from wordtide.llm import linking, queries, queries_sql
from wordtide.llm.jaccard import drop_near_duplicates, cluster_by_jaccard


def brute_force_clusters(rows, shingle_size, threshold):
    def extract_shingles(text):
        words = words_of(text)
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
            if words
        }

    ids = [row[0] for row in rows]
    shingle_sets = [extract_shingles(row[1]) for row in rows]
    exact_threshold = Fraction(str(threshold))
    components = brute_force_components(
        ids,
        lambda i, j: shingle_sets[i]
        and len(shingle_sets[i] & shingle_sets[j])
        >= exact_threshold * len(shingle_sets[i] | shingle_sets[j]),
    )
    return [
        (i, len(s), component_id, degree)
        for i, s, (degree, component_id) in zip(ids, shingle_sets, components)
    ]


@pytest.fixture(scope="module")
def families():
    """Build near-duplicates of varying similarity, a chain of edits and texts sharing a passage."""
    generator = TextGenerator(3)
    base_text = generator.text(400)
    chain = [generator.text(120)]
    passage = generator.text(60)
    for _ in range(14):
        chain.append(generator.edited(chain[-1], 2))
    texts = [
        generator.edited(base_text, n_edits)
        for n_edits in [0] * 5 + [1] * 70 + [4, 6, 8] * 8
    ]
    texts += chain + [f"{generator.text(n % 12)} {passage}" for n in range(40)]
    texts += [" ".join(generator.random.choices("ab", k=n % 30)) for n in range(60)]
    texts += [generator.text(50) for _ in range(20)]
    return list(zip(generator.random.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("size", "threshold", "orders"), [(4, 0.85, 3), (5, 0.8, 1), (2, 0.3, 4)]
)
def test_clusters_and_degrees_match_brute_force_across_many_blocks(
    spark, families, monkeypatch, nothing_is_small, size, threshold, orders
):
    monkeypatch.setattr(linking, "BLOCK_NODES", 8)
    result_df = cluster_by_jaccard(
        make_df(spark, DOC_SCHEMA, families), size, threshold, orders
    )
    assert_rows(result_df, brute_force_clusters(families, size, threshold))


def test_handles_edge_case_rows_and_similarity_equal_to_threshold(spark):
    generator = TextGenerator()
    words = generator.words(23)
    long_text = generator.text(100_000)
    rows = [
        (0, None),
        (1, ""),
        (2, " \t\n"),
        (3, "Two  WORDS"),
        (4, "two\x0bwords"),
        (5, "two\xa0words"),
    ]
    rows += [
        (6, "É"),
        (7, "é"),
        (8, long_text),
        (9, generator.edited(long_text, 50)),
        (None, "two words"),
    ]
    rows += [
        (10, " ".join(words)),
        (11, " ".join(words[:20])),
        (12, " ".join(words[4:])),
    ]
    rows += [(13, "twice"), (13, "twice"), (13, "another text"), (None, "alone")]
    result_rows = cluster_by_jaccard(
        with_conflicting_columns(make_df(spark, DOC_SCHEMA, rows)), 4, 0.85
    ).collect()
    assert_rows(result_rows, brute_force_clusters(rows, 4, 0.85))
    assert {(11, 17, 10, 1), (12, 16, 12, 0), (1, 0, 1, 0)} <= {
        tuple(row) for row in result_rows
    }


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    generator = TextGenerator()
    base_text = generator.text(200)
    rows = [
        (5, base_text),
        (3, generator.edited(base_text, 1)),
        (None, base_text),
        (7, None),
        (8, None),
        (None, "lone"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_df(spark, DOC_SCHEMA, rows * 2))
    )
    assert_extra_columns_preserved(deduplicated_df)
    assert_rows(deduplicated_df.select("doc_id", "text"), [rows[1], *rows[3:]])


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_jaccard(make_documents_df(spark, [])).collect() == []


def test_query_matches_sql(spark, sample_folder):
    result_df = queries.similar_documents(spark, sample_folder)
    assert_matches_sql(result_df, queries_sql.SIMILAR_DOCUMENTS, sample_folder)
