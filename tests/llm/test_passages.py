"""Tests for passage deduplication against brute-force references. All texts are synthetic."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    DOC_SCHEMA,
    TextGenerator,
    assert_extra_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_rows, make_df
from wordtide.llm import passages as repeated_passages
from wordtide.llm import queries
from wordtide.llm.compact_windows import (
    PassageSearchConfig,
    find_similar_spans,
    find_wide_subtrees,
)
from wordtide.llm.excerpts import ExcerptBatch
from wordtide.llm.passages import remove_repeated_passages
from wordtide.llm.shingles import lengths_to_offsets, shingle_hashes


def find_exact_repeats(texts: list[str], ngram_size: int) -> list[set[int]]:
    """Return, for each text, the word indices covered by an n-gram seen in an earlier text."""
    seen, repeats = set(), []
    for words in map(words_of, texts):
        ngrams = [
            hash(tuple(words[i : i + ngram_size]))
            for i in range(len(words) - ngram_size + 1)
        ]
        repeats.append(
            {
                i + k
                for i, ngram in enumerate(ngrams)
                if ngram in seen
                for k in range(ngram_size)
            }
        )
        seen.update(ngrams)
    return repeats


def find_near_repeats(variants: list[list[str]]) -> list[set[int]]:
    """Return each variant's word indices in passages that nearly duplicate an earlier variant."""
    shingles = [list(zip(*(words[k:] for k in range(5)))) for words in variants]
    repeats = [set() for _ in variants]
    for (_, source), (i, target) in combinations(enumerate(shingles), 2):
        shared_positions = [
            pos for pos, shingle in enumerate(target) if shingle == source[pos]
        ]
        for first, last in combinations(shared_positions, 2):
            if len(word_indices := range(first, last + 5)) >= 50:
                target_set = set(target[first : last + 1])
                source_set = set(source[first : last + 1])
                if len(target_set & source_set) / len(target_set | source_set) >= 0.8:
                    repeats[i].update(word_indices)
    return repeats


def removed_word_indices(text: str | None, spans) -> set[int]:
    starts = [word.start() for word in re.finditer(rb"\S+", (text or "").encode())]
    return {
        i
        for span in spans
        for i, start in enumerate(starts)
        if span.start <= start < span.end
    }


def run_passage_dedup(spark, texts, config=PassageSearchConfig()):
    return (
        remove_repeated_passages(make_documents_df(spark, texts), config)
        .orderBy("doc_id")
        .collect()
    )


@given(st.lists(st.lists(st.integers(0, 9)), min_size=1, max_size=4), st.integers(1, 6))
def test_each_run_is_covered_by_one_window_rooted_at_its_minimum(texts, run_length):
    values = [value for text in texts for value in text]
    offsets = lengths_to_offsets([len(text) for text in texts])
    nodes = find_wide_subtrees(
        np.array(values, np.uint64) << np.uint64(32), offsets, run_length
    )
    covered = [
        (start, values[root])
        for low, root, high in zip(*nodes)
        for start in range(
            max(low, root - run_length + 1), min(root, high - run_length) + 1
        )
    ]
    starts = [
        s
        for low, high in zip(offsets, offsets[1:])
        for s in range(low, high - run_length + 1)
    ]
    assert covered == [
        (start, min(values[start : start + run_length])) for start in starts
    ]


def test_frequent_passage_is_kept_only_in_first_document(spark, nothing_is_small):
    generator = TextGenerator()
    passage = generator.text(50)
    too_short = generator.text(49)
    bodies = [(passage, too_short, "")[i % 3] for i in range(240)]
    padding = [(generator.text(i % 70), generator.text(i % 40)) for i in range(240)]
    rows = run_passage_dedup(
        spark, [f"{a}\n{body}\n{b}" for body, (a, b) in zip(bodies, padding)]
    )
    expected_bodies = [body if i == 0 or i % 3 else "" for i, body in enumerate(bodies)]
    assert [row.text for row in rows] == [
        f"{a}\n{body}\n{b}" for body, (a, b) in zip(expected_bodies, padding)
    ]
    assert [row.n_borrowers for row in rows] == [79] + [0] * 239
    assert {
        (*span.source_ids, span.similarity) for row in rows for span in row.removed
    } == {(0, 1.0)}


def test_removes_near_duplicates_and_keeps_loose_paraphrases(spark):
    def replace_every_nth(words, n):
        return " ".join("CHANGED" if i % n == n - 1 else w for i, w in enumerate(words))

    generator = TextGenerator(1)
    passages = [generator.words(94) for _ in range(100)]
    copies = [
        replace_every_nth(words, 48 if i < 70 else 12)
        for i, words in enumerate(passages)
    ]
    texts = [
        f"{generator.text(30)} {body} {generator.text(30)}"
        for body in [*map(" ".join, passages), *copies]
    ]
    rows = run_passage_dedup(spark, texts)
    assert not any(row.removed for row in rows[:100] + rows[170:])
    deduplicated_rows = [row for row in rows[100:170] if row.removed]
    assert len(deduplicated_rows) >= 68
    assert all(
        len(row.text.split()) == 60 and row.removed[0].similarity == 85 / 95
        for row in deduplicated_rows
    )


@pytest.mark.parametrize("block_windows", [1024, 2])
def test_removes_near_duplicates_of_later_variants(
    spark, nothing_is_small, monkeypatch, block_windows
):
    def replace_words(words, indices):
        return [
            generator.text(1) if i in indices else word for i, word in enumerate(words)
        ]

    monkeypatch.setattr("wordtide.llm.passages.BLOCK_WINDOWS", block_windows)
    generator, texts, expected = TextGenerator(3), [], []
    # In the second case only the full passage is similar enough, and no single window covers it.
    cases = [(60, {15, 45}, {30}), (94, {10, 30, 55, 75}, range(44, 49))]
    for length, variant_edits, duplicate_edits in cases * 20:
        template = generator.words(length)
        variants = [replace_words(template, variant_edits) for _ in range(4)]
        variants.append(replace_words(variants[2], duplicate_edits))
        texts += map(" ".join, variants)
        expected += find_near_repeats(variants)
    assert [bool(indices) for indices in expected] == [
        False,
        False,
        False,
        False,
        True,
    ] * 40

    rows = run_passage_dedup(spark, texts)
    assert [
        removed_word_indices(text, row.removed) for text, row in zip(texts, rows)
    ] == expected
    assert all(
        span.source_ids == [row.doc_id - 2] for row in rows for span in row.removed
    )


def make_variants(
    generator: TextGenerator, words: list[str], count: int, n_edits: int
) -> list[str]:
    """Return copies of a text with random word deletions, substitutions and insertions."""
    variants = [list(words) for _ in range(count)]
    for variant in variants * n_edits:
        pos = generator.random.randrange(len(variant))
        variant[pos : pos + 1] = generator.words(generator.random.randrange(3))
    return list(map(" ".join, variants))


@pytest.mark.parametrize(
    "search",
    [PassageSearchConfig(), PassageSearchConfig(12, 3), PassageSearchConfig(1, 1)],
)
def test_batch_comparison_matches_pairwise_comparison(search):
    generator = TextGenerator(4)
    parts = [generator.words(20) for _ in range(8)] + [["la"] * 120, ["la", "di"] * 9]
    texts = make_variants(generator, generator.words(200), 10, 4)
    for _ in range(6):
        texts += make_variants(
            generator, sum(generator.random.choices(parts, k=9), []), 5, 2
        )
    texts = [
        text.encode() for text in [*texts, "la " * 200, "la " * 9 + generator.text(60)]
    ]
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    columns = [
        pa.array(texts),
        pa.array([0] * len(texts)),
        pa.nulls(len(texts), spans_type),
    ]
    rows = pa.StructArray.from_arrays(columns, ["passage", "start", "removed"])
    excerpts = ExcerptBatch(rows, search)
    source_indices, target_indices = np.divmod(np.arange(len(texts) ** 2), len(texts))

    shingles = [shingle_hashes(text, search.shingle_size) for text in texts]
    expected = [
        (
            pair_index,
            excerpts.bounds[i] + first,
            excerpts.bounds[i] + last + 1,
            similarity,
        )
        for pair_index, (i, j) in enumerate(zip(target_indices, source_indices))
        for first, last, similarity in find_similar_spans(
            shingles[i], shingles[j], search
        )
    ]
    assert sum(similarity < 1 for *_, similarity in expected) > 100
    assert sorted(
        excerpts.compare(target_indices, source_indices)[1].tolist()
    ) == sorted(expected)


def test_similar_texts_are_not_copied_per_candidate_pair(spark, monkeypatch):
    def region_texts_spy(texts, matches, removals):
        regions_df = original_region_texts(texts, matches, removals)
        counts.append(
            (
                matches.count(),
                regions_df.count(),
                matches.select("lot").distinct().count(),
            )
        )
        return regions_df

    generator = TextGenerator(5)
    counts = []
    original_region_texts = repeated_passages._region_texts
    monkeypatch.setattr(repeated_passages, "_region_texts", region_texts_spy)
    texts = make_variants(generator, generator.words(300), 40, 12)
    single_batch_rows = run_passage_dedup(spark, texts)
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 20_000)
    assert run_passage_dedup(spark, texts) == single_batch_rows
    (n_pairs, n_texts, _), (n_split_pairs, _, n_batches) = counts
    assert n_pairs == n_split_pairs > 10 * n_texts and n_batches > 20


def make_templated_texts(generator: TextGenerator, count: int) -> list[str]:
    """Generate texts from one template, with every pair just below the similarity threshold."""
    template = generator.words(60)
    return [
        " ".join(
            generator.text(1) if i in (15, 45) else word
            for i, word in enumerate(template)
        )
        for _ in range(count)
    ]


def test_match_count_scales_linearly_for_templated_texts(spark, monkeypatch):
    def matches_spy(tiles, search):
        matches_df = original_matches(tiles, search)
        counts.append(matches_df.count())
        return matches_df

    counts = []
    original_matches = repeated_passages._matches
    monkeypatch.setattr(repeated_passages, "_matches", matches_spy)
    texts = make_templated_texts(TextGenerator(6), 200)
    for corpus in (texts[:50], texts):
        assert [row.text for row in run_passage_dedup(spark, corpus)] == corpus
    assert 0 < counts[1] < 5 * counts[0]


def test_materialized_text_columns_do_not_exceed_corpus_size(spark, monkeypatch):
    def stored_spy(df):
        df = original_stored(df)
        for name in [name for name, dtype in df.dtypes if dtype == "binary"]:
            sizes.append(sum(len(row[name]) for row in df.select(name).collect()))
        return df

    sizes = []
    original_stored = repeated_passages.stored
    monkeypatch.setattr(repeated_passages, "stored", stored_spy)
    texts = make_templated_texts(TextGenerator(7), 20)
    run_passage_dedup(spark, texts)
    assert 0 < max(sizes) <= sum(len(text.encode()) for text in texts)


def test_windows_with_many_matches_keep_all_sources(
    spark, nothing_is_small, monkeypatch
):
    generator = TextGenerator(8)
    texts = make_variants(generator, generator.words(300), 40, 9) + make_variants(
        generator, generator.words(90), 30, 3
    )
    monkeypatch.setattr(repeated_passages, "BLOCK_WINDOWS", 16)
    monkeypatch.setattr(repeated_passages, "NAMED_SOURCES", len(texts) ** 2)
    pairwise_rows = run_passage_dedup(spark, texts)
    assert (
        sum(len(span.source_ids) > 1 for row in pairwise_rows for span in row.removed)
        > 20
    )
    monkeypatch.setattr(repeated_passages, "NAMED_SOURCES", 0)
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 40_000)
    assert run_passage_dedup(spark, texts) == pairwise_rows


@pytest.mark.parametrize(
    "search", [PassageSearchConfig(12, 3), PassageSearchConfig(9, 2, 1.0, 3, 3)]
)
def test_finds_all_exact_duplicates_in_partial_and_repetitive_copies(spark, search):
    generator = TextGenerator(2)
    parts = [generator.text(generator.random.randrange(2, 9)) for _ in range(14)] + [
        "la " * 9,
        "la di " * 7,
    ]
    texts = [
        " ".join(generator.random.choices(parts, k=generator.random.randrange(1, 8)))
        for _ in range(300)
    ]
    expected = find_exact_repeats(texts, search.min_words)
    assert sum(map(bool, expected)) > 50
    for text, row, repeats in zip(
        texts, run_passage_dedup(spark, texts, search), expected
    ):
        assert repeats <= removed_word_indices(text, row.removed)
        assert all(
            source_id < row.doc_id
            for span in row.removed
            for source_id in span.source_ids
        )


def test_handles_edge_case_rows(spark):
    generator = TextGenerator()
    passage = generator.text(60)
    self_repeated = generator.text(60)
    long_text = generator.text(100_000)
    unchanged = [
        (0, None),
        (1, ""),
        (2, passage),
        (2, passage),
        (2, f"x {passage}"),
        (None, passage),
    ]
    unchanged += [
        (3, f"{self_repeated} {self_repeated}"),
        (4, long_text),
        (5, "ha " * 20_000),
    ]
    reformatted = passage.replace("a", "A").replace(" ", "\n\t")
    rows = [
        *unchanged,
        *[(6, f"é😀 {reformatted} 😀é")] * 2,
        (7, long_text),
        (8, "ha " * 70),
    ]
    result_df = remove_repeated_passages(
        with_conflicting_columns(make_df(spark, DOC_SCHEMA, rows))
    )
    assert_extra_columns_preserved(result_df)
    assert_rows(
        result_df.select("doc_id", "text"),
        [*unchanged, *[(6, "é😀  😀é")] * 2, (7, ""), (8, " ")],
    )


def test_empty_input_returns_no_rows(spark):
    assert run_passage_dedup(spark, []) == []


def test_query_removes_duplicates_and_preserves_unique_documents(spark, sample_folder):
    docs = (
        spark.read.parquet(f"{sample_folder}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    )
    rows = (
        queries.documents_without_repeats(spark, sample_folder)
        .orderBy("doc_id")
        .collect()
    )
    expected = find_exact_repeats([doc.text for doc in docs], 50)
    short_repeats_by_doc = find_exact_repeats([doc.text for doc in docs], 20)
    for doc, row, repeats, short_repeats in zip(
        docs, rows, expected, short_repeats_by_doc, strict=True
    ):
        assert repeats <= removed_word_indices(doc.text, row.removed)
        assert short_repeats or row.text == doc.text
        assert (
            len((doc.text or "").encode()) - len((row.text or "").encode())
            == row.removed_bytes
        )
