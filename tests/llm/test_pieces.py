"""Round-trip and exhaustive-search tests for subword segmentation. All texts are synthetic."""

import random
import struct

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOC_SCHEMA,
    TextGenerator,
    assert_extra_columns_preserved,
    make_documents_df,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df
from wordtide.llm import queries
from wordtide.llm.piece_lattice import Vocabulary
from wordtide.llm.pieces import decode_pieces, encode_pieces, explode_segmentations
from wordtide.llm.tokenizer_files import TokenizerFile


def best_scores(
    text: str, vocabulary: Vocabulary, piece_ids: dict[bytes, int], n: int
) -> list[float]:
    """Return the n best segmentation scores, using dynamic programming over prefixes."""
    text = " " + text
    prefix_scores = [[0.0]]
    for end in range(1, len(text) + 1):
        candidates = []
        for start in range(max(end - 16, 0), end):
            piece = text[start:end].encode()
            if piece in piece_ids:
                candidates += [
                    score + vocabulary.scores[piece_ids[piece]]
                    for score in prefix_scores[start]
                ]
            elif start == end - 1:
                byte_fallback_score = vocabulary.scores[
                    vocabulary.byte_ids[list(piece)]
                ].sum()
                candidates += [
                    score + byte_fallback_score for score in prefix_scores[start]
                ]
        prefix_scores.append(sorted(candidates, reverse=True)[:n])
    return prefix_scores[-1]


def collect_segmentations(spark, texts, tokenizer, n_best):
    rows = explode_segmentations(
        encode_pieces(make_documents_df(spark, texts), tokenizer, n_best)
    ).collect()
    return [[row for row in rows if row.doc_id == i] for i in range(len(texts))]


def make_unigram_model(scores: dict[str, float]) -> TokenizerFile:
    """Build a SentencePiece protobuf model file from the given piece scores."""

    def encode_message(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(surface: str, score: float, piece_type: int) -> bytes:
        return encode_message(
            1,
            encode_message(1, surface.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *[encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)],
    ]
    pieces += [encode_piece(surface, score, 1) for surface, score in scores.items()]
    byte_fallback = encode_message(2, b"\x98\x02\x01")
    keep_spaces = encode_message(3, b"\x20\x00")
    return TokenizerFile(
        "sentencepiece", b"".join(pieces) + byte_fallback + keep_spaces
    )


def test_n_best_matches_exhaustive_search(spark, piece_model):
    generator = TextGenerator()
    vocabulary = Vocabulary(piece_model)
    piece_ids = {
        surface: i
        for i, surface in enumerate(vocabulary.surfaces.to_pylist())
        if i > 258
    }
    texts = [
        "a",
        "7",
        "the the the the",
        "  Hello,   wörld!\r\n",
        "привет 你好 𝔘😀",
        "a" * 70,
        " " * 40,
    ]
    texts += [generator.text(n) for n in range(1, 40)]
    for text, rows in zip(
        texts, collect_segmentations(spark, texts, piece_model, n_best=6)
    ):
        assert [row.score for row in rows] == best_scores(
            text, vocabulary, piece_ids, 6
        )
        assert [row.rank for row in rows] == list(range(1, len(rows) + 1))
        assert len({tuple(row.ids) for row in rows}) == len(rows)
        assert all(vocabulary.scores[row.ids].sum() == row.score for row in rows)
        assert set(piece_model.processor().decode([row.ids for row in rows])) == {text}


def test_unigram_n_best_matches_sentencepiece(spark):
    rng = random.Random(5)
    surfaces = "▁ a b c ab bc ca abc ▁a ▁ab ▁b cab bb ▁c".split()
    model = make_unigram_model({surface: -rng.uniform(1, 9) for surface in surfaces})
    texts = ["abcab", "cab bbc", "a abc bca", "bbcabca ab"]
    processor = model.processor()
    for text, rows in zip(texts, collect_segmentations(spark, texts, model, n_best=5)):
        expected = [
            sum(processor.get_score(ids))
            for ids in processor.nbest_encode(text, nbest_size=5)
        ]
        assert [row.score for row in rows] == pytest.approx(expected, abs=1e-4)
        assert rows[0].ids == processor.encode(text)


def test_edge_case_texts_round_trip(spark, piece_model):
    texts = [
        None,
        "",
        " ",
        " lead and trail ",
        "▁mark",
        "<s></s><unk><0x41>",
        "a\x00b\t\n",
        "ﬁ é é",
    ]
    texts += [TextGenerator().text(300_000), "x" * 20_000]
    rows = [*enumerate(texts), (None, "nameless"), (None, "nameless")]
    encoded_df = encode_pieces(
        with_conflicting_columns(make_df(spark, DOC_SCHEMA, rows)), piece_model
    )
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert_extra_columns_preserved(encoded_df.drop("ids"))
    decoded_df = encoded_df.select(
        "doc_id", decode_pieces("ids", piece_model), "round_trip"
    )
    assert_rows(decoded_df, [(doc_id, text or "", True) for doc_id, text in rows])


def test_handles_all_empty_texts_and_empty_input(spark, piece_model):
    encoded_df = encode_pieces(
        make_documents_df(spark, [None, ""]), piece_model, n_best=1
    )
    assert_rows(encoded_df.select("ids", "score", "alternatives"), [([], 0.0, [])] * 2)
    assert encode_pieces(make_documents_df(spark, []), piece_model).collect() == []


def test_decodes_null_special_and_invalid_ids(spark, piece_model):
    hello_ids = piece_model.processor().encode("Hello")
    ids_df = make_df(
        spark,
        "ids array<int>",
        [(None,), ([],), ([1, *hello_ids, 2],), ([*hello_ids, None, 10**6],), ([258],)],
    )
    texts = [
        row[0] for row in ids_df.select(decode_pieces("ids", piece_model)).collect()
    ]
    assert texts == ["", "", "Hello", "Hello ⁇  ⁇ ", "�"]


def test_query_encodes_all_documents_as_compactly_as_sentencepiece(
    spark, sample_folder, piece_model
):
    docs_df = spark.read.parquet(f"{sample_folder}/documents.parquet")
    rows = queries.document_pieces(spark, sample_folder).join(docs_df, "doc_id")
    rows = rows.select(
        "ids", "round_trip", F.coalesce("text", F.lit("")).alias("text")
    ).collect()
    processor = piece_model.processor()
    assert len(rows) == docs_df.count()
    assert all(
        row.round_trip and processor.decode(row.ids) == row.text
        for row in rows
        if row.text
    )
    assert sum(len(row.ids) for row in rows) < 1.02 * sum(
        len(processor.encode(row.text)) for row in rows
    )
