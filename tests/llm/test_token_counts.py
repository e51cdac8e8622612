"""Tests for cached token counts against the tokenizer libraries. All texts are synthetic."""

import tokenizers

from tests.llm.support import (
    DOC_SCHEMA,
    TextGenerator,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df
from wordtide.llm import queries
from wordtide.llm.token_counts import count_tokens
from wordtide.llm.tokenizer_files import TokenizerFile


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, piece_model
):
    def run_and_inspect_cache(texts):
        counts_df = count_tokens(
            make_documents_df(spark, texts), piece_model, str(tmp_path)
        ).orderBy("doc_id")
        return [row.was_cached for row in counts_df.collect()], spark.read.parquet(
            str(tmp_path)
        ).count()

    assert run_and_inspect_cache(["a b", "a b", "a▁b", None, ""]) == ([False] * 5, 2)
    assert run_and_inspect_cache(["a b", "new", "new"]) == ([True, False, False], 3)
    assert run_and_inspect_cache(["new", None]) == ([True, True], 3)


def test_duplicate_cache_entries_produce_a_single_hit(spark, tmp_path, piece_model):
    # Use a deliberately wrong count to prove that the result comes from the cache.
    cache_df = spark.range(2).selectExpr(
        "unhex(sha2('word', 256)) AS digest", "99L AS n_tokens"
    )
    cache_df.write.parquet(f"{tmp_path}/tokenizer={piece_model.digest}")
    assert_rows(
        count_tokens(make_documents_df(spark, ["word"]), piece_model, str(tmp_path)),
        [(0, 4, 99, True)],
    )


def test_cache_is_partitioned_by_tokenizer(spark, tmp_path):
    text = "Counting   TOKENS <|endoftext|> twice"
    for filename in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        tokenizer_file = TokenizerFile.read(filename)
        encoding = tokenizers.Tokenizer.from_buffer(tokenizer_file.content).encode(
            text, add_special_tokens=False
        )
        counts_df = count_tokens(
            make_documents_df(spark, [text]), tokenizer_file, str(tmp_path)
        )
        assert_rows(
            counts_df.select("n_tokens", "was_cached"), [(len(encoding), False)]
        )


def test_counts_edge_case_rows_without_truncation(
    spark, tmp_path, piece_model, nothing_is_small
):
    texts = [None, "", " ", "▁▁x", "<s>é😀\r\n", TextGenerator().text(100_000)]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    encode = piece_model.processor().encode
    counts_df = count_tokens(
        with_conflicting_columns(make_df(spark, DOC_SCHEMA, rows)),
        piece_model,
        str(tmp_path),
    )
    assert_rows(
        counts_df,
        [(i, len((t or "").encode()), len(encode(t or "")), False) for i, t in rows],
    )


def test_empty_input_returns_no_rows_and_writes_no_cache(spark, tmp_path, piece_model):
    assert (
        count_tokens(make_documents_df(spark, []), piece_model, str(tmp_path)).collect()
        == []
    )
    assert not list(tmp_path.iterdir())


def test_query_counts_match_sentencepiece(spark, sample_folder, piece_model):
    encode = piece_model.processor().encode
    docs = spark.read.parquet(f"{sample_folder}/documents.parquet").collect()
    counts = [
        (d.doc_id, len((d.text or "").encode()), len(encode(d.text or "")))
        for d in docs
    ]
    expected = [(*row, row[2] > 4096) for row in counts]
    assert_rows(queries.document_token_counts(spark, sample_folder), expected)
