"""End-to-end tests for the corpus pipeline. All documents and the toxic word are synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import TextGenerator, with_conflicting_columns
from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "All rights reserved."


def write_dataset(spark, folder, rows, labels) -> str:
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    docs = docs.selectExpr(
        "*", "'extra' AS toxic", "'extra' AS n_lines", "'extra' AS position"
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return output rows by stage name for a corpus with injected test cases and edge-case rows."""
    generator = TextGenerator()
    folder = tmp_path_factory.mktemp("corpus")
    texts = {
        i: generator.text(80) + " snarkle" * (i % 5 == 0) + f"\n{FOOTER}" * (i % 2)
        for i in range(200)
    }
    texts |= {
        201: texts[1],
        202: generator.edited(texts[2], 1),
        203: None,
        204: "",
        206: generator.text(50_000),
    }
    rows = [
        (i, text, "en", f"site{i % 3}", len(text or "")) for i, text in texts.items()
    ]
    rows += [rows[3], (None, generator.text(30), None, None, None)]
    dataset_dir = write_dataset(
        spark, folder, rows, [(i, int(i % 5 == 0)) for i in range(120)]
    )

    docs = spark.read.parquet(f"{dataset_dir}/documents.parquet")
    results = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, dataset_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        results[name] = docs.collect()
    mixed_files = sorted((folder / "source_mix").glob("part-*"))
    results["mixed_ids"] = [
        i for f in mixed_files for i in pq.read_table(f)["doc_id"].to_pylist()
    ]
    return results


def ids(rows) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_all_stages_except_last_preserve_columns(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert stages[name][0].__fields__ == stages["input"][0].__fields__
        assert {(r.toxic, r.n_lines, r.position, r.rest) for r in stages[name]} == {
            ("extra",) * 4
        }


def test_removes_labelled_and_unlabelled_toxic_documents(stages):
    assert ids(stages["input"]) - ids(stages["toxicity"]) == Counter(range(0, 200, 5))


def test_removes_boilerplate_and_recomputes_n_chars(stages):
    assert ids(stages["line_dedup"]) == ids(stages["toxicity"])
    for row in stages["line_dedup"]:
        assert row.text is None or (
            FOOTER not in row.text and row.n_chars == len(row.text)
        )


def test_deduplication_keeps_one_document_per_cluster(stages):
    assert ids(stages["line_dedup"]) - ids(stages["jaccard_dedup"]) == Counter(
        [3, 201, 202]
    )


def test_source_mix_samples_deduplicated_documents_at_most_twice(stages):
    assert set(stages["source_mix"]) <= set(stages["jaccard_dedup"])
    assert set(ids(stages["source_mix"]).values()) == {1, 2}


def test_every_mixed_row_is_encoded(stages, piece_model):
    decode = piece_model.processor().decode
    decoded = Counter((row.doc_id, decode(row.ids)) for row in stages["piece_encoding"])
    assert decoded == Counter((row.doc_id, row.text) for row in stages["source_mix"])


def test_training_order_matches_source_mix_order(stages):
    sorted_rows = sorted(stages["piece_encoding"], key=lambda row: row.training_order)
    assert [row.doc_id for row in sorted_rows] == stages["mixed_ids"]


@pytest.mark.parametrize("is_stored", [True, False])
def test_preserves_order_across_files_of_increasing_size(spark, tmp_path, is_stored):
    generator = TextGenerator()
    docs = make_df(
        spark,
        "doc_id long, text string",
        [(i, generator.text(5 * i)) for i in range(60)],
    )
    docs = docs.repartitionByRange(5, "doc_id").sortWithinPartitions("doc_id")
    docs = docs.selectExpr("*", "'extra' AS _metadata", "'extra' AS training_order")
    if is_stored:
        docs.write.option("maxRecordsPerFile", 5).parquet(f"{tmp_path}/mixed")
        docs = spark.read.parquet(f"{tmp_path}/mixed")
        assert [row.doc_id for row in docs.collect()] != list(range(60))
    encoded_df = corpus_pipeline.encode_documents(spark, docs, str(tmp_path))
    assert [
        row.doc_id for row in encoded_df.orderBy("training_order").collect()
    ] == list(range(60))


def test_empty_input_returns_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_dataset(spark, tmp_path, [], []))
    assert "ids" in result_df.columns and result_df.collect() == []
