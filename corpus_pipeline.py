"""Pipeline that turns raw documents into token ids in training order.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory, and processes
the full output of the previous stage. Every stage except the last preserves its input columns.
Nulls, empty and very long texts, duplicate rows and extra columns are handled as documented by each
operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.cluster import new_scratch_path
from wordtide.llm.boilerplate import strip_boilerplate
from wordtide.llm.curriculum import apply_training_order
from wordtide.llm.jaccard import drop_near_duplicates
from wordtide.llm.ordering import write_order_key
from wordtide.llm.pieces import encode_pieces
from wordtide.llm.queries import (
    PIECE_MODEL,
    build_mix_plan,
    read_table,
    train_severity_model,
)
from wordtide.llm.tokenizer_files import TokenizerFile
from wordtide.llm.toxicity import drop_toxic


def _pack_extra_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``required_cols`` and pack the others into ``rest`` so they can't be overwritten."""
    return docs.select(
        *required_cols, F.struct("*").withField("text", F.lit("")).alias("rest")
    )


def _unpack_extra_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("rest").withField("text", F.col("text")).alias("doc")
    ).select("doc.*")


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the dataset's labels.

    If there are no labels, all documents are kept.
    """
    return drop_toxic(docs, train_severity_model(docs, sf_dir))


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Strip each source's boilerplate lines and recompute ``n_chars``. No documents are dropped."""
    stripped_df = _unpack_extra_columns(
        strip_boilerplate(_pack_extra_columns(docs, "source", "text"))
    )
    return stripped_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Clustering uses a Jaccard similarity threshold of 0.8 on five-word shingles.
    """
    return drop_near_duplicates(docs, shingle_size=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the source mix, in training order."""
    return _unpack_extra_columns(
        apply_training_order(
            _pack_extra_columns(docs, "doc_id", "source", "text"), build_mix_plan(docs)
        )
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its n-best segmentations, verifying that the best one round-trips.

    Sort the result by ``training_order`` to restore the row order of the source mix.
    """
    with_order_df = docs.withColumn("training_order", write_order_key(docs))
    return encode_pieces(with_order_df, TokenizerFile.read(PIECE_MODEL)).drop("text")


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_boilerplate_lines),
    ("jaccard_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("piece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, writing each output to shared scratch storage."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
