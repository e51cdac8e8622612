"""Queries that run each operator on a full dataset table with its production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.cluster import new_scratch_path
from wordtide.llm import curriculum, toxicity
from wordtide.llm.boilerplate import strip_boilerplate
from wordtide.llm.embeddings import cluster_by_cosine
from wordtide.llm.expressions import total
from wordtide.llm.jaccard import cluster_by_jaccard
from wordtide.llm.passages import remove_repeated_passages
from wordtide.llm.pieces import encode_pieces
from wordtide.llm.token_counts import count_tokens
from wordtide.llm.tokenizer_files import TokenizerFile
from wordtide.sources.files import list_files

PIECE_MODEL = "piece_bpe_32k.model"
CHAT_TOKENIZER = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 4096

# Weights at the start and end of training, assigned to sources round-robin. Means are 3, 1, 2.
MIX_SCHEDULES = ((4.0, 2.0), (0.5, 1.5), (1.5, 2.5))
# Mix size as a multiple of the corpus word count, and the maximum epochs per document.
MIX_VOLUME = 1.5
MIX_EPOCHS = 2

# Typical Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, dataset_dir: str, table_name: str) -> DataFrame:
    """Read a table, repartitioning across all cores if it is one file smaller than a row group."""
    path = f"{dataset_dir}/{table_name}.parquet"
    df = spark.read.parquet(path)
    is_single_file = len(df._jdf.inputFiles()) == 1
    if is_single_file and list_files(spark, path).first().length < _ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def train_severity_model(docs: DataFrame, dataset_dir: str) -> toxicity.SeverityModel:
    """Train a three-grade severity model on ``docs`` using the dataset's toxicity labels."""
    labels_df = docs.sparkSession.read.parquet(f"{dataset_dir}/labels.parquet")
    return toxicity.fit_severity(
        toxicity.sample_labelled_docs(docs, labels_df, "toxic"), split_worst=True
    )


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Build the curriculum plan for ``docs`` using the ``MIX_*`` settings."""
    schedules = curriculum.assign_schedules_round_robin(docs, MIX_SCHEDULES)
    return curriculum.plan_curriculum(docs, schedules, MIX_VOLUME, MIX_EPOCHS)


def documents_without_boilerplate(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return all documents with their source's boilerplate lines removed."""
    stripped_df = strip_boilerplate(
        spark.read.parquet(f"{dataset_dir}/documents.parquet")
    )
    return stripped_df.select("doc_id", "source", "text", "n_lines", "n_dropped")


def embedding_duplicates(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Cluster embeddings within each label at a cosine similarity threshold of 0.98."""
    return cluster_by_cosine(
        read_table(spark, dataset_dir, "embeddings"), 0.98, label_col="label"
    )


def document_pieces(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return each document's top four segmentations and whether the best one round-trips."""
    encoded_df = encode_pieces(
        read_table(spark, dataset_dir, "documents"), TokenizerFile.read(PIECE_MODEL)
    )
    n_pieces = F.size("ids").cast("long").alias("n_pieces")
    return encoded_df.select(
        "doc_id", n_pieces, "ids", "score", "alternatives", "round_trip"
    )


def similar_documents(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Cluster documents on four-word shingles at a Jaccard similarity threshold of 0.85."""
    return cluster_by_jaccard(
        read_table(spark, dataset_dir, "documents"), shingle_size=4, threshold=0.85
    )


def document_token_counts(
    spark: SparkSession, dataset_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length.

    Uses a new scratch cache unless ``cache_dir`` is given.
    """
    counts_df = count_tokens(
        read_table(spark, dataset_dir, "documents"),
        TokenizerFile.read(PIECE_MODEL),
        cache_dir or new_scratch_path(spark, "token-counts"),
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def document_toxicity(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Score each document's expected severity (0 to 2) and flag toxic documents."""
    docs = read_table(spark, dataset_dir, "documents")
    scored_df = toxicity.with_severity(docs, train_severity_model(docs, dataset_dir))
    return scored_df.select("doc_id", "toxic", "p_toxic", "severity", "grade")


def documents_without_repeats(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, dataset_dir, "documents")
    )
    n_removed = F.size("removed").cast("long")
    return deduplicated_df.select(
        "doc_id",
        (n_removed + F.col("n_borrowers") > 0).alias("shares_passage"),
        n_removed.alias("n_removed"),
        (total(F.col("removed.end")) - total(F.col("removed.start"))).alias(
            "removed_bytes"
        ),
        "n_borrowers",
        "removed",
        "text",
    )


def source_mix(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return the word count each document contributes to the mix, and its training positions."""
    plan_df = build_mix_plan(read_table(spark, dataset_dir, "documents"))
    by_document = plan_df.groupBy("document", "rank", "size", "source_size", "target")
    return by_document.agg(
        F.sort_array(F.collect_list("position")).alias("positions")
    ).select(
        F.col("document.id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        "document.source",
        "positions",
    )
