"""Token counting with a persistent cache, so each text is encoded only once per tokenizer."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.cluster import is_broadcastable
from wordtide.llm.expressions import null_to_empty
from wordtide.llm.frames import stored, checkpoint_for_join, checkpoint_with_metrics
from wordtide.llm.tokenizer_files import SPACE_MARK, TokenizerFile
from wordtide.sources.files import Files

_CACHE_SCHEMA = "digest binary, n_tokens long"


def _normalise_text(text: Column, tokenizer: TokenizerFile) -> Column:
    """Normalise only differences the tokenizer ignores; anything more would change token counts."""
    text = null_to_empty(text)
    if tokenizer.library == "sentencepiece":
        normalize = tokenizer.processor().normalize
        probe_text = "  a  b "
        if normalize(probe_text) == normalize(probe_text.replace(" ", SPACE_MARK)):
            return F.replace(text, F.lit(SPACE_MARK), F.lit(" "))
    return text


def _read_cache(spark: SparkSession, partition_dir: str) -> DataFrame:
    if Files(spark).exists(partition_dir):
        return spark.read.schema(_CACHE_SCHEMA).parquet(partition_dir)
    return spark.range(0).selectExpr("binary(NULL) AS digest", "id AS n_tokens")


def _encode_cache_misses(
    texts_df: DataFrame, misses_df: DataFrame, tokenizer: TokenizerFile
) -> DataFrame:
    """Build cache rows by encoding one text per missing digest. Texts are shuffled at most once."""

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = tokenizer.encoder()
        for texts in batches:
            yield pa.array([len(encode(text.as_py())) for text in texts], pa.int64())

    if is_broadcastable(misses_df):
        texts_df = texts_df.join(F.broadcast(misses_df), "digest", "semi")
        uncached_df = texts_df.dropDuplicates(["digest"])
    else:
        uncached_df = texts_df.dropDuplicates(["digest"]).join(misses_df, "digest")
    return uncached_df.select(
        "digest", count_tokens_udf(F.make_valid_utf8("content")).alias("n_tokens")
    )


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(id, n_bytes, n_tokens, was_cached)`` for every row of ``docs``.

    ``cache_dir`` holds a Parquet table on shared storage, keyed by the SHA-256 of the normalised
    text and partitioned by tokenizer digest. Each distinct uncached text is encoded once and its
    count appended. Cache rows are determined by their key, so an interrupted or repeated run can at
    worst append harmless duplicates.

    Texts are encoded without truncation or special tokens, and null is treated as empty. Duplicate
    rows and rows with null ids are preserved. Other columns are ignored. Empty input gives empty
    output.
    """
    spark = docs.sparkSession
    partition_dir = f"{cache_dir.rstrip('/')}/tokenizer={tokenizer.digest}"
    texts_df = docs.select(
        F.col(id_col).alias("id"),
        F.octet_length(null_to_empty(text_col)).cast("long").alias("n_bytes"),
        _normalise_text(F.col(text_col), tokenizer).alias("content"),
    ).withColumn("digest", F.unhex(F.sha2("content", 256)))
    metadata_df = stored(texts_df.drop("content"))
    digests_df = metadata_df.select("digest").distinct()

    def lookup_cached_counts() -> DataFrame:
        joined_df = digests_df.join(_read_cache(spark, partition_dir), "digest", "left")
        return joined_df.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))

    lookup_df, metrics = checkpoint_with_metrics(
        lookup_cached_counts(), misses=F.count_if(F.isnull("n_tokens"))
    )
    counts_df = lookup_df.dropna().withColumn("was_cached", F.lit(True))
    if metrics["misses"]:
        misses_df = lookup_df.where(F.isnull("n_tokens")).select("digest")
        new_counts_df = stored(
            _encode_cache_misses(
                texts_df.select("digest", "content"), misses_df, tokenizer
            )
        )
        new_counts_df.hint("rebalance").write.mode("append").parquet(partition_dir)
        counts_df = counts_df.unionByName(
            new_counts_df.withColumn("was_cached", F.lit(False))
        )
    doc_counts_df = metadata_df.join(checkpoint_for_join(counts_df), "digest")
    return doc_counts_df.select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", "was_cached"
    )
