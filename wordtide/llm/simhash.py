"""64-bit SimHash fingerprints (Charikar, 2002) and search for all matches within a Hamming radius.

The search follows Manku et al. (2007). Only built-in Spark functions are used.
"""

from collections.abc import Callable, Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from wordtide.llm.expressions import WORD_PATTERN, evaluate_once, null_to_empty, total
from wordtide.llm.frames import unpack_row, stored, checkpoint_for_join, pack_row

FINGERPRINT_BITS = 64
# Buckets are split into chunks of about this many fingerprints for pairwise comparison.
CHUNK_SIZE = 512

TermWeight = Callable[[Column, Column], Column]


def length_and_frequency(term: Column, count: Column) -> Column:
    """Return the integer term weight ``(1 + floor(log2(count))) * min(length(term), 12)``.

    Term length is a proxy for rarity. Unlike document frequency it is independent of the corpus,
    so fingerprints are comparable across runs.
    """
    return F.length(F.bin(count)) * F.least(F.length(term), F.lit(12))


def _term_counts(terms: Column) -> Column:
    """Run-length encode a sorted array of terms as ``(term, count)`` structs."""
    n_terms = F.size(terms)
    boundaries = F.filter(
        F.sequence(F.lit(0), n_terms),
        lambda i: ~F.get(terms, i).eqNullSafe(F.get(terms, i - 1)),
    )

    def encode_run(start: Column, end: Column) -> Column:
        return F.struct(F.get(terms, start).alias("term"), (end - start).alias("count"))

    def encode_runs(offsets: Column) -> Column:
        n_runs = F.greatest(F.size(offsets) - 1, F.lit(0))
        return F.zip_with(
            F.slice(offsets, 1, n_runs), F.slice(offsets, 2, n_runs), encode_run
        )

    return evaluate_once(boundaries, encode_runs)


def _bit_weight_sql(bit: int, kind: DataType) -> str:
    """Build SQL that evaluates to ``weight`` if ``bit`` is set in ``hash``, and 0 otherwise.

    Integer weights use a bitmask to avoid the overflow check on multiplication.
    """
    if isinstance(kind, IntegralType):
        return f"weight & shiftright(shiftleft(hash, {FINGERPRINT_BITS - 1 - bit}), {FINGERPRINT_BITS - 1})"
    return f"weight * (shiftright(hash, {bit}) & 1)"


def compute_fingerprints(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    weight: TermWeight = length_and_frequency,
) -> DataFrame:
    """Return the ``keep`` columns and each text's ``fingerprint`` as a signed 64-bit integer.

    Terms are lower-cased words. For each bit, every distinct term adds its ``weight`` if its hash
    has that bit set and subtracts it otherwise. The bit is set only if the sum is strictly positive.
    Weights are aggregated map-side, so only one row per document is shuffled.

    Identical texts have identical fingerprints regardless of length. Null, empty or blank texts
    have fingerprint 0. Rows are deduplicated on ``keep`` and text, with nulls in ``keep`` treated
    as regular values. Other columns are ignored. Empty input gives empty output.
    """
    text = null_to_empty(text_col)
    terms = F.sort_array(F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0))
    term_counts_df = docs.select(
        F.struct(*keep).alias("row"),
        F.xxhash64(text).alias("text_hash"),
        evaluate_once(terms, _term_counts).alias("terms"),
    )
    weights_df = term_counts_df.select(
        "row", "text_hash", F.inline_outer("terms")
    ).select(
        "row",
        "text_hash",
        F.xxhash64("term").alias("hash"),
        F.coalesce(weight(F.col("term"), F.col("count")), F.lit(0)).alias("weight"),
    )
    weight_type = weights_df.schema["weight"].dataType
    bit_exprs = [
        f"if(2 * sum({_bit_weight_sql(bit, weight_type)}) > sum(weight), shiftleft(1L, {bit}), 0L)"
        for bit in range(FINGERPRINT_BITS)
    ]
    fingerprints_df = weights_df.groupBy("row", "text_hash").agg(
        F.expr(" | ".join(bit_exprs)).alias("fingerprint")
    )
    return unpack_row(fingerprints_df, {"fingerprint": F.col("fingerprint")})


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def likeness(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 if identical, about 0.5 if unrelated."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lower-case hexadecimal digits."""
    return F.format_string("%016x", fingerprint)


def table_masks(radius: int, blocks: int) -> list[int]:
    """Return the signed 64-bit mask that selects each hash table's key bits.

    Fingerprints within ``radius`` differ in at most ``radius`` blocks, so there is one table per
    combination of ``blocks - radius`` blocks. Masking those blocks produces the same buckets as
    permuting them to the front and sorting.
    """
    if not 0 <= radius < blocks <= FINGERPRINT_BITS:
        raise ValueError(
            "radius must not be negative, and blocks must exceed it and be at most 64"
        )
    boundaries = [FINGERPRINT_BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
    masks = [
        sum(key_blocks) for key_blocks in combinations(block_masks, blocks - radius)
    ]
    return [
        mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS) for mask in masks
    ]


def _deduplicate_fingerprints(fingerprints_df: DataFrame, id_col: str) -> DataFrame:
    """Return ``(fingerprint, copies, first_id)`` for each distinct non-null fingerprint."""
    non_null_df = fingerprints_df.select(
        F.col(id_col).alias("id"), "fingerprint"
    ).dropna(subset="fingerprint")
    by_fingerprint = non_null_df.groupBy("fingerprint")
    return stored(
        by_fingerprint.agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
    )


def _matches(distinct_df: DataFrame, radius: int, blocks: int) -> DataFrame:
    """Return rows of ``distinct_df`` with a ``near`` array of other fingerprints within ``radius``.

    A fingerprint may have several output rows, but each of its matches appears in exactly one.
    """
    masks = F.array(*[F.lit(mask).cast("long") for mask in table_masks(radius, blocks)])
    entries_df = distinct_df.select("*", F.explode(masks).alias("mask"))
    entries_df = entries_df.withColumn(
        "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    bucket_sizes_df = (
        entries_df.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
    )
    bucket_sizes_df = bucket_sizes_df.select(
        "mask", "key", F.ceil(F.col("n") / CHUNK_SIZE).alias("chunks")
    )
    chunk_id = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).alias("chunk")
    # Group by a single struct so Spark spreads a bucket's chunks across partitions.
    chunks_df = stored(
        entries_df.join(checkpoint_for_join(bucket_sizes_df), ["mask", "key"])
        .groupBy(F.struct("mask", "key", "chunks", chunk_id).alias("place"))
        .agg(F.collect_list(F.struct(*distinct_df.columns)).alias("members"))
        .select("place.*", "members")
    )

    other_chunk_id = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    replicated_df = chunks_df.select("mask", "key", "members", "chunk", other_chunk_id)
    chunk_pairs_df = replicated_df.toDF("mask", "key", "left", "i", "j").join(
        replicated_df.toDF("mask", "key", "right", "j", "i"), ["mask", "key", "i", "j"]
    )

    def is_match(candidate: Column) -> Column:
        diff_bits = F.col("fingerprint").bitwiseXOR(candidate["fingerprint"])
        # A pair can collide in several tables; keep only the first to avoid duplicates.
        first_mask = F.get(
            F.filter(masks, lambda mask: diff_bits.bitwiseAND(mask) == 0), 0
        )
        return F.bit_count(diff_bits).between(1, radius) & (first_mask == F.col("mask"))

    probes_df = chunk_pairs_df.select("mask", "right", F.inline("left"))
    return probes_df.select(
        *distinct_df.columns, F.filter("right", is_match).alias("near")
    )


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame, radius: int = 3, blocks: int = 6, id_col: str = "doc_id"
) -> DataFrame:
    """Return ``(id, other_id, distance)`` for all pairs of distinct fingerprints within ``radius``.

    Each fingerprint is represented by its smallest id, and each pair appears once. Increasing
    ``blocks`` uses more tables with longer keys but does not change the result.
    """
    pairs_df = _matches(
        _deduplicate_fingerprints(fingerprints_df, id_col), radius, blocks
    )
    pairs_df = pairs_df.select(
        "fingerprint", "first_id", F.explode("near").alias("other")
    )
    return pairs_df.where(
        "(first_id, fingerprint) < (other.first_id, other.fingerprint)"
    ).select(
        F.col("first_id").alias(id_col),
        F.col("other.first_id").alias("other_id"),
        hamming_distance(F.col("fingerprint"), F.col("other.fingerprint")).alias(
            "distance"
        ),
    )


def with_neighbours(
    fingerprints_df: DataFrame, radius: int = 3, blocks: int = 6, id_col: str = "doc_id"
) -> DataFrame:
    """Add the neighbour count (``n_near``) and minimum id (``first_near_id``) within ``radius``.

    Unlike ``n_near``, ``first_near_id`` includes the row itself, so keeping rows where it equals
    their own id removes near-duplicates. Duplicate rows are neighbours of each other. Null ids are
    counted but ignored for the minimum, and a null fingerprint has no neighbours. Other columns are
    preserved unless an output column has the same name.
    """
    fingerprints_df = stored(fingerprints_df)
    distinct_df = _deduplicate_fingerprints(fingerprints_df, id_col)
    exact_matches_df = distinct_df.select(
        "fingerprint", F.col("copies") - 1, "first_id"
    )
    near_matches_df = _matches(distinct_df, radius, blocks).select(
        "fingerprint", total(F.col("near.copies")), F.array_min("near.first_id")
    )
    neighbours_df = (
        exact_matches_df.union(near_matches_df)
        .toDF("fingerprint", "n", "first_id")
        .groupBy("fingerprint")
        .agg(F.sum("n").alias("n"), F.min("first_id").alias("first_id"))
    )
    packed_df = fingerprints_df.select(
        pack_row(), F.col(id_col).alias("id"), "fingerprint"
    )
    return unpack_row(
        packed_df.join(checkpoint_for_join(neighbours_df), "fingerprint", "left"),
        {
            "n_near": F.coalesce("n", F.lit(0)),
            "first_near_id": F.coalesce("first_id", "id"),
        },
    )
