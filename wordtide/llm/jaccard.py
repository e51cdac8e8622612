"""Exact Jaccard self-join on word shingles, using prefix filtering under multiple token orderings.

If two sets have similarity ``t``, at most ``n - ceil(t n)`` of either set's ``n`` tokens are
missing from the other, so prefixes one token longer than that must intersect under any global
ordering. The ascending-frequency ordering is indexed, and a candidate pair is verified only if its
prefixes also intersect under every other ordering (Rong et al., 2013).

Tokens that occur in only one set sort first in every ordering. They cannot match, so they are
counted and dropped, and a set whose prefix contains only such tokens is pruned.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm import linking
from wordtide.llm.expressions import null_to_empty
from wordtide.llm.frames import stored, checkpoint_for_join, pack_row
from wordtide.llm.shingles import (
    to_list_array,
    lengths_to_offsets,
    splitmix64,
    shingle_hashes,
    iter_text_batches,
)

# The prefilter samples this multiple of the fraction of tokens that a prefix covers.
_PREFILTER_MARGIN = Fraction(5, 3)
# Overlaps are computed by multiplying binary matrices with at most this many columns.
_TOKENS_PER_CHUNK = 4096


def _min_overlap(size: int | np.ndarray, threshold: Fraction) -> int | np.ndarray:
    """Return the minimum overlap that a set of this size needs to meet the threshold."""
    return -(-size * threshold.numerator // threshold.denominator)


def _token_set(text: bytes, shingle_size: int) -> np.ndarray:
    tokens = np.sort(shingle_hashes(text, shingle_size))
    return np.concatenate([tokens[:1], tokens[1:][tokens[1:] != tokens[:-1]]])


def _token_lists(sets: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(sets).view(np.int64), lengths_to_offsets([len(s) for s in sets])
    )


def _count_unshared_tokens(
    texts: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return ``(text_hash, own)``, a lower bound on the number of tokens unique to each text.

    Only tokens at the low end of the hash range are counted, across all texts. That is enough to
    prune a typical text at a fraction of the shuffle cost; the rest are processed in full.
    """
    max_hash = np.uint64(
        min(int((1 - threshold) * _PREFILTER_MARGIN * 2**64), 2**64 - 1)
    )

    @F.arrow_udf("array<long>")
    def sample_tokens(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_text_batches(arrays):
            sets = [_token_set(text, shingle_size) for text in batch]
            yield _token_lists([tokens[tokens <= max_hash] for tokens in sets])

    return (
        texts.select("text_hash", F.explode(sample_tokens("text")).alias("token"))
        .groupBy("token")
        .agg(F.min("text_hash").alias("text_hash"), F.max("text_hash").alias("last"))
        .where("text_hash = last")
        .groupBy("text_hash")
        .agg(F.count("*").alias("own"))
    )


def _build_token_sets(
    texts: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return ``(name, size, digest, item)`` per row; ``item`` holds its tokens unless pruned."""

    @F.arrow_udf("size long, digest binary, item array<long>")
    def tokenize(arrays: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for text_array, count_array in arrays:
            unshared = iter(count_array.to_pylist())
            for batch in iter_text_batches([text_array]):
                sets = [_token_set(text, shingle_size) for text in batch]
                digests = [xxhash.xxh3_128_digest(s) if len(s) else None for s in sets]
                candidate_sets = [
                    (
                        s
                        if len(s) - next(unshared) >= _min_overlap(len(s), threshold)
                        else s[:0]
                    )
                    for s in sets
                ]
                sizes = [len(s) for s in sets]
                fields = [
                    sizes,
                    pa.array(digests, pa.binary()),
                    _token_lists(candidate_sets),
                ]
                yield pa.StructArray.from_arrays(fields, ["size", "digest", "item"])

    unshared_counts = checkpoint_for_join(
        _count_unshared_tokens(texts, shingle_size, threshold)
    )
    token_set = tokenize("text", F.coalesce("own", F.lit(0))).alias("set")
    rows = texts.join(unshared_counts, "text_hash", "left").select("name", token_set)
    return stored(rows.select("name", "set.*"))


def _shared_tokens(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's size, its shared tokens (rarest first), and how many are in its prefix.

    Tokens are replaced by ranks that increase with frequency, so a plain sort orders a set.
    """
    tokens = nodes.select("node", F.explode("item").alias("token"))
    token_counts = (
        tokens.groupBy("token").count().where("count > 1").orderBy("count", "token")
    )
    ranks = stored(
        token_counts.select("token", F.monotonically_increasing_id().alias("rank"))
    )
    shared = tokens.join(ranks, "token").groupBy("node")
    shared = shared.agg(F.sort_array(F.collect_list("rank")).alias("tokens"))

    numerator, denominator = threshold.as_integer_ratio()
    sets = nodes.selectExpr("node", "copies", "bigint(size(item)) AS size").where(
        "size > 0"
    )
    return stored(
        sets.join(shared, "node")
        .selectExpr(
            "node",
            "copies",
            "struct(size, tokens) AS item",
            "size(tokens) AS values",
            f"int(size(tokens) - (size * {numerator} + {denominator - 1}) div {denominator} + 1) AS prefix",
        )
        .where("prefix > 0")
    )


class _Block:
    """A block of sets flattened into ``tokens``, with each token's set index in ``owners``."""

    def __init__(self, items: pa.StructArray, threshold: Fraction) -> None:
        lengths = items.field("tokens").value_lengths().to_numpy()
        self.sizes = items.field("size").to_numpy()
        self.tokens = items.field("tokens").flatten().to_numpy().view(np.uint64)
        self.owners = np.repeat(np.arange(len(items)), lengths)
        positions = (
            np.arange(len(self.tokens)) - lengths_to_offsets(lengths)[self.owners]
        )
        self._leading = (
            positions <= (lengths - _min_overlap(self.sizes, threshold))[self.owners]
        )

    def prefixes(self, order: int) -> np.ndarray:
        """Return the indices of all prefix tokens. Order 0 is by frequency; the rest are random."""
        if order == 0:
            return np.flatnonzero(self._leading)
        return np.lexsort((splitmix64(self.tokens, order), self.owners))[self._leading]

    def incidence(self, indices: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
        """Build the incidence matrix of the tokens at ``indices`` over a sorted ``vocabulary``."""
        matrix = np.zeros((len(self.sizes), len(vocabulary)), np.float32)
        columns = np.searchsorted(vocabulary[:-1], self.tokens[indices])
        in_vocabulary = vocabulary[columns] == self.tokens[indices]
        matrix[self.owners[indices][in_vocabulary], columns[in_vocabulary]] = 1
        return matrix


def _count_overlaps(
    left: _Block, left_idx: np.ndarray, right: _Block, right_idx: np.ndarray
) -> np.ndarray:
    """Count the selected tokens that each left set shares with each right set."""
    common = np.intersect1d(left.tokens[left_idx], right.tokens[right_idx])
    counts = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    for start in range(0, len(common), _TOKENS_PER_CHUNK):
        chunk = common[start : start + _TOKENS_PER_CHUNK]
        product = left.incidence(left_idx, chunk) @ right.incidence(right_idx, chunk).T
        counts += product.astype(np.int64)
    return counts


def _adjacency_matrix(
    left_items: pa.StructArray,
    right_items: pa.StructArray,
    threshold: Fraction,
    orders: int,
) -> np.ndarray:
    """Apply the length and prefix filters, then verify the remaining candidate pairs."""
    left = _Block(left_items, threshold)
    right = _Block(right_items, threshold)
    max_sizes = np.maximum.outer(left.sizes, right.sizes)
    min_sizes = np.minimum.outer(left.sizes, right.sizes)
    candidates = min_sizes >= _min_overlap(max_sizes, threshold)
    for order in range(orders):
        if not candidates.any():
            return candidates
        candidates &= (
            _count_overlaps(left, left.prefixes(order), right, right.prefixes(order))
            > 0
        )

    left_mask = candidates.any(axis=1)
    right_mask = candidates.any(axis=0)
    overlap = _count_overlaps(
        left, left_mask[left.owners], right, right_mask[right.owners]
    )
    return candidates & (
        overlap >= _min_overlap(max_sizes + min_sizes - overlap, threshold)
    )


def _is_within_half_distance(one: Column, other: Column, threshold: Fraction) -> Column:
    numerator, denominator = ((1 + threshold) / 2).as_integer_ratio()
    overlap = F.size(F.array_intersect(one["tokens"], other["tokens"])).cast("long")
    return overlap * denominator >= (one["size"] + other["size"] - overlap) * numerator


def _document_key(id_col: str, text_col: str) -> Column:
    return linking.row_sort_key(
        F.col(id_col), F.xxhash64(null_to_empty(text_col)).alias("text_hash")
    )


def _cluster_documents(
    docs: DataFrame,
    shingle_size: int,
    threshold: float,
    orders: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    if shingle_size < 1 or orders < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_size and orders must be positive, and threshold in (0, 1]"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(
        _document_key(id_col, text_col),
        null_to_empty(text_col).cast("binary").alias("text"),
    )
    token_sets = _build_token_sets(
        texts.select("*", "name.text_hash"), shingle_size, exact_threshold
    )
    nodes = linking.deduplicate_by_digest(token_sets)

    items = _shared_tokens(nodes, exact_threshold)
    prefixes = F.explode(F.slice("item.tokens", 1, F.col("prefix")))
    links = linking.find_links(
        items,
        items.select("node", prefixes.alias("key"), F.lit(True).alias("home")),
        partial(_adjacency_matrix, threshold=exact_threshold, orders=orders),
        partial(_is_within_half_distance, threshold=exact_threshold),
    )
    return linking.assign_clusters(token_sets, nodes, links)


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(id, n_shingles, component_id, n_links)`` for every row of ``docs``.

    Each document is represented as the set of 64-bit hashes of its ``shingle_size``-word shingles;
    a shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at
    least ``threshold``. ``n_links`` counts the other rows linked directly, and ``component_id`` is
    the smallest id in the connected component. ``orders``, the number of token orderings, affects
    performance but never the result.

    Texts are never truncated. A null, empty or blank text has no shingles and no links. Rows are
    compared by text only, so duplicate rows link to each other, and rows with a null or duplicate
    id are treated like any other; ``component_id`` is null only if every id in the component is.
    Other columns are ignored, and empty input produces empty output.
    """
    return _cluster_documents(
        docs, shingle_size, threshold, orders, id_col, text_col
    ).select(
        F.col("name.id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.col("leader.id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_by_jaccard`` cluster, with all columns.

    Rows with the same id and text are deduplicated. Each text without words is its own cluster.
    """
    clusters = _cluster_documents(
        docs, shingle_size, threshold, orders, id_col, text_col
    )
    duplicate_keys = checkpoint_for_join(
        clusters.where("name != leader").select("name").distinct()
    )
    keyed_docs = docs.select(pack_row(), _document_key(id_col, text_col))
    return (
        keyed_docs.dropDuplicates(["name"])
        .join(duplicate_keys, "name", "anti")
        .select("row.*")
    )
