"""Remove passages that are exact or near duplicates of text in an earlier document.

1. Compute the compact windows of every text under several hash functions.
2. Pair each window with the first window in the corpus that has the same min-hash, so the number
   of pairs is linear rather than quadratic in the number of documents that share a passage.
3. Compare two passages where the windows of enough hash functions overlap and point to the same
   source.
4. A source may itself not be the first occurrence under enough hash functions. Match the runs that
   this leaves unresolved by their own hash, so that no exact duplicate is missed.
5. The first occurrence of a min-hash may be too dissimilar even though a later one matches. So
   compare each window that is not fully removed with all distinct earlier windows of its min-hash,
   in blocks of bounded size. Where two match, compare their enclosing regions. Related region pairs
   are batched together to avoid shuffling a text once per pair. The pairs of a large family are not
   shuffled either: they are generated in the task that compares them.
"""

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from wordtide.llm.compact_windows import (
    Collision,
    Excerpt,
    PassageSearchConfig,
    find_overlap_bounds,
    find_candidate_passages,
    build_compact_windows,
    first_occurrence_indices,
    find_similar_spans,
)
from wordtide.llm.excerpts import batch_slices
from wordtide.llm.expressions import evaluate_once
from wordtide.llm.frames import (
    unpack_row,
    stored,
    checkpoint_for_join,
    checkpoint_with_metrics,
    pack_row,
)
from wordtide.llm.shingles import to_list_array, iter_text_batches
from wordtide.llm.variants import (
    PASSAGE_TYPE,
    WINDOW_TYPE,
    find_additional_spans,
    find_tile_matches,
)

# Approximate number of windows per block of one min-hash. A task compares two blocks at a time.
BLOCK_WINDOWS = 1 << 10
# Approximate text size of a region block. Short regions count as a minimum size to bound the pairs.
BLOCK_BYTES = 2 << 20
_MIN_REGION_BYTES = 4 << 10
# A window with more candidate sources in a block references the block instead; results are equal.
NAMED_SOURCES = 4

# Documents are keyed by id and text hash, which distinguishes rows that share an id.
_DOCUMENT_KEY = ["id", "version"]
_SOURCE_KEY = ["source_id", "source_version"]
_WINDOW_COLUMNS = ["key", "start", "until", "end"]

_CANDIDATE_TYPE = pa.struct(
    dict.fromkeys(
        ["start", "end", *_SOURCE_KEY, "source_start", "source_end"], pa.int64()
    )
)
_CANDIDATE_SET_TYPE = pa.struct(
    {"candidates": pa.list_(_CANDIDATE_TYPE), "doubts": pa.list_(pa.int32())}
)
# Verified passages have a source and a similarity; unresolved runs have a run hash instead.
_VERIFICATION_SCHEMA = pa.schema(
    dict.fromkeys([*_DOCUMENT_KEY, "start", "end", "source_id", "run_hash"], pa.int64())
    | {"similarity": pa.float64()}
)
# Regions are keyed by document and starting byte offset.
_REGION_KEY = [*_DOCUMENT_KEY, "low"]
_SIDE_PREFIXES = ["", "source_"]
# A match holds a region pair, the shared passages found in their windows, and any skewed windows.
_REGION_PAIR_COLUMNS = [*_DOCUMENT_KEY, *_CANDIDATE_TYPE.names]
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(_REGION_PAIR_COLUMNS, pa.int64())
    | {"found": pa.list_(PASSAGE_TYPE), "windows": pa.list_(WINDOW_TYPE)}
)
_SPAN_SCHEMA = pa.schema(
    dict.fromkeys([*_DOCUMENT_KEY, "start", "end"], pa.int64())
    | {"source_ids": pa.list_(pa.int64()), "similarity": pa.float64()}
)
# Maximum rows per output batch.
_RESULT_ROWS = 10_000
# Documents per verification batch.
_BATCH_ROWS = 256
# Windows per comparison batch when small tiles (block pairs) are processed together.
_BATCH_WINDOWS = 1 << 11


def _find_shared_windows(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return windows whose min-hash occurs in several documents; ``source_id`` is the earliest."""

    @F.arrow_udf("key array<long>, start array<int>, until array<int>, end array<int>")
    def compute_windows(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_text_batches(arrays):
            fields, offsets = build_compact_windows(batch, search)
            yield pa.StructArray.from_arrays(
                [to_list_array(f, offsets) for f in fields], _WINDOW_COLUMNS
            )

    window_arrays = texts.select(
        *_DOCUMENT_KEY, compute_windows("text").alias("windows")
    )
    window_arrays = stored(window_arrays.select(*_DOCUMENT_KEY, "windows.*"))
    id_ranges = (
        window_arrays.select("id", F.explode("key").alias("key"))
        .groupBy("key")
        .agg(F.min("id").alias("source_id"), F.max("id").alias("last_id"))
    )
    shared_keys = stored(id_ranges.where("source_id < last_id").drop("last_id"))
    windows = window_arrays.select(
        *_DOCUMENT_KEY, F.inline(F.arrays_zip(*_WINDOW_COLUMNS))
    )
    return stored(windows.join(shared_keys, "key"))


def _find_collisions(windows: DataFrame) -> DataFrame:
    """Pair each window with the first window that has the same min-hash, excluding self-pairs."""
    position = F.struct(
        *[F.col(name).alias(f"source_{name}") for name in ("version", "start", "end")]
    )
    first_windows = (
        windows.where("id = source_id")
        .groupBy("key")
        .agg(F.min(position).alias("first"))
    )
    paired = windows.join(stored(first_windows.select("key", "first.*")), "key")
    return paired.where(
        "id != source_id OR version != source_version OR start != source_start"
    )


def _find_candidates(collisions: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return each document's ``candidates`` and the bounds of its unresolved ranges (``doubts``).

    A run is unresolved if it is the first occurrence under too few hash functions for its later
    duplicates to be matched to it.
    """
    min_collisions = search.n_hashes - search.min_agreeing + 1

    @F.arrow_udf(from_arrow_type(_CANDIDATE_SET_TYPE))
    def join_intervals(doc_ids: pa.Array, collision_lists: pa.Array) -> pa.Array:
        table = np.column_stack(
            [field.to_numpy() for field in collision_lists.values.flatten()[1:]]
        )
        results = []
        for doc_id, (low, high) in zip(
            doc_ids.to_pylist(), pairwise(collision_lists.offsets.to_pylist())
        ):
            windows = list(map(Collision._make, table[low:high].tolist()))
            cross_doc_windows = [
                window for window in windows if window.source_id != doc_id
            ]
            candidates = list(
                find_candidate_passages(cross_doc_windows, search.min_agreeing)
            )
            results.append((candidates, find_overlap_bounds(windows, min_collisions)))
        return pa.array(results, _CANDIDATE_SET_TYPE)

    # collect_set drops windows from duplicate rows; distinct() would prevent splitting hot keys.
    windows = F.collect_set(F.struct("key", *Collision._fields)).alias("windows")
    by_document = collisions.groupBy(*_DOCUMENT_KEY).agg(windows)
    candidate_sets = by_document.select(
        *_DOCUMENT_KEY, join_intervals("id", "windows").alias("leads")
    )
    return stored(candidate_sets.select(*_DOCUMENT_KEY, "leads.*")).where(
        "size(candidates) + size(doubts) > 0"
    )


def _verify_document(
    document: dict, search: PassageSearchConfig
) -> tuple[list[dict], np.ndarray]:
    """Return verified passages, and unresolved runs as ``(id, version, start, end, hash)`` rows."""
    target = Excerpt(document["text"], 0, search)
    run_length = search.run
    doc_key = document["id"], document["version"]

    def build_run_rows(
        excerpt: Excerpt, key: tuple[int, int], indices: np.ndarray
    ) -> np.ndarray:
        keys = np.tile(key, (len(indices), 1))
        hashes = excerpt.run_hashes[indices].view(np.int64)
        return np.column_stack(
            [
                keys,
                excerpt.starts[indices],
                excerpt.ends[indices + run_length - 1],
                hashes,
            ]
        )

    run_starts = target.starts[: len(target.run_hashes)]
    is_unresolved = (
        np.searchsorted(document["doubts"], run_starts, side="right") % 2 == 1
    )
    passages, unresolved = [], []
    for candidate in document["sources"] or ():
        source = Excerpt(candidate["passage"], candidate["source_start"], search)
        low = np.searchsorted(target.starts, candidate["start"])
        high = np.searchsorted(target.ends, candidate["end"], side="right")
        source_idx = first_occurrence_indices(
            target.run_hashes[low : high - run_length + 1], source.run_hashes
        )
        is_unresolved[low : high - run_length + 1] &= source_idx < 0
        similar_spans = find_similar_spans(
            target.shingles[low:high], source.shingles, search
        )
        for first, last, similarity in similar_spans:
            span = target.starts[low + first], target.ends[low + last]
            record = *doc_key, *span, candidate["source_id"], None, similarity
            passages.append(dict(zip(_VERIFICATION_SCHEMA.names, record)))
            source_idx[first : last - run_length + 2] = -1
        if len(uncovered := np.flatnonzero(source_idx >= 0)):
            source_key = candidate["source_id"], candidate["source_version"]
            unresolved += [
                build_run_rows(target, doc_key, low + uncovered),
                build_run_rows(source, source_key, source_idx[uncovered]),
            ]
    return passages, np.concatenate(
        [*unresolved, build_run_rows(target, doc_key, np.flatnonzero(is_unresolved))]
    )


def _verify_candidates(
    texts: DataFrame, candidate_sets: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Fetch the source passage of every candidate, and verify it against the document."""
    candidates = candidate_sets.select(*_DOCUMENT_KEY, F.inline("candidates"))
    passage = F.expr(
        "substring(text, source_start + 1, source_end - source_start) AS passage"
    )
    sources = stored(
        texts.toDF(*_SOURCE_KEY, "text")
        .join(candidates, _SOURCE_KEY)
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_list(F.struct(*_CANDIDATE_TYPE.names, passage)).alias("sources"))
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                documents = batch.slice(start, _BATCH_ROWS).to_pylist()
                passages, runs = zip(
                    *(_verify_document(document, search) for document in documents)
                )
                yield pa.RecordBatch.from_pylist(
                    list(chain(*passages)), _VERIFICATION_SCHEMA
                )
                *position_cols, hashes = np.concatenate(runs).T
                nulls = pa.nulls(len(hashes))
                yield pa.record_batch(
                    [*position_cols, nulls, hashes, nulls], schema=_VERIFICATION_SCHEMA
                )

    candidate_docs = texts.join(candidate_sets.drop("candidates"), _DOCUMENT_KEY).join(
        sources, _DOCUMENT_KEY, "left"
    )
    return stored(
        candidate_docs.mapInArrow(verify, from_arrow_schema(_VERIFICATION_SCHEMA))
    )


def _repeats(verification_results: DataFrame) -> DataFrame:
    """Return the spans of verified passages and of later duplicates of unresolved runs."""
    runs = verification_results.where("run_hash IS NOT NULL").drop(
        "source_id", "similarity"
    )
    id_ranges = runs.groupBy("run_hash").agg(
        F.min("id").alias("source_id"), F.max("id").alias("last")
    )
    shared_hashes = stored(id_ranges.where("source_id < last").drop("last"))
    duplicates = runs.join(shared_hashes, "run_hash").where("source_id < id")
    duplicates = duplicates.withColumn("similarity", F.lit(1.0))
    return _as_spans(
        verification_results.where("run_hash IS NULL").unionByName(duplicates)
    )


def _array_union_agg(array_col: str) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(array_col)))).alias(
        array_col
    )


def _as_spans(passages: DataFrame) -> DataFrame:
    source_ids = F.array("source_id").alias("source_ids")
    return passages.select(*_DOCUMENT_KEY, "start", "end", source_ids, "similarity")


def _assign_span_ids(intervals: DataFrame) -> DataFrame:
    """Add ``span``, an id shared by transitively overlapping intervals within a document."""
    by_start = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    return flagged.withColumn("span", F.count_if("opens").over(by_start)).drop("opens")


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans within each document."""
    return stored(
        _assign_span_ids(spans)
        .groupBy(*_DOCUMENT_KEY, "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            _array_union_agg("source_ids"),
            F.min("similarity").alias("similarity"),
        )
        .drop("span")
    )


def _find_unresolved_windows(windows: DataFrame, removals: DataFrame) -> DataFrame:
    """Collect, per region, the ``windows`` that are unresolved or precede one with their min-hash.

    A window is unresolved (``open``) if it is not fully removed and an earlier document has its
    min-hash. Its region, from ``low`` to ``high``, is the chain of overlapping shared windows that
    contains it.
    """
    start, end = F.col("start"), F.col("end")
    by_region = Window.partitionBy(*_DOCUMENT_KEY, "span")
    is_removed = F.exists(
        "removed", lambda span: (span["start"] <= start) & (span["end"] >= end)
    )
    derived_cols = {
        "low": F.min("start").over(by_region),
        "high": F.max("end").over(by_region),
        "open": (F.col("id") > F.col("source_id"))
        & ~F.coalesce(is_removed, F.lit(False)),
        "removed": F.filter(
            "removed", lambda span: (span["start"] < end) & (span["end"] > start)
        ),
    }
    annotated = stored(
        _assign_span_ids(windows)
        .join(removals, _DOCUMENT_KEY, "left")
        .withColumns(derived_cols)
    )
    last_ids = checkpoint_for_join(
        annotated.where("open").groupBy("key").agg(F.max("id").alias("last_id"))
    )
    window = F.struct("key", "start", "end", "open", "removed")
    required_windows = annotated.join(last_ids, "key").where("open OR id < last_id")
    return stored(
        required_windows.groupBy(*_REGION_KEY, "high").agg(
            F.collect_set(window).alias("windows")
        )
    )


def _with_text(region_windows: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach ``text`` once per region rather than per window, since windows overlap heavily."""
    regions = texts.join(region_windows, _DOCUMENT_KEY)
    regions = regions.withColumn("text", F.expr("substring(text, low + 1, high - low)"))
    return stored(regions.dropDuplicates(_REGION_KEY))


def _window_text(window: Column) -> Column:
    """Extract a window's text from the text of its region."""
    return F.substring(
        "text", window["start"] - F.col("low") + 1, window["end"] - window["start"]
    )


def _distinct_windows(regions: DataFrame) -> DataFrame:
    """Return windows to compare, without text, each in a ``block`` of its key's ``n_blocks``."""
    hashed_windows = F.transform(
        "windows", lambda w: w.withField("digest", F.xxhash64(_window_text(w)))
    )
    # The first of identical windows suffices as a source, but each unresolved one needs a result.
    position_cols = [*_DOCUMENT_KEY, "start"]
    distinct_windows = stored(
        regions.select(*_REGION_KEY, "high", F.inline(hashed_windows))
        .groupBy("key", "digest", F.when(F.col("open"), F.struct(*position_cols)))
        .agg(
            F.min(
                F.struct(*position_cols, "end", "low", "high", "open", "removed")
            ).alias("first")
        )
        .select("key", "first.*")
    )
    block_counts = distinct_windows.groupBy("key").agg(
        F.ceil(F.count("*") / BLOCK_WINDOWS).alias("n_blocks")
    )
    return (
        distinct_windows.join(
            checkpoint_for_join(block_counts.where("n_blocks > 1")), "key", "left"
        )
        .withColumn("n_blocks", F.coalesce("n_blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64(*position_cols), F.col("n_blocks")))
    )


def _build_block_pairs(regions: DataFrame, distinct_windows: DataFrame) -> DataFrame:
    """Collect the distinct ``windows``, with their text, for each block pair of a min-hash."""
    window = F.struct(*distinct_windows.drop(*_REGION_KEY).columns)
    region_windows = distinct_windows.groupBy(*_REGION_KEY).agg(
        F.collect_list(window).alias("windows")
    )
    windows_with_text = F.transform(
        "windows", lambda w: w.withField("passage", _window_text(w))
    )
    windows = (
        regions.select(*_REGION_KEY, "text")
        .join(region_windows, _REGION_KEY)
        .select(*_REGION_KEY, F.inline(windows_with_text))
        .withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        )
        .drop("n_blocks")
    )
    block_cols = "block", "other_block"
    tiles = windows.groupBy("key", F.least(*block_cols), F.greatest(*block_cols))
    return tiles.agg(
        F.collect_list(F.struct(*windows.columns)).alias("windows")
    ).select("windows")


def _matches(tiles: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return region pairs with matching windows, plus skewed ``windows`` in place of their pairs.

    A region's ``family`` is the id of its earliest source.
    """
    max_sources = NAMED_SOURCES

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch_slices(
                batch["windows"].value_lengths().to_numpy(), _BATCH_WINDOWS
            ):
                results = pa.table(
                    find_tile_matches(batch["windows"][chunk], search, max_sources),
                    schema=_MATCH_SCHEMA,
                )
                yield from results.to_batches(_RESULT_ROWS)

    region_key = [*_DOCUMENT_KEY, "start"]
    matches = tiles.mapInArrow(compare, from_arrow_schema(_MATCH_SCHEMA)).repartition(
        *region_key
    )
    matches = matches.groupBy(*_REGION_PAIR_COLUMNS).agg(
        _array_union_agg("found"), _array_union_agg("windows")
    )
    return stored(
        matches.withColumn(
            "family", F.min("source_id").over(Window.partitionBy(region_key))
        )
    )


def _split_skewed_matches(matches: DataFrame, distinct_windows: DataFrame) -> DataFrame:
    """Move skewed ``windows`` to target-only rows, and add their candidates as source-only rows.

    A block's skewed windows and candidate sources are all assigned to the same family.
    """
    block_key = ["key", "block"]
    region_cols = [*_DOCUMENT_KEY, "start", "end"]
    skewed = matches.withColumnsRenamed({"start": "low", "end": "high"})
    skewed = skewed.select(*_REGION_KEY, "high", "family", F.inline("windows"))
    hot_blocks = checkpoint_for_join(
        skewed.groupBy(block_key).agg(
            F.min("family").alias("family"), F.max("id").alias("last_id")
        )
    )
    sources = distinct_windows.join(hot_blocks, block_key).where("id < last_id")
    sources = sources.withColumn("kept", F.lit(None).cast("binary"))
    matches = matches.drop("windows")
    window = F.struct(*WINDOW_TYPE.names)
    for side, windows in zip(
        _SIDE_PREFIXES, [skewed.drop("family").join(hot_blocks, block_key), sources]
    ):
        rows = windows.groupBy("family", *_REGION_KEY, "high").agg(
            F.collect_list(window)
        )
        rows = rows.toDF("family", *[side + name for name in region_cols], "windows")
        matches = matches.unionByName(rows, allowMissingColumns=True)
    return stored(matches)


def _regions_by(matches: DataFrame, group_col: str) -> DataFrame:
    """Unpivot matches into one region per non-null ``side``, keeping ``group_col``."""
    region_cols = [*_DOCUMENT_KEY, "start", "end"]
    sides = [
        F.struct(
            F.lit(side).alias("side"),
            *[F.col(side + name).alias(name) for name in region_cols],
        )
        for side in _SIDE_PREFIXES
    ]
    return matches.select(group_col, F.inline(F.array(*sides))).where("id IS NOT NULL")


def _assign_batches(matches: DataFrame) -> DataFrame:
    """Assign matches to batches of bounded size: several small families, or blocks of a large one.

    ``lot`` is an array of batch ids, as a one-sided match goes to every block of the other side.
    """
    size = (
        F.greatest(F.col("end") - F.col("start"), F.lit(_MIN_REGION_BYTES))
        / BLOCK_BYTES
    )
    side_sizes = [
        F.sum(F.when(F.col("side") == side, size)).alias(f"{side}blocks")
        for side in _SIDE_PREFIXES
    ]
    load = F.expr(
        "greatest(blocks * ceil(source_blocks), source_blocks * ceil(blocks))"
    )
    families, metrics = checkpoint_with_metrics(
        _regions_by(matches, "family").distinct().groupBy("family").agg(*side_sizes),
        load=F.coalesce(F.sum(load), F.lit(0.0)),
    )
    large_families = checkpoint_for_join(
        families.where("blocks > 1 OR source_blocks > 1")
    )
    n_batches = F.lit(int(metrics["load"]) + 1)

    def get_block_ids(side: str) -> Column:
        n_blocks = F.coalesce(F.ceil(f"{side}blocks"), F.lit(1))
        assigned_block = F.array(
            F.pmod(F.xxhash64(f"{side}id", f"{side}start"), n_blocks)
        )
        return F.when(
            F.isnull(f"{side}id"), F.sequence(F.lit(0), n_blocks - 1)
        ).otherwise(assigned_block)

    def get_batch_ids(block: Column) -> Column:
        return F.transform(
            get_block_ids("source_"),
            lambda source_block: F.pmod(
                F.xxhash64("family", block, source_block), n_batches
            ),
        )

    batch_ids = F.array_distinct(
        F.flatten(F.transform(get_block_ids(""), get_batch_ids))
    )
    return matches.join(large_families, "family", "left").select(
        *_MATCH_SCHEMA.names, batch_ids.alias("lot")
    )


def _region_texts(
    regions: DataFrame, matches: DataFrame, removals: DataFrame
) -> DataFrame:
    """Return each region's ``passage`` and ``removed`` spans, once per batch that uses it."""
    start = F.col("start")
    end = F.col("end")
    region_key = [*_DOCUMENT_KEY, "start"]
    removed = F.filter(
        "removed", lambda span: (span["start"] < end) & (span["end"] > start)
    )
    region_batches = (
        _regions_by(matches, "lot")
        .groupBy(*region_key, "end")
        .agg(_array_union_agg("lot"))
    )
    region_batches = region_batches.join(removals, _DOCUMENT_KEY, "left").withColumn(
        "removed", removed
    )
    return (
        regions.select(*_REGION_KEY, "text")
        .toDF(*region_key, "passage")
        .join(checkpoint_for_join(region_batches), region_key)
        .select(F.explode("lot").alias("lot"), *region_key, "passage", "removed")
    )


def _find_variant_repeats(
    texts: DataFrame, windows: DataFrame, spans: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Find passages beyond ``spans`` that duplicate any earlier document sharing a min-hash."""

    def verify(matches: pa.Table, regions: pa.Table) -> pa.Table:
        return pa.table(
            find_additional_spans(matches, regions, search), schema=_SPAN_SCHEMA
        )

    removed = F.collect_list(F.struct("start", "end")).alias("removed")
    removals = spans.groupBy(*_DOCUMENT_KEY).agg(removed)
    regions = _with_text(_find_unresolved_windows(windows, removals), texts)
    distinct = _distinct_windows(regions)
    matches = _assign_batches(
        _split_skewed_matches(
            _matches(_build_block_pairs(regions, distinct), search), distinct
        )
    )
    passages = _region_texts(regions, matches, removals).groupBy("lot")
    cogrouped = (
        matches.withColumn("lot", F.explode("lot")).groupBy("lot").cogroup(passages)
    )
    return cogrouped.applyInArrow(verify, from_arrow_schema(_SPAN_SCHEMA))


def _summarise_spans(spans: DataFrame) -> DataFrame:
    """Aggregate ``spans`` and ``n_borrowers`` per ``id`` in one table, so texts are joined once."""
    span = F.struct("start", "end", "source_ids", "similarity").alias("span")
    removals = spans.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("version", span))).alias("spans")
    )
    source_refs = spans.select(
        F.col("id").alias("borrower"), F.explode("source_ids").alias("id")
    )
    ref_counts = source_refs.groupBy("id").agg(
        F.count_distinct("borrower").alias("n_borrowers")
    )
    return stored(removals.join(ref_counts, "id", "full"))


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the byte ranges in ``spans``, which must be sorted and non-overlapping."""

    def concat_remaining(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
        ends = F.array_append(spans["start"], F.length(data).cast("long"))
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.array_join(segments, "")

    return F.when(spans.isNull(), text).otherwise(
        evaluate_once(text.cast("binary"), concat_remaining)
    )


def remove_repeated_passages(
    docs: DataFrame,
    search: PassageSearchConfig = PassageSearchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, keeping every row.

    ``removed`` lists ``(start, end, source_ids, similarity)`` for each removed span: byte offsets
    into the original text, the source documents, and the minimum similarity of its merged passages.
    ``n_borrowers`` counts the documents that had a passage removed as a duplicate of this one.
    Every exact duplicate of at least ``search.min_words`` words is removed, ignoring whitespace and
    the case of ``A-Z``; near-duplicates are found with a probability determined by ``search``. Ids
    must be integers.

    Texts are searched in full, whatever their length. Null, empty and short texts, and rows with a
    null id, are left unchanged. So are passages repeated within a document or between rows that
    share an id, such as duplicate rows. Other columns pass through unless an output column has the
    same name. Empty input produces empty output.
    """
    doc_key = F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias(
        "version"
    )
    texts = docs.select(*doc_key, F.col(text_col).cast("binary").alias("text"))
    texts = texts.where("id IS NOT NULL AND text IS NOT NULL")
    windows = _find_shared_windows(texts, search)
    candidate_sets = _find_candidates(_find_collisions(windows), search)
    spans = _merge_overlapping_spans(
        _repeats(_verify_candidates(texts, candidate_sets, search))
    )
    spans = _merge_overlapping_spans(
        spans.unionByName(_find_variant_repeats(texts, windows, spans, search))
    )

    rows = docs.select(pack_row(), *doc_key).join(_summarise_spans(spans), "id", "left")
    version_spans = F.filter(
        "spans", lambda entry: entry["version"] == F.col("version")
    )
    rows = rows.withColumn("removed", version_spans["span"])
    output_cols = {
        text_col: _remove_spans(F.col(f"row.{text_col}"), F.col("removed")),
        "removed": F.coalesce("removed", F.array()),
        "n_borrowers": F.coalesce("n_borrowers", F.lit(0)),
    }
    return unpack_row(rows, output_cols)
