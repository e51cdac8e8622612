"""Task-side comparison of windows with all earlier candidates that share their min-hash.

Each round compares every window in a batch with its next few candidates. A window is pruned once
even the union of its remaining candidates could not remove any more of its text.

A sparse window has few possible sources and lists them explicitly. A dense window has more and
references its candidate block instead; the task that compares their regions then recovers the same
sources from that block.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from wordtide.llm.compact_windows import PassageSearchConfig
from wordtide.llm.excerpts import (
    BATCH_SHINGLES,
    SPAN_DTYPE,
    ExcerptBatch,
    batch_slices,
    concat_ranges,
)
from wordtide.llm.shingles import to_list_array, lengths_to_offsets

# A passage's start and end byte offsets, and its similarity to its source.
PASSAGE_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "similarity": pa.float64()}
)
# A window and a block of its min-hash. For dense windows, ``kept`` is a mask of remaining shingles.
WINDOW_TYPE = pa.struct(
    dict.fromkeys(["key", "block", "start", "end"], pa.int64()) | {"kept": pa.binary()}
)

# Candidates compared per window in the first round. Each later round compares four times as many.
_INITIAL_CANDIDATES = 8
# Dense-window pairs that a task generates per batch, and the cost of a window's text in pairs.
_BATCH_PAIRS = 1 << 18
_PAIRS_PER_TEXT = 1 << 7
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def _kept_prefix_counts(kept_mask: bytearray) -> np.ndarray:
    """Return the number of kept shingles before each position."""
    return lengths_to_offsets(np.frombuffer(kept_mask, bool))


def _filter_spans_with_kept_shingles(
    spans: np.ndarray, kept_counts: np.ndarray
) -> np.ndarray:
    """Return the spans that contain at least one kept shingle."""
    return spans[kept_counts[spans["high"]] > kept_counts[spans["low"]]]


def _filter_candidate_chains(
    chains: np.ndarray, kept_counts: np.ndarray, config: PassageSearchConfig
) -> np.ndarray:
    """Return the chains that contain a kept shingle and could be a run within a matching passage.

    Every passage has a run whose share of missing shingles is at most twice the passage's limit.
    """
    is_similar = chains["score"] >= (2 * config.threshold - 1) * config.run
    return _filter_spans_with_kept_shingles(
        chains[is_similar & (chains["high"] - chains["low"] >= config.run)], kept_counts
    )


def _select_passages(
    chains: np.ndarray, passages: np.ndarray, kept_mask: bytearray
) -> Iterator[tuple]:
    """Yield passages that still have kept shingles, pair by pair, clearing them in ``kept_mask``."""
    passages = sorted(passages.tolist())
    pairs = np.ascontiguousarray(chains["pair"])
    for pair, group in groupby(passages, itemgetter(0)):
        if not (
            new_passages := [
                passage for passage in group if 1 in kept_mask[passage[1] : passage[2]]
            ]
        ):
            continue
        pair_chains = chains[
            pairs.searchsorted(pair) : pairs.searchsorted(pair + 1)
        ].tolist()
        if any(1 in kept_mask[low:high] for _, low, high, _ in pair_chains):
            for _, low, high, _ in new_passages:
                kept_mask[low:high] = bytes(high - low)
            yield from new_passages


def _windows_with_candidate_ranges(
    tiles: pa.ListArray,
) -> tuple[pa.StructArray, np.ndarray, np.ndarray]:
    """Return all windows, sorted earliest first per block, and their candidate index ranges."""
    windows = tiles.flatten()
    tile = tiles.value_parent_indices().to_numpy()
    fields = "id", "version", "start", "block", "other_block"
    ids, version, start, block, other_block = (
        windows.field(name).to_numpy() for name in fields
    )
    rank = np.unique(ids, return_inverse=True)[1]
    block_key = (2 * tile + (block > other_block)) << 32
    other_key = (2 * tile + (other_block > block)) << 32
    order = np.lexsort([start, version, block_key | rank])
    low, high = np.searchsorted(
        (block_key | rank)[order], [other_key[order], (other_key | rank)[order]]
    )
    return windows.take(order), low, high


def _split_sparse_and_dense_pairs(
    pairs: np.ndarray, targets: np.ndarray, max_sources: int
) -> tuple[np.ndarray, ...]:
    """Return all pairs of sparse target windows, and the first pair of each dense one.

    A window is dense if it has more than ``max_sources`` pairs.
    """
    _, first_idx, window_idx, counts = np.unique(
        targets, return_index=True, return_inverse=True, return_counts=True
    )
    is_dense = counts > max_sources
    return pairs[~is_dense[window_idx]], np.sort(pairs[first_idx[is_dense]])


def find_tile_matches(
    tiles: pa.ListArray, config: PassageSearchConfig, max_sources: int
) -> list[pa.Array]:
    """Return columns for the target region, source region, shared passages and dense windows.

    Each ``open`` window is compared with the windows in its tile that have a smaller id and whose
    ``block`` equals its ``other_block``. A candidate is a source if it removes text that earlier
    candidates did not, or a possible source if it might do so given more context. A window with
    more than ``max_sources`` possible sources is dense: it is listed in the row of the first one,
    and ``find_additional_spans`` finds the rest.
    """
    windows, first, last = _windows_with_candidate_ranges(tiles)
    texts = ExcerptBatch(windows, config)
    n = len(windows)
    kept_mask = bytearray((texts.ends > texts.gone_until).tobytes())
    pending = np.flatnonzero(windows.field("open").to_numpy(zero_copy_only=False))
    candidate_chains, matches, step, kept_counts = (
        [np.empty(0, SPAN_DTYPE)],
        [],
        _INITIAL_CANDIDATES,
        _kept_prefix_counts(kept_mask),
    )
    while len(pending):
        counts = np.minimum(last[pending] - first[pending], step)
        sources = concat_ranges(first[pending], first[pending] + counts)
        pair_ids = np.sort(sources * n + np.repeat(pending, counts))
        for chunk in batch_slices(texts.sizes[pair_ids % n], BATCH_SHINGLES):
            chains, passages = texts.compare(
                pair_ids[chunk] % n, pair_ids[chunk] // n, kept_counts
            )
            candidate_chains.append(
                _filter_candidate_chains(chains, kept_counts, config)
            )
            for spans in (candidate_chains[-1], passages):
                spans["pair"] = pair_ids[chunk][spans["pair"]]
            if len(passages):
                matches += _select_passages(candidate_chains[-1], passages, kept_mask)
                kept_counts = _kept_prefix_counts(kept_mask)
        first, step = first + step, 4 * step
        pending = pending[first[pending] < last[pending]]
        upper_bounds = texts.shared_with_any(pending, first[pending], last[pending])
        pending = pending[
            np.unique(
                _filter_candidate_chains(upper_bounds, kept_counts, config)["pair"]
            )
        ]

    matches.sort()
    matched_pairs = np.array([pair for pair, *_ in matches], np.int64)
    candidate_pairs = np.unique(
        _filter_spans_with_kept_shingles(np.concatenate(candidate_chains), kept_counts)[
            "pair"
        ]
    )
    sparse_pairs, dense_pairs = _split_sparse_and_dense_pairs(
        candidate_pairs, candidate_pairs % n, max_sources
    )
    pair_ids = np.unique(np.concatenate([matched_pairs, sparse_pairs, dense_pairs]))

    def group_by_pair(values: pa.Array, pairs: np.ndarray) -> pa.ListArray:
        return to_list_array(
            values, np.append(np.searchsorted(pairs, pair_ids), len(pairs))
        )

    def take_fields(indices: np.ndarray, *fields: str) -> list[pa.Array]:
        return [windows.field(field).take(indices).cast(pa.int64()) for field in fields]

    passages = [
        (texts.starts[low], texts.ends[high - 1], score)
        for _, low, high, score in matches
    ]
    masks = [kept_mask[texts.bounds[i] : texts.bounds[i + 1]] for i in dense_pairs % n]
    dense_columns = *take_fields(
        dense_pairs % n, "key", "other_block", "start", "end"
    ), pa.array(masks, "binary")
    return [
        *take_fields(pair_ids % n, "id", "version", "low", "high"),
        *take_fields(pair_ids // n, "id", "version", "low", "high"),
        group_by_pair(pa.array(passages, PASSAGE_TYPE), matched_pairs),
        group_by_pair(
            pa.StructArray.from_arrays(dense_columns, fields=list(WINDOW_TYPE)),
            dense_pairs,
        ),
    ]


def _region_indices(regions: pa.Table, matches: pa.Table, side: str) -> np.ndarray:
    """Return the index into ``regions`` for the given ``side`` of each match."""

    def build_key_index(table: pa.Table, prefix: str) -> pd.MultiIndex:
        columns = [
            table[prefix + name].to_numpy() for name in ("id", "version", "start")
        ]
        return pd.MultiIndex.from_arrays(columns)

    return build_key_index(regions, "").get_indexer(build_key_index(matches, side))


def _dense_windows_for_side(
    regions: pa.Table, matches: pa.Table, side: str
) -> pd.DataFrame:
    """Return the windows of matches that have only this ``side``, with region-relative offsets."""
    rows = matches.filter(
        pc.field(f"{side}id").is_valid() & pc.field("windows").is_valid()
    )
    window_lists = rows["windows"].combine_chunks()
    region = _region_indices(regions, rows, side)[
        window_lists.value_parent_indices().to_numpy()
    ]
    windows = pa.RecordBatch.from_struct_array(window_lists.flatten()).to_pandas()
    windows[["start", "end"]] -= regions["start"].to_numpy()[region, None]
    windows = windows.assign(region=region, id=regions["id"].to_numpy()[region])
    return windows.sort_values(["key", "block", "id"])


def _extract_window_texts(
    windows: pd.DataFrame, passages: list[bytes], config: PassageSearchConfig
) -> ExcerptBatch:
    """Slice each window's text from its region's entry in ``passages``."""
    bounds = windows[["region", "start", "end"]].to_numpy()
    texts = pa.array(
        [passages[region][start:end] for region, start, end in bounds.tolist()]
    )
    columns = texts, pa.array(bounds[:, 1]), pa.nulls(len(texts), _SPANS_TYPE)
    return ExcerptBatch(
        pa.StructArray.from_arrays(columns, ["passage", "start", "removed"]), config
    )


def _link_dense_regions(
    adjacency: np.ndarray,
    matches: pa.Table,
    regions: pa.Table,
    config: PassageSearchConfig,
) -> None:
    """Set ``adjacency[source, target]`` for the regions of dense windows and their sources.

    Window pairs whose regions are already linked are skipped.
    """
    dense_windows, candidates = (
        _dense_windows_for_side(regions, matches, side) for side in ("", "source_")
    )
    windows = pd.concat([dense_windows, candidates], ignore_index=True)
    n = len(dense_windows)
    block_key = windows.groupby(["key", "block"]).ngroup().to_numpy() << 32
    sort_key = block_key | np.unique(windows["id"], return_inverse=True)[1]
    first, last = n + np.searchsorted(sort_key[n:], [block_key[:n], sort_key[:n]])
    n_new_texts = 1 + np.minimum(last - first, np.diff(last, prepend=n))
    region = windows["region"].to_numpy()
    passages = regions["passage"].to_pylist()
    for batch in batch_slices(
        last - first + _PAIRS_PER_TEXT * n_new_texts, _BATCH_PAIRS
    ):
        target = np.repeat(
            np.arange(batch.start, batch.stop), last[batch] - first[batch]
        )
        source = concat_ranges(first[batch], last[batch])
        unlinked = np.flatnonzero(~adjacency[region[source], region[target]])
        if not len(unlinked):
            continue
        unlinked = unlinked[np.argsort(source[unlinked])]
        window_idx, inverse = np.unique(
            np.append(target[unlinked], source[unlinked]), return_inverse=True
        )
        target, source = np.split(inverse, 2)
        texts = _extract_window_texts(windows.iloc[window_idx], passages, config)
        kept_counts = _kept_prefix_counts(
            bytearray().join(windows["kept"].iloc[window_idx[window_idx < n]])
        )
        for chunk in batch_slices(texts.sizes[target], BATCH_SHINGLES):
            pair_idx = _filter_candidate_chains(
                texts.chains(target[chunk], source[chunk]), kept_counts, config
            )["pair"]
            adjacency[
                region[window_idx[source[chunk][pair_idx]]],
                region[window_idx[target[chunk][pair_idx]]],
            ] = True


def _find_additional_passages(
    matches: pa.Table, regions: pa.Table, config: PassageSearchConfig
) -> np.ndarray:
    """Return new passages as byte spans, with ``pair`` set to ``source * len(regions) + target``.

    Passages from whole-region comparisons come first, followed by those ``found`` in their windows.
    """
    n = len(regions)
    explicit_matches = matches.filter(pc.field("windows").is_null())
    explicit_pairs = _region_indices(
        regions, explicit_matches, "source_"
    ) * n + _region_indices(regions, explicit_matches, "")
    adjacency = np.zeros((n, n), bool)
    adjacency.flat[explicit_pairs] = True
    _link_dense_regions(adjacency, matches, regions, config)

    texts = ExcerptBatch(regions.to_struct_array().combine_chunks(), config)
    pairs = np.flatnonzero(adjacency)
    passages = []
    covered_spans = defaultdict(list)
    for chunk in batch_slices(texts.sizes[pairs % n], BATCH_SHINGLES):
        _, spans = texts.compare(pairs[chunk] % n, pairs[chunk] // n)
        spans = spans[texts.ends[spans["high"] - 1] > texts.gone_until[spans["low"]]]
        spans["pair"] = pairs[chunk][spans["pair"]]
        spans["low"], spans["high"] = (
            texts.starts[spans["low"]],
            texts.ends[spans["high"] - 1],
        )
        passages.append(spans)
        for pair, start, end, _ in spans[
            np.isin(spans["pair"], explicit_pairs)
        ].tolist():
            covered_spans[pair].append((start, end))
    window_passages = explicit_matches["found"].combine_chunks()
    extra_passages = []
    matched_pairs = explicit_pairs[window_passages.value_parent_indices().to_numpy()]
    for pair, passage in zip(
        matched_pairs.tolist(), window_passages.flatten().tolist()
    ):
        start, end = passage["start"], passage["end"]
        if not any(low <= start and end <= high for low, high in covered_spans[pair]):
            covered_spans[pair].append((start, end))
            extra_passages.append((pair, start, end, passage["similarity"]))
    return np.concatenate([*passages, np.array(extra_passages, SPAN_DTYPE)])


def find_additional_spans(
    matches: pa.Table, regions: pa.Table, config: PassageSearchConfig
) -> list:
    """Return the spans to remove as columns ``(id, version, start, end, source_ids, similarity)``.

    ``regions`` must be distinct. Overlapping passages within a region are merged.
    """
    n = len(regions)
    passages = _find_additional_passages(matches, regions, config)
    passages = passages[np.lexsort([passages["low"], passages["pair"] % n])]
    source, target = np.divmod(passages["pair"], n)
    running_max_end = np.maximum.accumulate(
        np.append(-1, target << 32 | passages["high"])
    )
    is_span_start = (target << 32 | passages["low"]) > running_max_end[:-1]
    start_idx = np.flatnonzero(is_span_start)
    span, source = np.divmod(np.unique((np.cumsum(is_span_start) - 1) * n + source), n)
    return [
        *regions.select(["id", "version"]).take(target[start_idx]).columns,
        passages["low"][start_idx],
        np.maximum.reduceat(passages["high"], start_idx),
        to_list_array(
            regions["id"].to_numpy()[source], lengths_to_offsets(np.bincount(span))
        ),
        np.minimum.reduceat(passages["score"], start_idx),
    ]
