"""Compact windows of texts, their interval join, and the check of a passage, for use inside tasks.

A run is a fixed number of consecutive shingles, and its min-hash is the least hash among them. In
the Cartesian tree of a text's hashes, a node is the minimum of its subtree, so all runs that lie in
the subtree and cover the node share its min-hash. They form one compact window (Peng, Wang and
Deng, 2023). A text of ``n`` shingles has about ``2 n / run`` of them for each hash function.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from wordtide.llm.shingles import (
    lengths_to_offsets,
    splitmix64,
    shingle_hashes,
    word_bounds,
)

# Multiplying by this odd number spreads places evenly over 32 bits, and can be undone.
_HASH_MULTIPLIER = 0x9E3779B1
_LOW_32_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class PassageSearchConfig:
    """What counts as a repeated passage, and how it is looked for.

    A passage has ``min_words`` or more, and its shingles of ``shingle_size`` words have a Jaccard
    similarity of ``threshold`` or more with those of its source. It is verified if one of its runs
    has the source's min-hash under ``min_agreeing`` of the ``n_hashes`` hash functions. With the
    defaults, that holds for 97% of the shortest passages at the threshold, and more of all others.
    Text that stays is then compared with every earlier window that shares even one min-hash.
    """

    min_words: int = 50
    shingle_size: int = 5
    threshold: float = 0.8
    n_hashes: int = 4
    min_agreeing: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_size <= self.min_words or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_size must be from 1 to min_words, and threshold in (0, 1]"
            )
        if not 1 <= self.min_agreeing <= self.n_hashes:
            raise ValueError("min_agreeing must be from 1 to n_hashes")

    @property
    def run(self) -> int:
        """The shingles in the shortest passage."""
        return self.min_words - self.shingle_size + 1

    @property
    def widest_step(self) -> int:
        """How far a passage may go from one shared shingle to the next: it skips half a run."""
        return self.run // 2 + 1


class Collision(NamedTuple):
    """A window, and the first one in the corpus that has its min-hash, in byte offsets.

    The window's runs start from ``start`` up to, but not at, ``until``, and the last ends at
    ``end``.
    """

    start: int
    until: int
    end: int
    source_id: int
    source_version: int
    source_start: int
    source_end: int


def find_wide_subtrees(
    hashes: np.ndarray, bounds: np.ndarray, run: int
) -> list[np.ndarray]:
    """``(low, root, high)`` of the Cartesian subtrees that span a run, in the order of their roots.

    ``bounds`` cuts ``hashes`` into texts, whose trees are built together, a level at a time. Equal
    hashes are ordered by their spread place, which keeps the tree of a repetitive text shallow.
    """
    places = np.arange(len(hashes) + 1, dtype=np.uint32) * np.uint32(_HASH_MULTIPLIER)
    keys = np.append(hashes, np.uint64(0)) & ~_LOW_32_MASK | places
    spans = np.column_stack([bounds[:-1], bounds[1:]])
    levels = [np.empty((0, 3), np.int64)]
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= run]):
        # Listed backwards, the stretches between spans are empty and cost nothing.
        least = np.minimum.reduceat(keys, np.append(spans[::-1], len(hashes)))[:-1:2][
            ::-1
        ]
        roots = least.astype(np.uint32) * np.uint32(pow(_HASH_MULTIPLIER, -1, 2**32))
        levels.append(np.column_stack([spans[:, 0], roots, spans[:, 1]]))
        spans = np.column_stack([spans[:, 0], roots, roots + 1, spans[:, 1]]).reshape(
            -1, 2
        )
    nodes = np.concatenate(levels)
    return list(nodes[np.argsort(nodes[:, 1])].T)


def build_compact_windows(
    texts: list[bytes], search: PassageSearchConfig
) -> tuple[list[np.ndarray], np.ndarray]:
    """The columns ``(key, start, until, end)`` of all windows, and where each text's begin."""
    shingles = [shingle_hashes(text, search.shingle_size) for text in texts]
    bounds = lengths_to_offsets([len(hashes) for hashes in shingles])
    shingles = np.concatenate(shingles)
    words = [word_bounds(text) for text in texts]
    first_words = lengths_to_offsets([len(starts) for starts, _ in words])
    word_starts, word_ends = map(np.concatenate, zip(*words))

    found = []
    for seed in range(1, search.n_hashes + 1):
        hashes = splitmix64(shingles, seed)
        low, root, high = find_wide_subtrees(hashes, bounds, search.run)
        text = np.searchsorted(bounds, root, side="right") - 1
        to_word = first_words[text] - bounds[text]
        first = np.maximum(low, root - search.run + 1) + to_word
        last = np.minimum(root, high - search.run) + to_word
        offsets = (
            word_starts[first],
            word_starts[last] + 1,
            word_ends[last + search.min_words - 1],
        )
        found.append((text, hashes[root].view(np.int64), *offsets))
    text, *columns = map(np.concatenate, zip(*found))
    by_text = np.argsort(text, kind="stable")
    per_text = np.bincount(text, minlength=len(texts))
    return [column[by_text] for column in columns], lengths_to_offsets(per_text)


def find_overlap_bounds(windows: list[Collision], needed: int) -> list[int]:
    """The edges, in turn opening and closing, of the stretches that ``needed`` windows contain.

    Windows of one hash function never overlap, so this counts the functions that agree.
    """
    events = sorted([(w.start, 1) for w in windows] + [(w.until, -1) for w in windows])
    depth, edges = 0, []
    for offset, step in events:
        if max(depth, depth + step) == needed:
            edges.append(offset)
        depth += step
    return edges


def find_candidate_passages(
    collisions: Iterable[Collision], needed: int
) -> Iterator[tuple]:
    """Chains of overlapping windows with one source, on some run of which enough hashes agree.

    Each is ``(start, end, source_id, source_version, source_start, source_end)``.
    """
    chains, reach = defaultdict(list), {}
    for window in sorted(collisions):
        source = window.source_id, window.source_version
        if window.start >= reach.get(source, 0):
            chains[source].append([])
        chains[source][-1].append(window)
        reach[source] = max(reach.get(source, 0), window.end)
    for source, source_chains in chains.items():
        for chain in source_chains:
            if len(chain) >= needed and find_overlap_bounds(chain, needed):
                _, _, ends, _, _, source_starts, source_ends = zip(*chain)
                yield chain[0].start, max(ends), *source, min(source_starts), max(
                    source_ends
                )


class Excerpt:
    """A stretch of whole words that starts ``offset`` bytes into its document."""

    def __init__(self, text: bytes, offset: int, search: PassageSearchConfig) -> None:
        self.shingles = shingle_hashes(text, search.shingle_size)
        self.starts, ends = (bound + offset for bound in word_bounds(text))
        self.ends = ends[search.shingle_size - 1 :]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.shingles)])
        self.run_hashes = sums[search.run :] - sums[: -search.run]


def first_occurrence_indices(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Where each value first occurs in ``among``, which is not empty; -1 where it does not."""
    order = np.argsort(among, kind="stable")
    places = order[np.searchsorted(among[order[:-1]], values)]
    return np.where(among[places] == values, places, -1)


def find_similar_spans(
    shingles: np.ndarray, source: np.ndarray, search: PassageSearchConfig
) -> Iterator[tuple[int, int, float]]:
    """``(first, last, similarity)`` of stretches of ``shingles`` that are passages of ``source``.

    A stretch begins and ends with a shared shingle. One that is not similar enough, or skips half a
    run, is split where the two texts part most, and its parts are tried in turn.
    """
    places = first_occurrence_indices(shingles, source)
    pending = [np.flatnonzero(places >= 0)]
    while pending:
        hits = pending.pop()
        if not len(hits) or hits[-1] - hits[0] + 1 < search.run:
            continue
        gaps = np.diff(hits)
        if gaps.max(initial=0) <= search.widest_step:
            low = min(places[hits].min(), len(source) - search.run)
            theirs = set(
                source[low : max(places[hits].max() + 1, low + search.run)].tolist()
            )
            ours = set(shingles[hits[0] : hits[-1] + 1].tolist())
            shared = len(ours & theirs)
            if (
                similarity := shared / (len(ours) + len(theirs) - shared)
            ) >= search.threshold:
                yield hits[0], hits[-1], similarity
                continue
            gaps = np.maximum(gaps, np.abs(np.diff(places[hits])))
        widest = np.flatnonzero(gaps == gaps.max())
        pending += np.split(hits, [widest[len(widest) // 2] + 1])
