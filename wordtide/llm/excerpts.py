"""The check of a passage for many pairs of excerpts at once, for use inside tasks.

Each excerpt is hashed once, however many pairs it is in. Shingles are numbered through all
excerpts, and a range of them goes from ``low`` up to, but not to, ``high``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from wordtide.llm.compact_windows import PassageSearchConfig, find_similar_spans
from wordtide.llm.shingles import (
    lengths_to_offsets,
    splitmix64,
    shingle_word_hashes,
    word_bounds,
)

# How many shingles a task looks up in their sources at once.
BATCH_SHINGLES = 1 << 19

# Shingles of a pair's own excerpt, with their similarity or else the number that the source has.
SPAN_DTYPE = np.dtype([("pair", "i8"), ("low", "i8"), ("high", "i8"), ("score", "f8")])
# Not -1, which place 0 would seem to follow.
_NO_POSITION = -2


def concat_ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after another."""
    offsets = lengths_to_offsets(high - low)
    return np.repeat(low - offsets[:-1], high - low) + np.arange(offsets[-1])


def batch_slices(sizes: np.ndarray, total: int) -> Iterator[slice]:
    """Cut items into slices whose ``sizes`` add up to about ``total``."""
    cuts = np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // total, prepend=-1))
    return (slice(*ends) for ends in pairwise([*cuts.tolist(), len(sizes)]))


def _to_span_array(*columns: np.ndarray) -> np.ndarray:
    return np.asarray(np.rec.fromarrays(columns, SPAN_DTYPE)).view(SPAN_DTYPE)


def _dictionary_encode_words(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """A number for each word of a text, which equal words share."""
    letters = pa.py_buffer(text.lower().translate(None, b" \t\n\v\f\r"))
    buffers = [None, pa.py_buffer(lengths_to_offsets(ends - starts)), letters]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return words.dictionary_encode().indices.to_numpy().astype(np.uint64)


class ExcerptBatch:
    """Rows of a ``passage`` of a run or more, its ``start`` and the spans ``removed`` so far."""

    def __init__(self, rows: pa.StructArray, search: PassageSearchConfig) -> None:
        texts = rows.field("passage").to_pylist()
        extra = search.shingle_size - 1
        joined = b" ".join(texts)
        offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        starts, ends = word_bounds(joined)
        words = np.searchsorted(starts, offsets)
        at = concat_ranges(words[:-1], words[1:] - extra)
        self.search = search
        self.sizes = np.diff(words) - extra
        self.bounds = lengths_to_offsets(self.sizes)
        row = np.repeat(np.arange(len(texts)), self.sizes)
        shift = (rows.field("start").to_numpy() - offsets[:-1])[row]
        self.starts = starts[at] + shift
        self.ends = ends[at + extra] + shift

        hashes = shingle_word_hashes(
            splitmix64(_dictionary_encode_words(joined, starts, ends), 1),
            search.shingle_size,
        )
        self._codes = (
            pa.array(hashes[at]).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        self._by_code = np.sort(self._codes << 32 | np.arange(len(at)))
        order = self._by_code & (2**32 - 1)
        again = np.flatnonzero(
            (np.diff(self._by_code >> 32) == 0) & (np.diff(row[order]) == 0)
        )
        self._previous = np.full(len(at), _NO_POSITION)
        self._previous[order[again + 1]] = order[again]
        self._repeats = np.flatnonzero(self._previous >= 0)
        # Only the first place of a shingle is looked up, so later ones get a spare code.
        self._first_codes = np.where(self._previous < 0, self._codes, len(at))

        removed = rows.field("removed")
        spans = removed.flatten()
        owners = removed.value_parent_indices()
        opens, closes = (
            np.sort(
                np.append(owners.to_numpy() << 32 | spans.field(edge).to_numpy(), -1)
            )
            for edge in ("start", "end")
        )
        # The end of the last removed span that starts no later than each shingle.
        before = np.searchsorted(opens, row << 32 | self.starts, side="right") - 1
        self.gone_until = closes[before] - (row << 32)

    def shared_with_any(
        self, own: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """The chains of each ``own`` excerpt if those from ``low`` to ``high`` were one source."""
        at = concat_ranges(self.bounds[own], self.bounds[own + 1])
        pair = np.repeat(np.arange(len(own)), self.sizes[own])
        codes = self._codes[at] << 32
        first = np.searchsorted(self._by_code, codes | self.bounds[low][pair])
        held = self._by_code.take(first, mode="clip") < (
            codes | self.bounds[high][pair]
        )
        held &= first < len(self._by_code)
        return self._chains(pair[held], at[held], at[held] + 1)[0]

    def chains(self, own: np.ndarray, source: np.ndarray) -> np.ndarray:
        """The chains that ``compare`` gives, without its search for passages."""
        return self._chains(*self._pieces(own, self._places(own, source))[:3])[0]

    def compare(
        self, own: np.ndarray, source: np.ndarray, n_kept: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """The chains and the ``similar_stretches`` of pairs, which are best ordered by ``source``.

        A chain is a longest stretch that never skips half a run. It is made of pieces, in which
        shingles follow one another in both excerpts. Given ``n_kept``, the number of kept shingles
        before each place, only passages that have one of them are returned.
        """
        places = self._places(own, source)
        pair, low, high, their_low, shift = self._pieces(own, places)
        their_high = their_low + high - low
        steps = np.maximum(
            low[1:] - high[:-1] + 1, np.abs(their_low[1:] - their_high[:-1] + 1)
        )
        chains, cuts = self._chains(pair, low, high)

        run = self.search.run
        n_held = lengths_to_offsets(high - low)
        found, a, b = [chains[:0]], cuts[:-1], cuts[1:]
        while (long := high[b - 1] - low[a] >= run).any():
            if n_kept is not None:
                long &= n_kept[high[b - 1]] > n_kept[low[a]]
            a, b = a[long], b[long]
            pieces = concat_ranges(a, b)
            heads = lengths_to_offsets(b - a)[:-1]
            latest = self.bounds[source[pair[a]] + 1] - run
            start = np.minimum(np.minimum.reduceat(their_low[pieces], heads), latest)
            end = np.maximum(
                np.maximum.reduceat(their_high[pieces], heads), start + run
            )
            ours, at = self._repeats_in(low[a], high[b - 1])
            twice = np.bincount(
                np.append(ours, self._repeats_in(start, end)[0]), minlength=len(a)
            )
            held_twice = np.bincount(
                ours[places[at - shift[a][ours]] >= 0], minlength=len(a)
            )
            shared = n_held[b] - n_held[a] - held_twice
            similarity = shared / (high[b - 1] - low[a] + end - start - twice - shared)
            close = similarity >= self.search.threshold
            found.append(
                _to_span_array(pair[a], low[a], high[b - 1], similarity)[close]
            )

            a, b = a[~close], b[~close]
            joints = concat_ranges(a, b - 1)
            heads = lengths_to_offsets(b - a - 1)
            widest = np.maximum.reduceat(steps[joints], heads[:-1])
            ties = np.flatnonzero(steps[joints] == np.repeat(widest, b - a - 1))
            heads = np.searchsorted(ties, heads)
            middle = joints[ties[(heads[:-1] + heads[1:]) // 2]] + 1
            parted = widest > 1
            # A repetitive stretch may not part from its source anywhere, and is then cut in half.
            halved = ~parted & (high[b - 1] - low[a] + 1 >= 2 * run)
            for i, j in zip(a[halved], b[halved]):
                found.append(
                    self._singly(pair[i], low[i], high[j - 1], source[pair[i]])
                )
            a = np.append(a[parted], middle[parted])
            b = np.append(middle[parted], b[parted])
        return chains, np.concatenate(found)

    def _places(self, own: np.ndarray, source: np.ndarray) -> np.ndarray:
        """Pair after pair, where the source first has each of the own shingles."""
        codes = self._codes[concat_ranges(self.bounds[own], self.bounds[own + 1])]
        numbers = np.arange(len(self._codes) + 1, dtype=np.int32)
        table = np.full_like(numbers, _NO_POSITION)
        places = np.empty(len(codes), np.int32)
        heads = np.flatnonzero(np.diff(source, prepend=-1, append=-1))
        ranges = self.bounds[source[heads[:-1], None] + [0, 1]].tolist()
        cuts = lengths_to_offsets(self.sizes[own])[heads].tolist()
        for (low, high), (a, b) in zip(ranges, pairwise(cuts)):
            theirs = self._first_codes[low:high]
            table[theirs] = numbers[low:high]
            places[a:b] = table[codes[a:b]]
            table[theirs] = _NO_POSITION
        return places

    def _pieces(self, own: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each piece's pair, range, start in the source, and shift from ``places`` to its range."""
        offsets = lengths_to_offsets(self.sizes[own])
        held = places >= 0
        edges = np.ones(len(places) + 1, bool)
        edges[1:-1] = np.diff(places) != 1
        edges[offsets] = True
        first = np.flatnonzero(held & edges[:-1])
        last = np.flatnonzero(held & edges[1:])
        pair = np.repeat(np.arange(len(own)), np.diff(np.searchsorted(first, offsets)))
        shift = (self.bounds[own] - offsets[:-1])[pair]
        return pair, first + shift, last + shift + 1, places[first], shift

    def _chains(
        self, pair: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The chains that pieces form, and the places in the list of pieces between them."""
        apart = np.ones(len(pair) + 1, bool)
        apart[1:-1] = (pair[1:] != pair[:-1]) | (
            low[1:] - high[:-1] >= self.search.widest_step
        )
        cuts = np.flatnonzero(apart)
        n_held = np.diff(lengths_to_offsets(high - low)[cuts])
        return (
            _to_span_array(pair[cuts[:-1]], low[cuts[:-1]], high[cuts[1:] - 1], n_held),
            cuts,
        )

    def _repeats_in(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """``(range, place)`` of the shingles that their range has had before."""
        first, last = np.searchsorted(self._repeats, [low, high])
        owner = np.repeat(np.arange(len(low)), last - first)
        at = concat_ranges(first, last)
        again = self._previous[self._repeats[at]] >= low[owner]
        return owner[again], self._repeats[at[again]]

    def _singly(self, pair: int, low: int, high: int, source: int) -> np.ndarray:
        theirs = self._codes[self.bounds[source] : self.bounds[source + 1]]
        found = find_similar_spans(self._codes[low:high], theirs, self.search)
        return np.array(
            [(pair, low + a, low + b + 1, score) for a, b, score in found], SPAN_DTYPE
        )
