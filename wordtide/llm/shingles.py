"""Word and shingle hashing, plus Arrow helpers, for use on executors.

Texts are UTF-8 bytes. Words are split on ASCII whitespace, and only ``A-Z`` are lower-cased.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash

# Target size of each batch of text processed by a task.
BATCH_BYTES = 2 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply SplitMix64, a seeded pseudorandom permutation of unsigned 64-bit integers."""
    values = values + np.uint64(seed * _GOLDEN_GAMMA % 2**64)
    values = (values ^ (values >> 30)) * np.uint64(_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MULTIPLIERS[1])
    return values ^ (values >> 31)


def shingle_hashes(text: bytes, shingle_size: int) -> np.ndarray:
    """Hash each shingle of ``shingle_size`` words, in order. A shorter text forms one shingle."""
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    return shingle_word_hashes(word_hashes, shingle_size)


def shingle_word_hashes(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Compute ``shingle_hashes`` from precomputed word hashes."""
    shingles = word_hashes
    for offset in range(1, min(shingle_size, len(word_hashes))):
        shingles = shingles[:-1] * np.uint64(_GOLDEN_GAMMA) + word_hashes[offset:]
    return splitmix64(shingles)


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) byte offsets of each word."""
    codes = np.frombuffer(b" " + text + b" ", np.uint8)
    is_whitespace = (codes == 32) | ((codes >= 9) & (codes <= 13))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]).astype(
        np.int32
    )
    return boundaries[::2], boundaries[1::2]


def iter_text_batches(arrays: Iterable[pa.Array]) -> Iterator[list[bytes]]:
    """Yield batches of about ``BATCH_BYTES``. Texts must be non-null and are never split."""
    for array in arrays:
        batch, n_bytes = [], 0
        for text in array:
            batch.append(text.as_py())
            n_bytes += len(batch[-1])
            if n_bytes >= BATCH_BYTES:
                yield batch
                batch, n_bytes = [], 0
        if batch:
            yield batch


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending at the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
