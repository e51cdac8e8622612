"""SentencePiece encoding with n-best segmentations, and decoding of ids back to text."""

from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wordtide.llm.expressions import null_to_empty
from wordtide.llm.frames import unpack_row, pack_row
from wordtide.llm.piece_lattice import Lattice, Vocabulary
from wordtide.llm.shingles import to_list_array, lengths_to_offsets, iter_text_batches
from wordtide.llm.tokenizer_files import TokenizerFile

_IDS_TYPE = pa.list_(pa.int32())
_EDIT_TYPE = pa.struct({"at": pa.int32(), "n_replaced": pa.int32(), "ids": _IDS_TYPE})
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODING_TYPE = pa.struct(
    {
        "ids": _IDS_TYPE,
        "score": pa.float64(),
        "alternatives": _ALTERNATIVES_TYPE,
        "round_trip": pa.bool_(),
    }
)
# Maximum number of rows decoded per batch.
_DECODE_BATCH_ROWS = 256


def _split_words(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return dictionary-encoded words, including leading spaces, and each text's word offset."""
    data = b"".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    return words.dictionary_encode(), np.searchsorted(word_offsets, text_offsets)


def _lowest_margin_indices(margins: np.ndarray, n: int) -> np.ndarray:
    """Return the sorted indices of up to ``n`` words with the smallest finite score margins."""
    indices = np.argsort(margins, kind="stable")[:n]
    return np.sort(indices[np.isfinite(margins[indices])])


def _alternative_segmentations(
    lattice: Lattice,
    incoming_edges: dict,
    word_ids: np.ndarray,
    offsets: np.ndarray,
    best_score: float,
) -> Iterator[dict]:
    """Yield segmentations of a text that differ from the best one only in the given words.

    ``offsets`` gives each word's start position in the text's best sequence of piece ids.
    """
    if not len(word_ids):
        return
    best_paths = [
        lattice.paths[word_id].values.to_numpy().tolist() for word_id in word_ids
    ]
    other_words_score = best_score - lattice.scores[word_ids].sum()
    for score, path in lattice.search(word_ids, incoming_edges):
        edits = [
            {"at": offset, "n_replaced": len(old_ids), "ids": new_ids}
            for offset, old_ids, new_ids in zip(offsets.tolist(), best_paths, path)
            if new_ids != old_ids
        ]
        if edits:
            yield {"score": other_words_score + score, "edits": edits}


def _decode(id_lists: pa.ListArray, vocabulary: Vocabulary) -> list[bytes]:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < len(vocabulary.surfaces)), ids, vocabulary.unknown_id
    )
    pieces = to_list_array(
        vocabulary.surfaces.take(ids),
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
    )
    texts = pc.binary_join(pieces, pa.scalar(b"", pa.large_binary())).to_pylist()
    return [text.removeprefix(vocabulary.prefix) for text in texts]


def _encode(texts: list[bytes], vocabulary: Vocabulary, n_best: int) -> pa.StructArray:
    """Encode a batch of texts with up to ``n_best`` segmentations each.

    Pieces never span words, so a text's lattice is the concatenation of its word lattices, and each
    distinct word is segmented once. The n-best paths can differ from the best path only in the
    n - 1 words with the smallest score margins, so the search is restricted to those words.
    """
    words, text_offsets = _split_words(
        [text and vocabulary.prefix + text for text in texts]
    )
    lattice = Lattice(words.dictionary, vocabulary)
    word_ids = words.indices.to_numpy()
    paths = lattice.paths.take(word_ids)
    path_offsets = paths.offsets.to_numpy()
    ids = to_list_array(paths.values, path_offsets[text_offsets])
    scores = np.diff(
        np.concatenate([[0], np.cumsum(lattice.scores[word_ids])])[text_offsets]
    )

    margins = lattice.regrets[word_ids]
    candidates = [
        lo + _lowest_margin_indices(margins[lo:hi], n_best - 1)
        for lo, hi in pairwise(text_offsets)
    ]
    incoming_edges = lattice.incoming(word_ids[np.concatenate(candidates)])
    searches = (
        _alternative_segmentations(
            lattice, incoming_edges, word_ids[idx], path_offsets[idx] - start, score
        )
        for idx, start, score in zip(candidates, path_offsets[text_offsets], scores)
    )
    alternatives = [list(islice(search, n_best - 1)) for search in searches]
    round_trips = [
        decoded == text for decoded, text in zip(_decode(ids, vocabulary), texts)
    ]
    columns = [ids, scores, pa.array(alternatives, _ALTERNATIVES_TYPE), round_trips]
    return pa.StructArray.from_arrays(columns, _ENCODING_TYPE.names)


def encode_pieces(
    docs: DataFrame, tokenizer: TokenizerFile, n_best: int = 4, text_col: str = "text"
) -> DataFrame:
    """Add the best segmentation's ``ids`` and ``score``, its ``alternatives``, and ``round_trip``.

    ``alternatives`` holds up to ``n_best - 1`` further segmentations of the whole text, best first.
    Each has a score and a list of ``edits`` relative to ``ids``; see ``explode_segmentations``.
    ``round_trip`` is true if decoding ``ids`` reproduces the text. Texts are not normalised, so
    encoding is lossless. For a BPE model the best path is a valid encoding, but may differ from
    the result of applying the merges in order.

    Texts are never truncated. A null or empty text has no ids, score 0 and no alternatives. Ties
    are broken in favour of the segmentation whose last differing piece is longer. Rows are encoded
    independently without a shuffle, so duplicate rows and null ids need no special handling. Other
    columns are preserved unless an output column has the same name. Empty input gives empty output.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive")
    vocabulary = Vocabulary(tokenizer)

    @F.arrow_udf(from_arrow_type(_ENCODING_TYPE))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_batches(batches):
            yield _encode(texts, vocabulary, n_best)

    encoded_df = docs.select(
        pack_row(), encode(null_to_empty(text_col).cast("binary")).alias("encoding")
    )
    return unpack_row(
        encoded_df, {name: F.col("encoding")[name] for name in _ENCODING_TYPE.names}
    )


def explode_segmentations(encoded_df: DataFrame) -> DataFrame:
    """Explode ``encode_pieces`` output into one row per 1-based ``rank``, with its full ``ids``."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["at"] + edit["n_replaced"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["at"]), edit["ids"], suffix)

    best_path = F.struct(
        "score", F.array().cast(from_arrow_type(pa.list_(_EDIT_TYPE))).alias("edits")
    )
    paths_df = encoded_df.select(
        pack_row(), "ids", F.array_prepend("alternatives", best_path).alias("all")
    )
    paths_df = paths_df.select("row", "ids", F.posexplode("all").alias("place", "path"))
    output_cols = {
        "rank": F.col("place") + 1,
        "score": F.col("path.score"),
        "ids": F.aggregate(F.reverse("path.edits"), "ids", apply_edit),
    }
    return unpack_row(paths_df, output_cols).drop("alternatives", "round_trip")


def decode_pieces(ids: Column | str, tokenizer: TokenizerFile) -> Column:
    """Decode an array column of piece ids to text.

    A null or empty array decodes to an empty string. Control pieces are omitted, null or
    out-of-range ids map to the unknown piece, and invalid UTF-8 is replaced with U+FFFD.
    """
    vocabulary = Vocabulary(tokenizer)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                texts = _decode(batch.slice(start, _DECODE_BATCH_ROWS), vocabulary)
                yield pa.array([text.decode(errors="replace") for text in texts])

    return decode(ids)
