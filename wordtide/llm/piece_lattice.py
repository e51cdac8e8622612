"""Subword segmentation lattice and n-best path search, for use on executors.

A forward Viterbi pass computes the best path score for every node. Those scores are an exact
heuristic for a backward A* search, which therefore yields complete paths in descending score order
without expanding unnecessary nodes (Soong and Huang, 1991).
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from wordtide.llm.shingles import to_list_array, lengths_to_offsets
from wordtide.llm.tokenizer_files import SPACE_MARK, TokenizerFile

# Sentinel byte that never occurs in UTF-8. Appended to each word so pieces cannot span words.
_WORD_END = 0xFF
# Score penalty for byte-fallback pieces, relative to the lowest-scoring normal piece.
_BYTE_PENALTY = 10.0
# Scores are quantised to this step so that sums and tie comparisons are exact.
_SCORE_STEP = 2.0**-20


class Vocabulary:
    """Piece bytes, scores and lookup trie for a SentencePiece model with byte fallback.

    Unigram scores are log-probabilities and are used directly. A BPE model only provides merge
    order, so piece probabilities are derived from rank using Zipf's law.
    """

    def __init__(self, tokenizer: TokenizerFile) -> None:
        model = tokenizer.processor()
        ids = range(model.get_piece_size())
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not model.is_byte(int(self.byte_ids[0])):
            raise ValueError(
                "The model needs byte fallback, or some texts could not be decoded"
            )
        self.unknown_id = model.unk_id()
        self.prefix = b" " if model.normalize("a").startswith(SPACE_MARK) else b""

        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        surfaces = [b""] * len(ids)
        surfaces[self.unknown_id] = model.decode([self.unknown_id]).encode()
        for byte, i in enumerate(self.byte_ids):
            surfaces[i] = bytes([byte])
        for i in normal_ids:
            surfaces[i] = model.id_to_piece(i).replace(SPACE_MARK, " ").encode()
            if b" " in surfaces[i].lstrip(b" "):
                raise ValueError("The model has pieces that span several words")
        self.surfaces = pa.array(surfaces, pa.large_binary())

        scores = np.array([model.get_score(i) for i in normal_ids])
        if (scores == np.rint(scores)).all():
            zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        self.scores = np.full(len(ids), scores.min() - _BYTE_PENALTY)
        self.scores[normal_ids] = scores
        self.scores = np.rint(self.scores / _SCORE_STEP) * _SCORE_STEP

        # Node 0 is the root. The transition ``256 * parent + byte`` at index n leads to node n + 1.
        transitions, piece_by_node = {}, {}
        for i in normal_ids:
            node = 0
            for byte in surfaces[i]:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            piece_by_node[node] = i
        self.branches = pd.Index(list(transitions))
        self.piece_at = np.array(
            [piece_by_node.get(n, -1) for n in range(len(transitions) + 1)], np.int32
        )

    def edges(self, data: np.ndarray) -> list[np.ndarray]:
        """Return the start offsets, end offsets and ids of all piece matches in ``data``.

        Characters without a single-character piece get byte-fallback edges.
        """
        matches = []
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.zeros(len(data), np.int64)
        for length in count(1):
            nodes = (
                self.branches.get_indexer(256 * nodes + data[starts + (length - 1)]) + 1
            )
            active = np.flatnonzero(nodes)
            starts, nodes = starts[active], nodes[active]
            pieces = self.piece_at[nodes]
            terminal = np.flatnonzero(pieces >= 0)
            matches.append(
                (starts[terminal], starts[terminal] + length, pieces[terminal])
            )
            if not len(starts):
                break

        char_indices = np.cumsum(data & 0xC0 != 0x80, dtype=np.int32)
        is_piece = np.zeros(len(data) + 1, bool)
        for starts, ends, _ in matches[:4]:
            start_chars = char_indices[starts]
            is_piece[start_chars[char_indices[ends] == start_chars + 1]] = True
        fallback_starts = np.flatnonzero(~is_piece[char_indices] & (data != _WORD_END))
        matches.append(
            (fallback_starts, fallback_starts + 1, self.byte_ids[data[fallback_starts]])
        )
        return [np.concatenate(column, dtype=np.int32) for column in zip(*matches)]


class Lattice:
    """Segmentation lattices for a batch of words. Nodes are byte offsets into a shared buffer.

    For each word, ``paths`` holds the piece ids of the best path, ``scores`` its score, and
    ``regrets`` the score margin between the best and second-best paths.
    """

    def __init__(self, words: pa.LargeBinaryArray, vocabulary: Vocabulary) -> None:
        lengths = pc.binary_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        word_bytes = np.frombuffer(words.buffers()[2] or b"", np.uint8, offsets[-1])
        data = np.insert(word_bytes, offsets[1:], _WORD_END)
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = self._first + lengths
        self._word_at = np.repeat(np.arange(len(words), dtype=np.int32), lengths + 1)

        edges = vocabulary.edges(data)
        node_depths = np.arange(len(data)) - self._first[self._word_at]
        edge_depths = node_depths.astype(np.min_scalar_type(lengths.max(initial=0)))[
            edges[1]
        ]
        depth_order = np.argsort(edge_depths, kind="stable")
        self._starts, self._ends, self._pieces = (
            column[depth_order] for column in edges
        )
        self._gains = vocabulary.scores[self._pieces]
        self._best = self._forward(lengths_to_offsets(np.bincount(edge_depths)))
        self.scores = self._best[self._last]
        self.paths, self.regrets = self._backtrack()

    def _forward(self, layer_offsets: np.ndarray) -> np.ndarray:
        """Compute the Viterbi score of every node, advancing all words by one byte per step."""
        best_scores = np.full(len(self._word_at), -np.inf)
        best_scores[self._first] = 0
        for lo, hi in pairwise(np.unique(layer_offsets).tolist()):
            candidate_scores = best_scores[self._starts[lo:hi]] + self._gains[lo:hi]
            np.maximum.at(best_scores, self._ends[lo:hi], candidate_scores)
        return best_scores

    def _backtrack(self) -> tuple[pa.ListArray, np.ndarray]:
        slack = self._best[self._ends] - self._best[self._starts] - self._gains
        tight_edges = np.flatnonzero(slack == 0)
        backpointers = np.full(len(self._best), -1)
        np.maximum.at(backpointers, self._ends[tight_edges], tight_edges)

        on_path = np.zeros(len(self._best), bool)
        nodes = self._last
        while len(nodes := nodes[backpointers[nodes] >= 0]):
            on_path[nodes] = True
            nodes = self._starts[backpointers[nodes]]
        lengths = np.bincount(self._word_at[on_path], minlength=len(self._first))
        paths = to_list_array(
            self._pieces[backpointers[on_path]], lengths_to_offsets(lengths)
        )

        # The second-best path merges into the best path through exactly one alternative edge.
        slack[backpointers[on_path]] = np.inf
        merge_edges = np.flatnonzero(on_path[self._ends])
        margins = np.full(len(self._first), np.inf)
        np.minimum.at(
            margins, self._word_at[self._ends[merge_edges]], slack[merge_edges]
        )
        return paths, margins

    def incoming(self, word_ids: np.ndarray) -> dict[int, list[tuple]]:
        """Map each node of the given words to its incoming edges.

        Each edge is ``(start node, piece id, edge score, Viterbi score of start node)``.
        """
        word_mask = np.zeros(len(self._first), bool)
        word_mask[word_ids] = True
        edge_ids = np.flatnonzero(word_mask[self._word_at][self._ends])
        starts = self._starts[edge_ids]
        columns = (
            starts,
            self._pieces[edge_ids],
            self._gains[edge_ids],
            self._best[starts],
        )
        edges = defaultdict(list)
        for end, edge in zip(
            self._ends[edge_ids].tolist(), zip(*(c.tolist() for c in columns))
        ):
            edges[end].append(edge)
        return dict(edges)

    def search(
        self, word_ids: np.ndarray, incoming_edges: dict[int, list[tuple]]
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield ``(score, piece ids per word)`` for each path through the words, best first."""
        end_nodes = self._last[word_ids].tolist()
        prefix_scores = [0.0, *accumulate(self.scores[word_ids].tolist())]
        counter = count()
        # Break ties in favour of the path closest to the start, to avoid expanding all tied paths.
        heap = [
            (
                -prefix_scores[-1],
                len(end_nodes) - 1,
                end_nodes[-1],
                next(counter),
                0.0,
                None,
            )
        ]
        while heap:
            _, word_idx, node, _, score, tail = heapq.heappop(heap)
            if node not in incoming_edges and word_idx == 0:
                pieces = [[] for _ in end_nodes]
                while tail:
                    word_idx, piece, tail = tail
                    pieces[word_idx].append(piece)
                yield score, pieces
                continue
            if node not in incoming_edges:
                word_idx, node = word_idx - 1, end_nodes[word_idx - 1]
            for start, piece, edge_score, forward_score in incoming_edges[node]:
                estimate = prefix_scores[word_idx] + forward_score + edge_score + score
                path = (word_idx, piece, tail)
                heapq.heappush(
                    heap,
                    (
                        -estimate,
                        word_idx,
                        start,
                        next(counter),
                        edge_score + score,
                        path,
                    ),
                )
