"""Subword segmentation lattices for short text spans, with best-path and n-best decoding.

A forward Viterbi pass computes the best score from the start to every position. This is exactly the remaining score
available to a backward search from the end, so using it as the A* heuristic yields complete paths in score order
(Nagata, 1994; Kudo, 2018).
"""

import heapq
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa

from tallygraph.llm.batches import to_list_array, lengths_to_offsets
from tallygraph.llm.words import to_code_points, sum_runs

_NUM_CODE_POINTS = 0x110000
# Edges are labelled with piece ids. These two sentinels index the extra entries at the end of the score array.
_UNKNOWN, _NO_EDGE = -2, -1
_UNKNOWN_PENALTY = 10.0


class PieceTrie:
    """A trie of vocabulary pieces that supports vectorized traversal from many positions at once.

    ``ids`` maps the text of each piece to its index in ``scores``. An out-of-vocabulary character falls back to the
    256 ``byte_ids``, or to ``unknown_id`` if there are none, and scores lower than any piece.
    """

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: np.ndarray,
        byte_ids: list[int],
        unknown_id: int,
    ):
        prefixes = sorted(
            {piece[:end] for piece in ids for end in range(1, len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(["", *prefixes])}
        self.steps = pd.Index(
            [
                nodes[prefix[:-1]] * _NUM_CODE_POINTS + ord(prefix[-1])
                for prefix in prefixes
            ]
        )
        self.ids = np.array(
            [ids.get(prefix, _NO_EDGE) for prefix in prefixes], np.int32
        )
        self.scores = np.append(scores, [scores.min() - _UNKNOWN_PENALTY, -np.inf])
        self.longest = max(map(len, ids))
        self._byte_ids = byte_ids
        self._unknown_id = unknown_id

    def spell(self, code_point: int) -> list[int]:
        """Return the fallback ids for an out-of-vocabulary character."""
        return (
            [self._byte_ids[byte] for byte in chr(code_point).encode()]
            if self._byte_ids
            else [self._unknown_id]
        )


class Lattice:
    """The concatenated lattices of a batch of non-empty spans. A span has a node before and after each character.

    ``scores`` holds the score of each span's best path, and ``gaps`` its margin over the second-best path.
    """

    def __init__(self, pieces: PieceTrie, spans: pa.StringArray):
        code_points, lengths = to_code_points(spans)
        self._pieces = pieces
        self._starts = lengths_to_offsets(lengths + 1)[:-1]
        self._ends = self._starts + lengths
        # The code point after each node. The last node of a span gets a sentinel that no piece contains.
        self._points = np.insert(
            code_points.astype(np.int64), np.cumsum(lengths), 0xD800
        )
        self._edges = self._find_edges()
        self._best, self._step, gaps = self._viterbi(lengths)
        self.scores, self.gaps = self._best[self._ends], gaps[self._ends]

    def best_paths(self) -> pa.ListArray:
        """Return the piece ids on the best path of each span."""
        on_path = np.zeros(len(self._points), bool)
        nodes = self._ends
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - self._step[nodes]
            nodes = nodes[self._step[nodes] > 0]
        nodes = np.flatnonzero(on_path)
        ids = self._edges[nodes, self._step[nodes] - 1]
        id_counts = np.ones(len(nodes), np.int64)
        is_unknown = ids == _UNKNOWN
        fallbacks = [
            self._pieces.spell(code_point)
            for code_point in self._points[nodes[is_unknown] - 1].tolist()
        ]
        id_counts[is_unknown] = [len(fallback_ids) for fallback_ids in fallbacks]
        ids = np.repeat(ids, id_counts)
        ids[ids == _UNKNOWN] = [
            piece_id for fallback_ids in fallbacks for piece_id in fallback_ids
        ]
        return to_list_array(
            ids, sum_runs(id_counts, sum_runs(on_path, self._ends - self._starts + 1))
        )

    def paths(self, span_index: int) -> Iterator[tuple[float, tuple[int, ...]]]:
        """Yield the score and piece ids of every path through one span, best first, using backward A* search."""
        start = int(self._starts[span_index])
        end = int(self._ends[span_index])
        # Entries are (negated estimate, node, score so far, tie-breaker, linked list of the pieces after the node).
        heap: list[tuple] = [(0.0, end, 0.0, 0, None)]
        n_entries = 0
        while heap:
            _, node, score, _, suffix = heapq.heappop(heap)
            if node == start:
                yield score, tuple(_flatten_linked_list(suffix))
                continue
            for length, piece_id in enumerate(self._edges[node].tolist(), 1):
                if piece_id != _NO_EDGE:
                    ids = (
                        self._pieces.spell(self._points[node - 1])
                        if piece_id == _UNKNOWN
                        else (piece_id,)
                    )
                    new_score = score + self._pieces.scores.item(piece_id)
                    n_entries = n_entries + 1
                    estimate = new_score + self._best.item(node - length)
                    heapq.heappush(
                        heap,
                        (-estimate, node - length, new_score, n_entries, (ids, suffix)),
                    )

    def _find_edges(self) -> np.ndarray:
        """Build the edge table, where ``[node, n - 1]`` is the id of the ``n``-character piece ending at ``node``."""
        edges = np.full((len(self._points), self._pieces.longest), _NO_EDGE, np.int32)
        edges[:, 0] = _UNKNOWN
        nodes = np.arange(len(self._points))
        states = np.zeros(len(self._points), np.int64)
        for depth in range(self._pieces.longest):
            matches = self._pieces.steps.get_indexer(
                states * _NUM_CODE_POINTS + self._points[nodes]
            )
            nodes = nodes[matches >= 0] + 1
            matches = matches[matches >= 0]
            ids = self._pieces.ids[matches]
            states = matches + 1
            edges[nodes[ids >= 0], depth] = ids[ids >= 0]
        return edges

    def _viterbi(
        self, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return, for each node, the best path's score, last piece length and margin over the second-best path."""
        best_scores = np.zeros(len(self._points))
        best_lengths = np.zeros(len(self._points), np.int64)
        gaps = np.full(len(self._points), np.inf)
        order = np.argsort(lengths)
        starts = self._starts[order]
        lengths = lengths[order]
        for position in range(1, lengths.max(initial=0) + 1):
            nodes = starts[np.searchsorted(lengths, position) :] + position
            piece_lengths = np.arange(1, min(position, self._pieces.longest) + 1)
            scores = (
                best_scores[nodes[:, None] - piece_lengths]
                + self._pieces.scores[self._edges[nodes, : len(piece_lengths)]]
            )
            best_idx = np.arange(len(nodes)), scores.argmax(axis=1)
            best_scores[nodes], best_lengths[nodes] = (
                scores[best_idx],
                piece_lengths[best_idx[1]],
            )
            scores[best_idx] = -np.inf
            gaps[nodes] = np.minimum(
                gaps[nodes - best_lengths[nodes]],
                best_scores[nodes] - scores.max(axis=1),
            )
        return best_scores, best_lengths, gaps


def _flatten_linked_list(node: tuple | None) -> Iterator[int]:
    while node:
        ids, node = node
        yield from ids
