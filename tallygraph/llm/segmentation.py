"""N-best segmentation and decoding of text with a SentencePiece vocabulary.

Each text is split into words at boundaries that no piece can span, which decomposes its lattice into short,
independent lattices that are each solved once per batch. The n best segmentations of a text can differ from the best
one only in the n - 1 words with the smallest score gap between their best and second-best paths, so only those words
are searched further. Alternatives are stored as edits to the best segmentation, which keeps the output about the size
of a single encoding.
"""

import heapq
from functools import cache, partial
from itertools import islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallygraph.llm.batches import (
    Columns,
    add_computed_columns,
    to_binary_array,
    get_string_buffers,
    lengths_to_offsets,
    temp_column_name,
    sanitize_text,
)
from tallygraph.llm.lattice import Lattice, PieceTrie
from tallygraph.llm.words import Words, sum_runs

# SentencePiece's markers for a space within a piece and for an unknown character in decoded text.
_SPACE_MARK, _UNKNOWN_TEXT = "▁", " ⁇ "
# Scores are quantized to multiples of this value so that sums are exact and ties do not depend on summation order.
_SCORE_UNIT = 2.0**-20

_ENCODED_SCHEMA = """
    ids array<int>, score double,
    alternatives array<struct<score double, edits array<struct<start int, length int, ids array<int>>>>>
"""


class Segmenter:
    """Encoder and decoder for a SentencePiece model, which is loaded on the driver and sent to the executors.

    Text is not normalized, so encoding and decoding round-trip exactly if the vocabulary has byte fallback pieces. A
    segmentation's score is the sum of its pieces' log probabilities. BPE models store merge ranks instead; these are
    converted to log probabilities using Zipf's law, so the best path may differ from the standard BPE encoding.
    """

    def __init__(self, model_path: str):
        model = SentencePieceProcessor(model_file=model_path)
        piece_ids = range(model.get_piece_size())
        surfaces = [_piece_to_bytes(model, piece_id) for piece_id in piece_ids]
        regular_pieces = {
            surfaces[piece_id].decode(): piece_id
            for piece_id in piece_ids
            if surfaces[piece_id]
            and not (model.is_byte(piece_id) or model.is_unknown(piece_id))
        }
        byte_ids = sorted(filter(model.is_byte, piece_ids), key=surfaces.__getitem__)
        self.scores = _to_log_probabilities(
            np.array([model.get_score(piece_id) for piece_id in piece_ids])
        )
        self._pieces = PieceTrie(regular_pieces, self.scores, byte_ids, model.unk_id())
        self._surfaces = pa.array(surfaces, pa.binary())
        self._may_cut = _find_safe_split_pairs(list(regular_pieces))
        self._prefix = " " if model.normalize("a").startswith(_SPACE_MARK) else ""

    def encode(self, docs: DataFrame, n_best: int = 1, text: str = "text") -> DataFrame:
        """Add or replace ``ids`` and ``score`` for the best segmentation of each full text, plus ``alternatives``.

        ``alternatives`` holds up to ``n_best - 1`` further segmentations, best first. Each has a ``score`` and a list
        of ``edits``. An edit replaces ``length`` IDs of the best segmentation, beginning at ``start``, with its own
        ``ids``; use ``explode_segmentations`` to apply them. Tie-breaking depends only on the text.

        Null or empty text yields no IDs, a score of 0 and no alternatives. Rows are encoded independently, so duplicate
        rows and null document IDs are preserved, and empty input produces empty output.
        """
        return add_computed_columns(
            docs, sanitize_text(text), partial(self._encode, n_best), _ENCODED_SCHEMA
        )

    def decode(
        self, df: DataFrame, ids_col: str = "ids", text: str = "text"
    ) -> DataFrame:
        """Decode each array in ``ids_col`` and add or replace the ``text`` column with the result.

        Null arrays and control IDs decode to an empty string, null and out-of-range IDs to the unknown marker, and
        invalid byte sequences to U+FFFD.
        """
        id_lists = F.coalesce(F.col(ids_col), F.array()).cast("array<int>")
        bytes_col = temp_column_name()
        decoded = add_computed_columns(
            df,
            id_lists,
            lambda batch: {bytes_col: self._decode(batch)},
            f"{bytes_col} binary",
        )
        return decoded.withColumn(text, sanitize_text(bytes_col)).drop(bytes_col)

    def _encode(self, n_best: int, texts: pa.Array) -> Columns:
        prefixed = pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_join_element_wise(self._prefix, texts, ""),
        )
        words = Words.cut(prefixed, self._may_cut)
        lattice = Lattice(self._pieces, words.vocabulary)
        paths = lattice.best_paths()
        scores = words.total(lattice.scores)
        token_offsets = lengths_to_offsets(
            paths.value_lengths().to_numpy()[words.codes]
        )

        @cache
        def get_alternative_paths(
            word_code: int,
        ) -> list[tuple[float, tuple[int, ...]]]:
            best_ids = tuple(paths[word_code].values.to_numpy().tolist())
            other_paths = (
                path for path in lattice.paths(word_code) if path[1] != best_ids
            )
            return [
                (lattice.scores.item(word_code) - score, ids)
                for score, ids in islice(other_paths, n_best - 1)
            ]

        def get_candidate_edits(
            first_word: int, word_idx: int
        ) -> list[tuple[float, tuple]]:
            start, stop = (
                token_offsets[word_idx : word_idx + 2] - token_offsets[first_word]
            ).tolist()
            return [
                (cost, (start, stop - start, ids))
                for cost, ids in get_alternative_paths(words.codes.item(word_idx))
            ]

        gaps, alternatives = lattice.gaps[words.codes], []
        for score, (first_word, end_word) in zip(
            scores.tolist(), pairwise(lengths_to_offsets(words.counts).tolist())
        ):
            candidate_words = first_word + _n_smallest_indices(
                gaps[first_word:end_word], n_best - 1
            )
            combinations = _n_best_edit_combinations(
                [
                    get_candidate_edits(first_word, word_idx)
                    for word_idx in candidate_words
                ],
                n_best,
            )
            alternatives.append(
                [(score - cost, edits) for cost, edits in combinations[1:]]
            )
        return {
            "ids": words.concatenate(paths),
            "score": scores,
            "alternatives": alternatives,
        }

    def _decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        surfaces = self._surfaces.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._surfaces)))
        )
        data, offsets = get_string_buffers(surfaces.fill_null(_UNKNOWN_TEXT.encode()))
        texts = to_binary_array(
            data, sum_runs(np.diff(offsets), id_lists.value_lengths().to_numpy())
        )
        return pc.if_else(
            pc.starts_with(texts, " "),
            pc.binary_replace_slice(texts, 0, len(self._prefix), ""),
            texts,
        )


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Explode ``Segmenter.encode`` output to one row per segmentation, with a 1-based ``rank``, ``score`` and ``ids``."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    rank_col = temp_column_name()
    alternative = F.get("alternatives", F.col(rank_col) - 2)
    ranked = encoded.withColumn(
        rank_col, F.explode(F.sequence(F.lit(1), F.size("alternatives") + 1))
    )
    output_columns = {
        "rank": F.col(rank_col),
        "score": F.coalesce(alternative["score"], "score"),
        "ids": F.coalesce(
            F.aggregate(F.reverse(alternative["edits"]), "ids", apply_edit), "ids"
        ),
    }
    return ranked.withColumns(output_columns).drop(rank_col, "alternatives")


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    """Return the bytes that a piece decodes to. Byte pieces have the form ``<0x0A>``."""
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(piece[1:-1], 16)])
    if model.is_unknown(piece_id):
        return _UNKNOWN_TEXT.encode()
    return (
        b""
        if model.is_control(piece_id) or model.is_unused(piece_id)
        else piece.replace(_SPACE_MARK, " ").encode()
    )


def _to_log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Convert model scores to quantized log probabilities.

    If all scores are integers, they are merge ranks and are replaced by a Zipf distribution over the piece order.
    """
    if (scores == np.round(scores)).all():
        weights = 1 / np.arange(1, len(scores) + 1)
        scores = np.log(weights / weights.sum())
    return np.round(scores / _SCORE_UNIT) * _SCORE_UNIT


def _find_safe_split_pairs(pieces: list[str]) -> np.ndarray:
    """Return a mask of the byte pairs that straddle a UTF-8 character boundary and do not occur in any piece."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        can_split[pair] = False
    return can_split


def _n_smallest_indices(gaps: np.ndarray, n: int) -> np.ndarray:
    """Return the sorted indices of the ``n`` smallest finite gaps, breaking ties by lowest index."""
    threshold = np.partition(gaps, n)[n] if n < len(gaps) else np.inf
    candidates = np.flatnonzero((gaps <= threshold) & np.isfinite(gaps))
    return np.sort(candidates[np.argsort(gaps[candidates], kind="stable")[:n]])


def _n_best_edit_combinations(
    edits_per_word: list[list[tuple[float, tuple]]], n: int
) -> list[tuple[float, list[tuple]]]:
    """Return the ``n`` lowest-cost combinations of at most one edit per word, starting with the empty combination."""
    beam: list[tuple[float, list[tuple]]] = [(0.0, [])]
    for word_edits in edits_per_word:
        extended = [
            (cost + edit_cost, [*edits, edit])
            for edit_cost, edit in word_edits
            for cost, edits in beam
        ]
        beam = heapq.nsmallest(n, beam + extended, key=itemgetter(0))
    return beam
