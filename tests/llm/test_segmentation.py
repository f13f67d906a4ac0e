"""Test n-best segmentation against brute force, and decoding against the input text and the SentencePiece decoder."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallygraph.llm import queries, recipe
from tallygraph.llm.lattice import Lattice, PieceTrie
from tallygraph.llm.segmentation import Segmenter, explode_segmentations
from tallygraph.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import documents, edge_case_rows
from tests.support import assert_same_rows, create_dataframe, query, collect_sorted_rows


@pytest.fixture(scope="module")
def segmenter():
    return Segmenter(resolve_tokenizer_path(recipe.SENTENCEPIECE_FILENAME))


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(recipe.SENTENCEPIECE_FILENAME)
    )


def enumerate_segmentations(text, vocab):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if text[:end] in vocab:
            yield from (
                (vocab[text[:end]], *rest)
                for rest in enumerate_segmentations(text[end:], vocab)
            )


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=1, max_size=7), min_size=1, max_size=3),
    st.randoms(),
)
def test_lattice_yields_all_paths_in_score_order(spans, rng):
    vocab = {
        piece: index
        for index, piece in enumerate(["a", "b", "ab", "ba", "aa", "aba", "bbab"])
    }
    scores = np.array([-float(rng.randint(1, 4)) for _ in vocab])
    lattice = Lattice(PieceTrie(vocab, scores, [], 99), pa.array(spans))
    for index, span in enumerate(spans):
        expected = sorted(
            (
                (scores[list(path)].sum(), path)
                for path in enumerate_segmentations(span, vocab)
            ),
            reverse=True,
        )
        actual = list(lattice.paths(index))
        assert sorted(actual, reverse=True) == expected and [
            score for score, _ in actual
        ] == [s for s, _ in expected]
        assert (
            scores[lattice.best_paths()[index].as_py()].sum()
            == lattice.scores[index]
            == expected[0][0]
        )
        assert lattice.gaps[index] == (
            expected[0][0] - expected[1][0] if expected[1:] else np.inf
        )


def test_out_of_vocabulary_character_maps_to_unk_without_byte_fallback():
    lattice = Lattice(PieceTrie({"a": 0}, np.array([-1.0]), [], 99), pa.array(["a梦a"]))
    assert lattice.best_paths().to_pylist() == [[0, 99, 0]]


def test_n_best_segmentations_match_brute_force(spark, segmenter, processor):
    texts = ["the cat sat", "a", "to to to", "unhappy, ok"]
    vocab = {
        processor.id_to_piece(piece_id): piece_id
        for piece_id in range(processor.get_piece_size())
    }
    encoded = segmenter.encode(documents(spark, list(enumerate(texts))), 6)
    actual = collect_sorted_rows(
        explode_segmentations(encoded).select("doc_id", "rank", "score", "ids")
    )
    for doc_id, text in enumerate(texts):
        score_by_path = {
            path: segmenter.scores[list(path)].sum()
            for path in enumerate_segmentations(processor.normalize(text), vocab)
        }
        n_best = [
            (score, tuple(path))
            for row_doc_id, _, score, path in actual
            if row_doc_id == doc_id
        ]
        assert [score for score, _ in n_best] == sorted(
            score_by_path.values(), reverse=True
        )[:6]
        assert len(set(n_best)) == len(n_best) and all(
            score_by_path[path] == score for score, path in n_best
        )


def test_edge_case_segmentations_decode_to_original_text(spark, segmenter, processor):
    rows = [*edge_case_rows(), (9, "  two  spaces \n"), (10, "<s> <0x41> <unk>")]
    decoded = segmenter.decode(
        explode_segmentations(segmenter.encode(documents(spark, rows), 3)),
        text="decoded",
    )
    actual = collect_sorted_rows(decoded.select("rank", "text", "decoded", "ids"))
    assert sum(rank == 1 for rank, *_ in actual) == len(rows)
    assert all(
        (text or "") == decoded_text == processor.decode(ids)
        for _, text, decoded_text, ids in actual
    )


def test_decode_handles_edge_case_ids(spark, segmenter, processor):
    id_lists = [None, [], [1, 2], [None, -1, 10**6], [processor.piece_to_id("<0xFF>")]]
    decoded = segmenter.decode(
        create_dataframe(spark, enumerate(id_lists), "doc_id long, ids array<int>")
    )
    assert_same_rows(decoded.drop("ids"), enumerate(["", "", "", "⁇  ⁇  ⁇ ", "�"]))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_encode_handles_empty_input_and_null_text(spark, segmenter, rows):
    encoded = segmenter.encode(documents(spark, rows), 2)
    assert collect_sorted_rows(encoded.select("ids", "score", "alternatives")) == [
        ([], 0.0, [])
    ] * len(rows)


def test_sample_documents_round_trip(spark, sample_tables):
    round_trip_counts = (
        queries.best_segmentations(spark, sample_tables).groupBy("round_trip").count()
    )
    assert_same_rows(
        round_trip_counts, query(sample_tables, "SELECT true, count(*) FROM documents")
    )
