"""Tests for tokenization against the reference tokenizer, bin-packing bounds against the optimum, and sequence layout."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallygraph.llm import packing, queries, recipe, tokens
from tests.llm.corpus import documents, edge_case_rows
from tests.support import assert_same_rows, create_dataframe, query, collect_sorted_rows

FRAGMENTS = [*"ab1.,'|é梦à😀 \n\t\r\xa0 \x85\x1c", "'s", "ll", "  ", "<|endoftext|>"]


def reference_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(
        tokens.resolve_tokenizer_path(recipe.TOKENIZER_FILENAME)
    )
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def count_sequences(pieces, capacity):
    """Return the number of sequences, asserting that each is contiguous from offset 0 and within ``capacity``."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        pieces.select("sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def lower_bound(lengths, capacity):
    return packing.DualFunction.strongest(
        np.bincount(lengths, minlength=capacity + 1)
    ).lower_bound(np.array(lengths))


def min_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    placements = {
        (*loads[:index], load + first, *loads[index + 1 :])
        for index, load in enumerate((*loads, 0))
    }
    return min(
        min_bin_count(rest, capacity, placement)
        for placement in placements
        if max(placement) <= capacity
    )


@pytest.fixture(scope="module", params=[recipe.TOKENIZER_FILENAME, "word_bpe_49k.json"])
def encoder(request):
    return tokens._CachingEncoder(tokens.resolve_tokenizer_path(request.param))


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=6)
)
def test_caching_encoder_matches_tokenizer(encoder, texts):
    expected = [
        encoder._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


@settings(deadline=None)
@given(
    st.integers(1, 30).flatmap(
        lambda n: st.tuples(
            st.just(n), st.lists(st.integers(1, n), min_size=1, max_size=7)
        )
    )
)
def test_optimum_is_between_lower_bound_and_best_fit(case):
    capacity, lengths = case
    loads = np.bincount(
        packing.best_fit_decreasing(np.array(lengths), capacity), lengths
    )
    bound = lower_bound(lengths, capacity)
    assert loads.max() <= capacity and sum(
        lengths
    ) / capacity <= bound <= min_bin_count(lengths, capacity) <= len(loads)


@pytest.mark.parametrize(
    ("lengths", "bound"),
    [([34] * 100, 50), ([51] * 100, 100), ([70] * 10 + [40] * 10, 15)],
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bound):
    assert lower_bound(lengths, 100) == bound


def test_best_fit_picks_fullest_bin_with_room():
    assert packing.best_fit_decreasing(np.array([1, 7, 5, 4]), 10).tolist() == [
        1,
        0,
        1,
        1,
    ]


def test_exchanges_reduce_sequence_count_and_certificates_are_valid(spark, crowded):
    rng = random.Random(1)
    rows = [(n, rng.randint(20, 80)) for n in range(600)]
    pieces = create_dataframe(spark, rows, "partition long, length long")
    without_exchanges, with_exchanges = (
        packing.pack(pieces, 100, 30, max_exchanges) for max_exchanges in (0, 3)
    )
    n_sequences = count_sequences(with_exchanges.pieces, 100)
    certificates = collect_sorted_rows(with_exchanges.certificates)
    assert n_sequences < 0.98 * count_sequences(without_exchanges.pieces, 100)
    assert sum(n_used for _, n_used, _ in certificates) == n_sequences
    assert all(bound <= n_used for _, n_used, bound in certificates)
    assert_same_rows(with_exchanges.pieces.select("partition", "length"), rows)


def test_edge_case_rows_round_trip_through_sequences(spark):
    pieces = tokens.tokenize_and_chunk(
        documents(spark, edge_case_rows()),
        tokens.resolve_tokenizer_path(recipe.TOKENIZER_FILENAME),
        300,
        2,
    )
    packed = packing.pack(pieces, 300)
    joined = packed.pieces.drop("ids").join(
        packed.sequences().drop("length"), "sequence_id"
    )
    token_ids = F.expr("substring(ids, 4 * offset + 1, 4 * length)")
    assert_same_rows(
        joined.select("doc_id", "piece", "start", "length", token_ids),
        reference_pieces(edge_case_rows(), 300),
    )
    assert count_sequences(packed.pieces, 300)


@pytest.mark.parametrize("rows", [[], [(None, "mine"), (0, "mine"), (11, "mine")]])
def test_empty_input_or_invalid_lengths_produce_no_assignments(spark, rows):
    packed = packing.pack(
        create_dataframe(spark, rows, "length long, offset string"), 10
    )
    assert_same_rows(packed.pieces, [(length, None, None) for length, _ in rows])


def test_sample_packing_is_near_optimal(spark, sample_tables):
    actual = queries.packed_pieces(spark, sample_tables)
    expected = list(
        reference_pieces(
            query(sample_tables, "SELECT doc_id, text FROM documents"), 1024
        )
    )
    assert_same_rows(
        actual.drop("sequence_id", "offset"),
        [(*piece, zlib.crc32(token_ids)) for *piece, token_ids in expected],
    )
    assert count_sequences(actual, 1024) <= 1.005 * lower_bound(
        [row[3] for row in expected], 1024
    )
