"""Tokenize documents and split them into chunks that fit in a training sequence."""

import os
import string
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallygraph.llm.batches import (
    Columns,
    add_computed_columns,
    to_binary_array,
    to_list_array,
    get_string_buffers,
    lengths_to_offsets,
    sanitize_text,
)
from tallygraph.llm.words import WordCache, Words

_WORDS_PER_PHRASE = 64
# Possible final bytes of a UTF-8 whitespace character. Unicode has no whitespace above U+3000.
_WHITESPACE_LAST_BYTES = sorted(
    {
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    }
)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Give the folder that holds {filename}, or set TOKENIZER_DIR")
    return str(Path(directory, filename))


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int,
    text: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``eos_id`` and return one ``doc_id, piece, start, length, ids`` row per chunk.

    Only documents longer than ``max_length`` tokens are split, and every chunk but the first is then full. ``start`` is
    the chunk's token offset in the document, and ``ids`` holds little-endian uint32 values. Null or empty text yields
    only ``eos_id``. Duplicate rows and rows with a null ``doc_id`` are processed normally; other columns are ignored.

    ``tokenizer_path`` points to a Hugging Face ``tokenizers`` file, which is loaded on the driver and sent to the
    executors. The tokenizer adds no special tokens, but any that appear literally in the text are encoded as such.
    """
    encoder = _CachingEncoder(tokenizer_path)

    def chunk_batch(texts: pa.Array) -> Columns:
        return {"pieces": _pieces(encoder.encode(texts), max_length, eos_id)}

    schema = "pieces array<struct<start long, length long, ids binary>>"
    chunked = add_computed_columns(
        docs.select("doc_id", text), sanitize_text(text), chunk_batch, schema
    )
    return chunked.select(
        "doc_id", F.posexplode("pieces").alias("piece", "cut")
    ).select("doc_id", "piece", "cut.*")


class _CachingEncoder:
    """Tokenizer wrapper that caches token IDs per word when doing so cannot change the output.

    Each task has its own copy, so the cache is freed when the task ends.
    """

    def __init__(self, tokenizer_path: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut, self._token_bytes = _find_safe_split_pairs(
            self._tokenizer
        ), _token_bytes(self._tokenizer)
        self._known: WordCache[bytes] = WordCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._may_cut.any():
            return pa.array(self._tokenize(texts), pa.list_(pa.int32()))
        words = Words.cut(texts, self._may_cut)
        packed = pa.array(
            self._known.look_up(words.vocabulary, self._word_ids), pa.binary()
        )
        data, offsets = get_string_buffers(packed)
        return words.concatenate(
            to_list_array(data.view(np.int32), np.diff(offsets) // 4)
        )

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Return each word's token IDs as packed bytes.

        Words are concatenated into phrases to amortize the per-call overhead, which is as large as the cost of
        tokenizing a word.
        """
        data, offsets = get_string_buffers(pa.array(words, pa.string()))
        can_join = self._may_cut[data[offsets[1:-1] - 1], data[offsets[1:-1]]]
        can_join[::_WORDS_PER_PHRASE] = False
        phrases = to_binary_array(
            data, np.diff(np.delete(offsets, 1 + np.flatnonzero(can_join)))
        )
        ids = np.fromiter(
            chain.from_iterable(self._tokenize(phrases.cast(pa.string()))), np.int32
        )
        token_counts = np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )
        return (
            to_binary_array(ids, token_counts).to_numpy(zero_copy_only=False).tolist()
        )

    def _tokenize(self, texts: pa.StringArray) -> Iterator[list[int]]:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for text in texts.to_numpy(zero_copy_only=False):
            yield self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token, indexed by ID. Byte-level tokens have one character per byte."""
    byte_lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        byte_lengths[token_id] = len(token.content.encode())
    return np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(np.int64)


def _find_safe_split_pairs(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of the byte pairs where text can be split without changing its token IDs.

    The byte-level pre-tokenizer regex never merges a non-whitespace character with the whitespace after it, or a letter
    with the punctuation after it. The mask is all false for unsupported tokenizer configurations.
    """
    can_split = np.zeros((256, 256), bool)
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    ):
        can_split[:, list(b" \t\n\r")] = True
        can_split[_WHITESPACE_LAST_BYTES] = False
        can_split[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = True
        for pair in (
            pair for token in added_tokens for pair in pairwise(token.content.encode())
        ):
            can_split[pair] = False
    return can_split


def _pieces(encoded: pa.ListArray, max_length: int, eos_id: int) -> pa.ListArray:
    doc_lengths = encoded.value_lengths().to_numpy().astype(np.int64) + 1
    ids = np.insert(
        encoded.flatten().to_numpy(), np.cumsum(doc_lengths - 1), eos_id
    ).astype("<u4")
    chunk_counts = -(-doc_lengths // max_length)
    remaining_chunks = (
        np.repeat(lengths_to_offsets(chunk_counts)[1:], chunk_counts)
        - np.arange(chunk_counts.sum())
        - 1
    )
    chunk_ends = np.repeat(doc_lengths, chunk_counts) - max_length * remaining_chunks
    chunk_lengths = np.minimum(chunk_ends, max_length)
    fields = {
        "start": chunk_ends - chunk_lengths,
        "length": chunk_lengths,
        "ids": to_binary_array(ids, chunk_lengths),
    }
    return to_list_array(pa.record_batch(fields).to_struct_array(), chunk_counts)
