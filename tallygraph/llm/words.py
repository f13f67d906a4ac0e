"""Tokenize and dictionary-encode batches of text, so that per-word values are computed once per distinct word."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallygraph.llm.batches import (
    to_binary_array,
    to_list_array,
    get_string_buffers,
    lengths_to_offsets,
)

T = TypeVar("T")


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``codes`` indexes ``vocabulary`` in text order, and ``counts`` is the words per text."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, dropping empty tokens."""
        tokens = pc.ascii_split_whitespace(texts)
        is_nonempty = pc.not_equal(tokens.flatten(), "")
        text_indices = pc.list_parent_indices(tokens).filter(is_nonempty).to_numpy()
        return cls._coded(
            tokens.flatten().filter(is_nonempty),
            np.bincount(text_indices, minlength=len(texts)),
        )

    @classmethod
    def cut(cls, texts: pa.Array, boundary_table: np.ndarray) -> "Words":
        """Tokenize losslessly, splitting between adjacent bytes ``a`` and ``b`` where ``boundary_table[a, b]`` is true."""
        content, text_offsets = get_string_buffers(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = boundary_table.ravel()[
            (content[:-1].astype(np.uint16) << 8) | content[1:]
        ]
        is_boundary[text_offsets] = True
        token_offsets = np.flatnonzero(is_boundary)
        return cls._coded(
            to_binary_array(content, np.diff(token_offsets)),
            np.diff(np.searchsorted(token_offsets, text_offsets)),
        )

    @classmethod
    def _coded(cls, words: pa.Array, counts: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), counts
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def total(self, values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``values``, one per vocabulary entry, over the words of each text."""
        return sum_runs(np.asarray(values)[self.codes], self.counts)

    def concatenate(self, lists: pa.ListArray) -> pa.ListArray:
        """Concatenate ``lists``, one per vocabulary entry, over the words of each text."""
        return to_list_array(
            lists.take(self.codes).flatten(), self.total(lists.value_lengths())
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of the ``width``-gram starting at each word, and a mask of the complete n-grams."""
        n_remaining = np.repeat(
            lengths_to_offsets(self.counts)[1:], self.counts
        ) - np.arange(len(self.codes))
        word_hashes = hash_strings(self.vocabulary)[self.codes]
        ngram_hashes = word_hashes
        for shift in range(1, width):
            ngram_hashes = mix64(ngram_hashes) + np.roll(word_hashes, -shift) * (
                n_remaining > shift
            )
        return mix64(ngram_hashes), n_remaining >= width


class WordCache(Generic[T]):
    """Memoizes an expensive per-word function across batches. The cache is cleared when full to bound memory use."""

    _LONGEST_KEPT = 32

    def __init__(self, capacity: int = 500_000):
        self._capacity = capacity
        self._known: dict[str, T] = {}

    def look_up(
        self, vocabulary: pa.StringArray, compute: Callable[[list[str]], Sequence[T]]
    ) -> list[T]:
        """Return the value for each word, passing only the cache misses to ``compute``."""
        if len(self._known) > self._capacity:
            self._known.clear()
        cache = self._known
        words = vocabulary.to_numpy(zero_copy_only=False).tolist()
        misses = [word for word in words if word not in cache]
        cache.update(zip(misses, compute(misses)))
        values = [cache[word] for word in words]
        for word in misses:
            if len(word) > self._LONGEST_KEPT:
                del cache[word]
        return values


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings, and the length of each string."""
    utf32_bytes = get_string_buffers(strings)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(strings).to_numpy().astype(
        np.int64
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values`` with the given ``lengths``. Empty segments sum to 0."""
    is_nonempty = lengths > 0
    nonempty_sums = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][is_nonempty]
    )
    sums = np.zeros(len(lengths), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums
