"""Word shingle sets for a corpus, with shingles globally ordered by ascending frequency.

Each shingle is identified by a 64-bit hash, called a *token*. Each set is identified by its ``set_id``, a 96-bit digest
followed by the set size, so identical sets are deduplicated up front. Most tokens occur in only one set and cannot be
part of any intersection, so they are dropped after counting and contribute only to the set size.

Postings are packed into one row per batch and bucket for the shuffle. One row per posting would take three times the
space.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallygraph import scratch
from tallygraph.llm import batches
from tallygraph.llm.batches import (
    Columns,
    to_binary_array,
    to_list_array,
    get_string_buffers,
    lengths_to_offsets,
    find_run_starts,
    sanitize_text,
)
from tallygraph.llm.words import Words
from tallygraph.session import choose_shuffle_partitions

POSTINGS_PER_BUCKET = 2_000_000

_SET_ID_DTYPE = np.dtype([("digest", "<u8"), ("more_digest", "<u4"), ("size", "<u4")])
_PACKED_POSTINGS_SCHEMA = (
    "bucket int, set_ids binary, counts binary, tokens binary, rarities binary"
)
# Minimum document frequency within a batch for that batch to report a token as a hot token candidate.
_MIN_BATCH_FREQUENCY = 4
_HOT_TOKENS_PER_BUCKET = 8
_MAX_HOT_TOKENS = 1 << 20
# Caps the input size of the single task that ranks the candidates.
_CANDIDATES_PER_HOT_TOKEN = 128


@dataclass(frozen=True)
class _Postings:
    """Token occurrences in shingle sets.

    ``owners`` holds indices into ``set_ids``. ``rarities`` holds quantized log frequencies (lower is rarer) and is
    empty until the tokens have been counted.
    """

    set_ids: np.ndarray
    owners: np.ndarray
    tokens: np.ndarray
    rarities: np.ndarray

    def pack(self, buckets: np.ndarray) -> Columns:
        """Serialize the postings into one row per bucket, with run-length encoded set IDs."""
        order = np.argsort(buckets.astype(np.int64) << 32 | self.owners)
        buckets = buckets[order]
        set_indices = self.owners[order]
        bucket_starts = find_run_starts(buckets)
        run_starts = find_run_starts(buckets, set_indices)
        n_postings = np.diff(bucket_starts, append=len(order))
        n_runs = np.diff(
            np.searchsorted(run_starts, bucket_starts), append=len(run_starts)
        )
        log_freqs = self.rarities[order] if len(self.rarities) else self.rarities
        return {
            "bucket": buckets[bucket_starts].astype(np.int32),
            "set_ids": to_binary_array(self.set_ids[set_indices[run_starts]], n_runs),
            "counts": to_binary_array(
                np.diff(run_starts, append=len(order)).astype(np.int32), n_runs
            ),
            "tokens": to_binary_array(self.tokens[order], n_postings),
            "rarities": to_binary_array(log_freqs, n_postings * bool(len(log_freqs))),
        }

    @classmethod
    def unpack(cls, packed: pa.Table) -> "_Postings":
        """Deserialize packed rows into postings, deduplicating ``set_ids``."""

        def read_column(name: str, dtype: np.dtype) -> np.ndarray:
            return get_string_buffers(packed[name].combine_chunks())[0].view(dtype)

        run_set_ids = read_column("set_ids", _SET_ID_DTYPE)
        encoded = to_binary_array(
            run_set_ids, np.ones(len(run_set_ids), np.int64)
        ).dictionary_encode()
        set_indices = np.repeat(
            encoded.indices.to_numpy(), read_column("counts", np.int32)
        )
        set_ids = get_string_buffers(encoded.dictionary)[0].view(_SET_ID_DTYPE)
        return cls(
            set_ids,
            set_indices,
            read_column("tokens", np.uint64),
            read_column("rarities", np.uint8),
        )

    def digests(self) -> np.ndarray:
        """Return the 64-bit hash of each posting's set."""
        return self.set_ids["digest"][self.owners]


@dataclass(frozen=True)
class _HotTokens:
    """The most frequent tokens and their counts. Their postings are partitioned by set, not by token, to avoid skew."""

    tokens: np.ndarray
    counts: np.ndarray

    def counts_of(self, tokens: np.ndarray) -> np.ndarray:
        """Look up the count of each token, returning 0 for tokens that are not hot."""
        indices = pc.index_in(tokens, pa.array(self.tokens)).fill_null(len(self.tokens))
        return np.append(self.counts, 0)[indices.to_numpy()]


class ShingleSets:
    """The distinct ``width``-word shingles of each document in ``docs``, with ASCII letters lowercased.

    A text with fewer than ``width`` words forms a single shingle, and a text with no words has none. ``documents``
    holds each row's ``doc_id``, ``row_key``, ``n_shingles`` and ``set_id`` (null for an empty set).
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        text: str,
        postings_per_bucket: int = POSTINGS_PER_BUCKET,
    ):
        self._texts = docs.select(sanitize_text(text).alias("text"))
        self._width = width
        schema = (
            "set_id binary, n_shingles long, frequent array<struct<token long, n long>>"
        )
        keyed = docs.select(
            "doc_id", row_key(text).alias("row_key"), F.col(text).alias("text")
        )
        profile = batches.add_computed_columns(
            keyed, sanitize_text(), partial(_profile_batch, width), schema
        ).drop("text")
        materialized = scratch.save(
            profile, n_postings=F.coalesce(F.sum("n_shingles"), F.lit(0))
        )
        self.documents = materialized.rows.drop("frequent")
        self._n_buckets = max(
            choose_shuffle_partitions(docs),
            -(-materialized.measures["n_postings"] // postings_per_bucket),
        )
        self._hot = _find_hot_tokens(
            materialized, min(_MAX_HOT_TOKENS, _HOT_TOKENS_PER_BUCKET * self._n_buckets)
        )

    def shared_tokens(self, needed: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
        """Return ``set_id, size, tokens``, where ``tokens`` are those that may also occur in other sets, rarest first.

        Sets with fewer than ``needed(size)`` such tokens are filtered out.
        """
        postings = batches.map_batches(
            self._texts,
            partial(_partition_postings, self._width, self._hot, self._n_buckets),
            _PACKED_POSTINGS_SCHEMA,
        )
        shared_postings = self._per_bucket(
            postings,
            partial(_count_token_frequencies, self._hot, self._n_buckets),
            _PACKED_POSTINGS_SCHEMA,
        )
        return self._per_bucket(
            shared_postings,
            partial(_assemble_sets, needed),
            "set_id binary, size long, tokens array<long>",
        )

    def _per_bucket(
        self, packed: DataFrame, func: Callable[[pa.Table], Columns], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each bucket in its own partition.

        Hash partitioning would assign several buckets to some tasks and none to others.
        """
        return batches.map_groups(
            packed.repartitionById(self._n_buckets, "bucket"), ["bucket"], func, schema
        )


def row_key(text: str) -> Column:
    """Build a key from ``doc_id`` and the text hash to distinguish documents with duplicate or null IDs.

    The key is never null and always contains a colon.
    """
    return F.concat_ws("", "doc_id", F.lit(":"), F.xxhash64(text))


def _find_hot_tokens(profile: scratch.MaterializedTable, limit: int) -> _HotTokens:
    """Find up to ``limit`` of the most frequent tokens.

    Any other token accounts for less than ``1 / limit`` of all postings, plus a few unreported postings per batch.
    """
    counts = (
        profile.rows.select(F.inline("frequent"))
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
    )
    candidates = counts.filter(
        F.col("n")
        > profile.measures["n_postings"] / (_CANDIDATES_PER_HOT_TOKEN * limit)
    )
    top_tokens = candidates.orderBy(F.desc("n"), "token").limit(limit).toArrow()
    return _HotTokens(
        top_tokens["token"].to_numpy().view(np.uint64), top_tokens["n"].to_numpy()
    )


def _build_token_sets(
    width: int, texts: pa.Array
) -> tuple[list[bytes], list[np.ndarray]]:
    """Return the set ID and the sorted, distinct tokens of each text."""
    words = Words.split(pc.ascii_lower(texts))
    hashes, _ = words.windows(width)
    n_windows = np.maximum(words.counts - width + 1, words.counts > 0)
    set_ids, token_sets = [], []
    for start, count in zip(
        lengths_to_offsets(words.counts).tolist(), n_windows.tolist()
    ):
        tokens = np.sort(hashes[start : start + count])
        tokens = np.concatenate([tokens[:1], tokens[1:][tokens[1:] != tokens[:-1]]])
        set_ids.append(xxh3_128_digest(tokens)[:12] + len(tokens).to_bytes(4, "little"))
        token_sets.append(tokens)
    return set_ids, token_sets


def _profile_batch(width: int, texts: pa.Array) -> Columns:
    """Compute each text's set ID and shingle count, and attach the batch's frequent tokens to the first row."""
    set_ids, token_sets = _build_token_sets(width, texts)
    tokens, counts = np.unique(np.concatenate(token_sets), return_counts=True)
    is_frequent = counts >= _MIN_BATCH_FREQUENCY
    frequent_tokens = pa.record_batch(
        {"token": tokens[is_frequent].view(np.int64), "n": counts[is_frequent]}
    ).to_struct_array()
    return {
        "set_id": [
            set_id if len(tokens) else None
            for set_id, tokens in zip(set_ids, token_sets)
        ],
        "n_shingles": [len(tokens) for tokens in token_sets],
        "frequent": to_list_array(
            frequent_tokens, len(frequent_tokens) * (np.arange(len(texts)) == 0)
        ),
    }


def _partition_postings(
    width: int, hot: _HotTokens, n_buckets: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Bucket the postings of each distinct set by token, or by set for hot tokens."""
    for batch_slice in batches.slices(batch["text"]):
        token_sets = dict(zip(*_build_token_sets(width, batch["text"][batch_slice])))
        set_indices = np.repeat(
            np.arange(len(token_sets)), [len(tokens) for tokens in token_sets.values()]
        )
        tokens = np.concatenate(list(token_sets.values()))
        postings = _Postings(
            np.frombuffer(b"".join(token_sets), _SET_ID_DTYPE),
            set_indices,
            tokens,
            np.empty(0, np.uint8),
        )
        yield postings.pack(
            np.where(hot.counts_of(tokens) > 0, postings.digests(), tokens) % n_buckets
        )


def _count_token_frequencies(
    hot: _HotTokens, n_buckets: int, bucket: pa.Table
) -> Columns:
    """Count the sets containing each token, then re-bucket the postings of shared tokens by set."""
    postings = _Postings.unpack(bucket)
    order = np.argsort(postings.tokens)
    tokens = postings.tokens[order]
    run_starts = find_run_starts(tokens)
    run_lengths = np.diff(run_starts, append=len(tokens))
    hot_counts = hot.counts_of(tokens[run_starts])
    is_repeated = (run_lengths > 1) | (hot_counts > 0)
    vocabulary = tokens[run_starts[is_repeated]]
    hot_counts = hot_counts[is_repeated]
    codes = np.repeat(np.arange(len(vocabulary)), run_lengths[is_repeated])
    # Deduplicate (token, set) pairs, since identical sets from different batches still produce duplicate postings.
    pairs = np.sort(
        codes << 32 | postings.owners[order[np.repeat(is_repeated, run_lengths)]]
    )
    codes, set_indices = np.divmod(pairs[find_run_starts(pairs)], 1 << 32)
    counts = np.where(
        hot_counts > 0, hot_counts, np.bincount(codes, minlength=len(vocabulary))
    )[codes]
    is_shared = counts > 1
    # Quantize counts to four levels per doubling, which is precise enough to order the tokens and fits in a byte.
    log_freqs = (4 * np.log2(counts[is_shared]) + 0.5).astype(np.uint8)
    shared_postings = _Postings(
        postings.set_ids,
        set_indices[is_shared],
        vocabulary[codes[is_shared]],
        log_freqs,
    )
    return shared_postings.pack(shared_postings.digests() % n_buckets)


def _assemble_sets(
    needed: Callable[[np.ndarray], np.ndarray], bucket: pa.Table
) -> Columns:
    postings = _Postings.unpack(bucket)
    sizes = postings.set_ids["size"].astype(np.int64)
    n_shared = np.bincount(postings.owners)
    set_mask = n_shared >= needed(sizes)
    posting_mask = set_mask[postings.owners]
    tokens = postings.tokens[posting_mask]
    order = np.lexsort(
        (tokens, postings.rarities[posting_mask], postings.owners[posting_mask])
    )
    return {
        "set_id": to_binary_array(
            postings.set_ids[set_mask], np.ones(set_mask.sum(), np.int64)
        ),
        "size": sizes[set_mask],
        "tokens": to_list_array(tokens[order].view(np.int64), n_shared[set_mask]),
    }
