"""Toxicity scoring with a factorization machine (Rendle, 2010) over hashed terms.

Each term has a linear weight and a short vector of latent factors, and each pair of terms in a text adds the dot
product of their vectors to its score. This captures interactions that a linear model cannot, such as an insult being
toxic alongside the mention of a group when neither is toxic alone. Half of the factors have a negative sign (Blondel,
Fujino and Ueda, 2015). Otherwise, terms that interact positively with the same term would also have to interact
positively with each other.

The terms of a text are its lowercased words and their stems, which lets the model generalize to unseen inflections.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph import scratch
from tallygraph.llm.batches import (
    Columns,
    add_computed_columns,
    to_list_array,
    lengths_to_offsets,
    temp_column_name,
    sanitize_text,
)
from tallygraph.llm.learning import AdaGrad, SparseRows, sample_minibatches, sigmoid
from tallygraph.llm.sampling import sample_keys
from tallygraph.llm.words import Words, hash_strings, sum_runs

MAX_EXAMPLES = 30_000
MAX_TERMS = 2_048

_STEM_LENGTHS = (4, 6)
_HASH_BITS = 31
_FINGERPRINT_WORDS = 8
_TYPICAL_TERM_COUNT = 900
_MAX_FEATURE_VALUE = 3.0
_BATCH_SIZE = 512
_TRAINING_STEPS = 400
_WEIGHT_PENALTY = 10.0
_FACTOR_PENALTY = 0.005


@dataclass(frozen=True)
class ToxicityModel:
    """Factorization machine classifier. ``weights`` and ``factors`` have one row per hashed term in ``terms``."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        text: str = "text",
        max_examples: int = MAX_EXAMPLES,
        max_terms: int = MAX_TERMS,
        n_factors: int = 4,
    ) -> "ToxicityModel":
        """Train on the documents that have a ``toxic`` value of 0 or 1 in ``labels``, joined on ``doc_id``.

        Up to ``max_examples`` documents are sampled by ID hash, and near-duplicates are reduced to one example per
        label. The model keeps the ``max_terms`` hashed terms most associated with the label. Labels with a null ID or
        value are ignored, and an ID with conflicting labels is treated as toxic. With no training examples, every text
        scores near 0.
        """
        examples = scratch.save(
            _sample_examples(docs, labels, text, max_examples),
            n=F.count("*"),
            toxic=F.count_if(F.col("label") == 1),
        )
        n = examples.measures["n"]
        n_toxic = examples.measures["toxic"]
        selected_terms = _select_informative_terms(examples.rows, n, n_toxic, max_terms)
        terms = selected_terms["term"].to_numpy()
        schema = "columns array<int>, values array<float>"
        encoded = add_computed_columns(
            examples.rows,
            F.col("terms"),
            partial(_build_example_features, terms),
            schema,
        )
        train_data = (
            encoded.drop("terms")
            .toArrow()
            .sort_by([("family", "ascending"), ("label", "ascending")])
        )
        examples.discard()
        bias = np.full((1, 1), np.log((n_toxic + 0.01) / (n - n_toxic + 1)))
        factors = np.random.default_rng(0).normal(0, 0.02, (len(terms), n_factors))
        model = cls(terms, bias, np.zeros((len(terms), 1)), factors)
        if 0 < n_toxic < n:
            model._train(train_data, selected_terms["doubt"].to_numpy())
        return model

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace ``score``, the probability that the full text is toxic, and ``predicted``, 1 if it is >= 0.5.

        Null or empty text has no terms and is scored on the bias alone. Rows are scored independently, so identical
        texts get the same score, duplicate rows and null IDs are preserved, and empty input produces empty output.
        """
        scored = add_computed_columns(
            docs,
            sanitize_text(text),
            lambda texts: {"score": self._scores(texts)},
            "score double",
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def keep_harmless(
        self, docs: DataFrame, text: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Filter to rows with a toxicity score below ``threshold``, leaving all columns unchanged."""
        score_col = temp_column_name()
        scored = add_computed_columns(
            docs,
            sanitize_text(text),
            lambda texts: {score_col: self._scores(texts)},
            f"{score_col} double",
        )
        return scored.filter(F.col(score_col) < threshold).drop(score_col)

    def _scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            self._forward(_build_features(self.terms, _hash_terms(Words.split(texts))))[
                0
            ]
        ).ravel()

    def _forward(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logit and factor sums. Squaring the sums gives all pairwise interactions in linear time."""
        factor_sums = features.times(self.factors)
        signs = self._signs()[:, None]
        interactions = factor_sums**2 @ signs - features.squared().times(
            self.factors**2 @ signs
        )
        return self.bias + features.times(self.weights) + interactions / 2, factor_sums

    def _signs(self) -> np.ndarray:
        return 1.0 - 2 * (np.arange(self.factors.shape[1]) % 2)

    def _train(self, train_data: pa.Table, penalty_scales: np.ndarray) -> None:
        """Minimize the logistic loss, scaling the regularization of each term's weight by ``penalty_scales``."""
        bias_opt = AdaGrad(self.bias, 0.5)
        weight_opt = AdaGrad(self.weights, 1.0)
        factor_opt = AdaGrad(self.factors, 0.1)
        for features, labels in sample_minibatches(
            train_data, _BATCH_SIZE, _TRAINING_STEPS
        ):
            logits, factor_sums = self._forward(features)
            errors = (sigmoid(logits) - labels[:, None]) / len(labels)
            features_t = features.transposed(len(self.terms))
            interaction_grads = (
                features_t.times(errors * factor_sums)
                - features_t.squared().times(errors) * self.factors
            )
            factor_opt.step(interaction_grads * self._signs())
            factor_opt.shrink_together(_FACTOR_PENALTY)
            weight_opt.step(features_t.times(errors))
            weight_opt.shrink(_WEIGHT_PENALTY * penalty_scales / len(train_data))
            bias_opt.step(errors.sum(keepdims=True))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, text: str, limit: int
) -> DataFrame:
    """Return ``label, family, terms`` for up to ``limit`` labelled documents, deduplicated by label and fingerprint.

    The sampled labels are broadcast to avoid shuffling the texts.
    """
    valid_labels = labels.filter(
        F.isnotnull("doc_id") & F.col("toxic").cast("int").isin(0, 1)
    )
    sampled_labels = sample_keys(
        valid_labels, "doc_id", limit, F.max(F.col("toxic").cast("int")).alias("label")
    )
    labelled = docs.select("doc_id", F.col(text).alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with_terms = add_computed_columns(
        labelled,
        sanitize_text(),
        _extract_terms_and_fingerprints,
        "family long, terms array<struct<term int, n int>>",
    )
    deduped_by_id = with_terms.groupBy("doc_id", "label").agg(
        F.min(F.struct("family", "terms")).alias("one")
    )
    return deduped_by_id.groupBy("label", "one.family").agg(
        F.min("one.terms").alias("terms")
    )


def _extract_terms_and_fingerprints(texts: pa.Array) -> Columns:
    """Compute each text's term counts and MinHash fingerprint (``family``), which near-duplicates usually share."""
    words = Words.split(texts)
    shingle_hashes, is_valid = words.windows(_FINGERPRINT_WORDS)
    is_valid[lengths_to_offsets(words.counts)[:-1][words.counts > 0]] = True
    fingerprints = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(
        fingerprints, words.owners()[is_valid], shingle_hashes[is_valid].view(np.int64)
    )
    row_indices, terms, counts = _count_distinct_values(_hash_terms(words))
    term_counts = pa.record_batch(
        {"term": terms, "n": counts.astype(np.int32)}
    ).to_struct_array()
    return {
        "family": fingerprints,
        "terms": to_list_array(
            term_counts, np.bincount(row_indices, minlength=len(texts))
        ),
    }


def _build_example_features(terms: np.ndarray, counted: pa.ListArray) -> Columns:
    """Convert term counts from ``_extract_terms_and_fingerprints`` into the same features used at scoring time."""
    hashes, counts = (field.to_numpy() for field in counted.flatten().flatten())
    lengths = sum_runs(counts, counted.value_lengths().to_numpy())
    features = _build_features(terms, to_list_array(np.repeat(hashes, counts), lengths))
    nnz_per_row = np.bincount(features.rows, minlength=len(counted))
    return {
        "columns": to_list_array(features.columns, nnz_per_row),
        "values": to_list_array(features.values, nnz_per_row),
    }


def _select_informative_terms(
    examples: DataFrame, n: int, n_toxic: int, limit: int
) -> pa.Table:
    """Return ``term, doubt`` for the ``limit`` terms most associated with the label according to the G-test.

    ``doubt`` scales the term's regularization penalty. It decreases with the G statistic and the magnitude of the
    term's log-likelihood ratio, and increases with the sampling noise in its count.
    """
    counts = examples.select("label", F.explode("terms.term").alias("term")).groupBy(
        "term"
    )
    counts = counts.agg(F.count("*").alias("having"), F.sum("label").alias("toxic"))
    doc_freq = F.col("having")
    toxic_freq = F.col("toxic")
    contingency_cells = [
        (toxic_freq, doc_freq * n_toxic),
        (doc_freq - toxic_freq, doc_freq * (n - n_toxic)),
        (n_toxic - toxic_freq, (n - doc_freq) * n_toxic),
        (n - doc_freq - n_toxic + toxic_freq, (n - doc_freq) * (n - n_toxic)),
    ]
    g_statistic = 2 * sum(
        F.when(
            observed > 0, observed * F.log(observed * n / marginal_product)
        ).otherwise(0)
        for observed, marginal_product in contingency_cells
    )
    prior = (n_toxic + 1) / (n + 2)
    log_ratio = F.log((toxic_freq + prior) / prior) - F.log(
        (doc_freq - toxic_freq + 1 - prior) / (1 - prior)
    )
    penalty_scale = (
        F.sqrt(doc_freq)
        / F.greatest(g_statistic, F.lit(1)) ** 2
        / F.greatest(F.abs(log_ratio), F.lit(0.3))
    )
    term_stats = counts.filter(doc_freq > 1).select(
        "term", g_statistic.alias("evidence"), penalty_scale.alias("doubt")
    )
    return term_stats.orderBy(F.desc("evidence"), "term").limit(limit).toArrow()


def _hash_terms(words: Words) -> pa.ListArray:
    """Return the term hashes of each text, including duplicates."""
    word_parts = pc.split_pattern_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+"
    )
    is_nonempty = pc.not_equal(word_parts.flatten(), "")
    tokens = word_parts.flatten().filter(is_nonempty)
    word_indices = pc.list_parent_indices(word_parts).filter(is_nonempty).to_numpy()
    hashes = [hash_strings(tokens)]
    for stem_length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(tokens, 0, stem_length).dictionary_encode()
        hashes.append(hash_strings(stems.dictionary)[stems.indices.to_numpy()])
    terms = (np.column_stack(hashes).ravel() >> (64 - _HASH_BITS)).astype(np.int32)
    return words.concatenate(
        to_list_array(
            terms, len(hashes) * np.bincount(word_indices, minlength=len(word_parts))
        )
    )


def _build_features(terms: np.ndarray, term_hashes: pa.ListArray) -> SparseRows:
    """Build length-normalized term frequency features for ``terms``.

    A single occurrence in a text of typical length has a value of about 1. Both the count and the length are scaled
    sublinearly, so repeating a word or padding the text has limited effect.
    """
    term_indices = pc.index_in(term_hashes.flatten(), pa.array(terms, pa.int32()))
    lengths = term_hashes.value_lengths().to_numpy()
    rows, columns, counts = _count_distinct_values(to_list_array(term_indices, lengths))
    values = (
        np.sqrt(counts)
        * (_TYPICAL_TERM_COUNT / (lengths[rows] + _TYPICAL_TERM_COUNT / 6)) ** 0.25
    )
    return SparseRows(
        len(term_hashes),
        rows,
        columns,
        np.minimum(values, _MAX_FEATURE_VALUE).astype(np.float32),
    )


def _count_distinct_values(
    lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, value and count of each distinct non-null value per list. Values must fit in 31 bits."""
    values = lists.flatten()
    rows = pc.list_parent_indices(lists).filter(values.is_valid()).to_numpy()
    packed_keys, counts = np.unique(
        rows << 32 | values.drop_null().to_numpy(), return_counts=True
    )
    return packed_keys >> 32, packed_keys.astype(np.int32), counts
