"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995; Allwein et al., 2000).

Each language has a codeword, and each bit has its own logistic classifier over hashed character n-grams. Loss-based
decoding picks the language whose codeword has the lowest loss given the classifiers' margins, which tolerates a few
wrong bits. Each bit's loss is weighted by its training accuracy for that language (Escalera et al., 2010).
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
    sanitize_text,
)
from tallygraph.llm.learning import AdaGrad, SparseRows, sample_minibatches, sigmoid
from tallygraph.llm.sampling import hash_fraction
from tallygraph.llm.words import Words, to_code_points, mix64, sum_runs

UNDETERMINED = "und"
MAX_EXAMPLES = 4_000

_MAX_NGRAM_LENGTH = 3
_HASH_BITS = 15
_MAX_EXHAUSTIVE_CLASSES = 6
_BATCH_SIZE = 256
_TRAINING_STEPS = 150
# Short texts carry less evidence, so their margins are damped: halved at this many n-grams (about two words).
_HALF_CONFIDENCE_NGRAMS = 40


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier.

    ``codewords`` and ``reliability`` have one row per language, and ``weights`` has one per n-gram hash bucket.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        label: str = "lang",
        max_examples: int = MAX_EXAMPLES,
    ) -> "LanguageModel":
        """Train on at most ``max_examples`` distinct labelled texts, hash-sampled and balanced across languages.

        Rows with a null label or no letters are ignored. If no rows remain, the model always predicts ``und``.
        """
        examples = scratch.save(_sample_examples(docs, text, label, max_examples))
        sample = examples.rows.toArrow().sort_by(
            [("draw", "ascending"), ("lang", "ascending")]
        )
        examples.discard()
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        codebook = codewords(len(languages))
        if len(languages) < 2:
            return cls(
                tuple(languages),
                codebook,
                np.zeros((1 << _HASH_BITS, 1)),
                np.ones(codebook.shape),
            )
        sample = sample.append_column("label", [labels])
        weights = _train(sample, codebook)
        return cls(
            tuple(languages),
            codebook,
            weights,
            _compute_bit_reliability(sample, codebook, weights),
        )

    def predict(
        self, docs: DataFrame, text: str = "text", min_score_gap: float = 0.5
    ) -> DataFrame:
        """Add or replace the ``lang_pred``, ``score`` (0 to 1), ``runner_up`` and ``ambiguous`` columns.

        A prediction is ambiguous if its score exceeds the runner-up's by less than ``min_score_gap``. Ties go to the
        language that sorts first. A text that is null or has no letters is ``und`` and ambiguous, with a score of 0.
        Each text is scored independently and in full, so duplicate rows and null ids are preserved. Empty input
        gives empty output.
        """
        schema = "lang_pred string, score double, runner_up string, ambiguous boolean"
        return add_computed_columns(
            docs, sanitize_text(text), partial(self._predict, min_score_gap), schema
        )

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Compute the weighted logistic loss of each codeword for each row of margins."""
        pos_loss = np.logaddexp(0, -margins)
        neg_loss = np.logaddexp(0, margins)
        is_positive = self.codewords > 0
        return (
            pos_loss @ (self.reliability * is_positive).T
            + neg_loss @ (self.reliability * ~is_positive).T
        )

    def _predict(self, min_score_gap: float, texts: pa.Array) -> Columns:
        words = Words.split(texts)
        ngrams = _hash_ngrams(words.vocabulary)
        buckets = ngrams.flatten().to_numpy()
        lengths = ngrams.value_lengths().to_numpy()
        ngram_counts = words.total(lengths)
        sums = np.column_stack(
            [
                words.total(sum_runs(bit_weights.copy()[buckets], lengths))
                for bit_weights in self.weights.T
            ]
        )
        losses = self.losses(sums / (ngram_counts + _HALF_CONFIDENCE_NGRAMS)[:, None])
        likelihoods = np.exp(losses.min(axis=1, keepdims=True, initial=np.inf) - losses)
        probs = np.pad(
            likelihoods / likelihoods.sum(axis=1, keepdims=True), ((0, 0), (0, 2))
        )
        top_two = np.argsort(-probs, axis=1, kind="stable")[:, :2]
        top_two[ngram_counts == 0] = len(self.languages)
        best_score, second_score = np.take_along_axis(probs, top_two, axis=1).T
        names = pa.array([*self.languages, None, None], pa.string())
        return {
            "lang_pred": names.take(top_two[:, 0]).fill_null(UNDETERMINED),
            "score": best_score,
            "runner_up": names.take(top_two[:, 1]),
            "ambiguous": best_score - second_score < min_score_gap,
        }


def codewords(n_classes: int) -> np.ndarray:
    """Build a codebook with one row of +1 and -1 values per class.

    With few classes, use the exhaustive code, which has one bit per binary split of the classes. Otherwise, generate
    random balanced codes and pick the one with the largest minimum Hamming distance.
    """
    if n_classes <= _MAX_EXHAUSTIVE_CLASSES:
        splits = np.arange(1, 2 ** max(1, n_classes - 1))
        return 2 * (splits >> np.arange(n_classes)[:, None] & 1) - 1
    balanced_code = np.tile(
        2 * (np.arange(n_classes)[:, None] % 2) - 1,
        int(np.ceil(10 * np.log2(n_classes))),
    )
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda codebook: (codebook @ codebook.T)[
            np.triu_indices(n_classes, 1)
        ].max(),
    )


def _sample_examples(docs: DataFrame, text: str, label: str, limit: int) -> DataFrame:
    """Return ``lang, draw, columns, values`` for a stratified sample. At most ``limit`` languages are broadcast."""
    labelled = docs.select(
        F.col(label).cast("string").alias("lang"), F.col(text).alias("text")
    ).dropna(subset="lang")
    lang_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(limit)
        .toArrow()
    )
    sample_rate = limit / max(1, len(lang_counts)) / F.col("count")
    with_counts = labelled.join(
        F.broadcast(docs.sparkSession.createDataFrame(lang_counts)), "lang"
    )
    sampled = with_counts.withColumn(
        "draw", hash_fraction("text") / sample_rate
    ).filter("draw <= 1")
    distinct = sampled.select("lang", "draw", "text").distinct()
    featurized = add_computed_columns(
        distinct,
        sanitize_text(),
        _compute_ngram_frequencies,
        "columns array<short>, values array<float>",
    )
    return (
        featurized.drop("text")
        .filter(F.size("columns") > 0)
        .orderBy("draw", "lang")
        .limit(limit)
    )


def _hash_ngrams(vocabulary: pa.StringArray) -> pa.ListArray:
    """Hash the n-grams of each word's lowercased, space-padded letters. A word without letters has no n-grams."""
    letters = pc.utf8_trim(
        pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"[^\pL\pM]+", " "), " "
    )
    padded = pc.binary_join_element_wise("", letters, "", " ")
    code_points, lengths = to_code_points(
        pc.if_else(pc.match_substring_regex(letters, r"\pL"), padded, "")
    )
    remaining = np.repeat(lengths_to_offsets(lengths)[1:], lengths) - np.arange(
        len(code_points)
    )
    hashes = np.zeros(len(code_points), np.uint64)
    buckets = np.empty((len(code_points), _MAX_NGRAM_LENGTH), np.int16)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = mix64(hashes + np.roll(code_points, -offset))
        buckets[:, offset] = hashes >> (64 - _HASH_BITS)
    return to_list_array(
        buckets[remaining[:, None] > np.arange(_MAX_NGRAM_LENGTH)],
        sum_runs(np.minimum(remaining, _MAX_NGRAM_LENGTH), lengths),
    )


def _compute_ngram_frequencies(texts: pa.Array) -> Columns:
    """Return the distinct hashed n-grams of each text and their relative frequencies."""
    words = Words.split(texts)
    histograms = [
        np.unique(ngrams.values, return_counts=True)
        for ngrams in words.concatenate(_hash_ngrams(words.vocabulary))
    ]
    return {
        "columns": [buckets for buckets, _ in histograms],
        "values": [
            (counts / counts.sum()).astype(np.float32) for _, counts in histograms
        ],
    }


def _train(sample: pa.Table, codebook: np.ndarray) -> np.ndarray:
    """Fit one logistic regression per bit. Each example's features sum to 1, so no bias term is needed."""
    optimizer = AdaGrad(
        np.zeros((1 << _HASH_BITS, codebook.shape[1])), rate=2.0, floor=1e-9
    )
    for features, labels in sample_minibatches(sample, _BATCH_SIZE, _TRAINING_STEPS):
        errors = (
            sigmoid(features.times(optimizer.values)) - (codebook[labels] > 0)
        ) / len(labels)
        optimizer.step(features.transposed(len(optimizer.values)).times(errors))
    return optimizer.values


def _compute_bit_reliability(
    sample: pa.Table, codebook: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute each bit's smoothed accuracy on each language's examples, normalized to a mean of 1 per language."""
    n_correct = np.ones(codebook.shape)
    for batch in sample.to_batches(_BATCH_SIZE):
        labels = batch["label"].to_numpy()
        margins = SparseRows.of_lists(batch["columns"], batch["values"]).times(weights)
        np.add.at(n_correct, labels, margins * codebook[labels] > 0)
    return n_correct / n_correct.mean(axis=1, keepdims=True)
