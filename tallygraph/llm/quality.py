"""Rule-based quality filtering, with each document's failures stored as a bitmask.

The texts are scanned once to build a metrics table (the quality ledger) with each document's metrics and one bit per
failed rule. A policy is just a pair of bitmasks, so changing it, comparing two versions or running a rule ablation
needs only the metrics table, which is a small fraction of the size of the corpus.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygraph.llm.batches import (
    Columns,
    add_computed_columns,
    temp_column_name,
    sanitize_text,
)
from tallygraph.llm.words import Words, sum_runs

# Maps each rule to its failure condition. A rule's position is its bit index in stored tables, so add new rules last.
RULES: Mapping[str, str] = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 25 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "100 * n_letter_words < 60 * n_words",
    "shouting": "100 * n_upper_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "some_symbols": "100 * n_symbols > 10 * n_words",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
}

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_letter_words",
    "n_upper_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

_PHRASE_WORDS = 3


def rule_bitmask(*rules: str) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class Policy:
    """A filter policy that keeps documents failing no ``fatal`` rules and at most ``tolerated`` ``minor`` rules."""

    version: str
    fatal: int
    minor: int = 0
    tolerated: int = 0

    def keeps(self, bits: Column) -> Column:
        """Return a boolean column that is true where the failure bitmask passes this policy."""
        return (bits.bitwiseAND(self.fatal) == 0) & (
            F.bit_count(bits.bitwiseAND(self.minor)) <= self.tolerated
        )


BASE_POLICY = Policy("v1", fatal=rule_bitmask("too_short", "repeated_phrases"))
CURRENT_POLICY = Policy(
    "v2",
    fatal=BASE_POLICY.fatal
    | rule_bitmask("symbols", "word_length", "few_letters", "shouting"),
    minor=rule_bitmask(
        "repeated_lines", "some_symbols", "bullet_lines", "cut_off_lines"
    ),
    tolerated=1,
)


def add_quality_metrics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the ``METRIC_COLUMNS`` and ``failed_bits`` for each full text, overwriting columns with the same names.

    Words are split on ASCII whitespace. Lines are split on line feeds, and blank lines are ignored. ``n_dup_lines``
    counts lines that duplicate an earlier line, and ``n_repeat_words`` counts words in any trigram that occurs more
    than once. Null and empty texts get 0 for every metric and fail ``too_short``. Each row is processed independently,
    so duplicate rows and null ids are preserved. Empty input gives empty output.
    """
    metrics_df = add_computed_columns(
        docs,
        sanitize_text(text),
        _compute_text_metrics,
        ", ".join(f"{name} long" for name in METRIC_COLUMNS),
    )
    failed_bits = sum(
        F.when(F.expr(condition), rule_bitmask(rule)).otherwise(0)
        for rule, condition in RULES.items()
    )
    return metrics_df.withColumn("failed_bits", failed_bits.cast("long"))


def apply_policy(metrics_df: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add a ``kept`` flag and a ``policy`` column with the version of the policy applied."""
    return metrics_df.withColumns(
        {"kept": policy.keeps(F.col("failed_bits")), "policy": F.lit(policy.version)}
    )


def filter_by_policy(
    docs: DataFrame, policy: Policy = CURRENT_POLICY, text: str = "text"
) -> DataFrame:
    """Return the rows that pass ``policy``, with all their columns unchanged."""
    row_col = temp_column_name()
    metrics_df = add_quality_metrics(
        docs.select(F.struct("*").alias(row_col), F.col(text).alias("text"))
    )
    return apply_policy(metrics_df, policy).filter("kept").select(f"{row_col}.*")


def compute_ablations(
    metrics_df: DataFrame, policies: Sequence[Policy] = (BASE_POLICY, CURRENT_POLICY)
) -> DataFrame:
    """Compute the effect of removing each rule from each policy. Empty input gives empty output.

    ``n_failed`` counts the documents that fail the rule and ``n_kept`` those that pass the policy. ``n_rescued`` and
    ``rescued_words`` count the additional documents and words that would be kept without the rule. ``implied_bits`` is
    the bitmask of rules that fail whenever this one does.
    """
    failed_bits = F.col("failed_bits")
    rule_bit = F.col("bit")
    n_docs = F.col("n_docs")
    bitmask_counts = metrics_df.groupBy(failed_bits).agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    rules = (
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(rule_bitmask(rule)).cast("long").alias("bit"),
        )
        for rule in RULES
    )
    policy_results = (
        F.struct(
            F.lit(policy.version).alias("policy"),
            policy.keeps(failed_bits).alias("kept"),
            (
                policy.keeps(failed_bits.bitwiseAND(F.bitwise_not(rule_bit)))
                & ~policy.keeps(failed_bits)
            ).alias("rescued"),
        )
        for policy in policies
    )
    exploded = bitmask_counts.select("*", F.inline(F.array(*rules))).select(
        "*", F.inline(F.array(*policy_results))
    )
    fails_rule = failed_bits.bitwiseAND(rule_bit) != 0
    return exploded.groupBy("policy", "rule").agg(
        F.sum(n_docs * fails_rule.cast("int")).alias("n_failed"),
        F.sum(n_docs * F.col("kept").cast("int")).alias("n_kept"),
        F.sum(n_docs * F.col("rescued").cast("int")).alias("n_rescued"),
        F.sum(F.col("n_words") * F.col("rescued").cast("int")).alias("rescued_words"),
        F.bit_and(F.when(fails_rule, failed_bits)).alias("implied_bits"),
    )


def _compute_text_metrics(texts: pa.Array) -> Columns:
    words = Words.split(texts)
    vocabulary = words.vocabulary
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(vocabulary)),
        "n_symbols": words.total(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        "n_letter_words": words.total(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_upper_words": words.total(pc.utf8_is_upper(vocabulary)),
        "n_repeat_words": _count_repeated_phrase_words(words),
        **_compute_line_metrics(texts),
    }


def _count_repeated_phrase_words(words: Words) -> np.ndarray:
    hashes, is_full_window = words.windows(_PHRASE_WORDS)
    starts = np.flatnonzero(is_full_window)
    phrase_ids = (
        pa.array((hashes + words.owners().astype(np.uint64))[starts])
        .dictionary_encode()
        .indices.to_numpy()
    )
    repeated_starts = starts[np.bincount(phrase_ids)[phrase_ids] > 1]
    covered = np.zeros(len(hashes), bool)
    for offset in range(_PHRASE_WORDS):
        covered[repeated_starts + offset] = True
    return sum_runs(covered, words.counts)


def _compute_line_metrics(texts: pa.Array) -> Columns:
    lines_by_doc = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines_by_doc.flatten(), r"[^\x20\x09-\x0D]")
    lines = lines_by_doc.flatten().filter(has_word)
    doc_indices = pc.list_parent_indices(lines_by_doc).filter(has_word).to_numpy()
    trimmed = pc.ascii_trim_whitespace(lines)
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        np.unique(
            doc_indices << 32 | lines.dictionary_encode().indices.to_numpy(),
            return_index=True,
        )[1]
    ] = False

    def count_per_doc(mask: np.ndarray | pa.Array) -> np.ndarray:
        return np.bincount(doc_indices[np.asarray(mask)], minlength=len(texts))

    return {
        "n_lines": np.bincount(doc_indices, minlength=len(texts)),
        "n_dup_lines": count_per_doc(is_duplicate),
        "n_bullet_lines": count_per_doc(pc.match_substring_regex(trimmed, "^[-*•‣◦]")),
        "n_ellipsis_lines": count_per_doc(
            pc.or_(pc.ends_with(trimmed, "..."), pc.ends_with(trimmed, "…"))
        ),
    }
