"""URL classification using allow/block rules, with a gradient-boosted tree model as the fallback.

Parsing, rules and features are column expressions and the model is Spark ML, so no rows are serialized to Python.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygraph import scratch
from tallygraph.llm.batches import temp_column_name
from tallygraph.llm.sampling import sample_keys

ALLOW, BLOCK = "allow", "block"
MAX_EXAMPLES = 100_000

# Pseudo-count used to smooth each suffix's block rate toward the global block rate.
_SUFFIX_SMOOTHING = 20
_EXAMPLES_PER_PARTITION = 20_000
# Number of trailing host labels in each suffix level.
_SUFFIX_LEVELS = {"top": 1, "site": 2}


class Rule(NamedTuple):
    """An allow/block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` to ``/``, ``?`` or ``#``, or "" if there is no match."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Return the text after the host, up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def apply_rules(
    df: DataFrame, rules: Sequence[Rule], url_col: str = "url"
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule`` and ``verdict``. The last two are null if no rule matches.

    The longest matching rule takes precedence, with ties broken by list order.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    best_match = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule string, verdict string>")
    )
    parsed_df = df.withColumns(
        {"host": extract_host(F.col(url_col)), "path": extract_path(F.col(url_col))}
    )
    return parsed_df.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


@dataclass(frozen=True)
class UrlModel:
    """A GBT classifier (``trees``) with its training statistics: per-suffix counts and the global block rate."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    block_share: float

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        url_col: str = "url",
        max_examples: int = MAX_EXAMPLES,
        n_trees: int = 12,
        max_depth: int = 4,
    ) -> "UrlModel":
        """Train on a hash-based sample of at most ``max_examples`` distinct URLs whose ``verdict`` is allow or block.

        Other rows are ignored, and a URL with both verdicts is labelled as blocked. If the sample has a single class,
        no trees are trained and that class is always predicted. If the sample is empty, every URL is allowed.
        """
        valid_df = (
            labelled_df.select(F.col(url_col).alias("url"), "verdict")
            .dropna()
            .filter(F.col("verdict").isin(ALLOW, BLOCK))
        )
        sampled_df = sample_keys(
            valid_df,
            "url",
            max_examples,
            F.max(F.col("verdict") == BLOCK).cast("double").alias("label"),
        )
        sample = scratch.save(sampled_df, n=F.count("*"), share=F.avg("label"))
        block_rate = sample.measures["share"] or 0.0
        model = cls(None, scratch.materialize(_count_suffixes(sample.rows)), block_rate)
        if not 0 < block_rate < 1:
            return model
        train_df = scratch.materialize(
            model._with_features(sample.rows).select("label", "features")
        )
        n_partitions = -(-sample.measures["n"] // _EXAMPLES_PER_PARTITION)
        classifier = GBTClassifier(
            maxIter=n_trees,
            maxDepth=max_depth,
            stepSize=0.3,
            minInstancesPerNode=5,
            seed=0,
        )
        return cls(
            classifier.fit(train_df.repartition(n_partitions)),
            model.suffixes,
            block_rate,
        )

    def score(self, df: DataFrame, url_col: str = "url") -> DataFrame:
        """Add or replace ``block_score``, the predicted block probability. A null URL is treated as empty."""
        if self.trees is None:
            return df.withColumn("block_score", F.lit(self.block_share))
        temp_col = temp_column_name()
        packed_df = df.select(
            F.struct("*").alias(temp_col), F.col(url_col).alias("url")
        )
        scored_df = self.trees.transform(self._with_features(packed_df))
        unpacked_df = scored_df.select(
            f"{temp_col}.*", vector_to_array("probability")[1].alias(temp_col)
        )
        return unpacked_df.withColumn("block_score", F.col(temp_col)).drop(temp_col)

    def _with_features(self, df: DataFrame) -> DataFrame:
        """Add a ``features`` vector per ``url``. The suffix table is broadcast: it has at most two rows per example.

        Suffixes use two-fold, out-of-fold target encoding to prevent target leakage. Otherwise the model could infer
        an example's own label from the statistics of its site.
        """
        url = F.coalesce("url", F.lit(""))
        df = df.withColumns(
            {
                "url": url,
                "host": extract_host(url),
                "path": extract_path(url),
                "half": 1 - _assign_fold(url),
            }
        )
        features = _build_lexical_features(F.col("url"), F.col("host"), F.col("path"))
        for level in _SUFFIX_LEVELS:
            counts_df = self.suffixes.filter(F.col("level") == level)
            counts_df = F.broadcast(
                counts_df.select(
                    "suffix", "half", F.struct("n", "blocked").alias(level)
                )
            )
            df = df.withColumn("suffix", _extract_suffix(F.col("host"), level)).join(
                counts_df, ["suffix", "half"], "left"
            )
            n, n_blocked = (
                F.coalesce(F.col(level)[field], F.lit(0)) for field in ("n", "blocked")
            )
            features += [
                n,
                (n_blocked + _SUFFIX_SMOOTHING * self.block_share)
                / (n + _SUFFIX_SMOOTHING),
            ]
        return df.withColumn(
            "features",
            array_to_vector(F.array(*(feature.cast("double") for feature in features))),
        )


def classify_urls(
    df: DataFrame, rules: Sequence[Rule], model: UrlModel, url_col: str = "url"
) -> DataFrame:
    """Add or replace ``host, path, rule, verdict, block_score``. If no rule matches, a score of 0.5 or more blocks.

    A URL that is null or has no ``://`` gets an empty host and path and is classified by the model. Rows are classified
    independently, with no URL length limit, so duplicates and null IDs are preserved and empty input gives empty output.
    """
    scored_df = model.score(apply_rules(df, rules, url_col), url_col)
    return scored_df.withColumn(
        "verdict",
        F.coalesce("verdict", F.when(F.col("block_score") >= 0.5, BLOCK), F.lit(ALLOW)),
    )


def entropy(text: Column) -> Column:
    """Return the Shannon entropy of a string's characters, in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(text, character, F.lit(""))) / F.length(
            text
        )
        return acc - probability * F.log2(probability)

    characters = F.array_remove(F.array_distinct(F.split(text, "")), "")
    return F.aggregate(characters, F.lit(0.0), add_entropy_term)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)


def _extract_suffix(host: Column, level: str) -> Column:
    return F.substring_index(host, ".", -_SUFFIX_LEVELS[level])


def _assign_fold(url: Column) -> Column:
    return F.pmod(F.hash(url), F.lit(2))


def _count_suffixes(examples_df: DataFrame) -> DataFrame:
    host = extract_host(F.col("url"))
    suffix_structs = (
        F.struct(
            F.lit(level).alias("level"), _extract_suffix(host, level).alias("suffix")
        )
        for level in _SUFFIX_LEVELS
    )
    exploded_df = examples_df.select(
        "label",
        _assign_fold(F.col("url")).alias("half"),
        F.inline(F.array(*suffix_structs)),
    )
    return exploded_df.groupBy("level", "suffix", "half").agg(
        F.count("*").alias("n"), F.sum("label").alias("blocked")
    )


def _build_lexical_features(url: Column, host: Column, path: Column) -> list[Column]:
    def count_chars(text: Column, characters: str) -> Column:
        return F.length(text) - F.length(F.translate(text, characters, ""))

    def char_ratio(text: Column, characters: str) -> Column:
        return count_chars(text, characters) / F.greatest(F.length(text), F.lit(1))

    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return [
        *(F.length(part) for part in (url, host, path, query)),
        *(char_ratio(part, string.digits) for part in (url, host, path)),
        *(entropy(part) for part in (url, host)),
        count_chars(path, "/"),
        count_chars(host, "."),
        count_chars(host, "-"),
        char_ratio(host, "aeiou"),
        count_chars(url, "%@~"),
        count_chars(query, "&") + (query != "").cast("int"),
        count_chars(query, "="),
        F.length(F.regexp_extract(path, r"\.([A-Za-z0-9]{1,5})\z", 1)),
        F.lower(url).startswith("https:"),
    ]
