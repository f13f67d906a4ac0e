"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
import string
from fractions import Fraction
from itertools import combinations

import pytest

from tallygraph import scratch
from tallygraph.llm import queries, queries_sql
from tallygraph.llm.jaccard import JaccardJoin
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_matches_sql, assert_same_rows

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_duplicates(rows, width, threshold):
    shingle_sets = [shingles(text, width) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= Fraction(threshold) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                components[a] | components[b],
            )
            for index in merged:
                components[index] = merged
    min_ids = [
        min({rows[index][0] for index in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingle_set), *rest)
        for row, shingle_set, *rest in zip(rows, shingle_sets, min_ids, degrees)
    ]


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = rng.choice(
            [[], ["um"], [f"new{seed}"]]
        )
    return " ".join(words)


@pytest.mark.parametrize(("width", "threshold"), [(4, "0.85"), (1, "0.5")])
def test_clusters_chains_and_edge_cases_match_brute_force_with_small_blocks(
    spark, crowded, width, threshold
):
    rng = random.Random(1)
    chain_words = generate_text(2, 200).split()
    texts = [
        apply_random_edits(generate_text(seed % 3, 70), seed, seed % 4)
        for seed in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 3)]
    texts += [
        f"{generate_text(3, 30)} {generate_text(100 + n, n % 9)}" for n in range(30)
    ]
    texts += [
        " ".join(rng.choices("abcdAB", k=rng.randrange(9))) for _ in range(60)
    ] + ["É", "é", "ONE"]
    rows = [*edge_case_rows(), *enumerate(rng.sample(texts, len(texts)), -20)]
    join = JaccardJoin(
        width, float(threshold), block_size=8, postings_per_bucket=20_000
    )
    assert_same_rows(
        join.components(documents(spark, rows).repartition(3)),
        brute_force_duplicates(rows, width, threshold),
    )


def test_threshold_is_inclusive(spark):
    words = generate_text(1, 20).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    actual = JaccardJoin(width=1, threshold=0.85).components(documents(spark, rows))
    assert_same_rows(actual, [(1, 20, 1, 1), (2, 17, 1, 1), (3, 16, 3, 0)])


def test_large_cluster_does_not_materialize_pairs(spark, monkeypatch):
    row_counts, original_save = [], scratch.save

    def spy_save(rows, **measures):
        saved = original_save(rows, **measures)
        row_counts.append(saved.rows.count())
        return saved

    monkeypatch.setattr(scratch, "save", spy_save)
    rows = [
        (n, apply_random_edits(generate_text(1, 300), n, n % 3)) for n in range(1500)
    ]
    actual = JaccardJoin().components(documents(spark, rows)).drop("n_shingles")
    assert_same_rows(actual, [(n, 0, 1499) for n in range(1500)])
    assert max(row_counts) < 20 * len(rows)


def test_link_counts_are_exact_inside_and_outside_cliques(spark, crowded):
    base_texts = [
        generate_text(1, 200),
        apply_random_edits(generate_text(1, 200), 0, 4),
        generate_text(2, 200),
    ]
    rows = [
        (n, apply_random_edits(base_texts[n % 3], n % 200, n % 200 % 7))
        for n in range(260)
    ]
    assert_same_rows(
        JaccardJoin(block_size=8).components(documents(spark, rows)),
        brute_force_duplicates(rows, 5, "0.8"),
    )


def test_near_duplicates_with_shared_edits_generate_no_candidates(spark, monkeypatch):
    candidate_counts = []
    original_meetings = JaccardJoin._meetings

    def spy_meetings(*args):
        candidates = original_meetings(*args)
        candidate_counts.append(candidates.count())
        return candidates

    def make_near_duplicate(seed):
        words = generate_text(1, 300).split()
        for index in random.Random(seed).sample(range(300), 2):
            words[index] = "um"
        return " ".join(words)

    monkeypatch.setattr(JaccardJoin, "_meetings", spy_meetings)
    actual = JaccardJoin(block_size=64).components(
        documents(spark, [(n, make_near_duplicate(n)) for n in range(2000)])
    )
    assert_same_rows(actual.drop("n_shingles"), [(n, 0, 1999) for n in range(2000)])
    assert candidate_counts == [0]


def test_deduplicate_keeps_one_unchanged_row_per_cluster(spark):
    text = generate_text(1, 200)
    retained = [
        (3, text),
        (3, generate_text(2, 50)),
        (4, ""),
        (5, None),
        (None, generate_text(3, 50)),
    ]
    duplicates = [
        (3, text),
        (7, text.upper()),
        (9, apply_random_edits(text, 1, 1)),
        (None, text),
        (5, None),
    ]
    assert_same_rows(
        JaccardJoin().deduplicate(documents(spark, duplicates + retained)),
        with_extra_columns(retained),
    )


def test_empty_input(spark):
    assert JaccardJoin().components(documents(spark, [])).isEmpty()


def test_sample_matches_sql(spark, sample_tables):
    actual = queries.similar_documents(spark, sample_tables)
    assert assert_matches_sql(actual, sample_tables, queries_sql.SIMILAR_DOCUMENTS)
