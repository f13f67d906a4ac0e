"""Test that approximate jobs stay within their error bounds on the sample tables and on edge-case rows."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest

from tallygraph.operators import audiences
from tallygraph.plans import (
    catalogue,
    common_sql,
    graph,
    similarity,
    similarity_sql,
    summaries,
)
from tests import brute_force
from tests.support import assert_same_rows, create_dataframe, query, collect_sorted_rows


def assert_near_rank(sorted_values, estimate, quantile, tolerance):
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    max_rank_error = tolerance * len(sorted_values) + 1
    assert min_rank <= max_rank, f"{estimate} does not occur"
    assert (
        min_rank - max_rank_error
        <= quantile * len(sorted_values)
        <= max_rank + max_rank_error
    )


def assert_counts_close(estimates, exact, usual, worst):
    """Assert that at least 95% of the estimates are within the ``usual`` tolerance and all are within ``worst``.

    Each tolerance is a ``(relative, absolute)`` error pair.
    """
    assert estimates.keys() == exact.keys()

    def fraction_within(rel_tol, abs_tol):
        return sum(
            abs(estimates[key] - n) <= max(rel_tol * n, abs_tol)
            for key, n in exact.items()
        ) / len(exact)

    assert min(estimates.values()) >= 1
    assert fraction_within(*usual) >= 0.95
    assert fraction_within(*worst) == 1


def test_raters_per_item(spark, tables):
    exact = query(
        tables,
        "SELECT item_id, count(*), count(DISTINCT user_id) FROM ratings"
        " WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL",
    )
    actual = collect_sorted_rows(catalogue.approx_raters_per_item(spark, tables))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert_counts_close(
        {i: n for i, _, n in actual},
        {i: n for i, _, n in exact},
        usual=(0.05, 2),
        worst=(0.2, 3),
    )


def test_finds_frequent_items_in_long_tailed_data(spark):
    items = [*range(100, 3000), *[1] * 40, *[2] * 16, *[3] * 14, *[None] * 500]
    ratings = create_dataframe(
        spark, [(item,) for item in items], "item_id long"
    ).repartition(7)
    assert_same_rows(audiences.find_frequent_items(ratings), [(1, 40), (2, 16)])


def test_spend_quantiles(spark, tables):
    statement = f"WITH {common_sql.CUSTOMER_TOTALS} SELECT total FROM customer_totals"
    totals = [total for (total,) in query(tables, statement)]
    actual = collect_sorted_rows(summaries.approx_spend_quantiles(spark, tables))
    assert [row[:2] for row in actual] == [
        (pct, len(totals)) for pct in (10, 25, 50, 75, 90, 99)
    ]
    assert [row[2] for row in actual] == sorted(row[2] for row in actual)
    for pct, _, estimate in actual:
        assert_near_rank(totals, estimate, pct / 100, 0.001)


def test_friend_quantiles(spark, tables):
    statement = "SELECT age, list(num_friends ORDER BY num_friends) FROM people_records GROUP BY age"
    counts_by_age = dict(query(tables, f"WITH {common_sql.PEOPLE_RECORDS} {statement}"))
    actual = collect_sorted_rows(summaries.approx_friend_quantiles(spark, tables))
    assert [row[:2] for row in actual] == [
        (age, len(values)) for age, values in counts_by_age.items()
    ]
    for age, _, median, p90 in actual:
        assert median <= p90
        assert_near_rank(counts_by_age[age], median, 0.5, 0.01)
        assert_near_rank(counts_by_age[age], p90, 0.9, 0.01)


def test_shared_audiences(spark, tables):
    users_by_item = defaultdict(set)
    for user, item in query(tables, "SELECT user_id, item_id FROM ratings"):
        if user is not None and item is not None:
            users_by_item[item].add(user)
    jaccard = {}
    for a, b in combinations(sorted(users_by_item), 2):
        if n_shared := len(users_by_item[a] & users_by_item[b]):
            jaccard[a, b] = n_shared / (
                len(users_by_item[a]) + len(users_by_item[b]) - n_shared
            )
    expected_pairs = {pair for pair, value in jaccard.items() if value >= 0.5}

    rows = collect_sorted_rows(catalogue.approx_shared_audiences(spark, tables))
    actual = {(a, b): value for a, b, value in rows}
    assert expected_pairs and len(actual) == len(rows)
    assert actual.keys() <= expected_pairs and len(actual) >= 0.9 * len(expected_pairs)
    assert actual == pytest.approx({pair: jaccard[pair] for pair in actual})


def test_identical_audiences_are_paired_once_and_deduplicated_before_minhash(
    spark, monkeypatch
):
    minhash_inputs = []
    original_minhash = audiences.minhash_candidates
    monkeypatch.setattr(
        audiences,
        "minhash_candidates",
        lambda *args: minhash_inputs.append(args[0]) or original_minhash(*args),
    )
    rows = [(user, item) for item in range(500) for user in range(9)] + [
        (user, 500) for user in range(10)
    ]
    actual = audiences.find_audience_overlaps(
        create_dataframe(spark, rows, "user_id long, item_id long")
    )
    assert_same_rows(
        actual.groupBy("approx_overlap").count(), [(1.0, 500 * 499 // 2), (0.9, 500)]
    )
    assert minhash_inputs[0].count() == 2


def test_sampled_pair_similarity(spark, tables):
    exact = {
        (a, b): (score, n)
        for a, b, score, n in query(tables, similarity_sql.ITEM_PAIR_SIMILARITY)
    }
    rows = collect_sorted_rows(similarity.approx_pair_similarity(spark, tables))
    actual = {(a, b): (score, n) for a, b, score, n in rows}
    strong_pairs = {
        pair for pair, (score, n) in exact.items() if score > 0.98 and n > 100
    }

    def is_accurate(pair):
        (score, n), (estimated_score, estimated_n) = exact[pair], actual[pair]
        return (
            score > 0.95
            and n > 25
            and abs(estimated_score - score) <= 0.02
            and abs(estimated_n - n) <= 0.35 * n
        )

    assert strong_pairs and len(actual) == len(rows) and actual.keys() <= exact.keys()
    assert len(strong_pairs - actual.keys()) <= 0.1 * len(strong_pairs)
    assert sum(map(is_accurate, actual)) >= 0.9 * len(actual)


def test_two_hop_reach(spark, tables):
    adjacency = brute_force.build_directed_graph(query(tables, "FROM edges"))
    exact = {
        node: len(
            {node}.union(neighbors, *(adjacency[neighbor] for neighbor in neighbors))
        )
        for node, neighbors in adjacency.items()
    }
    assert_counts_close(
        dict(collect_sorted_rows(graph.approx_two_hop_reach(spark, tables))),
        exact,
        usual=(0.1, 2),
        worst=(0.3, 4),
    )


def test_separation_profile(spark, tables):
    adjacency = brute_force.build_directed_graph(query(tables, "FROM edges"))
    distance_counts = Counter(
        hops
        for node in adjacency
        for hops in brute_force.distances(adjacency, node, 10).values()
    )
    exact = list(accumulate(distance_counts[hops] for hops in range(11)))
    hops, pair_counts = map(
        list, zip(*collect_sorted_rows(graph.approx_separation_profile(spark, tables)))
    )
    assert hops == list(range(11))
    assert pair_counts[:2] == exact[:2] and pair_counts == sorted(pair_counts)
    assert pair_counts == pytest.approx(exact, rel=0.15)


def test_betweenness(spark, tables):
    exact = brute_force.betweenness(
        brute_force.build_undirected_graph(query(tables, "FROM edges"))
    )
    actual = dict(collect_sorted_rows(graph.approx_betweenness(spark, tables)))
    assert actual == pytest.approx(exact, abs=0.05)
    assert sum(actual.values()) == pytest.approx(sum(exact.values()), rel=0.15)
    assert min(actual.values()) >= 0
    assert all(actual[node] == 0 for node, value in exact.items() if value == 0)
