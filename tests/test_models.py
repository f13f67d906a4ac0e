"""Evaluate trained models on held-out data and compare their top-k searches with brute force."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import islice

import numpy as np
import pytest

from tallygraph.operators.models import factors, links, search, segments
from tallygraph.operators.models.biases import BiasModel
from tallygraph.operators.models.regression import fit_friends_by_age
from tallygraph.operators.ratings import actual_ratings, split_train_test
from tallygraph.operators.skew import KeySalter
from tallygraph.plans import common_sql, models
from tallygraph.scratch import materialize
from tallygraph.sources.inputs import read_table
from tests import awkward, brute_force
from tests.support import (
    assert_same_rows,
    write_input_tables,
    create_dataframe,
    query,
    collect_sorted_rows,
    settings,
)


def is_held_out(left_id, right_id):
    return str(left_id)[-1] == str(right_id)[-1]


def validate_and_collect_rankings(result):
    """Assert that ranks are consecutive and scores are non-increasing, then return the ranked ids per query id."""
    rankings = defaultdict(list)
    for query_id, rank, candidate, score in collect_sorted_rows(result):
        rankings[query_id].append((rank, candidate, score))
    for entries in rankings.values():
        ranks, candidates, scores = map(list, zip(*entries))
        assert (
            ranks == list(range(1, len(entries) + 1))
            and len(set(candidates)) == len(candidates) <= 10
        )
        assert all(map(math.isfinite, scores)) and scores == sorted(
            scores, reverse=True
        )
    return {
        query_id: [entry[1] for entry in entries]
        for query_id, entries in rankings.items()
    }


def compute_relative_rmse(result, input_dir):
    """Return the model's RMSE divided by the RMSE of a baseline that always predicts the training mean."""
    ctes = f"WITH {common_sql.VALID_RATINGS}, {common_sql.TRAIN_TEST_SPLIT}"
    [(mean, low, high)] = query(
        input_dir, f"{ctes} SELECT avg(rating), min(rating), max(rating) FROM training"
    )
    assert_same_rows(
        result.drop("predicted"), query(input_dir, f"{ctes} FROM held_out")
    )
    actual, predicted = np.array(
        collect_sorted_rows(result.select("actual", "predicted"))
    ).T
    assert low <= predicted.min() and predicted.max() <= high
    return np.linalg.norm(actual - predicted) / np.linalg.norm(actual - mean)


def test_factor_model_beats_mean_and_bias_baselines_and_can_be_reloaded(
    spark, sample_tables, tmp_path
):
    result = models.predict_ratings_by_factors(spark, sample_tables, tmp_path)
    test_df = result.drop("predicted")
    baseline = BiasModel.load(spark, f"{tmp_path}/model").predict(test_df)

    def compute_mse(predictions):
        return predictions.selectExpr("avg(pow(actual - predicted, 2))").first()[0]

    assert compute_relative_rmse(result, sample_tables) <= 0.88
    assert compute_mse(result) < 0.9 * compute_mse(baseline)
    assert_same_rows(
        factors.FactorModel.load(spark, f"{tmp_path}/model").predict(test_df),
        collect_sorted_rows(result),
    )


def test_factors_are_unchanged_by_key_salting(spark, sample_tables):
    train_df = split_train_test(read_table(spark, sample_tables, "ratings"))[0]
    cells = materialize(actual_ratings(train_df).withColumnRenamed("actual", "value"))

    def fit_factors(implicit):
        factor_dfs = factors.factorize(cells, 0.1, implicit, iterations=2)
        return np.array(
            [vector for df in factor_dfs for _, vector in collect_sorted_rows(df)]
        )

    for implicit in (False, True):
        unsalted_factors = fit_factors(implicit)
        with settings(
            spark,
            {
                "spark.tallygraph.rowsPerShard": "100",
                "spark.sql.shuffle.partitions": "5",
            },
        ):
            assert KeySalter(cells, "item_id").needed
            np.testing.assert_allclose(
                fit_factors(implicit), unsalted_factors, atol=1e-8
            )


def test_factor_model_stays_accurate_with_key_salting(spark, sample_tables):
    with settings(spark, {"spark.tallygraph.rowsPerShard": "100"}):
        assert (
            compute_relative_rmse(
                models.predict_ratings_by_factors(spark, sample_tables), sample_tables
            )
            <= 0.8
        )


def test_held_out_ratings_do_not_leak_into_training(spark, tmp_path):
    ratings = awkward.generate_tables()["ratings"]
    altered_ratings = [
        (u, i, r and 9 - r, t) if is_held_out(u, i) else (u, i, r, t)
        for u, i, r, t in ratings
    ]
    input_dir = write_input_tables(tmp_path / "given", ratings=ratings)
    original_df = models.predict_ratings_by_factors(spark, input_dir)
    altered_df = models.predict_ratings_by_factors(
        spark, write_input_tables(tmp_path / "altered", ratings=altered_ratings)
    )
    assert compute_relative_rmse(original_df, input_dir) < 1
    assert_same_rows(
        altered_df.drop("actual"), collect_sorted_rows(original_df.drop("actual"))
    )


def test_recommendations_are_unseen_complete_and_competitive_with_popularity_baseline(
    spark, tables
):
    check_recommendations(spark, tables)


def test_recommendations_are_robust_to_user_who_rates_every_item(
    spark, sample_tables, tmp_path
):
    bot_ratings = [(-1, item, 3.0, None) for item in range(4000)]
    check_recommendations(
        spark,
        write_input_tables(
            tmp_path, ratings=query(sample_tables, "FROM ratings") + bot_ratings
        ),
    )


def check_recommendations(spark, tables):
    rows = query(
        tables,
        "SELECT user_id, item_id FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL",
    )
    held_out = {row for row in rows if is_held_out(*row)}
    seen, counts = defaultdict(set), Counter()
    for user, item in rows:
        if (user, item) not in held_out:
            seen[user].add(item)
            counts[item] += 1
    popular_items = sorted(counts, key=lambda item: (-counts[item], item))

    def count_hits(rankings):
        return sum(
            (user, item) in held_out
            for user, items in rankings.items()
            for item in items
        )

    rankings = validate_and_collect_rankings(
        models.learned_recommendations(spark, tables)
    )
    assert rankings.keys() <= seen.keys()
    for user, seen_items in seen.items():
        assert len(rankings.get(user, [])) == min(10, len(counts) - len(seen_items))
        assert all(
            item in counts and item not in seen_items for item in rankings.get(user, [])
        )
    popularity_baseline = {
        user: list(islice((i for i in popular_items if i not in seen[user]), 10))
        for user in seen
    }
    assert count_hits(rankings) >= 0.9 * count_hits(popularity_baseline)


def test_top_k_unseen_items_is_exact_across_blocks(spark, crowded):
    rng = np.random.default_rng(1)
    user_factors = rng.normal(size=(30, 3))
    item_factors = rng.normal(size=(60, 3)) * rng.pareto(1, size=(60, 1))
    seen = {(int(u), int(i)) for u, i in rng.integers(0, (30, 60), size=(200, 2))}
    seen |= {(0, item) for item in range(60)} | {(1, item) for item in range(58)}
    expected = []
    for user, scores in enumerate(user_factors @ item_factors.T):
        unseen = [
            item for item in np.argsort(-scores).tolist() if (user, item) not in seen
        ]
        expected += [
            (user, rank, item, scores[item]) for rank, item in enumerate(unseen[:4], 1)
        ]
    users = create_dataframe(
        spark, enumerate(user_factors.tolist()), "user_id long, factors array<double>"
    )
    items = create_dataframe(
        spark, enumerate(item_factors.tolist()), "item_id long, factors array<double>"
    )
    result = search.top_k_unseen_items(
        users,
        items,
        create_dataframe(spark, seen, "user_id long, item_id long"),
        k=4,
        block_size=3,
    )
    assert_same_rows(result, expected)


def test_find_nearest_items_has_high_recall_with_small_blocks(spark):
    vectors = np.random.default_rng(1).normal(size=(2000, 8))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ground_truth = np.argsort(-unit_vectors @ unit_vectors.T, axis=1)[:, 1:11]
    items = create_dataframe(
        spark, enumerate(vectors.tolist()), "item_id long, factors array<double>"
    )
    rankings = validate_and_collect_rankings(
        search.find_nearest_items(items, k=10, block_size=128)
    )
    assert {len(neighbors) for neighbors in rankings.values()} == {10} and len(
        rankings
    ) == 2000
    assert (
        np.mean(
            [
                np.isin(ground_truth[item], neighbors).mean()
                for item, neighbors in rankings.items()
            ]
        )
        > 0.9
    )


def test_find_nearest_items_meets_documented_recall_with_defaults(spark):
    vectors = np.random.default_rng(1).normal(size=(20_000, 8))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ground_truth = np.argsort(-unit_vectors[:300] @ unit_vectors.T, axis=1)[:, 1:11]
    items = create_dataframe(
        spark, enumerate(vectors.tolist()), "item_id long, factors array<double>"
    )
    rankings = validate_and_collect_rankings(
        search.find_nearest_items(items, k=10).filter("item_id < 300")
    )
    assert (
        len(rankings) == 300
        and np.mean(
            [
                np.isin(ground_truth[item], neighbors).mean()
                for item, neighbors in rankings.items()
            ]
        )
        >= 0.95
    )


def test_find_nearest_items_handles_duplicate_and_zero_vectors(spark, crowded):
    vectors = [[1.0, 2.0]] * 100 + [[0.0, 0.0]]
    items = create_dataframe(
        spark, enumerate(vectors), "item_id long, factors array<double>"
    )
    rankings = validate_and_collect_rankings(
        search.find_nearest_items(items, k=3, block_size=16)
    )
    assert len(rankings) == 101 and all(
        len(neighbors) == 3 and item not in neighbors
        for item, neighbors in rankings.items()
    )
    assert search.find_nearest_items(items.filter("item_id = 0"), k=3).isEmpty()


def test_long_tail_item_gets_neighbors_from_same_user_cluster(spark, tmp_path):
    rng = random.Random(1)
    ratings = [
        (user, user % 3 * 100 + n, 4.0, None)
        for user in range(300)
        for n in rng.sample(range(15), 8)
    ]
    ratings += [(1, 199, 5.0, None), (4, 199, None, None), (None, 0, 1.0, None)]
    result = models.learned_item_neighbors(
        spark,
        write_input_tables(tmp_path, ratings=ratings, item_names=[(1, 100, "Hundred")]),
    )
    rankings = validate_and_collect_rankings(result.drop("neighbor_name"))
    assert len(rankings) == 46 and len(rankings[199]) == 10
    assert all(
        neighbor // 100 == item // 100
        for item, neighbors in rankings.items()
        for neighbor in neighbors
    )
    assert set(
        collect_sorted_rows(result.dropna().select("neighbor_id", "neighbor_name"))
    ) == {(100, "Hundred")}


def test_segments_converge_with_low_within_cluster_variance(spark, tables):
    result = models.customer_segments(spark, tables)
    totals_sql = "SELECT customer_id, count(*), sum(amount) FROM purchases WHERE amount > 0 AND customer_id NOT NULL"
    assert_same_rows(
        result.drop("segment"), query(tables, f"{totals_sql} GROUP BY ALL")
    )
    n_purchases, total_spend, labels = np.array(
        [row[1:] for row in collect_sorted_rows(result)], dtype=float
    ).T
    points = np.log([n_purchases, total_spend / n_purchases]).T
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert ((points - centroids[labels.astype(int)]) ** 2).sum() <= 0.4 * (
        points**2
    ).sum()


@pytest.mark.parametrize(
    "prices", [["9.99"], ["1", "2"], ["1", "1.01", "1.02", "5000"]]
)
def test_few_distinct_points_each_get_own_segment(spark, prices):
    amounts = [prices[0]] * 200 + prices
    purchases = create_dataframe(
        spark,
        [(customer, 1, Decimal(amount)) for customer, amount in enumerate(amounts)],
        "purchases",
    )
    assert {
        row.segment for row in segments.segment_customers(purchases).collect()
    } == set(range(len(prices)))


def test_regression_fit_is_null_for_single_distinct_age(spark):
    people = create_dataframe(spark, [(30, 1), (30, 4)], "age long, num_friends long")
    assert_same_rows(fit_friends_by_age(people), [(30, 2, 2.5, None, None, None)])


def test_link_prediction_recovers_held_out_edges(spark, sample_tables):
    edges = query(
        sample_tables,
        "SELECT DISTINCT least(src, dst), greatest(src, dst) FROM edges WHERE src <> dst",
    )
    train_graph = brute_force.build_undirected_graph(
        edge for edge in edges if not is_held_out(*edge)
    )
    rankings = validate_and_collect_rankings(
        models.link_prediction(spark, sample_tables)
    )
    assert all(
        c in train_graph and c != node and c not in train_graph[node]
        for node, candidates in rankings.items()
        for c in candidates
    )
    test_edges = [
        (a, b)
        for a, b in edges
        if is_held_out(a, b) and a in train_graph and b in train_graph
    ]
    assert (
        np.mean(
            [
                b in rankings.get(a, ()) or a in rankings.get(b, ())
                for a, b in test_edges
            ]
        )
        >= 0.7
    )


def test_link_suggestions_through_hubs_match_brute_force(spark, crowded):
    edges = (
        awkward.generate_tables()["edges"]
        + [(5306, leaf) for leaf in range(500, 530)]
        + [(14, 500), (14, 529)]
    )
    result = links.suggest_links(
        create_dataframe(spark, edges, "edges"), k=5, breadth=20
    )
    assert_same_rows(
        result,
        brute_force.link_suggestions(brute_force.build_undirected_graph(edges), k=5),
    )


def test_link_prediction_recovers_held_out_edges_in_dense_graph(spark, tmp_path):
    ids = random.Random(1).sample(range(1500), 1500)
    edges = [
        (ids[index], ids[index - offset])
        for index in range(1500)
        for offset in range(1, 46)
    ]
    rankings = validate_and_collect_rankings(
        models.link_prediction(spark, write_input_tables(tmp_path, edges=edges))
    )
    assert (
        np.mean(
            [
                b in rankings[a] or a in rankings[b]
                for a, b in edges
                if is_held_out(a, b)
            ]
        )
        >= 0.85
    )


def test_link_candidates_scale_linearly_on_star_graph(spark, monkeypatch):
    candidate_dfs = []
    original_fn = links._introductions
    monkeypatch.setattr(
        links,
        "_introductions",
        lambda *args: candidate_dfs.append(original_fn(*args)) or candidate_dfs[0],
    )
    links.suggest_links(spark.range(1, 100_001).selectExpr("0L AS src", "id AS dst"))
    assert candidate_dfs[0].count() == 30 * 100_000
