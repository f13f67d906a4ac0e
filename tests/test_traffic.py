"""Tests that expensive jobs keep shuffle volume low and return the same results regardless of partitioning."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallygraph.operators.graph import centrality, locality, reach, structure
from tallygraph.operators.graph.messaging import Graph
from tallygraph.operators.models import factors, links, search
from tallygraph.plans import similarity
from tallygraph.plans.similarity_sql import ITEM_PAIR_CORRELATION, ITEM_PAIR_SIMILARITY
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    write_input_tables,
    create_dataframe,
    collect_sorted_rows,
    settings,
)
from tests.traffic import traffic


def generate_random_edges(n_nodes, n_edges):
    rng = random.Random(1)
    return [(rng.randrange(n_nodes), rng.randrange(n_nodes)) for _ in range(n_edges)]


def test_betweenness_shuffles_fewer_rows_than_node_source_pairs(spark):
    with traffic(spark) as metrics:
        assert (
            len(
                collect_sorted_rows(
                    centrality.sampled_betweenness(
                        create_dataframe(
                            spark, generate_random_edges(1000, 6000), "edges"
                        )
                    )
                )
            )
            == 1000
        )
    assert metrics["rows"] < 225 * 1000


def test_betweenness_is_exact_when_hub_spans_blocks_and_some_blocks_are_skipped(spark):
    edges = (
        generate_random_edges(60, 70)
        + [(0, leaf) for leaf in range(40, 90)]
        + [(n, n + 1) for n in range(89, 130)]
    )
    with settings(spark, {"spark.tallygraph.rowsPerShard": "12"}):
        actual = dict(
            collect_sorted_rows(
                centrality.sampled_betweenness(
                    create_dataframe(spark, edges, "edges"), error=0.001, max_depth=4
                )
            )
        )
    assert actual == pytest.approx(
        brute_force.betweenness(brute_force.build_undirected_graph(edges), max_depth=4),
        rel=1e-9,
    )


def test_core_numbers_do_not_broadcast_node_values(spark):
    edges = generate_random_edges(30, 60)
    with traffic(spark) as metrics:
        actual_df = structure.core_numbers(create_dataframe(spark, edges, "edges"))
    assert_same_rows(
        actual_df,
        brute_force.core_numbers(brute_force.build_undirected_graph(edges)).items(),
    )
    assert metrics["broadcasts"] == 0


def generate_random_ratings(n_users, n_items, ratings_per_user):
    rng = random.Random(1)
    items = range(-n_items // 2, n_items // 2)
    return [
        (user, item, rng.randint(0, 5), None)
        for user in range(n_users)
        for item in rng.sample(items, ratings_per_user)
    ]


def test_factorization_shuffles_matrix_entries_only_once(spark):
    entries_df = create_dataframe(
        spark, generate_random_ratings(500, 200, 40), "ratings"
    ).selectExpr("user_id", "item_id", "rating AS value")
    with traffic(spark) as metrics:
        assert [
            factor_df.count()
            for factor_df in factors.factorize(entries_df, 0.1, implicit=False)
        ] == [500, 200]
    assert metrics["rows"] < 2 * 20_000


def test_recommendation_shuffles_ratings_less_than_once_per_iteration(spark):
    with traffic(spark) as metrics:
        assert (
            len(
                collect_sorted_rows(
                    factors.recommend_by_factors(
                        create_dataframe(
                            spark, generate_random_ratings(500, 200, 40), "ratings"
                        )
                    )
                )
            )
            == 5000
        )
    assert metrics["rows"] < factors.ITERATIONS * 20_000


def test_neighbor_search_shuffles_ratings_less_than_once_per_iteration(spark):
    with traffic(spark) as metrics:
        assert (
            len(
                collect_sorted_rows(
                    factors.neighbors_by_factors(
                        create_dataframe(
                            spark, generate_random_ratings(500, 200, 40), "ratings"
                        )
                    )
                )
            )
            == 2000
        )
    assert metrics["rows"] < factors.ITERATIONS * 20_000


@pytest.mark.parametrize("implicit", [False, True])
def test_exceeding_task_row_limit_gives_same_factors_and_similar_shuffle_size(
    spark, implicit
):
    ratings = generate_random_ratings(2000, 200, 40) + [
        (-1, item, 3, None) for item in range(-100, 100)
    ]
    entries_df = create_dataframe(spark, ratings, "ratings").selectExpr(
        "user_id", "item_id", "rating AS value"
    )

    def fit_with_metrics(rows_per_run):
        with settings(spark, {"spark.tallygraph.rowsPerRun": rows_per_run}), traffic(
            spark
        ) as metrics:
            factor_dfs = factors.factorize(entries_df, 0.1, implicit, iterations=2)
        return (
            np.array(
                [
                    vector
                    for factor_df in factor_dfs
                    for _, vector in collect_sorted_rows(factor_df)
                ]
            ),
            metrics,
        )

    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "2", "spark.tallygraph.rowsPerShard": "100"},
    ):
        (expected, baseline_metrics), (actual, split_metrics) = fit_with_metrics(
            "2000000"
        ), fit_with_metrics("20000")
    np.testing.assert_allclose(actual, expected, atol=1e-8)
    assert (
        split_metrics["rows"] > baseline_metrics["rows"]
        and split_metrics["bytes"] < 1.1 * baseline_metrics["bytes"]
    )


def test_neighbor_search_avoids_per_candidate_shuffle(spark):
    vectors = np.random.default_rng(1).normal(size=(2000, 8))
    items_df = create_dataframe(
        spark, enumerate(vectors.tolist()), "item_id long, factors array<double>"
    )
    with traffic(spark) as metrics:
        assert (
            len(
                collect_sorted_rows(
                    search.find_nearest_items(
                        items_df, k=10, orderings=8, block_size=128
                    )
                )
            )
            == 2000 * 10
        )
    assert metrics["rows"] < 2000 * 10 * 8 / 2


def test_neighbor_search_deduplicates_candidates_and_breaks_ties_by_lowest_id(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    vectors = {
        1: [1.0, 0.0],
        max_id: [3.0, 4.0],
        min_id: [3.0, -4.0],
        0: [6.0, 8.0],
        2: [-1.0, 0.0],
    }
    neighbors_df = search.find_nearest_items(
        create_dataframe(spark, vectors.items(), "item_id long, factors array<double>"),
        k=10,
    )
    expected = [
        (1, 1, min_id, 0.6),
        (1, 2, 0, 0.6),
        (1, 3, max_id, 0.6),
        (1, 4, 2, -1.0),
    ]
    assert_same_rows(neighbors_df.filter("item_id = 1"), expected)


@pytest.mark.parametrize("n_items", [0, 1, 2])
def test_factorization_skips_empty_blocks(spark, n_items):
    ratings = [(None, 1, 1.0, None)] + [
        (1, item, 1.0, None) for item in range(n_items)
    ] * 2
    assert len(
        collect_sorted_rows(
            factors.neighbors_by_factors(create_dataframe(spark, ratings, "ratings"))
        )
    ) == n_items * (n_items - 1)


def test_link_suggestions_are_shuffled_as_lists_and_independent_of_block_size(spark):
    edges_df = create_dataframe(spark, generate_random_edges(400, 6000), "edges")
    with traffic(spark) as metrics:
        expected = collect_sorted_rows(links.suggest_links(edges_df))
    assert metrics["rows"] < 30 * 6000
    with settings(spark, {"spark.tallygraph.membersPerBlock": "31"}):
        assert_same_rows(links.suggest_links(edges_df), expected)


def test_correlation_avoids_per_pair_shuffle_of_moments(spark, tmp_path):
    inputs = write_input_tables(
        tmp_path,
        ratings=generate_random_ratings(20, 2000, 100)
        + generate_random_ratings(200, 6, 4) * 2,
    )
    with settings(spark, {"spark.tallygraph.rowsPerRun": "5000"}):
        assert assert_matches_sql(
            similarity.item_pair_correlation(spark, inputs),
            inputs,
            ITEM_PAIR_CORRELATION,
        )
        with traffic(spark) as metrics:
            n_pairs = len(
                collect_sorted_rows(
                    similarity.item_pair_correlation(spark, inputs, min_strength=0)
                )
            )
    assert metrics["rows"] < n_pairs / 2


def test_sketches_are_merged_within_blocks_before_shuffle(spark):
    ids = random.Random(1).sample(range(6000), 6000)
    edges = [
        (ids[n], ids[n // 100 * 100 + (n + step**2) % 100])
        for n in range(6000)
        for step in range(1, 21)
    ]
    with Graph(
        create_dataframe(spark, edges, "edges")
    ) as baseline_graph, locality.BlockPartitioning(
        baseline_graph
    ).as_graph() as partitioned_graph:
        with traffic(spark) as baseline_metrics:
            expected = collect_sorted_rows(
                reach.estimate_reach_by_hops(baseline_graph, 3, 11)
            )
        with traffic(spark) as partitioned_metrics:
            assert_same_rows(
                reach.estimate_reach_by_hops(partitioned_graph, 3, 11), expected
            )
    assert partitioned_metrics["rows"] < baseline_metrics["rows"] / 2


def test_similarity_writes_sorted_files_without_per_pair_shuffle(spark, tmp_path):
    extreme_id_ratings = [(0, item, 2, None) for item in (-(2**63), 2**40, 2**63 - 1)]
    inputs = write_input_tables(
        tmp_path, ratings=generate_random_ratings(20, 2000, 100) + extreme_id_ratings
    )
    with settings(spark, {"spark.tallygraph.rowsPerRun": "5000"}), traffic(
        spark
    ) as metrics:
        pairs_df = similarity.item_pair_similarity(spark, inputs, tmp_path / "out")
    assert (
        metrics["rows"] < assert_matches_sql(pairs_df, inputs, ITEM_PAIR_SIMILARITY) / 2
    )
    files = sorted((tmp_path / "out/table").glob("part-*"))
    keys = [
        (row["item_a"], row["item_b"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 10 and keys == sorted(keys)
