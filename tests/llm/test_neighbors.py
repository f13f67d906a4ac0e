"""Tests for the Voronoi-partitioned top-k join against brute-force scoring of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallygraph.llm import queries, queries_sql
from tallygraph.llm.neighbors import TopKJoin, quantize
from tests.support import assert_matches_sql, assert_same_rows, create_dataframe

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_neighbors(matrix, query_ids, k):
    for query_id in query_ids:
        scores = matrix @ matrix[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, int(scores[vec_id]))
            for rank, vec_id in enumerate(top_ids, 1)
        )


def test_mixed_norms_ties_zeros_and_skew_match_brute_force_with_small_tiles(
    spark, crowded
):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-3, 4, (450, 3)) * rng.integers(0, 5, (450, 1))
    matrix[rng.random(450) < 1 / 3] = [12, 0, -12]
    df = create_dataframe(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    actual = TopKJoin(5, queries_per_tile=16, data_per_tile=64).search(
        df.filter("vec_id % 3 = 0"), df
    )
    assert_same_rows(actual, brute_force_neighbors(matrix, range(0, 450, 3), 5))


def test_clustered_data_is_replicated_only_to_nearby_groups(spark, monkeypatch):
    rng = np.random.default_rng(1)
    captured_tiles = []
    original_tiles = TopKJoin.tiles
    centroids = rng.normal(size=(12, 16))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    matrix = (
        centroids[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 16))
    ).astype(np.int64)
    monkeypatch.setattr(
        TopKJoin,
        "tiles",
        lambda *args: captured_tiles.append(original_tiles(*args)) or captured_tiles[0],
    )
    df = create_dataframe(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    actual = TopKJoin(4, queries_per_tile=25).search(df.filter("vec_id % 10 = 0"), df)
    assert_same_rows(actual, brute_force_neighbors(matrix, range(0, 3000, 10), 4))
    n_groups, n_replicas = (
        captured_tiles[0]
        .filter("NOT is_query")
        .agg(F.count_distinct("group"), F.count("*"))
        .first()
    )
    assert n_groups >= 12 and n_replicas < 0.3 * n_groups * len(matrix)


def test_edge_case_rows(spark):
    rows = [
        (1, [2, 1]),
        (1, [2, 1]),
        (1, [9, 9]),
        (2, [3]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [5, 5]),
    ]
    df = create_dataframe(spark, rows, VECTORS_SCHEMA).withColumns(
        {name: F.lit("mine") for name in ("cell", "score", "group")}
    )
    actual = TopKJoin(9).search(df.filter("vec_id = 1"), df, exclude_own_id=False)
    assert_same_rows(actual, [(1, 1, 2, 6), (1, 2, 1, 5), (1, 3, 3, 0)])
    assert (
        TopKJoin(9).search(df, df.limit(0)).isEmpty()
        and TopKJoin(9).search(df.limit(0), df).isEmpty()
    )


def test_large_scores_are_exact_and_overflow_raises(spark):
    df = create_dataframe(
        spark,
        [(1, [2**30, 1]), (2, [2**30, 0]), (3, [2**30, 1]), (4, [2**40, 0])],
        VECTORS_SCHEMA,
    )
    actual = TopKJoin(2).search(df.filter("vec_id = 1"), df.filter("vec_id < 4"))
    assert_same_rows(actual, [(1, 1, 3, 2**60 + 1), (1, 2, 2, 2**60)])
    with pytest.raises(ValueError, match="64 bits"):
        TopKJoin(2).search(df, df)


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], None, [1.0, None], [float("nan")], [float("-inf")]]
    actual = create_dataframe(
        spark, enumerate(vectors), "vec_id long, x array<float>"
    ).select("vec_id", quantize(F.col("x"), 64))
    assert_same_rows(actual, enumerate([[32, -1], None, None, None, None]))


def test_sample_matches_sql(spark, sample_tables):
    assert assert_matches_sql(
        queries.nearest_vectors(spark, sample_tables),
        sample_tables,
        queries_sql.NEAREST_VECTORS,
    )
