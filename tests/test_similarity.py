"""Tests for item similarity, covering hand-computed examples and invariants."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallygraph.operators import similarity
from tallygraph.operators.names import Names
from tallygraph.operators.ratings import aggregate_by_user_item
from tallygraph.scratch import materialize
from tests import awkward
from tests.support import assert_same_rows, create_dataframe, collect_sorted_rows

RATING_SCHEMA = "user_id long, item_id long, rating double"
RATING_ROWS = [
    (1, 10, 5),
    (1, 20, 4),
    (1, 30, 1),
    (2, 10, 3),
    (2, 20, 3),
    (3, 10, 4),
    (3, 30, 5),
    (4, 40, 2),
]


@pytest.fixture
def ratings(spark):
    return create_dataframe(spark, awkward.generate_tables()["ratings"], "ratings")


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (RATING_ROWS, [(10, 20, 0.994692, 2), (10, 30, 0.765705, 2), (20, 30, 1.0, 1)]),
        (
            [RATING_ROWS[0], *RATING_ROWS[:2], *RATING_ROWS[3:5]],
            [(10, 20, 0.996273, 3)],
        ),
        ([(1, 10, 0), (1, 20, 4)], [(10, 20, 0.0, 1)]),
        ([(1, 10, 2)] * 2 + [(1, 20, 3)] * 3, [(10, 20, 1.0, 6)]),
    ],
    ids=["shared raters only", "a repeated row", "zero length", "repeats multiply"],
)
def test_pair_scores(spark, rows, expected):
    pairs = similarity.item_pair_similarity(
        create_dataframe(spark, rows, RATING_SCHEMA)
    )
    assert_same_rows(pairs.withColumn("score", F.round("score", 6)), expected)


def test_compute_item_partners_matches_pair_table_lookup(ratings):
    expected_df = similarity.lookup_partners(
        similarity.item_pair_similarity(ratings), 9
    )
    assert_same_rows(
        similarity.compute_item_partners(ratings, 9), collect_sorted_rows(expected_df)
    )


@pytest.mark.parametrize(("min_strength", "n_pairs"), [(63, 1), (64, 0)])
def test_pruning_counts_duplicate_ratings_toward_support(spark, min_strength, n_pairs):
    cells = aggregate_by_user_item(
        create_dataframe(
            spark,
            [(1, 10, 2)] + [(1, 20, 3)] * 64 + [(2, 30, 1), (2, 10, 1)],
            RATING_SCHEMA,
        )
    )
    assert (
        similarity.find_similar_pairs(cells, min_strength=min_strength).count()
        == n_pairs
    )
    assert (
        similarity.prune_cells_by_support(cells, min_strength)
        .filter("item_id = 30")
        .isEmpty()
    )


def test_pair_count_is_linear_for_user_who_rates_every_item(spark):
    rows = [(1, item, 3) for item in range(1, 2001)] + [(1, 0, 4)] * 60
    cells = materialize(
        aggregate_by_user_item(create_dataframe(spark, rows, RATING_SCHEMA))
    )
    assert (
        similarity.co_rating_pairs(
            similarity.prune_cells_by_support(cells, 50), involving="major"
        ).count()
        == 2000
    )
    assert_same_rows(
        similarity.find_similar_pairs(cells),
        [(0, item, 1.0, 60) for item in range(1, 2001)],
    )
    assert similarity.sample_co_ratings(cells, 50, error=0.12).count() == 2000


def test_high_support_pairs_are_estimated_from_small_sample(spark):
    ratings_df = spark.range(200_000).selectExpr(
        "id div 5 AS user_id", "id % 5 AS item_id", "4D + (hash(id) & 1) AS rating"
    )
    assert (
        similarity.sample_co_ratings(
            materialize(aggregate_by_user_item(ratings_df)), 50, error=0.12
        ).count()
        < 400_000 / 40
    )
    estimates = collect_sorted_rows(
        similarity.estimate_similar_pairs(ratings_df, error=0.12)
    )
    assert [row[2] for row in estimates] == pytest.approx(
        [20.25 / 20.5] * 10, abs=0.003
    )
    assert [row[3] for row in estimates] == pytest.approx([40_000] * 10, rel=0.12)


def test_pair_is_excluded_when_score_overflows(spark):
    cells = aggregate_by_user_item(
        create_dataframe(spark, [(1, 10, 1e200), (1, 20, 1e200)], RATING_SCHEMA)
    )
    assert similarity.find_similar_pairs(cells, min_strength=0).isEmpty()


def test_correlation_is_shift_invariant(ratings):
    def collect_correlations(df):
        return {
            (a, b): value
            for a, b, *_, value in collect_sorted_rows(similarity.pair_correlation(df))
        }

    baseline = collect_correlations(ratings)
    assert baseline[7, 9] is None and baseline[7, 8] is not None
    assert collect_correlations(
        ratings.withColumn("rating", F.col("rating") + 1e7 + 0.1)
    ) == pytest.approx(baseline, abs=1e-7)


def test_correlation_is_centered_per_pair(spark):
    rng = np.random.default_rng(1)
    x = rng.uniform(1, 5, 200)
    y = x + rng.normal(size=200)
    rows = [(user, 0, rating) for user, rating in enumerate(y)] + [
        (0, 0, 2.0),
        (0, 0, 3.0),
        (1, 0, 5.0),
    ]
    for item, outlier in enumerate([-9999.9, -99999999, -2147483648], 1):
        rows += [(user, item, rating) for user, rating in enumerate(x)] + [
            (-item, item, outlier)
        ]
    expected = round(np.corrcoef([*x, x[0], x[0], x[1]], [*y, 2, 3, 5])[0, 1], 9)
    result = similarity.pair_correlation(
        create_dataframe(spark, rows, RATING_SCHEMA)
    ).filter("item_a = 0")
    assert (
        collect_sorted_rows(result.select("strength", "correlation"))
        == [(203, expected)] * 3
    )


def test_strict_name_lookup_fails_even_for_count_action(spark):
    names = Names(create_dataframe(spark, [(1, 10, ""), (2, 20, None)], "item_names"))
    assert (
        names.attach(
            create_dataframe(spark, [(1, 10, 1), (1, None, 1)], RATING_SCHEMA),
            strict=True,
        ).count()
        == 2
    )
    with pytest.raises(PySparkException, match="No name for item_id 20"):
        names.attach(
            create_dataframe(spark, [(1, 20, 1)], RATING_SCHEMA), strict=True
        ).count()
