"""Small test cases with hand-computed expected results, independent of any reference implementation."""

import math
from datetime import date, datetime, timedelta

import pytest

from tallygraph.plans import graph, models, similarity, streams, summaries
from tests.support import assert_same_rows, write_input_tables

# A diamond from 1 to 4 with one duplicate edge, followed by a tail, a back edge and a self-loop.
DIAMOND_EDGES = [(1, 2), (1, 3), (2, 4), (3, 4), (3, 4), (4, 5), (5, 4), (5, 5), (9, 1)]


def undated(*ratings):
    return [(*rating, None) for rating in ratings]


@pytest.mark.parametrize(
    ("job", "options", "expected"),
    [
        (
            graph.bfs_distances,
            {},
            [(1, 0, 0), (2, 1, 1), (3, 1, 1), (4, 2, 3), (5, 3, 1)],
        ),
        (
            graph.shortest_path_counts,
            {},
            [(1, 0, 1), (2, 1, 1), (3, 1, 1), (4, 2, 2), (5, 3, 2)],
        ),
        (graph.bfs_level_profile, {}, [(0, 1, 2), (1, 2, 3), (2, 1, 1), (3, 1, 2)]),
        (graph.target_arrivals, {"target": 4}, [(1, 3, 2), (3, 1, 1)]),
    ],
)
def test_bfs_jobs_on_diamond_graph(spark, tmp_path, job, options, expected):
    assert_same_rows(
        job(
            spark,
            write_input_tables(tmp_path, edges=DIAMOND_EDGES),
            source=1,
            **options
        ),
        expected,
    )


def test_nearest_hub_breaks_ties_by_lowest_id(spark, tmp_path):
    edges = [(20, 1), (20, 2), (20, 10), (10, 2), (10, 3), (1, 4), (7, 8)]
    expected = [
        (20, 20, 0),
        (10, 10, 0),
        (1, 20, 1),
        (2, 10, 1),
        (3, 10, 1),
        (4, 20, 2),
    ]
    assert_same_rows(
        graph.nearest_hub(spark, write_input_tables(tmp_path, edges=edges), hubs=2),
        expected,
    )


def test_two_bridged_triangles_form_two_communities(spark, tmp_path):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 6), (6, 4)]
    actual = graph.node_communities(spark, write_input_tables(tmp_path, edges=edges))
    assert_same_rows(
        actual, [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 3), (5, 4, 3), (6, 4, 3)]
    )


def test_recommendations_sum_similarity_weighted_ratings(spark, tmp_path):
    # Item similarity is 24/25 for (10, 20), and 1 for both (20, 30) and (10, 30).
    ratings = undated(
        (1, 10, 3),
        (1, 20, 4),
        (2, 10, 4),
        (2, 20, 3),
        (3, 10, 5),
        (3, 30, 2),
        (4, 20, 1),
        (4, 30, 4),
    )
    actual = similarity.user_recommendations(
        spark,
        write_input_tables(tmp_path, ratings=ratings),
        min_score=0.5,
        min_strength=0,
    )
    assert_same_rows(
        actual, [(1, 1, 30, 7.0), (2, 1, 30, 7.0), (3, 1, 20, 6.8), (4, 1, 10, 4.96)]
    )


def test_predicted_rating_is_similarity_weighted_mean(spark, tmp_path):
    # Item 15 has similarity 24/25 to item 20 and 1 to item 30. Its ratings from users 5 and 25 are held out.
    training = (
        (1, 15, 3),
        (1, 20, 4),
        (2, 15, 4),
        (2, 20, 3),
        (3, 15, 2),
        (3, 30, 2),
        (5, 20, 5),
        (5, 30, 1),
    )
    inputs = write_input_tables(
        tmp_path, ratings=undated(*training, (5, 15, 4), (25, 15, 2))
    )
    actual = similarity.predict_ratings_by_similarity(
        spark, inputs, min_score=0.5, min_strength=0
    )
    assert_same_rows(
        actual, [(5, 15, 4.0, 2, (0.96 * 5 + 1) / 1.96), (25, 15, 2.0, 0, None)]
    )


def test_finds_users_similar_to_most_active_user(spark, tmp_path):
    ratings = undated(
        (1, 10, 3),
        (1, 20, 4),
        (1, 30, 5),
        (2, 10, 4),
        (2, 20, 3),
        (3, 10, 1.5),
        (3, 20, 2),
        (4, 30, 1),
    )
    actual = similarity.similar_users(
        spark, write_input_tables(tmp_path, ratings=ratings), min_shared=2
    )
    assert_same_rows(actual, [(1, 1, 3, 1.0, 2), (2, 1, 2, 0.96, 2)])


def test_rating_model_uses_damped_biases(spark, tmp_path):
    # The global mean is 3. The biases are 2/6 for item 12, -2/6 for item 20 and (-2 + 2/6)/6 for user 2.
    ratings = undated((1, 12, 5), (2, 20, 1), (2, 12, 4), (30, 20, 2))
    actual = models.rating_bias_model(
        spark, write_input_tables(tmp_path, ratings=ratings)
    )
    assert_same_rows(
        actual, [(2, 12, 4.0, 3 + 1 / 3 - 5 / 18), (30, 20, 2.0, 3 - 1 / 3)]
    )


def test_seasonal_model_fits_annual_sinusoid_exactly(spark, tmp_path):
    def make_reading(day):
        tenths = 100 + 50 * math.cos(2 * math.pi * (day - 200) / 365.25)
        return "S", date(2022, 12, 31) + timedelta(day), "TMIN", tenths

    actual = models.station_seasonal_model(
        spark,
        write_input_tables(tmp_path, weather=map(make_reading, range(5, 365, 20))),
    )
    assert_same_rows(actual, [("S", 18, 50.0, 9.0, 0.0, 0)])


def test_trending_items_in_two_day_sliding_windows(spark, tmp_path):
    ratings = [
        (1, item, None, datetime(2023, 1, day))
        for item, day in [(8, 2), (8, 2), (7, 2), (7, 3)]
    ]
    inputs = write_input_tables(tmp_path, ratings=ratings, item_names=[(1, 7, "Seven")])
    top_items = [(8, None, 2), (7, "Seven", 2), (7, "Seven", 1)]
    expected = [
        (date(2023, 1, day), 1, *top_item) for day, top_item in enumerate(top_items, 1)
    ]
    assert_same_rows(
        streams.stream_trending_items(spark, inputs, days=2, k=1), expected
    )


def test_missing_days_are_linearly_interpolated(spark, tmp_path):
    days = [date(2023, 2, 27) + timedelta(n) for n in range(5)]
    weather = [
        ("S", days[n], "TMIN", tenths)
        for n, tenths in [(0, 0), (0, 90), (3, 300), (4, -100)]
    ]
    actual = summaries.fill_temperature_gaps(
        spark,
        write_input_tables(tmp_path, weather=[*weather, ("S", days[1], "TMAX", 5)]),
    )
    assert_same_rows(actual, zip("SSSSS", days, [32, 50, 68, 86, 14], [0, 2, 2, 0, 0]))


def test_association_rules_include_multi_item_antecedents(spark, tmp_path):
    baskets = [(1, 2, 3), (1, 2, 3), (1, 2), (1,), (4,)]
    ratings = undated(
        (3, 2, 3.5),
        *((user, item, 4) for user, items in enumerate(baskets) for item in items * 2)
    )
    inputs = write_input_tables(tmp_path, ratings=ratings)
    actual = similarity.item_association_rules(
        spark, inputs, min_users=2, min_confidence=0.75
    )
    full_confidence_rules = [
        ([2], 1, 3, 1.25),
        ([3], 1, 2, 1.25),
        ([2, 3], 1, 2, 1.25),
        ([3], 2, 2, 5 / 3),
        ([1, 3], 2, 2, 5 / 3),
    ]
    assert_same_rows(
        actual,
        [
            ([1], 2, 3, 0.75, 1.25),
            *((*rule, 1.0, lift) for *rule, lift in full_confidence_rules),
        ],
    )


def test_backtest_counts_recommendations_and_hits(spark, tmp_path):
    history = [(1, 10, 1), (1, 20, 2), (2, 30, 3), (2, 10, 4), (3, 30, 5)]
    history += [(2, 20, 11), (2, 10, 11), (3, 40, 12), (4, 10, 12)]
    ratings = [
        (user, item, 4, datetime(2023, month, 1)) for user, item, month in history
    ]
    actual = similarity.recommender_backtest(
        spark, write_input_tables(tmp_path, ratings=ratings), k=1, min_strength=0
    )
    assert_same_rows(
        actual, [("similar", 2, 2, 2, 1, 0.5, 0.5), ("popular", 2, 2, 1, 0, 0.0, 0.0)]
    )
