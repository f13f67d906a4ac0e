"""Tests for report formatting, sort order and strict mode, using small text files with hand-computed results."""

import pytest
from pyspark.errors import PySparkException

from tallygraph.plans import ingest, reports
from tests.support import assert_same_rows, read_report_lines

# Synthetic test data. Item 30 has two titles and item 40 has none. The graph is a diamond (nodes 1-4) plus the edge
# 4-5. Node 4's adjacency list spans two lines, node 5 has no name and node 6 is isolated.
INPUT_FILE_CONTENTS = {
    "rating_lines": (
        "1\t10\t5\t0\n1\t20\t4\t0\n1\t30\t1\t0\n2\t10\t3\t0\n2\t20\t3\t0\n3\t10\t4\t0\n3\t30\t5\t0\n4\t40\t2\t0\n"
    ),
    "item_name_lines": "10|Alpha|x\n20|Beta, The|x\n30|Gamma|x\n30|Gamma II|x\n",
    "purchase_lines": "7,100,10.50\n7,101,20.25\n1234,102,99.99\n3,103,30.75\n-4,104,-1234.005\n",
    "people_lines": "0,Ana,30,3\n1,Ana,41,4\n2,Bo,030,10\n3,,100,-3\n4,,100,-4\n",
    "weather_lines": "S1,,TMIN,-148,,,E,\nS1,,TMIN,-100\nS1,,TMAX,-200\nS2,,TMIN,0\nS3,,PRCP,5\n",
    "adjacency_lines": "1 2 3 \n2 1 4\n3 1 4\n4 2 3\n4 5\n5 4\n6\n",
    "node_name_lines": '1 "ALPHA"\n2 " BETA, JR. "\n3 "GAMMA\n4 "DELTA "D" FOUR"\n5 ""\nno quotes\n6 "" \n',
}

EXPECTED_POPULAR_LINES = [
    "{movieId: Alpha, rating: 3}",
    "{movieId: Beta, The, rating: 2}",
]


@pytest.fixture
def inputs(tmp_path):
    for table, text in INPUT_FILE_CONTENTS.items():
        (tmp_path / table).write_text(text)
    return tmp_path


@pytest.mark.parametrize(
    ("job", "options", "expected"),
    [
        (reports.rating_histogram, {}, ["(1,1)", "(2,1)", "(3,2)", "(4,2)", "(5,2)"]),
        (
            reports.spend_per_customer,
            {},
            [
                "Customer: 1234,\tAmount: 99.99",
                "Customer: 003,\tAmount: 30.75",
                "Customer: 007,\tAmount: 30.75",
                "Customer: -04,\tAmount: -1234.01",
            ],
        ),
        (reports.mean_friends_by_name, {}, ["(,-3)", "(Ana,3)", "(Bo,10)"]),
        (reports.mean_friends_by_age, {}, ["(30,6)", "(41,4)", "(100,-3)"]),
        (
            reports.min_temperature_by_station,
            {},
            ["S1 minimum temperature: 5.36 F", "S2 minimum temperature: 32.00 F"],
        ),
        (
            reports.top_items_join,
            {},
            [
                *EXPECTED_POPULAR_LINES,
                "{movieId: Gamma, rating: 2}",
                "{movieId: Gamma II, rating: 2}",
            ],
        ),
        (
            reports.top_items_lookup,
            {"k": 3},
            [*EXPECTED_POPULAR_LINES, "{movieId: Gamma II, rating: 2}"],
        ),
        (
            reports.top_nodes_by_degree,
            {},
            [
                "Hero: DELTA, Rating: 3",
                "Hero: ALPHA, Rating: 2",
                "Hero: BETA, JR., Rating: 2",
                "Hero: GAMMA, Rating: 2",
                "Hero: , Rating: 0",
            ],
        ),
        (
            reports.similar_items,
            {"item_id": 20, "min_strength": 0},
            [
                "Top 10 similar movies for Beta, The",
                "Gamma II\tscore: 1.0\tstrength: 1",
                f"Alpha\tscore: {29 / (34**0.5 * 5)}\tstrength: 2",
            ],
        ),
        (
            reports.degrees_of_separation,
            {"source": 1, "target": 4},
            ["Hit the target character! From 2 different direction(s)."],
        ),
        (reports.degrees_of_separation, {"source": 1, "target": 6}, []),
    ],
)
def test_report_text(spark, crowded, inputs, job, options, expected):
    job(spark, inputs, inputs / "out", strict=True, **options)
    assert read_report_lines(inputs / "out") == expected


@pytest.mark.parametrize(
    ("job", "table", "bad_line"),
    [
        (reports.rating_histogram, "rating_lines", "1\t2\t\t"),
        (reports.spend_per_customer, "purchase_lines", "7,1,$5"),
        (reports.mean_friends_by_name, "people_lines", "1,Ana,33.5,1"),
        (reports.mean_friends_by_age, "people_lines", ""),
        (reports.min_temperature_by_station, "weather_lines", "S1,,PRCP,M"),
        (reports.top_items_join, "rating_lines", "1\tnone\t3"),
        (reports.top_items_join, "item_name_lines", "50||"),
        (reports.top_items_lookup, "rating_lines", "1\t10\tNaN"),
        (reports.top_nodes_by_degree, "adjacency_lines", "1 2 ?"),
        (reports.top_nodes_by_degree, "node_name_lines", 'x "NAME"'),
        (reports.similar_items, "rating_lines", "guest\t99\t3"),
        (reports.similar_items, "item_name_lines", "x|Title"),
        (reports.degrees_of_separation, "adjacency_lines", "9,8"),
    ],
)
def test_strict_mode_fails_on_bad_line_even_if_unused(
    spark, inputs, job, table, bad_line
):
    (inputs / table).write_text(f"{INPUT_FILE_CONTENTS[table]}{bad_line}\n")
    with pytest.raises(PySparkException, match=f"Bad line in .*{table}"):
        job(spark, inputs, strict=True)


def test_top_item_without_name_keeps_rank_unless_strict(spark, inputs):
    result = reports.top_items_lookup(spark, inputs, inputs / "out")
    assert_same_rows(result.filter("place = 4"), [(4, 40, None, 1, None)])
    assert len(read_report_lines(inputs / "out")) == 3
    with pytest.raises(PySparkException, match="No name for item_id 40"):
        reports.top_items_lookup(spark, inputs, strict=True)


def test_query_item_without_name_falls_back_to_id_unless_strict(spark, inputs):
    assert reports.similar_items(spark, inputs, inputs / "out", item_id=40).isEmpty()
    assert read_report_lines(inputs / "out") == ["Top 10 similar movies for #40"]
    with pytest.raises(PySparkException, match="No name for item_id 40"):
        reports.similar_items(spark, inputs, item_id=40, strict=True)


def test_histogram_values_are_sorted_lexicographically(spark, inputs):
    (inputs / "rating_lines").write_text("1\t1\t2\n1\t1\t10\n1\t1\t2.0\n1\t1\t\t0\n")
    reports.rating_histogram(spark, inputs, inputs / "out")
    assert read_report_lines(inputs / "out") == ["(,1)", "(10,1)", "(2,1)", "(2.0,1)"]


def test_failed_strict_run_does_not_block_next_run(spark, inputs):
    (inputs / "item_name_lines").write_text("10|Alpha\n50\n")
    with pytest.raises(PySparkException, match="Bad line"):
        ingest.read_item_names(spark, inputs, inputs / "out", strict=True)
    assert_same_rows(
        ingest.read_item_names(spark, inputs, inputs / "out"), [(1, 10, "Alpha")]
    )


def test_existing_output_is_not_overwritten(spark, inputs):
    reports.rating_histogram(spark, inputs, inputs / "out")
    with pytest.raises(PySparkException, match="already exists"):
        reports.mean_friends_by_age(spark, inputs, inputs / "out")
    assert read_report_lines(inputs / "out")[0] == "(1,1)"
