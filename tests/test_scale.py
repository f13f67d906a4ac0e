"""Scalability tests: skew handling, column pruning, predicate pushdown and avoiding single-task bottlenecks."""

import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from tallygraph.operators.graph.edges import expand_frontier
from tallygraph.operators.graph.messaging import Graph
from tallygraph.operators.graph.paths import create_initial_frontier
from tallygraph.operators.ranking import top_k, top_k_per_group, with_global_row_number
from tallygraph.operators.similarity import lookup_partners
from tallygraph.operators.skew import (
    SHARD_COLUMN,
    KeySalter,
    join_dimension,
    self_join_within_groups,
)
from tallygraph.plans import catalogue, similarity, summaries
from tallygraph.plans.common import materialize_adjacency_lists
from tallygraph.session import choose_shuffle_partitions
from tallygraph.sources import layouts
from tallygraph.sources.inputs import read_records
from tests.support import (
    assert_same_rows,
    write_input_tables,
    get_final_plan,
    create_dataframe,
    collect_sorted_rows,
    count_scanned_rows,
    settings,
)

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 997) AS key", "xxhash64(id) AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("key_type", ["long", "string"])
def test_join_dimension_uses_skew_join_between_aggregations(
    spark, skewed, how, key_type
):
    facts = skewed.withColumn("key", F.col("key").cast(key_type))
    totals = facts.groupBy("key").count().filter("count <> 40")
    with settings(spark, SKEW_JOIN_CONF):
        skew_join_df, baseline_df = (
            joined.groupBy("key").agg(F.max(F.hash(*sorted(joined.columns))))
            for joined in (
                join_dimension(facts, totals, "key", how),
                facts.join(totals, "key", how),
            )
        )
        assert "skew=true" in get_final_plan(
            skew_join_df
        ) and "skew=true" not in get_final_plan(baseline_df)
        assert_same_rows(skew_join_df, collect_sorted_rows(baseline_df))


def test_salting_splits_only_hot_key_and_preserves_join_matches(spark, skewed):
    with settings(spark, {"spark.tallygraph.rowsPerShard": "1000"}):
        salter = KeySalter(skewed, "key")
    joined = salter.scatter(skewed, "value").join(
        salter.replicate(skewed.select("key").distinct()), ["key", SHARD_COLUMN]
    )
    shard_sizes = collect_sorted_rows(joined.groupBy("key", SHARD_COLUMN).count())
    assert (
        sum(size for *_, size in shard_sizes) == 60_000
        and max(size for *_, size in shard_sizes) < 3_000
    )
    assert {key for key, shard, _ in shard_sizes if shard} == {0}


def test_salting_is_needed_only_for_keys_that_cause_partition_skew(spark):
    df = spark.range(4_000_000)
    assert not KeySalter(df.selectExpr("id % 20 AS key"), "key").needed
    assert KeySalter(df.selectExpr("id % 3 AS key"), "key").needed


@pytest.mark.parametrize("involving", [None, "flagged"])
def test_self_join_emits_each_pair_once(spark, crowded, involving):
    groups = {1: range(1), 2: range(3), 3: range(-9, 11)}
    members = [
        (group, member, member % 3 == 0)
        for group, ids in groups.items()
        for member in ids
    ]
    pairs = self_join_within_groups(
        create_dataframe(spark, members, "team long, id long, flagged boolean"),
        ["team"],
        "id",
        involving,
    )
    expected = [
        (group, a, b) for group, ids in groups.items() for a, b in combinations(ids, 2)
    ]
    if involving:
        expected = [
            (group, a, b) for group, a, b in expected if a % 3 == 0 or b % 3 == 0
        ]
    assert_same_rows(
        pairs.select("team", F.col("a.id").alias("a"), F.col("b.id").alias("b")),
        expected,
    )


def test_self_join_distributes_large_group_across_tasks(spark):
    with settings(spark, {"spark.tallygraph.membersPerBlock": "25"}):
        pairs = self_join_within_groups(
            create_dataframe(spark, [(1, n) for n in range(600)], "team long, id long"),
            ["team"],
            "id",
        )
        pairs_per_task = dict(
            pairs.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
            .collect()
        )
    assert sum(pairs_per_task.values()) == 600 * 599 // 2
    assert max(pairs_per_task.values()) < sum(pairs_per_task.values()) / 4


def test_self_join_uses_all_shuffle_partitions_even_for_small_table(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        pairs = self_join_within_groups(
            spark.range(256 * 255).withColumn("team", F.col("id") < 0), ["team"], "id"
        )
        assert (
            ", 5000), REPARTITION_BY_NUM"
            in pairs._jdf.queryExecution().executedPlan().toString()
        )


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"spark.sql.shuffle.partitions": "5000"},
        {"spark.tallygraph.rowsPerShard": "1000"},
    ],
)
def test_message_passing_does_not_shuffle_or_sort_cached_edges(spark, skewed, options):
    with settings(spark, options), Graph(
        skewed.selectExpr("key AS src", "value % 5000 AS dst")
    ) as graph:
        plan = get_final_plan(
            graph.send(create_initial_frontier(spark, 1)).groupBy("node_id").count()
        )
    edge_subplan = plan[plan.index("SortMergeJoin") : plan.index("InMemoryTableScan")]
    assert "Exchange" not in edge_subplan and "Sort " not in edge_subplan


def test_bfs_explodes_only_frontier_adjacency_lists(spark, sample_tables):
    edges = materialize_adjacency_lists(spark, sample_tables)
    frontier = create_initial_frontier(spark, 5306)
    plan = get_final_plan(expand_frontier(edges, frontier, frontier, n=F.count("*")))
    assert plan.index("Generate explode") < plan.index("LeftSemi")


def test_shuffle_partitions_are_reduced_only_for_small_inputs(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        assert (
            choose_shuffle_partitions(spark.range(100))
            == spark.sparkContext.defaultParallelism
        )
        assert choose_shuffle_partitions(spark.range(10**13).filter("id < 5")) == 5000


def test_global_row_numbers_and_running_totals_span_range_partitions(spark, crowded):
    rng = random.Random(1)
    rows = [
        (key, Decimal(rng.choice([5, 5, 5, rng.randrange(-99, 99)])))
        for key in range(500)
    ]
    ranked = with_global_row_number(
        create_dataframe(spark, rows, "key long, total decimal(28,2)"),
        [F.desc("total"), "key"],
        {"sum": "total"},
    )
    rows.sort(key=lambda row: (-row[1], row[0]))
    running_totals = accumulate(total for _, total in rows)
    assert_same_rows(
        ranked,
        [
            (*row, rank, total)
            for rank, (row, total) in enumerate(zip(rows, running_totals), 1)
        ],
    )
    assert len(ranked.inputFiles()) == 3


def test_top_k_applies_limit_before_shuffle(skewed):
    assert "TakeOrderedAndProject" in get_final_plan(top_k(skewed, ["value"], 3))
    per_group = top_k_per_group(skewed, "key", ["value"], 3)
    assert "row_number(), 3, Partial" in get_final_plan(per_group)
    assert set(Counter(row.key for row in per_group.collect()).values()) == {3}


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "ReadSchema: struct<item_id:bigint>" in get_final_plan(
            catalogue.ratings_per_item(spark, sample_tables)
        )
        assert "EqualTo(entry_type,TMIN)" in get_final_plan(
            summaries.coldest_station_per_day(spark, sample_tables)
        )
        lookup_plan = get_final_plan(
            lookup_partners(similarity.item_pair_similarity(spark, sample_tables), 7)
        )
        assert "Or(EqualTo(item_a,7),EqualTo(item_b,7))" in lookup_plan


def test_single_item_lookup_uses_data_skipping(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path,
        ratings=[(item // 11, item, 4.0, None) for item in range(33_000)],
        item_names=[],
    )
    similar_items = similarity.similar_items_for_all(
        spark, input_dir, tmp_path / "out", min_strength=0
    )
    assert (
        similar_items.count() == 330_000
        and count_scanned_rows(lookup_partners(similar_items, 12_345)) <= 40_000
    )
    result = similarity.similar_items_from_table(
        spark, input_dir, pairs=f"{tmp_path}/out/table", min_strength=0
    )
    assert [row.item_id for row in result.orderBy("place").collect()] == [
        0,
        1,
        2,
        3,
        4,
        5,
        6,
        8,
        9,
        10,
    ]


def test_parsing_splits_each_line_once_without_python_udfs(spark, sample_tables):
    plan = get_final_plan(
        read_records(spark, sample_tables, layouts.TIMED_RATINGS).filter(
            "rating > 4 AND item_id = 7"
        )
    )
    assert plan.count("split(") == 1 and "Python" not in plan


def test_closing_graph_does_not_unpersist_other_graph_with_same_edges(spark):
    edges = spark.range(20).selectExpr("id AS src", "id + 1 AS dst")
    initial_rdd_ids = set(spark._jsc.getPersistentRDDs())
    with Graph(edges):
        cached_rdd_ids = set(spark._jsc.getPersistentRDDs()) - initial_rdd_ids
        with Graph(edges) as other_graph:
            assert other_graph.n_nodes == 21
        assert (
            cached_rdd_ids
            and cached_rdd_ids == set(spark._jsc.getPersistentRDDs()) - initial_rdd_ids
        )
    assert not set(spark._jsc.getPersistentRDDs()) - initial_rdd_ids
