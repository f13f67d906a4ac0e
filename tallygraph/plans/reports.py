"""Report jobs that read raw text files directly.

Each job writes its result rows to ``output/table`` and the formatted lines, in order, to ``output/report``. Invalid
input lines are skipped, or fail the job if ``strict`` is set.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.functions import report_lines
from tallygraph.functions.report_lines import name_or_id, format_line
from tallygraph.operators import similarity, spending, weather
from tallygraph.operators.graph import adjacency, paths
from tallygraph.operators.ranking import with_global_row_number
from tallygraph.operators.summaries import count_by_key, int_mean_by_key
from tallygraph.plans import common
from tallygraph.plans.common import (
    ITEM,
    SOURCE,
    TARGET,
    TOP,
    Output,
    resolve_output_folder,
)
from tallygraph.scratch import materialize
from tallygraph.sources import layouts
from tallygraph.sources.inputs import Inputs, read_records
from tallygraph.sources.sinks import write_report, write_table


def rating_histogram(
    spark: SparkSession, inputs: Inputs, output: Output = None, *, strict: bool = False
) -> DataFrame:
    """Count the occurrences of each rating value in the rating files.

    Values are compared as strings, so ``3`` and ``3.0`` are distinct and malformed ratings show up in the report.

    Reads ``rating_lines``.
    """
    counts = count_by_key(
        read_records(spark, inputs, layouts.RATING_TEXTS, strict), "rating"
    )
    return _publish_report(
        with_global_row_number(counts, ["rating"]),
        format_line(report_lines.KEY_AND_VALUE, "rating", "n"),
        output,
    )


def spend_per_customer(
    spark: SparkSession, inputs: Inputs, output: Output = None, *, strict: bool = False
) -> DataFrame:
    """Compute each customer's total spend from the purchase files, ranked in descending order.

    Reads ``purchase_lines``.
    """
    ranked = spending.rank_customers(
        read_records(spark, inputs, layouts.PURCHASES, strict)
    )
    return _publish_report(
        ranked,
        format_line(
            report_lines.CUSTOMER_SPEND, "customer_id", F.col("total").cast("string")
        ),
        output,
    )


def mean_friends_by_name(
    spark: SparkSession, inputs: Inputs, output: Output = None, *, strict: bool = False
) -> DataFrame:
    """Compute the mean friend count, truncated toward zero, for each first name in the people files.

    Reads ``people_lines``.
    """
    return _report_mean_friends(
        read_records(spark, inputs, layouts.PEOPLE, strict), "first_name", output
    )


def mean_friends_by_age(
    spark: SparkSession, inputs: Inputs, output: Output = None, *, strict: bool = False
) -> DataFrame:
    """Compute the mean friend count, truncated toward zero, for each age in the people files.

    Reads ``people_lines``.
    """
    return _report_mean_friends(
        read_records(spark, inputs, layouts.PEOPLE, strict), "age", output
    )


def min_temperature_by_station(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    *,
    entry_type: str = weather.DAILY_LOW,
    strict: bool = False,
) -> DataFrame:
    """Compute each station's minimum temperature from the weather files, in degrees Fahrenheit.

    Reads ``weather_lines``.
    """
    min_temps = weather.station_minimum(
        read_records(spark, inputs, layouts.WEATHER, strict), entry_type
    )
    report_line = format_line(report_lines.STATION_MINIMUM, "station_id", "min_temp_f")
    return _publish_report(
        with_global_row_number(min_temps, ["station_id"]), report_line, output
    )


def top_items_join(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    *,
    k: int = TOP,
    strict: bool = False,
) -> DataFrame:
    """List the most rated items after an inner join with titles. An item appears once per matching title line.

    Reads ``rating_lines`` and ``item_name_lines``.
    """
    counts = count_by_key(
        read_records(spark, inputs, layouts.RATINGS, strict), "item_id"
    )
    ranked = common.load_item_names(spark, inputs, strict).name_then_rank(
        counts, [F.desc("n"), "item_id"], k
    )
    return _report_popular_items(ranked, output)


def top_items_lookup(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    *,
    k: int = TOP,
    strict: bool = False,
) -> DataFrame:
    """List the most rated items, each with its latest title.

    A top-k item without a title keeps its rank but has no report line. In strict mode, it fails the job.

    Reads ``rating_lines`` and ``item_name_lines``.
    """
    counts = count_by_key(
        read_records(spark, inputs, layouts.RATINGS, strict), "item_id"
    )
    name_lookup = common.load_item_names(spark, inputs, strict)
    return _report_popular_items(
        name_lookup.rank_then_name(counts, [F.desc("n"), "item_id"], k, strict), output
    )


def top_nodes_by_degree(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    *,
    k: int = TOP,
    strict: bool = False,
) -> DataFrame:
    """List the highest-degree nodes after an inner join with names. A node appears once per matching name line.

    Reads ``adjacency_lines`` and ``node_name_lines``.
    """
    degrees = adjacency.node_degrees(
        read_records(spark, inputs, layouts.ADJACENCY, strict)
    )
    name_lookup = common.load_node_names(spark, inputs, strict)
    ranked = name_lookup.name_then_rank(degrees, [F.desc("degree"), "node_id"], k)
    report_line = format_line(report_lines.POPULAR_NODE, "node_name", "degree")
    return _publish_report(
        ranked.select("place", "node_id", "node_name", "degree"), report_line, output
    )


def similar_items(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    *,
    item_id: int = ITEM,
    k: int = TOP,
    min_score: float = similarity.MIN_SCORE,
    min_strength: int = similarity.MIN_STRENGTH,
    strict: bool = False,
) -> DataFrame:
    """List the items most similar to ``item_id`` by cosine similarity of ratings, with their latest titles.

    The report shows an item without a title as ``#id``. In strict mode, a missing title fails the job.

    Reads ``rating_lines`` and ``item_name_lines``.
    """
    output_dir = resolve_output_folder(spark, output)
    name_lookup = common.load_item_names(spark, inputs, strict)
    ratings = materialize(read_records(spark, inputs, layouts.RATINGS, strict))
    candidates = similarity.compute_item_partners(ratings, item_id)
    neighbors = candidates.filter(similarity.is_similar(min_score, min_strength))
    top_items = name_lookup.rank_then_name(
        neighbors, similarity.similarity_sort_order("item_id"), k, strict
    )
    table = write_table(
        top_items.select("place", "item_id", "item_name", "score", "strength"),
        f"{output_dir}/table",
    )

    title = name_or_id("item_name", "item_id")
    header = name_lookup.of(item_id, strict).select(
        F.lit(0), format_line(report_lines.SIMILAR_HEADING, F.lit(k), title)
    )
    body = table.select(
        "place",
        format_line(report_lines.SIMILAR_ITEM, title, "score", "strength").alias(
            "report_line"
        ),
    )
    write_report(body.union(header), f"{output_dir}/report")
    return table


def degrees_of_separation(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    *,
    source: int = SOURCE,
    target: int = TARGET,
    max_depth: int = paths.MAX_DEPTH,
    strict: bool = False,
) -> DataFrame:
    """Find the shortest-path distance between two nodes and count the edges that reach the target on the last hop.

    The report is empty if the target is not reachable within ``max_depth`` hops.

    Reads ``adjacency_lines``.
    """
    output_dir = resolve_output_folder(spark, output)
    edges = common.materialize_adjacency_lists(spark, inputs, strict)
    table = write_table(
        paths.separation(edges, source, target, max_depth), f"{output_dir}/table"
    )
    report_rows = table.filter("found").withColumn(
        "report_line", format_line(report_lines.TARGET_HIT, "arrivals")
    )
    write_report(report_rows, f"{output_dir}/report", order="source_id")
    return table


def _report_mean_friends(people: DataFrame, key: str, output: Output) -> DataFrame:
    means = int_mean_by_key(people, key, "num_friends", "mean_friends")
    return _publish_report(
        with_global_row_number(means, [key]),
        format_line(report_lines.KEY_AND_VALUE, key, "mean_friends"),
        output,
    )


def _report_popular_items(ranked: DataFrame, output: Output) -> DataFrame:
    report_line = format_line(report_lines.POPULAR_ITEM, "item_name", "n")
    return _publish_report(
        ranked.select("place", "item_id", "item_name", "n"), report_line, output
    )


def _publish_report(
    ranked: DataFrame, report_line: Column, output: Output
) -> DataFrame:
    output_dir = resolve_output_folder(ranked.sparkSession, output)
    table = write_table(
        ranked.withColumn("report_line", report_line), f"{output_dir}/table"
    )
    write_report(table, f"{output_dir}/report")
    return table
