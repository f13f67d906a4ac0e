"""Ingestion jobs that parse raw text files into typed tables.

Each loader writes one row per valid line to ``output/table``. Invalid lines are written to ``output/rejected`` with
their file, position and rejection reason, or fail the job if ``strict`` is set.
"""

from pyspark.sql import DataFrame, SparkSession

from tallygraph.operators import validation
from tallygraph.plans.common import Output, load_edges, resolve_output_folder
from tallygraph.sources import layouts
from tallygraph.sources.inputs import Inputs, read_lines
from tallygraph.sources.sinks import write_table


def read_ratings(
    spark: SparkSession, inputs: Inputs, output: Output = None, *, strict: bool = False
) -> DataFrame:
    """Load tab-separated rating files. A missing or unparsable timestamp becomes null and does not reject the line.

    Reads ``rating_lines``.
    """
    return _ingest_table(spark, inputs, output, layouts.TIMED_RATINGS, strict)


def read_item_names(
    spark: SparkSession, inputs: Inputs, output: Output = None, *, strict: bool = False
) -> DataFrame:
    """Load pipe-separated title files. Invalid UTF-8 bytes are replaced with U+FFFD.

    Reads ``item_name_lines``.
    """
    return _ingest_table(spark, inputs, output, layouts.ITEM_NAMES, strict)


def read_purchases(
    spark: SparkSession, inputs: Inputs, output: Output = None, *, strict: bool = False
) -> DataFrame:
    """Load comma-separated purchase files, parsing amounts as exact decimals with cent precision.

    Reads ``purchase_lines``.
    """
    return _ingest_table(spark, inputs, output, layouts.PURCHASES, strict)


def read_people(
    spark: SparkSession, inputs: Inputs, output: Output = None, *, strict: bool = False
) -> DataFrame:
    """Load comma-separated people files. Case, whitespace and quotes in names are preserved.

    Reads ``people_lines``.
    """
    return _ingest_table(spark, inputs, output, layouts.PEOPLE, strict)


def read_weather(
    spark: SparkSession, inputs: Inputs, output: Output = None, *, strict: bool = False
) -> DataFrame:
    """Load comma-separated weather station readings of every entry type, without unit conversion.

    Reads ``weather_lines``.
    """
    return _ingest_table(spark, inputs, output, layouts.WEATHER, strict)


def read_adjacency(
    spark: SparkSession, inputs: Inputs, output: Output = None, *, strict: bool = False
) -> DataFrame:
    """Load adjacency files as one adjacency list per line. A single malformed id invalidates the whole line.

    Reads ``adjacency_lines``.
    """
    return _ingest_table(spark, inputs, output, layouts.ADJACENCY, strict)


def read_quoted_names(
    spark: SparkSession, inputs: Inputs, output: Output = None, *, strict: bool = False
) -> DataFrame:
    """Load files of ids and quoted names.

    Lines without a name are skipped, even in strict mode. Only a malformed id makes a line invalid.

    Reads ``node_name_lines``.
    """
    return _ingest_table(spark, inputs, output, layouts.NODE_NAMES, strict)


def adjacency_to_edges(
    spark: SparkSession, inputs: Inputs, output: Output = None, *, strict: bool = False
) -> DataFrame:
    """Convert adjacency files to an edge table with one row per listed neighbor.

    Reads ``adjacency_lines``.
    """
    return write_table(
        load_edges(spark, inputs, strict),
        f"{resolve_output_folder(spark, output)}/table",
    )


def validate_input_files(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Report which rating, purchase, people and weather files would fail in strict mode, where and why.

    Invalid lines are written to ``output/quarantine``.

    Reads ``rating_lines``, ``purchase_lines``, ``people_lines`` and ``weather_lines``.
    """
    output_dir = resolve_output_folder(spark, output)
    delimited_layouts = (
        layouts.RATINGS,
        layouts.PURCHASES,
        layouts.PEOPLE,
        layouts.WEATHER,
    )
    lines_by_layout = {
        layout: read_lines(spark, inputs, layout.table, numbered=True)
        for layout in delimited_layouts
    }
    invalid_lines = write_table(
        validation.find_invalid_lines(lines_by_layout), f"{output_dir}/quarantine"
    )
    return write_table(
        validation.summarize_file_validation(lines_by_layout, invalid_lines),
        f"{output_dir}/table",
    )


def _ingest_table(
    spark: SparkSession,
    inputs: Inputs,
    output: Output,
    layout: layouts.Layout,
    strict: bool,
) -> DataFrame:
    output_dir = resolve_output_folder(spark, output)
    lines = read_lines(spark, inputs, layout.table, numbered=True)
    if not strict:
        write_table(layout.rejects(lines), f"{output_dir}/rejected")
    return write_table(layout.records(lines, strict), f"{output_dir}/table")
