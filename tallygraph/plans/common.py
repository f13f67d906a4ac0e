"""Shared job defaults, input loaders and output path resolution."""

from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from tallygraph import scratch
from tallygraph.operators.graph.adjacency import to_edges
from tallygraph.operators.names import Names
from tallygraph.sources import layouts
from tallygraph.sources.inputs import Inputs, read_names, read_records, read_table

Output = str | PathLike | None

# Job defaults: the item ID, the source and target node IDs, and the top-k limit.
ITEM = 7
SOURCE = 5306
TARGET = 14
TOP = 10


def resolve_output_folder(spark: SparkSession, output: Output) -> str:
    """Return the given output folder, or a new path under the shared checkpoint folder if none is given."""
    return str(output).rstrip("/") if output else scratch.new_scratch_path(spark)


def item_names(spark: SparkSession, inputs: Inputs) -> Names:
    """Load the item name lookup from the typed ``item_names`` table."""
    return Names(read_table(spark, inputs, "item_names"))


def load_item_names(spark: SparkSession, inputs: Inputs, strict: bool = False) -> Names:
    """Load the item name lookup from the raw item name files."""
    return Names(read_names(spark, inputs, layouts.ITEM_NAMES, strict))


def load_node_names(spark: SparkSession, inputs: Inputs, strict: bool = False) -> Names:
    """Load the node name lookup from the raw character name files."""
    return Names(
        read_names(spark, inputs, layouts.NODE_NAMES, strict), "node_id", "node_name"
    )


def load_edges(spark: SparkSession, inputs: Inputs, strict: bool = False) -> DataFrame:
    """Load the edges from the raw adjacency files."""
    return to_edges(read_records(spark, inputs, layouts.ADJACENCY, strict))


def materialize_adjacency_lists(
    spark: SparkSession, inputs: Inputs, strict: bool = False
) -> DataFrame:
    """Parse the raw adjacency files once and materialize ``src`` and a ``dst`` array for graph searches to scan."""
    adjacency_df = read_records(spark, inputs, layouts.ADJACENCY, strict)
    return scratch.materialize(
        adjacency_df.selectExpr("node_id AS src", "neighbors AS dst")
    )
