"""Read plain text files as a DataFrame of ``line_id, file_name, line``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.operators.ranking import with_global_row_number
from tallygraph.operators.skew import join_dimension
from tallygraph.scratch import materialize


def to_unnumbered_lines(scan: DataFrame) -> DataFrame:
    """Convert a batch or streaming text scan to lines with a null ``line_id``. ``file_name`` is the full file path."""
    return scan.select(
        F.lit(None).cast("long").alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line"),
    )


def read_text_lines(
    spark: SparkSession, path: str, numbered: bool = False
) -> DataFrame:
    """Read a text file, folder or glob.

    With ``numbered``, ``line_id`` is a 1-based sequence across all files in name order. This materializes the lines,
    because two scans may split the files differently, so enable it only for jobs that need line numbers.
    """
    scan = spark.read.text(path)
    if not numbered:
        return to_unnumbered_lines(scan)
    lines = materialize(
        scan.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line"),
        )
    )
    block_keys = ["file_name", "block"]
    blocks = lines.groupBy(*block_keys).agg(
        F.count("*").alias("n"), F.max("position").alias("last_position")
    )
    blocks = with_global_row_number(blocks, block_keys, running={"last_line_id": "n"})
    line_id = F.col("last_line_id") - (F.col("last_position") - F.col("position"))
    return join_dimension(lines, blocks, block_keys).select(
        line_id.alias("line_id"), "file_name", "line"
    )
