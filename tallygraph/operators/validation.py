"""Validation of raw input files before a job reads them in strict mode."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.sources.layouts import BAD_NUMBER, BLANK, SHORT, Layout

_FILE_KEYS = ["table_name", "file_name"]


def find_invalid_lines(lines_by_layout: Mapping[Layout, DataFrame]) -> DataFrame:
    """Return the invalid lines of all inputs as ``table_name, line_id, file_name, line, problem``."""
    return _labelled(
        {
            layout: layout.rejects(lines_df)
            for layout, lines_df in lines_by_layout.items()
        }
    )


def summarize_file_validation(
    lines_by_layout: Mapping[Layout, DataFrame], invalid_df: DataFrame
) -> DataFrame:
    """Return each file's line counts by validation result, its first invalid line and whether it passes.

    ``invalid_df`` is the output of ``find_invalid_lines``. Valid counts are derived by subtracting it from each
    file's line count, so no line is parsed twice.
    """
    file_names_df = _labelled(
        {
            layout: lines_df.select("file_name")
            for layout, lines_df in lines_by_layout.items()
        }
    )
    combined_df = file_names_df.unionByName(
        invalid_df.select(*_FILE_KEYS, "line_id", "problem"), allowMissingColumns=True
    )
    n_lines = F.count_if(F.isnull("problem"))
    n_invalid = F.count("problem")
    return combined_df.groupBy(*_FILE_KEYS).agg(
        (n_lines - n_invalid).alias("n_valid"),
        *(
            F.count_if(F.col("problem") == problem).alias(f"n_{problem}")
            for problem in (BLANK, SHORT, BAD_NUMBER)
        ),
        F.min("line_id").alias("first_bad_line_id"),
        (n_invalid == 0).alias("passes"),
    )


def _labelled(tables: Mapping[Layout, DataFrame]) -> DataFrame:
    labelled_dfs = (
        df.select(F.lit(layout.table).alias("table_name"), "*")
        for layout, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
