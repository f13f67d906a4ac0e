"""Per-key aggregations. All use map-side partial aggregation, so a hot key shuffles only one row per task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.functions.measures import WIDE_INTEGER_TYPE, truncating_divide
from tallygraph.operators.skew import join_dimension
from tallygraph.scratch import with_size_stats


def count_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Count the rows per key as ``n``. With no keys, return a single row with the total count."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def int_mean_by_key(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Return the mean of an integer column per key, truncated toward zero. The sum is widened to prevent overflow."""
    total = F.sum(F.col(value_col).cast(WIDE_INTEGER_TYPE))
    return df.groupBy(key).agg(
        truncating_divide(total, F.count(value_col)).alias(output_col)
    )


def last_value_by_key(
    df: DataFrame, key: str, value_col: str, order_col: str
) -> DataFrame:
    """Return the last non-null value and its ``order_col`` for each non-null key. ``order_col`` must be unique."""
    non_null_df = df.filter(F.isnotnull(key) & F.isnotnull(value_col))
    return non_null_df.groupBy(key).agg(
        F.max_by(value_col, order_col).alias(value_col),
        F.max(order_col).alias(order_col),
    )


def quantiles_by_key(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Sequence[float],
    accuracy: int,
) -> DataFrame:
    """Return ``n`` and a ``quantiles`` array per key, using input values with a rank error of at most ``n / accuracy``.

    Spark's sketch stores doubles, which lose precision for large integers and decimals. A second pass over ``df``
    therefore replaces each estimate with the smallest input value that casts to the same double.
    """
    double_value = F.col(value_col).cast("double")
    estimates_df = df.groupBy(*keys).agg(
        F.percentile_approx(double_value, list(probabilities), accuracy).alias(
            "_estimates"
        )
    )
    with_estimates_df = (
        join_dimension(df, with_size_stats(estimates_df), keys)
        if keys
        else df.withColumn("_estimates", estimates_df.scalar())
    )
    quantile_exprs = [
        F.min(F.when(double_value == F.col("_estimates")[i], F.col(value_col)))
        for i in range(len(probabilities))
    ]
    return (
        with_estimates_df.groupBy(*keys)
        .agg(F.count("*").alias("n"), F.array(*quantile_exprs).alias("quantiles"))
        .filter("n > 0")
    )
