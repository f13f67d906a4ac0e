"""Customer spend metrics over purchases (``customer_id, amount``). Sums are exact and net of refunds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.functions.measures import MONEY_TOTAL_TYPE
from tallygraph.operators.ranking import with_global_row_number
from tallygraph.operators.summaries import quantiles_by_key
from tallygraph.scratch import materialize


def customer_totals(purchases: DataFrame) -> DataFrame:
    """Return ``customer_id, total, n``, ignoring rows with a null customer or amount. Supports batch and streaming."""
    valid_df = purchases.filter(F.isnotnull("customer_id") & F.isnotnull("amount"))
    total = F.sum("amount").cast(MONEY_TOTAL_TYPE)
    return valid_df.groupBy("customer_id").agg(
        total.alias("total"), F.count("*").alias("n")
    )


def rank_customers(purchases: DataFrame, running_total: bool = False) -> DataFrame:
    """Rank all customers by descending ``total`` spend, with the rank in ``place``."""
    running_sums = {"running_total": "total"} if running_total else None
    return with_global_row_number(
        customer_totals(purchases).drop("n"),
        [F.desc("total"), "customer_id"],
        running_sums,
    )


def spend_concentration(purchases: DataFrame) -> DataFrame:
    """Return the ranked customers with the cumulative spend and its share of the grand total at each rank."""
    ranked_df = rank_customers(purchases, running_total=True)
    grand_total = ranked_df.agg(F.sum("total").cast("double")).scalar()
    return ranked_df.withColumn(
        "running_share",
        F.try_divide(F.col("running_total").cast("double"), grand_total),
    )


def spend_quantiles(
    purchases: DataFrame, percentiles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Return ``pct, n_customers, approx_total``, with an actual customer total approximating each percentile."""
    totals_df = materialize(customer_totals(purchases).select("total"))
    summary_df = quantiles_by_key(
        totals_df, [], "total", [pct / 100 for pct in percentiles], accuracy
    )
    percentiles_df = summary_df.select(
        "n", F.explode(F.map_from_arrays(F.lit(list(percentiles)), "quantiles"))
    )
    return percentiles_df.select("key", "n", "value").toDF(
        "pct", "n_customers", "approx_total"
    )
