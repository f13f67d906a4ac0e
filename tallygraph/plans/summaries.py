"""Summary jobs for purchases, people and weather readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.operators import spending, weather
from tallygraph.operators.summaries import quantiles_by_key
from tallygraph.plans.common import Output, resolve_output_folder
from tallygraph.sources import layouts
from tallygraph.sources.inputs import Inputs, read_records, read_table
from tallygraph.sources.sinks import write_table


def customer_spend_concentration(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank all customers by total spend and compute the cumulative revenue share at each rank.

    Reads ``purchases``.
    """
    return spending.spend_concentration(read_table(spark, inputs, "purchases"))


def approx_spend_quantiles(
    spark: SparkSession,
    inputs: Inputs,
    *,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of total spend per customer, for defining spending tiers.

    Reads ``purchases``.
    """
    return spending.spend_quantiles(read_table(spark, inputs, "purchases"), percents)


def approx_friend_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the median and 90th percentile of friend counts by age. Both are more robust to outliers than the mean.

    Reads ``people_lines``.
    """
    people = read_records(spark, inputs, layouts.PEOPLE)
    summary = quantiles_by_key(
        people, ["age"], "num_friends", [0.5, 0.9], accuracy=1000
    )
    return summary.select(
        "age",
        "n",
        F.col("quantiles")[0].alias("p50"),
        F.col("quantiles")[1].alias("p90"),
    )


def station_monthly_extremes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the minimum and maximum temperature and the number of frost days per station and month.

    Reads ``weather``.
    """
    return weather.monthly_extremes(read_table(spark, inputs, "weather"))


def coldest_station_per_day(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the coldest station for each day.

    Reads ``weather``.
    """
    return weather.coldest_per_day(read_table(spark, inputs, "weather"))


def fill_temperature_gaps(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Write each station's daily lows to ``output/table``, with missing days interpolated and flagged.

    Reads ``weather``.
    """
    daily_lows = weather.interpolate_daily_lows(read_table(spark, inputs, "weather"))
    return write_table(daily_lows, f"{resolve_output_folder(spark, output)}/table")
