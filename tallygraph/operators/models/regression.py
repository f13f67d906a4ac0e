"""Closed-form least-squares regressions, computed from a few aggregates without iteration."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph import scratch
from tallygraph.functions.measures import WIDE_INTEGER_TYPE, to_fahrenheit
from tallygraph.operators.skew import join_dimension
from tallygraph.operators.weather import DAILY_LOW, filter_dated_readings

DAYS_PER_YEAR = 365.25


def fit_friends_by_age(people: DataFrame) -> DataFrame:
    """Return the row count and mean number of friends per age, with a linear regression fitted over all people."""
    n = F.col("n")
    age = F.col("age").cast("double")
    friends = F.col("friends")
    total_friends = F.sum(F.col("num_friends").cast(WIDE_INTEGER_TYPE)).cast("double")
    age_stats = scratch.save(
        people.groupBy("age").agg(
            F.count("*").alias("n"), total_friends.alias("friends")
        ),
        mean_age=F.sum(n * age) / F.sum(n),
        mean_friends=F.sum(friends) / F.sum(n),
    )
    mean_age = F.lit(age_stats.measures["mean_age"])
    mean_friends = F.lit(age_stats.measures["mean_friends"])
    centered_age = age - mean_age
    slope_expr = F.try_divide(
        F.sum(centered_age * (friends - n * mean_friends)),
        F.sum(n * centered_age * centered_age),
    )
    slope = F.lit(
        age_stats.rows.agg(F.when(F.count("*") > 1, slope_expr)).first()[0]
    ).cast("double")
    return age_stats.rows.select(
        "age",
        "n",
        (friends / n).alias("mean_friends"),
        (mean_friends + slope * centered_age).alias("fitted"),
        slope.alias("slope"),
        (mean_friends - slope * mean_age).alias("intercept"),
    )


def fit_seasonal_cycles(weather: DataFrame, min_months: int = 6) -> DataFrame:
    """Fit level + a*cos(t) + b*sin(t) to the daily lows of each station covering at least ``min_months`` calendar months.

    The first pass aggregates the covariances, which give a and b in closed form. The second computes the residuals and
    counts as outliers those whose magnitude exceeds both 1 degree Fahrenheit and three times the RMSE.
    """
    angle = 2 * math.pi * F.dayofyear("obs_date") / DAYS_PER_YEAR
    observations = filter_dated_readings(weather, DAILY_LOW).select(
        "station_id",
        F.expr("shiftleft(1, month(obs_date))").alias("month_bit"),
        to_fahrenheit(F.col("tenths")).alias("y"),
        F.cos(angle).alias("c"),
        F.sin(angle).alias("s"),
    )
    var_c = F.var_pop("c")
    var_s = F.var_pop("s")
    cov_cs = F.covar_pop("c", "s")
    cov_cy = F.covar_pop("c", "y")
    cov_sy = F.covar_pop("s", "y")
    a = F.try_divide(cov_cy * var_s - cov_sy * cov_cs, var_c * var_s - cov_cs * cov_cs)
    b = F.try_divide(cov_sy * var_c - cov_cy * cov_cs, var_c * var_s - cov_cs * cov_cs)
    station_fits = observations.groupBy("station_id").agg(
        F.bit_count(F.bit_or("month_bit")).alias("months"),
        a.alias("a"),
        b.alias("b"),
        (F.avg("y") - a * F.avg("c") - b * F.avg("s")).alias("level"),
        F.sqrt(F.greatest(F.var_pop("y") - a * cov_cy - b * cov_sy, F.lit(0.0))).alias(
            "spread"
        ),
    )

    residual = (
        F.col("y") - F.col("level") - F.col("a") * F.col("c") - F.col("b") * F.col("s")
    )
    with_coefficients = join_dimension(
        observations,
        scratch.with_size_stats(station_fits.filter(F.col("months") >= min_months)),
        "station_id",
    )
    return with_coefficients.groupBy("station_id").agg(
        F.count("*").alias("n"),
        F.round(F.max("level"), 6).alias("level_f"),
        F.round(F.hypot(F.max("a"), F.max("b")), 6).alias("amplitude_f"),
        F.round(F.sqrt(F.avg(residual * residual)), 6).alias("rmse_f"),
        F.count_if(F.abs(residual) > F.greatest(3 * F.col("spread"), F.lit(1.0))).alias(
            "n_outliers"
        ),
    )
