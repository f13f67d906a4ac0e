"""Temperature aggregations over readings: ``station_id, obs_date, entry_type, tenths`` (tenths of a degree Celsius).

Station IDs and entry types are matched exactly, and outliers are not filtered. Minimums and maximums are computed
in tenths and then converted to Fahrenheit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygraph.functions.measures import to_fahrenheit, is_finite

# Entry types for the daily minimum and maximum temperature.
DAILY_LOW = "TMIN"
DAILY_HIGH = "TMAX"


def readings(weather: DataFrame, *entry_types: str) -> DataFrame:
    """Return the rows of the given entry types with a non-null station and a finite value."""
    return weather.filter(
        F.col("entry_type").isin(*entry_types)
        & F.isnotnull("station_id")
        & is_finite("tenths")
    )


def filter_dated_readings(weather: DataFrame, *entry_types: str) -> DataFrame:
    """Return the ``readings`` that also have a non-null date."""
    return readings(weather, *entry_types).filter(F.isnotnull("obs_date"))


def station_minimum(weather: DataFrame, entry_type: str = DAILY_LOW) -> DataFrame:
    """Return each station's minimum reading of the given entry type as ``min_temp_f``."""
    return (
        readings(weather, entry_type)
        .groupBy("station_id")
        .agg(to_fahrenheit(F.min("tenths")).alias("min_temp_f"))
    )


def record_lows(weather: DataFrame) -> DataFrame:
    """Return each station's record low and the earliest known date it occurred. Supports batch and streaming."""
    record_low = F.min(
        F.struct("tenths", F.isnull("obs_date").alias("undated"), "obs_date")
    ).alias("record")
    record_lows_df = readings(weather, DAILY_LOW).groupBy("station_id").agg(record_low)
    low = to_fahrenheit(F.col("record.tenths"))
    return record_lows_df.select(
        "station_id",
        low.alias("min_temp_f"),
        F.col("record.obs_date").alias("record_date"),
    )


def daily_ranges(weather: DataFrame) -> DataFrame:
    """Return the low, high and range for each station and day with both readings. Supports batch and streaming."""
    low = to_fahrenheit(F.col("low"))
    high = to_fahrenheit(F.col("high"))
    complete_days_df = _daily_extremes(weather).dropna(subset=["low", "high"])
    return complete_days_df.select(
        "station_id",
        "obs_date",
        low.alias("min_temp_f"),
        high.alias("max_temp_f"),
        (high - low).alias("range_f"),
    )


def monthly_extremes(weather: DataFrame) -> DataFrame:
    """Return the minimum and maximum temperature and the number of frost days per station and month."""
    by_station_month = _daily_extremes(weather).groupBy(
        "station_id", F.trunc("obs_date", "month").alias("month_start")
    )
    return by_station_month.agg(
        to_fahrenheit(F.min("low")).alias("min_temp_f"),
        to_fahrenheit(F.max("high")).alias("max_temp_f"),
        F.count_if(F.col("low") < 0).alias("frost_days"),
    )


def coldest_per_day(weather: DataFrame) -> DataFrame:
    """Return each day's coldest station (ties broken by station ID), its low and the number of reporting stations."""
    lows_df = (
        filter_dated_readings(weather, DAILY_LOW)
        .groupBy("obs_date", "station_id")
        .agg(F.min("tenths").alias("low"))
    )
    coldest = F.min(F.struct("low", "station_id"))
    return lows_df.groupBy("obs_date").agg(
        coldest["station_id"].alias("station_id"),
        to_fahrenheit(coldest["low"]).alias("min_temp_f"),
        F.count("*").alias("n_stations"),
    )


def interpolate_daily_lows(weather: DataFrame) -> DataFrame:
    """Return each station's low for every day from its first reading to its last.

    Missing days are linearly interpolated between the nearest readings, and ``gap_days`` is the length of the gap.
    Readings are first aggregated to one per day, so a station's window partition is bounded by its date range.
    """
    daily_lows = filter_dated_readings(weather, DAILY_LOW).groupBy(
        "station_id", "obs_date"
    )
    daily_lows = daily_lows.agg(to_fahrenheit(F.min("tenths")).alias("low"))
    station_window = Window.partitionBy("station_id").orderBy("obs_date")
    days = F.col("days")
    step = F.col("step")
    low = F.col("low")
    days_to_next = F.coalesce(
        F.datediff(F.lead("obs_date").over(station_window), "obs_date"), F.lit(1)
    )
    intervals_df = daily_lows.withColumns(
        {"days": days_to_next, "next_low": F.lead(low).over(station_window)}
    )
    return intervals_df.withColumn(
        "step", F.explode(F.sequence(F.lit(0), days - 1))
    ).select(
        "station_id",
        F.date_add("obs_date", step).alias("obs_date"),
        F.when(step == 0, low)
        .otherwise(low + (F.col("next_low") - low) * (step / days))
        .alias("min_temp_f"),
        F.when(step == 0, 0).otherwise(days - 1).alias("gap_days"),
    )


def _daily_extremes(weather: DataFrame) -> DataFrame:
    def value_for_type(entry_type: str) -> Column:
        return F.when(F.col("entry_type") == entry_type, F.col("tenths"))

    by_station_day = filter_dated_readings(weather, DAILY_LOW, DAILY_HIGH).groupBy(
        "station_id", "obs_date"
    )
    return by_station_day.agg(
        F.min(value_for_type(DAILY_LOW)).alias("low"),
        F.max(value_for_type(DAILY_HIGH)).alias("high"),
    )
