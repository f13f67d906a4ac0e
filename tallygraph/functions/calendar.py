"""Date and time arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallygraph.functions.measures import truncating_divide

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def time_bucket(timestamp: Column, bucket_micros: int) -> Column:
    """Return a timestamp's bucket index, counting buckets of ``bucket_micros`` microseconds from the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    return truncating_divide(
        epoch_micros - F.pmod(epoch_micros, F.lit(bucket_micros)), F.lit(bucket_micros)
    )


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, MICROS_PER_DAY).cast("int"))
