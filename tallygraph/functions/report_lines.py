"""Line templates and formatting helpers for the text reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report line templates, in java.util.Formatter syntax. Downstream consumers depend on this exact wording.
KEY_AND_VALUE = "(%s,%d)"
CUSTOMER_SPEND = "Customer: %03d,\tAmount: %s"
STATION_MINIMUM = "%s minimum temperature: %.2f F"
POPULAR_ITEM = "{movieId: %s, rating: %d}"
POPULAR_NODE = "Hero: %s, Rating: %d"
SIMILAR_HEADING = "Top %d similar movies for %s"
SIMILAR_ITEM = "%s\tscore: %s\tstrength: %d"
TARGET_HIT = "Hit the target character! From %d different direction(s)."


def format_line(template: str, *values: Column | str) -> Column:
    """Format a line from columns. Return null if any value is null, which omits the line from the report."""
    all_not_null = F.lit(True)
    for value in values:
        all_not_null &= F.isnotnull(value)
    return F.when(all_not_null, F.format_string(template, *values))


def name_or_id(name_col: str, id_col: str) -> Column:
    """Return the display name, falling back to ``#id`` if it is null."""
    return F.coalesce(name_col, F.format_string("#%d", id_col))
