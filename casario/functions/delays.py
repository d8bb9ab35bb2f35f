"""Column expressions for the latency between crawl events."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, unix_micros

LATE_AFTER = "1 HOUR"


def is_late() -> Column:
    """Return whether a file landed more than `LATE_AFTER` after its page was fetched."""
    return col("landed_at") > col("fetched_at") + expr(f"INTERVAL {LATE_AFTER}")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, rounded down; negative if `end` is earlier."""
    return floor((unix_micros(end) - unix_micros(start)) / 1_000_000)
