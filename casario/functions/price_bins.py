"""Price bins for the standard reports, and the crawler's search price band."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Maps each bin label to its exclusive upper bound.
BIN_UPPER_BOUNDS = {
    "<100K": 100_000,
    "100K-200K": 200_000,
    "200K-300K": 300_000,
    "300K-400K": 400_000,
    "400K-500K": 500_000,
}
TOP_BIN = ">=500K"
PRICE_BINS = [*BIN_UPPER_BOUNDS, TOP_BIN]

# Minimum and maximum price of the crawler's searches (inclusive).
CRAWL_PRICE_BAND = (100_000, 500_000)


def price_bin(price: Column) -> Column:
    """Return the bin label for a price. A null price indicates overflow and maps to the top bin."""
    bin_cases = [
        when(price < bound, label) for label, bound in BIN_UPPER_BOUNDS.items()
    ]
    return coalesce(*bin_cases, lit(TOP_BIN))
