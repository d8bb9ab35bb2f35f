"""Predicates on the crawler's HTTP responses."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from casario.functions.html_blocks import JSONLD_MEDIA_TYPE

HTTP_OK = 200


def is_successful() -> Column:
    """Return whether the response status is 200; false if there was no response."""
    return col("status_code").eqNullSafe(HTTP_OK)


def is_successful_with_jsonld() -> Column:
    """Return whether the request succeeded and the page has JSON-LD, which bot challenges lack."""
    return is_successful() & coalesce(
        col("html").contains(JSONLD_MEDIA_TYPE), lit(False)
    )
