"""Restore pages that a crawler didn't store again because the server returned "304 Not Modified".

Such a revisit record has headers but no payload. It refers to the latest earlier full response for
the same canonical URL, provided that their validators match (RFC 9111, 4.3.4). The revisit's
headers then update those of the stored response.

The as-of join is implemented as a running maximum over each URL's captures, so a revisit matches at
most one response, and a heavily skewed URL is scanned in slices. Payloads are left out of the as-of
join and are joined back by digest at the end.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    lit,
    lower,
    sha2,
    struct,
    trim,
    when,
)

from casario.llm.warc import canonicalize_url, get_header
from casario.operators.hot_keys import SALT_COLUMN, salt_join_inputs
from casario.operators.ordered import RunningAggregate, with_preceding_aggregates
from casario.sinks.scratch import materialize

# Headers that a 304 may update. None of them describes the stored payload or the connection.
PERMITTED_HEADERS = (
    "Age",
    "Cache-Control",
    "Content-Location",
    "Date",
    "ETag",
    "Expires",
    "Last-Modified",
    "Vary",
)

RESOLVED = "resolved"
NO_EARLIER_RESPONSE = "no_earlier_response"
VALIDATOR_MISMATCH = "validator_mismatch"
VALIDATOR_MISSING = "validator_missing"


def resolve_revisits(
    captures: DataFrame, permitted_headers: Sequence[str] = PERMITTED_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit in `captures`, the output of `warc.parse_records`.

    Each row has the revisit's `record_id`, canonical `url` and `captured_at`, plus the
    `original_id` and `original_at` of the latest earlier non-truncated response with status 200.
    `outcome` is one of:

    - 'resolved': the revisit's ETag matches (or its Last-Modified, if it has no ETag), or neither
      side has a validator. The merged `headers`, `payload` and `payload_sha256` are populated only
      for this outcome;
    - 'validator_mismatch': the page changed in between, and that version wasn't captured;
    - 'validator_missing': the response has a validator, but the revisit has none;
    - 'no_earlier_response': none was found, or the revisit has no URL or timestamp.

    The response must be strictly earlier than the revisit. Timestamp ties between responses go to
    the greatest `record_id`. Duplicate revisits are preserved, while duplicate responses don't
    affect the result. Payloads may be empty or of any length. Other columns and record types are
    ignored, and empty input returns no rows.
    """
    is_revisit = (col("warc_type") == "revisit") & (
        col("profile").endswith("/server-not-modified") | (col("status") == 304)
    )
    is_full_response = (
        (col("warc_type") == "response")
        & (col("status") == 200)
        & ~col("truncated").eqNullSafe(True)
        & (trim("target_uri") != "")
        & col("captured_at").isNotNull()
    )
    digest = sha2("payload", 256).alias("payload_sha256")
    timeline = materialize(
        captures.filter(is_revisit | is_full_response).select(
            "record_id",
            canonicalize_url(col("target_uri")).alias("url"),
            "captured_at",
            (col("warc_type") == "response").alias("is_response"),
            "headers",
            digest,
        )
    )
    revisits = materialize(
        _with_resolution(_with_original_response(timeline), permitted_headers)
    )
    payloads = captures.filter(is_full_response).select(digest, "payload")
    revisits, payloads = salt_join_inputs(
        revisits, payloads, ["payload_sha256"], ["record_id", "captured_at"]
    )
    join_keys = ["payload_sha256", SALT_COLUMN]
    # The join reuses the partitioning from deduplication, so payloads are shuffled only once.
    restored = revisits.join(payloads.dropDuplicates(join_keys), join_keys, "left")
    return restored.select(*revisits.drop(SALT_COLUMN).columns, "payload")


def _with_original_response(timeline: DataFrame) -> DataFrame:
    """Return the revisits with the latest earlier response as `original` (null if none exists)."""
    response = struct("captured_at", "record_id", "payload_sha256", "headers")
    aggs = {"original": RunningAggregate(F.max, when(col("is_response"), response))}
    order_by = ["captured_at", "is_response", "record_id"]
    return with_preceding_aggregates(timeline, ["url"], order_by, aggs).filter(
        ~col("is_response")
    )


def _with_resolution(
    revisits: DataFrame, permitted_headers: Sequence[str]
) -> DataFrame:
    headers = col("headers")
    stored_headers = col("original.headers")
    outcome = when(col("original").isNull(), NO_EARLIER_RESPONSE).otherwise(
        _compare_validators(headers, stored_headers)
    )
    is_resolved = col("outcome") == RESOLVED
    return revisits.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "captured_at",
        "outcome",
        col("original.record_id").alias("original_id"),
        col("original.captured_at").alias("original_at"),
        when(
            is_resolved, _merge_headers(headers, stored_headers, permitted_headers)
        ).alias("headers"),
        when(is_resolved, col("original.payload_sha256")).alias("payload_sha256"),
    )


def _compare_validators(headers: Column, stored_headers: Column) -> Column:
    """Compare validators. A strong ETag must match exactly; a weak ETag matches either form."""
    etag = get_header(headers, "ETag")
    stored_etag = get_header(stored_headers, "ETag")
    date = get_header(headers, "Last-Modified")
    stored_date = get_header(stored_headers, "Last-Modified")

    def to_outcome(is_match: Column) -> Column:
        return when(is_match, RESOLVED).otherwise(VALIDATOR_MISMATCH)

    return (
        when(
            etag.isNotNull(),
            to_outcome(etag.isin(stored_etag, concat(lit("W/"), stored_etag))),
        )
        .when(date.isNotNull(), to_outcome(date == stored_date))
        .when(coalesce(stored_etag, stored_date).isNull(), RESOLVED)
        .otherwise(VALIDATOR_MISSING)
    )


def _merge_headers(
    headers: Column, stored_headers: Column, permitted_headers: Sequence[str]
) -> Column:
    """Append the revisit's permitted headers to the stored ones, replacing any of the same name."""
    names = [name.lower() for name in permitted_headers]
    updates = F.filter(
        coalesce(headers, array()), lambda new: lower(new["name"]).isin(names)
    )

    def is_retained(old: Column) -> Column:
        return ~exists(
            updates, lambda new: lower(new["name"]).eqNullSafe(lower(old["name"]))
        )

    return concat(F.filter(coalesce(stored_headers, array()), is_retained), updates)
