"""Tests for resolving WARC revisits to originals. All records, URLs and headers are synthetic."""

import gzip
import random
from itertools import count

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from casario.llm.revisits import resolve_revisits
from casario.llm.warc import canonicalize_url, parse_records, read_warc_records

NOT_MODIFIED_PROFILE = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)
IDENTICAL_PAYLOAD_PROFILE = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def warc_record(
    record_type, record_id, url, seconds, status, headers=(), payload=b"", fields=()
):
    http = (
        "\r\n".join([f"HTTP/1.1 {status} Reason", *headers, "", ""]) if status else ""
    )
    block = http.encode("latin-1") + payload
    warc_headers = [
        "WARC/1.1",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *fields,
    ]
    if url is not None:
        warc_headers.append(f"WARC-Target-URI: {url}")
    if seconds is not None:
        warc_headers.append(
            f"WARC-Date: 2025-01-01T00:{seconds // 60:02d}:{seconds % 60:02d}Z"
        )
    return (
        "\r\n".join([*warc_headers, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def warc_response(
    record_id, url, seconds, *headers, status=200, payload=None, fields=()
):
    content = record_id.encode() if payload is None else payload
    return warc_record(
        "response", record_id, url, seconds, status, headers, content, fields
    )


def warc_revisit(record_id, url, seconds, *headers):
    return warc_record(
        "revisit", record_id, url, seconds, 304, headers, fields=[NOT_MODIFIED_PROFILE]
    )


def collect_resolved_revisits(spark, records):
    captures_df = parse_records(
        spark.createDataFrame(pa.table({"record": pa.array(records, pa.binary())}))
    )
    conflicting_columns = dict.fromkeys(
        ["url", "outcome", "original", "is_response", "_salt"], lit("extra")
    )
    return resolve_revisits(captures_df.withColumns(conflicting_columns)).collect()


def test_canonicalizes_url_variants(spark):
    expected = {
        "HTTP://User:pw@Example.ORG:80?b=2&utm_source=x&a=1#top": "http://example.org/?a=1&b=2",
        " https://example.org:443/Path/?gclid=1 ": "https://example.org/Path/",
        "https://example.org:80/a?": "https://example.org:80/a",
        "http://example.org:8080/a@b?utm=1": "http://example.org:8080/a@b?utm=1",
        "http://example.org/%7eana/%41%2f%c3%a9%zz%": "http://example.org/~ana/A%2F%C3%A9%zz%",
        "http://example.org/%2541?%62=%26&utm%5Fid=1&a=1": "http://example.org/%2541?a=1&b=%26",
        "http://example.org/a/./b/../c/%2E%2e/d": "http://example.org/a/d",
        "http://example.org/../../a/b/..": "http://example.org/a/",
        "http://example.org/a//.b/.../.?up=/../": "http://example.org/a//.b/.../?up=/../",
        "dns:Example.org": "dns:Example.org",
        None: None,
    }
    urls_df = spark.createDataFrame(pa.table({"url": list(expected)}))
    assert (
        dict(urls_df.select("url", canonicalize_url(col("url"))).collect()) == expected
    )


def test_cache_validators_determine_outcome(spark):
    monday = "Last-Modified: Mon, 02 Dec 2024 10:00:00 GMT"
    friday = "Last-Modified: Fri, 06 Dec 2024 10:00:00 GMT"
    cases = [
        (['ETag: "a"'], ['etag: "a"'], "resolved"),
        (['ETag: "a"'], ['ETag: W/"a"'], "resolved"),
        (['ETag: W/"a"'], ['ETag: W/"a"'], "resolved"),
        (['ETag: W/"a"'], ['ETag: "a"'], "validator_mismatch"),
        (['ETag: "a"', monday], ['ETag: "b"', monday], "validator_mismatch"),
        ([monday], ['ETag: "a"'], "validator_mismatch"),
        (['ETag: "a"', monday], [monday], "resolved"),
        ([monday], [friday], "validator_mismatch"),
        ([], [], "resolved"),
        ([monday], [], "validator_missing"),
    ]
    records = []
    for case_id, (original_headers, revisit_headers, _) in enumerate(cases):
        url = f"http://example.org/{case_id}"
        records += [
            warc_response("page", url, 0, *original_headers),
            warc_revisit(case_id, url, 1, *revisit_headers),
        ]
    actual = {
        int(row.record_id): (row.outcome, row.payload)
        for row in collect_resolved_revisits(spark, records)
    }
    expected = [(case[2], b"page" if case[2] == "resolved" else None) for case in cases]
    assert actual == dict(enumerate(expected))


def test_only_permitted_headers_are_refreshed(spark):
    url = "http://example.org/"
    payload = bytes(range(256)) * 2_000 + b"\r\n\r\n"
    original_headers = [
        'ETag: "a"',
        "Content-Type: text/html;\r\n  charset=é",
        "Vary: A",
        "vary: B",
        "Age: 5",
    ]
    revisit_headers = [
        "VARY: C",
        "Vary: D",
        'ETag: "a"',
        "Content-Type: text/plain",
        "Content-Length: 0",
    ]
    records = [
        warc_response("page", url, 0, *original_headers, payload=payload),
        warc_revisit("again", url, 9, *revisit_headers),
    ]
    (row,) = collect_resolved_revisits(spark, records)
    assert (row.original_id, row.payload) == ("page", payload)
    preserved_headers = ["Content-Type: text/html; charset=é", "Age: 5"]
    assert [": ".join(header) for header in row.headers] == [
        *preserved_headers,
        *revisit_headers[:3],
    ]


def test_handles_edge_case_records(spark):
    url = "http://example.org/"
    records = [
        warc_revisit("too early", url, 0),
        warc_response("first", url, 1, payload=b""),
        warc_revisit("same time", url, 1),
        warc_response("error", url, 2, status=503),
        warc_response("truncated", url, 3, fields=["WARC-Truncated: length"]),
        warc_response("cut short", url, 4)[:-6],
        *[warc_revisit("twice", "HTTP://EXAMPLE.org:80#top", 5)] * 2,
        *[warc_response("tie b", url, 6), warc_response("tie a", url, 6)] * 2,
        warc_record("revisit", "no block", url, 7, None, fields=[NOT_MODIFIED_PROFILE]),
        warc_record(
            "revisit", "other profile", url, 8, 200, fields=[IDENTICAL_PAYLOAD_PROFILE]
        ),
        warc_response("nowhere", None, 0),
        warc_response("never", url, None),
        warc_revisit("no url", None, 9),
        warc_revisit("no time", url, None),
        None,
        b"",
        b"\xff not a record",
    ]
    actual = [
        (row.record_id, row.original_id, row.payload)
        for row in collect_resolved_revisits(spark, records)
    ]
    unresolved = [
        (record_id, None, None)
        for record_id in ("no time", "no url", "same time", "too early")
    ]
    duplicates = [("twice", "first", b"")] * 2
    assert sorted(actual) == [("no block", "tie b", b"tie b"), *unresolved, *duplicates]
    assert collect_resolved_revisits(spark, []) == []


def test_resolution_with_skewed_urls_matches_brute_force(spark, low_hot_key_limit):
    rng = random.Random(2)
    record_ids = (f"{i:03d}" for i in count())

    def generate_visits(num_visits):
        pages = [rng.choice([0, 0, rng.randrange(40)]) for _ in range(num_visits)]
        return [
            (next(record_ids), f"http://example.org/{page}", rng.randrange(200))
            for page in pages
        ]

    responses = generate_visits(25)
    revisits = generate_visits(300)
    records = [
        *(warc_response(*visit) for visit in responses),
        *(warc_revisit(*visit) for visit in revisits),
    ]
    expected = {}
    for record_id, url, revisit_ts in revisits:
        earlier_responses = [
            (ts, key.encode())
            for key, response_url, ts in responses
            if response_url == url and ts < revisit_ts
        ]
        expected[record_id] = max(earlier_responses, default=(0, None))[1]
    actual = collect_resolved_revisits(spark, records)
    assert (
        len(actual) == 300
        and {row.record_id: row.payload for row in actual} == expected
    )


@pytest.mark.parametrize("name", ["crawl one.warc", "crawl.warc.gz"])
def test_splits_warc_files_by_content_length(spark, tmp_path, name):
    nested_record = warc_response("inner", "http://example.org/", 0)
    records = [
        warc_response("outer", "http://example.org/a.warc", 0, payload=nested_record),
        warc_revisit("r", "x", 1),
    ]
    (tmp_path / name).write_bytes(
        b"".join(map(gzip.compress, records) if "gz" in name else records)
    )
    captures_df = parse_records(read_warc_records(spark, tmp_path))
    actual = captures_df.select("record_id", "status", "truncated", "payload").collect()
    assert list(map(tuple, actual)) == [
        ("outer", 200, False, nested_record),
        ("r", 304, False, b""),
    ]
