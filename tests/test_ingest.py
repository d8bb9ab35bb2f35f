"""Tests for landing fetched pages and for decoding and auditing landed files."""

import json
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from casario.ingest.landed_files import audit_files, store_decoded_records
from casario.ingest.pages import (
    extract_and_land_pages,
    land_pages,
    rank_regions_from_pages,
)
from casario.ingest.schema_drift import profile_fields
from casario.reports.standard import run_batch_reports
from casario.schema import LISTING_COLUMNS
from casario.sinks.published import PublishedFolder
from casario.sinks.table import Table
from tests.builders import (
    fetch_row,
    file_row,
    flat,
    make_archive_df,
    page_html,
    collect_sorted,
)


class _ReferenceRecordParser(HTMLParser):
    """Reference JSON-LD extractor built on the standard library's HTML and JSON parsers."""

    def __init__(self, html: str | None):
        super().__init__()
        self.records, self._body = [], None
        self.feed(html or "")

    def handle_starttag(self, tag, attrs):
        if tag == "script" and dict(attrs).get("type") == "application/ld+json":
            self._body = ""

    def handle_data(self, data):
        if self._body is not None:
            self._body += data

    def handle_endtag(self, tag):
        body, self._body = self._body, None
        try:
            self.records.append(json.loads(body or "", parse_constant=int))
        except ValueError:
            return


def _type_of(record: object) -> str:
    record_type = record.get("@type") if isinstance(record, dict) else None
    return record_type if isinstance(record_type, str) else "?"


@pytest.mark.parametrize("archive", ["sample_archive", "dirty_archive"])
def test_landed_records_match_reference_parser(spark, request, archive):
    archive = request.getfixturevalue(archive)
    expected = {}
    fetches = pq.read_table(f"{archive}/fetched_pages.parquet").to_pylist()
    for fetch in sorted(
        fetches, key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"])
    ):
        records = _ReferenceRecordParser(fetch["html"]).records
        expected[fetch["crawl_date"], fetch["region"], fetch["page_number"]] = (
            fetch["fetch_id"],
            f"results_{fetch['region']}_{fetch['page_number']}.json",
            len(records),
            ",".join(map(_type_of, records)),
            records,
        )
    landed_rows = extract_and_land_pages(spark, archive).collect()
    assert len(landed_rows) == len(expected)
    assert {
        row[:3]: (*row[3:7], json.loads(row.content)) for row in landed_rows
    } == expected


def test_landed_page_is_overwritten_unless_fetch_is_older(spark, tmp_path):
    def land_fetch(fetch_id: int, name: str) -> str:
        fetch = fetch_row(
            fetch_id, page_html({"name": name}, "{broken"), seconds=fetch_id
        )
        land_pages(make_archive_df(spark, "fetched_pages", [fetch]), tmp_path)
        return (tmp_path / "2025-01-06" / "results_sul_1.json").read_text(
            encoding="utf-8"
        )

    assert "São João" in land_fetch(2, "São João")
    assert json.loads(land_fetch(3, "later")) == [{"name": "later"}]
    assert json.loads(land_fetch(1, "earlier")) == [{"name": "later"}]
    assert json.loads(land_fetch(3, "rerun")) == [{"name": "rerun"}]


def test_pages_without_jsonld_blocks_are_reported_and_landed_as_empty_arrays(
    spark, tmp_path
):
    pages = [
        None,
        "<html>Are you a robot?</html>",
        page_html("{broken"),
        page_html(flat()),
    ]
    fetches = [
        fetch_row(page, html, page=page) for page, html in enumerate(pages, start=1)
    ]
    without_blocks_df = land_pages(
        make_archive_df(spark, "fetched_pages", fetches), tmp_path
    )

    assert collect_sorted(without_blocks_df, "request_url") == [
        (fetch["request_url"],) for fetch in fetches[:2]
    ]
    assert collect_sorted(
        Table(spark, tmp_path / "_without_blocks").read()
    ) == collect_sorted(without_blocks_df)
    assert [file.read_text() for file in tmp_path.glob("*/results_sul_[123].json")] == [
        "[]"
    ] * 3
    assert collect_sorted(run_batch_reports(spark, tmp_path).counts) == [
        ("200K-300K", "sul", 1)
    ]


def test_end_to_end_pipeline_partitions_listings_by_page_region(spark, tmp_path):
    html = page_html(flat(), [flat()], "{broken", flat(price=""))
    pages_df = make_archive_df(
        spark, "fetched_pages", [fetch_row(1, html, region="vale_fundo")]
    )
    assert collect_sorted(rank_regions_from_pages(pages_df, tmp_path)) == [
        ("vale_fundo", 1, "4,000.00", 1)
    ]
    assert PublishedFolder(spark, tmp_path).read().columns == LISTING_COLUMNS
    assert list(tmp_path.glob("region=vale_fundo/*.parquet"))


def test_decoded_records_include_all_declared_fields_and_file_metadata(spark, tmp_path):
    files_df = make_archive_df(
        spark, "landing_files", [file_row(1, [{"logo": 7, "undeclared": 1}, flat()])]
    )
    records_df = store_decoded_records(files_df, tmp_path).read()
    assert len(set(records_df.columns) - {*files_df.columns, "record_index"}) == 13
    assert collect_sorted(records_df, "record_index", "file_name", "logo") == [
        (0, "results_sul_1.json", "7"),
        (1, "results_sul_1.json", None),
    ]


def test_malformed_files_are_quarantined_with_full_content(spark, tmp_path):
    contents = [[flat(), {}], "[]", '[{"cut": "çã']
    files_df = make_archive_df(
        spark, "landing_files", [file_row(*file) for file in enumerate(contents)]
    )
    audit_rows = collect_sorted(
        audit_files(files_df, tmp_path), "file_id", "status", "records", "sell_actions"
    )
    assert audit_rows == [(0, "ok", 2, 1), (1, "empty", 0, 0), (2, "malformed", 0, 0)]
    quarantined_rows = collect_sorted(
        Table(spark, tmp_path).read(), "file_name", "content"
    )
    assert quarantined_rows == [("results_sul_1.json", contents[2])]


@pytest.mark.parametrize("depth", [4, 5, 20_000])
def test_field_profiling_handles_deep_nesting_and_skips_malformed_files(spark, depth):
    nested_json = '{"a":' * depth + "[[1, 2.5, true, null]]" + "}" * depth
    contents = [
        nested_json,
        '{"name": "x", "name": "y"}',
        '{"name": NaN}',
        '[{"name": "x"}, 1]',
    ]
    contents += [
        nested_json[:-1],
        f"{nested_json}}}",
        f"[{nested_json}",
        '{"a": [[], {}], "b": {}}',
    ]
    files_df = make_archive_df(
        spark, "landing_files", [file_row(*file) for file in enumerate(contents)]
    )
    path = ".".join("a" * depth) + "[][]"
    assert collect_sorted(
        profile_fields(files_df), "path", "json_type", "leaves", "files", "declared"
    ) == [
        (path, "boolean", 1, 1, False),
        (path, "number", 2, 1, False),
        ("name", "string", 1, 1, True),
    ]
