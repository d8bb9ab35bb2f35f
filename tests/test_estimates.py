"""Tests that sketch- and sample-based estimates stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from casario.functions.price_bins import PRICE_BINS
from casario.reports import estimates
from tests.compare import query_shared_tables


@pytest.fixture(params=["large_archive", "dirty_archive"])
def archive(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_5_percent(spark, archive):
    exact = query_shared_tables(
        archive,
        "SELECT region, crawl_date, count(*), count(DISTINCT listing_id) FROM numbered "
        "GROUP BY region, ROLLUP (crawl_date)",
    )
    actual = {
        row[:2]: row
        for row in estimates.approx_distinct_listings(spark, archive).collect()
    }
    assert len(actual) == len(exact)
    for region, crawl_date, row_count, distinct_count in exact:
        assert actual[region, crawl_date].sightings == row_count
        assert abs(actual[region, crawl_date].listings - distinct_count) <= max(
            2, 0.05 * distinct_count
        )


def test_approx_deciles_are_observed_values_within_1_percent_rank_error(spark, archive):
    exact = query_shared_tables(
        archive,
        "SELECT region, crawl_date, list_sort(list(price_per_sqm)) FROM clean "
        "WHERE price_per_sqm IS NOT NULL GROUP BY ALL",
    )
    actual = {
        row[:3]: row
        for row in estimates.approx_price_quantiles(spark, archive).collect()
    }
    assert len(actual) == 9 * len(exact)
    for region, crawl_date, values in exact:
        deciles = [actual[region, crawl_date, decile] for decile in range(1, 10)]
        assert deciles == sorted(deciles, key=lambda row: row.price_per_sqm)
        for row in deciles:
            value, target_rank = row.price_per_sqm, len(values) * row.decile / 10
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert row.listings == len(values)
            assert (
                min(abs(rank - target_rank) for rank in ranks) <= 0.01 * len(values) + 1
            )


def test_frequent_values_include_all_above_1_percent_and_none_below_half_percent(
    spark, archive
):
    ((total,),) = query_shared_tables(archive, "SELECT count(*) FROM sightings")
    fields_sql = (
        "SELECT url, streetAddress, postalCode, latitude, size_text AS floorSize, "
        "advertiser_url AS advertiser FROM sightings"
    )
    counts_sql = f"SELECT name, value, count(*) FROM (UNPIVOT ({fields_sql}) ON COLUMNS(*)) GROUP BY ALL"
    exact = {row[:2]: row[2] for row in query_shared_tables(archive, counts_sql)}
    actual = {
        row[:2]: row[2]
        for row in estimates.approx_frequent_values(spark, archive).collect()
    }
    assert {value for value, count in exact.items() if count >= 0.01 * total} <= set(
        actual
    )
    for value, occurrences in actual.items():
        assert abs(occurrences - exact[value]) <= 0.005 * total <= exact[value]


def test_sample_estimates_every_price_bin_within_tolerance(spark, archive):
    exact = dict(
        query_shared_tables(archive, "SELECT price_bin, count(*) FROM clean GROUP BY 1")
    )
    actual = estimates.sampled_price_bins(spark, archive).collect()
    assert sorted(row.price_bin for row in actual) == sorted(PRICE_BINS)
    for price_bin, sample_count, estimate in actual:
        assert estimate == 10 * sample_count and sample_count <= exact[price_bin]
        assert abs(estimate - exact[price_bin]) <= 15 * math.sqrt(exact[price_bin]) + 30
