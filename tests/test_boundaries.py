"""Boundary tests for business rules, using small datasets with hand-computed results."""

import pytest

from casario.catalog import QUERIES
from tests.builders import (
    append_to_archive,
    fetch_row,
    flat,
    monday_of_week,
    page_html,
    record_row,
    collect_sorted,
)

HOUR = 3_600


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that runs a query on an archive containing only the given rows."""

    def run_query(query_name: str, rows: list[dict], *columns: str) -> list[tuple]:
        archive = tmp_path / query_name
        append_to_archive(
            archive, "fetched_pages" if "html" in rows[0] else "page_records", rows
        )
        return collect_sorted(QUERIES[query_name](spark, str(archive)), *columns)

    return run_query


def make_record_rows(*listings: dict) -> list[dict]:
    return [
        record_row(record_id, listing) for record_id, listing in enumerate(listings)
    ]


def make_weekly_price_rows(
    prices_by_listing: dict[int, list[int | None]],
) -> list[dict]:
    """Build one row per listing and week. A None price means the listing was absent that week."""
    return [
        record_row(100 * week + listing_id, flat(listing_id, price), week)
        for listing_id, weekly_prices in prices_by_listing.items()
        for week, price in enumerate(weekly_prices)
        if price
    ]


def at(cell_y: int, cell_x: int) -> dict:
    """Return the center of a grid cell, with latitude and longitude swapped."""
    return {
        "longitude": f"{cell_y / 100 + 0.005:.3f}",
        "latitude": f"{cell_x / 100 + 0.005:.3f}",
    }


def test_listing_exactly_20_percent_below_comparables_is_underpriced(answer):
    prices = [250_000] * 5 + [200_000, 200_001]
    rows = make_record_rows(
        *(
            flat(listing_id, price, geo=at(10, 10))
            for listing_id, price in enumerate(prices, 1)
        )
    )
    assert answer("underpriced_listings", rows) == [
        (6, "sul", 200_000, 50, 4_000, 5_000, 0.2)
    ]


def test_ranking_distortion_covers_string_sorting_duplicates_and_size_ranges(answer):
    listings_by_region = {
        "a": [flat(1, 45_000)],
        "b": [
            flat(2, 100_000),
            flat(2, 100_000),
            flat(3, 400_000),
            flat(4, 316_400, "31 a 64m²"),
        ],
    }
    rows = [
        record_row(10 * ord(region) + i, listing, region=region)
        for region in listings_by_region
        for i, listing in enumerate(listings_by_region[region])
    ]
    expected = [("a", "900.00", 1, 900, 2, -1), ("b", "3,025.00", 2, 5_000, 1, 1)]
    assert answer("ranking_distortion", rows) == expected


def test_landing_delay_thresholds_are_exclusive(answer):
    delays = [HOUR, HOUR + 0.5, 24 * HOUR, 24 * HOUR + 1, 168 * HOUR, 168 * HOUR + 1.5]
    rows = [
        record_row(record_id, flat(), delay=delay)
        for record_id, delay in enumerate(delays)
    ]
    assert answer("landing_delays", rows) == [
        (monday_of_week(0), 6, 5, 3, 1, 168 * HOUR + 1)
    ]


# Listing 1 has a price cut that is reverted, 2 is absent for a week, 3 is delisted after a week,
# and 4 appears only in the last crawl.
PRICE_HISTORY = make_weekly_price_rows(
    {
        1: [200_000, 200_000, 100_000, 200_000],
        2: [200_000, None, 200_000, 199_999],
        3: [99_999, 100_000],
        4: [None, None, None, 500_000],
    }
)


def test_reverting_to_earlier_price_creates_new_version(answer):
    columns = ("listing_id", "version", "price", "previous_price", "sightings")
    assert answer("listing_price_history", PRICE_HISTORY * 2, *columns)[:5] == [
        (1, 1, 200_000, None, 2),
        (1, 2, 100_000, 200_000, 1),
        (1, 3, 200_000, 100_000, 1),
        (2, 1, 200_000, None, 2),
        (2, 2, 199_999, 200_000, 1),
    ]


def test_change_feed_reports_temporary_absence_as_removed_then_added(answer):
    assert answer(
        "crawl_change_feed", PRICE_HISTORY, "crawl_date", "listing_id", "change"
    ) == [
        (monday_of_week(1), 2, "removed"),
        (monday_of_week(1), 3, "repriced"),
        (monday_of_week(2), 1, "repriced"),
        (monday_of_week(2), 2, "added"),
        (monday_of_week(2), 3, "removed"),
        (monday_of_week(3), 1, "repriced"),
        (monday_of_week(3), 2, "repriced"),
        (monday_of_week(3), 4, "added"),
    ]


def test_time_on_market_includes_gaps(answer):
    columns = ("listing_id", "days_listed", "crawls_seen", "price_cuts", "is_gone")
    expected = [
        (1, 21, 4, 1, False),
        (2, 21, 3, 1, False),
        (3, 7, 2, 0, True),
        (4, 0, 1, 0, False),
    ]
    assert answer("time_on_market", PRICE_HISTORY, *columns) == expected


def test_survival_treats_listings_in_last_crawl_as_censored(answer):
    two_thirds = pytest.approx(2 / 3)
    expected = [(1, 0, 4, 0, 1), (1, 7, 3, 1, two_thirds), (1, 21, 2, 0, two_thirds)]
    assert answer("listing_survival", PRICE_HISTORY) == expected


def test_one_unit_price_change_crosses_bin_boundary(answer):
    assert answer("price_bin_moves", PRICE_HISTORY) == [
        ("sul", "200K-300K", "100K-200K", 1, 1, 0),
        ("sul", "200K-300K", "200K-300K", 1, 0, 0),
        ("sul", "<100K", "100K-200K", 1, 0, 1),
        ("sul", ">=500K", ">=500K", 1, 0, 0),
    ]


def test_price_index_chains_geometric_means_of_matched_listings(answer):
    rows = make_weekly_price_rows(
        {1: [100, 400, None, 900], 2: [100, 100], 3: [None, None, 100, 50]}
    )
    actual = answer("matched_price_index", rows, "crawl_date", "matched", "price_index")
    expected = [(0, 100), (2, 200), (0, 200), (1, 100)]
    assert [row[1:] for row in actual] == list(map(pytest.approx, expected))


def test_growth_uses_previous_crawl_of_region_regardless_of_age(answer):
    observations = [
        ("a", 0, 100),
        ("b", 0, 100),
        ("b", 1, 50),
        ("a", 2, 150),
        ("b", 2, 200),
    ]
    rows = [
        record_row(record_id, flat(record_id + 1, price), week, region=region)
        for record_id, (region, week, price) in enumerate(observations)
    ]
    actual = answer(
        "weekly_region_trend", rows, "region", "crawl_date", "rank", "growth"
    )
    assert [row[2:] for row in actual] == [
        (1, None),
        (2, 1.5),
        (1, None),
        (1, 0.5),
        (1, 4),
    ]


def test_relisting_window_includes_day_28_but_not_day_29(answer):
    def make_listing_row(listing_id: int, street: str, day: int) -> dict:
        record = flat(listing_id, address={"streetAddress": street}) | {
            "participant": {"url": "a"}
        }
        return record_row(listing_id, record, crawl_date=monday_of_week(day / 7 + 0.01))

    rows = [
        make_listing_row(1, "Rua A, 1", 0),
        make_listing_row(2, "RUA A,1", 28),
        make_listing_row(3, "Rua B, 1", 0),
    ]
    rows += [
        make_listing_row(4, "Rua B, 1", 29),
        make_listing_row(5, "Rua C, 1", 0),
        make_listing_row(6, "Rua C, 1", 0),
    ]
    assert answer("relisted_flats", rows, "listing_id", "previous_id", "gap_days") == [
        (2, 1, 28)
    ]


def test_empty_cells_are_imputed_from_earlier_rings_only(answer):
    rows = make_record_rows(
        flat(1, 100_000, geo=at(10, 10)), flat(2, 400_000, geo=at(10, 14))
    )
    cells = {row[:2]: row[2:] for row in answer("fill_price_map", rows)}
    assert len(cells) == 7 * 11
    expected = [(0, 2_000), (1, 2_000), (2, 5_000), (1, 8_000), (0, 8_000)]
    assert [cells[10, x] for x in range(10, 15)] == expected


def test_cells_at_mean_count_are_dense_and_connect_diagonally(answer):
    cells = [(10, 10)] * 3 + [(11, 11)] * 2 + [(11, 12)] + [(11, 13)] * 2
    rows = make_record_rows(
        *(flat(listing_id, geo=at(*cell)) for listing_id, cell in enumerate(cells, 1))
    )
    expected = [
        (10, 10, 3, 10, 10, 2, 5),
        (11, 11, 2, 10, 10, 2, 5),
        (11, 13, 2, 11, 13, 1, 2),
    ]
    assert answer("dense_supply_areas", rows) == expected


def test_consecutive_failed_and_skipped_pages_form_one_gap(answer):
    valid_html = page_html(flat())
    fetches = [
        (0, None, 404),
        (2, None, 503),
        (2, valid_html, 200),
        (3, "robot", 200),
        (5, valid_html, 429),
    ]
    rows = [
        fetch_row(fetch_id, html, page, status=status)
        for fetch_id, (page, html, status) in enumerate(fetches)
    ]
    actual = answer(
        "missing_result_pages", rows, "first_page", "last_page", "never_requested"
    )
    assert actual == [(1, 1, 1), (3, 5, 1)]


def test_page_reconciles_only_if_min_and_max_prices_match(answer):
    def make_page_rows(file_id: int, high_price: str) -> list[dict]:
        product = {
            "@type": "Product",
            "offers": {"lowPrice": "100", "highPrice": high_price},
        }
        records = [
            product,
            flat(price=100, size=None),
            flat(price=300),
            flat(price=10**11),
        ]
        return [
            record_row(10 * file_id + i, record, file_id=file_id)
            for i, record in enumerate(records)
        ]

    assert answer(
        "reconcile_page_offers",
        make_page_rows(1, "300") * 2
        + make_page_rows(2, "301")
        + make_page_rows(3, "3.00"),
    ) == [
        (1, 100, 300, 2, 100, 300, True),
        (2, 100, 301, 2, 100, 300, False),
        (3, 100, None, 2, 100, 300, False),
    ]


def test_price_cut_of_exactly_5_percent_triggers_alert(answer):
    late_row = record_row(999, flat(2, 1_000), week=0, seconds=60, delay=10 * 24 * HOUR)
    rows = [
        *make_weekly_price_rows({1: [200_000, 190_000], 2: [200_000, 190_001]}),
        late_row,
    ]
    actual = answer(
        "stream_price_cut_alerts", rows * 2, "listing_id", "old_price", "new_price"
    )
    assert actual == [(1, 200_000, 190_000)]


def test_gap_of_exactly_30_minutes_does_not_end_session(answer):
    rows = [
        fetch_row(fetch_id, "", seconds=offset)
        for fetch_id, offset in enumerate([0, 0, 1_800, 3_600.5])
    ]
    assert answer("stream_crawl_sessions", rows, "fetches") == [(1,), (3,)]


def test_retry_must_be_strictly_after_failure_and_within_one_hour(answer):
    rows = []
    for page, retry_delay in enumerate([0, 0.5, HOUR, HOUR + 0.5]):
        rows.append(fetch_row(page, None, page, seconds=HOUR - 1, status=None))
        rows.append(fetch_row(10 + page, "", page, seconds=HOUR - 1 + retry_delay))
    actual = answer("stream_retry_recovery", rows, "fetch_id", "retry_id", "wait_s")
    assert actual == [(0, None, None), (1, 11, 0), (2, 12, HOUR), (3, None, None)]
