"""Test query plans for scans, shuffles and Python execution, which determine cost at scale."""

import re

import pytest

from casario.catalog import QUERIES
from casario.operators.lookup import filter_new_rows
from casario.session import session_settings
from casario.sinks.scratch import materialize
from casario.sources.archive import read_page_records
from casario.store.listings import rebuild_store

# Queries that need neither descriptions nor breadcrumbs, which make up most of a record.
NARROW_QUERIES = [
    "advertiser_share",
    "approx_distinct_listings",
    "approx_frequent_values",
    "approx_price_quantiles",
    "crawl_change_feed",
    "crawl_coverage",
    "distinct_listing_reports",
    "fill_price_map",
    "listing_survival",
    "listings_in_price_band",
    "listings_in_several_regions",
    "matched_price_index",
    "parse_size_and_room_ranges",
    "price_bin_crosstab",
    "price_bins_by_region",
    "rank_regions_as_formatted",
    "reconcile_page_offers",
    "repair_coordinates",
    "title_price_mismatches",
    "validation_funnel",
    "weekly_region_trend",
]


@pytest.fixture
def plan_of(spark, sample_archive, capsys):
    def explain(query) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
            (
                QUERIES[query](spark, sample_archive)
                if isinstance(query, str)
                else query
            ).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", NARROW_QUERIES)
def test_query_prunes_nested_fields_and_runs_entirely_in_jvm(plan_of, name):
    plan = plan_of(name)
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    assert "jsonld" in read_schemas and not re.search(
        "description|itemListElement|tourBookingPage", read_schemas
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_count_report_pushes_down_filter_and_shuffles_only_partial_counts(plan_of):
    plan = plan_of("price_bins_by_region")
    assert re.search(r"PushedFilters: .*EqualTo\(jsonld.`@type`,SellAction\)", plan)
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_count"
    )
    assert plan.count("regexp_extract") == 1


def test_regions_are_ranked_after_aggregation(plan_of):
    operators = re.findall(
        "Window|Exchange|HashAggregate", plan_of("rank_regions_as_formatted")
    )
    assert operators == [
        "Window",
        "Exchange",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]


def test_region_filter_prunes_store_partitions(spark, dirty_archive, tmp_path, plan_of):
    stored_df = rebuild_store(read_page_records(spark, dirty_archive), tmp_path).read()
    assert re.search(
        r"PartitionFilters: .*= 015", plan_of(stored_df.filter("region = '015'"))
    )


def test_landed_pages_are_read_back_without_shuffling_content(spark, plan_of):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = plan_of("extract_and_land_pages")
    assert "Join" not in plan and "content" not in plan[plan.index("Exchange") :]


def test_growth_by_run_scans_once_without_grouping_file_lists(plan_of):
    plan = plan_of("stream_restart_from_checkpoint")
    assert plan.count("FileScan") == 1
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["run", "region"]


def test_small_batch_lookup_avoids_shuffling_full_store(spark, plan_of):
    stored_df = materialize(spark.range(200_000))
    incoming_df = materialize(spark.range(199_998, 200_002, numPartitions=1))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        new_df = filter_new_rows(incoming_df, stored_df, ["id"])
        operators = re.findall(
            r"BroadcastHashJoin .*Inner|FileScan|Exchange", plan_of(new_df)
        )
        assert sorted(row.id for row in new_df.collect()) == [200_000, 200_001]
    join_index = next(
        i for i, operator in enumerate(operators) if operator.endswith("Inner")
    )
    assert operators[join_index + 1] == "FileScan"
