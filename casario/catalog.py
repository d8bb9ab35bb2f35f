"""Registry of archive queries by topic and name. Each takes a SparkSession and the archive path."""

from casario.ingest import landed_files, pages, schema_drift
from casario.market import lifecycle, maps, prices, supply, trends
from casario.models import delisting, forecast, price, region, segments, size
from casario.quality import consistency, crawls, profiles, repairs
from casario.reports import estimates, standard
from casario.store import incremental, listings, maintenance
from casario.streaming import crawler, mirror, scoring, validation
from casario.streaming import listings as live_listings
from casario.streaming import prices as live_prices
from casario.streaming import reports as live_reports
from casario.streaming import store as live_store

TOPICS = {
    "ingest": (
        pages.extract_jsonld_blocks,
        pages.extract_and_land_pages,
        pages.pages_to_region_ranking,
        landed_files.decode_landing_files,
        landed_files.audit_landing_files,
        landed_files.rewritten_landing_files,
        schema_drift.infer_landing_schema,
    ),
    "reports": (
        standard.batch_listing_reports,
        standard.price_bins_by_region,
        standard.rank_regions_as_formatted,
        standard.rank_regions_by_value,
        standard.price_bin_crosstab,
        standard.distinct_listing_reports,
        standard.ranking_distortion,
        estimates.approx_distinct_listings,
        estimates.approx_price_quantiles,
        estimates.approx_frequent_values,
        estimates.sampled_price_bins,
    ),
    "store": (
        listings.flatten_listings,
        listings.batch_listings_to_store,
        listings.quarantine_rejected_listings,
        listings.listings_in_price_band,
        listings.export_listings_as_json,
        incremental.upsert_current_listings,
        incremental.merge_report_totals,
        maintenance.backfill_late_files,
        maintenance.compact_listing_store,
    ),
    "quality": (
        profiles.validation_funnel,
        profiles.field_completeness,
        repairs.parse_size_and_room_ranges,
        repairs.recover_missing_sizes,
        repairs.repair_coordinates,
        repairs.parse_street_addresses,
        repairs.extract_description_facts,
        consistency.title_price_mismatches,
        consistency.price_per_sqm_outliers,
        consistency.listings_in_several_regions,
        consistency.reconcile_page_offers,
        crawls.crawl_coverage,
        crawls.missing_result_pages,
        crawls.fetch_health,
        crawls.landing_delays,
        crawls.breadcrumb_tree,
    ),
    "market": (
        prices.price_rollup_by_place,
        prices.price_per_sqm_quartiles,
        prices.clipped_mean_price,
        prices.best_value_listings,
        prices.rank_postal_sectors,
        prices.price_by_rooms,
        prices.amenity_premium,
        prices.size_price_regression,
        lifecycle.listing_price_history,
        lifecycle.crawl_change_feed,
        lifecycle.time_on_market,
        lifecycle.listing_survival,
        lifecycle.price_bin_moves,
        maps.price_map_cells,
        maps.fill_price_map,
        maps.dense_supply_areas,
        maps.nearest_comparables,
        maps.underpriced_listings,
        supply.advertiser_share,
        supply.relisted_flats,
        supply.same_flat_clusters,
        trends.weekly_region_trend,
        trends.matched_price_index,
        trends.repeat_price_index,
    ),
    "streaming": (
        live_store.stream_listings_to_store,
        live_store.stream_restart_from_checkpoint,
        live_store.query_stream_snapshot,
        live_store.poll_live_table,
        mirror.stream_replace_overwritten_files,
        live_reports.stream_live_reports,
        live_reports.stream_price_bin_counts,
        live_reports.stream_region_rank,
        live_reports.stream_report_snapshots,
        live_listings.stream_first_sightings,
        live_listings.stream_price_cut_alerts,
        live_listings.stream_upsert_listings,
        live_prices.stream_sliding_prices,
        live_prices.stream_band_check,
        scoring.stream_score_new_listings,
        validation.stream_validation_split,
        crawler.stream_hourly_intake,
        crawler.stream_crawl_sessions,
        crawler.stream_retry_recovery,
    ),
    "models": (
        price.predict_listing_price,
        size.impute_floor_size,
        region.predict_region,
        delisting.predict_delisting,
        segments.market_segments,
        forecast.forecast_region_prices,
    ),
}

QUERIES = {query.__name__: query for queries in TOPICS.values() for query in queries}
