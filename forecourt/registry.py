"""Registry of batch jobs and reports, keyed by their CLI names."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from forecourt.jobs import cleaning as cleaning_jobs
from forecourt.jobs import daily, imports, modelling, raw_zone, warehouse
from forecourt.jobs import refresh as refresh_jobs
from forecourt.plans import (
    catalog,
    cleaning,
    descriptions,
    details,
    histories,
    market,
    match_reports,
    matching,
    model_table,
    page_layout,
    positivity,
    premium,
    price_history,
    raw_prices,
    refresh,
    specifications,
    tiles,
)


def _index_by_name(
    *functions: Callable[..., DataFrame]
) -> dict[str, Callable[..., DataFrame]]:
    return {function.__name__: function for function in functions}


# Each job takes (spark, data_dir, lake_dir), writes to the lake and returns the stored rows.
JOBS = _index_by_name(
    daily.initial_load,
    daily.daily_update,
    daily.daily_update_second_day,
    daily.history_arrival_order,
    imports.import_csv,
    imports.import_catalog,
    raw_zone.listing_full_pass,
    raw_zone.detail_pass_resume,
    raw_zone.detail_retry_errors,
    raw_zone.raw_zone_csv_roundtrip,
    refresh_jobs.refresh_listing_history,
    refresh_jobs.refresh_detail_history,
    refresh_jobs.refresh_replay_by_day,
    cleaning_jobs.join_listing_detail,
    cleaning_jobs.clean_listings,
    warehouse.warehouse_merge,
    warehouse.warehouse_upsert,
    warehouse.warehouse_full_reload,
    warehouse.dealer_flag_table,
    warehouse.top_brand_price_boxes,
    modelling.model_table_build,
    modelling.model_table_rescue,
    modelling.text_positivity_audit,
)

# Each report takes (spark, data_dir) and is read-only.
REPORTS = _index_by_name(
    tiles.extract_tiles,
    tiles.search_fetch_audit,
    details.extract_details,
    details.extract_sellers,
    details.ad_attribute_pairs,
    details.extraction_spot_check,
    page_layout.class_vocabulary,
    page_layout.element_search,
    refresh.refresh_stop_pages,
    refresh.refresh_new_ads,
    histories.pending_details,
    histories.id_coverage,
    histories.url_id_lookup,
    histories.raw_null_report,
    histories.raw_category_frequencies,
    raw_prices.raw_price_summary,
    raw_prices.raw_price_histogram,
    raw_prices.price_text_review,
    raw_prices.price_parser_comparison,
    price_history.ad_price_history,
    cleaning.parse_listing_fields,
    cleaning.parse_detail_fields,
    cleaning.raw_numeric_describe,
    cleaning.impute_mileage,
    cleaning.approx_mileage_impute,
    cleaning.cleaning_filter_audit,
    cleaning.rare_brand_report,
    market.brand_region_overview,
    market.warehouse_profile,
    market.residual_nulls,
    market.approx_column_cardinality,
    market.numeric_describe,
    market.approx_price_quartiles,
    market.category_frequencies,
    market.ads_per_year,
    market.plausibility_counts,
    market.extreme_ads,
    market.brand_seller_pivot,
    market.undervalued_ads,
    positivity.dealer_price_gap,
    positivity.year_cut_positivity,
    positivity.dealer_rule_comparison,
    positivity.stratum_positivity,
    positivity.confounder_overlap_histograms,
    positivity.confounder_auc,
    catalog.catalog_collapse,
    catalog.catalog_collapse_bare_brands,
    catalog.catalog_profile,
    catalog.catalog_duplicate_check,
    catalog.catalog_top_versions,
    catalog.catalog_brand_coverage,
    matching.ad_match_keys,
    matching.fuzzy_catalog_match,
    matching.alias_rescue_match,
    matching.same_year_catalog_match,
    matching.approx_catalog_match,
    match_reports.match_bias_report,
    match_reports.unmatched_brands,
    match_reports.unmatched_keys,
    match_reports.unmatched_model_gap,
    specifications.join_catalog_specs,
    specifications.impute_specs,
    specifications.impute_specs_after_rescue,
    model_table.model_table_summary,
    model_table.spec_outlier_boxes,
    model_table.power_density_by_seller,
    descriptions.description_flags,
    descriptions.holdout_split,
    descriptions.description_vocabulary,
    descriptions.description_tfidf,
    descriptions.dealer_text_scores,
    descriptions.dealer_term_importance,
    descriptions.propensity_overlap,
    premium.adjusted_dealer_premium,
    premium.cross_fitted_price_models,
    premium.debiased_dealer_premium,
)
