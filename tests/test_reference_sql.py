"""Jobs compared with their reference SQL (run by DuckDB on the same tables)."""

from __future__ import annotations

import pytest

from shoplake.plans import baskets, customers, events, ingest, quality, sales, stock, tables, upkeep
from tests.oracle import assert_matches_sql

CASES = [
    (ingest.run_distinct_order_status, ingest.DISTINCT_ORDER_STATUS_SQL),
    (ingest.run_preview_orders, ingest.PREVIEW_ORDERS_SQL),
    (events.run_decode_order_events, events.DECODE_ORDER_EVENTS_SQL),
    (events.run_validate_order_events, events.VALIDATE_ORDER_EVENTS_SQL),
    (events.run_dedupe_order_events, events.DEDUPE_ORDER_EVENTS_SQL),
    (events.run_event_rollup_site_payment, events.EVENT_ROLLUP_SITE_PAYMENT_SQL),
    (events.run_event_daily_summary, events.EVENT_DAILY_SUMMARY_SQL),
    (events.run_payload_key_profile, events.PAYLOAD_KEY_PROFILE_SQL),
    (events.run_late_event_report, events.LATE_EVENT_REPORT_SQL),
    (sales.run_order_totals, sales.ORDER_TOTALS_SQL),
    (sales.run_daily_revenue, sales.DAILY_REVENUE_SQL),
    (sales.run_revenue_by_status, sales.REVENUE_BY_STATUS_SQL),
    (sales.run_top_products_by_revenue, sales.TOP_PRODUCTS_BY_REVENUE_SQL),
    (sales.run_monthly_revenue_growth, sales.MONTHLY_REVENUE_GROWTH_SQL),
    (sales.run_product_rank_per_month, sales.PRODUCT_RANK_PER_MONTH_SQL),
    (sales.run_customer_lifetime_value, sales.CUSTOMER_LIFETIME_VALUE_SQL),
    (sales.run_running_customer_spend, sales.RUNNING_CUSTOMER_SPEND_SQL),
    (sales.run_inter_order_gap, sales.INTER_ORDER_GAP_SQL),
    (sales.run_cohort_retention, sales.COHORT_RETENTION_SQL),
    (sales.run_enrich_order_items, sales.ENRICH_ORDER_ITEMS_SQL),
    (sales.run_revenue_by_brand, sales.REVENUE_BY_BRAND_SQL),
    (sales.run_revenue_by_city, sales.REVENUE_BY_CITY_SQL),
    (sales.run_hot_key_profile, sales.HOT_KEY_PROFILE_SQL),
    (sales.run_returns_by_product_month, sales.RETURNS_BY_PRODUCT_MONTH_SQL),
    (ingest.run_repeated_export_lines, ingest.REPEATED_EXPORT_LINES_SQL),
    (baskets.run_basket_pairs, baskets.BASKET_PAIRS_SQL),
    (customers.run_rfm_segments, customers.RFM_SEGMENTS_SQL),
    (customers.run_customer_duplicates, customers.CUSTOMER_DUPLICATES_SQL),
    (quality.run_orphan_order_items, quality.ORPHAN_ORDER_ITEMS_SQL),
    (quality.run_orders_without_items, quality.ORDERS_WITHOUT_ITEMS_SQL),
    (quality.run_customers_without_orders, quality.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (quality.run_subtotal_mismatch, quality.SUBTOTAL_MISMATCH_SQL),
    (quality.run_duplicate_order_items, quality.DUPLICATE_ORDER_ITEMS_SQL),
    (quality.run_price_drift_by_product, quality.PRICE_DRIFT_BY_PRODUCT_SQL),
    (quality.run_column_profile, quality.COLUMN_PROFILE_SQL),
    (quality.run_clean_orders, quality.CLEAN_ORDERS_SQL),
    (quality.run_clean_customers, quality.CLEAN_CUSTOMERS_SQL),
    (tables.run_table_golden_sequence, tables.TABLE_GOLDEN_SEQUENCE_SQL),
    (tables.run_overwrite_orders_table, tables.OVERWRITE_ORDERS_TABLE_SQL),
    (tables.run_update_even_ids, tables.UPDATE_EVEN_IDS_SQL),
    (tables.run_delete_even_ids, tables.DELETE_EVEN_IDS_SQL),
    (tables.run_apply_order_changes, tables.APPLY_ORDER_CHANGES_SQL),
    (tables.run_time_travel_read, tables.TIME_TRAVEL_READ_SQL),
    (tables.run_merge_source_audit, tables.MERGE_SOURCE_AUDIT_SQL),
    (tables.run_version_diff, tables.VERSION_DIFF_SQL),
    (tables.run_order_status_history, tables.ORDER_STATUS_HISTORY_SQL),
    (tables.run_status_transition_counts, tables.STATUS_TRANSITION_COUNTS_SQL),
    (tables.run_promote_layer, tables.PROMOTE_LAYER_SQL),
    (stock.run_stock_cover, stock.STOCK_COVER_SQL),
    (stock.run_allocate_stock, stock.ALLOCATE_STOCK_SQL),
    (upkeep.run_maintain_orders_table, upkeep.MAINTAIN_ORDERS_TABLE_SQL),
    (upkeep.run_undo_change_batch, upkeep.UNDO_CHANGE_BATCH_SQL),
    (upkeep.run_erase_inactive_customers, upkeep.ERASE_INACTIVE_CUSTOMERS_SQL),
    (upkeep.run_revenue_restatements, upkeep.REVENUE_RESTATEMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_tables(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)
