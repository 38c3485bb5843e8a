"""Map each built-in job with an exact, deterministic result to its reference SQL."""

from salestrata.queries import (
    audits,
    audits_sql,
    checks,
    checks_sql,
    ingestion,
    ingestion_sql,
    layers,
    layers_sql,
    maintenance,
    maintenance_sql,
    reports,
    reports_sql,
    runs,
    runs_sql,
    streams,
    streams_sql,
    timeline,
    timeline_sql,
)

EXACT_JOBS = {
    ingestion.bronze_ingest_orders: ingestion_sql.BRONZE_ORDERS,
    ingestion.bronze_ingest_customers: ingestion_sql.BRONZE_CUSTOMERS,
    ingestion.bronze_append_products: ingestion_sql.APPENDED_PRODUCTS,
    ingestion.bronze_stage: ingestion_sql.BRONZE_STAGE_REPORT,
    ingestion.json_ingest: ingestion_sql.JSON_ORDERS,
    ingestion.schema_enforced_append: ingestion_sql.SCHEMA_VERDICTS,
    ingestion.bronze_keep_extra_columns: ingestion_sql.ORDERS_WITH_ADDED_COLUMNS,
    layers.silver_orders: layers_sql.CURRENT_ORDERS,
    layers.silver_customers: layers_sql.CURRENT_CUSTOMERS,
    layers.silver_products: layers_sql.CURRENT_PRODUCTS,
    layers.gold_daily_sales: layers_sql.DAILY_SALES,
    layers.gold_customer_ltv: layers_sql.CUSTOMER_LTV,
    layers.stg_daily_sales: layers_sql.STAGED_DAILY_SALES,
    layers.fct_daily_sales: layers_sql.DAILY_FACT,
    layers.dim_customers: layers_sql.CUSTOMER_DIMENSION,
    layers.marts_build: layers_sql.MODEL_TESTS,
    layers.dim_products: layers_sql.PRODUCT_DIMENSION,
    layers.fct_orders: layers_sql.ORDER_FACT,
    runs.files_to_silver_orders: runs_sql.DELIVERED_ORDERS,
    runs.files_to_gold: runs_sql.DELIVERED_CUSTOMER_LTV,
    runs.files_to_marts: runs_sql.DELIVERED_FACT,
    runs.nightly_run_restart: runs_sql.DELIVERED_DIMENSION,
    runs.nightly_run_repeat: runs_sql.REPEATED_RUN_COUNTS,
    runs.silver_stage_gate: runs_sql.SILVER_GATE_OUTCOMES,
    runs.files_to_silver_customers: runs_sql.DELIVERED_CUSTOMERS,
    runs.files_to_silver_products: runs_sql.DELIVERED_PRODUCTS,
    runs.all_channels_daily_sales: runs_sql.ALL_CHANNELS_DAILY_SALES,
    runs.sales_by_coupon: runs_sql.COUPON_SALES,
    runs.nightly_run_incremental: runs_sql.DELIVERED_DIMENSION,
    maintenance.merge_upsert: maintenance_sql.UPSERTED_ORDERS,
    maintenance.update_where: maintenance_sql.REPRICED_ORDERS,
    maintenance.delete_where: maintenance_sql.REMAINING_ORDERS,
    maintenance.incremental_daily_sales: maintenance_sql.DAILY_SALES_WITH_BATCH,
    maintenance.incremental_customer_ltv: maintenance_sql.CUSTOMER_VALUES_WITH_BATCH,
    maintenance.backfill_daily_sales: maintenance_sql.BACKFILLED_DAILY_SALES,
    maintenance.rollback_bad_loads: maintenance_sql.ORDERS_WITHOUT_BAD_LOADS,
    maintenance.bronze_compaction: maintenance_sql.COMPACTED_HISTORY,
    maintenance.customer_export_sync: maintenance_sql.SYNCED_CUSTOMERS,
    maintenance.erase_inactive_customers: maintenance_sql.CUSTOMER_ROWS_AFTER_ERASURE,
    timeline.state_as_of: timeline_sql.ORDERS_AS_OF_QUARTER_CLOSE,
    timeline.order_changes: timeline_sql.ORDER_CHANGES,
    timeline.customer_versions: timeline_sql.CUSTOMER_VERSIONS,
    timeline.daily_sales_restatement: timeline_sql.RESTATED_DAILY_SALES,
    timeline.tier_migration: timeline_sql.TIER_MIGRATION,
    timeline.product_versions: timeline_sql.PRODUCT_VERSIONS,
    timeline.reverted_orders: timeline_sql.REVERTED_ORDERS,
    timeline.order_settling_times: timeline_sql.SETTLING_TIMES,
    checks.dq_not_empty: checks_sql.RECORD_COUNTS,
    checks.dq_schema: checks_sql.MISSING_HEADERS,
    checks.dq_null_rate: checks_sql.NULL_RATES,
    checks.dq_unique: checks_sql.DUPLICATE_COUNTS,
    checks.dq_reconcile_counts: checks_sql.RECONCILED_COUNTS,
    checks.dq_range: checks_sql.RANGE_VIOLATIONS,
    checks.dq_positive: checks_sql.SIGN_VIOLATIONS,
    checks.dq_accepted_values: checks_sql.VALUE_VIOLATIONS,
    checks.dq_referential_integrity: checks_sql.ORPHAN_COUNTS,
    checks.dq_freshness: checks_sql.FRESHNESS,
    checks.dq_load_variance: checks_sql.LOAD_VARIANCE,
    checks.dq_suite: checks_sql.SUITE_REPORT,
    checks.dq_missing_loads: checks_sql.MISSING_LOADS,
    checks.dq_repeated_loads: checks_sql.REPEATED_LOADS,
    checks.dq_price_drift: checks_sql.PRICE_DRIFT,
    audits.csv_infer_types: audits_sql.INFERRED_TYPES,
    audits.unreadable_values: audits_sql.UNPARSEABLE_VALUES,
    audits.not_null_failures: audits_sql.NULL_VALUES,
    audits.unique_failures: audits_sql.DUPLICATE_EMAILS,
    audits.accepted_value_failures: audits_sql.UNACCEPTED_VALUES,
    audits.orphan_orders: audits_sql.ORPHAN_ORDERS,
    audits.quarantine_orders: audits_sql.QUARANTINED_ORDERS,
    audits.revenue_reconciliation: audits_sql.REVENUE_SHARES,
    audits.price_outliers: audits_sql.PRICE_OUTLIERS,
    audits.value_corrections: audits_sql.SUGGESTED_VALUES,
    reports.sales_by_region_at_order_time: reports_sql.SALES_BY_HISTORICAL_REGION,
    reports.sales_by_region_category: reports_sql.SALES_CUBE,
    reports.top_products: reports_sql.TOP_PRODUCTS,
    reports.products_bought_together: reports_sql.CO_PURCHASED_PRODUCTS,
    reports.customer_moving_average: reports_sql.CUSTOMER_MOVING_AVERAGE,
    reports.rolling_unique_customers: reports_sql.ROLLING_BUYERS,
    reports.signup_cohorts: reports_sql.SIGNUP_COHORTS,
    reports.linked_accounts: reports_sql.LINKED_ACCOUNTS,
    reports.discounts_by_category: reports_sql.CATEGORY_DISCOUNTS,
    reports.calendar_daily_sales: reports_sql.CALENDAR_DAILY_SALES,
    reports.period_to_date_sales: reports_sql.SALES_TO_DATE,
    streams.stream_bronze_ingest: streams_sql.BRONZE_ORDERS,
    streams.stream_silver_upsert: streams_sql.CURRENT_ORDERS,
    streams.stream_daily_sales: streams_sql.DAILY_SALES,
    streams.stream_customer_tiers: streams_sql.CUSTOMER_TIERS,
    streams.stream_quality_monitor: streams_sql.LOAD_SCORECARD,
}
