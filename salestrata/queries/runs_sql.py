"""DuckDB reference SQL for the end-to-end pipeline runs."""

from dataclasses import replace

from salestrata.datasets import CUSTOMERS, ORDERS, PRODUCTS
from salestrata.queries.common_sql import layers, newest, priced, typed_records
from salestrata.queries.ingestion_sql import (
    BRONZE_STAGE_REPORT,
    JSON_ORDERS,
    ORDERS_WITH_ADDED_COLUMNS,
)

_RUN = f"""
    {layers(f"({typed_records(ORDERS)})", f"({typed_records(CUSTOMERS)})")},
    bronze AS ({BRONZE_STAGE_REPORT}),
    silver_gate AS (
        SELECT count(*) > 0 AND least(count(customer_id), count(revenue)) * 100 >= count(*) * 95
                   AS orders_pass,
               orders_pass AND (SELECT min(row_count) > 0 FROM bronze) AS reaches_gold
        FROM current_orders
    ),
    gates AS (
        SELECT *, reaches_gold AND NOT EXISTS (
            SELECT * FROM fact WHERE sales_date IS NULL OR total_revenue IS NULL
        ) AS reaches_fact
        FROM silver_gate
    )
"""

DELIVERED_ORDERS = f"{_RUN} SELECT * EXCLUDE (amount) FROM current_orders"

DELIVERED_CUSTOMERS = newest(f"({typed_records(CUSTOMERS)})", CUSTOMERS)

DELIVERED_PRODUCTS = newest(f"({typed_records(PRODUCTS)})", PRODUCTS)

_ALL_CHANNELS = f"""
    {typed_records(ORDERS)} UNION ALL SELECT * EXCLUDE (corrupt_line) FROM ({JSON_ORDERS})
"""

ALL_CHANNELS_DAILY_SALES = layers(f"({_ALL_CHANNELS})") + "SELECT * FROM daily_sales"

_ORDERS_WITH_COUPONS = newest(
    f"({typed_records(ORDERS, ORDERS_WITH_ADDED_COLUMNS)})",
    replace(ORDERS, fields=(*ORDERS.fields, ("coupon_code", "string"))),
)

COUPON_SALES = f"""
    WITH current_orders AS ({priced(_ORDERS_WITH_COUPONS)})
    SELECT coupon_code, count(*) AS total_orders, sum(amount)::DOUBLE AS total_revenue,
           count(DISTINCT customer_id) AS unique_customers,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM current_orders
    WHERE (
        SELECT least(count(customer_id), count(revenue)) * 100 >= count(*) * 95 FROM current_orders
    )
    GROUP BY 1
"""

DELIVERED_CUSTOMER_LTV = (
    f"{_RUN} SELECT * FROM customer_ltv WHERE (SELECT reaches_gold FROM gates)"
)

DELIVERED_DIMENSION = (
    f"{_RUN} SELECT * FROM dimension WHERE (SELECT reaches_gold FROM gates)"
)

DELIVERED_FACT = f"{_RUN} SELECT * FROM fact WHERE (SELECT reaches_fact FROM gates)"

REPEATED_RUN_COUNTS = f"""
    {_RUN},
    sizes(table_name, row_count) AS (
        SELECT 'silver_orders', count(*) FROM current_orders
        UNION ALL SELECT 'silver_customers', count(*) FROM current_customers
        UNION ALL SELECT 'gold_daily_sales', count(*) FROM daily_sales
        UNION ALL SELECT 'gold_customer_ltv', count(*) FROM customer_ltv
        UNION ALL SELECT 'dim_customers', count(*) FROM dimension
        UNION ALL SELECT 'fct_daily_sales', count(*) FROM fact
    ),
    runs(run_no) AS (VALUES (1), (2))
    SELECT run_no, table_name,
           if(if(table_name = 'fct_daily_sales', reaches_fact, reaches_gold), row_count, NULL)
               AS row_count
    FROM runs, sizes, gates
    UNION ALL SELECT run_no, 'bronze_' || dataset, nullif(row_count, 0) * run_no FROM runs, bronze
"""


def _silver_attempt_query(run_no: int, load_filter: str, max_null_pct: int) -> str:
    return f"""
        SELECT {run_no} AS run_no, count(*) AS orders,
               (SELECT count(DISTINCT customer_id) FROM customer_loads WHERE {load_filter}) AS customers,
               CASE WHEN count(*) = 0 THEN 'empty'
                    WHEN count(customer_id) * 100 < count(*) * {100 - max_null_pct}
                        THEN 'customer_id'
                    WHEN count(revenue) * 100 < count(*) * {100 - max_null_pct}
                        THEN 'revenue' END AS failed_rule
        FROM ({priced(newest("order_loads", ORDERS, load_filter))})
    """


SILVER_GATE_OUTCOMES = f"""
    WITH attempts AS (
        {_silver_attempt_query(1, "_ingested_at <= TIMESTAMP '2026-04-01 02:00:00'", 5)}
        UNION ALL {_silver_attempt_query(2, "true", 0)}
    )
    SELECT run_no, 'orders' AS dataset, if(failed_rule IS NULL, 'written', 'failed') AS status,
           failed_rule,
           max(if(failed_rule IS NULL, orders, NULL)) OVER (ORDER BY run_no) AS stored_rows
    FROM attempts
    UNION ALL
    SELECT run_no, 'customers', if(failed_rule IS NULL, 'written', 'skipped'), NULL,
           max(if(failed_rule IS NULL, customers, NULL)) OVER (ORDER BY run_no)
    FROM attempts
"""
