"""DuckDB reference SQL for the streaming jobs' final tables. Most match the batch equivalents."""

from salestrata.queries import ingestion_sql, layers_sql
from salestrata.queries.common_sql import LAYER_CTES, ltv_tier

BRONZE_ORDERS = ingestion_sql.BRONZE_ORDERS

CURRENT_ORDERS = layers_sql.CURRENT_ORDERS

DAILY_SALES = layers_sql.DAILY_SALES

CUSTOMER_TIERS = f"""
    {LAYER_CTES}
    SELECT customer_id, region, lifetime_value, total_orders, {ltv_tier("lifetime_value")} AS ltv_tier
    FROM customer_ltv
"""

LOAD_SCORECARD = """
    SELECT _ingested_at, count(*) AS total_rows,
           count(*) - count(order_id) AS null_order_ids,
           count(*) - count(customer_id) AS null_customer_ids,
           count(*) - count(quantity * unit_price) AS null_revenues,
           count(*) FILTER (quantity NOT BETWEEN 1 AND 5 OR unit_price NOT BETWEEN 10 AND 500)
               AS out_of_range,
           count(*) - count(known.product_id) AS orphan_products,
           count(*) FILTER (_ingested_at::DATE - order_ts::DATE > 1) AS late_rows,
           20 * greatest(null_order_ids, null_customer_ids, null_revenues) <= total_rows AS passed
    FROM order_loads LEFT JOIN (SELECT DISTINCT product_id FROM product_loads) known
        USING (product_id)
    GROUP BY 1
"""
