"""DuckDB reference queries for the Silver, Gold and mart jobs."""

from salestrata.datasets import CUSTOMERS, PRODUCTS
from salestrata.queries.common_sql import LAYER_CTES, scd2_query

CURRENT_ORDERS = f"{LAYER_CTES} SELECT * EXCLUDE (amount) FROM current_orders"

CURRENT_CUSTOMERS = f"{LAYER_CTES} SELECT * FROM current_customers"

CURRENT_PRODUCTS = f"{LAYER_CTES} SELECT * FROM current_products"

DAILY_SALES = f"{LAYER_CTES} SELECT * FROM daily_sales"

CUSTOMER_LTV = f"{LAYER_CTES} SELECT * FROM customer_ltv"

STAGED_DAILY_SALES = f"{LAYER_CTES} SELECT * EXCLUDE (revenue_7d_moving_avg) FROM fact"

DAILY_FACT = f"{LAYER_CTES} SELECT * FROM fact"

CUSTOMER_DIMENSION = f"{LAYER_CTES} SELECT * FROM dimension"

PRODUCT_DIMENSION = f"""
    {LAYER_CTES}
    SELECT product_id, product_name, category, base_price, count(order_id) AS total_orders,
           coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(amount), 0)::DOUBLE AS total_revenue,
           count(DISTINCT customer_id) AS unique_customers, max(order_date) AS last_order_date
    FROM current_products LEFT JOIN current_orders USING (product_id) GROUP BY ALL
"""

MODEL_TESTS = f"""
    {LAYER_CTES},
    daily_tests(column_name, test_name, failures) AS (
        SELECT 'sales_date', 'not_null', count(*) - count(sales_date) FROM fact
        UNION ALL SELECT 'total_revenue', 'not_null', count(*) - count(total_revenue) FROM fact
        UNION ALL SELECT 'sales_date', 'unique', 0
    ),
    tests AS (
        SELECT 'stg_daily_sales' AS model_name, * FROM daily_tests
        UNION ALL
        SELECT 'fct_daily_sales', * REPLACE (if(max(failures) OVER () = 0, 0, NULL) AS failures)
        FROM daily_tests
        UNION ALL
        VALUES ('dim_customers', 'customer_id', 'not_null', 0),
               ('dim_customers', 'customer_id', 'unique', 0),
               ('dim_customers', 'ltv_tier', 'accepted_values', 0)
    )
    SELECT model_name, column_name, test_name,
           CASE WHEN failures = 0 THEN 'pass' WHEN failures > 0 THEN 'fail' ELSE 'skipped' END
               AS status,
           failures
    FROM tests
"""

ORDER_FACT = f"""
    {LAYER_CTES}
    SELECT order_id, order_date AS sales_date, o.customer_id, c.version_no AS customer_version_no,
           o.product_id, p.version_no AS product_version_no, quantity, amount::DOUBLE AS revenue,
           if(placed, row_number() OVER purchases, NULL) AS customer_order_no,
           if(placed, order_date - lag(order_date) OVER purchases, NULL)::INT AS days_since_previous
    FROM (
        SELECT *, customer_id IS NOT NULL AND order_ts IS NOT NULL AS placed FROM current_orders
    ) o
    LEFT JOIN ({scd2_query(CUSTOMERS)}) c ON o.customer_id = c.customer_id
        AND order_ts >= if(c.version_no = 1, order_ts, c.valid_from)
        AND order_ts < coalesce(c.valid_to, 'infinity')
    LEFT JOIN ({scd2_query(PRODUCTS)}) p ON o.product_id = p.product_id
        AND order_ts >= if(p.version_no = 1, order_ts, p.valid_from)
        AND order_ts < coalesce(p.valid_to, 'infinity')
    WINDOW purchases AS (PARTITION BY o.customer_id, placed ORDER BY order_ts, order_id)
"""
