"""DuckDB reference SQL for the table contents after each maintenance job."""

from salestrata.datasets import CUSTOMERS, ORDERS
from salestrata.queries.common_sql import (
    LAYER_CTES,
    layers,
    newest,
    priced,
    sales_figures,
    ltv_tier,
    typed_records,
)

_WITH_BATCH = layers("(SELECT * FROM order_loads UNION ALL SELECT * FROM order_batch)")

UPSERTED_ORDERS = f"""
    {LAYER_CTES}, batch AS ({priced(newest("order_batch", ORDERS))})
    SELECT * EXCLUDE (amount) FROM batch
    UNION ALL SELECT * EXCLUDE (amount) FROM current_orders ANTI JOIN batch USING (order_id)
"""

REPRICED_ORDERS = f"""
    {LAYER_CTES}
    SELECT * EXCLUDE (amount) REPLACE (
        if(unit_price >= 1000, unit_price / 100, unit_price) AS unit_price,
        if(unit_price >= 1000, quantity * unit_price / 100, revenue) AS revenue)
    FROM current_orders
"""

REMAINING_ORDERS = f"""
    {LAYER_CTES}
    SELECT * EXCLUDE (amount) FROM current_orders
    WHERE (quantity <= 0 OR unit_price <= 0) IS NOT TRUE
"""

DAILY_SALES_WITH_BATCH = f"{_WITH_BATCH} SELECT * FROM daily_sales"

CUSTOMER_VALUES_WITH_BATCH = f"""
    {_WITH_BATCH}
    SELECT customer_id, lifetime_value, total_orders, last_order_date,
           {ltv_tier("lifetime_value")} AS ltv_tier
    FROM customer_ltv
"""

BACKFILLED_DAILY_SALES = f"""
    {LAYER_CTES}
    SELECT * FROM daily_sales WHERE order_date BETWEEN '2026-04-01' AND '2026-04-30'
    UNION ALL
    SELECT order_date, {sales_figures()}
    FROM ({priced(newest("order_loads", ORDERS, "_ingested_at <= '2026-04-30 02:00:00'"))})
    WHERE (order_date BETWEEN '2026-04-01' AND '2026-04-30') IS NOT TRUE
    GROUP BY 1
"""

ORDERS_WITHOUT_BAD_LOADS = f"""
    WITH trusted AS (
        SELECT * FROM order_loads
        WINDOW load AS (PARTITION BY _ingested_at)
        QUALIFY count(*) OVER load * 95 <= 100 * least(
            count(order_id) OVER load,
            count(customer_id) OVER load,
            count(quantity * unit_price) OVER load)
    )
    SELECT * EXCLUDE (amount) FROM ({priced(newest("trusted", ORDERS))})
"""

COMPACTED_HISTORY = f"""
    SELECT * EXCLUDE (content)
    FROM (SELECT *, row({", ".join(ORDERS.attributes)}) AS content
          FROM ({newest("order_loads", ORDERS, per_load=True)}))
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY order_id ORDER BY _ingested_at)
"""

_CUSTOMER_DIFFERS = " OR ".join(
    f"t.{c} IS DISTINCT FROM s.{c}" for c in CUSTOMERS.attributes
)

SYNCED_CUSTOMERS = f"""
    {LAYER_CTES},
    exported AS ({newest(f"({typed_records(CUSTOMERS)})", CUSTOMERS)}),
    compared AS (
        SELECT coalesce(t.customer_id, s.customer_id) AS customer_id,
               CASE WHEN abs(count(t.customer_id) OVER () - count(s.customer_id) OVER ()) * 5
                         > count(s.customer_id) OVER () THEN 'keep'
                    WHEN t.customer_id IS NULL THEN 'insert'
                    WHEN s.customer_id IS NULL THEN 'delete'
                    WHEN {_CUSTOMER_DIFFERS} THEN 'update'
                    ELSE 'keep' END AS action
        FROM current_customers t FULL JOIN exported s ON t.customer_id = s.customer_id
    )
    SELECT * FROM compared JOIN exported USING (customer_id) WHERE action IN ('insert', 'update')
    UNION ALL
    SELECT * FROM compared JOIN current_customers USING (customer_id)
    WHERE action IN ('keep', 'delete')
"""

CUSTOMER_ROWS_AFTER_ERASURE = f"""
    {LAYER_CTES},
    inactive AS (
        SELECT customer_id, true AS erased FROM customer_ltv
        WHERE signup_date < '2026-04-01' AND coalesce(last_order_date < '2026-04-01', true)
    ),
    stored_rows AS (
        SELECT 'bronze_customers' AS table_name, * FROM customer_loads
        UNION ALL
        SELECT unnest(['silver_customers', 'gold_customer_ltv', 'dim_customers']), *
        FROM current_customers
    )
    SELECT table_name, customer_id, if(erased, NULL, name) AS name,
           if(erased, NULL, email) AS email, region, signup_date
    FROM stored_rows LEFT JOIN inactive USING (customer_id)
"""
