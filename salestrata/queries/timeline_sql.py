"""DuckDB SQL queries for the expected results of the point-in-time and change history jobs."""

from salestrata.datasets import CUSTOMERS, ORDERS, PRODUCTS
from salestrata.queries.common_sql import (
    LAYER_CTES,
    newest,
    priced,
    ltv_tier,
    scd2_query,
)


def _orders_as_of(as_of_ts: str) -> str:
    return priced(newest("order_loads", ORDERS, f"_ingested_at <= {as_of_ts}"))


_QUARTER_CLOSE = "TIMESTAMP '2026-04-01 02:00:00'"
_DIFFERENCES = ", ".join(
    f"if(was.{c} IS DISTINCT FROM later.{c}, '{c}', NULL)" for c in ORDERS.attributes
)

ORDERS_AS_OF_QUARTER_CLOSE = (
    f"SELECT * EXCLUDE (amount) FROM ({_orders_as_of(_QUARTER_CLOSE)})"
)

ORDER_CHANGES = f"""
    SELECT order_id, if(was.order_id IS NULL, 'insert', 'update') AS change_type,
           if(was.order_id IS NULL, NULL, concat_ws(',', {_DIFFERENCES})) AS changed_columns,
           was.revenue AS old_revenue, later.revenue AS new_revenue
    FROM ({_orders_as_of("TIMESTAMP '2026-06-01 02:00:00'")}) later
    LEFT JOIN ({_orders_as_of(_QUARTER_CLOSE)}) was USING (order_id)
    WHERE changed_columns IS DISTINCT FROM ''
"""

CUSTOMER_VERSIONS = scd2_query(CUSTOMERS)

PRODUCT_VERSIONS = scd2_query(PRODUCTS)

REVERTED_ORDERS = f"""
    WITH versions AS ({scd2_query(ORDERS, "_source_file, content,")})
    SELECT order_id, min(same.valid_from) AS first_loaded_at, was.valid_from AS corrected_at,
           latest.valid_from AS reverted_at, latest._source_file,
           was.quantity * was.unit_price AS corrected_revenue,
           latest.quantity * latest.unit_price AS revenue
    FROM versions latest JOIN versions was USING (order_id) JOIN versions same USING (order_id)
    WHERE latest.is_current AND was.version_no = latest.version_no - 1
      AND NOT same.is_current AND same.content IS NOT DISTINCT FROM latest.content
    GROUP BY ALL
"""

SETTLING_TIMES = f"""
    WITH delays AS (
        SELECT (min(valid_from) OVER (PARTITION BY order_id))::DATE - order_ts::DATE AS arrival,
               valid_from::DATE - order_ts::DATE AS settling
        FROM ({scd2_query(ORDERS)}) QUALIFY is_current AND order_ts IS NOT NULL
    )
    SELECT days::INT AS days_after_sale, count(*) FILTER (arrival = days) AS arrived_orders,
           count(*) FILTER (settling = days) AS settled_orders,
           count(*) FILTER (settling <= days) / count(*) AS settled_share
    FROM (SELECT arrival AS days FROM delays UNION SELECT settling FROM delays), delays GROUP BY 1
"""

RESTATED_DAILY_SALES = f"""
    {LAYER_CTES},
    candidates AS (SELECT DISTINCT order_id, order_ts::DATE AS day FROM order_loads),
    reported AS (
        SELECT * FROM ({priced(newest("order_loads", ORDERS, per_load=True))})
        JOIN candidates USING (order_id)
        WHERE _ingested_at <= day + INTERVAL 26 HOUR
        QUALIFY _ingested_at = max(_ingested_at) OVER (PARTITION BY order_id, day)
    ),
    both_states AS (
        SELECT order_date, amount, true AS at_first FROM reported WHERE order_date = day
        UNION ALL SELECT order_date, amount, false FROM current_orders WHERE order_date IS NOT NULL
    )
    SELECT order_date,
           count(*) FILTER (at_first) AS first_orders,
           coalesce(sum(amount) FILTER (at_first), 0)::DOUBLE AS first_revenue,
           count(*) FILTER (NOT at_first) AS final_orders,
           coalesce(sum(amount) FILTER (NOT at_first), 0)::DOUBLE AS final_revenue,
           coalesce(sum(if(at_first, -amount, amount)), 0)::DOUBLE AS revenue_change
    FROM both_states GROUP BY 1
"""

TIER_MIGRATION = f"""
    {LAYER_CTES},
    earlier AS (
        SELECT customer_id, coalesce(sum(amount), 0) AS was
        FROM ({newest("customer_loads", CUSTOMERS, f"_ingested_at <= {_QUARTER_CLOSE}")})
        LEFT JOIN ({_orders_as_of(_QUARTER_CLOSE)}) USING (customer_id) GROUP BY 1
    )
    SELECT coalesce({ltv_tier("was")}, 'New') AS from_tier, {ltv_tier("lifetime_value")} AS to_tier,
           count(*) AS customers,
           sum(lifetime_value::DECIMAL(30, 2) - coalesce(was, 0))::DOUBLE AS value_change
    FROM customer_ltv LEFT JOIN earlier USING (customer_id) GROUP BY 1, 2
"""
