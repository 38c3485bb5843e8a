"""DuckDB reference SQL for the exact (non-approximate) sales and customer reports."""

import string

from salestrata.datasets import CUSTOMERS, PRODUCTS
from salestrata.queries.common_sql import (
    LAYER_CTES,
    mean,
    newest,
    sales_figures,
    ltv_tier,
)

SALES_BY_HISTORICAL_REGION = f"""
    {LAYER_CTES}
    SELECT date_trunc('month', order_ts)::DATE AS order_month, region, count(*) AS total_orders,
           sum(amount)::DOUBLE AS total_revenue
    FROM (SELECT * FROM current_orders WHERE order_ts IS NOT NULL) o
    ASOF LEFT JOIN ({newest("customer_loads", CUSTOMERS, per_load=True)}) c
        ON o.customer_id = c.customer_id AND o.order_ts >= c._ingested_at
    GROUP BY 1, 2
"""

SALES_CUBE = f"""
    {LAYER_CTES}
    SELECT ['region_category', 'region', 'category', 'total'][1 + grouping(region, category)]
               AS grain,
           region, category, {sales_figures()}
    FROM current_orders
    LEFT JOIN current_customers USING (customer_id)
    LEFT JOIN current_products USING (product_id)
    GROUP BY CUBE (region, category) HAVING count(*) > 0
"""

TOP_PRODUCTS = f"""
    {LAYER_CTES}
    SELECT date_trunc('month', order_ts)::DATE AS order_month, category,
           (row_number() OVER (PARTITION BY order_month, category
                               ORDER BY sum(amount) DESC, product_id))::INT AS sales_rank,
           product_id, product_name, sum(amount)::DOUBLE AS total_revenue,
           sum(quantity)::BIGINT AS units, count(DISTINCT customer_id) AS unique_customers
    FROM current_orders JOIN current_products USING (product_id)
    WHERE order_ts IS NOT NULL AND amount IS NOT NULL
    GROUP BY order_month, category, product_id, product_name
    QUALIFY sales_rank <= 10
"""

CATEGORY_DISCOUNTS = f"""
    {LAYER_CTES},
    sales AS (
        SELECT order_ts, quantity, category, amount,
               try_cast((quantity * base_price)::VARCHAR AS DECIMAL(30, 2)) AS listed
        FROM current_orders o ASOF JOIN ({newest("product_loads", PRODUCTS, per_load=True)}) p
            ON o.product_id = p.product_id AND o.order_ts >= p._ingested_at
    )
    SELECT date_trunc('month', order_ts)::DATE AS order_month, category, count(*) AS total_orders,
           count(*) FILTER (amount < listed) AS discounted_orders,
           sum(listed)::DOUBLE AS list_revenue, sum(amount)::DOUBLE AS total_revenue,
           (sum(listed - amount) * 100)::BIGINT / (sum(listed) * 100)::BIGINT AS discount_rate
    FROM sales WHERE quantity > 0 AND amount > 0 AND listed > 0 GROUP BY 1, 2
"""

CALENDAR_DAILY_SALES = f"""
    {LAYER_CTES},
    sold AS (
        SELECT order_date AS day, count(*) AS orders, coalesce(sum(amount), 0) AS spent
        FROM current_orders GROUP BY 1
    ),
    dates AS (
        SELECT a.day + unnest(range(b.day - a.day))::INT AS day
        FROM sold a JOIN sold b ON b.day - a.day BETWEEN 1 AND 32
        UNION SELECT day FROM sold
    ),
    days AS (
        SELECT d.day, coalesce(orders, 0) AS orders, coalesce(spent, 0) AS spent
        FROM dates d LEFT JOIN sold s ON d.day IS NOT DISTINCT FROM s.day
    )
    SELECT d.day AS sales_date, d.orders AS total_orders, d.spent::DOUBLE AS total_revenue,
           {mean("sum(w.spent)", "count(*)")} AS revenue_7d_avg,
           (d.spent - e.spent)::DOUBLE AS change_on_week
    FROM days d JOIN days w ON d.day - w.day BETWEEN 0 AND 6 OR d.day IS NULL AND w.day IS NULL
        LEFT JOIN days e ON d.day - e.day = 7
    GROUP BY d.day, d.orders, d.spent, e.spent
"""

SALES_TO_DATE = f"""
    {LAYER_CTES},
    reports AS (
        SELECT unnest(['given', 'latest']) AS date_source,
               unnest([DATE '2026-03-31', newest::DATE - 1]) AS report_date
        FROM (SELECT max(_ingested_at) AS newest FROM order_loads) WHERE newest IS NOT NULL
    ),
    periods AS (
        SELECT *, date_trunc(period, report_date)::DATE AS period_start,
               date_trunc(period, period_start - 1)::DATE AS earlier
        FROM reports, (VALUES ('day'), ('week'), ('month'), ('quarter'), ('year')) kinds(period)
    )
    SELECT date_source, period, report_date, period_start,
           count(*) FILTER (order_date >= period_start) AS total_orders,
           coalesce(sum(amount) FILTER (order_date >= period_start), 0)::DOUBLE AS total_revenue,
           count(DISTINCT customer_id) FILTER (order_date >= period_start) AS unique_customers,
           count(*) FILTER (order_date < period_start) AS previous_orders,
           coalesce(sum(amount) FILTER (order_date < period_start), 0)::DOUBLE AS previous_revenue,
           count(DISTINCT customer_id) FILTER (order_date < period_start) AS previous_customers
    FROM periods LEFT JOIN current_orders ON order_date BETWEEN earlier AND report_date
        AND (order_date >= period_start OR order_date - earlier <= report_date - period_start)
    GROUP BY 1, 2, 3, 4
"""

CO_PURCHASED_PRODUCTS = f"""
    {LAYER_CTES},
    bought AS (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
        FROM (SELECT DISTINCT customer_id, product_id FROM current_orders)
        WHERE customer_id IS NOT NULL
    )
    SELECT a.product_id,
           (row_number() OVER (PARTITION BY a.product_id
                               ORDER BY count(*) DESC, b.product_id))::INT AS pair_rank,
           b.product_id AS other_product_id, count(*) AS shared_customers,
           count(*) / a.buyers AS confidence
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, a.buyers, b.product_id
    QUALIFY pair_rank <= 5
"""

CUSTOMER_MOVING_AVERAGE = f"""
    {LAYER_CTES},
    days AS (
        SELECT customer_id, order_date AS sales_date, sum(amount) AS spent FROM current_orders
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
    )
    SELECT customer_id, sales_date, spent::DOUBLE AS total_revenue,
           {mean("sum(spent) OVER recent", "count(spent) OVER recent")} AS revenue_7d_moving_avg,
           coalesce(sum(spent) OVER so_far, 0)::DOUBLE AS value_to_date,
           {ltv_tier("value_to_date")} AS ltv_tier
    FROM days
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY sales_date),
           recent AS (PARTITION BY customer_id ORDER BY sales_date ROWS 6 PRECEDING)
"""

ROLLING_BUYERS = f"""
    {LAYER_CTES}, days AS (SELECT DISTINCT order_date AS sales_date FROM current_orders)
    SELECT sales_date,
           count(DISTINCT customer_id) FILTER (order_date = sales_date) AS customers_1d,
           count(DISTINCT customer_id) FILTER (order_date > sales_date - 7) AS customers_7d,
           count(DISTINCT customer_id) AS customers_30d
    FROM days JOIN current_orders ON order_date BETWEEN sales_date - 29 AND sales_date
    GROUP BY 1
"""

SIGNUP_COHORTS = f"""
    {LAYER_CTES},
    members AS (
        SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month,
               count(*) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM current_customers
    )
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS month_offset,
           cohort_size, count(DISTINCT customer_id) AS active_customers,
           active_customers / cohort_size AS retention, coalesce(sum(amount), 0)::DOUBLE AS revenue,
           (sum(coalesce(sum(amount), 0)) OVER (PARTITION BY cohort_month ORDER BY month_offset))
               ::DOUBLE / cohort_size AS value_per_customer
    FROM members JOIN current_orders USING (customer_id)
    WHERE month_offset >= 0 GROUP BY 1, 2, 3
"""

LINKED_ACCOUNTS = f"""
    {LAYER_CTES},
    addresses AS (
        SELECT DISTINCT customer_id,
               translate(trim(email, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}')
                   AS address
        FROM customer_loads WHERE customer_id IS NOT NULL AND contains(email, '@')
    ),
    links AS (
        SELECT customer_id AS high, min(customer_id) OVER (PARTITION BY address) AS low
        FROM addresses QUALIFY low < high
    ),
    members AS (
        WITH RECURSIVE reached(customer_id, origin) AS (
            SELECT customer_id, customer_id FROM current_customers
            WHERE customer_id NOT IN (SELECT high FROM links)
            UNION
            SELECT low, origin
            FROM reached JOIN (FROM links UNION SELECT low, high FROM links) ON high = customer_id
        )
        SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY 1
    )
    SELECT customer_id, group_id, count(*) OVER linked AS group_size,
           (sum(lifetime_value::DECIMAL(30, 2)) OVER linked)::DOUBLE AS group_value
    FROM members JOIN customer_ltv USING (customer_id)
    WINDOW linked AS (PARTITION BY group_id)
"""
