"""DuckDB reference queries for the audit jobs."""

from salestrata.datasets import CATEGORIES, ORDERS, REGIONS
from salestrata.queries.common_sql import IS_RECORD, LAYER_CTES, split_lines, cast_text

INFERRED_TYPES = rf"""
    WITH fields AS (
        SELECT file_name, line_no, generate_subscripts(fields, 1)::INT AS field_no,
               unnest(fields) AS value
        FROM ({split_lines(ORDERS)}) WHERE trim(line_text, ' ') <> ''
    ),
    profiles AS (
        SELECT file_name, field_no, count(*) AS filled,
               bool_and(regexp_full_match(value, '[+-]?\d+')) AS digits,
               CASE WHEN digits AND count(try_cast(value AS INT)) = filled THEN 'int'
                    WHEN digits AND count(try_cast(value AS BIGINT)) = filled THEN 'bigint'
                    WHEN count({cast_text("value", "double")}) = filled THEN 'double'
                    WHEN count({cast_text("value", "timestamp_ntz")}) < filled THEN 'string'
                    WHEN bool_and(regexp_full_match(value, '[-\d]+')) THEN 'date'
                    ELSE 'timestamp' END AS kind
        FROM fields WHERE line_no > 1 AND value IS NOT NULL GROUP BY 1, 2
    )
    SELECT file_name, field_no, value AS column_name, coalesce(kind, 'string') AS inferred_type,
           coalesce(filled, 0) AS filled_values
    FROM fields LEFT JOIN profiles USING (file_name, field_no) WHERE line_no = 1
"""

UNPARSEABLE_VALUES = f"WITH lines AS ({split_lines(ORDERS)})" + " UNION ALL ".join(f"""
    SELECT file_name, line_no, '{column}' AS column_name, fields[{position}] AS raw_value,
           {cast_text("fields[1]", "bigint")} IS NULL AS row_dropped
    FROM lines
    WHERE {IS_RECORD} AND raw_value IS NOT NULL AND {cast_text("raw_value", dtype)} IS NULL
    """ for position, (column, dtype) in enumerate(ORDERS.fields, 1))

NULL_VALUES = LAYER_CTES + " UNION ALL ".join(f"""
    SELECT order_id, '{column}' AS column_name, _ingested_at, _source_file
    FROM current_orders WHERE {column} IS NULL
    """ for column in ("customer_id", "product_id", "order_date", "revenue"))

DUPLICATE_EMAILS = f"""
    {LAYER_CTES}
    SELECT email, count(email) AS n_records FROM current_customers GROUP BY 1 HAVING n_records > 1
"""

UNACCEPTED_VALUES = f"""
    {LAYER_CTES}
    SELECT 'customers' AS dataset, 'region' AS column_name, region AS bad_value,
           count(*) AS n_records
    FROM current_customers WHERE region NOT IN {REGIONS} GROUP BY region
    UNION ALL
    SELECT 'products', 'category', category, count(*)
    FROM current_products WHERE category NOT IN {CATEGORIES} GROUP BY category
"""

SUGGESTED_VALUES = f"""
    SELECT * EXCLUDE (bare, matches), if(len(matches) = 1, matches[1], NULL) AS suggestion
    FROM (SELECT *, lower(trim(bad_value, ' ' || chr(9) || chr(160))) AS bare,
                 [v FOR v IN if(column_name = 'region', {list(REGIONS)}, {list(CATEGORIES)})
                  IF starts_with(lower(v), bare)] AS matches
          FROM ({UNACCEPTED_VALUES}))
"""

_WITH_PARENTS = f"""
    {LAYER_CTES},
    flagged AS (
        SELECT o.*, c.customer_id IS NULL AS customer_missing,
               p.product_id IS NULL AS product_missing
        FROM current_orders o
        LEFT JOIN current_customers c ON o.customer_id = c.customer_id
        LEFT JOIN current_products p ON o.product_id = p.product_id
    )
"""

ORPHAN_ORDERS = f"""
    {_WITH_PARENTS}
    SELECT order_id, customer_id, product_id, _source_file, customer_missing, product_missing
    FROM flagged WHERE customer_missing OR product_missing
"""

QUARANTINED_ORDERS = f"""
    {_WITH_PARENTS}
    SELECT {", ".join(ORDERS.columns)}, _ingested_at, _source_file,
           concat_ws(',', if(customer_missing, 'customer', NULL),
                          if(product_missing, 'product', NULL),
                          if(quantity BETWEEN 1 AND 5, NULL, 'quantity'),
                          if(unit_price BETWEEN 10 AND 500, NULL, 'price'),
                          if(order_ts IS NULL, 'time', NULL)) AS reasons
    FROM flagged WHERE reasons <> ''
"""

REVENUE_SHARES = f"""
    {_WITH_PARENTS}
    SELECT order_date, coalesce(sum(amount), 0)::DOUBLE AS total_revenue,
           coalesce(sum(amount) FILTER (NOT customer_missing), 0)::DOUBLE AS attributed_revenue,
           coalesce(sum(amount) FILTER (customer_missing AND customer_id IS NOT NULL), 0)::DOUBLE
               AS unknown_customer_revenue,
           coalesce(sum(amount) FILTER (customer_id IS NULL), 0)::DOUBLE AS null_customer_revenue,
           count(*) FILTER (customer_missing) AS unattributed_orders
    FROM flagged GROUP BY 1
"""

PRICE_OUTLIERS = f"""
    {LAYER_CTES},
    prices AS (
        SELECT order_id, product_id, unit_price FROM current_orders
        WHERE isfinite(unit_price) AND unit_price > 0
    ),
    medians AS (
        SELECT product_id, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price,
               count(*) AS product_orders
        FROM prices GROUP BY 1
    )
    SELECT * FROM prices JOIN medians USING (product_id)
    WHERE unit_price > 2 * median_price OR 2 * unit_price < median_price
"""
