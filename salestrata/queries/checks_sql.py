"""DuckDB reference queries for the data-quality reports."""

from salestrata.datasets import CATEGORIES, DATASETS, ORDERS, PRODUCTS, REGIONS
from salestrata.queries.common_sql import (
    IS_RECORD,
    LAYER_CTES,
    for_each_dataset,
    newest,
    split_lines,
)


def _violations(*rules: tuple[str, str, str, str]) -> str:
    return LAYER_CTES + " UNION ALL ".join(f"""
        SELECT '{dataset}' AS dataset, '{column}' AS column_name, {extra_columns} count(*) AS total_rows,
               count(*) FILTER ({column} {condition}) AS violations, violations = 0 AS passed
        FROM current_{dataset}
        """ for dataset, column, condition, extra_columns in rules)


def _between(low: int, high: int) -> tuple[str, str]:
    bounds = f"{low}::DOUBLE AS min_value, {high}::DOUBLE AS max_value,"
    return f"NOT BETWEEN {low} AND {high}", bounds


RECORD_COUNTS = for_each_dataset(f"""
    SELECT '{{name}}' AS dataset, file_name, count(*) FILTER ({IS_RECORD}) AS row_count,
           row_count > 0 AS passed
    FROM {{noun}}_csv_lines GROUP BY file_name
""")

MISSING_HEADERS = " UNION ALL ".join(f"""
    SELECT '{dataset.name}' AS dataset, file_name,
           array_to_string(
               [n FOR n IN {sorted(dataset.columns)} IF NOT list_contains(names, n)], ','
           ) AS missing_columns,
           missing_columns = '' AS passed
    FROM (SELECT file_name, coalesce(any_value(fields) FILTER (line_no = 1), []) AS names
          FROM ({split_lines(dataset)}) GROUP BY 1)
    """ for dataset in DATASETS)

_NULL_COUNTS = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(*) AS total_rows,
           count(*) - count({column}) AS null_rows
    FROM current_orders
    """ for column in (*ORDERS.columns, "revenue"))

NULL_RATES = f"""
    {LAYER_CTES}
    SELECT column_name, max_null_pct, total_rows, null_rows,
           100 * null_rows / nullif(total_rows, 0) AS null_pct,
           total_rows > 0 AND 100 * null_rows <= max_null_pct * total_rows AS passed
    FROM ({_NULL_COUNTS}), (VALUES (0), (5)) AS limits(max_null_pct)
"""

DUPLICATE_COUNTS = for_each_dataset("""
    SELECT '{name}' AS dataset, *, total_rows - distinct_keys AS duplicates,
           duplicates = 0 AS passed
    FROM (SELECT '{key}' AS key_columns, count(*) AS total_rows,
                 count(DISTINCT row({key})) AS distinct_keys
          FROM {noun}_loads
          UNION ALL
          SELECT '{key},_ingested_at', count(*), count(DISTINCT row({key}, _ingested_at))
          FROM {noun}_loads)
""")

RECONCILED_COUNTS = for_each_dataset("""
    SELECT '{name}' AS dataset, count(*) AS source_rows, count(DISTINCT {key}) AS target_rows,
           100 * (source_rows - target_rows) / nullif(source_rows, 0) AS variance_pct,
           source_rows > 0 AND 100 * target_rows >= 80 * source_rows AS passed
    FROM {noun}_loads
""")

RANGE_VIOLATIONS = _violations(
    ("orders", "quantity", *_between(1, 5)),
    ("orders", "unit_price", *_between(10, 500)),
    ("products", "base_price", *_between(10, 500)),
)

SIGN_VIOLATIONS = _violations(
    ("orders", "quantity", "<= 0", ""),
    ("orders", "unit_price", "<= 0", ""),
    ("products", "base_price", "<= 0", ""),
)

VALUE_VIOLATIONS = _violations(
    ("customers", "region", f"NOT IN {REGIONS}", ""),
    ("products", "category", f"NOT IN {CATEGORIES}", ""),
)

ORPHAN_COUNTS = LAYER_CTES + " UNION ALL ".join(f"""
    SELECT '{entity}_id' AS column_name, count(*) AS total_rows,
           count(*) - count(parent.{entity}_id) AS orphan_rows,
           count(*) - count(child.{entity}_id) AS null_key_rows, orphan_rows = 0 AS passed
    FROM current_orders child LEFT JOIN current_{entity}s parent USING ({entity}_id)
    """ for entity in ("customer", "product"))

_AGE = (
    "date_diff('microsecond', latest_at, TIMESTAMP '2026-07-01 02:00:00') / 1e6 / 3600"
)

FRESHNESS = f"""
    WITH newest(dataset, column_name, latest_at) AS (
        SELECT 'orders', '_ingested_at', max(_ingested_at) FROM order_loads
        UNION ALL SELECT 'orders', 'order_ts', max(order_ts) FROM order_loads
        UNION ALL SELECT 'customers', '_ingested_at', max(_ingested_at) FROM customer_loads
        UNION ALL SELECT 'customers', 'signup_date', max(signup_date) FROM customer_loads
        UNION ALL SELECT 'products', '_ingested_at', max(_ingested_at) FROM product_loads
    )
    SELECT *, {_AGE} AS age_hours, coalesce(age_hours <= 24, false) AS passed FROM newest
"""

LOAD_VARIANCE = for_each_dataset("""
    SELECT '{name}' AS dataset, _ingested_at, count(*) AS row_count,
           lag(row_count) OVER (ORDER BY _ingested_at) AS previous_rows,
           100 * abs(row_count - previous_rows) / previous_rows AS variance_pct,
           coalesce(5 * abs(row_count - previous_rows) <= previous_rows, true) AS passed
    FROM {noun}_loads GROUP BY _ingested_at
""")

_LOAD_DATES = for_each_dataset(
    "SELECT '{name}' AS dataset, _ingested_at::DATE AS day FROM {noun}_loads"
)

MISSING_LOADS = f"""
    WITH days AS (SELECT DISTINCT * FROM ({_LOAD_DATES}))
    (
        SELECT dataset, day AS last_load_date,
               lead(day) OVER (PARTITION BY dataset ORDER BY day) AS next_load_date,
               (coalesce(next_load_date, max(day) OVER ()) - day - 1)
                   // if(dataset = 'products', 7, 1) AS missed_loads
        FROM days QUALIFY missed_loads > 0
    )
    UNION ALL
    SELECT name, NULL, NULL, NULL FROM (VALUES ('orders'), ('customers'), ('products')) feeds(name)
    WHERE name NOT IN (SELECT dataset FROM days)
"""

REPEATED_LOADS = for_each_dataset("""
    SELECT '{name}' AS dataset, _ingested_at, count(*) AS row_count,
           count(*) FILTER (sighting > 1) AS repeated_rows,
           100 * repeated_rows / row_count AS repeated_pct, 2 * repeated_rows <= row_count AS passed
    FROM (SELECT *, row_number() OVER (PARTITION BY {columns} ORDER BY _ingested_at) AS sighting
          FROM {noun}_loads)
    GROUP BY _ingested_at
""")

PRICE_DRIFT = f"""
    WITH prices AS (
        SELECT o._ingested_at, unit_price, base_price,
               isfinite(unit_price * base_price) AND unit_price > 0 AND base_price > 0 AS usable
        FROM order_loads o ASOF LEFT JOIN ({newest("product_loads", PRODUCTS, per_load=True)}) p
            ON o.product_id = p.product_id AND o._ingested_at >= p._ingested_at
    )
    SELECT _ingested_at, count(*) FILTER (usable) AS compared_rows,
           count(*) FILTER (usable AND unit_price NOT BETWEEN base_price / 2 AND base_price * 2)
               AS mispriced_rows,
           100 * mispriced_rows / nullif(compared_rows, 0) AS mispriced_pct,
           20 * mispriced_rows <= compared_rows AS passed
    FROM prices GROUP BY 1
"""

_CURRENT_SIZES = for_each_dataset("""
    SELECT '{name}' AS dataset, count(*) AS size, max(_ingested_at) AS latest_at FROM current_{name}
""")

SUITE_REPORT = f"""
    {LAYER_CTES}, sizes AS ({_CURRENT_SIZES})
    SELECT dataset, 'not_empty' AS check_name, '*' AS column_name, size::DOUBLE AS observed,
           size > 0 AS passed
    FROM sizes
    UNION ALL SELECT dataset, 'freshness', '*', {_AGE} AS age, coalesce(age <= 24, false) FROM sizes
    UNION ALL SELECT dataset, 'reconcile', '*', variance_pct, passed FROM ({RECONCILED_COUNTS})
    UNION ALL SELECT 'orders', 'null_rate', column_name, null_pct, passed FROM ({NULL_RATES})
              WHERE max_null_pct = 5 AND column_name IN ('order_id', 'customer_id', 'revenue')
    UNION ALL SELECT dataset, 'range', column_name, violations, passed FROM ({RANGE_VIOLATIONS})
              WHERE dataset = 'orders'
    UNION ALL SELECT dataset, 'positive', column_name, violations, passed FROM ({SIGN_VIOLATIONS})
              WHERE dataset = 'orders'
    UNION ALL SELECT dataset, 'accepted_values', column_name, violations, passed
              FROM ({VALUE_VIOLATIONS})
    UNION ALL SELECT 'orders', 'referential_integrity', column_name, orphan_rows, passed
              FROM ({ORPHAN_COUNTS})
"""
