"""DuckDB reference queries for the ingestion jobs."""

from string import ascii_lowercase, ascii_uppercase

from salestrata.datasets import AUDIT_COLUMNS, CUSTOMERS, ORDERS, PRODUCTS
from salestrata.queries.common_sql import (
    IS_RECORD,
    for_each_dataset,
    split_lines,
    text_records,
    cast_text,
    typed_records,
)

BRONZE_ORDERS = text_records(ORDERS)

BRONZE_CUSTOMERS = text_records(CUSTOMERS)

APPENDED_PRODUCTS = f"SELECT * FROM product_loads UNION ALL {typed_records(PRODUCTS)}"

_DELIVERED = for_each_dataset(f"""
    SELECT '{{name}}' AS dataset, count(*) AS records, count(DISTINCT file_name) AS files,
           max(delivered_at) AS latest
    FROM {{noun}}_csv_lines WHERE {IS_RECORD}
""")

BRONZE_STAGE_REPORT = f"""
    WITH fates AS (
        SELECT *, CASE WHEN min(records) OVER earlier = 0 THEN 'skipped'
                       WHEN records = 0 THEN 'failed' ELSE 'written' END AS status
        FROM ({_DELIVERED})
        WINDOW earlier AS (ORDER BY list_position(['orders', 'customers', 'products'], dataset)
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    SELECT dataset, status, if(status = 'written', records, 0) AS row_count,
           if(status = 'written', files, 0) AS file_count,
           if(status = 'written', latest, NULL) AS last_ingested_at
    FROM fates
"""

_JSON_VALUES = ", ".join(
    cast_text(f"(record ->> '{column}')", data_type) + f" AS {column}"
    for column, data_type in ORDERS.fields
)

JSON_ORDERS = f"""
    SELECT {_JSON_VALUES}, if(record IS NULL, line_text, NULL) AS corrupt_line,
           delivered_at AS _ingested_at, file_name AS _source_file
    FROM (
        SELECT *, if(json_valid(line_text) AND trim(line_text)[1] = '{{', line_text, NULL) AS record
        FROM order_json_lines WHERE trim(line_text, ' ') <> ''
    )
"""

SCHEMA_VERDICTS = rf"""
    WITH lines AS ({split_lines(ORDERS)}),
    files AS (
        SELECT file_name, coalesce(any_value(fields) FILTER (line_no = 1), []) AS names,
               count(*) FILTER ({IS_RECORD}) AS records
        FROM lines GROUP BY 1
    ),
    named AS (
        SELECT file_name, name, fields[list_position(names, name)] AS value
        FROM lines JOIN files USING (file_name), unnest({ORDERS.columns}) AS expected(name)
        WHERE {IS_RECORD}
    ),
    misfits AS (
        SELECT file_name, list(DISTINCT name) AS retyped FROM named
        WHERE value IS NOT NULL AND CASE name
            WHEN 'order_ts' THEN {cast_text("value", "timestamp_ntz")} IS NULL
            WHEN 'unit_price' THEN {cast_text("value", "double")} IS NULL
            ELSE NOT regexp_full_match(value, '[+-]?\d+') OR try_cast(value AS BIGINT) IS NULL
                 OR (name = 'quantity' AND try_cast(value AS INT) IS NULL) END
        GROUP BY 1
    ),
    faults AS (
        SELECT file_name, records, coalesce(retyped, []) AS retyped,
               [n FOR n IN {ORDERS.columns} IF NOT list_contains(names, n)] AS missing,
               list_distinct([n FOR n IN names IF n NOT IN {ORDERS.columns}]) AS extra
        FROM files LEFT JOIN misfits USING (file_name)
    )
    SELECT file_name,
           array_to_string(list_sort(missing), ',') AS missing_columns,
           array_to_string(list_sort(extra), ',') AS extra_columns,
           array_to_string(list_sort(retyped), ',') AS retyped_columns,
           len(missing || extra || retyped) = 0 AS accepted,
           if(accepted, records, 0) AS appended_rows
    FROM faults
"""

ORDERS_WITH_ADDED_COLUMNS = f"""
    WITH lines AS ({split_lines(ORDERS)}),
    headers AS (
        SELECT file_name, [
            translate(trim(coalesce(name, ''), ' '), '{ascii_uppercase}', '{ascii_lowercase}')
            FOR name IN fields[7:]
        ] AS names
        FROM lines WHERE line_no = 1
    )
    SELECT {", ".join(f"fields[{n}] AS {column}" for n, column in enumerate(ORDERS.columns, 1))},
           fields[6 + list_position(names, 'coupon_code')] AS coupon_code,
           coalesce(array_to_string(list_sort([
               name || '=' || fields[6 + list_position(names, name)]
               FOR name IN list_distinct(names)
               IF name NOT IN {("", *ORDERS.columns, *AUDIT_COLUMNS)}
           ]), ','), '') AS extra_values,
           delivered_at AS _ingested_at, file_name AS _source_file
    FROM lines LEFT JOIN headers USING (file_name) WHERE {IS_RECORD}
"""
