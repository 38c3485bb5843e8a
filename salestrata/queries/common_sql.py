"""SQL fragments shared by the DuckDB reference queries in this package.

The queries define each job's expected output as simply as possible, using decimals for money and
plain joins and sorts. They are used to validate the Spark jobs and are not meant for large data.
"""

from __future__ import annotations

from salestrata.datasets import CUSTOMERS, DATASETS, ORDERS, PRODUCTS, Dataset

IS_RECORD = "line_no > 1 AND trim(line_text, ' ') <> ''"

_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"\d{{4}}-\d\d-\d\d([ T]{_TIME_PATTERN}:[0-5]\d(\.\d{{1,6}})?(Z|[+-]{_TIME_PATTERN})?)?"


def entity_name(dataset: Dataset) -> str:
    return dataset.key.removesuffix("_id")


def for_each_dataset(template: str) -> str:
    """Render the template (name, noun, key, columns) for each dataset and union the queries."""
    statements = (
        template.format(
            name=d.name, noun=entity_name(d), key=d.key, columns=", ".join(d.columns)
        )
        for d in DATASETS
    )
    return " UNION ALL ".join(f"({statement})" for statement in statements)


def newest(
    source: str, dataset: Dataset, where: str = "true", per_load: bool = False
) -> str:
    sort_columns = ("_ingested_at", *dataset.attributes, "_source_file")
    return f"""
        SELECT * FROM {source} WHERE {dataset.key} IS NOT NULL AND {where}
        QUALIFY row_number() OVER (
            PARTITION BY {dataset.key} {", _ingested_at" if per_load else ""}
            ORDER BY {", ".join(f"{column} DESC NULLS LAST" for column in sort_columns)}) = 1
    """


def scd2_query(dataset: Dataset, extra_columns: str = "") -> str:
    attributes = ", ".join(dataset.attributes)
    window = f"(PARTITION BY {dataset.key} ORDER BY _ingested_at)"
    return f"""
        WITH starts AS (
            SELECT *, row({attributes}) AS content
            FROM ({newest(f"{entity_name(dataset)}_loads", dataset, per_load=True)})
            QUALIFY content IS DISTINCT FROM lag(content) OVER {window}
        )
        SELECT {dataset.key}, (row_number() OVER {window})::INT AS version_no, {attributes}, {extra_columns}
               _ingested_at AS valid_from, lead(_ingested_at) OVER {window} AS valid_to,
               valid_to IS NULL AS is_current
        FROM starts
    """


def priced(orders_query: str) -> str:
    """Build a query adding order date, revenue and revenue as an exact decimal ``amount``."""
    return f"""
        SELECT *, order_ts::DATE AS order_date, quantity * unit_price AS revenue,
               CASE WHEN isfinite(revenue) THEN revenue::VARCHAR::DECIMAL(33, 2) END AS amount
        FROM ({orders_query})
    """


def mean(total: str, count: str) -> str:
    """Build an expression for the exact mean amount, rounded to cents (half away from zero)."""
    return f"(sign({total}) * (((abs({total}) * 200)::HUGEINT + {count}) // (2 * {count}))) / 100"


def ltv_tier(value: str) -> str:
    return f"""
        ['Bronze', 'Silver', 'Gold', 'Platinum']
        [1 + ({value} >= 500)::INT + ({value} >= 2000)::INT + ({value} >= 5000)::INT]
    """


def sales_figures() -> str:
    return f"""
        count(*) AS total_orders,
        sum(amount)::DOUBLE AS total_revenue,
        {mean("sum(amount)", "count(amount)")} AS avg_order_value,
        count(DISTINCT customer_id) AS unique_customers
    """


def cast_text(expr: str, data_type: str) -> str:
    value = f"trim({expr}, ' ')"
    if data_type in ("int", "bigint"):
        pattern = r"[+-]?\d+(\.\d+)?"
        result = f"try_cast(split_part({value}, '.', 1) AS {data_type})"
    elif data_type == "double":
        pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan)"
        result = (
            f"if(isinf(try_cast({value} AS DOUBLE)), NULL, try_cast({value} AS DOUBLE))"
        )
    elif data_type == "date":
        pattern = _TIMESTAMP_PATTERN
        result = f"try_cast({value}[:10] AS DATE)"
    elif data_type == "timestamp_ntz":
        local_ts = (
            rf"try_cast(regexp_replace({value}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)"
        )
        minutes = f"({value}[-6] || '1')::INT * ({value}[-5:-4]::INT * 60 + {value}[-2:]::INT)"
        utc_offset = rf"CASE WHEN regexp_matches({value}, '[+-]\d\d:\d\d$') THEN {minutes} ELSE 0 END"
        pattern = _TIMESTAMP_PATTERN
        result = f"{local_ts} - to_minutes({utc_offset})"
    else:
        return expr
    return f"CASE WHEN regexp_full_match({value}, '{pattern}') THEN {result} END"


def split_lines(dataset: Dataset) -> str:
    """Build a query that splits each CSV line into a ``fields`` list. Empty fields become null."""
    return f"""
        SELECT *, [
            nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
        FROM {entity_name(dataset)}_csv_lines
    """


def text_records(dataset: Dataset) -> str:
    fields = ", ".join(
        f"fields[{i}] AS {column}" for i, column in enumerate(dataset.columns, 1)
    )
    return f"""
        SELECT {fields}, delivered_at AS _ingested_at, file_name AS _source_file
        FROM ({split_lines(dataset)}) WHERE {IS_RECORD}
    """


def typed_records(dataset: Dataset, source_query: str | None = None) -> str:
    casts = ", ".join(
        f"{cast_text(column, data_type)} AS {column}"
        for column, data_type in dataset.fields
    )
    return f"SELECT * REPLACE ({casts}) FROM ({source_query or text_records(dataset)})"


def layers(orders: str = "order_loads", customers: str = "customer_loads") -> str:
    """Build a WITH clause defining Silver, Gold and the marts over the given load histories."""
    window = "(ORDER BY order_date NULLS LAST ROWS 6 PRECEDING)"
    moving_average = mean(
        f"sum(total_revenue::DECIMAL(33, 2)) OVER {window}",
        f"count(total_revenue) OVER {window}",
    )
    return f"""
        WITH current_orders AS ({priced(newest(orders, ORDERS))}),
        current_customers AS ({newest(customers, CUSTOMERS)}),
        current_products AS ({newest("product_loads", PRODUCTS)}),
        daily_sales AS (SELECT order_date, {sales_figures()} FROM current_orders GROUP BY 1),
        customer_ltv AS (
            SELECT c.*, coalesce(sum(amount), 0)::DOUBLE AS lifetime_value,
                   count(order_id) AS total_orders, max(order_date) AS last_order_date
            FROM current_customers c LEFT JOIN current_orders o ON c.customer_id = o.customer_id
            GROUP BY ALL
        ),
        fact AS (
            SELECT order_date AS sales_date, total_orders::INT AS total_orders, total_revenue,
                   avg_order_value, unique_customers::INT AS unique_customers,
                   {moving_average} AS revenue_7d_moving_avg
            FROM daily_sales
        ),
        dimension AS (
            SELECT {", ".join(CUSTOMERS.columns)}, lifetime_value,
                   total_orders::INT AS total_orders, {ltv_tier("lifetime_value")} AS ltv_tier
            FROM customer_ltv
        )
    """


LAYER_CTES = layers()
