"""Marts layer: the staging view, daily sales fact and customer dimension, with their data tests.

Each model is tested after it is built. A failed test does not remove any rows, but downstream
models are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    datediff,
    when,
)

from salestrata.datasets import CUSTOMERS, ORDERS, PRODUCTS, Dataset
from salestrata.functions.money import from_cents, mean_cents, to_cents
from salestrata.functions.orders import revenue_cents
from salestrata.functions.tiers import TIERS, value_tier
from salestrata.operators.skew import SkewProfile
from salestrata.operators.versions import with_row_numbers, build_scd2
from salestrata.plans.gold import CUSTOMER_LTV, DAILY_SALES
from salestrata.quality.checks import Check, not_null
from salestrata.quality.failures import no_duplicate_values, no_unaccepted_values
from salestrata.quality.gate import CheckResult, run_checks, skip_checks
from salestrata.session import run_concurrently
from salestrata.sources.tables import Table, create_or_replace_view
from salestrata.sources.warehouse import Warehouse

STAGING = "stg_daily_sales"
FACT = "fct_daily_sales"
DIMENSION = "dim_customers"
PRODUCT_DIMENSION = "dim_products"
ORDER_FACT = "fct_orders"
MOVING_AVERAGE_ROWS = 7

FACT_SCHEMA = (
    "sales_date date, total_orders int, total_revenue double, avg_order_value double, "
    "unique_customers int, revenue_7d_moving_avg double"
)
DIMENSION_SCHEMA = f"{CUSTOMERS.typed_schema}, lifetime_value double, total_orders int, ltv_tier string"
_STAGING_COLUMNS = (
    "order_date AS sales_date",
    "int(total_orders) AS total_orders",
    "total_revenue",
    "avg_order_value",
    "int(unique_customers) AS unique_customers",
)


def stg_daily_sales(daily_sales: DataFrame) -> DataFrame:
    """Rename and cast the Gold daily sales columns to the analyst-facing schema."""
    return daily_sales.selectExpr(*_STAGING_COLUMNS)


def moving_average(
    cents: Column, window: WindowSpec, num_rows: int = MOVING_AVERAGE_ROWS
) -> Column:
    """Return the trailing mean, including the current row. The frame spans rows, not days."""
    frame = window.rowsBetween(1 - num_rows, Window.currentRow)
    return from_cents(mean_cents(F.sum(cents).over(frame), count(cents).over(frame)))


def fct_daily_sales(staging_df: DataFrame) -> DataFrame:
    """Add the revenue moving average. The unpartitioned window holds only one row per date."""
    date_window = Window.orderBy(asc_nulls_last("sales_date"))
    moving_avg = moving_average(to_cents(col("total_revenue")), date_window)
    return staging_df.withColumn("revenue_7d_moving_avg", moving_avg)


def dim_customers(customer_ltv: DataFrame) -> DataFrame:
    """Return customers with their lifetime value, order count and LTV tier."""
    return customer_ltv.select(
        *CUSTOMERS.columns,
        "lifetime_value",
        col("total_orders").cast("int"),
        value_tier(col("lifetime_value")).alias("ltv_tier"),
    )


def dim_products(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Return products with their sales metrics. Orders with no matching product are excluded."""
    sales = orders.groupBy(PRODUCTS.key).agg(
        count("*").alias("total_orders"),
        F.sum("quantity").alias("units"),
        from_cents(F.sum(revenue_cents())).alias("total_revenue"),
        count_distinct("customer_id").alias("unique_customers"),
        F.max("order_date").alias("last_order_date"),
    )
    metric_columns = ["total_orders", "units", "total_revenue", "unique_customers"]
    return (
        products.select(*PRODUCTS.columns)
        .join(sales, PRODUCTS.key, "left")
        .fillna(0, metric_columns)
    )


def fct_orders(
    orders: DataFrame,
    customer_versions: DataFrame,
    product_versions: DataFrame,
    skew: SkewProfile,
) -> DataFrame:
    """Return orders with their point-in-time dimension versions and per-customer sequence number.

    An order that predates the first version gets version 1. Columns that depend on the order date
    or a matching ID are null when it is missing.
    """
    facts = orders.select(*ORDERS.columns, "revenue").drop("unit_price")
    facts = with_row_numbers(facts, CUSTOMERS.key, ["order_ts", ORDERS.key])
    for key, versions in (
        (CUSTOMERS.key, customer_versions),
        (PRODUCTS.key, product_versions),
    ):
        effective_from = when(col("version_no") > 1, col("valid_from")).alias("since")
        version_lookup = versions.select(
            key, effective_from, col("version_no").alias(f"{key}_version")
        )
        facts = skew.join_as_of(
            facts, version_lookup, key, at="order_ts", valid_from="since"
        )
    order_date = col("order_ts").cast("date")
    return facts.select(
        ORDERS.key,
        order_date.alias("sales_date"),
        CUSTOMERS.key,
        when(order_date.isNotNull(), col("customer_id_version")).alias(
            "customer_version_no"
        ),
        PRODUCTS.key,
        when(order_date.isNotNull(), col("product_id_version")).alias(
            "product_version_no"
        ),
        "quantity",
        from_cents(revenue_cents()).alias("revenue"),
        col("number").alias("customer_order_no"),
        datediff(order_date, col("previous.order_ts").cast("date")).alias(
            "days_since_previous"
        ),
    )


def _daily_tests() -> list[Check]:
    return [
        not_null("sales_date"),
        no_duplicate_values("sales_date"),
        not_null("total_revenue"),
    ]


def _dimension_tests() -> list[Check]:
    key = CUSTOMERS.key
    return [
        not_null(key),
        no_duplicate_values(key),
        no_unaccepted_values("ltv_tier", TIERS),
    ]


def _read_staging(warehouse: Warehouse) -> DataFrame:
    return stg_daily_sales(warehouse.gold(DAILY_SALES).read())


def build_staging(warehouse: Warehouse) -> list[CheckResult]:
    """Test the staging model and, if it has a SQL name, register it as a view over current Gold."""
    gold_table = warehouse.gold(DAILY_SALES)
    columns = ", ".join(_STAGING_COLUMNS)
    if view_name := warehouse.sql_name(STAGING):
        gold_table.register()
        create_or_replace_view(
            warehouse.spark, view_name, f"SELECT {columns} FROM {gold_table.sql_name}"
        )
    return run_checks(_read_staging(warehouse), warehouse.mart(STAGING), _daily_tests())


def build_fact(warehouse: Warehouse, staging_df: DataFrame) -> list[CheckResult]:
    """Overwrite and test the daily sales fact table."""
    table = warehouse.mart(FACT)
    table.replace(fct_daily_sales(staging_df))
    return run_checks(table.read(), table, _daily_tests())


def build_dimension(warehouse: Warehouse, customer_ltv: DataFrame) -> list[CheckResult]:
    """Overwrite and test the customer dimension."""
    table = warehouse.mart(DIMENSION)
    table.replace(dim_customers(customer_ltv))
    return run_checks(table.read(), table, _dimension_tests())


def build_product_dimension(
    warehouse: Warehouse, products: DataFrame, orders: DataFrame
) -> list[CheckResult]:
    """Overwrite and test the product dimension, which is not part of the nightly run."""
    table = warehouse.mart(PRODUCT_DIMENSION)
    table.replace(dim_products(products, orders))
    return run_checks(
        table.read(), table, [not_null(PRODUCTS.key), no_duplicate_values(PRODUCTS.key)]
    )


def versions_table(warehouse: Warehouse, dataset: Dataset) -> Table:
    return warehouse.mart(f"dim_{dataset.name}_history")


def build_versions(warehouse: Warehouse, dataset: Dataset, history: DataFrame) -> Table:
    """Overwrite the dataset's SCD Type 2 dimension with every version and its validity period."""
    table = versions_table(warehouse, dataset)
    table.replace(build_scd2(history, dataset.key, dataset.attributes))
    return table


def build_order_fact(
    warehouse: Warehouse, orders: DataFrame, skew: SkewProfile
) -> list[CheckResult]:
    """Overwrite and test the order fact, using the stored customer and product SCD2 dimensions."""
    versions = (
        versions_table(warehouse, dataset).read() for dataset in (CUSTOMERS, PRODUCTS)
    )
    table = warehouse.mart(ORDER_FACT)
    table.replace(fct_orders(orders, *versions, skew))
    return run_checks(
        table.read(), table, [not_null(ORDERS.key), no_duplicate_values(ORDERS.key)]
    )


def _build_daily_models(warehouse: Warehouse) -> list[CheckResult]:
    results = build_staging(warehouse)
    if not all(result.passed for result in results):
        return results + skip_checks(warehouse.mart(FACT), _daily_tests())
    return results + build_fact(warehouse, _read_staging(warehouse))


def _build_customer_model(warehouse: Warehouse) -> list[CheckResult]:
    return build_dimension(warehouse, warehouse.gold(CUSTOMER_LTV).read())


def run(warehouse: Warehouse) -> list[CheckResult]:
    """Build the nightly models from the Gold tables and return the results of all nine tests."""
    builders = (_build_daily_models, _build_customer_model)
    daily_results, customer_results = run_concurrently(
        warehouse.spark, lambda build: build(warehouse), builders
    )
    return daily_results + customer_results
