"""Jobs that build individual Silver, Gold and mart tables from the load histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salestrata.datasets import CUSTOMERS, ORDERS, PRODUCTS, Dataset
from salestrata.operators.frames import create_literal_df
from salestrata.plans import gold, marts, silver
from salestrata.queries.common import (
    read_current_rows,
    read_current_values,
    history,
    catch_gate_failure,
)
from salestrata.sources.folders import materialize, materialized
from salestrata.sources.warehouse import Warehouse


def build_silver_table(
    warehouse: Warehouse, dataset: Dataset, history_df: DataFrame
) -> DataFrame:
    """Build and return a Silver table, or return the rejected batch if its quality gate fails."""
    if catch_gate_failure(silver.build, warehouse, dataset, history_df):
        return silver.current(history_df, dataset)
    return warehouse.silver(dataset.name).read()


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and write the latest version of each order, with its date and revenue."""
    return build_silver_table(
        Warehouse.scratch(spark), ORDERS, history(spark, folder, ORDERS)
    )


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write the latest version of each customer, subject to a uniqueness check."""
    return build_silver_table(
        Warehouse.scratch(spark), CUSTOMERS, history(spark, folder, CUSTOMERS)
    )


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Write the latest version of each product, subject to a uniqueness check."""
    return build_silver_table(
        Warehouse.scratch(spark), PRODUCTS, history(spark, folder, PRODUCTS)
    )


def gold_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build Gold daily sales: order count, revenue, average order value and distinct customers."""
    warehouse = Warehouse.scratch(spark)
    orders = read_current_values(spark, folder, ORDERS)
    if catch_gate_failure(gold.build_daily_sales, warehouse, orders):
        return gold.daily_sales(orders)
    return warehouse.gold(gold.DAILY_SALES).read()


def gold_customer_ltv(spark: SparkSession, folder: str) -> DataFrame:
    """Build Gold lifetime value: revenue, order count and last order date for every customer."""
    customers = read_current_rows(spark, folder, CUSTOMERS)
    orders = read_current_values(spark, folder, ORDERS)
    return gold.build_customer_ltv(Warehouse.scratch(spark), customers, orders).read()


def _store_daily_sales(warehouse: Warehouse, orders: DataFrame) -> None:
    """Write daily sales, bypassing the Gold quality gate because the models allow empty input."""
    warehouse.gold(gold.DAILY_SALES).replace(
        gold.sort_by_date(gold.daily_sales(orders))
    )


def stg_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build and test the ``stg_daily_sales`` view over Gold daily sales, leaving it registered."""
    warehouse = Warehouse.scratch(spark, session_views=True)
    _store_daily_sales(warehouse, read_current_values(spark, folder, ORDERS))
    marts.build_staging(warehouse)
    return spark.table(marts.STAGING)


def fct_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build and test the daily sales fact table, with a seven-row moving average of revenue."""
    warehouse = Warehouse.scratch(spark, session_views=True)
    daily_sales = gold.daily_sales(read_current_values(spark, folder, ORDERS))
    marts.build_fact(warehouse, marts.stg_daily_sales(daily_sales))
    return warehouse.mart(marts.FACT).read()


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Build and test the customer dimension, with lifetime value and tier."""
    warehouse = Warehouse.scratch(spark, session_views=True)
    customers, orders = (
        read_current_values(spark, folder, d) for d in (CUSTOMERS, ORDERS)
    )
    marts.build_dimension(warehouse, gold.customer_ltv(customers, orders))
    return warehouse.mart(marts.DIMENSION).read()


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Build and test the product dimension, with orders, units, revenue and distinct customers."""
    warehouse = Warehouse.scratch(spark, session_views=True)
    products, orders = (
        read_current_values(spark, folder, d) for d in (PRODUCTS, ORDERS)
    )
    marts.build_product_dimension(warehouse, products, orders)
    return warehouse.mart(marts.PRODUCT_DIMENSION).read()


def fct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Build and test the order fact table, with customer and product versions as of order time."""
    warehouse = Warehouse.scratch(spark, session_views=True)
    for dataset in (CUSTOMERS, PRODUCTS):
        marts.build_versions(warehouse, dataset, history(spark, folder, dataset))
    with materialized(read_current_values(spark, folder, ORDERS)) as orders:
        marts.build_order_fact(warehouse, orders, silver.measure_order_skew(orders))
    return warehouse.mart(marts.ORDER_FACT).read()


def marts_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write Gold, build all three models in dependency order and report the nine test results."""
    warehouse = Warehouse.scratch(spark, session_views=True)
    order_revenue = read_current_values(spark, folder, ORDERS).select(
        "customer_id", "order_date", "revenue"
    )
    orders = materialize(order_revenue)
    _store_daily_sales(warehouse, orders)
    gold.build_customer_ltv(
        warehouse, read_current_rows(spark, folder, CUSTOMERS), orders
    )
    results = [
        (
            r.table_name.removeprefix("marts."),
            r.column_name,
            r.check_name,
            r.status,
            r.observed,
        )
        for r in marts.run(warehouse)
    ]
    schema = "model_name string, column_name string, test_name string, status string, failures long"
    return create_literal_df(spark, results, schema)
