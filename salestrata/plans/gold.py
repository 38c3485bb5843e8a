"""Gold layer: daily sales and customer lifetime value (LTV) aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from salestrata.datasets import CUSTOMERS, ORDERS
from salestrata.functions.money import from_cents, mean_cents, sum_or_zero
from salestrata.functions.orders import revenue_cents
from salestrata.quality.checks import not_empty
from salestrata.quality.gate import promote
from salestrata.sources.tables import Table, fingerprint
from salestrata.sources.warehouse import Warehouse

DAILY_SALES = "daily_sales"
CUSTOMER_LTV = "customer_ltv"
CUSTOMER_LTV_SCHEMA = f"{CUSTOMERS.history_schema}, lifetime_value double, total_orders bigint, last_order_date date"


def sales_per_customer(orders: DataFrame, *group_columns: str) -> DataFrame:
    """Pre-aggregate order count, priced order count and revenue in cents by group and customer.

    The result is small and free of customer skew.
    """
    return (
        orders.withColumn("cents", revenue_cents())
        .groupBy(*group_columns, "customer_id")
        .agg(
            count("*").alias("orders"),
            count("cents").alias("priced"),
            F.sum("cents").alias("cents"),
        )
    )


def sales_figures() -> list[Column]:
    """Return the four sales metrics as aggregate expressions over ``sales_per_customer``."""
    return [
        F.sum("orders").alias("total_orders"),
        from_cents(F.sum("cents")).alias("total_revenue"),
        from_cents(mean_cents(F.sum("cents"), F.sum("priced"))).alias(
            "avg_order_value"
        ),
        count("customer_id").alias("unique_customers"),
    ]


def daily_sales(orders: DataFrame) -> DataFrame:
    """Aggregate sales metrics for each date with orders. Undated orders are grouped under null."""
    return (
        sales_per_customer(orders, "order_date")
        .groupBy("order_date")
        .agg(*sales_figures())
    )


def customer_totals(orders: DataFrame) -> DataFrame:
    """Aggregate revenue in cents, order count and last order date for each non-null customer ID.

    Includes IDs that are missing from the customers table.
    """
    return (
        orders.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            sum_or_zero(revenue_cents()).alias("cents"),
            count("*").alias("total_orders"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def customer_ltv(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return every customer with their LTV. Orders with no matching customer are excluded."""
    return join_customer_totals(customers, customer_totals(orders))


def join_customer_totals(customers: DataFrame, totals: DataFrame) -> DataFrame:
    return customers.join(totals, "customer_id", "left").select(
        *customers.columns,
        from_cents(zeroifnull("cents")).alias("lifetime_value"),
        zeroifnull("total_orders").alias("total_orders"),
        "last_order_date",
    )


def sort_by_date(daily_df: DataFrame) -> DataFrame:
    """Sort by date, nulls first, in a single partition. One row per date keeps the data small."""
    return daily_df.repartition(1).sortWithinPartitions("order_date")


def build_daily_sales(
    warehouse: Warehouse, orders: DataFrame, derived_from: str | None = None
) -> Table:
    """Overwrite the daily sales table. An empty result fails the quality gate instead."""
    table = warehouse.gold(DAILY_SALES)
    promote(
        sort_by_date(daily_sales(orders)),
        table,
        [not_empty()],
        derived_from=derived_from,
    )
    return table


def build_customer_ltv(
    warehouse: Warehouse,
    customers: DataFrame,
    orders: DataFrame,
    derived_from: str | None = None,
) -> Table:
    """Overwrite the customer LTV table."""
    table = warehouse.gold(CUSTOMER_LTV)
    table.replace(customer_ltv(customers, orders), derived_from=derived_from)
    return table


def run(warehouse: Warehouse) -> None:
    """Rebuild both Gold tables from the current Silver snapshots."""
    customers, orders = (
        warehouse.silver(d.name).contents() for d in (CUSTOMERS, ORDERS)
    )
    build_daily_sales(warehouse, orders.read(), fingerprint(orders))
    build_customer_ltv(
        warehouse, customers.read(), orders.read(), fingerprint(customers, orders)
    )
