"""Audit jobs that find the files, rows and values causing data-quality failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from salestrata.datasets import (
    AUDIT_COLUMNS,
    CATEGORIES,
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    REGIONS,
)
from salestrata.operators.frames import labelled_union
from salestrata.plans import screening
from salestrata.quality import failures, files, orders
from salestrata.queries.common import (
    read_current_rows,
    read_current_values,
    history,
    order_skew,
)
from salestrata.sources.extracts import Extract
from salestrata.sources.warehouse import Warehouse


def csv_infer_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of each source order file from all of its values."""
    return files.infer_column_types(Extract(spark, folder).csv_lines(ORDERS))


def unreadable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return every source order value that type casting would silently turn into null."""
    return files.unreadable_values(Extract(spark, folder).csv_lines(ORDERS), ORDERS)


def not_null_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each null customer, product, date or revenue in current orders, with audit columns."""
    required_columns = ["customer_id", "product_id", "order_date", "revenue"]
    nulls_df = failures.find_null_values(
        read_current_rows(spark, folder, ORDERS), required_columns
    )
    return nulls_df.select("order_id", "column_name", *AUDIT_COLUMNS)


def unique_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the email addresses shared by multiple current customers."""
    return failures.find_duplicate_values(
        read_current_values(spark, folder, CUSTOMERS), "email"
    )


def value_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return each invalid region and category, with a suggested correction."""
    rules = ((CUSTOMERS, "region", REGIONS), (PRODUCTS, "category", CATEGORIES))
    reports = {}
    for dataset, column, accepted in rules:
        df = read_current_values(spark, folder, dataset)
        reports[dataset.name] = failures.find_unaccepted_values(
            df, column, accepted
        ).select(
            lit(column).alias("column_name"),
            col(column).alias("bad_value"),
            "n_records",
            failures.suggest_accepted_value(column, accepted).alias("suggestion"),
        )
    return labelled_union("dataset", reports)


def accepted_value_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each invalid region and category, with its current row count."""
    return value_corrections(spark, folder).drop("suggestion")


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current orders whose customer or product does not exist."""
    customers, products = (
        history(spark, folder, dataset) for dataset in (CUSTOMERS, PRODUCTS)
    )
    skew = order_skew(spark, folder, "customer_id", "product_id")
    return orders.orphan_orders(
        read_current_rows(spark, folder, ORDERS), customers, products, skew
    )


def quarantine_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Split current orders into clean and quarantine tables, and return the quarantined rows."""
    warehouse = Warehouse.scratch(spark)
    customers, products = (
        history(spark, folder, dataset) for dataset in (CUSTOMERS, PRODUCTS)
    )
    current_orders = read_current_rows(spark, folder, ORDERS).select(
        *ORDERS.columns, *AUDIT_COLUMNS
    )
    skew = order_skew(spark, folder, "customer_id", "product_id")
    screening.quarantine(warehouse, current_orders, customers, products, skew)
    return warehouse.silver(screening.QUARANTINED_ORDERS).read()


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each day's sales revenue with the revenue counted in customer lifetime value."""
    current_orders = read_current_values(spark, folder, ORDERS)
    return orders.reconcile_revenue(current_orders, history(spark, folder, CUSTOMERS))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders priced at more than twice, or less than half, their product's median."""
    return orders.find_price_outliers(read_current_values(spark, folder, ORDERS))
