"""Load history queries: point-in-time snapshots, record versions and changes between loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from salestrata.analytics import changes
from salestrata.datasets import CUSTOMERS, ORDERS, PRODUCTS, Dataset
from salestrata.operators.versions import history_as_of
from salestrata.plans import marts, silver
from salestrata.queries.common import FIRST_QUARTER_CLOSE, MAY_CLOSE, history
from salestrata.sources.warehouse import Warehouse


def state_as_of(
    spark: SparkSession, folder: str, then: datetime = FIRST_QUARTER_CLOSE
) -> DataFrame:
    """Return a snapshot of the orders table as of ``then``."""
    return silver.current(history_as_of(history(spark, folder, ORDERS), then), ORDERS)


def order_changes(
    spark: SparkSession,
    folder: str,
    then: datetime = FIRST_QUARTER_CLOSE,
    now: datetime = MAY_CLOSE,
) -> DataFrame:
    """Return the orders inserted or updated between two loads."""
    return changes.get_order_changes(history(spark, folder, ORDERS), then, now)


def reverted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return corrected orders that a later load reverted to their previous values."""
    return changes.find_reverted_orders(history(spark, folder, ORDERS))


def order_settling_times(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the days from sale to first load and last update, to size the backfill window."""
    return changes.settling_times(history(spark, folder, ORDERS))


def _build_version_history(
    spark: SparkSession, folder: str, dataset: Dataset
) -> DataFrame:
    load_history = history(spark, folder, dataset)
    return marts.build_versions(Warehouse.scratch(spark), dataset, load_history).read()


def customer_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 customer dimension with a validity period for each version."""
    return _build_version_history(spark, folder, CUSTOMERS)


def product_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 product dimension tracking name, category and list price."""
    return _build_version_history(spark, folder, PRODUCTS)


def daily_sales_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each day's sales as reported the next morning with the current totals."""
    return changes.daily_sales_restatement(history(spark, folder, ORDERS))


def tier_migration(
    spark: SparkSession, folder: str, then: datetime = FIRST_QUARTER_CLOSE
) -> DataFrame:
    """Return customer transitions between LTV tiers since ``then``."""
    orders, customers = (
        history(spark, folder, dataset) for dataset in (ORDERS, CUSTOMERS)
    )
    return changes.tier_migration(orders, customers, then)
