"""Table maintenance queries: merges, repairs, incremental refreshes, backfills and compaction."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from salestrata.datasets import AUDIT_COLUMNS, CUSTOMERS, ORDERS, SOURCE_FILE
from salestrata.functions.tiers import value_tier
from salestrata.operators.edits import upsert
from salestrata.operators.frames import labelled_union
from salestrata.operators.versions import history_as_of
from salestrata.plans import gold, incremental, marts, privacy, repairs, silver
from salestrata.queries.common import (
    read_current_rows,
    read_current_values,
    history,
    land_csv,
    catch_gate_failure,
)
from salestrata.sources.deliveries import read_csv
from salestrata.sources.extracts import Extract
from salestrata.sources.folders import materialized
from salestrata.sources.tables import Table
from salestrata.sources.warehouse import Warehouse

# The backfill date range, and the last load included in the aggregates before the backfill.
BACKFILL_DAYS = (date(2026, 4, 1), date(2026, 4, 30))
LAST_LOAD_BEFORE_BACKFILL = datetime(2026, 4, 30, 2)
INACTIVE_SINCE = datetime(2026, 4, 1)


def _create_orders_table(spark: SparkSession, folder: str) -> Table:
    table = Warehouse.scratch(spark).silver(ORDERS.name)
    table.replace(read_current_rows(spark, folder, ORDERS))
    return table


def merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders after upserting the next batch by key, always overwriting matched rows."""
    table = _create_orders_table(spark, folder)
    upsert(
        table,
        silver.transform_to_silver(Extract(spark, folder).order_batch(), ORDERS),
        ORDERS.key,
    )
    return table.read()


def update_where(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders after correcting the prices that were sent in cents."""
    table = _create_orders_table(spark, folder)
    repairs.convert_cent_prices(table)
    return table.read()


def delete_where(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders after deleting those with a non-positive quantity or price."""
    table = _create_orders_table(spark, folder)
    repairs.delete_non_positive_orders(table)
    return table.read()


def customer_export_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Sync Silver customers with the source exports and report the action for each customer."""
    warehouse = Warehouse.scratch(spark)
    table = silver.build(warehouse, CUSTOMERS, history(spark, folder, CUSTOMERS))
    export = read_csv(land_csv(spark, folder, [CUSTOMERS]) / CUSTOMERS.name, CUSTOMERS)
    if catch_gate_failure(repairs.mirror_customer_export, warehouse, export):
        report = table.read().withColumn("action", lit("keep"))
    else:
        actions = warehouse.audit(repairs.CUSTOMER_SYNC).read()
        synced = table.read().join(
            actions.select(CUSTOMERS.key, "action"), CUSTOMERS.key
        )
        report = synced.unionByName(actions.filter(col("action") == "delete"))
    return report.select(CUSTOMERS.key, "action", *CUSTOMERS.attributes, *AUDIT_COLUMNS)


def erase_inactive_customers(
    spark: SparkSession, folder: str, then: datetime = INACTIVE_SINCE
) -> DataFrame:
    """Erase the PII of customers inactive since ``then`` and return all stored customer rows."""
    warehouse = Warehouse.scratch(spark)
    warehouse.bronze(CUSTOMERS.name).append(history(spark, folder, CUSTOMERS))
    silver.run(warehouse, datasets=[CUSTOMERS])
    customers = warehouse.silver(CUSTOMERS.name).read()
    order_revenue = read_current_values(spark, folder, ORDERS).select(
        "customer_id", "order_date", "revenue"
    )
    with materialized(order_revenue) as orders:
        ltv_table = gold.build_customer_ltv(warehouse, customers, orders)
        marts.build_dimension(warehouse, ltv_table.read())
        inactive_customers = privacy.find_inactive_customers(
            customers, orders, then.date()
        )
        privacy.erase_customers(warehouse, inactive_customers)
    customers_by_table = {
        table.name.removeprefix("marts.")
        .replace(".", "_"): table.read()
        .select(*CUSTOMERS.columns)
        for table in privacy.list_pii_tables(warehouse)
    }
    return labelled_union("table_name", customers_by_table)


def incremental_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh daily sales with the next batch, recomputing only the affected dates."""
    warehouse = Warehouse.scratch(spark)
    extract = Extract(spark, folder)
    incremental.apply_batch(
        warehouse, extract.history(ORDERS), create=[gold.DAILY_SALES]
    )
    incremental.apply_batch(warehouse, extract.order_batch())
    return warehouse.gold(gold.DAILY_SALES).read()


def incremental_customer_ltv(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh customer LTV with the next batch, recomputing only the affected customers."""
    warehouse = Warehouse.scratch(spark)
    extract = Extract(spark, folder)
    orders = extract.history(ORDERS)
    customers = extract.history(CUSTOMERS)
    incremental.apply_batch(warehouse, orders, customers, create=[gold.CUSTOMER_LTV])
    incremental.apply_batch(warehouse, extract.order_batch())
    tier = value_tier(col("lifetime_value")).alias("ltv_tier")
    ltv = warehouse.gold(gold.CUSTOMER_LTV).read()
    return ltv.select(
        "customer_id", "lifetime_value", "total_orders", "last_order_date", tier
    )


def backfill_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build daily sales as of the end of April, then backfill April to include all later loads."""
    warehouse = Warehouse.scratch(spark)
    table = warehouse.gold(gold.DAILY_SALES)
    prior_history = history_as_of(
        history(spark, folder, ORDERS), LAST_LOAD_BEFORE_BACKFILL
    )
    table.replace(
        gold.daily_sales(silver.current(prior_history.drop(SOURCE_FILE), ORDERS))
    )
    orders = read_current_values(spark, folder, ORDERS)
    incremental.backfill_daily_sales(warehouse, orders, *BACKFILL_DAYS)
    return table.read()


def rollback_bad_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the orders table, excluding loads that fail the null-rate check."""
    order_history = history(spark, folder, ORDERS)
    return repairs.roll_back_bad_loads(Warehouse.scratch(spark), order_history).read()


def bronze_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Remove re-sent duplicates from the order history, preserving past and current values."""
    order_history = history(spark, folder, ORDERS)
    return repairs.compact_history(
        Warehouse.scratch(spark), ORDERS, order_history
    ).read()
