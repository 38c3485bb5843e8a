"""Data repair and table maintenance operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnan

from salestrata.datasets import (
    CUSTOMERS,
    MAX_NULL_PCT,
    MAX_VARIANCE_PCT,
    ORDERS,
    Dataset,
)
from salestrata.functions.values import cast_columns
from salestrata.operators.edits import delete_where, compute_sync_actions, update_where
from salestrata.operators.versions import drop_unchanged_rows
from salestrata.plans.silver import current
from salestrata.quality.checks import reconciles_with
from salestrata.quality.gate import raise_on_failure, run_checks
from salestrata.quality.loads import find_bad_loads
from salestrata.sources.folders import materialized
from salestrata.sources.histories import REJECTED_LOADS, trusted
from salestrata.sources.tables import Table
from salestrata.sources.warehouse import Warehouse

CUSTOMER_SYNC = "customer_sync"


def convert_cent_prices(orders: Table, price_threshold: float = 1000) -> None:
    """Treat prices at or above the threshold as cents: divide by 100 and recompute revenue."""
    price = col("unit_price")
    updates = {"unit_price": price / 100, "revenue": col("quantity") * price / 100}
    update_where(orders, (price >= price_threshold) & ~isnan(price), updates)


def delete_non_positive_orders(orders: Table) -> None:
    """Delete orders with a zero or negative quantity or unit price."""
    delete_where(orders, (col("quantity") <= 0) | (col("unit_price") <= 0))


def roll_back_bad_loads(
    warehouse: Warehouse, order_history: DataFrame, max_null_pct: float = MAX_NULL_PCT
) -> Table:
    """Rebuild Silver orders, excluding loads whose null rate is too high.

    This restores the row versions those loads overwrote and leaves the history unchanged. The
    audit layer records the rejected loads and reasons, so later rebuilds and refreshes skip them.
    """
    warehouse.audit(REJECTED_LOADS).replace(find_bad_loads(order_history, max_null_pct))
    orders = warehouse.silver(ORDERS.name)
    orders.replace(current(trusted(warehouse, ORDERS, order_history), ORDERS))
    return orders


def mirror_customer_export(
    warehouse: Warehouse, export: DataFrame, max_variance_pct: float = MAX_VARIANCE_PCT
) -> Table:
    """Sync Silver customers to a full export by inserting, updating and deleting rows.

    An export that fails row count reconciliation is rejected, since it could delete valid accounts.
    Returns the audit table that records the action taken for each customer.
    """
    table = warehouse.silver(CUSTOMERS.name)
    audit_table = warehouse.audit(CUSTOMER_SYNC)
    snapshot, export = table.contents().widened_for(current(export, CUSTOMERS))
    with materialized(export) as source_df:
        raise_on_failure(
            run_checks(
                snapshot.read(), table, [reconciles_with(source_df, max_variance_pct)]
            )
        )
        key = CUSTOMERS.key
        compare_columns = CUSTOMERS.attributes
        audit_table.replace(
            compute_sync_actions(snapshot.read(), source_df, key, compare_columns)
        )
    synced_df = audit_table.read().filter(col("action") != "delete").drop("action")
    table.replace(synced_df, loaded_up_to=snapshot.loaded_up_to)
    return audit_table


def compact_history(
    warehouse: Warehouse, dataset: Dataset, history: DataFrame
) -> Table:
    """Overwrite the Bronze table with the typed history, dropping consecutive duplicate versions.

    Each key's values as of each load are preserved. ``history`` may be read from the Bronze
    table itself, which remains readable until the overwrite completes.
    """
    table = warehouse.bronze(dataset.name)
    table.replace(
        drop_unchanged_rows(
            cast_columns(history, dataset.types), dataset.key, dataset.attributes
        )
    )
    return table
