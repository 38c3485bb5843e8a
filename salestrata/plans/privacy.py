"""Erase customer PII from every warehouse layer, including historical records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from salestrata.datasets import CUSTOMERS
from salestrata.operators.skew import SkewProfile
from salestrata.plans import gold, marts, repairs
from salestrata.sources.folders import materialized
from salestrata.sources.tables import Table
from salestrata.sources.warehouse import Warehouse

PII_COLUMNS = ("name", "email")


def find_inactive_customers(
    customers: DataFrame, orders: DataFrame, cutoff: date
) -> DataFrame:
    """Return IDs of customers who signed up before ``cutoff`` and have no orders on or after it."""
    active_ids = (
        orders.filter(col("order_date") >= cutoff).select(CUSTOMERS.key).distinct()
    )
    candidate_ids = customers.filter(col("signup_date") < cutoff).select(CUSTOMERS.key)
    return candidate_ids.join(active_ids, CUSTOMERS.key, "left_anti")


def list_pii_tables(warehouse: Warehouse) -> list[Table]:
    """Return the existing tables that contain names and email addresses, upstream tables first."""
    tables = [
        warehouse.bronze(CUSTOMERS.name),
        warehouse.bronze(CUSTOMERS.json_name),
        warehouse.silver(CUSTOMERS.name),
        warehouse.audit(repairs.CUSTOMER_SYNC),
        warehouse.gold(gold.CUSTOMER_LTV),
        warehouse.mart(marts.DIMENSION),
        marts.versions_table(warehouse, CUSTOMERS),
    ]
    return [table for table in tables if table.exists()]


def _nullify_pii(df: DataFrame, erasure_ids: DataFrame) -> DataFrame:
    hashed_df = df.withColumn("_spread", xxhash64(*df.columns))
    flagged_df = SkewProfile.measure(df, [CUSTOMERS.key], "_spread").join(
        hashed_df, erasure_ids, CUSTOMERS.key
    )
    redacted_columns = {c: when(col("_erased").isNull(), col(c)) for c in PII_COLUMNS}
    return flagged_df.withColumns(redacted_columns).select(*df.columns)


def erase_customers(warehouse: Warehouse, customer_ids: DataFrame) -> list[str]:
    """Set name and email to null in every stored row for these customers. No rows are deleted.

    Tables remain readable throughout, and the erasure is safe to rerun after a failure. Only
    superseded copies written by this application are deleted. Returns the paths of the remaining
    older copies, which must also be deleted to complete the erasure.
    """
    tables = list_pii_tables(warehouse)
    with materialized(
        customer_ids.distinct().withColumn("_erased", lit(True))
    ) as erasure_ids:
        for table in tables:
            snapshot = table.contents()
            table.replace(
                _nullify_pii(snapshot.read(), erasure_ids),
                loaded_up_to=snapshot.loaded_up_to,
            )
    superseded_folders = [
        folder for table in tables for folder in table.unused_folders()
    ]
    return [folder.path for folder in superseded_folders if not folder.discard()]
