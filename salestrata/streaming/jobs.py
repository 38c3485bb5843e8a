"""Streaming equivalents of the nightly batch stages.

Corrections arrive weeks late and must not be dropped, so a watermark could never evict state.
The stored tables hold the state instead: each micro-batch is merged into them by the same code that
applies a nightly batch. Results do not depend on arrival order, batch boundaries or restarts.

Each job that maintains Silver orders must be that table's only writer; run one per warehouse.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from salestrata.datasets import CUSTOMERS, ORDERS, Dataset
from salestrata.operators.frames import labelled_union, union_all
from salestrata.plans.bronze import append_records
from salestrata.plans.incremental import apply_batch
from salestrata.quality.loads import count_violations, build_scorecard
from salestrata.sources.folders import Folder
from salestrata.sources.tables import IdempotencyKey
from salestrata.sources.warehouse import Warehouse
from salestrata.streaming.runner import StreamJob

SCORECARD = "load_scorecard"


def _get_checkpoint_dir(warehouse: Warehouse, name: str) -> Folder:
    return warehouse.root / "streams" / name


def build_bronze_ingest_job(
    warehouse: Warehouse, dataset: Dataset, records: DataFrame
) -> StreamJob:
    """Build a job that appends a stream of source records to Bronze exactly once."""
    table = warehouse.bronze(dataset.name)

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        append_records(table, batch_df, idempotency_key)

    return StreamJob(records, process_batch, _get_checkpoint_dir(warehouse, table.name))


def follow_orders(
    warehouse: Warehouse, orders: DataFrame, gold: Collection[str] = ()
) -> StreamJob:
    """Build a job that updates Silver orders and any Gold tables that exist or are listed in ``gold``."""

    def process_batch(batch_df: DataFrame, _: IdempotencyKey) -> None:
        apply_batch(warehouse, batch_df, create=gold)

    return StreamJob(orders, process_batch, _get_checkpoint_dir(warehouse, "orders"))


def follow_orders_and_customers(
    warehouse: Warehouse,
    orders: DataFrame,
    customers: DataFrame,
    gold: Collection[str] = (),
) -> StreamJob:
    """Like ``follow_orders``, for both feeds. An order may arrive before its customer.

    The two streams run as one query, so they share a checkpoint and every table has a
    single writer.
    """
    feeds = {ORDERS.name: orders, CUSTOMERS.name: customers}

    def process_batch(batch_df: DataFrame, _: IdempotencyKey) -> None:
        order_batch_df, customer_batch_df = (
            batch_df.filter(col("feed") == name).select(*df.columns)
            for name, df in feeds.items()
        )
        apply_batch(warehouse, order_batch_df, customer_batch_df, create=gold)

    combined_df = labelled_union("feed", feeds)
    return StreamJob(
        combined_df,
        process_batch,
        _get_checkpoint_dir(warehouse, "orders_and_customers"),
    )


def quality_monitor(
    warehouse: Warehouse, orders: DataFrame, products: DataFrame
) -> StreamJob:
    """Build a job that maintains one scorecard row per order load. A load may span micro-batches."""
    table = warehouse.audit(SCORECARD)

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        existing = [table.read()] if table.exists() else []
        table.replace(
            build_scorecard(
                union_all([count_violations(batch_df, products), *existing])
            ),
            idempotency_key,
        )

    return StreamJob(orders, process_batch, _get_checkpoint_dir(warehouse, SCORECARD))
