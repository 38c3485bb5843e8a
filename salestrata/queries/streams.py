"""Queries that replay an extract through the streaming jobs.

All rows are written to the landing folder in two batches. The job stops after the first batch and
restarts from its checkpoint to process the second.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salestrata.datasets import (
    AUDIT_SCHEMA,
    CUSTOMERS,
    INGESTED_AT,
    ORDERS,
    PRODUCTS,
    Dataset,
)
from salestrata.functions.tiers import value_tier
from salestrata.plans.gold import CUSTOMER_LTV, DAILY_SALES
from salestrata.queries.common import MAY_CLOSE, MID_JULY, history
from salestrata.sources.archive import unpack_csv
from salestrata.sources.deliveries import stream_csv
from salestrata.sources.extracts import Extract
from salestrata.sources.folders import Folder
from salestrata.sources.warehouse import Warehouse
from salestrata.streaming import jobs
from salestrata.streaming.replay import write_to_landing, split_at
from salestrata.streaming.runner import StreamJob, read_history_stream

# Cap the micro-batch size so a failure in a large backlog only requires reprocessing one batch.
_BATCH_LIMIT = {"maxBytesPerTrigger": str(256 << 30)}


def _replay_histories(
    spark: SparkSession,
    folder: str,
    build_job: Callable[..., StreamJob],
    *datasets: Dataset,
) -> Warehouse:
    """Replay full histories through ``build_job(warehouse, *streams)`` and return the warehouse."""
    warehouse = Warehouse.scratch(spark)
    landing = Folder.scratch(spark)
    splits = [
        split_at(history(spark, folder, d), INGESTED_AT, MAY_CLOSE) for d in datasets
    ]
    for batches in zip(*splits):
        for dataset, batch in zip(datasets, batches):
            write_to_landing(batch, landing / dataset.name)
        streams = (
            read_history_stream(landing / d.name, d, **_BATCH_LIMIT) for d in datasets
        )
        build_job(warehouse, *streams).catch_up()
    return warehouse


def stream_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream order files into Bronze, ingesting each file exactly once across a restart."""
    warehouse = Warehouse.scratch(spark)
    landing = Folder.scratch(spark)
    for lines in split_at(
        Extract(spark, folder).csv_lines(ORDERS), "delivered_at", MID_JULY
    ):
        unpack_csv(lines, ORDERS, landing)
        jobs.build_bronze_ingest_job(
            warehouse, ORDERS, stream_csv(landing, ORDERS)
        ).catch_up()
    return warehouse.bronze(ORDERS.name).read_or_empty(
        f"{ORDERS.text_schema}, {AUDIT_SCHEMA}"
    )


def stream_silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the order stream into Silver and return the current orders."""
    return (
        _replay_histories(spark, folder, jobs.follow_orders, ORDERS)
        .silver(ORDERS.name)
        .read()
    )


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Update daily sales from a stream, retracting corrected orders from their previous dates."""
    build_job = partial(jobs.follow_orders, gold=[DAILY_SALES])
    return _replay_histories(spark, folder, build_job, ORDERS).gold(DAILY_SALES).read()


def stream_customer_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Update customer LTV from the order and customer streams and assign LTV tiers."""
    build_job = partial(jobs.follow_orders_and_customers, gold=[CUSTOMER_LTV])
    ltv = (
        _replay_histories(spark, folder, build_job, ORDERS, CUSTOMERS)
        .gold(CUSTOMER_LTV)
        .read()
    )
    tier = value_tier(col("lifetime_value")).alias("ltv_tier")
    return ltv.select("customer_id", "region", "lifetime_value", "total_orders", tier)


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls, range violations, unknown products and late rows per streamed order load."""
    build_job = partial(jobs.quality_monitor, products=history(spark, folder, PRODUCTS))
    return (
        _replay_histories(spark, folder, build_job, ORDERS).audit(jobs.SCORECARD).read()
    )
