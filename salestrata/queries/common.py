"""Default reporting dates and helpers shared by the built-in jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from salestrata.datasets import DATASETS, INGESTED_AT, ORDERS, SOURCE_FILE, Dataset
from salestrata.operators.frames import union_all
from salestrata.operators.skew import SkewProfile
from salestrata.plans import silver
from salestrata.quality.gate import GateFailure
from salestrata.session import run_concurrently
from salestrata.sources.archive import unpack_csv
from salestrata.sources.extracts import Extract
from salestrata.sources.folders import Folder

log = logging.getLogger(__name__)

# Timestamps of the last nightly load in the reporting half-year and of the period-close loads.
LAST_LOAD = datetime(2026, 6, 30, 2)
FIRST_QUARTER_CLOSE = datetime(2026, 4, 1, 2)
MAY_CLOSE = datetime(2026, 6, 1, 2)
HALF_YEAR_CLOSE = datetime(2026, 7, 1, 2)
# Cutoff used when the following month's files are loaded in two batches.
MID_JULY = datetime(2026, 7, 16)

COUPON = "coupon_code"


def history(spark: SparkSession, folder: str, dataset: Dataset) -> DataFrame:
    return Extract(spark, folder).history(dataset)


def read_current_rows(spark: SparkSession, folder: str, dataset: Dataset) -> DataFrame:
    """Return a dataset's Silver rows, including audit columns."""
    return silver.current(history(spark, folder, dataset), dataset)


def read_current_values(
    spark: SparkSession, folder: str, dataset: Dataset
) -> DataFrame:
    """Return a dataset's Silver rows without the source file column.

    That column is wide and only breaks ties between otherwise identical rows.
    """
    return silver.current(history(spark, folder, dataset).drop(SOURCE_FILE), dataset)


def last_load_date(spark: SparkSession, folder: str, *datasets: Dataset) -> date | None:
    """Return the latest load date across the datasets, or None if there are no loads."""
    loads = union_all(
        history(spark, folder, dataset).select(INGESTED_AT) for dataset in datasets
    )
    return loads.agg(F.max(INGESTED_AT).cast("date")).first()[0]


def order_skew(spark: SparkSession, folder: str, *keys: str) -> SkewProfile:
    """Measure key skew in orders, using the load history to avoid deduplicating first."""
    return silver.measure_order_skew(history(spark, folder, ORDERS), keys)


def land_csv(
    spark: SparkSession, folder: str, datasets: Sequence[Dataset] = DATASETS
) -> Folder:
    """Unpack the archived CSV files into a new landing folder."""
    extract = Extract(spark, folder)
    landing = Folder.scratch(spark)
    run_concurrently(
        spark, lambda d: unpack_csv(extract.csv_lines(d), d, landing / d.name), datasets
    )
    return landing


def with_coupons(orders: DataFrame) -> DataFrame:
    """Return Bronze orders with ``coupon_code`` after the base columns, null-filled if absent."""
    coupon = col(COUPON) if COUPON in orders.columns else lit(None).cast("string")
    other_columns = orders.drop(*ORDERS.columns, COUPON).columns
    return orders.select(*ORDERS.columns, coupon.alias(COUPON), *other_columns)


def catch_gate_failure(
    job: Callable[..., object], *args, **kwargs
) -> GateFailure | None:
    """Run a job, logging and returning any ``GateFailure`` instead of raising it."""
    try:
        job(*args, **kwargs)
    except GateFailure as failure:
        log.error("stopped by a quality gate: %s", failure)
        return failure
    return None


def get_table_statuses(
    table_names: Sequence[str], failure: GateFailure | None
) -> list[str]:
    """Return each table's status for a stage that writes in order and stops on failure."""
    if failure is None:
        return ["written"] * len(table_names)
    num_written = table_names.index(failure.failures[0].table_name)
    return (
        ["written"] * num_written
        + ["failed"]
        + ["skipped"] * (len(table_names) - num_written - 1)
    )
