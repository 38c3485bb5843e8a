"""End-to-end pipeline runs, including reruns, restarts and quality gate failures."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from salestrata.analytics import sales
from salestrata.datasets import (
    AUDIT_SCHEMA,
    CUSTOMERS,
    DATASETS,
    MAX_NULL_PCT,
    ORDERS,
    PRODUCTS,
    Dataset,
)
from salestrata.functions.clock import timestamp_literal
from salestrata.operators.frames import union_all
from salestrata.operators.versions import history_as_of
from salestrata.plans import bronze, gold, marts, silver
from salestrata.plans.nightly import NightlyRun
from salestrata.quality.gate import GateFailure
from salestrata.queries.common import (
    COUPON,
    FIRST_QUARTER_CLOSE,
    MID_JULY,
    history,
    land_csv,
    catch_gate_failure,
    get_table_statuses,
    with_coupons,
)
from salestrata.queries.layers import build_silver_table
from salestrata.session import run_concurrently
from salestrata.sources.archive import is_record, unpack_csv, unpack_lines
from salestrata.sources.deliveries import json_feed_folder
from salestrata.sources.extracts import Extract
from salestrata.sources.folders import Folder
from salestrata.sources.histories import bronze_feeds, union_feeds
from salestrata.sources.tables import Table
from salestrata.sources.warehouse import Warehouse

# Load only the declared fields so the output schema is the same regardless of the source columns.
_nightly_run = partial(NightlyRun, keep_added=False)


def _create_first_run(spark: SparkSession, folder: str) -> NightlyRun:
    return _nightly_run(Warehouse.scratch(spark), land_csv(spark, folder), run_id="1")


def _report_row_count(table: Table, column: str, **labels: object) -> DataFrame:
    """Return one row with the labels and the table's row count (null if it does not exist)."""
    row_count = when(lit(table.exists()), count("*")).alias(column)
    label_columns = (lit(value).alias(name) for name, value in labels.items())
    return table.read_or_empty(AUDIT_SCHEMA).agg(*label_columns, row_count)


def _files_to_silver(spark: SparkSession, folder: str, dataset: Dataset) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    landing = land_csv(spark, folder, [dataset])
    catch_gate_failure(bronze.ingest_csv, warehouse, dataset, landing, keep_added=False)
    bronze_df = warehouse.bronze(dataset.name).read_or_empty(
        f"{dataset.text_schema}, {AUDIT_SCHEMA}"
    )
    return build_silver_table(warehouse, dataset, bronze_df)


def files_to_silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Load order files into Bronze as strings, then typed Silver; failed casts become null."""
    return _files_to_silver(spark, folder, ORDERS)


def files_to_silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Load customer exports into Silver, parsing IDs and dates and preserving other strings."""
    return _files_to_silver(spark, folder, CUSTOMERS)


def files_to_silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Load product files into typed Silver, keeping the latest record for each product."""
    return _files_to_silver(spark, folder, PRODUCTS)


def all_channels_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily sales across shop and point-of-sale orders (CSV) and app orders (JSON)."""
    warehouse = Warehouse.scratch(spark)
    landing = land_csv(spark, folder, [ORDERS])
    unpack_lines(
        Extract(spark, folder).json_lines(ORDERS), json_feed_folder(landing, ORDERS)
    )
    catch_gate_failure(bronze.ingest_csv, warehouse, ORDERS, landing, keep_added=False)
    catch_gate_failure(bronze.ingest_json, warehouse, ORDERS, landing)
    feeds = (
        t.read_or_empty(ORDERS.history_schema) for t in bronze_feeds(warehouse, ORDERS)
    )
    return gold.daily_sales(
        build_silver_table(warehouse, ORDERS, union_feeds(feeds, ORDERS))
    )


def sales_by_coupon(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by the optional coupon column; return no rows if a quality gate fails."""
    warehouse = Warehouse.scratch(spark)
    if not catch_gate_failure(
        bronze.ingest_csv, warehouse, ORDERS, land_csv(spark, folder, [ORDERS])
    ):
        catch_gate_failure(
            silver.build,
            warehouse,
            ORDERS,
            with_coupons(warehouse.bronze(ORDERS.name).read()),
        )
    schema = f"{COUPON} string, customer_id long, order_date date, revenue double"
    return sales.sales_by(warehouse.silver(ORDERS.name).read_or_empty(schema), COUPON)


def files_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job from CSV to Gold; return customer LTV, or no rows if a quality gate fails."""
    job = _create_first_run(spark, folder)
    catch_gate_failure(job.run, "gold")
    return job.warehouse.gold(gold.CUSTOMER_LTV).read_or_empty(gold.CUSTOMER_LTV_SCHEMA)


def files_to_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full nightly job; return the daily fact table, or no rows if a gate or test fails."""
    job = _create_first_run(spark, folder)
    catch_gate_failure(job.run)
    return job.warehouse.mart(marts.FACT).read_or_empty(marts.FACT_SCHEMA)


def nightly_run_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer dimension from a run restarted during Bronze and again after Silver."""
    warehouse = Warehouse.scratch(spark)
    landing = land_csv(spark, folder)
    for stop_after in ("bronze.orders", "silver", "marts"):
        job = _nightly_run(Warehouse(spark, warehouse.root.path), landing, run_id="1")
        if catch_gate_failure(job.run, stop_after):
            break
    return warehouse.mart(marts.DIMENSION).read_or_empty(marts.DIMENSION_SCHEMA)


def nightly_run_repeat(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows after each of two runs on the same files, a day apart; only Bronze grows."""
    warehouse = Warehouse.scratch(spark)
    landing = land_csv(spark, folder)
    tables = {
        **{f"bronze_{d.name}": warehouse.bronze(d.name) for d in DATASETS},
        **{f"silver_{d.name}": warehouse.silver(d.name) for d in (ORDERS, CUSTOMERS)},
        **{
            f"gold_{name}": warehouse.gold(name)
            for name in (gold.DAILY_SALES, gold.CUSTOMER_LTV)
        },
        **{name: warehouse.mart(name) for name in (marts.FACT, marts.DIMENSION)},
    }
    counts = []
    for run_no in (1, 2):
        loaded_at = col("delivered_at") + lit(timedelta(days=run_no - 1))
        catch_gate_failure(_nightly_run(warehouse, landing, str(run_no), loaded_at).run)
        counts += [
            _report_row_count(table, "row_count", run_no=run_no, table_name=name)
            for name, table in tables.items()
        ]
    return union_all(counts)


def nightly_run_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer dimension after two incremental nightly runs.

    The result matches a full rebuild, or is empty if a quality gate stops the second run's refresh.
    A feed's earlier files are redelivered if they were rejected or no new records have arrived.
    """
    warehouse = Warehouse.scratch(spark)
    extract = Extract(spark, folder)
    in_first_batch = col("delivered_at") <= timestamp_literal(MID_JULY)
    first_landing = Folder.scratch(spark)
    second_landing = Folder.scratch(spark)

    def land_first_batch(dataset: Dataset) -> None:
        unpack_csv(
            extract.csv_lines(dataset),
            dataset,
            first_landing / dataset.name,
            due=in_first_batch,
        )

    def land_second_batch(dataset: Dataset) -> None:
        lines = extract.csv_lines(dataset)
        bronze_exists = warehouse.bronze(dataset.name).exists()
        is_incremental = (
            bronze_exists and not lines.filter(~in_first_batch & is_record()).isEmpty()
        )
        unpack_csv(
            lines,
            dataset,
            second_landing / dataset.name,
            due=~in_first_batch if is_incremental else None,
        )

    run_concurrently(spark, land_first_batch, DATASETS)
    catch_gate_failure(
        _nightly_run(warehouse, first_landing, "1", only_new_loads=True).run
    )
    run_concurrently(spark, land_second_batch, DATASETS)
    job = _nightly_run(warehouse, second_landing, "2", only_new_loads=True)
    if catch_gate_failure(job.run, "refresh"):
        return spark.createDataFrame([], marts.DIMENSION_SCHEMA)
    catch_gate_failure(job.run)
    return warehouse.mart(marts.DIMENSION).read()


def _first_failed_rule(failure: GateFailure) -> str:
    check_result = failure.failures[0]
    return (
        "empty" if check_result.check_name == "not_empty" else check_result.column_name
    )


def silver_stage_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Run the Silver stage as of the Q1 close, then on all loads with no nulls allowed.

    Report each table's status and row count. A failed run leaves the existing tables unchanged.
    """
    warehouse = Warehouse.scratch(spark)
    datasets = (ORDERS, CUSTOMERS)
    tables = [warehouse.silver(dataset.name) for dataset in datasets]
    all_loads = {dataset: history(spark, folder, dataset) for dataset in datasets}
    q1_loads = {
        dataset: history_as_of(df, FIRST_QUARTER_CLOSE)
        for dataset, df in all_loads.items()
    }
    report = []
    for run_no, histories, max_null_pct in (
        (1, q1_loads, MAX_NULL_PCT),
        (2, all_loads, 0),
    ):
        failure = catch_gate_failure(
            silver.build_all, warehouse, histories, max_null_pct
        )
        statuses = get_table_statuses([table.name for table in tables], failure)
        for dataset, table, status in zip(datasets, tables, statuses):
            rule = lit(
                _first_failed_rule(failure) if status == "failed" else None
            ).cast("string")
            labels = {"run_no": run_no, "dataset": dataset.name, "status": status}
            report.append(
                _report_row_count(table, "stored_rows", **labels, failed_rule=rule)
            )
    return union_all(report)
