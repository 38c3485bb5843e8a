"""Jobs that ingest source files into Bronze."""

from __future__ import annotations

from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    count,
    count_distinct,
    lit,
    sort_array,
    zeroifnull,
)

from salestrata.datasets import (
    AUDIT_COLUMNS,
    AUDIT_SCHEMA,
    CUSTOMERS,
    DATASETS,
    INGESTED_AT,
    ORDERS,
    PRODUCTS,
    SOURCE_FILE,
    Dataset,
)
from salestrata.operators.frames import labelled_union
from salestrata.plans import bronze
from salestrata.queries.common import (
    COUPON,
    history,
    land_csv,
    catch_gate_failure,
    get_table_statuses,
    with_coupons,
)
from salestrata.sources.archive import unpack_csv, unpack_lines
from salestrata.sources.deliveries import CORRUPT_LINE, json_feed_folder
from salestrata.sources.extracts import Extract
from salestrata.sources.folders import Folder
from salestrata.sources.warehouse import Warehouse

# Start date of the second batch when the month's files are ingested in two loads.
SECOND_LOAD_FROM = date(2026, 7, 29)


def _ingest_to_bronze(spark: SparkSession, folder: str, dataset: Dataset) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    landing = land_csv(spark, folder, [dataset])
    catch_gate_failure(bronze.ingest_csv, warehouse, dataset, landing, keep_added=False)
    return warehouse.bronze(dataset.name).read_or_empty(
        f"{dataset.text_schema}, {AUDIT_SCHEMA}"
    )


def bronze_ingest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest order files into Bronze as strings, adding ingestion time and source file."""
    return _ingest_to_bronze(spark, folder, ORDERS)


def bronze_ingest_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest customer exports into Bronze, preserving the raw text exactly."""
    return _ingest_to_bronze(spark, folder, CUSTOMERS)


def bronze_keep_extra_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest orders in two batches, evolving the Bronze schema to keep any extra columns."""
    warehouse = Warehouse.scratch(spark)
    lines = Extract(spark, folder).csv_lines(ORDERS)
    is_first_batch = col("delivered_at").cast("date") < SECOND_LOAD_FROM
    for batch_filter in (is_first_batch, ~is_first_batch):
        landing = Folder.scratch(spark)
        unpack_csv(lines, ORDERS, landing / ORDERS.name, due=batch_filter)
        catch_gate_failure(bronze.ingest_csv, warehouse, ORDERS, landing)
    bronze_df = warehouse.bronze(ORDERS.name).read_or_empty(
        f"{ORDERS.text_schema}, {AUDIT_SCHEMA}"
    )
    extra_columns = bronze_df.drop(*ORDERS.columns, *AUDIT_COLUMNS).columns
    pairs = array(*(concat(lit(f"{unquote(name)}="), name) for name in extra_columns))
    extra_values = array_join(sort_array(pairs.cast("array<string>")), ",").alias(
        "extra_values"
    )
    return with_coupons(bronze_df).select(
        *ORDERS.columns, COUPON, extra_values, *AUDIT_COLUMNS
    )


def bronze_append_products(spark: SparkSession, folder: str) -> DataFrame:
    """Append new product files to the typed product history and return the table."""
    warehouse = Warehouse.scratch(spark)
    table = warehouse.bronze(PRODUCTS.name)
    table.append(history(spark, folder, PRODUCTS))
    landing = land_csv(spark, folder, [PRODUCTS])
    catch_gate_failure(
        bronze.ingest_csv, warehouse, PRODUCTS, landing, keep_added=False
    )
    return table.read()


def bronze_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Run the Bronze stage for all three feeds and report each table's status and load metrics."""
    warehouse = Warehouse.scratch(spark)
    failure = catch_gate_failure(bronze.run, warehouse, land_csv(spark, folder))
    tables = [warehouse.bronze(dataset.name) for dataset in DATASETS]
    statuses = get_table_statuses([table.name for table in tables], failure)
    reports = {
        dataset.name: table.read_or_empty(AUDIT_SCHEMA).agg(
            lit(status).alias("status"),
            count("*").alias("row_count"),
            count_distinct(SOURCE_FILE).alias("file_count"),
            F.max(INGESTED_AT).alias("last_ingested_at"),
        )
        for dataset, table, status in zip(DATASETS, tables, statuses)
    }
    return labelled_union("dataset", reports)


def json_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the apps' JSON Lines orders as typed Bronze rows, keeping corrupt lines verbatim."""
    warehouse = Warehouse.scratch(spark)
    landing = Folder.scratch(spark)
    unpack_lines(
        Extract(spark, folder).json_lines(ORDERS), json_feed_folder(landing, ORDERS)
    )
    catch_gate_failure(bronze.ingest_json, warehouse, ORDERS, landing)
    schema = f"{ORDERS.typed_schema}, {CORRUPT_LINE} string, {AUDIT_SCHEMA}"
    return warehouse.bronze(ORDERS.json_name).read_or_empty(schema)


def schema_enforced_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append only the order files that match the table's schema; report on every file."""
    table = Warehouse.scratch(spark).bronze(ORDERS.name)
    file_results = bronze.ingest_matching_files(
        table, ORDERS, Extract(spark, folder).csv_lines(ORDERS)
    )
    row_counts = table.read().groupBy(col(SOURCE_FILE).alias("file_name")).count()
    return file_results.join(row_counts, "file_name", "left").select(
        *file_results.columns, zeroifnull("count").alias("appended_rows")
    )
