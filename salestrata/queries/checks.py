"""Data-quality reports. Failed checks are reported in the result and never raise."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salestrata.datasets import (
    CATEGORIES,
    CUSTOMERS,
    DATASETS,
    INGESTED_AT,
    MAX_AGE_HOURS,
    MAX_NULL_PCT,
    MAX_VARIANCE_PCT,
    ORDERS,
    PRICE_BOUNDS,
    PRODUCTS,
    QUANTITY_BOUNDS,
    REGIONS,
    Dataset,
)
from salestrata.operators.frames import labelled_union, create_literal_df
from salestrata.plans.screening import validate_and_promote
from salestrata.quality import checks, files, loads
from salestrata.quality.checks import Check, evaluate
from salestrata.quality.gate import CHECK_RESULT_SCHEMA
from salestrata.queries.common import (
    HALF_YEAR_CLOSE,
    read_current_values,
    history,
    last_load_date,
)
from salestrata.sources.extracts import Extract
from salestrata.sources.folders import materialize
from salestrata.sources.warehouse import Warehouse

_VIOLATIONS = ("total_rows", "violations", "passed")


def _union_dataset_reports(build_report: Callable[[Dataset], DataFrame]) -> DataFrame:
    return labelled_union(
        "dataset", {dataset.name: build_report(dataset) for dataset in DATASETS}
    )


def _check_current_rows(
    spark: SparkSession, folder: str, rules: Mapping[Dataset, Sequence[Check]]
) -> DataFrame:
    reports = {
        d.name: evaluate(read_current_values(spark, folder, d), rules[d]) for d in rules
    }
    return labelled_union("dataset", reports)


def dq_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records in each source CSV file. Files with no records fail."""
    return _union_dataset_reports(
        lambda d: files.record_counts(Extract(spark, folder).csv_lines(d))
    )


def dq_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Report the expected columns missing from each source CSV file's header."""
    return _union_dataset_reports(
        lambda d: files.missing_headers(Extract(spark, folder).csv_lines(d), d)
    )


def dq_null_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Check the null rate of each business column in orders against 0% and 5% thresholds."""
    columns = [*ORDERS.columns, "revenue"]
    rules = [
        checks.null_rate(column, limit)
        for column in columns
        for limit in (0, MAX_NULL_PCT)
    ]
    metrics = ("total_rows", "null_rows", col("observed").alias("null_pct"), "passed")
    report = evaluate(read_current_values(spark, folder, ORDERS), rules)
    return report.select("column_name", "max_null_pct", *metrics)


def dq_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate rows in each load history, by key and by (key, ingestion timestamp)."""

    def build_report(dataset: Dataset) -> DataFrame:
        rules = [
            checks.unique(dataset.key, *extra_keys, apart=True)
            for extra_keys in ((), (INGESTED_AT,))
        ]
        return evaluate(history(spark, folder, dataset), rules)

    key = col("column_name").alias("key_columns")
    metrics = ("total_rows", "distinct_keys", "duplicates", "passed")
    return _union_dataset_reports(build_report).select("dataset", key, *metrics)


def dq_reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each dataset's Silver row count with its Bronze row count."""

    def build_report(dataset: Dataset) -> DataFrame:
        history_df = history(spark, folder, dataset)
        current_ids = history_df.select(dataset.key).dropna().distinct()
        return evaluate(
            current_ids, [checks.reconciles_with(history_df, MAX_VARIANCE_PCT)]
        )

    variance = col("observed").alias("variance_pct")
    return _union_dataset_reports(build_report).select(
        "dataset", "source_rows", "target_rows", variance, "passed"
    )


def dq_range(spark: SparkSession, folder: str) -> DataFrame:
    """Count current quantities and prices that are out of range."""
    quantity_check = checks.in_range("quantity", QUANTITY_BOUNDS)
    rules = {
        ORDERS: [quantity_check, checks.in_range("unit_price", PRICE_BOUNDS)],
        PRODUCTS: [checks.in_range("base_price", PRICE_BOUNDS)],
    }
    report = _check_current_rows(spark, folder, rules)
    return report.select(
        "dataset", "column_name", "min_value", "max_value", *_VIOLATIONS
    )


def dq_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Count current quantities and prices that are zero or negative."""
    rules = {
        ORDERS: [checks.positive("quantity"), checks.positive("unit_price")],
        PRODUCTS: [checks.positive("base_price")],
    }
    return _check_current_rows(spark, folder, rules).select(
        "dataset", "column_name", *_VIOLATIONS
    )


def dq_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count current customers and products with an unknown region or category."""
    rules = {
        CUSTOMERS: [checks.accepted_values("region", REGIONS)],
        PRODUCTS: [checks.accepted_values("category", CATEGORIES)],
    }
    return _check_current_rows(spark, folder, rules).select(
        "dataset", "column_name", *_VIOLATIONS
    )


def dq_referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphaned current orders for each foreign key (customer and product)."""
    rules = [
        checks.has_parent(d.key, history(spark, folder, d))
        for d in (CUSTOMERS, PRODUCTS)
    ]
    foreign_keys = materialize(
        read_current_values(spark, folder, ORDERS).select(CUSTOMERS.key, PRODUCTS.key)
    )
    report = evaluate(foreign_keys, rules)
    return report.select(
        "column_name", "total_rows", "orphan_rows", "null_key_rows", "passed"
    )


def dq_freshness(
    spark: SparkSession, folder: str, now: datetime = HALF_YEAR_CLOSE
) -> DataFrame:
    """Check the age of each dataset's latest ingestion time and event time."""
    event_time_columns = {
        ORDERS: ["order_ts"],
        CUSTOMERS: ["signup_date"],
        PRODUCTS: [],
    }

    def build_report(dataset: Dataset) -> DataFrame:
        columns = [INGESTED_AT, *event_time_columns[dataset]]
        rules = [checks.is_fresh(column, MAX_AGE_HOURS, now) for column in columns]
        return evaluate(history(spark, folder, dataset), rules)

    age = col("observed").alias("age_hours")
    return _union_dataset_reports(build_report).select(
        "dataset", "column_name", "latest_at", age, "passed"
    )


def dq_load_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each load's row count with the previous load's. A change above 20% fails."""
    return _union_dataset_reports(
        lambda dataset: loads.load_variance(history(spark, folder, dataset))
    )


def dq_missing_loads(
    spark: SparkSession, folder: str, now: datetime | None = None
) -> DataFrame:
    """Report gaps in the nightly order and customer loads and the weekly product loads.

    A stalled feed's gap is measured up to ``now``, which defaults to the latest load of any feed.
    """
    as_of_date = (
        now.date() if now else last_load_date(spark, folder, *DATASETS) or date.max
    )
    interval_days = {ORDERS: 1, CUSTOMERS: 1, PRODUCTS: 7}
    return _union_dataset_reports(
        lambda d: loads.find_missing_loads(
            history(spark, folder, d), as_of_date, interval_days[d]
        )
    )


def dq_repeated_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Report each load's percentage of already ingested rows. Retries and re-sent files fail."""
    return _union_dataset_reports(
        lambda d: loads.check_duplicate_loads(history(spark, folder, d), d.columns)
    )


def dq_price_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare order prices with list prices as of each load. A load priced in cents fails."""
    return loads.price_drift(
        history(spark, folder, ORDERS), history(spark, folder, PRODUCTS)
    )


def dq_suite(
    spark: SparkSession, folder: str, now: datetime = HALF_YEAR_CLOSE
) -> DataFrame:
    """Report all twenty checks. A dataset is promoted to Silver only if its own checks pass."""
    warehouse = Warehouse.scratch(spark)
    histories = {dataset: history(spark, folder, dataset) for dataset in DATASETS}
    check_results = validate_and_promote(warehouse, histories, now)
    rows = [
        (table.removeprefix("silver."), *fields) for table, *fields in check_results
    ]
    return create_literal_df(spark, rows, CHECK_RESULT_SCHEMA).withColumnRenamed(
        "table_name", "dataset"
    )


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile business columns across all loads: exact null and approximate distinct counts."""
    return _union_dataset_reports(
        lambda d: loads.profile_columns(history(spark, folder, d), d.columns)
    )
