"""Silver layer: typed, deduplicated orders, customers and products, checked by a quality gate."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from salestrata.datasets import CUSTOMERS, MAX_NULL_PCT, ORDERS, Dataset
from salestrata.functions.money import sum_or_zero
from salestrata.functions.orders import order_date, order_revenue
from salestrata.functions.values import cast_columns
from salestrata.operators.skew import SkewProfile
from salestrata.operators.versions import get_latest_records
from salestrata.quality import checks
from salestrata.quality.gate import promote
from salestrata.sources.histories import (
    bronze_contents,
    union_feeds,
    get_high_watermarks,
    trusted,
)
from salestrata.sources.tables import Table
from salestrata.sources.warehouse import Warehouse

REQUIRED_ORDER_COLUMNS = ("order_id", "customer_id", "revenue")


def transform_to_silver(history: DataFrame, dataset: Dataset) -> DataFrame:
    """Convert Bronze rows to the Silver schema without deduplicating them."""
    typed_df = cast_columns(history, dataset.types)
    if dataset == ORDERS:
        return typed_df.withColumns(
            {"order_date": order_date(), "revenue": order_revenue()}
        )
    return typed_df


def current(history: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the latest record for each key, dropping rows with a null or unparseable key."""
    return transform_to_silver(
        get_latest_records(cast_columns(history, dataset.types), [dataset.key]), dataset
    )


def measure_order_skew(
    orders: DataFrame, keys: Sequence[str] = ("customer_id", "product_id")
) -> SkewProfile:
    """Identify hot customer and product keys in Silver orders or their typed history."""
    return SkewProfile.measure(orders, keys, spread_by=ORDERS.key)


def gate_checks(
    dataset: Dataset, max_null_pct: float = MAX_NULL_PCT
) -> list[checks.Check]:
    """Return the gate's checks: key uniqueness, plus non-empty and null rate checks for orders."""
    if dataset != ORDERS:
        return [checks.unique(dataset.key)]
    null_checks = [checks.null_rate(c, max_null_pct) for c in REQUIRED_ORDER_COLUMNS]
    return [checks.not_empty(), *null_checks, checks.unique(dataset.key)]


def daily_counts(orders: DataFrame) -> DataFrame:
    """Return the order count and the null count of each required column, per order date."""
    null_counts = (
        count_if(col(c).isNull()).alias(f"null_{c}") for c in REQUIRED_ORDER_COLUMNS
    )
    return orders.groupBy("order_date").agg(count("*").alias("orders"), *null_counts)


def gate_checks_from_counts(max_null_pct: float = MAX_NULL_PCT) -> list[checks.Check]:
    """Return the order ``gate_checks``, except uniqueness, adapted to run on ``daily_counts``."""
    total_orders = sum_or_zero("orders")
    return [
        checks.not_empty(total_orders),
        *(
            checks.null_rate_from_counts(
                column, sum_or_zero(f"null_{column}"), total_orders, max_null_pct
            )
            for column in REQUIRED_ORDER_COLUMNS
        ),
    ]


def build(
    warehouse: Warehouse,
    dataset: Dataset,
    history: DataFrame,
    max_null_pct: float = MAX_NULL_PCT,
    **origin: object,
) -> Table:
    """Overwrite a Silver table with the latest records in ``history`` if they pass the gate."""
    table = warehouse.silver(dataset.name)
    trusted_df = trusted(warehouse, dataset, history)
    promote(
        current(trusted_df, dataset),
        table,
        gate_checks(dataset, max_null_pct),
        **origin,
    )
    return table


def build_all(
    warehouse: Warehouse,
    histories: Mapping[Dataset, DataFrame],
    max_null_pct: float = MAX_NULL_PCT,
) -> None:
    """Build each table in order. A gate failure stops the stage and leaves committed data intact."""
    for dataset, history in histories.items():
        build(warehouse, dataset, history, max_null_pct)


def run(
    warehouse: Warehouse,
    max_null_pct: float = MAX_NULL_PCT,
    datasets: Sequence[Dataset] = (ORDERS, CUSTOMERS),
) -> None:
    """Rebuild Silver from the warehouse's Bronze tables."""
    for dataset in datasets:
        feeds = bronze_contents(warehouse, dataset)
        history = union_feeds((feed.read() for feed in feeds.values()), dataset)
        build(
            warehouse,
            dataset,
            history,
            max_null_pct,
            loaded_up_to=get_high_watermarks(feeds),
        )
