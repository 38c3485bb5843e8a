"""Stricter alternatives to the nightly Silver quality gate: a full check suite and a quarantine."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from salestrata.datasets import (
    CATEGORIES,
    CUSTOMERS,
    INGESTED_AT,
    MAX_AGE_HOURS,
    MAX_NULL_PCT,
    MAX_VARIANCE_PCT,
    PRICE_BOUNDS,
    PRODUCTS,
    QUANTITY_BOUNDS,
    REGIONS,
    Dataset,
)
from salestrata.operators.skew import SkewProfile
from salestrata.plans.silver import REQUIRED_ORDER_COLUMNS, current
from salestrata.quality import checks
from salestrata.quality.gate import GateFailure, CheckResult, promote
from salestrata.quality.orders import with_failure_reasons
from salestrata.session import run_concurrently
from salestrata.sources.histories import trusted
from salestrata.sources.tables import split_and_overwrite
from salestrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CLEAN_ORDERS = "clean_orders"
QUARANTINED_ORDERS = "quarantined_orders"


def suite(
    dataset: Dataset,
    histories: Mapping[Dataset, DataFrame],
    now: datetime | None = None,
) -> list[checks.Check]:
    """Return all checks for a dataset's latest records, given all three typed histories."""
    common_checks = [
        checks.not_empty(),
        checks.reconciles_with(histories[dataset], MAX_VARIANCE_PCT),
        replace(
            checks.is_fresh(INGESTED_AT, MAX_AGE_HOURS, now), column=checks.WHOLE_TABLE
        ),
    ]
    if dataset == CUSTOMERS:
        return [*common_checks, checks.accepted_values("region", REGIONS)]
    if dataset == PRODUCTS:
        return [*common_checks, checks.accepted_values("category", CATEGORIES)]
    return [
        *common_checks,
        *(checks.null_rate(c, MAX_NULL_PCT) for c in REQUIRED_ORDER_COLUMNS),
        checks.in_range("quantity", QUANTITY_BOUNDS),
        checks.in_range("unit_price", PRICE_BOUNDS),
        checks.positive("quantity"),
        checks.positive("unit_price"),
        checks.has_parent("customer_id", histories[CUSTOMERS]),
        checks.has_parent("product_id", histories[PRODUCTS]),
    ]


def validate_and_promote(
    warehouse: Warehouse,
    histories: Mapping[Dataset, DataFrame],
    now: datetime | None = None,
) -> list[CheckResult]:
    """Rebuild the Silver table of each dataset that passes its suite; return all check results."""

    def try_promote(dataset: Dataset) -> list[CheckResult]:
        table = warehouse.silver(dataset.name)
        latest_df = current(trusted(warehouse, dataset, histories[dataset]), dataset)
        try:
            return promote(latest_df, table, suite(dataset, histories, now))
        except GateFailure as exc:
            log.error("%s was not replaced: %s", table.name, exc)
            return exc.verdicts

    dataset_results = run_concurrently(warehouse.spark, try_promote, histories)
    return [result for results in dataset_results for result in results]


def quarantine(
    warehouse: Warehouse,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    skew: SkewProfile,
) -> None:
    """Split orders into a clean Silver table and a quarantine table with failure reasons."""
    checked_orders = with_failure_reasons(orders, customers, products, skew)
    tables = warehouse.silver(CLEAN_ORDERS), warehouse.silver(QUARANTINED_ORDERS)
    split_and_overwrite(checked_orders, col("reasons") == "", *tables, "reasons")
