"""Incremental refresh of Silver and Gold, with cost driven by batch size, not history size.

Silver orders are partitioned by date, so daily aggregates are recomputed only for the partitions
that a merge rewrote. Customer totals are adjusted using the rows the merge added and removed. A
derived table that is out of sync with the pre-merge Silver snapshot, such as after a crash or a
manual repair, is fully rebuilt instead. This also makes applying a batch idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from contextlib import ExitStack
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when

from salestrata.datasets import CUSTOMERS, MAX_NULL_PCT, ORDERS, Dataset
from salestrata.functions.money import sum_or_zero, to_cents
from salestrata.functions.orders import revenue_cents
from salestrata.operators.edits import Merge, staged_merge
from salestrata.operators.frames import labelled_union, union_all
from salestrata.operators.membership import build_bloom_predicate
from salestrata.plans import gold, silver
from salestrata.quality import checks
from salestrata.quality.gate import raise_on_failure, run_checks
from salestrata.sources.folders import materialized
from salestrata.sources.histories import (
    bronze_contents,
    union_feeds,
    get_high_watermarks,
    trusted,
)
from salestrata.sources.tables import TableSnapshot, Table, fingerprint
from salestrata.sources.warehouse import Warehouse

DAILY_COUNTS = "daily_order_counts"

# Below this limit, a stored double can be converted back to cents without losing precision.
_MAX_EXACT_VALUE = 1e13


def _is_derived_from(table: Table, *sources: TableSnapshot | None) -> bool:
    """Return whether the table was computed from exactly these source snapshots."""
    all_exist = table.exists() and None not in sources
    return all_exist and table.contents().derived_from == fingerprint(*sources)


def _stage_daily_aggregate(
    table: Table, order_merge: Merge, aggregate: Callable[[DataFrame], DataFrame]
) -> TableSnapshot:
    """Stage the post-merge aggregate by order date. Dates with no remaining orders are dropped."""
    if _is_derived_from(table, order_merge.before):
        unchanged_df = table.read().filter(
            ~order_merge.after.lies_in(order_merge.partitions)
        )
        daily_df = unchanged_df.unionByName(aggregate(order_merge.rewritten()))
    else:
        daily_df = aggregate(order_merge.after.read())
    return table.stage(
        gold.sort_by_date(daily_df), derived_from=fingerprint(order_merge.after)
    )


def _compute_customer_deltas(customer_merge: Merge, order_merge: Merge) -> DataFrame:
    """Compute deltas per affected customer. Upserted customers with no order changes get zeros."""
    sign = col("sign")
    order_date = col("order_date")
    changes_by_sign = {
        1: order_merge.added,
        -1: order_merge.removed,
        0: customer_merge.added.select(CUSTOMERS.key),
    }
    return (
        labelled_union(
            "sign", {n: df.drop("sign") for n, df in changes_by_sign.items()}
        )
        .dropna(subset=[CUSTOMERS.key])
        .groupBy(CUSTOMERS.key)
        .agg(
            sum_or_zero(sign * revenue_cents()).alias("more_cents"),
            F.sum(sign).alias("more_orders"),
            F.max(when(sign > 0, order_date)).alias("gained_day"),
            F.max(when(sign < 0, order_date)).alias("lost_day"),
        )
    )


def _apply_customer_deltas(existing_ltv: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return updated ``gold.customer_totals``, with ``sure`` false where a recompute is needed.

    Totals must be recomputed from all orders if the customer is new (their orders may have arrived
    first), if an order on their last order date was removed and none was added on or after that
    date, or if their stored LTV is too large to convert to exact cents.
    """
    last_date = col("last_order_date")
    removed_date = col("lost_day")
    ltv = col("lifetime_value")
    is_date_exact = (
        removed_date.isNull()
        | (removed_date < last_date)
        | (col("gained_day") >= removed_date)
    )
    existing_totals = existing_ltv.select(CUSTOMERS.key, ltv, "total_orders", last_date)
    return deltas.join(existing_totals, CUSTOMERS.key, "left").select(
        CUSTOMERS.key,
        (to_cents(ltv) + col("more_cents")).alias("cents"),
        (col("total_orders") + col("more_orders")).alias("total_orders"),
        greatest(last_date, "gained_day").alias("last_order_date"),
        (is_date_exact & (F.abs(ltv) < _MAX_EXACT_VALUE))
        .eqNullSafe(True)
        .alias("sure"),
    )


def _refresh_customer_ltv(
    table: Table, customer_merge: Merge, order_merge: Merge
) -> None:
    """Refresh LTV for customers whose record or orders changed, and copy the rest unchanged."""
    key = CUSTOMERS.key
    source_fingerprint = fingerprint(customer_merge.after, order_merge.after)
    customers = customer_merge.after.read()
    orders = order_merge.after.read()
    if not _is_derived_from(table, customer_merge.before, order_merge.before):
        table.replace(
            gold.customer_ltv(customers, orders), derived_from=source_fingerprint
        )
        return
    with ExitStack() as stack:
        deltas = stack.enter_context(
            materialized(_compute_customer_deltas(customer_merge, order_merge))
        )
        existing_ltv = table.read()
        bloom_match = build_bloom_predicate(deltas, key, stack)
        totals = stack.enter_context(
            materialized(
                _apply_customer_deltas(existing_ltv.filter(bloom_match), deltas)
            )
        )
        recompute_keys = totals.filter(~col("sure")).select(key)
        recomputed = gold.customer_totals(
            orders.filter(build_bloom_predicate(recompute_keys, key))
        )
        totals = (
            totals.filter("sure")
            .drop("sure")
            .union(recomputed.join(recompute_keys, key, "left_semi"))
        )
        refreshed = gold.join_customer_totals(
            customers.filter(bloom_match).join(deltas, key, "left_semi"), totals
        )
        unchanged = [
            existing_ltv.filter(bloom_match).join(deltas, key, "left_anti"),
            existing_ltv.filter(~bloom_match),
        ]
        table.replace(
            union_all([refreshed, *unchanged]), derived_from=source_fingerprint
        )


def _refresh_gold(
    warehouse: Warehouse, merges: Mapping[Dataset, Merge], create: Collection[str]
) -> None:
    def get_merge(dataset: Dataset) -> Merge:
        return merges.get(dataset) or Merge.of_nothing(warehouse.silver(dataset.name))

    sales_table = warehouse.gold(gold.DAILY_SALES)
    ltv_table = warehouse.gold(gold.CUSTOMER_LTV)
    order_merge = get_merge(ORDERS)
    if (sales_table.exists() or gold.DAILY_SALES in create) and not _is_derived_from(
        sales_table, order_merge.after
    ):
        sales_table.publish(
            _stage_daily_aggregate(sales_table, order_merge, gold.daily_sales)
        )
    if ltv_table.exists() or gold.CUSTOMER_LTV in create:
        customer_merge = get_merge(CUSTOMERS)
        if not _is_derived_from(ltv_table, customer_merge.after, order_merge.after):
            _refresh_customer_ltv(ltv_table, customer_merge, order_merge)


def _validate_merge(
    warehouse: Warehouse, dataset: Dataset, merge: Merge, max_null_pct: float
) -> None:
    """Run the Silver quality gate on a staged merge, reading only the data it rewrote.

    Null rates are computed from stored daily counts. Uniqueness only needs checking for the
    batch's keys, since no others can have gained duplicates.
    """
    table = warehouse.silver(dataset.name)
    counts_table = warehouse.audit(DAILY_COUNTS)
    key_results = run_checks(
        merge.rewritten().filter(merge.near_batch), table, [checks.unique(dataset.key)]
    )
    if dataset != ORDERS:
        raise_on_failure(key_results)
        return
    staged = _stage_daily_aggregate(counts_table, merge, silver.daily_counts)
    with counts_table.on_trial(staged):
        raise_on_failure(
            run_checks(
                staged.read(), table, silver.gate_checks_from_counts(max_null_pct)
            )
            + key_results
        )
    counts_table.publish(staged)


def _merge_and_refresh(
    warehouse: Warehouse,
    batches: Mapping[Dataset, DataFrame],
    create: Collection[str],
    max_null_pct: float | None,
    positions: Mapping[Dataset, dict[str, str]],
) -> None:
    with ExitStack() as merge_stack:
        merges = {}
        with ExitStack() as validation_stack:
            for dataset, bronze_df in batches.items():
                table = warehouse.silver(dataset.name)
                batch = silver.transform_to_silver(
                    trusted(warehouse, dataset, bronze_df), dataset
                )
                merge = merge_stack.enter_context(
                    staged_merge(table, batch, dataset.key, widen=True)
                )
                validation_stack.enter_context(table.on_trial(merge.after))
                if max_null_pct is not None:
                    _validate_merge(warehouse, dataset, merge, max_null_pct)
                merges[dataset] = merge
        for dataset, merge in merges.items():
            watermarks = positions.get(dataset, merge.after.loaded_up_to)
            warehouse.silver(dataset.name).publish(
                replace(merge.after, loaded_up_to=watermarks)
            )
        _refresh_gold(warehouse, merges, create)


def apply_batch(
    warehouse: Warehouse,
    order_batch: DataFrame,
    customer_batch: DataFrame | None = None,
    create: Collection[str] = (),
    max_null_pct: float | None = None,
) -> None:
    """Upsert Bronze rows into Silver and incrementally refresh every existing Gold table.

    The result matches a full rebuild regardless of batch order. Gold tables named in ``create``
    are built if they do not exist yet. If ``max_null_pct`` is set, nothing changes unless the
    merged tables pass the Silver quality gate. To recover from a failure, reapply the same batch.
    """
    batches = {ORDERS: order_batch} | (
        {} if customer_batch is None else {CUSTOMERS: customer_batch}
    )
    _merge_and_refresh(warehouse, batches, create, max_null_pct, positions={})


def catch_up(warehouse: Warehouse, max_null_pct: float = MAX_NULL_PCT) -> None:
    """Refresh Silver and Gold from only the Bronze loads after Silver's high watermarks.

    Watermarks are committed atomically with each Silver table's rows, so the two cannot diverge.
    """
    batches, new_watermarks = {}, {}
    for dataset in (ORDERS, CUSTOMERS):
        table, feeds = warehouse.silver(dataset.name), bronze_contents(
            warehouse, dataset
        )
        watermarks = table.contents().loaded_up_to if table.exists() else {}
        if get_high_watermarks(feeds) != watermarks:
            new_loads = (
                feed.appended_after(watermarks.get(name)).read()
                for name, feed in feeds.items()
            )
            batches[dataset], new_watermarks[dataset] = union_feeds(
                new_loads, dataset
            ), get_high_watermarks(feeds)
    _merge_and_refresh(
        warehouse,
        batches,
        (gold.DAILY_SALES, gold.CUSTOMER_LTV),
        max_null_pct,
        new_watermarks,
    )


def backfill_daily_sales(
    warehouse: Warehouse, orders: DataFrame, start_date: date, end_date: date
) -> None:
    """Recompute daily sales for an inclusive date range, leaving all other dates unchanged."""
    table = warehouse.gold(gold.DAILY_SALES)
    in_range = col("order_date").between(start_date, end_date)
    unchanged_df = table.read().filter(~in_range.eqNullSafe(True))
    table.replace(
        gold.sort_by_date(
            unchanged_df.unionByName(gold.daily_sales(orders.filter(in_range)))
        )
    )
