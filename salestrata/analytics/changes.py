"""Change and restatement reports, derived from the load history alone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from salestrata.datasets import INGESTED_AT, ORDERS, SOURCE_FILE
from salestrata.functions.clock import timestamp_literal
from salestrata.functions.money import CENTS_TYPE, from_cents, sum_or_zero, to_cents
from salestrata.functions.orders import revenue_cents
from salestrata.functions.tiers import value_tier
from salestrata.operators.frames import union_all
from salestrata.operators.versions import (
    build_load_periods,
    history_as_of,
    detect_versions,
)
from salestrata.plans.silver import current, transform_to_silver
from salestrata.quality.checks import concat_matching_names

# A day's sales are first reported with the load at 02:00 on the next day.
FIRST_REPORT_DELAY = timedelta(days=1, hours=2)
NEW_CUSTOMER_TIER = "New"
_REVENUE_CHANGE_SCHEMA = (
    f"struct<customer_id long, old_cents {CENTS_TYPE}, new_cents {CENTS_TYPE}>"
)


def _get_order_versions(order_history: DataFrame) -> DataFrame:
    return transform_to_silver(
        detect_versions(order_history, ORDERS.key, ORDERS.attributes), ORDERS
    )


def _join_old_and_new_orders(
    order_history: DataFrame, cutoff: datetime, how: str
) -> DataFrame:
    """Join each order's latest record as of ``cutoff`` (``old``) to its latest after it (``new``).

    Each history row is shuffled once, and the join reuses that partitioning.
    """

    def get_latest_records(df: DataFrame, alias: str) -> DataFrame:
        values = struct(*ORDERS.attributes, "revenue").alias(alias)
        return current(df, ORDERS).select(ORDERS.key, values)

    history = order_history.select(*ORDERS.columns, INGESTED_AT)
    new_records = history.filter(col(INGESTED_AT) > timestamp_literal(cutoff))
    return get_latest_records(history_as_of(history, cutoff), "old").join(
        get_latest_records(new_records, "new"), ORDERS.key, how
    )


def get_order_changes(
    order_history: DataFrame, start_time: datetime, end_time: datetime
) -> DataFrame:
    """Return orders inserted or updated between two load times, ignoring re-sends and reverts."""
    old, new = col("old"), col("new")
    changed_columns = concat_matching_names(
        {c: ~old[c].eqNullSafe(new[c]) for c in ORDERS.attributes}
    )
    return (
        _join_old_and_new_orders(
            history_as_of(order_history, end_time), start_time, "right"
        )
        .filter(old.isNull() | (changed_columns != ""))
        .select(
            ORDERS.key,
            when(old.isNull(), "insert").otherwise("update").alias("change_type"),
            when(old.isNotNull(), changed_columns).alias("changed_columns"),
            old["revenue"].alias("old_revenue"),
            new["revenue"].alias("new_revenue"),
        )
    )


def daily_sales_restatement(
    order_history: DataFrame, report_delay: timedelta = FIRST_REPORT_DELAY
) -> DataFrame:
    """Compare each day's first reported order count and revenue with the current values.

    Each order version has a validity interval in load time. It was in its day's first report if
    that interval contains the report time, which avoids rebuilding a snapshot for every day.
    """
    periods = build_load_periods(
        order_history.select(*ORDERS.columns, INGESTED_AT), ORDERS.key
    )
    reported_at = col("order_date").cast("timestamp_ntz") + lit(report_delay)
    is_current = col("valid_to").isNull()
    in_first_report = (col(INGESTED_AT) <= reported_at) & (
        is_current | (reported_at < col("valid_to"))
    )
    first_cents = sum_or_zero(when(in_first_report, revenue_cents()))
    final_cents = sum_or_zero(when(is_current, revenue_cents()))
    return (
        transform_to_silver(periods, ORDERS)
        .filter(col("order_date").isNotNull() & (in_first_report | is_current))
        .groupBy("order_date")
        .agg(
            count_if(in_first_report).alias("first_orders"),
            from_cents(first_cents).alias("first_revenue"),
            count_if(is_current).alias("final_orders"),
            from_cents(final_cents).alias("final_revenue"),
            from_cents(final_cents - first_cents).alias("revenue_change"),
        )
    )


def tier_migration(
    order_history: DataFrame, customer_history: DataFrame, start_time: datetime
) -> DataFrame:
    """Count customers by value tier transition since the load time ``start_time``.

    Customers not yet loaded at that time start at tier ``New`` and value 0, even if they had orders.
    """
    old = col("old")
    latest = coalesce("new", "old")
    null_value = lit(None)
    revenue_entries = array(
        struct(old["customer_id"], to_cents(old["revenue"]), null_value).cast(
            _REVENUE_CHANGE_SCHEMA
        ),
        struct(latest["customer_id"], null_value, to_cents(latest["revenue"])).cast(
            _REVENUE_CHANGE_SCHEMA
        ),
    )
    order_revenue = _join_old_and_new_orders(order_history, start_time, "full").select(
        inline(revenue_entries)
    )
    customers = (
        union_all([order_revenue, customer_history.select("customer_id", INGESTED_AT)])
        .groupBy("customer_id")
        .agg(
            F.min(INGESTED_AT).alias("known_since"),
            sum_or_zero("old_cents").alias("old_cents"),
            sum_or_zero("new_cents").alias("new_cents"),
        )
        .dropna(subset=["customer_id", "known_since"])
    )
    old_tier, new_tier = (
        value_tier(from_cents(col(c))) for c in ("old_cents", "new_cents")
    )
    existed_at_start = col("known_since") <= timestamp_literal(start_time)
    from_tier = when(existed_at_start, old_tier).otherwise(NEW_CUSTOMER_TIER)
    change_cents = col("new_cents") - when(
        existed_at_start, col("old_cents")
    ).otherwise(0)
    return customers.groupBy(
        from_tier.alias("from_tier"), new_tier.alias("to_tier")
    ).agg(
        count("*").alias("customers"),
        from_cents(F.sum(change_cents)).alias("value_change"),
    )


def find_reverted_orders(order_history: DataFrame) -> DataFrame:
    """Return orders whose latest change restored the values of an earlier version.

    The latest load takes precedence, so re-sending an old file silently overwrites later
    corrections. Use this report to find the affected orders.
    """
    correction = col("previous")
    reversal = struct(
        correction[INGESTED_AT].alias("corrected_at"),
        col(INGESTED_AT).alias("reverted_at"),
        SOURCE_FILE,
        (correction["quantity"] * correction["unit_price"]).alias("corrected_revenue"),
        "revenue",
    )
    return (
        _get_order_versions(order_history)
        .filter("version_no > 1 OR valid_to IS NOT NULL")
        .groupBy(*ORDERS.columns)
        .agg(
            F.min(INGESTED_AT).alias("first_loaded_at"),
            F.max(when(col("valid_to").isNull(), reversal)).alias("reversal"),
        )
        .select(ORDERS.key, "first_loaded_at", "reversal.*")
        .filter("first_loaded_at < reverted_at")
    )


def settling_times(order_history: DataFrame) -> DataFrame:
    """Count dated orders by the lag in days from sale to first load, and from sale to last change.

    ``settled_share`` is the cumulative share of orders with no changes after that many days. Use it
    to size the lookback window of a nightly backfill.
    """
    load_dates = array(F.min(INGESTED_AT), F.max(INGESTED_AT)).cast("array<date>")
    cumulative_window = Window.orderBy("days_after_sale")
    settled_count = F.sum("settled_orders")
    return (
        _get_order_versions(order_history.drop(SOURCE_FILE))
        .groupBy(ORDERS.key)
        .agg(max_by("order_date", INGESTED_AT).alias("sold"), load_dates.alias("loads"))
        .filter(col("sold").isNotNull())
        .select("sold", posexplode("loads").alias("is_last", "loaded"))
        .groupBy(datediff("loaded", "sold").alias("days_after_sale"))
        .agg(
            F.sum(1 - col("is_last")).alias("arrived_orders"),
            F.sum("is_last").alias("settled_orders"),
        )
        .withColumn(
            "settled_share",
            settled_count.over(cumulative_window)
            / settled_count.over(Window.partitionBy()),
        )
    )
