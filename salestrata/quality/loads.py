"""Per-load audits of a load history. A load is all rows with the same ingestion timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode_outer,
    hll_sketch_estimate,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    struct,
    when,
)

from salestrata.datasets import (
    INGESTED_AT,
    MAX_NULL_PCT,
    MAX_VARIANCE_PCT,
    PRICE_BOUNDS,
    QUANTITY_BOUNDS,
)
from salestrata.functions.money import sum_or_zero
from salestrata.functions.orders import order_date, order_revenue
from salestrata.functions.sketches import distinct_sketch
from salestrata.operators.frames import labelled_union
from salestrata.operators.skew import SkewProfile
from salestrata.operators.versions import deduplicate_per_load
from salestrata.quality.checks import (
    build_key_lookup,
    concat_matching_names,
    is_out_of_range,
    percentage,
    within_pct,
)

# Required columns, mapped to the names of their null-count columns.
_NULL_COUNTERS = {
    "order_id": "null_order_ids",
    "customer_id": "null_customer_ids",
    "revenue": "null_revenues",
}
_SCORECARD_COUNTERS = (
    "total_rows",
    *_NULL_COUNTERS.values(),
    "out_of_range",
    "orphan_products",
    "late_rows",
)


def _null_counts() -> list[Column]:
    null_counts = (
        count_if(col(c).isNull()).alias(name) for c, name in _NULL_COUNTERS.items()
    )
    return [count("*").alias("total_rows"), *null_counts]


def _columns_over_null_limit(max_null_pct: float) -> Column:
    return concat_matching_names(
        {
            column: ~within_pct(col(counter), col("total_rows"), max_null_pct)
            for column, counter in _NULL_COUNTERS.items()
        }
    )


def load_variance(
    history: DataFrame, max_variance_pct: float = MAX_VARIANCE_PCT
) -> DataFrame:
    """Compare each load's row count with the previous load's. The first load passes.

    The window over loads is partitioned by day; the unpartitioned window sorts one row per day.
    """
    loads = history.groupBy(INGESTED_AT).agg(count("*").alias("row_count"))
    loads = loads.withColumn("day", col(INGESTED_AT).cast("date"))
    prev_day_last_count = lag(max_by("row_count", INGESTED_AT)).over(
        Window.orderBy("day")
    )
    prev_intraday_count = lag("row_count").over(
        Window.partitionBy("day").orderBy(INGESTED_AT)
    )
    prev_count = col("previous_rows")
    diff = F.abs(col("row_count") - prev_count)
    return (
        loads.join(
            loads.groupBy("day").agg(prev_day_last_count.alias("day_before")), "day"
        )
        .select(
            INGESTED_AT,
            "row_count",
            coalesce(prev_intraday_count, "day_before").alias("previous_rows"),
        )
        .withColumn("variance_pct", percentage(diff, prev_count))
        .withColumn(
            "passed",
            prev_count.isNull() | within_pct(diff, prev_count, max_variance_pct),
        )
    )


def find_missing_loads(
    history: DataFrame, today: date, interval_days: int = 1
) -> DataFrame:
    """Find gaps up to ``today`` in a feed due every ``interval_days``, and count the missed loads.

    A stopped feed has a gap with a null ``next_load_date``; a load due today is not late yet.
    A feed that was never loaded returns one row of nulls.
    """
    load_date = col(INGESTED_AT).cast("date")
    dates = history.filter(load_date <= today).agg(
        collect_set(load_date).alias("dates")
    )
    next_load_date = lead("last_load_date").over(Window.orderBy("last_load_date"))
    gap_days = datediff(coalesce("next_load_date", lit(today)), "last_load_date")
    return (
        dates.select(explode_outer("dates").alias("last_load_date"))
        .withColumn("next_load_date", next_load_date)
        .withColumn("missed_loads", ceil(gap_days / interval_days) - 1)
        .filter(col("last_load_date").isNull() | (gap_days > interval_days))
    )


def check_duplicate_loads(
    history: DataFrame, columns: Sequence[str], max_duplicate_pct: float = 50
) -> DataFrame:
    """Count the rows in each load that duplicate a row from the same or an earlier load.

    A load of mostly duplicates indicates a retried job or a resent file.
    """
    first_occurrences = history.groupBy(*columns).agg(
        F.min(INGESTED_AT).alias(INGESTED_AT)
    )
    dfs_by_label = {
        False: history.select(INGESTED_AT),
        True: first_occurrences.select(INGESTED_AT),
    }
    row_count = count_if(~col("is_first"))
    duplicate_count = row_count - count_if("is_first")
    return (
        labelled_union("is_first", dfs_by_label)
        .groupBy(INGESTED_AT)
        .agg(
            row_count.alias("row_count"),
            duplicate_count.alias("repeated_rows"),
            percentage(duplicate_count, row_count).alias("repeated_pct"),
            within_pct(duplicate_count, row_count, max_duplicate_pct).alias("passed"),
        )
    )


def price_drift(
    order_history: DataFrame,
    product_history: DataFrame,
    factor: float = 2,
    max_mispriced_pct: float = 5,
) -> DataFrame:
    """Return each load's percentage of prices over ``factor`` times above or below the list price.

    Uses the list price as of load time, and compares only finite, positive prices. This detects
    a load in the wrong unit or currency, which has no nulls and so passes the quality gate.
    """
    price = col("unit_price")
    list_price = col("base_price")
    list_prices = deduplicate_per_load(product_history, "product_id").select(
        "product_id", col(INGESTED_AT).alias("listed_at"), list_price
    )
    is_comparable = (least(price, list_price) > 0) & (price + list_price < float("inf"))
    is_mispriced = is_comparable & (
        (price > list_price * factor) | (price < list_price / factor)
    )
    compared_count = col("compared_rows")
    mispriced_count = col("mispriced_rows")
    price_counts = order_history.groupBy(
        INGESTED_AT, "product_id", "unit_price"
    ).count()
    return (
        SkewProfile.measure(order_history, ["product_id"], spread_by="unit_price")
        .join_as_of(
            price_counts,
            list_prices,
            "product_id",
            at=INGESTED_AT,
            valid_from="listed_at",
        )
        .groupBy(INGESTED_AT)
        .agg(
            sum_or_zero(when(is_comparable, col("count"))).alias("compared_rows"),
            sum_or_zero(when(is_mispriced, col("count"))).alias("mispriced_rows"),
        )
        .withColumn("mispriced_pct", percentage(mispriced_count, compared_count))
        .withColumn(
            "passed", within_pct(mispriced_count, compared_count, max_mispriced_pct)
        )
    )


def find_bad_loads(
    order_history: DataFrame, max_null_pct: float = MAX_NULL_PCT
) -> DataFrame:
    """Return the order loads over the null-rate limit, with their counts and failing columns."""
    return (
        order_history.withColumn("revenue", order_revenue())
        .groupBy(INGESTED_AT)
        .agg(*_null_counts())
        .withColumn("too_often_null", _columns_over_null_limit(max_null_pct))
        .filter(col("too_often_null") != "")
    )


def count_violations(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Count rule violations per load and product, for ``build_scorecard`` to aggregate."""
    out_of_range = is_out_of_range("quantity", QUANTITY_BOUNDS) | is_out_of_range(
        "unit_price", PRICE_BOUNDS
    )
    is_late = datediff(col(INGESTED_AT).cast("date"), order_date()) > 1
    return (
        orders.withColumn("revenue", order_revenue())
        .groupBy(INGESTED_AT, "product_id")
        .agg(
            *_null_counts(),
            count_if(out_of_range).alias("out_of_range"),
            count_if(is_late).alias("late_rows"),
        )
        .join(build_key_lookup(products, "product_id"), "product_id", "left")
        .withColumn(
            "orphan_products", when(col("known"), 0).otherwise(col("total_rows"))
        )
    )


def build_scorecard(counts: DataFrame, max_null_pct: float = MAX_NULL_PCT) -> DataFrame:
    """Aggregate violation counts, earlier scorecards or a mix of both into one row per load."""
    totals = counts.groupBy(INGESTED_AT).agg(
        *(F.sum(c).alias(c) for c in _SCORECARD_COUNTERS)
    )
    return totals.withColumn("passed", _columns_over_null_limit(max_null_pct) == "")


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact null counts and approximate distinct counts per column in a single scan."""
    profiles = (
        struct(
            lit(column).alias("column_name"),
            count("*").alias("total_rows"),
            (count("*") - count(column)).alias("null_rows"),
            hll_sketch_estimate(distinct_sketch(column)).alias("approx_distinct"),
        )
        for column in columns
    )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
