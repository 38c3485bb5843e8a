"""Approximate aggregates from fixed-size sketches, for metrics that are costly to compute exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
)

from salestrata.functions.money import from_cents
from salestrata.functions.orders import revenue_cents
from salestrata.functions.sketches import distinct_sketch
from salestrata.operators.frames import labelled_union
from salestrata.operators.skew import SkewProfile
from salestrata.plans.gold import customer_ltv
from salestrata.sources.folders import materialize

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5_000


def daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and an HLL sketch of buyers (at most 16 KB) for each date."""
    orders_by_date = orders.filter(col("order_date").isNotNull()).groupBy("order_date")
    return orders_by_date.agg(
        count("*").alias("orders"), distinct_sketch("customer_id").alias("buyers")
    )


def estimate_buyers_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per day, week, month and overall by merging the daily sketches."""
    order_date = col("order_date")
    period_starts = {
        "day": order_date,
        "week": trunc(order_date, "week"),
        "month": trunc(order_date, "month"),
        "all": lit(None).cast("date"),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return (
        sketches.select(inline(array(*periods)), "orders", "buyers")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("orders").alias("total_orders"),
            hll_sketch_estimate(hll_union_agg("buyers", True)).alias(
                "approx_customers"
            ),
        )
    )


def estimate_value_percentiles(
    orders: DataFrame,
    customers: DataFrame,
    skew: SkewProfile,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of order value and lifetime value by customer region."""
    regions = customers.select("customer_id", "region")
    orders = materialize(
        orders.select("order_id", "customer_id", "order_date", "revenue")
    )
    order_values = skew.join(orders, regions, "customer_id", "inner").select(
        "region", from_cents(revenue_cents()).alias("value")
    )
    lifetime_values = customer_ltv(regions, orders).selectExpr(
        "region", "lifetime_value AS value"
    )
    estimates = percentile_approx(
        "value", [pct / 100 for pct in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        labelled_union(
            "metric", {"order_value": order_values, "lifetime_value": lifetime_values}
        )
        .filter(col("value").isNotNull())
        .groupBy("region", "metric")
        .agg(count("*").alias("n_values"), estimates.alias("approx_value"))
        .withColumn("pct", lit(list(percentiles)))
        .select(
            "region", "metric", "n_values", inline(arrays_zip("pct", "approx_value"))
        )
        .select("region", "metric", "pct", "n_values", "approx_value")
    )
