"""Audits of current orders: referential integrity, validity, revenue and price outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from salestrata.datasets import PRICE_BOUNDS, QUANTITY_BOUNDS, SOURCE_FILE
from salestrata.functions.money import from_cents, sum_or_zero
from salestrata.functions.orders import revenue_cents
from salestrata.operators.ranks import lower_medians
from salestrata.operators.skew import SkewProfile
from salestrata.quality.checks import (
    build_key_lookup,
    concat_matching_names,
    is_out_of_range,
)
from salestrata.sources.folders import materialize


def flag_missing_parents(
    orders: DataFrame, customers: DataFrame, products: DataFrame, skew: SkewProfile
) -> DataFrame:
    """Add ``customer_missing`` and ``product_missing``. Parent tables may have duplicate keys."""
    for entity, parent_df in (("customer", customers), ("product", products)):
        joined_df = skew.join(
            orders, build_key_lookup(parent_df, f"{entity}_id"), f"{entity}_id"
        )
        orders = joined_df.withColumn(f"{entity}_missing", col("known").isNull()).drop(
            "known"
        )
    return orders


def orphan_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame, skew: SkewProfile
) -> DataFrame:
    """Return the orders whose customer or product does not exist, with their source file."""
    flags = ("customer_missing", "product_missing")
    return (
        flag_missing_parents(orders, customers, products, skew)
        .filter(col("customer_missing") | col("product_missing"))
        .select("order_id", "customer_id", "product_id", SOURCE_FILE, *flags)
    )


def with_failure_reasons(
    orders: DataFrame, customers: DataFrame, products: DataFrame, skew: SkewProfile
) -> DataFrame:
    """Add ``reasons``: a comma-separated list of violated rules, empty for a valid order."""
    rules = {
        "customer": col("customer_missing"),
        "product": col("product_missing"),
        "quantity": col("quantity").isNull()
        | is_out_of_range("quantity", QUANTITY_BOUNDS),
        "price": col("unit_price").isNull()
        | is_out_of_range("unit_price", PRICE_BOUNDS),
        "time": col("order_ts").isNull(),
    }
    flagged_df = flag_missing_parents(orders, customers, products, skew)
    return flagged_df.select(
        *orders.columns, concat_matching_names(rules).alias("reasons")
    )


def reconcile_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Split daily revenue by known, unknown and null customer.

    Only revenue attributed to a known customer counts towards customer lifetime value.
    """
    cents = col("cents")
    is_attributed = col("known").isNotNull()
    is_null_customer = col("customer_id").isNull()
    revenue_exprs = {
        "total_revenue": cents,
        "attributed_revenue": when(is_attributed, cents),
        "unknown_customer_revenue": when(~is_attributed & ~is_null_customer, cents),
        "null_customer_revenue": when(is_null_customer, cents),
    }
    return (
        orders.groupBy("order_date", "customer_id")
        .agg(F.sum(revenue_cents()).alias("cents"), count("*").alias("orders"))
        .join(build_key_lookup(customers, "customer_id"), "customer_id", "left")
        .groupBy("order_date")
        .agg(
            *(
                from_cents(sum_or_zero(expr)).alias(name)
                for name, expr in revenue_exprs.items()
            ),
            sum_or_zero(when(~is_attributed, col("orders"))).alias(
                "unattributed_orders"
            ),
        )
    )


def find_price_outliers(orders: DataFrame, factor: float = 2) -> DataFrame:
    """Return the orders priced more than ``factor`` times above or below their product's median.

    Only finite, positive prices are considered; the range checks cover the rest.
    """
    price = col("unit_price")
    median = col("median_price")
    is_valid = col("product_id").isNotNull() & (price > 0) & (price < float("inf"))
    valid_orders = materialize(
        orders.filter(is_valid).select("order_id", "product_id", "unit_price")
    )
    median_prices = lower_medians(
        valid_orders, "product_id", "unit_price"
    ).withColumnsRenamed({"median": "median_price", "n": "product_orders"})
    return (
        SkewProfile.measure(valid_orders, ["product_id"], spread_by="order_id")
        .join(valid_orders, median_prices, "product_id", "inner")
        .filter((price > median * factor) | (price < median / factor))
        .select(*valid_orders.columns, "median_price", "product_orders")
    )
