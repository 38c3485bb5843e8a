"""Customer analytics: spend, activity, cohorts and linked accounts."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    translate,
    trim,
    trunc,
    when,
)

from salestrata.functions.clock import calendar_months_between
from salestrata.functions.money import from_cents, sum_or_zero
from salestrata.functions.orders import order_month
from salestrata.functions.tiers import value_tier
from salestrata.operators.components import connected_components
from salestrata.operators.skew import SkewProfile
from salestrata.plans.gold import customer_totals, sales_per_customer
from salestrata.plans.marts import moving_average
from salestrata.sources.folders import materialize


def customer_moving_average(orders: DataFrame) -> DataFrame:
    """Compute revenue, its moving average, cumulative value and tier per customer and day.

    Orders are pre-aggregated by day, so window partition size is bounded by the number of dates.
    """
    daily_sales = sales_per_customer(
        orders.dropna(subset=["customer_id", "order_date"]), "order_date"
    )
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    cumulative_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_sales.select(
        "customer_id",
        col("order_date").alias("sales_date"),
        from_cents(col("cents")).alias("total_revenue"),
        moving_average(col("cents"), customer_window).alias("revenue_7d_moving_avg"),
        from_cents(coalesce(F.sum("cents").over(cumulative_window), lit(0))).alias(
            "value_to_date"
        ),
    ).withColumn("ltv_tier", value_tier(col("value_to_date")))


def rolling_unique_customers(
    orders: DataFrame, window_sizes: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute exact distinct buyer counts per sales date over trailing windows, sized in days.

    To avoid double counting, each purchase date represents a buyer only until their next one.
    Purchases are pre-aggregated by date and gap before being exploded over the following days, so
    the exploded row count depends on the number of dates and not on order volume.
    """
    max_window_size = max(window_sizes)
    next_order_date = lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    days_ago = col("days_ago")
    buyer_counts = (
        sum_or_zero(when(days_ago < window_size, col("buyers"))).alias(
            f"customers_{window_size}d"
        )
        for window_size in window_sizes
    )
    return (
        orders.filter(col("order_date").isNotNull())
        .select("customer_id", "order_date")
        .distinct()
        .withColumn(
            "gap", least(datediff(next_order_date, "order_date"), lit(max_window_size))
        )
        .groupBy("order_date", "gap")
        .agg(count("customer_id").alias("buyers"))
        .withColumn("days_ago", explode(sequence(lit(0), col("gap") - 1)))
        .groupBy(date_add("order_date", days_ago).alias("sales_date"))
        .agg(bool_or(days_ago == 0).alias("has_orders"), *buyer_counts)
        .filter("has_orders")
        .drop("has_orders")
    )


def signup_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute retention and cumulative value by signup month and months since signup."""
    cohort_members = customers.select(
        "customer_id", trunc("signup_date", "month").alias("cohort_month")
    ).dropna()
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    activity = (
        sales_per_customer(
            orders.withColumn("order_month", order_month()), "order_month"
        )
        .join(cohort_members, "customer_id")
        .withColumn(
            "month_offset",
            calendar_months_between(col("cohort_month"), col("order_month")),
        )
        .filter(col("month_offset") >= 0)
        .groupBy("cohort_month", "month_offset")
        .agg(count("*").alias("active_customers"), sum_or_zero("cents").alias("cents"))
    )
    cumulative_cents = F.sum("cents").over(
        Window.partitionBy("cohort_month").orderBy("month_offset")
    )
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_customers",
        (col("active_customers") / col("cohort_size")).alias("retention"),
        from_cents(col("cents")).alias("revenue"),
        (from_cents(cumulative_cents) / col("cohort_size")).alias("value_per_customer"),
    )


def _build_email_edges(customer_history: DataFrame) -> DataFrame:
    """Link each account to the lowest id with the same email. Star edges avoid an all-pairs join."""
    normalized_email = translate(
        trim("email"), string.ascii_uppercase, string.ascii_lowercase
    )
    customer_emails = customer_history.select(
        "customer_id", normalized_email.alias("address")
    ).filter(col("customer_id").isNotNull() & col("address").contains("@"))
    shared_emails = (
        customer_emails.groupBy("address")
        .agg(
            F.min("customer_id").alias("first_id"),
            F.max("customer_id").alias("last_id"),
        )
        .filter("first_id < last_id")
    )
    skew = SkewProfile.measure(customer_emails, ["address"], spread_by="customer_id")
    return skew.join(
        customer_emails.distinct(), shared_emails, "address", "inner"
    ).select("customer_id", "first_id")


def find_linked_accounts(customer_history: DataFrame, orders: DataFrame) -> DataFrame:
    """Group accounts into connected components by shared current or historical email addresses.

    ``group_id`` is the lowest customer id. Each row includes its group's size and lifetime value.
    """
    components = connected_components(_build_email_edges(customer_history)).toDF(
        "customer_id", "group_id"
    )
    accounts = materialize(
        customer_history.select("customer_id")
        .dropna()
        .distinct()
        .join(components, "customer_id", "left")
        .join(customer_totals(orders), "customer_id", "left")
        .select(
            "customer_id",
            coalesce("group_id", "customer_id").alias("group_id"),
            "cents",
        )
    )
    group_totals = accounts.groupBy("group_id").agg(
        count("*").alias("group_size"),
        from_cents(sum_or_zero("cents")).alias("group_value"),
    )
    skew = SkewProfile.measure(accounts, ["group_id"], spread_by="customer_id")
    return skew.join(accounts, group_totals, "group_id", "inner").select(
        "customer_id", *group_totals.columns
    )
