"""Derived order columns shared by all jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, trunc

from salestrata.functions.money import to_cents


def order_date() -> Column:
    return col("order_ts").cast("date")


def order_month() -> Column:
    return trunc(order_date(), "month")


def order_revenue() -> Column:
    """Return the unrounded revenue, or null if the quantity or unit price is null."""
    return col("quantity") * col("unit_price")


def revenue_cents() -> Column:
    """Return a Silver order's ``revenue`` in whole cents, or null if it is not finite."""
    return to_cents(col("revenue"))
