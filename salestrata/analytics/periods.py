"""Day, week, month, quarter and year-to-date sales, compared with the previous period."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from salestrata.functions.money import from_cents, sum_or_zero
from salestrata.operators.frames import create_literal_df, union_all
from salestrata.plans.gold import sales_per_customer

PERIOD_STARTS: dict[str, Callable[[date], date]] = {
    "day": lambda day: day,
    "week": lambda day: day - timedelta(days=day.weekday()),
    "month": lambda day: day.replace(day=1),
    "quarter": lambda day: day.replace(month=(day.month - 1) // 3 * 3 + 1, day=1),
    "year": lambda day: day.replace(month=1, day=1),
}


def _get_period_ranges(report_date: date) -> list[tuple[str, bool, date, date]]:
    """Return ``(period, is_current, start, end)`` for each period to date and its previous period.

    The previous range covers the same number of days, capped at the end of that period.
    """
    ranges = []
    for period, get_start in PERIOD_STARTS.items():
        start = get_start(report_date)
        previous_end = start - timedelta(days=1)
        previous_range = get_start(previous_end), min(
            get_start(previous_end) + (report_date - start), previous_end
        )
        ranges += [(period, True, start, report_date), (period, False, *previous_range)]
    return ranges


def period_to_date_sales(orders: DataFrame, report_date: date) -> DataFrame:
    """Compare period-to-date orders, revenue and distinct customers with the previous period.

    Returns one row per period, with zeros for periods without sales.
    """
    order_date = col("order_date")
    in_current_period = col("current")
    labels = (
        when(order_date.between(start, end), struct(lit(period), lit(is_current)))
        for period, is_current, start, end in _get_period_ranges(report_date)
    )
    labels = array_compact(array(*labels)).cast(
        "array<struct<period string, current boolean>>"
    )
    customer_sales = sales_per_customer(
        orders.select("*", inline(labels)), "period", "current"
    )
    periods = create_literal_df(
        orders.sparkSession, zip(PERIOD_STARTS), "period string"
    )
    start_dates = (
        when(col("period") == period, get_start(report_date))
        for period, get_start in PERIOD_STARTS.items()
    )

    def build_metrics(condition: Column, *aliases: str) -> list[Column]:
        metrics = (
            sum_or_zero(when(condition, col("orders"))),
            from_cents(sum_or_zero(when(condition, col("cents")))),
            count(when(condition, col("customer_id"))),
        )
        return [metric.alias(alias) for metric, alias in zip(metrics, aliases)]

    return (
        union_all([customer_sales, periods])
        .groupBy("period")
        .agg(
            lit(report_date).alias("report_date"),
            coalesce(*start_dates).alias("period_start"),
            *build_metrics(
                in_current_period, "total_orders", "total_revenue", "unique_customers"
            ),
            *build_metrics(
                ~in_current_period,
                "previous_orders",
                "previous_revenue",
                "previous_customers",
            ),
        )
    )
