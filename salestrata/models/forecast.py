"""Forecast daily revenue per product with a linear trend and weekday seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    try_element_at,
    when,
)

from salestrata.functions.money import from_cents, sum_or_zero
from salestrata.functions.orders import revenue_cents

_DAYS_PER_WEEK = 7


def forecast_revenue(
    orders: DataFrame, start_date: date, end_date: date, horizon: int = 14
) -> DataFrame:
    """Fit ``revenue = slope * day + level[weekday]`` per product and forecast ``horizon`` days.

    The fit is ordinary least squares over all days from ``start_date`` to ``end_date`` inclusive,
    counting days without sales as 0. It has a closed form: the slope comes from regressing revenue
    on the day index after centring both by weekday. All products are therefore fitted at once with
    window functions over one row per product and day. ``rmse`` is computed from the in-sample
    residuals.
    """
    training_days = (end_date - start_date).days + 1
    if training_days <= _DAYS_PER_WEEK:
        raise ValueError("a trend cannot be told from weekday levels in a week or less")

    def mask_future(value: Column) -> Column:
        return when(col("day") < training_days, value)

    daily_revenue = (
        orders.filter(
            col("product_id").isNotNull()
            & col("order_date").between(start_date, end_date)
        )
        .groupBy("product_id", datediff("order_date", lit(start_date)).alias("day"))
        .agg(from_cents(sum_or_zero(revenue_cents())).alias("revenue"))
        .groupBy("product_id")
        .agg(map_from_entries(collect_list(struct("day", "revenue"))).alias("sales"))
        .withColumn("day", explode(sequence(lit(0), lit(training_days + horizon - 1))))
        .withColumn(
            "revenue", mask_future(coalesce(try_element_at("sales", "day"), lit(0.0)))
        )
        .drop("sales")
    )
    product_window = Window.partitionBy("product_id")
    weekday_window = Window.partitionBy("product_id", col("day") % _DAYS_PER_WEEK)
    offset = col("offset")
    level = col("level")
    revenue = col("revenue")
    slope = F.sum(offset * (revenue - level)).over(product_window) / F.sum(
        mask_future(offset**2)
    ).over(product_window)
    return (
        daily_revenue.withColumns(
            {
                "level": avg(revenue).over(weekday_window),
                "offset": col("day")
                - avg(mask_future(col("day"))).over(weekday_window),
            }
        )
        .withColumn("fitted", level + slope * offset)
        .withColumn(
            "rmse", sqrt(avg((revenue - col("fitted")) ** 2).over(product_window))
        )
        .filter(col("day") >= training_days)
        .select(
            "product_id",
            date_add(lit(start_date), "day").alias("forecast_date"),
            col("fitted").alias("forecast_revenue"),
            "rmse",
        )
    )
