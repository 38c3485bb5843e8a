"""Sales and customer reports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from salestrata.analytics import customers, estimates, periods, sales
from salestrata.datasets import CUSTOMERS, DATASETS, ORDERS, PRODUCTS
from salestrata.operators.frames import labelled_union
from salestrata.plans.gold import daily_sales
from salestrata.queries.common import (
    read_current_values,
    history,
    last_load_date,
    order_skew,
)
from salestrata.sources.warehouse import Warehouse

FIRST_QUARTER_END = date(2026, 3, 31)


def sales_by_region_at_order_time(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly sales by each customer's region as of the order time."""
    orders = read_current_values(spark, folder, ORDERS)
    skew = order_skew(spark, folder, "customer_id")
    return sales.sales_by_region_at_order_time(
        orders, history(spark, folder, CUSTOMERS), skew
    )


def sales_by_region_category(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by customer region and product category, with all subtotals."""
    snapshots = (read_current_values(spark, folder, dataset) for dataset in DATASETS)
    return sales.sales_by_region_category(
        *snapshots, order_skew(spark, folder, "product_id")
    )


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by revenue for each category and month."""
    return sales.top_products(
        *(read_current_values(spark, folder, d) for d in (ORDERS, PRODUCTS))
    )


def discounts_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly revenue per category with list-price revenue as of the order time."""
    orders = read_current_values(spark, folder, ORDERS)
    skew = order_skew(spark, folder, "product_id")
    return sales.discounts_by_category(orders, history(spark, folder, PRODUCTS), skew)


def calendar_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily sales with a 7-day moving average and week-over-week change."""
    return sales.calendar_daily_sales(
        daily_sales(read_current_values(spark, folder, ORDERS))
    )


def period_to_date_sales(
    spark: SparkSession, folder: str, report_date: date = FIRST_QUARTER_END
) -> DataFrame:
    """Return day, week, month, quarter and year-to-date sales for the given and latest dates."""
    orders = read_current_values(spark, folder, ORDERS)
    load_date = last_load_date(spark, folder, ORDERS)
    dates = {"given": report_date} | (
        {"latest": load_date - timedelta(days=1)} if load_date else {}
    )
    reports = {
        source: periods.period_to_date_sales(orders, day)
        for source, day in dates.items()
    }
    report = labelled_union("date_source", reports)
    return report if load_date else report.limit(0)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five co-purchased products for each product, ranked by shared customers."""
    return sales.products_bought_together(read_current_values(spark, folder, ORDERS))


def customer_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's daily revenue with its moving average, running total and LTV tier."""
    return customers.customer_moving_average(read_current_values(spark, folder, ORDERS))


def rolling_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct customers over rolling 1-, 7- and 30-day windows for each sales date."""
    return customers.rolling_unique_customers(
        read_current_values(spark, folder, ORDERS)
    )


def signup_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention and cumulative revenue per customer for each monthly signup cohort."""
    orders, accounts = (
        read_current_values(spark, folder, d) for d in (ORDERS, CUSTOMERS)
    )
    return customers.signup_cohorts(orders, accounts)


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts linked by shared email addresses, with each group's size and total LTV."""
    orders = read_current_values(spark, folder, ORDERS)
    return customers.find_linked_accounts(history(spark, folder, CUSTOMERS), orders)


def approx_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyers per day, week, month and overall from stored daily sketches."""
    table = Warehouse.scratch(spark).gold("daily_buyer_sketches")
    table.replace(
        estimates.daily_buyer_sketches(read_current_values(spark, folder, ORDERS))
    )
    return estimates.estimate_buyers_per_period(table.read())


def approx_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of order value and lifetime value in each region."""
    orders, accounts = (
        read_current_values(spark, folder, d) for d in (ORDERS, CUSTOMERS)
    )
    return estimates.estimate_value_percentiles(
        orders, accounts, order_skew(spark, folder, "customer_id")
    )
