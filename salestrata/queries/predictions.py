"""Segments, forecasts and recommendations."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from salestrata.datasets import ORDERS, PRODUCTS
from salestrata.models import forecast, propensity, recommendations, segments
from salestrata.queries.common import (
    LAST_LOAD,
    read_current_values,
    history,
    order_skew,
)

FORECAST_HISTORY_DAYS = 180


def hold_out_start(now: datetime = LAST_LOAD) -> date:
    """Return the start of the 30-day holdout period reserved for model evaluation."""
    return now.date() - timedelta(days=propensity.HORIZON_DAYS)


def customer_segments(
    spark: SparkSession, folder: str, now: datetime = LAST_LOAD
) -> DataFrame:
    """Cluster customers into four segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(
        read_current_values(spark, folder, ORDERS), now.date()
    )


def revenue_forecast(
    spark: SparkSession, folder: str, now: datetime = LAST_LOAD
) -> DataFrame:
    """Forecast the next two weeks of revenue per product from trend and weekly seasonality."""
    start, end = (
        now.date() - timedelta(days=offset) for offset in (FORECAST_HISTORY_DAYS, 1)
    )
    return forecast.forecast_revenue(
        read_current_values(spark, folder, ORDERS), start, end
    )


def repeat_purchase_model(
    spark: SparkSession, folder: str, now: datetime = LAST_LOAD
) -> DataFrame:
    """Return each customer's purchase probability and actual outcome for the holdout period."""
    return propensity.predict_repeat_purchase(
        read_current_values(spark, folder, ORDERS), hold_out_start(now)
    )


def future_value_model(
    spark: SparkSession, folder: str, now: datetime = LAST_LOAD
) -> DataFrame:
    """Return each customer's predicted and actual revenue for the holdout period."""
    return propensity.predict_future_value(
        read_current_values(spark, folder, ORDERS), hold_out_start(now)
    )


def product_recommendations(
    spark: SparkSession, folder: str, now: datetime = LAST_LOAD
) -> DataFrame:
    """Recommend ten products per customer, excluding any they bought before the holdout period."""
    orders = read_current_values(spark, folder, ORDERS)
    products = history(spark, folder, PRODUCTS)
    skew = order_skew(spark, folder, "product_id")
    return recommendations.build_product_recommendations(
        orders, products, skew, hold_out_start(now)
    )
