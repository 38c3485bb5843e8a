"""Sales by day, region, category and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    explode_outer,
    grouping,
    lag,
    lit,
    sequence,
    when,
    zeroifnull,
)

from salestrata.datasets import CUSTOMERS, INGESTED_AT, PRODUCTS
from salestrata.functions.money import from_cents, to_cents
from salestrata.functions.orders import order_month, revenue_cents
from salestrata.operators.cooccurrence import top_cooccurring_items
from salestrata.operators.skew import SkewProfile
from salestrata.operators.versions import deduplicate_per_load, top_per_group
from salestrata.plans.gold import sales_figures, sales_per_customer
from salestrata.plans.marts import moving_average
from salestrata.sources.folders import materialize


def sales_by_region_at_order_time(
    orders: DataFrame, customer_history: DataFrame, skew: SkewProfile
) -> DataFrame:
    """Aggregate monthly sales by the customer's region on record as of the order time."""
    region_history = deduplicate_per_load(customer_history, CUSTOMERS.key).select(
        CUSTOMERS.key, INGESTED_AT, "region"
    )
    dated_orders = orders.filter(col("order_ts").isNotNull())
    return (
        skew.join_as_of(
            dated_orders,
            region_history,
            CUSTOMERS.key,
            at="order_ts",
            valid_from=INGESTED_AT,
        )
        .groupBy(order_month().alias("order_month"), "region")
        .agg(
            count("*").alias("total_orders"),
            from_cents(F.sum(revenue_cents())).alias("total_revenue"),
        )
    )


def sales_by_region_category(
    orders: DataFrame, customers: DataFrame, products: DataFrame, skew: SkewProfile
) -> DataFrame:
    """Aggregate sales by region and category, by each alone and overall, labelled by ``grain``.

    Sales are pre-aggregated per customer to one row per category and one for all categories.
    Counting those rows gives distinct customers at every grain without expanding orders fourfold.
    """
    orders_with_category = skew.join(
        orders, products.select("product_id", "category"), "product_id"
    )
    group_cols = ["by_category", "category", "region"]
    by_region = grouping("region") == 0
    by_category = col("by_category")
    customer_sales = (
        sales_per_customer(orders_with_category, "category")
        .join(customers.select("customer_id", "region"), "customer_id", "left")
        .withColumn("by_category", explode(lit([True, False])))
        .withColumn("category", when(by_category, col("category")))
        .groupBy("customer_id", *group_cols)
        .agg(*(F.sum(metric).alias(metric) for metric in ("orders", "priced", "cents")))
    )
    grain = (
        when(by_region & by_category, "region_category")
        .when(by_region, "region")
        .when(by_category, "category")
        .otherwise("total")
    )
    report = customer_sales.groupingSets(
        [group_cols, group_cols[:-1]], *group_cols
    ).agg(grain.alias("grain"), *sales_figures())
    return report.select(
        "grain", "region", "category", *report.drop("grain", *group_cols).columns
    )


def sales_by(orders: DataFrame, group_col: str) -> DataFrame:
    """Aggregate orders, revenue, distinct customers and first and last order date by a column."""
    return orders.groupBy(group_col).agg(
        count("*").alias("total_orders"),
        from_cents(F.sum(revenue_cents())).alias("total_revenue"),
        count_distinct("customer_id").alias("unique_customers"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def top_products(orders: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top products by revenue per month and category, breaking ties by lowest id."""
    monthly_sales = (
        orders.withColumns({"order_month": order_month(), "cents": revenue_cents()})
        .dropna(subset=["order_month", "cents"])
        .groupBy("order_month", "product_id")
        .agg(
            F.sum("cents").alias("cents"),
            F.sum("quantity").alias("units"),
            count_distinct("customer_id").alias("unique_customers"),
        )
        .join(products, "product_id")
    )
    sort_order = [desc("cents"), asc("product_id")]
    ranked = top_per_group(
        monthly_sales, ["order_month", "category"], sort_order, top_n, "sales_rank"
    )
    return ranked.select(
        "order_month",
        "category",
        "sales_rank",
        "product_id",
        "product_name",
        from_cents(col("cents")).alias("total_revenue"),
        "units",
        "unique_customers",
    )


def discounts_by_category(
    orders: DataFrame, product_history: DataFrame, skew: SkewProfile
) -> DataFrame:
    """Compare actual revenue with revenue at list price, by month and category.

    Category and list price are joined as of the order time. An order is included only if its
    quantity and both prices are positive and finite.
    """
    price_history = deduplicate_per_load(product_history, PRODUCTS.key).select(
        PRODUCTS.key, INGESTED_AT, "category", "base_price"
    )
    paid_cents = F.sum("paid")
    list_cents = F.sum("listed")
    return (
        skew.join_as_of(
            orders, price_history, PRODUCTS.key, at="order_ts", valid_from=INGESTED_AT
        )
        .withColumn("paid", revenue_cents())
        .withColumn("listed", to_cents(col("quantity") * col("base_price")))
        .filter("quantity > 0 AND paid > 0 AND listed > 0")
        .groupBy(order_month().alias("order_month"), "category")
        .agg(
            count("*").alias("total_orders"),
            count_if(col("paid") < col("listed")).alias("discounted_orders"),
            from_cents(list_cents).alias("list_revenue"),
            from_cents(paid_cents).alias("total_revenue"),
            ((list_cents - paid_cents).cast("double") / list_cents).alias(
                "discount_rate"
            ),
        )
    )


def calendar_daily_sales(daily_sales: DataFrame, max_gap_days: int = 31) -> DataFrame:
    """Fill date gaps in Gold daily sales and add a 7-day average and week-over-week change.

    Days without sales are zero-filled here, whereas the daily fact table omits them. The average
    therefore covers seven calendar days (fewer at the start of a period), and each day is compared
    with the same weekday of the previous week, if present. A gap longer than ``max_gap_days`` is
    not filled but starts a new period, which isolates outlier dates caused by a bad clock. Undated
    orders are reported under a null date.
    """
    order_date = col("order_date")
    date_window = Window.orderBy("order_date")
    is_same_period = (
        datediff(order_date, lag(order_date).over(date_window)) <= max_gap_days + 1
    )
    fill_start = when(is_same_period, date_add(lag(order_date).over(date_window), 1))
    period_window = Window.partitionBy("period").orderBy("sales_date")

    def zero_fill(metric):
        return zeroifnull(when(col("sales_date").eqNullSafe(order_date), metric))

    cents = col("cents")
    return (
        daily_sales.withColumn("since", fill_start)
        .withColumn("period", count_if(col("since").isNull()).over(date_window))
        .withColumn(
            "sales_date",
            explode_outer(sequence(coalesce("since", order_date), order_date)),
        )
        .withColumn("cents", zero_fill(to_cents(col("total_revenue"))))
        .select(
            "sales_date",
            zero_fill(col("total_orders")).alias("total_orders"),
            from_cents(cents).alias("total_revenue"),
            moving_average(cents, period_window).alias("revenue_7d_avg"),
            from_cents(cents - lag(cents, 7).over(period_window)).alias(
                "change_on_week"
            ),
        )
    )


def get_distinct_purchases(orders: DataFrame) -> DataFrame:
    """Return the distinct non-null ``(customer_id, product_id)`` pairs."""
    return orders.select("customer_id", "product_id").dropna().distinct()


def count_buyers_per_product(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("product_id").agg(count("*").alias("buyers"))


def rank_co_purchased_products(purchases: DataFrame, top_n: int) -> DataFrame:
    """Return each product's top co-purchased products, ranked by number of shared buyers.

    ``purchases`` should be the materialized output of ``get_distinct_purchases``.
    """
    return (
        top_cooccurring_items(purchases.select("customer_id", "product_id"), top_n)
        .withColumnRenamed("item", "product_id")
        .join(count_buyers_per_product(purchases), "product_id")
        .select(
            "product_id",
            col("rank").alias("pair_rank"),
            col("partner").alias("other_product_id"),
            col("shared").alias("shared_customers"),
            (col("shared") / col("buyers")).alias("confidence"),
        )
    )


def products_bought_together(orders: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each product's top co-purchased products, using exact counts over all customers."""
    return rank_co_purchased_products(
        materialize(get_distinct_purchases(orders)), top_n
    )
