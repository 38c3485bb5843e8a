"""Test the models against brute-force references, on a holdout month and on degenerate input."""

import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, datediff, lit, year

from salestrata.datasets import ORDERS, PRODUCTS
from salestrata.models import forecast, propensity, recommendations
from salestrata.queries import predictions
from salestrata.queries.common import read_current_values, history, order_skew
from salestrata.queries.common_sql import LAYER_CTES
from tests.awkward import write_extract
from tests.comparing import assert_same_rows, run_sql
from tests.plans import executed_plans

FIRST_SALES_DAY = date(2026, 1, 1)
HOLD_OUT_START = date(2026, 5, 31)
TRAIN_FILTER = "order_date < '2026-05-31'"
HOLDOUT_FILTER = "order_date BETWEEN '2026-05-31' AND '2026-06-29'"


def query_layers(extract_dir, query):
    return run_sql(extract_dir, f"{LAYER_CTES} {query}")[1]


def area_under_roc(scores, labels):
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_centroids(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def min_clustering_cost(points, num_restarts=30):
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(40):
            centroids = compute_centroids(
                points, squared_distances(points, centroids).argmin(axis=1)
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def test_forecast_equals_least_squares(spark, extract):
    series = defaultdict(lambda: np.zeros(180))
    sales = query_layers(
        extract, "SELECT product_id, order_date, amount FROM current_orders"
    )
    for product, day, amount in sales:
        if product is not None and day and 0 <= (day - FIRST_SALES_DAY).days < 180:
            series[product][(day - FIRST_SALES_DAY).days] += float(amount or 0)
    design = np.column_stack([np.arange(194), np.eye(7)[np.arange(194) % 7]])
    fitted = {
        p: design @ np.linalg.lstsq(design[:180], y)[0] for p, y in series.items()
    }

    rows = predictions.revenue_forecast(spark, extract).collect()

    horizon = [date(2026, 6, 30) + timedelta(days=n) for n in range(14)]
    assert_same_rows(
        [row[:2] for row in rows], [(p, day) for p in series for day in horizon]
    )
    for product, day, revenue, rmse in rows:
        residuals = series[product] - fitted[product][:180]
        expected = fitted[product][(day - FIRST_SALES_DAY).days], np.sqrt(
            np.mean(residuals**2)
        )
        assert (revenue, rmse) == pytest.approx(expected, abs=1e-7, rel=1e-11)


def test_forecast_requires_more_than_one_week_of_history(spark, small_extract):
    orders = read_current_values(spark, small_extract, ORDERS)
    with pytest.raises(ValueError):
        forecast.forecast_revenue(orders, date(2026, 1, 1), date(2026, 1, 7))


def test_customer_segments_are_near_optimal(spark, extract):
    result = predictions.customer_segments(spark, extract)

    expected_sql = """
        SELECT customer_id, count(*), coalesce(sum(amount), 0)::DOUBLE,
               greatest(0, least(180, DATE '2026-06-30' - max(order_date)))
        FROM current_orders WHERE customer_id IS NOT NULL GROUP BY 1
    """
    assert_same_rows(result.drop("segment"), query_layers(extract, expected_sql))
    pdf = result.toPandas()
    if pdf.empty:
        return
    log_ltv = np.log1p(pdf.lifetime_value.clip(lower=0))
    points = np.column_stack([np.log1p(pdf.total_orders), log_ltv, pdf.recency_days])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    distances = squared_distances(points, compute_centroids(points, pdf.segment))
    assert set(pdf.segment) == {0, 1, 2, 3}
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.98
    assert distances[pdf.index, pdf.segment].sum() <= 1.1 * min_clustering_cost(points)


def test_scored_customers_and_labels_match_reference_sql(spark, extract):
    repeat_df = predictions.repeat_purchase_model(spark, extract)
    value_df = predictions.future_value_model(spark, extract)

    expected_sql = f"""
        SELECT customer_id, count(*) FILTER ({TRAIN_FILTER}) AS orders, max(order_date) FILTER ({TRAIN_FILTER}),
               bool_or({HOLDOUT_FILTER}), coalesce(sum(amount) FILTER ({TRAIN_FILTER}), 0)::DOUBLE,
               coalesce(sum(amount) FILTER ({HOLDOUT_FILTER}), 0)::DOUBLE
        FROM current_orders WHERE customer_id IS NOT NULL GROUP BY 1 HAVING orders > 0
    """
    joined = repeat_df.join(value_df, "customer_id", "full")
    assert_same_rows(
        joined.drop("probability", "predicted_revenue"),
        query_layers(extract, expected_sql),
    )
    for row in joined.collect():
        assert 0 <= row.probability <= 1
        assert 0 <= row.predicted_revenue < math.inf


@pytest.mark.parametrize("size", ["small_extract", "medium_extract"])
def test_repeat_purchase_beats_order_count_and_constant_baselines(spark, request, size):
    pdf = predictions.repeat_purchase_model(
        spark, request.getfixturevalue(size)
    ).toPandas()

    baseline = area_under_roc(pdf.past_orders, pdf.bought_again)
    assert area_under_roc(pdf.probability, pdf.bought_again) > baseline + 0.05
    assert (
        (pdf.probability - pdf.bought_again) ** 2
    ).mean() < 0.7 * pdf.bought_again.var()


@pytest.mark.parametrize("size", ["small_extract", "medium_extract"])
def test_future_value_beats_past_revenue_baseline(spark, request, size):
    pdf = predictions.future_value_model(
        spark, request.getfixturevalue(size)
    ).toPandas()

    rank_corr = pdf.rank().corr().actual_revenue
    assert rank_corr.predicted_revenue > rank_corr.past_revenue + 0.1
    buyers = pdf[pdf.actual_revenue > 0]
    assert 0.5 < (buyers.predicted_revenue / buyers.actual_revenue).median() < 2


@pytest.mark.parametrize("days", [30, 10])
def test_propensity_models_beat_baselines_with_short_history(
    spark, medium_extract, days
):
    orders = read_current_values(spark, medium_extract, ORDERS)
    is_date_outlier = year("order_date") < 2001
    recent = orders.where(
        (datediff(lit(HOLD_OUT_START), "order_date") <= days) | is_date_outlier
    )

    pdf = propensity.predict_repeat_purchase(recent, HOLD_OUT_START).toPandas()
    baseline = area_under_roc(pdf.past_orders, pdf.bought_again)
    assert area_under_roc(pdf.probability, pdf.bought_again) > baseline
    assert ((pdf.probability - pdf.bought_again) ** 2).mean() < pdf.bought_again.var(
        ddof=0
    )

    pdf = propensity.predict_future_value(recent, HOLD_OUT_START).toPandas()
    rank_corr = pdf.rank().corr().actual_revenue
    buyers = pdf[pdf.actual_revenue > 0]
    assert rank_corr.predicted_revenue > rank_corr.past_revenue
    assert 0.3 < (buyers.predicted_revenue / buyers.actual_revenue).median() < 3


def test_holdout_orders_do_not_leak_into_predictions(spark, small_extract):
    orders = read_current_values(spark, small_extract, ORDERS)
    products = history(spark, small_extract, PRODUCTS)
    skew = order_skew(spark, small_extract, "product_id")

    def collect_predictions(input_orders):
        results = (
            propensity.predict_repeat_purchase(input_orders, HOLD_OUT_START).select(
                "customer_id", "probability"
            ),
            propensity.predict_future_value(input_orders, HOLD_OUT_START).drop(
                "actual_revenue"
            ),
            recommendations.build_product_recommendations(
                input_orders, products, skew, HOLD_OUT_START
            ),
        )
        return [
            value
            for result in results
            for row in sorted(result.collect())
            for value in row
        ]

    train_orders = orders.where(col("order_date") < HOLD_OUT_START)
    assert collect_predictions(train_orders) == pytest.approx(
        collect_predictions(orders), rel=1e-9
    )


def get_purchased_products(extract_dir):
    purchases = defaultdict(set)
    query = f"""
        SELECT customer_id, product_id FROM current_orders JOIN current_products USING (product_id)
        WHERE {TRAIN_FILTER} AND customer_id IS NOT NULL
    """
    for customer, product in query_layers(extract_dir, query):
        purchases[customer].add(product)
    return purchases


def test_recommends_top_k_unpurchased_products_for_every_buyer(spark, extract):
    purchases = get_purchased_products(extract)
    recs_by_customer = defaultdict(list)
    sold_products = set().union(*purchases.values())

    for row in sorted(predictions.product_recommendations(spark, extract).collect()):
        recs_by_customer[row.customer_id].append(row)

    assert recs_by_customer.keys() <= purchases.keys()
    for customer, products in purchases.items():
        rows, expected_count = recs_by_customer[customer], min(
            10, len(sold_products - products)
        )
        scores = [row.score for row in rows]
        assert [row.rec_rank for row in rows] == list(range(1, expected_count + 1))
        assert (
            len({row.product_id for row in rows} & (sold_products - products))
            == expected_count
        )
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )


def test_recommendations_beat_popularity_baseline(spark, medium_extract):
    purchases = get_purchased_products(medium_extract)
    holdout_sql = (
        f"SELECT customer_id, product_id FROM current_orders WHERE {HOLDOUT_FILTER}"
    )
    holdout_purchases = set(query_layers(medium_extract, holdout_sql))
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, product)
        for customer, products in purchases.items()
        for product in [p for p in popular if p not in products][:10]
    }

    rows = predictions.product_recommendations(spark, medium_extract).collect()

    recommended = {(row.customer_id, row.product_id) for row in rows}
    assert len(recommended & holdout_purchases) > 1.2 * len(
        baseline & holdout_purchases
    )


@pytest.fixture
def bought(spark):
    pairs = {(c, (7 * c + n * n) % 53) for c in range(60) for n in range(c % 25 + 1)}
    return spark.createDataFrame(sorted(pairs), "customer_id long, product_id long")


def test_small_catalogue_avoids_salted_shuffle_of_purchases(spark, configure, bought):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    with executed_plans(spark) as plans:
        assert (
            len(
                recommendations.recommend(
                    *recommendations.train(bought, 4, 1)
                ).collect()
            )
            == 600
        )
    assert plans and not any(
        re.search(r"hashpartitioning\(.*_salt", plan) for plan in plans
    )


def test_large_catalogue_and_basket_fallbacks_give_same_recommendations(
    bought, monkeypatch
):
    expected = recommendations.recommend(*recommendations.train(bought, 4, 2)).collect()
    monkeypatch.setattr(recommendations, "_MAX_BROADCAST_CELLS", 0)
    monkeypatch.setattr(recommendations, "_SHORTLIST", 20)
    assert_same_rows(
        recommendations.recommend(*recommendations.train(bought, 4, 2)), expected
    )


@pytest.mark.parametrize("customers", [1, 7])
def test_models_handle_identical_customers(spark, tmp_path, customers):
    def make_order(order_id, customer_id, month):
        return (
            order_id,
            customer_id,
            1,
            1,
            10.1,
            datetime(2026, month, 5),
            datetime(2026, 6, 1),
            "f",
        )

    orders = [make_order(c, c, 3) for c in range(customers)]
    extract_dir = write_extract(tmp_path, order_loads=orders)
    assert {
        row.segment
        for row in predictions.customer_segments(spark, extract_dir).collect()
    } == {0}

    extract_dir = write_extract(
        tmp_path, order_loads=orders + [make_order(100 + c, c, 5) for c in (1, 2)]
    )
    for job in (predictions.repeat_purchase_model, predictions.future_value_model):
        assert all(0 <= row[-1] < math.inf for row in job(spark, extract_dir).collect())
