"""Predict each customer's repeat-purchase probability and future revenue.

Both models are trained on features as of one horizon before the cutoff, with labels taken from the
period between that date and the cutoff. If the history is too short for that, it is split in half
and the predictions are scaled up to the horizon. Orders on or after the cutoff are used only to
report actual outcomes, against which the predictions can be evaluated.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    create_map,
    datediff,
    exp,
    explode,
    least,
    lit,
    log,
    log1p,
    median,
    try_divide,
    when,
)

from salestrata.functions.money import from_cents, sum_or_zero
from salestrata.functions.orders import revenue_cents
from salestrata.operators.frames import cached
from salestrata.sources.folders import materialize, materialized

HORIZON_DAYS = 30
# Cap on tenure and recency, so that an incorrect point-of-sale clock cannot inflate them.
_LOOKBACK_DAYS = 180
_DECAY_DAYS = 45
# Smoothing priors for every customer, so that a single order does not dominate their profile.
_PRIOR_DAYS = 15
_PRIOR_VISITS = 0.5
_PRIOR_ORDERS = 3


@dataclass(frozen=True)
class _TemporalSplit:
    """Customer snapshots as of the training date and the cutoff, each with subsequent outcomes.

    ``stretch`` is the ratio of the prediction horizon to the training label window.
    """

    training: DataFrame
    scoring: DataFrame
    stretch: float


def _build_temporal_split(
    orders: DataFrame, cutoff: date, horizon: int
) -> _TemporalSplit:
    cents = col("cents")
    visits = (
        orders.dropna(subset=["customer_id", "order_date"])
        .withColumn("cents", revenue_cents())
        .groupBy("customer_id", "order_date")
        .agg(
            count("*").alias("orders"),
            F.sum(cents).alias("cents"),
            count_if(cents > 0).alias("paid_orders"),
            F.sum(when(cents > 0, log(cents))).alias("log_cents"),
        )
    )
    with materialized(visits) as visits:
        # The median is robust to the few orders that an incorrect clock backdates by years.
        age_days = datediff(lit(cutoff), "order_date")
        label_days = min(
            horizon,
            int(
                visits.filter(age_days > 0).agg(median(age_days)).first()[0] or horizon
            ),
        )
        training_date = cutoff - timedelta(days=label_days)
        profiles = materialize(
            _build_customer_profiles(
                visits, {training_date: label_days, cutoff: horizon}
            )
        )
    snapshots = (
        profiles.filter(col("viewpoint") == as_of_date)
        for as_of_date in (training_date, cutoff)
    )
    return _TemporalSplit(*snapshots, stretch=horizon / label_days)


def _build_customer_profiles(
    visits: DataFrame, horizons_by_date: dict[date, int]
) -> DataFrame:
    """Aggregate each buyer's history before each as-of date and their outcomes over its horizon."""
    days_ago = datediff("viewpoint", "order_date")
    cents = col("cents")
    in_horizon = days_ago.between(1 - col("outlook"), 0)
    horizon_map = create_map(
        *(lit(value) for entry in horizons_by_date.items() for value in entry)
    )

    def mask_future(value: Column) -> Column:
        return when(days_ago > 0, value)

    return (
        visits.select("*", explode(horizon_map).alias("viewpoint", "outlook"))
        .groupBy("customer_id", "viewpoint")
        .agg(
            count(mask_future(days_ago)).alias("visits"),
            F.sum(mask_future(col("orders"))).alias("past_orders"),
            F.sum(mask_future(col("orders") * exp(-days_ago / _DECAY_DAYS))).alias(
                "recent_orders"
            ),
            F.min(mask_future(col("order_date"))).alias("first_order_date"),
            F.max(mask_future(col("order_date"))).alias("last_order_date"),
            F.sum(mask_future(col("paid_orders"))).alias("paid_orders"),
            sum_or_zero(mask_future(col("log_cents"))).alias("log_cents"),
            from_cents(sum_or_zero(mask_future(cents))).alias("past_revenue"),
            bool_or(in_horizon).alias("bought_again"),
            from_cents(sum_or_zero(when(in_horizon, cents))).alias("actual_revenue"),
        )
        .filter(col("visits") > 0)
    )


def _build_activity_features() -> list[Column]:
    """Build features for purchase frequency, recency and how unusual the current inactivity is."""
    tenure, recency = (
        least(datediff("viewpoint", date_col), lit(_LOOKBACK_DAYS))
        for date_col in ("first_order_date", "last_order_date")
    )
    visits = col("visits") + _PRIOR_VISITS
    observed_days = tenure + _PRIOR_DAYS
    # Negative log-probability of being inactive this long at the customer's usual purchase rate.
    surprisal = least(visits * log(observed_days / (observed_days - recency)), lit(10))
    return [
        log(visits / observed_days),
        log1p("recent_orders"),
        log1p(recency),
        surprisal,
    ]


def _fit_glm(
    training: DataFrame, features: list[Column], label: Column, family: str
) -> Column:
    """Fit a lightly regularised linear or logistic model and return its prediction as a column.

    If all labels are equal, the prediction is that constant. If there are no labels, it is 0.
    """
    examples = training.select(
        array_to_vector(array(*features)).alias("features"),
        label.cast("double").alias("label"),
    )
    with cached(examples):
        min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return lit(min_label or 0.0)
        model = GeneralizedLinearRegression(family=family, regParam=1e-3, tol=1e-4).fit(
            examples
        )
    weighted_features = (
        f * weight for f, weight in zip(features, model.coefficients.toArray().tolist())
    )
    linear_predictor = sum(weighted_features, lit(model.intercept))
    return (
        1 / (1 + exp(-linear_predictor)) if family == "binomial" else linear_predictor
    )


def predict_repeat_purchase(
    orders: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Predict the probability of an order within the horizon for each buyer before the cutoff."""
    split = _build_temporal_split(orders, cutoff, horizon)
    probability = _fit_glm(
        split.training, _build_activity_features(), col("bought_again"), "binomial"
    )
    # If purchase rates are exponentially distributed across customers, odds scale linearly with time.
    probability = (
        probability * split.stretch / (probability * split.stretch + (1 - probability))
    )
    return split.scoring.select(
        "customer_id",
        "past_orders",
        "last_order_date",
        "bought_again",
        probability.alias("probability"),
    )


def predict_future_value(
    orders: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Predict revenue within the horizon for each buyer before the cutoff.

    This is a two-part model: the probability of spending anything times the typical spend of those
    who do. Spend is fitted on a log scale, so that a few mispriced orders or one very large account
    cannot dominate the fit.
    """
    split = _build_temporal_split(orders, cutoff, horizon)
    training = split.training
    mean_log_cents, max_revenue = training.agg(
        try_divide(F.sum("log_cents"), F.sum("paid_orders")), F.max("actual_revenue")
    ).first()
    log_order_value = (col("log_cents") + _PRIOR_ORDERS * (mean_log_cents or 0)) / (
        col("paid_orders") + _PRIOR_ORDERS
    )
    activity_features = _build_activity_features()
    has_spend = col("actual_revenue") > 0
    probability = _fit_glm(training, activity_features, has_spend, "binomial")
    spenders = training.filter(has_spend)
    log_spend = _fit_glm(
        spenders,
        [*activity_features, log_order_value],
        log("actual_revenue"),
        "gaussian",
    )
    spend = least(exp(log_spend), lit(max(max_revenue or 0.0, 0.0))) * split.stretch
    return split.scoring.select(
        "customer_id",
        "past_revenue",
        "actual_revenue",
        (probability * spend).alias("predicted_revenue"),
    )
