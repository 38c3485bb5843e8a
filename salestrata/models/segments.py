"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    datediff,
    floor,
    greatest,
    least,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from salestrata.functions.money import from_cents
from salestrata.operators.frames import cached
from salestrata.plans.gold import customer_totals
from salestrata.session import run_concurrently
from salestrata.sources.folders import materialize

MAX_RECENCY_DAYS = 180
_CELLS_PER_DEVIATION = 10
_SEEDS = (1, 2, 3, 4)
_CONVERGENCE = {"maxIter": 100, "tol": 2e-3}


def _standardise_features(
    customers: DataFrame, features: Sequence[Column]
) -> list[Column]:
    """Return the z-score of each feature, or 0 for a feature with no variance."""
    stats = customers.agg(*(array(avg(f), stddev_pop(f)) for f in features)).first()
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]


def _fit_centres(
    customers: DataFrame, features: Sequence[Column], num_clusters: int
) -> list[list[float]]:
    """Fit k-means with several seeds and return the centres of the lowest-cost model.

    Customers are first binned into a fine grid, with each cell represented by its mean and
    weighted by its customer count. The iterations then cost the same for a billion customers as
    for a million, which makes the restarts that guard against a poor local optimum affordable.
    """
    cells = (
        customers.groupBy(array(*(floor(f * _CELLS_PER_DEVIATION) for f in features)))
        .agg(array(*map(avg, features)).alias("mean"), count("*").alias("members"))
        .select(array_to_vector("mean").alias("features"), "members")
    )
    with cached(materialize(cells)) as points:
        first_points = [
            cell.features.tolist() for cell in points.take(num_clusters + 1)
        ]
        if len(first_points) <= num_clusters:
            return sorted(first_points) or [[0.0] * len(features)]

        def fit(seed: int) -> KMeansModel:
            kmeans = KMeans(
                k=num_clusters,
                seed=seed,
                weightCol="members",
                solver="row",
                **_CONVERGENCE,
            )
            return kmeans.fit(points)

        models = run_concurrently(points.sparkSession, fit, _SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centre.tolist() for centre in best_model.clusterCenters())


def customer_segments(
    orders: DataFrame, today: date, num_segments: int = 4
) -> DataFrame:
    """Assign each customer with orders to a segment, numbered by ascending order frequency."""
    inactive_days = coalesce(
        datediff(lit(today), "last_order_date"), lit(MAX_RECENCY_DAYS)
    )
    customers = materialize(
        customer_totals(orders).select(
            "customer_id",
            "total_orders",
            from_cents(col("cents")).alias("lifetime_value"),
            greatest(lit(0), least(inactive_days, lit(MAX_RECENCY_DAYS))).alias(
                "recency_days"
            ),
        )
    )
    monetary_value = greatest("lifetime_value", lit(0))
    raw_features = [log1p("total_orders"), log1p(monetary_value), col("recency_days")]
    features = _standardise_features(customers, raw_features)
    distances = [
        struct(
            sum((f - c) ** 2 for f, c in zip(features, centre)), lit(i).alias("segment")
        )
        for i, centre in enumerate(_fit_centres(customers, features, num_segments))
    ]
    return customers.withColumn("segment", array_min(array(*distances))["segment"])
