"""Product recommendations from clusters of customers with similar purchases.

The model is a mixture of multinomials, fitted by classification EM (Celeux and Govaert, 1992):
each cluster (the ``taste`` column) has a distribution over all products, and each customer is
assigned to the cluster that maximises the likelihood of their purchases. Training uses every
purchase and never generates product pairs. Each cluster ranks the whole catalogue, so a customer's
recommendations are exactly the cluster's top products that they have not purchased.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_position,
    asc,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    explode,
    least,
    lit,
    log,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from salestrata.analytics.sales import get_distinct_purchases
from salestrata.operators.frames import get_shuffle_partitions
from salestrata.operators.skew import SkewProfile
from salestrata.operators.versions import top_per_group
from salestrata.sources.folders import IterationCheckpointer, materialize

NUM_CLUSTERS = 64
NUM_ITERATIONS = 6

# Weights are integer thousandths of a purchase, so sums do not depend on aggregation order.
_PURCHASE_WEIGHT = 1000
# Larger baskets, such as the guest checkout's, are scaled to the weight of this many purchases.
_BASKET_SIZE_CAP = 30
# Smoothing prior for each cluster, distributed in proportion to overall product popularity.
_PRIOR_WEIGHT = 1000 * _PURCHASE_WEIGHT
# A customer who joins on a rank also joins on all better ranks, which bounds its share of rows.
_RANK_WEIGHTS = {rank: 1 / max(rank, 10) for rank in range(1, 201)}
# Number of top products per cluster to broadcast.
_SHORTLIST = 1000
# Maximum number of (product, cluster) pairs to broadcast, about 50 MB.
_MAX_BROADCAST_CELLS = 4_000_000
_BASKETS_PER_TASK = 100_000


def _map_clusters(value, num_clusters: int) -> Column:
    return transform(sequence(lit(0), lit(num_clusters - 1)), value)


def _aggregate_product_weights(baskets: DataFrame, num_clusters: int) -> DataFrame:
    """Sum each product's purchase weights per cluster (``evidence``) and in total (``overall``)."""
    weights_by_cluster = map_from_entries(collect_list(struct("taste", "weight")))
    return (
        baskets.select("taste", "weight", explode("products").alias("product_id"))
        .groupBy("product_id", "taste")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("product_id")
        .agg(weights_by_cluster.alias("found"), F.sum("weight").alias("overall"))
        .withColumn(
            "evidence",
            _map_clusters(lambda i: zeroifnull(col("found")[i]), num_clusters),
        )
        .drop("found")
    )


def _sum_cluster_weights(product_weights: DataFrame, num_clusters: int) -> list[int]:
    sums = (
        product_weights.select(posexplode("evidence"))
        .groupBy("pos")
        .sum("col")
        .collect()
    )
    return [dict(sums).get(cluster, 0) for cluster in range(num_clusters)]


def _product_probability(
    cluster: Column,
    totals: list[int],
    own_weight: Column | int = 0,
    basket_size: Column | int = 0,
) -> Column:
    """Return a product's smoothed probability in a cluster, optionally leaving one basket out."""
    prior = col("overall") * (_PRIOR_WEIGHT / max(sum(totals), 1))
    total = lit(totals).cast("array<long>")[cluster]
    return (col("evidence")[cluster] - own_weight + prior) / (
        total - own_weight * basket_size + _PRIOR_WEIGHT
    )


def _reassign_clusters(
    baskets: DataFrame, product_weights: DataFrame, skew: SkewProfile, num_clusters: int
) -> DataFrame:
    """Assign each basket to the cluster with the highest leave-one-out log-likelihood.

    A product's log-probability in the other clusters does not depend on the basket, so it is
    computed once per product. Only the basket's current cluster is scored per purchase.
    """
    totals = _sum_cluster_weights(product_weights, num_clusters)

    def log_probability(
        cluster: Column, own_weight: Column | int = 0, basket_size: Column | int = 0
    ) -> Column:
        return (
            log(_product_probability(cluster, totals, own_weight, basket_size)) * 1e6
        ).cast("int")

    product_scores = product_weights.withColumn(
        "fits", _map_clusters(lambda cluster: log_probability(cluster), num_clusters)
    )
    # Without a hint, Spark sizes the purchases from the unexploded baskets and may broadcast them.
    can_broadcast = product_weights.count() * num_clusters <= _MAX_BROADCAST_CELLS
    product_scores = product_scores.hint("broadcast" if can_broadcast else "merge")
    num_partitions = max(
        get_shuffle_partitions(baskets), baskets.count() // _BASKETS_PER_TASK
    )
    baskets = baskets.repartition(num_partitions, "customer_id")
    purchases = baskets.withColumn("product_id", explode("products")).drop("products")

    current_cluster = col("taste")
    scores = col("fits")
    score_sums = array(*(F.sum(scores[cluster]) for cluster in range(num_clusters)))
    leave_one_out_score = F.sum(
        log_probability(current_cluster, col("weight"), col("size"))
    )
    adjusted_scores = concat(
        F.slice(scores, 1, current_cluster),
        array("own_fit"),
        F.slice(scores, current_cluster + 2, num_clusters),
    )
    return (
        skew.join(purchases, product_scores, "product_id", "inner")
        .groupBy("customer_id", "taste")
        .agg(score_sums.alias("fits"), leave_one_out_score.alias("own_fit"))
        .withColumn("fits", adjusted_scores)
        .select(
            "customer_id", (array_position(scores, array_max(scores)) - 1).cast("int")
        )
        .toDF("customer_id", "taste")
        .join(baskets.drop("taste").hint("merge"), "customer_id")
    )


def train(
    purchases: DataFrame, num_clusters: int = NUM_CLUSTERS, passes: int = NUM_ITERATIONS
) -> tuple[DataFrame, DataFrame]:
    """Fit the model and return the clustered baskets and each cluster's ``score`` per product."""
    skew = SkewProfile.measure(purchases, ["product_id"], spread_by="customer_id")
    weight = ceil(_PURCHASE_WEIGHT * least(lit(1), _BASKET_SIZE_CAP / F.count("*")))
    checkpoint_baskets = IterationCheckpointer()
    checkpoint_weights = IterationCheckpointer()
    baskets = checkpoint_baskets(
        purchases.groupBy("customer_id").agg(
            collect_list("product_id").alias("products"),
            F.count("*").alias("size"),
            weight.alias("weight"),
            pmod(F.hash("customer_id"), lit(num_clusters)).alias("taste"),
        )
    )
    product_weights = checkpoint_weights(
        _aggregate_product_weights(baskets, num_clusters)
    )
    for _ in range(passes):
        baskets = checkpoint_baskets(
            _reassign_clusters(baskets, product_weights, skew, num_clusters)
        )
        product_weights = checkpoint_weights(
            _aggregate_product_weights(baskets, num_clusters)
        )
    score = _product_probability(
        col("taste"), _sum_cluster_weights(product_weights, num_clusters)
    ).alias("score")
    product_clusters = product_weights.withColumn(
        "taste", explode(sequence(lit(0), lit(num_clusters - 1)))
    )
    return baskets, product_clusters.select("taste", "product_id", score)


def _recommend_from_shortlists(
    baskets: DataFrame, ranked: DataFrame, count: int
) -> DataFrame:
    """Recommend for baskets too small to exhaust a shortlist, broadcasting to avoid a shuffle."""
    top_products = ranked.filter(col("rank") <= _SHORTLIST)
    sorted_products = sort_array(collect_list(struct("rank", "product_id")))[
        "product_id"
    ]
    shortlists = top_products.groupBy("taste").agg(sorted_products.alias("shortlist"))
    candidates = F.slice("shortlist", 1, (col("size") + count).cast("int"))
    recommended = F.slice(array_except(candidates, "products"), 1, count)
    return (
        baskets.join(broadcast(shortlists), "taste")
        .select(
            "customer_id", "taste", posexplode(recommended).alias("place", "product_id")
        )
        .join(broadcast(top_products), ["taste", "product_id"])
        .select(
            "customer_id", (col("place") + 1).alias("rec_rank"), "product_id", "score"
        )
    )


def _recommend_from_rankings(
    baskets: DataFrame, ranked: DataFrame, count: int
) -> DataFrame:
    """Recommend for baskets of any size, using a salted join on their candidate ranks."""
    scored_product = struct("product_id", "score")
    by_cluster = map_from_entries(collect_list(struct("taste", scored_product)))
    products_by_rank = ranked.groupBy("rank").agg(by_cluster.alias("offers"))
    ranks = explode(sequence(lit(1), (col("size") + count).cast("int"))).alias("rank")
    purchases = baskets.select("customer_id", explode("products").alias("product_id"))
    candidates = (
        SkewProfile({"rank": _RANK_WEIGHTS}, spread_by="customer_id")
        .join(
            baskets.select("customer_id", "taste", ranks),
            products_by_rank.hint("merge"),
            "rank",
            "inner",
        )
        .select("customer_id", "rank", col("offers")[col("taste")].alias("offer"))
        .select("customer_id", "rank", "offer.*")
        .join(purchases.hint("merge"), ["customer_id", "product_id"], "left_anti")
    )
    recommendations = top_per_group(
        candidates, ["customer_id"], [asc("rank")], count, "rec_rank"
    )
    return recommendations.select("customer_id", "rec_rank", "product_id", "score")


def recommend(baskets: DataFrame, scores: DataFrame, count: int = 10) -> DataFrame:
    """Return each customer's top ``count`` unpurchased products, as ranked by their cluster.

    These fall within the first ``count`` plus basket size ranks, so only those are looked up.
    """
    max_rank = (baskets.agg(F.max("size")).first()[0] or 0) + count
    sort_order = [desc("score"), asc("product_id")]
    ranked = materialize(top_per_group(scores, ["taste"], sort_order, max_rank, "rank"))
    fits_shortlist = col("size") <= _SHORTLIST - count
    recommendations = _recommend_from_shortlists(
        baskets.filter(fits_shortlist), ranked, count
    )
    if max_rank <= _SHORTLIST:
        return recommendations
    return recommendations.union(
        _recommend_from_rankings(baskets.filter(~fits_shortlist), ranked, count)
    )


def build_product_recommendations(
    orders: DataFrame,
    products: DataFrame,
    skew: SkewProfile,
    cutoff: date,
    num_clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Train on orders of known products before ``cutoff`` and recommend to those customers."""
    training_orders = orders.filter(col("order_date") < cutoff)
    known_products = products.select("product_id").distinct()
    purchases = materialize(
        get_distinct_purchases(
            skew.join(training_orders, known_products, "product_id", "left_semi")
        )
    )
    return recommend(*train(purchases, num_clusters))
