"""Who and what is rated: clusters, riders, sellers and deliveries that count.

Small fixed dimensions (clusters, chain time limits, ticket categories) are joined by
size-checked broadcast. Riders, profiles and sellers grow with the data, so their joins
are left to the optimizer: a broadcast while the estimate is under the threshold, a
shuffle join beyond it, and adaptive execution splitting skewed keys such as a hot
outlet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rules import clean_name, contains_word, counted_order_status
from ..policy import DEFAULT_POLICY, RatingPolicy
from ..session import bounded_broadcast


def usable_clusters(clusters: DataFrame, policy: RatingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Clusters whose orders and riders are rated: (cluster_id, cluster_name)."""
    return clusters.where(
        ~F.col("cluster_id").isin(*policy.excluded_cluster_ids)
        & clean_name(F.col("cluster_name"), policy.excluded_cluster_words)
    ).select("cluster_id", "cluster_name")


def usable_sellers(sellers: DataFrame, policy: RatingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Sellers whose orders count: named, and not a test outlet."""
    return sellers.where(clean_name(F.col("outlet_name"), [policy.excluded_seller_word]))


def active_riders(riders: DataFrame, policy: RatingPolicy = DEFAULT_POLICY) -> DataFrame:
    return riders.where((F.col("status") == policy.active_rider_status)
                        & ~F.col("rider_id").isin(*policy.excluded_rider_ids))


def eligible_riders(riders: DataFrame, clusters: DataFrame, rider_profiles: DataFrame,
                    policy: RatingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Riders whose days are rated: active, not a house account, in a usable home cluster."""
    profiles = rider_profiles.select("profile_id", F.lit(True).alias("_has_profile"))
    return (active_riders(riders, policy)
            .join(bounded_broadcast(usable_clusters(clusters, policy)), "cluster_id")
            .join(profiles, "profile_id", "left")
            .select("rider_id", "profile_id", "cluster_id", "cluster_name",
                    F.coalesce(F.col("_has_profile"), F.lit(False)).alias("has_profile")))


def rider_directory(riders: DataFrame, rider_profiles: DataFrame) -> DataFrame:
    """Every rider with the profile attributes reports show; NULL without a profile."""
    p = rider_profiles.select(
        "profile_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("rider_name"),
        "city", "role", "shift_type")
    return (riders.join(p, "profile_id", "left")
            .select("rider_id", "rider_name", "city", "role", "shift_type", "cluster_id", "status"))


def eligible_deliveries(current: DataFrame, riders: DataFrame, sellers: DataFrame,
                        clusters: DataFrame, policy: RatingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Current orders that count toward a rider's rating, one row per order."""
    orders = current.where(counted_order_status(F.col("status"), policy)
                           & ~F.col("cluster_id").isin(*policy.excluded_cluster_ids))
    rated = active_riders(riders, policy).select("rider_id")
    shops = usable_sellers(sellers, policy).select("seller_id", "chain_id", "outlet_name")
    areas = bounded_broadcast(usable_clusters(clusters, policy).select("cluster_id"))
    return (orders.join(areas, "cluster_id")
            .join(rated, "rider_id")
            .join(shops, "seller_id")
            .select("order_id", "rider_id", F.to_date("scheduled_time").alias("date"),
                    "cluster_id", "seller_id", "chain_id", "outlet_name", "source",
                    "scheduled_time", "delivered_time"))


def excluded_sellers(sellers: DataFrame, policy: RatingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Sellers whose orders never count, with the reason ('no_name' or 'test')."""
    reason = (F.when(F.col("outlet_name").isNull(), "no_name")
              .when(contains_word(F.col("outlet_name"), policy.excluded_seller_word),
                    policy.excluded_seller_word))
    return (sellers.select("seller_id", "chain_id", "outlet_name", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def excluded_clusters(clusters: DataFrame, riders: DataFrame, deliveries: DataFrame,
                      policy: RatingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Cluster ids whose orders and riders are excluded, with the first matching reason."""
    referenced = (riders.select("cluster_id").union(deliveries.select("cluster_id"))
                  .where(F.col("cluster_id").isNotNull()).distinct())
    known = clusters.select("cluster_id", "cluster_name", F.lit(True).alias("_known"))
    ids = clusters.select("cluster_id").union(referenced).distinct()
    name = F.col("cluster_name")
    reason = F.when(F.col("cluster_id").isin(*policy.excluded_cluster_ids), "reserved") \
        .when(F.col("_known").isNull(), "unknown") \
        .when(name.isNull(), "no_name")
    for w in policy.excluded_cluster_words:
        reason = reason.when(contains_word(name, w), w)
    return (ids.join(bounded_broadcast(known), "cluster_id", "left")
            .select("cluster_id", "cluster_name", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def distinct_chain_slas(chain_slas: DataFrame) -> DataFrame:
    """Chain time limits with repeated copies taken once."""
    return chain_slas.dropDuplicates(["chain_id"]).select("chain_id", "delivered_sla")


def chain_sla_lookup(sellers: DataFrame, chain_slas: DataFrame,
                     policy: RatingPolicy = DEFAULT_POLICY) -> DataFrame:
    """The time limit that applies to each seller's orders."""
    slas = bounded_broadcast(distinct_chain_slas(chain_slas))
    sla = F.col("delivered_sla")
    return (sellers.join(slas, "chain_id", "left")
            .select("seller_id", "chain_id", sla.alias("chain_sla"),
                    F.coalesce(sla, F.lit(policy.default_sla_minutes)).alias("sla_minutes"),
                    F.coalesce((F.col("chain_id") == policy.bb_chain_id) & sla.isNotNull(),
                               F.lit(False)).alias("own_bb_limit")))
