"""The order side of the rating: categories, on-time credit and per rider-day summaries.

Weights and credits are exact decimals, so a rider-day's volume and credit do not
depend on the order in which its rows are summed; they become doubles once, at the end.
All per rider-day aggregates are algebraic (counts, sums, min_by), so Spark combines
them map-side and a rider or outlet holding a large share of the orders does not
concentrate rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.rules import WEIGHT_DECIMAL, is_ecom, whole_minutes
from ..policy import DEFAULT_POLICY, RatingPolicy
from ..session import bounded_broadcast
from .eligibility import distinct_chain_slas, rider_directory

SUM_DECIMAL = "decimal(30,4)"


def _dec(value) -> Column:
    col = value if isinstance(value, Column) else F.lit(float(value))
    return col.cast(WEIGHT_DECIMAL)


def credited_deliveries(eligible: DataFrame, chain_slas: DataFrame,
                        policy: RatingPolicy = DEFAULT_POLICY,
                        bb_weight: Column | float | None = None) -> DataFrame:
    """Eligible deliveries with category flags, exact weight and credit, and the rule
    that gave the credit. `bb_weight` overrides the policy's grocery weight; it may be
    a column, e.g. a per-day calibrated weight joined onto the rows."""
    w_bb = _dec(policy.bb_weight if bb_weight is None else bb_weight)
    slas = bounded_broadcast(distinct_chain_slas(chain_slas)
                             .withColumnRenamed("delivered_sla", "chain_sla"))
    ecom3 = is_ecom(F.col("source"), F.col("outlet_name"), policy)   # three-valued
    ecom = F.coalesce(ecom3, F.lit(False))
    plain = F.coalesce(~ecom3, F.lit(False))   # not e-commerce, with a known source
    bb = F.coalesce(F.col("chain_id") == policy.bb_chain_id, F.lit(False))
    pharmacy = F.coalesce(F.col("chain_id") == policy.pharmacy_chain_id, F.lit(False))
    zero = _dec(0)
    weight = F.when(~(ecom | bb | pharmacy), _dec(policy.other_weight)).otherwise(
        F.when(ecom, _dec(policy.ecom_weight)).otherwise(zero)
        + F.when(bb, w_bb).otherwise(zero)
        + F.when(pharmacy, _dec(policy.pharmacy_weight)).otherwise(zero))
    minutes = F.col("minutes")
    sla_minutes = F.coalesce(F.col("chain_sla"), F.lit(policy.default_sla_minutes))
    rule = (F.when(plain & bb & (minutes <= F.col("chain_sla")), F.lit("own_bb_limit"))
            .when(plain & (minutes <= sla_minutes), F.lit("on_time"))
            .when(ecom, F.lit("ecom"))
            .otherwise(F.lit("none")))
    credit = (F.when(F.col("credit_rule") == "own_bb_limit", w_bb)
              .when(F.col("credit_rule") == "on_time", _dec(1))
              .when(F.col("credit_rule") == "ecom", _dec(policy.ecom_weight))
              .otherwise(zero))
    return (eligible.join(slas, "chain_id", "left")
            .withColumn("minutes", whole_minutes(F.col("scheduled_time"), F.col("delivered_time")))
            .select("*", ecom.alias("is_ecom"), bb.alias("is_bb"), pharmacy.alias("is_pharmacy"),
                    weight.alias("weight_exact"), sla_minutes.alias("sla_minutes"),
                    rule.alias("credit_rule"))
            .withColumn("credit_exact", credit))


DELIVERY_CREDIT_COLUMNS = ("order_id", "rider_id", "date", "is_ecom", "is_bb", "is_pharmacy",
                           "weight", "minutes", "chain_sla", "sla_minutes", "credit")


def delivery_credit(credited: DataFrame) -> DataFrame:
    """Per eligible delivery: flags, volume weight, minutes, time limit and credit."""
    return credited.select(
        "order_id", "rider_id", "date", "is_ecom", "is_bb", "is_pharmacy",
        F.col("weight_exact").cast("double").alias("weight"), "minutes", "chain_sla",
        "sla_minutes", F.col("credit_exact").cast("double").alias("credit"))


def _mix_aggregates() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("order_completed"),
        F.count_if(F.col("is_ecom")).alias("ecom_orders"),
        F.count_if(F.col("is_bb")).alias("bb_orders"),
        F.count_if(F.col("is_pharmacy")).alias("pharmacy_orders"),
        F.count_if(~(F.col("is_ecom") | F.col("is_bb") | F.col("is_pharmacy"))).alias("other_orders"),
        F.sum(F.col("weight_exact").cast(SUM_DECIMAL)).cast("double").alias("n_order_count"),
    ]


def delivery_mix(credited: DataFrame) -> DataFrame:
    """Per rider-day counts of eligible deliveries by category and the weighted volume."""
    return credited.groupBy("rider_id", "date").agg(*_mix_aggregates())


def on_time_credit(credited: DataFrame) -> DataFrame:
    """Per rider-day sum of on-time credit, with the orders behind it."""
    rule = F.col("credit_rule")
    return credited.groupBy("rider_id", "date").agg(
        F.sum(F.col("credit_exact").cast(SUM_DECIMAL)).cast("double").alias("delivery_sla"),
        F.count_if(rule.isin("own_bb_limit", "on_time")).alias("on_time_orders"),
        F.count_if(rule == "ecom").alias("ecom_credited"),
        F.count_if(rule == "none").alias("uncredited"))


def order_summary(credited: DataFrame) -> DataFrame:
    """Per rider-day volume, credit and the cluster of the lowest order id."""
    return credited.groupBy("rider_id", "date").agg(
        F.min_by("cluster_id", "order_id").alias("cluster_id"),
        *_mix_aggregates(),
        F.sum(F.col("credit_exact").cast(SUM_DECIMAL)).cast("double").alias("delivery_sla"))


DELIVERY_SUMMARY_COLUMNS = ("rider_id", "date", "rider_name", "cluster_id", "cluster_name",
                            "city", "role", "order_completed", "ecom_orders", "bb_orders",
                            "pharmacy_orders", "other_orders", "n_order_count", "delivery_sla")


def delivery_summary(credited: DataFrame, riders: DataFrame, rider_profiles: DataFrame,
                     clusters: DataFrame) -> DataFrame:
    """Order side of the daily rating: one row per rider-day with profile attributes.

    All the rider-day's orders are summed under the cluster of its lowest order id.
    """
    names = bounded_broadcast(clusters.select("cluster_id", "cluster_name"))
    people = rider_directory(riders, rider_profiles).select("rider_id", "rider_name", "city", "role")
    return (order_summary(credited)
            .join(names, "cluster_id", "left")
            .join(people, "rider_id", "left")
            .select(*DELIVERY_SUMMARY_COLUMNS))


def multi_cluster_days(eligible: DataFrame, riders: DataFrame) -> DataFrame:
    """Rider-days whose eligible orders ran in several clusters."""
    per_cluster = eligible.groupBy("rider_id", "date", "cluster_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("order_id").alias("_first"))
    per_day = per_cluster.groupBy("rider_id", "date").agg(
        F.count(F.lit(1)).alias("n_clusters"),
        F.min_by("cluster_id", "_first").alias("chosen_cluster_id"),
        F.sum("_n").alias("orders"),
        F.min_by("_n", "_first").alias("_chosen_n"))
    home = riders.select("rider_id", F.col("cluster_id").alias("home_cluster_id"))
    return (per_day.where(F.col("n_clusters") >= 2)
            .join(home, "rider_id", "left")
            .select("rider_id", "date", "n_clusters", "chosen_cluster_id", "home_cluster_id",
                    (F.col("orders") - F.col("_chosen_n")).alias("orders_elsewhere"), "orders"))


def chain_on_time_share(credited: DataFrame) -> DataFrame:
    """Daily on-time performance of eligible deliveries per seller chain."""
    agg = credited.groupBy("chain_id", "date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("is_ecom")).alias("ecom"),
        F.count_if(F.col("credit_rule").isin("own_bb_limit", "on_time")).alias("on_time"),
        F.count_if(F.col("minutes").isNull()).alias("undelivered"))
    return agg.select("*", F.try_divide(F.col("on_time").cast("double"),
                                        (F.col("orders") - F.col("ecom")).cast("double"))
                      .alias("on_time_share"))


def approx_delivery_minutes(credited: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of delivery minutes per chain.

    `percentile_approx` keeps a bounded sketch per group and merges sketches across
    tasks, so a chain with a large share of all orders costs no more memory than a
    small one; its rank error is at most 1/accuracy of the group size.
    """
    q = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    return (credited.where(F.col("minutes").isNotNull())
            .groupBy("chain_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.max("sla_minutes").alias("sla_minutes"),
                 q.alias("_q"))
            .select("chain_id", "orders", F.col("sla_minutes").cast("int").alias("sla_minutes"),
                    F.col("_q")[0].alias("p50_minutes"), F.col("_q")[1].alias("p90_minutes")))


def approx_active_riders(eligible: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct riders with eligible deliveries per cluster and day (HyperLogLog++)."""
    agg = eligible.groupBy("cluster_id", "date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("rider_id", relative_sd).alias("_estimate"))
    # A group holds at least one rider and at most one rider per order.
    bounded = F.least(F.greatest(F.col("_estimate"), F.lit(1)), F.col("orders"))
    return agg.select("cluster_id", "date", "orders", bounded.alias("active_riders"))
