"""The daily score of each eligible rider-day, and ratings without history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rules import rating_of, round_one_decimal, safe_ratio
from ..policy import DEFAULT_POLICY, RatingPolicy
from ..schemas import RATING_COLUMNS, RATING_FLOAT_COLUMNS

DAILY_SCORE_COLUMNS = ("rider_id", "date", "cluster_id", "city", "attendance_status", "total_hours",
                       "order_per_hour", "n_order_count", "ecom_orders", "bb_orders",
                       "pharmacy_orders", "other_orders", "delivery_sla", "percent_delivery_sla",
                       "tickets_count", "attendance_bonus", "score")


def daily_score(attendance_summary: DataFrame, delivery_summary: DataFrame,
                policy: RatingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Score of every eligible rider-day.

    Orders attach only when the order summary has the same rider, day and cluster; a
    day whose orders were summed under another cluster scores as a day without orders,
    unless `policy.home_orders_only` is off.
    Missing status counts as present, missing hours as 0 (and then 0 orders per hour).
    """
    orders = delivery_summary.select("rider_id", "date", "cluster_id", "ecom_orders", "bb_orders",
                                     "pharmacy_orders", "other_orders", "n_order_count",
                                     "delivery_sla")
    keys = ["rider_id", "date", "cluster_id"]
    if not policy.home_orders_only:
        keys, orders = keys[:2], orders.drop("cluster_id")
    zero_l, zero_d = F.lit(0).cast("bigint"), F.lit(0.0)
    status = F.coalesce(F.col("attendance_status"), F.lit(policy.present_status))
    hours = F.coalesce(F.col("total_hours"), zero_d)
    volume = F.coalesce(F.col("n_order_count"), zero_d)
    credit = F.coalesce(F.col("delivery_sla"), zero_d)
    bonus = (F.when((status == policy.present_status) & (volume > 0), F.lit(policy.present_bonus))
             .when(status.isin(*policy.penalised_statuses), F.lit(policy.penalty))
             .otherwise(F.lit(0)))
    rows = attendance_summary.join(orders, keys, "left").select(
        "rider_id", "date", "cluster_id", "city",
        status.alias("attendance_status"), hours.alias("total_hours"),
        safe_ratio(volume, hours).alias("order_per_hour"),
        volume.alias("n_order_count"),
        *(F.coalesce(F.col(c), zero_l).alias(c)
          for c in ("ecom_orders", "bb_orders", "pharmacy_orders", "other_orders")),
        credit.alias("delivery_sla"),
        safe_ratio(credit, volume).alias("percent_delivery_sla"),
        "tickets_count", bonus.alias("attendance_bonus"))
    score = ((F.lit(policy.orders_per_hour_coeff) * F.col("order_per_hour")
              + F.lit(policy.on_time_share_coeff) * F.col("percent_delivery_sla")
              + F.col("attendance_bonus").cast("double"))
             * (F.lit(1.0) - F.col("tickets_count") / F.lit(policy.tickets_divisor)))
    return rows.withColumn("score", score)


def round_rating_floats(df: DataFrame) -> DataFrame:
    """Round every double column of the ratings layout to one decimal, halves to even."""
    return df.withColumns({c: round_one_decimal(F.col(c)) for c in RATING_FLOAT_COLUMNS})


def cold_start_rating(scores: DataFrame, policy: RatingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Rating of every scored rider-day as if the rider had no stored history."""
    rows = scores.withColumns({
        "weighted_score": F.col("score"),
        "days_counted": F.lit(0).cast("bigint"),
    }).withColumn("rating", rating_of(F.col("weighted_score"), policy))
    return round_rating_floats(rows.select(*RATING_COLUMNS))


def lost_order_days(delivery_summary: DataFrame, attendance_summary: DataFrame) -> DataFrame:
    """Rider-days whose eligible orders never reach the rating, and why."""
    att = attendance_summary.select("rider_id", "date",
                                    F.col("cluster_id").alias("home_cluster_id"))
    lost = delivery_summary.join(attendance_summary.select("rider_id", "date", "cluster_id"),
                                 ["rider_id", "date", "cluster_id"], "left_anti")
    return (lost.join(att, ["rider_id", "date"], "left")
            .select("rider_id", "date", "cluster_id", "home_cluster_id",
                    F.when(F.col("home_cluster_id").isNull(), "no_attendance")
                    .otherwise("cluster_mismatch").alias("reason"),
                    "order_completed", "n_order_count"))
