"""Views over the stored ratings table for dashboards and follow-up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import round_one_decimal


def in_range(ratings: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    return ratings.where(F.col("date").between(F.lit(first), F.lit(last)))


def cluster_daily_ratings(ratings: DataFrame) -> DataFrame:
    """Per (cluster_id, date): riders, mean, extremes, top-rated and below-zero counts."""
    return _daily_overview(ratings, "cluster_id")


def city_daily_ratings(ratings: DataFrame, directory: DataFrame) -> DataFrame:
    """The same overview per (city, date), by the city of the riders' profiles.

    Case and outer spaces of a city do not matter. Riders without a known city form a
    group of their own, so no stored row is left out.
    """
    homes = directory.select("rider_id", F.upper(F.trim("city")).alias("city"))
    return _daily_overview(ratings.drop("city").join(homes, "rider_id", "left"), "city")


def _daily_overview(ratings: DataFrame, group: str) -> DataFrame:
    r = F.col("rating")
    return ratings.groupBy(group, "date").agg(
        F.count(F.lit(1)).alias("riders"), F.avg(r).alias("avg_rating"),
        F.min(r).alias("min_rating"), F.max(r).alias("max_rating"),
        F.count_if(r == 5.0).alias("top_rated"), F.count_if(r < 0).alias("below_zero"))


def cluster_rating_rank(ratings: DataFrame) -> DataFrame:
    """Each row's place in its cluster and day, lowest weighted score first; ties share.
    Rows without a score come last.

    The rank comes from per-score counts: rows are first collapsed to one row per
    (cluster, day, weighted score), ranks are running sums over those few rows, and
    the result joins back on all three columns. A cluster-day with a large share of
    all riders never lands whole in one task.
    """
    keys = ["cluster_id", "date"]
    counts = ratings.groupBy(*keys, "weighted_score").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(F.col("weighted_score").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    ranked = counts.select(
        *keys, "weighted_score",
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).cast("bigint").alias("rank_in_cluster"),
        F.sum("_n").over(whole).cast("bigint").alias("riders_in_cluster"))
    same = F.lit(True)
    for c in (*keys, "weighted_score"):
        same &= F.col(f"r.{c}").eqNullSafe(F.col(f"k.{c}"))
    return (ratings.alias("r").join(ranked.alias("k"), same)
            .select("rider_id", "r.date", "r.cluster_id", "r.weighted_score", "rating",
                    "rank_in_cluster", "riders_in_cluster"))


def approx_rating_quantiles(ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of ratings per cluster and day (mergeable sketches)."""
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    return (ratings.groupBy("cluster_id", "date")
            .agg(F.count(F.lit(1)).alias("riders"), q.alias("_q"))
            .select("cluster_id", "date", "riders", F.col("_q")[0].alias("p25"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")))


def moved_riders(standing: DataFrame, calibrated: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Riders whose rating differs by more than `threshold` between two ratings tables.

    One row per rider: how many dates moved, the first of them, and the date with the
    largest change (the earliest on ties) with both ratings. Missing ratings never move.
    """
    rows = (standing.select("rider_id", "date", F.col("rating").alias("standing_rating"))
            .join(calibrated.select("rider_id", "date", F.col("rating").alias("calibrated_rating")),
                  ["rider_id", "date"])
            .withColumn("change", round_one_decimal(F.col("calibrated_rating") - F.col("standing_rating")))
            .where(F.abs("change") > threshold))
    largest = F.min_by(F.struct("date", "standing_rating", "calibrated_rating", "change"),
                       F.struct(-F.abs("change"), "date"))
    return (rows.groupBy("rider_id")
            .agg(F.count(F.lit(1)).alias("days_moved"), F.min("date").alias("first_date"), largest.alias("_l"))
            .select("rider_id", "days_moved", "first_date", "_l.*"))


def lost_order_impact(ratings: DataFrame, with_orders: DataFrame, lost: DataFrame) -> DataFrame:
    """Stored ratings that would differ if orders run outside the home cluster counted.

    `with_orders` is the ratings table of a replay that counts them and `lost` the
    rider-days (rider_id, date) whose orders it adds. `lost_date` is the latest such day
    up to the row's own.
    """
    so_far = Window.partitionBy("rider_id").orderBy("date")
    rows = (ratings.select("rider_id", "date", "rating")
            .join(with_orders.select("rider_id", "date", F.col("rating").alias("rating_with_orders")),
                  ["rider_id", "date"])
            .join(lost.select("rider_id", "date", F.col("date").alias("_lost")).distinct(),
                  ["rider_id", "date"], "left")
            .withColumn("lost_date", F.max("_lost").over(so_far)))
    return (rows.where(~F.col("rating").eqNullSafe(F.col("rating_with_orders")))
            .select("rider_id", "date", "rating", "rating_with_orders",
                    round_one_decimal(F.col("rating_with_orders") - F.col("rating")).alias("change"), "lost_date"))
