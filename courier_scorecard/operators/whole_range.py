"""Smoothing a whole range of days at once, to compare what ratings would be under other rules.

The daily runs of a replay wait for each other only through each rider's own state. A
comparison needs no stored table in between, so every rider's days are folded in order in
one pass: one shuffle by rider, however many days or variants are compared. The values are
rounded and stored after every day as the daily runs do, so both give the same ratings.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import round_one_decimal
from ..policy import DEFAULT_POLICY, RatingPolicy
from .smoothing import next_state_sql, rating_sql, stored_number_sql

_ROW = "struct<date:date,attendance_status:int,score:double,weighted_score:double,days_counted:bigint,rating:double,step:string>"


def _each(weights: Iterable[float | Decimal]) -> Column:
    """One row for every distinct smoothing weight."""
    return F.explode(F.array(*(F.lit(w).cast("decimal(3,2)") for w in sorted({Decimal(str(w)) for w in weights}))))


def replayed_scores(scores: DataFrame, state: DataFrame, first: dt.date, last: dt.date, policy: RatingPolicy = DEFAULT_POLICY,
                    weights: Iterable[float | Decimal] | None = None, keep_history: bool = False) -> DataFrame:
    """The stored score columns of every rated day that a replay of [first, last] leaves behind.

    `scores` has one row per rider and rated day, `state` the rows stored before `first`.
    Columns: smoothing_weight, rider_id, date, attendance_status, score, weighted_score,
    days_counted, rating, and step: 'restarted', 'carried' (an excused day) or 'updated'.

    `weights` replays once for each distinct smoothing weight instead of the policy's. With
    `keep_history` a rider continues from their latest stored row, however old, instead of only
    from a row of the day before.
    """
    before = state.where(F.col("date") < F.lit(first)).groupBy("rider_id").agg(
        F.max_by(F.struct("date", "weighted_score", F.col("days_counted").cast("bigint").alias("days_counted")), "date").alias("seed"))
    days = (scores.where(F.col("date").between(F.lit(first), F.lit(last))).groupBy("rider_id")
            .agg(F.sort_array(F.collect_list(F.struct("date", F.col("attendance_status").cast("int").alias("attendance_status"), "score"))).alias("days")))
    rows = days.join(before, "rider_id", "left").withColumn("smoothing_weight", _each([policy.smoothing_alpha] if weights is None else weights))

    known = "a.date IS NOT NULL" if keep_history else "coalesce(a.date = date_sub(n.date, 1), false)"
    weighted, counted = next_state_sql("n", "a", known, "CAST(smoothing_weight AS DOUBLE)", policy)
    excused = ", ".join(map(str, policy.excused_statuses))
    step = f"CASE WHEN NOT ({known}) THEN 'restarted' WHEN n.attendance_status IN ({excused}) THEN 'carried' ELSE 'updated' END"
    row = (f"CAST(named_struct('date', n.date, 'attendance_status', n.attendance_status, 'score', {stored_number_sql('n.score', policy)}, "
           f"'weighted_score', {stored_number_sql(weighted, policy)}, 'days_counted', {counted}, "
           f"'rating', {stored_number_sql(rating_sql(weighted, policy), policy)}, 'step', {step}) AS {_ROW})")
    seed = f"CAST(named_struct('date', seed.date, 'attendance_status', null, 'score', null, 'weighted_score', seed.weighted_score, " \
           f"'days_counted', seed.days_counted, 'rating', null, 'step', null) AS {_ROW})"
    # The accumulated array starts with the seed; its last element is the state.
    folded = (f"aggregate(days, array({seed}), (done, n) -> concat(done, transform(array(element_at(done, -1)), a -> {row})))")
    # The run after a day without a successor writes its row again, rated from the stored score.
    rerated = stored_number_sql(rating_sql("r.weighted_score", policy), policy)
    followed = f"coalesce(try_element_at(done, i + 2).date = date_add(r.date, 1), false) OR r.date = date'{last}'"
    return (rows.select("smoothing_weight", "rider_id", F.expr(folded).alias("done"))
            .select("smoothing_weight", "rider_id", F.posexplode("done").alias("i", "r"), "done").where("i > 0")
            .withColumn("rating", F.expr(f"CASE WHEN {followed} THEN r.rating ELSE {rerated} END"))
            .select("smoothing_weight", "rider_id", "r.date", "r.attendance_status", "r.score", "r.weighted_score",
                    "r.days_counted", "rating", "r.step"))


def smoothing_backtest(scores: DataFrame, state: DataFrame, first: dt.date, last: dt.date, weights: Iterable[float | Decimal],
                       policy: RatingPolicy = DEFAULT_POLICY) -> DataFrame:
    """How far the score under each smoothing weight lay from the rider's score of the next day.

    Excused days and days without a
    stored row on the day before are not compared. Errors have one decimal and are summed exactly.
    """
    weights = list(weights)
    replayed = replayed_scores(scores, state, first, last, policy, weights)
    seed = state.where(F.col("date") == F.lit(first - dt.timedelta(days=1))).select(_each(weights).alias("smoothing_weight"), "rider_id", "date", "weighted_score")
    keys = ["smoothing_weight", "rider_id", "date"]
    known = replayed.select(*keys, "weighted_score").unionByName(seed)
    previous = known.select("smoothing_weight", "rider_id", F.date_add("date", 1).alias("date"), F.col("weighted_score").alias("foretold"))
    excused = F.coalesce(F.col("attendance_status").isin(*policy.excused_statuses), F.lit(False))
    error = F.when(~excused, F.round(F.col("score") - F.col("foretold"), 1).cast("decimal(18,1)"))
    none = scores.sparkSession.range(1).select(_each(weights).alias("smoothing_weight"), F.lit(None).cast("decimal(18,1)").alias("e"))
    errors = replayed.join(previous, keys, "left").select("smoothing_weight", error.alias("e")).unionByName(none)
    days = F.count("e")
    return errors.groupBy("smoothing_weight").agg(
        days.alias("days"), F.try_divide(F.sum(F.abs("e")).cast("double"), days).alias("mean_abs_error"),
        F.sqrt(F.try_divide(F.sum(F.col("e") * F.col("e")).cast("double"), days)).alias("rmse"))


def restart_impact(ratings: DataFrame, with_history: DataFrame, gaps: DataFrame) -> DataFrame:
    """Ratings that would differ if days off did not restart the smoothing.

    `with_history` is the replay with `keep_history`, `gaps` the rider-days (rider_id, date) that
    restart. `restart_date` is the latest of them up to the row's own date.
    """
    keys = ["rider_id", "date"]
    so_far = Window.partitionBy("rider_id").orderBy("date")
    rows = (ratings.select(*keys, "rating").join(with_history.select(*keys, F.col("rating").alias("rating_with_history")), keys)
            .join(gaps.select(*keys, F.col("date").alias("_gap")), keys, "left").withColumn("restart_date", F.max("_gap").over(so_far)))
    return (rows.where(~F.col("rating").eqNullSafe(F.col("rating_with_history")))
            .select(*keys, "rating", "rating_with_history",
                    round_one_decimal(F.col("rating_with_history") - F.col("rating")).alias("change"), "restart_date"))


def monthly_scorecard(scores: DataFrame, ratings: DataFrame, state: DataFrame, policy: RatingPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row per rider and calendar month: days, hours, volume, punctuality, tickets and closing rating.

    `scores` are the daily scores, `ratings` the stored ratings of the same days (rider_id, date,
    rating), `state` the rows stored before them. `change` compares the rating of the month's last
    stored date with that of the month before; it is missing without one.
    """
    month = F.trunc("date", "month").alias("month")
    status = F.col("attendance_status")
    work = scores.groupBy("rider_id", month).agg(
        F.count("*").alias("rated_days"), F.count_if(status == policy.present_status).alias("present_days"),
        F.count_if(status.isin(*policy.penalised_statuses)).alias("penalised_days"),
        F.count_if(status.isin(*policy.excused_statuses)).alias("excused_days"),
        F.sum("total_hours").alias("total_hours"), F.sum("n_order_count").alias("n_order_count"),
        F.sum("tickets_count").alias("tickets_count"),
        F.coalesce(F.try_divide(F.sum("delivery_sla"), F.sum("n_order_count")), F.lit(0.0)).alias("on_time_share"))
    columns = ["rider_id", "date", "rating"]
    closing = (ratings.select(*columns).unionByName(state.select(*columns)).groupBy("rider_id", month)
               .agg(F.max("date").alias("closing_date"), F.max_by("rating", "date").alias("rating")))
    earlier = closing.select("rider_id", F.add_months("month", 1).alias("month"), F.col("rating").alias("_earlier"))
    return (work.join(closing, ["rider_id", "month"]).join(earlier, ["rider_id", "month"], "left")
            .withColumn("change", round_one_decimal(F.col("rating") - F.col("_earlier"))).drop("_earlier"))
