"""The attendance side of the rating: hours, tickets and one row per eligible rider-day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rules import contains_word, repaired_hours
from ..policy import DEFAULT_POLICY, RatingPolicy
from ..session import bounded_broadcast
from .eligibility import active_riders, usable_clusters
from .versions import distinct_tickets


def hours_repair(current_attendance: DataFrame, riders: DataFrame, rider_profiles: DataFrame,
                 policy: RatingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Working hours of each current mark with implausible values replaced."""
    shifts = (riders.join(rider_profiles.select("profile_id", "shift_type"), "profile_id")
              .select("rider_id", "shift_type"))
    hours = F.col("total_working_hours")
    fixed = repaired_hours(hours, F.col("shift_type"), policy)
    return (current_attendance.join(shifts, "rider_id", "left")
            .select("rider_id", "attendance_date", "total_working_hours", "shift_type",
                    fixed.alias("total_hours"),
                    F.coalesce((hours < policy.min_hours) | (hours > policy.max_hours),
                               F.lit(False)).alias("repaired")))


def ticket_counts(tickets: DataFrame, ticket_categories: DataFrame,
                  policy: RatingPolicy = DEFAULT_POLICY, deduplicate: bool = True) -> DataFrame:
    """Counted complaint tickets and penalty points per rider-day.

    A ticket counts when its category is known and is not an addition request.
    """
    categories = bounded_broadcast(ticket_categories.select("category_id", "category"))
    counted = F.coalesce(~contains_word(F.col("category"), policy.ignored_ticket_word), F.lit(False))
    rows = distinct_tickets(tickets) if deduplicate else tickets
    return (rows.where(F.col("rider_id").isNotNull())
            .join(categories, "category_id", "left")
            .groupBy("rider_id", F.to_date("date_raised").alias("date"))
            .agg(F.count_if(counted).alias("tickets_count"),
                 F.count(F.lit(1)).alias("all_tickets"))
            .select("rider_id", "date", "tickets_count",
                    (F.col("tickets_count") * F.lit(policy.ticket_points)).alias("ticket_points"), "all_tickets"))


ATTENDANCE_SUMMARY_COLUMNS = ("rider_id", "date", "rider_name", "cluster_id", "cluster_name",
                              "city", "role", "attendance_status", "total_hours",
                              "tickets_count", "ticket_points")


def rated_people(riders: DataFrame, clusters: DataFrame, rider_profiles: DataFrame,
                 policy: RatingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Eligible riders with their home cluster and profile attributes, one row each:
    the eligible riders of `eligible_riders` with the attributes of `rider_directory`,
    from one join of riders to profiles."""
    profiles = rider_profiles.select(
        "profile_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("rider_name"),
        "city", "role", "shift_type")
    return (active_riders(riders, policy)
            .join(bounded_broadcast(usable_clusters(clusters, policy)), "cluster_id")
            .join(profiles, "profile_id", "left")
            .select("rider_id", "cluster_id", "cluster_name", "rider_name", "city", "role", "shift_type"))


def attendance_summary(current_attendance: DataFrame, people: DataFrame, tickets: DataFrame,
                       policy: RatingPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row per current mark of an eligible rider: status, repaired hours, tickets.

    `people` comes from `rated_people`, `tickets` from `ticket_counts`.
    """
    t = tickets.select("rider_id", "date", "tickets_count", "ticket_points")
    return (current_attendance.withColumnRenamed("attendance_date", "date")
            .join(people, "rider_id")
            .join(t, ["rider_id", "date"], "left")
            .select("rider_id", "date", "rider_name", "cluster_id", "cluster_name", "city", "role",
                    F.col("status").alias("attendance_status"),
                    repaired_hours(F.col("total_working_hours"), F.col("shift_type"), policy)
                    .alias("total_hours"),
                    F.coalesce(F.col("tickets_count"), F.lit(0).cast("bigint")).alias("tickets_count"),
                    F.coalesce(F.col("ticket_points"), F.lit(0).cast("bigint")).alias("ticket_points")))


def attendance_weight(current_attendance: DataFrame, riders: DataFrame, rider_profiles: DataFrame,
                      policy: RatingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Calibration weight of each current mark: present full-time 1, present part-time 0.5.

    Roles compare without regard to case or trailing spaces (leading spaces count).
    """
    roles = (riders.join(rider_profiles.select("profile_id", "role"), "profile_id")
             .select("rider_id", "role"))
    role_key = F.upper(F.rtrim(F.col("role")))
    present = F.col("status") == policy.present_status
    weight = F.lit(0.0)
    for role, value in reversed(policy.role_weights):
        weight = F.when(present & (role_key == role.upper()), F.lit(value)).otherwise(weight)
    return (current_attendance.join(roles, "rider_id")
            .select("rider_id", "attendance_date", "status", "role", weight.alias("weight")))


def attendance_status_mix(summary: DataFrame, policy: RatingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Daily counts of present, penalised and excused riders per home cluster."""
    s = F.col("attendance_status")
    present = s.isNull() | (s == policy.present_status)
    penalised = F.coalesce(s.isin(*policy.penalised_statuses), F.lit(False))
    excused = F.coalesce(s.isin(*policy.excused_statuses), F.lit(False))
    return summary.groupBy("cluster_id", "date").agg(
        F.count(F.lit(1)).alias("riders"),
        F.count_if(present).alias("present"),
        F.count_if(penalised).alias("penalised"),
        F.count_if(excused).alias("excused"),
        F.count_if(~(present | penalised | excused)).alias("other"))
