"""Current versions of versioned source rows.

Deliveries arrive as one row per order version and attendance as one row per mark;
both carry exact repeats. The rating always works on the current version: the row
with the greatest recording time per key. `max_by` is a declarative aggregate, so
Spark combines map-side before the shuffle and a hot key costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest `order_col`.

    Rows equal in the key and `order_col` must be identical copies, so no tie is left.
    """
    cols = df.columns
    # Keys come out as grouping columns, so filters on them still reach the scan. One aggregate
    # per column keeps numbers and times in hash aggregation, where a struct would need a sort.
    return (df.groupBy(*keys)
            .agg(*(F.max_by(c, order_col).alias(c) for c in cols if c not in keys))
            .select(*cols))


def current_deliveries(deliveries: DataFrame) -> DataFrame:
    """Latest version of every order, all columns unchanged."""
    return latest_rows(deliveries, ["order_id"], "updated_at")


def current_deliveries_between(deliveries: DataFrame, first, last) -> DataFrame:
    """Current versions of the orders whose current version is scheduled from `first`
    to `last`, reading full rows only for versions scheduled in that window.

    The window's versions are de-duplicated; a candidate is current when no version of
    the order, scheduled anywhere, was recorded later. That check reads two columns of
    the whole table and only for the window's orders, instead of every column of every
    version.
    """
    start = F.lit(first).cast("timestamp_ntz")
    end = F.date_add(F.lit(last), 1).cast("timestamp_ntz")
    window = deliveries.where((F.col("scheduled_time") >= start) & (F.col("scheduled_time") < end))
    candidates = current_deliveries(window)
    newest = (deliveries.select("order_id", "updated_at")
              .join(candidates.select("order_id"), "order_id", "left_semi")
              .groupBy("order_id").agg(F.max("updated_at").alias("_newest")))
    return (candidates.join(newest, "order_id")
            .where(F.col("updated_at") == F.col("_newest")).drop("_newest"))


def current_attendance(attendance: DataFrame) -> DataFrame:
    """Latest mark of every rider-day, all columns unchanged."""
    return latest_rows(attendance, ["rider_id", "attendance_date"], "marked_at")


TICKET_COLUMNS = ("ticket_id", "rider_id", "date_raised", "category_id", "logged_at")


def distinct_tickets(tickets: DataFrame, columns: tuple[str, ...] = TICKET_COLUMNS) -> DataFrame:
    """Tickets with identical repeated copies taken once, keeping `columns`.

    Projecting first keeps the free-text description out of the shuffle; grouping on
    every kept column lets a filter on the raise date reach the scan.
    """
    return tickets.select(*columns).distinct()


def run_time_of(day: F.Column) -> F.Column:
    """The daily run for a day starts at 00:00 of the next day."""
    return F.date_add(day, 1).cast("timestamp_ntz")


def deliveries_as_run(deliveries: DataFrame) -> DataFrame:
    """The order versions each daily run saw: per order, the version that was current
    at the run time of the day it is scheduled on.

    A version is current at time R when it was recorded before R and the order's next
    version was recorded at or after R. An order rescheduled across days can appear
    under several days, once per run that saw it.
    """
    versions = deliveries.dropDuplicates(["order_id", "updated_at"])
    nxt = F.lead("updated_at").over(Window.partitionBy("order_id").orderBy("updated_at"))
    run_time = run_time_of(F.to_date("scheduled_time"))
    return (versions.withColumn("_next", nxt)
            .where((F.col("updated_at") < run_time)
                   & (F.col("_next").isNull() | (F.col("_next") >= run_time)))
            .drop("_next"))


def attendance_as_run(attendance: DataFrame) -> DataFrame:
    """Per rider-day, the latest mark recorded before the day's run."""
    on_time = attendance.where(F.col("marked_at") < run_time_of(F.col("attendance_date")))
    return current_attendance(on_time)


def tickets_as_run(tickets: DataFrame) -> DataFrame:
    """Tickets logged before the run of the day they were raised on."""
    return tickets.where(F.col("logged_at") < run_time_of(F.to_date("date_raised")))
