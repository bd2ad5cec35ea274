"""Re-rating days whose inputs changed after their run.

The original ratings table is what the daily runs produced when each saw its sources
as recorded before its run time. Late rows (recorded at or after the run of the day
they belong to) make those days, and every later day through the smoothing state,
stale. The rerun finds the earliest touched day, reruns it and every later day in
order on the full sources, and upserts the rows that changed.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators import quality
from ..schemas import RATING_COLUMNS
from ..session import work_path
from ..sources.ratings_store import RatingsTable
from .daily import ONE_DAY
from .frames import RatingFrames
from .replay import replay, run_days, seeded_store

KEY = ["rider_id", "date"]


def earliest_touched_day(frames: RatingFrames, first: dt.date, last: dt.date) -> dt.date | None:
    """The first day in [first, last] whose inputs changed after its run.

    That is the first day with a late row, or an earlier day that an order left because its
    next version has another day: such a move can be late for neither day, yet the run of the
    day it left may have seen the order. Only one value reaches the driver.
    """
    late = quality.late_rows(frames.sources, first, last).agg(F.min("date").alias("d"))
    day = F.to_date("scheduled_time")
    following = F.lead("d").over(Window.partitionBy("order_id").orderBy("updated_at"))
    moved = (frames.sources.deliveries.select("order_id", "updated_at", day.alias("d")).withColumn("_next", following)
             .where((F.col("_next") != F.col("d")) & F.col("d").between(F.lit(first), F.lit(last)))
             .agg(F.min("d").alias("d")))
    row = late.unionByName(moved).agg(F.min("d")).first()
    return row[0] if row else None


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows new or different in `after` (with its values) and rows only in `before`
    (with their old values), each with change = 'new', 'changed' or 'removed'."""
    b = before.select(*(F.col(c).alias(f"b_{c}") for c in RATING_COLUMNS))
    a = after.select(*(F.col(c).alias(f"a_{c}") for c in RATING_COLUMNS))
    j = a.join(b, (F.col("a_rider_id") == F.col("b_rider_id")) & (F.col("a_date") == F.col("b_date")),
               "full_outer")
    same = reduce(lambda x, y: x & y, [F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")) for c in RATING_COLUMNS])
    in_a, in_b = F.col("a_rider_id").isNotNull(), F.col("b_rider_id").isNotNull()
    change = (F.when(in_a & ~in_b, "new").when(in_a & in_b & ~same, "changed")
              .when(~in_a & in_b, "removed"))
    values = [F.when(in_a, F.col(f"a_{c}")).otherwise(F.col(f"b_{c}")).alias(c) for c in RATING_COLUMNS]
    return j.select(*values, change.alias("change")).where(F.col("change").isNotNull())


def late_row_rerun(as_run: RatingFrames, current: RatingFrames, first: dt.date,
                   last: dt.date) -> tuple[DataFrame, RatingsTable]:
    """Build the original table, rerun from the earliest touched day, upsert changes.

    Returns the changed rows and the ratings table after the upsert. Days before the
    earliest touched day saw the same inputs in both worlds, so the rerun starts from
    a copy of the original state of the day before it.
    """
    spark = as_run.sources.riders.sparkSession
    store = seeded_store(as_run, "original")
    touched = earliest_touched_day(as_run, first, last)
    start = first if touched is None else max(first, touched)
    replay(as_run, store, first, start - ONE_DAY)
    rerun = RatingsTable(spark, work_path(spark, "rerun")).create(store.read_day(start - ONE_DAY))
    replay(as_run, store, first, last)
    run_days(current, rerun, start, last)
    window = F.col("date") >= F.lit(start - ONE_DAY)
    diff_path = work_path(spark, "changed_rows")
    changed_rows(store.read().where(window), rerun.read().where(window)).write.parquet(diff_path)
    diff = spark.read.parquet(diff_path)
    upserts = diff.where(F.col("change") != "removed").select(*RATING_COLUMNS)
    days = [r[0] for r in upserts.select("date").distinct().collect()]  # days of the range
    store.upsert(upserts, sorted(days))
    return diff, store
