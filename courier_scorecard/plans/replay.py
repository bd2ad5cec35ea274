"""Replays: consecutive daily runs over a date range, as the daily job would have run them.

The scores of every day in the range are computed in one distributed pass and written
once, partitioned by date. The sequential part is only the smoothing: each day reads
its own score partition and the stored state of the day before, and writes its rows
before the next day reads them. A day's work is therefore one rated day of riders,
however long the range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..policy import DEFAULT_POLICY, RatingPolicy
from ..session import work_path
from ..sources.ratings_store import RatingsTable
from .daily import ONE_DAY, run_day
from .frames import RatingFrames


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def write_scores(frames: RatingFrames, first: dt.date, last: dt.date) -> DataFrame:
    """Daily scores of [first, last], written once and partitioned by date."""
    spark = frames.sources.riders.sparkSession
    path = work_path(spark, "scores")
    scores = frames.daily_score.where(F.col("date").between(F.lit(first), F.lit(last)))
    schema = scores.schema
    # Range partitioning gives each task a contiguous slice of days, so every day is a
    # few well-sized files rather than one small file per task and day.
    scores.repartitionByRange("date", "rider_id").write.partitionBy("date").parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def seeded_store(frames: RatingFrames, name: str = "ratings") -> RatingsTable:
    """A new ratings table in the shared work folder, seeded with the stored state."""
    spark = frames.sources.riders.sparkSession
    return RatingsTable(spark, work_path(spark, name)).create(frames.sources.rating_state)


def replay(frames: RatingFrames, store: RatingsTable, first: dt.date, last: dt.date,
           scores: DataFrame | None = None, policy: RatingPolicy | None = None) -> RatingsTable:
    """Run the daily job for every day from `first` to `last`, in order, on `store`.

    Days the store already records as completed are skipped, so calling this again
    after a stop resumes after the last completed day and redoes the day that was
    interrupted in full.
    """
    done = store.last_completed_day()
    start = first if done is None or done < first else done + ONE_DAY
    return run_days(frames, store, start, last, scores, policy)


def run_days(frames: RatingFrames, store: RatingsTable, start: dt.date, last: dt.date,
             scores: DataFrame | None = None, policy: RatingPolicy | None = None) -> RatingsTable:
    """Run the daily job for every day from `start` to `last` in order, completed or not."""
    policy = policy or frames.policy or DEFAULT_POLICY
    if start > last:
        return store
    scores = scores if scores is not None else write_scores(frames, start, last)
    for day in days_between(start, last):
        run_day(store, scores.where(F.col("date") == F.lit(day)), day, policy)
    return store


def rebuild(frames: RatingFrames, store: RatingsTable, first: dt.date, last: dt.date) -> RatingsTable:
    """Drop the ratings table with its data, create it empty in the same place and rate
    [first, last] again, so every rider's state starts anew."""
    store.drop()
    return replay(frames, store.create(), first, last)


def replay_table(frames: RatingFrames, first: dt.date, last: dt.date) -> DataFrame:
    """The stored table a replay over [first, last] leaves behind, from first - 1 on."""
    store = replay(frames, seeded_store(frames), first, last)
    return store.read().where(F.col("date") >= F.lit(first - ONE_DAY))
