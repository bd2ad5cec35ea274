"""Current orders, attendance marks and tickets by day, kept up to date as versions arrive.

The source tables carry every version ever recorded, and telling which version of an order is
the current one takes a look at all of them. `CurrentInputs` does that once, when a version
arrives: it files the rows under their day, so that a run for one day reads that day only.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import calibration
from ..operators.attendance import attendance_weight
from ..operators.versions import latest_rows
from ..policy import DEFAULT_POLICY, RatingPolicy
from ..schemas import SOURCE_SCHEMAS
from ..session import at_once
from ..sources.tables import Sources
from ..streaming.merge import DayTable, KeyedTable
from .frames import RatingFrames

# Per table: key, version column, and the column giving the day a row belongs to.
VERSIONED = {
    "deliveries": (["order_id"], "updated_at", "scheduled_time"),
    "attendance": (["rider_id", "attendance_date"], "marked_at", "attendance_date"),
    "tickets": (["ticket_id"], "logged_at", "date_raised"),
}
# What has to be known of an order to take it off the rider-day that a new version moves it from.
PLACES = ["order_id", "rider_id", "scheduled_time", "updated_at"]


class CurrentInputs:
    """The tables under `path`; they start empty."""

    def __init__(self, spark: SparkSession, path: str):
        schemas = SOURCE_SCHEMAS
        self.days = {t: DayTable(spark, f"{path}/{t}", schemas[t], *VERSIONED[t]) for t in VERSIONED}
        places = T.StructType([schemas["deliveries"][c] for c in PLACES])
        self.places = KeyedTable(spark, f"{path}/order_places", places, ["order_id"], "updated_at")

    def known_places(self, versions: DataFrame) -> DataFrame:
        """Rider and time of the orders of `versions`, as they were when `settle` was last called."""
        return self.places.rows_of(versions.select("order_id"))

    def changed_orders(self, versions: DataFrame) -> DataFrame:
        """The newest of `versions` per order where it is newer than the known one, with that one's
        rider and time in `was` (null for a new order)."""
        newest = latest_rows(versions, ["order_id"], "updated_at")
        known = self.known_places(versions).select("order_id", F.struct(*PLACES[1:]).alias("was"))
        return (newest.join(known, "order_id", "left")
                .where(F.col("was").isNull() | (F.col("updated_at") > F.col("was.updated_at"))))

    def file(self, **rows: DataFrame) -> set[dt.date]:
        """File newly recorded rows of the tables named, and return the days whose rows changed,
        days that orders left included.

        Call `settle` with the same orders when everything that follows from these days is done. If
        the work stops before that, filing the same rows again gives the same days again.
        """
        def add(name: str, new: DataFrame) -> list[dt.date | None]:
            if name != "deliveries":
                return self.days[name].add(new)
            was = F.when(F.col("was").isNotNull(), F.array(F.to_date("was.scheduled_time"))).otherwise(F.array().cast("array<date>"))
            return self.days[name].add(self.changed_orders(new), was)

        touched = set().union(*at_once(*(partial(add, name, new) for name, new in rows.items())))
        return touched - {None}

    def settle(self, deliveries: DataFrame) -> None:
        """Remember where the orders of the versions filed last are now."""
        self.places.merge_latest(deliveries.select(*PLACES))

    def load(self, sources: Sources) -> "CurrentInputs":
        """File everything that `sources` hold, for example the versions recorded since the last night."""
        self.file(**{t: getattr(sources, t) for t in VERSIONED})
        self.settle(sources.deliveries)
        return self

    def between(self, sources: Sources, first: dt.date, last: dt.date) -> Sources:
        """`sources` with only the current rows of the days from `first` to `last`."""
        return sources.replace(**{t: table.rows_between(first, last) for t, table in self.days.items()})

    def frames(self, sources: Sources, first: dt.date, last: dt.date, policy: RatingPolicy = DEFAULT_POLICY) -> RatingFrames:
        """The rating's views of those days. Riders, sellers and the other dimensions come from `sources`."""
        return RatingFrames(self.between(sources, first, last), policy, current_inputs=True)


class CohortTotals:
    """Daily totals of both calibration cohorts, corrected for the days that change.

    There are two short rows a day, so a calibration reads 30 days of totals, not of orders.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = T.StructType.fromDDL("date date, cohort string, orders bigint, attendance decimal(38,2), days bigint")
        self.totals = KeyedTable(spark, path, schema, ["date", "cohort"], buckets=1)

    def refresh(self, inputs: CurrentInputs, sources: Sources, days: set[dt.date],
                policy: RatingPolicy = DEFAULT_POLICY) -> None:
        """Sum the cohorts of `days` anew from the current rows of those days."""
        if not days:
            return
        mix = calibration.order_day_mix(inputs.days["deliveries"].rows_of_days(days), sources.sellers, policy)
        weights = attendance_weight(inputs.days["attendance"].rows_of_days(days), sources.riders, sources.rider_profiles)
        fresh = calibration.cohort_day_totals(mix, weights)
        every = [(day, cohort) for day in sorted(days) for cohort in calibration.COHORTS]
        gone = fresh.sparkSession.createDataFrame(every, "date date, cohort string").join(fresh, ["date", "cohort"], "left_anti")
        self.totals.replace_keys(fresh, gone)

    def weights(self, first_run: dt.date, last_run: dt.date, policy: RatingPolicy = DEFAULT_POLICY) -> DataFrame:
        """The calibrated grocery weight of every run date, as `calibration.calibrated_weights` gives it."""
        window = F.col("date").between(F.lit(first_run - dt.timedelta(days=policy.calibration_days)), F.lit(last_run))
        return calibration.calibrated_weights(
            calibration.cohort_efficiency_by_run_date(self.totals.read().where(window), first_run, last_run, policy), policy)
