"""One daily run: rate day D against the stored state of D - 1 and upsert the result.

The run reads the stored rows of the state day (one partition), pairs them with the
rated day's scores in one join on rider_id, and upserts each rider's latest row:
the new row of D, or the carried state row of D - 1 with its rating recomputed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import smoothing
from ..policy import DEFAULT_POLICY, RatingPolicy
from ..session import materialize
from ..sources.ratings_store import RatingsTable

ONE_DAY = dt.timedelta(days=1)


@dataclass
class DayResult:
    """What one run produced: the step's rows and the published rows, before storage form."""
    day: dt.date
    paired: DataFrame

    @property
    def step_rows(self) -> DataFrame:
        return smoothing.rating_step(self.paired)

    @property
    def latest(self) -> DataFrame:
        return smoothing.latest_rating(self.paired)


def prior_state(stored: DataFrame, day: dt.date) -> DataFrame:
    """Stored rows of the state day D - 1, as the run for rated day D reads them."""
    return stored.where(F.col("date") == F.lit(day - ONE_DAY))


def rate_day(day_scores: DataFrame, state_rows: DataFrame,
             policy: RatingPolicy = DEFAULT_POLICY) -> DayResult:
    """The pure part of a run: no storage is touched."""
    return DayResult(None, smoothing.paired_rows(day_scores, state_rows, policy))


def run_day(store: RatingsTable, day_scores: DataFrame, day: dt.date,
            policy: RatingPolicy = DEFAULT_POLICY, keep: bool = False) -> DayResult:
    """Rate `day`, write its rows into `store` as a completed day.

    `day_scores` are the daily scores of `day`. With `keep`, the paired rows are
    checkpointed before the write so results can be read from exactly what was
    written after the state partition has been replaced.
    """
    state = store.read_day(day - ONE_DAY)
    paired = smoothing.paired_rows(day_scores, state, policy)
    if keep:
        paired = materialize(paired)
    store.write_run(smoothing.stored_rows(paired), day)
    return DayResult(day, paired)
