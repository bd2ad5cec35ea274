"""The derived frames of the rating, wired once from the source tables.

`RatingFrames` names every intermediate view (current deliveries, eligible deliveries,
summaries, scores, ...) as a lazily built DataFrame. Nothing runs until a query or a
run asks for a result, so each query only pays for the views it uses and Catalyst
sees the whole plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import attendance as att
from ..operators import deliveries as dlv
from ..operators import eligibility as elig
from ..operators import scoring
from ..operators import versions
from ..policy import DEFAULT_POLICY, RatingPolicy
from ..session import bounded_broadcast
from ..sources.tables import Sources

# At most one calibrated weight per day of the replayed range is joined onto orders.
MAX_WEIGHT_DAYS = 10_000


class RatingFrames:
    """Lazily built views of one set of sources under one policy.

    `day_weights`, when given, is a frame (date, bb_weight) of per-day grocery weights
    that replaces the policy's weight on the days it lists. `as_run` builds the views
    each daily run saw at its run time instead of the current ones. `current_inputs`
    says the deliveries and attendance sources already hold one current row per key
    (for example the tables the streaming merges keep); they are then used as they
    are, so a one-day run reads only that day's rows instead of every version.
    `window` = (first, last) limits the views to those days: only versions scheduled in
    the window are read in full, which is how a single daily run stays cheap over a
    long version history.
    """

    def __init__(self, sources: Sources, policy: RatingPolicy = DEFAULT_POLICY,
                 day_weights: DataFrame | None = None, as_run: bool = False,
                 current_inputs: bool = False, window: tuple | None = None):
        self.sources = sources
        self.policy = policy
        self.day_weights = day_weights
        self.as_run = as_run
        self.current_inputs = current_inputs
        self.window = window

    # -- current versions --------------------------------------------------------------
    @cached_property
    def current_deliveries(self) -> DataFrame:
        if self.current_inputs:
            return self.sources.deliveries
        if self.as_run:
            return versions.deliveries_as_run(self.sources.deliveries)
        if self.window is not None:
            return versions.current_deliveries_between(self.sources.deliveries, *self.window)
        return versions.current_deliveries(self.sources.deliveries)

    @cached_property
    def current_attendance(self) -> DataFrame:
        if self.current_inputs:
            return self.sources.attendance
        if self.as_run:
            return versions.attendance_as_run(self.sources.attendance)
        return versions.current_attendance(self.sources.attendance)

    @cached_property
    def tickets(self) -> DataFrame:
        t = versions.distinct_tickets(self.sources.tickets)
        return versions.tickets_as_run(t) if self.as_run else t

    # -- order side --------------------------------------------------------------------
    @cached_property
    def eligible_deliveries(self) -> DataFrame:
        s = self.sources
        return elig.eligible_deliveries(self.current_deliveries, s.riders, s.sellers,
                                        s.clusters, self.policy)

    @cached_property
    def credited(self) -> DataFrame:
        orders = self.eligible_deliveries
        weight = None
        if self.day_weights is not None:
            days = bounded_broadcast(self.day_weights.select("date", F.col("bb_weight").alias("_w")),
                                     MAX_WEIGHT_DAYS)
            orders = orders.join(days, "date", "left")
            weight = F.coalesce(F.col("_w"), F.lit(self.policy.bb_weight))
        rows = dlv.credited_deliveries(orders, self.sources.chain_slas, self.policy, weight)
        return rows.drop("_w") if weight is not None else rows

    @cached_property
    def delivery_summary(self) -> DataFrame:
        s = self.sources
        return dlv.delivery_summary(self.credited, s.riders, s.rider_profiles, s.clusters)

    # -- attendance side ---------------------------------------------------------------
    @cached_property
    def ticket_counts(self) -> DataFrame:
        return att.ticket_counts(self.tickets, self.sources.ticket_categories, self.policy,
                                 deduplicate=False)

    @cached_property
    def people(self) -> DataFrame:
        s = self.sources
        return att.rated_people(s.riders, s.clusters, s.rider_profiles, self.policy)

    @cached_property
    def attendance_summary(self) -> DataFrame:
        return att.attendance_summary(self.current_attendance, self.people, self.ticket_counts,
                                      self.policy)

    # -- scores ------------------------------------------------------------------------
    @cached_property
    def daily_score(self) -> DataFrame:
        return scoring.daily_score(self.attendance_summary, self.delivery_summary, self.policy)

    def scores_of(self, day) -> DataFrame:
        return self.daily_score.where(F.col("date") == F.lit(day))
