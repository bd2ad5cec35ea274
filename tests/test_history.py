"""What each daily run saw at its run time, late-row reruns and per-day weights."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from courier_scorecard.operators.versions import attendance_as_run, deliveries_as_run, tickets_as_run
from courier_scorecard.plans import late_rerun
from courier_scorecard.plans import queries as q
from courier_scorecard.schemas import RATING_COLUMNS, SOURCE_SCHEMAS

T = dt.datetime


def test_runs_see_the_version_current_at_their_run_time(spark):
    rows = [
        (1, 7, 5, 2, 1, 1, T(2025, 3, 1, 9), None, T(2025, 3, 1, 9)),      # first version
        (1, 7, 5, 2, 1, 2, T(2025, 3, 1, 9), None, T(2025, 3, 1, 20)),     # seen by the run of 03-01
        (1, 7, 5, 2, 1, 7, T(2025, 3, 1, 9), None, T(2025, 3, 3, 8)),      # late: after that run
        (2, 7, 5, 2, 1, 1, T(2025, 3, 1, 9), None, T(2025, 3, 2, 0)),      # recorded at the run time
        (3, 7, 5, 2, 1, 1, T(2025, 3, 1, 9), None, T(2025, 3, 1, 10)),
        (3, 7, 5, 2, 1, 1, T(2025, 3, 2, 9), None, T(2025, 3, 1, 11)),     # moved to 03-02 before the run
    ]
    seen = deliveries_as_run(spark.createDataFrame(rows, SOURCE_SCHEMAS["deliveries"]))
    got = sorted((r.order_id, r.status, r.scheduled_time.date()) for r in seen.collect())
    assert got == [(1, 2, dt.date(2025, 3, 1)), (3, 1, dt.date(2025, 3, 2))]


def test_marks_and_tickets_recorded_after_the_run_are_unseen(spark):
    d = dt.date(2025, 3, 1)
    marks = spark.createDataFrame([(7, d, 0, 8.0, T(2025, 3, 1, 18)), (7, d, 2, 8.0, T(2025, 3, 2, 1)),
                                   (8, d, 0, 8.0, T(2025, 3, 4))], SOURCE_SCHEMAS["attendance"])
    assert [(r.rider_id, r.status) for r in attendance_as_run(marks).collect()] == [(7, 0)]
    tickets = spark.createDataFrame([(1, 7, T(2025, 3, 1, 9), 1, None, T(2025, 3, 1, 23)),
                                     (2, 7, T(2025, 3, 1, 9), 1, None, T(2025, 3, 2, 0))],
                                    SOURCE_SCHEMAS["tickets"])
    assert [r.ticket_id for r in tickets_as_run(tickets).collect()] == [1]


def test_rerun_changes_turn_the_original_into_the_rerun(spark, small):
    first, last = dt.date(2025, 3, 1), dt.date(2025, 3, 6)
    as_run = q.frames_for(spark, small, as_run=True)
    current = q.frames_for(spark, small)
    diff, store = late_rerun.late_row_rerun(as_run, current, first, last)
    expected = q.rating_replay(spark, small, first, last)

    def rows(df):
        return sorted((tuple(r) for r in df.select(*RATING_COLUMNS).collect()),
                      key=lambda r: tuple((v is None, str(v)) for v in r))
    after = store.read().where(F.col("date") >= F.lit(first - dt.timedelta(days=1)))
    assert rows(after) == rows(expected)
    assert diff.where("change = 'removed'").count() == 0
    assert diff.count() > 0


def test_day_weights_equal_a_policy_with_that_weight(spark, small):
    day = dt.date(2025, 3, 3)
    weights = spark.createDataFrame([(day, 1.13)], "date date, bb_weight double")
    by_day = q.frames_for(spark, small, day_weights=weights).scores_of(day)
    frames = q.frames_for(spark, small)
    frames.policy = frames.policy.with_bb_weight(1.13)
    by_policy = frames.scores_of(day)

    def rows(df):
        return sorted(tuple(r) for r in df.collect())
    assert rows(by_day) == rows(by_policy)
    other = q.frames_for(spark, small, day_weights=weights).scores_of(dt.date(2025, 3, 4))
    assert rows(other) == rows(q.frames_for(spark, small).scores_of(dt.date(2025, 3, 4)))


def test_windowed_current_versions_handle_rescheduled_orders(spark, odd):
    from courier_scorecard.operators.versions import current_deliveries, current_deliveries_between
    rows = [
        (1, 7, 5, 2, 1, 1, T(2025, 3, 1, 9), None, T(2025, 3, 1, 9)),
        (1, 7, 5, 2, 1, 1, T(2025, 3, 5, 9), None, T(2025, 3, 1, 10)),   # moved out of the window
        (2, 7, 5, 2, 1, 1, T(2025, 3, 5, 9), None, T(2025, 3, 1, 9)),
        (2, 7, 5, 2, 1, 3, T(2025, 3, 1, 9), None, T(2025, 3, 1, 10)),   # moved into the window
        (3, 7, 5, 2, 1, 1, T(2025, 3, 1, 9), None, T(2025, 3, 1, 9)),
        (3, 7, 5, 2, 1, 1, T(2025, 3, 1, 9), None, T(2025, 3, 1, 9)),    # exact repeat
    ]
    df = spark.createDataFrame(rows, SOURCE_SCHEMAS["deliveries"])
    day = dt.date(2025, 3, 1)
    got = sorted((r.order_id, r.status) for r in current_deliveries_between(df, day, day).collect())
    assert got == [(2, 3), (3, 1)]
    real = spark.read.parquet(f"{odd}/deliveries.parquet")
    window = (dt.date(2025, 3, 3), dt.date(2025, 3, 4))
    expected = current_deliveries(real).where(F.to_date("scheduled_time").between(*window))
    assert sorted(current_deliveries_between(real, *window).collect()) == sorted(expected.collect())


def test_rerun_starts_where_an_order_left_a_day(spark, small):
    s = q.load_sources(spark, small)
    orders = spark.createDataFrame([
        (1, 7, 5, 2, 1, 1, T(2025, 3, 2, 9), None, T(2025, 3, 1, 9)),
        (1, 7, 5, 2, 1, 1, T(2025, 3, 4, 9), None, T(2025, 3, 1, 10)),   # moved, not late
        (2, 7, 5, 2, 1, 1, T(2025, 3, 5, 9), None, T(2025, 3, 6, 1)),    # late for 03-05
    ], SOURCE_SCHEMAS["deliveries"])
    quiet = s.replace(deliveries=orders, attendance=s.attendance.limit(0), tickets=s.tickets.limit(0))
    frames = q.RatingFrames(quiet)
    assert late_rerun.earliest_touched_day(frames, dt.date(2025, 3, 1), dt.date(2025, 3, 31)) == dt.date(2025, 3, 2)
    # The order's first day lies before the range, a day that it left later lies within.
    twice = orders.where("order_id = 1").unionByName(spark.createDataFrame([
        (1, 7, 5, 2, 1, 1, T(2025, 3, 20, 9), None, T(2025, 3, 1, 11)), (3, 7, 5, 2, 1, 1, T(2025, 3, 10, 9), None, T(2025, 3, 12, 1))],
        SOURCE_SCHEMAS["deliveries"]))
    frames = q.RatingFrames(quiet.replace(deliveries=twice))
    assert late_rerun.earliest_touched_day(frames, dt.date(2025, 3, 3), dt.date(2025, 3, 31)) == dt.date(2025, 3, 4)
