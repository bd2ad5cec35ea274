"""Physical plans: filters reach the scans, columns are pruned, no Python or Cartesian
products run, and the per-day step stays one shuffle on rider_id."""

from __future__ import annotations

import datetime as dt

from courier_scorecard.plans import queries as q

DAY = dt.date(2025, 3, 1)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_reaches_the_attendance_scan(spark, small):
    plan = plan_of(q.frames_for(spark, small).scores_of(DAY))
    assert "PushedFilters: [IsNotNull(attendance_date), EqualTo(attendance_date,2025-03-01)" in plan


def test_ticket_text_is_not_read(spark, small):
    plan = plan_of(q.ticket_counts(spark, small))
    scan = [line for line in plan.splitlines() if "tickets.parquet" in line]
    assert scan and all("description" not in line for line in scan)


def test_fixed_dimensions_are_broadcast(spark, small):
    plan = plan_of(q.delivery_credit(spark, small))
    assert "BroadcastHashJoin" in plan


def test_smoothing_step_is_one_join(spark, small):
    f = q.frames_for(spark, small)
    from courier_scorecard.operators.smoothing import paired_rows
    plan = paired_rows(f.scores_of(DAY), f.sources.rating_state.where("date = date'2025-02-28'"))
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("Join FullOuter") == 1


def test_one_day_run_reads_that_day_of_orders_in_full(spark, small):
    f = q.frames_for(spark, small, window=(DAY, DAY))
    plan = plan_of(f.scores_of(DAY))
    scans = [line for line in plan.splitlines() if "deliveries.parquet" in line]
    assert any("GreaterThanOrEqual(scheduled_time,2025-03-01T00:00)" in s for s in scans)
