"""One-pass replays against the daily runs, and the reports built on them against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from courier_scorecard.operators.whole_range import monthly_scorecard, replayed_scores, smoothing_backtest
from courier_scorecard.plans import queries as q
from courier_scorecard.plans.replay import replay_table
from courier_scorecard.policy import DEFAULT_POLICY

FIRST, LAST = dt.date(2025, 3, 1), dt.date(2025, 3, 8)
DAY = dt.timedelta(days=1)
COLUMNS = ["rider_id", "date", "attendance_status", "score", "weighted_score", "days_counted", "rating"]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def scored(spark, odd, tmp_path_factory):
    """Frames of the odd tables, with the daily scores read from a file."""
    frames = q.frames_for(spark, odd)
    path = str(tmp_path_factory.mktemp("scores") / "scores")
    frames.daily_score.write.parquet(path)
    return frames, spark.read.parquet(path)


def test_one_pass_equals_the_daily_runs_for_any_weight(spark, odd, scored):
    frames, scores = scored
    state = frames.sources.rating_state
    for weight in (0.3, 0.8):
        policy = replace(DEFAULT_POLICY, smoothing_alpha=weight)
        table = replay_table(q.RatingFrames(frames.sources, policy), FIRST, LAST).where(F.col("date") >= F.lit(FIRST))
        once = replayed_scores(scores, state, FIRST, LAST, weights=[0.3, 0.8, 0.80])
        assert rows(once.where(F.col("smoothing_weight") == weight).select(*COLUMNS)) == rows(table.select(*COLUMNS))


def _scores(spark, *values):
    return spark.createDataFrame([(r, FIRST + i * DAY, s, x) for r, i, s, x in values],
                                 "rider_id long, date date, attendance_status int, score double")


def _state(spark, *values):
    return spark.createDataFrame([(r, FIRST + i * DAY, w, k, x) for r, i, w, k, x in values],
                                 "rider_id long, date date, weighted_score double, days_counted long, rating double")


def test_history_outlives_a_day_off(spark):
    scores = _scores(spark, (1, 0, 0, 10.0), (1, 3, 0, 50.0), (1, 4, 1, 0.0), (2, 1, 0, 7.0))
    state = _state(spark, (1, -1, 40.0, 5, 1.7), (2, -9, 20.0, 1, 1.0))

    def steps(**options):
        return [(r.rider_id, r.date.day, r.weighted_score, r.days_counted, r.step)
                for r in sorted(replayed_scores(scores, state, FIRST, LAST, **options).collect())]
    assert steps() == [(1, 1, 31.0, 6, "updated"), (1, 4, 50.0, 0, "restarted"), (1, 5, 50.0, 0, "carried"), (2, 2, 7.0, 0, "restarted")]
    assert steps(keep_history=True) == [(1, 1, 31.0, 6, "updated"), (1, 4, 36.7, 7, "updated"), (1, 5, 36.7, 7, "carried"), (2, 2, 13.5, 2, "updated")]


def test_restart_impact_laws(spark, odd):
    found = q.restart_rating_impact(spark, odd).collect()
    assert found and all(r.restart_date is not None and r.restart_date <= r.date and r.rating != r.rating_with_history for r in found)


def test_backtest_equals_plain_python(scored):
    frames, scores = scored
    state, weights = frames.sources.rating_state, (0.1, 0.3, 0.9, 0.30)
    known = {(None, r.rider_id, r.date): r for r in state.where(F.col("date") == F.lit(FIRST - DAY)).collect()}
    replayed = {(float(r.smoothing_weight), r.rider_id, r.date): r for r in replayed_scores(scores, state, FIRST, LAST, weights=weights).collect()}
    errors = defaultdict(list)
    for (weight, rider, date), r in replayed.items():
        before = replayed.get((weight, rider, date - DAY)) or known.get((None, rider, date - DAY))
        if before and r.attendance_status not in (1, 3, 5) and None not in (r.score, before.weighted_score):
            errors[weight].append(r.score - before.weighted_score)
    got = {float(r.smoothing_weight): r for r in smoothing_backtest(scores, state, FIRST, LAST, weights).collect()}
    assert set(got) == {0.1, 0.3, 0.9} and len({r.days for r in got.values()}) == 1
    for weight, e in errors.items():
        assert got[weight].days == len(e)
        assert got[weight].mean_abs_error == pytest.approx(sum(map(abs, e)) / len(e))
        assert got[weight].rmse == pytest.approx(math.sqrt(sum(x * x for x in e) / len(e)))
    nothing = smoothing_backtest(scores.where("rider_id is null"), state, FIRST, LAST, weights)
    assert [(r.days, r.mean_abs_error, r.rmse) for r in nothing.collect()] == [(0, None, None)] * 3


def test_monthly_scorecard(spark, small):
    days = [(1, dt.date(2025, 3, 30), 0, 8.5, 4.0, 1, 2.0), (1, dt.date(2025, 3, 31), 2, 4.0, 0.5, 0, 2.5), (1, dt.date(2025, 4, 2), 7, 0.5, 0.0, 2, 0.0),
            (2, dt.date(2025, 4, 1), 5, 9.0, 0.0, 0, 0.0)]
    scores = spark.createDataFrame(days, "rider_id long, date date, attendance_status int, total_hours double, n_order_count double, "
                                         "tickets_count long, delivery_sla double")
    ratings = spark.createDataFrame([(r, d, x) for (r, d, *_), x in zip(days, (1.0, 2.0, 2.3, None))], "rider_id long, date date, rating double")
    state = spark.createDataFrame([(1, dt.date(2025, 2, 28), 2.6)], "rider_id long, date date, rating double")
    march, april = dt.date(2025, 3, 1), dt.date(2025, 4, 1)
    assert rows(monthly_scorecard(scores, ratings, state)) == [
        (1, march, 2, 1, 1, 0, 12.5, 4.5, 1, 1.0, dt.date(2025, 3, 31), 2.0, -0.6),
        (1, april, 1, 0, 0, 0, 0.5, 0.0, 2, 0.0, dt.date(2025, 4, 2), 2.3, 0.3),
        (2, april, 1, 0, 0, 1, 9.0, 0.0, 0, 0.0, dt.date(2025, 4, 1), None, None)]
    whole = q.monthly_scorecard(spark, small)
    assert whole.agg(F.sum("rated_days")).first()[0] == q.daily_score(spark, small).count()
