"""Jobs on a ratings table that earlier runs left, and comparisons of two tables."""

from __future__ import annotations

import datetime as dt

import pytest

from courier_scorecard.operators import stored_ratings
from courier_scorecard.plans import queries as q
from courier_scorecard.plans.replay import rebuild, replay_table, seeded_store

D = dt.date(2025, 3, 1)
DAY = dt.timedelta(days=1)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_rebuilding_starts_from_nothing(spark, small):
    frames = q.frames_for(spark, small)
    store = seeded_store(frames, "rebuilt")
    once = rows(rebuild(frames, store, D, D + DAY).read())
    assert once and all(r[3] >= D for r in once)
    first_day = [r for r in once if r[3] == D]
    assert all(r[16] == 0 and r[17] == r[15] for r in first_day)  # days_counted, weighted_score = score
    assert rows(rebuild(frames, store, D, D + DAY).read()) == once


def _ratings(spark, *values):
    return spark.createDataFrame([(r, D + i * DAY, x) for r, i, x in values], "rider_id long, date date, rating double")


def test_moved_riders(spark):
    standing = _ratings(spark, (1, 0, 2.0), (1, 1, 2.0), (1, 2, 2.0), (2, 0, 3.0), (3, 0, None), (4, 0, 1.0))
    calibrated = _ratings(spark, (1, 0, 2.2), (1, 1, 1.7), (1, 2, 2.3), (2, 0, 3.1), (3, 0, 4.0), (4, 0, 0.8))
    got = rows(stored_ratings.moved_riders(standing, calibrated))
    assert got == [(1, 3, D, D + DAY, 2.0, 1.7, -0.3), (4, 1, D, D, 1.0, 0.8, -0.2)]
    assert [r[0] for r in rows(stored_ratings.moved_riders(standing, calibrated, 0.2))] == [1]


def test_lost_order_impact(spark):
    plain = _ratings(spark, (1, 0, 1.0), (1, 1, 1.0), (1, 2, 1.0), (2, 0, None), (3, 0, None))
    counted = _ratings(spark, (1, 0, 1.0), (1, 1, 1.5), (1, 2, 1.2), (2, 0, None), (3, 0, 0.4))
    lost = _ratings(spark, (1, 1, 0.0), (1, 1, 0.0), (3, 0, 0.0)).select("rider_id", "date")
    got = rows(stored_ratings.lost_order_impact(plain, counted, lost))
    assert got == [(1, D + DAY, 1.0, 1.5, 0.5, D + DAY), (1, D + 2 * DAY, 1.0, 1.2, 0.2, D + DAY), (3, D, None, 0.4, None, D)]


def test_city_overview_ignores_case_and_outer_spaces(spark):
    ratings = _ratings(spark, (1, 0, 5.0), (2, 0, -1.0), (3, 0, 2.0), (4, 0, None))
    homes = spark.createDataFrame([(1, "Varnapur "), (2, "VARNAPUR"), (3, None)], "rider_id long, city string")
    got = rows(stored_ratings.city_daily_ratings(ratings, homes))
    assert got == [("VARNAPUR", D, 2, 2.0, -1.0, 5.0, 1, 1), (None, D, 2, 2.0, 2.0, 2.0, 0, 0)]
