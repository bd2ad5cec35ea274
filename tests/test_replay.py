"""Replays against a row-by-row pandas version of consecutive daily runs, and the
replay's laws: pieces equal the whole, a stopped replay resumes to the same table."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from courier_scorecard.plans import queries as q
from courier_scorecard.plans.replay import replay, seeded_store
from courier_scorecard.schemas import RATING_COLUMNS

from . import brute_force

FIRST = dt.date(2025, 3, 1)
LAST = dt.date(2025, 3, 10)


def _value(v):
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    return v.item() if hasattr(v, "item") else v


def _sorted(rows):
    rows = [tuple(_value(v) for v in r) for r in rows]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def _rows(df):
    return _sorted(tuple(r) for r in df.select(*RATING_COLUMNS).collect())


def _brute(spark, base, first, last):
    frames = q.frames_for(spark, base)
    scores = frames.daily_score.where(F.col("date").between(F.lit(first), F.lit(last))).toPandas()
    state = frames.sources.rating_state.toPandas()
    out = brute_force.replay(scores, state, first, last)
    out = out[out["date"] >= first - dt.timedelta(days=1)]
    return _sorted(out[list(RATING_COLUMNS)].itertuples(index=False))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_equals_daily_runs(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    got = _rows(q.rating_replay(spark, base, FIRST, LAST))
    assert got == _brute(spark, base, FIRST, LAST)


def test_pieces_equal_the_whole(spark, small):
    frames = q.frames_for(spark, small)
    whole = seeded_store(frames)
    replay(frames, whole, FIRST, LAST)
    pieces = seeded_store(frames)
    replay(frames, pieces, FIRST, dt.date(2025, 3, 4))
    replay(frames, pieces, dt.date(2025, 3, 5), LAST)
    assert _rows(whole.read()) == _rows(pieces.read())


def test_stopped_replay_resumes(spark, small):
    frames = q.frames_for(spark, small)
    whole = seeded_store(frames)
    replay(frames, whole, FIRST, LAST)
    stopped = seeded_store(frames)
    replay(frames, stopped, FIRST, dt.date(2025, 3, 5))
    # Made-up rows of an unrecorded day, as a write that died part-way leaves them.
    junk = stopped.read_day(dt.date(2025, 3, 5)).withColumn("date", F.lit(dt.date(2025, 3, 6)))
    stopped.table.write(junk.withColumn("score", F.lit(-1.0)))
    assert stopped.table.unused_folders() and stopped.read_day(dt.date(2025, 3, 6)).count() == 0
    assert stopped.last_completed_day() == dt.date(2025, 3, 5)
    replay(frames, stopped, FIRST, LAST)
    assert _rows(stopped.read()) == _rows(whole.read())


def test_upsert_twice_equals_once(spark, small):
    frames = q.frames_for(spark, small)
    rows = q.daily_rating(spark, small)
    once, twice = seeded_store(frames), seeded_store(frames)
    days = [FIRST - dt.timedelta(days=1), FIRST]
    once.upsert(rows, days)
    twice.upsert(rows, days)
    twice.upsert(rows, days)
    assert _rows(once.read()) == _rows(twice.read())
    untouched = frames.sources.rating_state.join(rows.select("rider_id", "date"), ["rider_id", "date"], "left_anti")
    assert set(_rows(untouched)) <= set(_rows(once.read()))
