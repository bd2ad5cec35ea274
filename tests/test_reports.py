"""Reports, stage counts, ranks and approximations against brute-force versions."""

from __future__ import annotations

import datetime as dt
import math
import threading

import pandas as pd

from courier_scorecard.operators import deliveries as dlv
from courier_scorecard.operators import smoothing, stored_ratings
from courier_scorecard.plans import queries as q
from courier_scorecard.schemas import STORED_RATING_SCHEMA

D = dt.date(2025, 3, 1)


def _ratings_like(spark, folder):
    """Cold-start ratings of all days have the ratings layout and many cluster-days."""
    return q.cold_start_rating(spark, folder)


def test_cluster_rank_and_overview(spark, odd):
    ratings = _ratings_like(spark, odd)
    pdf = ratings.toPandas()
    pdf["rank"] = pdf.groupby(["cluster_id", "date"])["weighted_score"].rank(method="min").astype(int)
    pdf["n"] = pdf.groupby(["cluster_id", "date"])["rider_id"].transform("size")
    got = {(r.rider_id, r.date): (r.rank_in_cluster, r.riders_in_cluster)
           for r in stored_ratings.cluster_rating_rank(ratings).collect()}
    assert got == {(r.rider_id, r.date): (r.rank, r.n) for r in pdf.itertuples()}
    overview = {(r.cluster_id, r.date): (r.riders, r.top_rated, r.below_zero, round(r.avg_rating, 9))
                for r in stored_ratings.cluster_daily_ratings(ratings).collect()}
    g = pdf.groupby(["cluster_id", "date"])["rating"]
    expected = {k: (len(v), int((v == 5.0).sum()), int((v < 0).sum()), round(v.mean(), 9)) for k, v in g}
    assert overview == expected


def _within_rank(values, q_, estimate):
    """The estimate is one of the values, and a rank it spans (equal values share the
    ranks they span) is within ceil(0.01 n) of ceil(q n)."""
    values = sorted(values)
    n = len(values)
    target, slack = math.ceil(q_ * n), math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return bool(ranks) and min(ranks) - slack <= target <= max(ranks) + slack


def test_approx_rating_quantiles(spark, small):
    ratings = _ratings_like(spark, small)
    groups = ratings.toPandas().groupby(["cluster_id", "date"])["rating"].apply(list).to_dict()
    for r in stored_ratings.approx_rating_quantiles(ratings).collect():
        values = groups[(r.cluster_id, r.date)]
        assert r.riders == len(values)
        assert r.p25 <= r.p50 <= r.p75
        for q_, est in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _within_rank(values, q_, est)


def test_approx_delivery_minutes_and_active_riders(spark, small):
    f = q.frames_for(spark, small)
    credit = dlv.delivery_credit(f.credited).toPandas()
    timed = credit[credit["minutes"].notna()]
    chains = f.eligible_deliveries.select("order_id", "chain_id").toPandas()
    timed = timed.merge(chains, on="order_id")
    groups = {(None if pd.isna(k) else int(k)): list(v) for k, v in timed.groupby("chain_id", dropna=False)["minutes"]}
    for r in dlv.approx_delivery_minutes(f.credited).collect():
        values = groups[r.chain_id]
        assert r.orders == len(values) and r.p50_minutes <= r.p90_minutes
        assert _within_rank(values, 0.5, r.p50_minutes) and _within_rank(values, 0.9, r.p90_minutes)
    eligible = f.eligible_deliveries.toPandas()
    exact = eligible.groupby(["cluster_id", "date"]).agg(orders=("order_id", "size"), riders=("rider_id", "nunique"))
    for r in dlv.approx_active_riders(f.eligible_deliveries).collect():
        e = exact.loc[(r.cluster_id, r.date)]
        assert r.orders == e.orders
        assert abs(r.active_riders - e.riders) <= math.ceil(0.05 * e.riders)


def test_rating_changes(spark):
    rows = [(1, 2, "Ulo", dt.date(2025, 2, 28), 0, 8, 0.0, 0, 0, 0, 0, 0, 0.0, 0.0, 0, 0.0, 0, 0.0, 2.25),
            (1, 2, "Ulo", D, 0, 8, 0.0, 0, 0, 0, 0, 0, 0.0, 0.0, 0, 0.0, 0, 0.0, 2.5),
            (1, 2, "Ulo", dt.date(2025, 3, 3), 0, 8, 0.0, 0, 0, 0, 0, 0, 0.0, 0.0, 0, 0.0, 0, 0.0, 1.0)]
    table = spark.createDataFrame(rows, STORED_RATING_SCHEMA)
    got = [tuple(r) for r in smoothing.rating_changes(table, D, dt.date(2025, 3, 31)).collect()]
    assert got == [(1, D, 2.25, 2.5, 0.2)]


def test_the_replays_of_a_comparison_run_side_by_side(spark, small, monkeypatch):
    both_here, replayed = threading.Barrier(2, timeout=60), q.replay_table
    monkeypatch.setattr(q, "replay_table", lambda *args: both_here.wait() >= 0 and replayed(*args))
    assert q.lost_order_rating_impact(spark, small, D, D).columns[:2] == ["rider_id", "date"]
