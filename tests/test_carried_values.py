"""Values that earlier steps must carry unchanged."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from courier_scorecard.functions.rules import whole_minutes
from courier_scorecard.operators.stored_ratings import cluster_rating_rank


def test_minutes_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    start, end = dt.datetime(2025, 3, 9, 1, 30), dt.datetime(2025, 3, 9, 3, 25, 59)
    df = spark.createDataFrame([(start, end), (end, start), (None, end)], "a timestamp_ntz, b timestamp_ntz")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [r[0] for r in df.select(whole_minutes(F.col("a"), F.col("b"))).collect()] == [115, -115, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_rows_without_a_score_are_ranked_last(spark):
    day = dt.date(2025, 3, 1)
    df = spark.createDataFrame([(1, 5, day, 2.0, 1.0), (2, 5, day, None, None), (3, 5, day, 1.0, 1.0)],
                               "rider_id long, cluster_id long, date date, weighted_score double, rating double")
    ranks = {r["rider_id"]: (r["rank_in_cluster"], r["riders_in_cluster"]) for r in cluster_rating_rank(df).collect()}
    assert ranks == {3: (1, 3), 1: (2, 3), 2: (3, 3)}
