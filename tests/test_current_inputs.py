"""Current inputs by day: the same results as from all versions, from one day's files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from courier_scorecard.plans import queries as q
from courier_scorecard.plans.current import VERSIONED, CurrentInputs
from courier_scorecard.session import bounded_broadcast

DAY = dt.date(2025, 3, 10)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_a_day_is_rated_from_its_own_files(spark, odd, scratch):
    sources = q.load_sources(spark, odd)
    inputs = CurrentInputs(spark, f"{scratch}/inputs")
    # Recorded in two portions, the later one first.
    for late in (True, False):
        inputs.load(sources.replace(**{t: getattr(sources, t).where((F.col(VERSIONED[t][1]) >= F.lit(DAY)) == late) for t in VERSIONED}))
    scores = inputs.frames(sources, DAY, DAY).scores_of(DAY)
    assert rows(scores) == rows(q.frames_for(spark, odd).scores_of(DAY)) and scores.count() > 0
    for table in VERSIONED:
        files = [f for f in scores.inputFiles() if f"/inputs/{table}/" in f]
        assert files and all(f"_day={DAY}" in f for f in files)
    assert not any("deliveries.parquet" in f for f in scores.inputFiles())
    run = q.latest_rating(spark, odd, DAY, inputs)
    assert {f.rsplit("/", 2)[1] for f in run.inputFiles() if "/inputs/deliveries/" in f} == {f"_day={DAY}"}
    assert rows(run) == rows(q.latest_rating(spark, odd, DAY))


def test_a_table_that_grew_is_not_broadcast(spark, scratch):
    def hinted():
        plan = bounded_broadcast(spark.read.parquet(f"{scratch}/t"), 5)
        return "broadcast" in plan._jdf.queryExecution().analyzed().toString()
    spark.range(3).coalesce(1).write.parquet(f"{scratch}/t")
    assert hinted()
    spark.range(1000).coalesce(1).write.mode("append").parquet(f"{scratch}/t")
    assert not hinted()
