"""Quarantine of unusable source rows, and a rating over what is left."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import functions as F

from courier_scorecard.plans import queries as q
from courier_scorecard.schemas import SOURCE_SCHEMAS
from courier_scorecard.sources.tables import load_sources, table_path

T = dt.datetime(2025, 3, 1, 12)
LATER = T + dt.timedelta(microseconds=1)


def test_unusable_orders_are_kept_whole(spark, small, tmp_path):
    sources = load_sources(spark, small)
    rider, seller = (getattr(sources, t).where(f"{k} is not null").first()[k] for t, k in (("riders", "rider_id"), ("sellers", "seller_id")))

    def order(i, rider=rider, seller=seller, updated=T):
        return i, rider, seller, 2, 1, 5, T, LATER, updated

    rows = [order(1), order(1, updated=LATER), order(2, rider=None), order(3, rider=-1), order(4, seller=-1),
            order(5, seller=None), order(6), order(6), order(7)]
    made = sources.replace(deliveries=spark.createDataFrame(rows, SOURCE_SCHEMAS["deliveries"]))
    found = q.validate_inputs(made, str(tmp_path)).where("table_name = 'deliveries'")
    assert sorted((r["record_id"], r["rule"], r["copies"]) for r in found.collect()) == [
        (1, "superseded", 1), (2, "no_rider", 1), (3, "unknown_rider", 1), (4, "unknown_seller", 1),
        (5, "unknown_seller", 1), (6, "repeat", 2)]
    whole = spark.read.parquet(table_path(f"{tmp_path}/quarantine", "deliveries")).drop("rule", "copies")
    assert {tuple(r) for r in whole.collect()} == set(rows) - {order(1, updated=LATER), order(7)}
    usable = load_sources(spark, f"{tmp_path}/usable")
    assert sorted(tuple(r) for r in usable.deliveries.collect()) == [order(1, updated=LATER), order(6), order(7)]


def test_a_rating_runs_over_the_usable_rows(spark, small, tmp_path):
    q.validate_inputs(load_sources(spark, small), str(tmp_path))
    assert q.latest_rating(spark, f"{tmp_path}/usable").count() > 0


def test_late_rows_of_every_day_are_listed(spark, small, monkeypatch):
    sources = q.load_sources(spark, small)
    want = q.late_rows(spark, small).where("table_name = 'deliveries'").count()
    moved = sources.deliveries.withColumns({c: F.expr(f"{c} + interval 365 days") for c in ("scheduled_time", "updated_at")})
    monkeypatch.setattr(q, "load_sources", lambda *_: replace(sources, deliveries=moved))
    assert want > 0 and q.late_rows(spark, small).where("table_name = 'deliveries'").count() == want
