"""Storage round trips and properties of the stored ratings."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from courier_scorecard.operators import quality
from courier_scorecard.plans import queries as q
from courier_scorecard.schemas import  STORED_RATING_SCHEMA
from courier_scorecard.sources.ratings_store import RatingsTable
from courier_scorecard.sources.tables import load_sources

D = dt.date(2025, 3, 1)


def _row(rider, city, score):
    return (rider, 2, city, D, 0, 8.5, 0.5, 4.2, 1, 0, 0, 3, 3.2, 0.8, 0, score, 0, score, 2.2)


def test_ratings_table_registers_in_the_catalog(spark, scratch):
    store = RatingsTable(spark, f"{scratch}/ratings").create()
    rows = spark.createDataFrame([(1, 2, "Ulo", D, 0, 8, 0.5, 4, 1, 0, 0, 3, 3.2, 0.8, 0, 58.9, 0, 58.9, 2.2)],
                                 STORED_RATING_SCHEMA)
    store.upsert(rows, [D])
    store.register("ratings_check")
    assert spark.sql("SELECT count(*) FROM ratings_check WHERE date = date'2025-03-01'").first()[0] == 1
    store.unregister("ratings_check")
    assert store.read().count() == 1


def test_results_do_not_depend_on_partitioning(spark, small):
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))
    s = load_sources(spark, small)
    shuffled = s.replace(deliveries=s.deliveries.repartition(7, "seller_id"),
                         attendance=s.attendance.repartition(5), tickets=s.tickets.repartition(3))
    base = q.RatingFrames(s).daily_score
    again = q.RatingFrames(shuffled).daily_score
    assert rows(base) == rows(again)


def test_ratings_never_exceed_five(spark, odd):
    assert q.cold_start_rating(spark, odd).agg(F.max("rating")).first()[0] <= 5.0


def test_repeated_dimension_keys_are_refused(spark, small):
    s = load_sources(spark, small)
    quality.require_unique_keys(s)
    with pytest.raises(ValueError, match="riders"):
        quality.require_unique_keys(s.replace(riders=s.riders.unionByName(s.riders.limit(1))))


def test_ingest_copies_tables_with_declared_schemas(spark, odd, scratch):
    from courier_scorecard.sources import ingest
    s = load_sources(spark, odd)
    tables = {name: getattr(s, name) for name in ingest.INGESTED_TABLES}
    summary = {r.table_name: r.rows for r in ingest.ingest(spark, tables, f"{scratch}/copy").collect()}
    for name, df in tables.items():
        copy = ingest.read_ingested(spark, f"{scratch}/copy", name)
        assert copy.schema == df.schema
        assert summary[name] == df.count()
        assert sorted(map(tuple, copy.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
