"""Ready-to-run jobs over a folder of source tables.

Every function takes a SparkSession and the folder holding the source tables (one
Parquet data set per table, see `sources.tables`) and returns a DataFrame. Date
parameters default to the span of the bundled example tables: activity from
2025-03-01 to 2025-04-30 with the stored state of 2025-02-28.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import attendance as att
from ..operators import deliveries as dlv
from ..operators import eligibility as elig
from ..operators import quality, scoring, smoothing, stored_ratings, whole_range
from ..operators.stored_ratings import in_range
from ..policy import DEFAULT_POLICY
from ..session import at_once, work_path
from ..sources import ingest
from ..sources.tables import Sources, load_sources, table_path
from . import late_rerun
from .current import CurrentInputs
from .daily import ONE_DAY, prior_state, rate_day, run_day
from .frames import RatingFrames
from .replay import replay, replay_table, seeded_store

FIRST_DAY = dt.date(2025, 3, 1)
LAST_DAY = dt.date(2025, 4, 30)


def frames_for(spark: SparkSession, base_dir: str, **kwargs) -> RatingFrames:
    return RatingFrames(load_sources(spark, base_dir), DEFAULT_POLICY, **kwargs)


# -- current versions and dimensions ----------------------------------------------------

def current_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest version of every order."""
    return frames_for(spark, base_dir).current_deliveries


def current_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest attendance mark of every rider-day."""
    return frames_for(spark, base_dir).current_attendance


def eligible_riders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Riders whose days are rated: active, not a house account, in a usable home cluster;
    has_profile tells whether a profile matches.
    """
    s = load_sources(spark, base_dir)
    return elig.eligible_riders(s.riders, s.clusters, s.rider_profiles)


def rider_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rider with the profile attributes reports show (name, city, role, shift), NULL
    without a profile.
    """
    s = load_sources(spark, base_dir)
    return elig.rider_directory(s.riders, s.rider_profiles)


def excluded_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sellers whose orders never count, with the reason: no name, or a test outlet."""
    return elig.excluded_sellers(load_sources(spark, base_dir).sellers)


def excluded_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster ids whose orders and riders are excluded, with the first matching reason."""
    s = load_sources(spark, base_dir)
    return elig.excluded_clusters(s.clusters, s.riders, s.deliveries)


def chain_sla_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delivery time limit of each seller's orders, and whether a grocery order can earn
    the reduced credit.
    """
    s = load_sources(spark, base_dir)
    return elig.chain_sla_lookup(s.sellers, s.chain_slas)


# -- attendance side ----------------------------------------------------------------------

def hours_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Working hours of each current mark, with implausible values replaced by the shift default."""
    f = frames_for(spark, base_dir)
    return att.hours_repair(f.current_attendance, f.sources.riders, f.sources.rider_profiles)


def ticket_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counted complaint tickets and their penalty points per rider-day."""
    return frames_for(spark, base_dir).ticket_counts


def attendance_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attendance side of the daily rating: one row per eligible rider-day with status,
    repaired hours and tickets.
    """
    return frames_for(spark, base_dir).attendance_summary


def attendance_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calibration weight of each current mark: present full-time 1, present part-time 0.5,
    else 0.
    """
    f = frames_for(spark, base_dir)
    return att.attendance_weight(f.current_attendance, f.sources.riders, f.sources.rider_profiles)


def attendance_status_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily counts of present, penalised, excused and other riders per home cluster."""
    return att.attendance_status_mix(frames_for(spark, base_dir).attendance_summary)


# -- order side ---------------------------------------------------------------------------

def eligible_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders that count toward a rider's rating, one row per order, over all days."""
    return frames_for(spark, base_dir).eligible_deliveries


def delivery_credit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per eligible order: category flags, volume weight, elapsed minutes, time limit and on-
    time credit.
    """
    return dlv.delivery_credit(frames_for(spark, base_dir).credited)


def delivery_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rider-day counts of eligible orders by category and the weighted order volume."""
    return dlv.delivery_mix(frames_for(spark, base_dir).credited)


def on_time_credit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rider-day sum of on-time credit, with the orders credited on time, as e-commerce, or
    not at all.
    """
    return dlv.on_time_credit(frames_for(spark, base_dir).credited)


def delivery_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order side of the daily rating: one summary per rider-day under the cluster of its
    lowest order id.
    """
    return frames_for(spark, base_dir).delivery_summary


def multi_cluster_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rider-days whose eligible orders ran in several clusters, where the summary picks one."""
    f = frames_for(spark, base_dir)
    return dlv.multi_cluster_days(f.eligible_deliveries, f.sources.riders)


def chain_on_time_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily on-time performance of eligible orders per seller chain."""
    return dlv.chain_on_time_share(frames_for(spark, base_dir).credited)


def approx_delivery_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery minutes per chain, to review time
    limits.
    """
    return dlv.approx_delivery_minutes(frames_for(spark, base_dir).credited)


def approx_active_riders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of distinct riders with eligible orders per cluster and day."""
    return dlv.approx_active_riders(frames_for(spark, base_dir).eligible_deliveries)


# -- scores and one daily run -------------------------------------------------------------

def daily_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score of every eligible rider-day from attendance, hours, tickets and the matching order
    summary.
    """
    return frames_for(spark, base_dir).daily_score


def cold_start_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating of every eligible rider-day as if the rider had no stored history."""
    return scoring.cold_start_rating(frames_for(spark, base_dir).daily_score)


def lost_order_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rider-days whose eligible orders never reach the rating, and why."""
    f = frames_for(spark, base_dir)
    return scoring.lost_order_days(f.delivery_summary, f.attendance_summary)


def prior_state_read(spark: SparkSession, base_dir: str,
                     run_date: dt.date = FIRST_DAY + ONE_DAY) -> DataFrame:
    """Stored rows of the state day of the run on `run_date` (rated day run_date - 1)."""
    return prior_state(load_sources(spark, base_dir).rating_state, run_date - ONE_DAY)


def _day_frames(spark: SparkSession, base_dir: str, day: dt.date, inputs: CurrentInputs | None) -> RatingFrames:
    """The views of one day: from `inputs`, whose files of that day are all that is read, or else
    from all versions in the source tables."""
    if inputs is not None:
        return inputs.frames(load_sources(spark, base_dir), day, day)
    return frames_for(spark, base_dir, window=(day, day))


def _first_run(spark: SparkSession, base_dir: str, day: dt.date, inputs: CurrentInputs | None):
    f = _day_frames(spark, base_dir, day, inputs)
    return rate_day(f.scores_of(day), prior_state(f.sources.rating_state, day))


def rating_step(spark: SparkSession, base_dir: str, day: dt.date = FIRST_DAY,
                inputs: CurrentInputs | None = None) -> DataFrame:
    """Smoothing step of rated day `day` against the stored state of the day before."""
    return _first_run(spark, base_dir, day, inputs).step_rows


def latest_rating(spark: SparkSession, base_dir: str, day: dt.date = FIRST_DAY,
                  inputs: CurrentInputs | None = None) -> DataFrame:
    """The rows the run for rated day `day` publishes, before storage form."""
    return _first_run(spark, base_dir, day, inputs).latest


def carried_riders(spark: SparkSession, base_dir: str, first: dt.date = FIRST_DAY,
                   last: dt.date = LAST_DAY) -> DataFrame:
    """Riders whose stored row is written again under its old date because they have no rated
    day.
    """
    f = frames_for(spark, base_dir)
    return smoothing.carried_riders(f.attendance_summary, f.sources.rating_state, first, last)


def state_restart_gaps(spark: SparkSession, base_dir: str,
                       state_date: dt.date = FIRST_DAY - ONE_DAY) -> DataFrame:
    """Rated days on which a rider's smoothing restarts because the day before has no stored row."""
    f = frames_for(spark, base_dir)
    return smoothing.state_restart_gaps(f.attendance_summary, f.sources.rating_state, state_date)


# -- replays ------------------------------------------------------------------------------

def rating_replay(spark: SparkSession, base_dir: str, first: dt.date = FIRST_DAY,
                  last: dt.date = LAST_DAY) -> DataFrame:
    """The ratings table consecutive daily runs over [first, last] leave behind."""
    return replay_table(frames_for(spark, base_dir), first, last)


def rating_changes(spark: SparkSession, base_dir: str, first: dt.date = FIRST_DAY,
                   last: dt.date = LAST_DAY) -> DataFrame:
    """Day-over-day change of each rider's stored rating after a replay, to spot sharp drops."""
    return smoothing.rating_changes(rating_replay(spark, base_dir, first, last), first, last)


# -- whole ranges in one pass ---------------------------------------------------------------

def restart_rating_impact(spark: SparkSession, base_dir: str, first: dt.date = FIRST_DAY,
                          last: dt.date = LAST_DAY) -> DataFrame:
    """What ratings would be if a day off did not restart a rider's smoothing."""
    f = frames_for(spark, base_dir)
    state = f.sources.rating_state
    gaps = smoothing.state_restart_gaps(f.attendance_summary, state, first - ONE_DAY)
    return whole_range.restart_impact(whole_range.replayed_scores(f.daily_score, state, first, last),
                                      whole_range.replayed_scores(f.daily_score, state, first, last, keep_history=True), gaps)


def smoothing_backtest(spark: SparkSession, base_dir: str, weights: tuple[float, ...] = tuple(i / 10 for i in range(1, 10)),
                       first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """How well the smoothed score foretells the next day's score under different smoothing weights."""
    f = frames_for(spark, base_dir)
    return whole_range.smoothing_backtest(f.daily_score, f.sources.rating_state, first, last, weights)


def monthly_scorecard(spark: SparkSession, base_dir: str, first: dt.date = FIRST_DAY,
                      last: dt.date = LAST_DAY) -> DataFrame:
    """Each rider's month in one row, for reviews."""
    f = frames_for(spark, base_dir)
    state = f.sources.rating_state
    ratings = whole_range.replayed_scores(f.daily_score, state, first, last)
    return whole_range.monthly_scorecard(in_range(f.daily_score, first, last), ratings, state)


def rider_rating_history(spark: SparkSession, base_dir: str, rider_id: int | None = None, first: dt.date = FIRST_DAY,
                         last: dt.date = LAST_DAY) -> DataFrame:
    """Stored ratings with the day's score and status, and whether the state was updated, carried
    over an excused day or restarted: of every rider, or of one for a support conversation."""
    f = frames_for(spark, base_dir)
    scores = f.daily_score if rider_id is None else f.daily_score.where(F.col("rider_id") == rider_id)
    return whole_range.replayed_scores(scores, f.sources.rating_state, first, last).drop("smoothing_weight")


# -- views over the replayed ratings table ------------------------------------------------

def cluster_daily_ratings(spark: SparkSession, base_dir: str, first: dt.date = FIRST_DAY,
                          last: dt.date = LAST_DAY) -> DataFrame:
    """Daily rating overview per home cluster from the replayed ratings table."""
    table = in_range(rating_replay(spark, base_dir, first, last), first, last)
    return stored_ratings.cluster_daily_ratings(table)


def city_daily_ratings(spark: SparkSession, base_dir: str, first: dt.date = FIRST_DAY,
                       last: dt.date = LAST_DAY) -> DataFrame:
    """Daily rating overview per city of the riders' profiles."""
    table = in_range(rating_replay(spark, base_dir, first, last), first, last)
    return stored_ratings.city_daily_ratings(table, rider_directory(spark, base_dir))


def lost_order_rating_impact(spark: SparkSession, base_dir: str, first: dt.date = FIRST_DAY,
                             last: dt.date = LAST_DAY) -> DataFrame:
    """What ratings would be if orders run outside the rider's home cluster counted."""
    counting = RatingFrames(load_sources(spark, base_dir), replace(DEFAULT_POLICY, home_orders_only=False))
    lost = lost_order_days(spark, base_dir).where("reason = 'cluster_mismatch'")
    # Neither replay waits for the other; only the days of each follow one another.
    rated, with_orders = at_once(lambda: rating_replay(spark, base_dir, first, last), lambda: replay_table(counting, first, last))
    return stored_ratings.lost_order_impact(
        in_range(rated, first, last), in_range(with_orders, first, last), in_range(lost, first, last))


def cluster_rating_rank(spark: SparkSession, base_dir: str, first: dt.date = FIRST_DAY,
                        last: dt.date = LAST_DAY) -> DataFrame:
    """Each rider's place within their cluster and day, lowest weighted score first."""
    table = in_range(rating_replay(spark, base_dir, first, last), first, last)
    return stored_ratings.cluster_rating_rank(table)


def approx_rating_quantiles(spark: SparkSession, base_dir: str, first: dt.date = FIRST_DAY,
                            last: dt.date = LAST_DAY) -> DataFrame:
    """Approximate rating quartiles per cluster and day from the replayed ratings table."""
    table = in_range(rating_replay(spark, base_dir, first, last), first, last)
    return stored_ratings.approx_rating_quantiles(table)


# -- one published run --------------------------------------------------------------------


def ratings_upsert(spark: SparkSession, base_dir: str, day: dt.date = FIRST_DAY,
                   inputs: CurrentInputs | None = None) -> DataFrame:
    """The stored table after upserting the run's published rows for `day`."""
    f = _day_frames(spark, base_dir, day, inputs)
    store = seeded_store(f)
    rows = rate_day(f.scores_of(day), prior_state(f.sources.rating_state, day)).latest
    store.upsert(smoothing.to_storage_form(rows), [day - ONE_DAY, day])
    return store.read()


# -- data quality -------------------------------------------------------------------------

def key_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated and missing keys in every source table, so joins cannot multiply rows unnoticed."""
    return quality.key_checks(load_sources(spark, base_dir))


def dangling_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of references that point at nothing, per referencing column."""
    return quality.dangling_references(load_sources(spark, base_dir))


def input_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined source rows with their first failing rule.

    Each table's quarantined rows are written whole under `<folder>/quarantine`, so they can
    be mended and loaded again. All source tables are written under `<folder>/usable` without
    the rows the rating cannot use; a rating over that folder sees only usable rows.
    """
    return validate_inputs(load_sources(spark, base_dir), work_path(spark, "validated"))


def validate_inputs(sources: Sources, folder: str) -> DataFrame:
    """Write `<folder>/quarantine` and `<folder>/usable`, and return the quarantine's overview."""
    spark = sources.deliveries.sparkSession
    written = {}
    for name, rows in quality.quarantined_rows(sources).items():
        rows.write.parquet(table_path(f"{folder}/quarantine", name))
        written[name] = spark.read.schema(rows.schema).parquet(table_path(f"{folder}/quarantine", name))
    usable = quality.usable_sources(sources)
    for field in fields(usable):
        getattr(usable, field.name).write.parquet(table_path(f"{folder}/usable", field.name))
    return quality.quarantine(written)


def late_rows(spark: SparkSession, base_dir: str, first: dt.date | None = None,
              last: dt.date | None = None) -> DataFrame:
    """Source rows recorded after the daily run of their day, per table, day and rider; of all days unless limited."""
    return quality.late_rows(load_sources(spark, base_dir), first, last)


# -- calibration --------------------------------------------------------------------------

CALIBRATION_RUN = dt.date(2025, 3, 31)


def _calibration_window(run_date: dt.date) -> tuple[dt.date, dt.date]:
    return run_date - dt.timedelta(days=DEFAULT_POLICY.calibration_days), run_date - ONE_DAY


def _rated_day_weights(weights: DataFrame) -> DataFrame:
    """Weights by run date T become weights of the rated day T - 1."""
    return weights.select(F.date_sub(F.col("run_date"), 1).alias("date"), "bb_weight")


def daily_rating(spark: SparkSession, base_dir: str,
                 run_date: dt.date = FIRST_DAY + ONE_DAY, inputs: CurrentInputs | None = None) -> DataFrame:
    """The rows the daily run on `run_date` upserts (storage form), on the stored state."""
    day = run_date - ONE_DAY
    f = _day_frames(spark, base_dir, day, inputs)
    store = seeded_store(f)
    result = run_day(store, f.scores_of(day), day, f.policy, keep=True)
    return smoothing.to_storage_form(result.latest)


def late_row_rerun(spark: SparkSession, base_dir: str, first: dt.date = FIRST_DAY,
                   last: dt.date = LAST_DAY) -> DataFrame:
    """Stored rows that change when days touched by late rows are rated again."""
    diff, _ = late_rerun.late_row_rerun(frames_for(spark, base_dir, as_run=True),
                                        frames_for(spark, base_dir), first, last)
    return diff


def source_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy the nine source tables into cluster storage with declared schemas.

    Here the copies are read from exported data sets in `base_dir`; against the
    operational database each table comes from `ingest.read_jdbc_table`.
    """
    s = load_sources(spark, base_dir)
    tables = {name: getattr(s, name) for name in ingest.INGESTED_TABLES}
    return ingest.ingest(spark, tables, work_path(spark, "ingested"))
