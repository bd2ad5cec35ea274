"""The smoothing step: a rated day's scores combined with the previous day's stored state.

A daily run sees at most two rows per rider: the new row of the rated day and the
stored row of the day before. One full outer join on rider_id pairs them, and every
output (the step's rows, the published latest row) is a projection of that join, so
a run shuffles once on rider_id.
"""

from __future__ import annotations

import datetime as dt
from functools import lru_cache

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import limit_float, round_one_decimal, round_whole_half_up
from ..policy import DEFAULT_POLICY, RatingPolicy
from ..schemas import RATING_COLUMNS, RATING_FLOAT_COLUMNS, STORED_FLOAT_COLUMNS


def _d(value: float) -> str:
    """A double literal in Spark SQL (plain decimals would be DECIMAL)."""
    return f"{float(value)!r}D"


def _round1(x: str) -> str:
    return f"(rint(({x}) * 10.0D) / 10.0D)"


def rating_sql(w: str, p: RatingPolicy) -> str:
    capped = f"(CASE WHEN ({w}) > {_d(p.max_score)} THEN {_d(p.max_score)} ELSE ({w}) END)"
    return f"({_d(p.rating_scale)} * (({capped} - {_d(p.min_score)}) / {_d(p.max_score - p.min_score)}))"


def _struct_sql(values: dict[str, str]) -> str:
    return "named_struct(" + ", ".join(f"'{c}', {values[c]}" for c in RATING_COLUMNS) + ")"


def _rated(values: dict[str, str], p: RatingPolicy) -> dict[str, str]:
    """Rating from the unrounded weighted score, then every double rounded."""
    out = dict(values)
    out["rating"] = rating_sql(values["weighted_score"], p)
    for c in RATING_FLOAT_COLUMNS:
        out[c] = _round1(f"CAST({out[c]} AS DOUBLE)")
    return out


def _stored(values: dict[str, str], p: RatingPolicy) -> dict[str, str]:
    """Storage form: whole hours and volume (halves away from zero), short city,
    floats limited to the storable range."""
    out = dict(values)
    for c in ("total_hours", "n_order_count"):
        out[c] = f"CAST(round(CAST({values[c]} AS DOUBLE), 0) AS BIGINT)"
    out["city"] = f"substring({values['city']}, 1, {p.city_length})"
    out.update({c: _limited(values[c], p) for c in STORED_FLOAT_COLUMNS})
    return out


def next_state_sql(n: str, s: str, known: str, alpha: str, p: RatingPolicy) -> tuple[str, str]:
    """Weighted score and counted days after the new row `n`, given the state `s` if `known`."""
    status = f"coalesce({n}.attendance_status, {p.present_status})"
    excused = ", ".join(str(x) for x in p.excused_statuses)
    weighted = (f"CASE WHEN NOT ({known}) THEN {n}.score "
                f"WHEN {status} IN ({excused}) THEN {s}.weighted_score "
                f"WHEN {s}.days_counted >= {p.warmup_days} "
                f"THEN {s}.weighted_score * (1.0D - {alpha}) + {n}.score * {alpha} "
                f"ELSE ({n}.score + {s}.weighted_score * {s}.days_counted) / (1 + {s}.days_counted) END")
    counted = (f"CASE WHEN NOT ({known}) THEN CAST(0 AS BIGINT) "
               f"WHEN {status} IN ({excused}) THEN {s}.days_counted ELSE {s}.days_counted + 1 END")
    return weighted, counted


def stored_number_sql(x: str, p: RatingPolicy) -> str:
    """A double rounded and limited as the ratings table stores it."""
    return _limited(_round1(f"CAST({x} AS DOUBLE)"), p)


def _limited(x: str, p: RatingPolicy) -> str:
    lim = _d(p.float_limit)
    return f"(CASE WHEN ({x}) > {lim} THEN {lim} WHEN ({x}) < -{lim} THEN -{lim} ELSE ({x}) END)"


@lru_cache(maxsize=8)
def _pairing_sql(policy: RatingPolicy) -> str:
    """One statement pairing new scores `{n}` with state rows `{s}` on rider_id.

    Columns: new_row and state_row (rated and rounded, NULL when absent), stored_state
    (the state row as stored) and stored_rows (the rows the run writes, storage form).
    """
    p = policy
    new_w, new_k = next_state_sql("n", "s", "s.rider_id IS NOT NULL", _d(p.smoothing_alpha), p)
    new_vals = {c: f"n.{c}" for c in RATING_COLUMNS}
    new_vals.update(weighted_score=new_w, days_counted=new_k)
    state_vals = {c: f"s.{c}" for c in RATING_COLUMNS}
    new_row = _rated(new_vals, p)
    state_row = _rated(state_vals, p)
    rounded_new = {c: f"new_row.{c}" for c in RATING_COLUMNS}
    rounded_state = {c: f"state_row.{c}" for c in RATING_COLUMNS}
    stored_rows = (f"filter(array({_struct_sql(_stored(rounded_new, p))}, "
                   f"CASE WHEN new_row IS NULL THEN {_struct_sql(_stored(rounded_state, p))} "
                   f"ELSE stored_state END), r -> r.rider_id IS NOT NULL)")
    return (
        "SELECT new_row, state_row, stored_state, " + stored_rows + " AS stored_rows FROM ("
        f"SELECT CASE WHEN n.rider_id IS NOT NULL THEN {_struct_sql(new_row)} END AS new_row, "
        f"CASE WHEN s.rider_id IS NOT NULL THEN {_struct_sql(state_row)} END AS state_row, "
        f"CASE WHEN s.rider_id IS NOT NULL THEN {_struct_sql(state_vals)} END AS stored_state "
        "FROM {n} n FULL OUTER JOIN {s} s ON n.rider_id = s.rider_id)")


def paired_rows(new_scores: DataFrame, state_rows: DataFrame,
                policy: RatingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Pair each rider's new row with its state row, in one statement.

    `new_scores` are daily scores of one rated day (one row per rider); `state_rows` are
    stored rows of the day before. New rows: without state the weighted score is the
    day's score and the count starts at 0; an excused day carries the state; otherwise
    a running mean while fewer than `warmup_days` days were counted, then exponential
    smoothing. State rows keep their values. Every row is re-rated from its unrounded
    weighted score, then rounded.

    Columns: `new_row` and `state_row` (NULL when the rider lacks that row),
    `stored_state` (the state row as read) and `stored_rows` (what the run writes in
    storage form: the new row, and the state row, re-rated only when it is carried).
    The statement is analysed once in the JVM, which keeps a long replay's per-day
    planning cost small.
    """
    spark = new_scores.sparkSession
    return spark.sql(_pairing_sql(policy), n=new_scores.select(*_SCORE_COLUMNS),
                     s=state_rows.select(*RATING_COLUMNS))


_SCORE_COLUMNS = tuple(c for c in RATING_COLUMNS if c not in ("weighted_score", "days_counted", "rating"))


def stored_rows(paired: DataFrame) -> DataFrame:
    """The rows a run writes, in storage form: new rows and (re-rated if carried) state rows."""
    return paired.select(F.explode("stored_rows").alias("r")).select("r.*")


def rating_step(paired: DataFrame) -> DataFrame:
    """Every row of the step: the new rows and the state rows, a rider having up to two."""
    return (paired.select(F.explode(F.array("new_row", "state_row")).alias("r"))
            .where(F.col("r").isNotNull()).select("r.*"))


def latest_rating(paired: DataFrame) -> DataFrame:
    """Each rider's latest row: the new row when rated, else the re-rated state row."""
    return paired.select(F.coalesce("new_row", "state_row").alias("r")).select("r.*")


def to_storage_form(rows: DataFrame, policy: RatingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Values as the ratings table stores them: whole hours and volume (halves away from
    zero), city cut to its first characters, other floats limited to the storable range."""
    return rows.withColumns({
        "total_hours": round_whole_half_up(F.col("total_hours").cast("double")),
        "n_order_count": round_whole_half_up(F.col("n_order_count").cast("double")),
        "city": F.substring(F.col("city"), 1, policy.city_length),
        **{c: limit_float(F.col(c), policy) for c in STORED_FLOAT_COLUMNS},
    }).select(*RATING_COLUMNS)


def stored_days(attendance_summary: DataFrame, rating_state: DataFrame,
                state_date: dt.date) -> DataFrame:
    """(rider_id, date) of every row a run writes: rated days plus the seeded state day."""
    seeded = rating_state.where(F.col("date") == F.lit(state_date)).select("rider_id", "date")
    return attendance_summary.select("rider_id", "date").unionByName(seeded).distinct()


def carried_riders(attendance_summary: DataFrame, rating_state: DataFrame,
                   first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Riders whose state row of D - 1 is written again under its old date by the run of
    D, because they have no rated row on D."""
    stored = stored_days(attendance_summary, rating_state, first_day - dt.timedelta(days=1))
    run_day = F.date_add(F.col("date"), 1)
    rated = attendance_summary.select("rider_id", F.col("date").alias("run_day"))
    return (stored.select("rider_id", run_day.alias("run_day"), "date")
            .where(F.col("run_day").between(F.lit(first_day), F.lit(last_day)))
            .join(rated, ["rider_id", "run_day"], "left_anti"))


def state_restart_gaps(attendance_summary: DataFrame, rating_state: DataFrame,
                       state_date: dt.date) -> DataFrame:
    """Rated days whose previous day has no stored row while an earlier day has one."""
    stored = stored_days(attendance_summary, rating_state, state_date)
    prev = F.lag("date").over(Window.partitionBy("rider_id").orderBy("date"))
    rated = attendance_summary.select("rider_id", "date", F.lit(True).alias("_rated"))
    return (stored.withColumn("previous_date", prev)
            .join(rated, ["rider_id", "date"])
            .where(F.col("previous_date") < F.date_sub(F.col("date"), 1))
            .select("rider_id", "date", "previous_date",
                    (F.datediff(F.col("date"), F.col("previous_date")) - 1).alias("gap_days")))


def rating_changes(ratings: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Day-over-day change of each rider's stored rating."""
    prev = ratings.select("rider_id", F.date_add(F.col("date"), 1).alias("date"),
                          F.col("rating").alias("previous_rating"))
    return (ratings.where(F.col("date").between(F.lit(first_day), F.lit(last_day)))
            .join(prev, ["rider_id", "date"])
            .select("rider_id", "date", "previous_rating", "rating",
                    round_one_decimal(F.col("rating") - F.col("previous_rating")).alias("change")))
