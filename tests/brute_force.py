"""Plain pandas versions of the daily run, written row by row, for checking the jobs.

They state the rating rules on small inputs: how one rider's state follows from the state
before and the day's score, applied to a dictionary of riders.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

LAYOUT = ["rider_id", "cluster_id", "city", "date", "attendance_status", "total_hours",
          "order_per_hour", "n_order_count", "ecom_orders", "bb_orders", "pharmacy_orders",
          "other_orders", "delivery_sla", "percent_delivery_sla", "tickets_count", "score",
          "days_counted", "weighted_score", "rating"]
FLOATS = ["total_hours", "order_per_hour", "n_order_count", "delivery_sla",
          "percent_delivery_sla", "score", "weighted_score", "rating"]
STORED_FLOATS = ["order_per_hour", "delivery_sla", "percent_delivery_sla", "score",
                 "weighted_score", "rating"]


def rating(w: float) -> float:
    return 5 * ((min(w, 180.0) - (-35.0)) / (180.0 - (-35.0)))


def round1(x: float) -> float:
    return float(np.rint(x * 10.0) / 10.0)


def half_up(x: float) -> int:
    return int(np.sign(x) * np.floor(abs(x) + 0.5))


def limit(x: float) -> float:
    return 999.99 if x > 999.99 else (-999.99 if x < -999.99 else x)


def next_state(before: tuple[float, int] | None, score: float, status: int) -> tuple[float, int]:
    """A rider's (weighted score, days counted) after a rated day.

    Without a state the day's score starts one at 0 days. Excused days (1, 3, 5) change
    nothing. The score moves the mean of the first three days, and later states by 30 %.
    """
    if before is None:
        return score, 0
    weighted, days = before
    if status in (1, 3, 5):
        return before
    if days >= 3:
        return weighted * (1 - 0.3) + score * 0.3, days + 1
    return (score + weighted * days) / (1 + days), days + 1


def one_run(scores: pd.DataFrame, state: pd.DataFrame) -> list[dict]:
    """The row that each rider ends a run with: the rated day's, or else the carried state."""
    riders = {r["rider_id"]: r for r in state[LAYOUT].to_dict("records")}
    ended = dict(riders)
    for day in scores.to_dict("records"):
        old = riders.get(day["rider_id"])
        known = None if old is None else (float(old["weighted_score"]), int(old["days_counted"]))
        weighted, days = next_state(known, day["score"], day["attendance_status"])
        ended[day["rider_id"]] = {**day, "weighted_score": weighted, "days_counted": days}
    return [{**r, "rating": rating(r["weighted_score"])} for r in ended.values()]


def storage_form(rows: pd.DataFrame) -> pd.DataFrame:
    out = rows.copy()
    out["total_hours"] = [half_up(x) for x in out["total_hours"]]
    out["n_order_count"] = [half_up(x) for x in out["n_order_count"]]
    out["city"] = [c[:5] if isinstance(c, str) else c for c in out["city"]]
    for c in STORED_FLOATS:
        out[c] = [limit(float(x)) for x in out[c]]
    return out


def replay(scores: pd.DataFrame, state: pd.DataFrame, first: dt.date, last: dt.date) -> pd.DataFrame:
    """The stored table consecutive daily runs leave behind, keyed by (rider_id, date)."""
    stored = {(r.rider_id, r.date): r._asdict() for r in state[LAYOUT].itertuples(index=False)}
    day = first
    while day <= last:
        prev = day - dt.timedelta(days=1)
        st = pd.DataFrame([v for (_, d), v in stored.items() if d == prev], columns=LAYOUT)
        sc = scores[scores["date"] == day]
        latest = pd.DataFrame(one_run(sc, st), columns=LAYOUT)
        for c in FLOATS:
            latest[c] = [round1(float(x)) for x in latest[c]]
        for r in storage_form(latest)[LAYOUT].itertuples(index=False):
            stored[(r.rider_id, r.date)] = r._asdict()
        day += dt.timedelta(days=1)
    return pd.DataFrame(list(stored.values()), columns=LAYOUT)
