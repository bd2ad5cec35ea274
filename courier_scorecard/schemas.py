"""Declared schemas of the source tables and of the ratings table."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_DATE, _TS = T.DateType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "clusters": _struct(("cluster_id", _L), ("cluster_name", _S)),
    "chain_slas": _struct(("chain_id", _L), ("delivered_sla", _I)),
    "ticket_categories": _struct(("category_id", _L), ("category", _S)),
    "sellers": _struct(("seller_id", _L), ("chain_id", _L), ("outlet_name", _S)),
    "riders": _struct(("rider_id", _L), ("profile_id", _L), ("cluster_id", _L), ("status", _I)),
    "rider_profiles": _struct(
        ("profile_id", _L), ("first_name", _S), ("last_name", _S), ("city", _S),
        ("role", _S), ("shift_type", _I)),
    "attendance": _struct(
        ("rider_id", _L), ("attendance_date", _DATE), ("status", _I),
        ("total_working_hours", _D), ("marked_at", _TS)),
    "deliveries": _struct(
        ("order_id", _L), ("rider_id", _L), ("seller_id", _L), ("cluster_id", _L),
        ("source", _I), ("status", _I), ("scheduled_time", _TS), ("delivered_time", _TS),
        ("updated_at", _TS)),
    "tickets": _struct(
        ("ticket_id", _L), ("rider_id", _L), ("date_raised", _TS), ("category_id", _L),
        ("description", _S), ("logged_at", _TS)),
}

# Key of each source table, as the rating relies on it.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "clusters": ("cluster_id",),
    "chain_slas": ("chain_id",),
    "ticket_categories": ("category_id",),
    "sellers": ("seller_id",),
    "riders": ("rider_id",),
    "rider_profiles": ("profile_id",),
    "attendance": ("rider_id", "attendance_date"),
    "deliveries": ("order_id",),
    "tickets": ("ticket_id",),
    "rating_state": ("rider_id", "date"),
}

# The ratings table: one row per rider and rated day, in this column order.
RATING_COLUMNS: tuple[str, ...] = (
    "rider_id", "cluster_id", "city", "date", "attendance_status", "total_hours",
    "order_per_hour", "n_order_count", "ecom_orders", "bb_orders", "pharmacy_orders",
    "other_orders", "delivery_sla", "percent_delivery_sla", "tickets_count", "score",
    "days_counted", "weighted_score", "rating",
)

# Types of the ratings layout while a run computes it (before storage form).
_RATING_TYPES: dict[str, T.DataType] = {
    "rider_id": _L, "cluster_id": _L, "city": _S, "date": _DATE, "attendance_status": _I,
    "total_hours": _D, "order_per_hour": _D, "n_order_count": _D, "ecom_orders": _L,
    "bb_orders": _L, "pharmacy_orders": _L, "other_orders": _L, "delivery_sla": _D,
    "percent_delivery_sla": _D, "tickets_count": _L, "score": _D, "days_counted": _L,
    "weighted_score": _D, "rating": _D,
}
RATING_SCHEMA = _struct(*((c, _RATING_TYPES[c]) for c in RATING_COLUMNS))

# Stored form: hours and weighted volume are whole numbers.
_STORED_TYPES = dict(_RATING_TYPES, total_hours=_L, n_order_count=_L)
STORED_RATING_SCHEMA = _struct(*((c, _STORED_TYPES[c]) for c in RATING_COLUMNS))
SOURCE_SCHEMAS["rating_state"] = STORED_RATING_SCHEMA

# Double columns of the ratings layout: rounded to one decimal by a run.
RATING_FLOAT_COLUMNS: tuple[str, ...] = tuple(
    c for c in RATING_COLUMNS if isinstance(_RATING_TYPES[c], T.DoubleType))
# Double columns that stay doubles in storage and are limited to the storable range.
STORED_FLOAT_COLUMNS: tuple[str, ...] = tuple(
    c for c in RATING_FLOAT_COLUMNS if c not in ("total_hours", "n_order_count"))
