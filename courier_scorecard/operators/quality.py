"""Data quality checks on the source tables: keys, references, unusable and late rows.

Every check pre-aggregates each table by the value it examines before joining or
comparing, so a hot key (an outlet with a tenth of all orders) becomes one row early.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import SOURCE_KEYS
from ..sources.tables import Sources
from .versions import current_attendance, current_deliveries, distinct_tickets

REFERENCES = (  # (table, column, target table, target column)
    ("deliveries", "rider_id", "riders", "rider_id"),
    ("deliveries", "seller_id", "sellers", "seller_id"),
    ("deliveries", "cluster_id", "clusters", "cluster_id"),
    ("riders", "profile_id", "rider_profiles", "profile_id"),
    ("riders", "cluster_id", "clusters", "cluster_id"),
    ("attendance", "rider_id", "riders", "rider_id"),
    ("tickets", "rider_id", "riders", "rider_id"),
    ("tickets", "category_id", "ticket_categories", "category_id"),
    ("sellers", "chain_id", "chain_slas", "chain_id"),
    ("rating_state", "rider_id", "riders", "rider_id"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_check(name: str, df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows, NULL keys, distinct and repeated keys, and identical repeats of one table."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = copies.groupBy(*keys).agg(F.sum("_copies").alias("_rows"),
                                        F.count(F.lit(1)).alias("_distinct_rows"))
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(null_key, F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(~null_key).alias("distinct_keys"),
        F.count_if(~null_key & (F.col("_rows") > 1)).alias("repeated_keys"),
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.coalesce(F.sum("_distinct_rows"), F.lit(0)))
        .cast("bigint").alias("identical_repeats"),
    ).select(F.lit(name).alias("table_name"), F.lit(", ".join(keys)).alias("key_columns"), "*")


def key_checks(sources: Sources) -> DataFrame:
    return _union([key_check(name, getattr(sources, name), keys)
                   for name, keys in SOURCE_KEYS.items()])


UNIQUE_DIMENSIONS = ("clusters", "ticket_categories", "sellers", "riders", "rider_profiles")


def require_unique_keys(sources: Sources, tables: tuple[str, ...] = UNIQUE_DIMENSIONS) -> None:
    """Raise when a dimension the rating joins to repeats a key: a repeated rider or
    seller row would multiply orders and tickets silently. Only one row per table
    reaches the driver."""
    checks = _union([key_check(t, getattr(sources, t), SOURCE_KEYS[t]) for t in tables])
    bad = [(r.table_name, r.repeated_keys) for r in checks.where("repeated_keys > 0").collect()]
    if bad:
        raise ValueError(f"repeated keys in {', '.join(f'{t} ({n})' for t, n in bad)}")


def dangling_references(sources: Sources) -> DataFrame:
    """NULL and dangling references per referencing column; every stored row counts."""
    out = []
    for table, column, target, target_col in REFERENCES:
        values = getattr(sources, table).groupBy(F.col(column).alias("v")).agg(
            F.count(F.lit(1)).alias("n"))
        known = (getattr(sources, target).select(F.col(target_col).alias("v"))
                 .distinct().select("v", F.lit(True).alias("_known")))
        v = values.join(known, "v", "left")
        is_dangling = F.col("v").isNotNull() & F.col("_known").isNull()
        out.append(v.agg(
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0))
            .cast("bigint").alias("null_refs"),
            F.coalesce(F.sum(F.when(is_dangling, F.col("n"))), F.lit(0)).cast("bigint").alias("dangling"),
            F.count_if(is_dangling).alias("dangling_values"),
        ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*"))
    return _union(out)


def _distinct_with_copies(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


# Per checked table: its id, and expressions for the row's day and the time it was recorded.
_RECORDS = {
    "deliveries": ("order_id", "to_date(scheduled_time)", "updated_at"),
    "attendance": ("rider_id", "attendance_date", "marked_at"),
    "tickets": ("ticket_id", "to_date(date_raised)", "logged_at"),
    "chain_slas": ("chain_id", "cast(null as date)", "cast(null as timestamp_ntz)"),
}


def _exists(df: DataFrame, key: str, col: str, alias: str) -> DataFrame:
    """Left join a flag telling whether `col` matches some `key` of df."""
    return df.select(F.col(key).alias(col), F.lit(True).alias(alias)).distinct()


def quarantined_rows(sources: Sources) -> dict[str, DataFrame]:
    """The distinct unusable rows of each checked table, whole, with their first failing
    `rule` and the number of identical `copies`."""
    s = sources
    riders = _exists(s.riders, "rider_id", "rider_id", "_rider")
    sellers = _exists(s.sellers, "seller_id", "seller_id", "_seller")
    cats = _exists(s.ticket_categories, "category_id", "category_id", "_cat")

    d = _distinct_with_copies(s.deliveries)
    d_latest = s.deliveries.groupBy("order_id").agg(F.max("updated_at").alias("_latest"))
    d = d.join(d_latest, "order_id").join(riders, "rider_id", "left").join(sellers, "seller_id", "left")
    d_rule = (F.when(F.col("updated_at") < F.col("_latest"), "superseded")
              .when(F.col("rider_id").isNull(), "no_rider")
              .when(F.col("_rider").isNull(), "unknown_rider")
              .when(F.col("_seller").isNull(), "unknown_seller")
              .when(F.col("copies") > 1, "repeat"))
    a = _distinct_with_copies(s.attendance)
    a_latest = s.attendance.groupBy("rider_id", "attendance_date").agg(F.max("marked_at").alias("_latest"))
    a = a.join(a_latest, ["rider_id", "attendance_date"]).join(riders, "rider_id", "left")
    a_rule = (F.when(F.col("marked_at") < F.col("_latest"), "superseded")
              .when(F.col("_rider").isNull(), "unknown_rider")
              .when(F.col("copies") > 1, "repeat"))
    t = _distinct_with_copies(s.tickets).join(riders, "rider_id", "left").join(cats, "category_id", "left")
    t_rule = (F.when(F.col("rider_id").isNull(), "no_rider")
              .when(F.col("_rider").isNull(), "unknown_rider")
              .when(F.col("_cat").isNull(), "unknown_category")
              .when(F.col("copies") > 1, "repeat"))
    c = _distinct_with_copies(s.chain_slas)
    flagged = {"deliveries": (d, d_rule), "attendance": (a, a_rule), "tickets": (t, t_rule),
               "chain_slas": (c, F.when(F.col("copies") > 1, "repeat"))}
    return {table: rows.withColumn("rule", rule).where("rule is not null")
            .select(*getattr(s, table).columns, "rule", F.col("copies").cast("bigint").alias("copies"))
            for table, (rows, rule) in flagged.items()}


def quarantine(rows: dict[str, DataFrame]) -> DataFrame:
    """One line per quarantined row of any table: what it is, its rule and its copies."""
    return _union([df.selectExpr(f"'{table}' as table_name", f"{_RECORDS[table][0]} as record_id",
                                 f"{_RECORDS[table][1]} as day", f"{_RECORDS[table][2]} as recorded_at", "rule", "copies")
                   for table, df in rows.items()])


def usable_sources(sources: Sources) -> Sources:
    """Sources with identical copies taken once and rows the rating cannot use removed:
    deliveries and marks keep their current version when it is usable, tickets need a
    known rider and category."""
    s = sources
    rider_ids = s.riders.select("rider_id").distinct()
    deliveries = (current_deliveries(s.deliveries)
                  .join(rider_ids, "rider_id", "left_semi")
                  .join(s.sellers.select("seller_id").distinct(), "seller_id", "left_semi"))
    attendance = current_attendance(s.attendance).join(rider_ids, "rider_id", "left_semi")
    tickets = (distinct_tickets(s.tickets).join(rider_ids, "rider_id", "left_semi")
               .join(s.ticket_categories.select("category_id").distinct(), "category_id", "left_semi"))
    return sources.replace(deliveries=deliveries, attendance=attendance, tickets=tickets,
                           chain_slas=s.chain_slas.distinct())


def late_rows(sources: Sources, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Source rows recorded at or after the run of their day (next day, 00:00), of all days
    or of those from `first` to `last`."""
    wanted = F.lit(True)
    if first is not None:
        wanted &= F.col("date") >= F.lit(first)
    if last is not None:
        wanted &= F.col("date") <= F.lit(last)

    def late(df: DataFrame, table: str, day: F.Column, recorded: str) -> DataFrame:
        rows = df.distinct().select("rider_id", day.alias("date"), F.col(recorded).alias("rec"))
        return (rows.where(F.col("rec") >= F.date_add(F.col("date"), 1).cast("timestamp_ntz"))
                .where(wanted)
                .groupBy(F.lit(table).alias("table_name"), "date", "rider_id")
                .agg(F.count(F.lit(1)).alias("late_rows"), F.min("rec").alias("first_recorded")))
    s = sources
    return _union([
        late(s.deliveries, "deliveries", F.to_date("scheduled_time"), "updated_at"),
        late(s.attendance, "attendance", F.col("attendance_date"), "marked_at"),
        late(s.tickets, "tickets", F.to_date("date_raised"), "logged_at"),
    ])
