"""Mixing sources to target weights by weighted fair queueing.

The documents of every source queue in a shuffled order. A document's virtual finish time
is the number of its source's words up to and including it, divided by the source's
target, so every source gets through its own target in one unit of time. The queues are
served in the order of these times until the total budget is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import bounded_broadcast
from .storage import store

# Running totals are cut into this many ranges of the order, so that a source or a moment
# of any size is summed by many tasks.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def running_total(rows: DataFrame, within: list[str], spread: Column, order: list[str], value: str,
                  name: str) -> DataFrame:
    """Add the running total of `value` over `order` in each group of `within`.

    `spread` numbers consecutive ranges of the order. Each range is summed on its own and
    starts at the total of the ranges before it.
    """
    rows = rows.withColumn("_range", spread)
    totals = rows.groupBy(*within, "_range").agg(F.sum(value).alias("_sum"))
    before = (Window.partitionBy(*(within or [F.lit(0)])).orderBy("_range")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = totals.select(*[F.col(c).alias(f"_{c}") for c in within], F.col("_range").alias("_of"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*within, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    same = F.col("_range") == F.col("_of")
    for c in within:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return (rows.withColumn("_inside", F.sum(value).over(inside)).join(starts, same)
            .select(*[c for c in rows.columns if c != "_range"], (F.col("_inside") + F.col("_start")).alias(name)))


def source_targets(sizes: DataFrame, cycle: tuple[int, ...], percent: int, most_repeats: int) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources in code-point order, null last, take the weights of `cycle` in turn. They share
    `percent` % of all words by weight; a source gets at most `most_repeats` times its own
    words, and the others share what it can't use. The limit of every source is the point
    at which it stops growing, so one pass in the order of these points settles all targets.
    The table has one row per source.
    """
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int"))
    rows = (sizes.withColumn("weight", weight.cast("double"))
            .withColumn("most", F.col("source_size").cast("double") * most_repeats)
            .withColumn("budget", F.sum("source_size").over(everything) * percent / 100)
            .withColumn("full_at", F.col("most") / F.col("weight")))
    by_limit = everything.orderBy("full_at", F.col("source").asc_nulls_last())
    done = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    # The level (words per unit of weight) at which the budget is spent, if no later source is full.
    rows = rows.withColumn("level", (F.col("budget") - done) / rest).withColumn("fits", F.col("level") < F.col("full_at"))
    level = F.min(F.when(F.col("fits"), F.struct("full_at", "level"))).over(everything)["level"]
    return rows.select("source", "source_size", F.coalesce(
        F.least(F.col("most"), level * F.col("weight")), F.col("most")).alias("target"))


def mix_sources(docs: DataFrame, cycle: tuple[int, ...] = (3, 1, 2), percent: int = 150, most_repeats: int = 2,
                id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """Every row of `docs` as (doc, size, source_size, target, times).

    `doc` is the whole row, `size` its words, `target` the words its source is to give and
    `times` how often the mix takes the document: 0 to `most_repeats`. A source is queued
    anew for every repeat, each time in the same shuffled order, which ids and texts fix. Rows
    with equal id, source and text are taken together. Blank and null texts have size 0 and
    are never taken; null is a source like any other. An empty table gives an empty mix.

    Texts are not moved: the queues hold sizes only, and what they settle is how far into its
    shuffled order each source is taken, one row per source.
    """
    text = F.col(text_column).cast("string")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.col(source_column).alias("source"),
                       word_count(text).alias("size"), F.xxhash64(F.col(id_column), text).alias("shuffle"))
    queue = store(rows.groupBy("source", "shuffle").agg(F.sum("size").alias("size")), "queue")
    sizes = queue.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = store(source_targets(sizes, cycle, percent, most_repeats), "targets")
    limits = targets.join(_taken_until(queue, targets, most_repeats), F.col("source").eqNullSafe(F.col("of")), "left")
    limits = bounded_broadcast(store(limits.select(F.col("source").alias("of"), "source_size", "target", "until"), "limits"))
    times = F.size(F.filter(F.coalesce("until", F.array()), lambda last: F.col("shuffle") <= last))
    return (rows.join(limits, F.col("source").eqNullSafe(F.col("of")))
            .select("doc", "size", "source_size", "target",
                    F.when(F.col("size") > 0, times).otherwise(0).alias("times")))


def _taken_until(queue: DataFrame, targets: DataFrame, most_repeats: int) -> DataFrame:
    """(of, until): for each source, the last place in its shuffled order taken in each round."""
    queued = running_total(queue.where("size > 0"), ["source"], F.shiftright("shuffle", 52), ["shuffle"], "size", "words")
    served = (queued.join(targets.selectExpr("source as of", "source_size", "target"), F.col("source").eqNullSafe(F.col("of")))
              .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))))
              .withColumn("finish", (F.col("words") + F.col("round") * F.col("source_size")) / F.col("target"))
              .select("of", "round", "shuffle", "size", "finish"))
    # The targets are reached at time 1; the ranges after it widen, so that any time has one.
    time = F.col("finish")
    moment = F.floor(RANGES * F.when(time <= 1, time).otherwise(2 - 1 / time))
    spent = running_total(served, [], moment, ["finish", "of", "shuffle"], "size", "spent")
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    return (spent.where(F.col("spent") <= budget + 0.5)
            .groupBy("of", "round").agg(F.max("shuffle").alias("last"))
            .groupBy("of").agg(F.collect_list("last").alias("until")))
