"""Mixing sources to target weights along a curriculum that changes over the training run.

Every source has a schedule: its rate of words at points of the run, with
straight lines between them.  The integral of the schedule is the demand up
to a time.  A source's documents are laid end to end, as often as its target
needs; the time at which the demand reaches a copy is its training position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrangle.llm.running import with_running_total

#: (time from 0 to 1, rate) points; a source without a schedule of its own has this one.
CONSTANT = ((0.0, 1.0), (1.0, 1.0))


def source_targets(sources: DataFrame, weight: Column, share: float, most_repeats: int) -> DataFrame:
    """Add ``target``: the words to take from each source of (source, source_size).

    ``share`` times all sizes is dealt out by weight.  No target exceeds
    ``most_repeats`` times its source; what a source can't take goes to the
    others by weight, until no target is above its limit.  In order of limit
    per weight, a source is at its limit exactly if the sources up to it use
    less than the level that would fill all later ones, so one ordered pass
    over the sources finds the targets.
    """
    limit = F.col("source_size") * F.lit(most_repeats)
    rows = sources.withColumn("weight", weight.cast("double")).withColumn("limit", limit)
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    spread = (F.sum("source_size").over(everything) * F.lit(float(share))
              - F.coalesce(F.sum("limit").over(before), F.lit(0)))
    level = F.greatest(spread, F.lit(0.0)) / F.sum("weight").over(onwards)
    rows = rows.withColumn("level", level).withColumn("full", F.col("limit") <= F.col("level")
                                                      * F.col("weight"))
    # The first source below its limit sets the level for itself and all later ones.
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return (rows.withColumn("target", F.when(F.col("full"), F.col("limit").cast("double"))
                            .otherwise(common * F.col("weight")))
            .drop("weight", "limit", "level", "full"))


def demand_time(schedule: Sequence[tuple[float, float]], part: Column) -> Column:
    """The time at which the schedule's integral reaches ``part`` (0 to 1) of its total."""
    pieces, total = [], 0.0
    for (t0, r0), (t1, r1) in zip(schedule, schedule[1:]):
        pieces.append((t0, t1, r0, r1, total))
        total += (t1 - t0) * (r0 + r1) / 2
    if total <= 0 or min(rate for _, rate in schedule) < 0:
        raise ValueError("a schedule's rates must be at least 0 and not all 0")
    found = F.lit(float(schedule[-1][0]))
    for t0, t1, r0, r1, start in reversed(pieces):
        need = F.greatest(part * total - start, F.lit(0.0))
        slope = (r1 - r0) / (t1 - t0)
        # Solves r0 * x + slope * x * x / 2 = need, in the form that also holds for slope 0.
        root = F.sqrt(F.greatest(F.lit(r0 * r0) + 2 * slope * need, F.lit(0.0))) + r0
        ahead = F.when(root > 0, 2 * need / root).otherwise(0.0)
        end = start + (t1 - t0) * (r0 + r1) / 2
        found = F.when(part * total <= end, F.lit(t0) + F.least(ahead, F.lit(t1 - t0))).otherwise(found)
    return found


def place_documents(documents: DataFrame, key: Column, source: Column, size: Column,
                    targets: DataFrame, schedules: dict[int, Sequence[tuple[float, float]]],
                    most_repeats: int) -> DataFrame:
    """One row per document: ``row`` (its columns), its target's columns and ``times``.

    ``targets`` holds source, target, source_size and ``schedule``, the number
    of the source's schedule.  ``times`` are the training positions of the
    copies taken, from 0 to 1, and may be empty.  A copy is taken if its
    middle lies before the target, so a source misses its target by half a
    document at most.  Order and choice depend on keys and sizes alone.
    Documents of size 0 are taken with the words around them.  Null sources
    are one source.
    """
    laid = with_running_total(
        documents.select(F.struct("*").alias("row"), key.alias("key"), source.alias("of"),
                         size.cast("long").alias("size")),
        F.col("of"), F.col("key"), F.col("size"), "start")
    joined = laid.join(targets, F.col("of").eqNullSafe(F.col("source")))

    def middle(copy: Column) -> Column:
        return copy * F.col("source_size") + F.col("start") + F.col("size") / 2

    def time(copy: Column) -> Column:
        part = middle(copy) / F.greatest(F.col("target"), F.lit(1e-9))
        found = F.lit(None).cast("double")
        for number, schedule in schedules.items():
            found = F.when(F.col("schedule") == number, demand_time(schedule, part)).otherwise(found)
        return found

    copies = F.filter(F.array(*(F.lit(n) for n in range(most_repeats))),
                      lambda copy: middle(copy) < F.col("target"))
    return joined.withColumn("times", F.transform(copies, time)).drop("of", "key", "start")


def in_training_order(placed: DataFrame) -> DataFrame:
    """The rows of the documents taken, one for each copy, range-sorted by training position."""
    return (placed.select("row", F.explode("times").alias("time"))
            .orderBy("time", F.xxhash64("row")).select("row.*"))
