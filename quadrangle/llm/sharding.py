"""Stable sharding by jump consistent hashing, in built-in Spark functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrangle.llm.running import with_running_total


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards`` - 1 of a key, without a table of shards.

    A key starts on shard 0 and jumps ahead: from shard ``b`` to
    floor((b + 1) / r), where r in (0, 1] is drawn from a hash of the key and
    ``b``, until the next jump would pass the last shard.  The draws don't
    depend on the number of shards, so one more shard takes 1 / (shards + 1)
    of the keys and moves no key between the others.  A null key is a key.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(at: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + F.lit(1)) / F.lit(float(2**53))
        return F.floor((at + F.lit(1)) / draw)

    def step(state: Column, _: Column) -> Column:
        ahead = F.when(state["next"] < shards, jump(state["next"])).otherwise(state["next"])
        return F.struct(F.when(state["next"] < shards, state["next"]).otherwise(state["shard"])
                        .alias("shard"), ahead.alias("next"))

    # Each jump moves at least one shard ahead, so this many steps always suffice.
    zero = F.lit(0).cast("long")
    start = F.struct(zero.alias("shard"), jump(zero).alias("next"))
    if shards == 1:
        return F.lit(0)
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards - 1)), start, step,
                       lambda state: state["shard"].cast("int"))


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` to every row.

    ``shard`` follows from the key and the number of shards alone,
    ``grown_shard`` is the shard once one more is appended, and ``slot``
    numbers the rows of a shard from 0 without gaps.  Rows with the same key
    share a shard and get slots of their own; a null key is a key like any
    other.  Columns of the input with one of the three names are replaced.
    """
    placed = (rows.drop("slot").withColumns({"shard": jump_shard(F.col(key), shards),
                                             "grown_shard": jump_shard(F.col(key), shards + 1)}))
    return with_running_total(placed, F.col("shard"), F.col(key), F.lit(1), "slot")
