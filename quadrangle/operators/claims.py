"""Arrival-order semantics for batches of write requests, without a global sort.

Requests carry a unique ``seq`` (arrival order).  A request that passes its
own checks may still lose to an earlier accepted request that claims the
same key.  With one key this is "the lowest eligible seq per key wins": a
``min`` aggregate (combined map-side, so a hot key costs one partial row per
task) joined back on the key.  With several keys (onboarding checks
username, email and phone at once) a refused request claims nothing, so the
winners are found in rounds: accept every request that is first on all of
its keys, drop those that clash with an accepted one, repeat.  Each round
is checkpointed to the shared checkpoint folder to bound the lineage.  Two
rounds leave little more than chains, in which each request waits for the one
before; these few are gone through in order by one task.

New keys are ``high_water + seq``: unique, above every stored key and rising
with arrival, with no sort and nothing collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_claims(requests: DataFrame, keys: list[str], eligible: str | Column,
                 out: str = "is_first") -> DataFrame:
    """Adds ``out``: eligible and lowest seq among eligible requests with the same keys."""
    elig = F.col(eligible) if isinstance(eligible, str) else eligible
    flagged = requests.withColumn("_eligible", F.coalesce(elig, F.lit(False)))
    mins = (flagged.where(F.col("_eligible"))
            .groupBy(*keys).agg(F.min("seq").alias("_min_seq")))
    return (flagged.join(mins, keys, "left")
            .withColumn(out, F.col("_eligible") & F.coalesce(F.col("seq") == F.col("_min_seq"),
                                                              F.lit(False)))
            .drop("_eligible", "_min_seq"))


def exists_in(requests: DataFrame, request_key: str | Column, table_key: Column,
              table: DataFrame, out: str) -> DataFrame:
    """Adds boolean ``out``: the request's key value occurs in ``table``.

    ``table`` is reduced to its distinct key values before the join.
    """
    rk = F.col(request_key) if isinstance(request_key, str) else request_key
    values = (table.select(table_key.alias("_k")).where(F.col("_k").isNotNull()).distinct()
              .withColumn(out, F.lit(True)))
    return (requests.withColumn("_rk", rk).join(values, F.col("_rk") == F.col("_k"), "left")
            .withColumn(out, F.coalesce(F.col(out), F.lit(False))).drop("_rk", "_k"))


def high_water(table: DataFrame, key: str) -> Column:
    """The largest stored key as a scalar subquery (0 for an empty table)."""
    return F.coalesce(table.select(F.max(key)).scalar(), F.lit(0)).cast("bigint")


def new_keys(seq: str | Column, table: DataFrame, key: str) -> Column:
    """Fresh keys ``high_water + seq``: distinct, rising with seq, above every stored key."""
    s = F.col(seq) if isinstance(seq, str) else seq
    return high_water(table, key) + s


@dataclass
class WriteResult:
    """Outcome per request plus the tables as they stand after the batch.

    ``added`` holds the new rows of those tables that only gained some; for
    these, nothing else has to be stored.
    """
    outcomes: DataFrame
    tables: dict[str, DataFrame]
    added: dict[str, DataFrame] = field(default_factory=dict)


def appended(outcomes: DataFrame, **tables: tuple[DataFrame, DataFrame]) -> WriteResult:
    """The result of a batch that only adds rows: each table as stored, and its new rows."""
    return WriteResult(outcomes, {name: stored.unionByName(new) for name, (stored, new) in tables.items()},
                       {name: new for name, (_, new) in tables.items()})


#: Rounds over all undecided requests, whatever their number, before the rest may be settled in order.
ROUNDS = 2

#: Undecided requests that one task goes through in order; while there are more, rounds go on.
SETTLED_IN_ORDER = 100_000


@dataclass
class GreedyResult:
    accepted: DataFrame
    rounds: int = 0


def settle_in_order(requests: DataFrame, keys: list[str]) -> DataFrame:
    """The accepted ones among a few requests, taken one by one in order of ``seq``."""
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken: list[set] = [set() for _ in keys]
        for batch in batches:
            accepted = []
            for seq, *values in zip(*(column.to_pylist() for column in batch.columns)):
                if not any(value in claimed for value, claimed in zip(values, taken)):
                    accepted.append(seq)
                    for value, claimed in zip(values, taken):
                        claimed.update(() if value is None else (value,))
            yield pa.RecordBatch.from_arrays([pa.array(accepted, pa.int64())], ["seq"])

    return (requests.select("seq", *keys).coalesce(1).sortWithinPartitions("seq")
            .mapInArrow(settle, "seq bigint"))


def greedy_accept(candidates: DataFrame, keys: list[str]) -> GreedyResult:
    """Accept requests in seq order so that no two accepted ones share a key value.

    ``candidates`` holds ``seq`` and the key columns (NULL never clashes) of
    requests that passed every other check.  Returns the accepted seqs.  The
    result equals a one-at-a-time replay in seq order: a request first on all
    its keys cannot lose later, and those that a round leaves undecided clash
    with no accepted one.
    """
    undecided = candidates.select("seq", *keys).checkpoint(eager=True)
    accepted: list[DataFrame] = []
    rounds = 0
    while (n := undecided.count()) and (rounds < ROUNDS or n > SETTLED_IN_ORDER):
        rounds += 1
        marked = undecided
        first = F.lit(True)
        for k in keys:
            mins = (undecided.where(F.col(k).isNotNull())
                    .groupBy(k).agg(F.min("seq").alias(f"_min_{k}")))
            marked = marked.join(mins, k, "left")
            first = first & (F.col(k).isNull() | (F.col("seq") == F.col(f"_min_{k}")))
        winners = marked.where(first).select("seq", *keys).checkpoint(eager=True)
        accepted.append(winners.select("seq"))
        remaining = undecided.join(winners.select("seq"), "seq", "left_anti")
        for k in keys:
            taken = winners.select(k).where(F.col(k).isNotNull()).distinct()
            remaining = remaining.join(taken, k, "left_anti")
        undecided = remaining.select("seq", *keys).checkpoint(eager=True)
    rest = settle_in_order(undecided, keys) if n else undecided.select("seq")
    return GreedyResult(reduce(DataFrame.unionByName, accepted, rest), rounds)


def removal_outcomes(reqs: DataFrame, key: str, table: DataFrame, table_key: str,
              blockers: list[tuple[DataFrame, str]], absent: str) -> DataFrame:
    """Outcome of delete requests on one key, in seq order.

    ``absent`` if the row is missing (or an earlier ok request removed it),
    ``referenced`` if any blocker row refers to it, else ok.  References do
    not change within the batch, so a referenced row stays referenced.
    """
    reqs = exists_in(reqs, key, F.col(table_key), table, "_exists")
    if blockers:
        refs = None
        for child, child_key in blockers:
            part = child.select(F.col(child_key).alias("_k"))
            refs = part if refs is None else refs.unionByName(part)
        reqs = exists_in(reqs, key, F.col("_k"), refs, "_referenced")
    else:
        reqs = reqs.withColumn("_referenced", F.lit(False))
    reqs = first_claims(reqs, [key], F.col("_exists") & ~F.col("_referenced"))
    return reqs.withColumn("outcome", F.when(~F.col("_exists"), F.lit(absent))
                           .when(F.col("_referenced"), F.lit("referenced"))
                           .when(F.col("is_first"), F.lit("ok")).otherwise(F.lit(absent)))


def outcome(*rules: tuple[Column, str], default: str = "ok") -> Column:
    """The first rule whose condition holds names the outcome."""
    expr = None
    for cond, name in rules:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(name)) if expr is None else expr.when(c, F.lit(name))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)
