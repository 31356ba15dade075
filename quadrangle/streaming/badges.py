"""Unread badge of every open page, kept up to date from three streams.

A page counts the unread notifications stored before it opened that its
viewer may see, and every notification delivered to one of its rooms since
it joined that room.  When its viewer marks all read, everything created
until then stops counting.

Which notifications count depends on times alone and not on the order in
which events arrive, so late events and equal times need no special care.
The streams only take in what is new, each micro-batch into its own folder;
the badges are then counted from everything taken in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quadrangle.functions import columns as C
from quadrangle.operators import notices as NT
from quadrangle.session import scratch_path
from quadrangle.sources import requests as RQ
from quadrangle.sources.tables import Tables
from quadrangle.streaming import rooms as RM
from quadrangle.streaming.io import batch_writer, read_sink, read_table_stream, run_available

NOTE_SCHEMA = "target string, dept_id bigint, is_read boolean, created_at timestamp"
READ_SCHEMA = "personal_target string, received_at timestamp"

#: Notifications of a room are counted hour by hour, so that the broadcast room is many tasks' work.
SLOT_MICROS = 3_600_000_000

LIVE = "live"
STORED = "stored"


def read_requests(request_log: DataFrame) -> DataFrame:
    """(personal_target, received_at) of mark-read requests that name a role and a user."""
    times = RQ.distinct_requests(request_log, RQ.ROUTE_MARK_READ).select("seq", "received_at")
    return (NT.normalize_viewers(request_log)
            .where(F.col("role").isNotNull() & F.col("personal_target").isNotNull())
            .join(times, "seq").select("personal_target", "received_at"))


def _stored_series(dept: str) -> Column:
    return F.concat_ws(" ", F.lit(STORED), F.col(dept).cast("string"))


def counted_up_to(points: DataFrame, notes: DataFrame) -> DataFrame:
    """``points`` with ``n``: how many ``notes`` of the same room and series have ``at`` no later.

    Both are counted within slots of time and each slot adds the total of
    the ones before it, so no room is gathered in one task and no page is
    paired with its notifications.
    """
    keys = ["room", "series", "slot"]
    reduced = notes.groupBy("room", "series", "at").agg(F.count(F.lit(1)).alias("n"))
    rows = (reduced.withColumn("connection_id", F.lit(None).cast("string"))
            .unionByName(points.withColumn("n", F.lit(0).cast("bigint")))
            .withColumn("slot", F.floor(F.col("at") / F.lit(SLOT_MICROS))))
    earlier = Window.partitionBy("room", "series").orderBy("slot").rowsBetween(
        Window.unboundedPreceding, -1)
    slots = (rows.groupBy(*keys).agg(F.sum("n").alias("n"))
             .select(*keys, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    # At equal times notifications come first: they have no connection.
    within = Window.partitionBy(*keys).orderBy("at", F.col("connection_id").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("within", F.sum("n").over(within))
            .where(F.col("connection_id").isNotNull()).join(slots, keys)
            .select("connection_id", "series", (F.col("within") + F.col("before")).alias("n")))


def page_badges(members: DataFrame, notes: DataFrame, reads: DataFrame, students: DataFrame,
                faculty: DataFrame) -> DataFrame:
    """(connection_id, count, badge) of every open page.

    ``members`` are the rooms of open connections (see ``open_memberships``).
    A viewer with profiles in several departments gets the one that gives most.
    """
    last_read = (reads.groupBy(F.col("personal_target").alias("room"))
                 .agg(F.max("received_at").alias("read_at")))
    page = Window.partitionBy("connection_id")
    rooms = (members.join(last_read, "room", "left")
             .withColumn("opened_at", F.min("joined_at").over(page))
             .withColumn("read_at", F.max("read_at").over(page))
             .withColumn("read_at", F.when(F.col("read_at") >= F.col("opened_at"),
                                           F.col("read_at"))))
    profiles = (students.select("user_id", "dept_id").unionByName(faculty.select("user_id", "dept_id"))
                .where("user_id IS NOT NULL AND dept_id IS NOT NULL")
                .select(C.personal_target("user_id").alias("room"), "dept_id"))
    depts = (members.join(profiles, "room").groupBy("connection_id")
             .agg(F.collect_set("dept_id").alias("depts")))

    # Live notifications are those from a time on: with negative times, those up to it.
    live_from = F.greatest(F.unix_micros("joined_at"), F.unix_micros("read_at") + F.lit(1))
    live = rooms.select("connection_id", "room", F.lit(LIVE).alias("series"), (-live_from).alias("at"))
    no_dept = F.array(F.lit(None).cast("bigint"))
    stored = (rooms.where(F.col("read_at").isNull()).join(depts, "connection_id", "left")
              .withColumn("dept", F.explode(F.concat(no_dept, F.coalesce("depts", F.array()))))
              .select("connection_id", "room", _stored_series("dept").alias("series"),
                      (F.unix_micros("opened_at") - F.lit(1)).alias("at")))

    dated = notes.where("created_at IS NOT NULL AND target IS NOT NULL")
    at = F.unix_micros("created_at")
    kinds = (dated.select(F.col("target").alias("room"), F.lit(LIVE).alias("series"), (-at).alias("at"))
             .unionByName(dated.where(~F.col("is_read"))
                          .select(F.col("target").alias("room"),
                                  _stored_series("dept_id").alias("series"), at.alias("at"))))

    counts = (counted_up_to(live.unionByName(stored), kinds)
              .groupBy("connection_id", "series").agg(F.sum("n").alias("n")))
    shared = F.col("series").isin(LIVE, STORED)
    return (counts.groupBy("connection_id")
            .agg((F.sum(F.when(shared, F.col("n")))
                  + F.coalesce(F.max(F.when(~shared, F.col("n"))), F.lit(0))).alias("count"))
            .select("connection_id", "count", C.unread_badge("count").alias("badge")))


def badge_streams(spark: SparkSession, base_dir: str | list[str], sink_dir: str, checkpoint_dir: str,
                  max_files_per_trigger: int | None = None) -> list[DataStreamWriter]:
    """The streams that take in joins, disconnects, read requests and notifications, to be started."""
    def take_in_reads(batch: DataFrame, batch_id: int) -> None:
        batch_writer(f"{sink_dir}/reads")(read_requests(batch), batch_id)

    log = read_table_stream(spark, base_dir, "request_log", max_files_per_trigger)
    notes = read_table_stream(spark, base_dir, "notifications", max_files_per_trigger)
    return [*RM.membership_streams(spark, base_dir, f"{sink_dir}/members", f"{checkpoint_dir}/members",
                                   max_files_per_trigger),
            log.where(F.col("route") == RQ.ROUTE_MARK_READ).writeStream.foreachBatch(take_in_reads)
            .option("checkpointLocation", f"{checkpoint_dir}/reads"),
            notes.select("target", "dept_id", "is_read", "created_at").writeStream
            .foreachBatch(batch_writer(f"{sink_dir}/notes")).option("checkpointLocation", f"{checkpoint_dir}/notes")]


def current_badges(spark: SparkSession, base_dir: str | list[str], sink_dir: str) -> DataFrame:
    """The badge of every open page as of the last micro-batches."""
    tables = Tables(spark, base_dir)
    return page_badges(RM.open_memberships(RM.read_intervals(spark, f"{sink_dir}/members")),
                       read_sink(spark, f"{sink_dir}/notes", NOTE_SCHEMA),
                       read_sink(spark, f"{sink_dir}/reads", READ_SCHEMA),
                       tables.students, tables.faculty)


def stream_unread_badges(spark: SparkSession, base_dir: str, sink_dir: str | None = None,
                         checkpoint_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in what is new on all three streams and return the badge of every open page.

    Pass the same ``sink_dir`` and ``checkpoint_dir`` to go on after a stop; a
    micro-batch that is repeated replaces its own folder.
    """
    run = scratch_path(spark, "stream_unread_badges")
    sink_dir = sink_dir or f"{run}/sink"
    checkpoint_dir = checkpoint_dir or f"{run}/checkpoint"
    for stream in badge_streams(spark, base_dir, sink_dir, checkpoint_dir, max_files_per_trigger):
        run_available(stream)
    return current_badges(spark, base_dir, sink_dir)
