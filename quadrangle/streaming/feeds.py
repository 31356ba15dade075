"""Every viewer's notification list, kept current while requests come in.

One stream reads the requests that change notifications.  Each micro-batch
stores the notifications it adds and, for every audience (a target and a
department), the latest request that marked its notifications read.  That is
enough to tell what is read, whatever the order in which requests arrive: a
notification is read if a later request marked its audience.  Lists are put
together on reading, from the newest few notifications of each audience.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quadrangle.operators import leave as LV
from quadrangle.operators import notice_replay
from quadrangle.operators import notices as NT
from quadrangle.operators import notifications as N
from quadrangle.session import scratch_path
from quadrangle.sources import requests as RQ
from quadrangle.sources.tables import Tables
from quadrangle.streaming.io import batch_writer, read_sink, read_table_stream, run_available
from quadrangle.streaming.notices import STORED_SCHEMA, added_path, new_ids, store_added

MARKS_SCHEMA = "key_target string, key_dept bigint, mark bigint"
ROUTES = [RQ.ROUTE_SEND, RQ.ROUTE_MARK_READ, *LV.DECISION_ROUTES]


def intake_batch_fn(spark: SparkSession, base_dir: str | list[str], sink_dir: str):
    """foreachBatch: store added notifications, and the latest mark of each audience."""
    def take_in(batch: DataFrame, batch_id: int) -> None:
        marks = N.audience_keys(NT.normalize_viewers(batch))
        batch_writer(f"{sink_dir}/marks")(
            marks.groupBy("key_target", "key_dept").agg(F.max("seq").alias("mark")), batch_id)
        t = Tables(spark, base_dir)
        added = notice_replay.added_notifications(batch, t.faculty_leave, t.faculty)
        store_added(spark, added.select(
            "seq", new_ids(spark, base_dir, sink_dir, batch_id).alias("id"), "title", "message", "target", "pdf_url",
            "dept_id", F.lit(False).alias("is_read"), "created_at"), sink_dir, batch_id)
    return take_in


def notification_intake(spark: SparkSession, base_dir: str | list[str], sink_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """The stream that takes in all requests on notifications, to be started."""
    log = read_table_stream(spark, base_dir, "request_log", max_files_per_trigger)
    return (log.where(F.col("route").isin(*ROUTES)).dropDuplicates(["seq"])
            .writeStream.foreachBatch(intake_batch_fn(spark, base_dir, sink_dir))
            .option("checkpointLocation", checkpoint_dir))


def current_notifications(spark: SparkSession, base_dir: str | list[str], sink_dir: str) -> DataFrame:
    """Stored notifications and those taken in so far, read or not as all requests until now leave them.

    ``seq`` is the request that added a notification, null for stored ones.
    """
    stored = Tables(spark, base_dir).notifications.withColumn("seq", F.lit(None).cast("bigint"))
    added = read_sink(spark, added_path(sink_dir), STORED_SCHEMA).drop("batch_id")
    marks = (read_sink(spark, f"{sink_dir}/marks", MARKS_SCHEMA)
             .groupBy("key_target", "key_dept").agg(F.max("mark").alias("mark")))
    # A stored notification was there before every request.
    marked = F.coalesce(F.col("mark") > F.coalesce("seq", F.lit(-1)), F.lit(False))
    notes = stored.unionByName(added)
    return (notes.join(marks, (F.col("target") == F.col("key_target")) & F.col("dept_id").eqNullSafe(F.col("key_dept")),
                       "left")
            .select("seq", "id", "title", "message", "target", "pdf_url", "dept_id",
                    (F.col("is_read") | marked).alias("is_read"), "created_at"))


def current_feeds(spark: SparkSession, base_dir: str | list[str], sink_dir: str) -> DataFrame:
    """The newest notifications of every viewer as of the last micro-batch."""
    t = Tables(spark, base_dir)
    ranked = N.rank_feeds(t.users, t.students, t.faculty, current_notifications(spark, base_dir, sink_dir),
                          ["created_at", "seq", "id"])
    return ranked.select("user_id", "viewer_dept_id", "rank", F.when(F.col("seq").isNull(), F.col("id")).alias("stored_id"),
                         "seq", "title", "target", "is_read", "created_at")


def stream_notification_feeds(spark: SparkSession, base_dir: str | list[str], sink_dir: str | None = None,
                              checkpoint_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in all requests that are there, and return every viewer's list after them."""
    run = scratch_path(spark, "stream_notification_feeds")
    sink_dir = sink_dir or f"{run}/sink"
    run_available(notification_intake(spark, base_dir, sink_dir, checkpoint_dir or f"{run}/checkpoint",
                                      max_files_per_trigger))
    return current_feeds(spark, base_dir, sink_dir)
