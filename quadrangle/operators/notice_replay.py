"""The notifications table after a whole request log, each request seeing what came before.

Sends and leave decisions add notifications; a mark-read request flags those
that its viewer can see and that were there by then.  Since a notification
carries one target and one department, the request that read it is the first
later one with that pair among its viewer's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.functions.running import with_running
from quadrangle.operators import leave as LV
from quadrangle.operators import notices as NT
from quadrangle.operators import notifications as N
from quadrangle.operators.claims import WriteResult, new_keys

#: Requests whose order is settled by one task, per target and department.
REQUESTS_PER_STRETCH = 100_000

#: Stands for "no department" where a key must not be null; no department has it.
NO_DEPARTMENT = -(2**63)

CONTENT = ["title", "message", "target", "pdf_url", "dept_id", "created_at"]


def added_notifications(request_log: DataFrame, faculty_leave: DataFrame, faculty: DataFrame) -> DataFrame:
    """``seq`` and content of the notifications that requests add."""
    sent = NT.send_requests(request_log).where("outcome = 'ok'").select("seq", *CONTENT)
    decided = (LV.decision_notices(LV.decision_requests(request_log), faculty_leave, faculty)
               .where(F.col("title").isNotNull())
               .select("seq", "title", "message", "target", F.lit(None).cast("string").alias("pdf_url"),
                       F.lit(None).cast("bigint").alias("dept_id"), F.col("received_at").alias("created_at")))
    return sent.unionByName(decided)


def _with_key(rows: DataFrame, target: str, dept: str) -> DataFrame:
    return rows.withColumns({"key_target": F.col(target),
                             "key_dept": F.coalesce(F.col(dept), F.lit(NO_DEPARTMENT))})


def replay(request_log: DataFrame, notifications: DataFrame, faculty_leave: DataFrame,
           faculty: DataFrame) -> DataFrame:
    """Stored and added notifications with ``stored_id``, ``seq``, ``is_read`` and ``read_seq``.

    ``read_seq`` is the request that turned a notification read, null for
    those unread or stored as read.
    """
    marks = (_with_key(N.audience_keys(NT.normalize_viewers(request_log)), "key_target", "key_dept")
             .select("key_target", "key_dept", F.col("seq").alias("mark")).distinct())
    first = marks.groupBy("key_target", "key_dept").agg(F.min("mark").alias("mark"))
    stored = (_with_key(notifications, "target", "dept_id").join(first, ["key_target", "key_dept"], "left")
              .select(F.col("id").alias("stored_id"), F.lit(None).cast("bigint").alias("seq"), *CONTENT,
                      "is_read", "mark"))

    # From the last request to the first, the least mark so far is the next one to come.
    added = _with_key(added_notifications(request_log, faculty_leave, faculty), "target", "dept_id")
    events = added.withColumn("at", F.col("seq")).unionByName(
        marks.withColumn("at", F.col("mark")), allowMissingColumns=True)
    read = with_running(events, ["key_target", "key_dept"], -F.floor(F.col("at") / REQUESTS_PER_STRETCH),
                        -F.col("at"), "next_mark", "mark", F.min, F.least)
    new = read.where(F.col("seq").isNotNull()).select(
        F.lit(None).cast("bigint").alias("stored_id"), "seq", *CONTENT, F.lit(False).alias("is_read"),
        F.col("next_mark").alias("mark"))
    return stored.unionByName(new).select(
        "stored_id", "seq", *CONTENT, (F.col("is_read") | F.col("mark").isNotNull()).alias("is_read"),
        F.when(~F.col("is_read"), F.col("mark")).alias("read_seq"))


def replay_notifications(request_log: DataFrame, notifications: DataFrame, faculty_leave: DataFrame,
                         faculty: DataFrame) -> WriteResult:
    """One row per notification as the outcomes, and the notifications table brought up to date."""
    rows = replay(request_log, notifications, faculty_leave, faculty)
    table = rows.withColumn("id", F.coalesce("stored_id", new_keys("seq", notifications, "id")))
    return WriteResult(rows.select("stored_id", "seq", "target", "dept_id", "is_read", "read_seq"),
                       {"notifications": table.select(*notifications.columns)})
