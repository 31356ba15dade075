"""How far notifications got: accounts that may see them and live connections served."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.functions import columns as C
from quadrangle.functions.running import with_running
from quadrangle.operators import notifications as N
from quadrangle.streaming import rooms as RM


def accounts_reached(notifications: DataFrame, viewers: DataFrame) -> DataFrame:
    """(id, accounts) of the notifications that any account may see.

    Accounts are counted per target and department.  The broadcast target
    has few counts but most notifications, which the join may split freely.
    """
    keys = N.audience_keys(viewers.withColumn("personal_target", C.personal_target("user_id")))
    counts = (keys.select("user_id", "key_target", "key_dept").distinct()
              .groupBy("key_target", "key_dept").agg(F.count("*").alias("accounts")))
    return (notifications.join(counts, (F.col("target") == F.col("key_target"))
                               & F.col("dept_id").eqNullSafe(F.col("key_dept")))
            .select("id", "accounts"))


def connections_reached(notifications: DataFrame, socket_events: DataFrame) -> DataFrame:
    """(id, connections): connections in the target's room when the notification was created.

    A room's size is the running sum of joins less leaves, so no notification
    is paired with connections.  Rooms are cut into hours, as everybody is in
    the broadcast room.
    """
    stays = RM.membership_intervals(RM.first_joins(socket_events), RM.first_disconnects(socket_events))
    none = F.lit(None).cast("bigint").alias("id")
    moves = (stays.select("room", F.col("joined_at").alias("at"), F.lit(1).alias("change"), none)
             .unionByName(stays.where(F.col("left_at").isNotNull())
                          .select("room", F.col("left_at").alias("at"), F.lit(-1).alias("change"), none))
             .unionByName(notifications.select(F.col("target").alias("room"), F.col("created_at").alias("at"),
                                               F.lit(0).alias("change"), "id")))
    sized = with_running(moves, ["room"], F.date_trunc("hour", "at"), F.col("at"), "connections", "change",
                         F.sum, lambda inside, before: inside + F.coalesce(before, F.lit(0)))
    return sized.where(F.col("id").isNotNull()).select("id", "connections")


def notification_reach(notifications: DataFrame, users: DataFrame, students: DataFrame, faculty: DataFrame,
                       socket_events: DataFrame) -> DataFrame:
    """Every notification with the accounts that may see it and the connections it was pushed to."""
    accounts = accounts_reached(notifications, N.viewer_directory(users, students, faculty))
    return (notifications.select("id", "target").join(accounts, "id", "left")
            .join(connections_reached(notifications, socket_events), "id", "left")
            .select("id", "target", F.coalesce("accounts", F.lit(0)).alias("accounts"),
                    F.coalesce("connections", F.lit(0)).alias("connections")))
