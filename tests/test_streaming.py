"""Streams equal a brute-force replay, across micro-batches and restarts."""

import datetime as dt
import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quadrangle import schema
from quadrangle.sources.tables import Tables
from quadrangle.streaming import badges
from tests.fixtures import golden, write

ROLE_ROOMS = {"student", "faculty", "admin"}


def replay_rooms(events: pd.DataFrame) -> set:
    """One connection at a time, one event at a time, in (ts, seq) order."""
    events = events.drop_duplicates("seq").sort_values(["ts", "seq"])
    joined, closed = {}, set()
    for e in events.itertuples(index=False):
        if e.connection_id in closed:
            continue
        if e.kind == "disconnect":
            closed.add(e.connection_id)
            for key in [k for k in joined if k[0] == e.connection_id]:
                del joined[key]
            continue
        added = []
        if e.kind == "join_room" and e.value in ROLE_ROOMS:
            added = [e.value, "all"]
        elif e.kind == "join_user_room" and e.value:
            added = ["user_" + e.value]
        for room in added:
            joined.setdefault((e.connection_id, room), e.ts)
    return {(c, r, pd.Timestamp(ts)) for (c, r), ts in joined.items()}


def split_table(spark, base, name, out, parts=3, key="seq"):
    """Write a table as several same-named files in sub-folders: one per micro-batch."""
    df = Tables(spark, base)[name]
    bounds = df.agg(F.min(key), F.max(key)).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    for i in range(parts):
        lo = bounds[0] + i * step
        piece = df.where((F.col(key) >= lo) & (F.col(key) < lo + step)).toPandas()
        os.makedirs(f"{out}/part{i}", exist_ok=True)
        write_like_source(piece, f"{out}/part{i}/{name}.parquet")


def write_like_source(pdf, path):
    """Parquet with UTC microsecond timestamps, as the stored tables have."""
    for c in pdf.columns:
        if pd.api.types.is_datetime64_any_dtype(pdf[c]) and pdf[c].dt.tz is None:
            pdf[c] = pdf[c].dt.tz_localize("UTC")
        elif pdf[c].dtype == object and pdf[c].isna().all():
            pdf[c] = pdf[c].astype("string")
    pdf.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)


def test_attendance_drops_over_part_files_and_restart(spark, tmp_out):
    """Made-up sheets in two part files, read one at a time; the second one repeats a class day."""
    from quadrangle.streaming import drops
    from tests import fixtures as FX

    def sheet(seq, day, *marks):
        return FX.request(seq, "POST /faculty/attendance", {"courseId": "CS101", "date": day, "attendance": [
            {"studentId": student, "status": status} for student, status in marks]})

    FX.write(spark, FX.golden(), f"{tmp_out}/src")
    log = Tables(spark, f"{tmp_out}/src").request_log
    parts = [[sheet(1, "2024-09-02", ("S001", "P"), ("S002", "P"), ("S003", "A")),
              sheet(2, "2024-09-03", ("S002", "A"), ("S003", "P"))],
             [sheet(3, "2024-09-03", ("S002", "A")), sheet(4, "2024-09-04", ("S002", "P"), ("S003", "A")),
              sheet(4, "2024-09-04", ("S002", "P"), ("S003", "A"))]]
    found = []
    for part in parts:
        spark.createDataFrame(part, log.schema).coalesce(1).write.mode("append").parquet(
            f"{tmp_out}/src/request_log.parquet")
        got = drops.stream_attendance_drops(spark, f"{tmp_out}/src", f"{tmp_out}/sink", f"{tmp_out}/ckpt", 1)
        found.append(sorted(tuple(r) for r in got.collect()))
    # S002 had one mark, present; S001 starts red, S003 has no mark in the course before.
    assert found == [[(2, "S002", "CS101", "green", "red", 66.67)]] * 2


def replay_badges(t: Tables) -> dict:
    """Count each open page's notifications one by one, from the stored tables."""
    joined = {}
    for connection, room, at in replay_rooms(t.socket_events.toPandas()):
        joined.setdefault(connection, {})[room] = at
    by_target = {}
    for n in t.notifications.toPandas().itertuples(index=False):
        by_target.setdefault(n.target, []).append(n)
    depts = {}
    for table in (t.students, t.faculty):
        for row in table.where("user_id is not null and dept_id is not null").collect():
            depts.setdefault(f"user_{row.user_id}", set()).add(row.dept_id)
    reads = {}
    for body, at in t.request_log.where("route = 'POST /notifications/mark-read'") \
            .select("body", "received_at").collect():
        try:
            body = json.loads(body)
        except (TypeError, ValueError):
            continue
        if isinstance(body, dict) and body.get("role") and body.get("userId"):
            reads.setdefault(f"user_{body['userId']}", []).append(pd.Timestamp(at))
    expected = {}
    for connection, rooms_of in joined.items():
        opened = min(rooms_of.values())
        cleared = [at for room in rooms_of for at in reads.get(room, []) if at >= opened]
        best = 0
        for dept in set().union(*(depts.get(room, set()) for room in rooms_of)) | {None}:
            count = 0
            for room, at in rooms_of.items():
                for n in by_target.get(room, []):
                    stored = (n.created_at < opened and not n.is_read
                              and (pd.isna(n.dept_id) or n.dept_id == dept))
                    live = n.created_at >= at
                    count += (stored or live) and not any(n.created_at <= read for read in cleared)
            best = max(best, count)
        expected[connection] = (best, None if not best else str(best) if best <= 9 else "9+")
    return expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_badges_equal_replay(spark, data_dir, folder, tmp_out):
    base = f"{data_dir}/{folder}"
    expected = replay_badges(Tables(spark, base))
    assert expected
    for _ in range(2):  # a second run finds nothing new and counts nothing twice
        out = badges.stream_unread_badges(spark, base, f"{tmp_out}/sink", f"{tmp_out}/ckpt")
        assert {r.connection_id: (r["count"], r.badge) for r in out.collect()} == expected


def newest_by_hand(t, rows):
    """Each viewer's list from all notifications (as ``replay_notifications`` leaves them)."""
    expected = {}
    depts = {}
    for table in (t.students, t.faculty):
        for row in table.where("user_id is not null").select("user_id", "dept_id").collect():
            depts.setdefault(row.user_id, set()).add(row.dept_id)
    for user in t.users.collect():
        if not user.role:
            continue
        for dept in depts.get(user.user_id, {None}):
            seen = [n for n in rows if n.target in (user.role, "all", f"user_{user.user_id}") and n.dept_id in (None, dept)]
            seen.sort(key=lambda n: (n.created_at, n.seq is not None, n.seq or n.stored_id), reverse=True)
            for rank, n in enumerate(seen[:20], 1):
                expected[user.user_id, dept, rank] = (n.stored_id, n.seq, n.title, n.target, n.is_read, n.created_at)
    return expected
