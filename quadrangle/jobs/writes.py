"""Batch-write jobs: requests from the request log applied to the stored tables.

Each job returns the outcome per request; ``run_<job>`` also writes the new
tables under an output folder (never over the input) with a commit marker.
``base_dir`` is the tables' folder, or a list of it and the output folders of
earlier batches, oldest first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.operators import accounts as AC
from quadrangle.operators import attendance as AT
from quadrangle.operators import leave as LV
from quadrangle.operators import log_replay, notice_replay, repair, summary_refresh
from quadrangle.operators import notices as NT
from quadrangle.operators import notifications as N
from quadrangle.operators import registry as RG
from quadrangle.operators import sheets as SH
from quadrangle.operators import validation as VA
from quadrangle.operators.claims import WriteResult
from quadrangle.session import scratch_path
from quadrangle.sources.tables import (ADDED, COMMIT_MARKER, Tables, commit_tables, is_folder, table_path,
                                       write_table)


def register_users_result(spark, base_dir) -> WriteResult:
    t = Tables(spark, base_dir)
    return AC.register_users(t.request_log, t.users)


def onboard_students_result(spark, base_dir) -> WriteResult:
    t = Tables(spark, base_dir)
    return AC.onboard_students(t.request_log, t.students, t.users, t.department)


def onboard_faculty_result(spark, base_dir) -> WriteResult:
    t = Tables(spark, base_dir)
    return AC.onboard_faculty(t.request_log, t.faculty, t.users, t.department)


def remove_students_result(spark, base_dir) -> WriteResult:
    t = Tables(spark, base_dir)
    return AC.remove_students(t.request_log, t.students, t.enrollments, t.attendance, t.users)


def remove_faculty_result(spark, base_dir) -> WriteResult:
    t = Tables(spark, base_dir)
    return AC.remove_faculty(t.request_log, t.faculty, t.teaches, t.faculty_leave, t.department,
                             t.users)


def add_courses_result(spark, base_dir) -> WriteResult:
    t = Tables(spark, base_dir)
    return RG.add_courses(t.request_log, t.courses, t.department)


def remove_courses_result(spark, base_dir) -> WriteResult:
    t = Tables(spark, base_dir)
    return RG.remove_courses(t.request_log, t.courses, t.enrollments, t.teaches, t.attendance)


def add_departments_result(spark, base_dir) -> WriteResult:
    t = Tables(spark, base_dir)
    return RG.add_departments(t.request_log, t.department)


def remove_departments_result(spark, base_dir) -> WriteResult:
    t = Tables(spark, base_dir)
    return RG.remove_departments(t.request_log, t.department, t.faculty, t.students, t.courses)


def assign_hods_result(spark, base_dir) -> WriteResult:
    t = Tables(spark, base_dir)
    return RG.assign_hods(t.request_log, t.department, t.faculty)


def enroll_students_result(spark, base_dir) -> WriteResult:
    t = Tables(spark, base_dir)
    return RG.enroll_students(t.request_log, t.enrollments, t.students, t.courses)


def remove_enrollments_result(spark, base_dir) -> WriteResult:
    t = Tables(spark, base_dir)
    return RG.remove_enrollments(t.request_log, t.enrollments)


def assign_teaching_result(spark, base_dir) -> WriteResult:
    t = Tables(spark, base_dir)
    return RG.assign_teaching(t.request_log, t.teaches, t.faculty, t.courses)


def remove_teaching_result(spark, base_dir) -> WriteResult:
    t = Tables(spark, base_dir)
    return RG.remove_teaching(t.request_log, t.teaches)


def record_attendance_result(spark, base_dir) -> WriteResult:
    t = Tables(spark, base_dir)
    return SH.record_attendance(t.request_log, t.attendance, t.courses, t.students)


def apply_leave_result(spark, base_dir) -> WriteResult:
    t = Tables(spark, base_dir)
    return LV.apply_leave(t.request_log, t.faculty, t.faculty_leave)


def decide_leave_result(spark, base_dir) -> WriteResult:
    t = Tables(spark, base_dir)
    return LV.decide_leave(t.request_log, t.faculty_leave, t.faculty, t.notifications)


def send_notifications_result(spark, base_dir) -> WriteResult:
    t = Tables(spark, base_dir)
    return NT.send_notifications(t.request_log, t.notifications)


# -- outcome views (the query results) -----------------------------------------

def register_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return register_users_result(spark, base_dir).outcomes


def onboard_students(spark: SparkSession, base_dir: str) -> DataFrame:
    return onboard_students_result(spark, base_dir).outcomes


def onboard_faculty(spark: SparkSession, base_dir: str) -> DataFrame:
    return onboard_faculty_result(spark, base_dir).outcomes


def remove_students(spark: SparkSession, base_dir: str) -> DataFrame:
    return remove_students_result(spark, base_dir).outcomes


def remove_faculty(spark: SparkSession, base_dir: str) -> DataFrame:
    return remove_faculty_result(spark, base_dir).outcomes


def add_courses(spark: SparkSession, base_dir: str) -> DataFrame:
    return add_courses_result(spark, base_dir).outcomes


def remove_courses(spark: SparkSession, base_dir: str) -> DataFrame:
    return remove_courses_result(spark, base_dir).outcomes


def add_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    return add_departments_result(spark, base_dir).outcomes


def remove_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    return remove_departments_result(spark, base_dir).outcomes


def assign_hods(spark: SparkSession, base_dir: str) -> DataFrame:
    """The department table after the head changes (outcomes are in the result)."""
    return assign_hods_result(spark, base_dir).tables["department"]


def enroll_students(spark: SparkSession, base_dir: str) -> DataFrame:
    return enroll_students_result(spark, base_dir).outcomes


def remove_enrollments(spark: SparkSession, base_dir: str) -> DataFrame:
    return remove_enrollments_result(spark, base_dir).outcomes


def assign_teaching(spark: SparkSession, base_dir: str) -> DataFrame:
    return assign_teaching_result(spark, base_dir).outcomes


def remove_teaching(spark: SparkSession, base_dir: str) -> DataFrame:
    return remove_teaching_result(spark, base_dir).outcomes


def record_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    return record_attendance_result(spark, base_dir).outcomes


def apply_leave(spark: SparkSession, base_dir: str) -> DataFrame:
    return apply_leave_result(spark, base_dir).outcomes


def decide_leave(spark: SparkSession, base_dir: str) -> DataFrame:
    return decide_leave_result(spark, base_dir).outcomes


def send_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    return send_notifications_result(spark, base_dir).outcomes


def mark_read_result(spark: SparkSession, base_dir: str) -> WriteResult:
    t = Tables(spark, base_dir)
    viewers = NT.normalize_viewers(t.request_log)
    outcomes = viewers.select("seq", F.when(F.col("role").isNull(), "no_op").otherwise("ok")
                              .alias("outcome"))
    return WriteResult(outcomes, {"notifications": N.mark_read(t.notifications, viewers)})


def mark_read(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return NT.mark_read(t.request_log, t.notifications)


def refresh_attendance_summary(spark: SparkSession, base_dir: str, as_of: str = AT.DEFAULT_AS_OF,
                               before: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The attendance summary after the log's sheets, made from the counts that an earlier refresh left.

    ``before`` is the ``out_dir`` of that refresh; without one, the stored
    attendance is counted.  New counts and the summary are written to
    ``out_dir`` with a commit marker; a rerun writes the same again.
    """
    t = Tables(spark, base_dir)
    out_dir = out_dir or scratch_path(spark, "attendance_summary")
    if before is None:
        counted = summary_refresh.count_stored(t.attendance)
    elif is_folder(spark, f"{before}/{COMMIT_MARKER}"):
        counted = summary_refresh.MarkCounts(*(spark.read.parquet(table_path(before, name))
                                               for name in ("mark_counts", "class_days")))
    else:
        raise ValueError(f"{before} holds no finished refresh")
    after = summary_refresh.add_sheets(counted, t.request_log, t.courses, t.students)
    commit_tables(spark, {"mark_counts": after.counts, "class_days": after.days}, out_dir)
    counts = spark.read.parquet(table_path(out_dir, "mark_counts"))
    summary = AT.summarise(t.students, t.enrollments, t.courses, t.teaches, t.faculty,
                           summary_refresh.in_all_and_in_month(counts, as_of))
    write_table(summary, table_path(out_dir, "attendance_summary"))
    return spark.read.parquet(table_path(out_dir, "attendance_summary"))


def repair_attendance_result(spark: SparkSession, base_dir: str) -> WriteResult:
    t = Tables(spark, base_dir)
    return repair.repair_attendance(t.attendance, t.students, t.courses)


def repair_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The marks that stay (those removed are in the result's outcomes)."""
    return repair_attendance_result(spark, base_dir).tables["attendance"]


def replay_notifications_result(spark: SparkSession, base_dir: str) -> WriteResult:
    t = Tables(spark, base_dir)
    return notice_replay.replay_notifications(t.request_log, t.notifications, t.faculty_leave, t.faculty)


def replay_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    return replay_notifications_result(spark, base_dir).outcomes


def admin_replay_outcomes_result(spark: SparkSession, base_dir: str) -> WriteResult:
    return log_replay.replay_log(Tables(spark, base_dir))


def admin_replay_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome of every request when the whole log is applied in order, across routes."""
    return log_replay.replay_outcomes(Tables(spark, base_dir))


def normalize_viewers(spark: SparkSession, base_dir: str) -> DataFrame:
    return NT.normalize_viewers(Tables(spark, base_dir).request_log)


def lookup_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return AC.lookup_accounts(t.request_log, t.users)


def validate_signup_role(spark: SparkSession, base_dir: str) -> DataFrame:
    return AC.validate_signup_role(Tables(spark, base_dir).request_log)


def validate_required(spark: SparkSession, base_dir: str) -> DataFrame:
    return VA.validate_required(Tables(spark, base_dir).request_log)


def validate_leave(spark: SparkSession, base_dir: str) -> DataFrame:
    return LV.validate_leave(Tables(spark, base_dir).request_log)


def resolve_faculty(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return LV.resolve_faculty(t.request_log, t.faculty)


def assign_keys_and_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return LV.assign_keys_and_defaults(t.request_log, t.faculty_leave)


def run_write(spark: SparkSession, result: WriteResult, out_dir: str) -> None:
    """Store a batch's outcomes and changed tables under ``out_dir``; where only rows were added, just these."""
    tables = {name: table for name, table in result.tables.items() if name not in result.added}
    added = {name + ADDED: rows for name, rows in result.added.items()}
    commit_tables(spark, {**tables, **added, "outcomes": result.outcomes}, out_dir)
