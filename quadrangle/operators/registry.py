"""Admin writes to the course catalogue: courses, departments, heads,
enrollments and teaching assignments, each a batch of requests.

Outcomes are decided per request in arrival order (see ``claims``); the new
table is the old one plus accepted rows, or minus removed rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrangle.functions.json_fields import field
from quadrangle.operators.claims import (WriteResult, appended, exists_in, first_claims, new_keys, outcome,
                                         removal_outcomes)
from quadrangle.sources import requests as RQ


def _decide(reqs: DataFrame, keys: list[str]) -> DataFrame:
    """ok for the first eligible request per key, duplicate for the rest."""
    reqs = first_claims(reqs, keys, (F.col("_pre") == "") & ~F.col("_taken"))
    return reqs.withColumn("outcome", F.when(F.col("_pre") != "", F.col("_pre"))
                           .when(F.col("is_first"), F.lit("ok")).otherwise(F.lit("duplicate")))


def course_requests(request_log: DataFrame) -> DataFrame:
    """New courses with parsed fields; ``_pre`` is what refuses one whatever is stored, or empty."""
    reqs = RQ.with_body(RQ.distinct_requests(request_log, RQ.ROUTE_ADD_COURSE))
    v = F.col("v")
    cid, name, credits, dept = (field(v, "course_Id"), field(v, "course_name"),
                                field(v, "credits"), field(v, "dept_Id"))
    dept_given = ~dept.is_null
    return reqs.select(
        "seq", cid.as_text.alias("course_id"), name.as_text.alias("course_name"),
        credits.whole_number.try_cast("int").alias("credits"),
        dept.whole_number.alias("dept_id"), dept_given.alias("_dept_given"),
        outcome((~F.col("body_is_object"), "invalid_value"),
                (cid.is_null | name.is_null, "missing_field"),
                (cid.text_length_over(10) | name.text_length_over(100)
                 | (~credits.is_null & ~credits.is_whole_number), "invalid_value"),
                default="").alias("_pre"))


def add_courses(request_log: DataFrame, courses: DataFrame, department: DataFrame) -> WriteResult:
    reqs = exists_in(course_requests(request_log), "dept_id", F.col("dept_id"), department, "_dept_ok")
    reqs = reqs.withColumn("_pre", F.when((F.col("_pre") == "") & F.col("_dept_given")
                                          & ~F.col("_dept_ok"), F.lit("missing_parent"))
                           .otherwise(F.col("_pre")))
    reqs = exists_in(reqs, "course_id", F.col("course_id"), courses, "_taken")
    decided = _decide(reqs, ["course_id"])
    new = decided.where(F.col("outcome") == "ok").select("course_id", "course_name", "credits",
                                                         "dept_id")
    return appended(decided.select("seq", "outcome", "course_id"), courses=(courses, new))


def remove_courses(request_log: DataFrame, courses: DataFrame, enrollments: DataFrame,
                   teaches: DataFrame, attendance: DataFrame) -> WriteResult:
    reqs = (RQ.distinct_requests(request_log, RQ.ROUTE_REMOVE_COURSE)
            .select("seq", F.col("path_id").alias("course_id")))
    decided = removal_outcomes(reqs, "course_id", courses, "course_id",
                        [(enrollments, "course_id"), (teaches, "course_id"),
                         (attendance, "course_id")], "no_op")
    gone = decided.where(F.col("outcome") == "ok").select("course_id")
    return WriteResult(decided.select("seq", "course_id", "outcome"),
                       {"courses": courses.join(gone, "course_id", "left_anti")})


def department_requests(request_log: DataFrame) -> DataFrame:
    """New departments with their outcome, which nothing stored can change."""
    reqs = RQ.with_body(RQ.distinct_requests(request_log, RQ.ROUTE_ADD_DEPARTMENT))
    name = field(F.col("v"), "dept_name")
    return reqs.select(
        "seq",
        outcome((~F.col("body_is_object"), "invalid_value"), (name.falsy, "missing_field"),
                (name.text_length_over(100), "invalid_value")).alias("outcome"),
        name.text_only.alias("dept_name"), name.as_text.alias("_name"))


def founded_departments(accepted: DataFrame, dept_id: Column) -> DataFrame:
    return accepted.select(dept_id.alias("dept_id"), F.col("_name").alias("dept_name"),
                           F.lit(None).cast("bigint").alias("hod_id"))


def add_departments(request_log: DataFrame, department: DataFrame) -> WriteResult:
    """New departments by name; repeated names are fine and no head is set."""
    decided = department_requests(request_log)
    new = founded_departments(decided.where(F.col("outcome") == "ok"), new_keys("seq", department, "dept_id"))
    return appended(decided.select("seq", "outcome", "dept_name"), department=(department, new))


def remove_departments(request_log: DataFrame, department: DataFrame, faculty: DataFrame,
                       students: DataFrame, courses: DataFrame) -> WriteResult:
    reqs = (RQ.distinct_requests(request_log, RQ.ROUTE_REMOVE_DEPARTMENT)
            .select("seq", RQ.path_whole_number().alias("dept_id")))
    decided = removal_outcomes(reqs, "dept_id", department, "dept_id",
                        [(faculty, "dept_id"), (students, "dept_id"), (courses, "dept_id")],
                        "no_op")
    gone = decided.where(F.col("outcome") == "ok").select("dept_id")
    return WriteResult(decided.select("seq", "dept_id", "outcome"),
                       {"department": department.join(gone, "dept_id", "left_anti")})


def head_requests(request_log: DataFrame) -> DataFrame:
    """Changes of department heads: ``_clear`` empties the place, which an empty or zero head means."""
    reqs = RQ.with_body(RQ.distinct_requests(request_log, RQ.ROUTE_SET_HOD))
    hod = field(F.col("v"), "hod_Id")
    clears = hod.is_null | hod.is_empty_text | hod.is_zero | F.coalesce(hod.whole_number == 0,
                                                                        F.lit(False))
    return reqs.select("seq", RQ.path_whole_number().alias("dept_id"), "body_is_object",
                       clears.alias("_clear"), F.when(~clears, hod.whole_number).alias("hod_id"))


def with_heads(department: DataFrame, accepted: DataFrame) -> DataFrame:
    """Departments headed as the latest of the accepted requests for each says.

    ``max_by`` keeps a clear (a NULL head) where ``coalesce`` would lose it.
    """
    latest = accepted.groupBy("dept_id").agg(F.max_by(F.struct("hod_id"), "seq").alias("_new"))
    return (department.join(latest, "dept_id", "left")
            .select("dept_id", "dept_name", F.when(F.col("_new").isNotNull(), F.col("_new.hod_id"))
                    .otherwise(F.col("hod_id")).alias("hod_id")))


def assign_hods(request_log: DataFrame, department: DataFrame, faculty: DataFrame) -> WriteResult:
    """Set or clear department heads; the latest applying request per department wins.

    The head may belong to another department.
    """
    reqs = exists_in(head_requests(request_log), "dept_id", F.col("dept_id"), department, "_dept_ok")
    reqs = exists_in(reqs, "hod_id", F.col("faculty_id"), faculty, "_hod_ok")
    decided = reqs.withColumn("outcome", outcome(
        (~F.col("body_is_object"), "invalid_value"), (~F.col("_dept_ok"), "no_op"),
        (~F.col("_clear") & ~F.col("_hod_ok"), "missing_parent")))
    return WriteResult(decided.select("seq", "dept_id", "hod_id", "outcome"),
                       {"department": with_heads(department, decided.where(F.col("outcome") == "ok"))})


def enrollment_requests(request_log: DataFrame) -> DataFrame:
    """New enrollments with parsed fields; ``_pre`` is what refuses one whatever is stored, or empty."""
    reqs = RQ.with_body(RQ.distinct_requests(request_log, RQ.ROUTE_ADD_ENROLLMENT))
    v = F.col("v")
    sid, cid, sem, year = (field(v, "student_Id"), field(v, "course_Id"), field(v, "semester"),
                           field(v, "year"))
    return reqs.select(
        "seq", sid.as_text.alias("_sid"), cid.as_text.alias("_cid"),
        sem.whole_number.alias("_sem"), year.whole_number.alias("_year"),
        outcome((~F.col("body_is_object"), "invalid_value"),
                (sid.falsy | cid.falsy | sem.falsy | year.falsy, "missing_field"),
                (~sem.is_whole_number | ~year.is_whole_number, "invalid_value"),
                default="").alias("_pre"))


def enroll_students(request_log: DataFrame, enrollments: DataFrame, students: DataFrame,
                    courses: DataFrame) -> WriteResult:
    """One enrollment per student and course whatever the term."""
    reqs = enrollment_requests(request_log)
    reqs = exists_in(reqs, "_sid", F.col("student_id"), students, "_s_ok")
    reqs = exists_in(reqs, "_cid", F.col("course_id"), courses, "_c_ok")
    reqs = reqs.withColumn("_pre", F.when((F.col("_pre") == "") & ~(F.col("_s_ok") & F.col("_c_ok")),
                                          F.lit("missing_parent")).otherwise(F.col("_pre")))
    stored = (enrollments.select(F.col("student_id").alias("_sid"), F.col("course_id").alias("_cid"))
              .distinct().withColumn("_taken", F.lit(True)))
    reqs = (reqs.join(stored, ["_sid", "_cid"], "left")
            .withColumn("_taken", F.coalesce("_taken", F.lit(False))))
    decided = _decide(reqs, ["_sid", "_cid"])
    ok = F.col("outcome") == "ok"
    out = decided.select("seq", "outcome",
                         F.when(ok, F.col("_sid")).alias("student_id"),
                         F.when(ok, F.col("_cid")).alias("course_id"),
                         F.when(ok, F.col("_sem")).try_cast("int").alias("semester"),
                         F.when(ok, F.col("_year")).try_cast("int").alias("year"))
    new = out.where(ok).select(new_keys("seq", enrollments, "enroll_id").alias("enroll_id"),
                               "student_id", "course_id", "semester", "year")
    return appended(out, enrollments=(enrollments, new))


def remove_enrollments(request_log: DataFrame, enrollments: DataFrame) -> WriteResult:
    """Delete enrollments by id; attendance marks stay."""
    reqs = (RQ.distinct_requests(request_log, RQ.ROUTE_REMOVE_ENROLLMENT)
            .select("seq", RQ.path_whole_number().alias("enroll_id")))
    decided = removal_outcomes(reqs, "enroll_id", enrollments, "enroll_id", [], "no_op")
    gone = decided.where(F.col("outcome") == "ok").select("enroll_id")
    return WriteResult(decided.select("seq", "enroll_id", "outcome"),
                       {"enrollments": enrollments.join(gone, "enroll_id", "left_anti")})


def teaching_requests(request_log: DataFrame) -> DataFrame:
    """New assignments with parsed fields; ``_pre`` is what refuses one whatever is stored, or empty."""
    reqs = RQ.with_body(RQ.distinct_requests(request_log, RQ.ROUTE_ADD_TEACHING))
    v = F.col("v")
    fid, cid, sec, sem, year = (field(v, "faculty_Id"), field(v, "course_Id"),
                                field(v, "section"), field(v, "semester"), field(v, "year"))
    return reqs.select(
        "seq", fid.whole_number.alias("_fid"), cid.as_text.alias("_cid"),
        sec.as_text.alias("_sec"), sem.whole_number.alias("_sem"),
        year.whole_number.alias("_year"),
        outcome((~F.col("body_is_object"), "invalid_value"),
                (fid.falsy | cid.falsy | sec.falsy | sem.falsy | year.falsy, "missing_field"),
                (sec.text_length_over(1) | ~fid.is_whole_number | ~sem.is_whole_number
                 | ~year.is_whole_number, "invalid_value"),
                default="").alias("_pre"))


def assign_teaching(request_log: DataFrame, teaches: DataFrame, faculty: DataFrame,
                    courses: DataFrame) -> WriteResult:
    """One assignment per staff member, course, semester and year, whatever the section."""
    reqs = teaching_requests(request_log)
    reqs = exists_in(reqs, "_fid", F.col("faculty_id"), faculty, "_f_ok")
    reqs = exists_in(reqs, "_cid", F.col("course_id"), courses, "_c_ok")
    reqs = reqs.withColumn("_pre", F.when((F.col("_pre") == "") & ~(F.col("_f_ok") & F.col("_c_ok")),
                                          F.lit("missing_parent")).otherwise(F.col("_pre")))
    key = ["_fid", "_cid", "_sem", "_year"]
    stored = teaches.select(F.col("faculty_id").alias("_fid"), F.col("course_id").alias("_cid"),
                            F.col("semester").cast("bigint").alias("_sem"),
                            F.col("year").cast("bigint").alias("_year")).distinct()
    reqs = (reqs.join(stored.withColumn("_taken", F.lit(True)), key, "left")
            .withColumn("_taken", F.coalesce("_taken", F.lit(False))))
    decided = _decide(reqs, key)
    ok = F.col("outcome") == "ok"
    out = decided.select("seq", "outcome",
                         F.when(ok, F.col("_fid")).alias("faculty_id"),
                         F.when(ok, F.col("_cid")).alias("course_id"),
                         F.when(ok, F.col("_sec")).alias("section"),
                         F.when(ok, F.col("_sem")).try_cast("int").alias("semester"),
                         F.when(ok, F.col("_year")).try_cast("int").alias("year"))
    new = out.where(ok).select(new_keys("seq", teaches, "teach_id").alias("teach_id"),
                               "faculty_id", "course_id", "semester", "year", "section")
    return appended(out, teaches=(teaches, new))


def remove_teaching(request_log: DataFrame, teaches: DataFrame) -> WriteResult:
    reqs = (RQ.distinct_requests(request_log, RQ.ROUTE_REMOVE_TEACHING)
            .select("seq", RQ.path_whole_number().alias("teach_id")))
    decided = removal_outcomes(reqs, "teach_id", teaches, "teach_id", [], "no_op")
    gone = decided.where(F.col("outcome") == "ok").select("teach_id")
    return WriteResult(decided.select("seq", "teach_id", "outcome"),
                       {"teaches": teaches.join(gone, "teach_id", "left_anti")})
