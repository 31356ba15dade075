"""Nested dashboard records: one row per student or staff member.

Each child list is aggregated on its own (courses, marks) and only then
joined to the profile, so courses never multiply marks.  Lists are sorted
so a record is deterministic, and a missing list is an empty array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadrangle.functions import columns as C
from quadrangle.operators import reports as R

STUDENT_COURSE = T.StructType([T.StructField("course_id", T.StringType()),
                               T.StructField("course_name", T.StringType()),
                               T.StructField("faculty_name", T.StringType())])
STUDENT_MARK = T.StructType([T.StructField("attd_date", T.DateType()),
                             T.StructField("course_id", T.StringType()),
                             T.StructField("status", T.StringType())])
FACULTY_COURSE = T.StructType([T.StructField("course_id", T.StringType()),
                               T.StructField("course_name", T.StringType()),
                               T.StructField("section", T.StringType()),
                               T.StructField("semester", T.IntegerType()),
                               T.StructField("year", T.IntegerType())])


def _list_or_empty(name: str, element: T.StructType):
    return F.coalesce(F.col(name), F.array().cast(T.ArrayType(element))).alias(name)


def student_dashboards(students: DataFrame, department: DataFrame, enrollments: DataFrame,
                       courses: DataFrame, teaches: DataFrame, faculty: DataFrame,
                       attendance: DataFrame) -> DataFrame:
    profiles = R.student_profiles(students, department)
    course_list = (R.student_courses(enrollments, courses, teaches, faculty)
                   .groupBy("student_id")
                   .agg(F.sort_array(F.collect_list(F.struct("course_id", "course_name",
                                                              "faculty_name"))).alias("courses")))
    marks = (attendance.where(F.col("student_id").isNotNull())
             .groupBy("student_id")
             .agg(F.sort_array(F.collect_list(F.struct(
                 "attd_date", "course_id", C.dashboard_label("status").alias("status"))))
                 .alias("attendance")))
    student = F.struct("student_id", "first_name", "last_name", "email", "phone", "dob",
                       "dept_name", "dept_id").alias("student")
    return (profiles.join(course_list, "student_id", "left").join(marks, "student_id", "left")
            .select("student_id", "user_id", student,
                    _list_or_empty("courses", STUDENT_COURSE),
                    _list_or_empty("attendance", STUDENT_MARK)))


def faculty_dashboards(faculty: DataFrame, department: DataFrame, teaches: DataFrame,
                       courses: DataFrame) -> DataFrame:
    profiles = R.faculty_profiles(faculty, department)
    taught = (R.faculty_courses(teaches, courses)
              .where(F.col("faculty_id").isNotNull())
              .groupBy("faculty_id")
              .agg(F.sort_array(F.collect_list(F.struct("course_id", "course_name", "section",
                                                        "semester", "year"))).alias("teaches")))
    prof = F.struct("faculty_id", "first_name", "last_name", "email", "phone", "designation",
                    "join_date", "dept_name", "dept_id").alias("faculty")
    return (profiles.join(taught, "faculty_id", "left")
            .select("faculty_id", "user_id", prof, _list_or_empty("teaches", FACULTY_COURSE)))


def write_dashboards_json(dashboards: DataFrame, path: str) -> None:
    """Dashboards as JSON lines with NULL fields written out, not dropped."""
    (dashboards.write.mode("overwrite").option("ignoreNullFields", "false")
     .option("dateFormat", "yyyy-MM-dd").json(path))
