"""Report jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrangle.operators import attendance as A
from quadrangle.operators import leave as LV
from quadrangle.operators import reports as R
from quadrangle.plans import dashboards as D
from quadrangle.sources.tables import Tables


def list_students(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.list_students(Tables(spark, base_dir).students)


def list_faculty(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.list_faculty(Tables(spark, base_dir).faculty)


def list_courses(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.list_courses(Tables(spark, base_dir).courses)


def list_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.list_departments(Tables(spark, base_dir).department)


def user_info(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.user_info(Tables(spark, base_dir).users)


def student_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.student_profiles(t.students, t.department)


def faculty_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.faculty_profiles(t.faculty, t.department)


def student_courses(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.student_courses(t.enrollments, t.courses, t.teaches, t.faculty)


def faculty_courses(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.faculty_courses(t.teaches, t.courses)


def course_rosters(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.course_rosters(t.enrollments, t.students)


def leave_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.leave_requests(t.faculty_leave, t.faculty)


def departments_with_hod(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.departments_with_hod(t.department, t.faculty)


def enrollment_list(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.enrollment_list(t.enrollments, t.students, t.courses)


def teaching_list(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.teaching_list(t.teaches, t.faculty, t.courses)


def dept_hod_table(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.dept_hod_table(t.department, t.faculty)


def faculty_dept_table(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.faculty_dept_table(t.faculty, t.department)


def student_dept_table(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.student_dept_table(t.students, t.department)


def courses_dept_table(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.courses_dept_table(t.department, t.courses)


def faculty_course_table(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.faculty_course_table(t.teaches, t.faculty, t.courses)


def student_course_table(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.student_course_table(t.enrollments, t.students, t.courses)


def attendance_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.attendance_report(t.attendance, t.students)


def student_attendance_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.student_attendance_log(Tables(spark, base_dir).attendance)


def status_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.status_labels(Tables(spark, base_dir).attendance)


def full_names(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.full_names(t.faculty, t.students)


def default_usernames(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.default_usernames(t.faculty, t.students)


def display_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.display_dates(Tables(spark, base_dir).notifications)


def display_fallbacks(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.display_fallbacks(Tables(spark, base_dir).notifications)


def leave_decision_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.leave_decision_messages(t.faculty_leave, t.faculty)


def student_course_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.student_course_counts(t.students, t.department, t.enrollments, t.courses,
                                   t.teaches, t.faculty)


def faculty_course_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.faculty_course_counts(t.faculty, t.department, t.teaches, t.courses)


def student_dashboards(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return D.student_dashboards(t.students, t.department, t.enrollments, t.courses, t.teaches,
                                t.faculty, t.attendance)


def faculty_dashboards(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return D.faculty_dashboards(t.faculty, t.department, t.teaches, t.courses)


# -- attendance ---------------------------------------------------------------

def attendance_summary(spark: SparkSession, base_dir: str,
                       as_of: str = A.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    return A.attendance_summary(t.students, t.enrollments, t.courses, t.teaches, t.faculty,
                                t.attendance, as_of)


def attendance_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return A.attendance_overall(t.enrollments, t.courses, t.teaches, t.faculty, t.attendance)


def attendance_monthly(spark: SparkSession, base_dir: str,
                       as_of: str = A.DEFAULT_AS_OF) -> DataFrame:
    return A.attendance_monthly(Tables(spark, base_dir).attendance, as_of)


def attendance_percentages(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.attendance_percentages(Tables(spark, base_dir).attendance)


def attendance_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.attendance_bands(Tables(spark, base_dir).attendance)


def current_month_flags(spark: SparkSession, base_dir: str,
                        as_of: str = A.DEFAULT_AS_OF) -> DataFrame:
    return A.current_month_flags(Tables(spark, base_dir).attendance, as_of)


def repeated_marks(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.repeated_marks(Tables(spark, base_dir).attendance)


def unenrolled_marks(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return A.unenrolled_marks(t.attendance, t.enrollments)


def course_day_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return A.course_day_coverage(t.attendance, t.enrollments, t.students)


def attendance_alerts(spark: SparkSession, base_dir: str,
                      as_of: str = A.DEFAULT_AS_OF) -> DataFrame:
    return A.attendance_alerts(attendance_summary(spark, base_dir, as_of))


def absence_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.absence_streaks(Tables(spark, base_dir).attendance)


def classes_during_leave(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return LV.classes_during_leave(t.faculty_leave, t.teaches, t.attendance, t.faculty)


def write_student_dashboards_json(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Every student's dashboard record as one JSON line, NULL fields written out."""
    D.write_dashboards_json(student_dashboards(spark, base_dir), out_path)


def write_attendance_summary(spark: SparkSession, base_dir: str, out_path: str,
                             as_of: str = A.DEFAULT_AS_OF) -> None:
    """Compute the summary for every student and store it as a Parquet table."""
    from quadrangle.sources.tables import write_table
    write_table(attendance_summary(spark, base_dir, as_of), out_path)
