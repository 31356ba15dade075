"""Read-only reports over the record tables: lists, profiles and joined views.

Each function takes the tables it needs as DataFrames and returns one
DataFrame for the whole population; filtering on the key column gives the
answer for one person.  Joins are plain equi-joins so Catalyst picks the
strategy (a broadcast when the statistics show a small side, else a
sort-merge join) and AQE re-plans at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.functions import columns as C


# -- full scans -----------------------------------------------------------

def list_students(students: DataFrame) -> DataFrame:
    return students.select("student_id", "first_name", "last_name", "email", "phone", "dob",
                           "admission_date", "dept_id", "user_id")


def list_faculty(faculty: DataFrame) -> DataFrame:
    return faculty.select("faculty_id", "first_name", "last_name", "email", "phone",
                          "designation", "join_date", "dept_id", "user_id")


def list_courses(courses: DataFrame) -> DataFrame:
    return courses.select("course_id", "course_name", "credits", "dept_id")


def list_departments(department: DataFrame) -> DataFrame:
    """The department pick list."""
    return department.select("dept_id", "dept_name")


def user_info(users: DataFrame) -> DataFrame:
    """Accounts without the password column, by account id."""
    return users.select("user_id", "username", "role").orderBy("user_id")


# -- profiles -------------------------------------------------------------

def student_profiles(students: DataFrame, department: DataFrame) -> DataFrame:
    """Students with their department name; no known department, no row."""
    d = department.select("dept_id", "dept_name")
    return (students.join(d, "dept_id")
            .select("user_id", "student_id", "first_name", "last_name", "email", "phone", "dob",
                    "dept_name", "dept_id"))


def faculty_profiles(faculty: DataFrame, department: DataFrame) -> DataFrame:
    """Staff with their department name; no known department, no row."""
    d = department.select("dept_id", "dept_name")
    return (faculty.join(d, "dept_id")
            .select("user_id", "faculty_id", "first_name", "last_name", "email", "phone",
                    "designation", "join_date", "dept_name", "dept_id"))


def _teachers(teaches: DataFrame, faculty: DataFrame) -> DataFrame:
    """Teaching rows with their teacher's display name (both must exist)."""
    f = faculty.select("faculty_id", C.full_name("first_name", "last_name").alias("faculty_name"))
    return teaches.join(f, "faculty_id")


def student_courses(enrollments: DataFrame, courses: DataFrame, teaches: DataFrame,
                    faculty: DataFrame) -> DataFrame:
    """Every enrollment paired with every teacher of its course, in any term.

    Untaught courses give no row; repeated enrollments or teachers repeat.
    The teacher side is reduced to (course, name) first so the fan-out join
    carries only the columns it returns.
    """
    c = courses.select("course_id", "course_name")
    t = _teachers(teaches.select("faculty_id", "course_id"), faculty).select("course_id",
                                                                            "faculty_name")
    e = enrollments.select("student_id", "course_id")
    return (e.join(c, "course_id").join(t, "course_id")
            .select("student_id", "course_id", "course_name", "faculty_name"))


def faculty_courses(teaches: DataFrame, courses: DataFrame) -> DataFrame:
    """What each staff id teaches; the course must exist, the teacher need not."""
    c = courses.select("course_id", "course_name")
    return (teaches.join(c, "course_id")
            .select("faculty_id", "course_id", "course_name", "section", "semester", "year"))


def course_rosters(enrollments: DataFrame, students: DataFrame) -> DataFrame:
    """Students of each course over all terms; a double enrollment lists twice."""
    s = students.select("student_id", "first_name", "last_name")
    return (enrollments.select("course_id", "student_id").join(s, "student_id")
            .select("course_id", "student_id", "first_name", "last_name"))


def leave_requests(faculty_leave: DataFrame, faculty: DataFrame) -> DataFrame:
    """Leave of any status with the staff name, newest application first."""
    f = faculty.select("faculty_id", "first_name", "last_name")
    return (faculty_leave.join(f, "faculty_id")
            .select("leave_id", "faculty_id", "first_name", "last_name", "from_date", "to_date",
                    "reason", "status", "applied_on")
            .orderBy(F.col("applied_on").desc_nulls_last(), F.col("leave_id").desc()))


def departments_with_hod(department: DataFrame, faculty: DataFrame) -> DataFrame:
    """Every department, with its head's name when the head exists."""
    f = faculty.select(F.col("faculty_id").alias("hod_id"),
                       C.full_name("first_name", "last_name").alias("hod_name"))
    return (department.join(f, "hod_id", "left")
            .select("dept_id", "dept_name", "hod_id", "hod_name").orderBy("dept_id"))


def enrollment_list(enrollments: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    s = students.select("student_id", C.full_name("first_name", "last_name").alias("student_name"))
    c = courses.select("course_id", "course_name")
    return (enrollments.join(s, "student_id").join(c, "course_id")
            .select("enroll_id", "student_id", "student_name", "course_id", "course_name",
                    "semester", "year")
            .orderBy(F.col("enroll_id").desc()))


def teaching_list(teaches: DataFrame, faculty: DataFrame, courses: DataFrame) -> DataFrame:
    c = courses.select("course_id", "course_name")
    return (_teachers(teaches, faculty).join(c, "course_id")
            .select("teach_id", "faculty_id", "faculty_name", "course_id", "course_name",
                    "section", "semester", "year")
            .orderBy(F.col("teach_id").desc()))


# -- the stored views -------------------------------------------------------

def dept_hod_table(department: DataFrame, faculty: DataFrame) -> DataFrame:
    """Departments whose head exists, with the head's full name."""
    f = faculty.select(F.col("faculty_id").alias("hod_id"),
                       C.full_name("first_name", "last_name").alias("fullname"))
    return (department.join(f, "hod_id")
            .select("dept_id", "dept_name", "hod_id", "fullname").orderBy("dept_id"))


def faculty_dept_table(faculty: DataFrame, department: DataFrame) -> DataFrame:
    d = department.select("dept_id", "dept_name")
    return (faculty.join(d, "dept_id")
            .select("faculty_id", C.full_name("first_name", "last_name").alias("faculty_name"),
                    "dept_id", "dept_name")
            .orderBy("faculty_id"))


def student_dept_table(students: DataFrame, department: DataFrame) -> DataFrame:
    d = department.select("dept_id", "dept_name")
    return (students.join(d, "dept_id")
            .select("student_id", C.full_name("first_name", "last_name").alias("student_name"),
                    "dob", "email", "phone", "dept_name")
            .orderBy("student_id"))


def courses_dept_table(department: DataFrame, courses: DataFrame) -> DataFrame:
    d = department.select("dept_id", "dept_name")
    return (courses.join(d, "dept_id")
            .select("dept_id", "dept_name", "course_id", "course_name"))


def faculty_course_table(teaches: DataFrame, faculty: DataFrame, courses: DataFrame) -> DataFrame:
    c = courses.select("course_id", "course_name")
    return (_teachers(teaches, faculty).join(c, "course_id")
            .select("faculty_id", "faculty_name", "course_name", "section", "semester", "year")
            .orderBy("faculty_id"))


def student_course_table(enrollments: DataFrame, students: DataFrame,
                         courses: DataFrame) -> DataFrame:
    s = students.select("student_id", C.full_name("first_name", "last_name").alias("student_name"))
    c = courses.select("course_id", "course_name")
    return (enrollments.join(s, "student_id").join(c, "course_id")
            .select("student_id", "student_name", "course_id", "course_name", "semester", "year")
            .orderBy("student_id"))


def attendance_report(attendance: DataFrame, students: DataFrame,
                      absent_label: str = C.REPORT_ABSENT_LABEL) -> DataFrame:
    """Marks of known students with names and the report's three-way label."""
    s = students.select("student_id", C.full_name("first_name", "last_name").alias("student_name"))
    return (attendance.join(s, "student_id")
            .select("attd_id", "attd_date", "student_id", "student_name", "course_id",
                    C.report_label("status", absent_label).alias("att"))
            .orderBy("attd_date", "student_id"))


def student_attendance_log(attendance: DataFrame) -> DataFrame:
    """Marks labelled Present or Absent as the dashboard lists them."""
    return (attendance.where(F.col("student_id").isNotNull())
            .select("attd_id", "student_id", "attd_date", "course_id",
                    C.dashboard_label("status").alias("status")))


# -- derived columns over whole tables --------------------------------------

def status_labels(attendance: DataFrame) -> DataFrame:
    return attendance.select("attd_id", "status",
                             C.dashboard_label("status").alias("label2"),
                             C.report_label("status").alias("label3"))


def _people(faculty: DataFrame, students: DataFrame, value) -> DataFrame:
    f = faculty.select(F.lit("faculty").alias("kind"), F.col("faculty_id").cast("string").alias("id"),
                       value.alias("v"))
    s = students.select(F.lit("student").alias("kind"), F.col("student_id").alias("id"),
                        value.alias("v"))
    return f.unionByName(s)


def full_names(faculty: DataFrame, students: DataFrame) -> DataFrame:
    return _people(faculty, students, C.full_name("first_name", "last_name")) \
        .withColumnRenamed("v", "full_name")


def default_usernames(faculty: DataFrame, students: DataFrame) -> DataFrame:
    return _people(faculty, students, C.default_username("first_name", "last_name")) \
        .withColumnRenamed("v", "username")


def display_dates(notifications: DataFrame) -> DataFrame:
    return notifications.select("id", C.day_text("created_at").alias("day_text"),
                                C.short_day_text("created_at").alias("short_text"))


def display_fallbacks(notifications: DataFrame) -> DataFrame:
    return notifications.select("id", C.text_fallback("target", "students").alias("target_label"))


def leave_decision_messages(faculty_leave: DataFrame, faculty: DataFrame) -> DataFrame:
    """Personal notification text for each decided leave whose staff member exists."""
    f = faculty.select("faculty_id", "first_name", "user_id")
    decided = faculty_leave.where(F.col("status").isin("Approved", "Rejected"))
    return (decided.join(f, "faculty_id")
            .select("leave_id",
                    C.leave_decision_title("status").alias("title"),
                    C.leave_decision_message("first_name", "status").alias("message"),
                    C.leave_decision_target("user_id").alias("target")))


# -- dashboard counts -------------------------------------------------------

def student_course_counts(students: DataFrame, department: DataFrame, enrollments: DataFrame,
                          courses: DataFrame, teaches: DataFrame, faculty: DataFrame) -> DataFrame:
    """Rows of each student's course list (enrollment x teacher), 0 when none.

    Counted as (enrollments per student and course) x (teachers per course)
    so that the hot first-year course is never expanded row by row.
    """
    known = students.select("student_id", "dept_id").join(department.select("dept_id"), "dept_id")
    per_course = (enrollments.groupBy("student_id", "course_id")
                  .agg(F.count(F.lit(1)).alias("n_enr"))
                  .join(courses.select("course_id"), "course_id"))
    teachers = (_teachers(teaches.select("faculty_id", "course_id"), faculty)
                .groupBy("course_id").agg(F.count(F.lit(1)).alias("n_teach")))
    counts = (per_course.join(teachers, "course_id")
              .groupBy("student_id")
              .agg(F.sum(F.col("n_enr") * F.col("n_teach")).alias("course_count")))
    return (known.select("student_id").join(counts, "student_id", "left")
            .select("student_id", F.coalesce("course_count", F.lit(0)).cast("bigint")
                    .alias("course_count")))


def faculty_course_counts(faculty: DataFrame, department: DataFrame, teaches: DataFrame,
                          courses: DataFrame) -> DataFrame:
    known = faculty.select("faculty_id", "dept_id").join(department.select("dept_id"), "dept_id")
    counts = (teaches.select("faculty_id", "course_id").join(courses.select("course_id"),
                                                             "course_id")
              .groupBy("faculty_id").agg(F.count(F.lit(1)).alias("course_count")))
    return (known.select("faculty_id").join(counts, "faculty_id", "left")
            .select("faculty_id", F.coalesce("course_count", F.lit(0)).cast("bigint")
                    .alias("course_count")))
