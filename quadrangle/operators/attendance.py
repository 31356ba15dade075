"""Attendance maths: per-student, per-course counts, percentages and bands.

The student attendance page joins enrollments, teaching assignments,
teachers and marks, then groups by teacher name, so a repeated enrollment or
two assignments sharing a teacher name multiply the overall counts.  Rather
than expand every mark through those joins, attendance is reduced once to
one row per (student, course) carrying both the overall and the monthly
counts; the multiplicities are counted separately and multiplied in.  That
keeps the biggest table to a single partial-then-final aggregate and keeps
the hot first-year course from fanning out row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrangle.functions import columns as C
from quadrangle.session import expanding_join

# Default month for the "current month" columns; callers pass their own date.
DEFAULT_AS_OF = "2025-03-14"


def mark_counts(attendance: DataFrame, as_of: str | None = None) -> DataFrame:
    """(student_id, course_id) -> present, total [, monthly_present, monthly_total].

    Rows without a student are dropped; a NULL course forms its own group.
    """
    aggs = [F.count_if(C.is_present("status")).alias("present"),
            F.count(F.lit(1)).alias("total")]
    if as_of is not None:
        month = F.coalesce(C.in_month("attd_date", as_of), F.lit(False))
        aggs += [F.count_if(month & C.is_present("status")).alias("monthly_present"),
                 F.count_if(month).alias("monthly_total")]
    return (attendance.where(F.col("student_id").isNotNull())
            .groupBy("student_id", "course_id").agg(*aggs))


def _teacher_groups(courses: DataFrame, teaches: DataFrame, faculty: DataFrame) -> DataFrame:
    """(course_id, first_name, last_name) -> n_teach for every course.

    A course with no assignment, or an assignment whose teacher is unknown,
    falls in the (NULL, NULL) name group, as the page's left joins do.
    """
    f = faculty.select("faculty_id", "first_name", "last_name")
    t = teaches.select("course_id", "faculty_id").join(f, "faculty_id", "left")
    return (courses.select("course_id").join(t, "course_id", "left")
            .groupBy("course_id", "first_name", "last_name")
            .agg(F.count(F.lit(1)).alias("n_teach")))


def _enrolled(enrollments: DataFrame) -> DataFrame:
    """(student_id, course_id) -> n_enr.

    Counted before any join on the course: rows spread by course would put
    everyone on the first-year course into one task.
    """
    return (enrollments.where(F.col("student_id").isNotNull())
            .groupBy("student_id", "course_id").agg(F.count(F.lit(1)).alias("n_enr")))


def _overall(enrolled: DataFrame, courses: DataFrame, teaches: DataFrame, faculty: DataFrame,
             counts: DataFrame) -> DataFrame:
    teachers = _teacher_groups(courses, teaches, faculty)
    names = courses.select("course_id", "course_name")
    mult = F.col("n_enr") * F.col("n_teach")
    return (enrolled.join(counts, ["student_id", "course_id"], "left")
            .join(teachers, "course_id")
            .join(names, "course_id")
            .withColumn("faculty_name", C.full_name("first_name", "last_name"))
            .withColumn("present_days", (F.coalesce("present", F.lit(0)) * mult).cast("bigint"))
            .withColumn("total_days", (F.coalesce("total", F.lit(0)) * mult).cast("bigint")))


def attendance_overall(enrollments: DataFrame, courses: DataFrame, teaches: DataFrame,
                       faculty: DataFrame, attendance: DataFrame) -> DataFrame:
    """Present and total marks per student, enrolled course and teacher name."""
    out = _overall(_enrolled(enrollments), courses, teaches, faculty,
                   mark_counts(attendance))
    return out.select("student_id", "course_id", "course_name", "faculty_name",
                      "present_days", "total_days")


def month_partitions(attendance: DataFrame, as_of: str) -> DataFrame:
    """Keep only the month folders of ``as_of`` when attendance is stored partitioned."""
    if {"year", "month"} <= set(attendance.columns):
        start = C.month_start(as_of)
        return attendance.where((F.col("year") == F.year(start))
                                & (F.col("month") == F.month(start)))
    return attendance


def attendance_monthly(attendance: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Marks per student and course within the calendar month of ``as_of``.

    The date range is pushed to the Parquet scan; on the partitioned layout
    only that month's folder is listed and read.
    """
    month = month_partitions(attendance, as_of).where(
        C.in_month("attd_date", as_of) & F.col("student_id").isNotNull())
    return (month.groupBy("student_id", "course_id")
            .agg(F.count_if(C.is_present("status")).alias("present_days"),
                 F.count(F.lit(1)).alias("total_days")))


def attendance_summary(students: DataFrame, enrollments: DataFrame, courses: DataFrame,
                       teaches: DataFrame, faculty: DataFrame, attendance: DataFrame,
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The student attendance page for every student at once."""
    return summarise(students, enrollments, courses, teaches, faculty, mark_counts(attendance, as_of))


def summarise(students: DataFrame, enrollments: DataFrame, courses: DataFrame, teaches: DataFrame,
              faculty: DataFrame, counts: DataFrame) -> DataFrame:
    """The attendance summary from marks counted per student and course.

    Overall counts follow the page's joins (see module doc); the monthly
    counts are the student's marks for the course in the month asked for,
    each counted once whatever the enrollment.  Percentages use the page's
    rounding; students without enrollments give no rows.
    """
    known = students.select("student_id", "user_id")
    enrolled = _enrolled(enrollments).join(known, "student_id")
    out = _overall(enrolled, courses, teaches, faculty, counts)
    return out.select(
        "user_id", "student_id", "course_id", "course_name", "faculty_name",
        "present_days", "total_days",
        C.percentage("present_days", "total_days").alias("overall_percentage"),
        F.coalesce("monthly_present", F.lit(0)).cast("bigint").alias("monthly_present"),
        F.coalesce("monthly_total", F.lit(0)).cast("bigint").alias("monthly_total"),
        C.percentage(F.coalesce("monthly_present", F.lit(0)),
                     F.coalesce("monthly_total", F.lit(0))).alias("monthly_percentage"))


def attendance_percentages(attendance: DataFrame) -> DataFrame:
    """Percentage of present marks per student and course over all marks."""
    return (mark_counts(attendance)
            .select("student_id", "course_id", "present", "total",
                    C.percentage("present", "total").alias("percentage")))


def attendance_bands(attendance: DataFrame) -> DataFrame:
    """Colour band per student and course, taken from the rounded percentage."""
    return (attendance_percentages(attendance)
            .select("student_id", "course_id", "percentage", C.band("percentage").alias("band")))


def current_month_flags(attendance: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return attendance.select("attd_id", "attd_date",
                             C.in_month("attd_date", as_of).alias("in_month"))


# Students that one part of a course's roster has on average.
ROSTER_PART = 256


def build_attendance_sheets(sheets: DataFrame, absentees: DataFrame, enrollments: DataFrame,
                            students: DataFrame, part: int = ROSTER_PART) -> DataFrame:
    """Class sheets from the roster: everyone present except listed absentees.

    ``sheets`` holds one row per requested (course_id, attd_date) and
    ``absentees`` one row per (course_id, attd_date, student_id) listed as
    absent.  Each sheet expands over every enrollments row of its course whose
    student exists (all terms, repeats kept); absentees not on the roster are
    dropped.

    Rosters are split by student into parts of about ``part`` rows, and so are
    the absentees of a sheet.  Each part of a sheet gets its short list of
    absentees before it expands, so the marks, which are far more than all
    rows read, are never shuffled, and a course that most students take is
    built by many tasks.
    """
    enrolled = (enrollments.select("course_id", "student_id").where(F.col("course_id").isNotNull())
                .join(students.select("student_id"), "student_id", "left_semi"))
    parts = enrolled.groupBy("course_id").agg(F.ceil(F.count("*") / part).cast("int").alias("parts"))
    number = F.pmod(F.xxhash64("student_id"), F.col("parts")).cast("int").alias("part")
    roster = enrolled.join(parts, "course_id").select(F.struct("course_id", number).alias("of"), "student_id")
    absent = (absentees.where(F.col("student_id").isNotNull()).join(parts, "course_id")
              .groupBy("course_id", "attd_date", number).agg(F.collect_set("student_id").alias("absent")))
    requested = (sheets.select("course_id", "attd_date").distinct().join(parts, "course_id")
                 .select("course_id", "attd_date", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
                 .join(absent, ["course_id", "attd_date", "part"], "left"))
    is_absent = F.array_contains("absent", F.col("student_id"))
    return (expanding_join(requested, roster, F.struct("course_id", "part"), F.col("of"))
            .select("course_id", "attd_date", "student_id",
                    F.when(is_absent, F.lit("A")).otherwise(F.lit("P")).alias("status")))


def absentees_from_nested(sheets: DataFrame) -> DataFrame:
    """Long form of sheet requests that carry an ``absent`` array of student ids."""
    return sheets.select("course_id", "attd_date", F.explode("absent").alias("student_id"))


def repeated_marks(attendance: DataFrame) -> DataFrame:
    """Marks entered more than once for one student, course and day.

    Sheets re-entered late leave a second mark under a new id, sometimes
    with another status; every copy counts in the reports, so these are
    worth fixing at the source.  One row per repeated (student, course,
    date) with the number of marks, the distinct statuses and the ids.
    """
    marks = attendance.where(F.col("student_id").isNotNull() & F.col("course_id").isNotNull()
                             & F.col("attd_date").isNotNull())
    return (marks.groupBy("student_id", "course_id", "attd_date")
            .agg(F.count(F.lit(1)).alias("marks"),
                 F.sort_array(F.collect_set("status")).alias("statuses"),
                 F.min("attd_id").alias("first_attd_id"))
            .where(F.col("marks") > 1))


def unenrolled_marks(attendance: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Marks of a student for a course they have no enrollment in, in any term."""
    enrolled = enrollments.select("student_id", "course_id").distinct()
    return (attendance.where(F.col("student_id").isNotNull() & F.col("course_id").isNotNull())
            .join(enrolled, ["student_id", "course_id"], "left_anti")
            .select("attd_id", "student_id", "course_id", "attd_date", "status"))


def attendance_alerts(summary: DataFrame) -> DataFrame:
    """Enrolled courses whose overall attendance band is not green, for advisors.

    Built on the attendance summary, so the percentage is the one the
    student sees; ``band`` is orange (75 to under 90) or red (under 75).
    """
    return (summary.withColumn("band", C.band("overall_percentage"))
            .where(F.col("band") != "green")
            .select("user_id", "student_id", "course_id", "course_name", "faculty_name",
                    "present_days", "total_days", "overall_percentage", "band"))


def course_day_coverage(attendance: DataFrame, enrollments: DataFrame,
                        students: DataFrame) -> DataFrame:
    """Per course and class day: roster size against the marks stored.

    A class day is a (course, date) with at least one mark.  ``roster_size``
    counts distinct enrolled students who exist; ``marks`` every stored mark
    (repeats included); ``marked_students`` distinct students marked;
    ``enrolled_marked`` those of them on the roster; ``unmarked`` roster
    students with no mark that day.  Everything is counted from distinct
    rows first, so the hot course is aggregated map-side, never gathered.
    """
    marks = attendance.where(F.col("course_id").isNotNull() & F.col("attd_date").isNotNull())
    per_day = marks.groupBy("course_id", "attd_date").agg(F.count(F.lit(1)).alias("marks"))
    marked = (marks.where(F.col("student_id").isNotNull())
              .select("course_id", "attd_date", "student_id").distinct())
    roster = (enrollments.select("course_id", "student_id")
              .join(students.select("student_id"), "student_id", "left_semi").distinct())
    roster_size = roster.groupBy("course_id").agg(F.count(F.lit(1)).alias("roster_size"))
    marked_counts = (marked.groupBy("course_id", "attd_date")
                     .agg(F.count(F.lit(1)).alias("marked_students")))
    on_roster = (marked.join(roster, ["course_id", "student_id"])
                 .groupBy("course_id", "attd_date")
                 .agg(F.count(F.lit(1)).alias("enrolled_marked")))
    zero = F.lit(0).cast("bigint")
    out = (per_day.join(marked_counts, ["course_id", "attd_date"], "left")
           .join(on_roster, ["course_id", "attd_date"], "left")
           .join(roster_size, "course_id", "left"))
    size = F.coalesce("roster_size", zero)
    hit = F.coalesce("enrolled_marked", zero)
    return out.select("course_id", "attd_date", size.alias("roster_size"), "marks",
                      F.coalesce("marked_students", zero).alias("marked_students"),
                      hit.alias("enrolled_marked"), (size - hit).alias("unmarked"))


def absence_streaks(attendance: DataFrame) -> DataFrame:
    """Students who stopped coming: runs of missed class days per student and course.

    A class day is a day with a mark of the student in the course, attended
    if any of its marks is present.  ``longest`` is the longest run of days
    missed in a row (the latest of equally long ones) with its first and last
    day; ``current`` is the run that ends on the last class day, 0 if that
    day was attended.  Pairs without a missed day give no row.

    Days of one run have the same number of attended days after them; for the
    current run that number is 0.  Marks are dealt out once, by student and
    course, which serves every later step.
    """
    pair = ["student_id", "course_id"]
    marks = attendance.where(F.col("student_id").isNotNull() & F.col("course_id").isNotNull()
                             & F.col("attd_date").isNotNull())
    days = (marks.select(*pair, "attd_date", "status").repartition(*pair)
            .groupBy(*pair, "attd_date").agg(F.bool_or(C.is_present("status")).alias("attended")))
    later = Window.partitionBy(*pair).orderBy(F.col("attd_date").desc())
    runs = (days.withColumn("attended_later", F.count_if("attended").over(later))
            .where(~F.col("attended")).groupBy(*pair, "attended_later")
            .agg(F.count("*").cast("int").alias("length"), F.max("attd_date").alias("to_date"),
                 F.min("attd_date").alias("from_date")))
    return (runs.groupBy(*pair)
            .agg(F.max(F.struct("length", "to_date", "from_date")).alias("top"),
                 F.max(F.when(F.col("attended_later") == 0, F.col("length"))).alias("open"))
            .select(*pair, F.col("top.length").alias("longest"), "top.from_date", "top.to_date",
                    F.coalesce("open", F.lit(0)).alias("current")))
