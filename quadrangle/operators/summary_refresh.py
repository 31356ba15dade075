"""The attendance summary kept up to date from stored counts as class sheets arrive.

Marks are counted once, per student, course and month.  A log of sheets then
adds the marks of those it accepts to the counts, and the summary is made from
the counts, so stored attendance isn't read again.  The class days that have
marks are kept as well, since a sheet for such a day is refused.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.functions import columns as C
from quadrangle.operators.sheets import decide_sheets
from quadrangle.session import cut_lineage

COUNT_KEYS = ["student_id", "course_id", "month"]


@dataclass
class MarkCounts:
    """``counts`` of present and all marks per student, course and month; ``days`` of courses with marks."""
    counts: DataFrame
    days: DataFrame


def count_by_month(marks: DataFrame) -> DataFrame:
    return (marks.where(F.col("student_id").isNotNull())
            .groupBy("student_id", "course_id", F.trunc("attd_date", "month").alias("month"))
            .agg(F.count_if(C.is_present("status")).alias("present"), F.count("*").alias("total")))


def count_stored(attendance: DataFrame) -> MarkCounts:
    return MarkCounts(count_by_month(attendance), attendance.select("course_id", "attd_date").distinct())


def add_sheets(before: MarkCounts, request_log: DataFrame, courses: DataFrame, students: DataFrame) -> MarkCounts:
    """The counts after all sheets of the log that ``record_attendance`` accepts.

    A log that was added before changes nothing, as its class days are taken.
    """
    # Decided once, for the counts and for the class days.
    accepted = cut_lineage(decide_sheets(request_log, before.days, courses, students).where("outcome = 'ok'")
                           .select("course_id", "attd_date", "marks"))
    marks = (accepted.select("course_id", "attd_date", F.explode("marks").alias("mark"))
             .select(F.col("mark.studentId").alias("student_id"), "course_id", "attd_date",
                     F.col("mark.status").alias("status")))
    counts = before.counts.unionByName(count_by_month(marks)).groupBy(*COUNT_KEYS).agg(
        F.sum("present").alias("present"), F.sum("total").alias("total"))
    return MarkCounts(counts, before.days.unionByName(marks.select("course_id", "attd_date").distinct()))


def in_all_and_in_month(counts: DataFrame, as_of: str) -> DataFrame:
    """Counts per student and course, overall and in the month of ``as_of``."""
    asked = F.col("month") == C.month_start(as_of)
    return counts.groupBy("student_id", "course_id").agg(
        F.sum("present").alias("present"), F.sum("total").alias("total"),
        F.sum(F.when(asked, F.col("present"))).alias("monthly_present"),
        F.sum(F.when(asked, F.col("total"))).alias("monthly_total"))
