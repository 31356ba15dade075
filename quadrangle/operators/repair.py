"""Repair of stored attendance marks: known ids, and one mark per student, course and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrangle import schema
from quadrangle.operators.claims import WriteResult


def _spellings(table: DataFrame, key: str) -> DataFrame:
    """The ids of a table by their lower-case form; rarely more than one."""
    return (table.where(F.col(key).isNotNull()).groupBy(F.lower(key).alias(f"{key}_folded"))
            .agg(F.collect_set(key).alias(f"{key}_spellings")))


def _stored_id(key: str) -> Column:
    """The table's own spelling of an id: the equal one, else the only one there is."""
    found = F.col(f"{key}_spellings")
    return (F.when(F.array_contains(found, F.col(key)), F.col(key))
            .when(F.size(found) == 1, found[0]))


def judge_marks(attendance: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """Every mark with its repaired ids (``student``, ``course``) and ``reason`` to remove it.

    ``missing_parent``: an id that no student or course has, or that fits
    several when case is ignored.  ``repeated``: a mark for the same student,
    course and day with a lower id stays.  Marks with a null id or date repeat
    nothing.  ``reason`` is null for marks that stay.
    """
    marks = attendance.select(*schema.ATTENDANCE.fieldNames())
    for table, key, name in ((students, "student_id", "student"), (courses, "course_id", "course")):
        marks = (marks.join(_spellings(table, key), F.lower(key) == F.col(f"{key}_folded"), "left")
                 .withColumn(name, _stored_id(key)).drop(f"{key}_folded", f"{key}_spellings"))
    orphan = ((F.col("student_id").isNotNull() & F.col("student").isNull())
              | (F.col("course_id").isNotNull() & F.col("course").isNull()))
    complete = (~orphan & F.col("student").isNotNull() & F.col("course").isNotNull()
                & F.col("attd_date").isNotNull())
    # Marks that can't repeat another are told apart by their own id.
    alone = F.when(~complete, F.col("attd_id"))
    entry = F.row_number().over(Window.partitionBy("student", "course", "attd_date", alone)
                                .orderBy("attd_id"))
    return marks.withColumn("reason", F.when(orphan, "missing_parent")
                            .when(complete & (entry > 1), "repeated"))


def repair_attendance(attendance: DataFrame, students: DataFrame, courses: DataFrame) -> WriteResult:
    """The repaired table; the outcomes are the removed marks as stored, with the reason."""
    judged = judge_marks(attendance, students, courses)
    kept = judged.where(F.col("reason").isNull()).select(
        "attd_id", F.col("student").alias("student_id"), F.col("course").alias("course_id"),
        "attd_date", "status")
    removed = judged.where(F.col("reason").isNotNull()).drop("student", "course")
    return WriteResult(removed, {"attendance": kept})
