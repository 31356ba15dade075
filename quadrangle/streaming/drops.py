"""Attendance alerts as class sheets come in: students whose colour band gets worse.

The stored marks are reduced once, when the stream first starts, to counts
per student and course and to the class days that already have marks.  A
micro-batch then reads these, what earlier micro-batches added, and its own
sheets, but never the attendance table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quadrangle.functions import columns as C
from quadrangle.operators.attendance import mark_counts
from quadrangle.operators.sheets import decide_sheets
from quadrangle.session import scratch_path
from quadrangle.sources import requests as RQ
from quadrangle.sources.tables import Tables, is_folder, write_table
from quadrangle.streaming.io import batch_writer, read_sink, read_table_stream, run_available

SHEET_SCHEMA = ("seq bigint, student_id string, course_id string, attd_date date, present bigint, "
                "total bigint")
DROP_SCHEMA = ("seq bigint, student_id string, course_id string, old_band string, new_band string, "
               "percentage double")


def severity(band: Column) -> Column:
    return F.array_position(F.array(*map(F.lit, ("green", "orange", "red"))), band)


def band_drops(sheets: DataFrame, before: DataFrame) -> DataFrame:
    """Students whose band is worse after a sheet than before it.

    ``sheets`` has present and total marks per sheet and student, ``before``
    per student and course; sheets count in the order of ``seq``.
    """
    so_far = Window.partitionBy("student_id", "course_id").orderBy("seq")
    counted = sheets.join(before.withColumnsRenamed({"present": "old_present", "total": "old_total"}),
                          ["student_id", "course_id"], "left")
    for name in ("present", "total"):
        counted = counted.withColumn(f"{name}_after", F.coalesce(f"old_{name}", F.lit(0))
                                     + F.sum(name).over(so_far))
    counted = counted.withColumn("percentage", C.percentage("present_after", "total_after"))
    earlier = C.percentage(F.col("present_after") - F.col("present"), F.col("total_after") - F.col("total"))
    return (counted.withColumns({"old_band": C.band(earlier), "new_band": C.band("percentage")})
            .where((F.col("total_after") > F.col("total"))
                   & (severity(F.col("new_band")) > severity(F.col("old_band"))))
            .select("seq", "student_id", "course_id", "old_band", "new_band", "percentage"))


def drops_batch_fn(courses: DataFrame, students: DataFrame, sink_dir: str):
    """foreachBatch over sheet requests: keep the accepted sheets' counts and report the drops."""
    def report(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A repeated micro-batch must not see what its first attempt stored.
        earlier = read_sink(spark, f"{sink_dir}/sheets", SHEET_SCHEMA).where(F.col("batch_id") < batch_id)
        days = spark.read.parquet(f"{sink_dir}/start/days").unionByName(earlier.select("course_id", "attd_date"))
        marks = (decide_sheets(batch, days, courses, students).where("outcome = 'ok'")
                 .select("seq", "course_id", "attd_date", F.explode("marks").alias("mark")))
        sheets = (marks.groupBy("seq", F.col("mark.studentId").alias("student_id"), "course_id", "attd_date")
                  .agg(F.count_if(C.is_present("mark.status")).alias("present"), F.count("*").alias("total"))
                  .checkpoint())
        before = (spark.read.parquet(f"{sink_dir}/start/counts")
                  .unionByName(earlier.select("student_id", "course_id", "present", "total"))
                  .join(sheets.select("student_id", "course_id").distinct(), ["student_id", "course_id"], "left_semi")
                  .groupBy("student_id", "course_id").agg(F.sum("present").alias("present"),
                                                          F.sum("total").alias("total")))
        batch_writer(f"{sink_dir}/drops")(band_drops(sheets, before), batch_id)
        batch_writer(f"{sink_dir}/sheets")(sheets, batch_id)
    return report


def drop_alerts(spark: SparkSession, base_dir: str | list[str], sink_dir: str, checkpoint_dir: str,
                max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """The stream that reports drops, to be started; a new one first reduces the stored marks."""
    t = Tables(spark, base_dir)
    if not is_folder(spark, f"{checkpoint_dir}/commits"):
        write_table(mark_counts(t.attendance), f"{sink_dir}/start/counts")
        write_table(t.attendance.select("course_id", "attd_date").distinct(), f"{sink_dir}/start/days")
    log = read_table_stream(spark, base_dir, "request_log", max_files_per_trigger)
    return (log.where(F.col("route") == RQ.ROUTE_ATTENDANCE).dropDuplicates(["seq"])
            .writeStream.foreachBatch(drops_batch_fn(t.courses, t.students, sink_dir))
            .option("checkpointLocation", checkpoint_dir))


def reported_drops(spark: SparkSession, sink_dir: str) -> DataFrame:
    """All drops that have been reported so far."""
    return read_sink(spark, f"{sink_dir}/drops", DROP_SCHEMA).drop("batch_id")


def stream_attendance_drops(spark: SparkSession, base_dir: str, sink_dir: str | None = None,
                            checkpoint_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Every drop of a student's attendance band in a course, with the sheet that caused it.

    Sheets are accepted by the rules of ``record_attendance``.  They are
    taken in order of ``seq`` within a micro-batch, and a sheet that arrives
    in a later one counts after those reported before.  Pass the same
    ``sink_dir`` and ``checkpoint_dir`` to resume after a stop.
    """
    run = scratch_path(spark, "stream_attendance_drops")
    sink_dir = sink_dir or f"{run}/sink"
    run_available(drop_alerts(spark, base_dir, sink_dir, checkpoint_dir or f"{run}/checkpoint",
                              max_files_per_trigger))
    return reported_drops(spark, sink_dir)
