"""Queries whose result is far larger than their input: spread over tasks, and not shuffled row by row."""

from pyspark.sql import functions as F

from quadrangle.operators import attendance as A


def shuffled_bytes(frame):
    """Bytes that all exchanges took in when the frame was collected."""
    def total(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return total(node.executedPlan())
        if name.endswith("QueryStage"):
            return total(node.plan())
        own = node.metrics().apply("dataSize").value() if name == "Exchange" else 0
        return own + sum(total(node.children().apply(i)) for i in range(node.children().size()))
    return total(frame._jdf.queryExecution().executedPlan())


def tasks_with_rows(frame):
    return frame.select(F.spark_partition_id()).distinct().count()


def viewers_and_notes(spark, viewers, notes, message="'text'"):
    users = spark.range(viewers).select(F.col("id").alias("user_id"), F.lit("student").alias("role"))
    students = users.select("user_id", F.lit(1).cast("bigint").alias("dept_id"))
    found = spark.range(notes).selectExpr(
        "id * 7000 AS id", "'title' AS title", f"{message} AS message", "if(id = 0, 'user_3', 'all') AS target",
        "CAST(NULL AS string) AS pdf_url", "CAST(NULL AS bigint) AS dept_id", "false AS is_read",
        "timestamp_seconds(id) AS created_at")
    return users, students, students.limit(0), found


def test_sheets_are_not_shuffled_mark_by_mark(spark):
    enrollments = spark.range(2000).selectExpr("'C' AS course_id", "concat('student-', id % 1900) AS student_id")
    students = enrollments.select("student_id").distinct()
    sheets = spark.range(100).selectExpr("'C' AS course_id", "date_add(DATE'2024-01-01', CAST(id AS int)) AS attd_date")
    absentees = sheets.withColumn("student_id", F.explode(F.array(F.lit("student-5"), F.lit("student-150"), F.lit("x"))))
    result = A.build_attendance_sheets(sheets, absentees, enrollments, students)
    rows = result.collect()
    assert len(rows) == 100 * 2000
    # Students 0 to 99 are enrolled twice.
    assert sum(row.status == "A" for row in rows) == 100 * 3
    assert {row.student_id for row in rows if row.status == "A"} == {"student-5", "student-150"}
    assert shuffled_bytes(result) < len(rows) * 8
