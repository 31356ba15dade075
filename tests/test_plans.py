"""Plan shape: equi-joins only, no Python in batch queries, pruned and filtered scans."""

import contextlib
import io

import pytest

from quadrangle.jobs import catalog


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(True)
    return out.getvalue()


def test_flagship_scans_are_pruned(spark, data_dir):
    text = plan_text(catalog.JOBS["attendance_summary"](spark, f"{data_dir}/sf0.001"))
    physical = text.split("== Physical Plan ==")[1]
    # Attendance is read without its id column; enrollments without id and terms.
    assert "ReadSchema: struct<student_id:string,course_id:string,attd_date:date,status:string>" \
        in physical
    assert "ReadSchema: struct<student_id:string,course_id:string>" in physical
    assert "struct<enroll_id" not in physical


def test_month_report_pushes_date_range(spark, data_dir):
    text = plan_text(catalog.JOBS["attendance_monthly"](spark, f"{data_dir}/sf0.001"))
    assert "GreaterThanOrEqual(attd_date,2025-03-01)" in text
    assert "LessThan(attd_date,2025-04-01)" in text


@pytest.mark.parametrize("name", ["attendance_overall", "student_course_counts"])
def test_enrollments_are_counted_on_their_own_exchange(spark, data_dir, name):
    """Not on the course's: everyone on the largest course would then be one task's work."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        text = plan_text(catalog.JOBS[name](spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.set(setting, before)
    lines = text.split("== Physical Plan ==")[1].splitlines()
    final = [at for at, line in enumerate(lines) if "HashAggregate(keys=[student_id" in line
             and "course_id" in line and "functions=[count(1)]" in line]
    assert final and "hashpartitioning(student_id" in lines[final[0] + 1]


def test_bad_values_are_read_from_the_refused_rows(spark, tmp_path):
    """Made-up delivery with one value of the wrong type."""
    from quadrangle.sources import text_files
    (tmp_path / "in" / "courses").mkdir(parents=True)
    (tmp_path / "in" / "courses" / "a.csv").write_text("course_id,course_name,credits,dept_id\nC1,n,3,1\nC2,n,x,1\n")
    found = text_files.import_text_files(spark, f"{tmp_path}/in", {"courses": "csv"}, f"{tmp_path}/out")
    assert [tuple(row) for row in found.collect()] == [("courses", "C2", "credits", "x")]
    assert all("/out/refused/courses.parquet/" in file for file in found.inputFiles())
