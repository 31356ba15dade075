"""Results kept in a compact or growing form equal those computed from scratch."""

import pytest
from pyspark.sql import functions as F

from quadrangle import schema
from quadrangle.jobs import reports, writes
from quadrangle.sources import exports, text_files
from quadrangle.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refreshed_summary_equals_counting_all_marks(spark, data_dir, folder, tmp_out):
    base = f"{data_dir}/{folder}"
    result = writes.record_attendance_result(spark, base)
    writes.run_write(spark, result, f"{tmp_out}/batch")
    expected = sorted(map(repr, reports.attendance_summary(spark, [base, f"{tmp_out}/batch"]).collect()))
    whole = writes.refresh_attendance_summary(spark, base)
    assert sorted(map(repr, whole.collect())) == expected
    assert expected != sorted(map(repr, reports.attendance_summary(spark, base).collect()))

    # The same log in two parts, the second one given twice; attendance isn't there to be read again.
    t = Tables(spark, base)
    half = t.request_log.agg(F.expr("percentile_approx(seq, 0.5)")).first()[0]
    for part, rows in (("a", F.col("seq") < half), ("b", F.col("seq") >= half)):
        for name in ("students", "enrollments", "courses", "teaches", "faculty"):
            t[name].write.parquet(f"{tmp_out}/{part}/{name}.parquet")
        t.request_log.where(rows).write.parquet(f"{tmp_out}/{part}/request_log.parquet")
        t.attendance.where(F.lit(part == "a")).write.parquet(f"{tmp_out}/{part}/attendance.parquet")
    writes.refresh_attendance_summary(spark, f"{tmp_out}/a", out_dir=f"{tmp_out}/1")
    for before, out in (("1", "2"), ("2", "3")):
        later = writes.refresh_attendance_summary(spark, f"{tmp_out}/b", before=f"{tmp_out}/{before}",
                                                  out_dir=f"{tmp_out}/{out}")
        assert sorted(map(repr, later.collect())) == expected


def test_odd_csv_values_load_or_are_reported(spark, tmp_path):
    """Made-up delivery with quotes, line breaks, empty texts and values of the wrong type."""
    (tmp_path / "courses").mkdir()
    (tmp_path / "courses" / "a.csv").write_text(
        'course_id,course_name,credits,dept_id\n'
        'C1," say ""hi"",\nthere ",3,1\nC2,"",,2\nC3,name,3.5,x7\nC4,,2147483648, 1\n"",\\N,-1,\n')
    found = text_files.import_table(spark, str(tmp_path / "courses"), "courses")
    assert {tuple(row) for row in found.loaded.collect()} == {
        ("C1", ' say "hi",\nthere ', 3, 1), ("C2", "", None, 2), ("", "\\N", -1, None)}
    assert found.loaded.dtypes == spark.createDataFrame([], schema.TABLES["courses"]).dtypes
    assert {tuple(row) for row in found.bad_values.collect()} == {
        ("courses", "C3", "credits", "3.5"), ("courses", "C3", "dept_id", "x7"),
        ("courses", "C4", "credits", "2147483648"), ("courses", "C4", "dept_id", " 1")}
    assert found.refused.count() == 2


def test_stored_uploads(spark, tmp_path):
    """Made-up uploads: one PDF, one text and one without content."""
    uploads = spark.sql("SELECT * FROM VALUES (1, 'a.pdf', timestamp_micros(1700000000123999), X'255044462D00FF'), "
                        "(2, 'b.pdf', timestamp_micros(0), X'2550'), (3, 'c.pdf', timestamp_micros(0), NULL) "
                        "AS t(id, name, uploaded_at, content)")
    found = {row.id: tuple(row)[1:] for row in exports.store_uploads(uploads, f"{tmp_path}/store").collect()}
    assert found[1][:4] == ("stored", "1700000000123-a.pdf", "/uploads/pdfs/1700000000123-a.pdf", 7)
    assert found[2] == found[3] == ("not_pdf", None, None, None, None)
    assert (tmp_path / "store" / "1700000000123-a.pdf").read_bytes() == b"%PDF-\x00\xff"
