"""Written outputs: loaded tables, typed requests, JSON lines and the JDBC copy."""

import json

from pyspark.sql import functions as F

from quadrangle.jobs import quality, reports
from quadrangle.sources.tables import Tables


def test_load_tables_rerun_leaves_one_copy(spark, data_dir, tmp_out):
    base = f"{data_dir}/odd"
    first = {r.table_name: r for r in quality.run_load_tables(spark, base, tmp_out).collect()}
    again = {r.table_name: r for r in quality.run_load_tables(spark, base, tmp_out).collect()}
    assert first == again
    for name, r in first.items():
        assert r.rows_loaded + r.rows_rejected == r.rows_read
        stored = spark.read.parquet(f"{tmp_out}/tables/{name}.parquet").count()
        assert stored == r.rows_loaded, name
        quarantined = spark.read.parquet(f"{tmp_out}/quarantine/{name}").count()
        assert quarantined == r.rows_rejected, name
    months = spark.read.parquet(f"{tmp_out}/tables/attendance.parquet")
    assert {"year", "month"} <= set(months.columns)
    one = months.where("year = 2024 and month = 8")
    assert one.where(F.month("attd_date") != 8).count() == 0


def test_dashboards_json_lines(spark, data_dir, tmp_out):
    base = f"{data_dir}/odd"
    reports.write_student_dashboards_json(spark, base, f"{tmp_out}/dash")
    lines = [json.loads(r.value) for r in spark.read.text(f"{tmp_out}/dash").collect()]
    assert len(lines) == reports.student_dashboards(spark, base).count()
    assert all(isinstance(o["courses"], list) and isinstance(o["attendance"], list) for o in lines)
    assert any(v is None for o in lines for v in o["student"].values())


def test_pdf_intake_from_files(spark, tmp_out):
    import os
    from quadrangle.sources import exports
    folder = os.path.join(tmp_out, "uploads")
    os.makedirs(folder)
    # Made-up uploads for the test: one real PDF header, one text file named like a PDF.
    with open(os.path.join(folder, "notes.pdf"), "wb") as f:
        f.write(b"%PDF-1.4 made up for the test")
    with open(os.path.join(folder, "fake.pdf"), "wb") as f:
        f.write(b"plain text pretending to be a pdf")
    with open(os.path.join(folder, "declared.bin"), "wb") as f:
        f.write(b"no signature but declared")
    types = spark.createDataFrame([("declared.bin", "application/pdf")], "name string, mime_type string")
    uploads = exports.read_uploads(spark, folder, types)
    kept = {r.original_name: r for r in exports.ingest_pdfs(uploads).collect()}
    assert set(kept) == {"notes.pdf", "declared.bin"}
    for name, r in kept.items():
        ms, rest = r.file_name.split("-", 1)
        assert rest == name and ms.isdigit()
        assert r.url == "/uploads/pdfs/" + r.file_name


def test_batch_output_overlays_input(spark, data_dir, tmp_out):
    from quadrangle.jobs import writes
    base = f"{data_dir}/sf0.001"
    result = writes.record_attendance_result(spark, base)
    writes.run_write(spark, result, f"{tmp_out}/next")
    state = Tables(spark, base, f"{tmp_out}/next")
    stored = result.tables["attendance"].count()
    added = spark.read.parquet(f"{tmp_out}/next/attendance.added.parquet").count()
    assert 0 < added == stored - Tables(spark, base).attendance.count()  # old marks aren't written again
    assert state.attendance.count() == stored
    assert state.students.count() == Tables(spark, base).students.count()
    assert stored >= Tables(spark, base).attendance.count()


def test_batch_builds_on_earlier_one_unless_that_one_stopped(spark, data_dir, tmp_out):
    from quadrangle.jobs import writes
    from quadrangle.sources.tables import write_table
    base, first = f"{data_dir}/sf0.001", f"{tmp_out}/first"
    before = Tables(spark, base).users.count()
    registered = writes.register_users_result(spark, base)
    added = registered.outcomes.where("outcome = 'ok'").count()
    assert added
    write_table(registered.tables["users"], f"{first}/users.parquet")  # no marker yet
    assert Tables(spark, base, first).users.count() == before
    writes.run_write(spark, registered, first)
    second = writes.onboard_students_result(spark, [base, first])
    users = second.tables["users"]
    onboarded = second.outcomes.where("outcome = 'ok'").count()
    assert users.count() == before + added + onboarded
    assert users.select("user_id").distinct().count() == users.count()


def test_marked_notifications_can_be_stored(spark, data_dir, tmp_out):
    from quadrangle.jobs import writes
    base = f"{data_dir}/sf0.001"
    writes.run_write(spark, writes.mark_read_result(spark, base), tmp_out)
    stored = Tables(spark, base, tmp_out).notifications.select("id", "is_read")
    assert sorted(stored.collect()) == sorted(writes.mark_read(spark, base).collect())


def test_repair_keeps_or_quarantines_every_mark_and_is_final(spark, data_dir, tmp_out):
    from quadrangle.jobs import writes
    base = f"{data_dir}/odd"
    writes.run_write(spark, writes.repair_attendance_result(spark, base), tmp_out)
    repaired, removed = Tables(spark, base, tmp_out).attendance, spark.read.parquet(f"{tmp_out}/outcomes.parquet")
    assert {r.reason for r in removed.select("reason").distinct().collect()} <= {"missing_parent", "repeated"}
    assert removed.count() and repaired.count() + removed.count() == Tables(spark, base).attendance.count()
    again = writes.repair_attendance_result(spark, [base, tmp_out])
    assert again.outcomes.isEmpty()


def test_new_leave_rows_get_rising_keys_and_defaults(spark, tmp_out):
    """Made-up applications: one sent twice, one whose body is no object."""
    import datetime as dt
    from quadrangle.jobs import writes
    from tests import fixtures as FX
    college = FX.golden()
    day = dt.date(2024, 8, 1)
    college["faculty_leave"] = [(40, 1, day, day, "ill", "Approved", None)]
    first, second = (FX.request(seq, "POST /faculty/apply-leave", {"facultyId": 1}) for seq in (3, 8))
    college["request_log"] = [second, first, first, FX.request(5, "POST /faculty/apply-leave", raw="[]")]
    rows = writes.assign_keys_and_defaults(spark, FX.write(spark, college, tmp_out)).orderBy("seq").collect()
    assert [r.seq for r in rows] == [3, 8]
    assert 40 < rows[0].leave_id < rows[1].leave_id
    assert {r.status for r in rows} == {"Pending"}
    assert [r.applied_on for r in rows] == [first[1], second[1]]


def test_batches_of_sheets_add_up_on_partitioned_and_plain_tables(spark, tmp_out):
    """Made-up sheets: each batch sees the marks of the earlier one, whatever the layout."""
    from quadrangle.jobs import writes
    from tests import fixtures as FX

    def sheets(seq: int, *days: str) -> list[tuple]:
        return [FX.request(seq + n, "POST /faculty/attendance", {
            "courseId": "CS101", "date": day, "attendance": [{"studentId": "S001", "status": "P"}]})
            for n, day in enumerate(days)]

    for layout in ("plain", "partitioned"):
        college, base = FX.golden(), f"{tmp_out}/{layout}"
        college["request_log"] = sheets(1, "2024-09-02", "2024-09-03")
        FX.write(spark, college, base)
        if layout == "partitioned":
            quality.run_load_tables(spark, base, f"{base}/loaded")
            base = f"{base}/loaded/tables"
            spark.createDataFrame(college["request_log"], "seq long, received_at timestamp, route string, "
                                  "path_id string, body string").write.parquet(f"{base}/request_log.parquet")
        writes.run_write(spark, writes.record_attendance_result(spark, base), f"{tmp_out}/{layout}-1")
        later = f"{tmp_out}/{layout}-log"
        FX.write(spark, {"request_log": sheets(5, "2024-09-03", "2024-09-04")}, later)
        (spark.createDataFrame([("request_log",)], "tables string").write.text(f"{later}/_COMMITTED"))
        state = [base, f"{tmp_out}/{layout}-1", later]
        second = writes.record_attendance_result(spark, state)
        assert [r.outcome for r in second.outcomes.orderBy("seq").collect()] == ["duplicate", "ok"]
        writes.run_write(spark, second, f"{tmp_out}/{layout}-2")
        marks = Tables(spark, [*state, f"{tmp_out}/{layout}-2"]).attendance
        assert marks.count() == 13 and marks.select("attd_id").distinct().count() == 13
        september = reports.attendance_monthly(spark, [*state, f"{tmp_out}/{layout}-2"], "2024-09-15")
        assert [(r.student_id, r.total_days) for r in september.collect()] == [("S001", 3)]
