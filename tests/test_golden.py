"""Exact results on a tiny hand-built college, one test per tricky rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quadrangle.functions import columns as C
from quadrangle.jobs import reports, writes
from tests import fixtures as FX

D = dt.date


@pytest.fixture()
def college(tmp_path):
    return FX.golden()


def run(spark, tmp_path, rows, job, **kw):
    base = FX.write(spark, rows, str(tmp_path / "t"))
    return job(spark, base, **kw)


def test_summary_matches_hand_derived(spark, tmp_path, college):
    out = run(spark, tmp_path, college, reports.attendance_summary, as_of="2024-08-15")
    got = {r.student_id: (r.present_days, r.total_days, r.overall_percentage, r.monthly_present,
                          r.monthly_total) for r in out.collect()}
    assert got["S001"] == (1, 2, 50.0, 1, 2)
    assert got["S003"] == (0, 1, 0.0, 0, 1)
    assert got["S007"] == (0, 0, 0.0, 0, 0)
    assert got["S010"] == (1, 1, 100.0, 1, 1)
    assert len(got) == 10
    other_month = run(spark, tmp_path, college, reports.attendance_summary, as_of="2024-09-15")
    assert {r.monthly_total for r in other_month.collect()} == {0}


def test_second_term_of_same_teacher_doubles_overall_only(spark, tmp_path, college):
    college["teaches"].append((7, 1, "CS101", 5, 2024, "A"))
    out = run(spark, tmp_path, college, reports.attendance_summary, as_of="2024-08-15")
    s1 = [r for r in out.collect() if r.student_id == "S001"]
    assert [(r.present_days, r.total_days, r.monthly_present, r.monthly_total) for r in s1] \
        == [(2, 4, 1, 2)]
    assert s1[0].overall_percentage == 50.0 and s1[0].monthly_percentage == 50.0


def test_two_teachers_give_two_rows(spark, tmp_path, college):
    college["teaches"].append((7, 2, "CS101", 4, 2024, "B"))
    out = run(spark, tmp_path, college, reports.attendance_summary, as_of="2024-08-15")
    s1 = sorted((r.faculty_name, r.present_days, r.total_days) for r in out.collect()
                if r.student_id == "S001")
    assert s1 == [("First1 Last1", 1, 2), ("First2 Last2", 1, 2)]


def test_untaught_course_kept_in_summary_but_not_dashboard(spark, tmp_path, college):
    college["teaches"] = [t for t in college["teaches"] if t[2] != "IT101"]
    base = FX.write(spark, college, str(tmp_path / "t"))
    summary = {r.student_id: r for r in reports.attendance_summary(spark, base).collect()}
    assert summary["S010"].faculty_name is None and summary["S010"].total_days == 1
    counts = {r.student_id: r.course_count
              for r in reports.student_course_counts(spark, base).collect()}
    assert counts["S010"] == 0
    courses = {r.student_id: r.courses for r in reports.student_dashboards(spark, base).collect()}
    assert courses["S010"] == []


def test_missing_last_name_gives_null_name_and_fallback(spark):
    df = spark.createDataFrame([("A", None), ("A", "B"), ("", "")], "f string, l string")
    got = [r[0] for r in df.select(C.full_name("f", "l")).collect()]
    assert got == [None, "A B", " "]
    got = [r[0] for r in spark.createDataFrame([(None,), ("",), (" x",)], "t string")
           .select(C.text_fallback("t", "Not Assigned")).collect()]
    assert got == ["Not Assigned", "Not Assigned", " x"]


@pytest.mark.parametrize("present,total,expected", [(1, 3, 33.33), (2, 3, 66.67),
                                                    (23, 160, 14.37), (23, 4000, 0.57),
                                                    (0, 0, 0.0), (5, 5, 100.0)])
def test_percentage_rounding(spark, present, total, expected):
    df = spark.createDataFrame([(present, total)], "p long, t long")
    assert df.select(C.percentage("p", "t")).first()[0] == expected


@pytest.mark.parametrize("pct,band", [(0.0, "red"), (74.99, "red"), (75.0, "orange"),
                                      (89.99, "orange"), (90.0, "green"), (100.0, "green")])
def test_bands(spark, pct, band):
    assert spark.createDataFrame([(pct,)], "p double").select(C.band("p")).first()[0] == band


def test_labels_and_lower_case_present(spark, tmp_path, college):
    college["attendance"] += [(11, "S002", "CS101", D(2024, 8, 6), "L"),
                              (12, "S002", "CS101", D(2024, 8, 7), None),
                              (13, "S002", "CS101", D(2024, 8, 8), "p")]
    base = FX.write(spark, college, str(tmp_path / "t"))
    labels = {r.attd_id: (r.label2, r.label3) for r in reports.status_labels(spark, base).collect()}
    assert labels[11] == ("Absent", " ") and labels[12] == ("Absent", " ")
    assert labels[13] == ("Present", "Present") and labels[2] == ("Absent", "Abscent")
    s2 = [r for r in reports.attendance_summary(spark, base, as_of="2024-08-15").collect()
          if r.student_id == "S002"][0]
    assert (s2.present_days, s2.total_days) == (2, 4)


def _viewer_rows(college):
    college["notifications"] = [
        (1, "t", "m", "student", None, 1, False, dt.datetime(2024, 8, 1, 9)),
        (2, "t", "m", "all", None, None, False, dt.datetime(2024, 8, 1, 10)),
    ]
    return college


def test_account_id_preferred_over_staff_id(spark, tmp_path, college):
    college["faculty"][0] = college["faculty"][0][:8] + (2,)
    college["faculty"][1] = college["faculty"][1][:8] + (1,)
    college["request_log"] = [FX.request(1, "POST /faculty/apply-leave",
                                         {"facultyId": 1, "fromDate": "2024-08-01",
                                          "toDate": "2024-08-02", "reason": " ill "})]
    base = FX.write(spark, college, str(tmp_path / "t"))
    got = writes.apply_leave(spark, base).first()
    assert (got.outcome, got.faculty_id, got.reason) == ("ok", 2, "ill")


def test_decisions_latest_wins_and_unknown_is_no_op(spark, tmp_path, college):
    college["faculty_leave"] = [(1, 1, D(2024, 8, 1), D(2024, 8, 2), "ill", "Pending",
                                 dt.datetime(2024, 7, 1))]
    college["request_log"] = [
        FX.request(1, "PUT /admin/faculty-leaves/:id/approve", path_id="1"),
        FX.request(2, "PUT /admin/faculty-leaves/:id/reject", path_id="1"),
        FX.request(3, "PUT /admin/faculty-leaves/:id/approve", path_id="99")]
    base = FX.write(spark, college, str(tmp_path / "t"))
    res = writes.decide_leave_result(spark, base)
    out = {r.seq: r for r in res.outcomes.collect()}
    assert [out[s].outcome for s in (1, 2, 3)] == ["ok", "ok", "no_op"]
    assert out[2].message == "Hi First1, your leave request has been rejected by the admin."
    assert out[2].target == "user_1" and out[3].title is None
    assert res.tables["faculty_leave"].first().status == "Rejected"
    assert res.tables["notifications"].count() == 2


def test_sheet_duplicate_and_unknown_student(spark, tmp_path, college):
    college["request_log"] = [
        FX.request(1, "POST /faculty/attendance",
                   {"courseId": "CS101", "date": "2024-08-05",
                    "attendance": [{"studentId": "S001", "status": "P"}]}),
        FX.request(2, "POST /faculty/attendance",
                   {"courseId": "CS102", "date": "2024-08-09",
                    "attendance": [{"studentId": "S005", "status": "P"},
                                   {"studentId": "S999", "status": "A"}]}),
        FX.request(3, "POST /faculty/attendance",
                   {"courseId": "CS102", "date": "2024-08-09",
                    "attendance": [{"studentId": "S005", "status": "P"}]}),
        FX.request(4, "POST /faculty/attendance",
                   {"courseId": "CS102", "date": "2024-08-09", "attendance": []}),
        FX.request(5, "POST /faculty/attendance",
                   {"courseId": "CS102", "date": "2024-08-09",
                    "attendance": [{"studentId": "S006", "status": "A"}]}),
        # A truncated body, made up for the test.
        FX.request(6, "POST /faculty/attendance", raw='{"courseId": "CS1')]
    base = FX.write(spark, college, str(tmp_path / "t"))
    res = writes.record_attendance_result(spark, base)
    got = {r.seq: (r.outcome, r.marks) for r in res.outcomes.collect()}
    assert got == {1: ("duplicate", 0), 2: ("missing_parent", 0), 3: ("ok", 1), 4: ("ok", 0),
                   5: ("duplicate", 0), 6: ("invalid_value", 0)}
    stored = res.tables["attendance"]
    assert stored.count() == 11
    assert stored.select("attd_id").distinct().count() == 11


def test_terms_ignored_by_enrollment_guard_and_zero_semester(spark, tmp_path, college):
    college["request_log"] = [
        FX.request(1, "POST /admin/enrollments",
                   {"student_Id": "S001", "course_Id": "CS101", "semester": 1, "year": 2025}),
        FX.request(2, "POST /admin/enrollments",
                   {"student_Id": "S001", "course_Id": "CS102", "semester": 0, "year": 2025}),
        FX.request(3, "POST /admin/enrollments",
                   {"student_Id": "S001", "course_Id": "CS102", "semester": "0", "year": 2025}),
        FX.request(4, "POST /admin/teaches",
                   {"faculty_Id": 1, "course_Id": "CS101", "section": "B", "semester": 4,
                    "year": 2024})]
    base = FX.write(spark, college, str(tmp_path / "t"))
    got = {r.seq: r.outcome for r in writes.enroll_students(spark, base).collect()}
    assert got == {1: "duplicate", 2: "missing_field", 3: "ok"}
    assert writes.assign_teaching(spark, base).first().outcome == "duplicate"


def test_head_cleared_by_zero(spark, tmp_path, college):
    college["request_log"] = [FX.request(1, "PUT /admin/departments/:id/hod", {"hod_Id": 0},
                                         path_id="1"),
                              FX.request(2, "PUT /admin/departments/:id/hod", {"hod_Id": "3"},
                                         path_id="2")]
    base = FX.write(spark, college, str(tmp_path / "t"))
    heads = {r.dept_id: r.hod_id for r in writes.assign_hods(spark, base).collect()}
    assert heads[1] is None and heads[2] == 3 and heads[3] == 2


def test_targets_length_and_personal(spark, tmp_path, college):
    college["request_log"] = [
        FX.request(1, "POST /notifications/send", {"title": "a", "message": "b",
                                                  "target": "user_1000001", "dept_Id": 0}),
        FX.request(2, "POST /notifications/send", {"title": "a", "message": "b",
                                                  "target": "x" * 51})]
    base = FX.write(spark, college, str(tmp_path / "t"))
    got = {r.seq: (r.outcome, r.dept_id) for r in writes.send_notifications(spark, base).collect()}
    assert got == {1: ("ok", None), 2: ("invalid_value", None)}


def test_username_collides_ignoring_case_and_accents(spark, tmp_path, college):
    # Usernames and passwords are made up for the test.
    college["request_log"] = [
        FX.request(1, "POST /signup", {"username": "ADMIN", "password": "x", "role": "student"}),
        FX.request(2, "POST /signup", {"username": "Zoé", "password": "x", "role": "faculty"}),
        FX.request(3, "POST /signup", {"username": "zoe", "password": "x", "role": "student"}),
        FX.request(4, "POST /signup", {"username": "amy", "password": "x", "role": "Student"})]
    base = FX.write(spark, college, str(tmp_path / "t"))
    res = writes.register_users_result(spark, base)
    got = {r.seq: r.outcome for r in res.outcomes.collect()}
    assert got == {1: "duplicate", 2: "ok", 3: "duplicate", 4: "invalid_value"}
    stored = res.tables["users"].where("username = 'Zoé'").first()
    assert stored.password != "x" and stored.user_id > 16


def test_namesakes_and_chained_clashes(spark, tmp_path, college):
    def student(sid, first, last, email, phone):
        return {"student_Id": sid, "first_name": first, "last_name": last, "email": email,
                "phone": phone, "DOB": "2005-01-01", "dept_Id": 1}
    college["request_log"] = [
        FX.request(1, "POST /admin/students", student("N1", "Ann", "Lee", "a@x.org", "1")),
        FX.request(2, "POST /admin/students", student("N2", "Bob", "Ray", "A@X.org", "2")),
        FX.request(3, "POST /admin/students", student("N3", "Cy", "Fox", "c@x.org", "2")),
        FX.request(4, "POST /admin/students", student("N4", "Ann", "Lee", "d@x.org", "4"))]
    base = FX.write(spark, college, str(tmp_path / "t"))
    res = writes.onboard_students_result(spark, base)
    got = {r.seq: r.outcome for r in res.outcomes.collect()}
    assert got == {1: "ok", 2: "duplicate", 3: "ok", 4: "duplicate"}
    students = res.tables["students"]
    users = res.tables["users"]
    assert students.count() == 12 and users.count() == 18
    linked = students.join(users, "user_id").where(F.col("student_id").isin("N1", "N3"))
    assert linked.count() == 2


def test_removals(spark, tmp_path, college):
    college["request_log"] = [
        FX.request(1, "DELETE /admin/students/:id", path_id="S001"),
        FX.request(2, "DELETE /admin/enrollments/:id", path_id="7"),
        FX.request(3, "DELETE /admin/courses/:id", path_id="NOPE"),
        FX.request(4, "DELETE /admin/departments/:id", path_id="x")]
    base = FX.write(spark, college, str(tmp_path / "t"))
    assert writes.remove_students(spark, base).first().outcome == "referenced"
    assert writes.remove_enrollments(spark, base).first().outcome == "ok"
    assert writes.remove_courses(spark, base).first().outcome == "no_op"
    assert writes.remove_departments(spark, base).first().outcome == "no_op"
    college["enrollments"] = [e for e in college["enrollments"] if e[1] != "S007"]
    college["request_log"] = [FX.request(1, "DELETE /admin/students/:id", path_id="S007"),
                              FX.request(2, "DELETE /admin/students/:id", path_id="S007")]
    base = FX.write(spark, college, str(tmp_path / "t2"))
    res = writes.remove_students_result(spark, base)
    assert {r.seq: r.outcome for r in res.outcomes.collect()} == {1: "ok", 2: "not_found"}
    assert res.tables["users"].where("user_id = 12").count() == 0
    assert res.tables["students"].count() == 9


def test_display_date_styles(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 8, 5, 23, 30), D(2024, 8, 5)), (None, None)],
                               "ts timestamp, d date")
    styles = ["dashboard", "notification", "notification_short", "sheet"]
    got = df.select(*[C.display_date("ts", s).alias(s) for s in styles],
                    C.display_date("d", "dashboard", instant=False).alias("from_date")).collect()
    assert tuple(got[0]) == ("5 Aug 2024", "05 Aug 2024", "5 Aug", "2024-08-05", "5 Aug 2024")
    assert set(got[1]) == {"Not available"}
