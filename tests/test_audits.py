"""Audits on a hand-built college with injected violations."""

import datetime as dt

import pytest

from quadrangle.jobs import quality
from quadrangle.operators import sql
from tests import fixtures as FX
from tests.compare import assert_same


@pytest.fixture()
def dirty(spark, tmp_path):
    """The hand-built college with broken rows injected; all values made up for the test."""
    rows = FX.golden()
    rows["users"] += [(16, "ADMIN  ", "hash", "admin"), (17, "x" * 51, None, "superuser-role")]
    rows["department"].append((6, None, 99))
    rows["faculty"].append((6, "Six", "Staff", "F1@example.org ", "1" * 16, "Prof", None, 42, 77))
    rows["students"].append(("S011", "Eleven", None, "s1@EXAMPLE.org", "2000000001",
                             None, None, None, None))
    rows["courses"].append(("TOOLONGCOURSE", "Name", 3, 1))
    rows["enrollments"].append((11, "S404", "CS101", 1, 2024))
    rows["teaches"].append((7, 1, "CS101", 4, 2024, "AB"))
    rows["attendance"].append((11, "S001", "ZZ999", dt.date(2024, 8, 7), "PP"))
    rows["faculty_leave"] = [(1, 1, dt.date(2024, 8, 1), dt.date(2024, 8, 2), "ill", "Maybe",
                              None),
                             (2, 9, dt.date(2024, 8, 3), dt.date(2024, 8, 1), " ", "Pending",
                              dt.datetime(2024, 7, 1))]
    rows["notifications"] = [(1, "t", "m", "y" * 51, None, None, False,
                              dt.datetime(2024, 8, 1)),
                             (1, "t", "m", "all", None, None, True, dt.datetime(2024, 8, 2))]
    return FX.write(spark, rows, str(tmp_path / "dirty"))


@pytest.mark.parametrize("name", ["check_unique", "check_columns", "check_foreign_keys",
                                  "check_delete_blockers", "load_tables"])
def test_audit_matches_sql_on_violations(spark, dirty, name):
    df = getattr(quality, name)(spark, dirty)
    assert df.count() > 0
    assert_same(df, sql.load(name), dirty)


def test_unique_values_are_normalised(spark, dirty):
    got = {(r.table_name, r.column_name, r.value): r["count"]
           for r in quality.check_unique(spark, dirty).collect()}
    assert got[("users", "user_id", "16")] == 2
    assert got[("users", "username", "admin")] == 2
    assert got[("faculty", "email", "f1@example.org")] == 2
    assert got[("students", "email", "s1@example.org")] == 2
    assert got[("notifications", "id", "1")] == 2


def test_column_rules(spark, dirty):
    got = {(r.table_name, r.row_key, r.column_name, r.rule)
           for r in quality.check_columns(spark, dirty).collect()}
    assert ("users", "17", "password", "required") in got
    assert ("users", "17", "username", "too_long") in got
    assert ("users", "17", "role", "too_long") in got
    assert ("department", "6", "dept_name", "required") in got
    assert ("faculty", "6", "phone", "too_long") in got
    assert ("courses", "TOOLONGCOURSE", "course_id", "too_long") in got
    assert ("teaches", "7", "section", "too_long") in got
    assert ("attendance", "11", "status", "too_long") in got
    assert ("faculty_leave", "1", "status", "bad_value") in got
    assert ("notifications", "1", "target", "too_long") in got
    report = {r.table_name: (r.rows_read, r.rows_loaded, r.rows_rejected)
              for r in quality.load_tables(spark, dirty).collect()}
    assert report["users"] == (18, 17, 1)
    assert report["faculty_leave"] == (2, 1, 1)


def test_dangling_references(spark, dirty):
    got = {(r.relation, r.child_key, r.value)
           for r in quality.check_foreign_keys(spark, dirty).collect()}
    assert ("faculty.dept_id", "6", "42") in got
    assert ("faculty.user_id", "6", "77") in got
    assert ("department.hod_id", "6", "99") in got
    assert ("enrollments.student_id", "11", "S404") in got
    assert ("attendance.course_id", "11", "ZZ999") in got
    assert ("faculty_leave.faculty_id", "2", "9") in got
    assert not any(r[0] == "students.dept_id" for r in got)
