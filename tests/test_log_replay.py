"""The log replay against working off one request at a time."""

import json
import random
from datetime import date, datetime, timezone

import pytest

from quadrangle import schema
from quadrangle.jobs import writes
from quadrangle.sources import requests as RQ
from quadrangle.sources.tables import Tables

from .one_at_a_time import Office

NAMES = ["users", "students", "faculty", "department", "courses", "enrollments", "teaches", "faculty_leave",
         "attendance", "notifications"]

#: What the plain rows keep of each table.
KEPT = {"users": ["username"], "students": ["student_id", "email", "phone", "dept_id"],
        "faculty": ["email", "phone", "dept_id"], "department": ["hod_id"], "courses": ["course_id", "dept_id"],
        "enrollments": ["student_id", "course_id"], "teaches": ["faculty_id", "course_id", "semester", "year"],
        "faculty_leave": ["faculty_id"], "attendance": ["student_id", "course_id", "attd_date"]}


def plain(tables):
    return {name: [row.asDict() for row in tables[name].collect()] for name in NAMES}


def contents(tables):
    return {name: sorted(repr([row[column] for column in columns]) for row in tables[name]) for name, columns in KEPT.items()}


def made_up_log(seed: int, size: int) -> list[tuple]:
    """Requests that get into each other's way: few ids, added and removed over and over."""
    draw = random.Random(seed)
    students, courses, staff = [f"S{i}" for i in range(4)], [f"C{i}" for i in range(3)], [1, 2, 3, 9, 101, 102]
    out = []
    for seq in range(1, size + 1):
        student, course, who, dept = draw.choice(students), draw.choice(courses), draw.choice(staff), draw.randint(0, 4)
        name = draw.choice("AÀBCD")
        person = {"first_name": name, "last_name": draw.choice("xy"), "email": draw.choice(["E1", "e1", "e2", "e3", None]),
                  "phone": draw.choice(["1", "2", "3", None]), "dept_Id": draw.choice([dept, None])}
        route, path_id, body = draw.choice([
            (RQ.ROUTE_LOGIN, None, {"username": name + draw.choice("xy")}),
            (RQ.ROUTE_SIGNUP, None, {"username": name.lower() + "x", "password": "made up", "role": "student"}),
            *[(RQ.ROUTE_ADD_STUDENT, None, {"student_Id": student, **person}),
              (RQ.ROUTE_REMOVE_STUDENT, student, None)] * 3,
            (RQ.ROUTE_ADD_FACULTY, None, person), (RQ.ROUTE_REMOVE_FACULTY, str(who), None),
            (RQ.ROUTE_ADD_COURSE, None, {"course_Id": course, "course_name": "n", "dept_Id": draw.choice([dept, None])}),
            (RQ.ROUTE_REMOVE_COURSE, course, None), (RQ.ROUTE_REMOVE_DEPARTMENT, str(dept), None),
            (RQ.ROUTE_SET_HOD, str(dept), {"hod_Id": draw.choice([who, None])}),
            (RQ.ROUTE_ADD_ENROLLMENT, None, {"student_Id": student, "course_Id": course, "semester": 1, "year": 2024}),
            (RQ.ROUTE_REMOVE_ENROLLMENT, str(draw.randint(1, 4)), None),
            (RQ.ROUTE_ADD_TEACHING, None, {"faculty_Id": who, "course_Id": course, "section": "A", "semester": 1, "year": 2024}),
            (RQ.ROUTE_REMOVE_TEACHING, str(draw.randint(1, 3)), None),
            (RQ.ROUTE_ATTENDANCE, None, {"courseId": course, "date": f"2024-01-{draw.randint(1, 9):02}",
                                         "attendance": [{"studentId": student, "status": "P"}] * draw.choice([0, 1, 1])}),
            (RQ.ROUTE_APPLY_LEAVE, None, {"facultyId": who, "fromDate": "2024-01-01", "toDate": "2024-01-02", "reason": "r"}),
            (RQ.ROUTE_APPROVE_LEAVE, str(draw.randint(1, 3)), None), (RQ.ROUTE_MARK_READ, None, {"role": "all"})])
        out.append((seq, datetime(2024, 1, 1, tzinfo=timezone.utc), route, path_id,
                    None if body is None else json.dumps(body)))
    return out


def small_college(spark, folder: str, log: list[tuple]) -> None:
    """Made-up tables in which accounts, heads and references can all be freed by requests."""
    def write(name, *rows):
        columns = schema.TABLES[name].fieldNames()
        full = [tuple(row.get(column) for column in columns) for row in rows]
        spark.createDataFrame(full, schema.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")

    write("users", *({"user_id": 100 + i, "username": name, "password": "-", "role": "student"}
                     for i, name in enumerate(["ax", "Áy", "bx", "cx"])))
    # Two profiles share an account.
    write("students", {"student_id": "S0", "email": "e1", "phone": "1", "dept_id": 1, "user_id": 100},
          {"student_id": "S1", "email": None, "phone": "2", "dept_id": None, "user_id": 100})
    write("faculty", {"faculty_id": 1, "first_name": "F", "email": "e1", "phone": "1", "dept_id": 2, "user_id": 101},
          {"faculty_id": 2, "first_name": "G", "email": "e2", "dept_id": 3, "user_id": 101},
          {"faculty_id": 3, "first_name": "H", "dept_id": None, "user_id": 102})
    write("department", *({"dept_id": i, "dept_name": "d", "hod_id": i} for i in (1, 2, 3, 4)))
    write("courses", {"course_id": "C0", "course_name": "c", "dept_id": 4})
    write("enrollments", {"enroll_id": 1, "student_id": "S0", "course_id": "C0"},
          {"enroll_id": 2, "student_id": "S1", "course_id": "C0"}, {"enroll_id": 3, "student_id": "S1", "course_id": "C0"})
    write("teaches", {"teach_id": 1, "faculty_id": 1, "course_id": "C0", "semester": 1, "year": 2024},
          {"teach_id": 2, "faculty_id": 3, "course_id": "C0", "semester": None, "year": 2024})
    write("faculty_leave", {"leave_id": 1, "faculty_id": 9, "from_date": date(2024, 1, 1), "to_date": date(2024, 1, 1),
                            "reason": "r", "status": "Pending"})
    write("attendance")
    write("notifications")
    spark.createDataFrame(log, schema.TABLES["request_log"]).write.parquet(f"{folder}/request_log.parquet")


def work_off(tables: dict, log: list) -> tuple[dict, Office]:
    office = Office(tables)
    return {seq: office.handle(route, path_id, body) for seq, route, path_id, body in sorted(log)}, office


def requests(tables) -> list:
    return [tuple(row) for row in tables["request_log"].select("seq", "route", "path_id", "body").distinct().collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_outcomes_equal_one_at_a_time_work(spark, data_dir, folder):
    tables = Tables(spark, f"{data_dir}/{folder}")
    result = writes.admin_replay_outcomes_result(spark, f"{data_dir}/{folder}")
    expected, office = work_off(plain(tables), requests(tables))
    assert {row.seq: row.outcome for row in result.outcomes.collect()} == expected


@pytest.mark.parametrize("seed", [1, 2])
def test_tangled_log_in_one_go_and_in_parts(spark, tmp_out, seed):
    log = made_up_log(seed, 400)
    whole, first, second = (f"{tmp_out}/{name}" for name in ("whole", "first", "second"))
    small_college(spark, whole, log)
    tables = Tables(spark, whole)
    expected, office = work_off(plain(tables), requests(tables))
    result = writes.admin_replay_outcomes_result(spark, whole)
    assert {row.seq: row.outcome for row in result.outcomes.collect()} == expected
    assert contents({name: table.collect() for name, table in result.tables.items()}) == contents(office.t)

    small_college(spark, first, log[:150])
    writes.run_write(spark, writes.admin_replay_outcomes_result(spark, first), f"{tmp_out}/after first")
    small_college(spark, second, log[150:])
    later = writes.admin_replay_outcomes_result(spark, [second, f"{tmp_out}/after first"])
    assert {row.seq: row.outcome for row in later.outcomes.collect()} == {
        seq: outcome for seq, outcome in expected.items() if seq > 150}
    assert contents({name: table.collect() for name, table in later.tables.items()}) == contents(office.t)
