"""A small hand-built college, shaped like the seed data, for exact expectations.

All names, emails and phone numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from quadrangle import schema

D = dt.date
TS = dt.datetime


def golden() -> dict[str, list[tuple]]:
    department = [(1, "Computer Science", 4), (2, "Electrical", 1), (3, "Mechanical", 2),
                  (4, "Civil", 3), (5, "Information Technology", 5)]
    users = ([(n, f"fac{n}", "hash", "faculty") for n in range(1, 6)]
             + [(n, f"stu{n}", "hash", "student") for n in range(6, 16)]
             + [(16, "admin", "hash", "admin")])
    faculty = [(n, f"First{n}", f"Last{n}", f"f{n}@example.org", f"10000000{n}", "Professor",
                D(2015, 1, n), n, n) for n in range(1, 6)]
    courses = [("CS101", "Programming", 4, 1), ("CS102", "Data Structures", 4, 1),
               ("EE101", "Circuits", 3, 2), ("ME101", "Mechanics", 3, 3),
               ("CE101", "Surveying", 3, 4), ("IT101", "Networks", 3, 5)]
    depts = [1, 1, 2, 3, 1, 1, 2, 3, 4, 5]
    students = [(f"S{i:03d}", f"Stu{i}", f"Dent{i}", f"s{i}@example.org", f"20000000{i:02d}",
                 D(2004, 1, i), D(2022, 7, 1), depts[i - 1], i + 5) for i in range(1, 11)]
    teaches = [(1, 1, "CS101", 4, 2024, "A"), (2, 1, "CS102", 4, 2024, "A"),
               (3, 2, "EE101", 4, 2024, "A"), (4, 3, "ME101", 4, 2024, "A"),
               (5, 4, "CE101", 4, 2024, "A"), (6, 5, "IT101", 4, 2024, "A")]
    enrolled = ["CS101", "CS101", "EE101", "ME101", "CS102", "CS102", "EE101", "ME101",
                "CE101", "IT101"]
    enrollments = [(i, f"S{i:03d}", c, 4, 2024) for i, c in enumerate(enrolled, start=1)]
    marks = [("S001", "CS101", 5, "P"), ("S001", "CS101", 6, "A"), ("S002", "CS101", 5, "P"),
             ("S003", "EE101", 5, "A"), ("S004", "ME101", 5, "P"), ("S005", "CS102", 5, "P"),
             ("S006", "CS102", 6, "P"), ("S008", "ME101", 6, "P"), ("S009", "CE101", 5, "A"),
             ("S010", "IT101", 5, "P")]
    attendance = [(i, s, c, D(2024, 8, d), st) for i, (s, c, d, st) in enumerate(marks, 1)]
    return {"department": department, "users": users, "faculty": faculty, "courses": courses,
            "students": students, "teaches": teaches, "enrollments": enrollments,
            "attendance": attendance, "faculty_leave": [], "notifications": [],
            "request_log": [], "socket_events": []}


def _nullable(struct):
    from pyspark.sql import types as T
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in struct.fields])


def write(spark, rows: dict[str, list[tuple]], folder: str) -> str:
    """Store the rows as Parquet tables; broken rows (NULL keys) are allowed on purpose."""
    for name, data in rows.items():
        spark.createDataFrame(data, _nullable(schema.TABLES[name])).coalesce(1) \
            .write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def request(seq: int, route: str, body=None, path_id=None, raw: str | None = None,
            at: TS = TS(2025, 1, 6, 9, 0)) -> tuple:
    text = raw if raw is not None else (None if body is None else json.dumps(body))
    return (seq, at + dt.timedelta(minutes=seq), route, path_id, text)
