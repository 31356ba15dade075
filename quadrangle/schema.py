"""Declared schemas of the record tables and the raw web inputs.

Ids are 64-bit, counts and terms are 32-bit ints, flags are booleans and
every timestamp is a UTC instant.  Column order is the stored order.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B, TS = (T.StringType(), T.LongType(), T.IntegerType(),
                     T.DateType(), T.BooleanType(), T.TimestampType())


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


USERS = _struct(("user_id", L, False), ("username", S, False), ("password", S, False),
                ("role", S, True))
DEPARTMENT = _struct(("dept_id", L, False), ("dept_name", S, False), ("hod_id", L, True))
FACULTY = _struct(("faculty_id", L, False), ("first_name", S, True), ("last_name", S, True),
                  ("email", S, True), ("phone", S, True), ("designation", S, True),
                  ("join_date", D, True), ("dept_id", L, True), ("user_id", L, True))
COURSES = _struct(("course_id", S, False), ("course_name", S, False), ("credits", I, True),
                  ("dept_id", L, True))
STUDENTS = _struct(("student_id", S, False), ("first_name", S, True), ("last_name", S, True),
                   ("email", S, True), ("phone", S, True), ("dob", D, True),
                   ("admission_date", D, True), ("dept_id", L, True), ("user_id", L, True))
ENROLLMENTS = _struct(("enroll_id", L, False), ("student_id", S, True), ("course_id", S, True),
                      ("semester", I, True), ("year", I, True))
TEACHES = _struct(("teach_id", L, False), ("faculty_id", L, True), ("course_id", S, True),
                  ("semester", I, True), ("year", I, True), ("section", S, True))
ATTENDANCE = _struct(("attd_id", L, False), ("student_id", S, True), ("course_id", S, True),
                     ("attd_date", D, True), ("status", S, True))
FACULTY_LEAVE = _struct(("leave_id", L, False), ("faculty_id", L, False), ("from_date", D, False),
                        ("to_date", D, False), ("reason", S, False), ("status", S, True),
                        ("applied_on", TS, True))
NOTIFICATIONS = _struct(("id", L, False), ("title", S, False), ("message", S, False),
                        ("target", S, False), ("pdf_url", S, True), ("dept_id", L, True),
                        ("is_read", B, False), ("created_at", TS, False))
NOTIFICATION_ATTACHMENTS = _struct(("id", L, False), ("notification_id", L, False),
                                   ("file_name", S, False), ("file_path", S, False))
REQUEST_LOG = _struct(("seq", L, False), ("received_at", TS, False), ("route", S, False),
                      ("path_id", S, True), ("body", S, True))
SOCKET_EVENTS = _struct(("seq", L, False), ("ts", TS, False), ("connection_id", S, False),
                        ("kind", S, False), ("value", S, True))

# Notifications as first created, before the link and department columns.
OLD_NOTIFICATIONS = _struct(("id", L, False), ("title", S, False), ("message", S, False),
                            ("target", S, False), ("is_read", B, False), ("created_at", TS, False))

TABLES: dict[str, T.StructType] = {
    "users": USERS,
    "department": DEPARTMENT,
    "faculty": FACULTY,
    "courses": COURSES,
    "students": STUDENTS,
    "enrollments": ENROLLMENTS,
    "teaches": TEACHES,
    "attendance": ATTENDANCE,
    "faculty_leave": FACULTY_LEAVE,
    "notifications": NOTIFICATIONS,
    "notification_attachments": NOTIFICATION_ATTACHMENTS,
    "request_log": REQUEST_LOG,
    "socket_events": SOCKET_EVENTS,
}

# The record tables that the loader validates, in load order.
RECORD_TABLES = ("users", "department", "faculty", "students", "courses", "enrollments",
                 "teaches", "attendance", "faculty_leave", "notifications")

# Columns the DDL declares NOT NULL beyond the primary key.
REQUIRED = {
    "users": ("username", "password"),
    "department": ("dept_name",),
    "courses": ("course_name",),
    "faculty_leave": ("faculty_id", "from_date", "to_date", "reason"),
    "notifications": ("title", "message", "target", "is_read", "created_at"),
}

# Declared VARCHAR lengths, in characters, wherever the column appears.
MAX_LENGTH = {
    "username": 50, "password": 255, "role": 10, "dept_name": 100,
    "first_name": 50, "last_name": 50, "email": 100, "phone": 15, "designation": 50,
    "course_id": 10, "course_name": 100, "student_id": 15, "section": 1,
    "title": 255, "target": 50, "pdf_url": 500,
}
# The attendance status is CHAR(1); elsewhere "status" is an enum.
ATTENDANCE_STATUS_LENGTH = 1

# Allowed values of the leave status enum.
LEAVE_STATUSES = ("Pending", "Approved", "Rejected")
