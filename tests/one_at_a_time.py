"""The request log worked off one request at a time over plain Python rows."""

import json
import re
import unicodedata
from datetime import date


def fold(name):
    plain = unicodedata.normalize("NFD", name)
    return "".join(c for c in plain if not unicodedata.combining(c)).casefold()


def text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def whole(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, int):
        return value
    return int(value) if isinstance(value, str) and re.fullmatch("[0-9]+", value) and int(value) < 2**63 else None


def iso(value):
    if not isinstance(value, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        return None
    try:
        return date.fromisoformat(value)
    except ValueError:
        return None


def parse(body):
    try:
        found = json.loads(body or "")
    except ValueError:
        return None
    return found if isinstance(found, dict) else None


class Office:
    """Tables as lists of dicts, changed by one request after the other."""

    def __init__(self, tables):
        self.t = {name: [dict(row) for row in rows] for name, rows in tables.items()}
        self.last_id = 1 << 50

    def has(self, table, **values):
        return None not in values.values() and any(
            all(row[k] == v for k, v in values.items()) for row in self.t[table])

    def new_id(self):
        self.last_id += 1
        return self.last_id

    def handle(self, route, path_id, body):
        verb, _, path = route.partition(" ")
        name = {"DELETE": "remove", "PUT": "change"}.get(verb, "add") + re.sub(r"\W+", "_", path.replace("/:id", ""))
        found = getattr(self, name)(path_id if verb != "POST" else parse(body), parse(body))
        return found or "ok"

    def add_login(self, b, _):
        name = b.get("username") if b else None
        return None if isinstance(name, str) and self.account(name) else "not_found"

    def account(self, name):
        return any(fold(row["username"]) == fold(name) for row in self.t["users"])

    def add_signup(self, b, _):
        if b is None:
            return "invalid_value"
        if not (b.get("username") and b.get("password") and b.get("role")):
            return "missing_field"
        if b["role"] not in ("student", "faculty") or len(text(b["username"])) > 50:
            return "invalid_value"
        if self.account(text(b["username"])):
            return "duplicate"
        self.t["users"].append({"user_id": self.new_id(), "username": text(b["username"])})

    def add_person(self, b, table):
        needed = ["first_name", "last_name"] + ["student_Id"] * (table == "students")
        if b is None:
            return "invalid_value"
        if any(b.get(name) in (None, "") for name in needed):
            return "missing_field"
        limits = {"first_name": 50, "last_name": 50, "email": 100, "phone": 15}
        limits |= {"student_Id": 15} if table == "students" else {"designation": 50}
        if any(len(text(b.get(name)) or "") > size for name, size in limits.items()):
            return "invalid_value"
        if table == "students" and b.get("DOB") not in (None, "") and not iso(b["DOB"]):
            return "invalid_value"
        dept = b.get("dept_Id")
        given = bool(dept) and whole(dept) != 0
        if given and not self.has("department", dept_id=whole(dept)):
            return "missing_parent"
        row = {"email": text(b.get("email")), "phone": text(b.get("phone")), "dept_id": whole(dept) if given else None,
               "user_id": self.new_id()}
        name = (text(b["first_name"]) + text(b["last_name"])).lower()
        row |= {"student_id": text(b["student_Id"])} if table == "students" else {"faculty_id": self.new_id()}
        lower = (row["email"] or "").lower()
        if (any(x["username"].lower() == name for x in self.t["users"])
                or any(row["email"] is not None and (x["email"] or "\0").lower() == lower for x in self.t[table])
                or self.has(table, phone=row["phone"])
                or table == "students" and self.has("students", student_id=row["student_id"])):
            return "duplicate"
        self.t[table].append(row)
        self.t["users"].append({"user_id": row["user_id"], "username": name})

    def add_admin_students(self, b, _):
        return self.add_person(b, "students")

    def add_admin_faculty(self, b, _):
        return self.add_person(b, "faculty")

    def add_admin_courses(self, b, _):
        if b is None:
            return "invalid_value"
        course, name, credit = text(b.get("course_Id")), text(b.get("course_name")), b.get("credits")
        if course is None or name is None:
            return "missing_field"
        if len(course) > 10 or len(name) > 100 or credit is not None and whole(credit) is None:
            return "invalid_value"
        if b.get("dept_Id") is not None and not self.has("department", dept_id=whole(b["dept_Id"])):
            return "missing_parent"
        if self.has("courses", course_id=course):
            return "duplicate"
        self.t["courses"].append({"course_id": course, "dept_id": whole(b.get("dept_Id"))})

    def add_admin_departments(self, b, _):
        if b is None:
            return "invalid_value"
        if not b.get("dept_name"):
            return "missing_field"
        if len(text(b["dept_name"])) > 100:
            return "invalid_value"
        self.t["department"].append({"dept_id": self.new_id(), "hod_id": None})

    def change_admin_departments_hod(self, dept, b):
        if b is None:
            return "invalid_value"
        if not self.has("department", dept_id=whole(dept)):
            return "no_op"
        head = None if not b.get("hod_Id") and b.get("hod_Id") is not False or whole(b["hod_Id"]) == 0 else b["hod_Id"]
        if head is not None and not self.has("faculty", faculty_id=whole(head)):
            return "missing_parent"
        for row in self.t["department"]:
            if row["dept_id"] == whole(dept):
                row["hod_id"] = whole(head)

    def add_admin_enrollments(self, b, _):
        if b is None:
            return "invalid_value"
        if not all(b.get(name) for name in ("student_Id", "course_Id", "semester", "year")):
            return "missing_field"
        if whole(b["semester"]) is None or whole(b["year"]) is None:
            return "invalid_value"
        pair = {"student_id": text(b["student_Id"]), "course_id": text(b["course_Id"])}
        if not (self.has("students", student_id=pair["student_id"]) and self.has("courses", course_id=pair["course_id"])):
            return "missing_parent"
        if self.has("enrollments", **pair):
            return "duplicate"
        self.t["enrollments"].append(pair | {"enroll_id": self.new_id()})

    def add_admin_teaches(self, b, _):
        if b is None:
            return "invalid_value"
        if not all(b.get(name) for name in ("faculty_Id", "course_Id", "section", "semester", "year")):
            return "missing_field"
        row = {"faculty_id": whole(b["faculty_Id"]), "course_id": text(b["course_Id"]), "semester": whole(b["semester"]),
               "year": whole(b["year"])}
        if len(text(b["section"])) > 1 or None in row.values():
            return "invalid_value"
        if not (self.has("faculty", faculty_id=row["faculty_id"]) and self.has("courses", course_id=row["course_id"])):
            return "missing_parent"
        if self.has("teaches", **row):
            return "duplicate"
        self.t["teaches"].append(row | {"teach_id": self.new_id()})

    def add_faculty_attendance(self, b, _):
        if b is None or not isinstance(b.get("attendance"), list):
            return "invalid_value"
        course, day = text(b.get("courseId")), b.get("date")
        if day not in (None, "") and not iso(day):
            return "invalid_value"
        if course in (None, "") or day in (None, ""):
            return "missing_field"
        students = [text(mark.get("studentId")) for mark in b["attendance"]]
        known = {row["student_id"] for row in self.t["students"]}
        if not self.has("courses", course_id=course) or set(students) - known:
            return "missing_parent"
        if students and self.has("attendance", course_id=course, attd_date=iso(day)):
            return "duplicate"
        self.t["attendance"] += [{"student_id": x, "course_id": course, "attd_date": iso(day)} for x in students]

    def add_faculty_apply_leave(self, b, _):
        if b is None:
            return "invalid_value"
        if not all(b.get(name) for name in ("facultyId", "fromDate", "toDate", "reason")):
            return "missing_field"
        first, last = iso(b["fromDate"]), iso(b["toDate"])
        if not first or not last or first > last or not text(b["reason"]).strip("﻿ \t\r\n  "):
            return "invalid_value"
        who = whole(b["facultyId"])
        found = (sorted(row["faculty_id"] for row in self.t["faculty"] if who is not None and row["user_id"] == who)
                 or [row["faculty_id"] for row in self.t["faculty"] if row["faculty_id"] == who])
        if not found:
            return "not_found"
        self.t["faculty_leave"].append({"leave_id": self.new_id(), "faculty_id": found[0]})

    def change_admin_faculty_leaves_approve(self, leave, _):
        return None if self.has("faculty_leave", leave_id=whole(leave)) else "no_op"

    change_admin_faculty_leaves_reject = change_admin_faculty_leaves_approve

    def add_notifications_send(self, b, _):
        if b is None:
            return "invalid_value"
        if any(b.get(name) is None for name in ("title", "message", "target")):
            return "missing_field"
        limits = {"target": 50, "title": 255, "pdf_url": 500}
        if any(len(text(b.get(name)) or "") > size for name, size in limits.items()):
            return "invalid_value"
        dept = b.get("dept_Id")
        return "invalid_value" if dept not in (None, "", 0) and whole(dept) is None else None

    def add_notifications_mark_read(self, b, _):
        return "invalid_value" if b is None else "missing_field" if b.get("role") in (None, "") else None

    def remove(self, table, key, value, absent, *blockers):
        if not self.has(table, **{key: value}):
            return absent
        if any(self.has(other, **{column: value}) for other, column in blockers):
            return "referenced"
        gone = [row for row in self.t[table] if row[key] == value]
        self.t[table] = [row for row in self.t[table] if row[key] != value]
        if table in ("students", "faculty"):
            accounts = {row["user_id"] for row in gone} - {None}
            self.t["users"] = [row for row in self.t["users"] if row["user_id"] not in accounts]

    def remove_admin_students(self, key, _):
        return self.remove("students", "student_id", key, "not_found", ("enrollments", "student_id"),
                           ("attendance", "student_id"))

    def remove_admin_faculty(self, key, _):
        return self.remove("faculty", "faculty_id", whole(key), "not_found", ("teaches", "faculty_id"),
                           ("faculty_leave", "faculty_id"), ("department", "hod_id"))

    def remove_admin_courses(self, key, _):
        return self.remove("courses", "course_id", key, "no_op", ("enrollments", "course_id"), ("teaches", "course_id"),
                           ("attendance", "course_id"))

    def remove_admin_departments(self, key, _):
        return self.remove("department", "dept_id", whole(key), "no_op", ("faculty", "dept_id"), ("students", "dept_id"),
                           ("courses", "dept_id"))

    def remove_admin_enrollments(self, key, _):
        return self.remove("enrollments", "enroll_id", whole(key), "no_op")

    def remove_admin_teaches(self, key, _):
        return self.remove("teaches", "teach_id", whole(key), "no_op")
