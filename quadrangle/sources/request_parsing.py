"""Typed requests per route from the raw request log.

``parse_request_log`` summarises every distinct request: whether its body
is a JSON object, how many top-level fields it has, and how long an
attendance sheet's list is.  ``write_typed_requests`` stores each route's
requests with a declared schema (sheets keep their nested list of marks)
and quarantines bodies that are not JSON objects with their raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.sources import requests as RQ
from quadrangle.sources.tables import write_table

# Declared body schemas per route, as the web forms send them.  Numbers may
# arrive as text, so ids and terms are read as strings here and typed by the
# write operators' checks.
ROUTE_SCHEMAS = {
    RQ.ROUTE_LOGIN: "username string, password string",
    RQ.ROUTE_SIGNUP: "username string, password string, role string",
    RQ.ROUTE_ATTENDANCE: ("courseId string, date string, "
                          "attendance array<struct<studentId:string,status:string>>"),
    RQ.ROUTE_APPLY_LEAVE: "facultyId string, fromDate string, toDate string, reason string",
    RQ.ROUTE_SEND: "title string, message string, target string, pdf_url string, dept_Id string",
    RQ.ROUTE_MARK_READ: "role string, userId string, deptId string",
    RQ.ROUTE_ADD_STUDENT: ("student_Id string, first_name string, last_name string, email string,"
                           " phone string, DOB string, dept_Id string"),
    RQ.ROUTE_ADD_FACULTY: ("first_name string, last_name string, email string, phone string, "
                           "designation string, dept_Id string"),
    RQ.ROUTE_ADD_COURSE: "course_Id string, course_name string, credits string, dept_Id string",
    RQ.ROUTE_ADD_DEPARTMENT: "dept_name string",
    RQ.ROUTE_SET_HOD: "hod_Id string",
    RQ.ROUTE_ADD_ENROLLMENT: "student_Id string, course_Id string, semester string, year string",
    RQ.ROUTE_ADD_TEACHING: ("faculty_Id string, course_Id string, section string, "
                            "semester string, year string"),
}


def parse_request_log(request_log: DataFrame) -> DataFrame:
    reqs = RQ.with_body(RQ.distinct_requests(request_log))
    ok = F.col("body").isNull() | F.col("body_is_object")
    sheet_list = F.variant_get(F.col("v"), "$.attendance", "variant")
    is_list = F.coalesce(F.schema_of_variant(sheet_list).startswith("ARRAY"), F.lit(False))
    marks = F.when((F.col("route") == RQ.ROUTE_ATTENDANCE) & F.col("body_is_object") & is_list,
                   F.size(F.try_variant_get(sheet_list, "$", "array<variant>")))
    return reqs.select("seq", "received_at", "route", "path_id", ok.alias("body_ok"),
                       F.when(F.col("body_is_object"), F.size(F.array_distinct(F.json_object_keys("body"))))
                       .cast("int").alias("field_count"),
                       marks.cast("int").alias("marks"))


def typed_requests(request_log: DataFrame, route: str) -> DataFrame:
    """One route's well-formed requests with the body parsed by its declared schema."""
    reqs = RQ.with_body(RQ.distinct_requests(request_log, route))
    base = reqs.where(F.col("body").isNull() | F.col("body_is_object"))
    cols = ["seq", "received_at", "route", "path_id"]
    if route in ROUTE_SCHEMAS:
        return base.select(*cols, F.from_json("body", ROUTE_SCHEMAS[route]).alias("request"))
    return base.select(*cols)


def write_typed_requests(request_log: DataFrame, out_dir: str) -> None:
    """Each route's typed requests under ``out_dir/requests/<n>``; bad bodies quarantined."""
    routes = sorted({RQ.ROUTE_REMOVE_STUDENT, RQ.ROUTE_REMOVE_FACULTY, RQ.ROUTE_REMOVE_COURSE,
                     RQ.ROUTE_REMOVE_DEPARTMENT, RQ.ROUTE_REMOVE_ENROLLMENT,
                     RQ.ROUTE_REMOVE_TEACHING, RQ.ROUTE_APPROVE_LEAVE, RQ.ROUTE_REJECT_LEAVE,
                     *ROUTE_SCHEMAS})
    for i, route in enumerate(routes):
        write_table(typed_requests(request_log, route).withColumn("route_no", F.lit(i)),
                    f"{out_dir}/requests/{_route_folder(route)}")
    bad = (RQ.with_body(RQ.distinct_requests(request_log))
           .where(F.col("body").isNotNull() & ~F.col("body_is_object"))
           .select("seq", "received_at", "route", "path_id", F.col("body").alias("raw_body")))
    write_table(bad, f"{out_dir}/quarantine")


def _route_folder(route: str) -> str:
    method, path = route.split(" ", 1)
    slug = path.strip("/").replace("/:id", "").replace("/", "_").replace("-", "_")
    return f"{method.lower()}_{slug}"
