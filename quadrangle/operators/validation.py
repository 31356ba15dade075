"""Request checks shared by the write routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.functions.json_fields import field
from quadrangle.sources import requests as RQ

# Required body fields per route, in the order the forms check them.
REQUIRED_FIELDS = {
    RQ.ROUTE_ADD_ENROLLMENT: ("student_Id", "course_Id", "semester", "year"),
    RQ.ROUTE_ADD_TEACHING: ("faculty_Id", "course_Id", "section", "semester", "year"),
    RQ.ROUTE_APPLY_LEAVE: ("facultyId", "fromDate", "toDate", "reason"),
    RQ.ROUTE_ADD_DEPARTMENT: ("dept_name",),
    RQ.ROUTE_SIGNUP: ("username", "password", "role"),
}


def validate_required(request_log: DataFrame) -> DataFrame:
    """First missing required field per request (absent, null, false, empty or 0)."""
    reqs = RQ.with_body(RQ.distinct_requests(request_log, *REQUIRED_FIELDS)).where(
        "body_is_object")
    v = F.col("v")
    first = None
    for route, names in REQUIRED_FIELDS.items():
        per_route = None
        for name in names:
            f = field(v, name)
            per_route = (F.when(f.falsy, F.lit(name)) if per_route is None
                         else per_route.when(f.falsy, F.lit(name)))
        branch = F.col("route") == route
        first = F.when(branch, per_route) if first is None else first.when(branch, per_route)
    return reqs.select("seq", "route", first.isNotNull().alias("missing"),
                       first.alias("first_missing"))
