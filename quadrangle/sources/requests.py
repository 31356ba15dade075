"""The raw request log of the web front end as typed request rows.

Each route's requests are the distinct ``seq`` values of its rows (a copy
delivered twice is one request).  Bodies are parsed once into VARIANT; the
write operators read their fields through ``functions.json_fields``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.functions.json_fields import is_object, parse_body

ROUTE_LOGIN = "POST /login"
ROUTE_SIGNUP = "POST /signup"
ROUTE_ATTENDANCE = "POST /faculty/attendance"
ROUTE_APPLY_LEAVE = "POST /faculty/apply-leave"
ROUTE_APPROVE_LEAVE = "PUT /admin/faculty-leaves/:id/approve"
ROUTE_REJECT_LEAVE = "PUT /admin/faculty-leaves/:id/reject"
ROUTE_SEND = "POST /notifications/send"
ROUTE_MARK_READ = "POST /notifications/mark-read"
ROUTE_ADD_STUDENT = "POST /admin/students"
ROUTE_REMOVE_STUDENT = "DELETE /admin/students/:id"
ROUTE_ADD_FACULTY = "POST /admin/faculty"
ROUTE_REMOVE_FACULTY = "DELETE /admin/faculty/:id"
ROUTE_ADD_COURSE = "POST /admin/courses"
ROUTE_REMOVE_COURSE = "DELETE /admin/courses/:id"
ROUTE_ADD_DEPARTMENT = "POST /admin/departments"
ROUTE_REMOVE_DEPARTMENT = "DELETE /admin/departments/:id"
ROUTE_SET_HOD = "PUT /admin/departments/:id/hod"
ROUTE_ADD_ENROLLMENT = "POST /admin/enrollments"
ROUTE_REMOVE_ENROLLMENT = "DELETE /admin/enrollments/:id"
ROUTE_ADD_TEACHING = "POST /admin/teaches"
ROUTE_REMOVE_TEACHING = "DELETE /admin/teaches/:id"


def distinct_requests(request_log: DataFrame, *routes: str) -> DataFrame:
    """One row per seq of the given routes; copies of a row collapse to one.

    Rows that share a seq are identical copies, so a plain ``distinct`` on
    the whole row suffices: a hash aggregate combined map-side, where
    keeping one body per seq would need a sort-based aggregate.
    """
    rows = request_log.where(F.col("route").isin(*routes)) if routes else request_log
    return rows.select("seq", "received_at", "route", "path_id", "body").distinct()


def with_body(requests: DataFrame) -> DataFrame:
    """Adds ``v`` (the parsed body) and ``body_is_object``.

    The body is parsed exactly once per request.  The parse is produced by a
    one-row generator: a filter on a field of ``v`` then stays above it,
    instead of being pushed below with the parse copied into every
    condition (the optimizer may push a filter through a plain projection
    by inlining the projected expression each time it is referenced).

    An object may repeat a key, whose last value then counts; Spark takes
    that from a setting of the session, which is made here.
    """
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = F.inline(F.array(F.struct(parse_body("body").alias("v"))))
    return (requests.select("*", parsed)
                    .withColumn("body_is_object", is_object("body", F.col("v"))))


def path_whole_number(col: str = "path_id"):
    """The ``:id`` of a route read as a whole number, else NULL."""
    c = F.col(col)
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("bigint"))
