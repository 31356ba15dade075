"""A random batch of enrollment requests equals replaying them one at a time."""

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quadrangle.jobs import writes
from tests import fixtures as FX

ROUTE = "POST /admin/enrollments"
VALUES = {
    "student_Id": ["S001", "S002", "S007", "S999", "", None, 0, "s001"],
    "course_Id": ["CS101", "CS102", "IT101", "XX1", "", None],
    "semester": [1, "2", 0, "0", None, "", "x", 3.5, True, 8],
    "year": [2025, "2024", None, 0, "20x5"],
}


def _falsy(obj, k):
    v = obj.get(k)
    return (k not in obj or v is None or v is False or v == ""
            or (isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0))


def _whole(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
        return int(v)
    return None


def _text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return None if v is None else str(v)


def replay(bodies, college):
    students = {s[0] for s in college["students"]}
    courses = {c[0] for c in college["courses"]}
    pairs = {(e[1], e[2]) for e in college["enrollments"]}
    out = {}
    for seq, text in bodies:
        try:
            obj = json.loads(text)
        except (TypeError, ValueError):
            obj = None
        if not isinstance(obj, dict):
            out[seq] = "invalid_value"
        elif any(_falsy(obj, k) for k in VALUES):
            out[seq] = "missing_field"
        elif _whole(obj["semester"]) is None or _whole(obj["year"]) is None:
            out[seq] = "invalid_value"
        elif _text(obj["student_Id"]) not in students or _text(obj["course_Id"]) not in courses:
            out[seq] = "missing_parent"
        elif (_text(obj["student_Id"]), _text(obj["course_Id"])) in pairs:
            out[seq] = "duplicate"
        else:
            out[seq] = "ok"
            pairs.add((_text(obj["student_Id"]), _text(obj["course_Id"])))
    return out


# Bodies, including deliberately broken JSON, are made up for the test.
body = st.one_of(
    st.fixed_dictionaries({}, optional={k: st.sampled_from(v) for k, v in VALUES.items()})
    .map(json.dumps),
    st.sampled_from(['{"student_Id": "S001", "course_Id": "CS1', "[1, 2]", "null", '"text"']))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(body, min_size=1, max_size=25))
def test_enrollment_batch_equals_replay(spark, tmp_path_factory, bodies):
    college = FX.golden()
    seqs = list(range(3, 3 + 2 * len(bodies), 2))
    college["request_log"] = [FX.request(s, ROUTE, raw=b) for s, b in zip(seqs, bodies)]
    base = FX.write(spark, college, str(tmp_path_factory.mktemp("batch")))
    got = {r.seq: r.outcome for r in writes.enroll_students(spark, base).collect()}
    assert got == replay(list(zip(seqs, bodies)), college)
