"""Onboarding equals a one-request-at-a-time replay written in plain Python."""

import datetime as dt
import json
import re

import pytest

from quadrangle.jobs import writes
from quadrangle.operators import claims
from quadrangle.sources.tables import Tables


def _body(text):
    try:
        obj = json.loads(text) if text is not None else None
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    if isinstance(v, (int, float, str)):
        return str(v)
    return None


def _empty(obj, k):
    return k not in obj or obj[k] is None or obj[k] == ""


def _whole(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
        return int(v)
    return None


def _iso(v):
    if not isinstance(v, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def _falsy(obj, k):
    v = obj.get(k)
    return (k not in obj or v is None or v is False or v == ""
            or (isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0))


def replay(requests, people, users, departments, student):
    usernames = {u.lower() for u in users}
    emails = {e.lower() for e in people["email"] if e is not None}
    phones = {p for p in people["phone"] if p is not None}
    ids = set(people.get("student_id", []))
    out = {}
    for seq, text in sorted(requests):
        obj = _body(text)
        if obj is None:
            out[seq] = "invalid_value"
            continue
        first, last = obj.get("first_name"), obj.get("last_name")
        required = ["first_name", "last_name"] + (["student_Id"] if student else [])
        if any(_empty(obj, k) for k in required):
            out[seq] = "missing_field"
            continue
        lengths = [("first_name", 50), ("last_name", 50), ("email", 100), ("phone", 15)]
        lengths += [("student_Id", 15)] if student else [("designation", 50)]
        too_long = any(_text(obj.get(k)) is not None and len(_text(obj.get(k))) > n
                       for k, n in lengths)
        if student:
            dob = obj.get("DOB")
            too_long = too_long or (dob not in (None, "") and _iso(dob) is None)
        if too_long:
            out[seq] = "invalid_value"
            continue
        dept = obj.get("dept_Id")
        if not _falsy(obj, "dept_Id") and _whole(dept) != 0:
            if _whole(dept) not in departments:
                out[seq] = "missing_parent"
                continue
        uname = (_text(first) + _text(last)).lower()
        email = _text(obj.get("email"))
        phone = _text(obj.get("phone"))
        sid = _text(obj.get("student_Id")) if student else None
        if (uname in usernames or (email is not None and email.lower() in emails)
                or (phone is not None and phone in phones) or (student and sid in ids)):
            out[seq] = "duplicate"
            continue
        out[seq] = "ok"
        usernames.add(uname)
        if email is not None:
            emails.add(email.lower())
        if phone is not None:
            phones.add(phone)
        if student:
            ids.add(sid)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("student", [True, False])
def test_onboarding_equals_replay(spark, data_dir, folder, student):
    base = f"{data_dir}/{folder}"
    t = Tables(spark, base)
    route = "POST /admin/students" if student else "POST /admin/faculty"
    reqs = {(r.seq, r.body) for r in t.request_log.where(f"route = '{route}'")
            .select("seq", "body").collect()}
    table = t.students if student else t.faculty
    cols = ["email", "phone"] + (["student_id"] if student else [])
    people = {c: [r[0] for r in table.select(c).collect()] for c in cols}
    users = [r[0] for r in t.users.select("username").collect()]
    departments = {r[0] for r in t.department.select("dept_id").collect()}
    expected = replay(reqs, people, users, departments, student)
    job = writes.onboard_students if student else writes.onboard_faculty
    got = {r.seq: r.outcome for r in job(spark, base).collect()}
    assert got == expected
    assert "ok" in got.values()


@pytest.mark.parametrize("limit", [100_000, 3])
def test_long_chains_of_clashes(spark, monkeypatch, limit):
    """Made-up requests that each share the email of the one before or the phone of the one after."""
    monkeypatch.setattr(claims, "SETTLED_IN_ORDER", limit)
    rounds = []
    for length in (7, 12 if limit == 3 else 200):
        chain = [(seq, f"e{(seq + 1) // 2}", f"p{seq // 2}") for seq in range(length)]
        found = claims.greedy_accept(spark.createDataFrame(chain + [(length, None, None)], "seq long, email string, phone string")
                                     .repartition(3), ["email", "phone"])
        assert sorted(row.seq for row in found.accepted.collect()) == [*range(0, length, 2), length]
        rounds.append(found.rounds)
    assert rounds[0] == rounds[1] == 2 or limit == 3
