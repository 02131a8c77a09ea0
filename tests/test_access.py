"""Login audit rules on small hand-made accounts and requests."""

from __future__ import annotations

import datetime as dt
import json

from wardwatch.operators.access import (
    access_audit,
    duplicate_accounts,
    first_account_per_name,
    group_membership_check,
    parse_login_requests,
    top_refused_users,
)
from wardwatch.schemas import TABLE_SCHEMAS
from wardwatch.sources.params import query_with_params

# Accounts and tokens are made up for the test.
USERS = [
    ("u1", "t1", 1010),
    ("u2", "t2", 1011),
    ("u3", "t3", None),
    ("dup", "a", 1001),
    ("dup", "b", 2000),
    ("U1", "t1", 1001),
    ("u1 ", "t1", 1001),
]

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def _body(name, password):
    return json.dumps({"username": name, "password": password})


REQUESTS = [
    (1, _body("u1", "t1")),
    (2, _body("u1", "x")),
    (3, _body("u2", "t2")),
    (4, _body("u2", "x")),
    (5, _body("u3", "t3")),
    (6, _body("nobody", "x")),
    (7, _body("dup", "b")),
    (8, _body("", "x")),
    (9, "{}"),
    (10, "not json"),
    (11, None),
    (12, ""),
    (13, "[]"),
    (14, "null"),
    (15, '{"username": "u1", "pass'),
    (16, '{"Username": "u1", "password": "t1"}'),
    (17, '{"username": 12, "password": "t1"}'),
    (18, '{"password": "t1", "username": "\\u0075\\u0031"}'),
    (19, _body(" u1", "t1")),
    (20, _body("u1", None)),
    (21, "{'username': 'u1', 'password': 't1'}"),
    (22, '{"username": "u1", "username": "u2", "password": "t2"}'),
    (1, _body("u1", "t1")),  # a copy of attempt 1
]

EXPECTED = {
    1: ("OK", 1010),
    2: ("BAD_CREDENTIAL", None),
    3: ("GROUP_DENIED", None),
    4: ("BAD_CREDENTIAL", None),
    5: ("GROUP_DENIED", None),
    6: ("UNKNOWN_USER", None),
    7: ("UNDETERMINED", None),
    8: ("MISSING_INPUT", None),
    9: ("INVALID_BODY", None),
    10: ("INVALID_BODY", None),
    11: ("INVALID_BODY", None),
    12: ("INVALID_BODY", None),
    13: ("INVALID_BODY", None),
    14: ("INVALID_BODY", None),
    15: ("INVALID_BODY", None),
    16: ("MISSING_INPUT", None),
    17: ("MISSING_INPUT", None),
    18: ("OK", 1010),
    19: ("UNKNOWN_USER", None),
    20: ("MISSING_INPUT", None),
    21: ("INVALID_BODY", None),
    22: ("GROUP_DENIED", None),
}


def _frames(spark):
    users = spark.createDataFrame(USERS, TABLE_SCHEMAS["users"])
    requests = spark.createDataFrame(
        [(i, T0 + dt.timedelta(minutes=i), b) for i, b in REQUESTS], TABLE_SCHEMAS["requests"]
    )
    return requests, users


def test_outcomes(spark):
    requests, users = _frames(spark)
    got = {r.attempt_id: (r.outcome, r.group_code) for r in access_audit(requests, users).collect()}
    assert got == EXPECTED


def test_no_credential_in_outputs(spark):
    requests, users = _frames(spark)
    assert "credential" not in access_audit(requests, users).columns
    parsed = parse_login_requests(requests).drop("credential")
    assert "credential" not in parsed.columns


def test_parsed_names_are_unchanged(spark):
    requests, _ = _frames(spark)
    names = {r.attempt_id: r.user_name for r in parse_login_requests(requests).collect()}
    assert names[18] == "u1"
    assert names[19] == " u1"
    assert names[17] is None
    assert names[16] is None


def test_group_membership(spark):
    requests, users = _frames(spark)
    got = {r.attempt_id: r.in_group for r in group_membership_check(requests, users, 1011).collect()}
    assert got[3] is True and got[22] is True
    assert sum(got.values()) == 2
    assert all(v is not None for v in got.values())


def test_account_summaries(spark):
    _, users = _frames(spark)
    first = {r.user_name: (r.group_code, r.accounts) for r in first_account_per_name(users).collect()}
    assert first["dup"] == (1001, 2)
    assert first["u3"] == (None, 1)
    dups = duplicate_accounts(users).collect()
    assert [(r.user_name, r.accounts, r.group_codes, r.any_allowed) for r in dups] == [
        ("dup", 2, [1001, 2000], True)
    ]


def test_bound_parameters_match_only_themselves(spark):
    users = spark.createDataFrame(
        USERS + [("a'b%_", "t", 1001), ("a'bxx", "t", 1001)], TABLE_SCHEMAS["users"]
    )
    sql = "SELECT user_name, group_code FROM {users} WHERE user_name = :name AND array_contains(:groups, group_code)"
    rows = query_with_params(spark, sql, frames={"users": users}, name="a'b%_", groups=[1001]).collect()
    assert [r.user_name for r in rows] == ["a'b%_"]


def test_top_refused_ties_by_name(spark):
    audit = spark.createDataFrame(
        [(i, T0, name, "BAD_CREDENTIAL", None) for i, name in enumerate(["b", "a", "b", "a", "c"])],
        "attempt_id long, received_at timestamp, user_name string, outcome string, group_code int",
    )
    rows = top_refused_users(audit, limit=2).orderBy("position").collect()
    assert [(r.position, r.user_name, r.refusals) for r in rows] == [(1, "a", 2), (2, "b", 2)]


def test_first_account_rows_pick_lowest_group(spark):
    _, users = _frames(spark)
    from wardwatch.operators.access import first_account_rows

    got = {r.user_name: (r.group_code, r.credential) for r in first_account_rows(users).collect()}
    assert got["dup"] == (1001, "a")
    assert got["u3"] == (None, "t3")


def test_allowed_groups_come_from_the_codes(spark):
    from dataclasses import replace

    from wardwatch.codes import DEFAULT_CODES

    requests, users = _frames(spark)
    strict = replace(DEFAULT_CODES, allowed_groups=(1001,))
    got = {r.attempt_id: r.outcome for r in access_audit(requests, users, strict).collect()}
    # u1 holds only group 1010, which these codes do not allow.
    assert got[1] == "GROUP_DENIED"
    wider = replace(DEFAULT_CODES, allowed_groups=(1001, 1005, 1010, 1011))
    got = {r.attempt_id: (r.outcome, r.group_code) for r in access_audit(requests, users, wider).collect()}
    assert got[3] == ("OK", 1011)


def test_json_syntax_decides_validity(spark):
    # Bodies made up for the test.
    bodies = {
        1: '{"username":"u","password":"p"} x',
        2: '{"username":{"a":1,"a":2},"password":"p"}',
        3: "{'username':'u','password':'p'}",
        4: '{"username":"u","password":"p"}  ',
        5: '{"username":"u","password":"p"},{}',
    }
    from wardwatch.operators.access import parse_login_requests

    rows = spark.createDataFrame(
        [(i, None, b) for i, b in bodies.items()], "attempt_id long, received_at timestamp, body string"
    )
    found = {r["attempt_id"]: r["status"] for r in parse_login_requests(rows).collect()}
    assert found == {
        1: "INVALID_BODY", 2: "MISSING_INPUT", 3: "INVALID_BODY", 4: None, 5: "INVALID_BODY"
    }
