"""The access audit against its expected-result SQL on random accounts and requests.

User names and tokens here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wardwatch.plans import access, access_sql
from wardwatch.schemas import TABLE_SCHEMAS

from tests.compare import diff, duckdb_connection

NAMES = ["ann", "Ann", "ann ", "bob", "شيم", "zed"]
TOKENS = ["t1", "t2", "", None]
GROUPS = [1001, 1005, 1010, 1011, 2000, None]

JOBS = {
    "access_audit": (access.access_audit, access_sql.ACCESS_AUDIT_SQL),
    "authorized_attempts": (access.authorized_attempts, access_sql.AUTHORIZED_ATTEMPTS_SQL),
    "group_membership_check": (access.group_membership_check, access_sql.GROUP_MEMBERSHIP_CHECK_SQL),
    "first_account_per_name": (access.first_account_per_name, access_sql.FIRST_ACCOUNT_PER_NAME_SQL),
    "duplicate_accounts": (access.duplicate_accounts, access_sql.DUPLICATE_ACCOUNTS_SQL),
}


@st.composite
def audits(draw):
    users = draw(
        st.lists(
            st.tuples(st.sampled_from(NAMES), st.sampled_from(TOKENS), st.sampled_from(GROUPS)),
            max_size=8,
        )
    )
    requests = []
    for attempt in range(draw(st.integers(0, 15))):
        members = {}
        if draw(st.booleans()):
            members["username"] = draw(st.one_of(st.sampled_from(NAMES + ["nobody", ""]), st.none(), st.integers()))
        if draw(st.booleans()):
            members["password"] = draw(st.one_of(st.sampled_from(TOKENS[:3] + ["wrong"]), st.none()))
        body = json.dumps(members, ensure_ascii=draw(st.booleans()))
        body = draw(st.sampled_from([body, body, body, "", "[]", "null", body[:-1]]))
        at = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=draw(st.integers(0, 500)))
        requests += [(attempt, at, body)] * draw(st.integers(1, 2))
    return users, requests


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(audits())
def test_audit_jobs_match_sql(spark, scratch, generated):
    users, requests = generated
    folder = os.path.join(scratch, uuid.uuid4().hex)
    for name in TABLE_SCHEMAS.keys() - {"users", "requests"}:
        spark.createDataFrame([], TABLE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame(users, TABLE_SCHEMAS["users"]).coalesce(1).write.parquet(f"{folder}/users.parquet")
    spark.createDataFrame(requests, TABLE_SCHEMAS["requests"]).coalesce(1).write.parquet(
        f"{folder}/requests.parquet"
    )
    con = duckdb_connection(folder)
    for name, (job, sql) in JOBS.items():
        problem = diff(job(spark, folder), con, sql)
        assert problem is None, (name, problem, generated)
