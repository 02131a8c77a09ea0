"""Login-body parsing against Python's json module, on generated bodies.

The names and passwords below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wardwatch.operators.access import parse_login_requests
from wardwatch.schemas import TABLE_SCHEMAS


def python_parse(body):
    """(user_name, status) as a strict JSON reader gives them."""
    if body is None:
        return None, "INVALID_BODY"
    try:
        obj = json.loads(body)
    except ValueError:
        return None, "INVALID_BODY"
    if not isinstance(obj, dict) or not obj:
        return None, "INVALID_BODY"
    name, password = obj.get("username"), obj.get("password")
    name = name if isinstance(name, str) else None
    password = password if isinstance(password, str) else None
    return name, ("MISSING_INPUT" if not name or not password else None)


TEXT = st.text(
    alphabet=st.sampled_from(list("abAB _.'\\\"é") + ["م", " ", "😀", "\t"]), max_size=6
)
VALUE = st.one_of(
    TEXT, st.none(), st.integers(-5, 5), st.booleans(), st.just([]), st.just({"x": 1}), st.just("")
)
KEY = st.sampled_from(["username", "password", "Username", "user", "client", ""])


@st.composite
def bodies(draw):
    members = draw(st.lists(st.tuples(KEY, VALUE), max_size=4))
    encoded = ", ".join(
        f"{json.dumps(k)}: {json.dumps(v, ensure_ascii=draw(st.booleans()))}" for k, v in members
    )
    body = "{" + encoded + "}"
    shape = draw(st.sampled_from(["object", "object", "object", "cut", "array", "scalar", "spaced"]))
    if shape == "cut" and len(body) > 1:
        body = body[: draw(st.integers(0, len(body) - 1))]
    elif shape == "array":
        body = "[" + body + "]"
    elif shape == "scalar":
        body = draw(st.sampled_from(["null", "1", '"x"', "true", "", "not json"]))
    elif shape == "spaced":
        body = "  " + body + "\n"
    return body


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(bodies(), min_size=300, max_size=300))
def test_parsing_matches_a_strict_json_reader(spark, generated):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(i, t0, b) for i, b in enumerate(generated)]
    df = spark.createDataFrame(rows, TABLE_SCHEMAS["requests"])
    got = {r.attempt_id: (r.user_name, r.status) for r in parse_login_requests(df).collect()}
    expected = {i: python_parse(b) for i, b in enumerate(generated)}
    mismatches = [(generated[i], got[i], expected[i]) for i in expected if got[i] != expected[i]]
    assert not mismatches, mismatches[:5]
