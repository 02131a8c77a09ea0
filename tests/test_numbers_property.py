"""Number cleaning against Python's own number reading, on generated inputs."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wardwatch.functions.numbers import coerce_double_to_long, coerce_text_to_long

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def python_text_to_long(text):
    """Delete commas, read with float(), truncate; None when unreadable or out of range."""
    if text is None:
        return None
    try:
        value = float(text.replace(",", ""))
    except ValueError:
        return None
    if math.isnan(value) or math.isinf(value):
        return None
    whole = int(value)
    return whole if LONG_MIN <= whole <= LONG_MAX else None


def python_double_to_long(value):
    if value is None or math.isnan(value) or math.isinf(value):
        return None
    whole = round(value)
    return whole if LONG_MIN <= whole <= LONG_MAX else None


PIECES = st.sampled_from(
    ["0", "1", "7", "9", "٣", "۷", "１", "٫", ".", ",", "_", "__", "e", "E", "+", "-",
     " ", " ", "\t", "x", "d", "nan", "inf", "1e30", "12", "1_0", "%"]
)
TEXTS = st.lists(PIECES, min_size=0, max_size=8).map("".join)


def _check_texts(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(coerce_text_to_long("t")).collect()]
    expected = [python_text_to_long(t) for t in texts]
    mismatches = [(t, g, e) for t, g, e in zip(texts, got, expected) if g != e]
    assert not mismatches, mismatches[:10]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TEXTS, min_size=400, max_size=400))
def test_text_cleaning_matches_python(spark, texts):
    _check_texts(spark, texts)


def test_text_cleaning_edge_cases(spark):
    _check_texts(
        spark,
        ["1.e1", ".5e1", "1e1_0", "9223372036854775807", "-9223372036854775808",
         "1e400", "-0", "00012", "1,2,3", "　 42  ", "٠٫٥", "+-1", "1e+3", "1E-3",
         "infinity", "NaN", "", "  ", None],
    )


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(
        st.one_of(
            st.floats(allow_nan=True, allow_infinity=True),
            st.integers(-10**6, 10**6).map(lambda i: i + 0.5),
            st.integers(-(2**64), 2**64).map(float),
        ),
        min_size=300,
        max_size=300,
    )
)
def test_double_rounding_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(coerce_double_to_long("v")).collect()]
    expected = [python_double_to_long(v) for v in values]
    mismatches = [(v, g, e) for v, g, e in zip(values, got, expected) if g != e]
    assert not mismatches, mismatches[:10]
