"""Property tests: Spark's typing of raw text against a plain Python model."""

from __future__ import annotations

import math
import re
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loganomaly.functions.parsing import event_time, finite_number, status_code

WHITE = " \t\n\r\f\v"
PLAIN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
WALL = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", re.ASCII)


def model_number(text):
    if text is None:
        return None
    core = text.strip(WHITE)
    if not PLAIN.fullmatch(core):
        return None
    value = float(core)
    return value if math.isfinite(value) else None


def model_status(text):
    value = model_number(text)
    if value is None or not (-2147483648 <= value < 2147483648):
        return None
    return int(value)


def model_time(text):
    if text is None or not WALL.fullmatch(text[:19]):
        return None
    try:
        return datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


# Texts generated for the test, valid and deliberately malformed.
number_text = st.one_of(
    st.from_regex(r"\A[ \t]?[+-]?\d{1,6}(\.\d{0,3})?([eE][+-]?\d{1,3})?[ \t]?\Z"),
    st.text(alphabet="0123456789.eE+- \tdfxXpNaInfity_", max_size=10),
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
)

time_text = st.one_of(
    st.builds(
        lambda y, mo, d, h, mi, s, tail: f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}{tail}",
        st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
        st.integers(0, 61), st.integers(0, 61), st.sampled_from(["", ".123456", "Z", "+02:00", "+0100", " x"]),
    ),
    st.text(alphabet="0123456789-T: tZ+.", max_size=24),
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(number_text, min_size=50, max_size=200))
def test_number_and_status_typing(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select("t", finite_number("t").alias("n"), status_code("t").alias("s")).collect()
    for row in got:
        want_n = model_number(row["t"])
        assert (row["n"] is None) == (want_n is None), row
        if want_n is not None:
            assert row["n"] == want_n, row
        assert row["s"] == model_status(row["t"]), row


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(time_text, min_size=50, max_size=200))
def test_time_validity(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select("t", event_time("t").alias("e")).collect()
    for row in got:
        assert row["e"] == model_time(row["t"]), row
