"""The typing rules against straightforward Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from cartlens.functions import (
    MISSING_TOKENS,
    parse_amount,
    parse_integer,
    parse_timestamp_lenient,
    parse_timestamp_strict,
)

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
DECIMAL_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def py_integer(s):
    if s is None or s in MISSING_TOKENS:
        return None
    t = s.strip()
    if not NUMBER.fullmatch(t):
        return None
    d = Decimal(t)
    if d != 0 and d.adjusted() > 19:
        return None
    if d != d.to_integral_value():
        return None
    v = int(d)
    return v if -(2**63) <= v < 2**63 else None


def py_amount(s):
    if s is None or s in MISSING_TOKENS:
        return None
    t = s.strip()
    if not DECIMAL_NUMBER.fullmatch(t):
        return None
    try:
        v = float(t)
    except (ValueError, InvalidOperation):
        return None
    return v if abs(v) != float("inf") else None


def py_strict(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


# Id-like text: digits, signs, points, exponents, spaces, junk and tokens.
id_text = st.one_of(
    st.none(),
    st.sampled_from(list(MISSING_TOKENS) + ["abc", "12 345", "1e12", "1e30", "٣٤", " 101 ", "101.0",
                                            "1200e-2", "1250e-2", "-0", "9223372036854775807",
                                            "9223372036854775808", "-9223372036854775808", "0.0000000000000000001"]),
    st.from_regex(r"\A[ ]?[+-]?[0-9]{0,22}(\.[0-9]{0,6})?([eE][+-]?[0-9]{1,2})?[ ]?\Z"),
    st.text(alphabet="0123456789.eE+- ", max_size=12),
)

time_text = st.one_of(
    st.sampled_from(["2024-02-30 10:00:00", "2023-02-29 00:00:00", "2024-02-29 23:59:59", "0000-01-01 00:00:00",
                     "2024-01-01 24:00:00", " 2024-01-01 10:00:00", "2024-1-2 3:04:05", "2024-06-11T22:34:38",
                     "2024-11-29", "31.12.2024 10:00", "not a date", ""]),
    st.builds(
        lambda y, m, d, h, mi, s: f"{y:04d}-{m:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
        st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32),
        st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
    ),
)


def _evaluate(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr("s")).collect()]


@settings(max_examples=30, deadline=None)
@given(st.lists(id_text, min_size=1, max_size=40))
def test_integer_rule(spark, values):
    assert _evaluate(spark, values, parse_integer) == [py_integer(v) for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(id_text, min_size=1, max_size=40))
def test_amount_rule(spark, values):
    assert _evaluate(spark, values, parse_amount) == [py_amount(v) for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(time_text, min_size=1, max_size=40))
def test_strict_timestamp_rule(spark, values):
    assert _evaluate(spark, values, parse_timestamp_strict) == [py_strict(v) for v in values]


def test_lenient_timestamps(spark):
    values = ["2025-1-16 16:02:21", "2024-06-11T22:34:38", "2024-04-23 08:17:03.000", " 2024-11-29 ",
              "2024-1-2 3:4", "31.12.2024 10:00", "2024-02-30", "not a date", "NA", None, "2024-01-01T10:00:00Z"]
    got = _evaluate(spark, values, parse_timestamp_lenient)
    assert [g is not None for g in got] == [True, True, True, True, True, False, False, False, False, False, False]
    assert got[0] == dt.datetime(2025, 1, 16, 16, 2, 21)
