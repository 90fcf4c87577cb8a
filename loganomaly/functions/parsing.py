"""Typing of raw request text.

Rules:

* A request time is valid when its first 19 characters are a real
  ``yyyy-MM-ddTHH:mm:ss`` wall time with every part zero-padded and the hour
  in 00-23. Later characters (fraction, zone suffix) are ignored and no zone is
  ever applied, so the feature hour is the hour as written. The session time
  zone must be UTC for stored timestamps to keep that wall time.
* A number is the whole text, white space around it ignored, written as an
  optional sign, digits with an optional decimal point and an optional
  exponent. ``NaN``, ``Infinity``, words and Java suffixes such as ``404d`` are
  not numbers; values that overflow a double are not finite and become null.
* A status is such a number truncated toward zero, null outside 32 bits.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall-time format of the first 19 characters of a request time.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

# Plain decimal or scientific notation with surrounding white space.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

INT32_MIN = -2147483648
INT32_MAX = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(text: Column | str) -> Column:
    """The wall time of a request-time text to the second, or null if invalid.

    Spark's datetime parser is strict on the first 19 characters: every field
    has a fixed width of ASCII digits (so unpadded fields, leading spaces and
    shifted fields fail), and impossible dates (2026-02-30) and hours
    (24:00:00) fail. It matches letters case-insensitively, so the upper-case
    ``T`` separator is checked separately; this is cheaper than a regular
    expression and accepts exactly the same texts.
    """
    t = _col(text)
    parsed = F.try_to_timestamp(F.substring(t, 1, 19), F.lit(TIME_FORMAT))
    return F.when(F.substring(t, 11, 1) == F.lit("T"), parsed)


#: A time as people write it: parts without leading zeros, a space for the ``T``, spaces before it.
LENIENT_TIME = r"^ *(\d{4})-(\d{1,2})-(\d{1,2})[T ](\d{1,2}):(\d{1,2}):(\d{1,2})(?!\d)"


def repaired_time(text: Column | str) -> Column:
    """A badly written request time in its proper form, or null if it names no real time."""
    t = _col(text)
    parts = [F.lpad(F.regexp_extract(t, LENIENT_TIME, i), 4 if i == 1 else 2, "0") for i in range(1, 7)]
    written = F.concat(parts[0], F.lit("-"), parts[1], F.lit("-"), parts[2], F.lit("T"), parts[3], F.lit(":"), parts[4], F.lit(":"), parts[5])
    return F.when(t.rlike(LENIENT_TIME) & event_time(written).isNotNull(), written)


def finite_number(text: Column | str) -> Column:
    """The text as a finite double, else null."""
    t = _col(text)
    value = t.try_cast("double")
    return F.when(
        t.rlike(NUMBER_PATTERN) & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))),
        value,
    )


def status_code(text: Column | str) -> Column:
    """The status text as a number truncated toward zero to a 32-bit integer."""
    value = finite_number(text)
    return F.when(
        (value > F.lit(INT32_MIN - 1.0)) & (value < F.lit(INT32_MAX + 1.0)),
        value.cast("int"),
    )


def error_flag(status: Column | str, floor: int | Column = 400) -> Column:
    """1.0 when the typed status is at least ``floor``, else 0.0 (null gives 0.0)."""
    floor_col = floor if isinstance(floor, Column) else F.lit(floor)
    return F.when(_col(status) >= floor_col, F.lit(1.0)).otherwise(F.lit(0.0))


def method_index(method: Column | str) -> Column:
    """0.0 for exactly ``GET``, 1.0 for exactly ``POST``, else 2.0 (null too)."""
    m = _col(method)
    return (
        F.when(m == F.lit("GET"), F.lit(0.0))
        .when(m == F.lit("POST"), F.lit(1.0))
        .otherwise(F.lit(2.0))
    )


def label_value(text: Column | str) -> Column:
    """A label read as text (a JSON number or a quoted number) as a bigint."""
    t = _col(text)
    return F.coalesce(t.try_cast("bigint"), finite_number(t).try_cast("bigint"))


def names_address(columns: list[str], address: str) -> Column:
    """True when one of the text columns holds ``address``, also with zeros before it, but not as part of a longer number."""
    form = rf"(?<![0-9])0*{re.escape(address)}(?![0-9])"
    return reduce(or_, [F.coalesce(F.col(c).contains(address) & F.col(c).rlike(form), F.lit(False)) for c in columns])
