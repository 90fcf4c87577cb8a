"""Property test: JSON line parsing against Python's json module on generated lines."""

from __future__ import annotations

import json
import math

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from loganomaly.sources.jsonl import parse_json_lines

FIELDS = ["timestamp", "ip", "method", "url", "status", "response_time"]

scalar = st.one_of(
    st.none(),
    st.text(alphabet=st.characters(codec="utf-8", exclude_categories=["Cs"]), max_size=12),
    st.integers(-10**6, 10**6),
    st.floats(allow_nan=True, allow_infinity=True, width=64),
)
label = st.one_of(st.none(), st.integers(0, 1), st.sampled_from(["0", "1"]))


# Log lines generated for the test, some deliberately corrupted (cut short,
# trailing junk, single quotes) to exercise the broken-line handling.
@st.composite
def records(draw):
    keys = draw(st.lists(st.sampled_from(FIELDS), unique=True))
    obj = {k: draw(scalar) for k in keys}
    if draw(st.booleans()):
        obj["label"] = draw(label)
    if draw(st.booleans()):
        obj["agent"] = {"name": draw(st.text(max_size=5))}
    items = list(obj.items())
    order = draw(st.permutations(items))
    line = json.dumps(dict(order), separators=draw(st.sampled_from([(",", ":"), (", ", ": ")])),
                      ensure_ascii=draw(st.booleans()))
    cut = draw(st.sampled_from(["none", "truncate", "junk", "quotes", "pad"]))
    if cut == "truncate" and len(line) > 2:
        line = line[: draw(st.integers(1, len(line) - 1))]
    elif cut == "junk":
        line = line + draw(st.sampled_from([" x", "}", ",", " {}"]))
    elif cut == "quotes":
        line = line.replace('"', "'")
    elif cut == "pad":
        line = "  " + line + "\t"
    return line


def python_model(line):
    if not line.strip():
        return "blank"
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def same_text(got, want):
    if want is None:
        return got is None
    if isinstance(want, bool):
        return got == str(want).lower()
    if isinstance(want, (int, float)):
        if isinstance(want, float) and math.isnan(want):
            return got == "NaN"
        return got is not None and float(got) == float(want)
    return got == want


@settings(max_examples=6, deadline=None, phases=[Phase.explicit, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(records(), min_size=40, max_size=120))
def test_parse_matches_python_json(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no long, line string")
    got = {r["line_no"]: r for r in parse_json_lines(df, keep=("line_no",)).collect()}
    for i, line in enumerate(lines):
        model = python_model(line)
        if model == "blank":
            assert i not in got
            continue
        row = got[i]
        if model is None:
            assert row["broken"], line
            assert all(row[f] is None for f in FIELDS + ["label"]), line
            continue
        assert not row["broken"], line
        for f in FIELDS:
            assert same_text(row[f], model.get(f)), (f, line, row[f])
        lab = model.get("label")
        assert row["label"] == (None if lab is None else int(lab)), line
