"""Traffic over spans of dates, from stored summaries, against exact values."""

from __future__ import annotations

import datetime
import os

import pytest

from conftest import duck, tables_dir
from loganomaly.plans import periods
from loganomaly.plans.sql import PRELUDE, shared_sql


def _exact(folder: str) -> dict:
    rows = duck(folder).execute(f"WITH {shared_sql(PRELUDE)} SELECT batch_date, ip, is_error, response_time FROM features").fetchall()
    by_date: dict = {}
    for day, *row in rows:
        by_date.setdefault(day, []).append(row)
    return by_date


@pytest.mark.parametrize("sf", ["sf0.001", "odd", "sf0.01"])
def test_spans_match_exact_values(spark, sf):
    folder = tables_dir(sf)
    by_date = _exact(folder)
    days = {d for (d,) in duck(folder).execute("SELECT DISTINCT batch_date FROM access_logs").fetchall()}
    found = periods.period_traffic_report(spark, folder).collect()
    assert {(r["batch_date"], r["span_days"]) for r in found} == {(d, s) for d in days for s in (1, 7, 28)}
    assert len(found) == 3 * len(days)
    for r in found:
        rows = [x for back in range(r["span_days"]) for x in by_date.get(r["batch_date"] - datetime.timedelta(back), [])]
        latencies = [x[2] for x in rows if x[2] is not None]
        clients = len({x[0] for x in rows if x[0] is not None})
        assert (r["valid_rows"], r["errors"], r["n"]) == (len(rows), sum(x[1] == 1.0 for x in rows), len(latencies))
        assert abs(r["distinct_ips"] - clients) <= 0.05 * clients
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            if latencies:
                assert sum(v <= r[name] for v in latencies) >= (q - 0.01) * len(latencies)
                assert sum(v >= r[name] for v in latencies) >= (1 - q - 0.01) * len(latencies)
            else:
                assert r[name] is None


def test_one_date_replaces_its_summary_only(spark, scratch):
    folder = tables_dir("sf0.001")
    first = sorted(periods.period_traffic_report(spark, folder, root=scratch).collect())
    store = f"{scratch}/traffic"
    before = {d: sorted(os.listdir(f"{store}/{d}")) for d in os.listdir(store) if d.startswith("date=")}
    again = sorted(periods.period_traffic_report(spark, folder, date="2026-03-05", root=scratch).collect())
    after = {d: sorted(os.listdir(f"{store}/{d}")) for d in before}
    assert [d for d in before if before[d] != after[d]] == ["date=2026-03-05"]
    assert [r[:4] for r in again] == [r[:4] for r in first]


def test_dates_without_valid_rows_and_gaps(spark):
    """Records made up for the test: one bad time, a gap of days, an empty and a missing address."""
    raw = spark.createDataFrame(
        [("2026-01-01", "2026-01-01T10:00:00", "", "200", "5"), ("2026-01-01", "2026-01-01T10:00:00", None, "500", None),
         ("2026-01-09", "no time", "1.1.1.1", "200", "7")],
        "batch_date string, timestamp string, ip string, status string, response_time string",
    ).selectExpr("cast(batch_date as date) batch_date", "timestamp", "ip", "'GET' method", "'/' url", "status", "response_time", "0L label")
    found = sorted(tuple(r)[1:] for r in periods.traffic_over_spans(periods.summarize_dates(raw), (1, 7, 28)).collect() if r[0].day == 9)
    assert found == [(1, 0, 0, 0, 0, None, None, None), (7, 0, 0, 0, 0, None, None, None), (28, 2, 1, 1, 1, 5.0, 5.0, 5.0)]
