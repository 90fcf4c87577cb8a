"""Scheduled jobs: landing folders, new files only, and repaired records that move once."""

from __future__ import annotations

import json
import os
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Observation
from pyspark.sql import functions as F

from conftest import rows_of, tables_dir
from loganomaly.__main__ import main
from loganomaly.functions.parsing import repaired_time
from loganomaly.operators import attacks
from loganomaly.plans import batch, scheduled
from loganomaly.schemas import ACCESS_LOGS_SCHEMA, LOG_LINES_SCHEMA
from loganomaly.sources import store
from loganomaly.sources.landing import land_area
from loganomaly.sources.serverlogs import parse_server_lines


def _rows(df):
    return sorted(rows_of([tuple(r) for r in df.collect()]), key=str)


def _line(minute: int, latency: float = 100.0) -> str:
    """A request record made up for the test."""
    return json.dumps({"timestamp": f"2026-03-01T10:{minute:02}:00", "ip": "1.2.3.4", "method": "GET", "url": "/", "status": 200,
                       "response_time": latency, "label": 0})


def test_a_landing_folder_runs_from_the_command_line(spark, scratch, capsys):
    files = {
        "date=2026-03-01/normal/a.json": [_line(1), _line(1), ""], "date=2026-03-01/anomaly/b.json": [_line(2, 99_000.0)] + [_line(3)] * 9,
        "date=2026-03-01/edge/deep/c.jsonl": ["{broken", "  ", _line(4)], "date=2026-03-02/normal/d.json": ["plain text"],
        "date=2026-03-03/normal/e.json": [], "readme.txt": ["not data"], "date=2026-03-01/normal/_hidden.json": [_line(5)],
    }
    for name, lines in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/in/{name}"), exist_ok=True)
        with open(f"{scratch}/in/{name}", "w") as file:
            file.write("\n".join(lines))
    main(["run_landing_area", f"{scratch}/in", "--root", f"{scratch}/out", "--out", f"{scratch}/report"])
    want = [("2026-03-01", 14, 1, 13, 1, 0), ("2026-03-02", 1, 1, 0, 0, 0)]
    assert _rows(spark.read.parquet(f"{scratch}/report")) == want
    assert spark.table("detected_anomalies").count() == 13
    assert _rows(scheduled.run_landing_area(spark, f"{scratch}/in", f"{scratch}/out")) == want
    assert spark.table("detected_anomalies").count() == 13
    with pytest.raises(AnalysisException):
        scheduled.run_landing_area(spark, f"{scratch}/missing", f"{scratch}/out")


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_landed_lines_are_parsed_once(spark, scratch, monkeypatch):
    os.makedirs(f"{scratch}/in/date=2026-03-01")
    with open(f"{scratch}/in/date=2026-03-01/a.json", "w") as file:
        file.write("\n".join([_line(1), "{broken"]))
    plain, plans = scheduled.store.write_batches, []

    def noted(df, path, **more):
        plans.append(_plan(df))
        return plain(df, path, **more)

    monkeypatch.setattr(scheduled.store, "write_batches", noted)
    report = scheduled.run_landing_area(spark, f"{scratch}/in", f"{scratch}/out")
    assert sum(plan.count("from_json") for plan in [*plans, _plan(report)]) == 1


def test_observed_rows_per_date_are_exact(spark):
    days = 3000
    rows = spark.range(0, 5 * days, 1, 8).select(F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") * F.col("id") % days).cast("int")).alias("d"))
    rows = rows.unionByName(spark.createDataFrame([(None,)] * 7, "d date"))
    want = {r["d"]: r["count"] for r in rows.where("d is not null").groupBy("d").count().collect()}
    seen = Observation()
    rows.observe(seen, store.rows_per_date(F.col("d"), len(want)).alias("n")).write.format("noop").mode("overwrite").save()
    assert {r["item"]: r["count"] for r in seen.get["n"] if r["item"] is not None} == want


def test_a_landing_folder_without_lines_raises(spark, scratch):
    os.makedirs(f"{scratch}/in/date=2026-03-01")
    open(f"{scratch}/in/date=2026-03-01/a.json", "w").close()
    with pytest.raises(AnalysisException):
        scheduled.run_landing_area(spark, f"{scratch}/in", f"{scratch}/out")


def _files(root: str, dates: set[str]) -> dict:
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names
            if any(f"date={date}" in d for date in dates)}


def test_the_landed_copy_is_small_and_whole(spark, scratch):
    lines = [_line(i % 60, i) for i in range(5000)] + ["", "{broken", "a\rb"]
    os.makedirs(f"{scratch}/in/date=2026-03-01/normal")
    with open(f"{scratch}/in/date=2026-03-01/normal/a.json", "w", newline="") as file:
        file.write("\n".join(lines) + "\n")
    assert list(land_area(spark, f"{scratch}/in", f"{scratch}/raw").values()) == [1]
    assert sorted(r["value"] for r in spark.read.option("lineSep", "\n").text(f"{scratch}/raw").collect()) == sorted(lines)
    copied = sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(f"{scratch}/raw") for f in files)
    assert 3 * copied < os.path.getsize(f"{scratch}/in/date=2026-03-01/normal/a.json")


def test_only_dates_with_new_files_are_scored_again(spark, scratch):
    sf, root = tables_dir("odd"), f"{scratch}/catch-up"
    first = scheduled.run_new_landings(spark, sf, root, landed_before="2026-03-15 12:00:00").collect()
    assert {r["action"] for r in first} == {"new", "kept"} and all(r["rows_before"] == 0 for r in first)
    kept = _files(f"{root}/results", {f"2026-03-{d:02}" for d in range(1, 9)})
    second = {str(r["batch_date"]): r for r in scheduled.run_new_landings(spark, sf, root).collect()}
    assert {r["action"] for r in second.values()} == {"new", "rerun", "kept"}
    assert all(second[f"2026-03-{d:02}"]["action"] == "kept" for d in range(1, 9))
    assert kept and _files(f"{root}/results", {f"2026-03-{d:02}" for d in range(1, 9)}) == kept
    everything = _files(root, {"2026"})
    third = scheduled.run_new_landings(spark, sf, root).collect()
    assert all(r["action"] == "kept" and r["rows_before"] == r["rows_after"] for r in third)
    assert _files(root, {"2026"}) == everything
    whole = batch.run_all_batches(spark, sf, f"{scratch}/whole")
    got = spark.read.parquet(f"{root}/results").withColumnRenamed("date", "batch_date").select(*whole.columns)
    assert _rows(got) == _rows(whole)


def test_repaired_times(spark):
    cases = {
        "  2026-3-1 9:5:07": "2026-03-01T09:05:07", "2026-03-01T10:00:00Z": "2026-03-01T10:00:00", "2026-3-1T1:2:3.5+02:00": "2026-03-01T01:02:03",
        "2026-02-30 10:00:00": None, "2026-03-01 24:00:00": None, "2026-03-01  10:00:00": None, "2026-03-01 10:00:001": None,
        "\t2026-03-01 10:00:00": None, "26-03-01 10:00:00": None, "": None, None: None, "2026-03-01": None,
    }
    df = spark.createDataFrame([(k, v) for k, v in cases.items()], "text string, want string")
    assert [r for r in df.withColumn("got", repaired_time("text")).collect() if r["got"] != r["want"]] == []


def test_replaying_twice_adds_nothing(spark, scratch):
    sf, root = tables_dir("odd"), f"{scratch}/replay"
    first = scheduled.replay_quarantine(spark, sf, root).collect()
    assert sum(r["repaired"] for r in first) > 0
    results = _rows(spark.read.parquet(f"{root}/results"))
    again = scheduled.replay_quarantine(spark, sf, root).collect()
    assert [(r["quarantined"], r["repaired"]) for r in sorted(again)] == [(r["remaining"], 0) for r in sorted(first)]
    assert _rows(spark.read.parquet(f"{root}/results")) == results
    left = spark.read.parquet(f"{root}/quarantine")
    assert left.count() == sum(r["remaining"] for r in first) and left.where(repaired_time("timestamp").isNotNull()).isEmpty()


def test_a_replay_that_broke_off_is_finished(spark, scratch, monkeypatch):
    sf, root = tables_dir("sf0.001"), f"{scratch}/replay"
    want = _rows(scheduled.replay_quarantine(spark, sf, f"{scratch}/whole").drop("flagged_before", "quarantined", "remaining"))
    plain, calls = scheduled.store.write_batches, []

    def broken(df, path, **more):
        calls.append(path)
        if len(calls) == 5:  # three writes fill the stores; the stage has then reached the features, not the results
            raise RuntimeError("lost")
        plain(df, path, **more)

    monkeypatch.setattr(scheduled.store, "write_batches", broken)
    with pytest.raises(RuntimeError):
        scheduled.replay_quarantine(spark, sf, root)
    monkeypatch.undo()
    assert _rows(scheduled.replay_quarantine(spark, sf, root).drop("flagged_before", "quarantined", "remaining")) == want
    assert _rows(spark.read.parquet(f"{root}/results")) == _rows(spark.read.parquet(f"{scratch}/whole/results"))


def test_incidents_join_at_exactly_half_an_hour(spark):
    made = [("a", 0), ("a", 1800), ("a", 3601), ("a", 3601), (None, 10), (None, 1000), ("b", 5)]
    flagged = spark.createDataFrame([(ip, t, 500 if t else None, float(t)) for ip, t in made], "ip string, t long, status long, anomaly_score double")
    found = attacks.incidents(flagged.withColumn("event_time", F.timestamp_seconds("t")))
    got = {(r["ip"], r["first_time"].minute * 60 + r["first_time"].second, r["requests"], r["errors"], r["max_score"]) for r in found.collect()}
    assert got == {("a", 0, 2, 1, 1800.0), ("a", 1, 2, 2, 3601.0), (None, 10, 2, 2, 1000.0), ("b", 5, 1, 1, 5.0)}


def test_the_unusual_rate_is_exact(spark):
    for counts in ([1] * 9 + [10], [1] * 10 + [12], [7], [5, 5, 5], [1] * 99 + [40, 3]):
        least, _ = attacks.unusual_from(spark.createDataFrame([(c,) for c in counts], "n long"), "n")
        n, s, q = len(counts), sum(counts), sum(c * c for c in counts)
        assert least == next(c for c in range(s + 2) if n * c > s and (n * c - s) ** 2 > 9 * (n * q - s * s))


def test_a_store_is_complete_only_with_its_marker(spark, scratch):
    spark.range(1).write.parquet(f"{scratch}/t")
    assert store.is_complete(spark, f"{scratch}/t") and not store.is_complete(spark, f"{scratch}/u")
    os.rename(f"{scratch}/t/_SUCCESS", f"{scratch}/marker")
    assert not store.is_complete(spark, f"{scratch}/t")


def test_server_log_lines_come_back_as_they_were(spark, scratch):
    """Log lines made up for the test, some of another form."""
    lines = [
        r'1.2.3.4 - - [10/Mar/2026:13:55:36 +0200] "GET /caf\xC3\xA9?a=1+2%20\x5Cx41 HTTP/1.1" 200 512 "-" "curl/8.5 (x)" 35.2',
        r'- - bob [10/Mar/2026:13:55:37 +0000] "\x2D  HTTP/1.0" 404 0 "-" "-" -',
        '::1 - - [10/Mar/2026:13:55:38 +0000] "POST / HTTP/1.1" 500 7',
        r'1.2.3.4 - - [10/Mar/2026:13:55:36 +0000] "GET /\q HTTP/1.1" 200 0 "-" "-" 1',
        '1.2.3.4 - - [31/Feb/2026:13:55:36 +0000] "GET / HTTP/1.1" 200 0 "-" "-" 1', "{}", "", "   ",
    ]
    os.makedirs(f"{scratch}/in/date=2026-03-10/web1")
    with open(f"{scratch}/in/date=2026-03-10/web1/access.log", "w") as file:
        file.write("\n".join(lines))
    found = sorted(scheduled.run_server_logs(spark, f"{scratch}/in", f"{scratch}/out").collect(), key=lambda r: r["event_time"])
    assert [(r["ip"], r["method"], r["url"], r["status"], r["response_time"], r["event_time"].second) for r in found] == [
        ("1.2.3.4", "GET", "/café?a=1+2%20\\x41", 200, 35.2, 36), (None, "-", "", 404, None, 37), ("::1", "POST", "/", 500, None, 38)]
    assert found[0]["event_time"].hour == 13
    unread = spark.read.parquet(f"{scratch}/out/records").where("unread is not null")
    assert sorted(r["unread"] for r in unread.collect()) == sorted(lines[3:6])


def test_a_server_log_line_is_checked_once(spark):
    plan = parse_server_lines(spark.range(1).selectExpr("string(id) AS line"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("HTTP/[0-9.]+") == 1


def test_erasing_leaves_no_trace_and_other_dates_alone(spark, scratch):
    folder, address = tables_dir("sf0.001"), "10.66.13.7"
    first = _rows(scheduled.erase_client(spark, folder, scratch))
    stores = ("records", "lines", "features", "results", "quarantine", "erasure")
    for name in stores:
        rows = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/{name}/") if name != "erasure" else spark.read.parquet(f"{scratch}/erasure/records")
        text = [F.coalesce(F.col(c), F.lit("")) for c, kind in rows.dtypes if kind == "string"]
        assert rows.where(F.concat_ws("|", *text).rlike(rf"(^|\D)0*{address}(\D|$)")).isEmpty()
    files = {p: os.listdir(p) for name in stores[:5] for p, _, _ in os.walk(f"{scratch}/{name}") if "date=" in p}
    again = _rows(scheduled.erase_client(spark, folder, scratch))
    assert [(r[0], r[3], r[5]) for r in again] == [(r[0], r[3], r[5]) for r in first]
    assert all(r[1] == r[2] == 0 and r[4] == r[5] for r in again)
    assert files == {p: os.listdir(p) for p in files}


def _client_tables(spark, folder: str) -> None:
    """Records and lines made up for the test: a date that loses all its records, one that loses a line, one without a date."""
    record = {"file_id": 1, "line_no": 1, "method": "GET", "url": "/", "status": "200", "response_time": "5", "label": 0}
    made = [("2026-03-01", "10.66.13.7"), ("2026-03-02", "1.2.3.4"), ("2026-03-02", "1.2.3.4"), ("2026-03-03", "1.2.3.4"), ("2026-03-03", "010.66.13.7"), (None, "1.2.3.4")]
    rows = [record | {"batch_date": d and date.fromisoformat(d), "ip": ip, "timestamp": "2026-03-01T10:00:00"} for d, ip in made]
    spark.createDataFrame(rows, ACCESS_LOGS_SCHEMA).write.parquet(f"{folder}/access_logs.parquet")
    lines = [(1, 1, date(2026, 3, 2), None, "seen 10.66.13.7"), (1, 2, date(2026, 3, 4), None, "{}")]
    spark.createDataFrame(lines, LOG_LINES_SCHEMA).write.parquet(f"{folder}/log_lines.parquet")


def test_erasing_reports_every_date_and_counts_only_changed_ones_again(spark, scratch, monkeypatch):
    _client_tables(spark, scratch)
    count, counted = scheduled._result_counts, []

    def noted(*args):
        found = count(*args)
        counted.append({str(r["batch_date"]) for r in found.collect()})
        return found

    monkeypatch.setattr(scheduled, "_result_counts", noted)
    got = _rows(scheduled.erase_client(spark, scratch, f"{scratch}/out"))
    assert got == [("2026-03-01", 1, 0, 0, 0, 0), ("2026-03-02", 0, 1, 2, 0, 0), ("2026-03-03", 1, 0, 1, 0, 0), ("2026-03-04", 0, 0, 0, 0, 0), (None, 0, 0, 0, 0, 0)]
    assert counted == [{"2026-03-01", "2026-03-02", "2026-03-03"}, {"2026-03-03"}]


def test_an_erasure_that_broke_off_is_finished(spark, scratch, monkeypatch):
    folder = tables_dir("sf0.001")
    want = _rows(scheduled.erase_client(spark, folder, f"{scratch}/whole"))
    rebuild, calls = scheduled._rebuild_dates, []

    def broken(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("made up for the test")
        rebuild(*args)

    monkeypatch.setattr(scheduled, "_rebuild_dates", broken)
    with pytest.raises(RuntimeError):
        scheduled.erase_client(spark, folder, f"{scratch}/broken")
    monkeypatch.undo()
    got = _rows(scheduled.erase_client(spark, folder, f"{scratch}/broken"))
    assert [(r[0], r[3], r[5]) for r in got] == [(r[0], r[3], r[5]) for r in want]
