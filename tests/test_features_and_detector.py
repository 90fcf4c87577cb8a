"""Golden batch, typing edge cases and detector laws on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loganomaly.operators.detector import detect
from loganomaly.operators.features import annotate, preprocess, quarantine
from loganomaly.operators import reports as rep
from loganomaly.schemas import RAW_JSON_SCHEMA

# Request rows made up for the test: a hand-checkable batch of
# ip, timestamp, method, status, response_time, label.
GOLDEN = [
    ("10.0.0.1", "2025-01-10T12:00:00.123456", "GET", "200", "100", 0),
    ("10.0.0.2", "2025-01-10T00:00:00", "GET", "200", "200", 0),
    ("10.0.0.3", "2025-01-10T23:59:59.999999", "GET", "200", "300", 0),
    ("10.0.0.4", "2025-01-10T13:00:00", "GET", "399", "100", 0),
    ("10.0.0.5", "2025-01-10T12:00:05", "PUT", "200", "100", 0),
    ("10.0.0.6", "2025-01-10T12:00:06", "get", None, "100", 0),
    ("10.0.0.7", "2025-01-10T12:00:07", "POST", "400", "50", 1),
    ("10.0.0.8", "2025-01-10T12:00:08", "POST", "503", "50", 1),
    ("10.0.0.9", "2025-01-10T12:00:09", "POST", "200", "9000", 1),
    ("10.0.0.10", "2025-01-10T12:00:10", "POST", "200", "20000", 1),
    ("10.0.0.11", "not-a-time", "GET", "500", "100", 1),
    ("10.0.0.12", None, "GET", "200", "100", 0),
]
GOLDEN_SCORES = {
    "10.0.0.1": (1.223274, 0), "10.0.0.2": (1.312859, 0), "10.0.0.3": (1.289058, 0),
    "10.0.0.4": (1.223984, 0), "10.0.0.5": (1.302459, 0), "10.0.0.6": (1.302459, 0),
    "10.0.0.7": (4.044515, 1), "10.0.0.8": (4.044515, 1), "10.0.0.9": (1.565248, 0),
    "10.0.0.10": (3.545420, 1),
}


def raw_frame(spark, rows):
    data = [(ts, ip, m, "/", st, rt, lab) for ip, ts, m, st, rt, lab in rows]
    return spark.createDataFrame(data, RAW_JSON_SCHEMA).withColumn("label", F.col("label").cast("bigint"))


def test_golden_centroid_and_scores(spark):
    feats = preprocess(raw_frame(spark, GOLDEN))
    assert feats.count() == 10
    means = feats.agg(F.avg("response_time"), F.avg("hour"), F.avg("is_error"), F.avg("method_idx")).first()
    assert [round(x, 9) for x in means] == [3000.0, 12.0, 0.2, 0.8]
    scored = {r["ip"]: r for r in detect(feats, by=[]).collect()}
    for ip, (score, pred) in GOLDEN_SCORES.items():
        assert scored[ip]["anomaly_score"] == pytest.approx(score, abs=1e-6)
        assert scored[ip]["prediction"] == pred
        assert scored[ip]["cluster"] == 0
    assert scored["10.0.0.3"]["event_time"] == dt.datetime(2025, 1, 10, 23, 59, 59)


def test_golden_reports(spark):
    scored = detect(preprocess(raw_frame(spark, GOLDEN)), by=[])
    assert rep.anomaly_stats(scored).collect()[0]["total_anomalies"] == 3
    top = rep.top_anomalies(scored, 10).collect()
    assert [r["ip"] for r in top] == ["10.0.0.7", "10.0.0.8", "10.0.0.10"]
    assert [r["rank"] for r in top] == [1, 2, 3]
    assert top[0]["time"] == "2025-01-10 12:00:07"


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-01-10T12:00:00+02:00", dt.datetime(2025, 1, 10, 12, 0, 0)),
        ("2025-01-10T12:00:00Z", dt.datetime(2025, 1, 10, 12, 0, 0)),
        ("2025-01-10T12:00:00+0100", dt.datetime(2025, 1, 10, 12, 0, 0)),
        ("2025-01-10 12:00:00", None),
        ("2025-01-10", None),
        ("2025-1-5T3:04:05", None),
        ("2025-02-30T00:00:00", None),
        ("2025-01-10T24:00:00", None),
        (" 2025-01-10T12:00:00", None),
        ("1736510400", None),
        ("", None),
        (None, None),
    ],
)
def test_time_validity(spark, text, expected):
    rows = [("10.0.0.1", text, "GET", "200", "100", 0)]
    got = annotate(raw_frame(spark, rows)).select("event_time").first()[0]
    assert got == expected


@pytest.mark.parametrize(
    "status, latency, want_status, want_latency",
    [
        ("404", "100", 404, 100.0),
        ("404.7", "1.5e3", 404, 1500.0),
        ("399.99", " 42 ", 399, 42.0),
        ("2e2", "-1", 200, -1.0),
        (" 200", "NaN", 200, None),
        ("abc", "Infinity", None, None),
        ("OK", "abc", None, None),
        ("", None, None, None),
        ("99999999999", "1e400", None, None),
        ("404d", "404d", None, None),
        ("-5", "inf", -5, None),
    ],
)
def test_number_typing(spark, status, latency, want_status, want_latency):
    rows = [("10.0.0.1", "2025-01-10T12:00:00", "GET", status, latency, 0)]
    r = annotate(raw_frame(spark, rows)).first()
    assert r["status"] == want_status
    assert r["response_time"] == want_latency


@pytest.mark.parametrize("method, idx", [("GET", 0.0), ("POST", 1.0), ("get", 2.0), (" GET", 2.0),
                                         ("Post", 2.0), ("PUT", 2.0), (None, 2.0)])
def test_method_index(spark, method, idx):
    rows = [("10.0.0.1", "2025-01-10T12:00:00", method, "200", "100", 0)]
    assert annotate(raw_frame(spark, rows)).first()["method_idx"] == idx


def test_null_latency_scores_null_and_is_not_flagged(spark):
    rows = [(f"10.0.0.{i}", "2025-01-10T12:00:00", "GET", "200", str(100 + i), 0) for i in range(5)]
    rows.append(("10.0.0.99", "2025-01-10T12:00:00", "GET", "500", None, 1))
    scored = {r["ip"]: r for r in detect(preprocess(raw_frame(spark, rows)), by=[]).collect()}
    assert scored["10.0.0.99"]["anomaly_score"] is None
    assert scored["10.0.0.99"]["prediction"] == 0


def test_one_row_scores_zero_and_empty_batch_is_typed(spark):
    one = detect(preprocess(raw_frame(spark, GOLDEN[:1])), by=[]).collect()
    assert one[0]["anomaly_score"] == 0.0
    empty = detect(preprocess(raw_frame(spark, GOLDEN[-2:])), by=[])
    assert empty.count() == 0
    assert [f.name for f in empty.schema.fields][-3:] == ["anomaly_score", "prediction", "cluster"]
    assert rep.anomaly_stats(empty).collect()[0]["total_anomalies"] == 0


def test_half_errors_flags_every_row(spark):
    rows = []
    for i in range(10):
        status = "500" if i % 2 else "200"
        rows.append((f"10.0.0.{i}", "2025-01-10T12:00:00", "GET", status, "100", 0))
    scored = detect(preprocess(raw_frame(spark, rows)), by=[]).collect()
    assert all(r["prediction"] == 1 and r["anomaly_score"] >= 2.5 for r in scored)


def test_laws_repartition_duplicate_and_shift(spark):
    feats = preprocess(raw_frame(spark, GOLDEN))

    def scores(df):
        return sorted((r["ip"], round(r["anomaly_score"], 9)) for r in detect(df, by=[]).collect())

    base = scores(feats)
    assert scores(feats.repartition(5)) == base
    doubled = scores(feats.unionByName(feats))
    assert sorted(set(doubled)) == base and len(doubled) == 2 * len(base)
    shifted = scores(feats.withColumn("response_time", F.col("response_time") + 12345.0))
    assert shifted == base


def test_higher_threshold_never_flags_more(spark):
    from loganomaly.params import DetectorParams

    feats = preprocess(raw_frame(spark, GOLDEN))
    counts = [
        detect(feats, by=[], params=DetectorParams(threshold=t)).where("prediction = 1").count()
        for t in (0.5, 1.0, 2.0, 3.0, 5.0)
    ]
    assert counts == sorted(counts, reverse=True)


def test_quarantine_and_features_cover_every_row(spark):
    raw = raw_frame(spark, GOLDEN)
    bad = quarantine(raw).collect()
    assert sorted(r["reason"] for r in bad) == ["bad_time", "missing_time"]
    assert preprocess(raw).count() + len(bad) == raw.count()


def test_batches_get_their_own_centroid(spark):
    one = raw_frame(spark, GOLDEN).withColumn("batch_date", F.lit("2025-01-10").cast("date"))
    other = raw_frame(spark, GOLDEN[:3]).withColumn("batch_date", F.lit("2025-01-11").cast("date"))
    feats = preprocess(one.unionByName(other), keep=["batch_date"])
    scored = detect(feats, by=["batch_date"])
    alone = {r["ip"]: r["anomaly_score"] for r in detect(preprocess(raw_frame(spark, GOLDEN)), by=[]).collect()}
    day1 = {r["ip"]: r["anomaly_score"] for r in scored.where("batch_date = '2025-01-10'").collect()}
    assert day1 == pytest.approx(alone)
    assert scored.where("batch_date = '2025-01-11'").count() == 3


def test_reports_do_not_depend_on_the_session_zone(spark):
    from conftest import tables_dir
    from loganomaly.plans import reports

    sf = tables_dir("sf0.001")
    utc = [tuple(r) for r in reports.top_anomalies(spark, sf).orderBy("rank").collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = [tuple(r) for r in reports.top_anomalies(spark, sf).orderBy("rank").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc


def test_ties_give_the_same_ten_under_any_partitioning(spark):
    # Rows made up for the test: fourteen identical error requests and normal traffic.
    rows = [(f"10.0.1.{i % 3}", "2025-01-10T12:00:00", "POST", "500", "50", 1) for i in range(14)]
    rows += [(f"10.0.2.{i}", "2025-01-10T12:00:00", "GET", "200", "100", 0) for i in range(40)]
    feats = preprocess(raw_frame(spark, rows))
    base = [tuple(r) for r in rep.top_anomalies(detect(feats, by=[]), 10).collect()]
    assert len(base) == 10
    for n in (1, 3, 7):
        again = [tuple(r) for r in rep.top_anomalies(detect(feats.repartition(n), by=[]), 10).collect()]
        assert again == base


def test_flagged_row_with_null_status_is_reported(spark):
    # Rows made up for the test; the last one has an unreadable status.
    rows = [(f"10.0.0.{i}", "2025-01-10T12:00:00", "GET", "200", "100", 0) for i in range(20)]
    rows.append(("10.0.0.99", "2025-01-10T03:00:00", "DELETE", "oops", "90000", 1))
    top = rep.top_anomalies(detect(preprocess(raw_frame(spark, rows)), by=[]), 10).collect()
    assert [r["ip"] for r in top] == ["10.0.0.99"] and top[0]["status"] is None
