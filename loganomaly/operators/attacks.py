"""Attacks and outages as events with a start and an end, rather than single rows.

One client can send a third of all requests, so every operator here first adds
up rows that certainly belong together, such as those of one client in one
short span of time. What is then put in order grows with the time covered, not
with the number of requests.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loganomaly.session import materialize


def span_start(time: Column | str, seconds: int) -> Column:
    """The start of the span of ``seconds`` that a time falls in, counted from midnight."""
    t = F.unix_timestamp(time)
    return F.timestamp_seconds(t - F.pmod(t, F.lit(seconds)))


def incidents(flagged: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Runs of flagged rows of one client in which none comes more than ``gap_seconds`` after the one before.

    Returns ip, first_time, last_time, requests, errors and max_score. Rows in
    one span of ``gap_seconds`` always join, so they are added up first, and
    only spans are put in order. A null address is one client.
    """
    spans = flagged.groupBy("ip", span_start("event_time", gap_seconds).alias("span")).agg(
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"), F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") >= 400).alias("errors"), F.max("anomaly_score").alias("max_score"))
    in_order = Window.partitionBy("ip").orderBy("span")
    pause = F.unix_timestamp("first_time") - F.unix_timestamp(F.lag("last_time").over(in_order))
    begins = F.coalesce(pause > gap_seconds, F.lit(True)).cast("int")
    return (
        spans.withColumn("begins", begins).withColumn("incident", F.sum("begins").over(in_order))
        .groupBy("ip", "incident").agg(
            F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"), F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"), F.max("max_score").alias("max_score"))
        .drop("incident")
    )


def unusual_from(counts: DataFrame, column: str) -> tuple[int, float]:
    """The least whole number above the mean plus three standard deviations of a column of counts, and that sum.

    The comparison is exact: with n counts of sum s and sum of squares q, a
    count c is above it when n * c - s exceeds the root of 9 * (n * q - s * s).
    """
    c = F.col(column).cast("decimal(19,0)")
    n, s, q = (int(x or 0) for x in counts.agg(F.count(F.lit(1)), F.sum(c), F.sum(c * c)).first())
    if not n:
        return 1, 0.0
    spread = 9 * (n * q - s * s)
    return (s + math.isqrt(spread)) // n + 1, (s + math.sqrt(spread)) / n


def flood_windows(features: DataFrame, seconds: int = 600) -> DataFrame:
    """Clients whose requests in one window exceed the rate learned from all: ip, window_start, requests, rate."""
    counts = materialize(
        features.where("ip is not null").groupBy("ip", span_start("event_time", seconds).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("requests")), "window-counts")
    least, rate = unusual_from(counts, "requests")
    return counts.where(F.col("requests") >= least).withColumn("rate", F.lit(rate))


def outages(features: DataFrame, seconds: int = 300) -> DataFrame:
    """Times when unusually many clients get server errors: start_time, end_time, clients, failures, requests.

    A window is down when two clients or more, and more than the learned
    number, have a status of 500 or above in it. Neighbouring down windows make
    one outage. Rows without an address count as requests, not as clients.
    """
    per_client = materialize(
        features.groupBy(span_start("event_time", seconds).alias("start"), "ip").agg(
            F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= 500).alias("failures")), "client-windows")
    hit = F.col("ip").isNotNull() & (F.col("failures") > 0)
    windows = materialize(per_client.groupBy("start").agg(
        F.count_if(hit).alias("hit"), F.sum("requests").alias("requests"), F.sum("failures").alias("failures")), "windows")
    down = windows.where(F.col("hit") >= max(2, unusual_from(windows, "hit")[0]))
    # Windows that follow each other keep the same distance to their number.
    number = F.row_number().over(Window.orderBy("start"))
    down = materialize(down.withColumn("outage", F.unix_timestamp("start") - number * seconds), "down-windows")
    clients = per_client.where(hit).join(down.select("start", "outage"), "start").groupBy("outage").agg(
        F.count_distinct("ip").alias("clients"))
    return down.groupBy("outage").agg(
        F.min("start").alias("start_time"), F.timestamp_seconds(F.max(F.unix_timestamp("start")) + seconds).alias("end_time"),
        F.sum("failures").alias("failures"), F.sum("requests").alias("requests"),
    ).join(clients, "outage").select("start_time", "end_time", "clients", "failures", "requests")


def client_history(features: DataFrame, seconds: int = 600) -> DataFrame:
    """``features`` with what each row's client had done by then: requests_10m, errors_10m, seconds_since_previous.

    The first two count the client's rows of the last ``seconds``, this second
    included. Requests of one client in one second are added up before they
    are put in order. Without an address all three are null.
    """
    second = F.unix_timestamp("event_time")
    per_second = features.where("ip is not null").groupBy(F.col("ip").alias("client"), second.alias("second")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_error") == 1.0).alias("errors"))
    in_order = Window.partitionBy("client").orderBy("second")
    recent = in_order.rangeBetween(1 - seconds, 0)
    history = per_second.select(
        "client", "second", F.sum("n").over(recent).alias("requests_10m"), F.sum("errors").over(recent).alias("errors_10m"),
        (F.col("second") - F.lag("second").over(in_order)).alias("seconds_since_previous"))
    return features.join(history, (F.col("ip") == F.col("client")) & (second == F.col("second")), "left").drop("client", "second")


def block_lists(per_client: DataFrame, least_flagged: list[int]) -> DataFrame:
    """From which date on each client is on the list of each strictness: client, min_flagged, listed_after, flagged.

    ``per_client`` has the flagged rows of each client and date. A client is
    listed on all dates after ``listed_after``; ``flagged`` is its final count.
    """
    so_far = F.sum("flagged").over(Window.partitionBy("ip").orderBy("batch_date"))
    rising = per_client.where("ip is not null and flagged > 0").select("ip", "batch_date", so_far.alias("so_far"))
    return (
        rising.select("*", F.explode(F.array(*map(F.lit, least_flagged))).alias("min_flagged")).where("so_far >= min_flagged")
        .groupBy(F.col("ip").alias("client"), "min_flagged").agg(F.min("batch_date").alias("listed_after"), F.max("so_far").alias("flagged"))
    )
