"""Scheduled jobs over a growing landing area: whole folders, new files only, repaired records and erased clients.

All of them keep one root folder with the stores ``features``, ``results``
and ``quarantine`` by date, beside what arrived: ``raw`` text, or ``records``
and ``lines`` in columns. Every step replaces whole dates, so a
run that broke off can simply be started again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loganomaly.functions.parsing import names_address, repaired_time
from loganomaly.operators.detector import detect
from loganomaly.operators.features import preprocess, quarantine
from loganomaly.schemas import ACCESS_LOGS_SCHEMA, FEATURES_SCHEMA, LOG_LINES_SCHEMA, SCORED_SCHEMA
from loganomaly.session import materialize, prepare, work_dir
from loganomaly.sources import catalog, store, tables
from loganomaly.sources.jsonl import parse_json_lines
from loganomaly.sources.landing import dated_lines, land_area
from loganomaly.sources.serverlogs import parse_server_lines

log = logging.getLogger("loganomaly")

_RECORD_SCHEMA = T.StructType([f for f in ACCESS_LOGS_SCHEMA.fields if f.name != "batch_date"])
_QUARANTINE_SCHEMA = T.StructType([*_RECORD_SCHEMA.fields, T.StructField("reason", T.StringType())])
_LINE_SCHEMA = T.StructType([f for f in LOG_LINES_SCHEMA.fields if f.name != "batch_date"])
#: What a request asked for; kept beside the features and scores of server logs.
_REQUEST_FIELDS = [T.StructField("method", T.StringType()), T.StructField("url", T.StringType())]


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A store by date; an empty table when nothing has been written there yet."""
    try:
        return store.read_store(spark, path, schema)
    except catalog.AnalysisException as error:
        if not catalog.nothing_written(error):
            raise
        return spark.createDataFrame([], T.StructType([T.StructField("batch_date", T.DateType()), *schema.fields]))


def _score_dates(spark: SparkSession, features: DataFrame, root: str, dates: DataFrame) -> None:
    """Fit and score each of these dates over ``features`` and replace its results."""
    store.write_batches(detect(features, by=["batch_date"]), f"{root}/results", dates=dates)


def _result_counts(spark: SparkSession, root: str, suffix: str = "", dates: DataFrame | None = None) -> DataFrame:
    """Rows, flagged rows and null scores of each date in the results, or of these ``dates`` only, as they are now."""
    results = _stored(spark, f"{root}/results", SCORED_SCHEMA)
    if dates is not None:
        results = results.join(F.broadcast(dates), "batch_date", "left_semi")
    return materialize(results.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias(f"rows{suffix}"), F.count_if(F.col("prediction") == 1).alias(f"flagged{suffix}"),
        F.count_if(F.col("anomaly_score").isNull()).alias(f"null_scores{suffix}")), "result-counts")


def run_landing_area(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Run every date of a landing folder of JSON Lines files to the published results.

    ``source`` holds ``date=yyyy-MM-dd`` folders with files at any depth, such
    as class folders and edge files; all lines of a date are one batch. They
    are landed in one flat folder a date (a date with empty files only counts
    as one that has not landed), and features and results of these
    dates are replaced and published as ``detected_anomalies``. Returns one row
    a date: batch_date, lines (not blank), broken, valid_rows, flagged and
    null_scores. Raises when the landing folder is missing.
    """
    prepare(spark)
    root = root.rstrip("/") if root else work_dir(spark, "landing-area")
    files = land_area(spark, source, f"{root}/raw")
    for date, n in sorted(files.items()):
        log.info("batch %s landed from %d files", date, n)
    dates = materialize(spark.createDataFrame([(d,) for d in files], "batch_date date"), "landed-dates")
    landed = spark.read.schema("value string, date date").option("lineSep", "\n").text(f"{root}/raw").where(F.col("date").isin(list(files)))
    records = parse_json_lines(landed.withColumnRenamed("date", "batch_date"), "value", keep=("batch_date",))
    # Lines are counted while the features are written, so each is parsed once.
    seen, date = Observation(), F.col("batch_date")
    records = records.observe(
        seen, store.rows_per_date(date, len(files)).alias("lines"), store.rows_per_date(F.when(F.col("broken"), date), len(files)).alias("broken"))
    store.write_batches(preprocess(records, keep=["batch_date"]), f"{root}/features", dates=dates)
    features = store.read_store(spark, f"{root}/features", FEATURES_SCHEMA).join(F.broadcast(dates), "batch_date", "left_semi")
    _score_dates(spark, features, root, dates)
    catalog.register_table(spark, f"{root}/results")
    found = _result_counts(spark, root).withColumnRenamed("rows", "valid_rows")
    lines, broken = ({r["item"]: r["count"] for r in seen.get.get(name, [])} for name in ("lines", "broken"))
    counted = spark.createDataFrame([(d, lines.get(d, 0), broken.get(d, 0)) for d in files], "batch_date date, lines long, broken long")
    return counted.join(found, "batch_date", "left").na.fill(0).select(
        "batch_date", "lines", "broken", "valid_rows", "flagged", "null_scores")


def run_server_logs(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Run web servers' own text access logs to the published results.

    ``source`` holds ``date=yyyy-MM-dd`` folders of log files in the form that
    ``sources/serverlogs.py`` describes; each folder is one batch. Lines of any
    other form are kept in the column ``unread`` of the store ``records``. Features
    and results of these dates are replaced and published as
    ``detected_anomalies``. Returns the scored rows of these dates with the
    method and url of each request.
    """
    prepare(spark)
    root = root.rstrip("/") if root else work_dir(spark, "server-logs")
    lines = dated_lines(spark, source).withColumnsRenamed({"value": "line", "date": "batch_date"})
    landed = store.write_batches(parse_server_lines(lines), f"{root}/records")
    dates = materialize(spark.createDataFrame([(d,) for d in landed], "batch_date date"), "landed-dates")
    raw = spark.read.parquet(f"{root}/records").withColumnRenamed("date", "batch_date").join(F.broadcast(dates), "batch_date", "left_semi")
    log.info("%d lines of another form were set aside", raw.where("unread is not null").count())
    request = [f.name for f in _REQUEST_FIELDS]
    store.write_batches(preprocess(raw.where("unread is null"), keep=["batch_date", *request]), f"{root}/features", dates=dates)
    schema = T.StructType([*FEATURES_SCHEMA.fields, *_REQUEST_FIELDS])
    features = store.read_store(spark, f"{root}/features", schema).join(F.broadcast(dates), "batch_date", "left_semi")
    store.write_batches(detect(features, by=["batch_date"], keep=request), f"{root}/results", dates=dates)
    catalog.register_table(spark, f"{root}/results")
    scored = T.StructType([*SCORED_SCHEMA.fields[:2], *_REQUEST_FIELDS, *SCORED_SCHEMA.fields[2:]])
    return store.read_store(spark, f"{root}/results", scored).join(F.broadcast(dates), "batch_date", "left_semi")


def run_new_landings(spark: SparkSession, tables_dir: str, root: str, landed_before: str | None = None) -> DataFrame:
    """Catch up with files that landed since the last run: rescore their dates, leave all others alone.

    A ledger under ``root`` names every file whose records are in the results.
    It is written after them, so a run that broke off is done again in full.
    ``landed_before`` leaves out files that changed at that time or later, and
    those that the listing doesn't know; without it all records count. Returns
    one row for each date of access_logs: batch_date, action (``new``,
    ``rerun`` or ``kept``), and rows and flagged rows before and after. Dates
    of which nothing has landed yet are ``kept`` with zeros.
    """
    prepare(spark)
    root, records = root.rstrip("/"), tables.access_logs(spark, tables_dir)
    dates = records.select("batch_date").distinct()
    if landed_before is not None:
        in_time = tables.landed_files(spark, tables_dir).where(F.col("modified_at") < F.lit(landed_before).cast("timestamp")).select("file_id")
        records = records.join(in_time, "file_id", "left_semi")
    ledger = f"{root}/ledger"
    try:
        done = spark.read.parquet(ledger).distinct()
    except catalog.AnalysisException as error:
        if not catalog.nothing_written(error):
            raise
        done = spark.createDataFrame([], "batch_date date, file_id long")
    new = materialize(records.select("batch_date", "file_id").distinct().join(done, ["batch_date", "file_id"], "left_anti"), "new-files")
    due = materialize(
        new.select("batch_date").distinct().join(done.select("batch_date", F.lit("rerun").alias("action")).distinct(), "batch_date", "left")
        .na.fill("new", ["action"]), "due-dates")
    before = _result_counts(spark, root, "_before")
    if not due.isEmpty():
        raw = records.join(F.broadcast(due), "batch_date", "left_semi")
        store.write_batches(preprocess(raw, keep=["batch_date"]), f"{root}/features", dates=due)
        features = store.read_store(spark, f"{root}/features", FEATURES_SCHEMA).join(F.broadcast(due), "batch_date", "left_semi")
        _score_dates(spark, features, root, due)
        new.write.mode("append").parquet(ledger)
    after = _result_counts(spark, root, "_after")
    report = dates.join(due, "batch_date", "left").join(before, "batch_date", "left").join(after, "batch_date", "left")
    return report.na.fill("kept", ["action"]).na.fill(0).select(
        "batch_date", "action", "rows_before", "flagged_before", "rows_after", "flagged_after")


def replay_quarantine(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Return quarantined records whose time is only badly written to their batches, and rescore those.

    A new ``root`` is first filled from access_logs. Records move
    in steps that can all be repeated: what to move is staged, then features,
    results and quarantine of these dates are replaced from the stage, and at
    last the stage is emptied. A stage found full belongs to a run that broke
    off and is finished first, so no record is lost or comes twice. Returns for
    each date of access_logs: batch_date, quarantined, repaired, remaining, and
    flagged rows before and after.
    """
    prepare(spark)
    root = root.rstrip("/") if root else work_dir(spark, "replay")
    records = tables.access_logs(spark, tables_dir)
    dates = materialize(records.select("batch_date").distinct(), "dates")
    if not store.is_complete(spark, f"{root}/filled"):
        store.write_batches(preprocess(records, keep=["batch_date"]), f"{root}/features", dates=dates)
        _score_dates(spark, store.read_store(spark, f"{root}/features", FEATURES_SCHEMA), root, dates)
        store.write_batches(quarantine(records), f"{root}/quarantine", dates=dates)
        dates.write.mode("overwrite").parquet(f"{root}/filled")
    before = _result_counts(spark, root, "_before")
    stage = f"{root}/replay"
    if not store.is_complete(spark, f"{stage}/dates") or spark.read.parquet(f"{stage}/dates").isEmpty():
        _stage_repairs(spark, root, stage)
    moved = spark.read.parquet(f"{stage}/dates")
    counts = materialize(moved, "replayed")
    if not moved.isEmpty():
        schema = T.StructType([T.StructField("batch_date", T.DateType()), *FEATURES_SCHEMA.fields])
        store.write_batches(spark.read.schema(schema).parquet(f"{stage}/features"), f"{root}/features", dates=counts)
        changed = store.read_store(spark, f"{root}/features", FEATURES_SCHEMA).join(F.broadcast(counts), "batch_date", "left_semi")
        _score_dates(spark, changed, root, counts)
        store.write_batches(spark.read.parquet(f"{stage}/quarantine"), f"{root}/quarantine", dates=counts)
        spark.createDataFrame([], moved.schema).write.mode("overwrite").parquet(f"{stage}/dates")
    left = _stored(spark, f"{root}/quarantine", _QUARANTINE_SCHEMA).groupBy("batch_date").agg(F.count(F.lit(1)).alias("remaining"))
    after = _result_counts(spark, root, "_after")
    report = dates.join(counts, "batch_date", "left")
    for part in (left, before, after):
        report = report.join(part, "batch_date", "left")
    return report.na.fill(0).select(
        "batch_date", (F.col("repaired") + F.col("remaining")).alias("quarantined"), "repaired", "remaining", "flagged_before", "flagged_after")


def _stage_repairs(spark: SparkSession, root: str, stage: str) -> None:
    """Write what the features and the quarantine of all dates with repairable records shall become."""
    held = _stored(spark, f"{root}/quarantine", _QUARANTINE_SCHEMA).withColumn("fixed", repaired_time("timestamp"))
    dates = materialize(held.where("fixed is not null").groupBy("batch_date").agg(F.count(F.lit(1)).alias("repaired")), "repairs")
    held = held.join(F.broadcast(dates.select("batch_date")), "batch_date", "left_semi")
    repaired = held.where("fixed is not null").withColumn("timestamp", F.col("fixed"))
    features = _stored(spark, f"{root}/features", FEATURES_SCHEMA).join(F.broadcast(dates.select("batch_date")), "batch_date", "left_semi")
    held.where("fixed is null").drop("fixed").write.mode("overwrite").parquet(f"{stage}/quarantine")
    # The dates come last: only with them is the stage full.
    features.unionByName(preprocess(repaired, keep=["batch_date"])).write.mode("overwrite").parquet(f"{stage}/features")
    dates.write.mode("overwrite").parquet(f"{stage}/dates")


def erase_client(spark: SparkSession, tables_dir: str, root: str | None = None, address: str = "10.66.13.7") -> DataFrame:
    """Erase every record and line that names a client's address from all stores, and score the dates again.

    A new ``root`` is first filled from access_logs and log_lines. What the
    affected dates keep is staged before anything is replaced. A stage found
    full belongs to a run that broke off and is finished first, so neither the
    erased rows nor results made from them stay behind. No other date is
    written. Returns for each date of both tables: batch_date, records_erased,
    lines_erased, results_left, and flagged rows before and after.
    """
    prepare(spark)
    root = root.rstrip("/") if root else work_dir(spark, "erase-client")
    records, lines = tables.access_logs(spark, tables_dir), tables.log_lines(spark, tables_dir)
    if not store.is_complete(spark, f"{root}/filled"):
        dates = _fill_store(records, f"{root}/records")
        all_dates = dates | _fill_store(lines, f"{root}/lines")
        _rebuild_dates(spark, root, spark.createDataFrame([(d,) for d in dates], "batch_date date"))
        spark.createDataFrame([(d,) for d in all_dates], "batch_date date").write.mode("overwrite").parquet(f"{root}/filled")
    stage = f"{root}/erasure"
    if store.is_complete(spark, f"{stage}/dates"):
        _finish_erasure(spark, root, stage)
    before = _result_counts(spark, root, "_before")
    _stage_erasure(spark, root, stage, address)
    erased = materialize(spark.read.parquet(f"{stage}/dates"), "erased-counts")
    _finish_erasure(spark, root, stage)
    catalog.register_table(spark, f"{root}/results")
    # Only dates that lost records were scored again; the counts of all others still hold.
    scored_again = F.col("records_erased") > 0
    after = _result_counts(spark, root, "_after", erased.where(scored_again).select("batch_date"))
    report = spark.read.parquet(f"{root}/filled")
    for part in (erased, before, after):
        report = report.join(part, "batch_date", "left")
    left, flagged = (F.when(scored_again, F.col(f"{name}_after")).otherwise(F.col(f"{name}_before")) for name in ("rows", "flagged"))
    return report.na.fill(0).select(
        "batch_date", "records_erased", "lines_erased", left.alias("results_left"), "flagged_before", flagged.alias("flagged_after"))


def _fill_store(rows: DataFrame, path: str) -> set:
    """Write a whole table by date; returns its dates, with None among them when rows have no date."""
    undated = Observation()
    dates = store.write_batches(rows.observe(undated, F.count_if(F.col("batch_date").isNull()).alias("rows")), path)
    return dates | {None} if undated.get.get("rows") else dates


def _rebuild_dates(spark: SparkSession, root: str, dates: DataFrame) -> None:
    """Make features, results and quarantine of these dates anew from the stored raw records."""
    dates = materialize(dates, "rebuilt-dates")
    raw = _stored(spark, f"{root}/records", _RECORD_SCHEMA).join(F.broadcast(dates), "batch_date", "left_semi")
    store.write_batches(preprocess(raw, keep=["batch_date"]), f"{root}/features", dates=dates)
    features = _stored(spark, f"{root}/features", FEATURES_SCHEMA).join(F.broadcast(dates), "batch_date", "left_semi")
    _score_dates(spark, features, root, dates)
    store.write_batches(quarantine(raw), f"{root}/quarantine", dates=dates)


def _stage_erasure(spark: SparkSession, root: str, stage: str, address: str) -> None:
    """Write what the raw records and lines of all dates that name the address shall become."""
    records, lines = _stored(spark, f"{root}/records", _RECORD_SCHEMA), _stored(spark, f"{root}/lines", _LINE_SCHEMA)
    in_record = names_address([f.name for f in _RECORD_SCHEMA.fields if isinstance(f.dataType, T.StringType)], address)
    in_line = names_address(["line"], address)
    named = records.where(in_record).select("batch_date", F.lit(1).alias("record"), F.lit(0).alias("line")).unionByName(
        lines.where(in_line).select("batch_date", F.lit(0).alias("record"), F.lit(1).alias("line")))
    dates = materialize(named.groupBy("batch_date").agg(F.sum("record").alias("records_erased"), F.sum("line").alias("lines_erased")), "erasures")
    for name, rows, hit, count in (("records", records, in_record, "records_erased"), ("lines", lines, in_line, "lines_erased")):
        changed = dates.where(F.col(count) > 0).select("batch_date")
        rows.where(~hit).join(F.broadcast(changed), "batch_date", "left_semi").write.mode("overwrite").parquet(f"{stage}/{name}")
    # The dates come last: only with them is the stage full.
    dates.write.mode("overwrite").parquet(f"{stage}/dates")


def _finish_erasure(spark: SparkSession, root: str, stage: str) -> None:
    """Replace the staged dates in every store, then empty the stage."""
    dates = materialize(spark.read.parquet(f"{stage}/dates"), "staged-dates")
    if dates.isEmpty():
        return
    for name, count in (("records", "records_erased"), ("lines", "lines_erased")):
        store.write_batches(spark.read.parquet(f"{stage}/{name}"), f"{root}/{name}", dates=dates.where(F.col(count) > 0))
    changed = dates.where("records_erased > 0").select("batch_date")
    if not changed.isEmpty():
        _rebuild_dates(spark, root, changed)
    for name in ("dates", "records", "lines"):
        spark.createDataFrame([], spark.read.parquet(f"{stage}/{name}").schema).write.mode("overwrite").parquet(f"{stage}/{name}")
