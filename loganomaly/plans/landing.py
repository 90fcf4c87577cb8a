"""Landing, parsing, exporting and merging raw records."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loganomaly.operators import reports as rep
from loganomaly.operators.merge import merge_by_key
from loganomaly.operators.duplicates import duplicate_counts
from loganomaly.plans.common import date_literal, published_flagged, resolve_date, scored_all
from loganomaly.schemas import ACCESS_LOGS_SCHEMA, RAW_FIELDS
from loganomaly.session import prepare, work_dir
from loganomaly.sources import store, tables
from loganomaly.sources.jsonl import parse_json_lines, write_class_folders
from loganomaly.sources.landing import (
    file_audit,
    land_lines,
    listing_counts,
    read_landed_lines,
)

log = logging.getLogger("loganomaly")


def land_raw_files(spark: SparkSession, tables_dir: str, date=None, root: str | None = None) -> DataFrame:
    """Copy every log line of landing date ``date`` into one flat folder, overwriting it.

    Returns the folder read back as text: the same multiset of lines,
    including repeated, empty and broken ones.
    """
    prepare(spark)
    lines = tables.log_lines(spark, tables_dir)
    date = resolve_date(lines, date)
    root = root or work_dir(spark, "land_raw_files")
    path = land_lines(lines.where(F.col("batch_date") == date_literal(date)), root, date)
    log.info("landed %s: %d files", date, store.file_count(spark, path))
    return read_landed_lines(spark, path)


def landed_file_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing date: files listed as JSON, usable data files and their bytes."""
    return listing_counts(tables.landed_files(spark, tables_dir))


def landed_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed landing file matched with the rows read from it."""
    return file_audit(
        tables.landed_files(spark, tables_dir),
        tables.access_logs(spark, tables_dir),
        tables.log_lines(spark, tables_dir),
    )


def parse_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw JSON log lines parsed with an explicit schema; broken lines kept and marked."""
    lines = tables.log_lines(spark, tables_dir)
    return parse_json_lines(lines, keep=("file_id", "line_no", "batch_date"))


def write_jsonl_batches(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write access-log records as JSON Lines by date and class folder; read them back."""
    prepare(spark)
    root = root or work_dir(spark, "jsonl_batches")
    write_class_folders(tables.access_logs(spark, tables_dir), root)
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in RAW_FIELDS if c != "label"]
        + [T.StructField("label", T.LongType()),
           T.StructField("date", T.DateType()),
           T.StructField("kind", T.StringType())]
    )
    back = spark.read.schema(schema).option("lineSep", "\n").json(root)
    return back.select("date", "kind", *RAW_FIELDS)


def merge_landed_records(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Upsert all access-log rows into an initially empty records table keyed by (file_id, line_no)."""
    prepare(spark)
    root = root or work_dir(spark, "records")
    target = f"{root}/records"
    merge_by_key(spark, tables.access_logs(spark, tables_dir), target,
                 keys=["file_id", "line_no"], schema=ACCESS_LOGS_SCHEMA)
    return store.read_store(spark, target, T.StructType(
        [f for f in ACCESS_LOGS_SCHEMA.fields if f.name != "batch_date"]
    )).select(*ACCESS_LOGS_SCHEMA.fieldNames())


def duplicate_records_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing date: rows, distinct rows, extra copies, repeated (file, line) keys."""
    return duplicate_counts(tables.access_logs(spark, tables_dir))


def export_reports_json(
    spark: SparkSession, tables_dir: str, date=None, root: str | None = None, results: str | None = None
) -> DataFrame:
    """The stats report and the top-ten report as JSON documents, also written as files.

    Two rows, ``report`` = ``stats`` (an object) and ``anomalies`` (an array
    in rank order). Both documents are built by Spark; only the finished
    documents (one small row each) are written. With ``results``, the folder
    of a published results store, the reports come from its flagged rows.
    """
    prepare(spark)
    scored = scored_all(spark, tables_dir, date=date) if results is None else published_flagged(spark, results, date)
    top = rep.top_anomalies_with_total(scored, 10)
    stats_doc = json.dumps({"total_anomalies": _total_of(top), "status": "success"})
    stats = spark.createDataFrame([("stats", stats_doc)], "report string, json string")
    items = top.agg(
        F.sort_array(F.collect_list(F.struct("rank", F.struct("ip", "time", "score", "resp_time", "status").alias("r"))))
        .alias("items")
    )
    anomalies = items.select(
        F.lit("anomalies").alias("report"),
        F.to_json(F.transform("items", lambda x: x["r"]), {"ignoreNullFields": "false"}).alias("json"),
    )
    docs = stats.unionByName(anomalies)
    root = f"{root or work_dir(spark, 'export')}/reports"
    docs.write.mode("overwrite").partitionBy("report").text(root)
    return spark.read.text(root).select("report", F.col("value").alias("json"))


def _total_of(top: DataFrame) -> int:
    """The flagged total carried by a top-k report (0 when the report is empty)."""
    row = top.select("total_anomalies").first()
    return 0 if row is None else int(row[0])
