"""Schemas of the raw, feature, scored and report tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one raw request record, in their written order.
RAW_FIELDS = ["timestamp", "ip", "method", "url", "status", "response_time", "label"]

# Reader schema for raw JSON Lines records: every field as text, so that a
# quoted "404" or a malformed number is kept and typed later instead of being
# nulled by the reader. ``label`` is read as text too and cast afterwards, so
# that a quoted label does not turn the whole line into a corrupt record.
RAW_JSON_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_FIELDS])

# access_logs: raw records as landed, all text, with their file position.
ACCESS_LOGS_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("batch_date", T.DateType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("response_time", T.StringType()),
        T.StructField("label", T.LongType()),
    ]
)

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("batch_date", T.DateType()),
        T.StructField("arrival_time", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)

PARSED_LINE_COLUMNS = [
    "file_id", "line_no", "batch_date", "timestamp", "ip", "method", "url",
    "status", "response_time", "label", "broken",
]

FEATURE_COLUMNS = [
    "ip", "event_time", "label", "response_time", "hour", "is_error", "method_idx", "status",
]

FEATURES_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("label", T.LongType()),
        T.StructField("response_time", T.DoubleType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("is_error", T.DoubleType()),
        T.StructField("method_idx", T.DoubleType()),
        T.StructField("status", T.IntegerType()),
    ]
)

SCORED_COLUMNS = [
    "ip", "event_time", "status", "response_time", "label", "anomaly_score", "prediction", "cluster",
]

SCORED_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("status", T.LongType()),
        T.StructField("response_time", T.DoubleType()),
        T.StructField("label", T.LongType()),
        T.StructField("anomaly_score", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("cluster", T.IntegerType()),
    ]
)

CENTROID_COLUMNS = ["mean_response_time", "mean_hour", "mean_is_error", "mean_method_idx"]
