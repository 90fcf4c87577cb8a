"""Web-access-log anomaly detection on Apache Spark.

Raw JSON Lines request logs are cleaned into four request features
(latency, hour of day, error flag and method code); each batch gets a
centroid, the mean of those features; every request is scored by its
weighted Euclidean distance from the centroid and flagged above a threshold.
Reports, stores, catalog tables and Structured Streaming jobs are built on
top, all as DataFrame / SQL plans.
"""

from loganomaly.params import DetectorParams, DEFAULT_PARAMS

__all__ = ["DetectorParams", "DEFAULT_PARAMS"]
