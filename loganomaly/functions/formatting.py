"""Report formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def report_time(ts: Column | str) -> Column:
    """A request time as ``yyyy-MM-dd HH:mm:ss`` text, as the dashboard shows it."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, REPORT_TIME_FORMAT)
