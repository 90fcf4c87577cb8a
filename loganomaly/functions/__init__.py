"""Column functions: typing raw text, features, scores and report formats.

Every function maps Columns to a Column built from ``pyspark.sql.functions``,
so it stays inside whole-stage code generation; no Python runs per row.
"""

from loganomaly.functions.parsing import (
    event_time,
    finite_number,
    label_value,
    method_index,
    error_flag,
    status_code,
)
from loganomaly.functions.scoring import weighted_distance, threshold_flag
from loganomaly.functions.formatting import report_time

__all__ = [
    "event_time",
    "finite_number",
    "label_value",
    "method_index",
    "error_flag",
    "status_code",
    "weighted_distance",
    "threshold_flag",
    "report_time",
]
