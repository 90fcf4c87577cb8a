"""Detector parameters.

The defaults are the detector's standard settings: latency deviation is
divided by 5000 ms, hour deviation by 24, the error-flag deviation is
*multiplied* by 5, the method-code deviation divided by 2; a status of 400 or
more is an error; scores strictly above 2.0 are flagged; reports hold 10 rows.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class DetectorParams:
    threshold: float = 2.0
    top_k: int = 10
    latency_scale: float = 5000.0
    hour_scale: float = 24.0
    error_weight: float = 5.0
    method_scale: float = 2.0
    error_floor: int = 400


DEFAULT_PARAMS = DetectorParams()
