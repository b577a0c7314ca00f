"""Failure-rate bands drawn on the monitoring dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dashboard thresholds: below 0.3 is ok, from 0.3 warning, from 0.5 critical.
WARNING_RATE = 0.3
CRITICAL_RATE = 0.5

OK, WARNING, CRITICAL = "ok", "warning", "critical"


def failure_band(rate: Column, warning: float = WARNING_RATE, critical: float = CRITICAL_RATE) -> Column:
    return (
        F.when(rate >= F.lit(critical), F.lit(CRITICAL))
        .when(rate >= F.lit(warning), F.lit(WARNING))
        .otherwise(F.lit(OK))
    )
