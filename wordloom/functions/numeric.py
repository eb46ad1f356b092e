"""Numeric presentation helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reported scores carry this many decimals. Logs and sums differ in the last
# bits between engines; rounding once at the end makes results comparable.
REPORT_DIGITS = 6


def presented(c: Column | str, digits: int = REPORT_DIGITS) -> Column:
    """Round a score for reporting; adding 0.0 turns -0.0 into 0.0."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c + F.lit(0.0), digits)
