"""Timestamps in UTC whatever the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_ZONE = re.compile(r"(Z|[+-]\d\d:?\d\d)$")


def utc_literal(text: str) -> Column:
    """A timestamp literal read as UTC wall-clock time (``'2024-04-01 00:00:00'``)."""
    text = str(text).strip()
    if len(text) == 10:
        text += " 00:00:00"
    return F.lit(text if _ZONE.search(text) else text + "Z").cast("timestamp")


def as_utc_wall_clock(ts: Column) -> Column:
    """Shift a timestamp so that formatting it in the session zone shows its UTC wall clock."""
    return F.to_utc_timestamp(ts, F.current_timezone())
