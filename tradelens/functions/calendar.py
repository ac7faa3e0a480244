"""Calendar expressions: tester-clock labels and epoch-second conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday labels used in reports, Monday first: 1:Mon ... 7:Sun in Japanese.
WEEKDAY_LABELS = ["1:月", "2:火", "3:水", "4:木", "5:金", "6:土", "7:日"]

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_to_utc(seconds: Column) -> Column:
    """Epoch seconds as the UTC wall-clock time (timestamp_ntz), whatever the session time zone."""
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH_NTZ))


def weekday_label(ts: Column) -> Column:
    labels = F.array(*[F.lit(x) for x in WEEKDAY_LABELS])
    return F.element_at(labels, F.weekday(ts) + 1)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``."""
    return F.timestamp_diff("SECOND", start, end)


def dhm_label(seconds: Column) -> Column:
    """``<d>D/<h>H/<m>M`` of a duration in seconds, each part floored."""
    days = F.floor(seconds / 86400)
    hours = F.floor(F.pmod(seconds, F.lit(86400)) / 3600)
    minutes = F.floor(F.pmod(seconds, F.lit(3600)) / 60)
    return F.format_string("%dD/%dH/%dM", days, hours, minutes)
