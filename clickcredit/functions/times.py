"""Local wall-clock time of hits and elapsed whole hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_millis_to_local(millis: Column, zone: str) -> Column:
    """Wall-clock time in ``zone`` of an instant given in epoch milliseconds.

    The milliseconds are added to an NTZ epoch (a UTC wall clock) and converted
    from UTC to the zone, so the result never depends on the session time zone.
    """
    utc_wall = F.timestamp_add("MILLISECOND", millis, F.expr(EPOCH_NTZ))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def local_hit_time(site: Column, visit_start: Column, time_ms: Column, markets: dict[str, str]) -> Column:
    """Local time of a hit: ``visit_start * 1000 + time_ms`` in the market's zone.

    NULL for a market without a configured zone (the raw site is compared exactly).
    """
    millis = visit_start * F.lit(1000) + time_ms
    expr = None
    for code, zone in markets.items():
        branch = epoch_millis_to_local(millis, zone)
        cond = site == F.lit(code)
        expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
    return expr


def whole_hours(interval: Column) -> Column:
    """Whole hours of a day-time interval, truncated toward zero."""
    return interval.cast("interval hour").cast("bigint")


def elapsed_hours(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end`` (NTZ wall clock), truncated toward zero.

    Plain subtraction of wall-clock values, so a daylight-saving change is not
    corrected for and the session time zone plays no part.
    """
    return whole_hours(end - start)


def hour_bucket(ts: Column, hours: int = 1) -> Column:
    """Index of the ``hours``-wide bucket since the epoch that holds ``ts``."""
    since_epoch = whole_hours(ts - F.expr(EPOCH_NTZ))
    return since_epoch if hours == 1 else F.floor(since_epoch / F.lit(hours)).cast("bigint")
