"""Backward as-of lookup without pairs: what happened up to each probe.

For every probe row and its key, find the number, the first and the latest time of the events
at or before the probe time among events with the same key. No event/probe pairs are
formed, so the cost is linear in events plus probes even for one huge key:

1. Events and probes are tagged, unioned and cut into time buckets
   (``bucket_hours`` wide). Inside each (key, bucket), rows sorted by time
   (events before probes at equal times, so an equal time counts as earlier)
   give each probe the totals of its own bucket by running aggregates.
2. Per (key, bucket), the totals and whether probes are present are a plain
   aggregate (combined map-side). Running aggregates over each key's buckets then
   give every bucket holding probes the totals of all earlier buckets.
   A key has at most one row per bucket, so this window is bounded by the time
   span, not by the data volume.
3. Each probe combines the two.

A heavy key is thus spread over as many tasks as it has busy buckets; only the
small per-bucket summary is ever grouped by key alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.times import hour_bucket

_T, _B, _KIND, _HASPROBE = "_asof_t", "_asof_b", "_asof_kind", "_asof_has_probe"

# Result column, how a set of events gives it, and how two results combine.
_TOTALS = {
    "events": (F.count, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
    "first_event": (F.min, F.min, F.least),
    "latest_event": (F.max, F.max, F.greatest),
}


def asof_totals(
    events: DataFrame,
    probes: DataFrame,
    keys: list[str],
    event_time: str,
    probe_time: str,
    bucket_hours: int = 1,
    inclusive: bool = True,
) -> DataFrame:
    """``probes`` with ``events``, ``first_event`` and ``latest_event`` under equal ``keys``.

    Events count if their time is at or before the probe time, or only before it if not
    ``inclusive``. Probes with a NULL time, or without such an event, get 0 events and NULL
    times. Events with a NULL time are ignored. Keys compare with plain equality, so NULL keys
    match nothing.
    """
    is_probe = 1 if inclusive else -1
    pr = probes.withColumn(_T, F.col(probe_time))
    usable = F.col(_T).isNotNull() & _all_not_null(keys)
    ev = events.select(*keys, F.col(event_time).alias(_T)).where(usable).withColumn(_KIND, F.lit(0))
    live = pr.where(usable).withColumn(_KIND, F.lit(is_probe))
    both = ev.unionByName(live, allowMissingColumns=True).withColumn(_B, hour_bucket(F.col(_T), bucket_hours))
    event_t = F.when(F.col(_KIND) == 0, F.col(_T))

    running = Window.partitionBy(*keys, _B).orderBy(_T, _KIND).rowsBetween(Window.unboundedPreceding, 0)
    in_bucket = both.withColumns({name: total(event_t).over(running) for name, (total, _, _) in _TOTALS.items()}).where(
        F.col(_KIND) == is_probe
    )

    earlier = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        both.groupBy(*keys, _B)
        .agg(
            *[total(event_t).alias(f"_bucket_{name}") for name, (total, _, _) in _TOTALS.items()],
            F.max(F.col(_KIND) != 0).alias(_HASPROBE),
        )
        .withColumns({f"_carry_{name}": merge(f"_bucket_{name}").over(earlier) for name, (_, merge, _) in _TOTALS.items()})
        .where(F.col(_HASPROBE) & F.col("_carry_latest_event").isNotNull())
        .select(*keys, _B, *[f"_carry_{name}" for name in _TOTALS])
    )
    answered = (
        in_bucket.join(carry, [*keys, _B], "left")
        .withColumns({name: both_of(F.col(name), F.col(f"_carry_{name}")) for name, (_, _, both_of) in _TOTALS.items()})
        .drop(_T, _B, _KIND, *[f"_carry_{name}" for name in _TOTALS])
    )
    no_time = F.lit(None).cast(ev.schema[_T].dataType)
    dead = pr.where(~usable).drop(_T).withColumns(
        {"events": F.lit(0).cast("bigint"), "first_event": no_time, "latest_event": no_time}
    )
    return answered.unionByName(dead)


def asof_latest(
    events: DataFrame,
    probes: DataFrame,
    keys: list[str],
    event_time: str,
    probe_time: str,
    result: str,
    bucket_hours: int = 1,
) -> DataFrame:
    """``probes`` with ``result``: the latest ``event_time`` <= ``probe_time`` under equal ``keys``."""
    totals = asof_totals(events, probes, keys, event_time, probe_time, bucket_hours)
    return totals.withColumnRenamed("latest_event", result).drop("events", "first_event")


def _all_not_null(cols: list[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def asof_last_two(
    events: DataFrame, probes: DataFrame, keys: list[str], event_time: str, probe_time: str, who: str, bucket_hours: int = 1
) -> DataFrame:
    """``probes`` with ``latest``, the last event at or before the probe, and ``other``, the last one by someone else.

    Both are structs of the event's ``at`` and ``who``; ``other`` is by another ``who`` than
    ``latest``. So whoever is left out, the last event of the rest is known. Buckets spread a heavy
    key over many tasks as in ``asof_totals``: of each earlier bucket, its own last two are enough.
    NULL times and keys match nothing.
    """
    event = F.struct(F.col(event_time).alias("at"), F.col(who).alias("who"))
    known = events.select(*keys, F.col(event_time).alias(_T), event.alias("_event")).where(F.col(_T).isNotNull() & _all_not_null(keys))
    known = known.withColumn(_B, hour_bucket(F.col(_T), bucket_hours))
    asked = probes.withColumn(_T, F.col(probe_time)).withColumn(_B, hour_bucket(F.col(_T), bucket_hours))

    in_bucket = _last_two(known, asked, [*keys, _B], _T, 1)
    ends = known.groupBy(*keys, _B).agg(F.max(_T).alias(_T))
    summary = _last_two(known, ends, [*keys, _B], _T, 1)
    few = summary.select(*keys, _B, F.explode(F.array("latest", "other")).alias("_event")).where("_event is not null")
    # Buckets are the time here, and those asked for come before their own events.
    carry = _last_two(few, asked.select(*keys, _B).distinct(), keys, _B, -1)
    carry = carry.select(*keys, _B, F.col("latest").alias("_latest"), F.col("other").alias("_other"))

    same = F.col("_latest.who") == F.col("latest.who")
    earlier = F.when(F.col("latest").isNull() | same, F.col("_other")).otherwise(F.col("_latest"))
    return (
        in_bucket.join(carry, [*keys, _B], "left")
        .withColumn("other", F.coalesce("other", earlier))
        .withColumn("latest", F.coalesce("latest", "_latest"))
        .drop(_T, _B, "_latest", "_other")
    )


def _last_two(events: DataFrame, probes: DataFrame, keys: list[str], time: str, kind: int) -> DataFrame:
    """The same for groups that fit a task. ``kind`` puts probes after (1) or before (-1) events of the same time.

    In the order of time, the last event by someone else is the one before the latest change.
    """
    rows = events.withColumn(_KIND, F.lit(0)).unionByName(probes.withColumn(_KIND, F.lit(kind)), allowMissingColumns=True)
    order = Window.partitionBy(*keys).orderBy(time, _KIND, "_event")
    before = F.last("_event", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    up_to_now = order.rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("_before", before)
        .withColumn("_change", F.when(F.col("_before.who") != F.col("_event.who"), F.col("_before")))
        .withColumn("latest", F.last("_event", ignorenulls=True).over(up_to_now))
        .withColumn("other", F.last("_change", ignorenulls=True).over(up_to_now))
        .where(F.col(_KIND) == kind)
        .drop(_KIND, "_event", "_before", "_change")
    )
