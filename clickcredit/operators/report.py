"""The attribution report: sessions, and credited transactions, buyers, items and GMV per horizon.

Touches and credited rows are counted apart. Sessions come straight from the touches.
Outcomes come from the credited rows, which are few: horizons are nested, so an entity counts
within H exactly when its smallest elapsed hours in the group are at most H. Each credited row
is expanded into its transaction, buyer, item and touch, reduced per (group, kind, value) to
the smallest hours, then summed per group. The two small results are joined by group.

A group's GMV is the sum over all its touches, where a touch without an order adds 0. It is
NULL only if every touch was credited and no order's value is known, so the number of
credited touches is compared with the number of touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.money import MONEY
from clickcredit.functions.times import elapsed_hours
from clickcredit.operators.touches import GROUP_KEYS, TOUCH_COLUMNS

OUT_KEYS = ["event_label", "platform", "site", "event_date"]
HORIZONS = (24, 48, 72, 168)


def _outcomes(credited: DataFrame, horizons: tuple[int, ...], keys: list[str]) -> DataFrame:
    """Per group: credited entities and GMV within each horizon, and how many touches were credited."""
    hours = elapsed_hours(F.col("touch_time"), F.col("track_time"))
    in_reach = hours <= F.lit(max(horizons))

    def entry(kind: str, value: Column, h: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"), h.alias("hours"))

    entries = F.array(
        entry("transactions", F.when(in_reach, F.col("transaction_id")), hours),
        entry("buyers", F.when(in_reach, F.col("buyer_id").cast("string")), hours),
        entry("items", F.when(in_reach, F.col("item_key")), hours),
        entry("touches", F.to_json(F.struct(*TOUCH_COLUMNS)), hours),
    )
    is_touch = F.col("e.kind") == "touches"
    rows = credited.select(*keys, "gmv", F.explode(entries).alias("e")).where("e.value is not null")
    terms = [
        F.sum(F.when(is_touch, F.when(F.col("e.hours") <= h, F.col("gmv")).otherwise(F.lit(0).cast(MONEY)))).alias(f"gmv_{h}h")
        for h in horizons
    ]
    reduced = rows.groupBy(*keys, F.col("e.kind").alias("kind"), F.col("e.value").alias("value")).agg(
        F.min("e.hours").alias("hours"), *terms
    )
    counts = [
        F.count(F.when((F.col("kind") == kind) & (F.col("hours") <= h), F.lit(1))).alias(f"{kind}_{h}h")
        for h in horizons
        for kind in ("transactions", "buyers", "items")
    ]
    return reduced.groupBy(*keys).agg(
        *counts,
        *[F.sum(f"gmv_{h}h").alias(f"gmv_{h}h") for h in horizons],
        F.count(F.when(F.col("kind") == "touches", F.lit(1))).alias("credited_touches"),
    )


def mark_sessions(touches: DataFrame) -> DataFrame:
    """``touches`` with ``opens_session``: true for one touch of each session in a report group.

    Landing touches are dealt by group, so this costs no shuffle, and marks can be counted without
    sending every session of a group.
    """
    # Long texts with equal beginnings sort slowly; their hash goes first.
    keys = [*GROUP_KEYS, "session_id"]
    own = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy("touch_time")
    first = F.row_number().over(own) == F.lit(1)
    return touches.withColumn("opens_session", first & F.col("session_id").isNotNull())


def marked_groups(marked: DataFrame) -> DataFrame:
    """``clicked_groups`` of touches that ``mark_sessions`` marked."""
    return clicked_groups(marked, sessions=F.count_if("opens_session"))


def clicked_groups(touches: DataFrame, keys: list[str] = GROUP_KEYS, sessions: Column | None = None) -> DataFrame:
    """Sessions and touches of every group. ``sessions`` replaces the exact distinct count of ``session_id``."""
    counted = F.count_distinct("session_id") if sessions is None else sessions
    return touches.groupBy(*keys).agg(counted.cast("bigint").alias("total_sessions"), F.count("*").alias("all_touches"))


def _with_outcomes(clicked: DataFrame, credited: DataFrame, horizons: tuple[int, ...], keys: list[str]) -> DataFrame:
    """Groups of touches with their outcomes (0 without any)."""
    # Credited touches have no NULL key, so groups with one match nothing, as they should.
    both = clicked.join(_outcomes(credited, horizons, keys), keys, "left")
    some_uncredited = F.col("all_touches") > F.coalesce("credited_touches", F.lit(0))
    columns = []
    for h in horizons:
        columns += [F.coalesce(f"{kind}_{h}h", F.lit(0)).cast("bigint").alias(f"{kind}_{h}h") for kind in ("transactions", "buyers", "items")]
        gmv = F.when(some_uncredited, F.coalesce(f"gmv_{h}h", F.lit(0).cast(MONEY))).otherwise(F.col(f"gmv_{h}h"))
        columns.append(gmv.cast(MONEY).alias(f"gmv_{h}h"))
    return both.select(*keys, "total_sessions", *columns)


def attribution_report(
    touches: DataFrame,
    credited: DataFrame,
    horizons: tuple[int, ...] = HORIZONS,
    sessions: Column | None = None,
) -> DataFrame:
    """Per label, platform, market and session date: the 21 report columns.

    ``touches`` are distinct landing touches and ``credited`` the rows of those that earned an
    order. ``sessions`` replaces the exact distinct count of ``session_id``.
    """
    return report_of_groups(clicked_groups(touches, sessions=sessions), credited, horizons)


def report_of_groups(clicked: DataFrame, credited: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """The report from ``clicked_groups``, which several reports can share: a group lies within one day."""
    return _with_outcomes(clicked, credited, horizons, GROUP_KEYS).withColumnRenamed("session_date", "event_date")


def _horizon_names(h: int) -> list[str]:
    return [f"transactions_{h}h", f"buyers_{h}h", f"items_{h}h", f"gmv_{h}h"]


def count_sessions(touches: DataFrame) -> DataFrame:
    """Distinct sessions per label, platform, market and session date."""
    return (
        touches.select(*GROUP_KEYS, "session_id")
        .distinct()
        .groupBy(*GROUP_KEYS)
        .agg(F.count("session_id").alias("total_sessions"))
        .withColumnRenamed("session_date", "event_date")
        .select(*OUT_KEYS, "total_sessions")
    )


def count_by_horizon(report: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """The report's distinct credited transactions, buyers and items."""
    return report.select(*OUT_KEYS, *[c for h in horizons for c in _horizon_names(h)[:3]])


def gmv_by_horizon(report: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """The report's credited GMV."""
    return report.select(*OUT_KEYS, *[f"gmv_{h}h" for h in horizons])


def _estimated_sessions(precision: int) -> Column:
    """Distinct sessions from a HyperLogLog sketch of ``2 ** precision`` registers, at least 1.

    The sketch lists its few values until registers take less room. Most groups have a handful of
    sessions, so a task's memory follows its rows, not registers for every group.
    """
    return F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("session_id", precision)), F.lit(1))


def approx_attribution_report(
    touches: DataFrame, credited: DataFrame, horizons: tuple[int, ...] = HORIZONS, precision: int = 14
) -> DataFrame:
    """The report with sessions estimated by HyperLogLog; the rest stays exact.

    Sessions are the one distinct count over all touches. Estimating it sends one sketch per
    task and group instead of every (group, session) pair.
    """
    return attribution_report(touches, credited, horizons, _estimated_sessions(precision))


def approx_session_counts(touches: DataFrame, precision: int = 14) -> DataFrame:
    """Approximate distinct sessions per report group (never below 1 for a group)."""
    return (
        touches.groupBy(*GROUP_KEYS)
        .agg(_estimated_sessions(precision).cast("bigint").alias("total_sessions"))
        .withColumnRenamed("session_date", "event_date")
        .select(*OUT_KEYS, "total_sessions")
    )


def label_conversion_rates(touches: DataFrame, credited: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Per landing label and market over the window: clicking sessions, credited transactions
    within each horizon, and transactions per session.

    Distinct counts over the whole window cannot be summed from daily report rows.
    """
    keys = ["event_label", "site"]
    out = _with_outcomes(clicked_groups(touches, keys), credited, horizons, keys)
    return out.select(
        *keys,
        "total_sessions",
        *[f"transactions_{h}h" for h in horizons],
        *[(F.col(f"transactions_{h}h") / F.col("total_sessions")).alias(f"conversion_{h}h") for h in horizons],
    )


def restatement_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """How each group of one report differs from the same group of another.

    ``status`` is ``added``, ``removed``, ``changed`` or ``unchanged``. Every measure comes with
    its value before and after and the change; a group that a report lacks counts as 0 there, and
    an unknown value makes the change unknown. NULL keys equal each other.
    """
    measures = [c for c in after.columns if c not in OUT_KEYS]
    sides = [
        side.select(*OUT_KEYS, F.struct(*measures).alias(own), F.lit(None).cast(side.select(F.struct(*measures)).schema[0].dataType).alias(other))
        for side, own, other in ((before, "before", "after"), (after, "after", "before"))
    ]
    # Each report has a group once, so the only value that is not NULL is the group's.
    both = sides[0].unionByName(sides[1]).groupBy(*OUT_KEYS).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    same = F.lit(True)
    columns = []
    for name in measures:
        old, new = F.col(f"before.{name}"), F.col(f"after.{name}")
        same = same & old.eqNullSafe(new)
        zero = F.lit(0).cast(after.schema[name].dataType)
        change = F.when(F.col("after").isNull(), zero).otherwise(new) - F.when(F.col("before").isNull(), zero).otherwise(old)
        columns += [old.alias(f"{name}_before"), new.alias(f"{name}_after"), change.cast(after.schema[name].dataType).alias(f"{name}_change")]
    status = (
        F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").when(same, "unchanged").otherwise("changed")
    )
    return both.select(*OUT_KEYS, status.alias("status"), *columns)
