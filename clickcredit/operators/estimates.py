"""What the report's counts allow one to conclude: final values of recent days, chance, and changes."""

from __future__ import annotations

import datetime as dt
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.operators.report import GROUP_KEYS, OUT_KEYS

MEASURES = ["transactions_168h", "buyers_168h", "items_168h", "gmv_168h"]
#: 168 hours after a click at most so many days after its session's date.
LAST_AGE = 8


def mature_report(report: DataFrame, credited: DataFrame, as_of: dt.date) -> DataFrame:
    """The report's 168-hour measures with the values to expect once every click has had 168 hours.

    A day's clicks earn part of their orders on the same day, part one day later, and so on. Days
    whose age ``k`` is over tell how much a session of a market earns at that age; a younger day
    gets this for each age it still has before it. Complete days stay as they are. The expected
    value is NULL if the measure is, or if no day of the market is old enough to tell.
    """
    ages = F.explode(F.sequence(F.lit(0), F.lit(LAST_AGE))).alias("age")
    over = F.date_add("event_date", F.col("age")) < F.lit(as_of)
    days = report.groupBy("site", "event_date").agg(F.sum("total_sessions").alias("sessions")).select("*", ages)
    gains = _gains(credited).where(over).groupBy("site", "age").agg(*[F.sum(m).alias(m) for m in MEASURES])
    rates = days.where(over).groupBy("site", "age").agg(F.sum("sessions").alias("of")).join(gains, ["site", "age"], "left")
    rates = rates.select("site", "age", *[(F.coalesce(m, F.lit(0)).cast("double") / F.col("of")).alias(m) for m in MEASURES])
    # A missing rate makes the whole sum unknown.
    known = F.count("*") == F.count(MEASURES[0])
    ahead = (
        days.where(~over)
        .join(rates, ["site", "age"], "left")
        .groupBy("site", "event_date")
        .agg(known.alias("known"), *[F.sum(m).alias(f"more_{m}") for m in MEASURES])
    )
    rows = report.join(ahead, ["site", "event_date"], "left")
    columns = []
    for m in MEASURES:
        more = F.when(F.col("known").isNull(), F.lit(0.0)).when(F.col("known"), F.col(f"more_{m}"))
        columns += [F.col(m), (F.col(m).cast("double") + F.col("total_sessions") * more).alias(f"expected_{m}")]
    complete = F.date_add("event_date", F.lit(LAST_AGE)) < F.lit(as_of)
    return rows.select(*OUT_KEYS, complete.alias("complete"), "total_sessions", *columns)


def _gains(credited: DataFrame) -> DataFrame:
    """What the groups of a market and day gained at each age: entities when they are new to their group, and dollars."""
    rows = credited.where("within_168h").withColumn("age", F.date_diff("track_date", "session_date"))
    entities = F.array(
        *[
            F.struct(F.lit(name).alias("kind"), F.col(value).cast("string").alias("value"))
            for name, value in zip(MEASURES, ("transaction_id", "buyer_id", "item_key"))
        ]
    )
    first = (
        rows.select(*GROUP_KEYS, "age", F.explode(entities).alias("e"))
        .where("e.value is not null")
        .groupBy(*GROUP_KEYS, "e.kind", "e.value")
        .agg(F.min("age").alias("age"))
    )
    day = ["site", F.col("session_date").alias("event_date"), "age"]
    counts = first.groupBy(*day).agg(*[F.count(F.when(F.col("kind") == m, 1)).alias(m) for m in MEASURES[:3]])
    dollars = rows.groupBy(*day).agg(F.sum("gmv").alias(MEASURES[3]))
    return counts.unionByName(dollars, allowMissingColumns=True)


# Chance -------------------------------------------------------------------------

_INTERVALS = "site string, event_label string, visitors long, sessions long, transactions long, rate double, low double, high double"


def conversion_intervals(touches: DataFrame, credited: DataFrame, min_visitors: int = 30, draws: int = 4000) -> DataFrame:
    """Per market and label: transactions per session within 168 hours, with a 95 % interval.

    The interval comes from drawing the market's visitors anew, each with all sessions and
    transactions, since the sessions of one visitor are no independent trials. Visitors that bring
    equal numbers are interchangeable. So a draw only decides how many of each kind there are, and its
    cost does not depend on the number of visitors. Draws are seeded by the label: every run gives the
    same result. ``low`` and ``high`` are NULL with fewer than ``min_visitors`` or no transactions.
    """
    keys = ["site", "event_label"]
    clicked = touches.select(*keys, "visitor_id", "session_id").distinct().groupBy(*keys, "visitor_id").agg(F.count("*").alias("sessions"))
    earned = (
        credited.where("within_168h and transaction_id is not null")
        .select(*keys, "visitor_id", "transaction_id")
        .distinct()
        .groupBy(*keys, "visitor_id")
        .agg(F.count("*").alias("transactions"))
    )
    visitors = touches.select("site", "visitor_id").distinct().groupBy("site").agg(F.count("*").alias("all"))
    kinds = (
        clicked.join(earned, [*keys, "visitor_id"], "left")
        .groupBy(*keys, "sessions", F.coalesce("transactions", F.lit(0)).alias("transactions"))
        .agg(F.count("*").alias("visitors"))
        .join(visitors, "site")
    )

    def interval(group: pa.Table) -> pa.Table:
        group = group.sort_by([("sessions", "ascending"), ("transactions", "ascending")])
        site, label, everyone = (group[c][0].as_py() for c in (*keys, "all"))
        sessions, transactions, n = (group[c].to_numpy() for c in ("sessions", "transactions", "visitors"))
        totals = [int(n.sum()), int(n @ sessions), int(n @ transactions)]
        low = high = None
        if totals[0] >= min_visitors and totals[2]:
            rng = np.random.default_rng(zlib.crc32(f"{site}\n{label}".encode()))
            drawn = rng.multinomial(everyone, np.r_[n, everyone - totals[0]] / everyone, draws)[:, :-1]
            of = drawn @ sessions
            rates = (drawn @ transactions)[of > 0] / of[of > 0]
            low, high = np.quantile(rates, [0.025, 0.975], method="inverted_cdf").tolist()
        row = [site, label, *totals, totals[2] / totals[1], low, high]
        kinds = [pa.string()] * 2 + [pa.int64()] * 3 + [pa.float64()] * 3
        return pa.table([pa.array([v], kind) for v, kind in zip(row, kinds)], [c.split()[0] for c in _INTERVALS.split(", ")])

    return kinds.groupBy(*keys).applyInArrow(interval, _INTERVALS)


# Changes ------------------------------------------------------------------------

#: A steady link's largest excess, in these units, stays below this in about 99 of 100 cases.
SHIFT_STRENGTH = 1.63


def conversion_shifts(touches: DataFrame, credited: DataFrame, as_of: dt.date, lookback_days: int = 25) -> DataFrame:
    """Per market and label: the day after which transactions per session changed most.

    Only days whose clicks have had 24 hours count. Up to each day, the label's transactions are
    compared with its average rate; the day with the largest excess or shortfall ends the old rate.
    ``shifted`` tells whether it is larger than chance explains. Labels without transactions are absent.
    """
    keys = ["site", "event_label"]
    in_time = F.col("session_date").between(F.lit(as_of - dt.timedelta(days=lookback_days)), F.lit(as_of - dt.timedelta(days=3)))

    def daily(rows: DataFrame, value: str, name: str) -> DataFrame:
        distinct = rows.where(in_time).select(*keys, "session_date", value).distinct()
        return distinct.groupBy(*keys, "session_date").agg(F.count(value).alias(name))

    days = daily(touches, "session_id", "s").join(
        daily(credited.where("within_24h"), "transaction_id", "t"), [*keys, "session_date"], "left"
    )
    label = Window.partitionBy(*keys)  # a row per day
    so_far = label.orderBy("session_date").rowsBetween(Window.unboundedPreceding, 0)

    def total(name: str, window) -> Column:
        return F.coalesce(F.sum(name).over(window), F.lit(0))

    sums = days.select(
        *keys,
        "session_date",
        total("s", so_far).alias("s"),
        total("t", so_far).alias("t"),
        total("s", label).alias("all_s"),
        total("t", label).alias("all_t"),
    ).where("all_t > 0")
    # The excess times all sessions is a whole number, so that equal ones are recognised.
    excess = F.abs(F.col("t") * F.col("all_s") - F.col("all_t") * F.col("s"))
    order = F.struct(excess.alias("excess"), (-F.unix_date("session_date")).alias("earliest"))
    day = F.struct("session_date", "s", "t", "all_s", "all_t", excess.alias("excess"))
    best = sums.groupBy(*keys).agg(F.max_by(day, order).alias("day")).select(*keys, "day.*")
    found = F.col("excess") > 0
    strength = F.col("excess") / F.col("all_s") / F.sqrt("all_t")
    before = F.when(found, F.col("t") / F.col("s")).otherwise(F.col("all_t") / F.col("all_s"))
    return best.select(
        *keys,
        F.when(found, F.col("session_date")).alias("last_old_day"),
        before.alias("rate_before"),
        F.when(found, (F.col("all_t") - F.col("t")) / (F.col("all_s") - F.col("s"))).alias("rate_after"),
        strength.alias("strength"),
        (strength > SHIFT_STRENGTH).alias("shifted"),
    )
