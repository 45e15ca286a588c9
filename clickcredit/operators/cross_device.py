"""Credit across devices: clicks that a buyer made under another visitor id than the purchase.

A visitor id that bought for exactly one buyer belongs to that buyer, so its clicks are the buyer's
by a plain join. Per order, the buyer's latest matching click comes from an as-of lookup that
also knows the latest one under another id, since an order's own ids don't count. Clicks are never
paired with orders, also not those of a buyer with very many of both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.config import AttributionConfig
from clickcredit.functions.targets import order_targets
from clickcredit.operators.asof import asof_last_two, asof_latest
from clickcredit.operators.credit import TARGET_KEYS, creditable_touches

BUYER_KEYS = ["site", "buyer_id", "target_type", "target_num"]


def buyer_visitors(orders: DataFrame) -> DataFrame:
    """``site``, ``buyer_id`` and ``visitor_id`` of the visitor ids that bought for one buyer only, in any market."""
    known = orders.where("buyer_id is not null")
    single = known.groupBy("visitor_id").agg(F.min("buyer_id").alias("low"), F.max("buyer_id").alias("high")).where("low = high")
    return known.select("site", "buyer_id", "visitor_id").distinct().join(single.select("visitor_id"), "visitor_id", "left_semi")


def cross_device_credit(touches: DataFrame, orders: DataFrame, credited: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Per order that no touch got credit for: the latest matching click of its buyer under another visitor id.

    One row per order and label of such a click, ties included. Orders without a buyer, a tracking
    time or such a click are absent.
    """
    visitors = buyer_visitors(orders)
    lost = orders.where("buyer_id is not null and track_time is not null").join(
        credited.select("order_id").distinct(), "order_id", "left_anti"
    )
    own = lost.groupBy("order_id").agg(F.collect_set("visitor_id").alias("own"))
    targets = order_targets(F.col("id_l1"), F.col("id_l2"), F.col("id_l3"), F.col("deals"))
    probes = lost.select("order_id", "site", "buyer_id", "track_time", F.explode(targets).alias("t")).select(
        "order_id", "site", "buyer_id", "track_time", "t.*"
    )
    probes = probes.distinct().join(own, "order_id")
    clicks = (
        creditable_touches(touches)
        .join(visitors, ["site", "visitor_id"])
        .join(probes.select(*BUYER_KEYS).distinct(), BUYER_KEYS, "left_semi")
        .select(*BUYER_KEYS, "visitor_id", "touch_time", "event_label")
        .distinct()
    )
    found = asof_last_two(clicks, probes, BUYER_KEYS, "touch_time", "track_time", "visitor_id", cfg.asof_bucket_hours)

    def unless_own(event: str):
        return F.when(~F.array_contains("own", F.col(f"{event}.who")), F.col(f"{event}.at"))

    found = found.withColumn("touch_time", F.coalesce(unless_own("latest"), unless_own("other")))
    # Orders tracked under several ids at the same moment can have both events under their own.
    # They are few; each of the buyer's further ids is looked up by itself.
    further = (
        found.where("touch_time is null and other is not null")
        .select("order_id", *BUYER_KEYS, "track_time", "own")
        .join(visitors, ["site", "buyer_id"])
        .where(~F.array_contains("own", F.col("visitor_id")))
    )
    further = asof_latest(clicks, further, TARGET_KEYS, "touch_time", "track_time", "touch_time", cfg.asof_bucket_hours)
    kept = ["order_id", *BUYER_KEYS, "track_time", "own", "touch_time"]
    candidates = found.select(*kept).unionByName(further.select(*kept)).where("touch_time is not null")
    latest = candidates.groupBy("order_id").agg(F.max("touch_time").alias("touch_time"))
    return (
        candidates.join(latest, ["order_id", "touch_time"])
        .join(clicks, [*BUYER_KEYS, "touch_time"])
        .where(~F.array_contains("own", F.col("visitor_id")))
        .select("order_id", "event_label", "site", "buyer_id", "touch_time", "track_time")
        .distinct()
    )
