"""Visits and bursts in the stream of single hits.

A visitor's hits are cut into time buckets as long as the gap or span in question. What lies
further apart than that is then in different buckets, and what lies closer in the same one or
the next, so a visitor with very many hits is spread over as many tasks as it has busy buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.times import EPOCH_NTZ
from clickcredit.operators.touches import explode_hits

VISITOR = ["site", "visitor_id"]


def click_bursts(touches: DataFrame, orders: DataFrame, max_clicks: int = 15, minutes: int = 10) -> DataFrame:
    """Visitors with more than ``max_clicks`` landing clicks in some span of ``minutes``, with their orders.

    A span starts at a click and includes both ends; spans overlap. ``burst_clicks`` counts the
    clicks inside any such span once.
    """
    width = minutes * 60_000_000
    micros = F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), F.col("touch_time"))
    moments = (
        touches.where("touch_time is not null")
        .groupBy(*VISITOR, "touch_time")
        .agg(F.count("*").alias("n"))
        .withColumn("at", micros)
        .withColumn("bucket", F.floor(F.col("at") / width))
    )

    def in_buckets(rows: DataFrame, *others) -> DataFrame:
        """Each row in its own bucket, and for comparison in ``others``."""
        return rows.withColumn("place", F.explode(F.array_compact(F.array("bucket", *others))))

    near = Window.partitionBy(*VISITOR, "place").orderBy("at")
    spans = (
        in_buckets(moments, F.col("bucket") - 1)
        .withColumn("span", F.sum("n").over(near.rangeBetween(0, width)))
        .where("place = bucket")
    )
    large = F.col("span") > max_clicks
    covered = (
        in_buckets(spans, F.when(large, F.col("bucket") + 1))
        .withColumn("covered", F.max(large).over(near.rangeBetween(-width, 0)))
        .where("place = bucket")
    )
    peak = F.max(F.struct("span", (-F.col("at")).alias("earliest"), "touch_time")).alias("peak")
    bursts = (
        covered.groupBy(*VISITOR)
        .agg(F.sum("n").alias("clicks"), peak, F.sum(F.when(F.col("covered"), F.col("n"))).alias("burst_clicks"))
        .where(F.col("peak.span") > max_clicks)
    )
    bought = orders.select(*VISITOR, "order_id").distinct().groupBy(*VISITOR).agg(F.count("order_id").alias("orders"))
    return bursts.join(bought, VISITOR, "left").select(
        *VISITOR,
        "clicks",
        F.col("peak.span").alias("peak_clicks"),
        F.col("peak.touch_time").alias("peak_time"),
        "burst_clicks",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
    )


def hit_moments(sessions: DataFrame, minutes: int) -> DataFrame:
    """Per visitor, given visit and time bucket: the first and the last hit, in milliseconds since 1970 UTC."""
    hits = explode_hits(sessions).select(*VISITOR, "visit_start", (F.col("visit_start") * 1000 + F.col("hit.time_ms")).alias("ms"))
    bucket = F.floor(F.col("ms") / (minutes * 60_000)).alias("bucket")
    return hits.where("ms is not null").groupBy(*VISITOR, "visit_start", bucket).agg(F.min("ms").alias("first"), F.max("ms").alias("last"))


def rebuilt_visits(moments: DataFrame, minutes: int = 30) -> DataFrame:
    """Visits that end where more than ``minutes`` pass without a hit, compared with the given ones.

    ``moments`` are ``hit_moments`` with the same ``minutes``; they are read twice. No two hits of a
    bucket are that far apart, so a visit can only begin with the first hit of a bucket.
    """
    buckets = moments.groupBy(*VISITOR, "bucket").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy(*VISITOR).orderBy("bucket")  # a row per bucket
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) > minutes * 60_000, F.lit(True))
    starts = buckets.withColumn("begin", F.when(begins, F.col("first"))).select(
        *VISITOR, "bucket", F.last("begin", ignorenulls=True).over(order).alias("start_ms")
    )
    parts = moments.join(starts, [*VISITOR, "bucket"]).groupBy(*VISITOR, "start_ms", "visit_start").agg(F.max("last").alias("last"))
    given = Window.partitionBy(*VISITOR, "visit_start")
    return (
        parts.withColumn("n", F.count("*").over(given))
        .groupBy(*VISITOR, "start_ms")
        .agg(
            F.max("last").alias("end_ms"),
            F.count("*").alias("given_visits"),
            F.count(F.when(F.col("n") > 1, 1)).alias("split_visits"),
        )
    )
