"""Diagnostics around the attribution: what was dropped, lost, tied, skewed or unconvertible.

Each is a small aggregate over the pipeline's relations; none forms pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.config import AttributionConfig
from clickcredit.functions.devices import dimension_entries
from clickcredit.functions.labels import safe_int
from clickcredit.functions.money import MONEY, order_gmv
from clickcredit.functions.times import elapsed_hours
from clickcredit.operators.credit import CATEGORY_LEVELS
from clickcredit.operators.touches import explode_hits, is_landing_hit


def unattributed_orders(orders: DataFrame, credited_rows: DataFrame, winners: DataFrame) -> DataFrame:
    """Tracked orders credited to no touch: ``no_match`` without any winner, else ``lost_on_join``.

    An order has a matching earlier touch exactly when it has a winner, so the
    winners stand in for the full set of matching pairs.
    """
    credited = credited_rows.select("order_id").distinct()
    won = winners.select("order_id").distinct().withColumn("_won", F.lit(True))
    lost = orders.select("order_id", "site", "order_date").distinct().join(credited, "order_id", "left_anti")
    return lost.join(won, "order_id", "left").select(
        "order_id",
        "site",
        "order_date",
        F.when(F.col("_won"), F.lit("lost_on_join")).otherwise(F.lit("no_match")).alias("reason"),
    )


def reconciliation_misses(transactions: DataFrame, reconciled: DataFrame, tracked: DataFrame) -> DataFrame:
    """Valid orders reaching no tracking line: ``quantity_mismatch`` or ``untracked``."""
    missing = transactions.join(reconciled.select("order_id").distinct(), "order_id", "left_anti")
    t = tracked.select(
        F.col("site").alias("t_site"),
        F.col("transaction_id").alias("t_transaction_id"),
        F.col("item_id").alias("t_item_id"),
        F.col("quantity").alias("t_quantity"),
    ).distinct()
    cond = (
        (F.col("site") == F.col("t_site"))
        & (F.col("transaction_id") == F.col("t_transaction_id"))
        & (F.col("item_key") == F.col("t_item_id"))
        & (F.col("qty") != F.col("t_quantity"))
    )
    mismatched = missing.join(t, cond, "left_semi").select("order_id").distinct().withColumn("_mismatch", F.lit(True))
    return (
        missing.select("order_id", "site", "order_date")
        .distinct()
        .join(mismatched, "order_id", "left")
        .select(
            "order_id",
            "site",
            "order_date",
            F.when(F.col("_mismatch"), F.lit("quantity_mismatch")).otherwise(F.lit("untracked")).alias("reason"),
        )
    )


def tied_tracking_rows(latest: DataFrame) -> DataFrame:
    """Orders whose latest tracking time is shared by two or more distinct tracking rows."""
    rows = latest.distinct()
    return (
        rows.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("tied_rows"),
            F.count_distinct("checkout_type").alias("checkout_types"),
        )
        .where(F.col("tied_rows") >= 2)
        .select("order_id", F.col("tied_rows").cast("bigint"), F.col("checkout_types").cast("bigint"))
    )


def pack_purchase_fanout(used_packs: DataFrame, orders: DataFrame) -> DataFrame:
    """Packs linked to several cart purchases, with how many orders they fan out."""
    fanned = (
        used_packs.groupBy("pack_id")
        .agg(F.count_distinct("purchase_id").alias("purchases"))
        .where(F.col("purchases") >= 2)
    )
    per_pack = orders.where(F.col("pack_id").isNotNull()).groupBy("pack_id").agg(F.count(F.lit(1)).alias("orders"))
    return fanned.join(per_pack, "pack_id", "left").select(
        "pack_id", F.col("purchases").cast("bigint"), F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders")
    )


def ambiguous_device_hits(sessions: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Landing hits that reach the device test and carry the device dimension twice or more."""
    hits = explode_hits(sessions.select("visitor_id", "visit_start", "hits"))
    hit = F.col("hit")
    reaches_device_test = ~F.coalesce(hit["app"]["name"].isin(list(cfg.app_platforms)), F.lit(False))
    count = F.size(dimension_entries(hit["custom_dimensions"], cfg.device_dimension))
    return (
        hits.where(is_landing_hit(hit, cfg) & reaches_device_test & (count >= 2))
        .groupBy("visitor_id", "visit_start", hit["time_ms"].alias("time_ms"), hit["event"]["label"].alias("event_label"))
        .agg(F.max(count).cast("bigint").alias("index1_count"))
    )


def unconvertible_labels(touches: DataFrame) -> DataFrame:
    """Labels that pass the click filter but can never earn credit, with their sessions."""
    bad = ~F.coalesce(F.col("target_type").isin(*CATEGORY_LEVELS, "DEAL"), F.lit(False)) | safe_int(
        F.col("target_id")
    ).isNull()
    return (
        touches.where(bad)
        .groupBy("event_label")
        .agg(
            F.first("target_type").alias("target_type"),
            F.first("target_id").alias("target_id"),
            F.count_distinct("session_id").cast("bigint").alias("sessions"),
        )
    )


def daily_order_gmv(orders: DataFrame) -> DataFrame:
    """Tracked orders and their dollar value per market and order date, each order once."""
    per_order = orders.select(
        "order_id",
        "site",
        "order_date",
        order_gmv(F.col("gmv_flag"), F.col("qty"), F.col("unit_price"), F.col("usd_ratio")).alias("gmv"),
    ).distinct()
    return per_order.groupBy("site", "order_date").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"), F.sum("gmv").cast(MONEY).alias("gmv")
    )


def attribution_coverage(orders: DataFrame, credited_rows: DataFrame) -> DataFrame:
    """Share of tracked orders credited to a touch, overall and within 168 hours."""
    credited = (
        credited_rows.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(F.coalesce(F.col("within_168h"), F.lit(False))).alias("_in168"))
        .withColumn("_credited", F.lit(True))
    )
    per_order = orders.select("order_id", "site", "order_date").distinct().join(credited, "order_id", "left")
    return per_order.groupBy("site", "order_date").agg(
        F.count_distinct("order_id").cast("bigint").alias("tracked_orders"),
        F.count_distinct(F.when(F.col("_credited"), F.col("order_id"))).cast("bigint").alias("credited_orders"),
        F.count_distinct(F.when(F.col("_in168"), F.col("order_id"))).cast("bigint").alias("credited_168h"),
    )


def heavy_visitors(touches: DataFrame, top: int = 20) -> DataFrame:
    """Per market, the visitors with the most touches (ties by visitor id).

    ``row_number() <= top`` lets Spark keep only each task's local leaders before
    the shuffle, so no task ever holds a whole market.
    """
    counts = touches.groupBy("site", "visitor_id").agg(F.count(F.lit(1)).alias("touches"))
    w = Window.partitionBy("site").orderBy(F.col("touches").desc(), F.col("visitor_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("site", F.col("rank").cast("bigint"), "visitor_id", F.col("touches").cast("bigint"))
    )


def order_elapsed_hours(winners: DataFrame, orders: DataFrame) -> DataFrame:
    """Each credited order's smallest whole hours from winning touch to purchase, with its market."""
    hours = (
        winners.select("order_id", elapsed_hours(F.col("touch_time"), F.col("track_time")).alias("elapsed_hours"))
        .groupBy("order_id")
        .agg(F.min("elapsed_hours").alias("elapsed_hours"))
    )
    sites = orders.select("order_id", "site").distinct()
    return hours.join(sites, "order_id", "inner")


def touch_to_order_hours(winners: DataFrame, orders: DataFrame) -> DataFrame:
    """Distribution of each credited order's smallest elapsed hours, per market."""
    return (
        order_elapsed_hours(winners, orders)
        .groupBy("site", "elapsed_hours")
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    )


def touch_to_order_hour_quantiles(winners: DataFrame, orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of elapsed hours per market (mergeable sketches)."""
    q = F.percentile_approx("elapsed_hours", [0.5, 0.9, 0.99], accuracy)
    return (
        order_elapsed_hours(winners, orders)
        .groupBy("site")
        .agg(q.alias("q"))
        .select(
            "site",
            F.col("q")[0].cast("bigint").alias("q50"),
            F.col("q")[1].cast("bigint").alias("q90"),
            F.col("q")[2].cast("bigint").alias("q99"),
        )
    )


def approx_top_labels(touches: DataFrame, top: int = 10, rsd: float = 0.01) -> DataFrame:
    """Per market, the labels clicked in the most sessions, by HyperLogLog++ estimates."""
    est = touches.groupBy("site", "event_label").agg(
        F.approx_count_distinct("session_id", rsd).alias("sessions")
    )
    w = Window.partitionBy("site").orderBy(F.col("sessions").desc(), F.col("event_label").asc())
    return (
        est.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("site", F.col("rank").cast("bigint"), "event_label", F.col("sessions").cast("bigint"))
    )


def _first_failing(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose test is not true (a NULL test fails)."""
    expr = None
    for name, passes in rules:
        fails = ~F.coalesce(passes, F.lit(False))
        expr = F.when(fails, F.lit(name)) if expr is None else expr.when(fails, F.lit(name))
    return expr


def drop_counts(table: str, df: DataFrame, rules: list[tuple[str, Column]], dedupe_on: list[str] | None) -> DataFrame:
    """Rows dropped per first failing rule, plus extra copies among the kept rows."""
    reasons = df.select(_first_failing(rules).alias("reason"), *([F.struct(*dedupe_on).alias("_k")] if dedupe_on else []))
    dropped = reasons.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    out = dropped
    if dedupe_on:
        kept = reasons.where(F.col("reason").isNull())
        dup = kept.agg((F.count(F.lit(1)) - F.count_distinct("_k")).alias("rows")).select(
            F.lit("duplicate").alias("reason"), "rows"
        )
        out = dropped.unionByName(dup)
    return out.where(F.col("rows") > 0).select(F.lit(table).alias("table_name"), "reason", F.col("rows").cast("bigint"))
