"""Scoped scans: window dates, markets, business unit and order validity.

Every filter here is a plain column predicate, so Catalyst pushes the date and
business-unit tests into the Parquet scan (and prunes date partitions when the
inputs are partitioned). The normalised market test on orders cannot be pushed
down; it runs right after the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.config import AttributionConfig
from clickcredit.functions.codes import normalize_code


def date_in_window(col: Column, cfg: AttributionConfig) -> Column:
    """True when ``col`` (a date) lies in the trailing window; NULL dates fail."""
    lo, hi = cfg.window
    return col.between(F.lit(lo), F.lit(hi))


def valid_order(order_facts: DataFrame, cfg: AttributionConfig) -> Column:
    """Supermarket item and a status other than the excluded one (exact; NULL fails)."""
    return (F.col("item.supermarket") == F.lit(True)) & (
        F.col("status") != F.lit(cfg.excluded_status)
    )


def flatten_orders(order_facts: DataFrame) -> list[Column]:
    """The order columns with item, buyer and category fields flattened."""
    return [
        F.col("order_date"),
        F.col("site"),
        F.col("order_id"),
        F.col("pack_id"),
        F.col("item.id").alias("item_id"),
        F.col("item.qty").alias("qty"),
        F.col("item.unit_price").alias("unit_price"),
        F.col("gmv_flag"),
        F.col("usd_ratio"),
        F.col("buyer.id").alias("buyer_id"),
        F.col("category.id_l1").alias("id_l1"),
        F.col("category.name_l1").alias("name_l1"),
        F.col("category.id_l2").alias("id_l2"),
        F.col("category.name_l2").alias("name_l2"),
        F.col("category.id_l3").alias("id_l3"),
        F.col("category.name_l3").alias("name_l3"),
        F.col("item.deals").alias("deals"),
    ]


def valid_orders(order_facts: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Valid supermarket orders of the markets, of any date, flattened to 17 columns.

    The market code is trimmed and upper-cased before the test and output that way.
    """
    return (
        order_facts.where(valid_order(order_facts, cfg))
        .withColumn("site", normalize_code(F.col("site")))
        .where(F.col("site").isin(cfg.market_codes))
        .select(flatten_orders(order_facts))
    )


def scan_orders(order_facts: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """The valid orders of the window."""
    return valid_orders(order_facts.where(date_in_window(F.col("order_date"), cfg)), cfg)


def scan_packs(packs: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Distinct (pack_id, purchase_id) pairs of packs created inside the window."""
    return (
        packs.where(date_in_window(F.to_date(F.col("created_at")), cfg))
        .select("pack_id", "purchase_id")
        .distinct()
    )


def analytics_scope(df: DataFrame, cfg: AttributionConfig) -> Column:
    """Window date, exact business unit and exact (raw, case-sensitive) market."""
    return (
        date_in_window(F.col("date"), cfg)
        & (F.col("business_unit") == F.lit(cfg.business_unit))
        & F.col("site").isin(cfg.market_codes)
    )


def scan_tracked_purchases(tracked: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Tracked purchase lines in scope, item code normalised, distinct over ten columns."""
    return (
        tracked.where(analytics_scope(tracked, cfg))
        .select(
            "date",
            "site",
            "visitor_id",
            "session_id",
            "track_time",
            "transaction_id",
            "checkout_type",
            "quantity",
            "revenue_micros",
            normalize_code(F.col("item_id")).alias("item_id"),
        )
        .distinct()
    )


def scan_sessions(web_sessions: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Sessions in scope with their hits still nested; repeats and empty hits stay."""
    return web_sessions.where(analytics_scope(web_sessions, cfg)).select(
        "date", "site", "visitor_id", "visit_start", "hits"
    )
