"""Orders to reconciled orders: transaction keys, tracking match, latest tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.codes import item_key, transaction_key
from clickcredit.functions.money import revenue_from_micros

RECONCILED_COLUMNS = [
    "track_date",
    "visitor_id",
    "tracking_session_id",
    "track_time",
    "transaction_id",
    "checkout_type",
    "revenue",
    "gmv_flag",
    "unit_price",
    "qty",
    "usd_ratio",
    "order_date",
    "buyer_id",
    "order_id",
    "item_key",
    "pack_id",
    "site",
    "id_l1",
    "name_l1",
    "id_l2",
    "name_l2",
    "id_l3",
    "name_l3",
    "deals",
]


def semi_join_packs(packs: DataFrame, orders: DataFrame) -> DataFrame:
    """Pack-purchase pairs whose pack is used by at least one of ``orders``.

    The order side is reduced to its distinct non-NULL pack ids first, so the
    many single-line orders without a pack never reach the shuffle.
    """
    used = orders.where(F.col("pack_id").isNotNull()).select("pack_id").distinct()
    return packs.join(used, "pack_id", "left_semi")


def resolve_transactions(orders: DataFrame, packs: DataFrame) -> DataFrame:
    """Each order left-joined to its pack's purchases, with ``transaction_id`` and ``item_key``.

    Orders without a pack id cannot match; they bypass the join instead of piling
    up as one NULL key in a single shuffle partition.
    """
    pairs = packs.select("pack_id", "purchase_id")
    with_pack = orders.where(F.col("pack_id").isNotNull()).join(pairs, "pack_id", "left")
    without_pack = orders.where(F.col("pack_id").isNull()).withColumn(
        "purchase_id", F.lit(None).cast("bigint")
    )
    joined = with_pack.unionByName(without_pack)
    return joined.withColumn("transaction_id", transaction_key(F.col("purchase_id"), F.col("order_id"))).withColumn(
        "item_key", item_key(F.col("site"), F.col("item_id"))
    )


def reconcile_purchases(transactions: DataFrame, tracked: DataFrame) -> DataFrame:
    """Inner join of orders with tracking lines on market, transaction, item and quantity.

    Tracking columns come along renamed: ``date`` as ``track_date`` and
    ``session_id`` as ``tracking_session_id``.
    """
    t = tracked.select(
        F.col("site").alias("t_site"),
        F.col("transaction_id").alias("t_transaction_id"),
        F.col("item_id").alias("t_item_id"),
        F.col("quantity").alias("t_quantity"),
        F.col("date").alias("track_date"),
        "visitor_id",
        F.col("session_id").alias("tracking_session_id"),
        "track_time",
        "checkout_type",
        "revenue_micros",
    )
    cond = (
        (F.col("site") == F.col("t_site"))
        & (F.col("transaction_id") == F.col("t_transaction_id"))
        & (F.col("item_key") == F.col("t_item_id"))
        & (F.col("qty") == F.col("t_quantity"))
    )
    return transactions.join(t, cond, "inner").drop("t_site", "t_transaction_id", "t_item_id", "t_quantity")


def latest_tracking(reconciled: DataFrame) -> DataFrame:
    """Per order, the rows with the latest ``track_time``, ties kept, NULL times ranked last.

    ``rank() == 1`` lets Spark insert a group limit before the shuffle, so only
    each task's local leaders per order travel.
    """
    w = Window.partitionBy("order_id").orderBy(F.col("track_time").desc_nulls_last())
    return reconciled.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def reconciled_orders(latest: DataFrame) -> DataFrame:
    """The report's order rows: rounded revenue, distinct over the kept columns."""
    return latest.withColumn("revenue", revenue_from_micros(F.col("revenue_micros"))).select(RECONCILED_COLUMNS).distinct()
