"""What has the same holders: labels clicked by the same visitors, categories in the same purchases.

Pairs are not formed by joining holders with themselves. Each holder's items become one sorted
list of small numbers, equal lists are counted together, and only then do lists give their
pairs. A list is cut into parts by a pair's first item, so that a holder of thousands of items
keeps several tasks busy. A list is never longer than the number of items in its market.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.session import materialize

PART_ITEMS = 64


def shared_holders(held: DataFrame, least: int = 1) -> DataFrame:
    """Per ``site`` and pair of different items, how many holders have each and both.

    ``held`` has the columns ``site``, ``holder`` and ``item``; repeated rows count once, and rows
    without an item not at all. The result has ``item_a`` (the smaller one), ``item_b``,
    ``holders_a``, ``holders_b`` and ``shared``, and only pairs with ``shared >= least``.
    """
    held = held.where(F.col("item").isNotNull()).select("site", "holder", "item").distinct()
    # An item with too few holders is in no pair of the result.
    items = materialize(
        held.groupBy("site", "item")
        .agg(F.count("*").alias("holders"))
        .where(F.col("holders") >= least)
        .withColumn("n", F.row_number().over(Window.partitionBy("site").orderBy("item")))
    )
    lists = (
        held.join(items.select("site", "item", "n"), ["site", "item"])
        .groupBy("site", "holder")
        .agg(F.sort_array(F.collect_set("n")).alias("own"))
        .where(F.size("own") > 1)
    )
    last_part = ((F.size("own") - 2) / PART_ITEMS).cast("int")
    parts = (
        lists.select("site", "own", F.explode(F.sequence(F.lit(0), last_part)).alias("part"))
        .groupBy("site", "own", "part")
        .agg(F.count("*").alias("alike"))
    )
    begin = F.col("part") * PART_ITEMS + 1
    pairs = (
        parts.select("*", F.posexplode(F.slice("own", begin, F.lit(PART_ITEMS))).alias("at", "a"))
        .select("site", "alike", "a", F.explode(F.slice("own", begin + F.col("at") + 1, F.size("own"))).alias("b"))
        .groupBy("site", "a", "b")
        .agg(F.sum("alike").alias("shared"))
        .where(F.col("shared") >= least)
    )
    for side in ("a", "b"):
        named = items.select(
            "site", F.col("n").alias(side), F.col("item").alias(f"item_{side}"), F.col("holders").alias(f"holders_{side}")
        )
        pairs = pairs.join(named, ["site", side])
    return pairs.select("site", "item_a", "item_b", "holders_a", "holders_b", "shared")


def daily_audiences(touches: DataFrame) -> DataFrame:
    """Who clicked each label on each day: distinct ``site``, ``event_label``, ``visitor_id`` and ``event_date``."""
    return (
        touches.where(F.col("visitor_id").isNotNull())
        .select("site", "event_label", "visitor_id", F.col("session_date").alias("event_date"))
        .distinct()
    )


def audience_overlap(audiences: DataFrame, from_date: dt.date, to_date: dt.date, min_shared: int = 3) -> DataFrame:
    """Pairs of labels that reached at least ``min_shared`` of the same visitors in a range of days.

    Both dates count. A visitor counts once, on however many days it clicked a label.
    """
    held = audiences.where(F.col("event_date").between(F.lit(from_date), F.lit(to_date))).select(
        "site", F.col("visitor_id").alias("holder"), F.col("event_label").alias("item")
    )
    return shared_holders(held, min_shared).select(
        "site",
        F.col("item_a").alias("label_a"),
        F.col("item_b").alias("label_b"),
        F.col("holders_a").alias("visitors_a"),
        F.col("holders_b").alias("visitors_b"),
        F.col("shared").alias("shared_visitors"),
    )


def bought_together(transactions: DataFrame) -> DataFrame:
    """Pairs of level-3 categories found in the same purchase, and how far chance explains it.

    ``lift`` is the number of purchases with both, over the number to expect if the categories
    were bought independently in a market's purchases. Above 1 they go together.
    """
    held = transactions.select("site", F.col("transaction_id").alias("holder"), F.col("id_l3").alias("item"))
    purchases = held.select("site", "holder").distinct().groupBy("site").agg(F.count("*").alias("purchases"))
    expected = F.col("holders_a").cast("double") * F.col("holders_b")
    return (
        shared_holders(held)
        .join(purchases, "site")
        .select(
            "site",
            F.col("item_a").alias("category_a"),
            F.col("item_b").alias("category_b"),
            F.col("holders_a").alias("purchases_a"),
            F.col("holders_b").alias("purchases_b"),
            F.col("shared").alias("purchases_both"),
            (F.col("shared").cast("double") * F.col("purchases") / expected).alias("lift"),
        )
    )
