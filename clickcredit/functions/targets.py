"""The targets an order can be credited through: its three category levels and its deals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CATEGORY_LEVELS = ("L1", "L2", "L3")


def in_deals(deal_num: Column, deals: Column) -> Column:
    """Whether ``deal_num`` is an element of ``deals``; NULL elements and arrays give false."""
    return F.coalesce(
        F.exists(F.coalesce(deals, F.array().cast("array<bigint>")), lambda d: d == deal_num), F.lit(False)
    )


def order_targets(id_l1: Column, id_l2: Column, id_l3: Column, deals: Column) -> Column:
    """Distinct ``(target_type, target_num)`` structs an order matches, NULL ids left out.

    A NULL deals array counts as empty, so the category targets survive it.
    """
    target = "struct<target_type:string,target_num:bigint>"
    categories = F.array(
        *[
            F.struct(F.lit(level).alias("target_type"), ident.alias("target_num"))
            for level, ident in zip(CATEGORY_LEVELS, (id_l1, id_l2, id_l3))
        ]
    ).cast(f"array<{target}>")
    deal_targets = F.transform(
        F.coalesce(deals, F.array().cast("array<bigint>")),
        lambda d: F.struct(F.lit("DEAL").alias("target_type"), d.alias("target_num")),
    ).cast(f"array<{target}>")
    return F.array_distinct(
        F.filter(F.concat(categories, deal_targets), lambda t: t["target_num"].isNotNull())
    )
