"""Market, item, transaction and session keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickcredit.config import CODE_WHITESPACE


def normalize_code(col: Column) -> Column:
    """Upper-case, then strip outer white space (space, tab, LF, CR, VT, FF)."""
    return F.btrim(F.upper(col), F.lit(CODE_WHITESPACE))


def transaction_key(purchase_id: Column, order_id: Column) -> Column:
    """The cart purchase id when there is one, else the order id, as decimal text."""
    return F.coalesce(purchase_id, order_id).cast("string")


def item_key(site: Column, item_id: Column) -> Column:
    """Market code followed by the item number; NULL if either is NULL."""
    return F.concat(site, item_id.cast("string"))


def session_key(visitor_id: Column, visit_start: Column) -> Column:
    """Visitor id followed by the visit start in decimal, with no separator."""
    return F.concat(visitor_id, visit_start.cast("string"))
