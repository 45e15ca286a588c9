"""Exact decimal money: tracked revenue and order merchandise value in dollars."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def revenue_from_micros(micros: Column) -> Column:
    """Millionths of the local currency to currency units, rounded half away from zero."""
    return F.round(micros.cast("decimal(19,0)") / F.lit(1000000), 2).cast(MONEY)


def order_gmv(gmv_flag: Column, qty: Column, unit_price: Column, usd_ratio: Column) -> Column:
    """Quantity x unit price x dollar ratio when the flag is true, else 0; rounded to cents.

    Exact for any 64-bit quantity; any NULL factor gives NULL. One product of all three
    would need more digits than a decimal has. So whole cents and the rest of the dollar price
    are multiplied apart, and only the small second part is rounded.
    """
    price = unit_price.cast("decimal(14,2)") * usd_ratio.cast("decimal(13,9)")
    # Cut toward zero (a cast would round), so that both parts have the price's sign.
    cents = F.when(price < 0, -F.floor(-price * F.lit(100))).otherwise(F.floor(price * F.lit(100)))
    whole = (cents.cast("decimal(19,0)") * F.lit(Decimal("0.01"))).cast("decimal(19,2)")
    rest = (price - whole).cast("decimal(12,11)")
    count = qty.cast("decimal(19,0)")
    value = (whole * count).cast(MONEY) + F.round(rest * count, 2).cast(MONEY)
    return F.when(gmv_flag == F.lit(True), value).otherwise(F.lit(0)).cast(MONEY)
