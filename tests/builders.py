"""Small hand-built input tables for tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from clickcredit.schemas import input_schema
from clickcredit.sources.tables import InputTables, input_path

# 2024-01-10 09:00 in Buenos Aires (UTC-3) as epoch seconds.
VISIT_START = 1704888000
HOUR_MS = 3600 * 1000


def hit(time_ms, label, app=None, device=None, dims=None, action="CLICK_SUPERMERCADO", category="LANDINGS"):
    if dims is None:
        dims = [] if device is None else [(1, device)]
    return (
        time_ms,
        (category, action, label),
        None if app is None else (app,),
        [(i, v) for i, v in dims],
    )


def session(visitor, hits, date=dt.date(2024, 1, 10), site="MLA", unit="ML", visit_start=VISIT_START):
    return (date, site, unit, visitor, visit_start, hits)


def order(
    order_id,
    buyer=1,
    pack=None,
    item=11,
    deals=None,
    flag=True,
    qty=2,
    price=Decimal("10.00"),
    ratio=Decimal("0.5"),
    date=dt.date(2024, 1, 11),
    site="MLA",
    status="paid",
    supermarket=True,
    categories=(1, 10, 100),
):
    l1, l2, l3 = categories
    return (
        date,
        site,
        order_id,
        pack,
        status,
        flag,
        ratio,
        (item, qty, price, deals, supermarket),
        (buyer,),
        (l1, f"cat{l1}", l2, f"cat{l2}", l3, f"cat{l3}"),
    )


def pack(pack_id, purchase_id, created_at=dt.datetime(2024, 1, 11, 10, 0)):
    return (pack_id, purchase_id, created_at)


def tracked(
    visitor,
    transaction_id,
    item_id,
    track_time,
    quantity=2,
    session_id="s1",
    checkout="cart",
    revenue_micros=20000000,
    site="MLA",
    unit="ML",
    date=None,
):
    day = date or (track_time.date() if track_time is not None else dt.date(2024, 1, 11))
    return (day, site, unit, visitor, session_id, track_time, transaction_id, checkout, item_id, quantity, revenue_micros)


def tables(spark: SparkSession, order_facts=(), packs=(), tracked_purchases=(), web_sessions=()) -> InputTables:
    def df(name, rows) -> DataFrame:
        return spark.createDataFrame(list(rows), input_schema(name))

    return InputTables(
        order_facts=df("order_facts", order_facts),
        packs=df("packs", packs),
        tracked_purchases=df("tracked_purchases", tracked_purchases),
        web_sessions=df("web_sessions", web_sessions),
    )


def write_tables(inputs: InputTables, root: str) -> str:
    """Store the tables as ``<name>.parquet`` folders under ``root``; returns ``root``."""
    for name in ("order_facts", "packs", "tracked_purchases", "web_sessions"):
        getattr(inputs, name).write.mode("overwrite").parquet(input_path(root, name))
    return root


def golden_inputs(spark: SparkSession) -> InputTables:
    """The seven touches and five orders of the hand-computed golden report."""
    ios = "Shop iOS"
    sessions = [
        session("v1", [hit(0, "A_L1=1", app=ios), hit(HOUR_MS, "A_L2=10", app=ios), hit(2 * HOUR_MS, "A_L1=2", app=ios)]),
        session("v2", [hit(HOUR_MS, "A_L2=10", app=ios)]),
        session("v3", [hit(HOUR_MS, "A_DEAL=MLA500", device="mobile")]),
        session("v4", [hit(0, "A_L1=1", app=ios), hit(HOUR_MS, "A_L1=1")]),
    ]
    orders = [
        order(1, buyer=1, pack=71, item=11),
        order(2, buyer=1, pack=71, item=12, flag=False),
        order(3, buyer=2, item=11),
        order(4, buyer=3, item=13, deals=[500]),
        order(5, buyer=4, item=11, date=dt.date(2024, 1, 10)),
    ]
    t = dt.datetime
    tracking = [
        tracked("v1", "900", "MLA11", t(2024, 1, 11, 10, 59, 59)),
        tracked("v1", "900", "MLA12", t(2024, 1, 11, 10, 59, 59)),
        tracked("v2", "3", "MLA11", t(2024, 1, 11, 11, 0, 0)),
        tracked("v3", "4", "MLA13", t(2024, 1, 14, 10, 0, 0)),
        tracked("v4", "5", "MLA11", t(2024, 1, 10, 12, 0, 0)),
    ]
    return tables(spark, orders, [pack(71, 900)], tracking, sessions)


AS_OF = dt.date(2024, 1, 30)
