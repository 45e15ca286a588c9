"""Declared schemas of the four inputs and of the published report.

Inputs are always read with these schemas, never inferred, so that a drifting
file fails loudly and nested columns are pruned to what the job reads.
"""

from __future__ import annotations

from pyspark.sql import types as T

ORDER_FACTS_DDL = (
    "order_date DATE, site STRING, order_id BIGINT, pack_id BIGINT, status STRING, "
    "gmv_flag BOOLEAN, usd_ratio DECIMAL(13,9), "
    "item STRUCT<id: BIGINT, qty: BIGINT, unit_price: DECIMAL(14,2), "
    "deals: ARRAY<BIGINT>, supermarket: BOOLEAN>, "
    "buyer STRUCT<id: BIGINT>, "
    "category STRUCT<id_l1: BIGINT, name_l1: STRING, id_l2: BIGINT, name_l2: STRING, "
    "id_l3: BIGINT, name_l3: STRING>"
)

PACKS_DDL = "pack_id BIGINT, purchase_id BIGINT, created_at TIMESTAMP_NTZ"

TRACKED_PURCHASES_DDL = (
    "date DATE, site STRING, business_unit STRING, visitor_id STRING, session_id STRING, "
    "track_time TIMESTAMP_NTZ, transaction_id STRING, checkout_type STRING, "
    "item_id STRING, quantity BIGINT, revenue_micros BIGINT"
)

HIT_DDL = (
    "STRUCT<time_ms: BIGINT, "
    "event: STRUCT<category: STRING, action: STRING, label: STRING>, "
    "app: STRUCT<name: STRING>, "
    "custom_dimensions: ARRAY<STRUCT<index: BIGINT, value: STRING>>>"
)

WEB_SESSIONS_DDL = (
    "date DATE, site STRING, business_unit STRING, visitor_id STRING, visit_start BIGINT, "
    f"hits ARRAY<{HIT_DDL}>"
)

INPUT_DDL: dict[str, str] = {
    "order_facts": ORDER_FACTS_DDL,
    "packs": PACKS_DDL,
    "tracked_purchases": TRACKED_PURCHASES_DDL,
    "web_sessions": WEB_SESSIONS_DDL,
}

REPORT_KEYS = ["event_label", "platform", "site", "event_date"]


def report_columns(horizons: tuple[int, ...] = (24, 48, 72, 168)) -> list[str]:
    cols = list(REPORT_KEYS) + ["total_sessions"]
    for h in horizons:
        cols += [f"transactions_{h}h", f"buyers_{h}h", f"items_{h}h", f"gmv_{h}h"]
    return cols


def input_schema(name: str) -> T.StructType:
    return T.StructType.fromDDL(INPUT_DDL[name])
