"""Exact money and integers at their limits, and how two reports compare; expected values are computed by hand."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from clickcredit.config import AttributionConfig
from clickcredit.functions.labels import safe_int
from clickcredit.functions.money import order_gmv
from clickcredit.operators.report import attribution_report, restatement_diff
from clickcredit.plans.jobs import consistency_checks
from clickcredit.plans.pipeline import AttributionPlan
from tests.builders import AS_OF, golden_inputs, hit, session, tables


def test_order_value_is_exact_for_any_quantity(spark):
    cases = [
        (qty, Decimal(price), Decimal(ratio))
        for qty in (0, 1, 2, -3, 10**9, 2**63 - 1, -(2**63))
        for price, ratio in (("10.00", "0.5"), ("0.01", "0.5"), ("-0.01", "0.5"), ("99.99", "0.123456789"), ("0.00", "1"), ("1234567.89", "0.000000001"))
    ]
    rows = spark.createDataFrame([(i, True, *c) for i, c in enumerate(cases)], "i int, flag boolean, qty long, price decimal(14,2), ratio decimal(13,9)")
    found = dict(rows.select("i", order_gmv(F.col("flag"), F.col("qty"), F.col("price"), F.col("ratio"))).collect())
    with localcontext() as context:
        context.prec = 60
        for i, (qty, price, ratio) in enumerate(cases):
            assert found[i] == (qty * price * ratio).quantize(Decimal("0.01"), ROUND_HALF_UP), cases[i]


def test_order_value_without_a_flag_or_a_factor(spark):
    rows = [(False, 2, None), (None, 2, Decimal(1)), (True, None, Decimal(1)), (True, 2, None)]
    df = spark.createDataFrame(rows, "flag boolean, qty long, price decimal(14,2)")
    value = order_gmv(F.col("flag"), F.col("qty"), F.col("price"), F.lit(Decimal(1)).cast("decimal(13,9)"))
    assert [r[0] for r in df.select(value).collect()] == [0, 0, None, None]


def test_only_plain_integers_convert(spark):
    good = {"7": 7, "007": 7, "+5": 5, "-5": -5, str(2**63 - 1): 2**63 - 1}
    bad = ["", "abc", "12.5", "1e3", "1_000", "0x1F", str(2**63), "5\n", "\t7", "5\x00", "٣", "--1", "+", "5&p=2"]
    df = spark.createDataFrame([(t,) for t in [*good, *bad]], "t string")
    assert {r[0]: r[1] for r in df.select("t", safe_int(F.col("t"))).collect()} == good | dict.fromkeys(bad)


def test_two_reports_are_compared_by_group(spark):
    p = AttributionPlan.build(golden_inputs(spark), AttributionConfig(as_of=AS_OF), materialize=False)
    rows = p.report.collect()
    changed = rows[0].asDict() | {"total_sessions": rows[0].total_sessions + 2, "gmv_24h": None}
    new = rows[1].asDict() | {"event_label": "new"}
    after = spark.createDataFrame([tuple(changed.values()), tuple(new.values()), *map(tuple, rows[2:])], p.report.schema)
    out = {(r.event_label, r.platform, r.event_date): r for r in restatement_diff(p.report, after).collect()}
    assert len(out) == len(rows) + 1
    key = lambda r: (r["event_label"], r["platform"], r["event_date"])
    first, gone, added = out[key(rows[0])], out[key(rows[1])], out[key(new)]
    assert (first.status, first.total_sessions_change, first.gmv_24h_change) == ("changed", 2, None)
    assert (gone.status, gone.total_sessions_after, gone.total_sessions_change) == ("removed", None, -rows[1].total_sessions)
    assert (added.status, added.items_168h_before, added.items_168h_change) == ("added", None, rows[1].items_168h)
    assert {out[key(r)].status for r in rows[2:]} == {"unchanged"}


def test_broken_reports_are_counted(spark):
    p = AttributionPlan.build(golden_inputs(spark), AttributionConfig(as_of=AS_OF), materialize=False)
    good = p.report.collect()
    broken = [
        good[0].asDict() | {"transactions_24h": 9, "transactions_48h": 3},
        good[1].asDict() | {"total_sessions": 0},
        good[2].asDict() | {"event_date": AS_OF},
        good[3].asDict() | {"event_date": None},
    ]
    table = spark.createDataFrame([tuple(r.values()) for r in broken], p.report.schema)
    found = {r.rule: r.violations for r in consistency_checks(table, p.cfg).collect()}
    assert found == {"counts_nested": 1, "sessions_positive": 1, "window_dates": 2}


def test_a_row_from_the_future_does_not_move_the_window(spark):
    days = [dt.date(2024, 1, 10), dt.date(2024, 1, 11), dt.date(2099, 1, 1)]
    inputs = tables(spark, web_sessions=[session("v1", [hit(0, "A_L1=1")], date=day) for day in days])
    assert AttributionPlan.build(inputs).cfg.as_of == dt.date(2024, 1, 12)


def test_report_needs_few_shuffles(spark):
    p = AttributionPlan.build(golden_inputs(spark), AttributionConfig(as_of=AS_OF))
    plan = attribution_report(p.credit_touches, p.credited)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 6
