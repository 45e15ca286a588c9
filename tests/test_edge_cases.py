"""One case per tricky rule of the job (labels, scopes, ties, horizons, NULLs)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clickcredit.config import AttributionConfig
from clickcredit.functions.labels import label_target_id, label_target_type, safe_int
from clickcredit.functions.money import order_gmv, revenue_from_micros
from clickcredit.plans.pipeline import AttributionPlan
from tests.builders import AS_OF, HOUR_MS, VISIT_START, hit, order, pack, session, tables, tracked

CFG = AttributionConfig(as_of=AS_OF)
T = dt.datetime


def plan_of(spark, **kw):
    return AttributionPlan.build(tables(spark, **kw), CFG)


@pytest.mark.parametrize(
    "label, passes, kind, ident, num",
    [
        ("A_L1=5", True, "L1", "5", 5),
        ("A_L3=007", True, "L3", "007", 7),
        ("A_DEAL=MLA77", True, "DEAL", "77", 77),
        ("A_DEAL_L2=9", True, "L2", "9", 9),
        ("A_DEAL=77", True, "DEAL", "", None),
        ("A_DEAL", True, None, None, None),
        ("A_DEALS=MLA77", True, "LS", "MLA77", None),
        ("x=y_L1=5", True, "Lx", "y_L1=5", None),
        ("A_L1=5&p=2", True, "L1", "5&p=2", None),
        ("AXL1=5", False, None, None, None),
        ("A_L4=5", False, None, None, None),
        ("a_l1=5", False, None, None, None),
    ],
)
def test_label_parsing(spark, label, passes, kind, ident, num):
    p = plan_of(spark, web_sessions=[session("v1", [hit(0, label, app="Shop iOS")])])
    rows = p.touches.collect()
    assert bool(rows) == passes
    if passes:
        (r,) = rows
        assert (r.target_type, r.target_id) == (kind, ident)
        got = spark.range(1).select(safe_int(F.lit(ident)).alias("n")).first().n if ident is not None else None
        assert got == num


def test_safe_int_rejects_non_integers(spark):
    values = ["", "abc", "5&p=2", "12.5", "1e3", "1_000", "0x1F", "MLA77", "99999999999999999999", "+7", "-3", "007"]
    df = spark.createDataFrame([(v,) for v in values], "t string").select("t", safe_int(F.col("t")).alias("n"))
    got = {r.t: r.n for r in df.collect()}
    assert got == {v: None for v in values[:9]} | {"+7": 7, "-3": -3, "007": 7}


def test_label_unicode_positions(spark):
    df = spark.createDataFrame([("ÁÉ_L2=ñ9",)], "l string").select(
        label_target_id(F.col("l")).alias("i"), label_target_type(F.col("l")).alias("t")
    )
    assert df.first().asDict() == {"i": "ñ9", "t": "L2"}


def test_status_and_market_scopes(spark):
    orders = [
        order(1, status=None),
        order(2, status="cancelled"),
        order(3, status="Cancelled"),
        order(4, site=" mla\t"),
        order(5, supermarket=None),
    ]
    p = plan_of(spark, order_facts=orders)
    got = {r.order_id: r.site for r in p.orders.collect()}
    assert got == {3: "MLA", 4: "MLA"}
    t = tracked("v1", "1", "MLA11", T(2024, 1, 11, 10), site="mla")
    s = session("v1", [hit(0, "A_L1=1", app="Shop iOS")], site="mla")
    p = plan_of(spark, tracked_purchases=[t], web_sessions=[s])
    assert p.tracked.count() == 0 and p.sessions.count() == 0


def test_pack_outside_window_falls_back_to_order_id(spark):
    p = plan_of(
        spark,
        order_facts=[order(1, pack=71, date=dt.date(2024, 1, 5))],
        packs=[pack(71, 900, T(2024, 1, 4, 12))],
        tracked_purchases=[tracked("v1", "900", "MLA11", T(2024, 1, 5, 12))],
    )
    assert [r.transaction_id for r in p.transactions.collect()] == ["1"]
    assert p.reconciled_orders.count() == 0


def test_pack_with_two_purchases_fans_out(spark):
    p = plan_of(spark, order_facts=[order(1, pack=71)], packs=[pack(71, 900), pack(71, 901), pack(71, 900)])
    assert sorted(r.transaction_id for r in p.transactions.collect()) == ["900", "901"]


def test_quantity_mismatch_drops_the_order(spark):
    p = plan_of(
        spark, order_facts=[order(1, qty=2)], tracked_purchases=[tracked("v1", "1", "MLA11", T(2024, 1, 11, 10), quantity=3)]
    )
    assert p.reconciled_orders.count() == 0


def credit_case(spark, hits, track_time, deals=None, categories=(1, 10, 100), extra_tracking=()):
    return plan_of(
        spark,
        order_facts=[order(1, deals=deals, categories=categories)],
        tracked_purchases=[tracked("v1", "1", "MLA11", track_time), *extra_tracking],
        web_sessions=[session("v1", hits)],
    )


def test_latest_matching_touch_wins_without_type_priority(spark):
    p = credit_case(spark, [hit(0, "A_L3=100", app="Shop iOS"), hit(HOUR_MS, "A_L1=1", app="Shop iOS")], T(2024, 1, 11, 12))
    assert [r.event_label for r in p.last_touch.collect()] == ["A_L1=1"]


def test_touch_at_order_time_counts_as_earlier(spark):
    # The visit starts at 09:00 local; the order is tracked at exactly 09:00.
    p = credit_case(spark, [hit(0, "A_L1=1", app="Shop iOS"), hit(1, "A_L2=10", app="Shop iOS")], T(2024, 1, 10, 9, 0))
    rows = p.detail.where("order_id IS NOT NULL").collect()
    assert [r.event_label for r in rows] == ["A_L1=1"]
    assert rows[0].within_24h is True


def test_ties_at_same_millisecond_both_get_full_credit(spark):
    p = credit_case(spark, [hit(0, "A_L1=1", app="Shop iOS"), hit(0, "A_L2=10", app="Shop iOS")], T(2024, 1, 11, 9))
    rows = p.detail.where("order_id IS NOT NULL").collect()
    assert sorted(r.event_label for r in rows) == ["A_L1=1", "A_L2=10"]
    assert {r.gmv for r in rows} == {Decimal("10.00")}


@pytest.mark.parametrize(
    "gap_ms, flags",
    [
        ((25 * 3600 - 1) * 1000 + 999 - 3600 * 1000, (True, True, True, True)),
        (25 * 3600 * 1000, (False, True, True, True)),
        (169 * 3600 * 1000, (False, False, False, False)),
    ],
)
def test_horizon_boundaries(spark, gap_ms, flags):
    touch = T(2024, 1, 10, 9, 0)
    track = touch + dt.timedelta(milliseconds=gap_ms)
    p = credit_case(spark, [hit(0, "A_L1=1", app="Shop iOS")], track)
    (r,) = p.detail.where("order_id IS NOT NULL").collect()
    assert (r.within_24h, r.within_48h, r.within_72h, r.within_168h) == flags


def test_clock_change_makes_two_instants_tie(spark):
    cfg = AttributionConfig(as_of=dt.date(2021, 11, 1))
    sessions = [
        session(
            "v1",
            [hit(0, "A_L1=1", app="Shop iOS"), hit(3600 * 1000, "A_L2=10", app="Shop iOS")],
            date=dt.date(2021, 10, 31),
            site="MLM",
            visit_start=1635661800,
        )
    ]
    p = AttributionPlan.build(tables(spark, web_sessions=sessions), cfg)
    times = {r.touch_time for r in p.touches.collect()}
    assert times == {T(2021, 10, 31, 1, 30)}


def test_report_date_is_the_session_date(spark):
    late = session("v1", [hit(16 * HOUR_MS, "A_L1=1", app="Shop iOS")])
    p = plan_of(spark, web_sessions=[late])
    (r,) = p.report.collect()
    assert str(r.event_date) == "2024-01-10"
    assert p.touches.first().touch_time.date() == dt.date(2024, 1, 11)


def test_tied_tracking_rows_double_gmv(spark):
    extra = tracked("v1", "1", "MLA11", T(2024, 1, 11, 10), checkout="direct")
    p = credit_case(spark, [hit(0, "A_L1=1", app="Shop iOS")], T(2024, 1, 11, 10), extra_tracking=[extra])
    (r,) = p.report.collect()
    assert r.transactions_168h == 1 and r.gmv_168h == Decimal("20.00")


def test_gmv_rounds_per_row_then_per_group(spark):
    orders = [order(1, qty=1, price=Decimal("0.01"), ratio=Decimal("0.5")), order(2, qty=1, price=Decimal("0.01"), ratio=Decimal("0.5"), item=12)]
    tr = [tracked("v1", "1", "MLA11", T(2024, 1, 11, 10), quantity=1), tracked("v1", "2", "MLA12", T(2024, 1, 11, 10), quantity=1)]
    p = plan_of(spark, order_facts=orders, tracked_purchases=tr, web_sessions=[session("v1", [hit(0, "A_L1=1", app="Shop iOS")])])
    (r,) = p.report.collect()
    assert r.gmv_168h == Decimal("0.02")


def test_null_gmv_only_when_every_row_is_null(spark):
    base = dict(order_facts=[order(1, ratio=None)], tracked_purchases=[tracked("v1", "1", "MLA11", T(2024, 1, 11, 10))])
    p = plan_of(spark, **base, web_sessions=[session("v1", [hit(0, "A_L1=1", app="Shop iOS")])])
    (r,) = p.report.collect()
    assert r.gmv_168h is None and r.transactions_168h == 1
    other = session("v2", [hit(0, "A_L1=1", app="Shop iOS")], visit_start=VISIT_START)
    p = plan_of(spark, **base, web_sessions=[session("v1", [hit(0, "A_L1=1", app="Shop iOS")]), other])
    (r,) = p.report.collect()
    assert r.gmv_168h == Decimal("0.00")


def test_same_touch_in_two_sessions_gives_two_rows(spark):
    sessions = [
        session("v1", [hit(HOUR_MS, "A_L1=1", app="Shop iOS")]),
        session("v1", [hit(0, "A_L1=1", app="Shop iOS")], visit_start=VISIT_START + 3600),
    ]
    p = plan_of(
        spark, order_facts=[order(1)], tracked_purchases=[tracked("v1", "1", "MLA11", T(2024, 1, 11, 10))], web_sessions=sessions
    )
    rows = p.detail.where("order_id IS NOT NULL").collect()
    assert len(rows) == 2 and len({r.session_id for r in rows}) == 2


def test_window_edges(spark):
    orders = [order(i, date=d) for i, d in enumerate([dt.date(2024, 1, 4), dt.date(2024, 1, 5), dt.date(2024, 1, 29), dt.date(2024, 1, 30)])]
    p = plan_of(spark, order_facts=orders)
    assert sorted(str(r.order_date) for r in p.orders.collect()) == ["2024-01-05", "2024-01-29"]


def test_repeated_device_dimension_fails_only_on_web_hits(spark):
    dims = [(1, "mobile"), (1, "desktop")]
    ok = plan_of(spark, web_sessions=[session("v1", [hit(0, "A_L1=1", app="Shop iOS", dims=dims)])])
    assert ok.touches.count() == 1
    bad = plan_of(spark, web_sessions=[session("v1", [hit(0, "A_L1=1", dims=dims)])])
    with pytest.raises(Exception, match="custom dimension"):
        bad.touches.collect()


def test_null_tracking_time(spark):
    rows = [tracked("v1", "1", "MLA11", None), tracked("v1", "1", "MLA11", T(2024, 1, 11, 10), session_id="s2")]
    p = plan_of(spark, order_facts=[order(1)], tracked_purchases=rows)
    assert [r.tracking_session_id for r in p.reconciled_orders.collect()] == ["s2"]
    p = credit_case(spark, [hit(0, "A_L1=1", app="Shop iOS")], None)
    assert p.reconciled_orders.count() == 1 and p.last_touch.count() == 0


def test_empty_and_null_hits_give_nothing(spark):
    p = plan_of(spark, web_sessions=[session("v1", []), session("v2", None)])
    assert p.sessions.count() == 2 and p.touches.count() == 0


def test_money_rounding(spark):
    df = spark.createDataFrame([(1005000,), (-1005000,)], "m bigint").select(revenue_from_micros(F.col("m")).alias("r"))
    assert [r.r for r in df.collect()] == [Decimal("1.01"), Decimal("-1.01")]
    g = spark.createDataFrame([(True, 1, Decimal("0.01"), Decimal("0.5")), (False, 2, Decimal("10"), Decimal("0.5")), (None, 2, Decimal("1"), Decimal("1"))], "f boolean, q bigint, p decimal(14,2), r decimal(13,9)")
    got = [r.g for r in g.select(order_gmv(F.col("f"), F.col("q"), F.col("p"), F.col("r")).alias("g")).collect()]
    assert got == [Decimal("0.01"), Decimal("0.00"), Decimal("0.00")]
