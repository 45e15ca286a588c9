from decimal import Decimal

from clickcredit.config import AttributionConfig
from clickcredit.plans.pipeline import AttributionPlan
from tests.builders import AS_OF, golden_inputs


def report_rows(spark):
    plan = AttributionPlan.build(golden_inputs(spark), AttributionConfig(as_of=AS_OF))
    rows = plan.report.collect()
    return {(r.event_label, r.platform): r for r in rows}, plan


def cells(row, h):
    return (row[f"transactions_{h}h"], row[f"buyers_{h}h"], row[f"items_{h}h"], row[f"gmv_{h}h"])


def test_golden_report(spark):
    rows, _ = report_rows(spark)
    zero = (0, 0, 0, Decimal("0.00"))
    assert set(rows) == {
        ("A_L1=1", "iOS"),
        ("A_L1=1", None),
        ("A_L1=2", "iOS"),
        ("A_L2=10", "iOS"),
        ("A_DEAL=MLA500", "Web Mobile"),
    }
    for key in rows:
        assert rows[key].site == "MLA"
        assert str(rows[key].event_date) == "2024-01-10"
    sessions = {k: r.total_sessions for k, r in rows.items()}
    assert sessions == {
        ("A_L1=1", "iOS"): 2,
        ("A_L1=1", None): 1,
        ("A_L1=2", "iOS"): 1,
        ("A_L2=10", "iOS"): 2,
        ("A_DEAL=MLA500", "Web Mobile"): 1,
    }
    for key in [("A_L1=1", "iOS"), ("A_L1=1", None), ("A_L1=2", "iOS")]:
        for h in (24, 48, 72, 168):
            assert cells(rows[key], h) == zero
    l2 = rows[("A_L2=10", "iOS")]
    assert cells(l2, 24) == (1, 1, 2, Decimal("10.00"))
    for h in (48, 72, 168):
        assert cells(l2, h) == (2, 2, 2, Decimal("20.00"))
    deal = rows[("A_DEAL=MLA500", "Web Mobile")]
    for h in (24, 48, 72):
        assert cells(deal, h) == zero
    assert cells(deal, 168) == (1, 1, 1, Decimal("10.00"))


def test_golden_order_five_is_credited_to_nobody(spark):
    _, plan = report_rows(spark)
    winners = {r.order_id: r.platform for r in plan.last_touch.collect()}
    assert winners[5] is None
    credited = {r.order_id for r in plan.detail.where("order_id IS NOT NULL").collect()}
    assert credited == {1, 2, 3, 4}


def test_golden_detail_keeps_every_touch(spark):
    _, plan = report_rows(spark)
    detail = plan.detail.collect()
    assert len({(r.visitor_id, r.touch_time, r.event_label) for r in detail}) == 7
    t2 = [r for r in detail if r.event_label == "A_L2=10" and r.visitor_id == "v1"]
    assert sorted(r.order_id for r in t2) == [1, 2]
    assert {r.gmv for r in t2} == {Decimal("10.00"), Decimal("0.00")}
