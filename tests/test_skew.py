"""A visitor holding a third of all touches: credit stays exact and pair-free."""

import datetime as dt

from clickcredit.config import AttributionConfig
from clickcredit.plans.pipeline import AttributionPlan
from tests.brute_force import latest_by_rank, match_all_pairs
from tests.builders import AS_OF, HOUR_MS, hit, order, session, tables, tracked
from tests.support import spark_rows

HOT = "kiosk"  # made-up shared visitor for the test


def skewed_inputs(spark):
    sessions, orders, tracking = [], [], []
    labels = ["A_L1=1", "A_L2=10", "A_L3=100", "A_DEAL=MLA500", "A_L1=2"]
    for v in range(40):
        visitor = HOT if v < 20 else f"v{v}"
        hits = [
            hit(((v * 7 + i * 13) % 200) * HOUR_MS // 4, labels[(v + i) % len(labels)], app="Shop iOS")
            for i in range(30 if visitor == HOT else 3)
        ]
        sessions.append(session(visitor, hits, visit_start=1704888000 + v * 60))
    for o in range(60):
        visitor = HOT if o % 3 else f"v{20 + o % 20}"
        when = dt.datetime(2024, 1, 10, 9) + dt.timedelta(minutes=37 * o)
        orders.append(order(o, buyer=o, item=o, deals=[500] if o % 4 == 0 else None, categories=(1 + o % 2, 10, 100)))
        tracking.append(tracked(visitor, str(o), f"MLA{o}", when, session_id=f"s{o}"))
    return tables(spark, orders, [], tracking, sessions)


def test_hot_visitor_credit_equals_brute_force(spark):
    inputs = skewed_inputs(spark)
    for hours in (1, 6):
        p = AttributionPlan.build(inputs, AttributionConfig(as_of=AS_OF, asof_bucket_hours=hours), materialize=False)
        touches = p.touches.collect()
        assert sum(r.visitor_id == HOT for r in touches) * 3 >= len(touches)
        brute = latest_by_rank(match_all_pairs(p.touches, p.reconciled_orders))
        assert spark_rows(p.last_touch) == spark_rows(brute.select(p.last_touch.columns))
        assert p.last_touch.where(f"visitor_id = '{HOT}'").count() > 10
