"""Credit across devices equals its statement over every pair, also for a buyer with most clicks. Rows are made up."""

import datetime as dt
import random

from pyspark.sql import functions as F

from clickcredit.config import AttributionConfig
from clickcredit.operators.asof import asof_last_two
from clickcredit.operators.cross_device import cross_device_credit
from clickcredit.plans.pipeline import AttributionPlan
from tests.builders import HOUR_MS, hit, order, session, tables, tracked, write_tables
from tests.support import assert_same_rows

DAY = dt.datetime(2026, 3, 10, 9)
NOON_UTC = int(dt.datetime(2026, 3, 10, 12, tzinfo=dt.timezone.utc).timestamp())


def many_devices(spark):
    """Buyer 0 owns most visitor ids; some orders are tracked under two ids at once, some clicks have no platform."""
    rng = random.Random(4)
    labels = ["A_L1=1", "B_L1=1", "A_L2=10", "A_L3=100", "A_DEAL=MLA500", "A_L1=2"]
    sessions, orders, tracking = [], [], []
    for v in range(40):
        hits = [hit(rng.randrange(300) * HOUR_MS // 4, rng.choice(labels), app=rng.choice(["Shop iOS", None])) for _ in range(12)]
        sessions.append(session(f"v{v}", hits, date=DAY.date(), visit_start=NOON_UTC + v % 3))
    for o in range(300):
        buyer = rng.choice([0, 0, 0, *range(1, 8)])
        own = [f"v{v}" for v in range(40) if (v % 16 if v % 16 < 8 and v > 10 else 0) == buyer]
        when = DAY + dt.timedelta(minutes=rng.randrange(5000))
        orders.append(order(o, buyer=buyer if o % 31 else None, item=o, deals=rng.choice([None, [500]]), date=DAY.date(), categories=(rng.choice([1, 2, 3]), 10 + o % 3, 100)))
        for visitor in rng.sample(own, 1 + (o % 4 == 0) * min(2, len(own) - 1)):
            tracking.append(tracked(visitor if o % 17 else "kiosk", str(o), f"MLA{o}", when, date=DAY.date()))
    return tables(spark, orders, [], tracking, sessions)


def test_equals_the_statement_over_all_pairs(spark, scratch_dir):
    inputs = many_devices(spark)
    p = AttributionPlan.build(inputs, AttributionConfig(as_of=dt.date(2026, 3, 11)))
    found = cross_device_credit(p.credit_touches, p.credit_orders, p.credited, p.cfg)
    assert found.where("buyer_id = 0").count() > 20
    tied = p.credit_orders.groupBy("order_id").agg(F.count_distinct("visitor_id").alias("n")).where("n > 1")
    assert found.join(tied, "order_id", "left_semi").count() > 3
    write_tables(inputs, scratch_dir)
    assert_same_rows(found, scratch_dir, "cross_device_credit")


def test_last_two_of_different_people(spark):
    rng = random.Random(9)
    events = [(rng.choice(["k", "l", None]), DAY + dt.timedelta(minutes=20 * rng.randrange(60)), rng.choice("abc")) for _ in range(90)]
    events.append(("k", None, "a"))
    probes = [(n, rng.choice(["k", "l", "m", None]), DAY + dt.timedelta(minutes=10 * rng.randrange(-9, 140))) for n in range(150)]
    rows = asof_last_two(
        spark.createDataFrame(events, "key string, t timestamp_ntz, who string"),
        spark.createDataFrame(probes, "id long, key string, asked timestamp_ntz"),
        ["key"],
        "t",
        "asked",
        "who",
        bucket_hours=2,
    ).collect()
    got = {r.id: tuple((e.at, e.who) if e else None for e in (r.latest, r.other)) for r in rows}
    for n, key, asked in probes:
        past = sorted((t, who) for k, t, who in events if k == key is not None and t and t <= asked)
        latest = past[-1] if past else None
        others = [e for e in past if e[1] != latest[1]]
        assert got[n] == (latest, others[-1] if others else None), (n, key, asked)
    assert len(rows) == len(probes)
