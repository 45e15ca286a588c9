"""Final values, intervals and changes recover what made-up data was built with."""

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from clickcredit.operators import estimates

D = dt.date(2026, 3, 1)
REPORT = "event_label string, platform string, site string, event_date date, total_sessions long, transactions_168h long, buyers_168h long, items_168h long, gmv_168h decimal(38,2)"
CREDITED = "event_label string, platform string, site string, session_date date, track_date date, visitor_id string, transaction_id string, buyer_id long, item_key string, gmv decimal(38,2), within_168h boolean, within_24h boolean"


def credit(label, day, age, n, visitor="v"):
    return (label, "iOS", "MLA", day, day + dt.timedelta(days=age), visitor, f"{label}{n}", n, f"i{n}", None, True, age == 0)


def test_recent_days_grow_to_the_known_total(spark):
    """Every day has 10 sessions, which earn 3 orders on the same day and 2 two days later."""
    as_of = D + dt.timedelta(days=20)
    report, credited = [], []
    for k in range(20):
        day = D + dt.timedelta(days=k)
        ages = [age for age in (0, 0, 0, 2, 2) if day + dt.timedelta(days=age) < as_of]
        credited += [credit("A", day, age, 10 * k + i) for i, age in enumerate(ages)]
        report.append(("A", "iOS", "MLA", day, 10, len(ages), len(ages), len(ages), None if k == 19 else Decimal(0)))
    report.append(("A", None, "MLB", as_of - dt.timedelta(days=1), 5, 0, 0, 0, Decimal(0)))  # no older day to learn from
    rows = estimates.mature_report(spark.createDataFrame(report, REPORT), spark.createDataFrame(credited, CREDITED), as_of).collect()
    for r in rows:
        known = r.site == "MLA"
        assert r.complete == (r.event_date <= as_of - dt.timedelta(days=9))
        assert r.expected_transactions_168h == (pytest.approx(5) if known else None)
        assert r.expected_gmv_168h == (0 if known and r.gmv_168h is not None else None)
    assert len(rows) == 21 and {r.transactions_168h for r in rows if r.site == "MLA"} == {3, 5}


def test_intervals_hold_the_right_share_of_all_draws(spark):
    rng = random.Random(2)
    touches, credited, brought = [], [], []
    for v in range(80):
        sessions, bought = 1 + (v % 20 == 0) * 30 + rng.randrange(3), rng.randrange(3) * (v % 4 == 0)
        brought.append((sessions, bought))
        touches += [("A", "MLA", f"v{v}", f"s{v}-{k}") for k in range(sessions)] * 2
        credited += [credit("A", D, 0, 100 * v + k, f"v{v}") for k in range(bought)]
    touches += [("B", "MLA", f"w{v}", f"w{v}") for v in range(29)] + [("C", "MLA", f"w{v}", f"w{v}") for v in range(40)]
    credited.append(credit("B", D, 0, 1, "w1"))
    frames = spark.createDataFrame(touches, "event_label string, site string, visitor_id string, session_id string"), spark.createDataFrame(credited, CREDITED)
    rows = {r.event_label: r for r in estimates.conversion_intervals(*frames).collect()}
    again = estimates.conversion_intervals(frames[0].repartition(7, "session_id"), frames[1].repartition(3)).collect()
    assert {r.event_label: r for r in again} == rows
    a = rows["A"]
    s, t = np.array(brought).T
    assert (a.visitors, a.sessions, a.transactions, a.rate) == (80, s.sum(), t.sum(), t.sum() / s.sum())
    # The market has 120 visitors; all are drawn, one at a time.
    s, t = np.r_[s, np.zeros(40)], np.r_[t, np.zeros(40)]
    drawn = np.random.default_rng(5).integers(0, 120, (20_000, 120))
    rates = t[drawn].sum(axis=1) / s[drawn].sum(axis=1)
    assert (rates < a.low).mean() <= 0.045 and (rates <= a.low).mean() >= 0.005
    assert (rates > a.high).mean() <= 0.045 and (rates >= a.high).mean() >= 0.005
    assert (rows["B"].low, rows["B"].transactions, rows["C"].high, rows["C"].rate) == (None, 1, None, 0)


def test_planted_shift_is_found_and_steady_links_stay_silent(spark):
    touches, credited = [], []
    for k in range(23):
        day = D + dt.timedelta(days=k)
        for label, bought in (("broken", 8 if k < 12 else 1), ("steady", 4), ("even", 0)):
            touches += [(label, "MLA", day, f"{label}{k}-{i}") for i in range(40)]
            credited += [credit(label, day, 0, 100 * k + i) for i in range(bought)]
    frames = spark.createDataFrame(touches, "event_label string, site string, session_date date, session_id string"), spark.createDataFrame(credited, CREDITED)
    rows = {r.event_label: r for r in estimates.conversion_shifts(*frames, D + dt.timedelta(days=25)).collect()}
    assert set(rows) == {"broken", "steady"}
    broken, steady = rows["broken"], rows["steady"]
    assert (broken.last_old_day, broken.shifted) == (D + dt.timedelta(days=11), True)
    assert (broken.rate_before, broken.rate_after) == (8 / 40, 1 / 40)
    assert (steady.last_old_day, steady.rate_before, steady.rate_after, steady.strength, steady.shifted) == (None, 0.1, None, 0, False)
