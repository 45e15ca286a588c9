"""Shared holders against sets, and audiences kept from day to day. All rows are made up."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from clickcredit.operators import overlaps
from clickcredit.plans import jobs
from tests.builders import HOUR_MS, VISIT_START, hit, session, tables, write_tables


def test_pairs_equal_those_of_sets(spark):
    """Holder 0 has every item, which takes several parts; many holders have equal sets."""
    rng = random.Random(4)
    own = {0: set(range(200))} | {h: {rng.randrange(h % 7 + 1) for _ in range(4)} for h in range(1, 150)}
    rows = [("MLA", str(h), i) for h, items in own.items() for i in items]
    rows += rows[:50] + [("MLB", "1", 3), ("MLB", "1", 5), ("MLB", None, 3), ("MLB", None, 5), ("MLB", "1", None)]
    held = spark.createDataFrame(rows, "site string, holder string, item long")
    holders, both = Counter(i for items in own.values() for i in items), Counter()
    for items in own.values():
        both.update(combinations(sorted(items), 2))
    for least in (1, 3):
        expected = {("MLA", a, b, holders[a], holders[b], n) for (a, b), n in both.items() if n >= least}
        if least == 1:
            expected.add(("MLB", 3, 5, 2, 2, 2))
        found = [tuple(r) for r in overlaps.shared_holders(held, least).collect()]
        assert len(found) == len(set(found)) and set(found) == expected
    assert overlaps.shared_holders(held.limit(0)).count() == 0


def test_stored_days_answer_ranges_without_sessions(spark, scratch_dir):
    def day(d, clicks):
        start = VISIT_START + (d - 10) * 86400
        return [session(v, [hit(HOUR_MS, f"{label}_L1=1", device="mobile")], dt.date(2024, 1, d), visit_start=start) for v, label in clicks]

    both = [(v, label) for v in ("v1", "v2") for label in "AB"]
    table = "audiences_of_test"
    first = write_tables(tables(spark, web_sessions=day(9, both) + day(10, [("v3", "A")])), f"{scratch_dir}/first")
    assert [tuple(r)[3:] for r in jobs.audience_overlap(spark, first, "2024-01-11", min_shared=1, table=table).collect()] == [(3, 2, 2)]
    # A later run, whose window begins after the 9th, restates the 10th and adds a day.
    second = write_tables(tables(spark, web_sessions=day(10, [("v3", "B")]) + day(31, [("v3", "A")])), f"{scratch_dir}/second")
    assert [tuple(r)[3:] for r in jobs.audience_overlap(spark, second, "2024-02-04", min_shared=1, table=table).collect()] == [(1, 1, 1)]

    def ask(a, b, least=1):
        return [tuple(r) for r in jobs.stored_audience_overlap(spark, a, b, least, table).collect()]

    assert ask("2024-01-09", "2024-01-31") == [("MLA", "A_L1=1", "B_L1=1", 3, 3, 3)]
    assert ask("2024-01-09", "2024-01-30") == [("MLA", "A_L1=1", "B_L1=1", 2, 3, 2)]
    assert ask("2024-01-09", "2024-01-30", 3) == ask("2024-01-10", "2024-01-10") == []
