"""Lists of touch/order pairs: complete, spread over tasks, and never shuffled."""

import re

import pytest
from pyspark.sql import functions as F

from clickcredit.config import AttributionConfig
from clickcredit.operators import credit
from clickcredit.plans.pipeline import AttributionPlan
from tests.brute_force import match_all_pairs
from tests.builders import AS_OF
from tests.support import spark_rows
from tests.test_skew import skewed_inputs


def relations(spark):
    p = AttributionPlan.build(skewed_inputs(spark), AttributionConfig(as_of=AS_OF), materialize=False)
    return p.touches.localCheckpoint(), p.reconciled_orders.localCheckpoint()


@pytest.mark.parametrize("list_pairs", [credit.join_prior_touches, credit.match_targets])
def test_pairs_are_not_shuffled(spark, list_pairs):
    plan = list_pairs(*relations(spark))._jdf.queryExecution().executedPlan().toString()
    above, join, _ = plan.partition("Join")
    assert join
    assert "Exchange" not in above and "Aggregate" not in above


@pytest.mark.parametrize("list_pairs", [credit.join_prior_touches, credit.match_targets])
def test_blocks_of_a_hot_visitor_give_every_pair_once(spark, monkeypatch, list_pairs):
    monkeypatch.setattr(credit, "BLOCK_ROWS", 7)
    monkeypatch.setattr(credit, "PAIRS_PER_TASK", 500)
    touches, orders = relations(spark)
    repeated = touches.unionByName(touches.limit(50))
    found = list_pairs(repeated, orders)
    if list_pairs is credit.match_targets:
        expected = match_all_pairs(touches, orders)
    else:
        o = orders.select(*credit.PAIR_ORDER_COLUMNS, "visitor_id", "site").distinct()
        expected = touches.join(o, ["visitor_id", "site"]).where("touch_time <= track_time").select(credit.PAIR_COLUMNS)
    assert spark_rows(found) == spark_rows(expected)
    tasks = found.where("visitor_id = 'kiosk'").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 3
