"""Laws the results obey, checked on the shared test tables."""

from pyspark.sql import functions as F

from clickcredit.config import AttributionConfig
from clickcredit.operators import credit
from clickcredit.plans.pipeline import AttributionPlan
from clickcredit.sources.tables import InputTables, read_inputs
from tests.brute_force import latest_by_rank, match_all_pairs
from tests.support import scale_dir, spark_rows


def plan(spark, scale="sf0.01", cfg=None):
    return AttributionPlan.build(read_inputs(spark, scale_dir(scale)), cfg or AttributionConfig())


def test_as_of_lookup_equals_rank_over_all_pairs(spark):
    p = plan(spark)
    by_rank = latest_by_rank(match_all_pairs(p.touches, p.reconciled_orders))
    assert spark_rows(p.last_touch) == spark_rows(by_rank.select(p.last_touch.columns))


def test_target_keys_equal_either_or_test(spark):
    p = plan(spark)
    by_keys = credit.match_targets(p.touches, p.reconciled_orders)
    by_test = match_all_pairs(p.touches, p.reconciled_orders)
    assert spark_rows(by_keys) == spark_rows(by_test)


def test_bucket_width_does_not_change_winners(spark):
    p = plan(spark)
    wide = plan(spark, cfg=AttributionConfig(asof_bucket_hours=24 * 30))
    assert spark_rows(p.last_touch) == spark_rows(wide.last_touch)


def test_counts_never_fall_with_the_horizon(spark):
    r = plan(spark).report
    bad = F.lit(False)
    for kind in ("transactions", "buyers", "items"):
        for a, b in ((24, 48), (48, 72), (72, 168)):
            bad = bad | (F.col(f"{kind}_{b}h") < F.col(f"{kind}_{a}h"))
    assert r.where(bad).count() == 0
    assert r.where(F.col("buyers_168h") > F.col("transactions_168h") + F.col("items_168h")).count() == 0


def test_every_touch_group_is_reported(spark):
    p = plan(spark)
    groups = p.touches.select("event_label", "platform", "site", F.col("session_date").alias("event_date")).distinct()
    assert groups.join(p.report, ["event_label", "platform", "site", "event_date"], "left_anti").count() == 0 or (
        groups.where(F.col("platform").isNull()).count() > 0
    )
    assert p.report.count() == groups.count()


def test_repeating_inputs_changes_nothing(spark):
    base = read_inputs(spark, scale_dir("sf0.01"))
    doubled = InputTables(
        order_facts=base.order_facts,
        packs=base.packs.unionByName(base.packs),
        tracked_purchases=base.tracked_purchases.unionByName(base.tracked_purchases),
        web_sessions=base.web_sessions.unionByName(base.web_sessions),
    )
    a = AttributionPlan.build(base, AttributionConfig()).report
    b = AttributionPlan.build(doubled, AttributionConfig()).report
    assert spark_rows(a) == spark_rows(b)


def test_partition_count_and_time_zone_change_nothing(spark):
    before = spark_rows(plan(spark).report)
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        after = spark_rows(plan(spark).report)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_zone)
    assert before == after


def test_approximate_report_stays_within_tolerance(spark):
    from clickcredit.operators.report import approx_attribution_report

    p = plan(spark)
    exact = {tuple(r[:4]): r for r in p.report.collect()}
    approx = {tuple(r[:4]): r for r in approx_attribution_report(p.credit_touches, p.credited).collect()}
    assert set(exact) == set(approx)
    for key, e in exact.items():
        a = approx[key]
        for col in e.asDict():
            if col.startswith(("transactions", "buyers", "items", "total")):
                assert abs(a[col] - e[col]) <= max(2, 0.05 * e[col])
                assert (a[col] == 0) == (e[col] == 0)
            elif col.startswith("gmv"):
                assert a[col] == e[col]
