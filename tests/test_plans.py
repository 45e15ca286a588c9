"""Physical plan checks: pushed filters, pruned hits, no Python, no pair explosions."""

import datetime as dt

from clickcredit.config import AttributionConfig
from clickcredit.operators import report
from clickcredit.plans import pipeline
from clickcredit.plans.pipeline import AttributionPlan, daily_plans
from clickcredit.session import materialize
from clickcredit.sources.tables import read_inputs
from tests.support import scale_dir


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_has_no_python_and_no_nested_loops(spark):
    p = AttributionPlan.build(read_inputs(spark, scale_dir("sf0.001")), AttributionConfig())
    text = physical(p.report)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_scans_push_window_filters(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    p = AttributionPlan.build(read_inputs(spark, scale_dir("sf0.001")), AttributionConfig())
    for df, col in ((p.sessions, "date"), (p.tracked, "date"), (p.orders, "order_date")):
        text = physical(df)
        pushed = text[text.index("PushedFilters") :]
        assert f"GreaterThanOrEqual({col}," in pushed and f"LessThanOrEqual({col}," in pushed, text
    for df in (p.sessions, p.tracked):
        pushed = physical(df)[physical(df).index("PushedFilters") :]
        assert "EqualTo(business_unit,ML)" in pushed and "In(site," in pushed


def test_heavy_visitor_top_k_is_limited_before_the_shuffle(spark):
    from clickcredit.operators.audits import heavy_visitors

    p = AttributionPlan.build(read_inputs(spark, scale_dir("sf0.001")), AttributionConfig())
    assert "WindowGroupLimit" in physical(heavy_visitors(p.touches))


def test_runs_of_several_dates_count_sessions_once(spark):
    inputs = read_inputs(spark, scale_dir("sf0.001"))
    last = AttributionPlan.build(inputs).cfg.as_of
    for p in daily_plans(inputs, AttributionConfig(), [last - dt.timedelta(days=1), last]):
        assert "count(distinct session_id" not in p.report._jdf.queryExecution().optimizedPlan().toString()


def test_tasks_for_touches_follow_the_size_of_the_sessions(spark):
    """Their number comes from the files, not from the session's number of shuffle partitions."""
    sessions = read_inputs(spark, scale_dir("sf0.01"))
    name, before = "spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes")
    tasks = []
    try:
        for size in ("128m", "64k"):
            spark.conf.set(name, size)
            tasks.append(AttributionPlan.build(sessions).touches.rdd.getNumPartitions())
    finally:
        spark.conf.set(name, before)
    assert tasks[1] >= 4 * tasks[0]


def test_a_report_shuffles_groups_instead_of_sessions(spark):
    p = AttributionPlan.build(read_inputs(spark, scale_dir("sf0.001")), AttributionConfig())
    assert "count(distinct session_id" not in p.report._jdf.queryExecution().optimizedPlan().toString()
    dealt_once = AttributionPlan.build(p.inputs, p.cfg, materialize=False).clicked
    assert physical(dealt_once).count("Exchange hashpartitioning") == 1
    exact = report.clicked_groups(p.credit_touches)
    assert p.clicked.exceptAll(exact).count() == exact.exceptAll(p.clicked).count() == 0


def test_marks_count_sessions_like_a_distinct_count(spark):
    """Made-up touches: repeated sessions, an unknown session, and an unknown platform."""
    day = dt.date(2026, 3, 10)
    rows = [("a", "iOS", "s1", 1), ("a", "iOS", "s1", 2), ("a", "iOS", "s2", 1), ("a", None, "s1", 1), ("b", "iOS", None, 1), ("b", "iOS", None, 2)]
    touches = spark.createDataFrame(
        [(label, platform, "MLA", day, session, at) for label, platform, session, at in rows],
        "event_label string, platform string, site string, session_date date, session_id string, touch_time int",
    )
    found = {(r.event_label, r.platform): (r.total_sessions, r.all_touches) for r in report.marked_groups(report.mark_sessions(touches)).collect()}
    assert found == {("a", "iOS"): (2, 3), ("a", None): (1, 1), ("b", "iOS"): (0, 2)}


def test_runs_of_several_dates_store_counts_of_marked_sessions(spark, monkeypatch):
    """What is stored for all dates comes without shuffling the sessions of every group."""
    stored = []

    def keep(df):
        stored.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(pipeline, "materialize", keep)
    inputs = read_inputs(spark, scale_dir("sf0.001"))
    last = AttributionPlan.build(inputs).cfg.as_of
    daily_plans(inputs, AttributionConfig(), [last - dt.timedelta(days=1), last])
    assert stored and not any("count(distinct session_id" in plan for plan in stored)
