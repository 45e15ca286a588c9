"""Publishing the report table: replace, cluster, describe, restate, fail safely."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from clickcredit.config import REPORT_DESCRIPTION, AttributionConfig
from clickcredit.operators import report
from clickcredit.plans import jobs, publish
from clickcredit.plans.pipeline import AttributionPlan
from tests.builders import AS_OF, HOUR_MS, VISIT_START, golden_inputs, hit, order, session, tables, tracked, write_tables
from tests.support import scale_dir, spark_rows


def test_refresh_replaces_the_table_and_keeps_layout(spark):
    data = scale_dir("sf0.01")
    table = "published_refresh"
    early = jobs.refresh_attribution_report(spark, data, dt.date(2026, 3, 20), table=table)
    early_dates = {r.event_date for r in early.select("event_date").distinct().collect()}
    out = jobs.refresh_attribution_report(spark, data, table=table)
    expected = jobs.attribution_report(spark, data)
    first = spark_rows(out.select(expected.columns))
    assert first == spark_rows(expected)
    dates = {r.event_date for r in out.select("event_date").distinct().collect()}
    assert min(early_dates) < min(dates) and min(early_dates) not in dates
    assert publish.table_description(spark, table) == REPORT_DESCRIPTION
    again = jobs.refresh_attribution_report(spark, data, table=table)
    assert spark_rows(again.select(expected.columns)) == first


def test_dynamic_sessions_replace_the_whole_table_too(spark):
    data = scale_dir("sf0.001")
    mode = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        for job in (jobs.refresh_attribution_report, jobs.write_report_partitions):
            table = f"published_{job.__name__}"
            job(spark, data, dt.date(2026, 3, 10), table=table)
            out = job(spark, data, dt.date(2026, 3, 30), table=table)
            assert spark_rows(out.select(jobs.attribution_report(spark, data).columns)) == spark_rows(
                jobs.attribution_report(spark, data, dt.date(2026, 3, 30))
            )
        assert spark.conf.get(mode) == "dynamic"
    finally:
        spark.conf.set(mode, previous)


def test_partitions_are_stored_ordered_by_site_then_platform(spark):
    data = scale_dir("sf0.01")
    table = "published_clustered"
    jobs.write_clustered_report(spark, data, table=table)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first().data_type
    root = location.replace("file:", "")
    parts = [d for d in os.listdir(root) if d.startswith("event_date=")]
    assert len(parts) > 10
    for part in parts:
        files = sorted(f for f in os.listdir(os.path.join(root, part)) if f.endswith(".parquet"))
        rows = []
        for f in files:
            t = pq.read_table(os.path.join(root, part, f), columns=["site", "platform"])
            rows += list(zip(t.column("site").to_pylist(), t.column("platform").to_pylist()))
        keys = [(s, "" if p is None else p) for s, p in rows]
        assert keys == sorted(keys), part


def partition_bytes(spark, table, before):
    """File names and contents of the date partitions older than ``before``."""
    import hashlib

    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first().data_type
    root = location.replace("file:", "")
    out = {}
    for part in os.listdir(root):
        if part.startswith("event_date=") and part.split("=", 1)[1] < before.isoformat():
            for f in os.listdir(os.path.join(root, part)):
                with open(os.path.join(root, part, f), "rb") as fh:
                    out[(part, f)] = hashlib.sha256(fh.read()).hexdigest()
    return out


def test_restate_replaces_only_recent_days(spark):
    data = scale_dir("sf0.01")
    table = "published_restate"
    as_of = dt.date(2026, 3, 30)
    jobs.refresh_attribution_report(spark, data, as_of - dt.timedelta(days=1), table=table)
    before = spark.table(table)
    old_rows = spark_rows(before.where(f"event_date < DATE'{as_of - dt.timedelta(days=7)}'"))
    old_bytes = partition_bytes(spark, table, as_of - dt.timedelta(days=7))
    out = jobs.restate_recent_report_days(spark, data, as_of, days=7, table=table)
    assert partition_bytes(spark, table, as_of - dt.timedelta(days=7)) == old_bytes
    fresh = jobs.attribution_report(spark, data, as_of).where(f"event_date >= DATE'{as_of - dt.timedelta(days=7)}'")
    assert spark_rows(out.where(f"event_date >= DATE'{as_of - dt.timedelta(days=7)}'").select(fresh.columns)) == spark_rows(fresh)
    assert spark_rows(out.where(f"event_date < DATE'{as_of - dt.timedelta(days=7)}'")) == old_rows
    assert publish.table_description(spark, table) == REPORT_DESCRIPTION


def test_restate_counts_the_sessions_of_recent_days_only(spark, monkeypatch):
    data, table, as_of = scale_dir("sf0.001"), "published_restate_counts", dt.date(2026, 3, 30)
    jobs.refresh_attribution_report(spark, data, as_of - dt.timedelta(days=1), table=table)
    counted, mark = set(), report.mark_sessions

    def noted(touches):
        counted.update(r.session_date for r in touches.select("session_date").distinct().collect())
        return mark(touches)

    monkeypatch.setattr(report, "mark_sessions", noted)
    jobs.restate_recent_report_days(spark, data, as_of, days=7, table=table)
    assert counted and min(counted) >= as_of - dt.timedelta(days=7)


def test_recent_days_alone_equal_those_of_the_whole_report(spark):
    """Made-up clicks: v1's last one belongs to an earlier session and wins, v2's to a recent one."""
    day = dt.date(2024, 1, 11)
    next_morning = {"date": day, "visit_start": VISIT_START + 24 * 3600}
    early, late, recent = hit(0, "B_L1=1", device="mobile"), hit(26 * HOUR_MS, "B_L1=1", device="mobile"), hit(0, "A_L1=1", device="mobile")
    sessions = [session("v1", [early, late]), session("v2", [early]), session("v3", [early])]
    sessions += [session(v, [recent], **next_morning) for v in ("v1", "v2")]
    noon, before = dt.datetime(2024, 1, 11, 12), dt.datetime(2024, 1, 10, 12)
    bought = [("v1", noon), ("v2", noon), ("v3", noon), ("v2", before), ("v2", None)]
    inputs = tables(
        spark,
        order_facts=[order(i, buyer=i) for i in range(1, 6)],
        tracked_purchases=[tracked(v, str(i), "MLA11", at, date=day) for i, (v, at) in enumerate(bought, 1)],
        web_sessions=sessions,
    )
    plan = AttributionPlan.build(inputs, AttributionConfig(as_of=AS_OF))
    found = plan.since(day).report
    assert [(r.event_label, r.total_sessions, r.transactions_24h) for r in found.collect()] == [("A_L1=1", 2, 1)]
    assert spark_rows(found) == spark_rows(plan.report.where(f"event_date >= DATE'{day}'"))
    assert spark_rows(plan.since(plan.cfg.window[0]).report) == spark_rows(plan.report)


def test_a_repeated_device_on_an_earlier_day_fails_a_restatement(spark):
    dims = [(1, "mobile"), (1, "desktop")]  # made up: a web hit may have one device only
    sessions = [session("v1", [hit(0, "A_L1=1", dims=dims)]), session("v2", [hit(0, "A_L1=1", device="mobile")], date=dt.date(2024, 1, 20), visit_start=VISIT_START + 10 * 24 * 3600)]
    plan = AttributionPlan.build(tables(spark, web_sessions=sessions), AttributionConfig(as_of=AS_OF))
    with pytest.raises(Exception, match="custom dimension"):
        plan.since(dt.date(2024, 1, 20)).report.collect()


def test_restate_removes_a_recent_day_without_new_rows(spark, scratch_dir):
    table = "published_restate_gone"
    early = golden_inputs(spark)
    data = write_tables(early, os.path.join(scratch_dir, "early"))
    jobs.refresh_attribution_report(spark, data, AS_OF, table=table)
    assert spark.table(table).count() == 5
    moved = tables(spark, web_sessions=[session("v9", [hit(0, "A_L1=1", app="Shop iOS")], date=dt.date(2024, 1, 20))])
    later = write_tables(moved, os.path.join(scratch_dir, "later"))
    out = jobs.restate_recent_report_days(spark, later, dt.date(2024, 1, 21), days=14, table=table)
    assert {str(r.event_date) for r in out.collect()} == {"2024-01-20"}


def test_failed_run_writes_nothing(spark, scratch_dir):
    table = "published_failure"
    good = write_tables(golden_inputs(spark), os.path.join(scratch_dir, "good"))
    jobs.refresh_attribution_report(spark, good, AS_OF, table=table)
    before = spark_rows(spark.table(table))
    dims = [(1, "mobile"), (1, "desktop")]
    bad = write_tables(tables(spark, web_sessions=[session("v1", [hit(0, "A_L1=1", dims=dims)])]), os.path.join(scratch_dir, "bad"))
    with pytest.raises(Exception):
        jobs.refresh_attribution_report(spark, bad, AS_OF, table=table)
    spark.catalog.refreshTable(table)
    assert spark_rows(spark.table(table)) == before


def test_consistency_checks_pass_on_a_published_table(spark):
    out = {r.rule: r.violations for r in jobs.report_consistency_checks(spark, scale_dir("sf0.01"), table="published_checks").collect()}
    assert out == {"counts_nested": 0, "sessions_positive": 0, "window_dates": 0}


def test_backfill_equals_standalone_runs(spark):
    data = scale_dir("sf0.001")
    hist = jobs.report_backfill_history(spark, data, dt.date(2026, 3, 28), dt.date(2026, 3, 30))
    for day in (dt.date(2026, 3, 28), dt.date(2026, 3, 30)):
        one = jobs.attribution_report(spark, data, day)
        assert spark_rows(hist.where(f"as_of = DATE'{day}'").drop("as_of")) == spark_rows(one)


def test_readers_switch_only_to_a_report_that_passes(spark, monkeypatch):
    data = scale_dir("sf0.001")
    view = "published_checked"
    first, second = dt.date(2026, 3, 29), dt.date(2026, 3, 30)
    with monkeypatch.context() as broken:
        broken.setattr(jobs, "broken_rules", lambda report, cfg: ["window_dates"])
        with pytest.raises(ValueError, match="window_dates"):
            jobs.publish_checked_report(spark, data, first, view)
    old = spark_rows(jobs.publish_checked_report(spark, data, first, view))
    assert old == spark_rows(jobs.attribution_report(spark, data, first).select(spark.table(view).columns))

    # Activity ends in March, so a window that reaches into April has days without rows.
    kept = jobs.publish_checked_report(spark, data, dt.date(2026, 4, 10), view)
    assert spark_rows(kept) == old
    rejected = spark.table(f"{view}_rejected")
    assert {r.broken_rules for r in rejected.select("broken_rules").distinct().collect()} == {"missing_days"}

    new = jobs.publish_checked_report(spark, data, second, view)
    assert spark_rows(new) == spark_rows(jobs.attribution_report(spark, data, second).select(new.columns)) != old
    assert publish.table_description(spark, view) == REPORT_DESCRIPTION


def test_a_run_that_stops_before_the_switch_leaves_the_old_report(spark, monkeypatch):
    data = scale_dir("sf0.001")
    view = "published_stopped"
    old = spark_rows(jobs.publish_checked_report(spark, data, dt.date(2026, 3, 29), view))

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(publish, "show_version", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.publish_checked_report(spark, data, dt.date(2026, 3, 30), view)
    assert spark_rows(spark.table(view)) == old


def test_broken_rules_are_counted(spark):
    """A report made up for the test, with one row breaking each rule."""
    cfg = AttributionConfig(as_of=AS_OF)
    good = {f"{kind}_{h}h": 1 for kind in ("transactions", "buyers", "items") for h in cfg.horizons}
    day = dt.date(2024, 1, 10)
    rows = [
        {"total_sessions": 1, "event_date": day, **good},
        {"total_sessions": 1, "event_date": day, **good, "buyers_48h": 0},
        {"total_sessions": 0, "event_date": day, **good},
        {"total_sessions": 1, "event_date": AS_OF, **good},
    ]
    report = spark.createDataFrame(rows)
    checks = {r.rule: r.violations for r in jobs.consistency_checks(report, cfg).collect()}
    assert checks == {"counts_nested": 1, "sessions_positive": 1, "window_dates": 1}
    assert jobs.broken_rules(report, cfg) == [*checks, "missing_days"]
