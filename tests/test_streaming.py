"""Streaming jobs equal their batch versions, whatever the batch split, late repeats and restarts."""

import datetime as dt
import os
import subprocess
import sys

import pyarrow as pa
import pyarrow.parquet as pq

from clickcredit.config import AttributionConfig
from clickcredit.plans import jobs
from clickcredit.sources.tables import input_path
from clickcredit.streaming import jobs as stream_jobs
from clickcredit.streaming.changelog import Changelog
from tests.builders import AS_OF, golden_inputs, hit, session, tables, write_tables
from tests.support import scale_dir, spark_rows


def split_copy(source_dir: str, target_dir: str, parts: int, first: int | None = None) -> None:
    """Copy the inputs, the two streamed ones split into ``parts`` files with late repeats.

    Each streamed file gets a slice of the rows plus a repeat of rows from an
    earlier slice, so repeats arrive in later batches. With ``first`` only the
    first files are written (the rest can be added later).
    """
    for name in ("order_facts", "packs", "tracked_purchases", "web_sessions"):
        table = pq.read_table(input_path(source_dir, name))
        folder = input_path(target_dir, name)
        os.makedirs(folder, exist_ok=True)
        if name in ("order_facts", "packs"):
            if not os.path.exists(os.path.join(folder, "part-0.parquet")):
                pq.write_table(table, os.path.join(folder, "part-0.parquet"))
            continue
        n = table.num_rows
        bounds = [n * i // parts for i in range(parts + 1)]
        for i in range(parts if first is None else first):
            path = os.path.join(folder, f"part-{i}.parquet")
            if os.path.exists(path):
                continue
            chunk = table.slice(bounds[i], bounds[i + 1] - bounds[i])
            if i > 0:
                chunk = pa.concat_tables([chunk, table.slice(0, max(1, bounds[1] // 4))])
            pq.write_table(chunk, path)


def test_streams_resume_in_another_application(spark, scratch_dir):
    data = os.path.join(scratch_dir, "inputs")
    split_copy(scale_dir("sf0.001"), data, parts=3, first=2)
    as_of = jobs.plan(spark, scale_dir("sf0.001")).cfg.as_of
    checkpoints, out = os.path.join(scratch_dir, "checkpoints"), os.path.join(scratch_dir, "out")

    def run_application():
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        command = [sys.executable, "-m", "tests.stream_application", data, checkpoints, out, str(as_of)]
        subprocess.run(command, cwd=root, env=os.environ | {"PYTHONPATH": root}, check=True, capture_output=True, timeout=600)

    # The first application sees two of three files of each stream, which are then archived.
    run_application()
    for name in ("tracked_purchases", "web_sessions"):
        for part in (0, 1):
            os.remove(os.path.join(input_path(data, name), f"part-{part}.parquet"))
    # The second resumes from the checkpoint and takes the remaining file.
    late = os.path.join(scratch_dir, "late")
    split_copy(scale_dir("sf0.001"), late, parts=3)
    for name in ("tracked_purchases", "web_sessions"):
        os.rename(os.path.join(input_path(late, name), "part-2.parquet"), os.path.join(input_path(data, name), "part-2.parquet"))
    run_application()
    whole = scale_dir("sf0.001")
    for job in (jobs.landing_touches, jobs.reconciled_orders, jobs.last_touch, jobs.attribution_report):
        found = spark.read.parquet(f"{out}/stream_{job.__name__}")
        assert spark_rows(found) == spark_rows(job(spark, whole, as_of)), job.__name__
    counts = spark.read.parquet(f"{out}/stream_session_counts")
    assert spark_rows(counts) == spark_rows(jobs.count_sessions(spark, whole, as_of))
    assert spark.read.parquet(f"{out}/stream_report_watermarked").count() > 0


def test_watermarked_report_emits_only_closed_days_once(spark, scratch_dir):
    data = os.path.join(scratch_dir, "inputs")
    split_copy(scale_dir("sf0.001"), data, parts=2)
    out = stream_jobs.stream_report_watermarked(spark, data, cfg=AttributionConfig(files_per_batch=1))
    rows = out.collect()
    keys = [(r.event_label, r.platform, r.site, r.event_date) for r in rows]
    assert len(keys) == len(set(keys))
    full = {(r.event_label, r.platform, r.site, r.event_date) for r in jobs.attribution_report(spark, data).collect()}
    assert set(keys) <= full
    times = [r.touch_time for r in jobs.landing_touches(spark, data).collect()]
    times += [r.track_time for r in jobs.scan_tracked_purchases(spark, data).collect() if r.track_time is not None]
    watermark = max(times)
    late = [k for k in keys if dt.datetime.combine(k[3], dt.time()) + dt.timedelta(hours=24 + 168) > watermark]
    assert keys and not late, (watermark, sorted({k[3] for k in late}))


def test_late_sessions_of_a_closed_day_are_dropped(spark, scratch_dir):
    def add(number, days_back):
        day = AS_OF - dt.timedelta(days=days_back)
        start = int(dt.datetime.combine(day, dt.time(15), dt.timezone.utc).timestamp())
        made = session(f"v{number}", [hit(0, "A_L1=1", app="Shop iOS")], date=day, visit_start=start)
        folder = write_tables(tables(spark, web_sessions=[made]), os.path.join(scratch_dir, str(number)))
        for name in ("order_facts", "packs", "tracked_purchases", "web_sessions"):
            table = pq.read_table(input_path(folder, name))
            os.makedirs(input_path(data, name), exist_ok=True)
            if number == 0 or name == "web_sessions":
                pq.write_table(table, os.path.join(input_path(data, name), f"part-{number}.parquet"))

    data = os.path.join(scratch_dir, "inputs")
    add(0, 10)
    assert stream_jobs.stream_report_watermarked(spark, data, AS_OF).count() == 0
    add(1, 1)  # closes all days up to nine days before
    assert [str(r.event_date) for r in stream_jobs.stream_report_watermarked(spark, data, AS_OF).collect()] == [
        str(AS_OF - dt.timedelta(days=10))
    ]
    add(2, 23)  # a closed day that had no session
    assert stream_jobs.stream_report_watermarked(spark, data, AS_OF).count() == 1


def test_batches_compute_their_results_once(spark, scratch_dir, monkeypatch):
    """A stored result is written twice over: as rows, and as the keys that still have some."""
    data = write_tables(golden_inputs(spark), os.path.join(scratch_dir, "inputs"))
    plans, write = [], Changelog.write

    def watched(self, rows, changed_keys, epoch):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        write(self, rows, changed_keys, epoch)

    monkeypatch.setattr(Changelog, "write", watched)
    stream_jobs.stream_attribution_report(spark, data, AS_OF)
    assert len(plans) >= 3
    assert not any("Join" in p or "Aggregate" in p for p in plans)
