"""Streaming versions of the attribution jobs.

``web_sessions`` and ``tracked_purchases`` arrive as streams (file by file, late
rows anywhere); ``order_facts`` and ``packs`` are complete tables. Each job runs
until the available input is processed (``availableNow``), and can be stopped
and restarted from its checkpoint at any point; it returns its output table.

* Touches and session counts use Spark's own streaming state: de-duplication
  across batches and a streaming aggregation.
* Reconciled orders, last touch and the report need joins whose result changes
  when either side arrives late. Each micro-batch appends its new rows to
  stores, finds the keys it affects (orders, visitors, report groups) and
  re-runs the batch operators for those keys only, upserting the results into
  keyed tables. The final tables therefore equal the batch jobs' results.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcredit.config import AttributionConfig
from clickcredit.functions.codes import normalize_code
from clickcredit.operators import credit, orders, report, touches
from clickcredit.operators.credit import DETAIL_ORDER_COLUMNS, PAIR_COLUMNS
from clickcredit.operators.orders import RECONCILED_COLUMNS
from clickcredit.operators.report import GROUP_KEYS, OUT_KEYS
from clickcredit.operators.touches import TOUCH_COLUMNS
from clickcredit.plans.pipeline import AttributionPlan
from clickcredit.session import configure, materialize
from clickcredit.sources.scans import analytics_scope
from clickcredit.sources.tables import read_inputs
from clickcredit.streaming.changelog import AppendStore, Changelog, join_null_safe
from clickcredit.streaming.sources import read_stream, state_dir

TRACKED_COLUMNS = [
    "date",
    "site",
    "visitor_id",
    "session_id",
    "track_time",
    "transaction_id",
    "checkout_type",
    "quantity",
    "revenue_micros",
    "item_id",
]


def _batch_plan(spark: SparkSession, data_dir: str, as_of, cfg: AttributionConfig | None) -> AttributionPlan:
    configure(spark)
    base = cfg or AttributionConfig()
    if as_of is not None:
        base = base.with_as_of(as_of)
    return AttributionPlan.build(read_inputs(spark, data_dir), base, materialize=False)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _scoped_sessions(stream: DataFrame, cfg: AttributionConfig) -> DataFrame:
    return stream.where(analytics_scope(stream, cfg)).select("date", "site", "visitor_id", "visit_start", "hits")


def _event_day(col: str) -> F.Column:
    return F.col(col).cast("timestamp")


# Touches and session counts: native streaming state ----------------------------


def stream_landing_touches(spark: SparkSession, data_dir: str, as_of=None, cfg: AttributionConfig | None = None) -> DataFrame:
    """Append each distinct landing touch once, whatever the batch split and however late a repeat arrives.

    The de-duplication state is kept for the window length past the newest
    session day, which covers every repeat inside the window and bounds state.
    """
    p = _batch_plan(spark, data_dir, as_of, cfg)
    root = state_dir(spark, "landing_touches", data_dir, p.cfg)
    out = os.path.join(root, "output")
    rows = touches.landing_hit_rows(_scoped_sessions(read_stream(spark, data_dir, "web_sessions", p.cfg), p.cfg), p.cfg)
    deduped = (
        rows.withColumn("_day", _event_day("session_date"))
        .withWatermark("_day", f"{p.cfg.lookback_days + 1} days")
        .dropDuplicates([*TOUCH_COLUMNS, "_day"])
        .drop("_day")
    )
    _run(deduped.writeStream.format("parquet").option("path", out).outputMode("append"), os.path.join(root, "checkpoint"))
    return spark.read.schema(deduped.schema).parquet(out)


def stream_session_counts(spark: SparkSession, data_dir: str, as_of=None, cfg: AttributionConfig | None = None) -> DataFrame:
    """Distinct sessions per report group, kept current as sessions arrive (upserted by group)."""
    p = _batch_plan(spark, data_dir, as_of, cfg)
    root = state_dir(spark, "session_counts", data_dir, p.cfg)
    rows = touches.landing_hit_rows(_scoped_sessions(read_stream(spark, data_dir, "web_sessions", p.cfg), p.cfg), p.cfg)
    counts = (
        rows.select(*GROUP_KEYS, "session_id")
        .dropDuplicates([*GROUP_KEYS, "session_id"])
        .groupBy(*GROUP_KEYS)
        .agg(F.count("session_id").alias("total_sessions"))
        .withColumnRenamed("session_date", "event_date")
        .select(*OUT_KEYS, "total_sessions")
    )
    table = Changelog(spark, os.path.join(root, "counts"), OUT_KEYS, counts.schema)

    def upsert(batch: DataFrame, epoch: int) -> None:
        counts_now = batch.persist()  # used more than once, and costly: it updates the state
        table.write(counts_now, counts_now, epoch)
        counts_now.unpersist()

    _run(counts.writeStream.outputMode("update").foreachBatch(upsert), os.path.join(root, "checkpoint"))
    return table.current()


# Reconciliation, credit and report: incremental re-runs by affected keys -------


class IncrementalAttribution:
    """The stores and keyed tables one streaming attribution job maintains.

    Every step of micro-batch ``epoch`` reads stored state of earlier epochs plus
    what the step itself wrote for ``epoch``, so replaying a batch after a
    failure recomputes and rewrites the same partitions.
    """

    def __init__(self, spark: SparkSession, root: str, plan: AttributionPlan):
        self.spark = spark
        self.cfg = plan.cfg
        self.transactions = materialize(plan.transactions)
        wins_schema = (
            credit.winning_touches(plan.touches, plan.reconciled_orders, plan.cfg)
            .select(*TOUCH_COLUMNS, *DETAIL_ORDER_COLUMNS)
            .schema
        )
        self.touches = AppendStore(spark, os.path.join(root, "touches"), plan.touches.schema)
        self.tracked = AppendStore(spark, os.path.join(root, "tracked"), plan.tracked.schema)
        self.reconciled = Changelog(spark, os.path.join(root, "reconciled"), ["order_id"], plan.reconciled_orders.schema)
        self.credits = Changelog(spark, os.path.join(root, "credits"), ["order_id"], wins_schema)
        self.report = Changelog(spark, os.path.join(root, "report"), OUT_KEYS, plan.report.schema)

    def add_touches(self, sessions: DataFrame, epoch: int) -> DataFrame:
        """Store the batch's touches not seen before; returns them."""
        new = touches.landing_touches(sessions, self.cfg)
        fresh = join_null_safe(new, self.touches.rows(before_epoch=epoch), TOUCH_COLUMNS, "left_anti")
        self.touches.write(fresh, epoch)
        return self.touches.rows(only_epoch=epoch)

    def add_tracked(self, tracked_rows: DataFrame, epoch: int) -> DataFrame:
        """Store the batch's distinct scoped tracking lines; returns them."""
        self.tracked.write(tracked_rows.select(*TRACKED_COLUMNS).distinct(), epoch)
        return self.tracked.rows(only_epoch=epoch)

    def update_reconciled(self, new_tracked: DataFrame, epoch: int) -> DataFrame:
        """Recompute the reconciled rows of orders the new tracking lines match; returns their ids."""
        trx = self.transactions
        keys = new_tracked.select(
            F.col("site").alias("k_site"),
            F.col("transaction_id").alias("k_transaction_id"),
            F.col("item_id").alias("k_item_id"),
            F.col("quantity").alias("k_quantity"),
        ).distinct()
        matched = (
            trx.join(
                keys,
                (F.col("site") == F.col("k_site"))
                & (F.col("transaction_id") == F.col("k_transaction_id"))
                & (F.col("item_key") == F.col("k_item_id"))
                & (F.col("qty") == F.col("k_quantity")),
                "left_semi",
            )
            .select("order_id")
            .distinct()
        )
        matched = materialize(matched)
        affected = trx.join(matched, "order_id", "left_semi")
        all_tracked = self.tracked.rows(before_epoch=epoch + 1).distinct()
        rows = orders.reconciled_orders(orders.latest_tracking(orders.reconcile_purchases(affected, all_tracked)))
        self.reconciled.write(materialize(rows), matched, epoch)
        return matched

    def update_credits(self, new_touches: DataFrame, changed_orders: DataFrame, epoch: int) -> DataFrame:
        """Recompute the winners of orders whose rows changed or whose visitors clicked anew."""
        rec = materialize(self.reconciled.current(epoch + 1))
        visitors = new_touches.select("visitor_id", "site").distinct()
        by_visitor = rec.join(visitors, ["visitor_id", "site"], "left_semi").select("order_id")
        affected = materialize(by_visitor.unionByName(changed_orders.select("order_id")).distinct())
        order_rows = materialize(rec.join(affected, "order_id", "left_semi"))
        their_touches = materialize(credit.ordered_touches(self.touches.rows(before_epoch=epoch + 1), order_rows))
        wins = credit.winning_touches(their_touches, order_rows, self.cfg).select(*TOUCH_COLUMNS, *DETAIL_ORDER_COLUMNS)
        self.credits.write(materialize(wins), affected, epoch)
        return affected

    def update_report(self, new_touches: DataFrame, affected_orders: DataFrame, epoch: int) -> None:
        """Recompute the report groups of new touches and of old and new winners of changed orders."""
        before = self.credits.current(epoch).join(affected_orders, "order_id", "left_semi")
        after = self.credits.current(epoch + 1)
        groups = materialize(
            new_touches.select(*GROUP_KEYS)
            .unionByName(before.select(*GROUP_KEYS))
            .unionByName(after.join(affected_orders, "order_id", "left_semi").select(*GROUP_KEYS))
            .distinct()
        )
        group_touches = join_null_safe(self.touches.rows(before_epoch=epoch + 1), groups, GROUP_KEYS, "left_semi")
        credited = credit.credited_rows(join_null_safe(after, groups, GROUP_KEYS, "left_semi"), self.cfg)
        rows = report.attribution_report(group_touches, credited, self.cfg.horizons)
        self.report.write(materialize(rows), groups.withColumnRenamed("session_date", "event_date"), epoch)


def _tagged_inputs(spark: SparkSession, data_dir: str, cfg: AttributionConfig, with_sessions: bool) -> DataFrame:
    """The tracking stream (and the session stream) as one stream of tagged rows."""
    tracked = read_stream(spark, data_dir, "tracked_purchases", cfg)
    tracked = tracked.where(analytics_scope(tracked, cfg)).select(
        *[c for c in TRACKED_COLUMNS if c != "item_id"], normalize_code(F.col("item_id")).alias("item_id")
    )
    parts = [tracked.select(F.lit("t").alias("_src"), F.struct(*TRACKED_COLUMNS).alias("t"))]
    if with_sessions:
        sessions = _scoped_sessions(read_stream(spark, data_dir, "web_sessions", cfg), cfg)
        parts.append(sessions.select(F.lit("s").alias("_src"), F.struct(*sessions.columns).alias("s")))
    if len(parts) == 1:
        return parts[0]
    t_type = parts[0].schema["t"].dataType
    s_type = parts[1].schema["s"].dataType
    return parts[0].withColumn("s", F.lit(None).cast(s_type)).unionByName(
        parts[1].withColumn("t", F.lit(None).cast(t_type))
    )


def _incremental(
    spark: SparkSession, data_dir: str, as_of, cfg: AttributionConfig | None, job: str, stage: str
) -> IncrementalAttribution:
    p = _batch_plan(spark, data_dir, as_of, cfg)
    root = state_dir(spark, job, data_dir, p.cfg)
    state = IncrementalAttribution(spark, os.path.join(root, "state"), p)
    with_sessions = stage != "reconciled"
    stream = _tagged_inputs(spark, data_dir, p.cfg, with_sessions)

    def step(batch: DataFrame, epoch: int) -> None:
        new_tracked = state.add_tracked(batch.where(F.col("_src") == "t").select("t.*"), epoch)
        changed = state.update_reconciled(new_tracked, epoch)
        if with_sessions:
            new_touches = state.add_touches(batch.where(F.col("_src") == "s").select("s.*"), epoch)
            affected = state.update_credits(new_touches, changed, epoch)
            if stage == "report":
                state.update_report(new_touches, affected, epoch)

    _run(stream.writeStream.foreachBatch(step), os.path.join(root, "checkpoint"))
    return state


def stream_reconciled_orders(spark: SparkSession, data_dir: str, as_of=None, cfg: AttributionConfig | None = None) -> DataFrame:
    """Reconciled orders kept current as tracking lines arrive; an order's rows are replaced as a whole."""
    state = _incremental(spark, data_dir, as_of, cfg, "reconciled_orders", "reconciled")
    return state.reconciled.current().select(RECONCILED_COLUMNS)


def stream_last_touch(spark: SparkSession, data_dir: str, as_of=None, cfg: AttributionConfig | None = None) -> DataFrame:
    """Each tracked order's winning touches, re-credited when a late touch or tracking line changes them."""
    state = _incremental(spark, data_dir, as_of, cfg, "last_touch", "credit")
    return state.credits.current().select(PAIR_COLUMNS).distinct()


def stream_attribution_report(spark: SparkSession, data_dir: str, as_of=None, cfg: AttributionConfig | None = None) -> DataFrame:
    """The report kept current as both streams arrive; changed groups are restated, not added to."""
    state = _incremental(spark, data_dir, as_of, cfg, "attribution_report", "report")
    return state.report.current()


def stream_report_watermarked(
    spark: SparkSession,
    data_dir: str,
    as_of=None,
    cfg: AttributionConfig | None = None,
    lateness_hours: int = 0,
) -> DataFrame:
    """Emit each day's report rows once, when the event-time watermark passes the day's end plus the longest horizon.

    The watermark is the newest touch or tracking time seen, less
    ``lateness_hours``. A day is closed once the watermark has passed, whether or not it
    had rows: sessions of a closed day that arrive later are dropped, and later changes to
    its groups are not emitted again. Returns the emitted rows.
    """
    p = _batch_plan(spark, data_dir, as_of, cfg)
    root = state_dir(spark, "report_watermarked", data_dir, p.cfg)
    state = IncrementalAttribution(spark, os.path.join(root, "state"), p)
    final = AppendStore(spark, os.path.join(root, "final"), p.report.schema)
    marks = AppendStore(spark, os.path.join(root, "watermarks"), T.StructType([T.StructField("watermark", T.TimestampNTZType())]))
    stream = _tagged_inputs(spark, data_dir, p.cfg, with_sessions=True)
    closing = F.expr(f"INTERVAL {24 + max(p.cfg.horizons) + lateness_hours} HOURS")

    def closed_by(day: str, watermark: dt.datetime | None) -> F.Column:
        if watermark is None:
            return F.lit(False)
        return F.col(day).cast("timestamp_ntz") + closing <= F.lit(watermark.isoformat(sep=" ")).cast("timestamp_ntz")

    def step(batch: DataFrame, epoch: int) -> None:
        before = marks.rows(before_epoch=epoch).agg(F.max("watermark")).first()[0]
        sessions = batch.where(F.col("_src") == "s").select("s.*").where(~closed_by("date", before))
        new_tracked = state.add_tracked(batch.where(F.col("_src") == "t").select("t.*"), epoch)
        changed = state.update_reconciled(new_tracked, epoch)
        new_touches = state.add_touches(sessions, epoch)
        affected = state.update_credits(new_touches, changed, epoch)
        state.update_report(new_touches, affected, epoch)
        times = new_touches.select(F.col("touch_time").alias("t")).unionByName(new_tracked.select(F.col("track_time").alias("t")))
        newest = times.agg(F.max("t")).first()[0]
        now = max((t for t in (before, newest) if t is not None), default=None)
        if now is not None:
            marks.write(spark.createDataFrame([(now,)], marks.schema), epoch)
            due = closed_by("event_date", now) & ~closed_by("event_date", before)
            final.write(state.report.current(epoch + 1).where(due), epoch)

    _run(stream.writeStream.foreachBatch(step), os.path.join(root, "checkpoint"))
    return final.rows()
