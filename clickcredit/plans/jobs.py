"""Table jobs: each takes a session and the folder holding the four inputs.

Every job reads ``order_facts``, ``packs``, ``tracked_purchases`` and
``web_sessions`` (as ``<name>.parquet`` under ``data_dir``) with their declared
schemas and returns a DataFrame; nothing is collected to the driver. ``as_of``
defaults to the day after the newest session date (see ``resolve_as_of``).
Jobs that publish a table write it under the session's warehouse directory
unless a location is given, and return the table read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.config import AttributionConfig
from clickcredit.config import to_date as as_date
from clickcredit.functions.codes import item_key, normalize_code, session_key, transaction_key
from clickcredit.functions.devices import classify_platform, custom_dimension
from clickcredit.functions.labels import label_target_id, label_target_type, safe_int
from clickcredit.functions.money import order_gmv, revenue_from_micros
from clickcredit.functions.targets import in_deals
from clickcredit.functions.times import elapsed_hours, local_hit_time
from clickcredit.operators import audits, credit, cross_device, estimates, journeys, overlaps, report, touches, visits
from clickcredit.operators.touches import explode_hits, is_landing_hit
from clickcredit.plans import publish
from clickcredit.plans.pipeline import AttributionPlan, daily_plans
from clickcredit.session import configure, materialize
from clickcredit.sources.scans import date_in_window, flatten_orders, valid_orders
from clickcredit.sources.tables import InputTables, read_inputs

REPORT_TABLE = "landing_attribution"
AUDIENCE_TABLE = "landing_audiences"


def plan(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None, cfg: AttributionConfig | None = None) -> AttributionPlan:
    configure(spark)
    base = cfg or AttributionConfig()
    if as_of is not None:
        base = base.with_as_of(as_of)
    return AttributionPlan.build(read_inputs(spark, data_dir), base)


def _inputs(spark: SparkSession, data_dir: str) -> InputTables:
    configure(spark)
    return read_inputs(spark, data_dir)


# Headline relations ------------------------------------------------------------


def attribution_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per label, platform, market and session date: sessions and credited outcomes per horizon."""
    return plan(spark, data_dir, as_of).report


def reconciled_orders(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Valid window orders joined to their latest analytics tracking rows."""
    return plan(spark, data_dir, as_of).reconciled_orders


def landing_touches(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Distinct landing clicks with session key, local time, platform and target."""
    return plan(spark, data_dir, as_of).touches


def attribution_detail(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every touch once per order it wins (or once uncredited), with GMV and horizon flags."""
    return plan(spark, data_dir, as_of).detail


# Scans ----------------------------------------------------------------------------


def scan_orders(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return plan(spark, data_dir, as_of).orders


def scan_packs(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return plan(spark, data_dir, as_of).packs


def scan_tracked_purchases(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return plan(spark, data_dir, as_of).tracked


def scan_sessions(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return plan(spark, data_dir, as_of).sessions


def rolling_window(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Rows per input whose window date falls in the trailing window (repeats count)."""
    p = plan(spark, data_dir, as_of)
    dated = [
        ("order_facts", p.inputs.order_facts, F.col("order_date")),
        ("packs", p.inputs.packs, F.to_date(F.col("created_at"))),
        ("tracked_purchases", p.inputs.tracked_purchases, F.col("date")),
        ("web_sessions", p.inputs.web_sessions, F.col("date")),
    ]
    parts = [
        df.agg(F.count(F.when(date_in_window(col, p.cfg), F.lit(1))).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows").cast("bigint")
        )
        for name, df, col in dated
    ]
    return reduce(DataFrame.unionByName, parts)


def project_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order row with item, buyer and category fields flattened (raw site)."""
    of = _inputs(spark, data_dir).order_facts
    return of.select(*flatten_orders(of), "status", F.col("item.supermarket").alias("supermarket"))


def filter_valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supermarket orders whose status is not the excluded one (exact test; NULL fails)."""
    cfg = AttributionConfig()
    of = _inputs(spark, data_dir).order_facts
    return of.where((F.col("item.supermarket") == F.lit(True)) & (F.col("status") != F.lit(cfg.excluded_status))).select(
        "order_id", "status"
    )


def filter_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows passing each input's market (and business unit) test, per surviving spelling."""
    cfg = AttributionConfig()
    t = _inputs(spark, data_dir)
    orders = (
        t.order_facts.select(normalize_code(F.col("site")).alias("site"))
        .where(F.col("site").isin(cfg.market_codes))
        .groupBy("site")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("table_name", F.lit("order_facts"))
    )
    parts = [orders]
    for name, df in (("tracked_purchases", t.tracked_purchases), ("web_sessions", t.web_sessions)):
        parts.append(
            df.where(F.col("site").isin(cfg.market_codes) & (F.col("business_unit") == F.lit(cfg.business_unit)))
            .groupBy("site")
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("table_name", F.lit(name))
        )
    return reduce(DataFrame.unionByName, parts).select("table_name", "site", F.col("rows").cast("bigint"))


def _hit_rows(sessions: DataFrame) -> DataFrame:
    hits = explode_hits(sessions.select("date", "site", "visitor_id", "visit_start", "hits"), with_index=True)
    return hits


def _flat_hit_columns():
    hit = F.col("hit")
    return [
        "date",
        "site",
        "visitor_id",
        "visit_start",
        "hit_index",
        hit["time_ms"].alias("time_ms"),
        hit["event"]["category"].alias("category"),
        hit["event"]["action"].alias("action"),
        hit["event"]["label"].alias("label"),
        hit["app"]["name"].alias("app_name"),
    ]


def explode_hits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hit of every session (NULL or empty hit arrays give none)."""
    return _hit_rows(_inputs(spark, data_dir).web_sessions).select(_flat_hit_columns())


def filter_landing_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits of all sessions that are supermarket landing clicks, repeats kept."""
    cfg = AttributionConfig()
    hits = _hit_rows(_inputs(spark, data_dir).web_sessions)
    return hits.where(is_landing_hit(F.col("hit"), cfg)).select(_flat_hit_columns())


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions without their hit arrays, every row kept."""
    return _inputs(spark, data_dir).web_sessions.drop("hits")


# Joins ----------------------------------------------------------------------------


def semi_join_packs(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return plan(spark, data_dir, as_of).used_packs


def resolve_transactions(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return plan(spark, data_dir, as_of).transactions.select(
        "order_id", "pack_id", "purchase_id", "transaction_id", "item_key", "qty"
    )


RECONCILE_COLUMNS = [
    "order_id",
    "transaction_id",
    "item_key",
    "visitor_id",
    "tracking_session_id",
    "track_time",
    "track_date",
    "checkout_type",
    "revenue_micros",
]


def reconcile_purchases(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return plan(spark, data_dir, as_of).reconciled_pairs.select(RECONCILE_COLUMNS)


def latest_tracking(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return plan(spark, data_dir, as_of).latest_tracking.select(RECONCILE_COLUMNS)


def join_prior_touches(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return plan(spark, data_dir, as_of).prior_touches


def match_targets(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return plan(spark, data_dir, as_of).matches


def last_touch(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return plan(spark, data_dir, as_of).last_touch


def attach_credit(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every touch joined on its eight keys to the winning credits, uncredited touches kept."""
    p = plan(spark, data_dir, as_of)
    joined = credit.with_uncredited(p.credit_touches, credit.creditable(p.last_touch))
    return joined.select(
        "session_id",
        "session_date",
        "touch_time",
        "site",
        "visitor_id",
        "event_label",
        "platform",
        "target_type",
        "target_id",
        "order_id",
        "transaction_id",
    ).distinct()


# Aggregations ---------------------------------------------------------------------


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct analytics purchase line once, compared over all columns."""
    return _inputs(spark, data_dir).tracked_purchases.distinct()


def dedupe_touches(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    p = plan(spark, data_dir, as_of)
    return touches.dedupe_touches(p.sessions, p.cfg)


def count_sessions(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return report.count_sessions(plan(spark, data_dir, as_of).touches)


def count_by_horizon(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    p = plan(spark, data_dir, as_of)
    return report.count_by_horizon(p.report, p.cfg.horizons)


def gmv_by_horizon(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    p = plan(spark, data_dir, as_of)
    return report.gmv_by_horizon(p.report, p.cfg.horizons)


def approx_attribution_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    p = plan(spark, data_dir, as_of)
    return report.approx_attribution_report(p.credit_touches, p.credited, p.cfg.horizons)


def label_conversion_rates(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per landing label and market: sessions, credited transactions and conversion per horizon."""
    p = plan(spark, data_dir, as_of)
    return report.label_conversion_rates(p.credit_touches, p.credited, p.cfg.horizons)


def approx_session_counts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return report.approx_session_counts(plan(spark, data_dir, as_of).touches)


# Column derivations over whole tables -------------------------------------------


def normalize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw market and item code with its trimmed upper-case form."""
    t = _inputs(spark, data_dir)
    sources = [
        ("order_facts.site", t.order_facts, "site"),
        ("tracked_purchases.site", t.tracked_purchases, "site"),
        ("tracked_purchases.item_id", t.tracked_purchases, "item_id"),
    ]
    parts = [
        df.select(F.col(col).alias("raw")).where(F.col("raw").isNotNull()).distinct().select(
            F.lit(name).alias("source"), "raw", normalize_code(F.col("raw")).alias("normalized")
        )
        for name, df, col in sources
    ]
    return reduce(DataFrame.unionByName, parts)


def transaction_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its pack's purchase ids (all packs, no window) and transaction key."""
    t = _inputs(spark, data_dir)
    pairs = t.packs.select("pack_id", "purchase_id").distinct()
    with_pack = t.order_facts.where(F.col("pack_id").isNotNull()).select("order_id", "pack_id").join(
        pairs, "pack_id", "left"
    )
    without_pack = t.order_facts.where(F.col("pack_id").isNull()).select(
        "order_id", F.lit(None).cast("bigint").alias("purchase_id")
    )
    rows = with_pack.select("order_id", "purchase_id").unionByName(without_pack)
    return rows.select("order_id", "purchase_id", transaction_key(F.col("purchase_id"), F.col("order_id")).alias("transaction_id"))


def item_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    of = _inputs(spark, data_dir).order_facts
    return of.select("order_id", item_key(normalize_code(F.col("site")), F.col("item.id")).alias("item_key"))


def session_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _inputs(spark, data_dir).web_sessions
    return ws.select("visitor_id", "visit_start").distinct().select(
        "visitor_id", "visit_start", session_key(F.col("visitor_id"), F.col("visit_start")).alias("session_id")
    )


def revenue_from_micros_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tp = _inputs(spark, data_dir).tracked_purchases
    return (
        tp.select("revenue_micros")
        .where(F.col("revenue_micros").isNotNull())
        .distinct()
        .select("revenue_micros", revenue_from_micros(F.col("revenue_micros")).alias("revenue"))
    )


def local_hit_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cfg = AttributionConfig()
    hits = explode_hits(_inputs(spark, data_dir).web_sessions.select("site", "visit_start", "hits"))
    return (
        hits.select("site", "visit_start", F.col("hit.time_ms").alias("time_ms"))
        .distinct()
        .select(
            "site",
            "visit_start",
            "time_ms",
            local_hit_time(F.col("site"), F.col("visit_start"), F.col("time_ms"), cfg.markets).alias("touch_time"),
        )
    )


def _all_landing_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    cfg = AttributionConfig()
    hits = explode_hits(_inputs(spark, data_dir).web_sessions.select("visitor_id", "visit_start", "hits"))
    return hits.where(is_landing_hit(F.col("hit"), cfg))


def custom_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web landing hits (no app) per device dimension value; a repeated dimension fails."""
    cfg = AttributionConfig()
    web = _all_landing_hits(spark, data_dir).where(F.col("hit.app").isNull())
    return (
        web.select(custom_dimension(F.col("hit.custom_dimensions"), cfg.device_dimension).alias("device"))
        .groupBy("device")
        .agg(F.count(F.lit(1)).cast("bigint").alias("hits"))
    )


def classify_platform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cfg = AttributionConfig()
    hit = F.col("hit")
    return _all_landing_hits(spark, data_dir).select(
        "visitor_id",
        "visit_start",
        hit["time_ms"].alias("time_ms"),
        hit["event"]["label"].alias("event_label"),
        classify_platform(
            hit["app"]["name"], hit["custom_dimensions"], cfg.app_platforms, cfg.device_platforms, cfg.device_dimension
        ).alias("platform"),
    )


def _landing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _all_landing_hits(spark, data_dir)
        .select(F.col("hit.event.label").alias("event_label"))
        .where(F.col("event_label").isNotNull())
        .distinct()
    )


def label_target_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cfg = AttributionConfig()
    return _landing_labels(spark, data_dir).select(
        "event_label", label_target_id(F.col("event_label"), cfg.deal_prefix_length).alias("target_id")
    )


def label_target_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _landing_labels(spark, data_dir).select("event_label", label_target_type(F.col("event_label")).alias("target_type"))


def safe_int_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = label_target_id_job(spark, data_dir).select("target_id").where(F.col("target_id").isNotNull()).distinct()
    return ids.select("target_id", safe_int(F.col("target_id")).alias("target_num"))


def in_deals_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per tracked order and deal clicked by its visitor: whether the deal is among the item's deals."""
    p = plan(spark, data_dir, as_of)
    deals_clicked = (
        p.credit_touches.where(F.col("target_type") == F.lit("DEAL"))
        .select("visitor_id", "site", safe_int(F.col("target_id")).alias("deal_num"))
        .where(F.col("deal_num").isNotNull())
        .distinct()
    )
    orders = p.credit_orders.select("order_id", "visitor_id", "site", "deals").distinct()
    return (
        orders.join(deals_clicked, ["visitor_id", "site"], "inner")
        .select("order_id", "deal_num", in_deals(F.col("deal_num"), F.col("deals")).alias("in_deals"))
        .distinct()
    )


def order_gmv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    of = _inputs(spark, data_dir).order_facts
    return of.select(
        "order_id", order_gmv(F.col("gmv_flag"), F.col("item.qty"), F.col("item.unit_price"), F.col("usd_ratio")).alias("gmv")
    )


def horizon_flags(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Whole hours from winning touch to purchase per credited order, and the horizon flags."""
    p = plan(spark, data_dir, as_of)
    hours = elapsed_hours(F.col("touch_time"), F.col("track_time"))
    return (
        p.last_touch.select("order_id", "touch_time", "track_time")
        .distinct()
        .select(
            "order_id",
            "touch_time",
            "track_time",
            hours.alias("elapsed_hours"),
            *[(hours <= F.lit(h)).alias(f"within_{h}h") for h in p.cfg.horizons],
        )
    )


# Diagnostics ----------------------------------------------------------------------


def unattributed_orders(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    p = plan(spark, data_dir, as_of)
    return audits.unattributed_orders(p.credit_orders, p.credited, p.last_touch)


def reconciliation_misses(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    p = plan(spark, data_dir, as_of)
    return audits.reconciliation_misses(p.transactions, p.reconciled_pairs, p.tracked)


def tied_tracking_rows(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return audits.tied_tracking_rows(plan(spark, data_dir, as_of).latest_tracking.select(RECONCILE_COLUMNS))


def pack_purchase_fanout(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    p = plan(spark, data_dir, as_of)
    return audits.pack_purchase_fanout(p.used_packs, p.orders)


def ambiguous_device_hits(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    p = plan(spark, data_dir, as_of)
    return audits.ambiguous_device_hits(p.sessions, p.cfg)


def unconvertible_labels(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return audits.unconvertible_labels(plan(spark, data_dir, as_of).touches)


def daily_order_gmv(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return audits.daily_order_gmv(plan(spark, data_dir, as_of).reconciled_orders)


def attribution_coverage(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    p = plan(spark, data_dir, as_of)
    return audits.attribution_coverage(p.credit_orders, p.credited)


def input_drop_audit(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Rows each scan drops, by the first scope rule that rejects them."""
    p = plan(spark, data_dir, as_of)
    cfg, t = p.cfg, p.inputs
    markets = cfg.market_codes
    parts = [
        audits.drop_counts(
            "order_facts",
            t.order_facts,
            [
                ("out_of_window", date_in_window(F.col("order_date"), cfg)),
                ("market", normalize_code(F.col("site")).isin(markets)),
                ("not_supermarket", F.col("item.supermarket") == F.lit(True)),
                ("status", F.col("status") != F.lit(cfg.excluded_status)),
            ],
            None,
        ),
        audits.drop_counts(
            "packs",
            t.packs,
            [("out_of_window", date_in_window(F.to_date(F.col("created_at")), cfg))],
            ["pack_id", "purchase_id"],
        ),
        audits.drop_counts(
            "tracked_purchases",
            t.tracked_purchases.withColumn("_item", normalize_code(F.col("item_id"))),
            [
                ("out_of_window", date_in_window(F.col("date"), cfg)),
                ("business_unit", F.col("business_unit") == F.lit(cfg.business_unit)),
                ("market", F.col("site").isin(markets)),
            ],
            ["date", "site", "visitor_id", "session_id", "track_time", "transaction_id", "checkout_type", "quantity", "revenue_micros", "_item"],
        ),
        audits.drop_counts(
            "web_sessions",
            t.web_sessions,
            [
                ("out_of_window", date_in_window(F.col("date"), cfg)),
                ("business_unit", F.col("business_unit") == F.lit(cfg.business_unit)),
                ("market", F.col("site").isin(markets)),
            ],
            None,
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def heavy_visitors(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return audits.heavy_visitors(plan(spark, data_dir, as_of).touches)


def touch_to_order_hours(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    p = plan(spark, data_dir, as_of)
    return audits.touch_to_order_hours(p.last_touch, p.credit_orders)


def touch_to_order_hour_quantiles(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    p = plan(spark, data_dir, as_of)
    return audits.touch_to_order_hour_quantiles(p.last_touch, p.credit_orders)


def approx_top_labels(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return audits.approx_top_labels(plan(spark, data_dir, as_of).touches)


# Beyond last-touch credit -----------------------------------------------------------


def visitor_touch_paths(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per credited order and label: the visitor's touches before the credited one."""
    p = plan(spark, data_dir, as_of)
    return journeys.touch_paths(p.credit_touches, p.credit_orders, p.credited, p.cfg)


def credit_model_comparison(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per market and label: what last-touch, first-touch and evenly shared credit give it."""
    p = plan(spark, data_dir, as_of)
    return journeys.credit_models(p.credit_touches, p.credit_orders, p.credited, p.cfg)


def link_target_sales(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per market and category or deal: clicking sessions, sales, and sales that its links earned."""
    p = plan(spark, data_dir, as_of)
    return journeys.link_target_sales(p.credit_touches, p.credit_orders, p.credited)


def new_buyer_credit(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per market and label: credited buyers, and those whose first order came through it."""
    p = plan(spark, data_dir, as_of)
    return journeys.new_buyer_credit(p.credited, valid_orders(p.inputs.order_facts, p.cfg))


def cross_device_credit(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Orders without credit, with their buyer's latest matching click under another visitor id."""
    p = plan(spark, data_dir, as_of)
    return cross_device.cross_device_credit(p.credit_touches, p.credit_orders, p.credited, p.cfg)


def mature_report_estimate(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The report's 168-hour measures, with the final values to expect for recent days."""
    p = plan(spark, data_dir, as_of)
    return estimates.mature_report(materialize(p.report), p.credited, p.cfg.as_of)


def conversion_intervals(spark: SparkSession, data_dir: str, as_of=None, min_visitors: int = 30) -> DataFrame:
    """Per market and label: transactions per session, with a 95 % confidence interval."""
    p = plan(spark, data_dir, as_of)
    return estimates.conversion_intervals(p.credit_touches, p.credited, min_visitors)


def conversion_shifts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per market and label: the day after which its conversion changed most."""
    p = plan(spark, data_dir, as_of)
    return estimates.conversion_shifts(p.credit_touches, p.credited, p.cfg.as_of, p.cfg.lookback_days)


def click_bursts(spark: SparkSession, data_dir: str, as_of=None, max_clicks: int = 15) -> DataFrame:
    """Visitors who click more landing links within ten minutes than a person would, with their orders."""
    p = plan(spark, data_dir, as_of)
    return visits.click_bursts(p.touches, p.reconciled_orders, max_clicks)


def rebuilt_visits(spark: SparkSession, data_dir: str, as_of=None, minutes: int = 30) -> DataFrame:
    """Visits rebuilt from single hits by a gap, compared with the given ones."""
    p = plan(spark, data_dir, as_of)
    return visits.rebuilt_visits(materialize(visits.hit_moments(p.sessions, minutes)), minutes)


def audience_overlap(
    spark: SparkSession,
    data_dir: str,
    as_of=None,
    from_date=None,
    to_date=None,
    min_shared: int = 3,
    table: str = AUDIENCE_TABLE,
) -> DataFrame:
    """Pairs of links that reach the same visitors, from the stored daily audiences.

    Stores the window's days first; days stored by earlier runs stay, so the range may begin
    before the window. ``stored_audience_overlap`` answers further ranges without any session.
    """
    p = plan(spark, data_dir, as_of)
    lo, hi = p.cfg.window
    audiences = overlaps.daily_audiences(p.touches)
    if spark.catalog.tableExists(table):
        publish.restate_partitions(audiences, table, [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)])
    else:
        publish.write_replace_partitioned(audiences, table)
    return stored_audience_overlap(spark, from_date or lo, to_date or hi, min_shared, table)


def stored_audience_overlap(
    spark: SparkSession, from_date, to_date, min_shared: int = 3, table: str = AUDIENCE_TABLE
) -> DataFrame:
    """As ``audience_overlap``, for any range of days that are stored already."""
    return overlaps.audience_overlap(spark.table(table), as_date(from_date), as_date(to_date), min_shared)


def bought_together(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per market, which categories are bought in one purchase, and how much more often than by chance."""
    return overlaps.bought_together(plan(spark, data_dir, as_of).transactions)


# Published table ------------------------------------------------------------------


def refresh_attribution_report(
    spark: SparkSession, data_dir: str, as_of=None, table: str = REPORT_TABLE, location: str | None = None
) -> DataFrame:
    """Rebuild the report for the window and publish it as the partitioned, described table."""
    p = plan(spark, data_dir, as_of)
    return publish.publish_report(p.report, table, location, p.cfg.description)


def write_report_partitions(
    spark: SparkSession, data_dir: str, as_of=None, table: str = "landing_attribution_by_date", location: str | None = None
) -> DataFrame:
    """Replace a date-partitioned table with the report; returns the table read back."""
    p = plan(spark, data_dir, as_of)
    return publish.write_replace_partitioned(p.report, table, location, cluster=False)


def write_clustered_report(
    spark: SparkSession, data_dir: str, as_of=None, table: str = "landing_attribution_clustered", location: str | None = None
) -> DataFrame:
    """As ``write_report_partitions``, rows stored by market then platform in each date."""
    p = plan(spark, data_dir, as_of)
    return publish.write_replace_partitioned(p.report, table, location, cluster=True)


def describe_report_table(spark: SparkSession, data_dir: str, as_of=None, table: str = REPORT_TABLE) -> DataFrame:
    """Publish the report, then read its stored description back as one row."""
    refresh_attribution_report(spark, data_dir, as_of, table)
    return spark.createDataFrame([(publish.table_description(spark, table),)], "description string")


def report_consistency_checks(spark: SparkSession, data_dir: str, as_of=None, table: str = REPORT_TABLE) -> DataFrame:
    """Publish the report, read the table back and count rows breaking each invariant."""
    p = plan(spark, data_dir, as_of)
    published = publish.publish_report(p.report, table, None, p.cfg.description)
    return consistency_checks(published, p.cfg)


def consistency_checks(published: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Rows of a published report that break: nested counts, positive sessions, window dates."""
    hs = sorted(cfg.horizons)
    falls = F.lit(False)
    for kind in ("transactions", "buyers", "items"):
        for a, b in zip(hs, hs[1:]):
            falls = falls | (F.col(f"{kind}_{b}h") < F.col(f"{kind}_{a}h"))
    lo, hi = cfg.window
    counts = published.agg(
        F.count(F.when(falls, F.lit(1))).alias("counts_nested"),
        F.count(F.when(F.col("total_sessions") < 1, F.lit(1))).alias("sessions_positive"),
        F.count(F.when(~F.coalesce(F.col("event_date").between(F.lit(lo), F.lit(hi)), F.lit(False)), F.lit(1))).alias(
            "window_dates"
        ),
    )
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(rule).alias("rule"), F.col(rule).cast("bigint").alias("violations"))
                    for rule in ("counts_nested", "sessions_positive", "window_dates")
                ]
            )
        ).alias("r")
    ).select("r.rule", "r.violations")


def publish_checked_report(
    spark: SparkSession, data_dir: str, as_of=None, view: str = "landing_attribution_checked"
) -> DataFrame:
    """Build the report beside the published one and switch readers to it only if it passes.

    It must break no rule of ``consistency_checks`` and have rows for every day of the window.
    Otherwise readers keep the old report, and the new one is readable as ``<view>_rejected``.
    If the very first report fails, nothing is published and this raises. Running again after a
    stop builds a new table and ends in the same way.
    """
    p = plan(spark, data_dir, as_of)
    table = publish.write_version(p.report, view, p.cfg.description)
    broken = broken_rules(spark.table(table), p.cfg)
    if not broken:
        return publish.show_version(spark, view, table, p.cfg.description)
    publish.show_rejected(spark, view, table, broken)
    if not spark.catalog.tableExists(view):
        raise ValueError(f"no report is published as {view}, and the new one breaks: {', '.join(broken)}")
    return spark.table(view)


def broken_rules(published: DataFrame, cfg: AttributionConfig) -> list[str]:
    """Names of the rules that a report breaks; ``missing_days`` if a day of the window has no rows."""
    lo, hi = cfg.window
    broken = [r["rule"] for r in consistency_checks(published, cfg).where("violations > 0").collect()]
    days = published.where(F.col("event_date").between(F.lit(lo), F.lit(hi))).agg(F.count_distinct("event_date")).first()[0]
    return broken + (["missing_days"] if days < (hi - lo).days + 1 else [])


def restate_recent_report_days(
    spark: SparkSession, data_dir: str, as_of=None, days: int = 7, table: str = REPORT_TABLE
) -> DataFrame:
    """Recompute the report for ``as_of`` and replace only the last ``days`` date partitions.

    Only the rows of these days are computed; they equal those of the whole report.
    """
    p = plan(spark, data_dir, as_of)
    if not spark.catalog.tableExists(table):
        # Nothing published yet: the first run publishes the whole window.
        return publish.publish_report(p.report, table, None, p.cfg.description)
    lo = p.cfg.as_of - dt.timedelta(days=days)
    dates = [lo + dt.timedelta(days=i) for i in range(days)]
    out = publish.restate_partitions(p.since(lo).report, table, dates)
    publish.set_description(spark, table, p.cfg.description)
    return out


def report_backfill_history(
    spark: SparkSession, data_dir: str, from_date=None, to_date=None, cfg: AttributionConfig | None = None
) -> DataFrame:
    """The report of every daily run from ``from_date`` to ``to_date``, with its ``as_of``.

    Defaults to the week of runs ending at the resolved ``as_of``.
    """
    inputs = _inputs(spark, data_dir)
    base = cfg or AttributionConfig()
    end = as_date(to_date) if to_date is not None else AttributionPlan.build(inputs, base).cfg.as_of
    start = as_date(from_date) if from_date is not None else end - dt.timedelta(days=6)
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    runs = [p.report.select(F.lit(p.cfg.as_of).alias("as_of"), "*") for p in daily_plans(inputs, base, days)]
    return reduce(DataFrame.unionByName, runs)


def report_restatement_diff(spark: SparkSession, data_dir: str, as_of=None, previous_as_of=None) -> DataFrame:
    """How the report of ``as_of`` changes what the run of ``previous_as_of`` (by default the day before) published."""
    inputs = _inputs(spark, data_dir)
    base = AttributionConfig() if as_of is None else AttributionConfig().with_as_of(as_of)
    after = AttributionPlan.build(inputs, base).cfg.as_of
    before = as_date(previous_as_of) if previous_as_of is not None else after - dt.timedelta(days=1)
    earlier, later = daily_plans(inputs, base, [before, after])
    return report.restatement_diff(earlier.report, later.report)
