"""Sessions to landing touches: unnest hits, keep landing clicks, derive the touch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.config import AttributionConfig
from clickcredit.functions.codes import session_key
from clickcredit.functions.devices import classify_platform
from clickcredit.functions.labels import label_target_id, label_target_type
from clickcredit.functions.times import local_hit_time

TOUCH_COLUMNS = [
    "session_date",
    "touch_time",
    "site",
    "visitor_id",
    "session_id",
    "event_label",
    "platform",
    "target_id",
    "target_type",
]

# The eight touch columns that identify a credited touch (all but the session).
TOUCH_KEYS = [c for c in TOUCH_COLUMNS if c != "session_id"]

# What the report groups touches by.
GROUP_KEYS = ["event_label", "platform", "site", "session_date"]

# Tasks that share the touches of one part of the sessions' files (128 MB by default).
TASKS_PER_SPLIT = 4


def explode_hits(sessions: DataFrame, with_index: bool = False) -> DataFrame:
    """One row per hit (column ``hit``); sessions with NULL or empty hits vanish.

    With ``with_index`` the 0-based position is kept as ``hit_index``.
    """
    keep = [c for c in sessions.columns if c != "hits"]
    if with_index:
        return sessions.select(*keep, F.posexplode("hits").alias("hit_index", "hit")).withColumn(
            "hit_index", F.col("hit_index").cast("bigint")
        )
    return sessions.select(*keep, F.explode("hits").alias("hit"))


def is_landing_hit(hit: Column, cfg: AttributionConfig) -> Column:
    """Literal, case-sensitive action, category and label tests; a NULL field fails."""
    label = hit["event"]["label"]
    label_test = None
    for part in cfg.label_contains:
        cond = label.contains(part)
        label_test = cond if label_test is None else (label_test | cond)
    return (
        hit["event"]["action"].contains(cfg.action_contains)
        & hit["event"]["category"].contains(cfg.category_contains)
        & label_test
    )


def filter_landing_hits(hits: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Keep landing clicks among exploded hits (a multiset: repeats stay)."""
    return hits.where(is_landing_hit(F.col("hit"), cfg))


def touch_projection(cfg: AttributionConfig) -> list[Column]:
    """The nine touch columns derived from one landing hit of a session."""
    hit = F.col("hit")
    label = hit["event"]["label"]
    return [
        F.col("date").alias("session_date"),
        local_hit_time(F.col("site"), F.col("visit_start"), hit["time_ms"], cfg.markets).alias("touch_time"),
        F.col("site"),
        F.col("visitor_id"),
        session_key(F.col("visitor_id"), F.col("visit_start")).alias("session_id"),
        label.alias("event_label"),
        classify_platform(
            hit["app"]["name"], hit["custom_dimensions"], cfg.app_platforms, cfg.device_platforms, cfg.device_dimension
        ).alias("platform"),
        label_target_id(label, cfg.deal_prefix_length).alias("target_id"),
        label_target_type(label).alias("target_type"),
    ]


def landing_hit_rows(sessions: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """One touch-shaped row per landing hit element, before de-duplication.

    Hits are unnested before they are filtered: both steps are then compiled, which costs less
    than a filter inside the array.
    """
    return filter_landing_hits(explode_hits(sessions), cfg).select(touch_projection(cfg))


def landing_touches(sessions: DataFrame, cfg: AttributionConfig, tasks: int | None = None) -> DataFrame:
    """Distinct landing touches of scoped sessions (identical hits become one touch).

    Repeated sessions and exact repeat hits collapse here. Rows are dealt by report group, so one
    heavy visitor does not land in one task, and what is counted per group shuffles little more
    than the groups. Even a label with every click spreads over its days, markets and platforms.
    The target follows from the label, so it is added to the distinct rows. ``tasks`` fixes the
    number of tasks; without it Spark chooses.
    """
    hits = landing_hit_rows(sessions, cfg).drop("target_id", "target_type")
    dealt = hits.repartition(*GROUP_KEYS) if tasks is None else hits.repartition(tasks, *GROUP_KEYS)
    label = F.col("event_label")
    target = {"target_id": label_target_id(label, cfg.deal_prefix_length), "target_type": label_target_type(label)}
    return dealt.distinct().withColumns(target).select(*TOUCH_COLUMNS)


def dedupe_touches(sessions: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Distinct touches with ``hit_count``: how many landing hit elements produced each."""
    return landing_hit_rows(sessions, cfg).groupBy(*TOUCH_COLUMNS).agg(F.count(F.lit(1)).alias("hit_count"))
