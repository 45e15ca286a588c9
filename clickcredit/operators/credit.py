"""Credit: each order goes to the visitor's latest earlier touch on a matching target.

The production path never forms all touch/order pairs of a visitor. Orders are
exploded into their targets (three category levels and their deals) and the
latest touch per target comes from a bucketed as-of lookup; the winners are then
recovered with an equi-join on target and time, which keeps every tie.

``join_prior_touches`` and ``match_targets`` list explicit touch/order pairs. They answer
their own questions and are not used by the report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.config import AttributionConfig
from clickcredit.functions.labels import safe_int
from clickcredit.functions.money import order_gmv
from clickcredit.functions.targets import CATEGORY_LEVELS, order_targets
from clickcredit.functions.times import elapsed_hours
from clickcredit.operators.asof import asof_latest
from clickcredit.operators.touches import TOUCH_COLUMNS, TOUCH_KEYS
from clickcredit.session import materialize

TARGET_KEYS = ["visitor_id", "site", "target_type", "target_num"]

PAIR_ORDER_COLUMNS = ["order_id", "transaction_id", "tracking_session_id", "checkout_type", "track_time"]

PAIR_COLUMNS = [
    "session_id",
    "session_date",
    "touch_time",
    "site",
    "visitor_id",
    "event_label",
    "platform",
    "target_type",
    "target_id",
    *PAIR_ORDER_COLUMNS,
]

# Pairs and input rows that a task gets when pairs are listed, and rows a key may have on one side
# before it is cut into blocks.
PAIRS_PER_TASK = 4_000_000
ROWS_PER_TASK = 200_000
BLOCK_ROWS = 2_000

# Order columns carried into the detail, in output order.
DETAIL_ORDER_COLUMNS = [
    "transaction_id",
    "checkout_type",
    "tracking_session_id",
    "track_time",
    "track_date",
    "revenue",
    "unit_price",
    "gmv_flag",
    "qty",
    "usd_ratio",
    "order_date",
    "buyer_id",
    "order_id",
    "item_key",
    "pack_id",
    "id_l1",
    "name_l1",
    "id_l2",
    "name_l2",
    "id_l3",
    "name_l3",
]


def targeted_touches(touches: DataFrame) -> DataFrame:
    """Touches whose target is a category level or a deal with an integer id."""
    return (
        touches.where(F.col("target_type").isin(*CATEGORY_LEVELS, "DEAL"))
        .withColumn("target_num", safe_int(F.col("target_id")))
        .where(F.col("target_num").isNotNull())
    )


def creditable_touches(touches: DataFrame) -> DataFrame:
    """Targeted touches with a known time."""
    return targeted_touches(touches).where(F.col("touch_time").isNotNull())


def order_target_rows(orders: DataFrame) -> DataFrame:
    """Distinct (order, visitor, market, tracking time, target) rows of tracked orders."""
    return (
        orders.where(F.col("track_time").isNotNull())
        .select(
            "order_id",
            "visitor_id",
            "site",
            "track_time",
            F.explode(order_targets(F.col("id_l1"), F.col("id_l2"), F.col("id_l3"), F.col("deals"))).alias("t"),
        )
        .select("order_id", "visitor_id", "site", "track_time", "t.target_type", "t.target_num")
        .distinct()
    )


def join_prior_touches(touches: DataFrame, orders: DataFrame) -> DataFrame:
    """All pairs of a touch and a tracked order of the same visitor and market at or after it.

    This is the plain backward range join, with no target test. Its size is the number of
    pairs, so it serves analysis of that relation only.
    """
    return _prior_pairs(touches, orders, ["visitor_id", "site"])


def match_targets(touches: DataFrame, orders: DataFrame) -> DataFrame:
    """Prior-touch pairs whose touch points at the order's category level or deal.

    Targets are join keys: each order row is exploded into its distinct targets and
    equi-joined with touches on visitor, market, target type and integer id, then
    filtered on time. Equal to the either-or test, with far fewer pairs.
    """
    targets = order_targets(F.col("id_l1"), F.col("id_l2"), F.col("id_l3"), F.col("deals"))
    aimed = orders.select("visitor_id", "site", *PAIR_ORDER_COLUMNS, F.explode(targets).alias("t")).select("*", "t.*")
    return _prior_pairs(creditable_touches(touches), aimed, TARGET_KEYS)


def _prior_pairs(touches: DataFrame, orders: DataFrame, keys: list[str]) -> DataFrame:
    """Each distinct touch with each distinct order row under equal ``keys`` at or after it.

    A pair holds all columns of both rows, so distinct rows give distinct pairs, and pairs are
    never shuffled. Keys with many rows are cut into blocks on both sides, and every block of
    touches meets every block of orders: no task holds much more than ``PAIRS_PER_TASK`` pairs.
    """
    t = touches.where("touch_time is not null").select(*dict.fromkeys([*TOUCH_COLUMNS, *keys]))
    o = orders.where("track_time is not null").select(*keys, *PAIR_ORDER_COLUMNS)
    per_key = t.groupBy(*keys).agg(F.count("*").alias("_touches")).join(o.groupBy(*keys).agg(F.count("*").alias("_orders")), keys)
    sizes = materialize(per_key)
    pairs = sizes.agg(F.sum(F.col("_touches") * F.col("_orders"))).first()[0] or 0
    tasks = pairs // PAIRS_PER_TASK + t.count() // ROWS_PER_TASK + 1
    large = F.broadcast(
        sizes.where((F.col("_touches") > BLOCK_ROWS) | (F.col("_orders") > BLOCK_ROWS)).select(
            *keys, *[F.ceil(F.col(n) / BLOCK_ROWS).alias(f"{n}_blocks") for n in ("_touches", "_orders")]
        )
    )

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each distinct row in one block of its own side, once for every block of the other side."""
        block = F.pmod(F.xxhash64(*side.columns), F.coalesce(f"{own}_blocks", F.lit(1)))
        copies = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce(f"{other}_blocks", F.lit(1)) - 1))
        cut = side.join(large, keys, "left").select(*side.columns, block.alias(own), copies.alias(other))
        return cut.repartition(tasks, *keys, "_touches", "_orders").distinct()

    met = dealt(t, "_touches", "_orders").join(dealt(o, "_orders", "_touches"), [*keys, "_touches", "_orders"])
    return met.where("touch_time <= track_time").select(PAIR_COLUMNS)


def ordered_touches(touches: DataFrame, orders: DataFrame) -> DataFrame:
    """Creditable touches whose target their visitor ordered at some time; only these can win.

    Store them before ``winning_touches``, which reads its touches several times. Distinct targets
    are few beside the touches, so each task looks its touches up in them instead of sorting both.
    """
    targets = order_target_rows(orders).select(*TARGET_KEYS).distinct().hint("shuffle_hash")
    return creditable_touches(touches).join(targets, TARGET_KEYS, "left_semi").select(*TOUCH_COLUMNS)


def winning_touches(touches: DataFrame, orders: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Winning (touch, order row) pairs: the latest matching touch per order, ties kept.

    Output: the nine touch columns plus every column of the order row (prefixed
    ``o_`` where names clash).
    """
    t = creditable_touches(touches)
    probes = order_target_rows(orders)
    latest = asof_latest(
        t, probes, TARGET_KEYS, "touch_time", "track_time", "latest_touch", cfg.asof_bucket_hours
    )
    per_order = Window.partitionBy("order_id")
    winning_targets = (
        latest.where(F.col("latest_touch").isNotNull())
        .withColumn("win_time", F.max("latest_touch").over(per_order))
        .where(F.col("latest_touch") == F.col("win_time"))
        .select("order_id", *TARGET_KEYS, "win_time")
        .distinct()
    )
    wins = t.join(
        winning_targets.withColumnRenamed("win_time", "touch_time"), [*TARGET_KEYS, "touch_time"], "inner"
    ).select(*TOUCH_COLUMNS, "order_id")
    clash = ("order_id", "visitor_id", "site")
    order_rows = orders.select(
        *[F.col(c) for c in orders.columns if c not in clash], *[F.col(c).alias(f"o_{c}") for c in clash]
    )
    cond = (
        (F.col("order_id") == F.col("o_order_id"))
        & (F.col("visitor_id") == F.col("o_visitor_id"))
        & (F.col("site") == F.col("o_site"))
    )
    return wins.join(order_rows, cond, "inner").drop(*[f"o_{c}" for c in clash])


def last_touch(touches: DataFrame, orders: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Per tracked order, its latest matching touch at or before tracking, all ties kept."""
    return winning_touches(touches, orders, cfg).select(PAIR_COLUMNS).distinct()


def _any_null(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def with_uncredited(touches: DataFrame, credited: DataFrame) -> DataFrame:
    """``credited`` rows, and every touch that none of them equals on the eight touch keys.

    Credited rows already hold their touch's columns, so touches are not joined to them. The
    remaining touches get NULLs in the other columns. A NULL key equals nothing: touches with
    one skip the join.
    """
    with_null = _any_null(TOUCH_KEYS)
    rest = touches.where(~with_null).join(credited.select(*TOUCH_KEYS).distinct(), TOUCH_KEYS, "left_anti")
    uncredited = rest.unionByName(touches.where(with_null)).select(*TOUCH_COLUMNS)
    return credited.unionByName(uncredited, allowMissingColumns=True)


def creditable(wins: DataFrame) -> DataFrame:
    """Winners whose touch keys are all known; the others earn their order for nobody."""
    return wins.where(~_any_null(TOUCH_KEYS))


def credited_rows(wins: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Each credited touch with each order it won, the order's GMV and the horizon flags."""
    hours = elapsed_hours(F.col("touch_time"), F.col("track_time"))
    rows = creditable(wins).select(*TOUCH_COLUMNS, *DETAIL_ORDER_COLUMNS).distinct()
    return rows.select(
        "*",
        order_gmv(F.col("gmv_flag"), F.col("qty"), F.col("unit_price"), F.col("usd_ratio")).alias("gmv"),
        *[(hours <= F.lit(h)).alias(f"within_{h}h") for h in cfg.horizons],
    )


def attribution_detail(touches: DataFrame, orders: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Every touch once per order it wins, or once with NULL order fields; GMV and horizon flags."""
    return with_uncredited(touches, credited_rows(winning_touches(touches, orders, cfg), cfg))
