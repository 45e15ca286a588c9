"""The attribution pipeline as a composition of the operators.

``AttributionPlan`` holds the four inputs and a resolved configuration and
exposes each intermediate relation lazily; nothing runs until an action.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.config import AttributionConfig
from clickcredit.operators import credit, orders, report, touches
from clickcredit.sources.scans import (
    date_in_window,
    scan_orders,
    scan_packs,
    scan_sessions,
    scan_tracked_purchases,
)
from clickcredit.session import materialize
from clickcredit.sources.tables import InputTables


def resolve_as_of(inputs: InputTables, cfg: AttributionConfig) -> AttributionConfig:
    """Pin ``as_of``: as given, else the day after the newest session date.

    A date counts only if the day before it has sessions too, so that a row dated far in the
    future cannot move the window away from the data. The scan reads only the dates.
    """
    if cfg.as_of is not None:
        return cfg
    dates = {row["date"] for row in inputs.web_sessions.select("date").where("date is not null").distinct().collect()}
    if not dates:
        raise ValueError("web_sessions holds no dated rows; pass as_of explicitly")
    followed = {day for day in dates if day - dt.timedelta(days=1) in dates}
    return cfg.with_as_of(max(followed or dates) + dt.timedelta(days=1))


@dataclass
class AttributionPlan:
    inputs: InputTables
    cfg: AttributionConfig
    materialize: bool = True

    @classmethod
    def build(
        cls, inputs: InputTables, cfg: AttributionConfig | None = None, materialize: bool = True
    ) -> "AttributionPlan":
        return cls(inputs, resolve_as_of(inputs, cfg or AttributionConfig()), materialize)

    def seed(self, **relations: DataFrame) -> "AttributionPlan":
        """Use already computed relations (for example ``orders`` or ``touches``) in this plan."""
        unknown = set(relations) - {"orders", "packs", "tracked", "sessions", "touches", "credit_touches", "ordered_touches", "clicked"}
        if unknown:
            raise ValueError(f"cannot seed {sorted(unknown)}")
        self.__dict__.update(relations)
        return self

    def since(self, first: dt.date) -> "AttributionPlan":
        """A plan whose report holds this plan's rows of the days from ``first`` on, and no others.

        Only sessions of these days are counted. All others of the window are still read, since
        their late clicks may win an order: those after the first click of the days in question.
        Orders tracked before that click cannot be credited to these days.
        """
        day = F.col("date")
        recent = AttributionPlan(self.inputs, self.cfg, self.materialize).seed(
            orders=self.orders, packs=self.packs, sessions=self.sessions.where(day >= F.lit(first))
        )
        # As text, because a plain datetime would become a time in the session's zone.
        found = recent.marked_touches.agg(F.min("touch_time").cast("string")).first()[0]
        start = F.lit(found).cast("timestamp_ntz")
        earlier = touches.landing_touches(self.sessions.where(day < F.lit(first)), self.cfg)
        # Comparing the platform too (NULL is the least) changes nothing, but has it computed for
        # every click, so that a repeated device dimension still fails the run.
        late = F.struct("touch_time", "platform") >= F.struct(start, F.lit(None).cast("string"))
        return recent.seed(
            tracked=self.tracked.where(F.col("track_time") >= start),
            credit_touches=recent.credit_touches.unionByName(earlier.where(late)),
        )

    # Scans -----------------------------------------------------------------
    @cached_property
    def orders(self) -> DataFrame:
        return scan_orders(self.inputs.order_facts, self.cfg)

    @cached_property
    def packs(self) -> DataFrame:
        return scan_packs(self.inputs.packs, self.cfg)

    @cached_property
    def tracked(self) -> DataFrame:
        return scan_tracked_purchases(self.inputs.tracked_purchases, self.cfg)

    @cached_property
    def sessions(self) -> DataFrame:
        return scan_sessions(self.inputs.web_sessions, self.cfg)

    # Orders ----------------------------------------------------------------
    @cached_property
    def used_packs(self) -> DataFrame:
        return orders.semi_join_packs(self.packs, self.orders)

    @cached_property
    def transactions(self) -> DataFrame:
        return orders.resolve_transactions(self.orders, self.used_packs)

    @cached_property
    def reconciled_pairs(self) -> DataFrame:
        return orders.reconcile_purchases(self.transactions, self.tracked)

    @cached_property
    def latest_tracking(self) -> DataFrame:
        return orders.latest_tracking(self.reconciled_pairs)

    @cached_property
    def reconciled_orders(self) -> DataFrame:
        return orders.reconciled_orders(self.latest_tracking)

    # Touches ---------------------------------------------------------------
    @cached_property
    def touches(self) -> DataFrame:
        # As many tasks as the files ask for, so that the memory of one does not grow with them.
        splits = self.sessions.select("date").rdd.getNumPartitions()
        return touches.landing_touches(self.sessions, self.cfg, max(1, splits) * touches.TASKS_PER_SPLIT)

    # Shared inputs of the credit step ----------------------------------------
    # Touches and reconciled orders feed several joins of the credit step. They
    # are computed once into the shared checkpoint folder, so the largest input
    # (sessions) is scanned and unnested once per run, and a lost executor
    # re-reads them instead of recomputing the lineage.
    @cached_property
    def marked_touches(self) -> DataFrame:
        rows = report.mark_sessions(self.touches)
        return materialize(rows) if self.materialize else rows

    @cached_property
    def credit_touches(self) -> DataFrame:
        return self.marked_touches.select(*touches.TOUCH_COLUMNS)

    @cached_property
    def credit_orders(self) -> DataFrame:
        return materialize(self.reconciled_orders) if self.materialize else self.reconciled_orders

    # Credit ----------------------------------------------------------------
    @cached_property
    def prior_touches(self) -> DataFrame:
        return credit.join_prior_touches(self.credit_touches, self.credit_orders)

    @cached_property
    def matches(self) -> DataFrame:
        return credit.match_targets(self.credit_touches, self.credit_orders)

    @cached_property
    def ordered_touches(self) -> DataFrame:
        """The touches that can win an order; few, and read several times to find the winners."""
        rows = credit.ordered_touches(self.credit_touches, self.credit_orders)
        return materialize(rows) if self.materialize else rows

    @cached_property
    def wins(self) -> DataFrame:
        return credit.winning_touches(self.ordered_touches, self.credit_orders, self.cfg)

    @cached_property
    def last_touch(self) -> DataFrame:
        return self.wins.select(credit.PAIR_COLUMNS).distinct()

    @cached_property
    def credited(self) -> DataFrame:
        """The detail rows of touches that earned an order; few, and used by every result below."""
        rows = credit.credited_rows(self.wins, self.cfg)
        return materialize(rows) if self.materialize else rows

    @cached_property
    def detail(self) -> DataFrame:
        return credit.with_uncredited(self.credit_touches, self.credited)

    # Report ----------------------------------------------------------------
    @cached_property
    def clicked(self) -> DataFrame:
        return report.marked_groups(self.marked_touches)

    @cached_property
    def report(self) -> DataFrame:
        return report.report_of_groups(self.clicked, self.credited, self.cfg.horizons)


def daily_plans(inputs: InputTables, cfg: AttributionConfig, days: list[dt.date]) -> list[AttributionPlan]:
    """One plan per run date, sharing scans computed once for the union of their windows.

    Sessions are unnested into touches and counted per group once for all dates, and orders,
    packs and tracking lines are scoped once; each date's plan only filters them to its own
    window. Touches that no date's orders point at are left out of the credit step once, too.
    Equal to building each date's plan from the raw inputs.
    """
    first, last = min(days), max(days)
    wide_cfg = replace(cfg, as_of=last, lookback_days=cfg.lookback_days + (last - first).days)
    wide = AttributionPlan(inputs, wide_cfg)
    created = F.to_date(F.col("created_at"))
    touches_all = wide.credit_touches
    clicked_all = materialize(wide.clicked)
    orders_all = materialize(wide.orders)
    tracked_all = materialize(wide.tracked)
    packs_all = materialize(
        inputs.packs.where(date_in_window(created, wide_cfg))
        .select("pack_id", "purchase_id", created.alias("created_date"))
        .distinct()
    )
    plans = []
    for day in days:
        day_cfg = cfg.with_as_of(day)
        touches_then = touches_all.where(date_in_window(F.col("session_date"), day_cfg))
        plans.append(
            AttributionPlan(inputs, day_cfg).seed(
                touches=touches_then,
                credit_touches=touches_then,  # stored already: no copy for each date
                clicked=clicked_all.where(date_in_window(F.col("session_date"), day_cfg)),
                orders=orders_all.where(date_in_window(F.col("order_date"), day_cfg)),
                tracked=tracked_all.where(date_in_window(F.col("date"), day_cfg)),
                packs=packs_all.where(date_in_window(F.col("created_date"), day_cfg))
                .select("pack_id", "purchase_id")
                .distinct(),
            )
        )
    ordered_all = materialize(credit.ordered_touches(touches_all, reduce(DataFrame.unionByName, [p.credit_orders for p in plans])))
    for p in plans:
        p.seed(ordered_touches=ordered_all.where(date_in_window(F.col("session_date"), p.cfg)))
    return plans
