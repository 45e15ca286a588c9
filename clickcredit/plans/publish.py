"""Publishing the report: a date-partitioned table, clustered, described, replaceable.

The report is computed and checkpointed first, so a failing run (for example a
repeated device dimension) raises before the table is touched. The write is a
static overwrite of the whole table, so dates that left the window disappear;
restating recent days is a dynamic overwrite of only those partitions.

``publish_version`` suits readers who must never meet a table being written: the published
name is a view, every report is a new table, and one catalog change moves the view.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.config import REPORT_DESCRIPTION
from clickcredit.session import WAREHOUSE_CONF, materialize

PARTITION_COLUMN = "event_date"
CLUSTER_COLUMNS = ("site", "platform")


def default_location(spark: SparkSession, table: str) -> str:
    """Where a published table lives when no location is given: the warehouse directory."""
    return os.path.join(spark.conf.get(WAREHOUSE_CONF), table.replace(".", "_"))


def clustered(report: DataFrame) -> DataFrame:
    """Rows dealt to tasks in storage order: by date, then market, platform and label.

    A date with many rows spreads over several tasks and files, which are still in order.
    """
    order = [c for c in (PARTITION_COLUMN, *CLUSTER_COLUMNS, "event_label") if c in report.columns]
    return report.repartitionByRange(*order).sortWithinPartitions(*order)


@contextmanager
def overwrite_mode(spark: SparkSession, mode: str) -> Iterator[None]:
    """Run overwrites in ``static`` or ``dynamic`` mode, whatever the session's own setting.

    A writer option would be stored with the table and reach later writes, and inserts
    ignore it.
    """
    name = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(name)
    spark.conf.set(name, mode)
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def set_description(spark: SparkSession, table: str, description: str) -> None:
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('comment' = {_literal(description)})")


def table_description(spark: SparkSession, table: str) -> str | None:
    """The description stored with a published table."""
    return spark.catalog.getTable(table).description


def write_replace_partitioned(report: DataFrame, table: str, location: str | None = None, cluster: bool = True) -> DataFrame:
    """Replace the whole table with ``report``, partitioned by event date; returns the table."""
    spark = report.sparkSession
    location = location or default_location(spark, table)
    staged = materialize(report)
    laid_out = clustered(staged) if cluster else staged.repartitionByRange(PARTITION_COLUMN, "event_label")
    with overwrite_mode(spark, "static"):
        (
            laid_out.write.mode("overwrite")
            .format("parquet")
            .partitionBy(PARTITION_COLUMN)
            .option("path", location)
            .saveAsTable(table)
        )
    spark.catalog.refreshTable(table)
    return spark.table(table)


def publish_report(
    report: DataFrame, table: str, location: str | None = None, description: str = REPORT_DESCRIPTION
) -> DataFrame:
    """Replace, cluster and describe the published report table; returns the table."""
    out = write_replace_partitioned(report, table, location, cluster=True)
    set_description(report.sparkSession, table, description)
    return out


def write_version(report: DataFrame, view: str, description: str = REPORT_DESCRIPTION) -> str:
    """Write ``report`` as a new table beside what ``view`` shows; returns the table's name."""
    table = f"{view}_{uuid4().hex}"
    publish_report(report, table, description=description)
    return table


def show_version(spark: SparkSession, view: str, table: str, description: str = REPORT_DESCRIPTION) -> DataFrame:
    """Let readers of ``view`` see ``table``, in one change of the catalog; returns the view.

    ``CREATE OR REPLACE VIEW`` would drop the view first, so an existing one is altered. Tables
    shown before stay, since readers may still be using them.
    """
    if spark.catalog.tableExists(view):
        spark.sql(f"ALTER VIEW {view} AS SELECT * FROM {table}")
    else:
        spark.sql(f"CREATE VIEW {view} COMMENT {_literal(description)} AS SELECT * FROM {table}")
    return spark.table(view)


def show_rejected(spark: SparkSession, view: str, table: str, broken: list[str]) -> None:
    """Keep ``table`` readable as ``<view>_rejected``, with the rules it broke in ``broken_rules``."""
    rules = _literal(", ".join(broken))
    spark.sql(f"CREATE OR REPLACE VIEW {view}_rejected AS SELECT *, {rules} AS broken_rules FROM {table}")


def restate_partitions(report: DataFrame, table: str, dates: list[dt.date]) -> DataFrame:
    """Replace exactly the ``dates`` partitions of ``table`` with ``report``'s rows for them.

    Dates with new rows are rewritten by a dynamic partition overwrite; dates
    without new rows are emptied by a static overwrite with no rows. All other
    partitions are left as they are. Rerunning gives the same table.
    """
    spark = report.sparkSession
    columns = spark.table(table).columns
    lo, hi = min(dates), max(dates)
    fresh = materialize(report.where(F.col(PARTITION_COLUMN).between(F.lit(lo), F.lit(hi))))
    present = {r[PARTITION_COLUMN] for r in fresh.select(PARTITION_COLUMN).distinct().collect()}
    if present:
        with overwrite_mode(spark, "dynamic"):
            clustered(fresh).select(*columns).write.insertInto(table, overwrite=True)
    data_columns = [c for c in columns if c != PARTITION_COLUMN]
    empty_view = "_clickcredit_no_rows"
    spark.createDataFrame([], fresh.select(*data_columns).schema).createOrReplaceTempView(empty_view)
    try:
        for day in sorted(set(dates) - present):
            spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION ({PARTITION_COLUMN} = DATE'{day.isoformat()}') "
                f"SELECT {', '.join(data_columns)} FROM {empty_view}"
            )
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({PARTITION_COLUMN} = DATE'{day.isoformat()}')")
    finally:
        spark.catalog.dropTempView(empty_view)
    spark.catalog.refreshTable(table)
    return spark.table(table)
