"""Session helpers: the shared checkpoint folder and lineage cuts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Spark gives each application a new folder of its own there.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return sc.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, the same in every application.

    Without the setting it lies under the warehouse directory. On a cluster that must not be
    a machine's own disk, which other machines cannot read.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured
    warehouse = spark.conf.get(WAREHOUSE_CONF)
    if warehouse.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines share")
    return os.path.join(warehouse, "_checkpoints")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` now into the shared checkpoint folder and cut its lineage.

    Failures of the computation surface here, before anything is published, and
    a lost executor later re-reads the checkpoint instead of recomputing.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A named folder under the shared folder for job-owned state; a later application finds it again."""
    return os.path.join(shared_dir(spark), name)


def configure(spark: SparkSession) -> SparkSession:
    """Session settings the jobs rely on.

    * Adaptive execution, with skew-join splitting, re-plans joins and partition
      counts from real sizes at runtime.
    * A union no longer claims its children's common hash partitioning: with
      adaptive execution each child's shuffle may be coalesced to a different
      number of partitions, and a union that reports one partitioning then fails
      at runtime ("Can't zip RDDs with unequal numbers of partitions").
    """
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")
    return spark
