"""Keyed upsert tables on plain Parquet for streaming sinks.

Each micro-batch writes the complete new rows of the keys it changed under its
own ``_epoch`` partition, by dynamic partition overwrite, so replaying a batch
after a failure rewrites the same partition. Readers keep, for every key, the
rows of the newest epoch that mentions it; a key whose rows disappeared is
written as a single marker row with ``_present`` false.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH, PRESENT = "_epoch", "_present"


class Changelog:
    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: T.StructType):
        self.spark = spark
        self.path = path
        self.keys = keys
        self.schema = schema

    def _stored_schema(self) -> T.StructType:
        return T.StructType(
            list(self.schema.fields) + [T.StructField(PRESENT, T.BooleanType()), T.StructField(EPOCH, T.LongType())]
        )

    def _all(self) -> DataFrame:
        try:
            return self.spark.read.schema(self._stored_schema()).parquet(self.path)
        except Exception as err:  # nothing written yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], self._stored_schema())
            raise

    def current(self, before_epoch: int | None = None) -> DataFrame:
        """Rows of every key as of the end of the epochs before ``before_epoch`` (or all)."""
        rows = self._all()
        if before_epoch is not None:
            rows = rows.where(F.col(EPOCH) < F.lit(before_epoch))
        newest = Window.partitionBy(*self.keys)
        return (
            rows.withColumn("_newest", F.max(EPOCH).over(newest))
            .where((F.col(EPOCH) == F.col("_newest")) & F.col(PRESENT))
            .select(*self.schema.fieldNames())
        )

    def write(self, rows: DataFrame, changed_keys: DataFrame, epoch: int) -> None:
        """Replace the rows of ``changed_keys`` with ``rows`` (keys missing from ``rows`` are removed)."""
        payload = rows.select(*self.schema.fieldNames()).withColumn(PRESENT, F.lit(True))
        present = rows.select(*[F.col(k).alias(f"_r_{k}") for k in self.keys]).distinct()
        same_key = None
        for k in self.keys:
            cond = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
            same_key = cond if same_key is None else same_key & cond
        gone = changed_keys.select(*self.keys).distinct().join(present, same_key, "left_anti")
        markers = gone.select(
            *[
                F.col(f.name) if f.name in self.keys else F.lit(None).cast(f.dataType).alias(f.name)
                for f in self.schema.fields
            ],
            F.lit(False).alias(PRESENT),
        )
        out = payload.unionByName(markers).withColumn(EPOCH, F.lit(epoch).cast("bigint"))
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(EPOCH).parquet(self.path)


def null_safe_condition(keys: list[str], prefix: str) -> F.Column:
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"{prefix}{k}"))
        cond = c if cond is None else cond & c
    return cond


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` treating NULLs as equal (for semi and anti joins)."""
    prefix = "_r_"
    r = right.select(*[F.col(k).alias(f"{prefix}{k}") for k in keys]).distinct()
    return left.join(r, null_safe_condition(keys, prefix), how)


class AppendStore:
    """Rows added by micro-batches, one ``_epoch`` partition per batch (replay-safe)."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def _all(self) -> DataFrame:
        stored = T.StructType(list(self.schema.fields) + [T.StructField(EPOCH, T.LongType())])
        try:
            return self.spark.read.schema(stored).parquet(self.path)
        except Exception as err:  # nothing written yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], stored)
            raise

    def rows(self, before_epoch: int | None = None, only_epoch: int | None = None) -> DataFrame:
        df = self._all()
        if before_epoch is not None:
            df = df.where(F.col(EPOCH) < F.lit(before_epoch))
        if only_epoch is not None:
            df = df.where(F.col(EPOCH) == F.lit(only_epoch))
        return df.select(*self.schema.fieldNames())

    def write(self, rows: DataFrame, epoch: int) -> None:
        out = rows.select(*self.schema.fieldNames()).withColumn(EPOCH, F.lit(epoch).cast("bigint"))
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(EPOCH).parquet(self.path)
