"""Read the raw inputs from storage with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickcredit.schemas import input_schema

INPUT_NAMES = ("order_facts", "packs", "tracked_purchases", "web_sessions")


def input_path(data_dir: str, name: str) -> str:
    """Location of one input under ``data_dir``: ``<name>.parquet`` (a file or a folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input with its declared schema (no inference, nested fields pruned by Spark)."""
    return spark.read.schema(input_schema(name)).parquet(input_path(data_dir, name))


@dataclass(frozen=True)
class InputTables:
    """The four raw inputs of the job, as DataFrames with the declared schemas."""

    order_facts: DataFrame
    packs: DataFrame
    tracked_purchases: DataFrame
    web_sessions: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "InputTables":
        return cls(**{name: read_input(spark, data_dir, name) for name in INPUT_NAMES})


def read_inputs(spark: SparkSession, data_dir: str) -> InputTables:
    return InputTables.load(spark, data_dir)
