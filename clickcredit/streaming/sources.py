"""Streaming reads of the analytics inputs and per-run state folders."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from clickcredit.config import AttributionConfig
from clickcredit.schemas import input_schema
from clickcredit.session import scratch_dir
from clickcredit.sources.tables import input_path


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, data_dir: str, name: str, cfg: AttributionConfig) -> DataFrame:
    """An input as a stream of its files, in file order, with the declared schema.

    A table stored as a folder streams its files; a table stored as one file is
    picked out of ``data_dir`` by name.
    """
    reader = spark.readStream.schema(input_schema(name)).option("maxFilesPerTrigger", cfg.files_per_batch)
    path = input_path(data_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(data_dir)


def state_dir(spark: SparkSession, job: str, data_dir: str, cfg: AttributionConfig) -> str:
    """Checkpoint and output folder of one streaming job over one input and ``as_of``.

    It is stable across restarts, so a stopped job resumes from its checkpoint.
    """
    key = hashlib.sha1(f"{os.path.abspath(data_dir)}|{cfg.as_of}".encode()).hexdigest()[:16]
    return os.path.join(scratch_dir(spark, "streams"), job, key)
