"""Compare the rows of a group with each other in bounded tasks, however large the group is.

A group of n rows is dealt into ceil(n / size) blocks. Each pair of blocks is one unit of
work, so a unit never holds more than about twice ``size`` rows, and the units of a large
group spread over the cluster. Inside a unit, rows are compared as arrays: pairs of rows
never become rows of a table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNIT = ["_group", "_low", "_high"]


def block_pairs(rows: DataFrame, group: str, n: str, id_: str, size: int) -> DataFrame:
    """``rows`` once for each block pair that needs them, dealt and sorted by unit.

    ``n`` is the column with the size of the row's group. Adds ``_group``, ``_low`` and
    ``_high``, which name the unit, and ``_block``, the row's own block.
    """
    blocks = F.ceil(F.col(n) / F.lit(size)).cast("int")
    return (
        rows.withColumn("_blocks", blocks)
        .withColumn("_block", F.pmod(F.xxhash64(id_), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("_group", F.col(group))
        .withColumn("_low", F.least("_block", "_other"))
        .withColumn("_high", F.greatest("_block", "_other"))
        .drop("_blocks", "_other")
        .repartition(*UNIT)
        .sortWithinPartitions(*UNIT)
    )


def units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of one unit at a time, from batches sorted by unit."""
    held: list[pa.RecordBatch] = []
    key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        names = np.stack([batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in UNIT])
        cuts = np.flatnonzero((names[:, 1:] != names[:, :-1]).any(axis=0)) + 1
        for start, end in zip(np.r_[0, cuts], np.r_[cuts, batch.num_rows]):
            this = tuple(names[:, start])
            if held and this != key:
                yield _joined(held)
                held = []
            key = this
            held.append(batch.slice(start, end - start))
    if held:
        yield _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def to_compare(unit: pa.RecordBatch) -> np.ndarray:
    """Which pairs this unit compares: each pair of the group's rows is true in exactly one unit."""
    block = unit.column("_block").to_numpy(zero_copy_only=False)
    low, high = unit.column("_low")[0].as_py(), unit.column("_high")[0].as_py()
    if low == high:
        return np.triu(np.ones((len(block), len(block)), bool), 1)
    return (block == low)[:, None] & (block == high)[None, :]
