"""Reproducible shuffle of a corpus into equal shards."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backroom.session import materialize

FEISTEL_ROUNDS = 6


def permuted(rows: np.ndarray, total: int, seed: int) -> np.ndarray:
    """A pseudo-random permutation of 0..total-1, applied to row numbers.

    A balanced Feistel network permutes the smallest range 0..4^k-1 that holds
    `total`; a number that lands beyond `total` is sent through again until it
    falls inside (cycle walking), which keeps the map one-to-one.
    """
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    low, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = np.frombuffer(hashlib.blake2b(str(seed).encode(), digest_size=8 * FEISTEL_ROUNDS).digest(), np.uint64)
    out = rows.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> shift, out[walking] & low
        for key in keys:
            x = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((x >> np.uint64(32)) & low)
        out[walking] = (left << shift) | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add `row_number`, 0 to the number of rows - 1, in ascending order of the given columns.

    Rows are cut into ranges of about equal count, stored, and numbered inside
    each range after the sizes of the ranges before it. Rows equal in all of
    `order` are spread by a random number, so that no range can be overfull.
    """
    ranges = (
        rows.withColumn("_tie", F.rand(0)).repartitionByRange(*order, "_tie")
        .withColumn("_range", F.spark_partition_id())
    )
    ranges = materialize(ranges, "numbered-ranges")
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("n"))
    # One row per range, that is per partition: small whatever the input.
    before = sizes.select("_range", (F.sum("n").over(Window.orderBy("_range")) - F.col("n")).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order, "_tie"))
    return (
        ranges.withColumn("_inside", inside).join(F.broadcast(before), "_range")
        .withColumn("row_number", F.col("_before") + F.col("_inside") - 1)
        .drop("_range", "_tie", "_inside", "_before")
    )


def shard(rows: DataFrame, order: list[str], shards: int = 16, seed: int = 0) -> DataFrame:
    """Add `shard` (int) and `slot` (long) to every row.

    Row numbers in ascending order of the columns `order` go through a seeded
    permutation; the row with permuted number p gets shard p mod `shards` and
    slot p div `shards`. Shard sizes thus differ by one at most, slots of a
    shard run from 0 without gaps, and both can be computed for any row number
    without looking at other rows. The result depends on the set of rows and the
    seed, not on files or partitions.

    Nulls sort first. Rows equal in `order` may swap places between runs, so
    list enough columns to tell rows apart. An empty table stays empty.
    """
    numbers = materialize(numbered(rows, order), "numbered-rows")
    total = numbers.count()

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permuted(number.to_numpy(), total, seed))

    return (
        numbers.withColumn("_place", place("row_number"))
        .withColumns({"shard": (F.col("_place") % shards).cast("int"),
                      "slot": F.floor(F.col("_place") / shards).cast("long")})
        .drop("_place", "row_number")
    )
