"""Dense id assignment in a given order without funnelling rows into one task.

An auto-increment key hands out max(id)+1, +2, ... in arrival order. A global
`row_number()` would move every row into one partition, and
`monotonically_increasing_id` leaves gaps that depend on partitioning. Instead
rows are cut into buckets of consecutive order values; a small table of bucket
sizes gives each bucket its starting offset (a running sum), and rows are
numbered inside their bucket only.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per bucket the numbering aims at, and the bucket count limits. The
# offset table holds one row per bucket, so it never exceeds MAX_BUCKETS rows
# and is safe to broadcast.
ROWS_PER_BUCKET = 500_000
MIN_BUCKETS = 16
MAX_BUCKETS = 4096


def max_id(df: DataFrame, column: str = "id") -> int:
    """Largest stored id, 0 for an empty table (one scalar aggregate)."""
    v = df.agg(F.max(column)).first()[0]
    return int(v) if v is not None else 0


def running_count(df: DataFrame, order_cols: list[str], weight_col: str, out_col: str) -> DataFrame:
    """Add `out_col` = sum of `weight_col` over rows up to and including this
    one in `order_cols` order (a unique order), computed by buckets.

    The first order column must be integral and not NULL; its approximate quantiles bound the
    buckets, so they hold about equally many rows however the values are spread.
    A small table of bucket sums gives each bucket its offset, and rows are
    summed inside their bucket only.
    """
    first = order_cols[0]
    rows = df.count()
    if rows == 0:
        return df.withColumn(out_col, F.lit(None).cast("long"))
    buckets = min(MAX_BUCKETS, max(MIN_BUCKETS, math.ceil(rows / ROWS_PER_BUCKET)))
    bounds = set(df.approxQuantile(first, [i / buckets for i in range(1, buckets)], 0.2 / buckets))
    split = Bucketizer(splits=[-math.inf, *sorted(bounds), math.inf], inputCol="_at", outputCol="_bucket")
    bucketed = split.transform(df.withColumn("_at", F.col(first).cast("double"))).drop("_at")
    sizes = bucketed.groupBy("_bucket").agg(F.sum(weight_col).cast("long").alias("_size"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select("_bucket", (F.sum("_size").over(running) - F.col("_size")).alias("_offset"))

    within = Window.partitionBy("_bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding,
                                                                         Window.currentRow)
    return (
        bucketed.join(F.broadcast(offsets), "_bucket")
        .withColumn(out_col, (F.col("_offset") + F.sum(weight_col).over(within)).cast("long"))
        .drop("_bucket", "_offset")
    )


def assign_ids(df: DataFrame, order_cols: list[str], base: int | Column, id_col: str = "id") -> DataFrame:
    """Add `id_col` = base + 1, 2, ... following `order_cols` (a unique order)."""
    numbered = running_count(df.withColumn("_one", F.lit(1)), order_cols, "_one", "_pos").drop("_one")
    return numbered.withColumn(id_col, (base if isinstance(base, Column) else F.lit(base)) + F.col("_pos")) \
        .drop("_pos")


def rank_in_order(df: DataFrame, order_cols: list[str], col_name: str) -> DataFrame:
    """1-based dense position in `order_cols` order, computed like `assign_ids`."""
    return assign_ids(df, order_cols, 0, col_name)
