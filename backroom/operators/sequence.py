"""Position and previous row within a key, without one task per key.

`row_number()` and `lag()` over `Window.partitionBy(key)` put every row of a
key into one task; a key holding a third of all rows then runs a third of the
work alone. Here rows of a key are cut into consecutive time chunks. Each chunk
is numbered by its own window task; a small table with one row per (key,
chunk) supplies the chunk's starting offset (a running sum of chunk sizes) and
the last row of the previous chunk (for the chunk's first `lag`). The result is
identical to the single window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backroom.functions.times import epoch_micros


def number_within(df: DataFrame, key: str, order_cols: list[str], carry: list[str],
                  chunk_seconds: int = 3600, chunk: Column | None = None) -> DataFrame:
    """Add `n` (1-based position within `key` by `order_cols`) and `prev_<c>`
    (the value of `c` on the previous row, NULL for the first) for `c` in `carry`.

    The first order column is a non-NULL timestamp, unless `chunk` gives a number
    that rises with it; `order_cols` must give a unique order within a key.
    """
    if chunk is None:
        micros = epoch_micros(F.col(order_cols[0]).cast("timestamp_ntz"))
        chunk = F.floor(micros / F.lit(chunk_seconds * 1_000_000)).cast("long")
    chunked = df.withColumn("_chunk", chunk)
    pos = F.struct(*[F.col(c) for c in order_cols])
    per_chunk = chunked.groupBy(key, "_chunk").agg(
        F.count(F.lit(1)).alias("_size"),
        F.max_by(F.struct(*[F.col(c) for c in carry]), pos).alias("_last"),
    )
    across = Window.partitionBy(key).orderBy("_chunk")
    upto = across.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chunk_info = per_chunk.select(
        key, "_chunk",
        (F.sum("_size").over(upto) - F.col("_size")).alias("_offset"),
        F.lag("_last").over(across).alias("_prev_last"),
    )
    within = Window.partitionBy(key, "_chunk").orderBy(*order_cols)
    rn = F.row_number().over(within)
    prev = {f"prev_{c}": F.when(F.col("_rn") == 1, F.col(f"_prev_last.{c}")).otherwise(F.col(f"_lag_{c}"))
            for c in carry}
    return (
        chunked.join(chunk_info, [key, "_chunk"])
        .withColumns({"_rn": rn, **{f"_lag_{c}": F.lag(c).over(within) for c in carry}})
        .withColumn("n", (F.col("_offset") + F.col("_rn")).cast("int"))
        .withColumns(prev)
        .drop("_chunk", "_offset", "_prev_last", "_rn", *[f"_lag_{c}" for c in carry])
    )
