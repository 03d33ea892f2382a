"""Current state of incremental exports.

The product and order exports hold one row per version; the version with the
latest `updated_at` is the current state. Versions sharing a key and a time
stamp are exact copies, so the choice is unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backroom.operators.sequence import number_within


def latest_version(df: DataFrame, keys: list[str] | str = "id", order_col: str = "updated_at") -> DataFrame:
    """One row per key: the row with the greatest `order_col`.

    A single shuffle on the key. `max_by` is aggregated partially on the map
    side, so a key with millions of versions is reduced to one row per input
    partition before the exchange, and exact repeats cost nothing. The result
    does not depend on row order. The key columns are the grouping keys
    themselves, so a later join on them needs no further shuffle.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    packed = F.struct(*[F.col(c) for c in df.columns if c not in keys])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(packed, F.col(order_col)).alias("_row"))
        .select(*[F.col(c if c in keys else f"_row.{c}").alias(c) for c in df.columns])
    )


def version_changes(df: DataFrame, key: str, order_col: str, tracked: list[str]) -> DataFrame:
    """Each version next to the version immediately before it.

    Versions are the distinct rows; per key they are ordered by `order_col`
    (unique within a key). Returns key, order_col, and `old_<c>` / `new_<c>`
    for every tracked column, for versions that have a predecessor. Only the
    key, the order column and the tracked columns are shuffled, and a key with
    very many versions is numbered in daily chunks by parallel tasks.
    """
    versions = df.select(key, order_col, *tracked).distinct()
    numbered = number_within(versions, key, [order_col], tracked, chunk_seconds=86400)
    return (
        numbered.where(F.col("n") > 1)
        .select(key, order_col, *[x for c in tracked
                                  for x in (F.col(f"prev_{c}").alias(f"old_{c}"), F.col(c).alias(f"new_{c}"))])
    )
