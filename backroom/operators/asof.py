"""As-of joins: what was known about a key when each of its rows happened.

A window over `partitionBy(key)` would put all rows of a key into one task. As
in `sequence`, a key's rows are cut into time chunks, each with a task of its
own, and a small table with one row per key and chunk carries over what earlier
chunks knew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backroom.functions.times import epoch_micros


def join_as_of(rows: DataFrame, facts: DataFrame, key: str, at: str, order: str, carry: list[str],
               chunk_seconds: int = 86400) -> DataFrame:
    """Add to every row the fact with the greatest `order` among those of its key whose time is not after the row's.

    Both sides have the columns `key` and `at` (a naive timestamp); facts also
    have `order`, never NULL, and the columns `carry`. These are added as
    `fact_<name>`, `order` too, and are NULL where no fact qualifies. `order` need
    not follow the time. Rows without key or time get no fact.
    """
    fact = F.struct(order, *carry)
    kind = facts.select(fact.alias("f")).schema["f"].dataType
    held = F.struct(*rows.columns)
    no_row = F.lit(None).cast(rows.select(held.alias("r")).schema["r"].dataType)
    both = rows.select(key, at, held.alias("_row"), F.lit(None).cast(kind).alias("_fact")).unionByName(
        facts.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(key, at, no_row.alias("_row"), fact.alias("_fact"))
    ).withColumn("_chunk", F.floor(epoch_micros(at) / (chunk_seconds * 1_000_000)))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy(key, "_chunk").agg(F.max("_fact").alias("_last"))
               .select(F.col(key).alias("_key"), F.col("_chunk").alias("_in"), F.max("_last").over(earlier).alias("_carried")))
    # Ordered by time alone, so that a fact of the same moment counts.
    so_far = Window.partitionBy(key, "_chunk").orderBy(at)
    known = (
        both.withColumn("_known", F.max("_fact").over(so_far)).where(F.col("_row").isNotNull())
        .join(carried.where(F.col("_carried").isNotNull()), (F.col(key) == F.col("_key")) & (F.col("_chunk") == F.col("_in")), "left")
        .withColumn("_known", F.greatest("_known", "_carried"))
    )
    return reduce(lambda df, c: df.withColumn(f"fact_{c}", F.col(f"_known.{c}")), [order, *carry],
                  known.select("_row", "_known")).select("_row.*", *[f"fact_{c}" for c in [order, *carry]])
