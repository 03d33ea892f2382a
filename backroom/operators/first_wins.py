"""Insert-if-absent over unique keys: the earliest candidate for a key wins.

This is the set form of `INSERT IGNORE`: candidates clashing with a stored row
on a unique key are skipped, and among candidates sharing a key the one with
the smallest order value is kept. With several unique keys a row is inserted
only when it clashes on none of them with anything inserted before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backroom.session import materialize


def _key_cols(df: DataFrame, keys: dict[str, Column]) -> DataFrame:
    return df.withColumns({f"_k_{name}": expr for name, expr in keys.items()})


def insert_if_absent(candidates: DataFrame, existing_keys: dict[str, DataFrame],
                     keys: dict[str, Column], order_col: str = "seq") -> DataFrame:
    """Candidates that an ordered, row-by-row insert would keep.

    `keys` maps a key name to its expression over the candidates;
    `existing_keys[name]` is a one-column frame (column `k`) of stored key
    values. Candidates whose key is NULL never clash on it, as NULLs never
    clash under a unique index.

    One key needs one grouped minimum. For several keys, rows that are first on
    every key among the undecided rows are kept, rows clashing with them are
    dropped, and this repeats; each round keeps at least the earliest row.
    """
    df = _key_cols(candidates, keys)
    for name in keys:
        stored = existing_keys[name].select(F.col("k").alias(f"_k_{name}")).where(F.col(f"_k_{name}").isNotNull())
        df = df.join(stored.distinct(), f"_k_{name}", "left_anti")

    def firsts(d: DataFrame) -> DataFrame:
        out = d
        for name in keys:
            k = f"_k_{name}"
            mins = d.where(F.col(k).isNotNull()).groupBy(k).agg(F.min(order_col).alias("_first"))
            out = out.join(mins, k, "left").where(F.col("_first").isNull() | (F.col("_first") == F.col(order_col))).drop("_first")
        return out

    if len(keys) == 1:
        return firsts(df).drop(*[f"_k_{n}" for n in keys])

    kept = None
    remaining = materialize(df, "insert_if_absent")
    while not remaining.isEmpty():
        won = materialize(firsts(remaining), "insert_if_absent")
        kept = won if kept is None else kept.unionByName(won)
        rest = remaining.join(won.select(order_col), order_col, "left_anti")
        for name in keys:
            k = f"_k_{name}"
            rest = rest.join(won.select(k).where(F.col(k).isNotNull()).distinct(), k, "left_anti")
        remaining = materialize(rest, "insert_if_absent")
    if kept is None:
        kept = df.limit(0)
    return kept.drop(*[f"_k_{n}" for n in keys])
