"""Constraint checks kept up to date from new rows alone.

The store's rules need little of the rows already checked: how many rows hold
each primary key, the smallest and largest id behind each unique value, which
rows break a rule, and which references still lack their parent. These are kept
in a `BatchStore`; every run adds what the new rows contribute, as partial counts
that add up, and the violations they brought or resolved. The tables' old rows
are not read again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from backroom.plans import quality
from backroom.plans.quality import references, row_checks, row_rules
from backroom.schemas import SPECS, STORE_TABLES, TableSpec
from backroom.session import scratch_path
from backroom.sources.batches import BatchStore
from backroom.sources.tables import Tables

# Tables whose rows carry the time they came or changed; the others are checked
# as a whole in the first run.
STAMPS = {"shop_product": "updated_at", "shop_order": "updated_at", "shop_admin": "created_at",
          "shop_member": "created_at", "shop_message": "created_at"}
EPOCH, ALWAYS = dt.datetime(1970, 1, 1), 1 << 62

_TEXTS = "array<string>"
STATE = {
    "keys": f"table_name string, key {_TEXTS}, rows long",
    "values": "table_name string, column_name string, value string, lowest long, highest long",
    # `what` names a violation within its rule: column, row key, and the missing value of a reference.
    "broken": f"table_name string, rule string, what {_TEXTS}",
    "dangling": f"table_name string, what {_TEXTS}, parent string, key {_TEXTS}",
    "found": f"table_name string, what {_TEXTS}",
    "changes": "batch long, table_name string, rule string, appeared long, resolved long",
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _texts(*columns: str) -> Column:
    # Arrays compare NULL elements as equal, so keys with NULL parts meet in joins.
    return F.array(*[F.col(c).cast("string") for c in columns])


def _unique_values(rows: dict[str, DataFrame]) -> DataFrame:
    return _union([df.where(F.col(c).isNotNull()).groupBy(F.lower(c).alias("value")).agg(F.min("id").alias("lowest"), F.max("id").alias("highest"))
                   .select(F.lit(n).alias("table_name"), F.lit(c).alias("column_name"), "value", "lowest", "highest")
                   for n, df in rows.items() for c in SPECS[n].unique])


def _broken_rows(rows: dict[str, DataFrame]) -> DataFrame:
    return _union([row_rules(df, SPECS[n], row_checks(SPECS[n])).select("table_name", "rule", _texts("column_name", "row_key").alias("what"))
                   for n, df in rows.items()])


def _referring(rows: dict[str, DataFrame]) -> DataFrame:
    specs: list[TableSpec] = [SPECS[n] for n in rows if SPECS[n].foreign_keys]
    return _union([references(rows[s.name], s) for s in specs]).select(
        "table_name", _texts("column_name", "row_key", "missing_value").alias("what"), "parent", _texts("missing_value").alias("key"))


def check_new_rows(spark: SparkSession, rows: dict[str, DataFrame], state_root: str, marks: dict[str, int] | None = None) -> None:
    """Bring the check results under `state_root` up to date with new rows of any store tables.

    Everything is recorded as one batch, so a run that stopped counts no row.
    """
    store = BatchStore(spark, state_root)
    known = {name: store.read(name, T.StructType.fromDDL(columns)) for name, columns in STATE.items()}
    number = store.last() + 1

    def count(violations: DataFrame, rule: str | None = None, resolved: bool = False) -> DataFrame:
        one = F.count("*")
        return violations.groupBy("table_name", (F.lit(rule) if rule else F.col("rule")).alias("rule")).agg(
            (F.lit(0) if resolved else one).cast("long").alias("appeared"), (one if resolved else F.lit(0)).cast("long").alias("resolved"))

    with store.batch(number) as out:
        keys = out.write("keys", quality.key_counts(rows))
        had = known["keys"].join(keys.select("table_name", "key"), ["table_name", "key"], "left_semi").groupBy(
            "table_name", "key").agg(F.sum("rows").alias("had"))
        before = F.coalesce("had", F.lit(0))
        repeated = keys.join(had, ["table_name", "key"], "left").where((before <= 1) & (before + F.col("rows") > 1))

        values = out.write("values", _unique_values(rows))
        at = ["table_name", "column_name", "value"]
        held = known["values"].join(values.select(*at), at, "left_semi").groupBy(*at).agg(
            F.min("lowest").alias("_low"), F.max("highest").alias("_high"))
        shared = values.join(held, at, "left").where(
            ~F.coalesce(F.col("_low") < F.col("_high"), F.lit(False)) & (F.least("lowest", "_low") < F.greatest("highest", "_high")))

        broken = out.write("broken", _broken_rows(rows).join(known["broken"], ["table_name", "rule", "what"], "left_anti"))

        waiting = known["dangling"].join(known["found"], ["table_name", "what"], "left_anti")
        found = out.write("found", waiting.join(
            keys.select(F.col("table_name").alias("parent"), "key"), ["parent", "key"], "left_semi").select("table_name", "what"))
        ids = known["keys"].select("table_name", "key").unionByName(keys.select("table_name", "key"))
        dangling = out.write("dangling", _referring(rows).join(
            ids.withColumnRenamed("table_name", "parent"), ["parent", "key"], "left_anti").distinct().join(
            waiting.select("table_name", "what"), ["table_name", "what"], "left_anti").select("table_name", "what", "parent", "key"))

        changes = _union([count(repeated, "primary_key"), count(shared, "unique"), count(broken), count(dangling, "foreign_key"),
                          count(found, "foreign_key", resolved=True)])
        out.write("changes", changes.groupBy("table_name", "rule").agg(
            F.sum("appeared").alias("appeared"), F.sum("resolved").alias("resolved")).select(
            F.lit(number).cast("long").alias("batch"), "table_name", "rule", "appeared", "resolved"))
        out.marks = marks or {}


def run_quality_checks(spark: SparkSession, root: str, state_root: str, until: str | None = None) -> None:
    """Check the rows under `root` that came since the last run, up to but not including `until` (all, if None).

    Rows are taken by their time stamp (`STAMPS`). A run over a time already
    checked does nothing.
    """
    start = BatchStore(spark, state_root).mark("until")
    stop = ALWAYS if until is None else int((dt.datetime.fromisoformat(until) - EPOCH) / dt.timedelta(microseconds=1))
    if start is not None and start >= stop:
        return
    t, rows = Tables(spark, root), {}
    for spec in STORE_TABLES:
        stamp = STAMPS.get(spec.name)
        if stamp is None and start is None:
            rows[spec.name] = t.get(spec.name)
        elif stamp is not None:
            fresh = F.lit(True)
            if start is not None:
                fresh = F.col(stamp) >= F.lit((EPOCH + dt.timedelta(microseconds=start)).isoformat(" ")).cast("timestamp_ntz")
            if until is not None:
                later = F.col(stamp) >= F.lit(until).cast("timestamp_ntz")
                fresh &= ~F.coalesce(later, F.lit(False))        # rows without time stamp are old ones
            rows[spec.name] = t.get(spec.name).where(fresh)
    check_new_rows(spark, rows, state_root, {"until": stop})


def read_quality_changes(spark: SparkSession, state_root: str) -> DataFrame:
    """Violations by table and rule before and after the last run, and how many it brought and resolved."""
    store = BatchStore(spark, state_root)
    last, total = F.col("batch") == store.last(), F.col("appeared") - F.col("resolved")
    return store.read("changes", T.StructType.fromDDL(STATE["changes"])).groupBy("table_name", "rule").agg(
        F.sum(F.when(last, 0).otherwise(total)).alias("before"), F.sum(total).alias("after"),
        F.sum(F.when(last, F.col("appeared")).otherwise(0)).alias("appeared"),
        F.sum(F.when(last, F.col("resolved")).otherwise(0)).alias("resolved")).where("before > 0 or after > 0")


def quality_changes(spark: SparkSession, root: str, since: str = "2025-12-01 00:00:00") -> DataFrame:
    """What the rows since a moment changed about the data's quality, checked on top of the results for the rows before."""
    state = scratch_path(spark, "quality")
    run_quality_checks(spark, root, state, since)
    run_quality_checks(spark, root, state)
    return read_quality_changes(spark, state)


_VIOLATIONS = f"""
SELECT table_name, rule, concat_ws('|', column_name, coalesce(row_key, '?')) AS what FROM ({quality.NULL_VIOLATIONS_SQL})
UNION ALL SELECT table_name, rule, concat_ws('|', column_name, coalesce(row_key, '?')) FROM ({quality.SIZE_VIOLATIONS_SQL})
UNION ALL SELECT table_name, 'primary_key', row_key FROM ({quality.PRIMARY_KEY_VIOLATIONS_SQL})
UNION ALL SELECT table_name, 'unique', column_name || '|' || value FROM ({quality.UNIQUE_VIOLATIONS_SQL})
UNION ALL SELECT table_name, 'foreign_key', concat_ws('|', column_name, coalesce(row_key, '?'), missing_value) FROM ({quality.FOREIGN_KEY_VIOLATIONS_SQL})
"""
_OLD_TABLES = ", ".join(
    f"{name} AS (SELECT * FROM main.{name} WHERE coalesce({stamp} < TIMESTAMP '2025-12-01', true))" for name, stamp in STAMPS.items())

QUALITY_CHANGES_SQL = f"""
WITH old AS (WITH {_OLD_TABLES} SELECT * FROM ({_VIOLATIONS})), new AS ({_VIOLATIONS})
SELECT coalesce(o.table_name, n.table_name) AS table_name, coalesce(o.rule, n.rule) AS rule, count(o.rule) AS before,
       count(n.rule) AS after, count(*) - count(o.rule) AS appeared, count(*) - count(n.rule) AS resolved
FROM old o FULL JOIN new n ON o.table_name = n.table_name AND o.rule = n.rule AND o.what IS NOT DISTINCT FROM n.what
GROUP BY 1, 2
"""
