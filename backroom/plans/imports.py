"""Import of the raw exports into a clean store that meets every declared constraint.

Tables are taken parents before children, so a row that names a rejected row is
rejected too. Each table is written once, in folders by outcome: `accepted`
holds the clean table, the other folders are its quarantine by reason.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backroom.operators.current import latest_version
from backroom.operators.first_wins import insert_if_absent
from backroom.plans.quality import row_key
from backroom.schemas import (
    ADMIN, CART, CATEGORY, IMAGE, INQUIRY, INT32_MAX, INT32_MIN, MEMBER, MESSAGE, ORDER, ORDER_ITEM, PERMISSION,
    PRODUCT, ROLE, ROLE_PERMISSION, ForeignKey, TableSpec,
)
from backroom.session import materialize, scratch_path
from backroom.sources.sinks import commit_version, new_version, read_or_empty, snapshot_version, version_path
from backroom.sources.tables import Tables

# Parents before children.
IMPORTED: tuple[TableSpec, ...] = (
    ROLE, PERMISSION, ROLE_PERMISSION, ADMIN, CATEGORY, MEMBER, PRODUCT, IMAGE, CART, ORDER, ORDER_ITEM, INQUIRY,
    replace(MESSAGE, foreign_keys=(*MESSAGE.foreign_keys, ForeignKey("inquiry_id", "shop_inquiry"))),
)
_VERSIONED = {PRODUCT.name, ORDER.name}


def judged_rows(rows: DataFrame, spec: TableSpec, accepted: dict[str, DataFrame]) -> DataFrame:
    """Current rows with `outcome`: accepted, or the first reason to reject them.

    Reasons in order: null, size, key, reference (to a row not in `accepted`),
    unique (an accepted row with a smaller id has the text, compared without case).
    """
    def any_of(checks):
        return F.coalesce(reduce(lambda a, b: a | b, checks, F.lit(False)), F.lit(False))

    if spec.name in _VERSIONED:
        rows = latest_version(rows).withColumn("_held", F.lit(1))
    else:
        # Copies and rows sharing a key meet in one shuffle.
        rows = rows.repartition(*spec.primary_key).distinct().withColumn(
            "_held", F.count(F.lit(1)).over(Window.partitionBy(*spec.primary_key)))
    null = any_of([F.col(c).isNull() for c in spec.not_null])
    size = any_of([F.coalesce(F.length(c) > n, F.lit(False)) for c, n in spec.lengths.items()]
                  + [F.coalesce(~F.col(c).between(INT32_MIN, INT32_MAX), F.lit(False)) for c in spec.long_columns])
    lost = []
    for key in spec.foreign_keys:
        found = f"_found_{key.column}"
        parents = accepted[key.parent].select(F.col(key.parent_column).alias(key.column), F.lit(True).alias(found))
        rows = rows.join(parents, key.column, "left")
        lost.append(F.col(key.column).isNotNull() & F.col(found).isNull())
    outcome = (F.when(null, "null").when(size, "size").when(F.col("_held") > 1, "key")
               .when(any_of(lost), "reference").otherwise("accepted"))
    judged = rows.select(*spec.column_names, outcome.alias("outcome"))
    if not spec.unique:
        return judged
    judged = materialize(judged, "judged-rows")
    nothing = judged.sparkSession.createDataFrame([], "k string")
    first = insert_if_absent(judged.where(F.col("outcome") == "accepted").select("id", *spec.unique),
                             {c: nothing for c in spec.unique}, {c: F.lower(c) for c in spec.unique}, "id")
    return judged.join(first.select("id", F.lit(True).alias("_first")), "id", "left").select(
        *spec.column_names,
        F.when((F.col("outcome") == "accepted") & F.col("_first").isNull(), "unique")
        .otherwise(F.col("outcome")).alias("outcome"))


def run_import(spark: SparkSession, root: str, out_root: str) -> str:
    """Import all tables under `root` as a new version of snapshot `shop`; return the version.

    The version counts once every table is written, so a run that stops leaves
    the previous import in force.
    """
    t = Tables(spark, root)
    version = new_version()
    accepted: dict[str, DataFrame] = {}
    for spec in IMPORTED:
        path = f"{version_path(out_root, 'shop', version)}/{spec.name}"
        judged_rows(t.get(spec.name), spec, accepted).write.partitionBy("outcome").parquet(path)
        accepted[spec.name] = read_or_empty(spark, f"{path}/outcome=accepted", spec.schema)
    commit_version(spark, out_root, "shop", version)
    return version


def imported_table(spark: SparkSession, out_root: str, spec: TableSpec, accepted: bool = True) -> DataFrame:
    """A table of the newest complete import: its clean rows, or the quarantined ones with `outcome`."""
    path = f"{version_path(out_root, 'shop', snapshot_version(spark, out_root, 'shop'))}/{spec.name}"
    if accepted:
        return read_or_empty(spark, f"{path}/outcome=accepted", spec.schema)
    return read_or_empty(spark, path, spec.schema.add("outcome", "string")).where(F.col("outcome") != "accepted")


def shop_import(spark: SparkSession, root: str) -> DataFrame:
    """Import the exports to a fresh scratch folder and report every rejected row with its reason."""
    out_root = scratch_path(spark, "import")
    run_import(spark, root, out_root)
    return reduce(DataFrame.unionByName, [
        imported_table(spark, out_root, spec, accepted=False)
        .select(F.lit(spec.name).alias("table_name"), row_key(spec).alias("row_key"), F.col("outcome").alias("reason"))
        for spec in IMPORTED]).distinct()


def _table_sql(spec: TableSpec) -> str:
    """CTEs deciding one table; a row clashing with an earlier candidate on a unique text is rejected."""
    name, key = spec.name, ", ".join(spec.primary_key)
    rows = (f"SELECT * FROM {name} QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1"
            if name in _VERSIONED else f"SELECT DISTINCT * FROM {name}")
    null = " OR ".join(f"{c} IS NULL" for c in spec.not_null)
    size = " OR ".join([f"coalesce(length({c}) > {n}, false)" for c, n in spec.lengths.items()]
                       + [f"coalesce({c} NOT BETWEEN {INT32_MIN} AND {INT32_MAX}, false)" for c in spec.long_columns])
    lost = " OR ".join(f"({k.column} IS NOT NULL AND {k.column} NOT IN (SELECT id FROM ok_{k.parent}))"
                       for k in spec.foreign_keys) or "false"
    later = " OR ".join(f"row_number() OVER (PARTITION BY reason IS NULL, lower({c}) ORDER BY id) > 1"
                        for c in spec.unique) or "false"
    return f"""
rows_{name} AS ({rows}),
first_{name} AS MATERIALIZED (
    SELECT *, CASE WHEN {null} THEN 'null' WHEN {size} THEN 'size'
                   WHEN count(*) OVER (PARTITION BY {key}) > 1 THEN 'key' WHEN {lost} THEN 'reference' END AS reason
    FROM rows_{name}
),
all_{name} AS MATERIALIZED (
    SELECT * REPLACE (CASE WHEN reason IS NULL AND ({later}) THEN 'unique' ELSE reason END AS reason) FROM first_{name}
),
ok_{name} AS MATERIALIZED (SELECT * FROM all_{name} WHERE reason IS NULL)"""


def _key_sql(spec: TableSpec) -> str:
    return " || ',' || ".join(f"CAST({c} AS VARCHAR)" for c in spec.primary_key)


SHOP_IMPORT_SQL = "WITH " + ",".join(_table_sql(s) for s in IMPORTED) + "\n" + "\nUNION ALL ".join(
    f"SELECT DISTINCT '{s.name}' AS table_name, {_key_sql(s)} AS row_key, reason FROM all_{s.name} WHERE reason IS NOT NULL"
    for s in IMPORTED)
