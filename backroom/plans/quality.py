"""Data-quality checks: the store's constraints, re-run over exported tables.

Parquet keeps no constraints, so NOT NULL, lengths, 32-bit ranges, primary,
unique and foreign keys are checked here, all derived from the table specs in
`backroom.schemas`. Row checks scan each table once and emit one row per broken
rule (`explode` of an array of candidate violations); key checks are grouped
counts, combined map-side before their shuffle.

Violations are reported as (table_name, rule, column_name, row_key); row_key is
the primary key as decimal text, composite parts joined by ",".
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backroom.functions.text import email_shape_ok, is_blank
from backroom.schemas import INT32_MAX, INT32_MIN, SPECS, STATUS_DOMAINS, STORE_TABLES, TableSpec
from backroom.session import materialize
from backroom.sources.tables import Tables

BROADCAST_KEYS = 200_000



def row_key(spec: TableSpec) -> Column:
    parts = [F.col(c).cast("string") for c in spec.primary_key]
    if len(parts) == 1:
        return parts[0]
    out = parts[0]
    for p in parts[1:]:
        out = F.concat(out, F.lit(","), p)
    return out


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_rules(df: DataFrame, spec: TableSpec, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """One pass over a table: a row per (rule, column) whose check is true."""
    hits = F.filter(
        F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
                  for rule, col, cond in checks]),
        lambda x: x.isNotNull(),
    )
    return (
        df.select(row_key(spec).alias("row_key"), F.explode(hits).alias("v"))
        .select(F.lit(spec.name).alias("table_name"), "v.rule", "v.column_name", "row_key")
        .distinct()
    )


def row_checks(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """Every rule a row of the table can break by itself: rule, column, condition."""
    return ([("not_null", c, F.col(c).isNull()) for c in spec.not_null]
            + [("too_long", c, F.length(c) > n) for c, n in spec.lengths.items()]
            + [("out_of_range", c, ~F.col(c).between(INT32_MIN, INT32_MAX)) for c in spec.long_columns])


def null_violations_of(df: DataFrame, spec: TableSpec) -> DataFrame:
    checks = [("not_null", c, F.col(c).isNull()) for c in spec.not_null]
    return row_rules(df, spec, checks)


def size_violations_of(df: DataFrame, spec: TableSpec) -> DataFrame:
    checks = [("too_long", c, F.length(c) > n) for c, n in spec.lengths.items()]
    checks += [("out_of_range", c, ~F.col(c).between(INT32_MIN, INT32_MAX)) for c in spec.long_columns]
    return row_rules(df, spec, checks)


def key_counts(rows: dict[str, DataFrame]) -> DataFrame:
    """How many rows of each table hold each primary key: table_name, key (its parts as text), rows."""
    def parts(name: str) -> Column:
        # Arrays compare NULL elements as equal, so keys with NULL parts meet in joins.
        return F.array(*[F.col(c).cast("string") for c in SPECS[name].primary_key]).alias("key")

    return _union([df.groupBy(parts(n)).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "key", "rows")
                   for n, df in rows.items()])


def repeated_keys(rows: dict[str, DataFrame]) -> DataFrame:
    """Key values held by several rows: how many rows and how many distinct rows.

    Keys alone are counted first; whole rows are compared only where a key repeats.
    """
    repeated = materialize(key_counts(rows).where(F.col("rows") > 1), "repeated-keys")
    found = {r["table_name"]: r["n"] for r in repeated.groupBy("table_name").agg(F.count("*").alias("n")).collect()}
    parts = [repeated.limit(0).select("table_name", F.lit("").alias("row_key"), "rows", F.col("rows").alias("distinct_rows"))]
    for name, n in found.items():
        spec, keys = SPECS[name], repeated.where(F.col("table_name") == name).select("key")
        held = F.array(*[F.col(c).cast("string") for c in spec.primary_key])
        # One short key a row: broadcast while that is surely small.
        whole = rows[name].withColumn("key", held).join(F.broadcast(keys) if n <= BROADCAST_KEYS else keys, "key", "left_semi")
        parts.append(whole.groupBy("key", *rows[name].columns).agg(F.count(F.lit(1)).alias("_n"))
                     .groupBy("key").agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"), F.when(~F.exists("key", F.isnull), F.array_join("key", ",")).alias("row_key"),
                             "rows", "distinct_rows"))
    return _union(parts)


def unique_violations_of(df: DataFrame, spec: TableSpec, column: str) -> DataFrame:
    """Lower-cased values of a unique column held by two or more distinct ids."""
    return (
        df.select(F.lower(column).alias("value"), "id").where(F.col("value").isNotNull()).distinct()
        .groupBy("value").agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.size("ids") >= 2)
        .select(F.lit(spec.name).alias("table_name"), F.lit(column).alias("column_name"), "value", "ids")
    )


def references(child: DataFrame, spec: TableSpec) -> DataFrame:
    """The filled foreign keys of a table's rows, all taken in one scan: parent, value and the row that holds it."""
    held = F.array(*[F.struct(F.lit(fk.parent).alias("parent"), F.lit(fk.column).alias("column_name"),
                              F.col(fk.column).alias("missing_value")) for fk in spec.foreign_keys])
    return (
        child.select(row_key(spec).alias("row_key"), F.explode(F.filter(held, lambda x: x["missing_value"].isNotNull())).alias("r"))
        .select(F.lit(spec.name).alias("table_name"), "row_key", "r.*")
    )


def foreign_key_violations_of(children: dict[str, DataFrame], parents: dict[str, DataFrame]) -> DataFrame:
    """References to missing parents, for the tables in `children`.

    References of all tables meet the ids of all parents in one join, tagged with
    the parent's name, so every table is read once for its references and once
    for its ids. A parent that very many rows name is split by adaptive execution.
    """
    named = {(fk.parent, fk.parent_column) for name in children for fk in SPECS[name].foreign_keys}
    ids = _union([parents[parent].select(F.lit(parent).alias("parent"), F.col(column).alias("missing_value"))
                  for parent, column in sorted(named)])
    return (
        _union([references(rows, SPECS[name]) for name, rows in children.items()])
        .join(ids, ["parent", "missing_value"], "left_anti")
        .select("table_name", "column_name", "row_key", "missing_value").distinct()
    )


def null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every NOT NULL column holding NULL, across the store tables."""
    t = Tables(spark, root)
    return _union([null_violations_of(t.get(s.name), s) for s in STORE_TABLES])


def size_violations(spark: SparkSession, root: str) -> DataFrame:
    """Text over its declared length and integers outside the signed 32-bit range."""
    t = Tables(spark, root)
    return _union([size_violations_of(t.get(s.name), s) for s in STORE_TABLES])


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Primary key values held by more than one row."""
    t = Tables(spark, root)
    return repeated_keys({s.name: t.get(s.name) for s in STORE_TABLES})


def unique_violations(spark: SparkSession, root: str) -> DataFrame:
    """Values of unique text columns shared by several ids, compared without case."""
    t = Tables(spark, root)
    return _union([unique_violations_of(t.get(s.name), s, c) for s in STORE_TABLES for c in s.unique])


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """References to rows that do not exist, for every foreign key."""
    t = Tables(spark, root)
    tables = {s.name: t.get(s.name) for s in STORE_TABLES}
    return foreign_key_violations_of({s.name: tables[s.name] for s in STORE_TABLES if s.foreign_keys}, tables)


def form_violations_of(signups: DataFrame, required: list[str], email_col: str = "email") -> DataFrame:
    """Browser-side form rules: required fields non-empty, email shaped like an address."""
    checks = [F.when(is_blank(c), F.struct(F.lit("required").alias("rule"), F.lit(c).alias("column_name")))
              for c in required]
    checks.append(F.when(~is_blank(email_col) & ~email_shape_ok(email_col),
                         F.struct(F.lit("email_shape").alias("rule"), F.lit(email_col).alias("column_name"))))
    hits = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return signups.select("seq", F.explode(hits).alias("v")).select("seq", "v.rule", "v.column_name").distinct()


def form_violations(spark: SparkSession, root: str) -> DataFrame:
    """Sign-up posts checked the way the browser form would check them."""
    posts = Tables(spark, root).shop_web_form.where(F.col("form") == "register")
    return form_violations_of(posts, ["email", "password", "name"])


def status_domain_violations(spark: SparkSession, root: str) -> DataFrame:
    """Status and type values outside their known domains, with how many rows hold each."""
    t = Tables(spark, root)
    frames = []
    for table, column, allowed in STATUS_DOMAINS:
        frames.append(
            t.get(table).where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows")
        )
    return _union(frames)


def quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts per table and rule from the null, size, key, unique and reference checks."""
    t = Tables(spark, root)
    # One pass per table for every row rule (not_null, too_long, out_of_range).
    parts = [
        _union([row_rules(t.get(s.name), s, row_checks(s)) for s in STORE_TABLES]).select("table_name", "rule"),
        # Only the number of duplicated keys counts here, so one grouped count per
        # table suffices (the distinct-row count needs a second shuffle).
        _union([t.get(s.name).groupBy(*s.primary_key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                .select(F.lit(s.name).alias("table_name"), F.lit("primary_key").alias("rule"))
                for s in STORE_TABLES]),
        unique_violations(spark, root).select("table_name", F.lit("unique").alias("rule")),
        foreign_key_violations(spark, root).select("table_name", F.lit("foreign_key").alias("rule")),
    ]
    return _union(parts).groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))


def _row_key_sql(spec: TableSpec) -> str:
    return " || ',' || ".join(f"CAST({c} AS VARCHAR)" for c in spec.primary_key)


def _null_sql() -> str:
    parts = []
    for s in STORE_TABLES:
        for c in s.not_null:
            parts.append(f"SELECT '{s.name}' AS table_name, 'not_null' AS rule, '{c}' AS column_name, "
                         f"{_row_key_sql(s)} AS row_key FROM {s.name} WHERE {c} IS NULL")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


def _size_sql() -> str:
    parts = []
    for s in STORE_TABLES:
        for c, n in s.lengths.items():
            parts.append(f"SELECT '{s.name}' AS table_name, 'too_long' AS rule, '{c}' AS column_name, "
                         f"{_row_key_sql(s)} AS row_key FROM {s.name} WHERE length({c}) > {n}")
        for c in s.long_columns:
            parts.append(f"SELECT '{s.name}', 'out_of_range', '{c}', {_row_key_sql(s)} FROM {s.name} "
                         f"WHERE {c} NOT BETWEEN {INT32_MIN} AND {INT32_MAX}")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


def _pk_sql() -> str:
    parts = []
    for s in STORE_TABLES:
        key = ", ".join(s.primary_key)
        parts.append(
            f"SELECT '{s.name}' AS table_name, {_row_key_sql(s)} AS row_key, count(*) AS rows, "
            f"count(DISTINCT {s.name}) AS distinct_rows FROM {s.name} GROUP BY {key} HAVING count(*) > 1")
    return "\nUNION ALL\n".join(parts)


def _unique_sql() -> str:
    parts = []
    for s in STORE_TABLES:
        for c in s.unique:
            parts.append(
                f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, lower({c}) AS value, "
                f"list(DISTINCT id ORDER BY id) AS ids FROM {s.name} WHERE {c} IS NOT NULL "
                f"GROUP BY lower({c}) HAVING count(DISTINCT id) >= 2")
    return "\nUNION ALL\n".join(parts)


def _fk_sql() -> str:
    parts = []
    for s in STORE_TABLES:
        for fk in s.foreign_keys:
            parts.append(
                f"SELECT DISTINCT '{s.name}' AS table_name, '{fk.column}' AS column_name, "
                f"{_row_key_sql(s)} AS row_key, {fk.column} AS missing_value FROM {s.name} "
                f"WHERE {fk.column} IS NOT NULL AND {fk.column} NOT IN (SELECT {fk.parent_column} FROM {fk.parent})")
    return "\nUNION ALL\n".join(parts)


NULL_VIOLATIONS_SQL = _null_sql()
SIZE_VIOLATIONS_SQL = _size_sql()
PRIMARY_KEY_VIOLATIONS_SQL = _pk_sql()
UNIQUE_VIOLATIONS_SQL = _unique_sql()
FOREIGN_KEY_VIOLATIONS_SQL = _fk_sql()

FORM_VIOLATIONS_SQL = """
WITH p AS (SELECT DISTINCT * FROM shop_web_form WHERE form = 'register')
SELECT seq, 'required' AS rule, 'email' AS column_name FROM p WHERE email IS NULL OR email = ''
UNION SELECT seq, 'required', 'password' FROM p WHERE password IS NULL OR password = ''
UNION SELECT seq, 'required', 'name' FROM p WHERE name IS NULL OR name = ''
UNION SELECT seq, 'email_shape', 'email' FROM p
      WHERE email IS NOT NULL AND email <> '' AND NOT regexp_full_match(email, '[^@\\s]+@[^@\\s]+')
"""

STATUS_DOMAIN_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, count(*) AS rows "
    f"FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN ({', '.join(repr(a) for a in allowed)}) "
    f"GROUP BY {column}"
    for table, column, allowed in STATUS_DOMAINS
)

QUALITY_SCORECARD_SQL = f"""
WITH v AS (
    SELECT table_name, rule FROM ({NULL_VIOLATIONS_SQL})
    UNION ALL SELECT table_name, rule FROM ({SIZE_VIOLATIONS_SQL})
    UNION ALL SELECT table_name, 'primary_key' FROM ({PRIMARY_KEY_VIOLATIONS_SQL})
    UNION ALL SELECT table_name, 'unique' FROM ({UNIQUE_VIOLATIONS_SQL})
    UNION ALL SELECT table_name, 'foreign_key' FROM ({FOREIGN_KEY_VIOLATIONS_SQL})
)
SELECT table_name, rule, count(*) AS violations FROM v GROUP BY table_name, rule
"""

