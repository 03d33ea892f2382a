"""Back-office edits: one row sets one field of one product, order or member to a typed value.

Whether an edit fits depends on the edit alone, so all are judged as a set.
Only the value before an edit depends on earlier ones: it is the last applied
value of the same field, or the stored one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from backroom.functions.coerce import audit_timestamp, whole_number
from backroom.functions.text import norm
from backroom.operators.asof import join_as_of
from backroom.operators.current import latest_version
from backroom.operators.sequence import number_within
from backroom.plans.accounts import MEMBER_LOGIN_AUDIT_SQL, member_login_audit
from backroom.schemas import INT32_MAX, INT32_MIN, SPECS, TableSpec
from backroom.session import materialize, scratch_path
from backroom.sources.sinks import commit_version, new_version, version_path
from backroom.sources.tables import Tables

# Table, the edit column naming its record, and the fields staff may change.
EDITABLE: dict[str, tuple[str, tuple[str, ...]]] = {
    "shop_product": ("product_id", ("category_id", "name", "price", "stock", "description", "status",
                                    "recommended", "is_deleted")),
    "shop_order": ("order_id", ("rcpt_name", "rcpt_phone", "rcpt_region", "rcpt_locality", "rcpt_address",
                                "total", "pay_status", "ship_status", "is_deleted")),
    "shop_member": ("member_id", ("name", "phone", "region", "locality", "address", "status")),
}
# Edits numbered by one task: a much-edited record is spread over several.
_SEQS_PER_TASK = 1 << 20


def _fitted(spec: TableSpec, field: str) -> Column:
    """The typed value as the field's text, or NULL if it does not fit the field."""
    kind = dict(spec.columns)[field]
    if isinstance(kind, T.LongType):
        number = whole_number("value")
        return F.when(number.between(INT32_MIN, INT32_MAX), number.cast("string"))
    if isinstance(kind, T.BooleanType):
        return F.when(F.col("value").isin("true", "false"), F.col("value"))
    return F.when(F.length("value") <= spec.lengths[field], F.col("value"))


def _judged(edits: DataFrame, current: DataFrame, spec: TableSpec, categories: DataFrame) -> DataFrame:
    """Outcome, fitted value and stored value of the edits of one table."""
    _, fields = EDITABLE[spec.name]
    stored = current.select(F.col("id").alias("row_id"), F.struct(*fields).alias("_row"))
    is_field = {c: F.col("field") == c for c in fields}
    rows = edits.where(F.col("table_name") == spec.name).join(stored, "row_id", "left").withColumns({
        "new_value": F.coalesce(*[F.when(is_field[c], _fitted(spec, c)) for c in fields]),
        "stored_value": F.coalesce(*[F.when(is_field[c], F.col(f"_row.{c}").cast("string")) for c in fields]),
    })
    missing = F.lit(False)
    if "category_id" in fields:
        rows = rows.withColumn("_category", F.when(is_field["category_id"], F.col("new_value").cast("long"))).join(
            categories.select(F.col("id").alias("_category"), F.lit(True).alias("_known")).distinct(), "_category", "left")
        missing = F.col("_category").isNotNull() & F.col("_known").isNull()
    outcome = (
        F.when(F.col("_row").isNull(), "unknown_row")
        .when(~F.coalesce(F.col("field").isin(*fields), F.lit(False)), "unknown_field")
        .when(F.col("value").isNull() & F.col("field").isin(*spec.not_null), "not_null")
        .when(F.col("value").isNotNull() & F.col("new_value").isNull(), "bad_value")
        .when(missing, "missing_category").otherwise("applied")
    )
    return rows.select("seq", "posted_at", "table_name", "row_id", "field", "value", outcome.alias("outcome"),
                       "new_value", "stored_value")


def edit_log(edits: DataFrame, current: dict[str, DataFrame], categories: DataFrame) -> DataFrame:
    """Every distinct edit with its outcome and the field's value before and after it.

    `current` maps the three table names to their current rows. The result is a
    stored table.
    """
    table, row = F.lit(None).cast("string"), F.coalesce(*[column for column, _ in EDITABLE.values()])
    for name, (column, _) in reversed(EDITABLE.items()):
        table = F.when(F.col(column).isNotNull(), name).otherwise(table)
    named = edits.distinct().select("seq", "posted_at", table.alias("table_name"), row.alias("row_id"), "field", "value")
    none = F.lit(None).cast("string")
    judged = materialize(reduce(DataFrame.unionByName, [
        *(_judged(named, current[name], SPECS[name], categories) for name in EDITABLE),
        named.where(F.col("table_name").isNull()).withColumns(
            {"outcome": F.lit("unknown_row"), "new_value": none, "stored_value": none}),
    ]), "judged-edits")
    applied = number_within(
        judged.where(F.col("outcome") == "applied").withColumn("_cell", F.struct("table_name", "row_id", "field")),
        "_cell", ["seq"], ["new_value"], chunk=F.floor(F.col("seq") / _SEQS_PER_TASK))
    old = F.when(F.col("n") == 1, F.col("stored_value")).otherwise(F.col("prev_new_value"))
    columns = ["seq", "posted_at", "table_name", "row_id", "field", "value", "outcome", "old_value", "new_value"]
    return materialize(
        applied.withColumn("old_value", old).select(*columns).unionByName(
            judged.where(F.col("outcome") != "applied").withColumns({"old_value": none, "new_value": none}).select(*columns)),
        "edit-log")


def status_edits(t: Tables) -> DataFrame:
    """Applied edits of member statuses: seq, posted_at, member_id, status and who made them."""
    asked = t.shop_edit.where((F.col("field") == "status") & F.coalesce("product_id", "order_id").isNull()
                              & F.col("member_id").isNotNull()).distinct()
    named = asked.select("seq", "posted_at", F.lit("shop_member").alias("table_name"), F.col("member_id").alias("row_id"), "field", "value")
    judged = _judged(named, latest_version(t.shop_member), SPECS["shop_member"], t.shop_category)
    return judged.where(F.col("outcome") == "applied").join(asked.select("seq", "admin_id"), "seq").select(
        "seq", "posted_at", F.col("row_id").alias("member_id"), F.col("new_value").alias("status"), "admin_id")


def suspended_logins(spark: SparkSession, root: str) -> DataFrame:
    """Logins by members whose account was not enabled at that moment, with the edit that had set the status.

    The stored status holds until the first edit of it.
    """
    t = Tables(spark, root)
    logins = member_login_audit(spark, root).where(F.col("outcome") == "ok").drop("outcome")
    edits = status_edits(t).withColumnRenamed("seq", "edit_seq")
    known = join_as_of(logins, edits, "member_id", "posted_at", "edit_seq", ["status", "admin_id"])
    return known.withColumn("status", F.when(F.col("fact_edit_seq").isNull(), F.col("member_status")).otherwise(F.col("fact_status"))) \
        .where(norm("status") != "enabled") \
        .select("seq", "posted_at", "member_id", "status", F.col("fact_edit_seq").alias("edit_seq"), F.col("fact_admin_id").alias("admin_id"))


def edited_rows(current: DataFrame, log: DataFrame, spec: TableSpec) -> DataFrame:
    """Current rows with the last applied value of every edited field.

    An edit to NULL clears the field. `updated_at` of an edited record is the
    time of its last applied edit.
    """
    last = (
        log.where((F.col("table_name") == spec.name) & (F.col("outcome") == "applied"))
        .groupBy(F.col("row_id").alias("id"), "field")
        .agg(F.max_by(F.struct("new_value"), "seq").alias("_last"), F.max("posted_at").alias("_at"))
        .groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("field", "_last.new_value"))).alias("_set"),
                           audit_timestamp(F.max("_at")).alias("_at"))
    )
    _, fields = EDITABLE[spec.name]
    new = {c: F.when(F.map_contains_key("_set", F.lit(c)), F.col("_set")[c].cast(dict(spec.columns)[c]))
           .otherwise(F.col(c)) for c in fields}
    new["updated_at"] = F.coalesce("_at", "updated_at")
    return current.join(last, "id", "left").select(*[new.get(c, F.col(c)).alias(c) for c in spec.column_names])


def run_apply_edits(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Apply all edits to the exports under `root` and write the result as a version of snapshot `edited`.

    The version holds the new current rows of the three tables, the log and the
    rejected edits (`quarantine`). It is committed once everything is written,
    and always starts from the exports, so a rerun applies no edit twice.
    """
    t = Tables(spark, root)
    current = {name: latest_version(t.get(name)) for name in EDITABLE}
    log = edit_log(t.shop_edit, current, t.shop_category)
    version = new_version()
    path = version_path(out_root, "edited", version)
    for name in EDITABLE:
        edited_rows(current[name], log, SPECS[name]).write.parquet(f"{path}/{name}.parquet")
    log.where(F.col("outcome") != "applied").write.parquet(f"{path}/quarantine")
    log.write.parquet(f"{path}/log")
    commit_version(spark, out_root, "edited", version)
    return log


def apply_edits(spark: SparkSession, root: str) -> DataFrame:
    """Log of applying all edits, written with the edited tables to a fresh scratch folder."""
    return run_apply_edits(spark, root, scratch_path(spark, "edits")).select(
        "seq", "table_name", "row_id", "field", "outcome", "old_value", "new_value")


def _fitted_sql(spec: TableSpec, field: str) -> str:
    kind = dict(spec.columns)[field]
    if isinstance(kind, T.LongType):
        number = "TRY_CAST(regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS BIGINT)"
        return (f"CASE WHEN regexp_full_match(value, '\\s*[+-]?[0-9]+\\s*') AND {number} BETWEEN {INT32_MIN} AND {INT32_MAX} "
                f"THEN CAST({number} AS VARCHAR) END")
    if isinstance(kind, T.BooleanType):
        return "CASE WHEN value IN ('true', 'false') THEN value END"
    return f"CASE WHEN length(value) <= {spec.lengths[field]} THEN value END"


def _judged_sql(name: str) -> str:
    spec, (_, fields) = SPECS[name], EDITABLE[name]
    required = ", ".join(f"'{c}'" for c in fields if c in spec.not_null)
    return f"""
SELECT seq, table_name, row_id, field, value, r.id IS NOT NULL AS found,
       coalesce(field IN ({", ".join(f"'{c}'" for c in fields)}), false) AS editable, field IN ({required}) AS required,
       CASE field {" ".join(f"WHEN '{c}' THEN {_fitted_sql(spec, c)}" for c in fields)} END AS fitted,
       CASE field {" ".join(f"WHEN '{c}' THEN CAST(r.{c} AS VARCHAR)" for c in fields)} END AS stored
FROM named LEFT JOIN (
    SELECT * FROM {name} QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1) r ON r.id = row_id
WHERE table_name = '{name}'"""


APPLY_EDITS_SQL = f"""
WITH named AS (
    SELECT seq, field, value, coalesce(product_id, order_id, member_id) AS row_id,
           CASE WHEN product_id IS NOT NULL THEN 'shop_product' WHEN order_id IS NOT NULL THEN 'shop_order'
                WHEN member_id IS NOT NULL THEN 'shop_member' END AS table_name
    FROM (SELECT DISTINCT * FROM shop_edit)
),
judged AS ({" UNION ALL ".join(_judged_sql(name) for name in EDITABLE)}
    UNION ALL SELECT seq, table_name, row_id, field, value, false, false, false, NULL, NULL FROM named WHERE table_name IS NULL
),
decided AS (
    SELECT *, CASE WHEN NOT found THEN 'unknown_row' WHEN NOT editable THEN 'unknown_field'
                   WHEN value IS NULL AND required THEN 'not_null'
                   WHEN value IS NOT NULL AND fitted IS NULL THEN 'bad_value'
                   WHEN field = 'category_id' AND value IS NOT NULL
                        AND TRY_CAST(fitted AS BIGINT) NOT IN (SELECT id FROM shop_category) THEN 'missing_category'
                   ELSE 'applied' END AS outcome
    FROM judged
)
SELECT seq, table_name, row_id, field, outcome,
       CASE WHEN row_number() OVER w = 1 THEN stored ELSE lag(fitted) OVER w END AS old_value, fitted AS new_value
FROM decided WHERE outcome = 'applied' WINDOW w AS (PARTITION BY table_name, row_id, field ORDER BY seq)
UNION ALL SELECT seq, table_name, row_id, field, outcome, NULL, NULL FROM decided WHERE outcome <> 'applied'
"""

SUSPENDED_LOGINS_SQL = f"""
WITH logins AS (SELECT * FROM ({MEMBER_LOGIN_AUDIT_SQL}) WHERE outcome = 'ok'),
edits AS (
    SELECT DISTINCT e.* FROM shop_edit e
    JOIN ({APPLY_EDITS_SQL}) a ON a.seq = e.seq AND a.outcome = 'applied' AND a.table_name = 'shop_member' AND a.field = 'status'
),
known AS (
    SELECT l.seq, l.posted_at, l.member_id, l.member_status, max(e.seq) AS edit_seq
    FROM logins l LEFT JOIN edits e ON e.member_id = l.member_id AND e.posted_at <= l.posted_at
    GROUP BY ALL
)
SELECT k.seq, k.posted_at, k.member_id, CASE WHEN e.seq IS NULL THEN member_status ELSE e.value END AS status, edit_seq, e.admin_id
FROM known k LEFT JOIN edits e ON e.seq = k.edit_seq
WHERE lower(regexp_replace(CASE WHEN e.seq IS NULL THEN member_status ELSE e.value END, '^\\s+|\\s+$', '', 'g')) <> 'enabled'
"""
