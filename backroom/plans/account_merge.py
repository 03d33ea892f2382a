"""Merging of member accounts that hold the same email.

Emails are compared trimmed and in lower case. The earliest account of each
email is kept with its profile; orders, carts and inquiries of the others move
to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backroom.functions.text import norm
from backroom.plans.common import current_orders
from backroom.schemas import CART, INQUIRY, MEMBER, ORDER
from backroom.session import scratch_path
from backroom.sources.sinks import commit_version, new_version, version_path
from backroom.sources.tables import Tables


def merged_accounts(members: DataFrame) -> DataFrame:
    """Accounts whose email an earlier one holds, with that account: member_id, kept_id.

    Of accounts created at the same time the smallest id is kept.
    """
    keyed = members.select("id", "created_at", norm("email").alias("_email")).where(F.col("_email").isNotNull())
    kept = keyed.groupBy("_email").agg(F.min(F.struct("created_at", "id")).alias("_kept"))
    return keyed.join(kept, "_email").where(F.col("id") != F.col("_kept.id")).select(
        F.col("id").alias("member_id"), F.col("_kept.id").alias("kept_id")).distinct()


def moved(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """Rows with the member ids of merged accounts replaced by the kept ones."""
    return rows.join(merged, "member_id", "left").withColumn("member_id", F.coalesce("kept_id", "member_id")).select(*rows.columns)


def run_account_merge(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Merge accounts and write the result as a version of snapshot `merged`.

    The version holds the remaining members, the current orders, the inquiries, and
    the carts with one row per member and product and quantities added up. It always
    starts from the exports under `root` and is committed once complete, so a rerun
    adds no quantity twice. Returns the merged accounts with the number of orders,
    cart lines and inquiries that moved.
    """
    t, version = Tables(spark, root), new_version()
    path = version_path(out_root, "merged", version)
    merged_accounts(t.shop_member).write.parquet(f"{path}/accounts")
    merged = spark.read.schema("member_id long, kept_id long").parquet(f"{path}/accounts")
    orders = current_orders(t)
    t.shop_member.distinct().join(merged.select(F.col("member_id").alias("id")), "id", "left_anti").select(
        *MEMBER.column_names).write.parquet(f"{path}/{MEMBER.name}.parquet")
    moved(orders, merged).write.parquet(f"{path}/{ORDER.name}.parquet")
    moved(t.shop_inquiry, merged).write.parquet(f"{path}/{INQUIRY.name}.parquet")
    moved(t.shop_cart, merged).groupBy("member_id", "product_id").agg(
        F.sum("qty").alias("qty"), F.max("updated_at").alias("updated_at")).write.parquet(f"{path}/{CART.name}.parquet")
    commit_version(spark, out_root, "merged", version)
    report = merged
    for name, rows in (("orders", orders), ("cart_lines", t.shop_cart), ("inquiries", t.shop_inquiry)):
        held = rows.join(merged.select("member_id"), "member_id", "left_semi").groupBy("member_id").agg(F.count(F.lit(1)).alias(name))
        report = report.join(held, "member_id", "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("long"))
    return report


def account_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge accounts into a fresh scratch folder; returns the merged accounts and what moved."""
    return run_account_merge(spark, root, scratch_path(spark, "account_merge"))


ACCOUNT_MERGE_SQL = """
WITH m AS (
    SELECT DISTINCT id, created_at, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email FROM shop_member WHERE email IS NOT NULL
),
k AS (SELECT id AS member_id, first_value(id) OVER (PARTITION BY email ORDER BY created_at, id) AS kept_id FROM m),
o AS (SELECT id, member_id FROM shop_order QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
SELECT member_id, kept_id, (SELECT count(*) FROM o WHERE o.member_id = k.member_id) AS orders,
       (SELECT count(*) FROM shop_cart c WHERE c.member_id = k.member_id) AS cart_lines,
       (SELECT count(*) FROM shop_inquiry i WHERE i.member_id = k.member_id) AS inquiries
FROM (SELECT DISTINCT * FROM k WHERE member_id <> kept_id) k
"""
