"""Account lookups, login audits and access reviews.

Single-account lookups of a web shop (fetch a member by id, an account by
email) become joins between a table of requests and the account tables. Email
matching follows the store's case-insensitive collation: both sides are
lower-cased, white space stays significant.

Login posts can concentrate on one email (a brute-force target). Accounts are
reduced to one row per email key before the join, so the hot key meets a single
row; adaptive execution splits its oversized partition on the post side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backroom.functions.text import NAME_FALLBACK, ROLE_FALLBACK, display_name, is_blank, norm, phone_key
from backroom.operators.components import connected_components
from backroom.session import materialize
from backroom.sources.tables import Tables


def posts(t: Tables, form: str, cols: list[str]) -> DataFrame:
    """Distinct posts of one form type, holding `cols` (which include seq).

    A re-delivered post repeats its row exactly under the same seq, so
    de-duplicating the projected columns counts each post once while the scan
    reads and the shuffle moves only those columns.
    """
    return t.shop_web_form.where(F.col("form") == form).select(*cols).distinct()


def email_index(accounts: DataFrame, extra: list[str]) -> DataFrame:
    """One row per lower-cased email: the account with the smallest id."""
    packed = F.struct(F.col("id"), *[F.col(c) for c in extra])
    return (
        accounts.where(F.col("email").isNotNull())
        .groupBy(F.lower("email").alias("_key"))
        .agg(F.min_by(packed, F.col("id")).alias("_acct"))
        .select("_key", *[F.col(f"_acct.{c}").alias(c) for c in ["id", *extra]])
    )


def member_center(spark: SparkSession, root: str) -> DataFrame:
    """Profiles for the member ids the order table refers to, flagging missing ones."""
    t = Tables(spark, root)
    ids = t.shop_order.select("member_id").distinct()
    m = t.shop_member.drop("password").distinct()
    return (
        ids.join(m.withColumnRenamed("id", "member_id"), "member_id", "left")
        .select("member_id", F.col("email").isNotNull().alias("found"),
                display_name("name", NAME_FALLBACK).alias("display_name"),
                "email", "phone", "region", "locality", "address", "status")
    )


def admin_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Header of the staff dashboard for every staff id seen, with display name and role label."""
    t = Tables(spark, root)
    admins = t.shop_admin
    ids = admins.select(F.col("id").alias("admin_id")).unionByName(
        t.shop_message.where(F.col("admin_id").isNotNull()).select("admin_id")).distinct()
    a = admins.select(F.col("id").alias("admin_id"), "name", "role_id", "email", "status")
    roles = t.shop_role.select(F.col("id").alias("role_id"), F.col("name").alias("role_name"))
    return (
        ids.join(a, "admin_id", "left").join(roles, "role_id", "left")
        .select("admin_id", F.col("email").isNotNull().alias("found"),
                display_name("name", NAME_FALLBACK).alias("display_name"), "role_id",
                display_name("role_name", ROLE_FALLBACK).alias("role_label"), "email", "status")
    )


def _login_audit(t: Tables, form: str, accounts: DataFrame, id_name: str, status_name: str,
                 unknown_outcome: str) -> DataFrame:
    idx = email_index(accounts, ["status"]).select(
        "_key", F.col("id").alias(id_name), F.col("status").alias(status_name))
    p = posts(t, form, ["seq", "posted_at", "email", "password_ok"])
    joined = p.join(idx, F.lower(p["email"]) == idx["_key"], "left")
    outcome = (
        F.when(F.col(id_name).isNull(), F.lit(unknown_outcome))
        .when(F.col("password_ok") == F.lit(True), F.lit("ok"))
        .otherwise(F.lit("wrong_password"))
    )
    return joined.select("seq", "posted_at", id_name, status_name, outcome.alias("outcome"))


def member_login_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every member login post with its account and outcome (ok, wrong_password, unknown_email)."""
    t = Tables(spark, root)
    return _login_audit(t, "login", t.shop_member, "member_id", "member_status", "unknown_email")


def admin_login_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every staff login post with its account and outcome; unknown emails report wrong_password."""
    t = Tables(spark, root)
    return _login_audit(t, "admin_login", t.shop_admin, "admin_id", "admin_status", "wrong_password")


def taken_emails(spark: SparkSession, root: str) -> DataFrame:
    """Sign-up emails already held by a member or by a staff account."""
    t = Tables(spark, root)
    cand = posts(t, "register", ["seq", "email"]).where(~is_blank("email"))
    mk = t.shop_member.select(F.lower("email").alias("_m")).distinct()
    ak = t.shop_admin.select(F.lower("email").alias("_a")).distinct()
    return (
        cand.join(mk, F.lower(cand["email"]) == mk["_m"], "left")
        .join(ak, F.lower(cand["email"]) == ak["_a"], "left")
        .select("seq", "email", F.col("_m").isNotNull().alias("taken_by_member"),
                F.col("_a").isNotNull().alias("taken_by_admin"))
    )


def role_index(roles: DataFrame) -> DataFrame:
    """Lower-cased role name to the smallest role id holding it."""
    return roles.groupBy(F.lower("name").alias("_key")).agg(F.min("id").alias("role_id"))


def resolve_role_ids(spark: SparkSession, root: str) -> DataFrame:
    """Role id of the role named in each staff provisioning request (NULL if none)."""
    t = Tables(spark, root)
    req = posts(t, "admin_setup", ["seq", "role_name"])
    idx = role_index(t.shop_role)
    return req.join(idx, F.lower(req["role_name"]) == idx["_key"], "left").select("seq", "role_name", "role_id")


def missing_grants(roles: DataFrame, permission: DataFrame, role_permission: DataFrame) -> DataFrame:
    """(role_id, permission_id) for every permission the given roles do not hold yet.

    The permission list is a small lookup table; it is evaluated once as a
    scalar subquery and expanded per role, then existing grants are removed
    with an anti-join.
    """
    perm_ids = permission.select(F.sort_array(F.collect_set("id"))).scalar()
    pairs = roles.select(F.col("id").alias("role_id"), F.explode(perm_ids).alias("permission_id"))
    return pairs.join(role_permission, ["role_id", "permission_id"], "left_anti")


def grant_all_permissions(spark: SparkSession, root: str, role_name: str = "root") -> DataFrame:
    """New grants giving the named role every permission it lacks."""
    t = Tables(spark, root)
    roles = t.shop_role.where(F.lower("name") == F.lit(role_name.lower())).select("id").distinct()
    return missing_grants(roles, t.shop_permission, t.shop_role_permission)


def effective_permissions(spark: SparkSession, root: str) -> DataFrame:
    """One row per staff account and permission code held through its role."""
    t = Tables(spark, root)
    a = t.shop_admin.where(F.col("role_id").isNotNull()).select(
        F.col("id").alias("admin_id"), F.col("status").alias("admin_status"), "role_id")
    r = t.shop_role.select(F.col("id").alias("role_id"), F.col("name").alias("role_name"))
    g = t.shop_role_permission.distinct()
    p = t.shop_permission.select(F.col("id").alias("permission_id"), F.col("code").alias("permission_code"))
    return (
        a.join(r, "role_id").join(g, "role_id").join(p, "permission_id")
        .select("admin_id", "admin_status", "role_id", "role_name", "permission_code")
        .distinct()
    )


def disabled_member_logins(spark: SparkSession, root: str) -> DataFrame:
    """Successful logins by members whose account is not enabled."""
    audit = member_login_audit(spark, root)
    return (
        audit.where((F.col("outcome") == "ok") & (norm("member_status") != "enabled"))
        .groupBy("member_id")
        .agg(F.first("member_status").alias("status"), F.count(F.lit(1)).alias("ok_logins"),
             F.min("posted_at").alias("first_at"), F.max("posted_at").alias("last_at"))
    )


def admin_access_review(spark: SparkSession, root: str) -> DataFrame:
    """Staff accounts that logged in successfully while disabled or without a valid role."""
    t = Tables(spark, root)
    ok = (
        admin_login_audit(spark, root).where(F.col("outcome") == "ok")
        .groupBy("admin_id")
        .agg(F.count(F.lit(1)).alias("ok_logins"), F.max("posted_at").alias("last_ok_at"))
    )
    a = t.shop_admin.select(F.col("id").alias("admin_id"), "status", "role_id")
    roles = t.shop_role.select(F.col("id").alias("_rid")).distinct()
    j = ok.join(a, "admin_id").join(roles, F.col("role_id") == F.col("_rid"), "left")
    disabled = norm("status") != "enabled"
    no_role = F.col("_rid").isNull()
    issue = (F.when(disabled & no_role, "disabled_no_role").when(disabled, "disabled")
             .when(no_role, "no_role"))
    return (
        j.select("admin_id", "status", "role_id", issue.alias("issue"), "ok_logins", "last_ok_at")
        .where(F.col("issue").isNotNull())
    )


def inactive_staff_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Staff accounts with no successful login in the form log, and what they can do.

    For account management: admin_id, email, status as stored, role_name (NULL
    without a valid role), permissions (distinct codes held through the role,
    0 if none) and failed_logins (staff login posts matched to the account
    that did not succeed).
    """
    t = Tables(spark, root)
    audit = admin_login_audit(spark, root).where(F.col("admin_id").isNotNull())
    ok = audit.where(F.col("outcome") == "ok").select("admin_id").distinct()
    failed = (audit.where(F.col("outcome") != "ok").groupBy("admin_id")
              .agg(F.count(F.lit(1)).alias("failed_logins")))
    held = (effective_permissions(spark, root).groupBy("admin_id")
            .agg(F.countDistinct("permission_code").alias("permissions")))
    roles = t.shop_role.select(F.col("id").alias("role_id"), F.col("name").alias("role_name"))
    return (
        t.shop_admin.select(F.col("id").alias("admin_id"), "email", "status", "role_id")
        .join(ok, "admin_id", "left_anti")
        .join(roles, "role_id", "left")
        .join(held, "admin_id", "left")
        .join(failed, "admin_id", "left")
        .select("admin_id", "email", "status", "role_name",
                F.coalesce("permissions", F.lit(0)).alias("permissions"),
                F.coalesce("failed_logins", F.lit(0)).alias("failed_logins"))
    )


def login_outcomes_daily(spark: SparkSession, root: str) -> DataFrame:
    """Login posts per calendar day, audience (member or staff) and outcome.

    A security dashboard series built from the two login audits: day, audience,
    outcome, posts.
    """
    m = member_login_audit(spark, root).select("posted_at", F.lit("member").alias("audience"), "outcome")
    a = admin_login_audit(spark, root).select("posted_at", F.lit("staff").alias("audience"), "outcome")
    return (m.unionByName(a).groupBy(F.to_date("posted_at").alias("day"), "audience", "outcome")
            .agg(F.count(F.lit(1)).alias("posts")))


def member_region_summary(spark: SparkSession, root: str) -> DataFrame:
    """Members per normalized region and locality, split into enabled and other accounts."""
    m = Tables(spark, root).shop_member.select("id", "region", "locality", "status").distinct()
    return (
        m.groupBy(F.nullif(norm("region"), F.lit("")).alias("region"),
                  F.nullif(norm("locality"), F.lit("")).alias("locality"))
        .agg(F.count(F.lit(1)).alias("members"),
             F.count(F.when(norm("status") == "enabled", 1)).alias("enabled"))
        .withColumn("other", F.col("members") - F.col("enabled"))
    )


def duplicate_account_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Member accounts linked by a shared email or phone, directly or through a chain.

    Each shared key links its members to the key's smallest member id (a star,
    never all pairs), then connected components merge chains across keys.
    """
    m = Tables(spark, root).shop_member.select("id", "email", "phone").distinct()
    keyed = m.select("id", F.concat(F.lit("e:"), norm("email")).alias("k")).unionByName(
        m.select("id", F.concat(F.lit("p:"), phone_key("phone")).alias("k"))
    ).where(F.col("k").isNotNull()).distinct()
    hub = keyed.groupBy("k").agg(F.min("id").alias("hub"))
    edges = keyed.join(hub, "k").where(F.col("id") != F.col("hub")).select(
        F.col("id").alias("a"), F.col("hub").alias("b"))
    cc = connected_components(edges)
    sizes = cc.groupBy("root").agg(F.count(F.lit(1)).alias("cluster_size"))
    return cc.join(sizes, "root").select(
        F.col("node").alias("member_id"), F.col("root").alias("cluster_id"), "cluster_size")


def frequent_login_emails(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Emails receiving more than `share` of all failed logins, with their failure counts.

    Failures are counted per normalized email with map-side combining, so the
    shuffle carries at most one row per email and input partition however hot
    an email is; the grouped counts are written once and their total sets the bar.
    The counts are exact, well inside the allowed error.
    """
    t = Tables(spark, root)
    f = (
        t.shop_web_form.where(F.col("form").isin("login", "admin_login")
                              & F.col("email").isNotNull()
                              & ~F.coalesce(F.col("password_ok"), F.lit(False)))
        .select("seq", "posted_at", "email").distinct()
    )
    counts = materialize(f.groupBy(norm("email").alias("email")).agg(F.count(F.lit(1)).alias("failures")),
                         "login_failure_counts")
    total = counts.agg(F.sum("failures")).first()[0] or 0
    return counts.where(F.col("failures") > F.lit(share * total))


_NORM = "lower(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'))"

MEMBER_CENTER_SQL = """
WITH m AS (SELECT DISTINCT id, email, name, phone, region, locality, address, status FROM shop_member)
SELECT r.member_id, m.id IS NOT NULL AS found,
       CASE WHEN m.name IS NULL OR m.name = '' THEN '姓名讀取失敗' ELSE m.name END AS display_name,
       m.email, m.phone, m.region, m.locality, m.address, m.status
FROM (SELECT DISTINCT member_id FROM shop_order) r LEFT JOIN m ON m.id = r.member_id
"""

ADMIN_DASHBOARD_SQL = """
WITH ids AS (
    SELECT id AS admin_id FROM shop_admin
    UNION SELECT admin_id FROM shop_message WHERE admin_id IS NOT NULL
)
SELECT ids.admin_id, a.id IS NOT NULL AS found,
       CASE WHEN a.name IS NULL OR a.name = '' THEN '姓名讀取失敗' ELSE a.name END AS display_name,
       a.role_id,
       CASE WHEN r.name IS NULL OR r.name = '' THEN '職位讀取失敗' ELSE r.name END AS role_label,
       a.email, a.status
FROM ids LEFT JOIN shop_admin a ON a.id = ids.admin_id LEFT JOIN shop_role r ON r.id = a.role_id
"""

_LOGIN_AUDIT = """
WITH p AS (SELECT DISTINCT * FROM shop_web_form WHERE form = '{form}'),
acct AS (
    SELECT lower(email) AS k, id, status FROM {table} WHERE email IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lower(email) ORDER BY id) = 1
)
SELECT p.seq, p.posted_at, acct.id AS {id_name}, acct.status AS {status_name},
       CASE WHEN acct.id IS NULL THEN '{unknown}' WHEN p.password_ok THEN 'ok' ELSE 'wrong_password' END AS outcome
FROM p LEFT JOIN acct ON acct.k = lower(p.email)
"""

MEMBER_LOGIN_AUDIT_SQL = _LOGIN_AUDIT.format(
    form="login", table="shop_member", id_name="member_id", status_name="member_status", unknown="unknown_email")

ADMIN_LOGIN_AUDIT_SQL = _LOGIN_AUDIT.format(
    form="admin_login", table="shop_admin", id_name="admin_id", status_name="admin_status", unknown="wrong_password")

TAKEN_EMAILS_SQL = """
SELECT DISTINCT p.seq, p.email,
       lower(p.email) IN (SELECT lower(email) FROM shop_member WHERE email IS NOT NULL) AS taken_by_member,
       lower(p.email) IN (SELECT lower(email) FROM shop_admin WHERE email IS NOT NULL) AS taken_by_admin
FROM shop_web_form p
WHERE p.form = 'register' AND p.email IS NOT NULL AND p.email <> ''
"""

RESOLVE_ROLE_IDS_SQL = """
SELECT p.seq, p.role_name, (SELECT min(r.id) FROM shop_role r WHERE lower(r.name) = lower(p.role_name)) AS role_id
FROM (SELECT DISTINCT * FROM shop_web_form WHERE form = 'admin_setup') p
"""

GRANT_ALL_PERMISSIONS_SQL = """
WITH pairs AS (
    SELECT DISTINCT r.id AS role_id, unnest((SELECT list(DISTINCT id) FROM shop_permission)) AS permission_id
    FROM shop_role r WHERE lower(r.name) = 'root'
)
SELECT role_id, permission_id FROM pairs
WHERE NOT EXISTS (SELECT 1 FROM shop_role_permission g
                  WHERE g.role_id = pairs.role_id AND g.permission_id = pairs.permission_id)
"""

EFFECTIVE_PERMISSIONS_SQL = """
SELECT DISTINCT a.id AS admin_id, a.status AS admin_status, r.id AS role_id, r.name AS role_name,
       p.code AS permission_code
FROM shop_admin a JOIN shop_role r ON r.id = a.role_id
JOIN shop_role_permission g ON g.role_id = r.id JOIN shop_permission p ON p.id = g.permission_id
"""

DISABLED_MEMBER_LOGINS_SQL = f"""
WITH audit AS ({MEMBER_LOGIN_AUDIT_SQL})
SELECT member_id, min(member_status) AS status, count(*) AS ok_logins,
       min(posted_at) AS first_at, max(posted_at) AS last_at
FROM audit
WHERE outcome = 'ok' AND {_NORM.format('member_status')} <> 'enabled'
GROUP BY member_id
"""

ADMIN_ACCESS_REVIEW_SQL = f"""
WITH audit AS ({ADMIN_LOGIN_AUDIT_SQL}),
ok AS (SELECT admin_id, count(*) AS n, max(posted_at) AS last_ok FROM audit WHERE outcome = 'ok' GROUP BY admin_id),
j AS (
    SELECT a.id AS admin_id, a.status, a.role_id,
           {_NORM.format('a.status')} <> 'enabled' AS disabled,
           a.role_id IS NULL OR a.role_id NOT IN (SELECT id FROM shop_role) AS no_role,
           ok.n, ok.last_ok
    FROM ok JOIN shop_admin a ON a.id = ok.admin_id
)
SELECT admin_id, status, role_id,
       CASE WHEN disabled AND no_role THEN 'disabled_no_role' WHEN disabled THEN 'disabled' ELSE 'no_role' END AS issue,
       n AS ok_logins, last_ok AS last_ok_at
FROM j WHERE disabled OR no_role
"""

MEMBER_REGION_SUMMARY_SQL = f"""
WITH m AS (SELECT DISTINCT id, region, locality, status FROM shop_member)
SELECT nullif({_NORM.format('region')}, '') AS region, nullif({_NORM.format('locality')}, '') AS locality,
       count(*) AS members, count(*) FILTER (WHERE {_NORM.format('status')} = 'enabled') AS enabled,
       count(*) FILTER (WHERE {_NORM.format('status')} IS DISTINCT FROM 'enabled') AS other
FROM m GROUP BY 1, 2
"""

INACTIVE_STAFF_ACCOUNTS_SQL = f"""
WITH audit AS ({ADMIN_LOGIN_AUDIT_SQL}),
eff AS ({EFFECTIVE_PERMISSIONS_SQL}),
held AS (SELECT admin_id, count(DISTINCT permission_code) AS n FROM eff GROUP BY admin_id),
failed AS (SELECT admin_id, count(*) AS n FROM audit WHERE admin_id IS NOT NULL AND outcome <> 'ok' GROUP BY admin_id)
SELECT a.id AS admin_id, a.email, a.status, r.name AS role_name,
       coalesce(held.n, 0) AS permissions, coalesce(failed.n, 0) AS failed_logins
FROM shop_admin a
LEFT JOIN shop_role r ON r.id = a.role_id
LEFT JOIN held ON held.admin_id = a.id
LEFT JOIN failed ON failed.admin_id = a.id
WHERE a.id NOT IN (SELECT admin_id FROM audit WHERE outcome = 'ok' AND admin_id IS NOT NULL)
"""

LOGIN_OUTCOMES_DAILY_SQL = f"""
SELECT CAST(posted_at AS DATE) AS day, audience, outcome, count(*) AS posts FROM (
    SELECT posted_at, 'member' AS audience, outcome FROM ({MEMBER_LOGIN_AUDIT_SQL})
    UNION ALL
    SELECT posted_at, 'staff' AS audience, outcome FROM ({ADMIN_LOGIN_AUDIT_SQL})
) GROUP BY 1, 2, 3
"""
