"""Validated bulk loads fed by the web form log.

Each form post is one request of the shop. A load decides every post of a
batch in one set-based pass (outcome and reason, first-wins on unique keys,
dense ids in arrival order), then writes the decisions and all new rows as one
batch of a `BatchStore`. The batch counts as a whole once it is recorded: a run
that stops midway leaves nothing that is ever read, and running it again gives
the same decisions and ids. Posts already decided keep their decision. The
tables a load adds to are those under `root` together with what its earlier
batches appended (`stored_table`).

`now` stamps new rows. When not given it is the latest `posted_at` of the posts
being loaded, truncated to the second, so a load of the same log always
produces the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from backroom.functions.coerce import audit_timestamp, whole_number
from backroom.functions.text import email_shape_ok, is_blank, stored_file_name
from backroom.operators.conform import conform
from backroom.operators.first_wins import insert_if_absent
from backroom.operators.ids import assign_ids, max_id, running_count
from backroom.plans.accounts import role_index
from backroom.schemas import IMAGE, INT32_MAX, INT32_MIN, MEMBER, PRODUCT, SPECS
from backroom.session import materialize, scratch_path
from backroom.sources.batches import BatchStore
from backroom.sources.tables import Tables

# The standard permissions every provisioned role is granted, as
# (code, display name) in creation order: member, orders, product, inquiry and
# permission management.
STANDARD_PERMISSIONS: tuple[tuple[str, str], ...] = (
    ("member", "會員"),
    ("orders", "訂單"),
    ("product", "商品"),
    ("inquiry", "詢問"),
    ("permission", "權限"),
)

# Sign-up fields checked against the member table's declared lengths.
REGISTRATION_FIELDS = ("email", "password", "name", "phone", "region", "locality", "address")


def form_posts(t: Tables, form: str, cols: list[str] | None = None) -> DataFrame:
    """Distinct posts of one form (re-delivered copies count once).

    With `cols` (which must include seq) only those columns are read and
    de-duplicated; a re-delivered post repeats its row exactly under one seq.
    """
    p = t.shop_web_form.where(F.col("form") == form)
    return (p.select(*cols) if cols else p).distinct()


REGISTER_COLUMNS = ["seq", "posted_at", *REGISTRATION_FIELDS]
PRODUCT_POST_COLUMNS = ["seq", "posted_at", "name", "price", "category_id", "images"]
SETUP_COLUMNS = ["seq", "posted_at", "email", "password", "name", "role_name"]


def stored_table(spark: SparkSession, root: str, out_root: str, name: str) -> DataFrame:
    """A table under `root` with the rows that loads into `out_root` appended to it."""
    return Tables(spark, root).get(name).unionByName(BatchStore(spark, out_root).read(name, SPECS[name].schema))


def _resolve_now(posts: DataFrame, now: dt.datetime | str | None):
    if now is not None:
        return audit_timestamp(now)
    latest = posts.agg(F.max("posted_at")).first()[0]
    return audit_timestamp(latest or dt.datetime(1970, 1, 1))


# ---------------------------------------------------------------- registration


BEFORE_ALL_POSTS = -(1 << 63)


def judged_posts(posts: DataFrame) -> DataFrame:
    """Add what a sign-up post shows by itself: `_bad` (malformed), `_long` (a field over its length), `_key` (its email)."""
    too_long = None
    for c in REGISTRATION_FIELDS:
        cond = F.length(c) > MEMBER.lengths[c]
        too_long = cond if too_long is None else (too_long | cond)
    bad = is_blank("email") | is_blank("password") | is_blank("name") | ~email_shape_ok("email")
    return posts.withColumns({"_bad": bad, "_long": F.coalesce(too_long, F.lit(False)), "_key": F.lower("email")})


def registration_outcome(holder: Column) -> Column:
    """Outcome of a judged post, in precedence order; `holder` is the seq of the post that holds its email, if any."""
    return (
        F.when(F.col("_bad"), "bad_form")
        .when(F.col("seq") > holder, "duplicate_email")
        .when(F.col("_long"), "invalid")
        .otherwise("accepted")
    )


def registration_outcomes(posts: DataFrame, members: DataFrame) -> DataFrame:
    """Outcome of each sign-up post, in precedence order.

    bad_form: email, password or name missing or "", or email not shaped like
    an address; duplicate_email: the lower-cased email is held by a stored
    member or by an accepted post of smaller seq; invalid: a field exceeds its
    length; else accepted. Rejected posts claim no email, so per email the
    first post that is neither bad_form nor invalid is the accepted one.
    """
    p = judged_posts(posts)
    stored = members.select(F.lower("email").alias("_key")).where(F.col("_key").isNotNull()).distinct()
    p = p.join(stored.withColumn("_stored", F.lit(BEFORE_ALL_POSTS)), "_key", "left")
    first_ok = (
        p.where(~F.col("_bad") & F.col("_stored").isNull() & ~F.col("_long"))
        .groupBy("_key").agg(F.min("seq").alias("_first"))
    )
    p = p.join(first_ok, "_key", "left")
    return p.withColumn("outcome", registration_outcome(F.coalesce("_stored", "_first"))).drop(
        "_bad", "_long", "_key", "_stored", "_first")


def member_registration_frame(posts: DataFrame, members: DataFrame, now, base: int | None = None) -> DataFrame:
    """Decided posts with new member ids (base + 1, 2, ... in seq order; base
    defaults to the largest stored member id)."""
    decided = materialize(registration_outcomes(posts, members))
    accepted = assign_ids(decided.where(F.col("outcome") == "accepted").select("seq"), ["seq"],
                          max_id(members) if base is None else base, "member_id")
    ok = F.col("outcome") == "accepted"
    return decided.join(accepted, "seq", "left").select(
        "seq", "outcome", "member_id", *REGISTRATION_FIELDS,
        F.when(ok, F.lit("enabled")).alias("status"),
        F.when(ok, now).alias("created_at"), F.when(ok, now).alias("updated_at"),
    )


def member_registration(spark: SparkSession, root: str, now: dt.datetime | str | None = None) -> DataFrame:
    """Register members from every post, into a fresh scratch folder; returns all decisions with the new member rows."""
    return run_member_registration(spark, root, scratch_path(spark, "member_registration"), now)


def registration_daily_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Registration posts per calendar day of posted_at and outcome."""
    t = Tables(spark, root)
    decided = registration_outcomes(form_posts(t, "register", REGISTER_COLUMNS), t.shop_member)
    return decided.groupBy(F.to_date("posted_at").alias("day"), "outcome").agg(
        F.count(F.lit(1)).alias("posts"))


REGISTRATION_LEDGER = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("outcome", T.StringType()),
     T.StructField("member_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in REGISTRATION_FIELDS]
    + [T.StructField("status", T.StringType()), T.StructField("created_at", T.TimestampNTZType()),
       T.StructField("updated_at", T.TimestampNTZType())])

PRODUCT_LEDGER = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("outcome", T.StringType()),
    T.StructField("product_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("price", T.LongType()), T.StructField("category_id", T.LongType()),
    T.StructField("images", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()), T.StructField("url", T.StringType()),
        T.StructField("is_primary", T.BooleanType())]))),
    T.StructField("stamped_at", T.TimestampNTZType()),
])


def new_members(ledger: DataFrame) -> DataFrame:
    """Member rows of the accepted posts of a ledger."""
    rows = ledger.where(F.col("outcome") == "accepted").withColumnRenamed("member_id", "id")
    return conform(rows.select(*MEMBER.column_names), MEMBER)


def run_member_registration(spark: SparkSession, root: str, out_root: str,
                            now: dt.datetime | str | None = None) -> DataFrame:
    """Register members from the form log under `root`.

    Posts that earlier runs into `out_root` have not decided are judged against
    all members stored by now. One batch holds the decisions (`ledger`), the new
    rows of `shop_member` and the rejected posts with their outcome
    (`quarantine`). Returns the whole ledger.
    """
    store = BatchStore(spark, out_root)
    posts = form_posts(Tables(spark, root), "register", REGISTER_COLUMNS)
    if store.last() >= 0:
        posts = materialize(posts.join(store.read("ledger", REGISTRATION_LEDGER).select("seq"), "seq", "left_anti"))
    if not posts.isEmpty():
        members = stored_table(spark, root, out_root, "shop_member")
        with store.batch() as batch:
            ledger = batch.write("ledger", member_registration_frame(posts, members, _resolve_now(posts, now)))
            batch.write_all({"shop_member": new_members(ledger), "quarantine": ledger.where(F.col("outcome") != "accepted")})
    return store.read("ledger", REGISTRATION_LEDGER)


# ------------------------------------------------------------------ roles


def role_insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Roles named in setup requests that are new: earliest request per name wins."""
    t = Tables(spark, root)
    cand = form_posts(t, "admin_setup", ["seq", "role_name"]).where(~is_blank("role_name"))
    roles = t.shop_role
    kept = insert_if_absent(cand, {"name": roles.select(F.lower("name").alias("k"))},
                            {"name": F.lower("role_name")}, "seq")
    return assign_ids(kept, ["seq"], max_id(roles), "id").select("seq", "id", F.col("role_name").alias("name"))


# ------------------------------------------------------------ product posts


def coerce_fields(spark: SparkSession, root: str) -> DataFrame:
    """Typed price and category text of product posts read as whole numbers."""
    p = form_posts(Tables(spark, root), "product_add", ["seq", "price", "category_id"])
    return p.select(
        "seq", F.col("price").alias("price_text"), F.col("category_id").alias("category_text"),
        whole_number("price").alias("price"), whole_number("category_id").alias("category_id"),
    ).withColumn("bad_type", (F.col("price_text").isNotNull() & F.col("price").isNull())
                 | (F.col("category_text").isNotNull() & F.col("category_id").isNull()))


def image_slots(posts: DataFrame) -> DataFrame:
    """(seq, slot, file_name, is_primary) per non-empty upload slot.

    Slots are numbered before empty ones are skipped, so only slot 0 can be the
    primary image and an empty first slot leaves a post without one.
    """
    return (
        posts.select("seq", F.posexplode("images").alias("slot", "file_name"))
        .where(F.col("file_name").isNotNull() & (F.col("file_name") != ""))
        .select("seq", F.col("slot").cast("int").alias("slot"), "file_name",
                (F.col("slot") == 0).alias("is_primary"))
    )


def primary_image_flag(spark: SparkSession, root: str) -> DataFrame:
    """Numbered upload slots of each product post, marking the primary image."""
    return image_slots(form_posts(Tables(spark, root), "product_add", ["seq", "images"]))


def image_file_name(spark: SparkSession, root: str) -> DataFrame:
    """Sanitized stored file name of each upload, with the post's seq as the product id."""
    s = image_slots(form_posts(Tables(spark, root), "product_add", ["seq", "images"]))
    return s.select("seq", "slot", "file_name", stored_file_name(F.col("seq"), F.col("file_name")).alias("stored_name"))


_IMAGE_T = "array<struct<id:bigint,url:string,is_primary:boolean>>"


def _in32(c: str) -> Column:
    return F.col(c).between(INT32_MIN, INT32_MAX)


def _exact_product_ids(pre: DataFrame, base: int) -> DataFrame:
    """Decide the stored-name length check exactly, with the ids posts really get.

    A post's id is base + 1 + (posts accepted before it), and a post with a
    too-long name is not accepted, so the check and the ids depend on each
    other. Rejecting by the ids computed from a trial rejected set is an
    antitone map; iterating it from a set known to contain every rejected post
    alternately over- and under-estimates the true set and stops when two
    rounds agree, which is
    the row-by-row result: each decision depends only on earlier posts, so the
    first post two rounds disagree on moves forward every round, and only
    posts whose names fit some id lengths and not others can take part.
    Returns seq, _long_image and _pid (the id the post gets if accepted).
    """
    def decide(rejected: DataFrame | None) -> DataFrame:
        flagged = pre if rejected is None else pre.join(rejected.withColumn("_r", F.lit(True)), "seq", "left")
        weight = F.col("_known") & (F.col("_r").isNull() if rejected is not None else F.lit(True))
        counted = running_count(flagged.withColumn("_w", weight.cast("long")), ["seq"], "_w", "_upto")
        pid = F.lit(base) + F.col("_upto") - F.col("_w") + F.lit(1)
        return materialize(counted.select(
            "seq", "_known", pid.alias("_pid"),
            (F.col("_cap").isNotNull() & (F.length(pid.cast("string")) > F.col("_cap"))).alias("_long_image")),
            "product_intake_round")

    # Ids range from base + 1 to base + (accepted candidates); a post whose name
    # is too long even for the shortest id is always rejected, one that fits
    # the longest id never is. Only the posts in between can change a round.
    n = pre.where(F.col("_known")).count()
    shortest, longest = len(str(base + 1)), len(str(base + max(n, 1)))
    judged = pre.where(F.col("_known") & F.col("_cap").isNotNull())
    always = judged.where(F.col("_cap") < shortest).select("seq")
    borderline = judged.where((F.col("_cap") >= shortest) & (F.col("_cap") < longest)).select("seq")
    if borderline.isEmpty():
        return decide(always)
    rejected = always.unionByName(borderline)
    while True:
        nxt = decide(rejected)
        again = nxt.where(F.col("_known") & F.col("_long_image")).select("seq")
        if again.exceptAll(rejected).isEmpty() and rejected.exceptAll(again).isEmpty():
            return nxt
        rejected = again


def product_intake_frame(posts: DataFrame, products: DataFrame, images: DataFrame,
                         categories: DataFrame) -> DataFrame:
    """Decide product posts and lay out the new product and image rows.

    Outcome precedence: bad_form (name, price or category missing or ""),
    bad_type (price or category not a whole number), invalid (name over 100
    characters, a number outside 32 bits, or a stored image name over 500
    characters), missing_category, accepted. A post's images are decided with
    it: one over-long name rejects the post and all its images.
    """
    p = materialize(posts.select("seq", "name", "price", "category_id", "images").withColumns({
        "_price": whole_number("price"), "_cat": whole_number("category_id"),
    }))
    slots = image_slots(p)
    base_product = max_id(products)
    cats = categories.select(F.col("id").alias("_cat")).distinct().withColumn("_known", F.lit(True))
    # Posts passing every rule but the stored-name length. A stored image name
    # is the new product id followed by the sanitized file name, so it fits in
    # 500 characters when the id has at most `_cap` digits.
    rest = F.length(stored_file_name(F.lit(1), F.col("file_name"))) - F.lit(1)
    caps = slots.groupBy("seq").agg((F.lit(500) - F.max(rest)).alias("_cap"))
    pre = materialize(
        p.where(~(is_blank("name") | is_blank("price") | is_blank("category_id"))
                & F.col("_price").isNotNull() & F.col("_cat").isNotNull()
                & (F.length("name") <= 100) & _in32("_price") & _in32("_cat"))
        .join(cats, "_cat", "left").join(caps, "seq", "left")
        .select("seq", F.col("_known").isNotNull().alias("_known"), "_cap"),
        "product_intake_candidates")
    ids = _exact_product_ids(pre, base_product)
    d = p.join(ids.select("seq", "_long_image", "_pid"), "seq", "left")
    outcome = (
        F.when(is_blank("name") | is_blank("price") | is_blank("category_id"), "bad_form")
        .when(F.col("_price").isNull() | F.col("_cat").isNull(), "bad_type")
        .when((F.length("name") > 100) | ~_in32("_price") | ~_in32("_cat") | F.col("_long_image"), "invalid")
        .when(~F.col("_known_cat"), "missing_category")
        .otherwise("accepted")
    )
    d = materialize(d.join(cats.withColumnRenamed("_known", "_known_cat"), "_cat", "left")
                    .withColumn("_known_cat", F.col("_known_cat").isNotNull())
                    .withColumn("outcome", outcome), "product_intake_decided")
    accepted = d.where(F.col("outcome") == "accepted").select("seq", F.col("_pid").alias("product_id"))
    new_images = assign_ids(slots.join(accepted, "seq"), ["seq", "slot"], max_id(images), "image_id")
    per_post = (
        new_images.groupBy("seq")
        .agg(F.sort_array(F.collect_list(F.struct(
            "slot", F.col("image_id").alias("id"),
            stored_file_name(F.col("product_id"), F.col("file_name")).alias("url"),
            "is_primary"))).alias("_imgs"))
        .select("seq", F.transform("_imgs", lambda x: F.struct(
            x["id"].alias("id"), x["url"].alias("url"), x["is_primary"].alias("is_primary"))).alias("images"))
    )
    return (
        d.drop("images").join(accepted, "seq", "left").join(per_post, "seq", "left")
        .select("seq", "outcome", "product_id", "name", F.col("_price").alias("price"),
                F.col("_cat").alias("category_id"),
                F.when(F.col("product_id").isNotNull(),
                       F.coalesce("images", F.array().cast(_IMAGE_T))).alias("images"))
    )


def product_intake(spark: SparkSession, root: str) -> DataFrame:
    """Create products from every product post, into a fresh scratch folder; returns all decisions with the new ids."""
    return run_product_intake(spark, root, scratch_path(spark, "product_intake")).drop("stamped_at")


def run_product_intake(spark: SparkSession, root: str, out_root: str, now: dt.datetime | str | None = None) -> DataFrame:
    """Create products and their images from product posts under `root`.

    Works like `run_member_registration`: one batch holds the decisions, the new
    rows of `shop_product` and `shop_image`, and the rejected posts, so a product
    is never stored without its images. Returns the whole ledger.
    """
    store = BatchStore(spark, out_root)
    posts = form_posts(Tables(spark, root), "product_add", PRODUCT_POST_COLUMNS)
    if store.last() >= 0:
        posts = materialize(posts.join(store.read("ledger", PRODUCT_LEDGER).select("seq"), "seq", "left_anti"))
    if not posts.isEmpty():
        products, images = (stored_table(spark, root, out_root, name) for name in ("shop_product", "shop_image"))
        decided = product_intake_frame(posts, products, images, Tables(spark, root).shop_category)
        with store.batch() as batch:
            ledger = batch.write("ledger", decided.withColumn("stamped_at", _resolve_now(posts, now)))
            ok = ledger.where(F.col("outcome") == "accepted")
            # Stock, recommendation and deletion take the table's column defaults; the
            # listing status is unlisted whatever the form sent.
            products = ok.select(F.col("product_id").alias("id"), "category_id", "name", "price", F.lit("unlisted").alias("status"),
                                 F.col("stamped_at").alias("created_at"), F.col("stamped_at").alias("updated_at"))
            batch.write_all({"shop_product": conform(products, PRODUCT),
                             "shop_image": conform(ok.select("product_id", F.inline("images")), IMAGE),
                             "quarantine": ledger.where(F.col("outcome") != "accepted")})
    return store.read("ledger", PRODUCT_LEDGER)


# ------------------------------------------------------------ staff setup


def standard_permissions(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(i, c, n) for i, (c, n) in enumerate(STANDARD_PERMISSIONS)], "pos int, code string, name string")


def admin_setup_frame(spark: SparkSession, requests: DataFrame, admins: DataFrame, roles: DataFrame,
                      permissions: DataFrame, grants: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Apply staff setup requests in seq order, as a set.

    Returns the per-request report and the new rows of the four tables
    (permission, role, role_permission, admin).
    """
    req = materialize(requests.select("seq", "email", "password", "name", "role_name").withColumns({
        "_bad": is_blank("email") | is_blank("role_name"), "_ekey": F.lower("email"),
        "_rkey": F.lower("role_name"),
    }))
    stored = admins.select(F.lower("email").alias("_ekey")).where(F.col("_ekey").isNotNull()).distinct()
    cand = req.where(~F.col("_bad")).join(stored, "_ekey", "left_anti")
    first = cand.groupBy("_ekey").agg(F.min("seq").alias("seq")).withColumn("_created", F.lit(True))
    created = cand.join(first, ["_ekey", "seq"])

    idx = role_index(roles).withColumnRenamed("_key", "_rkey").withColumnRenamed("role_id", "_existing")
    c = materialize(created.join(idx, "_rkey", "left"))
    # The three tables' largest ids in one job.
    tops = {r["t"]: int(r["m"] or 0) for r in (
        roles.select(F.lit("role").alias("t"), F.col("id").alias("id"))
        .unionByName(permissions.select(F.lit("permission").alias("t"), "id"))
        .unionByName(admins.select(F.lit("admin").alias("t"), "id"))
        .groupBy("t").agg(F.max("id").alias("m")).collect())}
    role_first = c.groupBy("_rkey").agg(F.min("seq").alias("_role_seq"))
    new_roles = (
        c.where(F.col("_existing").isNull()).join(role_first, "_rkey")
        .where(F.col("seq") == F.col("_role_seq")).select("_rkey", "seq", "role_name")
    )
    new_roles = assign_ids(new_roles, ["seq"], tops.get("role", 0), "_new_role_id")
    c = (c.join(role_first, "_rkey").join(new_roles.select("_rkey", "_new_role_id"), "_rkey", "left")
         .withColumn("role_id", F.coalesce("_existing", "_new_role_id"))
         .withColumn("role_created", F.col("_existing").isNull() & (F.col("seq") == F.col("_role_seq"))))

    any_created = not c.isEmpty()
    std = standard_permissions(spark)
    new_perms = (
        std.join(permissions.select(F.lower("code").alias("_c")).distinct(), F.lower(std["code"]) == F.col("_c"), "left_anti")
        .join(permissions.select(F.lower("name").alias("_n")).distinct(), F.lower(std["name"]) == F.col("_n"), "left_anti")
    )
    if not any_created:
        new_perms = new_perms.limit(0)
    new_perms = assign_ids(new_perms, ["pos"], tops.get("permission", 0), "id").select("id", "code", "name")
    all_perm_ids = permissions.select("id").unionByName(new_perms.select("id")).distinct()

    role_first_rows = c.where(F.col("seq") == F.col("_role_seq")).select("seq", "role_id")
    new_grants = (
        role_first_rows.select("role_id", F.explode(
            all_perm_ids.select(F.sort_array(F.collect_set("id"))).scalar()).alias("permission_id"))
        .join(grants.select("role_id", "permission_id").distinct(), ["role_id", "permission_id"], "left_anti")
    )
    grant_counts = new_grants.groupBy("role_id").agg(F.count(F.lit(1)).alias("_n"))
    c = (c.join(role_first_rows.select("seq").withColumn("_first_for_role", F.lit(True)), "seq", "left")
         .join(grant_counts, "role_id", "left")
         .withColumn("new_grants", F.when(F.col("_first_for_role").isNotNull(), F.coalesce("_n", F.lit(0)))
                     .otherwise(F.lit(0)).cast("long")))
    c = materialize(assign_ids(c, ["seq"], tops.get("admin", 0), "admin_id"))

    report = req.join(c.select("seq", "admin_id", "role_id", "role_created", "new_grants"), "seq", "left")
    outcome = F.when(F.col("_bad"), "bad_form").when(F.col("admin_id").isNull(), "skipped").otherwise("created")
    report = report.select(
        "seq", outcome.alias("outcome"), "admin_id", "role_id",
        F.coalesce("role_created", F.lit(False)).alias("role_created"),
        F.coalesce("new_grants", F.lit(0)).cast("long").alias("new_grants"))
    rows = {
        "shop_permission": new_perms,
        "shop_role": new_roles.select(F.col("_new_role_id").alias("id"), F.col("role_name").alias("name")),
        "shop_role_permission": new_grants.select("role_id", "permission_id"),
        "shop_admin": c.select(F.col("admin_id").alias("id"), "password", "email", "name",
                               F.lit(None).cast("string").alias("phone"), "role_id",
                               F.lit("enabled").alias("status")),
    }
    return report, rows


SETUP_LEDGER = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("outcome", T.StringType()), T.StructField("admin_id", T.LongType()),
    T.StructField("role_id", T.LongType()), T.StructField("role_created", T.BooleanType()),
    T.StructField("new_grants", T.LongType())])


def admin_setup(spark: SparkSession, root: str) -> DataFrame:
    """Provision every staff setup request, into a fresh scratch folder; returns what became of each."""
    return run_admin_setup(spark, root, scratch_path(spark, "admin_setup"))


def run_admin_setup(spark: SparkSession, root: str, out_root: str, now: dt.datetime | str | None = None) -> DataFrame:
    """Provision staff from the setup requests under `root`.

    Works like `run_member_registration`: one batch holds the decisions and the
    new permissions, roles, grants and staff accounts. Returns the whole ledger.
    """
    store = BatchStore(spark, out_root)
    requests = form_posts(Tables(spark, root), "admin_setup", SETUP_COLUMNS)
    if store.last() >= 0:
        requests = materialize(requests.join(store.read("ledger", SETUP_LEDGER).select("seq"), "seq", "left_anti"))
    if not requests.isEmpty():
        names = ("shop_admin", "shop_role", "shop_permission", "shop_role_permission")
        report, rows = admin_setup_frame(spark, requests, *(stored_table(spark, root, out_root, n) for n in names))
        stamp = _resolve_now(requests, now)
        rows["shop_admin"] = rows["shop_admin"].withColumns({"created_at": stamp, "updated_at": stamp})
        with store.batch() as batch:
            batch.write_all({"ledger": report, **{name: conform(rows[name], SPECS[name]) for name in names}})
    return store.read("ledger", SETUP_LEDGER)



_STRIP = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"
_WHOLE_SQL = (f"CASE WHEN regexp_full_match({_STRIP.format('{0}')}, '[+-]?[0-9]+') "
              f"THEN TRY_CAST({_STRIP.format('{0}')} AS BIGINT) END")
_STORED_NAME_SQL = (
    "regexp_replace(regexp_replace(regexp_replace({0}, '[/\\s]+', '_', 'g'), "
    "'[^A-Za-z0-9_.\\-]', '', 'g'), '^[._]+|[._]+$', '', 'g')"
)

_REGISTRATION_DECIDED = """
p AS (SELECT DISTINCT * FROM shop_web_form WHERE form = 'register'),
flags AS (
    SELECT p.*, lower(email) AS k,
           (email IS NULL OR email = '' OR password IS NULL OR password = '' OR name IS NULL OR name = ''
            OR NOT regexp_full_match(email, '[^@\\s]+@[^@\\s]+')) AS bad,
           coalesce(length(email) > 100 OR length(password) > 500 OR length(name) > 30 OR length(phone) > 30
            OR length(region) > 30 OR length(locality) > 30 OR length(address) > 100, false) AS too_long,
           lower(email) IN (SELECT lower(email) FROM shop_member WHERE email IS NOT NULL) AS stored
    FROM p
),
firsts AS (SELECT k, min(seq) AS first_seq FROM flags WHERE NOT bad AND NOT stored AND NOT too_long GROUP BY k),
decided AS (
    SELECT f.*, CASE WHEN bad THEN 'bad_form' WHEN stored THEN 'duplicate_email'
                     WHEN fi.first_seq IS NOT NULL AND f.seq > fi.first_seq THEN 'duplicate_email'
                     WHEN too_long THEN 'invalid' ELSE 'accepted' END AS outcome
    FROM flags f LEFT JOIN firsts fi ON fi.k = f.k
)"""

MEMBER_REGISTRATION_SQL = f"""
WITH {_REGISTRATION_DECIDED},
ids AS (
    SELECT seq, (SELECT coalesce(max(id), 0) FROM shop_member) + row_number() OVER (ORDER BY seq) AS member_id
    FROM decided WHERE outcome = 'accepted'
),
stamp AS (SELECT date_trunc('second', max(posted_at)) AS now FROM p)
SELECT d.seq, d.outcome, ids.member_id, d.email, d.password, d.name, d.phone, d.region, d.locality, d.address,
       CASE WHEN d.outcome = 'accepted' THEN 'enabled' END AS status,
       CASE WHEN d.outcome = 'accepted' THEN (SELECT now FROM stamp) END AS created_at,
       CASE WHEN d.outcome = 'accepted' THEN (SELECT now FROM stamp) END AS updated_at
FROM decided d LEFT JOIN ids ON ids.seq = d.seq
"""

REGISTRATION_DAILY_OUTCOMES_SQL = f"""
WITH {_REGISTRATION_DECIDED}
SELECT CAST(posted_at AS DATE) AS day, outcome, count(*) AS posts FROM decided GROUP BY 1, 2
"""

ROLE_INSERT_IF_ABSENT_SQL = """
WITH c AS (
    SELECT DISTINCT seq, role_name FROM shop_web_form
    WHERE form = 'admin_setup' AND role_name IS NOT NULL AND role_name <> ''
      AND lower(role_name) NOT IN (SELECT lower(name) FROM shop_role)
),
kept AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY lower(role_name) ORDER BY seq) = 1)
SELECT seq, (SELECT coalesce(max(id), 0) FROM shop_role) + row_number() OVER (ORDER BY seq) AS id,
       role_name AS name
FROM kept
"""

COERCE_FIELDS_SQL = f"""
SELECT seq, price AS price_text, category_id AS category_text,
       {_WHOLE_SQL.format('price')} AS price, {_WHOLE_SQL.format('category_id')} AS category_id,
       (price IS NOT NULL AND {_WHOLE_SQL.format('price')} IS NULL)
         OR (category_id IS NOT NULL AND {_WHOLE_SQL.format('category_id')} IS NULL) AS bad_type
FROM (SELECT DISTINCT * FROM shop_web_form WHERE form = 'product_add')
"""

_SLOTS = """
slots AS (
    SELECT seq, CAST(s.i - 1 AS INTEGER) AS slot, s.f AS file_name
    FROM (SELECT DISTINCT * FROM shop_web_form WHERE form = 'product_add') p,
         LATERAL (SELECT unnest(generate_series(1, len(p.images))) AS i, unnest(p.images) AS f) s
    WHERE s.f IS NOT NULL AND s.f <> ''
)"""

PRIMARY_IMAGE_FLAG_SQL = f"WITH {_SLOTS} SELECT seq, slot, file_name, slot = 0 AS is_primary FROM slots"

IMAGE_FILE_NAME_SQL = f"""
WITH {_SLOTS}
SELECT seq, slot, file_name, {_STORED_NAME_SQL.format("CAST(seq AS VARCHAR) || '_' || file_name")} AS stored_name
FROM slots
"""
