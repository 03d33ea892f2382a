"""Small hand-built cases that pin the rules bulk data rarely exercises."""

import datetime as dt

from pyspark.sql import functions as F

from backroom.functions.coerce import whole_number
from backroom.functions.text import display_name, phone_key, price_label, recommended_mark, stored_file_name
from backroom.operators.first_wins import insert_if_absent
from backroom.plans.accounts import missing_grants
from backroom.plans.catalog import catalog
from backroom.plans.loads import admin_setup_frame, image_slots, member_registration_frame
from backroom.schemas import ADMIN, PERMISSION, ROLE, ROLE_PERMISSION, WEB_FORM

T0 = dt.datetime(2025, 1, 1)


def _catalog_tables(spark):
    category = spark.createDataFrame([(1, "Tea"), (2, "Cups"), (3, "Empty")], "id long, name string")
    product = spark.createDataFrame(
        [(1, 1, "enabled", False), (2, 1, "unlisted", False), (3, 2, "enabled", False),
         (4, 1, "enabled", True), (5, None, "enabled", False)],
        "id long, category_id long, status string, is_deleted boolean",
    ).withColumns({"name": F.lit("n"), "price": F.lit(1).cast("long"), "stock": F.lit(0).cast("long"),
                   "description": F.lit(None).cast("string"), "recommended": F.lit(False),
                   "created_at": F.lit(T0), "updated_at": F.lit(T0)})
    return product, category


def test_catalog_filter_shapes(spark):
    product, category = _catalog_tables(spark)

    def ids(cat=None, status=None):
        return sorted(r.id for r in catalog(product, category, cat, status).collect())

    assert ids() == [1, 2, 3]
    assert ids("", "") == [1, 2, 3]
    assert ids("1") == [1, 2]
    assert ids(None, "enabled") == [1, 3]
    assert ids(None, "ENABLED") == [1, 3]
    assert ids("1", "enabled") == [1]
    for nothing in ("0", 0, "3", "abc", "12.5"):
        assert ids(nothing) == []


def test_labels_and_fallbacks(spark):
    df = spark.createDataFrame([(250, True, None), (-5, False, ""), (0, False, "Ann")],
                               "price long, recommended boolean, name string")
    got = df.select(price_label("price"), recommended_mark("recommended"), display_name("name")).collect()
    assert [tuple(r) for r in got] == [("$250", "★", "姓名讀取失敗"), ("$-5", "-", "姓名讀取失敗"), ("$0", "-", "Ann")]


def test_whole_number_rules(spark):
    texts = [" 42 ", "+7", "-3", "12.5", "1,200", "abc", "", None, "9223372036854775807", "9223372036854775808"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(whole_number("t")).collect()]
    assert got == [42, 7, -3, None, None, None, None, None, 9223372036854775807, None]


def test_stored_file_names(spark):
    df = spark.createDataFrame([(7, "my photo.png"), (7, "../../x.png"), (7, "正面.png"), (12, "café.jpg"),
                                (3, "a  /b.png_")], "pid long, f string")
    got = [r[0] for r in df.select(stored_file_name("pid", "f")).collect()]
    assert got == ["7_my_photo.png", "7_.._.._x.png", "7_.png", "12_caf.jpg", "3_a_b.png"]


def test_phone_key(spark):
    # made-up phone numbers
    df = spark.createDataFrame([("+886 912-345-678",), ("0912345678",), ("12-34",), (None,)], "p string")
    got = [r[0] for r in df.select(phone_key("p")).collect()]
    assert got == ["0912345678", "0912345678", None, None]


def test_image_slots_number_before_skipping(spark):
    posts = spark.createDataFrame([(1, ["a.png", "b.png"]), (2, ["", "a.png", None, "b.png"]), (3, None)],
                                  "seq long, images array<string>")
    got = sorted(tuple(r) for r in image_slots(posts).collect())
    assert got == [(1, 0, "a.png", True), (1, 1, "b.png", False), (2, 1, "a.png", False), (2, 3, "b.png", False)]


def test_first_wins_with_two_unique_keys(spark):
    # Inserting (a,X), (b,X), (b,Y) row by row keeps the first and the third.
    cand = spark.createDataFrame([(1, "a", "X"), (2, "b", "X"), (3, "b", "Y")], "seq long, code string, name string")
    empty = spark.createDataFrame([], "k string")
    kept = insert_if_absent(cand, {"code": empty, "name": empty},
                            {"code": F.lower("code"), "name": F.lower("name")}, "seq")
    assert sorted(r.seq for r in kept.collect()) == [1, 3]


def test_first_wins_skips_stored_keys(spark):
    cand = spark.createDataFrame([(1, "Root"), (2, "ops"), (3, "OPS"), (4, "new")], "seq long, name string")
    stored = spark.createDataFrame([("root",)], "k string")
    kept = insert_if_absent(cand, {"name": stored}, {"name": F.lower("name")}, "seq")
    assert sorted(r.seq for r in kept.collect()) == [2, 4]


def _signup_rows(spark, rows):
    # Made-up sign-up posts for the test; "h" stands in for a password hash.
    schema = "seq long, posted_at timestamp_ntz, email string, password string, name string, phone string, " \
             "region string, locality string, address string"
    return spark.createDataFrame([(s, T0, e, "h", n, p, None, None, None) for s, e, n, p in rows], schema)


def test_registration_precedence(spark):
    members = spark.createDataFrame([(7, "a@x")], "id long, email string")  # a made-up stored member
    posts = _signup_rows(spark, [
        (1, "A@x", "Ann", None),        # taken by member 7
        (2, "b@x", "B" * 31, None),     # too long
        (3, "b@x", "Bob", ""),          # accepted, phone stays ""
        (4, "B@x", "B" * 31, None),     # duplicate of seq 3 outranks invalid
        (5, "c@x", None, None),         # missing name
        (6, "d@x", "名" * 30, None),    # 30 characters is within the limit
        (7, "no-at-sign", "Eve", None),
    ])
    got = {r.seq: (r.outcome, r.member_id, r.phone)
           for r in member_registration_frame(posts, members, F.lit(T0).cast("timestamp_ntz")).collect()}
    assert got == {1: ("duplicate_email", None, None), 2: ("invalid", None, None), 3: ("accepted", 8, ""),
                   4: ("duplicate_email", None, None), 5: ("bad_form", None, None), 6: ("accepted", 9, None),
                   7: ("bad_form", None, None)}


def test_missing_grants(spark):
    role = spark.createDataFrame([(1,)], "id long")
    perm = spark.createDataFrame([(i, f"c{i}", f"n{i}") for i in range(1, 6)], PERMISSION.schema)
    grants = spark.createDataFrame([(1, 1)], ROLE_PERMISSION.schema)
    got = sorted(tuple(r) for r in missing_grants(role, perm, grants).collect())
    assert got == [(1, 2), (1, 3), (1, 4), (1, 5)]


def _setup_requests(spark, rows):
    # Made-up staff setup posts for the test; "h" stands in for a password hash.
    return spark.createDataFrame(
        [(s, T0, "admin_setup", e, "h", None, "Nina", None, None, None, None, r, None, None, None, None)
         for s, e, r in rows], WEB_FORM.schema)


def test_admin_setup_on_empty_tables(spark):
    req = _setup_requests(spark, [(1, "boss@x", "root")])
    empty = {s.name: spark.createDataFrame([], s.schema) for s in (ADMIN, ROLE, PERMISSION, ROLE_PERMISSION)}
    report, rows = admin_setup_frame(spark, req, empty["shop_admin"], empty["shop_role"],
                                     empty["shop_permission"], empty["shop_role_permission"])
    assert [tuple(r) for r in report.collect()] == [(1, "created", 1, 1, True, 5)]
    assert rows["shop_permission"].count() == 5
    assert rows["shop_role"].count() == 1
    assert rows["shop_role_permission"].count() == 5
    assert rows["shop_admin"].count() == 1


def test_admin_setup_skips_existing_email(spark):
    req = _setup_requests(spark, [(1, "Boss@X", "root"), (2, "", "root"), (3, "new@x", "ROOT"),
                                  (4, "new@x", "ops")])
    # a made-up stored staff account
    admins = spark.createDataFrame([(1, "h", "boss@x", None, None, None, "enabled", T0, T0)], ADMIN.schema)
    roles = spark.createDataFrame([(1, "root")], ROLE.schema)
    perms = spark.createDataFrame([(1, "member", "會員")], PERMISSION.schema)
    grants = spark.createDataFrame([], ROLE_PERMISSION.schema)
    report, rows = admin_setup_frame(spark, req, admins, roles, perms, grants)
    got = {r.seq: tuple(r)[1:] for r in report.collect()}
    # 4 standard permissions are missing; role 1 lacks all 5 grants.
    assert got == {1: ("skipped", None, None, False, 0), 2: ("bad_form", None, None, False, 0),
                   3: ("created", 2, 1, False, 5), 4: ("skipped", None, None, False, 0)}
    assert rows["shop_role"].count() == 0


def test_apply_defaults_fills_only_omitted_columns(spark):
    from backroom.operators.conform import apply_defaults, conform
    from backroom.schemas import PRODUCT

    rows = spark.createDataFrame([(1, "Tea", None)], "id long, name string, price long")
    out = conform(apply_defaults(rows, PRODUCT), PRODUCT).collect()[0]
    # price was written as NULL on purpose and stays NULL; omitted columns take defaults
    assert (out.price, out.stock, out.status, out.recommended, out.is_deleted) == (None, 0, "unlisted", False, False)
    assert out.description is None and list(out.asDict()) == [n for n, _ in PRODUCT.columns]


def test_conform_rejects_wrong_types(spark):
    import pytest

    from backroom.operators.conform import conform
    from backroom.schemas import ROLE
    from backroom.sources.tables import SchemaMismatch

    with pytest.raises(SchemaMismatch):
        conform(spark.createDataFrame([("1", "x")], "id string, name string"), ROLE)


def test_named_catalog_filters(spark):
    from backroom.plans.catalog import live_products, products_by_category, products_by_status

    product, _ = _catalog_tables(spark)
    assert sorted(r.id for r in live_products(product).collect()) == [1, 2, 3, 5]
    assert sorted(r.id for r in products_by_category(product, " 1 ").collect()) == [1, 2, 4]
    assert sorted(r.id for r in products_by_status(product, "Unlisted").collect()) == [2]


def test_truncate_to_second_ignores_session_zone(spark):
    from backroom.functions.coerce import truncate_to_second

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2025, 3, 9, 2, 30, 5, 999999),)], "t timestamp_ntz")
        assert df.select(truncate_to_second("t")).first()[0] == dt.datetime(2025, 3, 9, 2, 30, 5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_time_conversions_ignore_session_zone(spark):
    from backroom.functions.times import instant_to_ntz, ntz_to_instant

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ'2025-03-09 02:30:05.999999' AS t UNION ALL "
                       "SELECT TIMESTAMP_NTZ'2025-11-02 01:30:00' UNION ALL SELECT TIMESTAMP_NTZ'2024-02-29 23:59:59.5'")
        rows = df.select(F.col("t").cast("string"), F.unix_micros(ntz_to_instant("t")),
                         instant_to_ntz(ntz_to_instant("t")).cast("string")).collect()
        for raw, micros, back in rows:
            want = (dt.datetime.fromisoformat(raw) - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
            assert micros == want and back == raw
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_wall_clock_seconds_across_a_clock_change(spark):
    from backroom.functions.times import seconds_between

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ'2025-03-09 01:30:00' AS a, TIMESTAMP_NTZ'2025-03-09 03:30:00' AS b")
        assert df.select(seconds_between("a", "b")).first()[0] == 7200
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_product_intake_name_length_uses_real_ids(spark):
    from backroom.plans.loads import product_intake_frame
    from backroom.schemas import CATEGORY

    # Made-up posts. Stored names are "<id>_<file>": a 498-letter file fits a
    # one-digit id only, a 497-letter file a two-digit id. With 98 products
    # stored, post 1 would get id 99 and is rejected; post 2 then gets 99 and
    # fits, post 3 gets 100 and is rejected, post 4 (no images) gets 100.
    posts = spark.createDataFrame(
        [(1, T0, "a", "5", "1", ["x" * 498]), (2, T0, "b", "5", "1", ["y" * 497]),
         (3, T0, "c", "5", "1", ["z" * 497]), (4, T0, "d", "5", "1", None)],
        "seq long, posted_at timestamp_ntz, name string, price string, category_id string, images array<string>")
    products = spark.createDataFrame([(98,)], "id long")
    images = spark.createDataFrame([(5,)], "id long")
    cats = spark.createDataFrame([(1, "c")], CATEGORY.schema)
    got = {r.seq: (r.outcome, r.product_id, None if r.images is None else [(i.id, len(i.url)) for i in r.images])
           for r in product_intake_frame(posts, products, images, cats).collect()}
    assert got == {1: ("invalid", None, None), 2: ("accepted", 99, [(6, 500)]),
                   3: ("invalid", None, None), 4: ("accepted", 100, [])}
