"""Writes: snapshots, rerunnable loads and stream restarts."""

import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from backroom.plans import loads
from backroom.plans.catalog import product_current_state, refresh_product_snapshot
from backroom.schemas import ALL_TABLES, IMAGE, MEMBER, PRODUCT, SPECS, WEB_FORM
from backroom.sources.batches import Batch, BatchStore
from backroom.sources.sinks import read_snapshot
from backroom.sources.tables import SchemaMismatch, read_table, table_scan
from backroom.streaming import forms
from compare import rows_of_spark
from shop_data import data_dir


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="backroom-test-")


def test_snapshot_replaces_previous_and_ignores_partial(spark, work):
    root = data_dir("sf0.01")
    v1 = refresh_product_snapshot(spark, root, work)
    v2 = refresh_product_snapshot(spark, root, work)
    assert v2 > v1
    # A version folder without a commit (a run that stopped) is never read.
    spark.createDataFrame([(1,)], "id long").write.parquet(f"{work}/product_current_state/versions/zzzz-partial")
    snap = read_snapshot(spark, work, "product_current_state", PRODUCT.schema)
    assert rows_of_spark(snap) == rows_of_spark(product_current_state(spark, root))


def test_strict_read_fails_on_schema_mismatch(spark, work):
    # deliberately malformed tables, made up for the test
    bad = spark.createDataFrame([(1, 5)], "id long, name long")
    bad.write.parquet(f"{work}/shop_role.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, work, "shop_role", strict=True)
    spark.createDataFrame([(1,)], "id long").write.parquet(f"{work}/shop_category.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, work, "shop_category", strict=True)


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_strict_read_checks_every_part_file(spark, work, order):
    # Made-up part files: one as declared, one with a narrower id, one without a name.
    for place, other in enumerate(order):
        narrow, short = ("id int, name string", "id long") if other else ("id long, name string",) * 2
        spark.createDataFrame([(1, "x")], narrow).coalesce(1).write.parquet(f"{work}/a/shop_role.parquet/part={place} 1%")
        spark.createDataFrame([(1, "x")[:2 - other]], short).coalesce(1).write.parquet(f"{work}/b/shop_role.parquet/part={place}")
    with pytest.raises(SchemaMismatch, match="id: stored as int"):
        read_table(spark, f"{work}/a", "shop_role", strict=True)
    with pytest.raises(SchemaMismatch, match="name: missing"):
        read_table(spark, f"{work}/b", "shop_role", strict=True)


def test_table_scan_counts(spark):
    root = data_dir("odd")
    got = {r.table_name: (r.rows, r.distinct_rows) for r in table_scan(spark, root).collect()}
    for name in (s.name for s in ALL_TABLES):
        t = pq.read_table(f"{root}/{name}.parquet").to_pandas()
        if "images" in t:
            t["images"] = t["images"].map(lambda v: None if v is None else tuple(v))
        assert got[name] == (len(t), len(t.drop_duplicates())), name


def _half_written(spark, folder, rows):
    """What a stopped batch leaves behind: some of its rows in a folder that no record names."""
    rows.limit(max(1, rows.count() // 2)).write.parquet(f"{folder}/batches/000000000000-stopped/ledger")


def test_batches_count_once_recorded(spark, work):
    store = BatchStore(spark, work)
    rows = spark.range(3)
    assert store.last() == -1 and store.read("t", rows.schema).count() == 0 and store.mark("top") is None
    with store.batch() as b:
        b.write("t", rows)
        b.marks = {"top": 2}
    with pytest.raises(ZeroDivisionError), store.batch() as b:
        b.write("t", rows)
        1 / 0
    with pytest.raises(ValueError), store.batch(0):
        pass
    with store.batch() as b:
        b.write("t", spark.range(3, 5))
        b.write("u", rows)
        b.marks = {"top": 4}
    store.merge()
    with store.batch() as b:
        b.write("t", spark.range(5, 6))
    assert store.last() == 2 and store.mark("top") == 4 and len(store.log()) == 2
    assert sorted(r.id for r in store.read("t", rows.schema).collect()) == list(range(6))
    assert store.read("u", rows.schema).count() == 3


def test_member_registration_after_a_stop_and_rerun(spark, work):
    root = data_dir("sf0.01")
    expected = loads.member_registration(spark, root)
    _half_written(spark, work, expected)
    for _ in range(2):
        ledger = loads.run_member_registration(spark, root, work)
        assert rows_of_spark(ledger) == rows_of_spark(expected)
        store = BatchStore(spark, work)
        accepted = ledger.where("outcome = 'accepted'")
        added = store.read("shop_member", MEMBER.schema)
        assert rows_of_spark(added.select("id", "email")) == rows_of_spark(accepted.select("member_id", "email"))
        assert store.read("quarantine", ledger.schema).count() == ledger.count() - accepted.count() > 0
    members = loads.stored_table(spark, root, work, "shop_member")
    assert members.count() == read_table(spark, root, "shop_member").count() + accepted.count()


def test_product_intake_stores_each_post_once(spark, work):
    root = data_dir("sf0.01")
    expected = loads.product_intake(spark, root)
    _half_written(spark, work, expected)
    for _ in range(2):
        ledger = loads.run_product_intake(spark, root, work)
        assert rows_of_spark(ledger.drop("stamped_at")) == rows_of_spark(expected)
    ok = ledger.where("outcome = 'accepted'")
    products = BatchStore(spark, work).read("shop_product", PRODUCT.schema)
    assert sorted(r.id for r in products.collect()) == sorted(r.product_id for r in ok.collect())
    # Columns no post fills take their defaults; products start unlisted.
    assert [tuple(r) for r in products.select("stock", "status", "recommended", "is_deleted", "description").distinct().collect()] == [
        (0, "unlisted", False, False, None)]
    images = BatchStore(spark, work).read("shop_image", IMAGE.schema)
    assert rows_of_spark(images.select("product_id", "id", "url", "is_primary")) == rows_of_spark(
        ok.select("product_id", F.inline("images")))


def test_admin_setup_rerun_adds_nothing_twice(spark, work):
    root = data_dir("sf0.01")
    expected = loads.admin_setup(spark, root)
    names = ("shop_admin", "shop_role", "shop_permission", "shop_role_permission")
    counts = []
    for _ in range(2):
        report = loads.run_admin_setup(spark, root, work)
        assert rows_of_spark(report) == rows_of_spark(expected)
        counts.append([BatchStore(spark, work).read(n, SPECS[n].schema).count() for n in names])
    assert counts[0] == counts[1] and counts[0][0] == report.where("outcome = 'created'").count() > 0
    assert counts[0][3] == report.agg(F.sum("new_grants")).first()[0]


def _stage_stream_files(spark, root, folder, parts):
    # Split the form log by seq into arrival-ordered files of a landing folder.
    posts = spark.read.schema(WEB_FORM.schema).parquet(f"{root}/shop_web_form.parquet")
    bounds = posts.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("seq") > lo)
        if hi is not None:
            cond = cond & (F.col("seq") <= hi)
        posts.where(cond).coalesce(1).write.parquet(f"{folder}/batch-{i:03d}")


def test_registration_stream_restart_matches_batch(spark, work):
    root = data_dir("sf0.01")
    landing, out, ckpt = f"{work}/landing", f"{work}/out", f"{work}/ckpt"
    _stage_stream_files(spark, root, f"{work}/staged", 4)
    members = spark.read.schema(MEMBER.schema).parquet(f"{root}/shop_member.parquet")
    for i in range(4):
        shutil.copytree(f"{work}/staged/batch-{i:03d}", f"{landing}/batch-{i:03d}")
        if i in (1, 3):
            stream = spark.readStream.schema(WEB_FORM.schema).option("recursiveFileLookup", "true").parquet(landing)
            forms.start_registration_stream(stream, members, out, ckpt).awaitTermination()
    got = rows_of_spark(forms.read_registration_stream(spark, out))
    want = rows_of_spark(forms.registration_stream(spark, root))
    assert got == want
    accepted = sorted(r[2] for r in got if r[1] == "accepted")
    store = BatchStore(spark, out)
    members = sorted(r.id for r in store.read("shop_member", MEMBER.schema).select("id").collect())
    assert members == accepted and len(set(members)) == len(members)
    quarantined = store.read("quarantine", forms.LEDGER)
    assert quarantined.count() == quarantined.select("seq").distinct().count() == len(got) - len(accepted)


def test_login_alerts_restart_counts_once(spark, work):
    root = data_dir("sf0.01")
    landing, sink, ckpt = f"{work}/landing", f"{work}/alerts", f"{work}/ckpt"
    _stage_stream_files(spark, root, f"{work}/staged", 3)
    for i in range(3):
        shutil.copytree(f"{work}/staged/batch-{i:03d}", f"{landing}/batch-{i:03d}")
        stream = spark.readStream.schema(WEB_FORM.schema).option("recursiveFileLookup", "true").parquet(landing)
        forms.start_login_failure_alerts(stream, sink, ckpt, "1 day", 3).awaitTermination()
    got = rows_of_spark(forms.read_login_failure_alerts(spark, sink))
    want = rows_of_spark(forms.login_failure_alerts(spark, root, "1 day", 3))
    assert got == want and len(got) > 0


def test_hourly_traffic_restart_writes_each_hour_once(spark, work):
    root = data_dir("sf0.01")
    landing, sink, ckpt = f"{work}/landing", f"{work}/hours", f"{work}/ckpt"
    _stage_stream_files(spark, root, f"{work}/staged", 3)
    q = None
    for i in range(3):
        shutil.copytree(f"{work}/staged/batch-{i:03d}", f"{landing}/batch-{i:03d}")
        stream = spark.readStream.schema(WEB_FORM.schema).option("recursiveFileLookup", "true").parquet(landing)
        q = forms.start_hourly_form_traffic(stream, sink, ckpt)
        q.awaitTermination()
    written = spark.read.parquet(sink)
    # an hour is written once, however many restarts saw its posts
    assert written.groupBy("hour", "form").count().where("count > 1").count() == 0
    landed = spark.read.schema(WEB_FORM.schema).option("recursiveFileLookup", "true").parquet(landing)
    forms.close_hourly_form_traffic(spark, landed, sink, forms.last_watermark(q))
    got = rows_of_spark(forms.read_hourly_form_traffic(spark, sink))
    assert got == rows_of_spark(forms.hourly_form_traffic(spark, root))


def test_order_state_stream_restart_keeps_latest(spark, work):
    from backroom.schemas import ORDER
    from backroom.streaming import orders

    root = data_dir("odd")
    landing, table, ckpt = f"{work}/landing", f"{work}/current", f"{work}/ckpt"
    versions = spark.read.schema(ORDER.schema).parquet(f"{root}/shop_order.parquet")
    # versions arrive in three drops in arbitrary order, later ones possibly first
    for i, part in enumerate(versions.randomSplit([1.0, 1.0, 1.0], seed=7)):
        part.write.parquet(f"{landing}/drop-{i}")
        stream = spark.readStream.schema(ORDER.schema).option("recursiveFileLookup", "true").parquet(landing)
        orders.start_order_state_stream(stream, table, ckpt).awaitTermination()
    got = rows_of_spark(orders.read_order_state(spark, table))
    assert got == rows_of_spark(orders.order_state_stream(spark, root))


def test_streams_do_not_depend_on_session_time_zone(spark):
    from compare import assert_same, duck

    root = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        con = duck(root)
        assert_same(forms.hourly_form_traffic(spark, root), con, forms.HOURLY_FORM_TRAFFIC_SQL, "hourly")
        alerts = forms.login_failure_alerts(spark, root, "1 day", 1)
        sql = forms.LOGIN_FAILURE_ALERTS_SQL.replace("'hour'", "'day'").replace(">= 5", ">= 1")
        assert_same(alerts, con, sql, "alerts")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_registration_stream_survives_a_stop_while_writing(spark, work, monkeypatch):
    # A micro-batch stops after part of its ledger is written; after the restart
    # every id is handed out once and equals that of the batch load.
    root = data_dir("sf0.01")
    landing, out, ckpt = f"{work}/landing", f"{work}/out", f"{work}/ckpt"
    _stage_stream_files(spark, root, f"{work}/staged", 3)
    members = spark.read.schema(MEMBER.schema).parquet(f"{root}/shop_member.parquet")

    def run():
        stream = spark.readStream.schema(WEB_FORM.schema).option("recursiveFileLookup", "true").parquet(landing)
        forms.start_registration_stream(stream, members, out, ckpt).awaitTermination()

    write = Batch.write

    def stopping(self, name, rows):
        write(self, name, rows.limit(20))
        raise RuntimeError("stopped for the test")

    for i in range(3):
        shutil.copytree(f"{work}/staged/batch-{i:03d}", f"{landing}/batch-{i:03d}")
        with monkeypatch.context() as m:
            m.setattr(Batch, "write", stopping)
            with pytest.raises(StreamingQueryException):
                run()
        run()
    expected = loads.member_registration(spark, root).select("seq", "outcome", "member_id", "email")
    assert rows_of_spark(forms.read_registration_stream(spark, out).drop("created_at")) == rows_of_spark(expected)
    # Posts delivered again change nothing; one older than those decided stops the stream.
    shutil.copytree(f"{work}/staged/batch-001", f"{landing}/again")
    run()
    assert forms.read_registration_stream(spark, out).count() == expected.count()
    old = spark.read.schema(WEB_FORM.schema).parquet(f"{work}/staged/batch-000").where("form = 'register'").limit(1)
    old.withColumn("seq", F.lit(-5).cast("long")).write.parquet(f"{landing}/old")
    with pytest.raises(StreamingQueryException, match="OutOfOrder"):
        run()
