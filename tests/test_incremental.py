"""Jobs that follow changes step by step end where one run over everything does."""

import collections
import datetime as dt
import random

from pyspark.sql import functions as F

from backroom.operators.asof import join_as_of
from backroom.plans import quality_changes as checks
from backroom.plans.account_merge import merged_accounts, run_account_merge
from backroom.plans.quality import quality_scorecard
from backroom.schemas import CATEGORY, PRODUCT
from backroom.session import scratch_path
from backroom.sources import files
from backroom.sources.batches import BatchStore
from backroom.sources.sinks import snapshot_version, version_path
from backroom.sources.tables import Tables
from backroom.streaming import catalog as live
from compare import rows_of_spark
from shop_data import data_dir


def test_quality_checks_in_steps_equal_the_scorecard(spark):
    root, state = data_dir("odd"), scratch_path(spark, "test-quality")
    for until in ("2024-09-01 00:00:00", "2025-05-05 12:00:00", "2025-05-05 12:00:00", None, None):
        checks.run_quality_checks(spark, root, state, until)
    assert BatchStore(spark, state).last() == 2           # repeated runs counted nothing
    after = checks.read_quality_changes(spark, state).where("after > 0").select("table_name", "rule", "after")
    assert rows_of_spark(after) == rows_of_spark(quality_scorecard(spark, root))


def test_catalog_follows_changes_in_any_order(spark):
    # Versions and categories arrive in random portions, newer ones possibly first.
    root, out = data_dir("odd"), scratch_path(spark, "test-catalog")
    products = spark.read.schema(PRODUCT.schema).parquet(f"{root}/shop_product.parquet").select(F.struct("*").alias("product"))
    groups = spark.read.schema(CATEGORY.schema).parquet(f"{root}/shop_category.parquet").select(F.struct("*").alias("category"))
    rows = products.withColumn("category", F.lit(None).cast(groups.schema["category"].dataType)).unionByName(
        groups.withColumn("product", F.lit(None).cast(products.schema["product"].dataType)))
    store, seen = BatchStore(spark, out), None
    for number, part in enumerate(rows.randomSplit([1.0] * 3, seed=3)):
        live.process_catalog_batch(part, store, number)
        live.process_catalog_batch(part, store, number)    # replayed after a restart
        seen = part if seen is None else seen.unionByName(part)
        now = live.catalog(live.latest_version(seen.where("product is not null").select("product.*")),
                           seen.where("category is not null").select("category.*")).select(*live.LISTED)
        assert rows_of_spark(live.read_catalog(spark, out)) == rows_of_spark(now)
    assert now.count() > 0


def test_merged_accounts_have_emails_of_their_own(spark):
    root, out = data_dir("odd"), scratch_path(spark, "test-merge")
    report = {r.member_id: r.kept_id for r in run_account_merge(spark, root, out).collect()}
    merged = version_path(out, "merged", snapshot_version(spark, out, "merged"))
    before, after = Tables(spark, root), Tables(spark, merged)
    assert report and merged_accounts(after.shop_member).count() == 0
    assert {r.id for r in after.shop_member.collect()} == {r.id for r in before.shop_member.collect()} - set(report)
    carts = collections.Counter()
    for r in before.shop_cart.collect():
        carts[report.get(r.member_id, r.member_id), r.product_id] += r.qty or 0
    assert {(r.member_id, r.product_id): r.qty or 0 for r in after.shop_cart.collect()} == dict(carts)
    for name in ("shop_order", "shop_inquiry"):
        owners = {r.id: report.get(r.member_id, r.member_id) for r in before.get(name).collect()}
        assert {r.id: r.member_id for r in after.get(name).collect()} == owners


def test_image_store_keeps_each_content_once(spark):
    root, out = data_dir("odd"), scratch_path(spark, "test-images")
    for _ in range(2):
        rows = files.run_image_store(spark, root, out)
        used = {r.digest for r in rows.collect()} - {None}
        stored = BatchStore(spark, out).read("files", files.STORED_FILE)
        found = stored.select("digest", F.sha2("content", 256).alias("again")).collect()
        assert len(found) == len(used) > 0 and {r.digest for r in found} == {r.again for r in found} == used
    images, kept = files.read_image_store(spark, out)
    assert rows_of_spark(images) == rows_of_spark(rows) and kept.count() == len(used)


def test_as_of_join_matches_a_row_by_row_model(spark):
    rng, start = random.Random(4), dt.datetime(2025, 1, 1)
    moments = [start + dt.timedelta(hours=rng.randrange(0, 240, 6)) for _ in range(400)]
    rows = [(i, rng.choice([1, 1, 1, 2, 3, None]), m) for i, m in enumerate(moments[:250])] + [(999, 1, None)]
    facts = [(i, rng.choice([1, 1, 2, 4, None]), m, rng.choice(["a", "b", None])) for i, m in enumerate(moments[250:])]
    want = []
    for i, k, m in rows:
        known = [(o, v) for o, fk, fm, v in facts if k is not None and m is not None and fk == k and fm <= m]
        want.append((i, k, m, *max(known, key=lambda x: x[0], default=(None, None))))
    found = join_as_of(spark.createDataFrame(rows, "id long, k long, at timestamp_ntz"),
                       spark.createDataFrame(facts, "n long, k long, at timestamp_ntz, v string"), "k", "at", "n", ["v"])
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
