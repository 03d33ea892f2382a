"""Operators checked against brute-force models on generated input."""

import os
import random

import pytest
from pyspark.sql import functions as F

from backroom.operators import ids as ids_mod
from backroom.operators.components import connected_components
from backroom.operators.current import latest_version
from backroom.operators.ids import assign_ids
from backroom.session import Scratch, materialize


def test_assign_ids_dense_in_order(spark, monkeypatch):
    # Force many small buckets so offsets across buckets are exercised.
    monkeypatch.setattr(ids_mod, "ROWS_PER_BUCKET", 7)
    rng = random.Random(5)
    seqs = rng.sample(range(10**9), 500)
    df = spark.createDataFrame([(s,) for s in seqs], "seq long").repartition(6)
    got = sorted((r.seq, r.id) for r in assign_ids(df, ["seq"], 41, "id").collect())
    assert got == [(s, 42 + i) for i, s in enumerate(sorted(seqs))]


def test_assign_ids_empty(spark):
    df = spark.createDataFrame([], "seq long")
    assert assign_ids(df, ["seq"], 10, "id").count() == 0


def test_latest_version_ignores_order_and_repeats(spark):
    rows = [(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (1, 3, "c"), (2, 5, "x")]
    a = spark.createDataFrame(rows, "id long, updated_at long, v string")
    b = spark.createDataFrame(list(reversed(rows)), "id long, updated_at long, v string").repartition(3)
    want = [(1, 3, "c"), (2, 5, "x")]
    assert sorted(tuple(r) for r in latest_version(a).collect()) == want
    assert sorted(tuple(r) for r in latest_version(b).collect()) == want


def _union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_connected_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    n = 300
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(220)]
    # a long chain and a hub stress the star rounds
    edges += [(1000 + i, 1001 + i) for i in range(60)] + [(2000, 2001 + i) for i in range(80)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: r.root for r in connected_components(df).collect()}
    nodes = {x for e in edges for x in e if e[0] != e[1]}
    want = _union_find([e for e in edges if e[0] != e[1]], nodes)
    assert got == want


def test_no_python_udf_in_plans(spark):
    from shop_data import data_dir
    from backroom.plans import sales

    plan = sales.revenue_stats(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_catalog_filters_reach_the_scan(spark):
    from shop_data import data_dir
    from backroom.plans.catalog import product_catalog

    df = product_catalog(spark, data_dir("sf0.001"), "1")
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The category scan receives the id filter inferred through the join.
    scans = [line for line in plan.splitlines() if "ReadSchema: struct<id:bigint,name:string>" in line]
    assert scans and "EqualTo(id,1)" in scans[0]


def test_number_within_matches_single_window(spark):
    import datetime as dt

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from backroom.operators.sequence import number_within

    rng = random.Random(9)
    base = dt.datetime(2025, 1, 1)
    # one hot key spread over many hours plus a few small keys, ties on time broken by id
    rows = [(0 if i % 3 else rng.randrange(1, 6), i, base + dt.timedelta(minutes=rng.randrange(0, 3000)), f"v{i}")
            for i in range(600)]
    df = spark.createDataFrame(rows, "k long, id long, ts timestamp_ntz, v string").repartition(5)
    got = number_within(df, "k", ["ts", "id"], ["v", "ts"], chunk_seconds=600)
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = df.select("k", "id", "ts", "v", F.row_number().over(w).alias("n"),
                     F.lag("v").over(w).alias("prev_v"), F.lag("ts").over(w).alias("prev_ts"))
    cols = ["k", "id", "ts", "v", "n", "prev_v", "prev_ts"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in want.select(*cols).collect())


def test_plans_stay_in_the_jvm_and_distributed(spark):
    """No Python evaluation, no cartesian or nested-loop joins, and a single
    partition only above a bounded input: a global aggregate's partial rows
    (one per partition) or the bucket-size table of id assignment."""
    from shop_data import data_dir
    from test_against_sql import CASES

    for module, name in CASES:
        plan = getattr(module, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan, (name, node)
        lines = plan.splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                child = " ".join(lines[i + 1:i + 3])
                assert "keys=[]" in child or "keys=[_bucket" in child, (name, child)


def test_results_do_not_depend_on_shuffle_partitions(spark):
    from compare import rows_of_spark
    from shop_data import data_dir

    from backroom.plans import loads, sales, support

    root = data_dir("odd")
    jobs = [sales.revenue_stats, sales.best_sellers, loads.member_registration, support.support_history]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([rows_of_spark(job(spark, root)) for job in jobs])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_numbering_buckets_hold_equal_counts_despite_an_outlier(spark):
    """One extreme order value must not push all other rows into one bucket."""
    rows = spark.range(100_000).unionByName(spark.createDataFrame([(1 << 50,)], "id long"))
    numbered = assign_ids(rows.withColumnRenamed("id", "seq"), ["seq"], 0)
    per_task = numbered.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert numbered.where("id = seq + 1").count() == 100_000
    assert numbered.where("id = 100001").count() == 1
    assert per_task < 60_000


def test_scratch_deletes_only_its_own_tables(spark):
    rows = spark.range(5)
    other, kept = Scratch(spark, "other"), materialize(rows, "kept")
    scratch = Scratch(spark, "job")
    stored, others = scratch.store(rows, "rows"), other.store(rows, "rows")
    assert stored.count() == 5
    folder = os.path.dirname(stored.inputFiles()[0].removeprefix("file://"))
    assert os.path.isdir(folder)
    scratch.clear()
    assert not os.path.exists(folder) and others.count() == kept.count() == 5
