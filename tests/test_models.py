"""Queries without exact SQL, checked against brute-force models and error bounds."""

import math
import re

import pyarrow.parquet as pq
import pytest

import sequential_models as M
from backroom.plans import accounts, loads, sales
from backroom.plans.quality import foreign_key_violations_of, null_violations_of, size_violations_of
from backroom.plans.quality import unique_violations_of
from backroom.schemas import MEMBER, PRODUCT, SPECS
from compare import duck
from shop_data import data_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_product_intake_matches_row_by_row_model(spark, sf):
    got = {r.seq: (r.outcome, r.product_id, r.name, r.price, r.category_id,
                   None if r.images is None else [(i.id, i.url, i.is_primary) for i in r.images])
           for r in loads.product_intake(spark, data_dir(sf)).collect()}
    assert got == M.product_intake(data_dir(sf))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_admin_setup_matches_row_by_row_model(spark, sf):
    got = {r.seq: (r.outcome, r.admin_id, r.role_id, r.role_created, r.new_grants)
           for r in loads.admin_setup(spark, data_dir(sf)).collect()}
    assert got == M.admin_setup(data_dir(sf))


def _union_find_clusters(root):
    t = pq.read_table(f"{root}/shop_member.parquet", columns=["id", "email", "phone"]).to_pylist()
    parent, first = {}, {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for r in t:
        find(r["id"])
        keys = []
        if r["email"] is not None:
            keys.append("e" + re.sub(r"^\s+|\s+$", "", r["email"], flags=re.ASCII).lower())
        if r["phone"] is not None:
            d = re.sub(r"^886", "0", re.sub(r"[^0-9]", "", r["phone"]))
            if len(d) >= 8:
                keys.append("p" + d)
        for k in keys:
            if k in first:
                a, b = find(first[k]), find(r["id"])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first[k] = r["id"]
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    return {m: (min(g), len(g)) for g in groups.values() if len(g) > 1 for m in g}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_duplicate_account_clusters(spark, sf):
    got = {r.member_id: (r.cluster_id, r.cluster_size)
           for r in accounts.duplicate_account_clusters(spark, data_dir(sf)).collect()}
    assert got == _union_find_clusters(data_dir(sf)) and got


def _sales_sql(select):
    return sales._SALES.join(["WITH ", " " + select])


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_daily_buyers_within_bounds(spark, sf):
    got = {r.day: (r.sales, r.buyers) for r in sales.daily_buyers_approx(spark, data_dir(sf)).collect()}
    exact = duck(data_dir(sf)).execute(_sales_sql(
        "SELECT CAST(created_at AS DATE), count(*), count(DISTINCT member_id) FROM sale GROUP BY 1")).fetchall()
    assert len(got) == len(exact)
    for day, n, buyers in exact:
        s, b = got[day]
        assert s == n and b <= s
        assert (b == buyers) if buyers < 20 else abs(b - buyers) <= 0.05 * buyers


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_order_value_quantiles_within_rank_error(spark, sf):
    amounts = duck(data_dir(sf)).execute(_sales_sql(
        "SELECT CAST(date_trunc('month', created_at) AS DATE), amount FROM amount")).fetchall()
    by_month = {}
    for m, a in amounts:
        by_month.setdefault(m, []).append(a)
    rows = sales.order_value_quantiles_approx(spark, data_dir(sf)).collect()
    assert len(rows) == len(by_month)
    for r in rows:
        xs = sorted(by_month[r.month])
        n = len(xs)
        assert r.sales == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_frequent_login_emails(spark, sf):
    exact = duck(data_dir(sf)).execute("""
        SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS e, count(*) FROM
        (SELECT DISTINCT * FROM shop_web_form WHERE form IN ('login', 'admin_login')
         AND email IS NOT NULL AND password_ok IS NOT TRUE) GROUP BY 1""").fetchall()
    total = sum(n for _, n in exact)
    got = {r.email: r.failures for r in accounts.frequent_login_emails(spark, data_dir(sf)).collect()}
    for e, n in exact:
        if n > 0.01 * total:
            assert e in got and abs(got[e] - n) <= 0.001 * total
        if n < 0.005 * total:
            assert e not in got


def test_quality_checks_find_exactly_injected_faults(spark):
    # Clean small tables, then one deliberately injected fault of each kind (made up for the test).
    product = spark.read.schema(PRODUCT.schema).parquet(f"{data_dir('sf0.001')}/shop_product.parquet")
    product = product.dropDuplicates(["id"]).limit(20).cache()
    ids = sorted(r.id for r in product.select("id").collect())
    from pyspark.sql import functions as F
    broken = product.withColumn("name", F.when(F.col("id") == ids[0], None).otherwise(F.col("name"))) \
        .withColumn("price", F.when(F.col("id") == ids[1], 2147483648).otherwise(F.col("price"))) \
        .withColumn("category_id", F.when(F.col("id") == ids[2], 99999).otherwise(F.lit(None).cast("long")))
    nulls = {(r.column_name, r.row_key) for r in null_violations_of(broken, SPECS["shop_product"]).collect()}
    assert nulls == {("name", str(ids[0]))}
    sizes = {(r.rule, r.column_name, r.row_key) for r in size_violations_of(broken, SPECS["shop_product"]).collect()
             if r.column_name == "price"}
    assert sizes == {("out_of_range", "price", str(ids[1]))}
    cats = spark.createDataFrame([(1, "x")], "id long, name string")
    fks = {(r.row_key, r.missing_value) for r in
           foreign_key_violations_of({"shop_product": broken}, {"shop_category": cats}).collect()}
    assert fks == {(str(ids[2]), 99999)}
    # made-up member emails, one shared in two spellings
    members = spark.createDataFrame([(1, "A@x"), (2, "a@X"), (3, "b@x"), (3, "b@x")], "id long, email string")
    uniq = [(r.value, list(r.ids)) for r in unique_violations_of(members, MEMBER, "email").collect()]
    assert uniq == [("a@x", [1, 2])]


def test_copurchase_pairs_with_large_sales(spark, monkeypatch):
    import itertools
    import random

    from backroom.plans import sales as S

    rng = random.Random(3)
    # made-up sales: many small ones plus four sales with many products
    orders = {o: rng.sample(range(40), rng.randrange(1, 6)) for o in range(300)}
    for o in range(300, 304):
        orders[o] = rng.sample(range(40), 30)
    lines = spark.createDataFrame([(o, p) for o, ps in orders.items() for p in ps], "order_id long, product_id long")
    monkeypatch.setattr(S, "sale_lines", lambda t, cols: lines)
    monkeypatch.setattr(S, "Tables", lambda spark, root: None)
    want = {}
    for ps in orders.values():
        for a, b in itertools.combinations(sorted(set(ps)), 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    for min_sales in (3, 5):
        exp = {k: v for k, v in want.items() if v >= min_sales}
        got = {(r.product_a, r.product_b): r.sales
               for r in S.copurchase_pairs(spark, "unused", min_sales, block=10).collect()}
        assert got == exp


def test_recommendations_shuffle_no_unpacked_candidates(spark):
    import random

    from backroom.plans.sales import recommended

    rng = random.Random(5)
    # made-up purchases and similarities, with many ties and some purchases without a member
    owned = sorted({(rng.choice([None, *range(30)]), rng.randrange(25)) for _ in range(200)}, key=str)
    related = {(a, b): rng.randrange(1, 6) / 8 for a in range(20) for b in rng.sample(range(25), 8) if a != b}
    got = recommended(spark.createDataFrame(owned, "member_id long, product_id long"), spark.createDataFrame(
        [(a, b, s) for (a, b), s in related.items()], "bought_id long, product_id long, similarity double"), 4)
    want = set()
    for member in {m for m, _ in owned}:
        has = {p for m, p in owned if m == member}
        best = {}
        for (a, b), s in related.items():
            if a in has and (member is None or b not in has):
                best[b] = min(best.get(b, (0, 0)), (-s, a))
        for rank, (s, b, a) in enumerate(sorted((s, b, a) for b, (s, a) in best.items())[:4], 1):
            want.add((member, rank, b, -s, a))
    assert {tuple(r) for r in got.collect()} == want
    # Candidates are unpacked after the last shuffle.
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString().split("Generate")[0]
