"""Property tests: set-based operators against row-by-row models on generated rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from backroom.operators.first_wins import insert_if_absent
from backroom.operators.ids import assign_ids
from backroom.sources.tables import register_views
from shop_data import data_dir

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

codes = st.sampled_from(["a", "A", "b", "c", "C", "d", None])
names = st.sampled_from(["x", "X", "y", "z", "Z", None])


def _row_by_row(rows, stored_codes, stored_names):
    codes_seen = {c.lower() for c in stored_codes}
    names_seen = {n.lower() for n in stored_names}
    kept = []
    for seq, code, name in sorted(rows):
        ck = code.lower() if code is not None else None
        nk = name.lower() if name is not None else None
        if (ck is not None and ck in codes_seen) or (nk is not None and nk in names_seen):
            continue
        kept.append(seq)
        if ck is not None:
            codes_seen.add(ck)
        if nk is not None:
            names_seen.add(nk)
    return kept


@SETTINGS
@given(st.lists(st.tuples(codes, names), min_size=1, max_size=12),
       st.lists(st.sampled_from(["a", "c"]), max_size=2), st.lists(st.sampled_from(["z"]), max_size=1))
def test_insert_if_absent_equals_row_by_row(spark, rows, stored_codes, stored_names):
    data = [(i * 10, c, n) for i, (c, n) in enumerate(rows)]
    cand = spark.createDataFrame(data, "seq long, code string, name string").repartition(3)
    stored = {"code": spark.createDataFrame([(c,) for c in stored_codes], "k string"),
              "name": spark.createDataFrame([(n,) for n in stored_names], "k string")}
    kept = insert_if_absent(cand, stored, {"code": F.lower("code"), "name": F.lower("name")}, "seq")
    assert sorted(r.seq for r in kept.collect()) == _row_by_row(data, stored_codes, stored_names)
    # inserting the kept rows and repeating keeps nothing more (rows without
    # any key never clash, as NULLs never clash under a unique index)
    keyed = cand.where(F.col("code").isNotNull() | F.col("name").isNotNull())
    again = insert_if_absent(
        keyed, {"code": stored["code"].unionByName(kept.select(F.lower("code").alias("k"))),
               "name": stored["name"].unionByName(kept.select(F.lower("name").alias("k")))},
        {"code": F.lower("code"), "name": F.lower("name")}, "seq")
    assert again.count() == 0


@SETTINGS
@given(st.sets(st.integers(0, 10**12), min_size=1, max_size=60), st.integers(1, 7), st.integers(0, 10**6))
def test_assign_ids_independent_of_partitioning(spark, seqs, parts, base):
    df = spark.createDataFrame([(s,) for s in seqs], "seq long").repartition(parts)
    got = sorted((r.seq, r.id) for r in assign_ids(df, ["seq"], base, "id").collect())
    assert got == [(s, base + i + 1) for i, s in enumerate(sorted(seqs))]


def test_views_answer_sql(spark):
    register_views(spark, data_dir("sf0.001"))
    n = spark.sql("SELECT count(*) FROM shop_order WHERE NOT is_deleted").first()[0]
    assert n == spark.read.parquet(f"{data_dir('sf0.001')}/shop_order.parquet").where("NOT is_deleted").count()
