"""Carts and uploaded files against plain Python over the same tables."""

import collections

import pyarrow.parquet as pq
import pytest

from backroom.plans.sales import cart_summary
from backroom.sources.files import image_file_ingest, read_image_files
from shop_data import data_dir


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_cart_summary(spark, sf):
    root = data_dir(sf)
    current = {}
    for p in rows(root, "shop_product"):
        if p["id"] not in current or p["updated_at"] > current[p["id"]]["updated_at"]:
            current[p["id"]] = p
    want = collections.defaultdict(lambda: [0, 0, 0, 0])
    for c in rows(root, "shop_cart"):
        p = current.get(c["product_id"])
        price = p["price"] if p and p["is_deleted"] is False else None
        w = want[c["member_id"]]
        w[0] += 1
        w[1] += c["qty"] or 0
        w[2] += (c["qty"] or 0) * (price or 0)
        w[3] += price is None
    got = {r.member_id: [r.lines, r.units or 0, r.value, r.unpriced_lines] for r in cart_summary(spark, root).collect()}
    assert got == dict(want)


def test_every_uploaded_name_is_ingested(spark):
    root = data_dir("sf0.01")
    last, named = {}, collections.defaultdict(set)
    for u in rows(root, "shop_upload"):
        if u["name"] not in last or u["saved_at"] > last[u["name"]]["saved_at"]:
            last[u["name"]] = u
    for i in rows(root, "shop_image"):
        named[i["url"]].add(i["id"])
    got = collections.defaultdict(set)
    for r in image_file_ingest(spark, root).collect():
        assert bytes(r.content) == last[r.file_name]["content"] and r.size == len(r.content)
        got[r.file_name].add(r.image_id)
    assert got == {n: named.get(n, {None}) for n in last}


def test_files_of_any_name_are_read(spark, tmp_path):
    for name in ("a.png", "B.PNG", "no_extension", "照片é.webp"):
        (tmp_path / name).write_bytes(name.encode())
    got = {r["name"]: bytes(r.content).decode() for r in read_image_files(spark, str(tmp_path)).collect()}
    assert got == {n: n for n in ("a.png", "B.PNG", "no_extension", "照片é.webp")}
