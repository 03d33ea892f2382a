"""Checkout and shipping against row-by-row models over the same tables."""

import collections
import random

import pyarrow.parquet as pq
import pytest

from backroom.plans import fulfilment
from backroom.schemas import CART, ORDER, ORDER_ITEM, PRODUCT
from backroom.session import scratch_path
from backroom.sources.batches import BatchStore
from backroom.sources.sinks import snapshot_version, version_path
from shop_data import data_dir

WS = " \t\n\r\f\v"


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def current(root, name):
    out = {}
    for r in rows(root, name):
        if r["id"] not in out or r["updated_at"] > out[r["id"]]["updated_at"]:
            out[r["id"]] = r
    return out


def expected_checkout(root):
    products, members = current(root, "shop_product"), {m["id"]: m for m in rows(root, "shop_member")}
    carts = collections.defaultdict(list)
    for c in rows(root, "shop_cart"):
        carts[c["member_id"]].append(c)
    next_id, out = max(o["id"] for o in rows(root, "shop_order")) + 1, {}
    limits = {"name": 30, "phone": 30, "region": 30, "locality": 30, "address": 100}
    for member in sorted(carts):
        sold, kept = [], []
        for c in carts[member]:
            p = products.get(c["product_id"])
            ok = (p and not p["is_deleted"] and p["status"].strip(WS).lower() == "enabled" and p["name"] is not None
                  and len(p["name"]) <= 100 and c["qty"] is not None and 1 <= c["qty"] <= p["stock"])
            sold.append((c["product_id"], p["name"], c["qty"], p["price"])) if ok else kept.append(c["product_id"])
        m = members.get(member)
        outcome = ("unknown_member" if m is None else "no_recipient" if any(not m[c] or len(m[c]) > n for c, n in limits.items())
                   else "ordered" if sold else "nothing_sellable")
        if outcome == "ordered":
            out[member] = (outcome, next_id, sum(q * p for _, _, q, p in sold), sorted(sold), sorted(kept))
            next_id += 1
        else:
            out[member] = (outcome, None, None, None, sorted(c["product_id"] for c in carts[member]))
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_cart_checkout(spark, sf):
    root, out = data_dir(sf), scratch_path(spark, "test-checkout")
    want = expected_checkout(root)
    decided = fulfilment.run_cart_checkout(spark, root, out)
    got = {r.member_id: (r.outcome, r.order_id, r.total, r["items"] and [tuple(i) for i in r["items"]], r.left_in_cart) for r in decided.collect()}
    assert got == want and {w[0] for w in want.values()} >= {"ordered", "no_recipient"}
    again = fulfilment.run_cart_checkout(spark, root, out)       # only what was left is looked at again
    assert again.where("outcome = 'ordered'").count() == 0
    store = BatchStore(spark, out)
    orders = {r.id: r for r in store.read("shop_order", ORDER.schema).collect()}
    assert {i: (o.member_id, o.total, o.pay_status, o.ship_status, o.is_deleted) for i, o in orders.items()} == {
        w[1]: (m, w[2], "unpaid", "pending", False) for m, w in want.items() if w[0] == "ordered"}
    assert store.read("shop_order_item", ORDER_ITEM.schema).count() == sum(len(w[3] or []) for w in want.values())
    left = collections.Counter(r.member_id for r in store.read("shop_cart", CART.schema, last_only=True).collect())
    assert left == {m: len(w[4]) for m, w in want.items() if w[4]}


def hand_out(waiting, stock):
    """Outcome and lacking products of orders taken one after another; `stock` is lowered."""
    out = {}
    for order, needs in waiting:
        lacking = sorted(p for p, n in needs.items() if stock.get(p, 0) < n)
        out[order] = ("empty" if not needs else "short" if lacking else "shipped", lacking)
        if needs and not lacking:
            for p, n in needs.items():
                stock[p] -= n
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_ship_orders(spark, sf):
    root, out = data_dir(sf), scratch_path(spark, "test-shipping")
    needs = collections.defaultdict(collections.Counter)
    for line in {tuple(r.values()): r for r in rows(root, "shop_order_item")}.values():
        needs[line["order_id"]][line["product_id"]] += line["qty"] or 0
    orders, stock = current(root, "shop_order"), {i: p["stock"] for i, p in current(root, "shop_product").items()}
    waiting = sorted((o["created_at"], i) for i, o in orders.items()
                     if not o["is_deleted"] and o["pay_status"].strip(WS).lower() == "paid" and o["ship_status"].strip(WS).lower() == "pending")
    want = hand_out([(i, {p: n for p, n in needs[i].items() if n > 0}) for _, i in waiting], stock)
    got = {r.order_id: (r.outcome, r.lacking) for r in fulfilment.run_ship_orders(spark, root, out).collect()}
    assert got == want and {w[0] for w in want.values()} >= {"shipped", "short"}
    path = version_path(out, "shipped", snapshot_version(spark, out, "shipped"))
    assert {r.id: r.stock for r in spark.read.schema(PRODUCT.schema).parquet(f"{path}/shop_product.parquet").collect()} == stock
    sent = {r.id for r in spark.read.schema(ORDER.schema).parquet(f"{path}/shop_order.parquet").where("ship_status = 'shipped'").collect()}
    assert sent == {i for i, w in want.items() if w[0] == "shipped"} | {i for i, o in orders.items() if o["ship_status"] == "shipped"}


def test_contested_stock_is_handed_out_in_turn(spark, monkeypatch):
    # Few products wanted by all, so that most decisions depend on earlier ones.
    monkeypatch.setattr(fulfilment, "TURNS_PER_TASK", 7)
    rng = random.Random(2)
    stock = {p: rng.randint(0, 25) for p in range(5)}
    waiting = [(turn, {p: rng.randint(1, 6) for p in rng.sample(range(5), rng.randint(1, 3))}) for turn in range(1, 41)]
    needs = [(turn, p, n, stock[p]) for turn, wanted in waiting for p, n in wanted.items()]
    found = fulfilment.shipping_decisions(spark.createDataFrame(needs, "turn long, product_id long, need long, stock long"))
    got = {r.turn: ("shipped" if r.shipped else "short", r.lacking) for r in found.collect()}
    assert got == hand_out(waiting, stock)
