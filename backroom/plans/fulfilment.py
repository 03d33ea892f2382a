"""From carts to orders, and from orders to parcels.

`cart_checkout` turns every cart into an order; carts do not affect each other,
so all are decided as a set. `ship_orders` sends the waiting paid orders in turn
while stock lasts. There each decision depends on earlier ones, so it is reached
in rounds that narrow down what each order will find in stock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backroom.functions.coerce import audit_timestamp
from backroom.functions.text import is_blank, norm
from backroom.functions.times import epoch_micros
from backroom.operators.conform import conform
from backroom.operators.ids import assign_ids, max_id, rank_in_order
from backroom.plans.common import current_orders, current_products, lines
from backroom.schemas import CART, MEMBER, ORDER, ORDER_ITEM, PRODUCT
from backroom.session import materialize, scratch_path
from backroom.sources.batches import BatchStore
from backroom.sources.sinks import commit_version, new_version, version_path
from backroom.sources.tables import Tables

RECIPIENT = ("name", "phone", "region", "locality", "address")
ITEMS = "array<struct<product_id:bigint,name:string,qty:bigint,price:bigint>>"


def sellable_lines(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Cart lines with the product's current name and price, and whether it can be sold in that quantity now."""
    p = products.select(F.col("id").alias("product_id"), F.struct("name", "price", "stock", "status", "is_deleted").alias("_p"))
    fit = (~F.col("_p.is_deleted") & (norm("_p.status") == "enabled") & (F.length("_p.name") <= ORDER_ITEM.lengths["name"])
           & (F.col("qty") >= 1) & (F.col("_p.stock") >= F.col("qty")))
    return carts.join(p, "product_id", "left").withColumns(
        {"name": F.col("_p.name"), "price": F.col("_p.price"), "sellable": F.coalesce(fit, F.lit(False))}).drop("_p")


def checked_out(cart_lines: DataFrame, members: DataFrame, last_order: int) -> DataFrame:
    """What becomes of each cart: outcome, new order and what stays.

    unknown_member: no such account; no_recipient: a part of the address is
    missing or too long for it; nothing_sellable: no line can be sold; else
    ordered. Order ids continue after `last_order` in member order.
    """
    item = F.struct("product_id", "name", "qty", "price")
    carts = cart_lines.groupBy("member_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("sellable"), item))).alias("_items"),
        F.sum(F.when(F.col("sellable"), F.col("qty") * F.col("price"))).alias("_total"),
        F.sort_array(F.collect_list(F.when(~F.col("sellable"), F.col("product_id")))).alias("_unsold"),
        F.sort_array(F.collect_list("product_id")).alias("_all"))
    reachable = F.lit(True)
    for c in RECIPIENT:
        reachable &= ~is_blank(c) & (F.length(c) <= MEMBER.lengths[c])
    known = members.select(F.col("id").alias("member_id"), F.coalesce(reachable, F.lit(False)).alias("_reachable")).groupBy(
        "member_id").agg(F.min("_reachable").alias("_reachable"))
    outcome = (F.when(F.col("_reachable").isNull(), "unknown_member").when(~F.col("_reachable"), "no_recipient")
               .when(F.size("_items") == 0, "nothing_sellable").otherwise("ordered"))
    decided = materialize(carts.join(known, "member_id", "left").withColumn("outcome", outcome), "decided-carts")
    ordered = F.col("outcome") == "ordered"
    ids = assign_ids(decided.where(ordered).select("member_id"), ["member_id"], last_order, "order_id")
    return decided.join(ids, "member_id", "left").select(
        "member_id", "outcome", "order_id", F.when(ordered, F.col("_total")).alias("total"),
        F.when(ordered, F.col("_items")).cast(ITEMS).alias("items"),
        F.when(ordered, F.col("_unsold")).otherwise(F.col("_all")).alias("left_in_cart"))


def run_cart_checkout(spark: SparkSession, root: str, out_root: str, now: dt.datetime | str | None = None) -> DataFrame:
    """Check out all carts under `root`, or what an earlier run into `out_root` left in them.

    One batch holds the decisions, the new rows of `shop_order` and
    `shop_order_item`, and `shop_cart` without the ordered lines. They count
    together, so an order is never stored without its lines and no cart line is
    ordered twice. New orders are stamped `now`, by default the time of the latest
    change of a cart. Returns the decisions.
    """
    t, store = Tables(spark, root), BatchStore(spark, out_root)
    carts = store.read("shop_cart", CART.schema, last_only=True) if store.last() >= 0 else t.shop_cart
    stamp = audit_timestamp(now or carts.agg(F.max("updated_at")).first()[0] or dt.datetime(1970, 1, 1))
    orders = t.shop_order.select("id").unionByName(store.read("shop_order", ORDER.schema).select("id"))
    cart_lines = sellable_lines(carts, current_products(t))
    with store.batch() as out:
        decided = out.write("decisions", checked_out(cart_lines, t.shop_member, max_id(orders)))
        ordered = decided.where(F.col("outcome") == "ordered")
        recipient = t.shop_member.dropDuplicates(["id"]).select(
            F.col("id").alias("member_id"), *[F.col(c).alias(f"rcpt_{c}") for c in RECIPIENT])
        out.write("shop_order", conform(
            ordered.select(F.col("order_id").alias("id"), "member_id", "total").join(recipient, "member_id")
            .withColumns({"created_at": stamp, "updated_at": stamp}), ORDER))
        out.write("shop_order_item", conform(ordered.select("order_id", F.inline("items")), ORDER_ITEM))
        done = ordered.select("member_id", F.lit(True).alias("_ordered"))
        out.write("shop_cart", cart_lines.join(done, "member_id", "left")
                  .where(F.col("_ordered").isNull() | ~F.col("sellable")).select(*CART.column_names))
    return decided


def cart_checkout(spark: SparkSession, root: str, now: dt.datetime | str | None = None) -> DataFrame:
    """Check out all carts into a fresh scratch folder; returns what became of each."""
    return run_cart_checkout(spark, root, scratch_path(spark, "cart_checkout"), now)


# ------------------------------------------------------------------ shipping

# Orders of a product summed by one task: a product in very many orders is
# spread over several.
TURNS_PER_TASK = 1 << 17


def _before(column: str, counted: Column) -> tuple[Column, Column]:
    """The sum of `column` over a product's earlier turns where `counted`: inside the chunk, and of the chunk."""
    weight = F.when(counted, F.col(column)).otherwise(0)
    inside = Window.partitionBy("product_id", "_chunk").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(weight).over(inside), F.lit(0)), F.sum(weight)


def with_stock_taken(needs: DataFrame) -> DataFrame:
    """Add what earlier turns take of each product: `surely` by shipped orders, `at_most` by all not held back."""
    chunked = needs.withColumn("_chunk", F.floor(F.col("turn") / TURNS_PER_TASK))
    (sure, sure_sum), (most, most_sum) = (_before("need", F.col("shipped")), _before("need", F.coalesce("shipped", F.lit(True))))
    across = Window.partitionBy("product_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunked.groupBy("product_id", "_chunk").agg(sure_sum.alias("_s"), most_sum.alias("_m")).select(
        "product_id", "_chunk", F.coalesce(F.sum("_s").over(across), F.lit(0)).alias("_s"),
        F.coalesce(F.sum("_m").over(across), F.lit(0)).alias("_m"))
    return chunked.withColumns({"surely": sure, "at_most": most}).join(chunks, ["product_id", "_chunk"]).withColumns(
        {"surely": F.col("surely") + F.col("_s"), "at_most": F.col("at_most") + F.col("_m")}).drop("_chunk", "_s", "_m")


def shipping_decisions(needs: DataFrame) -> DataFrame:
    """Which orders ship when stock is handed out in turn: turn, shipped, lacking.

    `needs` has one row per order and product: turn (unique per order), product_id,
    need (above 0) and stock. An order surely ships if stock lasts even when every
    undecided order before it ships, and is surely held back if it does not last
    when none of them does. Each round decides the first open order at least, and
    mostly all whose products are not contested in between.
    """
    enough = needs.groupBy("product_id").agg((F.sum("need") <= F.max("stock")).alias("_enough"))
    marked = materialize(needs.join(enough, "product_id"), "order-needs")
    contested = marked.where(~F.col("_enough")).drop("_enough").withColumn("shipped", F.lit(None).cast("boolean"))
    while True:
        left = F.col("stock") - F.col("need")
        seen = with_stock_taken(contested).groupBy("turn").agg(
            F.first("shipped").alias("_was"), F.min(left - F.col("at_most") >= 0).alias("_fits"), F.max(left - F.col("surely") < 0).alias("_lacks"))
        decided = seen.select("turn", F.coalesce("_was", F.when(F.col("_fits"), True).when(F.col("_lacks"), False)).alias("shipped"))
        contested = materialize(contested.drop("shipped").join(decided, "turn"), "order-needs")
        if contested.where(F.col("shipped").isNull()).isEmpty():
            break
    short = with_stock_taken(contested).where(~F.col("shipped") & (F.col("stock") - F.col("surely") < F.col("need"))).groupBy("turn").agg(
        F.sort_array(F.collect_list("product_id")).alias("lacking"))
    return marked.select("turn").distinct().join(short, "turn", "left").select(
        "turn", F.col("lacking").isNull().alias("shipped"), F.coalesce("lacking", F.array().cast("array<bigint>")).alias("lacking"))


def run_ship_orders(spark: SparkSession, root: str, out_root: str, now: dt.datetime | str | None = None) -> DataFrame:
    """Ship what stock allows and write the result as a version of snapshot `shipped`.

    The version holds the current orders and products after shipping and the
    decisions. It always starts from the exports under `root` and is committed once
    complete, so a rerun ships no order twice. Shipped orders are stamped `now`, by
    default the latest time in the order export. Returns the decisions.
    """
    t = Tables(spark, root)
    orders, products = current_orders(t), current_products(t)
    stamp = audit_timestamp(now or orders.agg(F.max("updated_at")).first()[0] or dt.datetime(1970, 1, 1))
    waiting = orders.where(~F.col("is_deleted") & (norm("pay_status") == "paid") & (norm("ship_status") == "pending"))
    turns = materialize(rank_in_order(waiting.select(F.col("id").alias("order_id"), epoch_micros("created_at").alias("_placed")),
                                      ["_placed", "order_id"], "turn").drop("_placed"), "shipping-turns")
    needs = (lines(t).groupBy("order_id", "product_id").agg(F.sum("qty").alias("need")).where(F.col("need") > 0)
             .join(turns, "order_id")
             .join(products.select(F.col("id").alias("product_id"), "stock"), "product_id", "left")
             .select("turn", "product_id", "need", F.coalesce("stock", F.lit(0)).alias("stock")))
    needs = materialize(needs, "order-needs")
    outcome = F.when(F.col("shipped").isNull(), "empty").when(F.col("shipped"), "shipped").otherwise("short")
    version = new_version()
    path = version_path(out_root, "shipped", version)
    turns.join(shipping_decisions(needs), "turn", "left").select(
        "order_id", outcome.alias("outcome"), F.coalesce("lacking", F.array().cast("array<bigint>")).alias("lacking"), "turn",
    ).write.parquet(f"{path}/decisions")
    decided = spark.read.parquet(f"{path}/decisions")
    sent = decided.where(F.col("outcome") == "shipped")
    gone = F.col("_sent").isNotNull()
    orders.join(sent.select(F.col("order_id").alias("id"), F.lit(True).alias("_sent")), "id", "left").withColumns({
        "ship_status": F.when(gone, "shipped").otherwise(F.col("ship_status")),
        "updated_at": F.when(gone, stamp).otherwise(F.col("updated_at"))}).select(*ORDER.column_names).write.parquet(f"{path}/shop_order.parquet")
    taken = needs.join(sent.select("turn"), "turn", "left_semi").groupBy(F.col("product_id").alias("id")).agg(F.sum("need").alias("_taken"))
    products.join(taken, "id", "left").withColumn("stock", F.col("stock") - F.coalesce("_taken", F.lit(0))).select(
        *PRODUCT.column_names).write.parquet(f"{path}/shop_product.parquet")
    commit_version(spark, out_root, "shipped", version)
    return decided.drop("turn")


def ship_orders(spark: SparkSession, root: str, now: dt.datetime | str | None = None) -> DataFrame:
    """Ship what stock allows, into a fresh scratch folder; returns what became of each waiting order."""
    return run_ship_orders(spark, root, scratch_path(spark, "ship_orders"), now)
