"""Sales reports over the order and order-line exports.

Sales, amounts and lines are defined in `backroom.plans.common`. Every report
aggregates lines per order (or per product) before joining, so the largest
table is reduced by a partial aggregation ahead of each shuffle, and a product
that appears in a large share of all lines never becomes one oversized join
key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backroom.functions.text import norm
from backroom.operators.sequence import number_within
from backroom.plans.common import (
    current_orders, current_products, line_totals, lines, sale_amounts, sale_lines, sale_products, sales,
)
from backroom.schemas import ORDER
from backroom.session import materialize, scratch_path
from backroom.sources.sinks import read_snapshot, write_snapshot
from backroom.sources.tables import Tables, table_path


def refresh_order_snapshot(spark: SparkSession, root: str, out_root: str) -> str:
    """Write the current row of every order as a new committed snapshot version."""
    return write_snapshot(current_orders(Tables(spark, root)), out_root, "order_current_state")


def order_current_state(spark: SparkSession, root: str) -> DataFrame:
    """One current row per order id (latest `updated_at`), from a snapshot in a fresh scratch folder."""
    out_root = scratch_path(spark, "order_current_state")
    refresh_order_snapshot(spark, root, out_root)
    return read_snapshot(spark, out_root, "order_current_state", ORDER.schema)


def revenue_stats(spark: SparkSession, root: str) -> DataFrame:
    """Sales count and revenue by year and month, with yearly subtotals and a grand total."""
    s = sale_amounts(Tables(spark, root), ["id", "created_at"])
    return (
        s.select(F.year("created_at").alias("year"), F.month("created_at").alias("month"), "amount")
        .rollup("year", "month")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").cast("long").alias("revenue"))
    )


def order_history(spark: SparkSession, root: str) -> DataFrame:
    """Every live order with its line count, line total and gap to the stored total."""
    t = Tables(spark, root)
    o = current_orders(t, ["member_id", "created_at", "pay_status", "ship_status", "total", "is_deleted"])
    totals = line_totals(t).withColumnRenamed("order_id", "id")
    return (
        o.where(~F.col("is_deleted")).join(totals, "id", "left")
        .select(F.col("id").alias("order_id"), "member_id", "created_at",
                norm("pay_status").alias("pay_status"), norm("ship_status").alias("ship_status"),
                "total", F.coalesce("lines", F.lit(0)).alias("lines"),
                F.coalesce("line_total", F.lit(0)).cast("long").alias("line_total"))
        .withColumn("gap", F.col("total") - F.col("line_total"))
    )


def _per_member_sales(t: Tables) -> DataFrame:
    return (
        sale_amounts(t, ["id", "member_id", "created_at"])
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").cast("long").alias("spend"),
             F.min("created_at").alias("first_sale_at"), F.max("created_at").alias("last_sale_at"))
    )


def member_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Per member: sales, spend, first and last sale time; members without sales included."""
    t = Tables(spark, root)
    members = t.shop_member.select(F.col("id").alias("member_id")).distinct()
    return members.join(_per_member_sales(t), "member_id", "left").select(
        "member_id", F.coalesce("sales", F.lit(0)).alias("sales"),
        F.coalesce("spend", F.lit(0)).cast("long").alias("spend"), "first_sale_at", "last_sale_at")


def top_spenders(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k members with the highest spend (ties by member id).

    `orderBy(...).limit(k)` runs as a per-partition top-k followed by a merge of
    k rows per partition, so no partition ever holds all members.
    """
    mp = member_purchases(spark, root).where(F.col("spend") > 0)
    top = mp.orderBy(F.col("spend").desc(), F.col("member_id")).limit(k)
    w = Window.orderBy(F.col("spend").desc(), F.col("member_id"))
    return top.select(F.row_number().over(w).alias("rank"), "member_id", "spend", "sales")


def shipping_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Paid orders not yet shipped, by normalized recipient region and locality."""
    t = Tables(spark, root)
    s = sales(t, ["id", "rcpt_region", "rcpt_locality", "ship_status", "created_at"])
    s = s.where(norm("ship_status") == "pending")
    units = line_totals(t).select(F.col("order_id").alias("id"), "units")
    return (
        s.join(units, "id", "left")
        .groupBy(norm("rcpt_region").alias("region"), norm("rcpt_locality").alias("locality"))
        .agg(F.count(F.lit(1)).alias("orders"),
             F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
             F.min("created_at").alias("oldest_created_at"))
    )


def member_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Members by sign-up month: how many, how many bought, how many bought twice or more."""
    t = Tables(spark, root)
    members = t.shop_member.select("id", "created_at").distinct()
    per_member = sales(t, ["id", "member_id"]).groupBy("member_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        members.join(per_member.withColumnRenamed("member_id", "id"), "id", "left")
        .groupBy(F.trunc("created_at", "month").alias("cohort_month"))
        .agg(F.count(F.lit(1)).alias("members"),
             F.count(F.when(F.col("n") >= 1, 1)).alias("buyers"),
             F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_buyers"))
    )


def daily_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per product and calendar day of the sale: lines, units and revenue."""
    sl = sale_lines(Tables(spark, root), ["created_at"])
    return sl.groupBy("product_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").cast("long").alias("units"),
        F.sum(F.col("qty") * F.col("price")).cast("long").alias("revenue"))


def category_revenue_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly units and revenue per category of each product's current row."""
    t = Tables(spark, root)
    per_product = (
        sale_lines(t, ["created_at"])
        .groupBy("product_id", F.trunc("created_at", "month").alias("month"))
        .agg(F.sum("qty").alias("units"), F.sum(F.col("qty") * F.col("price")).alias("revenue"))
    )
    cat = current_products(t, ["category_id"]).select(F.col("id").alias("product_id"), "category_id")
    return (
        per_product.join(cat, "product_id", "left")
        .groupBy("category_id", "month")
        .agg(F.sum("units").cast("long").alias("units"), F.sum("revenue").cast("long").alias("revenue"))
    )


def best_sellers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top k products of each category by units sold, with revenue.

    Lines are summed per product first; the rank filter lets Spark insert a
    per-partition group limit before the window's shuffle.
    """
    t = Tables(spark, root)
    per_product = (
        sale_lines(t, []).groupBy("product_id")
        .agg(F.sum("qty").alias("units"), F.sum(F.col("qty") * F.col("price")).alias("revenue"))
        .where(F.col("units") > 0)
    )
    cat = (current_products(t, ["category_id"]).where(F.col("category_id").isNotNull())
           .select(F.col("id").alias("product_id"), "category_id"))
    w = Window.partitionBy("category_id").orderBy(F.col("units").desc(), F.col("product_id"))
    return (
        per_product.join(cat, "product_id")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category_id", "rank", "product_id", F.col("units").cast("long").alias("units"),
                F.col("revenue").cast("long").alias("revenue"))
    )


def unsold_products(spark: SparkSession, root: str) -> DataFrame:
    """Enabled, undeleted products with no units in any sale."""
    t = Tables(spark, root)
    sold = sale_lines(t, []).where(F.col("qty") > 0).select("product_id").distinct()
    p = current_products(t, ["name", "stock", "created_at", "status", "is_deleted"])
    return (
        p.where(~F.col("is_deleted") & (norm("status") == "enabled"))
        .select(F.col("id").alias("product_id"), "name", "stock", "created_at")
        .join(sold, "product_id", "left_anti")
    )


def shared_sales(items: DataFrame, min_sales: int = 3, block: int = 1000) -> DataFrame:
    """Product pairs (product_a < product_b) found together in at least `min_sales` sales.

    `items` is a stored table of distinct (order_id, product_id).
    A pair cannot be in more sales than either product, so products sold in
    fewer than `min_sales` sales are dropped first (the a-priori rule). The
    products of a sale meet in a self-join. A sale of more than `block` products
    is cut into blocks, each of which meets the whole sale in a task of its own.
    Pair counts are combined map-side before their shuffle.
    """
    frequent = (items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= min_sales).select("product_id"))
    kept = items.join(frequent, "product_id", "left_semi")
    sizes = kept.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_blocks"))
    sized = kept.join(sizes, "order_id")
    a = sized.select("order_id", F.col("product_id").alias("product_a"),
                     F.pmod(F.hash("product_id"), F.col("_blocks")).alias("_block"))
    b = sized.select("order_id", F.col("product_id").alias("product_b"),
                     F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block"))
    return (a.join(b, ["order_id", "_block"]).where(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("sales"))
            .where(F.col("sales") >= min_sales))


def copurchase_pairs(spark: SparkSession, root: str, min_sales: int = 3, block: int = 1000) -> DataFrame:
    """Pairs of products found together in at least `min_sales` sales."""
    t = Tables(spark, root)
    return shared_sales(materialize(sale_lines(t, []).select("order_id", "product_id").distinct(),
                                    "copurchase_items"), min_sales, block)


def related_products(items: DataFrame, offered: DataFrame, k: int = 20, min_sales: int = 3) -> DataFrame:
    """For each sold product, the `k` products of `offered` most similar to it.

    Similarity is the share of the sales holding either product that hold both.
    Returns bought_id, product_id and similarity.
    """
    pairs = materialize(shared_sales(items, min_sales), "shared-sales")
    both = pairs.select(F.col("product_a").alias("bought_id"), F.col("product_b").alias("product_id"), "sales").unionByName(
        pairs.select(F.col("product_b").alias("bought_id"), F.col("product_a").alias("product_id"), "sales"))
    sold = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("bought_id").orderBy(F.desc("similarity"), "product_id")
    return (
        both.join(offered.select("product_id"), "product_id", "left_semi")
        .join(sold, "product_id")
        .join(sold.select(F.col("product_id").alias("bought_id"), F.col("n").alias("n_bought")), "bought_id")
        .select("bought_id", "product_id",
                (F.col("sales") / (F.col("n") + F.col("n_bought") - F.col("sales"))).alias("similarity"))
        .withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k).drop("_rank")
    )


def member_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Up to `k` products for each buying member that sell together with what it bought.

    Only listed products the member has not bought are recommended. A product's
    score is its greatest similarity to one of the member's products, which
    because_product_id names.
    """
    t = Tables(spark, root)
    bought = materialize(sale_products(t, ["member_id"]), "bought-products")
    listed = current_products(t, ["status", "is_deleted"]).where(
        ~F.col("is_deleted") & (norm("status") == "enabled")).select(F.col("id").alias("product_id"))
    related = related_products(bought.select("order_id", "product_id"), listed)
    return recommended(bought.select("member_id", "product_id").distinct(), related, k)


def recommended(owned: DataFrame, related: DataFrame, k: int) -> DataFrame:
    """The `k` products most similar to what each member owns, without those it owns.

    `owned` has distinct member_id and product_id, `related` is as returned by
    `related_products`. Each owned product travels to its member once, with all
    its related products in two arrays. They are unpacked, compared with what
    the member owns and ranked there, without another shuffle.
    """
    lists = (related.groupBy("bought_id").agg(F.collect_list(F.struct("product_id", "similarity")).alias("_near"))
             .select("bought_id", F.col("_near.product_id").alias("_products"), F.col("_near.similarity").alias("_similar")))
    sent = owned.withColumnRenamed("product_id", "bought_id").join(lists, "bought_id", "left").repartition("member_id")
    # The owned product itself comes first and has no similarity.
    near = sent.select("member_id", "bought_id", F.posexplode(F.concat(F.array("bought_id"), F.coalesce(
        "_products", F.array().cast("array<bigint>")))).alias("_at", "product_id"), "_similar").withColumn(
        "_similarity", F.when(F.col("_at") > 0, F.get("_similar", F.col("_at") - 1)))
    best = F.min(F.when(F.col("_at") > 0, F.struct((-F.col("_similarity")).alias("s"), F.col("bought_id").alias("because"))))
    # Purchases without a member have no owner whose products could be left out.
    is_owned = F.max((F.col("_at") == 0) & F.col("member_id").isNotNull())
    order = Window.partitionBy("member_id").orderBy(F.desc("score"), "product_id")
    return (
        near.groupBy("member_id", "product_id").agg(best.alias("_best"), is_owned.alias("_owned"))
        .where(F.col("_best").isNotNull() & ~F.col("_owned"))
        .select("member_id", "product_id", (-F.col("_best.s")).alias("score"),
                F.col("_best.because").alias("because_product_id"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("member_id", "rank", "product_id", "score", "because_product_id")
    )


def member_order_history(spark: SparkSession, root: str, member_id: int | None = None) -> DataFrame:
    """A member's live orders, newest first, each with its distinct lines; all members by default.

    Orders are numbered by month of each member, so a member with very many
    orders is spread over tasks; the lines join after the numbering.
    """
    t = Tables(spark, root)
    o = current_orders(t, ["member_id", "created_at", "total", "pay_status", "ship_status", "is_deleted"]).where(
        ~F.col("is_deleted"))
    if member_id is not None:
        o = o.where(F.col("member_id") == member_id)
    o = o.withColumnRenamed("id", "order_id")
    numbered = number_within(o, "member_id", ["created_at", "order_id"], [], chunk_seconds=30 * 86400)
    totals = o.groupBy("member_id").agg(F.count(F.lit(1)).cast("int").alias("_orders"))
    line = F.struct("product_id", "name", "qty", "price")
    items = lines(t).groupBy("order_id").agg(F.sort_array(F.collect_list(line)).alias("items"))
    return (
        numbered.join(totals, "member_id").join(items, "order_id", "left")
        .select("member_id", (F.col("_orders") - F.col("n") + 1).alias("n"), "order_id", "created_at", "total",
                norm("pay_status").alias("pay_status"), norm("ship_status").alias("ship_status"),
                F.coalesce("items", F.array().cast(items.schema["items"].dataType)).alias("items"))
    )


def repeat_purchase_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Days between consecutive sales of each member with two sales or more, and their median.

    An interval counts the midnights between two sales. Only each member's sale
    dates are gathered, as the report lists them all.
    """
    s = sales(Tables(spark, root), ["id", "member_id", "created_at"]).where(F.col("member_id").isNotNull())
    days = F.sort_array(F.collect_list(F.to_date("created_at")))
    per_member = s.groupBy("member_id").agg(days.alias("_days")).where(F.size("_days") > 1)
    gaps = F.zip_with(F.slice("_days", F.lit(2), F.size("_days") - 1), F.slice("_days", F.lit(1), F.size("_days") - 1),
                      lambda later, earlier: F.datediff(later, earlier).cast("long"))
    middle = F.sort_array("intervals")
    n = F.size("intervals")
    return (
        per_member.select("member_id", F.size("_days").cast("long").alias("sales"), gaps.alias("intervals"))
        .withColumn("median_days", (F.get(middle, F.floor((n - 1) / 2).cast("int"))
                                    + F.get(middle, F.floor(n / 2).cast("int"))) / F.lit(2.0))
    )


def daily_buyers_approx(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Sales per day with an estimate of distinct buyers from mergeable HLL sketches.

    Sketches are built per partition and merged, so memory per day is fixed
    (2^lg_k registers) no matter how many buyers a day has. Small days stay in
    the sketch's exact coupon mode; larger ones carry about 0.8% error at
    lg_k = 14. The estimate is capped by the exact sales count.
    """
    s = sales(Tables(spark, root), ["id", "member_id", "created_at"])
    return (
        s.groupBy(F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("sales"),
             F.hll_sketch_estimate(F.hll_sketch_agg("member_id", lg_k)).alias("est"))
        .select("day", "sales", F.least("est", "sales").cast("long").alias("buyers"))
    )


def order_value_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of sale amounts per month.

    `percentile_approx` keeps a bounded quantile summary per group (rank error
    at most n / accuracy) and always returns an amount that occurs in the data.
    """
    s = sale_amounts(Tables(spark, root), ["id", "created_at"])
    return (
        s.groupBy(F.trunc("created_at", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("sales"),
             F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("q"))
        .select("month", "sales", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def order_total_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Live orders whose stored total disagrees with the sum of their lines.

    For the order-edit page: order_id, member_id, created_at, total, lines,
    line_total and gap (total minus line_total), only where gap is not 0.
    """
    return order_history(spark, root).where(F.col("gap") != 0).select(
        "order_id", "member_id", "created_at", "total", "lines", "line_total", "gap")


def member_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Per buying member: first sale, its amount, spend on repeat sales, active months.

    The first sale is the earliest by created_at (ties by order id); repeat
    spend is the spend of every later sale; active_months counts calendar
    months with at least one sale. Amounts are grouped per member with
    map-side combining; the first sale comes from `min_by`, not a window.
    """
    s = sale_amounts(Tables(spark, root), ["id", "member_id", "created_at"])
    first = F.struct("created_at", "id")
    return (
        s.groupBy("member_id").agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("amount").cast("long").alias("spend"),
            F.min_by(F.struct("created_at", "amount"), first).alias("_first"),
            F.countDistinct(F.trunc("created_at", "month")).alias("active_months"))
        .select("member_id", "sales", F.col("_first.created_at").alias("first_sale_at"),
                F.col("_first.amount").alias("first_amount"),
                (F.col("spend") - F.col("_first.amount")).alias("repeat_spend"), "active_months")
    )


_CART = "member_id long, product_id long, qty long"


def cart_summary(spark: SparkSession, root: str) -> DataFrame:
    """What each member holds in the cart now; see `carts_at_prices`."""
    return carts_at_prices(spark.read.schema(_CART).parquet(table_path(root, "shop_cart")),
                           current_products(Tables(spark, root), ["price", "is_deleted"]))


def carts_at_prices(cart: DataFrame, products_current: DataFrame) -> DataFrame:
    """Per member: cart lines, units, and their value at current prices.

    `cart` has member_id, product_id and qty (the cart table's current state);
    prices come from each product's current row. Lines of products that are
    deleted or unknown stay in lines and units but carry no price; they are
    counted in unpriced_lines so the value is never silently short.
    """
    price = products_current.where(~F.col("is_deleted")).select(F.col("id").alias("product_id"), "price")
    lines_ = cart.select("member_id", "product_id", "qty").join(price, "product_id", "left")
    return lines_.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty").cast("long").alias("units"),
        F.coalesce(F.sum(F.col("qty") * F.col("price")), F.lit(0)).cast("long").alias("value"),
        F.count(F.when(F.col("price").isNull(), 1)).alias("unpriced_lines"),
    )


_CURRENT_ORDER = """
current_order AS (
    SELECT * FROM shop_order
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
)"""

_SALES = _CURRENT_ORDER + """,
sale AS (
    SELECT * FROM current_order
    WHERE NOT is_deleted AND lower(regexp_replace(pay_status, '^\\s+|\\s+$', '', 'g')) = 'paid'
),
line AS (SELECT DISTINCT * FROM shop_order_item),
amount AS (
    SELECT s.id, s.member_id, s.created_at, CAST(coalesce(sum(l.qty * l.price), 0) AS BIGINT) AS amount
    FROM sale s LEFT JOIN line l ON l.order_id = s.id
    GROUP BY s.id, s.member_id, s.created_at
)"""

_NORM = "lower(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'))"

ORDER_CURRENT_STATE_SQL = f"WITH {_CURRENT_ORDER} SELECT * FROM current_order"

REVENUE_STATS_SQL = f"""
WITH {_SALES}
SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
       count(*) AS sales, CAST(sum(amount) AS BIGINT) AS revenue
FROM amount
GROUP BY ROLLUP (year(created_at), month(created_at))
"""

ORDER_HISTORY_SQL = f"""
WITH {_CURRENT_ORDER},
line AS (SELECT DISTINCT * FROM shop_order_item),
per AS (SELECT order_id, count(*) AS lines, sum(qty * price) AS line_total FROM line GROUP BY order_id)
SELECT o.id AS order_id, o.member_id, o.created_at, {_NORM.format('o.pay_status')} AS pay_status,
       {_NORM.format('o.ship_status')} AS ship_status, o.total,
       coalesce(per.lines, 0) AS lines, CAST(coalesce(per.line_total, 0) AS BIGINT) AS line_total,
       CAST(o.total - coalesce(per.line_total, 0) AS BIGINT) AS gap
FROM current_order o LEFT JOIN per ON per.order_id = o.id
WHERE NOT o.is_deleted
"""

MEMBER_PURCHASES_SQL = f"""
WITH {_SALES}
SELECT m.id AS member_id, count(a.id) AS sales, CAST(coalesce(sum(a.amount), 0) AS BIGINT) AS spend,
       min(a.created_at) AS first_sale_at, max(a.created_at) AS last_sale_at
FROM (SELECT DISTINCT id FROM shop_member) m LEFT JOIN amount a ON a.member_id = m.id
GROUP BY m.id
"""

TOP_SPENDERS_SQL = f"""
WITH {_SALES},
per AS (
    SELECT m.id AS member_id, CAST(sum(a.amount) AS BIGINT) AS spend, count(*) AS sales
    FROM (SELECT DISTINCT id FROM shop_member) m JOIN amount a ON a.member_id = m.id
    GROUP BY m.id
)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, member_id) AS INTEGER) AS rank, member_id, spend, sales
FROM per WHERE spend > 0
QUALIFY rank <= 100
"""

SHIPPING_BACKLOG_SQL = f"""
WITH {_SALES}
SELECT {_NORM.format('s.rcpt_region')} AS region, {_NORM.format('s.rcpt_locality')} AS locality,
       count(DISTINCT s.id) AS orders, CAST(coalesce(sum(l.qty), 0) AS BIGINT) AS units,
       min(s.created_at) AS oldest_created_at
FROM sale s LEFT JOIN line l ON l.order_id = s.id
WHERE {_NORM.format('s.ship_status')} = 'pending'
GROUP BY 1, 2
"""

MEMBER_COHORTS_SQL = f"""
WITH {_SALES},
per AS (SELECT member_id, count(*) AS n FROM sale GROUP BY member_id),
m AS (SELECT DISTINCT id, created_at FROM shop_member)
SELECT CAST(date_trunc('month', m.created_at) AS DATE) AS cohort_month, count(*) AS members,
       count(*) FILTER (WHERE per.n >= 1) AS buyers, count(*) FILTER (WHERE per.n >= 2) AS repeat_buyers
FROM m LEFT JOIN per ON per.member_id = m.id
GROUP BY 1
"""

DAILY_PRODUCT_SALES_SQL = f"""
WITH {_SALES}
SELECT l.product_id, CAST(s.created_at AS DATE) AS day, count(*) AS lines,
       CAST(sum(l.qty) AS BIGINT) AS units, CAST(sum(l.qty * l.price) AS BIGINT) AS revenue
FROM line l JOIN sale s ON s.id = l.order_id
GROUP BY 1, 2
"""

CATEGORY_REVENUE_MONTHLY_SQL = f"""
WITH {_SALES},
cp AS (
    SELECT * FROM shop_product
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
)
SELECT cp.category_id, CAST(date_trunc('month', s.created_at) AS DATE) AS month,
       CAST(sum(l.qty) AS BIGINT) AS units, CAST(sum(l.qty * l.price) AS BIGINT) AS revenue
FROM line l JOIN sale s ON s.id = l.order_id LEFT JOIN cp ON cp.id = l.product_id
GROUP BY 1, 2
"""

BEST_SELLERS_SQL = f"""
WITH {_SALES},
cp AS (
    SELECT * FROM shop_product
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
),
per AS (
    SELECT l.product_id, sum(l.qty) AS units, sum(l.qty * l.price) AS revenue
    FROM line l JOIN sale s ON s.id = l.order_id GROUP BY l.product_id
)
SELECT cp.category_id,
       CAST(row_number() OVER (PARTITION BY cp.category_id ORDER BY per.units DESC, per.product_id) AS INTEGER) AS rank,
       per.product_id, CAST(per.units AS BIGINT) AS units, CAST(per.revenue AS BIGINT) AS revenue
FROM per JOIN cp ON cp.id = per.product_id
WHERE cp.category_id IS NOT NULL AND per.units > 0
QUALIFY rank <= 10
"""

UNSOLD_PRODUCTS_SQL = f"""
WITH {_SALES},
cp AS (
    SELECT * FROM shop_product
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
)
SELECT cp.id AS product_id, cp.name, cp.stock, cp.created_at
FROM cp
WHERE NOT cp.is_deleted AND {_NORM.format('cp.status')} = 'enabled'
  AND cp.id NOT IN (SELECT l.product_id FROM line l JOIN sale s ON s.id = l.order_id WHERE l.qty > 0)
"""

COPURCHASE_PAIRS_SQL = f"""
WITH {_SALES},
items AS (SELECT DISTINCT l.order_id, l.product_id FROM line l JOIN sale s ON s.id = l.order_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS sales
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2
HAVING count(*) >= 3
"""

ORDER_TOTAL_MISMATCHES_SQL = f"""
SELECT order_id, member_id, created_at, total, lines, line_total, gap
FROM ({ORDER_HISTORY_SQL}) WHERE gap <> 0
"""

MEMBER_LIFETIME_VALUE_SQL = f"""
WITH {_SALES},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY created_at, id) AS k FROM amount
)
SELECT member_id, count(*) AS sales, any_value(created_at) FILTER (WHERE k = 1) AS first_sale_at,
       any_value(amount) FILTER (WHERE k = 1) AS first_amount,
       CAST(sum(amount) - any_value(amount) FILTER (WHERE k = 1) AS BIGINT) AS repeat_spend,
       count(DISTINCT date_trunc('month', created_at)) AS active_months
FROM ranked GROUP BY member_id
"""

REPEAT_PURCHASE_INTERVALS_SQL = f"""
WITH {_SALES},
placed AS (
    SELECT member_id, CAST(created_at AS DATE) AS day,
           row_number() OVER (PARTITION BY member_id ORDER BY created_at, id) AS n
    FROM sale WHERE member_id IS NOT NULL
),
gap AS (
    SELECT a.member_id, a.n, date_diff('day', b.day, a.day) AS days
    FROM placed a LEFT JOIN placed b ON b.member_id = a.member_id AND b.n = a.n - 1
)
SELECT member_id, count(*) AS sales, list(days ORDER BY n) FILTER (WHERE days IS NOT NULL) AS intervals,
       median(days) AS median_days
FROM gap GROUP BY member_id HAVING count(*) > 1"""

MEMBER_ORDER_HISTORY_SQL = f"""
WITH {_CURRENT_ORDER},
items AS (
    SELECT order_id, list({{'product_id': product_id, 'name': name, 'qty': qty, 'price': price}}
                          ORDER BY product_id NULLS FIRST, name NULLS FIRST, qty NULLS FIRST, price NULLS FIRST) AS items
    FROM (SELECT DISTINCT * FROM shop_order_item) GROUP BY order_id
)
SELECT member_id, CAST(row_number() OVER (PARTITION BY member_id ORDER BY created_at DESC, o.id DESC) AS INTEGER) AS n,
       o.id AS order_id, created_at, total, {_NORM.format("pay_status")} AS pay_status,
       {_NORM.format("ship_status")} AS ship_status, coalesce(items, []) AS items
FROM current_order o LEFT JOIN items ON items.order_id = o.id
WHERE NOT is_deleted
"""

MEMBER_RECOMMENDATIONS_SQL = f"""
WITH {_SALES},
bought AS (
    SELECT DISTINCT i.order_id, s.member_id, i.product_id FROM shop_order_item i JOIN sale s ON s.id = i.order_id
),
sold AS (SELECT product_id, count(DISTINCT order_id) AS n FROM bought GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS bought_id, b.product_id, count(*) AS sales
    FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY 1, 2 HAVING count(*) >= 3
),
listed AS (
    SELECT id FROM (SELECT * FROM shop_product QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
    WHERE NOT is_deleted AND {_NORM.format("status")} = 'enabled'
),
related AS (
    SELECT bought_id, p.product_id, sales / (a.n + b.n - sales) AS similarity
    FROM pairs p JOIN sold a ON a.product_id = bought_id JOIN sold b ON b.product_id = p.product_id
    WHERE p.product_id IN (SELECT id FROM listed)
    QUALIFY row_number() OVER (PARTITION BY bought_id ORDER BY similarity DESC, p.product_id) <= 20
),
owned AS (SELECT DISTINCT member_id, product_id FROM bought),
best AS (
    SELECT o.member_id, r.product_id, r.similarity AS score, r.bought_id AS because_product_id
    FROM owned o JOIN related r ON r.bought_id = o.product_id
    WHERE NOT EXISTS (SELECT 1 FROM owned x WHERE x.member_id = o.member_id AND x.product_id = r.product_id)
    QUALIFY row_number() OVER (PARTITION BY o.member_id, r.product_id ORDER BY similarity DESC, bought_id) = 1
)
SELECT member_id, CAST(row_number() OVER (PARTITION BY member_id ORDER BY score DESC, product_id) AS INTEGER) AS rank,
       product_id, score, because_product_id
FROM best QUALIFY rank <= 10
"""
