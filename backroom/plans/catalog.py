"""Catalog jobs: the admin product list, categories, galleries and stock.

Every job reads the raw incremental product export and takes each product's
current row (latest `updated_at`) itself, so the results never depend on a
separately refreshed snapshot. `product_current_state` writes that snapshot for
jobs that prefer to read it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backroom.functions.text import norm, price_label, recommended_mark
from backroom.operators.current import version_changes
from backroom.plans.common import current_orders, current_products, lines
from backroom.schemas import PRODUCT
from backroom.session import scratch_path
from backroom.sources.sinks import read_snapshot, write_snapshot
from backroom.sources.tables import Tables

_WS = re.compile(r"^\s+|\s+$", re.ASCII)
_WHOLE = re.compile(r"[+-]?[0-9]+", re.ASCII)


def parse_category_arg(value: str | int | None) -> tuple[bool, int | None]:
    """(apply_filter, id) for the catalog's category argument.

    None or "" applies no filter. Any other text must be a whole number
    (surrounding white space allowed); text that is not gives (True, None),
    which matches nothing.
    """
    if value is None:
        return False, None
    if isinstance(value, int):
        return True, value
    text = _WS.sub("", value)
    if value == "":
        return False, None
    if _WHOLE.fullmatch(text):
        n = int(text)
        if -(2**63) <= n < 2**63:
            return True, n
    return True, None


def live_products(products: DataFrame) -> DataFrame:
    """Products that are not soft-deleted; unlisted and out-of-stock ones stay."""
    return products.where(~F.col("is_deleted"))


def products_by_category(products: DataFrame, category_id: str | int | None = None) -> DataFrame:
    """Products of one category; None or "" applies no filter, non-numbers match nothing."""
    apply_cat, cat = parse_category_arg(category_id)
    if not apply_cat:
        return products
    return products.where(F.col("category_id") == F.lit(cat)) if cat is not None else products.where(F.lit(False))


def products_by_status(products: DataFrame, status: str | None = None) -> DataFrame:
    """Products whose status, trimmed and lower-cased, equals the argument; None or "" keeps all."""
    if status is None or status == "":
        return products
    return products.where(norm("status") == F.lit(_WS.sub("", status).lower()))


def catalog(products_current: DataFrame, category: DataFrame,
            category_id: str | int | None = None, status: str | None = None) -> DataFrame:
    """Current, undeleted products joined to an existing category.

    No join hint: the category table is small, so Spark's size check (file
    statistics when planning, the adaptive threshold at run time) broadcasts
    it, and falls back to a sort-merge join should it ever grow large.
    """
    p = products_by_status(products_by_category(live_products(products_current), category_id), status)
    c = category.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    return (
        p.join(c, "category_id")
        .select("id", "category_id", "name", "price", "stock", "description",
                norm("status").alias("status"), "recommended", "is_deleted",
                "created_at", "updated_at", "category_name")
    )


def product_catalog(spark: SparkSession, root: str, category_id: str | int | None = None,
                    status: str | None = None) -> DataFrame:
    """Flagship catalog listing, optionally filtered by category id and status.

    Output: the product's current columns (status trimmed and lower-cased) plus
    category_name. Products with a NULL or unknown category drop out.
    """
    t = Tables(spark, root, strict=True)
    return catalog(current_products(t), t.shop_category, category_id, status)


def catalog_page(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the admin product list page: labels for price and recommendation."""
    c = product_catalog(spark, root)
    return c.select("id", "category_name", "name", price_label("price").alias("price_label"),
                    "stock", "status", recommended_mark("recommended").alias("recommended_mark"))


def category_list(spark: SparkSession, root: str) -> DataFrame:
    """Every category as stored, used or not (the product form's drop-down)."""
    return Tables(spark, root).shop_category.select("id", "name")


def refresh_product_snapshot(spark: SparkSession, root: str, out_root: str) -> str:
    """Write the current row of every product as a new snapshot version and commit it.

    Returns the committed version. Readers use `read_snapshot(spark, out_root,
    "product_current_state")` and always see one complete snapshot, also after
    a run stopped midway.
    """
    return write_snapshot(current_products(Tables(spark, root)), out_root, "product_current_state")


def product_current_state(spark: SparkSession, root: str) -> DataFrame:
    """One current row per product id, all columns as stored, from a snapshot in a fresh scratch folder."""
    out_root = scratch_path(spark, "product_current_state")
    refresh_product_snapshot(spark, root, out_root)
    return read_snapshot(spark, out_root, "product_current_state", PRODUCT.schema)


def product_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Price, stock, status and deletion of each product version next to the previous one."""
    ch = version_changes(Tables(spark, root).shop_product, "id", "updated_at",
                         ["price", "stock", "status", "is_deleted"])
    return ch.select(F.col("id").alias("product_id"), F.col("updated_at").alias("changed_at"),
                     "old_price", "new_price", "old_stock", "new_stock",
                     "old_status", "new_status", "old_is_deleted", "new_is_deleted")


def product_gallery(spark: SparkSession, root: str) -> DataFrame:
    """Each product id with its images (id, url) in id order; empty list if none.

    Images are grouped per product before the join, so the join is one row per
    product on each side; `sort_array` orders the structs by image id.
    """
    t = Tables(spark, root)
    ids = t.shop_product.select(F.col("id").alias("product_id")).distinct()
    imgs = (
        t.shop_image.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sort_array(F.collect_list(F.struct(F.col("id"), F.col("url")))).alias("images"))
    )
    empty = F.array().cast("array<struct<id:bigint,url:string>>")
    return ids.join(imgs, "product_id", "left").select(
        "product_id", F.coalesce(F.col("images"), empty).alias("images"))


def recommended_products(spark: SparkSession, root: str) -> DataFrame:
    """Enabled, recommended catalog products with their primary image (smallest id)."""
    t = Tables(spark, root)
    c = catalog(current_products(t), t.shop_category, None, "enabled").where(F.col("recommended"))
    prim = (
        t.shop_image.where(F.col("is_primary") & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.min_by(F.struct("id", "url"), F.col("id")).alias("p"))
        .select(F.col("product_id").alias("id"), F.col("p.id").alias("primary_image_id"),
                F.col("p.url").alias("primary_image_url"))
    )
    return c.join(prim, "id", "left").select(
        "id", "name", "price", "category_name", "primary_image_id", "primary_image_url")


def category_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per category: current undeleted products and their price range; empty ones included."""
    t = Tables(spark, root)
    p = (
        current_products(t, ["category_id", "price", "is_deleted"])
        .where(~F.col("is_deleted") & F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("products"), F.min("price").alias("min_price"),
             F.max("price").alias("max_price"))
    )
    c = t.shop_category.select(F.col("id").alias("category_id"), "name")
    return c.join(p, "category_id", "left").select(
        "category_id", "name", F.coalesce("products", F.lit(0)).alias("products"),
        "min_price", "max_price")


def stock_position(spark: SparkSession, root: str) -> DataFrame:
    """Stock of current undeleted products against units in live, unshipped orders."""
    t = Tables(spark, root)
    live = (
        current_orders(t, ["is_deleted", "ship_status"])
        .where(~F.col("is_deleted") & (norm("ship_status") == "pending"))
        .select(F.col("id").alias("order_id"))
    )
    pending = (
        lines(t).join(live, "order_id", "left_semi")
        .groupBy("product_id").agg(F.sum("qty").alias("pending_units"))
    )
    p = current_products(t, ["stock", "is_deleted"]).where(~F.col("is_deleted"))
    return (
        p.select(F.col("id").alias("product_id"), "stock")
        .join(pending, "product_id", "left")
        .select("product_id", "stock",
                F.coalesce("pending_units", F.lit(0)).cast("long").alias("pending_units"))
        .withColumn("available", F.col("stock") - F.col("pending_units"))
    )


def stock_alerts(spark: SparkSession, root: str, threshold: int = 0) -> DataFrame:
    """Listed products running out: enabled, undeleted products whose stock minus
    the units held by live unshipped orders is at or below `threshold`.

    Columns: product_id, name, stock, pending_units, available.
    """
    t = Tables(spark, root)
    listed = (current_products(t, ["name", "status", "is_deleted"])
              .where(~F.col("is_deleted") & (norm("status") == "enabled"))
              .select(F.col("id").alias("product_id"), "name"))
    return (stock_position(spark, root).join(listed, "product_id")
            .where(F.col("available") <= F.lit(threshold))
            .select("product_id", "name", "stock", "pending_units", "available"))


def primary_image_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Products whose images carry no primary image or more than one."""
    t = Tables(spark, root)
    counts = (
        t.shop_image.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("images"),
             F.count(F.when(F.col("is_primary"), 1)).alias("primaries"))
        .where((F.col("primaries") == 0) | (F.col("primaries") > 1))
    )
    known = t.shop_product.select(F.col("id").alias("product_id")).distinct()
    return counts.join(known, "product_id", "left_semi").select("product_id", "images", "primaries")


_CURRENT_PRODUCT = """
current_product AS (
    SELECT * FROM shop_product
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
)"""

_TRIM = "lower(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'))"

PRODUCT_CATALOG_SQL = f"""
WITH {_CURRENT_PRODUCT}
SELECT p.id, p.category_id, p.name, p.price, p.stock, p.description,
       {_TRIM.format('p.status')} AS status, p.recommended, p.is_deleted,
       p.created_at, p.updated_at, c.name AS category_name
FROM current_product p JOIN shop_category c ON c.id = p.category_id
WHERE NOT p.is_deleted
"""

CATALOG_PAGE_SQL = f"""
WITH {_CURRENT_PRODUCT}
SELECT p.id, c.name AS category_name, p.name, '$' || CAST(p.price AS VARCHAR) AS price_label,
       p.stock, {_TRIM.format('p.status')} AS status,
       CASE WHEN p.recommended THEN '★' ELSE '-' END AS recommended_mark
FROM current_product p JOIN shop_category c ON c.id = p.category_id
WHERE NOT p.is_deleted
"""

CATEGORY_LIST_SQL = "SELECT id, name FROM shop_category"

PRODUCT_CURRENT_STATE_SQL = f"WITH {_CURRENT_PRODUCT} SELECT * FROM current_product"

PRODUCT_CHANGE_LOG_SQL = """
WITH v AS (SELECT DISTINCT id, updated_at, price, stock, status, is_deleted FROM shop_product),
w AS (
    SELECT id, updated_at,
           lag(price) OVER s AS old_price, price AS new_price,
           lag(stock) OVER s AS old_stock, stock AS new_stock,
           lag(status) OVER s AS old_status, status AS new_status,
           lag(is_deleted) OVER s AS old_is_deleted, is_deleted AS new_is_deleted,
           row_number() OVER s AS n
    FROM v WINDOW s AS (PARTITION BY id ORDER BY updated_at)
)
SELECT id AS product_id, updated_at AS changed_at, old_price, new_price, old_stock, new_stock,
       old_status, new_status, old_is_deleted, new_is_deleted
FROM w WHERE n > 1
"""

PRODUCT_GALLERY_SQL = """
SELECT p.product_id,
       coalesce(list({'id': i.id, 'url': i.url} ORDER BY i.id) FILTER (WHERE i.id IS NOT NULL), []) AS images
FROM (SELECT DISTINCT id AS product_id FROM shop_product) p
LEFT JOIN shop_image i ON i.product_id = p.product_id
GROUP BY p.product_id
"""

RECOMMENDED_PRODUCTS_SQL = f"""
WITH {_CURRENT_PRODUCT},
prim AS (
    SELECT product_id, id, url FROM shop_image WHERE is_primary AND product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY id) = 1
)
SELECT p.id, p.name, p.price, c.name AS category_name,
       prim.id AS primary_image_id, prim.url AS primary_image_url
FROM current_product p JOIN shop_category c ON c.id = p.category_id
LEFT JOIN prim ON prim.product_id = p.id
WHERE NOT p.is_deleted AND p.recommended AND {_TRIM.format('p.status')} = 'enabled'
"""

CATEGORY_SUMMARY_SQL = f"""
WITH {_CURRENT_PRODUCT}
SELECT c.id AS category_id, c.name,
       count(p.id) AS products, min(p.price) AS min_price, max(p.price) AS max_price
FROM shop_category c
LEFT JOIN current_product p ON p.category_id = c.id AND NOT p.is_deleted
GROUP BY c.id, c.name
"""

STOCK_POSITION_SQL = f"""
WITH {_CURRENT_PRODUCT},
current_order AS (
    SELECT * FROM shop_order
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
),
pending AS (
    SELECT l.product_id, sum(l.qty) AS units
    FROM (SELECT DISTINCT * FROM shop_order_item) l
    JOIN current_order o ON o.id = l.order_id
    WHERE NOT o.is_deleted AND {_TRIM.format('o.ship_status')} = 'pending'
    GROUP BY l.product_id
)
SELECT p.id AS product_id, p.stock, CAST(coalesce(pending.units, 0) AS BIGINT) AS pending_units,
       CAST(p.stock - coalesce(pending.units, 0) AS BIGINT) AS available
FROM current_product p LEFT JOIN pending ON pending.product_id = p.id
WHERE NOT p.is_deleted
"""

PRIMARY_IMAGE_CONFLICTS_SQL = """
SELECT i.product_id, count(*) AS images, count(*) FILTER (WHERE i.is_primary) AS primaries
FROM shop_image i
WHERE i.product_id IN (SELECT id FROM shop_product)
GROUP BY i.product_id
HAVING count(*) FILTER (WHERE i.is_primary) <> 1
"""

STOCK_ALERTS_SQL = f"""
WITH pos AS ({STOCK_POSITION_SQL}),
{_CURRENT_PRODUCT}
SELECT pos.product_id, p.name, pos.stock, pos.pending_units, pos.available
FROM pos JOIN current_product p ON p.id = pos.product_id
WHERE NOT p.is_deleted AND {_TRIM.format('p.status')} = 'enabled' AND pos.available <= 0
"""
