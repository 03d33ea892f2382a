"""Building blocks shared by the catalog and sales reports.

Definitions used throughout:

* current row: the latest version (greatest `updated_at`) of a product or order;
* sale: an order whose current row is not deleted and whose pay status,
  trimmed and lower-cased, is "paid";
* lines: the distinct rows of the order-item table (exact repeats count once);
* amount: sum of qty x the line's own price over a sale's lines (0 if none).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backroom.functions.text import norm
from backroom.operators.current import latest_version
from backroom.sources.tables import Tables


def _pruned(df: DataFrame, cols: list[str] | None) -> DataFrame:
    # Only the key, the version time and the wanted columns enter the shuffle.
    return df.select(*dict.fromkeys(["id", "updated_at", *cols])) if cols else df


def current_products(t: Tables, cols: list[str] | None = None) -> DataFrame:
    return latest_version(_pruned(t.shop_product, cols), "id", "updated_at")


def current_orders(t: Tables, cols: list[str] | None = None) -> DataFrame:
    return latest_version(_pruned(t.shop_order, cols), "id", "updated_at")


def sales_of(orders_current: DataFrame) -> DataFrame:
    return orders_current.where(~F.col("is_deleted") & (norm("pay_status") == "paid"))


def sales(t: Tables, cols: list[str] | None = None) -> DataFrame:
    """Current rows of sales, holding `cols` (all columns when None)."""
    if not cols:
        return sales_of(current_orders(t))
    return sales_of(current_orders(t, [*cols, "is_deleted", "pay_status"])).select(*cols)


def lines(t: Tables) -> DataFrame:
    """Distinct order lines, shuffled by order only, so that later steps per order need no shuffle."""
    return t.shop_order_item.repartition("order_id").distinct()


def line_totals(t: Tables) -> DataFrame:
    """Per order id: lines (distinct rows), units and line_total."""
    return lines(t).groupBy(F.col("order_id")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty").alias("units"),
        F.sum(F.col("qty") * F.col("price")).alias("line_total"),
    )


def sale_amounts(t: Tables, cols: list[str]) -> DataFrame:
    """Sales (current rows, pruned to `cols`, which must hold id) with `amount`.

    Lines are summed per order before the join, so the join sees one row per
    order on each side.
    """
    totals = line_totals(t).select(F.col("order_id").alias("id"), "line_total")
    return (
        sales(t, cols).join(totals, "id", "left")
        .withColumn("amount", F.coalesce(F.col("line_total"), F.lit(0)).cast("long"))
        .drop("line_total")
    )


def sale_lines(t: Tables, order_cols: list[str]) -> DataFrame:
    """Distinct lines of sales, with `order_cols` of their sale attached."""
    s = sales(t, ["id", *order_cols]).withColumnRenamed("id", "order_id")
    return lines(t).join(s, "order_id")


def sale_products(t: Tables, order_cols: list[str]) -> DataFrame:
    """Distinct order_id and product_id of sales, with `order_cols` of their sale; other columns of lines are not read."""
    s = sales(t, ["id", *order_cols]).withColumnRenamed("id", "order_id")
    return t.shop_order_item.select("order_id", "product_id").repartition("order_id").distinct().join(s, "order_id")
