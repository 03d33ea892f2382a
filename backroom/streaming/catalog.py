"""The product list kept current while product versions and categories arrive.

Only what a micro-batch touches is joined again: products with a new version,
and stored products whose category has just arrived. The result is an upsert log
by product in a `BatchStore`, beside the versions and categories read so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from backroom.operators.current import latest_version
from backroom.plans.catalog import PRODUCT_CATALOG_SQL, catalog
from backroom.schemas import CATEGORY, PRODUCT
from backroom.session import scratch_path
from backroom.sources.batches import BatchStore
from backroom.streaming.sources import table_stream

LISTED = ["id", "category_id", "category_name", "name", "price", "stock", "status", "updated_at"]
ENTRY = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("category_id", T.LongType()), T.StructField("category_name", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("price", T.LongType()), T.StructField("stock", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("listed", T.BooleanType()), T.StructField("batch", T.LongType()),
])


def process_catalog_batch(batch: DataFrame, store: BatchStore, number: int) -> None:
    """Bring the catalog up to date with one micro-batch of rows holding a `product` or a `category`.

    A micro-batch replayed after it was recorded changes nothing.
    """
    if number <= store.last():
        return
    versions, groups = store.read("versions", PRODUCT.schema), store.read("categories", CATEGORY.schema)
    with store.batch(number) as out:
        arrived = out.write("versions", latest_version(batch.where(F.col("product").isNotNull()).select("product.*")))
        added = out.write("categories", batch.where(F.col("category").isNotNull()).select("category.*").distinct()
                          .join(groups.select("id"), "id", "left_anti"))
        waiting = versions.join(added.select(F.col("id").alias("category_id")), "category_id", "left_semi")
        touched = arrived.select("id").unionByName(waiting.select("id")).distinct()
        # A newer version read earlier keeps its place.
        current = latest_version(versions.join(touched, "id", "left_semi").unionByName(arrived))
        entries = catalog(current, groups.unionByName(added)).select(*LISTED, F.lit(True).alias("listed"))
        out.write("catalog", touched.join(entries, "id", "left").withColumns(
            {"listed": F.coalesce("listed", F.lit(False)), "batch": F.lit(number).cast("long")}).select(*ENTRY.fieldNames()))


def start_catalog_stream(products: DataFrame, categories: DataFrame, out_root: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep the catalog under `out_root` current from streams of product versions and categories, each in any order."""
    store = BatchStore(products.sparkSession, out_root)
    product, category = (F.struct(*spec.column_names) for spec in (PRODUCT, CATEGORY))
    rows = products.select(product.alias("product"), F.lit(None).cast(CATEGORY.schema).alias("category")).unionByName(
        categories.select(F.lit(None).cast(PRODUCT.schema).alias("product"), category.alias("category")))

    def write(batch: DataFrame, number: int) -> None:
        process_catalog_batch(batch, store, number)

    w = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def read_catalog(spark: SparkSession, out_root: str) -> DataFrame:
    """The catalog as of the last recorded micro-batch."""
    log = BatchStore(spark, out_root).read("catalog", ENTRY)
    return latest_version(log, "id", "batch").where("listed").select(*LISTED)


def catalog_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the product export and the categories under `root` into a catalog and return it."""
    base = scratch_path(spark, "catalog_stream")
    start_catalog_stream(table_stream(spark, root, PRODUCT.name), table_stream(spark, root, CATEGORY.name),
                         f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return read_catalog(spark, f"{base}/out")


CATALOG_STREAM_SQL = f"SELECT {', '.join(LISTED)} FROM ({PRODUCT_CATALOG_SQL})"
