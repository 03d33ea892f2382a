"""Streaming upsert of order versions into a current-state table.

The order export delivers each order once per version, in any order. A
streaming aggregation keyed by order id keeps, in Spark's fault-tolerant state
store, the version with the greatest `updated_at` seen so far; an older or
repeated version never replaces it. In update mode each micro-batch emits only
the orders whose kept version changed, and those rows enter the current-state
table as one batch. Reading the table takes the latest version per id, so a
reader always sees one current row per order; every `MERGE_EVERY` micro-batches
the versions since replaced are dropped from the table.

For very large key counts, run with the RocksDB state store provider
(`spark.sql.streaming.stateStore.providerClass`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from backroom.operators.current import latest_version
from backroom.schemas import ORDER
from backroom.session import scratch_path
from backroom.sources.batches import BatchStore
from backroom.streaming.sources import table_stream

STATE_COLUMNS = ["pay_status", "ship_status", "is_deleted", "updated_at"]

CURRENT = T.StructType([f for f in ORDER.schema.fields if f.name in ("id", *STATE_COLUMNS)])
MERGE_EVERY = 50


def start_order_state_stream(versions: DataFrame, table_path: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    latest = (
        versions.groupBy("id")
        .agg(F.max_by(F.struct(*STATE_COLUMNS), F.col("updated_at")).alias("v"))
        .select("id", *[F.col(f"v.{c}").alias(c) for c in STATE_COLUMNS])
    )

    store = BatchStore(versions.sparkSession, table_path)

    def write(batch: DataFrame, number: int) -> None:
        if number > store.last():          # else replayed after it was recorded
            with store.batch(number) as out:
                out.write("orders", batch)
            if len(store.log()) >= MERGE_EVERY:
                store.merge({"orders": latest_version})

    w = latest.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def read_order_state(spark: SparkSession, table_path: str) -> DataFrame:
    """One current row per order id from the upsert log."""
    return latest_version(BatchStore(spark, table_path).read("orders", CURRENT))


def order_state_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the order export under `root` into the current-state table and return it."""
    base = scratch_path(spark, "order_state_stream")
    q = start_order_state_stream(table_stream(spark, root, ORDER.name), f"{base}/current", f"{base}/checkpoint")
    q.awaitTermination()
    return read_order_state(spark, f"{base}/current")


ORDER_STATE_STREAM_SQL = """
SELECT id, pay_status, ship_status, is_deleted, updated_at FROM shop_order
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
"""
