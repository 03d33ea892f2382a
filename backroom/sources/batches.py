"""Tables that grow by whole batches.

A plain Parquet append can stop after some of its files are in place, and a job
that appends to several tables can stop between them. Here every batch writes
its rows, for all its tables, into a folder of its own. They count from the
moment one record in the batch log names that folder, so readers see a batch
entirely or not at all. A batch that stopped is simply run again; what its first
attempt left behind is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from backroom.sources.sinks import append_rows, read_or_empty

LOG = T.StructType([
    T.StructField("first", T.LongType()), T.StructField("last", T.LongType()), T.StructField("folder", T.StringType()),
    T.StructField("tables", T.ArrayType(T.StringType())), T.StructField("marks", T.MapType(T.StringType(), T.LongType())),
])


class Batch:
    """A batch being written."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self.tables: list[str] = []
        self.marks: dict[str, int] = {}          # numbers later batches continue from

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Store the batch's rows of one table; returns them as stored."""
        rows.write.parquet(f"{self._path}/{name}")
        self.tables.append(name)
        return self._spark.read.schema(rows.schema).parquet(f"{self._path}/{name}")

    def write_all(self, tables: dict[str, DataFrame]) -> None:
        """Store the batch's rows of several tables, side by side so that small ones don't wait for each other."""
        with ThreadPoolExecutor(len(tables)) as threads:
            list(threads.map(self.write, tables, tables.values()))


class BatchStore:
    """The tables under `root`, each the union of its recorded batches.

    One writer at a time. Batches are numbered from 0 in the order they are made.
    An object knows the batches recorded when it first looked and those it records
    itself; make a new one to see those of others.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._live: list[Row] | None = None

    def log(self) -> list[Row]:
        """Recorded batches in order; one that was merged with others is replaced by the merged one."""
        if self._live is not None:
            return self._live
        live: list[Row] = []
        for row in sorted(read_or_empty(self.spark, f"{self.root}/_log", LOG).collect(), key=lambda r: (r["first"], -r["last"], r["folder"])):
            if not live or row["last"] > live[-1]["last"]:
                live.append(row)
        self._live = live
        return live

    def last(self) -> int:
        """Number of the last recorded batch, -1 if there is none."""
        return max((r["last"] for r in self.log()), default=-1)

    def mark(self, name: str) -> int | None:
        """The greatest value any batch recorded under `name`."""
        return max((r["marks"][name] for r in self.log() if name in (r["marks"] or {})), default=None)

    def _record(self, first: int, last: int, folder: str, batch: Batch) -> None:
        row = self.spark.createDataFrame([(first, last, folder, batch.tables, batch.marks)], LOG)
        append_rows(row.coalesce(1), f"{self.root}/_log")
        self._live = None

    @contextmanager
    def batch(self, number: int | None = None) -> Iterator[Batch]:
        """Write one batch: `with store.batch() as b: b.write("orders", rows)`.

        It is recorded when the block ends without an error. `number` is the next
        one unless given; a number already recorded is refused.
        """
        last = self.last()
        number = last + 1 if number is None else number
        if number <= last:
            raise ValueError(f"batch {number} of {self.root} is already recorded")
        folder = f"{number:012d}-{uuid.uuid4().hex}"
        batch = Batch(self.spark, f"{self.root}/batches/{folder}")
        yield batch
        self._record(number, number, folder, batch)

    def read(self, name: str, schema: T.StructType, last_only: bool = False) -> DataFrame:
        """All recorded rows of one table, or those of its last batch, for tables that every batch writes anew."""
        paths = [f"{self.root}/batches/{r['folder']}/{name}" for r in self.log() if name in r["tables"]]
        paths = paths[-1:] if last_only else paths
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def merge(self, reduced: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> None:
        """Rewrite all recorded batches as one, so that many small ones don't slow down reading.

        `reduced` names tables of which only a part still counts, such as the last
        version of each row, with the function that keeps it. Readers switch over when the merged batch is recorded. The files of the old
        ones stay for readers that have begun, until an operator removes them.
        """
        log = self.log()
        if len(log) < 2:
            return
        folder = f"{log[-1]['last']:012d}-{uuid.uuid4().hex}"
        batch = Batch(self.spark, f"{self.root}/batches/{folder}")
        for name in sorted({n for r in log for n in r["tables"]}):
            parts = [self.spark.read.parquet(f"{self.root}/batches/{r['folder']}/{name}") for r in log if name in r["tables"]]
            batch.write(name, (reduced or {}).get(name, lambda rows: rows)(reduce(DataFrame.unionByName, parts)))
        names = {n for r in log for n in r["marks"] or {}}
        batch.marks = {n: max(r["marks"][n] for r in log if n in (r["marks"] or {})) for n in names}
        self._record(log[0]["first"], log[-1]["last"], folder, batch)
