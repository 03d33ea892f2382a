"""Exact search for the highest inner products between whole-number vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from backroom.session import materialize

BINS = 1024                  # bins of one histogram
BLOCK_QUERIES = 4096         # a block of queries travels to every task; both limits bound it
BLOCK_VALUES = 1 << 22
SLICE_SCORES = 1 << 22       # scores held at once inside a task
EXACT = float(1 << 53)       # doubles hold every whole number below this one
LONG = np.iinfo(np.int64)

MATCHES = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("rank", T.IntegerType()),
                        T.StructField("vec_id", T.LongType()), T.StructField("score", T.LongType())])


def whole_vectors(column: pa.Array, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix floor(scale * x) of a column of lists, once for each length of vector.

    Rows that are null or hold a null or non-finite component are left out.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
    column = column.drop_null()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        which = np.flatnonzero(lengths == length)
        with np.errstate(over="ignore", invalid="ignore"):
            matrix = np.floor(values[starts[which, None] + np.arange(length)] * scale)
        finite = np.isfinite(matrix).all(axis=1)
        yield rows[which[finite]], matrix[finite]


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two matrices of whole numbers, held to the range of a long."""
    if not left.size or not right.size:
        return np.zeros((len(left), len(right)), np.int64)
    if np.abs(left).max() * np.abs(right).max() * left.shape[1] < EXACT:
        return (left @ right.T).astype(np.int64)
    exact = np.frompyfunc(int, 1, 1)
    return np.clip(exact(left) @ exact(right).T, LONG.min, LONG.max).astype(np.int64)


def ordered(scores: np.ndarray) -> np.ndarray:
    """Scores as unsigned numbers in the same order, so that differences never overflow."""
    return scores.view(np.uint64) ^ np.uint64(1 << 63)


class Block:
    """Some queries, each with a range of scores [low, low + BINS << shift) in which its threshold lies."""

    def __init__(self, ids: list[int], vectors: list[list[float]], scale: float, longest: float):
        self.ids = np.array(ids, np.int64)
        self.groups = {m.shape[1]: (rows, m) for rows, m in whole_vectors(pa.array(vectors, pa.list_(pa.float64())), scale)}
        self.low = np.zeros(len(ids), np.uint64)
        self.shift = 0
        for rows, matrix in self.groups.values():
            # No score exceeds the product of the lengths of both vectors.
            reach = [min(int(r * longest * (1 + 1e-9)) + 1, 1 << 63) for r in np.sqrt((matrix**2).sum(axis=1))]
            self.low[rows] = ordered(np.array([-r for r in reach], np.int64))
            self.shift = max([self.shift, *((2 * r).bit_length() - BINS.bit_length() + 1 for r in reach)])

    def scores(self, batch: pa.RecordBatch, scale: float) -> Iterator[tuple[np.ndarray, ...]]:
        """Row numbers of the batch with their vectors, query numbers with theirs, and all scores between them."""
        for rows, matrix in whole_vectors(batch.column(1), scale):
            numbers, queries = self.groups.get(matrix.shape[1], ((), None))
            if len(numbers):
                step = max(1, SLICE_SCORES // len(numbers))
                for at in range(0, len(rows), step):
                    part = matrix[at:at + step]
                    yield rows[at:at + step], part, numbers, queries, inner_products(part, queries)

    def histogram(self, batches: Iterator[pa.RecordBatch], scale: float, wanted: int) -> Iterator[pa.RecordBatch]:
        """Counts of this partition's scores by query and bin, from the top as far as they can matter.

        Bin BINS holds the scores above the range.
        """
        counts = np.zeros(len(self.ids) * (BINS + 1), np.int64)
        for batch in batches:
            for _, _, numbers, _, scores in self.scores(batch, scale):
                keys, low = ordered(scores), self.low[numbers]
                bins = np.minimum((keys - low) >> np.uint64(self.shift), np.uint64(BINS)).astype(np.int64)
                counts += np.bincount((numbers * (BINS + 1) + bins)[keys >= low], minlength=len(counts))
        counts = counts.reshape(-1, BINS + 1)
        higher = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        query, found = np.nonzero((counts > 0) & (higher < wanted))
        yield pa.RecordBatch.from_pydict({"query": query, "bin": found, "n": counts[query, found]})

    def matches(self, batches: Iterator[pa.RecordBatch], scale: float, wanted: int) -> Iterator[pa.RecordBatch]:
        """Rows at or above each query's threshold; of many ties only those this partition could add to the result."""
        best = np.empty((0, 4), np.int64)                  # query, score, vec_id, whether it may be the query itself

        def first(found: np.ndarray) -> np.ndarray:
            found = found[np.lexsort((found[:, 2], ~found[:, 1], found[:, 0]))]
            starts = np.flatnonzero(np.diff(found[:, 0], prepend=-1))
            place = np.arange(len(found)) - np.repeat(starts, np.diff(np.append(starts, len(found))))
            return found[place < wanted]

        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for rows, vectors, numbers, queries, scores in self.scores(batch, scale):
                i, j = np.nonzero(ordered(scores) >= self.low[numbers])
                own = ids[rows[i]] == self.ids[numbers[j]]
                own[own] = (vectors[i[own]] == queries[j[own]]).all(axis=1)
                best = first(np.concatenate([best, np.stack([numbers[j], scores[i, j], ids[rows[i]], own], axis=1)]))
        yield pa.RecordBatch.from_pydict({"query": best[:, 0], "query_id": self.ids[best[:, 0]], "score": best[:, 1],
                                          "vec_id": best[:, 2], "own": best[:, 3].astype(bool)})


def _blocks(queries: DataFrame) -> Iterator[tuple[list[int], list[list[float]]]]:
    """Queries in blocks of bounded size; the driver holds one partition of them at a time."""
    ids, vectors, size = [], [], 0
    for vec_id, vector in queries.toLocalIterator():
        if ids and (len(ids) == BLOCK_QUERIES or size + len(vector) > BLOCK_VALUES):
            yield ids, vectors
            ids, vectors, size = [], [], 0
        ids.append(vec_id)
        vectors.append(vector)
        size += len(vector)
    if ids:
        yield ids, vectors


def _locate(vectors: DataFrame, block: Block, scale: float, wanted: int) -> None:
    """Raise the lower end of every query's range to the score in place `wanted`.

    A query with fewer scores keeps its lower end, below all of them.
    """
    from_top = Window.partitionBy("query").orderBy(F.desc("bin"))
    while True:
        counts = vectors.mapInArrow(lambda batches: block.histogram(batches, scale, wanted),
                                    "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        # One row for each query of the block.
        for query, place in (counts.withColumn("upto", F.sum("n").over(from_top))
                             .where((F.col("upto") >= wanted) & (F.col("upto") - F.col("n") < wanted))
                             .select("query", "bin").collect()):
            block.low[query] += np.uint64(place << block.shift)
        if block.shift == 0:
            return
        block.shift = max(0, block.shift - BINS.bit_length() + 1)


def top_matches(vectors: DataFrame, is_query: Column | str, k: int = 5, scale: float = 256) -> DataFrame:
    """The k highest-scoring other rows of every row that meets `is_query`.

    `vectors` has the columns vec_id (long) and embedding (array of numbers) and
    is read several times, so pass a stored table. Components become
    floor(scale * x); a score is the inner product of two such vectors, computed
    exactly. Returns query_id, rank (from 1), vec_id and score, ties going to the
    smaller vec_id.

    For each block of queries all rows are scored against it and only histograms
    of the scores travel. They show in which bin a query's k-th value lies; that
    bin is divided again until the value itself is known. A last pass keeps the
    rows at or above it.

    Rows without id, without vector, or with a component that is null or not
    finite once scaled take no part. Vectors are compared with those of their own length. Every copy of a
    repeated row is a row of its own, as a query and as a match. Scores beyond the
    range of a long are held at its ends. A query with fewer than k other rows
    gets them all; an empty table gives an empty result.
    """
    rows = vectors.where("vec_id is not null and embedding is not null").select("vec_id", "embedding")

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.sqrt((m**2).sum(axis=1)).max() for _, m in whole_vectors(batch.column(1), scale) if len(m)]
            yield pa.RecordBatch.from_pydict({"length": np.array(found, np.float64)})

    longest = rows.mapInArrow(lengths, "length double").agg(F.max("length")).first()[0]
    found = []
    for ids, queries in _blocks(rows.where(is_query)):
        block = Block(ids, queries, scale, longest or 0.0)
        _locate(rows, block, scale, k + 1)                 # a query's own row is among the scored ones
        best = rows.mapInArrow(lambda batches, block=block: block.matches(batches, scale, k + 1),
                               "query long, query_id long, score long, vec_id long, own boolean")
        copy = F.row_number().over(Window.partitionBy("query", "own").orderBy("vec_id"))
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
        others = best.withColumn("copy", copy).where("not (own and copy = 1)").withColumn("rank", rank).where(F.col("rank") <= k)
        found.append(materialize(others.select(*MATCHES.fieldNames()), "top-matches"))
    if not found:
        return rows.sparkSession.createDataFrame([], MATCHES)
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out
