"""Byte-level BPE encoding and decoding of texts by a published table of ranks."""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Parts a text is split into before merging; merges never cross them.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = regex.compile(SPLIT)
SPACES = re.compile(r" \s")
NEVER = np.int32(2**31 - 1)      # rank of a pair that does not merge
LONGEST = 256                    # bytes; longer parts are merged one by one with a heap
STEP = 500                       # texts encoded together
CACHED = 100_000                 # distinct parts a task remembers


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks file: one base64 token and its rank a line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class Vocabulary:
    """Ranks of tokens (a token's id is its rank) and a hash table from pairs of ids to the id they merge into."""

    def __init__(self, ranks: dict[bytes, int], table: tuple[np.ndarray, np.ndarray] | None = None):
        self.ranks = ranks
        self.table = table or self._pair_table()

    @cached_property
    def byte_ids(self) -> np.ndarray:
        return np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def _pair_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys (left id << 32 | right id, -1 where free) and merged ids, with linear probing."""
        pairs = [(self.ranks[t[:i]] << 32 | self.ranks[t[i:]], rank) for t, rank in self.ranks.items()
                 for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        pairs = np.array(pairs, np.int64).reshape(-1, 2)
        slots = 1 << (4 * len(pairs) + 1).bit_length()
        keys, merged = np.full(slots, -1, np.int64), np.full(slots, NEVER, np.int32)
        at = self._slot(pairs[:, 0], slots)
        while len(pairs):
            free = keys[at] < 0
            keys[at[free]] = pairs[free, 0]
            placed = keys[at] == pairs[:, 0]
            merged[at[placed]] = pairs[placed, 1]
            pairs, at = pairs[~placed], (at[~placed] + 1) % slots
        return keys, merged

    @staticmethod
    def _slot(key: np.ndarray, slots: int) -> np.ndarray:
        mixed = key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - (slots - 1).bit_length())).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id (and rank) that each pair merges into, NEVER where it does not; ids below 0 are padding."""
        keys, merged = self.table
        key = left.astype(np.int64) << 32 | right
        out = np.full(key.shape, NEVER, np.int32)
        open_ = np.flatnonzero((left >= 0) & (right >= 0))
        at = self._slot(key.ravel()[open_], len(keys))
        while len(open_):
            found = keys[at]
            hit = found == key.ravel()[open_]
            out.ravel()[open_[hit]] = merged[at[hit]]
            on = ~hit & (found >= 0)
            open_, at = open_[on], (at[on] + 1) % len(keys)
        return out

    def encode_parts(self, parts: list[bytes]) -> list[bytes]:
        """Ids of each part, as the bytes of 32-bit integers.

        Parts of similar length share a padded matrix. In each step every row
        merges its leftmost pair of least rank and closes the gap; rows without
        such a pair leave the matrix.
        """
        out: list[bytes] = [b""] * len(parts)
        lengths = np.array([len(p) for p in parts])
        bucket = np.ceil(np.log2(np.maximum(lengths, 1)) * 2).astype(int)
        for b in np.unique(bucket):
            which = np.flatnonzero(bucket == b)
            if lengths[which].max() > LONGEST:
                for i in which:
                    out[i] = self._encode_long(parts[i])
                continue
            width = int(lengths[which].max())
            padded = np.frombuffer(b"".join(parts[i].ljust(width, b"\0") for i in which), np.uint8).reshape(-1, width)
            ids = np.where(np.arange(width) < lengths[which, None], self.byte_ids[padded], -1)
            ranks = self.merged(ids[:, :-1], ids[:, 1:])
            while len(which):
                if ranks.shape[1]:
                    at = ranks.argmin(axis=1)
                    best = ranks[np.arange(len(at)), at]
                else:
                    best = np.full(len(which), NEVER)
                done = best == NEVER
                for i, row in zip(which[done], ids[done]):
                    out[i] = row[row >= 0].astype(np.int32).tobytes()
                which, ids, ranks = which[~done], ids[~done], ranks[~done]
                if not len(which):
                    break
                at, best = at[~done], best[~done]
                rows, columns = np.arange(len(which)), np.arange(ids.shape[1] - 1)
                ids[rows, at] = best
                ids = np.take_along_axis(ids, columns + (columns > at[:, None]), axis=1)
                columns = columns[:-1]
                ranks = np.take_along_axis(ranks, columns + (columns >= at[:, None]), axis=1)
                if len(columns):
                    left = np.maximum(at - 1, 0)
                    ranks[rows, left] = self.merged(ids[rows, left], ids[rows, left + 1])
                    right = np.minimum(at, len(columns) - 1)
                    ranks[rows, right] = self.merged(ids[rows, right], ids[rows, right + 1])
        return out

    def _encode_long(self, part: bytes) -> bytes:
        """The same merges for one long part, with a heap of pairs over a linked list."""
        tokens = [part[i:i + 1] for i in range(len(part))]
        after, before = list(range(1, len(part) + 1)), list(range(-1, len(part) - 1))
        heap = [(r, i) for i in range(len(part) - 1) if (r := self.ranks.get(part[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i] if tokens[i] else len(part)
            if j >= len(part) or self.ranks.get(tokens[i] + tokens[j]) != rank:
                continue
            tokens[i] += tokens[j]
            tokens[j] = b""
            after[i] = after[j]
            if after[i] < len(part):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(part):
                    r = self.ranks.get(tokens[k] + tokens[after[k]])
                    if r is not None:
                        heapq.heappush(heap, (r, k))
        return np.array([self.ranks[t] for t in tokens if t], np.int32).tobytes()

    def encode(self, texts: list[str | None], known: dict[str, bytes], words: dict[str, bytes]) -> Iterator[np.ndarray]:
        """Ids of each text. `known` and `words` remember parts and words between calls.

        A part starts before every space that a character other than white space
        follows. Texts are therefore cut at spaces first, and the split pattern
        only runs over words not seen before, each with its leading space. Texts
        with longer runs of white space are split as a whole.
        """
        whole, cut = {}, {}
        for i, text in enumerate(texts):
            if text:
                first, *rest = text.split(" ")
                if SPACES.search(text):
                    whole[i] = PARTS.findall(text)
                else:
                    whole[i], cut[i] = PARTS.findall(first), rest
        if len(known) + len(words) > CACHED:
            known.clear()
            words.clear()
        unseen = {w: PARTS.findall(" " + w) for w in {w for rest in cut.values() for w in rest} - words.keys()}
        new = list({p for parts in (*whole.values(), *unseen.values()) for p in parts} - known.keys())
        known.update(zip(new, self.encode_parts([p.encode("utf-8") for p in new])))
        words.update((w, b"".join(map(known.__getitem__, parts))) for w, parts in unseen.items())
        for i in range(len(texts)):
            ids = b"".join(map(known.__getitem__, whole.get(i, ()))) + b"".join(map(words.__getitem__, cut.get(i, ())))
            yield np.frombuffer(ids, np.int32)


def encode_batches(vocabulary: Vocabulary, batches: Iterable[pa.Array]) -> Iterator[pa.StructArray]:
    """Ids of each text and what they decode to. Only STEP texts of a batch exist as Python strings at a time."""
    known, words = {}, {}
    for texts in batches:
        for i in range(0, len(texts), STEP):
            ids = list(vocabulary.encode(texts.slice(i, STEP).to_pylist(), known, words))
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                                              pa.array(map(vocabulary.decode, ids), pa.binary())], ["ids", "decoded"])


def encoded(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add `ids` (array of int), the tokens of `text`, and `decoded` (binary), what they decode to, to every row.

    The text is cut by the pattern SPLIT, and the UTF-8 bytes of each part are
    merged by rank. No special tokens are added, and their strings in a text are
    ordinary text. `ranks_path` is read once, where the job is started. Null and
    empty texts have no tokens. Columns already named `ids` or `decoded` are
    replaced. Both columns come from one pass, so that a task needs one worker.
    """
    built = Vocabulary(read_ranks(ranks_path))
    shared = docs.sparkSession.sparkContext.broadcast((built.ranks, built.table))

    @F.arrow_udf("ids array<int>, decoded binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encode_batches(Vocabulary(*shared.value), batches)

    return docs.withColumn("_encoded", encode("text")).withColumns(
        {"ids": F.col("_encoded.ids"), "decoded": F.col("_encoded.decoded")}).drop("_encoded")


def decoder(spark: SparkSession, ranks_path: str):
    """A function of a column of ids that gives the bytes they stand for (binary; empty for null)."""
    tokens = spark.sparkContext.broadcast({rank: token for token, rank in read_ranks(ranks_path).items()})

    @F.pandas_udf("binary")
    def decode(column: pd.Series) -> pd.Series:
        token = tokens.value.__getitem__
        return pd.Series([b"" if ids is None else b"".join(map(token, ids.tolist())) for ids in column], dtype=object)

    return decode
