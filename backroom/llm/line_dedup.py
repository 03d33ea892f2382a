"""Removal of passages that repeat across a corpus, found by content-defined chunks of words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backroom.llm.common import BYTE_VALUES, slice_hashes, small_side, text_key
from backroom.operators.ids import rank_in_order
from backroom.session import Scratch, materialize

_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
_BATCH_BYTES = 1 << 19
_WHOLE = -1       # in place of a run's first word: the whole text


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets in UTF-8 bytes where words start and stop.

    Words are parted by white space. Chinese and Japanese are written without
    it, so each of their characters is a word, with the marks that follow it.
    """
    inked = ~_SPACE[data]
    starts = inked.copy()
    starts[1:] &= ~inked[:-1]
    wide = (data >= 0xE3) & (data <= 0xE9)      # first bytes of U+3000 to U+9FFF
    if wide.any():
        marks = np.zeros(len(data), bool)
        marks[:-1] = (data[:-1] == 0xE3) & (data[1:] == 0x80) | (data[:-1] == 0xEF) & (data[1:] == 0xBC)
        starts |= wide & ~marks
        starts[3:] |= inked[3:] & (wide | marks)[:-3] & ~marks[3:]
    stops = inked.copy()
    stops[:-1] &= ~inked[1:] | starts[1:]
    return np.flatnonzero(starts), np.flatnonzero(stops) + 1


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def chunk_of_runs(texts: list[bytes], width: int, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """For each word of some texts its text's number, and the chunk of the run of `min_words` words it starts.

    A run's chunk is the one with the smallest hash among all `width` words in
    a row inside the run, so equal runs have equal chunks, whatever surrounds
    them, and neighbouring runs mostly share theirs. It is 0 where the text ends
    before the run does.
    """
    data = np.frombuffer(b"".join(x + b"\n" for x in texts), np.uint8)
    starts, stops = word_bounds(data)
    text = np.searchsorted(np.cumsum([len(x) + 1 for x in texts]), starts, "right")
    chunk = np.zeros(len(text), np.uint64)
    n = len(text) - min_words + 1
    if n > 0:
        at = np.arange(len(text) - width + 1)
        hashes = slice_hashes(slice_hashes(BYTE_VALUES[data], starts, stops), at, at + width)
        least = np.maximum(_least(hashes, min_words - width + 1), 1)
        chunk[:n] = np.where(text[:n] == text[min_words - 1:], least, 0)
    return text, chunk.view(np.int64)


def _chunks(width: int, min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x or b"" for x in batch["text"].to_pylist()]
            parts = np.cumsum([len(x) for x in texts]) // _BATCH_BYTES
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(parts)) + 1):
                if not len(part):
                    continue
                text, chunk = chunk_of_runs([texts[i] for i in part], width, min_words)
                heads = np.flatnonzero(np.diff(chunk, prepend=0))
                # More neighbours than one chunk can serve: it occurs again among them.
                times = 1 + (np.diff(heads, append=len(chunk)) > min_words - width + 1)
                heads = np.repeat(heads, times)
                heads = heads[chunk[heads] != 0]
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].take(pa.array(part[text[heads]])), pa.array(chunk[heads])], ["key", "chunk"])
    return run


def _digests(raw: bytes, starts: np.ndarray, stops: np.ndarray) -> bytes:
    """Joined 128-bit digests of the words start to stop of a text, without the white space between them."""
    data = np.frombuffer(raw, np.uint8)
    inked = ~_SPACE[data]
    begins = (np.cumsum(inked) - 1)[word_bounds(data)[0]]
    plain = memoryview(np.insert(data[inked], begins, 32))      # one space before each word
    begins = np.append(begins + np.arange(1, len(begins) + 1), len(plain) + 1)
    return b"".join(blake2b(plain[a:b], digest_size=16).digest()
                    for a, b in zip(begins[starts].tolist(), (begins[stops] - 1).tolist()))


def _digested(pick: Callable, min_words: int):
    """Digests of the passages that `pick` names in each text.

    `pick` takes a text and its row's `picked` list and returns, for each
    passage, its first word, how many runs of `min_words` words it holds, and
    their chunk.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, runs, chunks, digests, size = [], [], [], [], 0
            for i, row in enumerate(batch["row"].to_pylist()):
                raw = batch["text"][i].as_py()
                at, n, chunk = pick(raw, batch["picked"][i].values.to_numpy())
                digests.append(_digests(raw, at, at + n + (min_words - 1)))
                places.append((row << 32) + at)
                runs.append(n)
                chunks.append(chunk)
                size += len(at)
                if size > 100_000 or i == len(batch) - 1:
                    both = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                    columns = [*map(np.concatenate, (places, runs, chunks)), both[:, 0].copy(), both[:, 1].copy()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                     ["place", "runs", "chunk", "high", "low"])
                    places, runs, chunks, digests, size = [], [], [], [], 0
    return run


def _stretches(width: int, min_words: int):
    def pick(raw: bytes, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stretches of neighbouring runs that share a repeated chunk."""
        chunk = chunk_of_runs([raw], width, min_words)[1]
        at = np.flatnonzero(np.append(True, chunk[1:] != chunk[:-1]))
        n = np.diff(at, append=len(chunk))
        found = np.isin(chunk[at], repeated)
        return at[found], n[found], chunk[at[found]]
    return pick


def _single_runs(raw: bytes, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of the given stretches, one by one."""
    at = _unpacked(spans)
    return at, np.ones_like(at), np.zeros_like(at)


def _packed(place: Column, runs: Column) -> Column:
    """First word and number of runs of a stretch as one number."""
    return F.shiftleft(runs, 32).bitwiseOR(place.bitwiseAND(0xFFFFFFFF))


def _unpacked(spans: np.ndarray) -> np.ndarray:
    """First words of all runs of packed stretches, in order."""
    at, n = spans & 0xFFFFFFFF, spans >> 32
    return np.sort(np.repeat(at - np.cumsum(n) + n, n) + np.arange(n.sum()))


def _without(min_words: int):
    def cut(raw: bytes, at: np.ndarray) -> tuple[bytes, int]:
        """The text without the runs of words that start at `at`, and how many words went."""
        starts, stops = word_bounds(np.frombuffer(raw, np.uint8))
        if at[0] == _WHOLE:
            return b"", len(starts)
        at = _unpacked(at)
        new = np.flatnonzero(np.diff(at) > min_words) + 1
        first, after = at[np.append(0, new)], at[np.append(new - 1, len(at) - 1)] + min_words
        rest, done = [], 0
        for a, b in zip(first.tolist(), after.tolist()):
            start, stop = int(starts[a]) if a else 0, int(starts[b]) if b < len(starts) else len(raw)
            # Of the white space on both sides one stays: that with a line break, if any.
            if a and b < len(starts) and b"\n" in raw[stops[b - 1]:stop] and b"\n" not in raw[stops[a - 1]:start]:
                start, stop = int(stops[a - 1]), int(stops[b - 1])
            rest.append(raw[done:start])
            done = stop
        return b"".join([*rest, raw[done:]]), int((after - first).sum())

    def run(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        kept, removed = [], []
        for text, at in zip(texts, gone):
            words = 0
            if at is not None and text is not None:
                raw, words = cut(text.encode("utf-8", "surrogatepass"), at)
                text = raw.decode("utf-8", "surrogatepass")
            kept.append(text)
            removed.append(words)
        return pd.DataFrame({"text": kept, "removed_words": removed})
    return run


def _small_lists(stored: DataFrame, column: str, width: int) -> DataFrame:
    """Mark a stored table for broadcast if the lists in `column`, of `width` bytes an item, take at most 128 MB."""
    size = stored.agg(F.sum(F.size(column) * width + 64)).first()[0] or 0
    return F.broadcast(stored) if size <= 1 << 27 else stored


def without_repeated_passages(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """The documents with repeated passages removed from `text`, and `removed_words` (long).

    A passage is any run of `min_words` words or more, wherever it starts and
    stops in a line or sentence; white space between words does not count. Its
    first occurrence by doc_id stays and the others go whole, also those further
    down in the same document unless they overlap the first. Shorter ones stay,
    which spares licence notes and other short lines that many documents share.
    Each Chinese or Japanese character counts as a word.

    1. Rolling hashes over words choose chunks of about a third of that length
       by content (see `chunk_of_runs`), so that every repeated passage holds a
       repeated chunk.
    2. Neighbouring runs of `min_words` words with the same repeated chunk form a
       stretch. One that stood earlier, judged by the 128-bit digest of its
       text, goes whole.
    3. Only where a chunk stands in different surroundings, as at the ends of a
       passage, are the runs of its stretches compared one by one.

    Every word that is removed remains at an earlier place. Null, empty and
    shorter texts are returned as they are. Repeated rows (same doc_id and text)
    count as one document. All columns are returned.
    """
    width = (min_words + 2) // 3
    scratch = Scratch(docs.sparkSession, "repeated-passages")
    keyed = docs.select("doc_id", text_key().alias("key"), F.col("text").cast("binary").alias("text"))
    chunks = scratch.store(keyed.select("key", "text").mapInArrow(_chunks(width, min_words), "key long, chunk long"), "chunks")
    repeated = small_side(scratch.store(chunks.groupBy("chunk").count().where("count > 1").select("chunk"), "repeated"))
    found = scratch.store(chunks.join(repeated, "chunk").groupBy("key").agg(F.collect_set("chunk").alias("picked")), "found")

    # Rows are numbered by doc_id, those without one last, so that a place is a single number.
    rows = keyed.join(small_side(found.select("key")), "key", "left_semi").select(
        F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("order"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "key",
        F.unhex(F.sha2("text", 256)).alias("digest")).distinct()
    rows = scratch.store(rank_in_order(scratch.store(rows, "rows"), ["order", "no_id", "key"], "row")
                         .select("doc_id", "key", "digest", "row"), "numbered")
    # Of equal texts only the first is searched; the others go whole.
    searched = small_side(scratch.store(rows.groupBy("digest").agg(F.min("row").alias("row")).select("row"), "searched"))
    copies = rows.join(searched, "row", "left_anti").select("row", F.array(F.lit(_WHOLE).cast("long")).alias("at"))
    searched = scratch.store(rows.join(searched, "row").select("doc_id", "key", "row"), "searched-rows")

    def digested(picked: DataFrame, pick: Callable) -> DataFrame:
        """`picked` has doc_id, key, row and the list `picked`."""
        same_row = F.col("k.doc_id").eqNullSafe(F.col("p.doc_id")) & (F.col("k.key") == F.col("p.key"))
        return keyed.alias("k").join(picked.alias("p"), same_row).select("row", "text", "picked").mapInArrow(
            _digested(pick, min_words), "place long, runs long, chunk long, high long, low long")

    stretches = scratch.store(digested(_small_lists(scratch.store(searched.join(found, "key"), "picked-chunks"), "picked", 8),
                                       _stretches(width, min_words)), "stretches")
    same = ["chunk", "high", "low"]
    first = small_side(scratch.store(stretches.groupBy(*same).agg(F.min("place").alias("first")), "first-stretches"))
    stretches = scratch.store(stretches.join(first, same).select(
        "place", "runs", "chunk", (F.col("place") >= F.col("first") + min_words).alias("gone")), "judged-stretches")

    staying = stretches.where("not gone")
    unclear = small_side(scratch.store(
        staying.groupBy("chunk").agg(F.count("*").alias("n"), F.max("runs").alias("longest"))
        .where((F.col("n") > 1) | (F.col("longest") >= min_words)).select("chunk"), "unclear-chunks"))
    row, span = F.shiftright("place", 32).alias("row"), _packed(F.col("place"), F.col("runs")).alias("span")
    closer = staying.join(unclear, "chunk").groupBy(row).agg(F.collect_list(span).alias("picked"))
    runs = scratch.store(digested(_small_lists(scratch.store(searched.join(closer, "row"), "picked-stretches"), "picked", 8),
                                  _single_runs).select("place", "runs", "high", "low"), "runs")
    first = small_side(scratch.store(
        runs.groupBy("high", "low").agg(F.min("place").alias("first"), F.max("place").alias("last"))
        .where(F.col("last") >= F.col("first") + min_words).select("high", "low", "first"), "first-runs"))
    gone = (stretches.where("gone").select("place", "runs")
            .unionByName(runs.join(first, ["high", "low"]).where(F.col("place") >= F.col("first") + min_words).select("place", "runs"))
            .groupBy(row).agg(F.collect_list(span).alias("at")).unionByName(copies))
    gone = _small_lists(materialize(gone.join(small_side(rows), "row").select(F.struct("doc_id", "key").alias("_row"), "at"),
                                    "removed-passages"), "at", 8)
    scratch.clear()
    without = F.pandas_udf(_without(min_words), "text string, removed_words long")
    row = F.struct("doc_id", text_key().alias("key"))
    return (
        docs.withColumn("_row", row).alias("d")
        .join(gone.alias("g"), F.col("d._row").eqNullSafe(F.col("g._row")), "left")
        .withColumn("_new", without("d.text", "g.at"))
        .select(*(F.col("_new.text" if c == "text" else f"d.`{c}`").alias(c) for c in docs.columns if c != "removed_words"),
                "_new.removed_words")
    )
