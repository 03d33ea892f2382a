"""Stretches of words that repeat with a period, and texts without those repeats."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SHORTEST = 12                # words a run must have
BATCH_BYTES = 4 << 20        # text examined at once; a longer text is examined alone

RUN = T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                    T.StructField("period", T.LongType())])


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Suffix array of whole numbers, its inverse, and the ranks of all pieces of 1, 2, 4, ... numbers.

    Sorts by ever longer beginnings; suffixes already told apart are not sorted again.
    """
    n = len(words)
    order = np.argsort(words)
    levels = []
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1                                           # what lies behind the last suffix
    new = np.diff(words[order], prepend=words[order[:1]] - 1) != 0
    tied = np.arange(n)                                    # places of the array not settled yet
    first = np.flatnonzero(new)
    width = 1
    while True:
        # A group's rank is its first place, so settled ranks never change.
        rank[order[tied]] = tied[first[np.cumsum(new) - 1]]
        levels.append(rank[:n + 1].astype(np.int32))
        sizes = np.diff(np.append(first, len(tied)))
        open_ = np.repeat(sizes > 1, sizes)
        tied = tied[open_]
        if not len(tied):
            return order, rank[:n], levels
        at = order[tied]
        key = rank[at] * (n + 1) + rank[np.minimum(at + width, n)] + 1
        by = np.argsort(key)
        order[tied], key = at[by], key[by]
        new = np.diff(key, prepend=-1) != 0
        first = np.flatnonzero(new)
        width *= 2


def common_beginnings(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """How many numbers each suffix of the array shares with the one before it (0 for the first)."""
    n = len(order)
    shared = np.zeros(n, np.int64)
    level = levels[0]
    places = np.flatnonzero(level[order[1:]] == level[order[:-1]]) + 1
    left, right = order[places - 1].copy(), order[places].copy()
    for power in range(len(levels) - 1, -1, -1):
        level = levels[power]
        same = np.flatnonzero(level[left] == level[right])
        shared[places[same]] += 1 << power
        left[same] += 1 << power
        right[same] += 1 << power
    return shared


def intervals(shared: np.ndarray) -> tuple[np.ndarray, ...]:
    """Borders between neighbours with a common beginning: place, start of the left side, end of the right side.

    Both sides hold the suffixes around the border that share at least as much
    as the neighbours do. Where several borders of an interval are equally deep,
    the left side reaches to the interval's start, the right one to the next of them.
    """
    places = np.flatnonzero(shared)
    begin, end = [0] * len(places), [0] * len(places)
    depths = shared[places].tolist()
    growing: list[int] = []                                # borders whose right side has no end yet
    last = 0
    for i, place in enumerate(places.tolist()):
        if place != last + 1:
            while growing:                                 # the border between shares nothing
                end[growing.pop()] = last + 1
        begin[i] = place - 1
        while growing and depths[growing[-1]] >= depths[i]:
            inner = growing.pop()
            end[inner], begin[i] = place, begin[inner]
        growing.append(i)
        last = place
    for i in growing:
        end[i] = last + 1
    return places, np.array(begin, np.int64), np.array(end, np.int64)


def squares(order: np.ndarray, inverse: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods of all squares that cannot be moved one place to the right.

    Two suffixes `depth` apart that part exactly at that depth start such a
    square. For each border inside an interval, the suffixes of its smaller side
    look for a partner on the other side, so each suffix is examined at most
    log n times.
    """
    places, begin, end = intervals(shared)
    depth = shared[places]
    from_left = places - begin <= end - places
    low, size = np.where(from_left, begin, places), np.where(from_left, places - begin, end - places)
    other_low, other_high = np.where(from_left, places, begin), np.where(from_left, end, places)
    starts, periods = [], []
    # In portions, since there can be n log n suffixes to examine.
    total = np.cumsum(size)
    cuts = np.searchsorted(total, np.arange(0, (total[-1] if len(total) else 0) + 1, 1 << 21)) if len(total) else []
    for a, b in zip(cuts, [*cuts[1:], len(size)]):
        count = size[a:b]
        border = np.repeat(np.arange(a, b), count)
        suffix = order[np.arange(len(border)) - np.repeat(np.cumsum(count) - count, count) + low[border]]
        for way in (1, -1):
            partner = suffix + way * depth[border]
            inside = np.flatnonzero((partner >= 0) & (partner < len(order)))
            place = inverse[partner[inside]]
            hit = inside[(place >= other_low[border[inside]]) & (place < other_high[border[inside]])]
            starts.append(np.minimum(suffix[hit], partner[hit]))
            periods.append(depth[border[hit]])
    return np.concatenate([np.empty(0, np.int64), *starts]), np.concatenate([np.empty(0, np.int64), *periods])


def runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end (exclusive) and smallest period of every maximal run of SHORTEST numbers or more, in order of start."""
    if len(words) < SHORTEST:
        return (np.empty(0, np.int64),) * 3
    order, inverse, levels = suffix_array(words)
    start, period = squares(order, inverse, common_beginnings(order, levels))
    found = []
    by = np.lexsort((period, start + 2 * period))
    start, period = start[by], period[by]
    while len(start):
        # Rotate the shortest square at each end to the left as far as its period holds.
        end = start + 2 * period
        shortest = np.flatnonzero(np.diff(end, prepend=-1))
        begin, apart = start[shortest], period[shortest]
        moving, step = np.arange(len(begin)), 8
        while len(moving):
            at = begin[moving, None] - 1 - np.arange(step)
            same = (at >= 0) & (words[np.maximum(at, 0)] == words[np.maximum(at, 0) + apart[moving, None]])
            whole = same.all(axis=1)
            begin[moving] -= np.where(whole, step, same.argmin(axis=1))
            moving, step = moving[whole], step * 2
        found.append(np.stack([begin, end[shortest], apart]))
        # Longer squares inside that run have a multiple of its period.
        reach = np.repeat(begin, np.diff(np.append(shortest, len(end))))
        start, period = start[start < reach], period[start < reach]
    begin, end, period = np.concatenate([np.empty((3, 0), np.int64), *found], axis=1)
    by = np.lexsort((period, begin))
    by = by[(end - begin)[by] >= SHORTEST]
    return begin[by], end[by], period[by]


def _examined(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Runs and shortened text of every text of a batch."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    lengths = split.value_lengths().to_numpy(zero_copy_only=False)
    words = split.flatten()
    text = np.repeat(np.arange(len(texts)), lengths)
    filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    words, text = words.filter(pa.array(filled)), text[filled]
    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    # Words of different texts differ, so that nothing repeats from one text into the next.
    start, end, period = runs(text * (len(words) + 1) + codes)
    inside = np.zeros(len(words) + 1, np.int64)
    np.add.at(inside, start + period, 1)
    np.add.at(inside, end, -1)
    kept = np.cumsum(inside[:-1]) == 0
    before = np.searchsorted(text, np.arange(len(texts) + 1))
    kept_before = np.append(0, np.cumsum(kept))[before]
    shortened = pc.binary_join(pa.ListArray.from_arrays(kept_before.astype(np.int32), words.filter(pa.array(kept))), " ")
    of = text[start] if len(start) else start
    found = pa.StructArray.from_arrays([pa.array(start - before[of]), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
    return pa.ListArray.from_arrays(np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32), found), shortened


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Add `runs` and `collapsed` to documents.

    Words are what white space (blank, tab, line ends, form feed) parts. A run is
    a longest stretch of at least 12 words that repeats with a period of at most
    half its length; `runs` lists start (number of its first word, from 0), length
    and smallest period, by start, then length. `collapsed` is the text without
    the repeats: the words outside runs and the first period of each run, joined
    by single blanks.

    Inside each task, texts are examined in batches through a suffix array. Runs
    are found from the squares at their right ends: pairs of suffixes as far apart
    as their common beginning is long.

    A null or empty text has no runs and collapses to an empty one. Other columns,
    repeated rows and their order in a partition are kept; existing columns named
    `runs` or `collapsed` are replaced. An empty table stays empty.
    """
    docs = docs.drop("runs", "collapsed")
    schema = T.StructType([*docs.schema.fields, T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])

    def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            at = 0
            while at < len(texts):
                limit = (size[at - 1] if at else 0) + BATCH_BYTES
                stop = max(at + 1, int(np.searchsorted(size, limit, side="right")))
                part = batch.slice(at, stop - at)
                found, collapsed = _examined(part.column("text"))
                yield pa.RecordBatch.from_arrays([*part.columns, found, collapsed], [*batch.schema.names, "runs", "collapsed"])
                at = stop

    return docs.mapInArrow(examine, schema)
