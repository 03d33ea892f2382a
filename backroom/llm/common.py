"""Shared pieces of the corpus operators: table reads, size-checked broadcasts, shingle hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table stored as `<root>/<name>.parquet` (a file or a folder)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def small_side(stored: DataFrame, max_rows: int = 4_000_000) -> DataFrame:
    """Mark a narrow stored table for broadcast if it has at most `max_rows` rows.

    `stored` must be a table read back from storage, so that counting it reads
    only file footers. A larger one is returned unmarked and joined by shuffle.
    """
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def text_key(text: Column | str = "text") -> Column:
    """64-bit hash of a text; with doc_id it names a row even where doc_ids repeat."""
    return F.xxhash64(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def whole_groups(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Re-cut frames of rows sorted by `key` so that no group of rows spans two frames."""
    rest = None
    for frame in frames:
        if rest is not None:
            frame = pd.concat([rest, frame], ignore_index=True)
        if frame.empty:
            continue
        keys = frame[key].to_numpy()
        cut = int(np.argmax(keys == keys[-1]))
        if cut:
            yield frame.iloc[:cut].reset_index(drop=True)
        rest = frame.iloc[cut:]
    if rest is not None and len(rest):
        yield rest.reset_index(drop=True)


# Polynomial hashing modulo 2^64: every byte value gets a random 64-bit number,
# the base is odd and therefore invertible, so the hash of any slice follows
# from two prefix sums.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {b: np.ones(1, np.uint64) for b in (_BASE, _BASE_INVERSE)}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def slice_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """64-bit hashes of the slices values[start:stop]; equal slices have equal hashes wherever they stand."""
    n = len(values)
    prefix = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _power(_BASE, n), out=prefix[1:])
    return mix((prefix[stops] - prefix[starts]) * _power(_BASE_INVERSE, n)[starts])


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the `width`-word shingles of a text.

    Words are lower-cased and parted by white space. A text with fewer words has
    one shingle of all its words; one without words has none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    data = np.frombuffer(" ".join(words).encode("utf-8", "surrogatepass"), np.uint8)
    gaps = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], gaps + 1])
    ends = np.concatenate([gaps, [len(data)]])
    span = min(width, len(starts)) - 1
    starts, ends = starts[: len(starts) - span], ends[span:]
    return np.unique(slice_hashes(BYTE_VALUES[data], starts, ends))
