"""N-gram Jaccard self-join of documents with Bayesian pruning of candidate pairs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backroom.llm.common import shingles, small_side, text_key, whole_groups
from backroom.operators.components import connected_components
from backroom.session import materialize

BANDS, ROWS = 24, 4          # at similarity 0.8, a pair shares no band with probability 3e-6
BLOCK = 256                  # members of a group that one task compares with another block
STEP = 16                    # MinHash values compared between two looks at the posterior
_seeds = np.random.default_rng(7).integers(1, 1 << 63, (2, BANDS * ROWS), dtype=np.uint64)
_MULTIPLY, _ADD = _seeds[0] | np.uint64(1), _seeds[1]


def minhash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """MinHash values of a non-empty shingle set, cut to 16 and to 32 bits."""
    low = hashes & np.uint64(0xFFFFFFFF)
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(low), 4096):
        np.minimum(least, (low[i:i + 4096, None] * _MULTIPLY + _ADD).min(axis=0), out=least)
    return (least >> np.uint64(48)).astype(np.uint16), least >> np.uint64(32)


def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """Fewest matches among the first n values that keep a pair alive, for each look.

    With a uniform prior on the similarity s, after m matches in n values
    P(s >= t) is the probability of at most m successes in n + 1 trials of
    chance t.
    """
    bounds = {}
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        reach, m = 0.0, -1
        while reach < tolerance:
            m += 1
            reach += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        bounds[n] = m
    return bounds


def alive_pairs(groups: np.ndarray, sides: np.ndarray, values: np.ndarray,
                bounds: dict[int, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one group that survive the incremental comparison.

    Rows are sorted by group. `sides` is 0 or 1 where a group holds two blocks
    of which only rows from different blocks meet, and -1 where all rows do.
    """
    left = np.arange(len(groups))
    for distance in range(1, len(groups)):
        left = left[left + distance < len(groups)]
        left = left[groups[left] == groups[left + distance]]
        if not len(left):
            return
        a = left[(sides[left] < 0) | (sides[left] != sides[left + distance])]
        matches = np.zeros(len(a), np.int32)
        for n, least in bounds.items():
            part = slice(n - STEP, n)
            matches += (values[a, part] == values[a + distance, part]).sum(axis=1, dtype=np.int32)
            alive = matches >= least
            a, matches = a[alive], matches[alive]
        if len(a):
            yield a, a + distance


def _values(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint16).reshape(len(column), BANDS * ROWS)


def _smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n rows, the first row of its connected component under the links a-b."""
    label = np.arange(n)
    while len(a):
        before = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if (label == before).all():
            break
    return label


def _blocks(members: DataFrame, group: str, order: str) -> DataFrame:
    """Split large groups: each pair of a group's blocks becomes a group `part` of its own.

    Adds `part` and `side` (see `alive_pairs`). Single members are dropped. A
    group of n members gives n * ceil(n / BLOCK) rows, never its pairs.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("n")).where("n > 1")
    split = (
        members.join(sizes, group)
        .withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
        .withColumn("own", F.pmod(F.xxhash64(order), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    return split.select(
        *members.columns,
        F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")).alias("part"),
        F.when(F.col("own") == F.col("other"), -1).otherwise((F.col("own") > F.col("other")).cast("int")).alias("side"),
    )


def _sorted_parts(rows: DataFrame) -> DataFrame:
    return rows.repartition("part").sortWithinPartitions("part")


def _signatures(width: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            nodes, values, bands = [], [], []
            for text in frame["text"]:
                found = shingles(text, width)
                if not len(found):
                    # No words: only an equal text is similar.
                    digest = hashlib.blake2b((text or "").encode("utf-8", "surrogatepass"), digest_size=8).digest()
                    nodes.append(int.from_bytes(digest, "little", signed=True))
                    values.append(None)
                    bands.append(None)
                    continue
                short, full = minhash(found)
                digest = hashlib.blake2b(found.tobytes(), digest_size=8).digest()
                nodes.append(int.from_bytes(digest, "little", signed=True))
                values.append(short.tobytes())
                keyed = full.reshape(BANDS, ROWS) * _MULTIPLY[:ROWS]
                keyed = (np.bitwise_xor.reduce(keyed ^ (keyed >> np.uint64(29)), axis=1) + np.arange(BANDS, dtype=np.uint64)) * _ADD[0]
                bands.append(keyed.view(np.int64))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "key": frame["key"], "node": nodes,
                                "signature": values, "bands": bands})
    return run


def _candidate_links(threshold: float, tolerance: float):
    bounds = least_matches(threshold, tolerance)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "part"):
            nodes = frame["node"].to_numpy()
            pairs = list(alive_pairs(frame["part"].to_numpy(), frame["side"].to_numpy(), _values(frame["signature"]), bounds))
            if pairs:
                label = _smallest_linked(len(frame), *map(np.concatenate, zip(*pairs)))
                linked = label != np.arange(len(frame))
                yield pd.DataFrame({"a": nodes[linked], "b": nodes[label[linked]]}).drop_duplicates()
    return run


def _verified_links(width: int, threshold: float, tolerance: float):
    bounds = least_matches(threshold, tolerance)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "part"):
            nodes, copies = frame["node"].to_numpy(), frame["copies"].to_numpy()
            pairs = list(alive_pairs(frame["part"].to_numpy(), frame["side"].to_numpy(), _values(frame["signature"]), bounds))
            if not pairs:
                continue
            a, b = map(np.concatenate, zip(*pairs))
            sets = {i: shingles(frame["text"].iat[i], width) for i in np.union1d(a, b)}
            words, codes = np.unique(np.concatenate(list(sets.values())), return_inverse=True)
            codes = dict(zip(sets, np.split(codes, np.cumsum([len(s) for s in sets.values()])[:-1])))
            seen, similar = np.zeros(len(words), bool), np.zeros(len(a), bool)
            order = np.argsort(a, kind="stable")
            for run_of in np.split(order, np.flatnonzero(np.diff(a[order])) + 1):
                own = codes[a[run_of[0]]]
                seen[own] = True
                for k in run_of:
                    other = codes[b[k]]
                    shared = np.count_nonzero(seen[other])
                    similar[k] = shared >= threshold * (len(own) + len(other) - shared)
                seen[own] = False
            a, b = a[similar], b[similar]
            links = np.bincount(a, copies[b], len(frame)) + np.bincount(b, copies[a], len(frame))
            label = _smallest_linked(len(frame), a, b)
            yield pd.DataFrame({"node": nodes, "root": nodes[label], "links": links.astype(np.int64)})[links > 0]
    return run


def similar_documents(docs: DataFrame, width: int = 5, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """Class and number of similar documents of every document.

    Two documents are linked if the Jaccard similarity of their sets of
    `width`-word shingles (see `common.shingles`) is at least `threshold`; a
    class is a connected component of these links. `docs` has doc_id and text;
    other columns are ignored.

    1. Each document gets MinHash values; documents with equal shingle sets
       become one node with a number of copies.
    2. Nodes sharing a band of MinHash values meet. The values of each pair are
       compared step by step, and the pair is dropped once the posterior
       probability of similarity >= `threshold` is below `tolerance`.
    3. Surviving links, kept as one link per node instead of all pairs, form
       clusters. Inside a cluster the comparison is repeated once per pair and
       the surviving pairs are verified on their whole shingle sets.

    Large buckets and clusters are split into blocks, so that no task holds more
    than two blocks, whatever the size of the group.

    Returns one row per input row: doc_id, key (hash of the text), class_id (the
    smallest doc_id of the class), links (long) and kept (true for the class's
    first document). Texts without words, null
    included, are similar only to equal texts; null counts as empty. Repeated
    rows count as copies of each other.
    """
    docs = docs.select("doc_id", text_key().alias("key"), "text")
    signed = materialize(
        docs.mapInPandas(_signatures(width), "doc_id long, key long, node long, signature binary, bands array<long>"),
        "minhash")
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    nodes = materialize(
        signed.groupBy("node").agg(F.count("*").alias("copies"), F.min(rank).alias("first"),
                                   F.min("key").alias("first_key"), F.first("signature").alias("signature"),
                                   F.first("bands").alias("bands")), "minhash-nodes")
    # Most bands belong to one node only; signatures join those that are left.
    banded = nodes.where("bands is not null").select("node", F.explode("bands").alias("band"))
    meeting = _blocks(banded, "band", "node").join(nodes.select("node", "signature"), "node")
    candidates = _sorted_parts(meeting.select("node", "signature", "part", "side")).mapInPandas(
        _candidate_links(threshold, tolerance), "a long, b long")
    clusters = materialize(connected_components(materialize(candidates, "minhash-links")), "minhash-clusters")

    members = small_side(materialize(
        clusters.join(nodes, "node").select("node", "root", "copies", "signature", "first_key"), "minhash-members"))
    texts = (
        docs.select(F.col("key").alias("first_key"), "text").join(members, "first_key")
        .dropDuplicates(["node"])
    )
    verified = materialize(
        _sorted_parts(_blocks(texts, "root", "node").drop("root", "first_key"))
        .mapInPandas(_verified_links(width, threshold, tolerance), "node long, root long, links long"), "similar-nodes")
    classes = connected_components(verified.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    known = (
        nodes.select("node", "copies", "first").join(links, "node", "left").join(classes, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    known = materialize(known, "node-classes")
    known = materialize(
        known.join(known.groupBy("root").agg(F.min("first").alias("stays")), "root")
        .select("node", "stays", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links")), "node-classes")
    return signed.select("doc_id", "key", "node").join(small_side(known), "node").select(
        "doc_id", "key", F.col("stays.doc_id").alias("class_id"), "links",
        (F.col("doc_id").eqNullSafe(F.col("stays.doc_id")) & (F.col("key") == F.col("stays.key"))).alias("kept"))


def one_of_each_class(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents without their near duplicates: one row of each class stays, with all its columns.

    It is the row with the smallest doc_id (rows without one come last), then
    with the smallest text hash. Of fully repeated rows one stays as well.
    """
    found = similar_documents(docs, width, threshold)
    found = materialize(found.groupBy("doc_id", "key", "kept").agg(F.count("*").alias("rows")), "similar-documents")
    keyed = docs.withColumn("_row", F.struct("doc_id", text_key().alias("key")))
    rows = F.struct("doc_id", "key").alias("_row")
    leaving = small_side(materialize(found.where("not kept or rows > 1").select(rows), "leaving-rows"))
    repeated = small_side(materialize(found.where("kept and rows > 1").select(rows), "repeated-rows"))

    def joined(side: DataFrame, how: str) -> DataFrame:
        return keyed.alias("d").join(side.alias("s"), F.col("d._row").eqNullSafe(F.col("s._row")), how)

    return (joined(leaving, "left_anti")
            .unionByName(joined(repeated, "left_semi").dropDuplicates(["_row"]))
            .drop("_row"))
