"""Benchmark decontamination: find short test items inside long documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backroom.llm.common import small_side, text_key
from backroom.session import materialize


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingled(rows: DataFrame, keys: list[str], width: int) -> DataFrame:
    """One row per `width`-word shingle of `text`: the keys, `h` and the words themselves."""
    words = rows.select(*keys, _words("text").alias("words"))
    count = F.greatest(F.size("words") - (width - 1), F.lit(0))
    shifted = words.select(*keys, *(F.slice("words", i + 1, count).alias(f"w{i}") for i in range(width)))
    parts = [f"w{i}" for i in range(width)]
    return (
        shifted.select(*keys, F.explode(F.arrays_zip(*parts)).alias("shingle"))
        .select(*keys, F.xxhash64(*(F.col(f"shingle.{p}") for p in parts)).alias("h"), "shingle")
    )


def _contained(docs: DataFrame, items: DataFrame, width: int, threshold: float) -> DataFrame:
    """Verified pairs of a document row (doc_id, key) and an item row (item_id, item_key)."""
    docs = docs.select("doc_id", text_key().alias("key"), "text")
    bench = materialize(
        _shingled(items.select("item_id", text_key().alias("item_key"), "text"), ["item_id", "item_key"], width)
        .dropDuplicates(["item_id", "item_key", "h"]), "benchmark-shingles")
    # 2^class <= shingles < 2^(class + 1)
    largest = F.pow(F.lit(2), F.floor(F.log2("shingles")) + 1) - 1
    sketch_size = F.floor(F.lit(1 - threshold) * largest + 1e-9) + 1
    in_order = F.array_sort(F.collect_list("h"))
    sketches = (
        bench.groupBy("item_id", "item_key").agg(in_order.alias("hashes"), F.count("*").alias("shingles"))
        .select("item_id", "item_key", "shingles", F.explode(F.slice("hashes", F.lit(1), sketch_size.cast("int"))).alias("h"))
    )
    sketches = small_side(materialize(sketches, "benchmark-sketches"))
    hits = materialize(
        _shingled(docs, ["doc_id", "key"], width).drop("shingle")
        .join(sketches, "h").select("doc_id", "key", "item_id", "item_key", "shingles").distinct(), "benchmark-hits")

    rows = small_side(materialize(hits.select("doc_id", "key").distinct(), "benchmark-hit-rows"))
    same_row = [F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")), F.col("d.key") == F.col("r.key")]
    found = docs.alias("d").join(rows.alias("r"), same_row, "left_semi")
    theirs = small_side(bench).select("item_id", "item_key", "h", F.col("shingle").alias("item_shingle"))
    shared = (
        _shingled(found, ["doc_id", "key"], width).join(theirs, "h")
        .where(F.col("shingle") == F.col("item_shingle"))
        .select("doc_id", "key", "item_id", "item_key", "h").distinct()
        .groupBy("doc_id", "key", "item_id", "item_key").agg(F.count("*").alias("shared"))
    )
    pair = [F.col(f"s.{c}").eqNullSafe(F.col(f"p.{c}")) for c in ("doc_id", "key", "item_id", "item_key")]
    return (
        shared.alias("s").join(hits.alias("p"), pair)
        .where(F.col("shared") >= threshold * F.col("shingles"))
        .select("s.*", "p.shingles")
    )


def benchmark_leaks(docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    `docs` has doc_id and text, `items` has item_id and text; other columns are
    ignored. An item is contained if at least `threshold` of its distinct
    `width`-word shingles (words are runs of letters and digits, in lower case)
    stand in the document.

    Items are partitioned by size. Each size class keeps a bottom-k MinHash
    sketch of its items: their k smallest shingle hashes, k being one more than
    the shingles that the class's largest item may miss. A document containing
    an item thus always holds part of its sketch, and only pairs with such a hit
    are verified, by comparing the words of all shingles. A document is never
    shuffled as a whole unless the sketches or hits outgrow a broadcast.

    Returns doc_id, item_id, shared, shingles (long) and containment (double),
    one row per pair. Null and empty texts and items of fewer than `width` words
    match nothing; repeated rows of a document or an item give one pair; rows
    that share a doc_id but not their text are judged one by one and the best
    match is reported.
    """
    return (
        _contained(docs, items, width, threshold).groupBy("doc_id", "item_id")
        .agg(F.max(F.struct((F.col("shared") / F.col("shingles")).alias("containment"), "shared", "shingles")).alias("best"))
        .select("doc_id", "item_id", "best.shared", "best.shingles", "best.containment")
    )


def without_leaks(docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns.

    Of rows sharing a doc_id only those go whose own text holds an item.
    """
    row = F.struct("doc_id", text_key().alias("key"))
    leaked = small_side(materialize(
        _contained(docs, items, width, threshold).select(F.struct("doc_id", "key").alias("row")).distinct(),
        "leaked-documents"))
    return (docs.withColumn("_row", row).alias("d")
            .join(leaked.alias("l"), F.col("d._row").eqNullSafe(F.col("l.row")), "left_anti").drop("_row"))
