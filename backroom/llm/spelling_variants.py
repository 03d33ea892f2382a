"""Groups words of a corpus with the more frequent words that differ from them by one letter."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backroom.llm.common import mix
from backroom.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)])    # what words consist of
SHORTEST, RAREST = 5, 3      # letters and occurrences a word must have
BITS = 24                    # filter bits for each word
WINDOW_BLOCKS = 1 << 22      # 64-bit blocks of the filter that are broadcast at once (32 MB)
WORDS_PER_TASK = 20_000

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = np.uint64(pow(BASE, -1, 1 << 64))
VALUES = np.random.default_rng(20240301).integers(1, 1 << 63, 256, dtype=np.uint64)


def vocabulary(docs: DataFrame) -> DataFrame:
    """Words of at least 5 letters that occur at least 3 times, with their number of occurrences n."""
    found = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"[a-zÀ-ÿ]{{{SHORTEST},}}"), 0)
    return docs.select(F.explode(found).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= RAREST)


class Spelled:
    """Letters of a batch of words side by side, with hashes from which those of all edits follow.

    A word's hash is the sum of its letters' values, each times a power of an odd
    base, so changing or deleting a letter changes it by known amounts.
    """

    def __init__(self, words: pa.Array):
        self.letters = np.frombuffer("".join(words.to_pylist()).encode("latin-1"), np.uint8)
        self.lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        starts = np.cumsum(self.lengths) - self.lengths
        self.word = np.repeat(np.arange(len(words)), self.lengths)
        self.place = np.arange(len(self.letters)) - starts[self.word]
        powers = np.full(int(self.lengths.max(initial=1)), BASE, np.uint64)
        powers[0] = 1
        self.power = np.cumprod(powers)[self.place]
        terms = VALUES[self.letters] * self.power
        upto = np.cumsum(terms)
        before = np.append(np.uint64(0), upto)[starts]
        self.sums = np.append(np.uint64(0), upto)[starts + self.lengths] - before
        self.through = upto - before[self.word]            # sum of the word's letters up to this one
        self.terms = terms

    def keys(self) -> np.ndarray:
        return mix(self.sums)

    def edits(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Word numbers, lengths and hashes of edits: deletions, then replacements by each later letter.

        These meet every pair of near words once, from the longer word or from the
        one with the smaller letter.
        """
        # Deleting either of two equal neighbours gives the same word.
        new = np.flatnonzero((self.place == 0) | (self.letters != np.roll(self.letters, 1)))
        word = self.word[new]
        without = self.through[new] - self.terms[new] + (self.sums[word] - self.through[new]) * BASE_INVERSE
        yield word, self.lengths[word] - 1, mix(without)
        for letter in LETTERS:
            smaller = np.flatnonzero(self.letters < letter)
            word = self.word[smaller]
            changed = self.sums[word] + (VALUES[letter] - VALUES[self.letters[smaller]]) * self.power[smaller]
            yield word, self.lengths[word], mix(changed)


class Layout:
    """Places of all lengths' filters in one row of 64-bit blocks, sized by the number of words of each length."""

    def __init__(self, words_by_length: dict[int, int]):
        self.lengths = np.array(sorted(words_by_length), np.int64)
        sizes = np.array([math.ceil(words_by_length[n] * BITS / 64) for n in self.lengths.tolist()], np.uint64)
        self.sizes = np.append(sizes, np.uint64(0))
        self.starts = np.append(np.uint64(0), np.cumsum(sizes)).astype(np.int64)
        self.blocks = int(self.starts[-1])

    def find(self, lengths: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Block and bits of each key; the block is -1 if no word has that length."""
        shard = np.searchsorted(self.lengths, lengths)
        known = np.append(self.lengths, -1)[shard] == lengths
        block = ((keys >> np.uint64(32)) * self.sizes[shard] >> np.uint64(32)).astype(np.int64) + self.starts[shard]
        bits = np.zeros(len(keys), np.uint64)
        for shift in (0, 6, 12, 18, 24):
            bits |= np.uint64(1) << ((keys >> np.uint64(shift)) & np.uint64(63))
        return np.where(known, block, -1), bits


def _filter(words: DataFrame, layout: Layout) -> DataFrame:
    """The filter's non-empty blocks: block, bits."""
    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spelled = Spelled(batch.column(0))
            block, bits = layout.find(spelled.lengths, spelled.keys())
            yield pa.RecordBatch.from_pydict({"block": block, "bits": bits.view(np.int64)})

    return words.select("word").mapInArrow(put, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits"))


def _candidates(words: DataFrame, layout: Layout) -> DataFrame:
    """Hashes of words and of their edits that pass the filter: key, near_key.

    The filter is broadcast in windows of bounded size, each probed by all words.
    """
    context = words.sparkSession.sparkContext
    blocks = materialize(_filter(words, layout), "spelling-filter")
    parts = []
    for low in range(0, layout.blocks, WINDOW_BLOCKS):
        high = min(low + WINDOW_BLOCKS, layout.blocks)
        window = np.zeros(high - low, np.uint64)
        rows = blocks.where(F.col("block").between(low, high - 1)).toPandas()
        window[rows["block"].to_numpy() - low] = rows["bits"].to_numpy().view(np.uint64)
        shared = context.broadcast(window)

        def probe(batches: Iterator[pa.RecordBatch], low=low, high=high, shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                spelled = Spelled(batch.column(0))
                keys = spelled.keys()
                for word, lengths, edited in spelled.edits():
                    block, bits = layout.find(lengths, edited)
                    inside = np.flatnonzero((block >= low) & (block < high))
                    passed = inside[shared.value[block[inside] - low] & bits[inside] == bits[inside]]
                    yield pa.RecordBatch.from_pydict({"key": keys[word[passed]].view(np.int64),
                                                      "near_key": edited[passed].view(np.int64)})

        parts.append(materialize(words.select("word").mapInArrow(probe, "key long, near_key long"), "spelling-candidates"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one inserted, deleted or replaced letter apart, in both directions.

    `words` has the columns word and n. Returns word, near and near_n.
    """
    total = words.count()
    counts = dict(words.groupBy(F.length("word")).count().collect())
    spread = words.repartition(max(words.sparkSession.sparkContext.defaultParallelism, math.ceil(total / WORDS_PER_TASK)), "word")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(Spelled(batch.column(0)).keys().view(np.int64))],
                                             ["word", "n", "key"])

    keyed = materialize(spread.select("word", "n").mapInArrow(hashed, "word string, n long, key long"), "spelling-words")
    if not total:
        return keyed.select("word", F.col("word").alias("near"), F.col("n").alias("near_n"))
    found = _candidates(keyed, Layout(counts))
    other = keyed.select(F.col("key").alias("near_key"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    # The hashes bring together words of the vocabulary only; the words themselves decide.
    pairs = found.join(other, "near_key").join(keyed, "key").where(F.levenshtein("word", "near", 1) == 1)
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"),
                                                                F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word reached from each word through its form, that word's form, and so on: word, root.

    Every round doubles the steps taken. Counts at least double with each step,
    so there are few.
    """
    reached = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = materialize(reached.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                         F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")
        reached = reached.select("word", "root")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The words of a corpus with the more frequent word each is probably a variant of.

    Words are longest runs of the letters A-Z, a-z and U+00C0 to U+00FF in the
    column `text`, with A-Z in lower case, of at least 5 letters and 3 occurrences.
    Returns word, n (occurrences), n_near (words of the list one inserted, deleted
    or replaced letter away), form (the most frequent of these, of equals the first
    in code-point order, if it is at least twice as frequent as the word, else
    null), form_n (its occurrences) and root (where following forms ends; the word
    itself without form).

    All possible edits of a word are looked up in a Bloom filter of the whole
    vocabulary, sharded by length; only those that pass are joined with the
    vocabulary, which removes the false ones.

    Null and empty texts hold no words; other columns are ignored. Repeated rows
    count each time. Without words the result is empty.
    """
    words = materialize(vocabulary(docs), "vocabulary")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    frequent = -F.col("best.rank") >= 2 * F.col("n")
    forms = materialize(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.rank")).alias("form_n")), "spelling-forms")
    return forms.join(_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
