"""Quality rules for documents, ordered by what they reject for their cost."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backroom.session import materialize

BLANKS = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A condition on `text` and the base statistics under which a document is rejected."""

    name: str
    rejects: Column


def default_rules() -> list[Rule]:
    text, words = F.col("text"), F.col("n_words")
    capitals = F.length(F.regexp_replace(text, r"[^\p{Lu}]+", ""))
    lines = F.size(F.split(text, "\n"))
    return [
        Rule("symbols", F.col("n_symbols") > 0.1 * words),
        Rule("word_length", ~F.col("word_chars").between(2 * words, 20 * words)),
        Rule("repeated_lines", F.col("n_dup_lines") > 0.5 * lines),
        Rule("capitals", capitals > 0.5 * F.col("word_chars")),
        Rule("exclamations", F.regexp_count(text, F.lit("[!?]")) > 0.2 * words),
    ]


def _let(value: Column, body) -> Column:
    """`body(value)` with `value` computed once, whatever number of times the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(windows: Column) -> Column:
    """Words covered by windows that occur twice or more, from the windows' hashes.

    Sorting (hash, position) pairs brings equal windows together.
    """
    def covered(pairs: Column) -> Column:
        def same(k: Column) -> Column:
            return F.coalesce(F.get(pairs, k)["h"] == F.get(pairs, k + 1)["h"], F.lit(False))

        repeated = F.filter(pairs, lambda x, k: same(k) | same(k - 1))
        starts = F.transform(repeated, lambda x: x["i"])
        return _let(starts, lambda s: F.size(F.array_distinct(F.concat(
            s, F.transform(s, lambda i: i + 1), F.transform(s, lambda i: i + 2)))))

    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return _let(pairs, covered)


def base_statistics(docs: DataFrame) -> DataFrame:
    """Add BASE (all long) to every row; see `rule_verdicts` for their meaning."""
    text = F.coalesce("text", F.lit(""))
    out = docs.drop(*BASE).withColumn("_words", F.array_remove(F.split(text, BLANKS + "+"), ""))
    # Hashes of all runs of three words.
    count = F.greatest(F.size("_words") - 2, F.lit(0))
    runs = F.arrays_zip(*(F.slice("_words", i, count).alias(f"w{i}") for i in (1, 2, 3)))
    out = out.withColumn("_windows", F.transform(runs, lambda w: F.xxhash64(w["w1"], w["w2"], w["w3"])))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    has_repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    return out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": F.when(has_repeats, _repeat_words(F.col("_windows"))).otherwise(0).cast("long"),
    }).drop("_words", "_windows")


def by_benefit(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """Order rules by the share of sampled documents they reject per second they take."""
    benefit = {}
    for rule in rules:
        began = time.perf_counter()
        row = sample.agg(F.avg(F.coalesce(rule.rejects, F.lit(False)).cast("int"))).first()
        benefit[rule.name] = (row[0] or 0) / (time.perf_counter() - began)
    return sorted(rules, key=lambda r: -benefit[r.name])


def rule_verdicts(docs: DataFrame, rules: list[Rule] | None = None, sample_rows: int = 2000) -> DataFrame:
    """Judge every document by a fixed base test and a cascade of quality rules.

    `docs` has doc_id and text; all its columns stay, and these are added (a
    column that already has such a name is replaced):

    - n_words: words, that is runs of characters other than blanks; word_chars:
      their characters; n_symbols: characters of SYMBOLS; n_dup_lines: lines with
      a word that equal an earlier line; n_repeat_words: words in runs of three
      words that occur twice or more.
    - base_failed: fewer than 50 words, or over half of them in repeated runs.
    - kept: not base_failed and not rejected by a rule.

    On a sample of about `sample_rows` documents each rule's time and share of
    rejections are measured. The rules then run in the order of rejections per
    second, and a document leaves the cascade at the first rule that rejects it.
    The order changes the time taken, never the verdict. A rule whose condition
    is null does not reject. Null texts count as empty.
    """
    rules = default_rules() if rules is None else rules
    count = docs.count()
    sample = docs.select("text").sample(min(1.0, sample_rows / max(count, 1)), seed=1)
    ordered = by_benefit(materialize(base_statistics(sample), "rule-sample"), rules)
    passes = F.lit(True)
    for rule in reversed(ordered):
        passes = F.when(rule.rejects, False).otherwise(passes)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return base_statistics(docs).withColumn("base_failed", failed).withColumn(
        "kept", F.when(F.col("base_failed"), False).otherwise(passes))
