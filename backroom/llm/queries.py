"""The corpus operators as jobs over a folder of tables: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backroom.llm import byte_bpe, chat_format, common, personal_data
from backroom.llm.decontamination import benchmark_leaks
from backroom.llm.line_dedup import without_repeated_passages
from backroom.llm.lm_scoring import cross_entropy_difference
from backroom.llm.ngram_join import similar_documents
from backroom.llm.periodic_runs import periodic_runs
from backroom.llm.quality_classifier import quality_scores
from backroom.llm.quality_rules import rule_verdicts
from backroom.llm.sharding import shard
from backroom.llm.vector_search import top_matches


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public tokenizer's file, by default in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Documents holding a benchmark item, with the item and its containment."""
    return benchmark_leaks(common.read(spark, root, "documents"), common.read(spark, root, "benchmark"))


def lm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Cross-entropy difference of every document; the target corpus is the documents labelled good."""
    good = common.read(spark, root, "labels").where("quality = 1 and toxic = 0")
    return cross_entropy_difference(common.read(spark, root, "documents"), good)


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Base statistics and verdict of the quality rules for every document."""
    return rule_verdicts(common.read(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def chats(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every conversation of a table of turns formatted for training, described by digests read back from the output.

    turns_sha256 covers the parsed turns, loss_chars and loss_sha256 the text
    decoded from the tokens under the loss mask.
    """
    path = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    with open(path, encoding="utf-8") as f:
        definition = turns.sparkSession.sparkContext.broadcast(f.read())

    def digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = chat_format.load_tokenizer(definition.value)
        for frame in frames:
            rows = []
            for conv_id, text, ids, mask in zip(frame["conv_id"], frame["formatted"], frame["ids"], frame["mask"]):
                parsed = chat_format.parse(text)
                learnt = "".join(chat_format.learnt_texts(ids, mask, tokenizer))
                rows.append((conv_id, len(parsed), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in parsed).encode()).hexdigest(),
                             len(learnt), hashlib.sha256(learnt.encode()).hexdigest(), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                              "formatted_chars"]).astype({"conv_id": "Int64"})

    return chat_format.formatted(turns, path).mapInPandas(
        digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard 0 to 15 and slot of every document, in a reproducible random order."""
    raw = F.coalesce("text", F.lit("")).cast("binary")
    rows = common.read(spark, root, "documents").select(
        "doc_id", (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"))
    return shard(rows, ["doc_id", "size", "text_crc32"], 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return quality_scores(common.read(spark, root, "documents"), common.read(spark, root, "labels")).select(
        "doc_id", "held_out", "score", "predicted")


def tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded into byte-level BPE tokens and decoded again, as digests."""
    path = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    return byte_bpe.encoded(common.read(spark, root, "documents").select("doc_id", "text"), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def private_spans(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data of every document, with counts by checked format."""
    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return personal_data.personal_data(common.read(spark, root, "documents")).select(
        "doc_id", *map(count, personal_data.FORMATS), _sha256(personal_data.written("base")).alias("base_sha256"),
        personal_data.written("spans").alias("spans"))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without passages that an earlier one holds."""
    return without_repeated_passages(common.read(spark, root, "documents").select("doc_id", "text"))


def similarity(spark: SparkSession, root: str) -> DataFrame:
    """Class of similar documents and number of links of every document."""
    return similar_documents(common.read(spark, root, "documents")).select("doc_id", "class_id", "links")


def runs(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, its longest one, and digests of all runs and of the shortened text.

    Of equally long runs the first counts, then the one with the smallest period.
    """
    lines = F.array_join(F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])), "")
    by_length = F.transform("runs", lambda r: F.struct((-r["length"]).alias("rank"), r["start"].alias("start"),
                                                       r["period"].alias("period"), r["length"].alias("length")))
    found = periodic_runs(docs.select("doc_id", "text")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.array_min(by_length).alias("longest"),
        _sha256(lines).alias("runs_sha256"), _sha256(F.col("collapsed")).alias("collapsed_sha256"))
    exponent = F.floor(1000 * F.col("longest.length") / F.col("longest.period"))
    return found.select("doc_id", "n_runs", "longest.start", "longest.length", "longest.period",
                        exponent.alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five highest-scoring other vectors of every fiftieth one."""
    return top_matches(common.read(spark, root, "embeddings"), "vec_id % 50 = 0")
