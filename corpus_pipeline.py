"""From raw documents to tokens: the corpus operators one after another.

    python -c "import corpus_pipeline as p; from backroom.session import build_session; \
               p.run(build_session(), '/data/corpus').write.parquet('/data/tokens')"
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backroom.llm import byte_bpe
from backroom.llm.common import read
from backroom.llm.decontamination import without_leaks
from backroom.llm.line_dedup import without_repeated_passages
from backroom.llm.ngram_join import one_of_each_class
from backroom.llm.quality_classifier import good_documents
from backroom.llm.queries import tokenizer_file
from backroom.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects."""
    return good_documents(docs, read(spark, sf_dir, "labels"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; n_chars follows the text."""
    cut = without_repeated_passages(docs).select(*docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return one_of_each_class(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(docs, read(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into token ids; `exact` tells whether the ids decode to the text again."""
    return byte_bpe.encoded(docs, tokenizer_file("byte_bpe_50k.tiktoken")).select(
        "doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("exact"))


STAGES = [
    ("quality", keep_good),
    ("passages", cut_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under `sf_dir`, storing the rows between them."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
