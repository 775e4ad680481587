"""From raw documents to training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes the documents that the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.corpus import read_table
from eventide.llm.decontamination import without_benchmark
from eventide.llm.exact_dedup import without_copies
from eventide.llm.near_dedup import without_near_copies
from eventide.llm.packing import pack
from eventide.llm.toxicity import train
from eventide.session import prepare, run_folder


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model does not take for toxic."""
    prepare(spark)
    model = train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score(F.col("text")) < 0.5)


def without_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    prepare(spark)
    return without_copies(docs)


def without_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    prepare(spark)
    return without_near_copies(docs)


def without_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no passage of a benchmark item occurs."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the remaining documents in sequences of at most 2048 tokens."""
    prepare(spark)
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", not_toxic),
    ("exact_dedup", without_equal_texts),
    ("near_dedup", without_similar_texts),
    ("decontamination", without_benchmark_texts),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written as Parquet and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
