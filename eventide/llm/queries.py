"""The corpus operators applied to whole tables, with the settings used in production.

Each job takes a session and the folder that holds the tables.  Long results such as cleaned texts are
returned as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.collocations import collocations
from eventide.llm.corpus import read_table
from eventide.llm.decontamination import benchmark_overlap
from eventide.llm.exact_dedup import digest, exact_copies
from eventide.llm.lexical_search import ranked_documents
from eventide.llm.licenses import license_notices
from eventide.llm.line_dedup import drop_common_lines
from eventide.llm.near_dedup import near_duplicates
from eventide.llm.packing import pack
from eventide.llm.personal_data import KINDS, listed, personal_data
from eventide.llm.repeated_passages import without_repeats
from eventide.llm.token_counts import token_counts
from eventide.llm.toxicity import train

# Files of the table that make up one batch of arriving documents, at least.
BATCHES = 6


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them share, files arriving in batches."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    files = sorted(docs.inputFiles())
    size = -(-len(files) // BATCHES) or 1
    batches = [spark.read.schema(docs.schema).parquet(*files[i:i + size]) for i in range(0, len(files), size)]
    cleaned = drop_common_lines(spark, batches or [docs])
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest(F.col("text")).alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by three quarters or more."""
    return near_duplicates(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as token ids in sequences of at most 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, folder, "documents"), tokenizer)


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical texts and the one of each that stays."""
    return exact_copies(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document consists of ten-word passages of benchmark items."""
    found = benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        digest(names).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold personal data, or words that give it away."""
    found = personal_data(read_table(spark, folder, "documents"))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in KINDS]
    return found.select("doc_id", *counts, digest(listed(F.col("base"))).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 400-byte passages that occur more than once."""
    found = without_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs, read_table(spark, folder, "labels").where(~held_out))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def license_notices_found(spark: SparkSession, folder: str) -> DataFrame:
    """Which licence notices each document holds, and how much of them."""
    return license_notices(read_table(spark, folder, "documents"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best by shared terms."""
    return ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def phrases_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of two or three words that hold together best in each language."""
    return collocations(read_table(spark, folder, "documents"))


def tokens_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """The length of each document in tokens, and whether it is over 2048."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(read_table(spark, folder, "documents"), tokenizer)
