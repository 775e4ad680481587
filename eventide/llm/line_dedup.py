"""Lines that many documents share, counted in levelled sorted runs.

Documents arrive in batches.  Each batch adds a run: its distinct lines as
hashes with the number of documents that have them, sorted by hash.  ``FANOUT`` runs of one level
are merged into one of the next, so a line is rewritten only a logarithmic number of
times and few runs have to be read.  A new batch is first merge-anti-joined with the runs: lines that they already
know to be common are not counted and written again.  Since a line counts over all batches, documents are
cleaned when the last one is in, by joining their lines with the merged runs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import run_folder

FANOUT = 4
BLANKS = " \t\n\v\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The form in which lines are compared: without blanks at both ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def _key_hash(key: Column) -> Column:
    """128 bits, so that different lines do not meet even in very large corpora."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit("line"), key).alias("b"))


class LineRuns:
    """Document counts of lines, kept as sorted runs below ``folder``.

    A line that ``enough`` documents of one run have is not counted any further.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, fanout: int = FANOUT, enough: int | None = None):
        self.spark, self.fanout, self.enough = spark, fanout, enough
        self.folder = folder or run_folder(spark, "line-runs")
        self.levels: list[list[str]] = []
        self.written = 0

    def _write(self, counts: DataFrame, level: int) -> None:
        path = f"{self.folder}/level={level}/run={self.written}"
        self.written += 1
        counts.sortWithinPartitions("line").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def _runs(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema("line struct<a: long, b: long>, n_docs long").parquet(*paths)

    def _merged(self, paths: list[str]) -> DataFrame:
        return self._runs(paths).groupBy("line").agg(F.sum("n_docs").alias("n_docs"))

    def add(self, docs: DataFrame, min_length: int = 1) -> None:
        """Add the lines of a batch of documents, and merge full levels."""
        lines = docs.select(F.explode(F.array_distinct(F.transform(
            F.split(F.coalesce("text", F.lit("")), "\n", -1), line_key))).alias("key"))
        counts = (lines.where(F.length("key") >= min_length).groupBy(_key_hash(F.col("key")).alias("line"))
                  .agg(F.count("*").alias("n_docs")))
        runs = [path for level in self.levels for path in level]
        if self.enough and runs:
            common = self._runs(runs).where(F.col("n_docs") >= self.enough).select("line")
            counts = counts.join(common.hint("merge"), "line", "left_anti")
        self._write(counts, 0)
        level = 0
        while level < len(self.levels) and len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)
            level += 1

    def frequent(self, min_docs: int) -> DataFrame:
        """Hashes of the lines that at least ``min_docs`` documents have."""
        if self.enough and min_docs > self.enough:
            raise ValueError(f"lines were only counted up to {self.enough} documents")
        paths = [path for level in self.levels for path in level]
        if not paths:
            return self.spark.createDataFrame([], "line struct<a: long, b: long>")
        return self._merged(paths).where(F.col("n_docs") >= min_docs).select("line")


@F.pandas_udf(T.StringType())
def _without_lines(text: pd.Series, dropped: pd.Series) -> pd.Series:
    """Texts without the lines at the given positions."""
    def clean(t: str, places) -> str:
        if places is None or not len(places):
            return t
        lines = np.array(t.split("\n"), dtype=object)
        return "\n".join(np.delete(lines, places))

    return pd.Series([clean(t, p) for t, p in zip(text, dropped)], dtype=object)


def drop_lines(docs: DataFrame, lines: DataFrame, min_length: int = 1) -> DataFrame:
    """Per row of ``docs``: doc_id, text without the given lines, n_lines and n_dropped.

    ``lines`` has the hashes of ``LineRuns.frequent``.  A null text is an empty one, with one
    empty line; rows that repeat an id are cleaned each by its own text.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))
    placed = docs.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n", -1)).alias("place", "value"))
    placed = placed.withColumn("key", line_key(F.col("value"))).where(F.length("key") >= min_length)
    found = (placed.select("doc_id", "text_hash", "place", _key_hash(F.col("key")).alias("line"))
             .join(lines, "line").groupBy("doc_id", "text_hash").agg(F.collect_set("place").alias("dropped")))
    joined = docs.alias("d").join(
        found.alias("f"), F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("d.text_hash") == F.col("f.text_hash")),
        "left")
    return joined.select(
        "d.doc_id", _without_lines("text", "dropped").alias("text"),
        F.size(F.split("text", "\n", -1)).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def drop_common_lines(spark: SparkSession, batches: list[DataFrame], min_docs: int = 10,
                      min_length: int = 1) -> DataFrame:
    """All documents of all batches without the lines that at least ``min_docs`` of them share.

    Lines shorter than ``min_length`` characters (without blanks at their ends) stay.
    """
    runs = LineRuns(spark, enough=min_docs)
    for batch in batches:
        runs.add(batch, min_length)
    whole = batches[0]
    for batch in batches[1:]:
        whole = whole.unionByName(batch)
    return drop_lines(whole, runs.frequent(min_docs), min_length)
