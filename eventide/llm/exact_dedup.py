"""Exact duplicates of whole texts by sorting the contents.

Spark samples the texts for splitters, deals the rows into ranges of texts and sorts
each range, so that equal texts become neighbours; a window compares each text with
the one before it in full, counts the run and puts its largest id first.  A salt taken from the id is part of the sort
key.  It lets the splitters cut through a text that a large share of all rows has; the
runs of one text are then merged by its digest, with one row per run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.corpus import saved

# Runs into which the rows of one text may be cut.
SALTS = 1024
# Characters of a text that name its range.
HEAD = 48


def digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of a text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def exact_copies(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal if they are identical; null counts as empty.  Of equal texts the row with
    the largest ``doc_id`` stays, a null id being smaller than any other; of rows that
    repeat both id and text, one.  Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # Spark sends sampled keys to the driver, so a range is named by the start of its texts
    rows = rows.select("*", F.substring("text", 1, HEAD).alias("head"), F.xxhash64("text").alias("rest"),
                       F.pmod(F.hash("doc_id"), F.lit(SALTS)).alias("salt"))
    n = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    run = Window.partitionBy("head", "rest", "salt", "text")
    place = F.row_number().over(run.orderBy(F.desc_nulls_last("doc_id")))
    runs = saved(rows.repartitionByRange(n, "head", "rest", "salt").select(
        "doc_id", "salt", place.alias("place"), F.count("*").over(run).alias("n"), digest(F.col("text")).alias("text_sha256")))
    firsts = runs.where("place = 1")
    groups = firsts.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.sum("n").alias("group_size"),
                                              F.collect_list("salt").alias("salts"))
    # joined by salt as well, so that the rows of a common text do not meet in one task
    groups = groups.select("text_sha256", "keep_id", "group_size", F.explode("salts").alias("salt"))
    return (runs.join(groups, ["text_sha256", "salt"])
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("place") == 1)).alias("kept"),
                    "text_sha256"))


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``exact_copies`` keeps."""
    kept = exact_copies(docs).where("kept").select(
        F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_digest"))
    own = docs.withColumn("_digest", digest(F.coalesce("text", F.lit(""))))
    found = own.join(kept, own["doc_id"].cast("long").eqNullSafe(kept["_kept_id"])
                     & (own["_digest"] == kept["_kept_digest"]), "left_semi")
    return found.dropDuplicates(["doc_id", "_digest"]).select(*docs.columns)
