"""Structured Streaming forms of the jobs.

Every job writes through ``foreachBatch`` into a folder partitioned by the
micro-batch id and overwrites only its own batch's partition, so a batch that
is replayed after a failure replaces its earlier output instead of adding to
it.  Together with the checkpoint this gives exactly-once results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.text import event_text
from eventide.operators.aggregates import tokens
from eventide.sources.files import FIELD_TRIM_PLAIN, parse_click_lines


def table_stream(spark: SparkSession, folder: str, file_glob: str, schema: str,
                 max_files: int | None = None) -> DataFrame:
    """Stream the Parquet tables of ``folder`` matching ``file_glob`` as they appear.

    A table is a single file or a folder of part files.
    """
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    # a name in braces is a pattern too, which a single file may match as well as a folder
    return r.parquet(f"{folder.rstrip('/')}/{{{file_glob}}}")


def _batch_writer(out: str, transform=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        df = transform(batch) if transform else batch
        (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out))
    return write


def start(df: DataFrame, out: str, checkpoint: str, mode: str, transform=None,
          available_now: bool = True, every: str | None = None) -> StreamingQuery:
    w = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
           .foreachBatch(_batch_writer(out, transform)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=every or "10 seconds")
    return w.start()


def finish(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait for an available-now query to drain its input.

    A query that fails raises its error here, and one that is not done after ``timeout_s``
    seconds is stopped and raises ``TimeoutError``, since its results are not complete.
    """
    try:
        done = query.awaitTermination(timeout_s)
    finally:
        query.stop()
    if timeout_s is not None and not done:
        raise TimeoutError(f"the query had input left after {timeout_s} s")


# ------------------------------------------------------------------ word count

def running_word_counts(lines: DataFrame, text: str = "value") -> DataFrame:
    """Streaming word counts (update mode emits the words a batch changed)."""
    return tokens(lines, text).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def latest_counts(spark: SparkSession, out: str) -> DataFrame:
    """The final table from an update-mode changelog: each word's count from its last batch."""
    changes = spark.read.parquet(out)
    return changes.groupBy("word").agg(F.max_by("cnt", "batch_id").alias("cnt"))


# ------------------------------------------------------------------ top-N per window

def windowed_top_n(clicks: DataFrame, key: str, size: str, slide: str, n: int,
                   delay: str = "0 seconds") -> DataFrame:
    """Counts per sliding window and key, emitted once when the watermark closes the window."""
    timed = clicks.where(F.col(key).isNotNull()).withColumn("et", F.timestamp_millis("ts_ms"))
    return (timed.withWatermark("et", delay)
                 .groupBy(F.window("et", size, slide).alias("w"), key)
                 .agg(F.count(F.lit(1)).alias("cnt")))


def rank_windows(key: str, n: int):
    """The foreachBatch step that ranks each closed window's counts."""
    def rank(batch: DataFrame) -> DataFrame:
        w = Window.partitionBy("w").orderBy(F.col("cnt").desc(), F.col(key).asc())
        ranked = batch.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
        return ranked.select(F.unix_millis(F.col("w.start")).alias("window_start_ms"),
                             F.unix_millis(F.col("w.end")).alias("window_end_ms"), key, "cnt",
                             F.col("rank").cast("int"))
    return rank


# ------------------------------------------------------------------ click lines to rolling files

def click_lines_to_text(values: DataFrame) -> DataFrame:
    """Parse message values as click lines and render the good ones as ``Event{...}`` text."""
    parsed = parse_click_lines(values.select("value"), trim_chars=FIELD_TRIM_PLAIN)
    good = parsed.where(F.col("reason").isNull())
    return good.select(event_text("user", "url", "ts_ms").alias("value"))


# ------------------------------------------------------------------ sessions

def sessions_stream(clicks: DataFrame, key: str = "user", gap: str = "5 minutes",
                    delay: str = "0 seconds") -> DataFrame:
    """Sessions per key with Spark's session windows, emitted when the watermark closes them.

    A session ends ``gap`` after its last row; rows exactly one gap apart share a session.
    """
    timed = (clicks.where(F.col(key).isNotNull()).withColumn("et", F.timestamp_millis("ts_ms"))
                   .withWatermark("et", delay))
    s = timed.groupBy(key, F.session_window("et", gap).alias("s")).agg(F.count(F.lit(1)).alias("cnt"))
    return s.select(key, F.unix_millis(F.col("s.start")).alias("session_start_ms"),
                    F.unix_millis(F.col("s.end")).alias("session_end_ms"), "cnt")


# ------------------------------------------------------------------ window folds

def window_fold_stream(clicks: DataFrame, size: str = "5 seconds", delay: str = "0 seconds") -> DataFrame:
    """Per user and tumbling window, the first click and all urls joined in arrival order,
    emitted once the watermark closes the window."""
    timed = (clicks.where(F.col("user").isNotNull()).withColumn("et", F.timestamp_millis("ts_ms"))
                   .withWatermark("et", delay))
    g = timed.groupBy("user", F.window("et", size).alias("w")).agg(
        F.min_by(F.struct(F.col("seq").alias("first_seq"), F.col("ts_ms").alias("first_ts_ms")),
                 F.col("seq")).alias("f"),
        F.collect_list(F.struct(F.col("seq").alias("s"), F.col("url").alias("u"))).alias("rows"))
    urls = F.array_join(F.transform(F.array_sort("rows"), lambda r: F.coalesce(r["u"], F.lit("null"))), "")
    return g.select("user", F.unix_millis(F.col("w.start")).alias("window_start_ms"),
                    F.unix_millis(F.col("w.end")).alias("window_end_ms"), "f.first_seq", "f.first_ts_ms",
                    urls.alias("urls"))


# ------------------------------------------------------------------ windowed counts

def windowed_counts_stream(clicks: DataFrame, key: str = "user", size: str = "10 seconds",
                           slide: str | None = None, delay: str = "0 seconds") -> DataFrame:
    """Rows per key and tumbling (or sliding) window, emitted once when the watermark closes it."""
    timed = (clicks.where(F.col(key).isNotNull()).withColumn("et", F.timestamp_millis("ts_ms"))
                   .withWatermark("et", delay))
    w = F.window("et", size, slide) if slide else F.window("et", size)
    g = timed.groupBy(key, w.alias("w")).agg(F.count(F.lit(1)).alias("cnt"))
    return g.select(key, F.unix_millis(F.col("w.start")).alias("window_start_ms"),
                    F.unix_millis(F.col("w.end")).alias("window_end_ms"), "cnt")
