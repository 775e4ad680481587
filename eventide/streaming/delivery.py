"""Chunked delivery from a stream: chunks of ``size`` rows per writer, exactly once.

Rows are spread over a fixed number of writers by a hash of ``seq``.  Each
micro-batch (in ``foreachBatch``) takes the rows a writer still holds from
earlier batches (fewer than ``size``, kept in a state table per batch id),
adds its new rows in ``seq`` order, delivers every full chunk and keeps the
rest.  Outputs and state are written per batch id with overwrite, so a batch
replayed after a failure replaces what it wrote; nothing is lost or repeated.
``flush`` delivers the rows still held once the input has ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

STATE_SCHEMA = "writer int, seq long, user string, url string, ts_ms long, next_chunk long"


def _held(spark: SparkSession, state: str, batch_id: int) -> DataFrame:
    empty = spark.createDataFrame([], STATE_SCHEMA)
    if batch_id < 0:
        return empty
    return spark.read.schema(STATE_SCHEMA).parquet(f"{state}/batch_id={batch_id}")


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def deliver_stream(stream: DataFrame, out: str, checkpoint: str, writers: int = 8, size: int = 10,
                   available_now: bool = True) -> StreamingQuery:
    """Start the delivery query; chunks go to ``out``/chunks, held rows to ``out``/state."""
    chunks_out, state = f"{out}/chunks", f"{out}/state"

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        held = _held(spark, state, batch_id - 1)
        counters = held.groupBy("writer").agg(F.max("next_chunk").alias("base"))
        new = batch.select(F.pmod(F.xxhash64("seq"), F.lit(writers)).cast("int").alias("writer"),
                           "seq", "user", "url", "ts_ms")
        rows = held.where(F.col("seq").isNotNull()).drop("next_chunk").unionByName(new)
        w = Window.partitionBy("writer").orderBy("seq")
        numbered = (rows.withColumn("_i", F.row_number().over(w) - 1)
                        .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("writer")))
                        .join(counters, "writer", "left")
                        .withColumn("base", F.coalesce("base", F.lit(0)))
                        .withColumn("_c", (F.col("_i") / F.lit(size)).cast("long")))
        full = F.col("_c") < (F.col("_n") / F.lit(size)).cast("long")
        _write(numbered.where(full).select(
            F.format_string("w%03d-c%09d", F.col("writer"), F.col("base") + F.col("_c")).alias("chunk_id"),
            "seq", "user", "url", "ts_ms"), f"{chunks_out}/batch_id={batch_id}")
        keep = numbered.where(~full).select(
            "writer", "seq", "user", "url", "ts_ms",
            (F.col("base") + (F.col("_n") / F.lit(size)).cast("long")).alias("next_chunk"))
        # writers that delivered everything still need their chunk counter
        done = numbered.groupBy("writer").agg(
            F.max(F.col("base") + (F.col("_n") / F.lit(size)).cast("long")).alias("next_chunk"))
        # carry every writer's counter, also of writers without rows in this batch
        done = (done.join(counters, "writer", "full")
                    .select("writer", F.greatest(F.coalesce("next_chunk", F.lit(0)),
                                                 F.coalesce("base", F.lit(0))).alias("next_chunk")))
        marker = done.select("writer", F.lit(None).cast("long").alias("seq"), F.lit(None).cast("string").alias("user"),
                             F.lit(None).cast("string").alias("url"), F.lit(None).cast("long").alias("ts_ms"),
                             "next_chunk")
        _write(keep.unionByName(marker), f"{state}/batch_id={batch_id}")

    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def flush(spark: SparkSession, out: str) -> None:
    """At the end of input, deliver each writer's held rows as its last (partial) chunk."""
    state = f"{out}/state"
    ids = [int(p.split("=")[1]) for p in _list(spark, state) if p.startswith("batch_id=")]
    if not ids:
        return
    last = max(ids)
    held = _held(spark, state, last).where(F.col("seq").isNotNull())
    _write(held.select(F.format_string("w%03d-c%09d", F.col("writer"), F.col("next_chunk")).alias("chunk_id"),
                       "seq", "user", "url", "ts_ms"), f"{out}/chunks/batch_id=final")


def _list(spark: SparkSession, folder: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return [s.getPath().getName() for s in fs.listStatus(path)]


def delivered(spark: SparkSession, out: str) -> DataFrame:
    """Every delivered row with its chunk id."""
    return spark.read.parquet(f"{out}/chunks").drop("batch_id")
