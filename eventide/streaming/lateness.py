"""Late-data routing on a stream, with the same per-row watermark as the batch job.

Spark's own watermark advances once per micro-batch and silently drops late
rows, so it can neither report allowed-late updates nor route too-late rows.
Here each micro-batch is classified in ``foreachBatch``: the largest event time
of all earlier batches is kept as a one-row state table per batch id, and
inside the batch a prefix maximum over ``seq`` adds the earlier rows of the
same batch.  Every row thus sees exactly the watermark it would see in arrival
order, whatever the batch boundaries.  Rows and state are written per batch id
with overwrite, so a replayed batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.lateness import classify_with_max_before, late_window_counts, with_max_before


def _prior_max(spark: SparkSession, state: str, batch_id: int):
    if batch_id == 0:
        return None
    row = spark.read.parquet(f"{state}/batch_id={batch_id - 1}").first()
    return None if row is None else row["max_ts"]


def route_late_rows(stream: DataFrame, out: str, checkpoint: str, size: int, delay: int, lateness: int,
                    available_now: bool = True) -> StreamingQuery:
    """Classify every arriving row as on_time / allowed / too_late and append it to ``out``/rows."""
    rows_out, state = f"{out}/rows", f"{out}/state"

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = _prior_max(spark, state, batch_id)
        m = with_max_before(batch)
        if prior is not None:
            m = m.withColumn("max_prev_ts", F.greatest("max_prev_ts", F.lit(prior).cast("long")))
        classified = classify_with_max_before(m, size, delay, lateness)
        (classified.drop("max_prev_ts").withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(rows_out))
        new_max = batch.agg(F.max("ts_ms").alias("m")).first()["m"]
        seen = [v for v in (prior, new_max) if v is not None]
        top = max(seen) if seen else None
        (spark.createDataFrame([(top,)], "max_ts long").write.mode("overwrite")
         .parquet(f"{state}/batch_id={batch_id}"))

    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def late_counts(spark: SparkSession, out: str, key: str) -> DataFrame:
    """Window results from the classified rows: close counts and allowed-late updates."""
    return late_window_counts(spark.read.parquet(f"{out}/rows"), key)


def too_late(spark: SparkSession, out: str) -> DataFrame:
    """The side output: rows beyond the allowed lateness, with their window."""
    return spark.read.parquet(f"{out}/rows").where(F.col("lateness") == "too_late")
