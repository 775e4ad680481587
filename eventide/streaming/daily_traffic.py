"""A daily traffic table over click files, which may arrive in any order and years late.

Each micro-batch adds the visits (user and day) of its files to a table and derives from it by how
much the figures of each day change.  A user is new on the first day of all visits; if an
earlier one turns up later, the user moves to that day.  Stored visits are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.windows import window_start
from eventide.sources.files import parse_click_lines
from eventide.streaming.carried import CarriedTables, start

DAY = 86_400_000
VISITS = "day_start_ms long, user string, pv long"


def start_daily_traffic(lines: DataFrame, folder: str, every: str | None = None) -> StreamingQuery:
    """Load click lines (``value``, ``path``) as their files arrive; lines that are no clicks are quarantined."""

    def step(batch: DataFrame, batch_id: int, tables: CarriedTables) -> None:
        spark = batch.sparkSession
        parsed = parse_click_lines(batch)
        tables.write(parsed.where("reason IS NOT NULL").select("path", "value", "reason"), "quarantine", batch_id)
        clicks = parsed.where("reason IS NULL").withColumn("day_start_ms", window_start("ts_ms", DAY))
        visits = tables.write(clicks.groupBy("day_start_ms", "user").agg(F.count("*").alias("pv")), "visits", batch_id)

        earlier = spark.createDataFrame([], VISITS)
        if batch_id:
            earlier = tables.all(spark, "visits").where(F.col("batch_id") < batch_id).drop("batch_id")
            earlier = earlier.join(visits.select("user").distinct(), "user", "left_semi")
        known = earlier.select("day_start_ms", "user").distinct().withColumn("known", F.lit(True))
        views = visits.join(known, ["day_start_ms", "user"], "left").groupBy("day_start_ms").agg(
            F.sum("pv").alias("pv"), F.count_if(F.col("known").isNull()).alias("uv"), F.lit(0).cast("long").alias("new_uv"))

        first = visits.groupBy("user").agg(F.min("day_start_ms").alias("now")).join(
            earlier.groupBy("user").agg(F.min("day_start_ms").alias("before")), "user", "left")
        moved = first.where("before IS NULL OR now < before").select(F.explode(F.array(
            F.struct(F.col("now").alias("day_start_ms"), F.lit(1).alias("n")),
            F.struct(F.col("before").alias("day_start_ms"), F.lit(-1).alias("n")))).alias("x")).select("x.*")
        news = moved.where("day_start_ms IS NOT NULL").groupBy("day_start_ms").agg(F.sum("n").alias("new_uv"))
        zero = F.lit(0).cast("long")
        tables.write(views.unionByName(news.select("day_start_ms", zero.alias("pv"), zero.alias("uv"), "new_uv")), "changes", batch_id)

    return start(lines, folder, step, every)


def daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Page views, visitors and first-time visitors of each day so far."""
    return CarriedTables(folder).all(spark, "changes").groupBy("day_start_ms").agg(
        *(F.sum(name).alias(name) for name in ("pv", "uv", "new_uv")))


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that are no clicks, with the path of their file and the reason."""
    return CarriedTables(folder).all(spark, "quarantine").drop("batch_id")
