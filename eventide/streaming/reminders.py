"""Reminders by the clock: sent when a user has put something off for too long.

The clock is the arrival time of the newest row.  Ticks of the machine's clock can be mixed in,
so that it moves on while nobody clicks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.ordered import TIME_PIECE, keyed_neighbours, piece_of
from eventide.streaming.carried import CarriedTables, start

CARTS = "user string, cart_ms long, seq long, next_ms long"


def clock_ticks(spark: SparkSession, per_second: int = 1) -> DataFrame:
    """A stream of the current time, as ``arrival_ms``."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", per_second).load()
    return ticks.select(F.unix_millis("timestamp").alias("arrival_ms"))


def start_cart_reminders(clicks: DataFrame, folder: str, wait: int, cart: str = "./cart", checkout: str = "./checkout",
                         ticks: DataFrame | None = None, every: str | None = None) -> StreamingQuery:
    """Remind each user ``wait`` ms after their last cart view, unless they check out before.

    A further cart view puts the reminder off, a checkout cancels it.  One that is due when such a
    row arrives has been sent and stays so.  Rows without a user only move the clock.
    """
    rows = clicks.select("user", "url", "seq", "arrival_ms")
    if ticks is not None:
        rows = rows.unionByName(ticks.select("arrival_ms"), allowMissingColumns=True)

    def step(batch: DataFrame, batch_id: int, tables: CarriedTables) -> None:
        spark = batch.sparkSession
        before = tables.clocks(spark, batch_id, "now")
        new = batch.where(F.col("user").isNotNull() & F.col("url").isin(cart, checkout)).select(
            "user", "arrival_ms", "seq", (F.col("url") == cart).alias("is_cart"))
        held = _pending(tables.before(spark, "carts", batch_id, CARTS), before["now"], wait).select(
            "user", F.col("cart_ms").alias("arrival_ms"), "seq", F.lit(True).alias("is_cart"))
        followed = keyed_neighbours(held.unionByName(new), ["user"], ["arrival_ms", "seq"], piece_of("arrival_ms", TIME_PIECE),
                                    ["is_cart"], leads=1)
        carts = tables.carry(followed.where("is_cart").select(
            "user", F.col("arrival_ms").alias("cart_ms"), "seq", F.col("next1.arrival_ms").alias("next_ms")), "carts", batch_id)
        now = tables.set_clocks(batch, batch_id, before, now="arrival_ms")
        due = carts.where(F.coalesce("next_ms", F.lit(now["now"]).cast("long")) >= F.col("cart_ms") + wait)
        tables.write(_reminders(due, wait), "reminders", batch_id)

    return start(rows, folder, step, every)


def _pending(carts: DataFrame, now: int | None, wait: int) -> DataFrame:
    """Cart views that nothing has followed and whose reminder is not due yet."""
    return carts.where(F.col("next_ms").isNull() & (F.col("cart_ms") + wait > F.lit(now).cast("long")))


def _reminders(carts: DataFrame, wait: int) -> DataFrame:
    return carts.select("user", "cart_ms", (F.col("cart_ms") + wait).alias("reminder_ms"))


def cart_reminders(spark: SparkSession, folder: str, wait: int, pending: bool = False) -> DataFrame:
    """The reminders sent so far; with ``pending`` also those that time alone will send."""
    tables = CarriedTables(folder)
    sent = tables.all(spark, "reminders").drop("batch_id")
    if not pending:
        return sent
    done = tables.last_batch(spark) + 1
    waiting = _pending(tables.before(spark, "carts", done, CARTS), tables.clocks(spark, done, "now")["now"], wait)
    return sent.unionByName(_reminders(waiting, wait))
