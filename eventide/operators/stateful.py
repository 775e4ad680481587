"""Keyed state and timers, expressed on tables that record arrival and event time.

Per-key state that only looks back (the previous row, a count, the first
value) is a running value of the piece scan.  Timers become rows at the timer
instant, one per key and instant.  The periodic report, a true recurrence, is
in ``eventide.operators.periodic``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import Spec
from eventide.operators.aggregates import seq_running


def keyed_profile(df: DataFrame, key: str = "user", seq: str = "seq") -> DataFrame:
    """Each row with the key's previous row, running count, first url and a count label."""
    run = seq_running(df, key, [Spec("prev_url", "prev", "url"), Spec("prev_ts_ms", "prev", "ts_ms"),
                                Spec("n", "count"), Spec("first_url", "first", "url")], seq)
    return run.withColumn("count_label", F.concat(F.lit("count: "), F.col("n").cast("string")))


def previous_with_ttl(df: DataFrame, key: str, value: str, clock: str, ttl: int,
                      seq: str = "seq") -> DataFrame:
    """The key's previous ``value``, forgotten once ``ttl`` ms of ``clock`` passed without rows."""
    run = seq_running(df, key, [Spec("_pv", "prev", value), Spec("_pc", "prev", clock)], seq)
    alive = F.col("_pc").isNotNull() & (F.col(clock) - F.col("_pc") < F.lit(ttl))
    return run.withColumn("prev_" + value, F.when(alive, F.col("_pv"))).drop("_pv", "_pc")


def timers(df: DataFrame, key: str, clock: str, delay: int) -> DataFrame:
    """One fired timer per key and instant, set ``delay`` ms after each row's ``clock``.

    Timers of a key at the same instant coincide; a distinct aggregation with
    map-side combining keeps a hot key cheap.
    """
    return (df.select(F.col(key), (F.col(clock) + F.lit(delay)).alias("timer_ms"))
              .distinct())
