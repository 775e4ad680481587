"""Watermarks and late data, on tables that record arrival order.

A stream's watermark after some rows is ``max(ts) - delay - 1``: it belongs to
the whole stream, not to a key.  On a table with an arrival column ``seq`` the
watermark in force when a row arrives is therefore a running maximum over all
rows of smaller ``seq``, computed by ``stream_prefix`` in parallel pieces.

A window ``[start, end)`` closes once the watermark reaches ``end - 1``.  A row
whose window had closed before it arrived is late; with an allowed lateness it
may still update the window, and beyond it it goes to a side output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.ordered import stream_prefix
from eventide.operators.windows import with_tumbling


def with_max_before(df: DataFrame, seq: str = "seq", ts: str = "ts_ms",
                    out: str = "max_prev_ts") -> DataFrame:
    """Add the largest event time among rows that arrived strictly earlier."""
    return stream_prefix(df, seq, F.col(ts), "max", out, inclusive=False)


def watermark_trace(df: DataFrame, delay: int, seq: str = "seq", ts: str = "ts_ms") -> DataFrame:
    """Each row with the watermark at its arrival and how far it lags the newest time seen."""
    m = with_max_before(df, seq, ts)
    return m.select(seq, ts, (F.col("max_prev_ts") - F.lit(delay + 1)).alias("watermark_ms"),
                    (F.col("max_prev_ts") - F.col(ts)).alias("lag_ms"))


def on_time(max_prev: str, window_end: str, delay: int):
    """True when the window had not closed when the row arrived (watermark < end - 1)."""
    wm = F.col(max_prev) - F.lit(delay + 1)
    return F.col(max_prev).isNull() | (wm < F.col(window_end) - F.lit(1))


def bounded_window_count(df: DataFrame, keys: Sequence[str], size: int, delay: int,
                         seq: str = "seq", ts: str = "ts_ms") -> DataFrame:
    """Tumbling counts per key that drop rows arriving after their window closed."""
    m = with_tumbling(with_max_before(df, seq, ts), ts, size)
    kept = m.where(on_time("max_prev_ts", "window_end_ms", delay))
    return (kept.groupBy(*keys, "window_start_ms", "window_end_ms")
                .agg(F.count(F.lit(1)).alias("cnt")))


def classify_lateness(df: DataFrame, size: int, delay: int, lateness: int,
                      seq: str = "seq", ts: str = "ts_ms") -> DataFrame:
    """Add the tumbling window and ``lateness`` in {on_time, allowed, too_late} per row.

    The lateness of a row is judged by its window: with W the watermark before
    the row and E = end - 1, it is on time if W < E, too late if
    W >= E + lateness, and allowed otherwise.
    """
    return classify_with_max_before(with_max_before(df, seq, ts), size, delay, lateness, ts)


def classify_with_max_before(m: DataFrame, size: int, delay: int, lateness: int,
                             ts: str = "ts_ms") -> DataFrame:
    """``classify_lateness`` for rows that already carry ``max_prev_ts``."""
    m = with_tumbling(m, ts, size)
    wm = F.col("max_prev_ts") - F.lit(delay + 1)
    e = F.col("window_end_ms") - F.lit(1)
    cls = (F.when(F.col("max_prev_ts").isNull() | (wm < e), F.lit("on_time"))
             .when(wm >= e + F.lit(lateness), F.lit("too_late"))
             .otherwise(F.lit("allowed")))
    return m.withColumn("lateness", cls)


def late_window_counts(classified: DataFrame, key: str, seq: str = "seq") -> DataFrame:
    """Window results with allowed lateness.

    One ``close`` row per window with on-time rows (its on-time count), then one
    ``late`` row per allowed-late row carrying the updated count and its seq.
    Allowed-late rows of a window are numbered in arrival order; each window's
    late rows form one small group.
    """
    kept = classified.where(F.col("lateness") != F.lit("too_late"))
    grp = [key, "window_start_ms", "window_end_ms"]
    closes = (kept.where(F.col("lateness") == F.lit("on_time"))
                  .groupBy(*grp).agg(F.count(F.lit(1)).alias("cnt")))
    late = kept.where(F.col("lateness") == F.lit("allowed")).select(*grp, seq)
    late = late.join(closes.withColumnRenamed("cnt", "_base"), grp, "left")
    w = Window.partitionBy(*grp).orderBy(seq).rowsBetween(Window.unboundedPreceding, 0)
    late = late.select(*grp, F.lit("late").alias("kind"),
                       (F.coalesce("_base", F.lit(0)) + F.count(F.lit(1)).over(w)).alias("cnt"),
                       F.col(seq).alias("seq"))
    closes = closes.select(*grp, F.lit("close").alias("kind"), "cnt", F.lit(None).cast("long").alias("seq"))
    return closes.unionByName(late)


def too_late_rows(classified: DataFrame) -> DataFrame:
    """The side output: rows beyond the allowed lateness, with their window."""
    return classified.where(F.col("lateness") == F.lit("too_late")).drop("lateness", "max_prev_ts")
