"""Stream-stream joins with watermarks, so that Spark can drop join state it no longer needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _timed(df: DataFrame, ts: str, name: str, delay: str) -> DataFrame:
    return df.withColumn(name, F.timestamp_millis(ts)).withWatermark(name, delay)


def interval_join_stream(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                         left_ts: str, right_ts: str, lower: int, upper: int,
                         left_delay: str = "1 minute", right_delay: str = "1 minute") -> DataFrame:
    """Pairs with equal keys and ``left_ts + lower <= right_ts <= left_ts + upper`` as an append stream.

    The time bounds let Spark expire a row's state once the other side's
    watermark has passed its interval.
    """
    lt = _timed(left, left_ts, "_let", left_delay)
    rt = _timed(right, right_ts, "_ret", right_delay)
    cond = ((lt[left_key] == rt[right_key])
            & (rt["_ret"] >= lt["_let"] + F.expr(f"INTERVAL {lower} MILLISECONDS"))
            & (rt["_ret"] <= lt["_let"] + F.expr(f"INTERVAL {upper} MILLISECONDS")))
    return lt.join(rt, cond, "inner").drop("_let", "_ret")


def window_join_stream(left: DataFrame, right: DataFrame, key: str, size_ms: int,
                       delay: str = "1 minute", how: str = "inner") -> DataFrame:
    """Join rows of equal key in the same tumbling window, as an append stream.

    Outer forms emit the unmatched rows of a window once both watermarks have
    passed it.
    """
    def windowed(df, side):
        t = _timed(df, f"{side}_ts_ms", f"_{side}_et", delay)
        return t.withColumn("_w", F.window(f"_{side}_et", f"{size_ms} milliseconds"))
    lw, rw = windowed(left, "left"), windowed(right, "right")
    j = lw.join(rw, [key, "_w"], how)
    return j.select(key, F.unix_millis(F.col("_w.start")).alias("window_start_ms"),
                    F.unix_millis(F.col("_w.end")).alias("window_end_ms"),
                    "left_seq", "left_ts_ms", "right_seq", "right_ts_ms")


def full_history_join_stream(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join of two streams on ``key`` over their whole history.

    Without a watermark Spark keeps every row of both sides in the join state,
    so each pair is emitted once, as soon as its second row arrives.  The state
    grows with the key space; bound it with watermarks and a time condition
    when the business rule allows.
    """
    return left.join(right, key, "inner")
