"""Sequence patterns over each key's events.

Patterns of adjacent rows become lookups of the previous rows in a key's
order, done with the skew-safe neighbour helper; "followed by" (skipping other
rows) becomes a running "latest matching row" in reverse order.  A small state
machine whose states only count a run of one event type reduces to the same
adjacency test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import Spec, keyed_neighbours, keyed_running, piece_of, seq_piece, time_piece


def consecutive(df: DataFrame, key: str, order: list[str], flag: Column, n: int,
                payload: list[str], piece: Column) -> DataFrame:
    """Every run of ``n`` adjacent rows (per key, in ``order``) whose ``flag`` is true.

    Runs overlap: ``n + 1`` flagged rows in a row give two matches.  The
    result has the last row's columns and ``prev1..prev{n-1}`` structs.
    """
    d = df.withColumn("_f", F.coalesce(flag, F.lit(False)))
    nb = keyed_neighbours(d, [key], order, piece, [*payload, "_f"], lags=n - 1)
    cond = F.col("_f")
    for k in range(1, n):
        cond = cond & F.coalesce(F.col(f"prev{k}")["_f"], F.lit(False))
    return nb.where(cond)


def fail_runs(logins: DataFrame, n: int = 3, fail: str = "fail", time_order: bool = True) -> DataFrame:
    """Matches of ``n`` adjacent failed logins per user.

    ``time_order`` orders by (ts_ms, seq) as an event-time pattern does;
    otherwise arrival order (seq) is used, as a state machine fed by the
    stream would see them.
    """
    is_fail = F.col("event_type") == F.lit(fail)
    if time_order:
        order, piece = ["ts_ms", "seq"], piece_of("ts_ms", time_piece(logins))
    else:
        order, piece = ["seq"], piece_of("seq", seq_piece(logins))
    return consecutive(logins, "user_id", order, is_fail, n, ["seq", "ts_ms", "ip_address"], piece)


def followed_by_within(df: DataFrame, key: str, start: Column, end: Column, within: int,
                       ts: str = "ts_ms", seq: str = "seq", piece_width: int | None = None) -> DataFrame:
    """For each ``start`` row, the first later ``end`` row of its key (others skipped).

    A match needs ``end.ts - start.ts < within``; otherwise the start times out.
    Scanning each key in reverse order, the first later end row is the latest
    end row seen so far, a running value computed in parallel pieces.
    """
    piece_width = piece_width or time_piece(df)
    d = df.withColumn("_is_start", F.coalesce(start, F.lit(False)))
    nxt = F.when(F.coalesce(end, F.lit(False)), F.struct(F.col(ts).alias("ts"), F.col(seq).alias("seq")))
    rev_pos = F.struct((-F.col(ts)).alias("a"), (-F.col(seq)).alias("b"))
    run = keyed_running(d, [key], rev_pos, piece_of(F.lit(0) - F.col(ts), piece_width),
                        [Spec("_next_end", "last_nonnull_before", nxt)])
    starts = run.where(F.col("_is_start"))
    paid = F.col("_next_end").isNotNull() & (F.col("_next_end")["ts"] - F.col(ts) < F.lit(within))
    return (starts.withColumn("status", F.when(paid, F.lit("paid")).otherwise(F.lit("timeout")))
                  .withColumn("end_ts_ms", F.when(paid, F.col("_next_end")["ts"]))
                  .withColumn("deadline_ms", F.col(ts) + F.lit(within))
                  .drop("_next_end", "_is_start"))
