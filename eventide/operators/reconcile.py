"""Reconciliation of two feeds of the same payments.

Rules, per order id, taking both feeds' rows together in (ts, seq) order with
the first feed first on full ties: each side holds at most one pending row; a
new row first expires a pending row more than ``within`` ms older; it then
matches a pending row of the other side, or supersedes a pending row of its
own side and waits itself.  Pending rows left at the end are unmatched.

Only the row right before a new row can still be pending (a pending row of the
other side would have matched it), so the whole state is one bit: whether the
previous row is pending.  With ``c_i`` = "row i has a previous row of the other
side at most ``within`` ms older", ``pending_i = not (pending_{i-1} and c_i)``:
inside a run of rows with ``c`` true the bit alternates, starting from a row
with ``c`` false.  That makes the fold a pair of running values (the row's
position and the position of the last row with ``c`` false), which the piece
scan computes in parallel even for an order id with very many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import Spec, keyed_neighbours, keyed_running, piece_of, time_piece


def reconcile(first: DataFrame, second: DataFrame, key: str = "order_id", names=("app", "gateway"),
              within: int = 5000, ts: str = "ts_ms", seq: str = "seq",
              piece_width: int | None = None) -> DataFrame:
    """One row per input row: key, side, seq, ts, status and partner_seq.

    status is ``matched``, ``superseded`` or ``<side>_only``.
    """
    a, b = names
    rows = (first.select(key, F.lit(a).alias("side"), F.lit(0).alias("_sr"), seq, ts)
            .unionByName(second.select(key, F.lit(b).alias("side"), F.lit(1).alias("_sr"), seq, ts)))
    order = [ts, seq, "_sr"]
    piece = piece_of(ts, piece_width or time_piece(rows))
    nb = keyed_neighbours(rows, [key], order, piece, ["side"], lags=1, leads=1)
    p, n = F.col("prev1"), F.col("next1")
    c = p.isNotNull() & (p["side"] != F.col("side")) & (F.col(ts) - p[ts] <= F.lit(within))
    nb = nb.withColumn("_c", c)
    # identical copies of a record differ only in ``_c``; the copy that can
    # match its predecessor must come first
    pos = F.struct(ts, seq, "_sr", (~F.col("_c")).alias("_nc"))
    idx = keyed_running(nb, [key], pos, piece, [Spec("_i", "count")])
    run = keyed_running(idx, [key], pos, piece,
                        [Spec("_k", "max", F.when(~F.col("_c"), F.col("_i")))])
    since = F.col("_i") - F.col("_k")
    matched_prev = F.col("_c") & (F.pmod(since - 1, F.lit(2)) == 0)
    nxt_matches = n.isNotNull() & (n[ts] - F.col(ts) <= F.lit(within)) & (n["side"] != F.col("side"))
    nxt_same = n.isNotNull() & (n[ts] - F.col(ts) <= F.lit(within)) & (n["side"] == F.col("side"))
    only = F.concat(F.col("side"), F.lit("_only"))
    status = (F.when(matched_prev, F.lit("matched"))
               .when(nxt_matches, F.lit("matched"))
               .when(nxt_same, F.lit("superseded"))
               .otherwise(only))
    partner = F.when(matched_prev, p[seq]).when(nxt_matches, n[seq])
    return run.select(key, "side", seq, ts, status.alias("status"), partner.cast("long").alias("partner_seq"))
