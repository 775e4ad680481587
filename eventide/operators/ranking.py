"""Top-N per window, page extraction and ranked changelogs."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(counts: DataFrame, group: Sequence[str], score: str, tie: str | None, n: int,
          rank: str = "rank") -> DataFrame:
    """Keep the ``n`` best rows per group: score descending, then ``tie`` ascending.

    The filter sits right on ``row_number`` so that Spark limits each group
    before the shuffle as well as after it.
    """
    order: list[Column] = [F.col(score).desc()]
    if tie is not None:
        order.append(F.col(tie).asc())
    w = Window.partitionBy(*group).orderBy(*order)
    return (counts.withColumn(rank, F.row_number().over(w))
                  .where(F.col(rank) <= F.lit(n)))


def page(df: DataFrame, order: Sequence[str], offset: int, size: int, pos: str = "pos") -> DataFrame:
    """Rows ``offset + 1 .. offset + size`` of the table sorted by ``order``, numbered by ``pos``.

    Spark keeps only the first ``offset + size`` rows per partition
    (a take-ordered plan), so the whole table is never sorted in one place.
    """
    head = df.orderBy(*order).limit(offset + size)
    w = Window.orderBy(*order)
    numbered = head.withColumn(pos, F.row_number().over(w).cast("long"))
    return numbered.where(F.col(pos) > F.lit(offset))


def _merge_top(state: list, key, cnt: int, n: int) -> list:
    """Top ``n`` (key, cnt) pairs, count descending then key ascending, after ``key`` reached ``cnt``."""
    rest = [e for e in state if e[0] != key]
    rest.append((key, cnt))
    rest.sort(key=lambda e: (-e[1], e[0]))
    return rest[:n]


def _prefix_fold(n: int, initial: list | None = None):
    """One-task fold over piece summaries (at most n rows per piece): the state before each piece."""
    def fold(batches):
        state: list = sorted((tuple(e) for e in (initial or [])), key=lambda e: (-e[1], e[0]))
        cur, pending = None, []
        for pdf in batches:
            out = []
            for piece, key, cnt in zip(pdf["_piece"], pdf["_key"], pdf["_cnt"]):
                if piece != cur:
                    for k, c in pending:
                        state = _merge_top(state, k, c, n)
                    out.append((int(piece), list(state)))
                    cur, pending = piece, []
                pending.append((key, int(cnt)))
            if out:
                yield pd.DataFrame({"_piece": [p for p, _ in out],
                                    "_state": [[{"k": k, "c": c} for k, c in s] for _, s in out]})
    return fold


# Rows that are checked against the ranking at once.
STRETCH = 1024


def _changes_fold(n: int):
    """Per piece (rows sorted by seq, count): emit rank changes of the running top ``n``.

    Counts in the ranking only grow, so rows below its last place at the start of a stretch cannot change it and are skipped.
    """
    def fold(batches):
        cur, state, idx = None, [], 0
        for pdf in batches:
            rows = []
            pieces, counts = pdf["_piece"].to_numpy(), pdf["_cnt"].to_numpy()
            edges = np.flatnonzero(np.diff(pieces)) + 1
            cuts = np.unique(np.concatenate([edges, np.arange(0, len(pdf), STRETCH), [len(pdf)]]))
            for low, high in zip(cuts[:-1], cuts[1:]):
                if (piece := int(pieces[low])) != cur:
                    cur, idx, init = piece, 0, pdf["_state"].iloc[low]
                    state = [(e["k"], int(e["c"])) for e in (init if init is not None else [])]
                near = low + np.flatnonzero(counts[low:high] >= (state[-1][1] if len(state) == n else 0))
                for key, cnt in zip(pdf["_key"].iloc[near], counts[near]):
                    new = _merge_top(state, key, int(cnt), n)
                    for r, new_e in enumerate(new):
                        old_e = state[r] if r < len(state) else None
                        if old_e == new_e:
                            continue
                        if old_e is not None:
                            rows.append((piece, idx, "-U", r + 1, *old_e))
                            idx += 1
                        rows.append((piece, idx, "+I" if old_e is None else "+U", r + 1, *new_e))
                        idx += 1
                    state = new
            if rows:
                yield pd.DataFrame(rows, columns=["_piece", "_idx", "op", "rank", "user", "cnt"])
    return fold


def running_top_changelog(counted: DataFrame, key: str, count: str, seq: str, n: int,
                          width: int, initial: list | None = None, first_change: int = 0) -> DataFrame:
    """Changelog of the stream-wide top ``n`` keys by running count, in arrival order.

    ``counted`` has, per row, the key's running count.  The top ``n`` of a
    union is decided by the top ``n`` of each part, so: each piece of ``width``
    seq values keeps its own top ``n`` summary; one small fold over the
    summaries gives the state before each piece; each piece is then folded in
    parallel from that state, emitting +I for a newly filled rank and -U/+U
    for a changed one (rank 1 first); a prefix sum of per-piece change counts
    numbers the changes globally.  ``initial`` is the top ``n`` before these
    rows (a list of (key, count)) and ``first_change`` the number of the first
    change, for continuing an earlier log.
    """
    rows = counted.select(piece_of_seq(seq, width).alias("_piece"), F.col(seq).alias("_seq"),
                          F.col(key).alias("_key"), F.col(count).cast("long").alias("_cnt"))
    best = rows.groupBy("_piece", "_key").agg(F.max("_cnt").alias("_cnt"))
    w = Window.partitionBy("_piece").orderBy(F.col("_cnt").desc(), F.col("_key").asc())
    summary = best.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")
    state_schema = "_piece long, _state array<struct<k:string,c:long>>"
    prefix = (summary.repartition(1).sortWithinPartitions("_piece", "_cnt", "_key")
                     .mapInPandas(_prefix_fold(n, initial), state_schema))
    seeded = rows.join(prefix, "_piece", "left")
    changes = (seeded.repartition("_piece").sortWithinPartitions("_piece", "_seq", "_cnt")
                     .mapInPandas(_changes_fold(n), "_piece long, _idx long, op string, rank int, "
                                                    "user string, cnt long"))
    per_piece = changes.groupBy("_piece").agg(F.count(F.lit(1)).alias("_m"))
    offsets = per_piece.select("_piece", F.coalesce(F.sum("_m").over(
        Window.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    out = changes.join(offsets, "_piece")
    return out.select((F.col("_off") + F.col("_idx") + F.lit(first_change)).cast("long").alias("change_no"),
                      "op", "rank", "user", "cnt")


def piece_of_seq(seq: str, width: int) -> Column:
    c = F.col(seq)
    return ((c - F.pmod(c, F.lit(width))) / F.lit(width)).cast("long")
