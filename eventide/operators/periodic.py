"""The periodic report, computed in parallel pieces of time.

Per key, rows in time order: the first row is an anchor with report time
T = ts + interval; the report counts the key's rows with ts <= T; the next
anchor is the first row with ts > T.  A task follows this rule for whole keys, row by
row, with one count and one pending report in memory, so rows are shuffled once.

A key with more rows than one task should hold is too much for that.  Only its distinct
times and their counts matter, so its rows are first counted per time.  Each anchor depends
on the one before, so a key that is active without pause forms one long chain.  The chain
is cut at fixed pieces of time instead:

1. Piece summaries.  A piece starting at B is entered either "fresh" (its first
   row is an anchor) or with a pending report time T_in in [B, B + interval).
   Which time becomes the first anchor depends only on how many of the piece's
   times are <= T_in, so there are at most ``interval`` + 1 entry classes.  For all of them at once, numpy advances the
   chains through the piece and records where each one exits.
2. Stitching.  Per key, a pass over its pieces (one small row each) follows
   the actual entry from piece to piece, emitting the reports that fall at
   piece boundaries, and fixes each piece's first anchor.
3. Piece reports.  Every piece replays its chain from that anchor and emits
   the reports completed inside it.

Every group then holds at most one piece of one key, so a busy key is spread over
as many tasks as it has pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import Spec, keyed_running, piece_of, time_piece
from eventide.tables import busy_keys

_SUMMARY = ("_p long, _b long, _m long, _nlast long, _lo long, _head array<long>, "
            "_pv array<long>, _exit array<long>")


def _group_slices(batches: Iterator[pd.DataFrame], cols: list[str], fields: list[str]):
    """Yield (key values, {field: numpy slice}) for each group of rows sorted by ``cols``.

    Works on whole Arrow batches; a group cut by a batch end is carried over.
    """
    held: list[pd.DataFrame] = []
    for pdf in batches:
        if pdf.empty:
            continue
        if held and all(held[0][c].iloc[0] == pdf[c].iloc[-1] for c in cols):
            held.append(pdf)                # the whole batch belongs to the group held back
            continue
        pdf = pd.concat([*held, pdf], ignore_index=True)
        keys = [pdf[c].to_numpy() for c in cols]
        change = np.zeros(len(pdf), dtype=bool)
        change[0] = True
        for k in keys:
            change[1:] |= k[1:] != k[:-1]
        bounds = np.append(np.flatnonzero(change), len(pdf))
        arrays = {f: pdf[f].to_numpy() for f in fields}
        for a, b in zip(bounds[:-2], bounds[1:-1]):
            yield tuple(k[a] for k in keys), {f: v[a:b] for f, v in arrays.items()}
        held = [pdf.iloc[bounds[-2]:]]
    if held:
        last = pd.concat(held, ignore_index=True)
        yield tuple(last[c].iloc[0] for c in cols), {f: last[f].to_numpy() for f in fields}


def _per_group(fn, cols: list[str], fields: list[str], out_cols: list[str]):
    """mapInPandas step: ``fn(keys, arrays)`` returns rows (tuples) for each group."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list = []
        for keys, arrays in _group_slices(batches, cols, fields):
            rows.extend(fn(keys, arrays))
            if len(rows) >= 50_000:
                yield pd.DataFrame(rows, columns=out_cols)
                rows = []
        if rows:
            yield pd.DataFrame(rows, columns=out_cols)
    return run


def _chains(ts: np.ndarray, starts: np.ndarray, interval: int) -> np.ndarray:
    """Report time of the last anchor reached from each start index (-1 when none)."""
    m = len(ts)
    cur = starts.astype(np.int64).copy()
    last = np.full(len(cur), -1, dtype=np.int64)
    active = cur < m
    while active.any():
        due = ts[cur[active]] + interval
        last[active] = due
        cur[active] = np.searchsorted(ts, due, side="right")
        active = cur < m
    return last


def _summaries(width: int, interval: int):
    def summarise(keys, arrays):
        ts, n = arrays["ts_ms"].astype(np.int64), arrays["n"].astype(np.int64)
        user, p = keys
        b = int(p) * width
        lo = int(np.searchsorted(ts, b, side="right"))
        hi = int(np.searchsorted(ts, b + interval - 1, side="right"))
        idx = np.arange(lo, hi + 1)
        exits = _chains(ts, np.concatenate([[0], idx]), interval)
        earlier = n[0] - int(arrays["_own"][0])
        before = np.where(idx > 0, n[np.maximum(idx - 1, 0)], earlier)
        pv = np.concatenate([[earlier], before])
        return [(user, int(p), b, len(ts), int(n[-1]), lo, ts[lo:hi].tolist(), pv.tolist(), exits.tolist())]
    return summarise


_SUMMARY_COLS = ["_p", "_b", "_m", "_nlast", "_lo", "_head", "_pv", "_exit"]


def _stitch(key: str):
    """Follow each key's pending report from piece to piece.  Only one summary is looked at at a time,
    so a key may have any number of pieces."""
    columns = [key, "_kind", "_p", "_start", "report_ts_ms", "pv"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        user, pending, seen = None, None, 0
        for pdf in batches:
            out = []
            for owner, p, b, m, last, lo, head, pvs, exits in pdf[[key, *_SUMMARY_COLS]].itertuples(index=False, name=None):
                if owner != user:
                    if pending is not None:
                        out.append((user, "report", None, None, pending, seen))
                    user, pending = owner, None
                if pending is None or pending < b:
                    if pending is not None:
                        out.append((user, "report", None, None, pending, seen))
                    start, entry = 0, 0
                else:
                    start = lo + int(np.searchsorted(head, pending, side="right"))
                    entry = 1 + start - lo
                    if start < m:
                        out.append((user, "report", None, None, pending, int(pvs[entry])))
                out.append((user, "start", p, start, None, None))
                if start < m:
                    pending = int(exits[entry])
                seen = last
            if out:
                yield pd.DataFrame(out, columns=columns)
        if pending is not None:
            yield pd.DataFrame([(user, "report", None, None, pending, seen)], columns=columns)

    return run


def _piece_reports(interval: int):
    def reports(keys, arrays):
        ts, n = arrays["ts_ms"].astype(np.int64), arrays["n"].astype(np.int64)
        a, m = int(arrays["_start"][0]), len(ts)
        out = []
        while a < m:
            due = int(ts[a]) + interval
            j = int(np.searchsorted(ts, due, side="right"))
            if j < m:
                out.append((keys[0], due, int(n[j - 1])))
            a = j
        return out
    return reports


def _reports_of_keys(key: str, interval: int):
    """The reports of whole keys, whose rows come in time order."""
    columns = [key, "report_ts_ms", "pv"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        owner, due, seen = None, None, 0
        for pdf in batches:
            out = []
            for name, ts in zip(pdf[key].tolist(), pdf["ts_ms"].tolist()):
                if due is not None and (name != owner or ts > due):
                    out.append((owner, due, seen))
                    due = None
                if name != owner:
                    owner, seen = name, 0
                if due is None:
                    due = ts + interval
                seen += 1
            if out:
                yield pd.DataFrame(out, columns=columns)
        if due is not None:
            yield pd.DataFrame([(owner, due, seen)], columns=columns)

    return run


def periodic_report(df: DataFrame, key: str = "user", interval: int = 10_000, ts: str = "ts_ms",
                    piece_width: int | None = None) -> DataFrame:
    """Each key's lifetime row count reported ``interval`` ms after its first unreported row."""
    width = piece_width or time_piece(df)
    if width < interval:
        raise ValueError("pieces must be at least one report interval long")
    rows = df.select(key, F.col(ts).alias("ts_ms"))
    busy = F.broadcast(busy_keys(rows, key))
    whole = (rows.join(busy, F.col(key) == F.col("busy"), "left_anti").repartition(key).sortWithinPartitions(key, "ts_ms")
                 .mapInPandas(_reports_of_keys(key, interval), f"{key} string, report_ts_ms long, pv long"))
    return whole.unionByName(_in_pieces(rows.join(busy, F.col(key) == F.col("busy"), "left_semi"), key, interval, width))


def _in_pieces(df: DataFrame, key: str, interval: int, width: int) -> DataFrame:
    """The reports of keys that are cut into pieces of time."""
    times = df.groupBy(key, "ts_ms").agg(F.count(F.lit(1)).alias("_own"))
    piece = piece_of("ts_ms", width)
    rows = keyed_running(times, [key], F.col("ts_ms"), piece, [Spec("n", "sum", "_own")]).withColumn("_p", piece)
    by_piece = rows.repartition(key, "_p").sortWithinPartitions(key, "_p", "ts_ms")
    summary = by_piece.mapInPandas(
        _per_group(_summaries(width, interval), [key, "_p"], ["ts_ms", "n", "_own"], [key] + _SUMMARY_COLS),
        f"{key} string, " + _SUMMARY)
    plan = (summary.repartition(key).sortWithinPartitions(key, "_p")
                   .mapInPandas(_stitch(key), f"{key} string, _kind string, _p long, _start long, report_ts_ms long, pv long"))
    starts = plan.where(F.col("_kind") == "start").select(key, "_p", "_start")
    boundary = plan.where(F.col("_kind") == "report").select(key, "report_ts_ms", "pv")
    seeded = (rows.join(starts, [key, "_p"]).repartition(key, "_p")
                  .sortWithinPartitions(key, "_p", "ts_ms"))
    inner = seeded.mapInPandas(
        _per_group(_piece_reports(interval), [key, "_p"], ["ts_ms", "n", "_start"], [key, "report_ts_ms", "pv"]),
        f"{key} string, report_ts_ms long, pv long")
    return boundary.unionByName(inner)
