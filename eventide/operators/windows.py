"""Time windows on epoch-millisecond columns.

Windows are half-open ``[start, end)`` and aligned to epoch 0.  Window bounds
are computed with integer arithmetic on the ``long`` time column, which keeps
the plans inside code generation and makes bounds exact.

The sliding and cumulating counts here do not multiply raw rows: rows are first counted
per *pane* (the greatest common step), and only the small per-pane counts are
fanned out to the windows that contain them.  The sliding ranking in ``plans.windowed``
does place each row in all its windows, since lateness is decided per row and window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.ordered import Spec, keyed_running, piece_of, seq_piece
from eventide.tables import spread


def window_start(ts: str | Column, size: int, offset: int = 0) -> Column:
    """Start of the tumbling window of ``size`` ms holding ``ts``."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return t - F.pmod(t - F.lit(offset), F.lit(size))


def with_tumbling(df: DataFrame, ts: str, size: int, prefix: str = "window") -> DataFrame:
    """Add ``window_start_ms`` / ``window_end_ms`` of the tumbling window."""
    start = window_start(ts, size)
    return (df.withColumn(f"{prefix}_start_ms", start)
              .withColumn(f"{prefix}_end_ms", start + F.lit(size)))


def tumbling_count(df: DataFrame, keys: Sequence[str], ts: str, size: int,
                   out: str = "cnt") -> DataFrame:
    """Rows per key and tumbling window."""
    w = with_tumbling(df, ts, size)
    return (w.groupBy(*keys, "window_start_ms", "window_end_ms")
             .agg(F.count(F.lit(1)).alias(out)))


def _pane_windows(pane: Column, pane_width: int, size: int, slide: int) -> Column:
    """Starts of every sliding window (size, slide) that contains the pane."""
    lo = pane + F.lit(pane_width - size)
    first = lo - F.pmod(lo, F.lit(slide))
    first = F.when(first < lo, first + F.lit(slide)).otherwise(first)
    last = pane - F.pmod(pane, F.lit(slide))
    return F.sequence(first, last, F.lit(slide))


def sliding_count(df: DataFrame, keys: Sequence[str], ts: str, size: int, slide: int,
                  out: str = "cnt", tasks: int | None = None) -> DataFrame:
    """Rows per key and sliding window of ``size`` ms moving by ``slide`` ms.

    Rows are counted per pane first; each pane count then goes to the
    ``size / slide`` windows that contain it.  ``tasks`` is the number of tasks that
    suits the rows of ``df``; the windows get as many more as there are more of them.
    """
    g = math.gcd(size, slide)
    panes = (spread(df.withColumn("_pane", window_start(ts, g)), tasks, *keys, "_pane")
               .groupBy(*keys, "_pane").agg(F.count(F.lit(1)).alias("_c")))
    fanned = panes.withColumn("window_start_ms", F.explode(_pane_windows(F.col("_pane"), g, size, slide)))
    fanned = spread(fanned, tasks and tasks * -(-size // slide), *keys, "window_start_ms")
    return (fanned.groupBy(*keys, "window_start_ms")
                  .agg(F.sum("_c").alias(out))
                  .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size))
                  .select(*keys, "window_start_ms", "window_end_ms", out))


def cumulate_count(df: DataFrame, keys: Sequence[str], ts: str, step: int, size: int,
                   out: str = "cnt") -> DataFrame:
    """Cumulating windows: per period of ``size`` ms, windows [h, h + k*step) for k = 1..size/step."""
    n = size // step
    sliced = (df.withColumn("_h", window_start(ts, size))
                .withColumn("_k", ((F.col(ts) - F.col("_h")) / F.lit(step)).cast("long") + 1)
                .groupBy(*keys, "_h", "_k").agg(F.count(F.lit(1)).alias("_c")))
    fanned = sliced.withColumn("_j", F.explode(F.sequence(F.col("_k"), F.lit(n).cast("long"))))
    return (fanned.groupBy(*keys, "_h", "_j").agg(F.sum("_c").alias(out))
                  .select(*keys, F.col("_h").alias("window_start_ms"),
                          (F.col("_h") + F.col("_j") * F.lit(step)).alias("window_end_ms"), out))


def distinct_count(df: DataFrame, ts: str, size: int, what: str, out: str = "uv") -> DataFrame:
    """Exact distinct non-NULL values of ``what`` per tumbling window.

    Spark plans it as a partial aggregate on (window, value) and then a count,
    so no window's values are ever gathered in one place.
    """
    w = with_tumbling(df.where(F.col(what).isNotNull()), ts, size)
    return (w.groupBy("window_start_ms", "window_end_ms")
             .agg(F.count_distinct(what).alias(out)))


def approx_distinct(df: DataFrame, ts: str, size: int, what: str, lg_k: int = 14,
                    out: str = "uv_estimate") -> DataFrame:
    """Estimated distinct values per tumbling window from an HLL sketch.

    The sketch has a fixed size (2^lg_k registers) per window whatever the
    number of values; below a few thousand values it keeps exact coupons.
    """
    w = with_tumbling(df.where(F.col(what).isNotNull()), ts, size)
    return (w.groupBy("window_start_ms", "window_end_ms")
             .agg(F.hll_sketch_estimate(F.hll_sketch_agg(what, lg_k)).cast("double").alias(out)))


def pv_per_uv(df: DataFrame, user: str, ts: str, size: int, slide: int, tasks: int | None = None) -> DataFrame:
    """Page views, distinct users and their ratio per sliding window."""
    per_user = sliding_count(df, [user], ts, size, slide, out="_pv", tasks=tasks)
    return (per_user.groupBy("window_start_ms", "window_end_ms")
                    .agg(F.sum("_pv").alias("pv"), F.count(F.lit(1)).alias("uv"))
                    .withColumn("pv_per_uv", F.col("pv").cast("double") / F.col("uv").cast("double")))


def session_panes(df: DataFrame, key: str, ts: str, gap: int, width: int) -> DataFrame:
    """Rows per key and tumbling pane of ``width`` ms, with the start of the session that each pane belongs to.

    Consecutive rows (by time) at most ``gap`` ms apart share a session.  Rows of one pane always do, since
    ``width`` may not exceed ``gap``.  So rows are counted per pane first, and only panes are put in
    order: their number per key grows with the time span, not with the rows.
    """
    if width > gap:
        raise ValueError("a pane must not be longer than the gap between sessions")
    panes = df.groupBy(key, window_start(ts, width).alias("pane_start_ms")).agg(
        F.min(ts).alias("first_ms"), F.max(ts).alias("last_ms"), F.count(F.lit(1)).alias("cnt"))
    order = Window.partitionBy(key).orderBy("pane_start_ms")
    before = F.lag("last_ms").over(order)
    starts = panes.withColumn("_start", F.when(before.isNull() | (F.col("first_ms") - before > gap), F.col("first_ms")))
    return starts.withColumn("session_start_ms", F.max("_start").over(order)).drop("_start")


def sessions(df: DataFrame, key: str, ts: str, gap: int) -> DataFrame:
    """Sessions per key: consecutive rows (by time) at most ``gap`` ms apart share one."""
    return session_panes(df, key, ts, gap, gap).groupBy(key, "session_start_ms").agg(
        (F.max("last_ms") + F.lit(gap)).alias("session_end_ms"), F.sum("cnt").alias("cnt"))


def count_windows(df: DataFrame, key: str, seq: str, ts: str, size: int) -> DataFrame:
    """Consecutive windows of ``size`` rows per key in arrival order; only full ones."""
    run = keyed_running(df, [key], F.col(seq), piece_of(seq, seq_piece(df)), [Spec("_n", "count")])
    return (run.withColumn("window_no", ((F.col("_n") - 1) / F.lit(size)).cast("long") + 1)
               .groupBy(key, "window_no")
               .agg(F.count(F.lit(1)).alias("_c"), F.min(seq).alias("first_seq"),
                    F.max(seq).alias("last_seq"), F.min(ts).alias("min_ts_ms"),
                    F.max(ts).alias("max_ts_ms"))
               .where(F.col("_c") == F.lit(size)).drop("_c"))


def _tick_index(ts: Column, start: Column, tick: int, n_ticks: int) -> Column:
    """Index of the first tick (start + k*tick, the last one at end - 1) at or after ``ts``."""
    off = ts - start
    k = ((off + F.lit(tick - 1)) / F.lit(tick)).cast("long")
    return F.least(k, F.lit(n_ticks - 1))


def _tick_time(start: Column, k: Column, tick: int, size: int, n_ticks: int) -> Column:
    return F.when(k == F.lit(n_ticks - 1), start + F.lit(size - 1)).otherwise(start + k * F.lit(tick))


def early_fire_counts(df: DataFrame, key: str, ts: str, size: int, tick: int, tasks: int | None = None) -> DataFrame:
    """Partial counts of each window at every tick, never reset; empty ticks skipped.

    Ticks are start, start + tick, ..., and end - 1.  A window is one row with a count per tick until
    all its rows are counted.  ``tasks`` is the number of tasks that suits the rows of ``df``.
    """
    n_ticks = size // tick + 1
    w = spread(df.withColumn("window_start_ms", window_start(ts, size)), tasks, key, "window_start_ms")
    k = _tick_index(F.col(ts), F.col("window_start_ms"), tick, n_ticks)
    counts = w.groupBy(key, "window_start_ms").agg(F.array(*(F.count_if(k <= t) for t in range(n_ticks))).alias("_c"))
    ticks = counts.select(key, "window_start_ms", F.posexplode("_c").alias("_t", "cnt")).where("cnt > 0")
    return ticks.select(key, "window_start_ms", (F.col("window_start_ms") + F.lit(size)).alias("window_end_ms"),
                        _tick_time(F.col("window_start_ms"), F.col("_t"), tick, size, n_ticks).alias("tick_ms"), "cnt")


def evicting_counts(df: DataFrame, key: str, ts: str, size: int, tick: int, keep: int) -> DataFrame:
    """At each tick count the window's rows newer than (newest row so far - keep).

    Work is done per distinct timestamp of a window, which bounds every group
    by the window length in milliseconds.
    """
    n_ticks = size // tick + 1
    w = with_tumbling(df, ts, size)
    per_ts = w.groupBy(key, "window_start_ms", "window_end_ms", ts).agg(F.count(F.lit(1)).alias("_c"))
    win = Window.partitionBy(key, "window_start_ms").orderBy(ts)
    per_ts = (per_ts
              .withColumn("_recent", F.sum("_c").over(win.rangeBetween(-(keep - 1), 0)))
              .withColumn("_next", F.lead(ts, 1).over(win)))
    first_k = _tick_index(F.col(ts), F.col("window_start_ms"), tick, n_ticks)
    # ticks whose newest row is this timestamp: from its first tick up to the
    # tick before the next timestamp's first tick
    next_k = F.when(F.col("_next").isNull(), F.lit(n_ticks).cast("long")).otherwise(
        _tick_index(F.col("_next"), F.col("window_start_ms"), tick, n_ticks))
    span = F.when(next_k > first_k, F.sequence(first_k, next_k - 1)).otherwise(
        F.array().cast("array<bigint>"))
    ticks = per_ts.withColumn("_t", F.explode(span))
    return ticks.select(key, "window_start_ms", "window_end_ms",
                        _tick_time(F.col("window_start_ms"), F.col("_t"), tick, size, n_ticks).alias("tick_ms"),
                        F.col("_recent").alias("cnt"))


def window_fold_urls(df: DataFrame, key: str, seq: str, ts: str, url: str, size: int) -> DataFrame:
    """Per key and window: the first row (smallest seq) and all urls joined in seq order."""
    w = with_tumbling(df, ts, size)
    rows = F.array_sort(F.collect_list(F.struct(F.col(seq).alias("s"), F.col(url).alias("u"))))
    return (w.groupBy(key, "window_start_ms", "window_end_ms")
             .agg(F.min_by(F.struct(F.col(seq).alias("first_seq"), F.col(ts).alias("first_ts_ms")),
                           F.col(seq)).alias("_f"),
                  F.array_join(F.transform(rows, lambda r: F.coalesce(r["u"], F.lit("null"))), "").alias("urls"))
             .select(key, "window_start_ms", "window_end_ms", "_f.first_seq", "_f.first_ts_ms", "urls"))
