"""Order-sensitive scans that stay parallel when one key is huge.

Running values "in arrival order per user" are normally written as
``Window.partitionBy(user).orderBy(seq)``.  That puts every row of a key into
one task, and a single user may hold a third of all events.  The helpers here
split each key's ordered rows into *pieces* (ranges of the order column) and
combine them in two levels:

1. inside a piece, an ordinary window over ``(key, piece)``;
2. per piece, a one-row summary; an exclusive scan over the summaries of a
   key (one row per piece, so small) gives what all earlier pieces contribute;
3. a join on ``(key, piece)`` merges the two.

Neighbour lookups (the previous or next k rows) use a *halo*: each piece also
receives the last k rows of the pieces before it (or the first k after it),
taken from at most k neighbouring pieces since every non-empty piece holds at
least one row.

The piece of a row must never decrease along the scan order; ``piece_of``
builds such a column from a long order column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.tables import spread

# Width of one piece on the arrival-order column ``seq``.  A key's rows in one
# piece are processed by one task, so the width bounds the hot key's share.
SEQ_PIECE = 1 << 22
# Width of one piece of a stream-wide scan (no key): every piece is one task,
# and the summary scanned in a single task has one row per piece.
STREAM_PIECE = 1 << 20
# Width of one piece on an event-time column (milliseconds).
TIME_PIECE = 3_600_000
# Session settings that override the two widths, so that a cluster can size
# pieces to its data without code changes.
SEQ_PIECE_CONF = "spark.eventide.piece.seq"
TIME_PIECE_CONF = "spark.eventide.piece.time"
STREAM_PIECE_CONF = "spark.eventide.piece.stream"


def seq_piece(df: DataFrame) -> int:
    """Piece width on ``seq`` for jobs over ``df`` (session setting or default)."""
    return int(df.sparkSession.conf.get(SEQ_PIECE_CONF, None) or SEQ_PIECE)


def time_piece(df: DataFrame) -> int:
    """Piece width on event time for jobs over ``df`` (session setting or default)."""
    return int(df.sparkSession.conf.get(TIME_PIECE_CONF, None) or TIME_PIECE)

_UNB = Window.unboundedPreceding


def piece_of(col: str | Column, width: int) -> Column:
    """floor(col / width) computed exactly in integer arithmetic."""
    c = F.col(col) if isinstance(col, str) else col
    w = F.lit(int(width))
    return ((c - F.pmod(c, w)) / w).cast("long")


# --------------------------------------------------------------------------
# Stream-wide running values (no key): e.g. the watermark of a stream.
# --------------------------------------------------------------------------

def stream_prefix(df: DataFrame, order: str, value: Column | str, how: str, out: str,
                  inclusive: bool = False, width: int | None = None) -> DataFrame:
    """Add ``out`` = max/min/sum of ``value`` over every row ordered before this one.

    ``order`` is a long column (arrival position).  With ``inclusive`` rows of
    an equal order value count too (a range frame), otherwise only strictly
    smaller ones.  The piece summaries form one small table (one row per
    ``width`` order units) that is scanned in one task and joined back.
    """
    agg = {"max": F.max, "min": F.min, "sum": F.sum}[how]
    width = width or int(df.sparkSession.conf.get(STREAM_PIECE_CONF, None) or STREAM_PIECE)
    v = F.col(value) if isinstance(value, str) else value
    d = df.withColumn("__pc", piece_of(order, width)).withColumn("__v", v)
    frame = Window.partitionBy("__pc").orderBy(order).rangeBetween(_UNB, 0 if inclusive else -1)
    inner = d.withColumn("__in", agg("__v").over(frame))
    summary = d.groupBy("__pc").agg(agg("__v").alias("__t"))
    summary = summary.select(
        "__pc", agg("__t").over(Window.orderBy("__pc").rowsBetween(_UNB, -1)).alias("__pre"))
    joined = inner.join(summary, "__pc", "left")
    if how == "max":
        res = F.greatest("__in", "__pre")
    elif how == "min":
        res = F.least("__in", "__pre")
    else:
        res = F.when(F.col("__in").isNull() & F.col("__pre").isNull(), F.lit(None)).otherwise(
            F.coalesce("__in", F.lit(0)) + F.coalesce("__pre", F.lit(0)))
    return joined.withColumn(out, res).drop("__pc", "__v", "__in", "__pre")


def prefix_max(df: DataFrame, order: Sequence[str], piece: Column, values: dict[str, Column]) -> DataFrame:
    """Add the maximum of each value over all rows before this one in the order of several columns.

    ``piece`` is a long that never decreases along that order.  Rows that are equal in ``order``
    are treated as identical copies, of which either may count as the earlier one.
    """
    pieces = df.withColumn("__pc", piece)
    frame = Window.partitionBy("__pc").orderBy(*order).rowsBetween(_UNB, -1)
    inner = pieces.select("*", *(F.max(v).over(frame).alias(f"__in_{n}") for n, v in values.items()))
    summary = pieces.groupBy("__pc").agg(*(F.max(v).alias(f"__pre_{n}") for n, v in values.items()))
    earlier = Window.orderBy("__pc").rowsBetween(_UNB, -1)
    summary = summary.select("__pc", *(F.max(f"__pre_{n}").over(earlier).alias(f"__pre_{n}") for n in values))
    return inner.join(summary, "__pc").select(
        *df.columns, *(F.greatest(f"__in_{n}", f"__pre_{n}").alias(n) for n in values))


# --------------------------------------------------------------------------
# Per-key running aggregates.
# --------------------------------------------------------------------------

class Spec:
    """One running value: ``kind`` applied to ``expr`` over the key's rows so far.

    kinds: ``count`` (rows up to and including this one), ``sum``, ``min``,
    ``max`` (inclusive), ``first`` (value of the key's first row), ``prev``
    (value of the previous row, NULL for the first), ``last_nonnull_before``
    (latest non-NULL value among earlier rows).
    """

    def __init__(self, name: str, kind: str, expr: Column | str | None = None):
        self.name = name
        self.kind = kind
        self.expr = F.col(expr) if isinstance(expr, str) else (expr if expr is not None else F.lit(1))


def keyed_running(df: DataFrame, keys: Sequence[str], pos: Column, piece: Column,
                  specs: Sequence[Spec]) -> DataFrame:
    """Add running values per key along the order given by ``pos``.

    ``pos`` is a sortable expression (a column or struct) whose ascending order
    is the scan order; ``piece`` a long that never decreases along it.  Rows
    with equal ``pos`` are treated as identical copies: their mutual order is
    arbitrary.
    """
    keys = list(keys)
    d = df.withColumn("__pc", piece).withColumn("__pos", pos)
    for i, s in enumerate(specs):
        d = d.withColumn(f"__e{i}", s.expr)
    w_in = Window.partitionBy(*keys, "__pc").orderBy("__pos")
    run = w_in.rowsBetween(_UNB, 0)
    before = w_in.rowsBetween(_UNB, -1)

    inner = d.withColumn("__rn", F.row_number().over(w_in))
    summaries = [F.count(F.lit(1)).alias("__n")]
    for i, s in enumerate(specs):
        e = F.col(f"__e{i}")
        if s.kind == "count":
            inner = inner.withColumn(f"__i{i}", F.count(F.lit(1)).over(run))
            summaries.append(F.count(F.lit(1)).alias(f"__t{i}"))
        elif s.kind == "sum":
            inner = inner.withColumn(f"__i{i}", F.sum(e).over(run))
            summaries.append(F.sum(e).alias(f"__t{i}"))
        elif s.kind == "min":
            inner = inner.withColumn(f"__i{i}", F.min(e).over(run))
            summaries.append(F.min(e).alias(f"__t{i}"))
        elif s.kind == "max":
            inner = inner.withColumn(f"__i{i}", F.max(e).over(run))
            summaries.append(F.max(e).alias(f"__t{i}"))
        elif s.kind == "first":
            inner = inner.withColumn(f"__i{i}", F.first(e).over(run))
            summaries.append(F.min_by(e, F.col("__pos")).alias(f"__t{i}"))
        elif s.kind == "prev":
            inner = inner.withColumn(f"__i{i}", F.lag(e, 1).over(w_in))
            summaries.append(F.max_by(e, F.col("__pos")).alias(f"__t{i}"))
        elif s.kind == "last_nonnull_before":
            inner = inner.withColumn(f"__i{i}", F.last(e, ignorenulls=True).over(before))
            summaries.append(F.max_by(e, F.when(e.isNotNull(), F.col("__pos"))).alias(f"__t{i}"))
        else:
            raise ValueError(f"unknown running kind {s.kind}")

    tot = d.groupBy(*keys, "__pc").agg(*summaries)
    w_pre = Window.partitionBy(*keys).orderBy("__pc").rowsBetween(_UNB, -1)
    pre_cols = [F.coalesce(F.sum("__n").over(w_pre), F.lit(0)).alias("__pn")]
    for i, s in enumerate(specs):
        t = F.col(f"__t{i}")
        if s.kind in ("count", "sum"):
            pre_cols.append(F.sum(t).over(w_pre).alias(f"__p{i}"))
        elif s.kind == "min":
            pre_cols.append(F.min(t).over(w_pre).alias(f"__p{i}"))
        elif s.kind == "max":
            pre_cols.append(F.max(t).over(w_pre).alias(f"__p{i}"))
        elif s.kind == "first":
            pre_cols.append(F.first(t).over(w_pre).alias(f"__p{i}"))
        elif s.kind == "prev":
            pre_cols.append(F.last(t).over(w_pre).alias(f"__p{i}"))
        elif s.kind == "last_nonnull_before":
            pre_cols.append(F.last(t, ignorenulls=True).over(w_pre).alias(f"__p{i}"))
    pre = tot.select(*keys, "__pc", *pre_cols)

    out = inner.join(pre, [*keys, "__pc"], "left")
    has_pre = F.col("__pn") > 0
    for i, s in enumerate(specs):
        a, p = F.col(f"__i{i}"), F.col(f"__p{i}")
        if s.kind in ("count", "sum"):
            res = a + F.coalesce(p, F.lit(0))
        elif s.kind == "min":
            res = F.least(a, p)
        elif s.kind == "max":
            res = F.greatest(a, p)
        elif s.kind == "first":
            res = F.when(has_pre, p).otherwise(a)
        elif s.kind == "prev":
            res = F.when(F.col("__rn") == 1, F.when(has_pre, p)).otherwise(a)
        else:
            res = F.coalesce(a, p)
        out = out.withColumn(s.name, res)
    drop = ["__pc", "__pos", "__rn", "__pn"] + [f"__{x}{i}" for i in range(len(specs)) for x in "eitp"]
    return out.drop(*drop)


# --------------------------------------------------------------------------
# Per-key neighbours: the previous / next k rows.
# --------------------------------------------------------------------------

def keyed_neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[str], piece: Column,
                     payload: Sequence[str], lags: int = 0, leads: int = 0, tasks: int | None = None) -> DataFrame:
    """Add ``prev1..prevK`` and ``next1..nextK`` structs of ``payload`` per key.

    Rows are ordered by ``order`` (all ascending); ``piece`` must not decrease
    along that order.  Each struct holds the order columns and the payload of
    the neighbouring row, or is NULL when there is none.  ``tasks`` is the number
    of tasks that suits the rows of ``df``.
    """
    keys = list(keys)
    fields = list(dict.fromkeys([*order, *payload]))
    d = df.select(*keys, piece.alias("__pc"), F.struct(*fields).alias("__r"))
    u = d.select(*keys, "__pc", "__r", F.lit(False).alias("__h"))
    if lags or leads:
        # one pass collects each piece's first `leads` and last `lags` rows
        w_pc = Window.partitionBy(*keys, "__pc")
        rank = {name: F.row_number().over(w_pc.orderBy(by)) if k else F.lit(1)
                for name, by, k in (("__ka", F.col("__r").asc(), leads), ("__kd", F.col("__r").desc(), lags))}
        ends = (spread(d, tasks, *keys, "__pc").withColumns(rank)
                 .where((F.col("__ka") <= leads) | (F.col("__kd") <= lags))
                 .groupBy(*keys, "__pc")
                 .agg(F.sort_array(F.collect_list(F.when(F.col("__kd") <= lags, F.col("__r")))).alias("__tail"),
                      F.sort_array(F.collect_list(F.when(F.col("__ka") <= leads, F.col("__r")))).alias("__head")))
        w_pieces = Window.partitionBy(*keys).orderBy("__pc")
        parts = []
        if lags:
            before = F.flatten(F.collect_list("__tail").over(w_pieces.rowsBetween(-lags, -1)))
            parts.append(F.slice(before, F.greatest(F.size(before) - lags + 1, F.lit(1)), lags))
        if leads:
            after = F.flatten(F.collect_list("__head").over(w_pieces.rowsBetween(1, leads)))
            parts.append(F.slice(after, 1, leads))
        near = ends.select(*keys, "__pc", (F.concat(*parts) if len(parts) > 1 else parts[0]).alias("__hh"))
        halo = near.select(*keys, "__pc", F.explode("__hh").alias("__r"))
        u = spread(u.unionByName(halo.withColumn("__h", F.lit(True))), tasks, *keys, "__pc")
    w = Window.partitionBy(*keys, "__pc").orderBy("__r")
    for k in range(1, lags + 1):
        u = u.withColumn(f"prev{k}", F.lag("__r", k).over(w))
    for k in range(1, leads + 1):
        u = u.withColumn(f"next{k}", F.lead("__r", k).over(w))
    extra = [f"prev{k}" for k in range(1, lags + 1)] + [f"next{k}" for k in range(1, leads + 1)]
    return u.where(~F.col("__h")).select(*keys, *[F.col("__r")[f].alias(f) for f in fields
                                                 if f not in keys], *extra)
