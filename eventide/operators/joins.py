"""Joins of two event streams (as tables): interval, window, co-group, full history, rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.ordered import Spec, keyed_running, piece_of, time_piece
from eventide.operators.windows import with_tumbling


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_ts: str, right_ts: str, lower: int, upper: int,
                  bucket: int | None = None) -> DataFrame:
    """Pairs with equal keys and ``left_ts + lower <= right_ts <= left_ts + upper``.

    Both bounds are inclusive.  The equality key is widened with a time bucket
    (of ``upper - lower`` ms by default): each left row probes the few buckets
    its interval spans, so a key with millions of rows is split into many
    small join groups instead of one.
    """
    width = bucket or max(upper - lower, 1)
    lo, hi = F.col(left_ts) + F.lit(lower), F.col(left_ts) + F.lit(upper)
    lb = (lo - F.pmod(lo, F.lit(width))) / F.lit(width)
    hb = (hi - F.pmod(hi, F.lit(width))) / F.lit(width)
    l2 = left.withColumn("_b", F.explode(F.sequence(lb.cast("long"), hb.cast("long"))))
    rt = F.col(right_ts)
    r2 = right.withColumn("_b", ((rt - F.pmod(rt, F.lit(width))) / F.lit(width)).cast("long"))
    cond = [l2[left_key] == r2[right_key], l2["_b"] == r2["_b"],
            r2[right_ts] >= l2[left_ts] + F.lit(lower), r2[right_ts] <= l2[left_ts] + F.lit(upper)]
    return l2.join(r2, cond, "inner").drop(l2["_b"]).drop(r2["_b"])


def window_join(left: DataFrame, right: DataFrame, key: str, ts: str, size: int,
                how: str = "inner") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Join rows with equal ``key`` in the same tumbling window.

    Returns the two windowed inputs and their join on (key, window start); a
    hot key is split by its windows, and AQE splits skewed join partitions.
    """
    lw = with_tumbling(left, ts, size)
    rw = with_tumbling(right, ts, size)
    joined = lw.join(rw, [key, "window_start_ms", "window_end_ms"], how)
    return lw, rw, joined


def cogroup_window(left: DataFrame, right: DataFrame, key: str, ts: str, size: int,
                   item: str) -> DataFrame:
    """Per key and window, the sorted ``item`` values of each side (empty when absent).

    One tagged union and one aggregation: the shuffle happens once, and the
    map-side aggregate already groups each task's rows.
    """
    tagged = (with_tumbling(left, ts, size).select(key, "window_start_ms", "window_end_ms",
                                                    F.col(item).alias("_v"), F.lit(0).alias("_side"))
              .unionByName(with_tumbling(right, ts, size).select(
                  key, "window_start_ms", "window_end_ms", F.col(item).alias("_v"), F.lit(1).alias("_side"))))
    return (tagged.groupBy(key, "window_start_ms", "window_end_ms")
                  .agg(F.sort_array(F.collect_list(F.when(F.col("_side") == 0, F.col("_v")))).alias("left_items"),
                       F.sort_array(F.collect_list(F.when(F.col("_side") == 1, F.col("_v")))).alias("right_items")))


def rule_matches(events: DataFrame, rules: DataFrame, ts: str, on: dict[str, str],
                 effective: str = "effective_from", rule_id: str = "rule_id") -> DataFrame:
    """Events that match the rule in force at their time, with the columns of that rule.

    A rule is in force from ``effective`` until the next one (of equal times, only the one with the larger id).
    ``on`` maps columns of the events to those of the rules that must equal them, so Spark joins by hash
    or by sorting, whatever the number of rules.
    """
    order = Window.orderBy(F.col(effective), F.col(rule_id))
    ranged = rules.withColumn("_until", F.lead(effective, 1).over(order))
    cond = (events[ts] >= ranged[effective]) & (ranged["_until"].isNull() | (events[ts] < ranged["_until"]))
    for event_column, rule_column in on.items():
        cond = cond & (events[event_column] == ranged[rule_column])
    return events.join(ranged, cond, "inner").drop("_until")


def latest_before(left: DataFrame, right: DataFrame, key: str, ts: str, seq: str, payload: list[str]) -> DataFrame:
    """Each row of ``left`` with the latest row of ``right`` of its key at or before its time, as the struct ``latest``.

    The latest row has the largest (``ts``, ``seq``); ``latest`` holds these and ``payload``, or is NULL without
    one.  Both inputs are put in one order, which is cut into pieces by time, so a key with most of the rows
    is spread over tasks.
    """
    found = F.struct(ts, seq, *payload)
    rows = right.select(key, ts, F.lit(0).alias("_side"), F.col(seq).alias("_seq"), found.alias("_right")).unionByName(
        left.select(key, ts, F.lit(1).alias("_side"), F.lit(0).cast("long").alias("_seq"), F.struct(*left.columns).alias("_left")),
        allowMissingColumns=True)
    run = keyed_running(rows, [key], F.struct(ts, "_side", "_seq"), piece_of(ts, time_piece(left)),
                        [Spec("latest", "last_nonnull_before", "_right")])
    return run.where("_side = 1").select("_left.*", "latest")
