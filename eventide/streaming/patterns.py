"""Event-time sequence patterns on streams that arrive out of order.

Rows of a key are buffered in list state and released in (ts, seq) order once
the watermark has passed them, so no earlier row can still arrive.  The
pattern step sees the released rows in event-time order, with the last
released rows of the key carried in value state, and therefore matches
exactly what the batch job finds on the same rows.  A timer at the oldest
buffered time wakes the key when the watermark moves past it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle


class FailRuns(StatefulProcessor):
    """Runs of ``n`` adjacent failures per user in event-time order (overlapping runs count)."""

    def __init__(self, n: int = 3, fail: str = "fail"):
        self.n, self.fail = n, fail

    def init(self, handle: StatefulProcessorHandle) -> None:
        from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

        self.handle = handle
        row = [StructField("ts", LongType()), StructField("seq", LongType()), StructField("ip", StringType()),
               StructField("f", BooleanType())]
        self.buffer = handle.getListState("buffer", StructType(row))
        self.recent = handle.getListState("recent", StructType(row))

    def _release(self, user, watermark: int):
        rows = [tuple(r) for r in self.buffer.get()] if self.buffer.exists() else []
        ready = sorted((r for r in rows if r[0] < watermark), key=lambda r: (r[0], r[1]))
        keep = [r for r in rows if r[0] >= watermark]
        recent = [tuple(r) for r in self.recent.get()] if self.recent.exists() else []
        matches = []
        for r in ready:
            recent = (recent + [r])[-self.n:]
            if len(recent) == self.n and all(x[3] for x in recent):
                matches.append((user, recent[0][1], recent[0][0], recent[1][0], recent[2][0]))
        if recent:
            self.recent.put(recent)
        if keep:
            self.buffer.put(keep)
            self.handle.registerTimer(min(r[0] for r in keep) + 1)
        else:
            self.buffer.clear()
        return matches

    def _emit(self, matches):
        if matches:
            yield pd.DataFrame(matches, columns=["user_id", "first_seq", "first_ts_ms", "second_ts_ms",
                                                 "third_ts_ms"])

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True)
        new = [(int(t), int(s), ip, ev == self.fail)
               for t, s, ip, ev in zip(pdf["ts_ms"], pdf["seq"], pdf["ip_address"], pdf["event_type"])]
        self.buffer.appendList(new)
        for t in {r[0] for r in new}:
            self.handle.registerTimer(t + 1)
        yield from self._emit(self._release(key[0], timerValues.getCurrentWatermarkInMs()))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._emit(self._release(key[0], timerValues.getCurrentWatermarkInMs()))

    def close(self) -> None:
        pass


def fail_runs_stream(logins: DataFrame, lateness: str = "1 hour", n: int = 3) -> DataFrame:
    """Matches of ``n`` adjacent failed logins per user, in event-time order, as an append stream.

    ``lateness`` must cover how far rows arrive out of event-time order; later
    rows are dropped by Spark before they reach the buffer.
    """
    timed = (logins.select("user_id", "seq", "ip_address", "event_type", "ts_ms")
                   .withColumn("et", F.timestamp_millis("ts_ms")).withWatermark("et", lateness))
    return timed.groupBy("user_id").transformWithStateInPandas(
        statefulProcessor=FailRuns(n), outputMode="Append", timeMode="EventTime",
        outputStructType="user_id string, first_seq long, first_ts_ms long, second_ts_ms long, third_ts_ms long")
