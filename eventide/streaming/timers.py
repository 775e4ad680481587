"""Event-time timers on a stream, kept in checkpointed state.

Each row registers a timer for its key at ``ts + delay``; timers of one key at
the same instant coincide.  A timer fires once the stream's watermark passes
it and emits (key, timer instant).  Timers live in the state store (RocksDB)
and survive a restart of the query from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle


class FollowUpTimers(StatefulProcessor):
    """Register a timer ``delay`` ms after each row's event time; emit a row when it fires."""

    def __init__(self, key: str, delay: int):
        self.key_name = key
        self.delay = delay

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        due = set()
        for pdf in rows:
            due.update(int(t) + self.delay for t in pdf["ts_ms"])
        for t in sorted(due):
            self.handle.registerTimer(t)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({self.key_name: [key[0]], "timer_ms": [expiredTimerInfo.getExpiryTimeInMs()]})

    def close(self) -> None:
        pass


def event_time_timers_stream(events: DataFrame, key: str = "user", delay: int = 10_000,
                             lateness: str = "1 hour") -> DataFrame:
    """Fired timers as an append-mode stream.  Rows later than ``lateness`` behind the
    newest event time are dropped by Spark before they can register a timer."""
    timed = (events.where(F.col(key).isNotNull()).select(key, "ts_ms")
                   .withColumn("et", F.timestamp_millis("ts_ms")).withWatermark("et", lateness))
    return timed.groupBy(key).transformWithStateInPandas(
        statefulProcessor=FollowUpTimers(key, delay), outputStructType=f"{key} string, timer_ms long",
        outputMode="Append", timeMode="EventTime")


class PeriodicReport(StatefulProcessor):
    """Per key: a lifetime count and one pending report time, with one event-time timer.

    Rows of a micro-batch are taken in (ts, seq) order.  A row later than the
    pending report time closes that report (with the count of the rows before
    it) and becomes the next anchor; the timer fires the last report once the
    watermark passes it.
    """

    def __init__(self, key: str, interval: int):
        self.key_name = key
        self.interval = interval

    def init(self, handle: StatefulProcessorHandle) -> None:
        from pyspark.sql.types import LongType, StructField, StructType

        self.handle = handle
        schema = StructType([StructField("count", LongType()), StructField("due", LongType())])
        self.state = handle.getValueState("report", schema)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(["ts_ms", "seq"], kind="stable")
        count, due = self.state.get() if self.state.exists() else (0, None)
        old_due = due
        reports = []
        for ts in pdf["ts_ms"]:
            ts = int(ts)
            if due is not None and ts > due:
                reports.append((due, count))
                due = None
            if due is None:
                due = ts + self.interval
            count += 1
        if old_due is not None and old_due != due:
            self.handle.deleteTimer(old_due)
        if due is not None and due != old_due:
            self.handle.registerTimer(due)
        self.state.update((count, due))
        if reports:
            yield pd.DataFrame({self.key_name: key[0], "report_ts_ms": [r[0] for r in reports],
                                "pv": [r[1] for r in reports]})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        count, due = self.state.get()
        self.state.update((count, None))
        yield pd.DataFrame({self.key_name: [key[0]], "report_ts_ms": [due], "pv": [count]})

    def close(self) -> None:
        pass


def periodic_report_stream(events: DataFrame, key: str = "user", interval: int = 10_000,
                           lateness: str = "0 seconds") -> DataFrame:
    """Each key's lifetime count reported ``interval`` ms after its first unreported row.

    Equal to the batch job when rows arrive in event-time order; rows later than
    ``lateness`` are dropped by Spark before they reach the state.
    """
    timed = (events.where(F.col(key).isNotNull()).select(key, "ts_ms", "seq")
                   .withColumn("et", F.timestamp_millis("ts_ms")).withWatermark("et", lateness))
    return timed.groupBy(key).transformWithStateInPandas(
        statefulProcessor=PeriodicReport(key, interval), outputStructType=f"{key} string, report_ts_ms long, pv long",
        outputMode="Append", timeMode="EventTime")


class PaymentTimeout(StatefulProcessor):
    """Per order: creations wait for the next payment; a timer at each deadline times them out.

    A payment less than ``within`` ms after a waiting creation pays it (several
    creations may share one payment); a creation still waiting when the
    watermark passes its deadline times out.
    """

    def __init__(self, within: int):
        self.within = within

    def init(self, handle: StatefulProcessorHandle) -> None:
        from pyspark.sql.types import LongType, StringType, StructField, StructType

        self.handle = handle
        schema = StructType([StructField("ts", LongType()), StructField("seq", LongType()),
                             StructField("user", StringType())])
        self.waiting = handle.getListState("waiting", schema)

    def _rows(self, order_id, done):
        return pd.DataFrame({"order_id": order_id, "user_id": [d[0] for d in done],
                             "create_ts_ms": [d[1] for d in done], "pay_ts_ms": [d[2] for d in done],
                             "status": [d[3] for d in done], "deadline_ms": [d[1] + self.within for d in done]})

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(["ts_ms", "seq"], kind="stable")
        waiting = [tuple(w) for w in self.waiting.get()] if self.waiting.exists() else []
        done = []
        for event, ts, seq, user in zip(pdf["event_type"], pdf["ts_ms"], pdf["seq"], pdf["user_id"]):
            ts = int(ts)
            if event == "create":
                waiting.append((ts, int(seq), user))
                self.handle.registerTimer(ts + self.within)
            elif event == "pay" and waiting:
                for c_ts, _, c_user in waiting:
                    paid = ts - c_ts < self.within
                    done.append((c_user, c_ts, ts if paid else None, "paid" if paid else "timeout"))
                    self.handle.deleteTimer(c_ts + self.within)
                waiting = []
        if waiting:
            self.waiting.put(waiting)
        else:
            self.waiting.clear()
        if done:
            yield self._rows(key[0], done)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        deadline = expiredTimerInfo.getExpiryTimeInMs()
        waiting = [tuple(w) for w in self.waiting.get()] if self.waiting.exists() else []
        due = [w for w in waiting if w[0] + self.within <= deadline]
        rest = [w for w in waiting if w[0] + self.within > deadline]
        if rest:
            self.waiting.put(rest)
        else:
            self.waiting.clear()
        if due:
            yield self._rows(key[0], [(u, c_ts, None, "timeout") for c_ts, _, u in due])

    def close(self) -> None:
        pass


def payment_timeout_stream(orders: DataFrame, within: int = 900_000, lateness: str = "0 seconds") -> DataFrame:
    """Paid and timed-out order creations as an append stream (rows in event-time order)."""
    timed = (orders.select("order_id", "user_id", "event_type", "ts_ms", "seq")
                   .withColumn("et", F.timestamp_millis("ts_ms")).withWatermark("et", lateness))
    return timed.groupBy("order_id").transformWithStateInPandas(
        statefulProcessor=PaymentTimeout(within),
        outputStructType="order_id string, user_id string, create_ts_ms long, pay_ts_ms long, status string, "
                         "deadline_ms long",
        outputMode="Append", timeMode="EventTime")


class Reconciler(StatefulProcessor):
    """Per order id: at most one pending payment row (either side) and a timer ending its wait.

    A new row first expires a pending row more than ``within`` ms older, then
    matches a pending row of the other side, or supersedes one of its own side
    and waits itself.  When the watermark passes a pending row's wait, the row
    ends unmatched.  Every input row gets exactly one output row.
    """

    def __init__(self, within: int):
        self.within = within

    def init(self, handle: StatefulProcessorHandle) -> None:
        from pyspark.sql.types import LongType, StringType, StructField, StructType

        self.handle = handle
        schema = StructType([StructField("side", StringType()), StructField("seq", LongType()),
                             StructField("ts", LongType())])
        self.pending = handle.getValueState("pending", schema)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True)
        pdf["_sr"] = (pdf["side"] != "app").astype(int)
        pdf = pdf.sort_values(["ts_ms", "seq", "_sr"], kind="stable")
        pend = tuple(self.pending.get()) if self.pending.exists() else None
        out = []

        def end(p, status, partner=None):
            out.append((p[0], p[1], p[2], status, partner))
            self.handle.deleteTimer(p[2] + self.within + 1)

        for side, seq, ts in zip(pdf["side"], pdf["seq"], pdf["ts_ms"]):
            seq, ts = int(seq), int(ts)
            if pend is not None and pend[2] < ts - self.within:
                end(pend, f"{pend[0]}_only")
                pend = None
            if pend is not None and pend[0] != side:
                end(pend, "matched", seq)
                out.append((side, seq, ts, "matched", pend[1]))
                pend = None
            else:
                if pend is not None:
                    end(pend, "superseded")
                pend = (side, seq, ts)
                self.handle.registerTimer(ts + self.within + 1)
        if pend is not None:
            self.pending.update(pend)
        else:
            self.pending.clear()
        if out:
            yield pd.DataFrame({"order_id": key[0], "side": [o[0] for o in out], "seq": [o[1] for o in out],
                                "ts_ms": [o[2] for o in out], "status": [o[3] for o in out],
                                "partner_seq": pd.array([o[4] for o in out], dtype="Int64")})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if not self.pending.exists():
            return
        side, seq, ts = self.pending.get()
        if ts + self.within + 1 > expiredTimerInfo.getExpiryTimeInMs():
            return
        self.pending.clear()
        yield pd.DataFrame({"order_id": [key[0]], "side": [side], "seq": [seq], "ts_ms": [ts],
                            "status": [f"{side}_only"], "partner_seq": pd.array([None], dtype="Int64")})

    def close(self) -> None:
        pass


def reconcile_stream(app: DataFrame, gateway: DataFrame, within: int = 5_000,
                     lateness: str = "0 seconds") -> DataFrame:
    """Reconciliation of two payment streams (rows in event-time order) as an append stream."""
    rows = (app.select("order_id", F.lit("app").alias("side"), "seq", "ts_ms")
            .unionByName(gateway.select("order_id", F.lit("gateway").alias("side"), "seq", "ts_ms"))
            .withColumn("et", F.timestamp_millis("ts_ms")).withWatermark("et", lateness))
    return rows.groupBy("order_id").transformWithStateInPandas(
        statefulProcessor=Reconciler(within),
        outputStructType="order_id string, side string, seq long, ts_ms long, status string, partner_seq long",
        outputMode="Append", timeMode="EventTime")


class EarlyFiring(StatefulProcessor):
    """Per key: each open window's row counts by first tick, and one timer per tick.

    Ticks are start, start + tick, ..., and end - 1.  When the watermark passes
    a tick, the window's rows with ts <= tick are counted and emitted (empty
    ticks are skipped); the last tick drops the window from state.
    """

    def __init__(self, key: str, size: int, tick: int):
        self.key_name, self.size, self.tick = key, size, tick
        self.n_ticks = size // tick + 1

    def init(self, handle: StatefulProcessorHandle) -> None:
        from pyspark.sql.types import ArrayType, LongType, StructField, StructType

        self.handle = handle
        self.windows = handle.getMapState(
            "windows", StructType([StructField("start", LongType())]),
            StructType([StructField("counts", ArrayType(LongType()))]))

    def _tick_time(self, start: int, k: int) -> int:
        return start + self.size - 1 if k == self.n_ticks - 1 else start + k * self.tick

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True)
        for ts in pdf["ts_ms"]:
            ts = int(ts)
            start = ts - ts % self.size
            k = min(-(-(ts - start) // self.tick), self.n_ticks - 1)
            if self.windows.containsKey((start,)):
                counts = list(self.windows.getValue((start,))[0])
            else:
                counts = [0] * self.n_ticks
                for j in range(self.n_ticks):
                    self.handle.registerTimer(self._tick_time(start, j))
            counts[k] += 1
            self.windows.updateValue((start,), (counts,))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        t = expiredTimerInfo.getExpiryTimeInMs()
        start = t - t % self.size
        if not self.windows.containsKey((start,)):
            return
        counts = list(self.windows.getValue((start,))[0])
        k = self.n_ticks - 1 if t == start + self.size - 1 else (t - start) // self.tick
        cnt = sum(counts[:k + 1])
        if k == self.n_ticks - 1:
            self.windows.removeKey((start,))
        if cnt > 0:
            yield pd.DataFrame({self.key_name: [key[0]], "window_start_ms": [start],
                                "window_end_ms": [start + self.size], "tick_ms": [t], "cnt": [cnt]})

    def close(self) -> None:
        pass


def early_fire_stream(clicks: DataFrame, key: str = "url", size: int = 10_000, tick: int = 1_000,
                      lateness: str = "0 seconds") -> DataFrame:
    """Partial window counts at every tick, emitted as the watermark passes each tick."""
    timed = (clicks.where(F.col(key).isNotNull()).select(key, "ts_ms")
                   .withColumn("et", F.timestamp_millis("ts_ms")).withWatermark("et", lateness))
    return timed.groupBy(key).transformWithStateInPandas(
        statefulProcessor=EarlyFiring(key, size, tick), outputMode="Append", timeMode="EventTime",
        outputStructType=f"{key} string, window_start_ms long, window_end_ms long, tick_ms long, cnt long")


class EvictingTicks(EarlyFiring):
    """Like ``EarlyFiring``, but a tick counts only rows newer than (newest row so far - keep).

    State per window is a count per distinct timestamp, at most the window
    length in milliseconds.
    """

    def __init__(self, key: str, size: int, tick: int, keep: int):
        super().__init__(key, size, tick)
        self.keep = keep

    def init(self, handle: StatefulProcessorHandle) -> None:
        from pyspark.sql.types import ArrayType, LongType, StructField, StructType

        self.handle = handle
        self.windows = handle.getMapState(
            "windows", StructType([StructField("start", LongType())]),
            StructType([StructField("times", ArrayType(LongType())), StructField("counts", ArrayType(LongType()))]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True)
        for ts in pdf["ts_ms"]:
            ts = int(ts)
            start = ts - ts % self.size
            if self.windows.containsKey((start,)):
                times, counts = (list(v) for v in self.windows.getValue((start,)))
            else:
                times, counts = [], []
                for j in range(self.n_ticks):
                    self.handle.registerTimer(self._tick_time(start, j))
            if ts in times:
                counts[times.index(ts)] += 1
            else:
                times.append(ts)
                counts.append(1)
            self.windows.updateValue((start,), (times, counts))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        t = expiredTimerInfo.getExpiryTimeInMs()
        start = t - t % self.size
        if not self.windows.containsKey((start,)):
            return
        times, counts = (list(v) for v in self.windows.getValue((start,)))
        if t == start + self.size - 1:
            self.windows.removeKey((start,))
        seen = [(x, c) for x, c in zip(times, counts) if x <= t]
        if seen:
            newest = max(x for x, _ in seen)
            cnt = sum(c for x, c in seen if x > newest - self.keep)
            yield pd.DataFrame({self.key_name: [key[0]], "window_start_ms": [start],
                                "window_end_ms": [start + self.size], "tick_ms": [t], "cnt": [cnt]})


def evicting_ticks_stream(clicks: DataFrame, key: str = "url", size: int = 10_000, tick: int = 1_000,
                          keep: int = 2_000, lateness: str = "0 seconds") -> DataFrame:
    """At every tick, the window's rows within ``keep`` ms of the newest one seen so far."""
    timed = (clicks.where(F.col(key).isNotNull()).select(key, "ts_ms")
                   .withColumn("et", F.timestamp_millis("ts_ms")).withWatermark("et", lateness))
    return timed.groupBy(key).transformWithStateInPandas(
        statefulProcessor=EvictingTicks(key, size, tick, keep), outputMode="Append", timeMode="EventTime",
        outputStructType=f"{key} string, window_start_ms long, window_end_ms long, tick_ms long, cnt long")


class Cumulating(StatefulProcessor):
    """Per key: counts per step slice of each period; each window [h, h + k*step) is emitted
    when the watermark reaches its end (windows without rows are skipped)."""

    def __init__(self, key: str, step: int, size: int):
        self.key_name, self.step, self.size = key, step, size
        self.n = size // step

    def init(self, handle: StatefulProcessorHandle) -> None:
        from pyspark.sql.types import ArrayType, LongType, StructField, StructType

        self.handle = handle
        self.periods = handle.getMapState(
            "periods", StructType([StructField("start", LongType())]),
            StructType([StructField("counts", ArrayType(LongType()))]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True)
        for ts in pdf["ts_ms"]:
            ts = int(ts)
            h = ts - ts % self.size
            if self.periods.containsKey((h,)):
                counts = list(self.periods.getValue((h,))[0])
            else:
                counts = [0] * self.n
                for k in range(1, self.n + 1):
                    self.handle.registerTimer(h + k * self.step)
            counts[(ts - h) // self.step] += 1
            self.periods.updateValue((h,), (counts,))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        end = expiredTimerInfo.getExpiryTimeInMs()
        h = end - self.size if end % self.size == 0 else end - end % self.size
        if not self.periods.containsKey((h,)):
            return
        counts = list(self.periods.getValue((h,))[0])
        k = (end - h) // self.step
        if k == self.n:
            self.periods.removeKey((h,))
        cnt = sum(counts[:k])
        if cnt > 0:
            yield pd.DataFrame({self.key_name: [key[0]], "window_start_ms": [h], "window_end_ms": [end],
                                "cnt": [cnt]})

    def close(self) -> None:
        pass


def cumulate_stream(clicks: DataFrame, key: str = "user", step: int = 1_800_000, size: int = 3_600_000,
                    lateness: str = "0 seconds") -> DataFrame:
    """Cumulating window counts per key, each window emitted when the watermark reaches its end."""
    timed = (clicks.where(F.col(key).isNotNull()).select(key, "ts_ms")
                   .withColumn("et", F.timestamp_millis("ts_ms")).withWatermark("et", lateness))
    return timed.groupBy(key).transformWithStateInPandas(
        statefulProcessor=Cumulating(key, step, size), outputMode="Append", timeMode="EventTime",
        outputStructType=f"{key} string, window_start_ms long, window_end_ms long, cnt long")
