"""Keyed state on streams: running values per key that survive restarts.

``applyInPandasWithState`` keeps one small state row per key in the
checkpointed state store.  Each micro-batch hands a key's new rows to the step
function, which orders them by arrival and continues from the stored state, so
the results equal the batch job over the same rows however the stream is cut
into batches.  A key's rows inside one micro-batch are bounded by the trigger
(``maxFilesPerTrigger`` / ``maxOffsetsPerTrigger``), not by the key's history.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def _running_count_step(key: str, seq: str):
    def step(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True).sort_values(seq, kind="stable")
        start = int(state.get[0]) if state.exists else 0
        counts = start + np.arange(1, len(rows) + 1, dtype="int64")
        state.update((int(counts[-1]),))
        yield pd.DataFrame({seq: rows[seq].to_numpy(), key: k[0], "running_count": counts})
    return step


def running_count_stream(clicks: DataFrame, key: str = "user", seq: str = "seq") -> DataFrame:
    """Per row, the key's running count in arrival order, as an append-mode stream."""
    return (clicks.where(clicks[key].isNotNull()).select(seq, key).groupBy(key)
                  .applyInPandasWithState(_running_count_step(key, seq),
                                          f"{seq} long, {key} string, running_count long",
                                          "count long", "append", GroupStateTimeout.NoTimeout))


def count_changelog_stream(clicks: DataFrame, key: str = "user", seq: str = "seq") -> DataFrame:
    """The per-key running count as +I / -U / +U changelog rows, as an append stream."""
    counted = running_count_stream(clicks, key, seq)
    k = F.col("running_count")
    changes = F.when(k == 1, F.array(F.struct(F.lit("+I").alias("op"), k.alias("cnt")))).otherwise(
        F.array(F.struct(F.lit("-U").alias("op"), (k - 1).alias("cnt")),
                F.struct(F.lit("+U").alias("op"), k.alias("cnt"))))
    return counted.select(key, F.inline(changes), seq)


def _profile_step(key: str, seq: str):
    def step(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True).sort_values(seq, kind="stable")
        if state.exists:
            prev_url, prev_ts, count, first_url = state.get
        else:
            prev_url, prev_ts, count, first_url = None, None, 0, None
        out = {c: [] for c in ("prev_url", "prev_ts_ms", "n", "first_url")}
        for url, ts in zip(rows["url"], rows["ts_ms"]):
            count += 1
            if count == 1:
                first_url = url
            out["prev_url"].append(prev_url)
            out["prev_ts_ms"].append(prev_ts)
            out["n"].append(count)
            out["first_url"].append(first_url)
            prev_url, prev_ts = url, int(ts)
        state.update((prev_url, prev_ts, count, first_url))
        res = rows[[seq, "url", "ts_ms"]].reset_index(drop=True).assign(**{key: k[0]}, **out)
        res["prev_ts_ms"] = res["prev_ts_ms"].astype("Int64")
        res["count_label"] = "count: " + res["n"].astype(str)
        yield res[[seq, key, "url", "ts_ms", "prev_url", "prev_ts_ms", "n", "first_url", "count_label"]]
    return step


def keyed_profile_stream(clicks: DataFrame, key: str = "user", seq: str = "seq") -> DataFrame:
    """Per row, the key's previous row, running count, first url and a count label, from keyed state."""
    return (clicks.where(clicks[key].isNotNull()).select(seq, key, "url", "ts_ms").groupBy(key)
                  .applyInPandasWithState(
                      _profile_step(key, seq),
                      f"{seq} long, {key} string, url string, ts_ms long, prev_url string, prev_ts_ms long, "
                      "n long, first_url string, count_label string",
                      "prev_url string, prev_ts long, n long, first_url string", "append",
                      GroupStateTimeout.NoTimeout))


def _ttl_step(key: str, seq: str, value: str, clock: str, ttl: int):
    def step(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()          # idle for the whole time-to-live: forget the value
            return
        rows = pd.concat(list(batches), ignore_index=True).sort_values(seq, kind="stable")
        prev, at = state.get if state.exists else (None, None)
        outs = []
        for v, t in zip(rows[value], rows[clock]):
            alive = at is not None and int(t) - at < ttl
            outs.append(prev if alive else None)
            prev, at = v, int(t)
        state.update((prev, at))
        state.setTimeoutTimestamp(at + ttl)
        res = rows[[seq, value]].reset_index(drop=True).assign(**{key: k[0]}, **{"prev_" + value: outs})
        yield res[[seq, key, value, "prev_" + value]]
    return step


def previous_with_ttl_stream(clicks: DataFrame, key: str = "user", value: str = "url",
                             clock: str = "arrival_ms", ttl: int = 3_600_000, seq: str = "seq",
                             lateness: str = "1 minute") -> DataFrame:
    """Each row with the key's previous ``value``, kept in state with a time-to-live on ``clock``.

    The value is dropped from state by an event-time timeout once the clock's
    watermark passes the last row plus ``ttl``, so idle keys hold no state.
    """
    timed = (clicks.where(clicks[key].isNotNull()).select(seq, key, value, clock)
                   .withColumn("_clock", F.timestamp_millis(clock)).withWatermark("_clock", lateness))
    return timed.groupBy(key).applyInPandasWithState(
        _ttl_step(key, seq, value, clock, ttl),
        f"{seq} long, {key} string, {value} string, prev_{value} string",
        "prev string, at long", "append", GroupStateTimeout.EventTimeTimeout)


def top_n_changelog_stream(clicks: DataFrame, out: str, checkpoint: str, n: int = 2, key: str = "user",
                           seq: str = "seq", available_now: bool = True):
    """Changelog of the running top ``n`` keys by count, appended to ``out``/changes.

    Running counts come from keyed state; each micro-batch continues the log
    from the previous batch's top ``n`` and change number (a tiny state table
    per batch id), using the piece-parallel changelog of the batch job.
    Outputs and state are overwritten per batch id, so replays repeat nothing.
    """
    from eventide.operators.ordered import seq_piece
    from eventide.operators.ranking import running_top_changelog

    state_dir, changes_dir = f"{out}/state", f"{out}/changes"
    state_schema = f"{key} string, cnt long, next_change long"

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = []
        if batch_id > 0:
            prior = spark.read.schema(state_schema).parquet(f"{state_dir}/batch_id={batch_id - 1}").collect()
        top = sorted(((r[key], r["cnt"]) for r in prior if r[key] is not None), key=lambda e: (-e[1], e[0]))
        first = prior[0]["next_change"] if prior else 0
        changes = running_top_changelog(batch, key, "running_count", seq, n, seq_piece(batch), top, first)
        (changes.write.mode("overwrite").parquet(f"{changes_dir}/batch_id={batch_id}"))
        written = spark.read.parquet(f"{changes_dir}/batch_id={batch_id}")
        made = written.count()
        best = batch.groupBy(key).agg(F.max("running_count").alias("cnt"))
        best = best.orderBy(F.col("cnt").desc(), F.col(key).asc()).limit(n).collect()
        merged = {k: c for k, c in top}
        for r in best:
            merged[r[key]] = max(merged.get(r[key], 0), r["cnt"])
        new_top = sorted(merged.items(), key=lambda e: (-e[1], e[0]))[:n]
        rows = [(k, c, first + made) for k, c in new_top] or [(None, None, first + made)]
        spark.createDataFrame(rows, state_schema).write.mode("overwrite").parquet(
            f"{state_dir}/batch_id={batch_id}")

    counted = running_count_stream(clicks, key, seq)
    w = counted.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def _fail_machine_step(fail: str, needed: int):
    def step(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
        run = int(state.get[0]) if state.exists else 0
        seqs, times = [], []
        for event, seq_v, ts in zip(rows["event_type"], rows["seq"], rows["ts_ms"]):
            if event == fail:
                if run >= needed - 1:
                    seqs.append(int(seq_v))
                    times.append(int(ts))
                run = min(run + 1, needed - 1)
            else:
                run = 0
        state.update((run,))
        if seqs:
            yield pd.DataFrame({"user_id": k[0], "seq": seqs, "ts_ms": times})
    return step


def fail_state_machine_stream(logins: DataFrame, fail: str = "fail", needed: int = 3) -> DataFrame:
    """Alerts of the login state machine on a stream: a failure after ``needed - 1`` failures.

    The state per user is the length of its current run of failures, capped at
    ``needed - 1``; any other event resets it.  Rows are taken in arrival order.
    """
    return (logins.select("user_id", "seq", "event_type", "ts_ms").groupBy("user_id")
                  .applyInPandasWithState(_fail_machine_step(fail, needed), "user_id string, seq long, ts_ms long",
                                          "run long", "append", GroupStateTimeout.NoTimeout))


def _prev_action_step(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
    prev = state.get[0] if state.exists else None
    prevs = []
    for action in rows["action"]:
        prevs.append(prev)
        prev = action
    state.update((prev,))
    yield rows[["seq", "action", "ts_ms"]].reset_index(drop=True).assign(user_id=k[0], prev_action=prevs)


def rule_alerts_stream(actions: DataFrame, rules_path: str, out: str, checkpoint: str,
                       available_now: bool = True):
    """Alert when a user's last two actions equal the pair of the rule in force.

    The previous action per user is keyed state; the rule table is read again
    for every micro-batch (so a newly added rule replaces the previous one from
    its effective time).
    """
    from eventide.operators.joins import rule_matches

    with_prev = (actions.select("user_id", "seq", "action", "ts_ms").groupBy("user_id")
                        .applyInPandasWithState(_prev_action_step,
                                                "seq long, action string, ts_ms long, user_id string, "
                                                "prev_action string", "prev string", "append",
                                                GroupStateTimeout.NoTimeout))

    def step(batch: DataFrame, batch_id: int) -> None:
        rules = batch.sparkSession.read.parquet(rules_path)
        hits = rule_matches(batch, rules, "ts_ms", {"prev_action": "action1", "action": "action2"})
        (hits.select("user_id", "seq", "ts_ms", "rule_id", "action1", "action2")
             .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}"))

    w = with_prev.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def _count_window_step(size: int):
    def step(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
        if state.exists:
            n, first, lo, hi = state.get
        else:
            n, first, lo, hi = 0, None, None, None
        done = []
        for seq_v, ts in zip(rows["seq"], rows["ts_ms"]):
            seq_v, ts = int(seq_v), int(ts)
            if n % size == 0:
                first, lo, hi = seq_v, ts, ts
            lo, hi = min(lo, ts), max(hi, ts)
            n += 1
            if n % size == 0:
                done.append((k[0], n // size, first, seq_v, lo, hi))
        state.update((n, first, lo, hi))
        if done:
            yield pd.DataFrame(done, columns=["user", "window_no", "first_seq", "last_seq", "min_ts_ms",
                                              "max_ts_ms"])
    return step


def count_windows_stream(clicks: DataFrame, size: int = 5) -> DataFrame:
    """Consecutive windows of ``size`` rows per user in arrival order, emitted when full."""
    return (clicks.where(F.col("user").isNotNull()).select("user", "seq", "ts_ms").groupBy("user")
                  .applyInPandasWithState(_count_window_step(size),
                                          "user string, window_no long, first_seq long, last_seq long, "
                                          "min_ts_ms long, max_ts_ms long",
                                          "n long, first long, lo long, hi long", "append",
                                          GroupStateTimeout.NoTimeout))
