"""Event-time windows on a live stream, closed by a watermark that each row moves on.

A window is closed for a row if some row that arrived before has an event time at or after its
end.  All jobs take rows in ``seq`` order: batches may be cut anywhere between them.  Counts are
kept for open windows only.  Each function that starts a job has one beside it that
returns what the job has written, windows still open included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators import ranking
from eventide.operators.lateness import classify_with_max_before, with_max_before
from eventide.operators.ordered import prefix_max, piece_of
from eventide.operators.windows import window_start, with_tumbling
from eventide.streaming.carried import CarriedTables, start


def _judged(batch: DataFrame, newest: int | None) -> DataFrame:
    """The rows with the largest event time that arrived before each, earlier batches included."""
    return with_max_before(batch).withColumn("max_prev_ts", F.greatest("max_prev_ts", F.lit(newest).cast("long")))


def _after(column: str, newest: int | None, delay: int = 0) -> Column:
    """True for windows that rows up to ``newest`` have not closed."""
    return F.lit(True) if newest is None else F.col(column) + delay > newest


# ------------------------------------------------------------------ ranking per sliding window

def _ranked(counts: DataFrame, key: str, n: int) -> DataFrame:
    top = ranking.top_n(counts, ["window_start_ms"], "cnt", key, n)
    return top.select("window_start_ms", "window_end_ms", key, "cnt", F.col("rank").cast("int"))


def start_sliding_top(events: DataFrame, folder: str, key: str, size: int, slide: int, n: int,
                      every: str | None = None) -> StreamingQuery:
    """Rank the ``n`` most frequent keys of each sliding window, once, when it closes.

    Rows without a key are skipped and do not move the watermark.
    """
    schema = f"window_start_ms long, window_end_ms long, {key} string, cnt long"

    def step(batch: DataFrame, batch_id: int, tables: CarriedTables) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col(key).isNotNull()).select("seq", key, "ts_ms")
        before = tables.clocks(spark, batch_id, "newest")
        pane = window_start("ts_ms", slide)
        placed = (_judged(rows, before["newest"])
                  .withColumn("window_start_ms", F.explode(F.sequence(pane - (size - slide), pane, F.lit(slide))))
                  .withColumn("window_end_ms", F.col("window_start_ms") + size)
                  .where("max_prev_ts IS NULL OR max_prev_ts < window_end_ms"))
        new = placed.groupBy("window_start_ms", "window_end_ms", key).agg(F.count("*").alias("cnt"))
        held = tables.before(spark, "windows", batch_id, schema).where(_after("window_end_ms", before["newest"]))
        counts = held.unionByName(new).groupBy("window_start_ms", "window_end_ms", key).agg(F.sum("cnt").alias("cnt"))
        counts = tables.carry(counts, "windows", batch_id)
        now = tables.set_clocks(rows, batch_id, before, newest="ts_ms")
        tables.write(_ranked(counts.where(~_after("window_end_ms", now["newest"])), key, n), "rankings", batch_id)

    return start(events, folder, step, every)


def sliding_top(spark: SparkSession, folder: str, key: str, n: int) -> DataFrame:
    """The rankings of all closed windows, and those of open ones as they stand."""
    tables = CarriedTables(folder)
    done = tables.last_batch(spark) + 1
    counts = tables.before(spark, "windows", done, f"window_start_ms long, window_end_ms long, {key} string, cnt long")
    still_open = counts.where(_after("window_end_ms", tables.clocks(spark, done, "newest")["newest"]))
    return tables.all(spark, "rankings").drop("batch_id").unionByName(_ranked(still_open, key, n))


# ------------------------------------------------------------------ counts corrected for late rows

def start_late_counts(events: DataFrame, folder: str, key: str, size: int, delay: int, lateness: int,
                      every: str | None = None) -> StreamingQuery:
    """Count rows per key and window, correct the counts for late rows and set later ones aside.

    A window gives its count when the newest event time is ``delay`` past its end, and a corrected
    one for each row that arrives within ``lateness`` after that.  Then it is forgotten, and rows that
    still arrive for it go to a separate table.
    """
    group = [key, "window_start_ms", "window_end_ms"]
    schema = f"{key} string, window_start_ms long, window_end_ms long, on_time long, late_before long, late long"

    def step(batch: DataFrame, batch_id: int, tables: CarriedTables) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col(key).isNotNull())
        before = tables.clocks(spark, batch_id, "newest")
        judged = classify_with_max_before(_judged(rows, before["newest"]), size, delay, lateness)
        judged = tables.carry(judged, "judged", batch_id)
        tables.write(judged.where("lateness = 'too_late'").drop("lateness", "max_prev_ts"), "too_late", batch_id)

        new = judged.where("lateness <> 'too_late'").groupBy(*group).agg(
            F.count_if(F.col("lateness") == "on_time").alias("on_time"), F.lit(0).cast("long").alias("late_before"),
            F.count_if(F.col("lateness") == "allowed").alias("late"))
        held = tables.before(spark, "windows", batch_id, schema).where(_after("window_end_ms", before["newest"], delay + lateness))
        held = held.withColumn("late_before", F.col("late"))
        counts = held.unionByName(new).groupBy(*group).agg(*(F.sum(c).alias(c) for c in ("on_time", "late_before", "late")))
        counts = tables.carry(counts, "windows", batch_id)
        now = tables.set_clocks(rows, batch_id, before, newest="ts_ms")

        closed = counts.where(_after("window_end_ms", before["newest"], delay) & ~_after("window_end_ms", now["newest"], delay))
        order = Window.partitionBy(*group).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
        late = judged.where("lateness = 'allowed'").select(*group, "seq").withColumn("place", F.count("*").over(order))
        late = late.join(counts, group).select(
            *group, F.lit("late").alias("kind"), (F.col("on_time") + F.col("late_before") + F.col("place")).alias("cnt"), "seq")
        tables.write(_close_rows(closed, group).unionByName(late), "counts", batch_id)

    return start(events, folder, step, every)


def _close_rows(counts: DataFrame, group: list[str]) -> DataFrame:
    return counts.where("on_time > 0").select(
        *group, F.lit("close").alias("kind"), F.col("on_time").alias("cnt"), F.lit(None).cast("long").alias("seq"))


def late_counts(spark: SparkSession, folder: str, key: str, delay: int) -> DataFrame:
    """The counts of all windows and their corrections; open windows count as closed now."""
    tables = CarriedTables(folder)
    done = tables.last_batch(spark) + 1
    schema = f"{key} string, window_start_ms long, window_end_ms long, on_time long, late_before long, late long"
    still_open = tables.before(spark, "windows", done, schema).where(
        _after("window_end_ms", tables.clocks(spark, done, "newest")["newest"], delay))
    return tables.all(spark, "counts").drop("batch_id").unionByName(
        _close_rows(still_open, [key, "window_start_ms", "window_end_ms"]))


# ------------------------------------------------------------------ distinct users per window

VISITS = "window_start_ms long, window_end_ms long, user string"


def start_window_visitors(events: DataFrame, folder: str, size: int, every: str | None = None) -> StreamingQuery:
    """Count the distinct users of each window when it closes, and forget them then.

    Rows without a user are skipped and do not move the watermark.
    """

    def step(batch: DataFrame, batch_id: int, tables: CarriedTables) -> None:
        spark = batch.sparkSession
        rows = batch.where("user IS NOT NULL").select("seq", "user", "ts_ms")
        before = tables.clocks(spark, batch_id, "newest")
        new = with_tumbling(_judged(rows, before["newest"]), "ts_ms", size).where("max_prev_ts IS NULL OR max_prev_ts < window_end_ms")
        held = tables.before(spark, "visitors", batch_id, VISITS).where(_after("window_end_ms", before["newest"]))
        visitors = tables.carry(held.unionByName(new.select(held.columns)).distinct(), "visitors", batch_id)
        now = tables.set_clocks(rows, batch_id, before, newest="ts_ms")
        tables.write(_visitor_counts(visitors.where(~_after("window_end_ms", now["newest"]))), "counts", batch_id)

    return start(events, folder, step, every)


def _visitor_counts(visitors: DataFrame) -> DataFrame:
    return visitors.groupBy("window_start_ms", "window_end_ms").agg(F.count("*").alias("uv"))


def window_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users of all closed windows, and those of open ones so far."""
    tables = CarriedTables(folder)
    done = tables.last_batch(spark) + 1
    still_open = tables.before(spark, "visitors", done, VISITS).where(
        _after("window_end_ms", tables.clocks(spark, done, "newest")["newest"]))
    return tables.all(spark, "counts").drop("batch_id").unionByName(_visitor_counts(still_open))


# ------------------------------------------------------------------ two channels with delays of their own

CHANNEL_VISITS = "window_start_ms long, window_end_ms long, user string, click_pv long, tap_pv long"


def _merged_watermark(clicks: int | None, taps: int | None, delays: tuple[int, int]) -> int | None:
    return None if clicks is None or taps is None else min(clicks - delays[0], taps - delays[1]) - 1


def start_channel_traffic(clicks: DataFrame, taps: DataFrame, folder: str, size: int, delays: tuple[int, int],
                          every: str | None = None) -> StreamingQuery:
    """Count views and visitors per window over two channels that run late by different amounts.

    Rows are taken in order of arrival, clicks before taps.  Each channel has a watermark, its newest
    event time less its delay.  A window closes when the slower one has passed it; rows that come later
    are set aside with their channel and window.
    """
    columns = ["seq", "user", "url", "ts_ms", "arrival_ms"]
    both = clicks.select(F.lit("click").alias("channel"), *columns).unionByName(taps.select(F.lit("tap").alias("channel"), *columns))
    is_click = F.col("channel") == "click"
    times = {"click_ts": F.when(is_click, F.col("ts_ms")), "tap_ts": F.when(~is_click, F.col("ts_ms"))}

    def step(batch: DataFrame, batch_id: int, tables: CarriedTables) -> None:
        spark = batch.sparkSession
        before = tables.clocks(spark, batch_id, *times)
        rows = prefix_max(batch, ["arrival_ms", "channel", "seq"], piece_of("arrival_ms", 10_000), times)
        for name in times:
            rows = rows.withColumn(name, F.greatest(name, F.lit(before[name]).cast("long")))
        slower = F.when(F.col("click_ts").isNotNull() & F.col("tap_ts").isNotNull(),
                        F.least(F.col("click_ts") - delays[0], F.col("tap_ts") - delays[1]) - 1)
        rows = with_tumbling(rows.withColumn("watermark_ms", slower), "ts_ms", size)
        rows = tables.carry(rows.withColumn("late", F.coalesce(F.col("watermark_ms") >= F.col("window_end_ms") - 1, F.lit(False))),
                            "judged", batch_id)
        tables.write(rows.where("late").select("channel", *columns, "window_start_ms", "window_end_ms"), "late", batch_id)

        new = rows.where("NOT late").groupBy("window_start_ms", "window_end_ms", "user").agg(
            F.count_if(is_click).alias("click_pv"), F.count_if(~is_click).alias("tap_pv"))
        held = tables.before(spark, "visits", batch_id, CHANNEL_VISITS).where(
            _after("window_end_ms", _merged_watermark(before["click_ts"], before["tap_ts"], delays), -1))
        visits = held.unionByName(new).groupBy("window_start_ms", "window_end_ms", "user").agg(
            F.sum("click_pv").alias("click_pv"), F.sum("tap_pv").alias("tap_pv"))
        visits = tables.carry(visits, "visits", batch_id)
        now = tables.set_clocks(batch, batch_id, before, **times)
        passed = _merged_watermark(now["click_ts"], now["tap_ts"], delays)
        tables.write(_traffic(visits.where(~_after("window_end_ms", passed, -1))), "traffic", batch_id)

    return start(both, folder, step, every)


def _traffic(visits: DataFrame) -> DataFrame:
    return visits.groupBy("window_start_ms", "window_end_ms").agg(
        F.sum("click_pv").alias("click_pv"), F.sum("tap_pv").alias("tap_pv"), F.count("user").alias("uv"))


def channel_traffic(spark: SparkSession, folder: str, delays: tuple[int, int]) -> DataFrame:
    """Views and visitors of all closed windows, and those of open ones so far."""
    tables = CarriedTables(folder)
    done = tables.last_batch(spark) + 1
    now = tables.clocks(spark, done, "click_ts", "tap_ts")
    still_open = tables.before(spark, "visits", done, CHANNEL_VISITS).where(
        _after("window_end_ms", _merged_watermark(now["click_ts"], now["tap_ts"], delays), -1))
    return tables.all(spark, "traffic").drop("batch_id").unionByName(_traffic(still_open))
