"""Continuous jobs: exact on disordered input, wherever batches are cut and after a restart."""

import shutil
import time

import duckdb
import pytest
from pyspark.sql import functions as F
from tables_util import bag, duck_bag

from eventide.plans import live, windowed
from eventide.streaming import daily_traffic, open_windows, reminders
from eventide.streaming.carried import CarriedTables
from eventide.streaming.jobs import finish, table_stream
from eventide.tables import SCHEMAS

EVENTS = SCHEMAS["click_events"]


def cut(folder, data, tables, shares):
    """The tables' rows as one file per table for each stretch of arrival time between ``shares``."""
    first, last = duckdb.sql("SELECT min(arrival_ms), max(arrival_ms) FROM read_parquet([" + ", ".join(
        f"'{data}/{t}.parquet'" for t in tables) + "])").fetchall()[0]
    bounds = [first, *(int(first + share * (last - first)) for share in shares), last + 1]
    parts = []
    for n, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
        files = [f"{folder}/{table}-{n}.parquet" for table in tables]
        for table, file in zip(tables, files):
            duckdb.sql(f"COPY (SELECT * FROM '{data}/{table}.parquet' WHERE arrival_ms >= {low} AND arrival_ms < {high}) TO '{file}'")
        parts.append(files)
    return parts


def run_in_parts(spark, tmp_path, data, tables, shares, start):
    """Start the job anew for each part of the input, with the same folder; it reads one file of each table at a time."""
    source, folder = tmp_path / "in", str(tmp_path / "job")
    staged = tmp_path / "staged"
    source.mkdir()
    staged.mkdir()
    for files in cut(staged, data, tables, shares):
        for file in files:
            shutil.copy(file, source)
        finish(start([table_stream(spark, str(source), f"{t}-*.parquet", EVENTS) for t in tables], folder))
    return folder


def reference(data, sql, columns):
    con = duckdb.connect()
    for table in ("click_events", "tap_events"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data}/{table}.parquet'")
    return duck_bag(con, sql, columns)


CUTS = [[0.5], [0.13, 0.131, 0.8]]


@pytest.mark.parametrize("shares", CUTS)
def test_ranking_per_window(spark, data_root, tmp_path, shares):
    data = f"{data_root}/odd"
    folder = run_in_parts(spark, tmp_path, data, ["click_events"], shares,
                          lambda s, f: open_windows.start_sliding_top(s[0], f, "url", 10_000, 5_000, 2))
    got = open_windows.sliding_top(spark, folder, "url", 2)
    assert bag(got.collect(), got.columns) == reference(data, windowed.URL_TOP_N_SLIDING_SQL, got.columns)
    # each window was ranked once, in the batch that closed it
    ranked = CarriedTables(folder).all(spark, "rankings")
    assert ranked.groupBy("window_end_ms", "rank").count().where("count > 1").isEmpty()


@pytest.mark.parametrize("shares", CUTS)
def test_late_counts_and_forgotten_windows(spark, data_root, tmp_path, shares):
    data = f"{data_root}/odd"
    folder = run_in_parts(spark, tmp_path, data, ["click_events"], shares,
                          lambda s, f: open_windows.start_late_counts(s[0], f, "url", 10_000, 2_000, 60_000))
    got = open_windows.late_counts(spark, folder, "url", 2_000)
    assert bag(got.collect(), got.columns) == reference(data, windowed.LATE_CLICK_WINDOW_COUNTS_SQL, got.columns)
    too_late = CarriedTables(folder).all(spark, "too_late").select("seq", "url", "window_start_ms")
    assert bag(too_late.collect(), too_late.columns) == reference(data, windowed.LATE_CLICK_SIDE_OUTPUT_SQL, too_late.columns)
    # what a batch takes over reaches back no further than the allowed lateness
    tables, last = CarriedTables(folder), len(shares) + 1
    newest = tables.clocks(spark, last, "newest")["newest"]
    held = tables.before(spark, "windows", last, "window_end_ms long").where(F.col("window_end_ms") + 62_000 > newest)
    everything = got.select("url", "window_start_ms").distinct().count()
    assert 0 < held.count() < everything / 20


@pytest.mark.parametrize("shares", CUTS)
def test_distinct_users(spark, data_root, tmp_path, shares):
    data = f"{data_root}/odd"
    folder = run_in_parts(spark, tmp_path, data, ["click_events"], shares,
                          lambda s, f: open_windows.start_window_visitors(s[0], f, 10_000))
    got = open_windows.window_visitors(spark, folder)
    assert bag(got.collect(), got.columns) == reference(data, live.WINDOW_UV_STREAM_SQL, got.columns)


@pytest.mark.parametrize("shares", CUTS)
def test_two_channels_with_one_watermark(spark, data_root, tmp_path, shares):
    data = f"{data_root}/odd"
    folder = run_in_parts(spark, tmp_path, data, ["click_events", "tap_events"], shares,
                          lambda s, f: open_windows.start_channel_traffic(*s, f, 10_000, live.CHANNEL_DELAYS))
    got = open_windows.channel_traffic(spark, folder, live.CHANNEL_DELAYS)
    assert bag(got.collect(), got.columns) == reference(data, live.MERGED_CHANNEL_TRAFFIC_SQL, got.columns)
    # every row is counted or late
    counted = got.agg(F.sum(F.col("click_pv") + F.col("tap_pv"))).first()[0]
    rows = sum(spark.read.parquet(f"{data}/{t}.parquet").count() for t in ("click_events", "tap_events"))
    late = CarriedTables(folder).all(spark, "late").count()
    assert late > 0 and counted + late == rows


@pytest.mark.parametrize("shares", CUTS)
def test_cart_reminders(spark, data_root, tmp_path, shares):
    data = f"{data_root}/odd"
    folder = run_in_parts(spark, tmp_path, data, ["click_events"], shares,
                          lambda s, f: reminders.start_cart_reminders(s[0], f, 900_000))
    got = reminders.cart_reminders(spark, folder, 900_000, pending=True)
    assert bag(got.collect(), got.columns) == reference(data, live.ABANDONED_CART_REMINDERS_SQL, got.columns)


def test_reminder_needs_no_further_click(spark, tmp_path):
    source, folder = tmp_path / "in", str(tmp_path / "job")
    now = int(time.time() * 1000)
    # made-up clicks: the second user checks out in time
    rows = [(1, "ann", "./cart", 0, now), (2, "bob", "./cart", 0, now), (3, "bob", "./checkout", 0, now + 1)]
    spark.createDataFrame(rows, EVENTS).coalesce(1).write.parquet(str(source))
    clicks = spark.readStream.schema(EVENTS).parquet(str(source))
    query = reminders.start_cart_reminders(clicks, folder, 3_000, ticks=reminders.clock_ticks(spark), every="1 second")
    try:
        sent = []
        deadline = time.time() + 120
        while not sent and time.time() < deadline:
            time.sleep(1)
            if query.lastProgress and query.lastProgress["batchId"] > 0:
                sent = reminders.cart_reminders(spark, folder, 3_000).collect()
        assert query.exception() is None
    finally:
        query.stop()
    assert [tuple(r) for r in sent] == [("ann", now, now + 3_000)]


def test_daily_traffic_in_any_order_of_files(spark, tmp_path):
    # made-up click files; the last one brings an earlier first visit
    day = 86_400_000
    files = {"b.csv": [f"ann, ./home, {day * 2}", f"bob, ./home, {day * 2 + 5}", "user, url, timestamp", ""],
             "c.csv": [f"ann, ./cart, {day * 3}", f"cleo, ./home, {day * 3}", f"cleo, ./home, {day * 3}"],
             "a.csv": [f"ann, ./home, {day}", f"﻿bob , ./home,{day * 2},"]}
    results = []
    for n, order in enumerate((list(files), list(files)[::-1])):
        source, folder = tmp_path / f"in{n}", str(tmp_path / f"job{n}")
        source.mkdir()
        for name in order:
            (source / name).write_text("\n".join(files[name]) + "\n", encoding="utf-8")
            results.append(sorted(map(tuple, live.click_log_daily_traffic(spark, str(source), folder).collect())))
        rejected = daily_traffic.rejected_lines(spark, folder)
        assert sorted((r.path.rsplit("/", 1)[1], r.value) for r in rejected.collect()) == [("b.csv", ""), ("b.csv", "user, url, timestamp")]
    assert results[2] == results[5] == [(day, 1, 1, 1), (day * 2, 3, 2, 1), (day * 3, 3, 2, 1)]
    assert results[1] == [(day * 2, 2, 2, 2), (day * 3, 3, 2, 1)]
