"""Streaming jobs: equal to the batch jobs, and exactly once across a stop and restart."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from eventide.operators.aggregates import word_count
from eventide.plans.windowed import counted_sliding_top
from eventide.sources import eventlog
from eventide.streaming import jobs


def _split_write(spark, rows_df, folder, parts, name):
    """Write a table as ``parts`` files that sort in arrival order."""
    pdf = rows_df.toPandas()
    size = (len(pdf) + parts - 1) // parts
    files = []
    for i in range(parts):
        chunk = pdf.iloc[i * size:(i + 1) * size]
        path = f"{folder}/{name}-{i:03d}.parquet"
        chunk.to_parquet(path, index=False)
        files.append(path)
    return files


def test_word_count_stream_survives_restart(spark, data_root, tmp_path):
    lines = spark.read.parquet(f"{data_root}/sf0.001/word_lines.parquet").orderBy("line_id")
    src = tmp_path / "in"
    src.mkdir()
    pdf = lines.toPandas()
    half = len(pdf) // 2
    pdf.iloc[:half].to_parquet(src / "lines-000.parquet", index=False)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        stream = jobs.table_stream(spark, str(src), "lines-*.parquet", "line_id long, value string", max_files=1)
        jobs.finish(jobs.start(jobs.running_word_counts(stream), out, ck, "update"))

    run()
    pdf.iloc[half:].to_parquet(src / "lines-001.parquet", index=False)
    run()    # restarted from the checkpoint: only the new file is read
    got = {r.word: r.cnt for r in jobs.latest_counts(spark, out).collect()}
    exp = {r.word: r.cnt for r in word_count(lines).collect()}
    assert got == exp


def test_top_n_stream_equals_batch_on_ordered_input(spark, data_root, tmp_path):
    raw = duckdb.sql(f"SELECT user, url, ts_ms FROM '{data_root}/sf0.001/click_events.parquet' "
                     "WHERE url IS NOT NULL ORDER BY ts_ms").fetchall()
    rows = [(i, u, url, ts, ts) for i, (u, url, ts) in enumerate(raw)]
    schema = "seq long, user string, url string, ts_ms long, arrival_ms long"
    clicks = spark.createDataFrame(rows, schema)
    src = tmp_path / "clicks"
    src.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    files = _split_write(spark, clicks, str(staged), 3, "clicks")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        stream = jobs.table_stream(spark, str(src), "clicks-*.parquet", schema, max_files=1)
        counts = jobs.windowed_top_n(stream, "url", "10 seconds", "5 seconds", 2)
        jobs.finish(jobs.start(counts, out, ck, "append", transform=jobs.rank_windows("url", 2)))

    import shutil
    for f in files[:2]:
        shutil.copy(f, src)
    run()
    shutil.copy(files[2], src)
    # a far-future row closes every earlier window at the end of the input
    last = rows[-1][3] + 10 ** 9
    spark.createDataFrame([(len(rows), "end", "./end", last, last)], schema).toPandas().to_parquet(
        src / "clicks-999.parquet", index=False)
    run()    # restarted from the checkpoint
    cols = ["window_start_ms", "window_end_ms", "url", "cnt", "rank"]
    got = Counter(tuple(r[c] for c in cols) for r in spark.read.parquet(out).collect())
    exp = Counter(tuple(r[c] for c in cols)
                  for r in counted_sliding_top(clicks.select("seq", "url", "ts_ms"), "url", 10_000, 5_000, 2, 0).collect())
    assert got == exp


@pytest.mark.parametrize("limited", [False, True])
def test_event_log_stream_reads_each_row_once_when_a_new_file_sorts_first(spark, data_root, tmp_path, limited):
    clicks = spark.read.parquet(f"{data_root}/sf0.001/click_events.parquet")
    log = tmp_path / "log"
    log.mkdir()
    pdf = clicks.toPandas()
    quarter = len(pdf) // 4
    for i in (1, 2, 3):
        pdf.iloc[i * quarter:(i + 1) * quarter if i < 3 else None].to_parquet(
            log / f"part-00{i}.parquet", index=False, row_group_size=500)
    eventlog.register(spark)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    options = {"maxFilesPerBatch": 1, "progressPath": str(tmp_path / "progress")} if limited else {}

    def run():
        stream = (spark.readStream.format("eventlog").option("path", str(log))
                  .option("rowsPerPartition", 1200).options(**options).load())
        q = (stream.writeStream.option("checkpointLocation", ck)
             .foreachBatch(lambda df, bid: df.withColumn("batch_id", F.lit(bid)).write.mode("append")
                           .parquet(out)).start())
        q.processAllAvailable()
        q.stop()

    run()
    pdf.iloc[:quarter].to_parquet(log / "part-000.parquet", index=False, row_group_size=500)
    run()
    got = spark.read.parquet(out)
    cols = ["seq", "user", "url", "ts_ms", "arrival_ms"]
    assert Counter(tuple(r[c] for c in cols) for r in got.collect()) == \
        Counter(tuple(r[c] for c in cols) for r in clicks.collect())
    assert got.select("batch_id").distinct().count() == (4 if limited else 2)


def test_event_log_ranges_cover_each_row_group_once(tmp_path):
    import pandas as pd

    file = str(tmp_path / "log.parquet")
    pd.DataFrame({"seq": range(2600)}).to_parquet(file, row_group_size=500)
    assert [(r.start, r.stop) for r in eventlog.plan_ranges(file, [file], 1200)] == [(0, 2), (2, 4), (4, 6)]
    assert [(r.start, r.stop) for r in eventlog.plan_ranges(file, [file], 10)] == [(i, i + 1) for i in range(6)]


def test_running_count_stream_equals_batch_across_restart(spark, data_root, tmp_path):
    from eventide.operators.aggregates import rolling_count
    from eventide.streaming.stateful import running_count_stream

    clicks = spark.read.parquet(f"{data_root}/odd/click_events.parquet")
    src = tmp_path / "in"
    src.mkdir()
    pdf = clicks.toPandas().sort_values("seq", kind="stable")
    third = len(pdf) // 3
    pdf.iloc[:third].to_parquet(src / "c-000.parquet", index=False)
    pdf.iloc[third:2 * third].to_parquet(src / "c-001.parquet", index=False)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    schema = "seq long, user string, url string, ts_ms long, arrival_ms long"

    def run():
        stream = jobs.table_stream(spark, str(src), "c-*.parquet", schema, max_files=1)
        jobs.finish(jobs.start(running_count_stream(stream), out, ck, "append"))

    run()
    pdf.iloc[2 * third:].to_parquet(src / "c-002.parquet", index=False)
    run()
    got = Counter((r.seq, r.user, r.running_count) for r in spark.read.parquet(out).collect())
    exp = Counter((r.seq, r.user, r.running_count)
                  for r in rolling_count(clicks.where(F.col("user").isNotNull()).select("seq", "user"), "user").collect())
    assert got == exp


def test_event_time_timers_stream_survives_restart(spark, data_root, tmp_path):
    from eventide.plans.running import event_time_timers
    from eventide.streaming.timers import event_time_timers_stream

    raw = duckdb.sql(f"SELECT user, url, ts_ms FROM '{data_root}/sf0.001/click_events.parquet' "
                     "ORDER BY ts_ms, seq").fetchall()
    schema = "seq long, user string, url string, ts_ms long, arrival_ms long"
    rows = [(i, u, url, ts, ts) for i, (u, url, ts) in enumerate(raw)]
    src = tmp_path / "in"
    src.mkdir()
    half = len(rows) // 2
    spark.createDataFrame(rows[:half], schema).toPandas().to_parquet(src / "c-000.parquet", index=False)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        stream = jobs.table_stream(spark, str(src), "c-*.parquet", schema, max_files=1)
        jobs.finish(jobs.start(event_time_timers_stream(stream, "user", 10_000, "0 seconds"), out, ck, "append"))

    run()
    # the rest of the input, then a far-future row that lets every pending timer fire
    end = rows[-1][3] + 10 ** 9
    rest = rows[half:] + [(len(rows), "zz-end", "./end", end, end)]
    spark.createDataFrame(rest, schema).toPandas().to_parquet(src / "c-001.parquet", index=False)
    spark.createDataFrame([(len(rows) + 1, "zz-end", "./end", end + 1, end + 1)], schema).toPandas().to_parquet(
        src / "c-002.parquet", index=False)
    run()
    got = Counter((r.user, r.timer_ms) for r in spark.read.parquet(out).collect() if r.user != "zz-end")
    folder = tmp_path / "batch"
    folder.mkdir()
    spark.createDataFrame(rows, schema).write.parquet(str(folder / "click_events.parquet"))
    exp = Counter((r.user, r.timer_ms) for r in event_time_timers(spark, str(folder)).collect())
    assert got == exp


def test_interval_join_stream_equals_batch(spark, data_root, tmp_path):
    from eventide.operators.joins import interval_join
    from eventide.streaming.joins import interval_join_stream

    base = f"{data_root}/sf0.001"
    orders = (spark.read.parquet(f"{base}/order_events.parquet").where(F.col("event_type") == "create")
              .select("order_id", "user_id", F.col("ts_ms").alias("order_ts_ms")))
    clicks = spark.read.parquet(f"{base}/click_events.parquet").select(
        "user", F.col("seq").alias("click_seq"), "url", F.col("ts_ms").alias("click_ts_ms"))
    (tmp_path / "o").mkdir()
    (tmp_path / "c").mkdir()
    orders.toPandas().sort_values("order_ts_ms").to_parquet(tmp_path / "o" / "o.parquet", index=False)
    clicks.toPandas().sort_values("click_ts_ms").to_parquet(tmp_path / "c" / "c.parquet", index=False)
    o_stream = spark.readStream.schema(orders.schema).parquet(str(tmp_path / "o"))
    c_stream = spark.readStream.schema(clicks.schema).parquet(str(tmp_path / "c"))
    j = interval_join_stream(o_stream, c_stream, "user_id", "user", "order_ts_ms", "click_ts_ms",
                             -5_000, 10_000, "1 day", "1 day")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.finish(jobs.start(j, out, ck, "append"))
    cols = ["order_id", "click_seq", "click_ts_ms"]
    got = Counter(tuple(r[c] for c in cols) for r in spark.read.parquet(out).collect())
    exp = Counter(tuple(r[c] for c in cols) for r in interval_join(
        orders, clicks, "user_id", "user", "order_ts_ms", "click_ts_ms", -5_000, 10_000).collect())
    assert got == exp and sum(exp.values()) > 0


def test_late_routing_stream_equals_batch(spark, data_root, tmp_path):
    from eventide.plans.windowed import late_click_window_counts
    from eventide.streaming.lateness import late_counts, route_late_rows

    clicks = spark.read.parquet(f"{data_root}/odd/click_events.parquet").where(F.col("url").isNotNull())
    pdf = clicks.toPandas().sort_values("seq", kind="stable")
    src = tmp_path / "in"
    src.mkdir()
    parts = 4
    size = (len(pdf) + parts - 1) // parts
    for i in range(parts):
        pdf.iloc[i * size:(i + 1) * size].to_parquet(src / f"c-{i:03d}.parquet", index=False)
    schema = "seq long, user string, url string, ts_ms long, arrival_ms long"
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stream = jobs.table_stream(spark, str(src), "c-*.parquet", schema, max_files=1)
    jobs.finish(route_late_rows(stream.select("seq", "url", "ts_ms"), out, ck, 10_000, 2_000, 60_000))
    cols = ["url", "window_start_ms", "kind", "cnt", "seq"]
    got = Counter(tuple(r[c] for c in cols) for r in late_counts(spark, out, "url").collect())
    batch = tmp_path / "batch"
    batch.mkdir()
    clicks.write.parquet(str(batch / "click_events.parquet"))
    exp = Counter(tuple(r[c] for c in cols) for r in late_click_window_counts(spark, str(batch)).collect())
    assert got == exp


def test_chunked_delivery_stream_is_exactly_once_across_restart(spark, data_root, tmp_path):
    from eventide.streaming.delivery import deliver_stream, delivered, flush

    clicks = spark.read.parquet(f"{data_root}/odd/click_events.parquet")
    pdf = clicks.toPandas().sort_values("seq", kind="stable")
    src = tmp_path / "in"
    src.mkdir()
    third = len(pdf) // 3
    pdf.iloc[:third].to_parquet(src / "c-000.parquet", index=False)
    pdf.iloc[third:2 * third].to_parquet(src / "c-001.parquet", index=False)
    schema = "seq long, user string, url string, ts_ms long, arrival_ms long"
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        stream = jobs.table_stream(spark, str(src), "c-*.parquet", schema, max_files=1)
        jobs.finish(deliver_stream(stream, out, ck))

    run()
    pdf.iloc[2 * third:].to_parquet(src / "c-002.parquet", index=False)
    run()
    flush(spark, out)
    got = delivered(spark, out).collect()
    cols = ["seq", "user", "url", "ts_ms"]
    assert Counter(tuple(r[c] for c in cols) for r in got) == Counter(
        tuple(r[c] for c in cols) for r in clicks.collect())
    sizes = Counter(r.chunk_id for r in got)
    assert all(1 <= n <= 10 for n in sizes.values())
    short = Counter(cid.split("-")[0] for cid, n in sizes.items() if n < 10)
    assert all(v <= 1 for v in short.values())


def test_full_history_join_and_changelog_streams(spark, data_root, tmp_path):
    from eventide.plans.joined import click_full_history_join
    from eventide.plans.running import user_click_count_changelog
    from eventide.streaming.joins import full_history_join_stream
    from eventide.streaming.stateful import count_changelog_stream

    base = f"{data_root}/odd"
    for name in ("app_payments", "gateway_payments", "click_events"):
        d = tmp_path / name
        d.mkdir()
        pdf = spark.read.parquet(f"{base}/{name}.parquet").toPandas().sort_values("seq", kind="stable")
        half = len(pdf) // 2
        pdf.iloc[:half].to_parquet(d / "p-000.parquet", index=False)
        pdf.iloc[half:].to_parquet(d / "p-001.parquet", index=False)
    app = spark.readStream.option("maxFilesPerTrigger", 1).schema(
        "seq long, order_id string, channel string, ts_ms long").parquet(str(tmp_path / "app_payments"))
    gw = spark.readStream.option("maxFilesPerTrigger", 1).schema(
        "seq long, order_id string, channel string, status string, ts_ms long").parquet(
        str(tmp_path / "gateway_payments"))
    j = full_history_join_stream(
        app.select("order_id", F.col("seq").alias("app_seq"), F.col("ts_ms").alias("app_ts_ms")),
        gw.select("order_id", F.col("seq").alias("gateway_seq"), F.col("ts_ms").alias("gateway_ts_ms"), "status"),
        "order_id")
    jobs.finish(jobs.start(j, str(tmp_path / "j"), str(tmp_path / "jck"), "append"))
    cols = ["order_id", "app_seq", "gateway_seq", "status"]
    got = Counter(tuple(r[c] for c in cols) for r in spark.read.parquet(str(tmp_path / "j")).collect())
    exp = Counter(tuple(r[c] for c in cols) for r in click_full_history_join(spark, base).collect())
    assert got == exp

    clicks = jobs.table_stream(spark, str(tmp_path / "click_events"), "p-*.parquet",
                               "seq long, user string, url string, ts_ms long, arrival_ms long", max_files=1)
    jobs.finish(jobs.start(count_changelog_stream(clicks), str(tmp_path / "c"), str(tmp_path / "cck"), "append"))
    cols = ["user", "op", "cnt", "seq"]
    got = Counter(tuple(r[c] for c in cols) for r in spark.read.parquet(str(tmp_path / "c")).collect())
    exp = Counter(tuple(r[c] for c in cols) for r in user_click_count_changelog(spark, base).collect())
    assert got == exp


def test_keyed_state_streams_equal_batch_across_restart(spark, data_root, tmp_path):
    from eventide.plans.running import previous_url_with_ttl, user_state_profile
    from eventide.streaming.stateful import keyed_profile_stream, previous_with_ttl_stream

    base = f"{data_root}/odd"
    pdf = spark.read.parquet(f"{base}/click_events.parquet").toPandas().sort_values("seq", kind="stable")
    src = tmp_path / "in"
    src.mkdir()
    half = len(pdf) // 2
    pdf.iloc[:half].to_parquet(src / "c-000.parquet", index=False)
    schema = "seq long, user string, url string, ts_ms long, arrival_ms long"

    def run(build, name):
        stream = jobs.table_stream(spark, str(src), "c-*.parquet", schema, max_files=1)
        jobs.finish(jobs.start(build(stream), str(tmp_path / name), str(tmp_path / f"{name}-ck"), "append"))

    run(keyed_profile_stream, "profile")
    run(lambda s: previous_with_ttl_stream(s, lateness="365 days"), "ttl")
    pdf.iloc[half:].to_parquet(src / "c-001.parquet", index=False)
    run(keyed_profile_stream, "profile")
    run(lambda s: previous_with_ttl_stream(s, lateness="365 days"), "ttl")

    cols = ["seq", "user", "url", "ts_ms", "prev_url", "prev_ts_ms", "n", "first_url", "count_label"]
    got = Counter(tuple(r[c] for c in cols) for r in spark.read.parquet(str(tmp_path / "profile")).collect())
    exp = Counter(tuple(r[c] for c in cols) for r in user_state_profile(spark, base).collect())
    assert got == exp
    cols = ["seq", "user", "url", "prev_url"]
    got = Counter(tuple(r[c] for c in cols) for r in spark.read.parquet(str(tmp_path / "ttl")).collect())
    exp = Counter(tuple(r[c] for c in cols) for r in previous_url_with_ttl(spark, base).collect())
    assert got == exp


def test_periodic_report_stream_equals_batch(spark, data_root, tmp_path):
    from eventide.plans.running import periodic_user_pv
    from eventide.streaming.timers import periodic_report_stream

    raw = duckdb.sql(f"SELECT user, url, ts_ms FROM '{data_root}/sf0.001/click_events.parquet' "
                     "WHERE user IS NOT NULL ORDER BY ts_ms, seq").fetchall()
    schema = "seq long, user string, url string, ts_ms long, arrival_ms long"
    rows = [(i, u, url, ts, ts) for i, (u, url, ts) in enumerate(raw)]
    src = tmp_path / "in"
    src.mkdir()
    half = len(rows) // 2
    spark.createDataFrame(rows[:half], schema).toPandas().to_parquet(src / "c-000.parquet", index=False)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        stream = jobs.table_stream(spark, str(src), "c-*.parquet", schema, max_files=1)
        jobs.finish(jobs.start(periodic_report_stream(stream), out, ck, "append"))

    run()
    end = rows[-1][3] + 10 ** 9
    spark.createDataFrame(rows[half:] + [(len(rows), "zz-end", "./end", end, end)], schema).toPandas().to_parquet(
        src / "c-001.parquet", index=False)
    spark.createDataFrame([(len(rows) + 1, "zz-end", "./end", end + 1, end + 1)], schema).toPandas().to_parquet(
        src / "c-002.parquet", index=False)
    run()
    got = Counter((r.user, r.report_ts_ms, r.pv) for r in spark.read.parquet(out).collect() if r.user != "zz-end")
    folder = tmp_path / "batch"
    folder.mkdir()
    spark.createDataFrame(rows, schema).write.parquet(str(folder / "click_events.parquet"))
    exp = Counter((r.user, r.report_ts_ms, r.pv) for r in periodic_user_pv(spark, str(folder)).collect())
    assert got == exp


def test_top_n_changelog_stream_equals_batch_across_restart(spark, data_root, tmp_path):
    from eventide.plans.running import user_top_n_changelog
    from eventide.streaming.stateful import top_n_changelog_stream

    base = f"{data_root}/odd"
    pdf = spark.read.parquet(f"{base}/click_events.parquet").toPandas().sort_values("seq", kind="stable")
    src = tmp_path / "in"
    src.mkdir()
    third = len(pdf) // 3
    pdf.iloc[:third].to_parquet(src / "c-000.parquet", index=False)
    pdf.iloc[third:2 * third].to_parquet(src / "c-001.parquet", index=False)
    schema = "seq long, user string, url string, ts_ms long, arrival_ms long"
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        stream = jobs.table_stream(spark, str(src), "c-*.parquet", schema, max_files=1)
        jobs.finish(top_n_changelog_stream(stream, out, ck))

    run()
    pdf.iloc[2 * third:].to_parquet(src / "c-002.parquet", index=False)
    run()
    cols = ["change_no", "op", "rank", "user", "cnt"]
    got = sorted(tuple(r[c] for c in cols) for r in spark.read.parquet(f"{out}/changes").collect())
    exp = sorted(tuple(r[c] for c in cols) for r in user_top_n_changelog(spark, base).collect())
    assert got == exp


def test_fail_state_machine_stream_equals_batch_across_restart(spark, data_root, tmp_path):
    from eventide.plans.logins import login_fail_state_machine
    from eventide.streaming.stateful import fail_state_machine_stream

    base = f"{data_root}/odd"
    pdf = spark.read.parquet(f"{base}/login_events.parquet").toPandas().sort_values("seq", kind="stable")
    src = tmp_path / "in"
    src.mkdir()
    half = len(pdf) // 2
    pdf.iloc[:half].to_parquet(src / "l-000.parquet", index=False)
    schema = "seq long, user_id string, ip_address string, event_type string, ts_ms long"
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        stream = jobs.table_stream(spark, str(src), "l-*.parquet", schema, max_files=1)
        jobs.finish(jobs.start(fail_state_machine_stream(stream), out, ck, "append"))

    run()
    pdf.iloc[half:].to_parquet(src / "l-001.parquet", index=False)
    run()
    got = Counter((r.user_id, r.seq, r.ts_ms) for r in spark.read.parquet(out).collect())
    exp = Counter((r.user_id, r.seq, r.ts_ms) for r in login_fail_state_machine(spark, base).collect())
    assert got == exp


def test_rule_alerts_stream_equals_batch_across_restart(spark, data_root, tmp_path):
    from eventide.plans.joined import action_rule_alerts
    from eventide.streaming.stateful import rule_alerts_stream

    base = f"{data_root}/odd"
    pdf = spark.read.parquet(f"{base}/user_actions.parquet").toPandas().sort_values("seq", kind="stable")
    src = tmp_path / "in"
    src.mkdir()
    half = len(pdf) // 2
    pdf.iloc[:half].to_parquet(src / "a-000.parquet", index=False)
    schema = "seq long, user_id string, action string, ts_ms long"
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        stream = jobs.table_stream(spark, str(src), "a-*.parquet", schema, max_files=1)
        jobs.finish(rule_alerts_stream(stream, f"{base}/action_rules.parquet", out, ck))

    run()
    pdf.iloc[half:].to_parquet(src / "a-001.parquet", index=False)
    run()
    cols = ["user_id", "seq", "ts_ms", "rule_id", "action1", "action2"]
    got = Counter(tuple(r[c] for c in cols) for r in spark.read.parquet(out).collect())
    exp = Counter(tuple(r[c] for c in cols) for r in action_rule_alerts(spark, base).collect())
    assert got == exp and sum(exp.values()) > 0


def test_payment_timeout_stream_equals_batch(spark, data_root, tmp_path):
    from eventide.plans.joined import order_pay_timeout_detect
    from eventide.streaming.timers import payment_timeout_stream

    raw = duckdb.sql(f"SELECT user_id, order_id, event_type, ts_ms FROM '{data_root}/sf0.001/order_events.parquet' "
                     "ORDER BY ts_ms, seq").fetchall()
    schema = "seq long, user_id string, order_id string, event_type string, ts_ms long"
    rows = [(i, u, o, e, ts) for i, (u, o, e, ts) in enumerate(raw)]
    src = tmp_path / "in"
    src.mkdir()
    half = len(rows) // 2
    spark.createDataFrame(rows[:half], schema).toPandas().to_parquet(src / "o-000.parquet", index=False)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        stream = jobs.table_stream(spark, str(src), "o-*.parquet", schema, max_files=1)
        jobs.finish(jobs.start(payment_timeout_stream(stream), out, ck, "append"))

    run()
    end = rows[-1][4] + 10 ** 10
    spark.createDataFrame(rows[half:] + [(len(rows), "zz", "zz-end", "modify", end)], schema).toPandas().to_parquet(
        src / "o-001.parquet", index=False)
    spark.createDataFrame([(len(rows) + 1, "zz", "zz-end", "modify", end + 1)], schema).toPandas().to_parquet(
        src / "o-002.parquet", index=False)
    run()
    cols = ["order_id", "user_id", "create_ts_ms", "pay_ts_ms", "status", "deadline_ms"]
    got = Counter(tuple(r[c] for c in cols) for r in spark.read.parquet(out).collect())
    folder = tmp_path / "batch"
    folder.mkdir()
    spark.createDataFrame(rows, schema).write.parquet(str(folder / "order_events.parquet"))
    exp = Counter(tuple(r[c] for c in cols) for r in order_pay_timeout_detect(spark, str(folder)).collect())
    assert got == exp and sum(exp.values()) > 0


def test_reconcile_stream_equals_batch(spark, data_root, tmp_path):
    from eventide.plans.joined import payment_reconcile
    from eventide.streaming.timers import reconcile_stream

    base = f"{data_root}/sf0.001"
    app = spark.read.parquet(f"{base}/app_payments.parquet").toPandas().sort_values(["ts_ms", "seq"])
    gw = spark.read.parquet(f"{base}/gateway_payments.parquet").toPandas().sort_values(["ts_ms", "seq"])
    end = int(max(app.ts_ms.max(), gw.ts_ms.max())) + 10 ** 9
    for name, pdf in (("a", app), ("g", gw)):
        d = tmp_path / name
        d.mkdir()
        half = len(pdf) // 2
        pdf.iloc[:half].to_parquet(d / "p-000.parquet", index=False)
        pdf.iloc[half:].to_parquet(d / "p-001.parquet", index=False)
        sentinel = pdf.iloc[:1].copy()
        sentinel["order_id"], sentinel["ts_ms"] = "zz-end", end
        sentinel.to_parquet(d / "p-002.parquet", index=False)
    a_schema = "seq long, order_id string, channel string, ts_ms long"
    g_schema = "seq long, order_id string, channel string, status string, ts_ms long"
    a = spark.readStream.schema(a_schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "a"))
    g = spark.readStream.schema(g_schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "g"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.finish(jobs.start(reconcile_stream(a, g, lateness="1 day"), out, ck, "append"))
    cols = ["order_id", "side", "seq", "ts_ms", "status", "partner_seq"]
    got = Counter(tuple(r[c] for c in cols) for r in spark.read.parquet(out).collect() if r.order_id != "zz-end")
    exp = Counter(tuple(r[c] for c in cols) for r in payment_reconcile(spark, base).collect())
    assert got == exp


def test_sessions_stream_equals_batch(spark, data_root, tmp_path):
    from eventide.plans.windowed import window_session

    raw = duckdb.sql(f"SELECT user, url, ts_ms FROM '{data_root}/sf0.001/click_events.parquet' "
                     "WHERE user IS NOT NULL ORDER BY ts_ms, seq").fetchall()
    schema = "seq long, user string, url string, ts_ms long, arrival_ms long"
    rows = [(i, u, url, ts, ts) for i, (u, url, ts) in enumerate(raw)]
    src = tmp_path / "in"
    src.mkdir()
    half = len(rows) // 2
    end = rows[-1][3] + 10 ** 9
    spark.createDataFrame(rows[:half], schema).toPandas().to_parquet(src / "c-000.parquet", index=False)
    spark.createDataFrame(rows[half:], schema).toPandas().to_parquet(src / "c-001.parquet", index=False)
    spark.createDataFrame([(len(rows), "zz-end", "./end", end, end)], schema).toPandas().to_parquet(
        src / "c-002.parquet", index=False)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stream = jobs.table_stream(spark, str(src), "c-*.parquet", schema, max_files=1)
    jobs.finish(jobs.start(jobs.sessions_stream(stream), out, ck, "append"))
    cols = ["user", "session_start_ms", "session_end_ms", "cnt"]
    got = Counter(tuple(r[c] for c in cols) for r in spark.read.parquet(out).collect() if r.user != "zz-end")
    folder = tmp_path / "batch"
    folder.mkdir()
    spark.createDataFrame(rows, schema).write.parquet(str(folder / "click_events.parquet"))
    exp = Counter(tuple(r[c] for c in cols) for r in window_session(spark, str(folder)).collect())
    assert got == exp


def test_event_time_pattern_stream_on_disordered_input(spark, data_root, tmp_path):
    from eventide.plans.logins import login_fail_detect
    from eventide.streaming.patterns import fail_runs_stream

    base = f"{data_root}/odd"
    pdf = spark.read.parquet(f"{base}/login_events.parquet").toPandas().sort_values("seq", kind="stable")
    src = tmp_path / "in"
    src.mkdir()
    parts = 3
    size = len(pdf) // parts + 1
    for i in range(parts):
        pdf.iloc[i * size:(i + 1) * size].to_parquet(src / f"l-{i:03d}.parquet", index=False)
    end = int(pdf.ts_ms.max()) + 10 ** 10
    sentinel = pdf.iloc[:1].copy()
    sentinel["user_id"], sentinel["ts_ms"], sentinel["event_type"] = "zz-end", end, "success"
    sentinel.to_parquet(src / "l-998.parquet", index=False)
    sentinel.assign(ts_ms=end + 1).to_parquet(src / "l-999.parquet", index=False)
    schema = "seq long, user_id string, ip_address string, event_type string, ts_ms long"
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stream = jobs.table_stream(spark, str(src), "l-*.parquet", schema, max_files=1)
    jobs.finish(jobs.start(fail_runs_stream(stream, lateness="2 days"), out, ck, "append"))
    cols = ["user_id", "first_seq", "first_ts_ms", "second_ts_ms", "third_ts_ms"]
    got = Counter(tuple(r[c] for c in cols) for r in spark.read.parquet(out).collect())
    exp = Counter(tuple(r[c] for c in cols) for r in login_fail_detect(spark, base).collect())
    assert got == exp and sum(exp.values()) > 0


@pytest.mark.parametrize("variant", ["early_fire", "time_evict"])
def test_tick_streams_equal_batch(spark, data_root, tmp_path, variant):
    from eventide.plans.windowed import window_early_fire, window_time_evict
    from eventide.streaming.timers import early_fire_stream, evicting_ticks_stream

    build = early_fire_stream if variant == "early_fire" else evicting_ticks_stream
    batch_job = window_early_fire if variant == "early_fire" else window_time_evict

    base = f"{data_root}/sf0.001"
    pdf = spark.read.parquet(f"{base}/click_events.parquet").toPandas().sort_values("seq", kind="stable")
    src = tmp_path / "in"
    src.mkdir()
    half = len(pdf) // 2
    pdf.iloc[:half].to_parquet(src / "c-000.parquet", index=False)
    pdf.iloc[half:].to_parquet(src / "c-001.parquet", index=False)
    end = int(pdf.ts_ms.max()) + 10 ** 10
    sentinel = pdf.iloc[:1].copy()
    sentinel["url"], sentinel["ts_ms"] = "zz-end", end
    sentinel.to_parquet(src / "c-998.parquet", index=False)
    sentinel.assign(ts_ms=end + 20_000).to_parquet(src / "c-999.parquet", index=False)
    schema = "seq long, user string, url string, ts_ms long, arrival_ms long"
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stream = jobs.table_stream(spark, str(src), "c-*.parquet", schema, max_files=1)
    jobs.finish(jobs.start(build(stream, lateness="2 days"), out, ck, "append"))
    cols = ["url", "window_start_ms", "window_end_ms", "tick_ms", "cnt"]
    got = Counter(tuple(r[c] for c in cols) for r in spark.read.parquet(out).collect() if r.url != "zz-end")
    exp = Counter(tuple(r[c] for c in cols) for r in batch_job(spark, base).collect())
    assert got == exp


def test_count_window_and_fold_streams_equal_batch(spark, data_root, tmp_path):
    from eventide.plans.windowed import window_count, window_reduce
    from eventide.streaming.stateful import count_windows_stream

    base = f"{data_root}/odd"
    pdf = spark.read.parquet(f"{base}/click_events.parquet").toPandas().sort_values("seq", kind="stable")
    src = tmp_path / "in"
    src.mkdir()
    half = len(pdf) // 2
    pdf.iloc[:half].to_parquet(src / "c-000.parquet", index=False)
    pdf.iloc[half:].to_parquet(src / "c-001.parquet", index=False)
    end = int(pdf.ts_ms.max()) + 10 ** 10
    sentinel = pdf.iloc[:1].copy()
    sentinel["user"], sentinel["ts_ms"] = "zz-end", end
    sentinel.to_parquet(src / "c-998.parquet", index=False)
    sentinel.assign(ts_ms=end + 20_000).to_parquet(src / "c-999.parquet", index=False)
    schema = "seq long, user string, url string, ts_ms long, arrival_ms long"

    def run(build, name):
        stream = jobs.table_stream(spark, str(src), "c-*.parquet", schema, max_files=1)
        jobs.finish(jobs.start(build(stream), str(tmp_path / name), str(tmp_path / f"{name}-ck"), "append"))
        return [r for r in spark.read.parquet(str(tmp_path / name)).collect() if r.user != "zz-end"]

    cols = ["user", "window_no", "first_seq", "last_seq", "min_ts_ms", "max_ts_ms"]
    got = Counter(tuple(r[c] for c in cols) for r in run(count_windows_stream, "cw"))
    assert got == Counter(tuple(r[c] for c in cols) for r in window_count(spark, base).collect())
    cols = ["user", "window_start_ms", "window_end_ms", "first_seq", "first_ts_ms", "urls"]
    got = Counter(tuple(r[c] for c in cols) for r in run(
        lambda s: jobs.window_fold_stream(s, delay="2 days"), "fold"))
    assert got == Counter(tuple(r[c] for c in cols) for r in window_reduce(spark, base).collect())


def test_cumulate_stream_equals_batch(spark, data_root, tmp_path):
    from eventide.plans.windowed import window_cumulate
    from eventide.streaming.timers import cumulate_stream

    base = f"{data_root}/sf0.001"
    pdf = spark.read.parquet(f"{base}/click_events.parquet").toPandas().sort_values("seq", kind="stable")
    src = tmp_path / "in"
    src.mkdir()
    half = len(pdf) // 2
    pdf.iloc[:half].to_parquet(src / "c-000.parquet", index=False)
    pdf.iloc[half:].to_parquet(src / "c-001.parquet", index=False)
    end = int(pdf.ts_ms.max()) + 10 ** 10
    sentinel = pdf.iloc[:1].copy()
    sentinel["user"], sentinel["ts_ms"] = "zz-end", end
    sentinel.to_parquet(src / "c-998.parquet", index=False)
    sentinel.assign(ts_ms=end + 4_000_000).to_parquet(src / "c-999.parquet", index=False)
    schema = "seq long, user string, url string, ts_ms long, arrival_ms long"
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stream = jobs.table_stream(spark, str(src), "c-*.parquet", schema, max_files=1)
    jobs.finish(jobs.start(cumulate_stream(stream, lateness="2 days"), out, ck, "append"))
    cols = ["user", "window_start_ms", "window_end_ms", "cnt"]
    got = Counter(tuple(r[c] for c in cols) for r in spark.read.parquet(out).collect() if r.user != "zz-end")
    exp = Counter(tuple(r[c] for c in cols) for r in window_cumulate(spark, base).collect())
    assert got == exp


@pytest.mark.parametrize("slide", [None, "5 seconds"])
def test_windowed_counts_stream_equals_batch(spark, data_root, tmp_path, slide):
    from eventide.plans.windowed import window_hop_count, window_tumble_count

    base = f"{data_root}/sf0.001"
    pdf = spark.read.parquet(f"{base}/click_events.parquet").toPandas().sort_values("seq", kind="stable")
    src = tmp_path / "in"
    src.mkdir()
    half = len(pdf) // 2
    pdf.iloc[:half].to_parquet(src / "c-000.parquet", index=False)
    pdf.iloc[half:].to_parquet(src / "c-001.parquet", index=False)
    end = int(pdf.ts_ms.max()) + 10 ** 10
    sentinel = pdf.iloc[:1].copy()
    sentinel["user"], sentinel["ts_ms"] = "zz-end", end
    sentinel.to_parquet(src / "c-998.parquet", index=False)
    sentinel.assign(ts_ms=end + 20_000).to_parquet(src / "c-999.parquet", index=False)
    schema = "seq long, user string, url string, ts_ms long, arrival_ms long"
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stream = jobs.table_stream(spark, str(src), "c-*.parquet", schema, max_files=1)
    jobs.finish(jobs.start(jobs.windowed_counts_stream(stream, "user", "10 seconds", slide, "2 days"),
                           out, ck, "append"))
    cols = ["user", "window_start_ms", "window_end_ms", "cnt"]
    got = Counter(tuple(r[c] for c in cols) for r in spark.read.parquet(out).collect() if r.user != "zz-end")
    batch = window_hop_count if slide else window_tumble_count
    assert got == Counter(tuple(r[c] for c in cols) for r in batch(spark, base).collect())
