"""Small cases with results worked out by hand: clicks, logins, orders, payments and late data.

All rows are made up for these tests.
"""

import pytest
from tables_util import clicks_rows, write_tables

from eventide.plans import io, joined, logins, running, windowed

CLICKS = [("nora", "./toys", 500), ("ivo", "./toys", 1500), ("nora", "./books?p=2", 4500), ("ivo", "./books?p=2", 6200),
          ("nora", "./toys", 7100), ("nora", "./toys", 9300), ("pia", "./maps", 10400), ("nora", "./maps", 12600),
          ("ivo", "./maps", 16001), ("nora", "./toys", 17000)]


@pytest.fixture(scope="module")
def sample(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("sample"))
    return write_tables(spark, folder, {"click_events": clicks_rows(CLICKS)})


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_tumbling_and_hopping_windows(spark, sample):
    tumble = collect(windowed.window_tumble_count(spark, sample), "window_end_ms", "user", "cnt")
    assert tumble == [(10000, "ivo", 2), (10000, "nora", 4), (20000, "ivo", 1), (20000, "nora", 2), (20000, "pia", 1)]
    hop = collect(windowed.window_hop_count(spark, sample), "window_end_ms", "user", "cnt")
    assert hop == [(5000, "ivo", 1), (5000, "nora", 2), (10000, "ivo", 2), (10000, "nora", 4),
                   (15000, "ivo", 1), (15000, "nora", 3), (15000, "pia", 1),
                   (20000, "ivo", 1), (20000, "nora", 2), (20000, "pia", 1), (25000, "ivo", 1), (25000, "nora", 1)]
    assert collect(windowed.window_uv(spark, sample), "window_end_ms", "uv") == [(10000, 2), (20000, 3)]


def test_top_urls_per_sliding_window_with_ties(spark, sample):
    got = collect(windowed.url_top_n_sliding(spark, sample), "window_end_ms", "rank", "url", "cnt")
    assert got == [(5000, 1, "./toys", 2), (5000, 2, "./books?p=2", 1),
                   (10000, 1, "./toys", 4), (10000, 2, "./books?p=2", 2),
                   (15000, 1, "./maps", 2), (15000, 2, "./toys", 2),
                   (20000, 1, "./maps", 3), (20000, 2, "./toys", 1),
                   (25000, 1, "./maps", 1), (25000, 2, "./toys", 1)]


def test_row_frame_average_truncates(spark, sample, tmp_path):
    got = collect(running.over_rows_avg(spark, sample), "user", "ts_ms", "avg_ts_ms")
    assert [a for u, _, a in got if u == "nora"] == [500, 2500, 4033, 5350, 8375, 11500]
    assert [a for u, _, a in got if u == "ivo"] == [1500, 3850, 7900]
    early = write_tables(spark, str(tmp_path), {"click_events": clicks_rows([("u", "./a", -5), ("u", "./a", -4)])})
    assert collect(running.over_rows_avg(spark, early), "ts_ms", "avg_ts_ms") == [(-5, -5), (-4, -4)]


def test_periodic_report(spark, sample):
    got = collect(running.periodic_user_pv(spark, sample), "user", "report_ts_ms", "pv")
    assert got == [("ivo", 11500, 2), ("ivo", 26001, 3), ("nora", 10500, 4), ("nora", 22600, 6), ("pia", 20400, 1)]


def test_leader_and_changelogs(spark, sample):
    lead = [r.leader_cnt for r in running.most_active_user(spark, sample).orderBy("seq").collect()]
    assert lead == [1, 1, 2, 2, 3, 4, 4, 5, 5, 6]
    ops = collect(running.user_click_count_changelog(spark, sample), "op")
    assert (ops.count(("+I",)), ops.count(("-U",)), ops.count(("+U",))) == (3, 7, 7)
    log = running.user_top_n_changelog(spark, sample).orderBy("change_no").collect()
    final = {}
    for r in log:
        if r.op in ("+I", "+U"):
            final[r.rank] = (r.user, r.cnt)
    assert final == {1: ("nora", 6), 2: ("ivo", 3)}
    assert [r.change_no for r in log] == list(range(len(log)))


def test_last_url_per_user(spark, sample):
    assert collect(io.last_url_to_redis(spark, sample), "user", "url") == [
        ("ivo", "./maps"), ("nora", "./toys"), ("pia", "./maps")]


def test_rolling_min_max_keeps_first_fields(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), {"click_events": clicks_rows(
        [("lea", "./a1", 3000), ("tom", "./b1", 1000), ("lea", "./c1", 2500), ("lea", "./d1", 7000)])})
    last = running.rolling_min_max(spark, folder).orderBy("seq").collect()[-1]
    assert (last.first_url, last.max_ts_ms) == ("./a1", 7000)
    last_by = running.rolling_min_by_max_by(spark, folder).orderBy("seq").collect()[-1]
    assert (last_by.max_url, last_by.max_ts_ms, last_by.min_url) == ("./d1", 7000, "./c1")


def test_hourly_cumulate_and_top(spark, tmp_path):
    m = 60_000
    folder = write_tables(spark, str(tmp_path), {"click_events": clicks_rows(
        [("ed", "./q", 2 * m), ("flo", "./q", 10 * m), ("ed", "./q", 31 * m), ("flo", "./q", 31 * m),
         ("flo", "./q", 59 * m), ("gil", "./q", 75 * m)])})
    cum = collect(windowed.window_cumulate(spark, folder), "window_end_ms", "user", "cnt")
    assert cum == [(30 * m, "ed", 1), (30 * m, "flo", 1), (60 * m, "ed", 2), (60 * m, "flo", 3),
                   (90 * m, "gil", 1), (120 * m, "gil", 1)]
    top = collect(windowed.user_top_n_hourly(spark, folder), "window_end_ms", "rank", "user", "cnt")
    assert top == [(60 * m, 1, "flo", 3), (60 * m, 2, "ed", 2), (120 * m, 1, "gil", 1)]


def test_window_joins(spark, tmp_path):
    left = clicks_rows([("k1", "./x", 200), ("k1", "./x", 4900), ("k2", "./x", 5100)])
    right = clicks_rows([("k1", "./y", 3000), ("k2", "./y", 6000), ("k2", "./y", 9999), ("k3", "./y", 100)])
    folder = write_tables(spark, str(tmp_path), {"click_events": left, "tap_events": right})
    assert joined.click_window_join(spark, folder).count() == 4
    groups = joined.click_window_cogroup(spark, folder).collect()
    assert sorted((g.user, len(g.left_seqs), len(g.right_seqs)) for g in groups) == [
        ("k1", 2, 1), ("k2", 1, 2), ("k3", 0, 1)]
    outer = joined.click_window_outer_join(spark, folder).collect()
    assert sorted((r.user, r.left_seq) for r in outer if r.right_seq is None or r.left_seq is None) == [
        ("k3", None)]


def test_interval_join_bounds_are_inclusive(spark, tmp_path):
    orders = [(0, "ana", "o-10", "create", 50000), (1, "ben", "o-11", "create", 8000)]
    clicks = clicks_rows([("ben", "./a", 2999), ("ben", "./a", 3000), ("ben", "./a", 18000), ("ben", "./a", 18001),
                          ("ana", "./a", 44999), ("ana", "./a", 45000), ("cy", "./a", 50000)])
    folder = write_tables(spark, str(tmp_path), {"order_events": orders, "click_events": clicks})
    got = collect(joined.order_click_interval_join(spark, folder), "order_id", "click_ts_ms")
    assert got == [("o-10", 45000), ("o-11", 3000), ("o-11", 18000)]


def test_login_patterns(spark, tmp_path):
    """The second user's success arrives last, though it happened between the failures."""
    kinds = [("u1", "fail", 100), ("u1", "fail", 300), ("u1", "success", 400), ("u1", "fail", 500), ("u1", "fail", 600),
             ("u1", "fail", 650), ("u2", "fail", 900), ("u2", "fail", 700), ("u2", "fail", 950), ("u2", "success", 800)]
    rows = [(i, user, None, kind, ts) for i, (user, kind, ts) in enumerate(kinds)]
    folder = write_tables(spark, str(tmp_path), {"login_events": rows})
    assert collect(logins.login_fail_detect(spark, folder), "user_id", "first_ts_ms", "third_ts_ms") == [("u1", 500, 650)]
    assert collect(logins.login_fail_state_machine(spark, folder), "user_id", "ts_ms") == [("u1", 650), ("u2", 950)]
    assert [list(t.ts_list) for t in logins.login_fail_detect_times(spark, folder).collect()] == [[500, 600, 650]]


def test_four_failures_give_two_matches(spark, tmp_path):
    rows = [(i, "u", None, "fail", 1000 * (i + 1)) for i in range(4)]
    folder = write_tables(spark, str(tmp_path), {"login_events": rows})
    assert logins.login_fail_detect(spark, folder).count() == 2
    assert logins.login_fail_state_machine(spark, folder).count() == 2


def test_order_timeout(spark, tmp_path):
    rows = [(0, "ana", "x1", "create", 0), (1, "ben", "x2", "create", 5000), (2, "cy", "x3", "create", 7000),
            (3, "cy", "x3", "cancel", 9000), (4, "ana", "x1", "pay", 899_999), (5, "ben", "x2", "pay", 905_000)]
    folder = write_tables(spark, str(tmp_path), {"order_events": rows})
    got = collect(joined.order_pay_timeout_detect(spark, folder), "order_id", "status", "deadline_ms")
    assert got == [("x1", "paid", 900_000), ("x2", "timeout", 905_000), ("x3", "timeout", 907_000)]


def test_payment_reconcile_sample(spark, tmp_path):
    app = [(0, "p7", "web", 10000), (1, "p8", "app", 20000)]
    gw = [(0, "p5", "third-party", "success", 1000), (1, "p8", "third-party", "success", 24000)]
    folder = write_tables(spark, str(tmp_path), {"app_payments": app, "gateway_payments": gw})
    got = collect(joined.payment_reconcile(spark, folder), "order_id", "side", "status")
    assert got == [("p5", "gateway", "gateway_only"), ("p7", "app", "app_only"),
                   ("p8", "app", "matched"), ("p8", "gateway", "matched")]


def test_trailing_fields_are_dropped_before_trimming(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), {"click_lines": [
        (0, "f", "nora,./toys,1000, "), (1, "f", "nora, ./toys ,1000,,"), (2, "f", " nora,./maps,7")]})
    assert collect(io.click_file_ingest(spark, folder), "line_id", "user", "url", "ts_ms") == [
        (1, "nora", "./toys", 1000), (2, "nora", "./maps", 7)]
    assert collect(io.click_file_quarantine(spark, folder), "line_id", "reason") == [(0, "fields: 4")]


def test_carriage_returns_stay_in_their_line(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), {
        "click_events": clicks_rows([("u", "./a\rb", 0)]), "click_lines": [(0, "f", "u,./a\rb,0")]})
    want = "Event{user='u', url='./a\rb', timestamp=1970-01-01 00:00:00.0}"
    assert [r.line for r in io.sink_text(spark, folder).collect()] == [want]
    assert [r.line for r in io.kafka_clicks_to_rolling_files(spark, folder).collect()] == [want]


def test_streamed_table_of_several_files(spark, tmp_path):
    lines = spark.createDataFrame([(i, "red fox") for i in range(40)], "line_id long, value string")
    lines.repartition(4).write.parquet(str(tmp_path / "word_lines.parquet"))
    assert collect(io.word_count_stream(spark, str(tmp_path)), "word", "cnt") == [("fox", 40), ("red", 40)]


def test_late_data_classification(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), {"click_events": clicks_rows(
        [("u", "./a", 1000), ("u", "./a", 12000), ("u", "./a", 9000), ("u", "./a", 72000), ("u", "./a", 8000)])})
    got = collect(windowed.late_click_window_counts(spark, folder), "window_start_ms", "kind", "cnt", "seq")
    assert got == [(0, "close", 1, None), (0, "late", 2, 2), (10000, "close", 1, None), (70000, "close", 1, None)]
    side = windowed.late_click_side_output(spark, folder).collect()
    assert [r.ts_ms for r in side] == [8000]


def test_event_time_timers(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), {"click_events": clicks_rows(
        [("k", "./a", 1000), ("k", "./a", 11000), ("k", "./a", 11001), ("k", "./b", 1000)])})
    assert collect(running.event_time_timers(spark, folder), "timer_ms") == [(11000,), (21000,), (21001,)]


def test_csv_and_text_sinks_quote_and_render(spark, tmp_path):
    from eventide.functions.text import csv_field, event_text
    from eventide.sinks.files import write_event_text, write_user_url_csv
    from pyspark.sql import functions as F

    # made-up values: quotes, commas, line breaks, empty strings, blanks, non-BMP text
    rows = [(0, 'a"b', "x,y", 1000, 1000), (1, "", " pad ", 1500, 1500), (2, None, "cr\rlf", 1_709_510_464_848, 0),
            (3, "u😀", None, 1_709_510_464_800, 0), (4, "plain", "./home", -1, 0)]
    df = spark.createDataFrame(rows, "seq long, user string, url string, ts_ms long, arrival_ms long")
    write_user_url_csv(df, str(tmp_path / "csv"))
    got = sorted(r.value for r in spark.read.option("lineSep", "\n").text(str(tmp_path / "csv")).collect())
    exp = sorted(r[0] for r in df.select(F.concat(csv_field("user"), F.lit(","), csv_field("url"))).collect())
    assert got == exp
    assert '"a""b","x,y"' in got and '"", pad ' in got
    write_event_text(df, str(tmp_path / "txt"))
    lines = sorted(r.value for r in spark.read.text(str(tmp_path / "txt")).collect())
    assert "Event{user='a\"b', url='x,y', timestamp=1970-01-01 00:00:01.0}" in lines
    assert "Event{user='', url=' pad ', timestamp=1970-01-01 00:00:01.5}" in lines
    assert "Event{user='u😀', url='null', timestamp=2024-03-04 00:01:04.8}" in lines
    assert "Event{user='plain', url='./home', timestamp=1969-12-31 23:59:59.999}" in lines
    rendered = {r[0] for r in df.select(event_text()).collect()}
    assert "Event{user='null', url='cr\rlf', timestamp=2024-03-04 00:01:04.848}" in rendered


class _FileBackedHash:
    """A stand-in for a key-value store client that appends HSET calls to a local file."""

    def __init__(self, path):
        self.path = path

    def hset(self, name, mapping):
        import json
        with open(self.path, "a") as f:
            f.write(json.dumps({"name": name, "mapping": mapping}) + "\n")

    def close(self):
        pass


def test_hash_writer_leaves_latest_url(spark, sample, tmp_path):
    import json
    import sys

    from pyspark import cloudpickle

    from eventide.sinks.external import write_latest_to_hash

    # the test double lives in this module, which the Python workers cannot import
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    target = tmp_path / "hash.jsonl"
    clicks = spark.read.parquet(f"{sample}/click_events.parquet").repartition(4)
    write_latest_to_hash(clicks, "clicks", "user", "url", lambda: _FileBackedHash(str(target)))
    store = {}
    for line in target.read_text().splitlines():
        store.update(json.loads(line)["mapping"])
    assert store == {"nora": "./toys", "ivo": "./maps", "pia": "./maps"}
