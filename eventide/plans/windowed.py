"""Windowed jobs over the click stream: counts, distinct users, rankings, late data.

Event-time windows are ``[start, end)`` on ``ts_ms``, aligned to epoch 0.  Jobs
that honour a watermark judge each row by the largest event time among rows
that arrived before it (``seq`` order), exactly as a stream would see it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import lateness, ranking, windows
from eventide.operators.lateness import with_max_before
from eventide.tables import load, tasks_for

TEN_S = 10_000
HOUR = 3_600_000

# Stream-wide "largest earlier event time" in SQL, for the specifications below.
MAX_BEFORE = "max(ts_ms) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def _clicks(spark: SparkSession, base: str, not_null: str | None = None) -> DataFrame:
    c = load(spark, base, "click_events")
    return c.where(F.col(not_null).isNotNull()) if not_null else c


def counted_sliding_top(df: DataFrame, key: str, size: int, slide: int, n: int, delay: int) -> DataFrame:
    """Top ``n`` keys per sliding window, counting only rows whose window was still open."""
    m = with_max_before(df)
    pane = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(slide))
    starts = F.sequence(pane - F.lit(size - slide), pane, F.lit(slide))
    w = m.withColumn("window_start_ms", F.explode(starts)).withColumn(
        "window_end_ms", F.col("window_start_ms") + F.lit(size))
    kept = w.where(lateness.on_time("max_prev_ts", "window_end_ms", delay))
    counts = kept.groupBy("window_start_ms", "window_end_ms", key).agg(F.count(F.lit(1)).alias("cnt"))
    top = ranking.top_n(counts, ["window_start_ms"], "cnt", key, n)
    return top.select("window_start_ms", "window_end_ms", key, "cnt", F.col("rank").cast("int"))


def url_top_n_sliding(spark: SparkSession, base: str) -> DataFrame:
    """The two most viewed URLs per 10 s window sliding by 5 s, watermark delay 0."""
    c = _clicks(spark, base, "url").select("seq", "url", "ts_ms")
    return counted_sliding_top(c, "url", TEN_S, 5_000, 2, 0)


URL_TOP_N_SLIDING_SQL = f"""
WITH c AS (SELECT seq, url, ts_ms, {MAX_BEFORE} AS mp FROM click_events WHERE url IS NOT NULL),
w AS (SELECT url, mp, ts_ms - ((ts_ms % 5000) + 5000) % 5000 - 5000 * k AS ws FROM c, range(2) t(k)),
n AS (SELECT ws AS window_start_ms, ws + 10000 AS window_end_ms, url, count(*) AS cnt
      FROM w WHERE mp IS NULL OR mp < ws + 10000 GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY window_start_ms ORDER BY cnt DESC, url) AS INTEGER) AS rank
FROM n QUALIFY rank <= 2
"""


def user_top_n_hourly(spark: SparkSession, base: str) -> DataFrame:
    """The two most active users per hour, ranked in SQL over a view with an event-time column."""
    c = _clicks(spark, base, "user").select("seq", "user", "ts_ms")
    view = with_max_before(c).select(F.col("user").alias("user_name"), "ts_ms", "max_prev_ts",
                                     F.timestamp_millis("ts_ms").alias("et"))
    view.createOrReplaceTempView("clicks_timed")
    return spark.sql("""
        WITH w AS (SELECT user_name, max_prev_ts, window(et, '1 hour') AS win FROM clicks_timed),
        n AS (SELECT win, user_name, count(*) AS cnt FROM w
              WHERE max_prev_ts IS NULL OR max_prev_ts < unix_millis(win.end)
              GROUP BY win, user_name),
        r AS (SELECT *, row_number() OVER (PARTITION BY win ORDER BY cnt DESC, user_name) AS rank FROM n)
        SELECT unix_millis(win.start) AS window_start_ms, unix_millis(win.end) AS window_end_ms,
               user_name AS user, cnt, CAST(rank AS INT) AS rank
        FROM r WHERE rank <= 2""")


USER_TOP_N_HOURLY_SQL = f"""
WITH c AS (SELECT user, ts_ms, {MAX_BEFORE} AS mp FROM click_events WHERE user IS NOT NULL),
n AS (SELECT ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS window_start_ms, user, mp FROM c),
k AS (SELECT window_start_ms, window_start_ms + 3600000 AS window_end_ms, user, count(*) AS cnt
      FROM n WHERE mp IS NULL OR mp < window_start_ms + 3600000 GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY window_start_ms ORDER BY cnt DESC, user) AS INTEGER) AS rank
FROM k QUALIFY rank <= 2
"""


def _tumble_sql(size: int, col: str = "ts_ms") -> str:
    return f"{col} - (({col} % {size}) + {size}) % {size}"


def window_uv(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct users per 10 s window."""
    return windows.distinct_count(_clicks(spark, base), "ts_ms", TEN_S, "user")


WINDOW_UV_SQL = f"""
SELECT {_tumble_sql(TEN_S)} AS window_start_ms, {_tumble_sql(TEN_S)} + {TEN_S} AS window_end_ms,
       count(DISTINCT user) AS uv
FROM click_events WHERE user IS NOT NULL GROUP BY ALL
"""


def window_uv_approx(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct users per hour with a fixed-size sketch per window."""
    return windows.approx_distinct(_clicks(spark, base), "ts_ms", HOUR, "user")


def window_pv_per_uv(spark: SparkSession, base: str) -> DataFrame:
    """Page views per distinct user in 10 s windows sliding by 2 s."""
    return windows.pv_per_uv(_clicks(spark, base, "user"), "user", "ts_ms", TEN_S, 2_000, tasks_for(_clicks(spark, base)))


WINDOW_PV_PER_UV_SQL = """
WITH w AS (SELECT user, ts_ms - ((ts_ms % 2000) + 2000) % 2000 - 2000 * k AS ws
           FROM click_events, range(5) t(k) WHERE user IS NOT NULL)
SELECT ws AS window_start_ms, ws + 10000 AS window_end_ms, count(*) AS pv, count(DISTINCT user) AS uv,
       count(*) / count(DISTINCT user) AS pv_per_uv
FROM w GROUP BY ALL
"""


def window_tumble_count(spark: SparkSession, base: str) -> DataFrame:
    """Clicks per user in 10 s tumbling windows."""
    return windows.tumbling_count(_clicks(spark, base, "user"), ["user"], "ts_ms", TEN_S)


WINDOW_TUMBLE_COUNT_SQL = f"""
SELECT user, {_tumble_sql(TEN_S)} AS window_start_ms, {_tumble_sql(TEN_S)} + {TEN_S} AS window_end_ms,
       count(*) AS cnt FROM click_events WHERE user IS NOT NULL GROUP BY ALL
"""


def window_hop_count(spark: SparkSession, base: str) -> DataFrame:
    """Clicks per user in 10 s windows sliding by 5 s."""
    return windows.sliding_count(_clicks(spark, base, "user"), ["user"], "ts_ms", TEN_S, 5_000)


WINDOW_HOP_COUNT_SQL = """
WITH w AS (SELECT user, ts_ms - ((ts_ms % 5000) + 5000) % 5000 - 5000 * k AS ws
           FROM click_events, range(2) t(k) WHERE user IS NOT NULL)
SELECT user, ws AS window_start_ms, ws + 10000 AS window_end_ms, count(*) AS cnt FROM w GROUP BY ALL
"""


def window_cumulate(spark: SparkSession, base: str) -> DataFrame:
    """Clicks per user in hourly windows that grow by 30 minutes."""
    return windows.cumulate_count(_clicks(spark, base, "user"), ["user"], "ts_ms", HOUR // 2, HOUR)


WINDOW_CUMULATE_SQL = f"""
WITH h AS (SELECT user, ts_ms, {_tumble_sql(HOUR)} AS hs FROM click_events WHERE user IS NOT NULL)
SELECT user, hs AS window_start_ms, hs + 1800000 AS window_end_ms, count(*) AS cnt
FROM h WHERE ts_ms < hs + 1800000 GROUP BY ALL
UNION ALL
SELECT user, hs, hs + 3600000, count(*) FROM h GROUP BY ALL
"""


def window_session(spark: SparkSession, base: str, gap: int = 300_000) -> DataFrame:
    """Sessions of each user separated by more than five minutes without clicks."""
    c = _clicks(spark, base, "user").select("user", "ts_ms", "seq")
    return windows.sessions(c, "user", "ts_ms", gap).select(
        "user", "session_start_ms", "session_end_ms", "cnt")


WINDOW_SESSION_SQL = """
WITH g AS (SELECT user, ts_ms, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY user ORDER BY ts_ms, seq) <= 300000
                                  THEN 0 ELSE 1 END AS s FROM click_events WHERE user IS NOT NULL),
i AS (SELECT user, ts_ms, sum(s) OVER (PARTITION BY user ORDER BY ts_ms, s DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user, min(ts_ms) AS session_start_ms, max(ts_ms) + 300000 AS session_end_ms, count(*) AS cnt
FROM i GROUP BY user, sid
"""


def window_count(spark: SparkSession, base: str, size: int = 5) -> DataFrame:
    """Each user's clicks in arrival order cut into full windows of five rows."""
    c = _clicks(spark, base, "user").select("user", "seq", "ts_ms")
    return windows.count_windows(c, "user", "seq", "ts_ms", size).select(
        "user", "window_no", "first_seq", "last_seq", "min_ts_ms", "max_ts_ms")


WINDOW_COUNT_SQL = """
WITH n AS (SELECT user, seq, ts_ms, (row_number() OVER (PARTITION BY user ORDER BY seq) - 1) // 5 + 1 AS window_no
           FROM click_events WHERE user IS NOT NULL)
SELECT user, window_no, min(seq) AS first_seq, max(seq) AS last_seq, min(ts_ms) AS min_ts_ms, max(ts_ms) AS max_ts_ms
FROM n GROUP BY user, window_no HAVING count(*) = 5
"""


def window_processing_time(spark: SparkSession, base: str) -> DataFrame:
    """Clicks per user in 10 s tumbling windows of arrival time."""
    return windows.tumbling_count(_clicks(spark, base, "user"), ["user"], "arrival_ms", TEN_S)


WINDOW_PROCESSING_TIME_SQL = f"""
SELECT user, {_tumble_sql(TEN_S, 'arrival_ms')} AS window_start_ms,
       {_tumble_sql(TEN_S, 'arrival_ms')} + {TEN_S} AS window_end_ms, count(*) AS cnt
FROM click_events WHERE user IS NOT NULL GROUP BY ALL
"""

# Ticks of a 10 s window in SQL: start + 1000 k for k = 0..9, and end - 1.
_TICKS_SQL = """
WITH w AS (SELECT url, ts_ms, ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS ws FROM click_events WHERE url IS NOT NULL),
t AS (SELECT DISTINCT url, ws, CASE WHEN k = 10 THEN ws + 9999 ELSE ws + 1000 * k END AS tick
      FROM (SELECT DISTINCT url, ws FROM w), range(11) r(k))
"""


def window_early_fire(spark: SparkSession, base: str) -> DataFrame:
    """Each URL's running count inside its 10 s window at every second."""
    return windows.early_fire_counts(_clicks(spark, base, "url"), "url", "ts_ms", TEN_S, 1_000, tasks_for(_clicks(spark, base)))


WINDOW_EARLY_FIRE_SQL = _TICKS_SQL + """
SELECT t.url, t.ws AS window_start_ms, t.ws + 10000 AS window_end_ms, t.tick AS tick_ms, count(*) AS cnt
FROM t JOIN w ON w.url = t.url AND w.ws = t.ws AND w.ts_ms <= t.tick GROUP BY ALL
"""


def window_time_evict(spark: SparkSession, base: str) -> DataFrame:
    """At every second of a 10 s window, the URL's clicks within 2 s of its newest click."""
    return windows.evicting_counts(_clicks(spark, base, "url"), "url", "ts_ms", TEN_S, 1_000, 2_000)


WINDOW_TIME_EVICT_SQL = _TICKS_SQL + """,
m AS (SELECT t.url, t.ws, t.tick, max(w.ts_ms) AS mx FROM t JOIN w ON w.url = t.url AND w.ws = t.ws AND w.ts_ms <= t.tick
      GROUP BY ALL)
SELECT m.url, m.ws AS window_start_ms, m.ws + 10000 AS window_end_ms, m.tick AS tick_ms, count(*) AS cnt
FROM m JOIN w ON w.url = m.url AND w.ws = m.ws AND w.ts_ms <= m.tick AND w.ts_ms > m.mx - 2000 GROUP BY ALL
"""


def window_reduce(spark: SparkSession, base: str) -> DataFrame:
    """Per user and 5 s window: the first click and every URL joined in arrival order."""
    c = _clicks(spark, base, "user")
    return windows.window_fold_urls(c, "user", "seq", "ts_ms", "url", 5_000)


WINDOW_REDUCE_SQL = """
SELECT user, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start_ms,
       ts_ms - ((ts_ms % 5000) + 5000) % 5000 + 5000 AS window_end_ms,
       min(seq) AS first_seq, arg_min(ts_ms, seq) AS first_ts_ms,
       string_agg(coalesce(url, 'null'), '' ORDER BY seq) AS urls
FROM click_events WHERE user IS NOT NULL GROUP BY ALL
"""


def window_elements(spark: SparkSession, base: str) -> DataFrame:
    """Every click with its user and the bounds of its 5 s window."""
    c = windows.with_tumbling(_clicks(spark, base, "user"), "ts_ms", 5_000)
    return c.select("user", "window_start_ms", "window_end_ms", "seq", "url", "ts_ms")


WINDOW_ELEMENTS_SQL = """
SELECT user, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start_ms,
       ts_ms - ((ts_ms % 5000) + 5000) % 5000 + 5000 AS window_end_ms, seq, url, ts_ms
FROM click_events WHERE user IS NOT NULL
"""


def watermark_trace(spark: SparkSession, base: str, delay: int = 5_000) -> DataFrame:
    """Each click with the stream watermark at its arrival and its lag behind the newest time."""
    return lateness.watermark_trace(_clicks(spark, base).select("seq", "ts_ms"), delay)


WATERMARK_TRACE_SQL = f"""
SELECT seq, ts_ms, mp - 5001 AS watermark_ms, mp - ts_ms AS lag_ms
FROM (SELECT seq, ts_ms, {MAX_BEFORE} AS mp FROM click_events)
"""


def watermark_bounded(spark: SparkSession, base: str) -> DataFrame:
    """Clicks per user in 10 s windows, dropping rows that arrive after their window closed (delay 5 s)."""
    c = _clicks(spark, base, "user").select("seq", "user", "ts_ms")
    return lateness.bounded_window_count(c, ["user"], TEN_S, 5_000).select(
        "user", "window_start_ms", "window_end_ms", "cnt")


WATERMARK_BOUNDED_SQL = f"""
WITH c AS (SELECT user, ts_ms, {MAX_BEFORE} AS mp FROM click_events WHERE user IS NOT NULL),
w AS (SELECT user, mp, {_tumble_sql(TEN_S)} AS ws FROM c)
SELECT user, ws AS window_start_ms, ws + 10000 AS window_end_ms, count(*) AS cnt
FROM w WHERE mp IS NULL OR mp < ws + 10000 + 5000 GROUP BY ALL
"""


def _late_classified(spark: SparkSession, base: str) -> DataFrame:
    c = _clicks(spark, base, "url")
    return lateness.classify_lateness(c, TEN_S, 2_000, 60_000)


def late_click_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """10 s URL counts (delay 2 s): one result at close, an update per row up to 1 min late."""
    return lateness.late_window_counts(_late_classified(spark, base), "url").select(
        "url", "window_start_ms", "window_end_ms", "kind", "cnt", "seq")


def late_click_side_output(spark: SparkSession, base: str) -> DataFrame:
    """The side output of ``late_click_window_counts``: rows more than a minute late."""
    return lateness.too_late_rows(_late_classified(spark, base)).select(
        "seq", "user", "url", "ts_ms", "arrival_ms", "window_start_ms", "window_end_ms")


LATE_CLICK_WINDOW_COUNTS_SQL = f"""
WITH c AS (SELECT seq, url, ts_ms, {MAX_BEFORE} AS mp FROM click_events WHERE url IS NOT NULL),
k AS (SELECT seq, url, {_tumble_sql(TEN_S)} AS ws, mp - 2001 AS wm FROM c),
l AS (SELECT *, CASE WHEN wm IS NULL OR wm < ws + 9999 THEN 'on' WHEN wm >= ws + 9999 + 60000 THEN 'drop'
                     ELSE 'late' END AS cls FROM k),
closes AS (SELECT url, ws, count(*) AS cnt FROM l WHERE cls = 'on' GROUP BY ALL)
SELECT url, ws AS window_start_ms, ws + 10000 AS window_end_ms, 'close' AS kind, cnt, CAST(NULL AS BIGINT) AS seq
FROM closes
UNION ALL
SELECT l.url, l.ws, l.ws + 10000, 'late',
       coalesce(c.cnt, 0) + row_number() OVER (PARTITION BY l.url, l.ws ORDER BY l.seq), l.seq
FROM l LEFT JOIN closes c ON c.url = l.url AND c.ws = l.ws WHERE l.cls = 'late'
"""


def url_pv_timer_window(spark: SparkSession, base: str) -> DataFrame:
    """Page views per URL in 10 s tumbling windows (every row counts)."""
    return windows.tumbling_count(_clicks(spark, base, "url"), ["url"], "ts_ms", TEN_S).select(
        "url", "window_start_ms", "window_end_ms", "cnt")


URL_PV_TIMER_WINDOW_SQL = f"""
SELECT url, {_tumble_sql(TEN_S)} AS window_start_ms, {_tumble_sql(TEN_S)} + {TEN_S} AS window_end_ms, count(*) AS cnt
FROM click_events WHERE url IS NOT NULL GROUP BY ALL
"""


def udtagg_top2(spark: SparkSession, base: str) -> DataFrame:
    """The two largest per-user click counts of every 10 s window, as (value, rank) rows."""
    counts = windows.tumbling_count(_clicks(spark, base, "user"), ["user"], "ts_ms", TEN_S)
    top = ranking.top_n(counts, ["window_end_ms"], "cnt", None, 2)
    return top.select("window_end_ms", "cnt", F.col("rank").cast("int"))


UDTAGG_TOP2_SQL = f"""
WITH k AS (SELECT {_tumble_sql(TEN_S)} + {TEN_S} AS window_end_ms, user, count(*) AS cnt
           FROM click_events WHERE user IS NOT NULL GROUP BY ALL)
SELECT window_end_ms, cnt, CAST(row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC) AS INTEGER) AS rank
FROM k QUALIFY rank <= 2
"""


LATE_CLICK_SIDE_OUTPUT_SQL = f"""
WITH c AS (SELECT seq, user, url, ts_ms, arrival_ms, {MAX_BEFORE} AS mp FROM click_events WHERE url IS NOT NULL)
SELECT seq, user, url, ts_ms, arrival_ms, {_tumble_sql(TEN_S)} AS window_start_ms,
       {_tumble_sql(TEN_S)} + {TEN_S} AS window_end_ms
FROM c WHERE mp - 2001 >= {_tumble_sql(TEN_S)} + 9999 + 60000
"""
