"""Per-row running values, keyed state and timers over the click stream.

"In seq order per user" means arrival order; every running value is computed
with the two-level piece scan, so the busiest user is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators import aggregates as agg
from eventide.operators import periodic, ranking, stateful
from eventide.operators.ordered import Spec, keyed_neighbours, keyed_running, piece_of, seq_piece, time_piece
from eventide.tables import load, tasks_for


def _users(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "click_events").where(F.col("user").isNotNull())


def rolling_sum(spark: SparkSession, base: str) -> DataFrame:
    """For every click, the user's running click count."""
    return agg.rolling_count(_users(spark, base).select("seq", "user"), "user").select("seq", "user", "running_count")


ROLLING_SUM_SQL = """
SELECT seq, user, row_number() OVER (PARTITION BY user ORDER BY seq) AS running_count
FROM click_events WHERE user IS NOT NULL
"""


def rolling_min_max(spark: SparkSession, base: str) -> DataFrame:
    """Running min/max timestamp per user, other fields from the user's first click."""
    c = _users(spark, base).select("seq", "user", "url", "ts_ms")
    return agg.rolling_extremes(c, "user", "ts_ms", "url").select(
        "seq", "user", "first_url", "min_ts_ms", "max_ts_ms")


ROLLING_MIN_MAX_SQL = """
SELECT seq, user, first_value(url) OVER w AS first_url, min(ts_ms) OVER w AS min_ts_ms, max(ts_ms) OVER w AS max_ts_ms
FROM click_events WHERE user IS NOT NULL
WINDOW w AS (PARTITION BY user ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def rolling_min_by_max_by(spark: SparkSession, base: str) -> DataFrame:
    """For every click, the user's earlier whole clicks with the smallest and largest time."""
    c = _users(spark, base).select("seq", "user", "url", "ts_ms")
    r = agg.rolling_extreme_rows(c, "user", "ts_ms", ["url"])
    return r.select("seq", "user", F.col("_min.s").alias("min_seq"), F.col("_min.url").alias("min_url"),
                    F.col("_min.v").alias("min_ts_ms"), (-F.col("_max.ns")).alias("max_seq"),
                    F.col("_max.url").alias("max_url"), F.col("_max.v").alias("max_ts_ms"))


ROLLING_MIN_BY_MAX_BY_SQL = """
WITH r AS (SELECT seq, user,
  min({'v': ts_ms, 's': seq, 'u': url}) OVER w AS lo,
  max({'v': ts_ms, 's': -seq, 'u': url}) OVER w AS hi
  FROM click_events WHERE user IS NOT NULL
  WINDOW w AS (PARTITION BY user ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, user, lo.s AS min_seq, lo.u AS min_url, lo.v AS min_ts_ms, -hi.s AS max_seq, hi.u AS max_url,
       hi.v AS max_ts_ms FROM r
"""


def most_active_user(spark: SparkSession, base: str) -> DataFrame:
    """After every click, the leading user by click count (ties to the newest click)."""
    return agg.running_leader(_users(spark, base).select("seq", "user"), "user")


def user_click_count_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Per-user click counts as a changelog: +I, then -U/+U pairs."""
    return agg.count_changelog(_users(spark, base).select("seq", "user"), "user").select(
        "user", "op", "cnt", "seq")


USER_CLICK_COUNT_CHANGELOG_SQL = """
WITH r AS (SELECT user, seq, row_number() OVER (PARTITION BY user ORDER BY seq) AS k
           FROM click_events WHERE user IS NOT NULL)
SELECT user, '+I' AS op, k AS cnt, seq FROM r WHERE k = 1
UNION ALL SELECT user, '-U', k - 1, seq FROM r WHERE k > 1
UNION ALL SELECT user, '+U', k, seq FROM r WHERE k > 1
"""


def every_fifth_avg_ts(spark: SparkSession, base: str) -> DataFrame:
    """On every fifth click of a user, the mean time of all their clicks so far."""
    c = _users(spark, base).select("seq", "user", "ts_ms")
    return agg.every_nth_average(c, "user", "ts_ms", 5)


EVERY_FIFTH_AVG_TS_SQL = """
WITH r AS (SELECT user, row_number() OVER w AS n, sum(CAST(ts_ms AS HUGEINT)) OVER w AS s
           FROM click_events WHERE user IS NOT NULL
           WINDOW w AS (PARTITION BY user ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT user, n, CAST(trunc(s / n) AS BIGINT) AS avg_ts_ms FROM r WHERE n % 5 = 0
"""


def user_state_profile(spark: SparkSession, base: str) -> DataFrame:
    """Each click with the user's previous click, count, first URL and a count label."""
    c = _users(spark, base).select("seq", "user", "url", "ts_ms")
    return stateful.keyed_profile(c).select("seq", "user", "url", "ts_ms", "prev_url", "prev_ts_ms", "n",
                                            "first_url", "count_label")


USER_STATE_PROFILE_SQL = """
SELECT seq, user, url, ts_ms, lag(url) OVER w AS prev_url, lag(ts_ms) OVER w AS prev_ts_ms,
       row_number() OVER w AS n, first_value(url) OVER w AS first_url,
       'count: ' || CAST(row_number() OVER w AS VARCHAR) AS count_label
FROM click_events WHERE user IS NOT NULL WINDOW w AS (PARTITION BY user ORDER BY seq)
"""


def previous_url_with_ttl(spark: SparkSession, base: str, ttl: int = 3_600_000) -> DataFrame:
    """Each click with the user's previous URL, forgotten after an hour idle (arrival clock)."""
    c = _users(spark, base).select("seq", "user", "url", "arrival_ms")
    return stateful.previous_with_ttl(c, "user", "url", "arrival_ms", ttl).select(
        "seq", "user", "url", "prev_url")


PREVIOUS_URL_WITH_TTL_SQL = """
SELECT seq, user, url,
       CASE WHEN arrival_ms - lag(arrival_ms) OVER w < 3600000 THEN lag(url) OVER w END AS prev_url
FROM click_events WHERE user IS NOT NULL WINDOW w AS (PARTITION BY user ORDER BY seq)
"""


def periodic_user_pv(spark: SparkSession, base: str) -> DataFrame:
    """Each user's lifetime clicks, reported 10 s of event time after the first unreported click."""
    c = _users(spark, base).select("seq", "user", "ts_ms")
    return periodic.periodic_report(c, "user", 10_000)


PERIODIC_USER_PV_SQL = """
WITH RECURSIVE o AS (
  SELECT user, ts_ms, row_number() OVER (PARTITION BY user ORDER BY ts_ms, seq) AS n FROM click_events
  WHERE user IS NOT NULL),
a AS (
  SELECT user, min(ts_ms) + 10000 AS due FROM o GROUP BY user
  UNION ALL
  SELECT a.user, (SELECT min(o.ts_ms) FROM o WHERE o.user = a.user AND o.ts_ms > a.due) + 10000
  FROM a WHERE EXISTS (SELECT 1 FROM o WHERE o.user = a.user AND o.ts_ms > a.due))
SELECT a.user, a.due AS report_ts_ms, (SELECT count(*) FROM o WHERE o.user = a.user AND o.ts_ms <= a.due) AS pv
FROM a
"""


def event_time_timers(spark: SparkSession, base: str) -> DataFrame:
    """One fired timer per user and instant, 10 s of event time after each click."""
    return stateful.timers(_users(spark, base), "user", "ts_ms", 10_000)


EVENT_TIME_TIMERS_SQL = "SELECT DISTINCT user, ts_ms + 10000 AS timer_ms FROM click_events WHERE user IS NOT NULL"


def processing_time_timers(spark: SparkSession, base: str) -> DataFrame:
    """One fired timer per user and instant, 10 s of arrival clock after each click."""
    return stateful.timers(_users(spark, base), "user", "arrival_ms", 10_000)


PROCESSING_TIME_TIMERS_SQL = ("SELECT DISTINCT user, arrival_ms + 10000 AS timer_ms FROM click_events "
                              "WHERE user IS NOT NULL")


def over_rows_avg(spark: SparkSession, base: str) -> DataFrame:
    """Per click, the user's mean time over this click and the three before it in time order."""
    c = _users(spark, base).select("seq", "user", "ts_ms")
    nb = keyed_neighbours(c, ["user"], ["ts_ms", "seq"], piece_of("ts_ms", time_piece(c)), [], lags=3,
                          tasks=tasks_for(load(spark, base, "click_events")))
    prev = [F.col(f"prev{k}")["ts_ms"] for k in (1, 2, 3)]
    total = F.col("ts_ms").cast("decimal(38,0)")
    cnt = F.lit(1)
    for p in prev:
        total = total + F.coalesce(p.cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
        cnt = cnt + F.when(p.isNotNull(), 1).otherwise(0)
    return nb.select("seq", "user", "ts_ms", F.call_function("div", total, cnt).cast("long").alias("avg_ts_ms"))


OVER_ROWS_AVG_SQL = """
SELECT seq, user, ts_ms, CAST(trunc(avg(CAST(ts_ms AS HUGEINT)) OVER (PARTITION BY user ORDER BY ts_ms, seq
       ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)) AS BIGINT) AS avg_ts_ms
FROM click_events WHERE user IS NOT NULL
"""


def over_range_agg(spark: SparkSession, base: str, span: int = 3_600_000) -> DataFrame:
    """Per click, count, minimum and truncated mean of the user's click times in the trailing hour.

    Clicks are first counted per user and time.  Time is cut into pieces as long as the frame, so
    a frame holds the start of its own piece and the end of the piece before.  The times of the
    piece before are moved up by ``span``: those at or after a click's own time are then in its
    frame.  Both parts are running values of one piece.  Sums are exact decimals: a long could
    overflow for a user with billions of clicks.
    """
    c = _users(spark, base).select("seq", "user", "ts_ms")
    times = c.groupBy("user", "ts_ms").agg(F.count(F.lit(1)).alias("n"))
    moved = times.select("user", "ts_ms", "n", F.explode(F.array(F.lit(0), F.lit(span))).alias("by"))
    moved = moved.withColumn("at", F.col("ts_ms") + F.col("by")).withColumn("piece", piece_of("at", span))
    piece = Window.partitionBy("user", "piece")
    here, before = F.col("by") == 0, F.col("by") > 0
    upto = piece.orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    since = piece.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, 0)
    total = F.col("ts_ms").cast("decimal(38,0)") * F.col("n")

    def both(of, value):
        return of(F.when(here, value)).over(upto), of(F.when(before, value)).over(since)

    counts, sums, lows = both(F.sum, F.col("n")), both(F.sum, total), both(F.min, F.col("ts_ms"))
    frames = moved.select("user", "ts_ms", "by", (counts[0] + F.coalesce(counts[1], F.lit(0))).alias("cnt_1h"),
                          F.least(*lows).alias("min_ts_1h"),
                          (sums[0] + F.coalesce(sums[1], F.lit(0))).alias("sum")).where(here)
    frames = frames.select("user", "ts_ms", "cnt_1h", "min_ts_1h", F.expr("sum div cnt_1h").cast("long").alias("avg_ts_1h"))
    return c.join(frames, ["user", "ts_ms"]).select("seq", "user", "ts_ms", "cnt_1h", "min_ts_1h", "avg_ts_1h")


OVER_RANGE_AGG_SQL = """
SELECT seq, user, ts_ms, count(*) OVER w AS cnt_1h, min(ts_ms) OVER w AS min_ts_1h,
       CAST(trunc(avg(CAST(ts_ms AS HUGEINT)) OVER w) AS BIGINT) AS avg_ts_1h
FROM click_events WHERE user IS NOT NULL
WINDOW w AS (PARTITION BY user ORDER BY ts_ms RANGE BETWEEN 3600000 PRECEDING AND CURRENT ROW)
"""


def user_top_n_changelog(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """The two most active users so far, as a changelog of +I, -U and +U rows."""
    counted = agg.rolling_count(_users(spark, base).select("seq", "user"), "user")
    return ranking.running_top_changelog(counted, "user", "running_count", "seq", n, seq_piece(counted))


MOST_ACTIVE_USER_SQL = """
WITH c AS (SELECT seq, user, row_number() OVER (PARTITION BY user ORDER BY seq) AS n
           FROM click_events WHERE user IS NOT NULL),
l AS (SELECT seq, max({'c': n, 's': seq, 'u': user}) OVER (ORDER BY seq, n ROWS UNBOUNDED PRECEDING) AS lead FROM c)
SELECT seq, lead.u AS leader_user, lead.c AS leader_cnt FROM l
"""
