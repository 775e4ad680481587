"""Jobs that run continuously on arriving events and keep a result table.

Each takes all rows of the tables and returns the result table after them.  State and results lie in the
shared checkpoint folder; a job that is started again with the same ``folder`` goes on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.session import prepare, run_folder
from eventide.sources.files import read_lines
from eventide.streaming import daily_traffic, open_windows, reminders
from eventide.streaming.jobs import finish, table_stream
from eventide.tables import SCHEMAS

TEN_S = 10_000
MINUTE = 60_000
CHANNEL_DELAYS = (2_000, 5_000)
REMINDER_WAIT = 15 * MINUTE


def _events(spark: SparkSession, base: str, table: str, max_files: int | None = None) -> DataFrame:
    prepare(spark)
    return table_stream(spark, base, f"{table}.parquet", SCHEMAS[table], max_files)


def url_top_n_sliding_stream(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The two most viewed URLs of each 10 s window sliding by 5 s, ranked once when the window closes."""
    folder = folder or run_folder(spark, "url_top_n")
    finish(open_windows.start_sliding_top(_events(spark, base, "click_events"), folder, "url", TEN_S, 5_000, 2))
    return open_windows.sliding_top(spark, folder, "url", 2)


def late_click_window_counts_stream(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """URL counts per 10 s window, corrected for clicks up to a minute late; later ones are set aside."""
    folder = folder or run_folder(spark, "late_clicks")
    finish(open_windows.start_late_counts(_events(spark, base, "click_events"), folder, "url", TEN_S, 2_000, MINUTE))
    return open_windows.late_counts(spark, folder, "url", 2_000)


def window_uv_stream(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Distinct users per 10 s window, counted when it closes."""
    folder = folder or run_folder(spark, "window_uv")
    finish(open_windows.start_window_visitors(_events(spark, base, "click_events"), folder, TEN_S))
    return open_windows.window_visitors(spark, folder)


WINDOW_UV_STREAM_SQL = """
WITH c AS (SELECT user, ts_ms, max(ts_ms) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
           FROM click_events WHERE user IS NOT NULL)
SELECT ts_ms - ts_ms % 10000 AS window_start_ms, ts_ms - ts_ms % 10000 + 10000 AS window_end_ms, count(DISTINCT user) AS uv
FROM c WHERE newest IS NULL OR newest < ts_ms - ts_ms % 10000 + 10000 GROUP BY ALL
"""


def merged_channel_traffic(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Views and visitors per 10 s window over web clicks and mobile taps, waiting for the slower channel."""
    folder = folder or run_folder(spark, "channel_traffic")
    finish(open_windows.start_channel_traffic(_events(spark, base, "click_events"), _events(spark, base, "tap_events"),
                                              folder, TEN_S, CHANNEL_DELAYS))
    return open_windows.channel_traffic(spark, folder, CHANNEL_DELAYS)


MERGED_CHANNEL_TRAFFIC_SQL = """
WITH b AS (SELECT 'click' AS channel, * FROM click_events UNION ALL BY NAME SELECT 'tap' AS channel, * FROM tap_events),
m AS (SELECT *, ts_ms - ts_ms % 10000 AS window_start_ms,
             max(ts_ms) FILTER (channel = 'click') OVER earlier - 2001 AS clicks_at, max(ts_ms) FILTER (channel = 'tap') OVER earlier - 5001 AS taps_at
      FROM b WINDOW earlier AS (ORDER BY arrival_ms, channel, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT window_start_ms, window_start_ms + 10000 AS window_end_ms, count(*) FILTER (channel = 'click') AS click_pv,
       count(*) FILTER (channel = 'tap') AS tap_pv, count(DISTINCT user) AS uv
FROM m WHERE clicks_at IS NULL OR taps_at IS NULL OR least(clicks_at, taps_at) < window_start_ms + 9999 GROUP BY ALL
"""


def abandoned_cart_reminders(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Reminders 15 minutes after a user's last cart view without a checkout, by the arrival clock."""
    folder = folder or run_folder(spark, "cart_reminders")
    finish(reminders.start_cart_reminders(_events(spark, base, "click_events"), folder, REMINDER_WAIT))
    return reminders.cart_reminders(spark, folder, REMINDER_WAIT, pending=True)


ABANDONED_CART_REMINDERS_SQL = """
WITH e AS (SELECT user, url, arrival_ms AS cart_ms, lead(arrival_ms) OVER (PARTITION BY user ORDER BY arrival_ms, seq) AS next_ms
           FROM click_events WHERE user IS NOT NULL AND url IN ('./cart', './checkout'))
SELECT user, cart_ms, cart_ms + 900000 AS reminder_ms FROM e WHERE url = './cart' AND (next_ms IS NULL OR next_ms >= cart_ms + 900000)
"""


def click_log_daily_traffic(spark: SparkSession, input_folder: str, folder: str | None = None) -> DataFrame:
    """Daily page views, visitors and first-time visitors over a folder of click files."""
    folder = folder or run_folder(spark, "daily_traffic")
    prepare(spark)
    finish(daily_traffic.start_daily_traffic(read_lines(spark, input_folder, stream=True), folder))
    return daily_traffic.daily_traffic(spark, folder)
