"""Login patterns: runs of failed logins, in event-time or arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import patterns
from eventide.tables import load


def _runs(spark: SparkSession, base: str, time_order: bool) -> DataFrame:
    return patterns.fail_runs(load(spark, base, "login_events"), 3, "fail", time_order)


def login_fail_detect(spark: SparkSession, base: str) -> DataFrame:
    """Three adjacent failed logins of a user in event-time order (matches overlap)."""
    m = _runs(spark, base, True)
    return m.select("user_id", F.col("prev2")["seq"].alias("first_seq"),
                    F.col("prev2")["ts_ms"].alias("first_ts_ms"), F.col("prev1")["ts_ms"].alias("second_ts_ms"),
                    F.col("ts_ms").alias("third_ts_ms"))


LOGIN_FAIL_DETECT_SQL = """
WITH o AS (SELECT user_id, seq, ts_ms, event_type = 'fail' AS f,
                  lag(event_type = 'fail', 1) OVER w AS f1, lag(event_type = 'fail', 2) OVER w AS f2,
                  lag(ts_ms, 1) OVER w AS t1, lag(ts_ms, 2) OVER w AS t2, lag(seq, 2) OVER w AS s2
           FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq))
SELECT user_id, s2 AS first_seq, t2 AS first_ts_ms, t1 AS second_ts_ms, ts_ms AS third_ts_ms
FROM o WHERE f AND f1 AND f2
"""


def login_fail_detect_times(spark: SparkSession, base: str) -> DataFrame:
    """Three adjacent failed logins per user, as lists of their times and addresses."""
    m = _runs(spark, base, True)
    return m.select("user_id",
                    F.array(F.col("prev2")["ts_ms"], F.col("prev1")["ts_ms"], F.col("ts_ms")).alias("ts_list"),
                    F.array(F.col("prev2")["ip_address"], F.col("prev1")["ip_address"],
                            F.col("ip_address")).alias("ip_list"))


def login_fail_state_machine(spark: SparkSession, base: str) -> DataFrame:
    """Alerts of the login state machine: a failure after two failures, in arrival order."""
    m = _runs(spark, base, False)
    return m.select("user_id", "seq", "ts_ms")


LOGIN_FAIL_STATE_MACHINE_SQL = """
WITH o AS (SELECT user_id, seq, ts_ms, event_type = 'fail' AS f,
                  lag(event_type = 'fail', 1) OVER w AS f1, lag(event_type = 'fail', 2) OVER w AS f2
           FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY seq))
SELECT user_id, seq, ts_ms FROM o WHERE f AND f1 AND f2
"""


LOGIN_FAIL_DETECT_TIMES_SQL = """
WITH o AS (SELECT user_id, ts_ms, ip_address, event_type = 'fail' AS f,
                  lag(event_type = 'fail', 1) OVER w AS f1, lag(event_type = 'fail', 2) OVER w AS f2,
                  lag(ts_ms, 1) OVER w AS t1, lag(ts_ms, 2) OVER w AS t2,
                  lag(ip_address, 1) OVER w AS i1, lag(ip_address, 2) OVER w AS i2
           FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq))
SELECT user_id, [t2, t1, ts_ms] AS ts_list, [i2, i1, ip_address] AS ip_list FROM o WHERE f AND f1 AND f2
"""
