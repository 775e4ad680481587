"""Jobs joining two streams: interval and window joins, co-groups, reconciliation, rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import joins, patterns, reconcile
from eventide.operators.aggregates import seq_running
from eventide.operators.ordered import Spec
from eventide.tables import load

WINDOW_5S = 5_000


def order_click_interval_join(spark: SparkSession, base: str) -> DataFrame:
    """Each order creation with the same user's clicks from 5 s before to 10 s after it."""
    orders = (load(spark, base, "order_events").where(F.col("event_type") == "create")
              .select("order_id", "user_id", F.col("ts_ms").alias("order_ts_ms")))
    clicks = load(spark, base, "click_events").select(
        "user", F.col("seq").alias("click_seq"), "url", F.col("ts_ms").alias("click_ts_ms"))
    j = joins.interval_join(orders, clicks, "user_id", "user", "order_ts_ms", "click_ts_ms", -5_000, 10_000)
    return j.select("order_id", "user_id", "order_ts_ms", "click_seq", "url", "click_ts_ms")


ORDER_CLICK_INTERVAL_JOIN_SQL = """
SELECT o.order_id, o.user_id, o.ts_ms AS order_ts_ms, c.seq AS click_seq, c.url, c.ts_ms AS click_ts_ms
FROM order_events o JOIN click_events c ON c.user = o.user_id
 AND c.ts_ms BETWEEN o.ts_ms - 5000 AND o.ts_ms + 10000
WHERE o.event_type = 'create'
"""


def _sides(spark: SparkSession, base: str, skip_null_users: bool):
    cols = ["user", "seq", "ts_ms"]
    left = load(spark, base, "click_events").select(*cols)
    right = load(spark, base, "tap_events").select(*cols)
    if skip_null_users:
        left, right = left.where(F.col("user").isNotNull()), right.where(F.col("user").isNotNull())
    return left, right


def _named(df: DataFrame, side: str) -> DataFrame:
    return df.withColumnRenamed("seq", f"{side}_seq").withColumnRenamed("ts_ms", f"{side}_ts_ms")


def click_window_join(spark: SparkSession, base: str) -> DataFrame:
    """Web clicks and mobile taps of the same user in the same 5 s window (all pairs).

    The join key is (user, window), so a busy user is spread over its windows.
    """
    left, right = _sides(spark, base, False)
    return _window_pairs(_named(left, "left"), _named(right, "right"), "inner")


def _window_pairs(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    lw = left.withColumn("window_start_ms", F.col("left_ts_ms") - F.pmod("left_ts_ms", F.lit(WINDOW_5S)))
    rw = right.withColumn("window_start_ms", F.col("right_ts_ms") - F.pmod("right_ts_ms", F.lit(WINDOW_5S)))
    j = lw.join(rw, ["user", "window_start_ms"], how)
    return j.select("user", "window_start_ms", (F.col("window_start_ms") + F.lit(WINDOW_5S)).alias("window_end_ms"),
                    "left_seq", "left_ts_ms", "right_seq", "right_ts_ms")


CLICK_WINDOW_JOIN_SQL = """
SELECT l.user, l.ts_ms - ((l.ts_ms % 5000) + 5000) % 5000 AS window_start_ms,
       l.ts_ms - ((l.ts_ms % 5000) + 5000) % 5000 + 5000 AS window_end_ms,
       l.seq AS left_seq, l.ts_ms AS left_ts_ms, r.seq AS right_seq, r.ts_ms AS right_ts_ms
FROM click_events l JOIN tap_events r ON l.user = r.user
 AND l.ts_ms - ((l.ts_ms % 5000) + 5000) % 5000 = r.ts_ms - ((r.ts_ms % 5000) + 5000) % 5000
"""


def click_window_cogroup(spark: SparkSession, base: str) -> DataFrame:
    """Per user and 5 s window, the sorted seqs of clicks and of taps side by side."""
    left, right = _sides(spark, base, True)
    g = joins.cogroup_window(left, right, "user", "ts_ms", WINDOW_5S, "seq")
    return g.select("user", "window_start_ms", "window_end_ms", F.col("left_items").alias("left_seqs"),
                    F.col("right_items").alias("right_seqs"))


CLICK_WINDOW_COGROUP_SQL = """
WITH u AS (SELECT user, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS ws, seq, 0 AS side FROM click_events WHERE user IS NOT NULL
           UNION ALL
           SELECT user, ts_ms - ((ts_ms % 5000) + 5000) % 5000, seq, 1 FROM tap_events WHERE user IS NOT NULL)
SELECT user, ws AS window_start_ms, ws + 5000 AS window_end_ms,
       coalesce(list(seq ORDER BY seq) FILTER (WHERE side = 0), []) AS left_seqs,
       coalesce(list(seq ORDER BY seq) FILTER (WHERE side = 1), []) AS right_seqs
FROM u GROUP BY ALL
"""


def click_window_outer_join(spark: SparkSession, base: str) -> DataFrame:
    """Full outer join of clicks and taps by user and 5 s window."""
    left, right = _sides(spark, base, True)
    return _window_pairs(_named(left, "left"), _named(right, "right"), "full")


CLICK_WINDOW_OUTER_JOIN_SQL = """
WITH l AS (SELECT user, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS ws, seq, ts_ms FROM click_events WHERE user IS NOT NULL),
r AS (SELECT user, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS ws, seq, ts_ms FROM tap_events WHERE user IS NOT NULL)
SELECT coalesce(l.user, r.user) AS user, coalesce(l.ws, r.ws) AS window_start_ms, coalesce(l.ws, r.ws) + 5000 AS window_end_ms,
       l.seq AS left_seq, l.ts_ms AS left_ts_ms, r.seq AS right_seq, r.ts_ms AS right_ts_ms
FROM l FULL OUTER JOIN r ON l.user = r.user AND l.ws = r.ws
"""


def click_full_history_join(spark: SparkSession, base: str) -> DataFrame:
    """Inner join of the two payment feeds on order id over their whole history."""
    app = load(spark, base, "app_payments").select("order_id", F.col("seq").alias("app_seq"),
                                                   F.col("ts_ms").alias("app_ts_ms"))
    gw = load(spark, base, "gateway_payments").select("order_id", F.col("seq").alias("gateway_seq"),
                                                      F.col("ts_ms").alias("gateway_ts_ms"), "status")
    return app.join(gw, "order_id", "inner").select("order_id", "app_seq", "app_ts_ms", "gateway_seq",
                                                    "gateway_ts_ms", "status")


CLICK_FULL_HISTORY_JOIN_SQL = """
SELECT a.order_id, a.seq AS app_seq, a.ts_ms AS app_ts_ms, g.seq AS gateway_seq, g.ts_ms AS gateway_ts_ms, g.status
FROM app_payments a JOIN gateway_payments g ON a.order_id = g.order_id
"""


def table_join(spark: SparkSession, base: str) -> DataFrame:
    """Left outer join of order creations with the shop's payment records."""
    orders = (load(spark, base, "order_events").where(F.col("event_type") == "create")
              .select("order_id", "user_id", F.col("ts_ms").alias("create_ts_ms")))
    pays = load(spark, base, "app_payments").select("order_id", F.col("seq").alias("pay_seq"), "channel",
                                                    F.col("ts_ms").alias("pay_ts_ms"))
    return orders.join(pays, "order_id", "left").select("order_id", "user_id", "create_ts_ms", "pay_seq",
                                                         "channel", "pay_ts_ms")


TABLE_JOIN_SQL = """
SELECT o.order_id, o.user_id, o.ts_ms AS create_ts_ms, p.seq AS pay_seq, p.channel, p.ts_ms AS pay_ts_ms
FROM order_events o LEFT JOIN app_payments p ON o.order_id = p.order_id WHERE o.event_type = 'create'
"""


def action_rule_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Users whose last two actions equal the pair of the rule in force."""
    actions = load(spark, base, "user_actions").select("seq", "user_id", "action", "ts_ms")
    rules = load(spark, base, "action_rules")
    with_prev = seq_running(actions, "user_id", [Spec("prev_action", "prev", "action")])
    hit = joins.rule_matches(with_prev, rules, "ts_ms", {"prev_action": "action1", "action": "action2"})
    return hit.select("user_id", "seq", "ts_ms", "rule_id", "action1", "action2")


ACTION_RULE_ALERTS_SQL = """
WITH a AS (SELECT user_id, seq, ts_ms, action, lag(action) OVER (PARTITION BY user_id ORDER BY seq) AS prev
           FROM user_actions),
r AS (SELECT a.*, (SELECT rule_id FROM action_rules r WHERE r.effective_from <= a.ts_ms
                   ORDER BY r.effective_from DESC, r.rule_id DESC LIMIT 1) AS rid FROM a)
SELECT r.user_id, r.seq, r.ts_ms, x.rule_id, x.action1, x.action2
FROM r JOIN action_rules x ON x.rule_id = r.rid
WHERE r.prev = x.action1 AND r.action = x.action2
"""


def payment_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Pair shop and provider payment records within 5 s; report unmatched and superseded ones."""
    app = load(spark, base, "app_payments")
    gw = load(spark, base, "gateway_payments")
    return reconcile.reconcile(app, gw, "order_id", ("app", "gateway"), 5_000)


def order_pay_timeout_detect(spark: SparkSession, base: str) -> DataFrame:
    """Each order creation with its first later payment; paid within 15 min, else timed out."""
    ev = load(spark, base, "order_events")
    res = patterns.followed_by_within(ev, "order_id", F.col("event_type") == "create",
                                      F.col("event_type") == "pay", 900_000)
    return res.select("order_id", "user_id", F.col("ts_ms").alias("create_ts_ms"),
                      F.col("end_ts_ms").alias("pay_ts_ms"), "status", "deadline_ms")


ORDER_PAY_TIMEOUT_DETECT_SQL = """
WITH c AS (SELECT * FROM order_events WHERE event_type = 'create'),
m AS (SELECT c.order_id, c.user_id, c.ts_ms, c.seq,
             (SELECT p.ts_ms FROM order_events p WHERE p.order_id = c.order_id AND p.event_type = 'pay'
                AND (p.ts_ms > c.ts_ms OR (p.ts_ms = c.ts_ms AND p.seq > c.seq))
              ORDER BY p.ts_ms, p.seq LIMIT 1) AS pay_ts FROM c)
SELECT order_id, user_id, ts_ms AS create_ts_ms,
       CASE WHEN pay_ts - ts_ms < 900000 THEN pay_ts END AS pay_ts_ms,
       CASE WHEN pay_ts - ts_ms < 900000 THEN 'paid' ELSE 'timeout' END AS status,
       ts_ms + 900000 AS deadline_ms
FROM m
"""


def order_pay_timeouts(spark: SparkSession, base: str) -> DataFrame:
    """The side output of the payment-timeout job: creations not paid within 15 minutes."""
    res = order_pay_timeout_detect(spark, base)
    return res.where(F.col("status") == "timeout").select("order_id", "user_id", "create_ts_ms", "deadline_ms")


ORDER_PAY_TIMEOUTS_SQL = ("SELECT order_id, user_id, create_ts_ms, deadline_ms FROM (" + ORDER_PAY_TIMEOUT_DETECT_SQL
                          + ") WHERE status = 'timeout'")


# Reconciliation in SQL: a row matches its predecessor when that one is of the other side, at most
# 5 s older and still pending; pending rows alternate inside a run of such rows.
PAYMENT_RECONCILE_SQL = """
WITH r AS (SELECT order_id, 'app' AS side, 0 AS sr, seq, ts_ms FROM app_payments
           UNION ALL SELECT order_id, 'gateway', 1, seq, ts_ms FROM gateway_payments),
o AS (SELECT *, row_number() OVER w AS i,
             lag(side) OVER w AS p_side, lag(ts_ms) OVER w AS p_ts, lag(seq) OVER w AS p_seq,
             lead(side) OVER w AS n_side, lead(ts_ms) OVER w AS n_ts, lead(seq) OVER w AS n_seq
      FROM r WINDOW w AS (PARTITION BY order_id ORDER BY ts_ms, seq, sr)),
c AS (SELECT *, coalesce(p_side <> side AND ts_ms - p_ts <= 5000, false) AS cm FROM o),
k AS (SELECT *, max(CASE WHEN NOT cm THEN i END) OVER (PARTITION BY order_id ORDER BY i
                   ROWS UNBOUNDED PRECEDING) AS k FROM c),
s AS (SELECT *, cm AND (i - k - 1) % 2 = 0 AS matched_prev FROM k)
SELECT order_id, side, seq, ts_ms,
       CASE WHEN matched_prev THEN 'matched'
            WHEN n_ts IS NOT NULL AND n_ts - ts_ms <= 5000 AND n_side <> side THEN 'matched'
            WHEN n_ts IS NOT NULL AND n_ts - ts_ms <= 5000 THEN 'superseded'
            ELSE side || '_only' END AS status,
       CASE WHEN matched_prev THEN p_seq
            WHEN n_ts IS NOT NULL AND n_ts - ts_ms <= 5000 AND n_side <> side THEN n_seq END AS partner_seq
FROM s
"""
