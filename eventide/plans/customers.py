"""Orders, payments and logins of each customer, brought together from several event tables.

Rows of one table with equal ``seq`` are one event that was delivered more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.joins import latest_before
from eventide.operators.ordered import Spec, keyed_neighbours, keyed_running, piece_of, time_piece
from eventide.session import run_folder
from eventide.tables import load


def order_payment_audit(spark: SparkSession, base: str, mismatches: str | None = None) -> DataFrame:
    """One row per order from its events and both payment records; those that disagree go to a table of their own.

    ``mismatches`` is the folder of that table, by default a new one in the shared checkpoint folder.
    """
    event = F.col("event_type")
    orders = load(spark, base, "order_events").select(
        "order_id", F.when(event == "create", F.col("ts_ms")).alias("create_ts_ms"), F.when(event == "pay", F.col("ts_ms")).alias("pay_ts_ms"))
    shop = load(spark, base, "app_payments").select("order_id", F.col("seq").alias("shop_seq"))
    provider = load(spark, base, "gateway_payments").select("order_id", F.when(F.col("status") == "success", F.col("seq")).alias("provider_seq"))
    rows = orders.unionByName(shop, allowMissingColumns=True).unionByName(provider, allowMissingColumns=True)
    audit = rows.groupBy("order_id").agg(
        F.min("create_ts_ms").alias("create_ts_ms"), F.min("pay_ts_ms").alias("pay_ts_ms"),
        F.count_distinct("shop_seq").alias("shop_payments"), F.count_distinct("provider_seq").alias("provider_payments"))
    paid, by_shop, by_provider = F.col("pay_ts_ms").isNotNull(), F.col("shop_payments") > 0, F.col("provider_payments") > 0
    audit = audit.withColumn("consistent", (paid == by_shop) & (by_shop == by_provider))
    folder = run_folder(spark, "order_payment_audit")
    audit.write.parquet(f"{folder}/orders")
    audit = spark.read.schema(audit.schema).parquet(f"{folder}/orders")
    audit.where("NOT consistent").write.parquet(mismatches or f"{folder}/mismatches")
    return audit


ORDER_PAYMENT_AUDIT_SQL = """
WITH ids AS (SELECT order_id FROM order_events UNION SELECT order_id FROM app_payments UNION SELECT order_id FROM gateway_payments),
o AS (SELECT order_id, min(ts_ms) FILTER (event_type = 'create') AS create_ts_ms, min(ts_ms) FILTER (event_type = 'pay') AS pay_ts_ms
      FROM order_events GROUP BY 1),
s AS (SELECT order_id, count(DISTINCT seq) AS n FROM app_payments GROUP BY 1),
p AS (SELECT order_id, count(DISTINCT seq) AS n FROM gateway_payments WHERE status = 'success' GROUP BY 1),
a AS (SELECT order_id, create_ts_ms, pay_ts_ms, coalesce(s.n, 0) AS shop_payments, coalesce(p.n, 0) AS provider_payments
      FROM ids LEFT JOIN o USING (order_id) LEFT JOIN s USING (order_id) LEFT JOIN p USING (order_id))
SELECT *, (pay_ts_ms IS NOT NULL AND shop_payments > 0 AND provider_payments > 0)
       OR (pay_ts_ms IS NULL AND shop_payments = 0 AND provider_payments = 0) AS consistent FROM a
"""


def created_orders(spark: SparkSession, base: str) -> DataFrame:
    """Each created order with the user and time of its first creation, and whether it was ever paid."""
    events = load(spark, base, "order_events")
    first = F.min(F.when(F.col("event_type") == "create", F.struct("ts_ms", "seq", "user_id")))
    orders = events.groupBy("order_id").agg(first.alias("first"), F.bool_or(F.col("event_type") == "pay").alias("paid"))
    return orders.where("first IS NOT NULL").select("order_id", F.col("first.user_id").alias("user"), F.col("first.ts_ms").alias("ts_ms"), "paid")


CREATED_ORDERS_SQL = """
WITH o AS (SELECT order_id, arg_min(user_id, (ts_ms, seq)) FILTER (event_type = 'create') AS user,
                  min(ts_ms) FILTER (event_type = 'create') AS ts_ms, bool_or(event_type = 'pay') AS paid
           FROM order_events GROUP BY 1 HAVING count(*) FILTER (event_type = 'create') > 0)
"""


def order_page_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Orders and paid orders per page that the user viewed last before ordering."""
    clicks = load(spark, base, "click_events").where("user IS NOT NULL AND url IS NOT NULL")
    orders = latest_before(created_orders(spark, base), clicks, "user", "ts_ms", "seq", ["url"])
    return orders.groupBy(F.col("latest.url").alias("url")).agg(F.count("*").alias("orders"), F.count_if("paid").alias("paid_orders"))


ORDER_PAGE_ATTRIBUTION_SQL = CREATED_ORDERS_SQL + """,
c AS (SELECT user, ts_ms, arg_max(url, seq) AS url FROM click_events WHERE user IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2)
SELECT c.url, count(*) AS orders, count(*) FILTER (paid) AS paid_orders
FROM o ASOF LEFT JOIN c ON o.user = c.user AND o.ts_ms >= c.ts_ms GROUP BY 1
"""


def suspicious_login_orders(spark: SparkSession, base: str, least: int = 3) -> DataFrame:
    """Orders placed after a login that succeeded only after ``least`` or more failures in a row.

    The failures before a login lie between it and the last event that was none, so
    their number follows from the places of these two among the user's events.
    """
    events = load(spark, base, "login_events").dropDuplicates(["seq"])
    placed = keyed_running(events, ["user_id"], F.struct("ts_ms", "seq"), piece_of("ts_ms", time_piece(events)), [Spec("place", "count")])
    others = placed.where("event_type <> 'fail'")
    others = keyed_neighbours(others, ["user_id"], ["ts_ms", "seq"], piece_of("ts_ms", time_piece(events)),
                              ["event_type", "ip_address", "place"], lags=1)
    sessions = others.where("event_type IN ('success', 'logout')").select(
        F.col("user_id").alias("user"), "ts_ms", "seq", "event_type", "ip_address",
        (F.col("place") - F.coalesce("prev1.place", F.lit(0)) - 1).alias("failures"))
    orders = latest_before(created_orders(spark, base), sessions, "user", "ts_ms", "seq", ["event_type", "ip_address", "failures"])
    return orders.where((F.col("latest.event_type") == "success") & (F.col("latest.failures") >= least)).select(
        "order_id", F.col("user").alias("user_id"), F.col("ts_ms").alias("order_ts_ms"), F.col("latest.ts_ms").alias("login_ts_ms"),
        "latest.ip_address", "latest.failures", "paid")


SUSPICIOUS_LOGIN_ORDERS_SQL = CREATED_ORDERS_SQL + """,
e AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts_ms, seq) AS place
      FROM (SELECT DISTINCT seq, user_id, ip_address, event_type, ts_ms FROM login_events)),
n AS (SELECT *, place - coalesce(lag(place) OVER (PARTITION BY user_id ORDER BY ts_ms, seq), 0) - 1 AS failures
      FROM e WHERE event_type <> 'fail'),
s AS (SELECT user_id, ts_ms, arg_max({'t': event_type, 'ip': ip_address, 'n': failures}, seq) AS x
      FROM n WHERE event_type IN ('success', 'logout') GROUP BY 1, 2)
SELECT order_id, user AS user_id, o.ts_ms AS order_ts_ms, s.ts_ms AS login_ts_ms, x.ip AS ip_address, x.n AS failures, paid
FROM o ASOF JOIN s ON o.user = s.user_id AND o.ts_ms >= s.ts_ms WHERE x.t = 'success' AND x.n >= 3
"""


def user_profiles(spark: SparkSession, base: str) -> DataFrame:
    """One profile per user: first and last sign of life, clicks, taps, favourite page, failed logins and orders."""
    tables = {name: load(spark, base, f"{name}_events").dropDuplicates(["seq"]) for name in ("click", "tap", "login")}
    views = [tables[name].select(F.col("user").alias("user_id"), "url", "ts_ms", F.lit(name).alias("kind")) for name in ("click", "tap")]
    views = views[0].unionAll(views[1]).where("user_id IS NOT NULL")
    pages = views.groupBy("user_id", "url").agg(
        F.min("ts_ms").alias("first"), F.max("ts_ms").alias("last"),
        F.count_if(F.col("kind") == "click").alias("clicks"), F.count_if(F.col("kind") == "tap").alias("taps"))
    # the page with the most views; of equal ones, the first by name
    rank = F.struct(-(F.col("clicks") + F.col("taps")), "url")
    viewed = pages.groupBy("user_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("clicks").alias("clicks"), F.sum("taps").alias("taps"),
        F.min(F.when(F.col("url").isNotNull(), rank))["url"].alias("top_url"))
    logins = tables["login"].groupBy("user_id").agg(
        F.min("ts_ms").alias("first"), F.max("ts_ms").alias("last"), F.count_if(F.col("event_type") == "fail").alias("failed_logins"))
    event = F.col("event_type")
    orders = load(spark, base, "order_events").groupBy("user_id", "order_id").agg(
        F.min("ts_ms").alias("first"), F.max("ts_ms").alias("last"),
        F.bool_or(event == "create").alias("created"), F.bool_or(event == "pay").alias("paid"))
    orders = orders.groupBy("user_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.count_if("created").alias("orders"),
        F.count_if(F.col("created") & F.col("paid")).alias("paid_orders"))
    counts = ("clicks", "taps", "failed_logins", "orders", "paid_orders")
    parts = viewed.unionByName(logins, allowMissingColumns=True).unionByName(orders, allowMissingColumns=True)
    total = {name: F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts}
    return parts.groupBy("user_id").agg(
        F.min("first").alias("first_seen_ms"), F.max("last").alias("last_seen_ms"), total["clicks"], total["taps"],
        F.max("top_url").alias("top_url"), total["failed_logins"], total["orders"], total["paid_orders"])


USER_PROFILES_SQL = """
WITH v AS (SELECT DISTINCT 'click' AS kind, seq, user AS user_id, url, ts_ms FROM click_events WHERE user IS NOT NULL
           UNION ALL SELECT DISTINCT 'tap', seq, user, url, ts_ms FROM tap_events WHERE user IS NOT NULL),
l AS (SELECT DISTINCT seq, user_id, event_type, ts_ms FROM login_events),
t AS (SELECT user_id, ts_ms FROM v UNION ALL SELECT user_id, ts_ms FROM l UNION ALL SELECT user_id, ts_ms FROM order_events),
u AS (SELECT user_id, min(ts_ms) AS first_seen_ms, max(ts_ms) AS last_seen_ms FROM t GROUP BY 1),
p AS (SELECT user_id, url FROM v WHERE url IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, url) = 1),
o AS (SELECT user_id, order_id, bool_or(event_type = 'create') AS created, bool_or(event_type = 'pay') AS paid
      FROM order_events GROUP BY 1, 2)
SELECT u.*, p.url AS top_url, (SELECT count(*) FROM v WHERE v.user_id = u.user_id AND kind = 'click') AS clicks,
       (SELECT count(*) FROM v WHERE v.user_id = u.user_id AND kind = 'tap') AS taps,
       (SELECT count(*) FROM l WHERE l.user_id = u.user_id AND event_type = 'fail') AS failed_logins,
       (SELECT count(*) FROM o WHERE o.user_id = u.user_id AND created) AS orders,
       (SELECT count(*) FROM o WHERE o.user_id = u.user_id AND created AND paid) AS paid_orders
FROM u LEFT JOIN p USING (user_id)
"""
