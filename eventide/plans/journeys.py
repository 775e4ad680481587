"""How users move through the shop: sessions, pages, products, searches, funnels and returning visitors.

A click that was delivered twice has the same ``seq`` twice and is one click where the order or number of
clicks matters.  Days are UTC days.  None of these jobs drops clicks that arrived late.
"""

from __future__ import annotations

import unicodedata
from urllib.parse import unquote_to_bytes

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventide.operators import ranking
from eventide.operators.ordered import keyed_neighbours, piece_of, time_piece
from eventide.operators.windows import session_panes, window_start
from eventide.tables import load

SESSION_GAP = 300_000
TEN_S = 10_000
DAY = 86_400_000
PRODUCT = "./prod?id="
SEARCH = "./search?q="


def _clicks(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "click_events").where("user IS NOT NULL").select("seq", "user", "url", "ts_ms")


def _with_neighbour(clicks: DataFrame, payload: Column, **which: int) -> DataFrame:
    """Each click with ``page`` (the payload) and the same of the user's click before or after it."""
    rows = clicks.dropDuplicates(["seq"]).select("user", "ts_ms", "seq", payload.alias("page"))
    return keyed_neighbours(rows, ["user"], ["ts_ms", "seq"], piece_of("ts_ms", time_piece(rows)), ["page"], **which)


def session_pv_per_user(spark: SparkSession, base: str) -> DataFrame:
    """Page views of each session of a user, in total and per 10 s window."""
    panes = session_panes(_clicks(spark, base), "user", "ts_ms", SESSION_GAP, TEN_S)
    sessions = panes.groupBy("user", "session_start_ms").agg(
        (F.max("last_ms") + SESSION_GAP).alias("session_end_ms"), F.sum("cnt").alias("session_pv"))
    return panes.join(sessions, ["user", "session_start_ms"]).select(
        "user", "session_start_ms", "session_end_ms", "session_pv", F.col("pane_start_ms").alias("window_start_ms"),
        F.col("cnt").alias("window_pv"))


# Clicks with the first time of their session, in SQL.
SESSIONS_SQL = """
WITH c AS (SELECT user, url, ts_ms, lag(ts_ms) OVER (PARTITION BY user ORDER BY ts_ms) AS before
           FROM click_events WHERE user IS NOT NULL),
s AS (SELECT *, max(CASE WHEN before IS NULL OR ts_ms - before > 300000 THEN ts_ms END)
             OVER (PARTITION BY user ORDER BY ts_ms) AS session_start_ms FROM c)
"""

SESSION_PV_PER_USER_SQL = SESSIONS_SQL + """
SELECT user, session_start_ms, max(max(ts_ms)) OVER session + 300000 AS session_end_ms,
       CAST(sum(count(*)) OVER session AS BIGINT) AS session_pv, ts_ms - ts_ms % 10000 AS window_start_ms, count(*) AS window_pv
FROM s GROUP BY user, session_start_ms, ts_ms - ts_ms % 10000 WINDOW session AS (PARTITION BY user, session_start_ms)
"""


def page_flow(spark: SparkSession, base: str) -> DataFrame:
    """How often each page follows another within a session, and with what share of all moves from it."""
    clicks = _clicks(spark, base).where("url IS NOT NULL")
    pairs = _with_neighbour(clicks, F.substring_index("url", "?", 1), lags=1).where(
        F.col("ts_ms") - F.col("prev1.ts_ms") <= SESSION_GAP)
    moves = pairs.groupBy(F.col("prev1.page").alias("from_page"), F.col("page").alias("to_page")).agg(F.count("*").alias("moves"))
    totals = moves.groupBy("from_page").agg(F.sum("moves").alias("total"))
    return moves.join(totals, "from_page").select("from_page", "to_page", "moves", (F.col("moves") / F.col("total")).alias("share"))


PAGE_FLOW_SQL = """
WITH c AS (SELECT DISTINCT seq, user, ts_ms, split_part(url, '?', 1) AS page FROM click_events WHERE user IS NOT NULL AND url IS NOT NULL),
p AS (SELECT page, ts_ms, lag(page) OVER w AS from_page, lag(ts_ms) OVER w AS before
      FROM c WINDOW w AS (PARTITION BY user ORDER BY ts_ms, seq)),
m AS (SELECT from_page, page AS to_page, count(*) AS moves FROM p WHERE ts_ms - before <= 300000 GROUP BY ALL)
SELECT *, moves / sum(moves) OVER (PARTITION BY from_page) AS share FROM m
"""


def products_viewed_together(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """For each product, the others that are viewed in the same session most often.

    A session counts once for a pair, however often it views them; so views are reduced to
    distinct products per session before they are paired.
    """
    clicks = _clicks(spark, base)
    sessions = session_panes(clicks, "user", "ts_ms", SESSION_GAP, SESSION_GAP).select("user", "pane_start_ms", "session_start_ms")
    product = F.regexp_extract("url", r"^\./prod\?id=([0-9]+)", 1)
    views = clicks.select("user", window_start("ts_ms", SESSION_GAP).alias("pane_start_ms"), product.alias("product_id"))
    views = views.where("product_id <> ''").distinct().join(sessions, ["user", "pane_start_ms"])
    views = views.select("user", "session_start_ms", "product_id").distinct()
    others = views.withColumnRenamed("product_id", "other_id")
    # each pair is counted once and then recommended both ways
    pairs = views.join(others, ["user", "session_start_ms"]).where("product_id < other_id")
    pairs = pairs.groupBy("product_id", "other_id").agg(F.count("*").alias("sessions"))
    ways = F.array(F.struct("product_id", "other_id"), F.struct(F.col("other_id").alias("product_id"), F.col("product_id").alias("other_id")))
    counts = pairs.select("sessions", F.inline(ways))
    best = ranking.top_n(counts, ["product_id"], "sessions", "other_id", top)
    return best.select("product_id", F.col("rank").cast("int"), "other_id", "sessions")


PRODUCTS_VIEWED_TOGETHER_SQL = SESSIONS_SQL + r""",
v AS (SELECT DISTINCT user, session_start_ms, regexp_extract(url, '^\./prod\?id=([0-9]+)', 1) AS product_id
      FROM s WHERE regexp_matches(url, '^\./prod\?id=[0-9]')),
n AS (SELECT a.product_id, b.product_id AS other_id, count(*) AS sessions
      FROM v a JOIN v b USING (user, session_start_ms) WHERE a.product_id <> b.product_id GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY sessions DESC, other_id) AS INTEGER) AS rank
FROM n QUALIFY rank <= 10
"""


def purchase_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per day, how many users get from viewing a product to the cart, the checkout, an order and its payment.

    A user reaches a step if its events and those of all earlier steps follow each other on that day.
    The earliest time at which each step can be reached decides, so one row per user and day goes on from step to step.
    """
    day = window_start("ts_ms", DAY).alias("day_start_ms")
    clicks = _clicks(spark, base)
    step = F.when(F.col("url").startswith(PRODUCT), 1).when(F.col("url") == "./cart", 2).when(F.col("url") == "./checkout", 3)
    clicks = clicks.select("user", day, "ts_ms", step.alias("step")).where("step IS NOT NULL").distinct()
    orders = load(spark, base, "order_events").select(
        F.col("user_id").alias("user"), day, "ts_ms", "order_id", "event_type").distinct()
    per_day = ["user", "day_start_ms"]

    reached = clicks.where("step = 1").groupBy(*per_day).agg(F.min("ts_ms").alias("t1"))
    for n, events in ((2, clicks.where("step = 2")), (3, clicks.where("step = 3")), (4, orders.where("event_type = 'create'"))):
        after = events.join(reached, per_day).where(F.col("ts_ms") >= F.col(f"t{n - 1}"))
        reached = reached.join(after.groupBy(*per_day).agg(F.min("ts_ms").alias(f"t{n}")), per_day, "left")
    created = orders.where("event_type = 'create'").join(reached, per_day).where("ts_ms >= t3").select(
        *per_day, "order_id", F.col("ts_ms").alias("created_ms"))
    paid = orders.where("event_type = 'pay'").join(created, [*per_day, "order_id"]).where("ts_ms >= created_ms")
    reached = reached.join(paid.select(*per_day).distinct().withColumn("t5", F.lit(0)), per_day, "left")
    names = ("viewed", "carted", "checked_out", "ordered", "paid")
    return reached.groupBy("day_start_ms").agg(*(F.count(f"t{n}").alias(name) for n, name in enumerate(names, 1)))


PURCHASE_FUNNEL_SQL = """
WITH e AS (
  SELECT user, ts_ms, CASE WHEN starts_with(url, './prod?id=') THEN 1 WHEN url = './cart' THEN 2 WHEN url = './checkout' THEN 3 END AS step,
         NULL AS order_id FROM click_events WHERE user IS NOT NULL
  UNION ALL SELECT user_id, ts_ms, CASE event_type WHEN 'create' THEN 4 WHEN 'pay' THEN 5 END, order_id FROM order_events),
d AS (SELECT DISTINCT *, ts_ms - ts_ms % 86400000 AS day_start_ms FROM e WHERE step IS NOT NULL),
a AS (SELECT user, day_start_ms, min(ts_ms) AS t FROM d WHERE step = 1 GROUP BY ALL),
b AS (SELECT user, day_start_ms, min(ts_ms) AS t FROM d JOIN a USING (user, day_start_ms) WHERE step = 2 AND ts_ms >= t GROUP BY ALL),
c AS (SELECT user, day_start_ms, min(ts_ms) AS t FROM d JOIN b USING (user, day_start_ms) WHERE step = 3 AND ts_ms >= t GROUP BY ALL),
o AS (SELECT user, day_start_ms, order_id, ts_ms FROM d JOIN c USING (user, day_start_ms) WHERE step = 4 AND ts_ms >= t),
p AS (SELECT DISTINCT user, day_start_ms FROM d JOIN o USING (user, day_start_ms, order_id) WHERE step = 5 AND d.ts_ms >= o.ts_ms)
SELECT day_start_ms, count(*) AS viewed, (SELECT count(*) FROM b WHERE b.day_start_ms = a.day_start_ms) AS carted,
       (SELECT count(*) FROM c WHERE c.day_start_ms = a.day_start_ms) AS checked_out,
       (SELECT count(DISTINCT user) FROM o WHERE o.day_start_ms = a.day_start_ms) AS ordered,
       (SELECT count(*) FROM p WHERE p.day_start_ms = a.day_start_ms) AS paid
FROM a GROUP BY day_start_ms
"""


@F.pandas_udf(StringType())
def search_term(raw: pd.Series) -> pd.Series:
    """A search term as typed: decoded from its web form, in Unicode form NFC and lower case, without blanks at the ends."""

    def decoded(text: str) -> str:
        parts = text.replace("+", " ").split("%")
        if all(len(part) > 1 and set(part[:2]) <= set("0123456789abcdefABCDEF") for part in parts[1:]):
            try:
                text = unquote_to_bytes("%".join(parts)).decode("utf-8")
            except UnicodeDecodeError:
                pass
        return unicodedata.normalize("NFC", text.strip(" ")).lower()

    return raw.map(decoded)


def search_term_report(spark: SparkSession, base: str) -> DataFrame:
    """How often each search term is used, by how many users, and how often a product is the very next click.

    Terms are decoded once per spelling, not once per search.
    """
    searches = _with_neighbour(_clicks(spark, base), F.col("url"), leads=1).where(F.col("page").startswith(SEARCH))
    found = (F.col("next1.ts_ms") - F.col("ts_ms") <= SESSION_GAP) & F.col("next1.page").startswith(PRODUCT)
    raw = F.substring_index(F.substring("page", len(SEARCH) + 1, 1 << 30), "&", 1)
    spelled = searches.groupBy(raw.alias("raw"), "user").agg(F.count("*").alias("searches"), F.count_if(found).alias("successes"))
    terms = spelled.select("raw").distinct().withColumn("term", search_term("raw"))
    per_user = spelled.join(terms, "raw").groupBy("term", "user").agg(*(F.sum(c).alias(c) for c in ("searches", "successes")))
    report = per_user.groupBy("term").agg(F.sum("searches").alias("searches"), F.count("*").alias("users"), F.sum("successes").alias("successes"))
    return report.withColumn("success_share", F.col("successes") / F.col("searches"))


def visitor_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many of each day's first-time visitors come back on each later day, over web and mobile together."""
    both = load(spark, base, "click_events").select("user", "ts_ms").unionAll(load(spark, base, "tap_events").select("user", "ts_ms"))
    days = both.where("user IS NOT NULL").select("user", window_start("ts_ms", DAY).alias("day")).distinct()
    first = days.groupBy("user").agg(F.min("day").alias("cohort_day_ms"))
    visits = days.join(first, "user").groupBy("cohort_day_ms", ((F.col("day") - F.col("cohort_day_ms")) / DAY).cast("int").alias("day_number")).agg(
        F.count("*").alias("visitors"))
    sizes = visits.where("day_number = 0").select("cohort_day_ms", F.col("visitors").alias("size"))
    return visits.join(sizes, "cohort_day_ms").select(
        "cohort_day_ms", "day_number", "visitors", (F.col("visitors") / F.col("size")).alias("share"))


VISITOR_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user, ts_ms - ts_ms % 86400000 AS day
           FROM (SELECT user, ts_ms FROM click_events UNION ALL SELECT user, ts_ms FROM tap_events) WHERE user IS NOT NULL),
c AS (SELECT *, min(day) OVER (PARTITION BY user) AS cohort_day_ms FROM d),
n AS (SELECT cohort_day_ms, day, count(*) AS visitors FROM c GROUP BY ALL)
SELECT cohort_day_ms, CAST((day - cohort_day_ms) // 86400000 AS INTEGER) AS day_number, visitors,
       visitors / first_value(visitors) OVER (PARTITION BY cohort_day_ms ORDER BY day) AS share FROM n
"""
