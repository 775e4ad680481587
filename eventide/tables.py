"""Loading the event tables.

Every table is a Parquet dataset named ``<name>.parquet`` below a base folder.
Times are epoch milliseconds (UTC) in ``long`` columns; ``seq`` is a record's
arrival position in its stream, and a record delivered twice appears twice with
the same ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import prepare

# Column order of each table, as the jobs expect it.
SCHEMAS = {
    "click_events": "seq long, user string, url string, ts_ms long, arrival_ms long",
    "tap_events": "seq long, user string, url string, ts_ms long, arrival_ms long",
    "click_lines": "line_id long, path string, value string",
    "word_lines": "line_id long, value string",
    "login_events": "seq long, user_id string, ip_address string, event_type string, ts_ms long",
    "order_events": "seq long, user_id string, order_id string, event_type string, ts_ms long",
    "app_payments": "seq long, order_id string, channel string, ts_ms long",
    "gateway_payments": "seq long, order_id string, channel string, status string, ts_ms long",
    "user_actions": "seq long, user_id string, action string, ts_ms long",
    "action_rules": "rule_id long, action1 string, action2 string, effective_from long",
}


# Rows of a table that one task holds at once, where a job places them by key.
TASK_ROWS = 1 << 19


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; columns are selected by name so the plan prunes the scan."""
    prepare(spark)
    df = spark.read.parquet(table_path(base_dir, name))
    if name in SCHEMAS:
        cols = [c.strip().split(" ")[0] for c in SCHEMAS[name].split(",")]
        df = df.select(*cols)
    return df


def tasks_for(table: DataFrame) -> int:
    """How many tasks suit the rows of ``table``.  Counting a whole table reads no column."""
    return -(-table.count() // TASK_ROWS) or 1


def spread(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``df`` placed by ``keys`` in ``tasks`` partitions, so that a task's memory does not grow with the table.

    Nothing is moved if the session's shuffle partitions are as many.
    """
    few = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys) if tasks and tasks > few else df


def busy_keys(df: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that have more rows than one task should hold, in the column ``busy``.

    They are found in one pass without a shuffle of the rows.  There are at most 1,000, however large the table is;
    a key that has less than about a thousandth of all rows may be missing.
    """
    top = df.select(F.col(key).alias("k")).where("k IS NOT NULL").agg(F.expr("approx_top_k(k, 1000, 10000)").alias("top"))
    return top.select(F.inline("top")).where(F.col("count") > TASK_ROWS).select(F.col("item").alias("busy"))
