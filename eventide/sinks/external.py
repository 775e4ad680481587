"""Sinks to external systems: message topics, databases, key-value stores, search indexes.

The payloads are built with Column expressions; delivery runs per partition
on the executors, through a client made by a factory the caller provides, so
any client library (or a test double) can be plugged in.  Connectors that Spark
ships as packages (Kafka) are used through ``DataFrame.write``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import event_text


# ---------------------------------------------------------------- message topics

def click_messages(df: DataFrame) -> DataFrame:
    """Value-only messages (no key): the click rendered as ``Event{...}`` text."""
    return df.select("seq", event_text().alias("value"))


def in_topic_order(messages: DataFrame, partitions: int) -> DataFrame:
    """The messages sorted by ``seq``, with the topic partition that each goes to.

    A topic keeps order within a partition only.  So each one takes a range of ``seq``, written by
    one task in order; read one after the other, the partitions give the whole sequence.
    """
    dealt = messages.repartitionByRange(partitions, "seq").sortWithinPartitions("seq")
    return dealt.withColumn("partition", F.spark_partition_id())


def publish_to_kafka(messages: DataFrame, servers: str, topic: str, partitions: int = 1) -> None:
    """Publish ``value`` to the first ``partitions`` of a Kafka topic, in ``seq`` order and without keys.

    Delivery is at least once; the Kafka package must be on the cluster.
    """
    (in_topic_order(messages, partitions).select("value", "partition").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


# ---------------------------------------------------------------- databases

def user_url_rows(df: DataFrame) -> DataFrame:
    """The (user, url) rows a click inserts into the database table."""
    return df.select("user", "url")


def append_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Plain INSERTs into ``table`` over a JDBC connection: append only, no upsert."""
    rows.write.jdbc(url=url, table=table, mode="append", properties=properties or {})


# ---------------------------------------------------------------- key-value store

def last_value_per_key(df: DataFrame, key: str, value: str, seq: str = "seq") -> DataFrame:
    """Per key, the value of its latest row (largest seq): what last-write-wins leaves.

    Rows with a NULL key or value are skipped.  ``max_by`` is aggregated
    partially per task, so a busy key is reduced before the shuffle.
    """
    kept = df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    return kept.groupBy(key).agg(F.max_by(value, seq).alias(value))


def write_hash(df: DataFrame, name: str, key: str, value: str,
               client_factory: Callable[[], object], batch: int = 500) -> None:
    """Write ``HSET name key value`` for every row through pipelined client batches.

    The client must offer ``hset(name, mapping=dict)`` (as common Redis clients
    do); one client is opened per partition and closed afterwards.
    """
    def run(rows: Iterator) -> None:
        client = client_factory()
        try:
            pending: dict = {}
            for r in rows:
                pending[r[key]] = r[value]
                if len(pending) >= batch:
                    client.hset(name, mapping=pending)
                    pending = {}
            if pending:
                client.hset(name, mapping=pending)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    df.select(key, value).foreachPartition(run)


def write_latest_to_hash(df: DataFrame, name: str, key: str, value: str,
                         client_factory: Callable[[], object], seq: str = "seq") -> None:
    """Last-write-wins into a hash, safely in parallel.

    Partitions write concurrently, so raw rows could reach the store out of
    arrival order; the latest value per key is chosen first (by ``seq``) and
    only that is written, which leaves the store as sequential writes would.
    """
    write_hash(last_value_per_key(df, key, value, seq), name, key, value, client_factory)


# ---------------------------------------------------------------- search index

def click_documents(df: DataFrame, field: str = "user", value: str = "url") -> DataFrame:
    """One JSON document per click, ``{"<user>": "<url>"}``, without an id; NULL users skipped."""
    kept = df.where(F.col(field).isNotNull())
    return kept.select("seq", F.to_json(F.create_map(F.col(field), F.col(value))).alias("doc"))


def bulk_index(docs: DataFrame, index: str, client_factory: Callable[[], object], batch: int = 1000) -> None:
    """Send documents in bulk requests; the client offers ``bulk(index, list_of_json)``."""
    def run(rows: Iterator) -> None:
        client = client_factory()
        try:
            buf = []
            for r in rows:
                buf.append(r["doc"])
                if len(buf) >= batch:
                    client.bulk(index, buf)
                    buf = []
            if buf:
                client.bulk(index, buf)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    docs.select("doc").foreachPartition(run)
