"""Jobs that read from or write to files, topics, databases and other systems.

Jobs that write put their output below a fresh folder under the session's
``spark.checkpoint.dir`` and return what they wrote, read back.  Jobs whose
transport needs a broker or a server (Kafka, Pulsar, JDBC, Redis, a search
index) return the exact payload that the sink functions in
``eventide.sinks.external`` deliver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import run_folder
from eventide.sinks import external, files as file_sinks
from eventide.sources import eventlog, files, messaging
from eventide.streaming import jobs
from eventide.tables import load, table_path, tasks_for


def click_file_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Parse click file lines, quarantine the bad ones and write both as Parquet tables."""
    out = run_folder(spark, "click_file_ingest")
    files.ingest_click_lines(load(spark, base, "click_lines"), f"{out}/clicks", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/clicks")


def click_file_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """The quarantine side of ``click_file_ingest``: raw bad lines with a reason."""
    return files.ingest_click_lines(load(spark, base, "click_lines"))[1]



def clicks_to_kafka(spark: SparkSession, base: str) -> DataFrame:
    """The value-only messages published for every click, in topic order, with the seq of its source row."""
    clicks = load(spark, base, "click_events")
    # each partition of the topic is sorted by one task, so a larger table gets more of them
    partitions = max(8, tasks_for(clicks))
    return external.in_topic_order(external.click_messages(clicks), partitions).drop("partition")


def clicks_to_jdbc(spark: SparkSession, base: str) -> DataFrame:
    """The (user, url) rows appended to the database table, one per click."""
    return external.user_url_rows(load(spark, base, "click_events"))


def last_url_to_redis(spark: SparkSession, base: str) -> DataFrame:
    """The hash ``clicks`` after writing every click's url under its user, in arrival order."""
    return external.last_value_per_key(load(spark, base, "click_events"), "user", "url")


def clicks_to_search_index(spark: SparkSession, base: str) -> DataFrame:
    """One id-less JSON document per click: the user name as field, the url as value."""
    return external.click_documents(load(spark, base, "click_events"))


def buffered_click_sink(spark: SparkSession, base: str, writers: int | None = None) -> DataFrame:
    """Deliver all clicks in chunks of ten per writer, then read the delivered rows back.

    Each input partition is one writer unless ``writers`` asks for a fixed number.
    """
    out = run_folder(spark, "buffered_click_sink")
    c = load(spark, base, "click_events").select("seq", "user", "url", "ts_ms")
    chunked = file_sinks.chunk_rows(c.repartition(writers) if writers else c, 10, "seq")
    file_sinks.write_chunks(chunked, out)
    return spark.read.parquet(out)


def sink_text(spark: SparkSession, base: str) -> DataFrame:
    """Write every click as an ``Event{...}`` line (overwrite) and read the lines back."""
    out = run_folder(spark, "sink_text")
    file_sinks.write_event_text(load(spark, base, "click_events"), out)
    return spark.read.option("lineSep", "\n").text(out).select(F.col("value").alias("line"))


def sink_csv(spark: SparkSession, base: str) -> DataFrame:
    """Write every click's user and url as CSV (overwrite) and read the lines back as text."""
    out = run_folder(spark, "sink_csv")
    file_sinks.write_user_url_csv(load(spark, base, "click_events"), out)
    return spark.read.option("lineSep", "\n").text(out).select(F.col("value").alias("line"))


def source_pulsar(spark: SparkSession, base: str) -> DataFrame:
    """Message values decoded as UTF-8, here for messages holding the click lines."""
    lines = load(spark, base, "click_lines").select(F.col("value").cast("binary").alias("value"))
    return messaging.decode_values(lines)


def source_custom_partitioned(spark: SparkSession, base: str, rows_per_partition: int = 1 << 16) -> DataFrame:
    """The click event log read through the user-defined source, in parallel ranges."""
    eventlog.register(spark)
    return (spark.read.format("eventlog").option("path", table_path(base, "click_events"))
            .option("rowsPerPartition", rows_per_partition).load())


def word_count_stream(spark: SparkSession, base: str) -> DataFrame:
    """Running word counts over a stream of text lines; the final counts after all lines."""
    out = run_folder(spark, "word_count_stream")
    lines = jobs.table_stream(spark, base, "word_lines.parquet", "line_id long, value string")
    q = jobs.start(jobs.running_word_counts(lines), f"{out}/counts", f"{out}/checkpoint", "update")
    jobs.finish(q)
    return jobs.latest_counts(spark, f"{out}/counts")


def kafka_clicks_to_rolling_files(spark: SparkSession, base: str) -> DataFrame:
    """Parse click lines arriving as messages and write them as text into rolling part files.

    The click lines table stands in for the topic (a broker is not needed to
    run the job); the lines written are read back as one bag.
    """
    out = run_folder(spark, "rolling_files")
    values = jobs.table_stream(spark, base, "click_lines.parquet", "line_id long, path string, value string")
    q = file_sinks.rolling_text_stream(jobs.click_lines_to_text(values), f"{out}/files", f"{out}/checkpoint",
                                       max_records=100_000, available_now=True)
    jobs.finish(q)
    return spark.read.option("lineSep", "\n").text(f"{out}/files").select(F.col("value").alias("line"))


def user_click_counts_job(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Declare a typed table over headerless click CSV files, count each user's clicks
    and insert the result by position into a declared output table; return that table."""
    files.declare_click_table(spark, "click_file_table", input_folder)
    files.declare_output_table(spark, "user_click_counts", "user_name STRING, cnt BIGINT", output_folder)
    spark.sql("INSERT INTO user_click_counts "
              "SELECT `user`, count(nullif(url, '')) FROM click_file_table GROUP BY `user`")
    return spark.table("user_click_counts")


# ---------------------------------------------------------------- reference SQL

# A click rendered as Event{...} text, in SQL.
EVENT_TEXT_SQL = (
    "'Event{user=''' || coalesce(user, 'null') || ''', url=''' || coalesce(url, 'null') || "
    "''', timestamp=' || strftime(epoch_ms(ts_ms), '%Y-%m-%d %H:%M:%S') || '.' || "
    "CASE WHEN ts_ms % 1000 = 0 THEN '0' ELSE rtrim(lpad(CAST(ts_ms % 1000 AS VARCHAR), 3, '0'), '0') END "
    "|| '}'")


def click_fields_sql(trim_chars_sql: str, trim_first: bool = False) -> str:
    """Click lines cut at commas, trailing empty fields dropped, fields trimmed, with a good flag.

    With ``trim_first``, trailing fields of blanks count as empty too.
    """
    judged = "f0" if trim_first else "string_split(value, ',')"
    return (
        "WITH p AS (SELECT *, list_transform(string_split(value, ','), lambda x: trim(x, " + trim_chars_sql + ")) AS f0 "
        "FROM click_lines), "
        "q AS (SELECT *, list_filter(list_transform(" + judged + ", lambda x, i: CASE WHEN x <> '' THEN i END), "
        "lambda x: x IS NOT NULL) AS nz FROM p), "
        "t AS (SELECT *, CASE WHEN len(nz) = 0 THEN [] ELSE f0[1:list_max(nz)] END AS f FROM q), "
        "g AS (SELECT *, len(f) = 3 AND f[1] <> '' AND f[2] <> '' AND regexp_matches(f[3], '^-?[0-9]+$') "
        "AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AS good FROM t) ")


CLICK_FILE_INGEST_SQL = (click_fields_sql("chr(32) || chr(9) || chr(13) || chr(65279)")
                         + "SELECT line_id, path, f[1] AS user, f[2] AS url, CAST(f[3] AS BIGINT) AS ts_ms "
                           "FROM g WHERE coalesce(good, false)")

KAFKA_CLICKS_TO_ROLLING_FILES_SQL = (
    click_fields_sql("chr(32) || chr(9) || chr(13)")
    + ", c AS (SELECT f[1] AS user, f[2] AS url, CAST(f[3] AS BIGINT) AS ts_ms FROM g WHERE coalesce(good, false)) "
    + "SELECT " + EVENT_TEXT_SQL + " AS line FROM c")

CLICKS_TO_KAFKA_SQL = "SELECT seq, " + EVENT_TEXT_SQL + " AS value FROM click_events"
SINK_TEXT_SQL = "SELECT " + EVENT_TEXT_SQL + " AS line FROM click_events"
CLICKS_TO_JDBC_SQL = "SELECT user, url FROM click_events"
LAST_URL_TO_REDIS_SQL = ("SELECT user, arg_max(url, seq) AS url FROM click_events "
                         "WHERE user IS NOT NULL AND url IS NOT NULL GROUP BY user")
SOURCE_PULSAR_SQL = "SELECT value FROM click_lines"
SOURCE_CUSTOM_PARTITIONED_SQL = "SELECT seq, user, url, ts_ms, arrival_ms FROM click_events"


def _csv_field_sql(c: str) -> str:
    quoted = "'\"' || replace(" + c + ", '\"', '\"\"') || '\"'"
    needs = c + " = '' OR regexp_matches(" + c + ", '[,\"' || chr(13) || chr(10) || ']')"
    return "CASE WHEN " + c + " IS NULL THEN '' WHEN " + needs + " THEN " + quoted + " ELSE " + c + " END"


SINK_CSV_SQL = "SELECT " + _csv_field_sql("user") + " || ',' || " + _csv_field_sql("url") + " AS line FROM click_events"

# Lines cut at single spaces the Java way (trailing empty words dropped), counted per word.
WORD_COUNT_SQL = (
    "WITH t AS (SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN [] "
    "ELSE string_split(rtrim(value, ' '), ' ') END AS ws FROM word_lines) "
    "SELECT w AS word, count(*) AS cnt FROM (SELECT unnest(ws) AS w FROM t) GROUP BY w")


def clicks_to_bulk_files(spark: SparkSession, base: str) -> DataFrame:
    """Write all clicks as bulk-encoded (Parquet) files partitioned by day, and read them back."""
    out = run_folder(spark, "click_bulk_files")
    file_sinks.write_bulk(load(spark, base, "click_events"), out, "ts_ms")
    return spark.read.parquet(out).drop("day")


CLICKS_TO_BULK_FILES_SQL = "SELECT seq, user, url, ts_ms, arrival_ms FROM click_events"


CLICK_FILE_QUARANTINE_SQL = (click_fields_sql("chr(32) || chr(9) || chr(13) || chr(65279)")
                             + "SELECT line_id, path, value, CASE WHEN len(f) <> 3 THEN 'fields: ' || len(f) "
                               "WHEN f[1] = '' THEN 'empty user' WHEN f[2] = '' THEN 'empty url' "
                               "ELSE 'bad time' END AS reason FROM g WHERE NOT coalesce(good, false)")
