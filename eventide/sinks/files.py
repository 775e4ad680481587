"""File sinks: text and CSV (overwrite), rolling part files, chunked delivery."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.text import event_text


def write_event_text(df: DataFrame, folder: str) -> None:
    """Write one ``Event{...}`` line per click into ``folder``, replacing its content."""
    df.select(event_text().alias("value")).write.mode("overwrite").text(folder)


def write_user_url_csv(df: DataFrame, folder: str) -> None:
    """Write ``user,url`` CSV lines (no header), replacing the folder's content.

    Fields holding a comma, quote, CR or LF, and empty strings, are quoted with
    inner quotes doubled; NULL is written as nothing; blanks are kept.
    """
    (df.select("user", "url").write.mode("overwrite")
       .option("header", "false").option("quote", '"').option("escape", '"')
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .option("nullValue", "").option("emptyValue", '""').option("lineSep", "\n")
       .csv(folder))


def rolling_text_stream(lines: DataFrame, folder: str, checkpoint: str, every: str = "15 minutes",
                        max_records: int | None = None, available_now: bool = False) -> StreamingQuery:
    """Write a stream of ``value`` lines as UTF-8 part files, a new set per trigger.

    A part file is closed at every trigger (time roll) and after
    ``max_records`` lines (size roll).  The file sink commits each micro-batch
    through its metadata log and the checkpoint, so a restart neither loses
    nor repeats committed lines.
    """
    w = lines.select("value").writeStream.format("text").option("path", folder) \
        .option("checkpointLocation", checkpoint)
    if max_records:
        w = w.option("maxRecordsPerFile", max_records)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=every)
    return w.start()


def _chunk_ids(size: int):
    """mapInPandas step: number each partition's rows (already sorted) into chunks."""
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx is not None else 0
        seen = 0
        for pdf in batches:
            idx = (seen + pd.RangeIndex(len(pdf))) // size
            seen += len(pdf)
            out = pdf.copy()
            out.insert(0, "chunk_id", [f"p{part:05d}-c{i:09d}" for i in idx])
            yield out
    return assign


def chunk_rows(df: DataFrame, size: int = 10, order: str = "seq") -> DataFrame:
    """Tag rows with delivery chunks of ``size``: each writer (partition) in ``order``.

    Every chunk holds 1 to ``size`` rows and only a writer's last chunk may be
    short; that last partial chunk is delivered too.  Chunk ids come from the
    writer and the position, so a retried task produces the same chunks.
    """
    schema = "chunk_id string, " + ", ".join(f"{n} {t}" for n, t in df.dtypes)
    return df.sortWithinPartitions(order).mapInPandas(_chunk_ids(size), schema)


def deliver_chunks(chunked: DataFrame, deliver) -> None:
    """Hand each chunk, as a list of rows, to ``deliver(chunk_id, rows)`` on the executors.

    ``deliver`` must be idempotent per chunk id: a retried task repeats its
    chunks with the same ids, which makes delivery exactly-once.
    """
    def run(rows: Iterator) -> None:
        cur, buf = None, []
        for r in rows:
            if r["chunk_id"] != cur and buf:
                deliver(cur, buf)
                buf = []
            cur = r["chunk_id"]
            buf.append(r)
        if buf:
            deliver(cur, buf)

    chunked.foreachPartition(run)


def write_chunks(chunked: DataFrame, folder: str) -> None:
    """Deliver chunks into a Parquet folder; Spark's commit protocol keeps retries out."""
    chunked.write.mode("overwrite").parquet(folder)


def write_bulk(df: DataFrame, folder: str, ts: str, max_records: int = 1_000_000) -> None:
    """Bulk-encoded (Parquet) files, one folder per UTC day of ``ts``, replacing earlier content."""
    # every task writes its own rows' days: no shuffle, and no single task per day
    day = F.date_format(F.timestamp_millis(F.col(ts)), "yyyy-MM-dd")
    (df.withColumn("day", day).write.mode("overwrite")
       .option("maxRecordsPerFile", max_records).partitionBy("day").parquet(folder))
