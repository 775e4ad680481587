"""File sources: text lines, click files and a declared table over them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters trimmed from both ends of a click-file field: blank, tab,
# carriage return and the byte-order mark.
FIELD_TRIM = " \t\r﻿"
# The same without the byte-order mark, for readers that keep it.
FIELD_TRIM_PLAIN = " \t\r"


def read_lines(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """All lines of all text files below ``folder``, with the file each came from.

    Lines end at a newline; a carriage return before it stays in the line.
    """
    reader = spark.readStream if stream else spark.read
    df = (reader.option("recursiveFileLookup", "true").option("lineSep", "\n")
          .format("text").load(folder))
    return df.select(F.col("value"), F.col("_metadata.file_path").alias("path"))


def _fields(value: Column, trim_chars: str, trim_first: bool) -> Column:
    raw = F.split(value, ",", -1)
    parts = F.transform(raw, lambda x: F.trim(x, F.lit(trim_chars)))
    # drop empty fields at the end of the line; one of blanks is empty only if trimmed first
    nonempty = F.transform(parts if trim_first else raw, lambda x, i: F.when(x != F.lit(""), i))
    last = F.array_max(nonempty)
    return F.when(last.isNull(), F.array().cast("array<string>")).otherwise(F.slice(parts, 1, last + 1))


def parse_click_fields(value: Column, trim_chars: str = FIELD_TRIM, trim_first: bool = False) -> Column:
    """Parse one ``user, url, ts_ms`` line into a struct with a ``reason`` (NULL when good).

    Empty fields at the end are dropped, before the fields are trimmed or after it (``trim_first``).
    """
    f = _fields(value, trim_chars, trim_first)
    n = F.size(f)
    user, url, ts = F.get(f, 0), F.get(f, 1), F.get(f, 2)
    is_int = ts.rlike("^-?[0-9]+$")
    ts_val = F.when(is_int, ts.try_cast("long"))
    reason = (F.when(n != 3, F.concat(F.lit("fields: "), n.cast("string")))
               .when(user == F.lit(""), F.lit("empty user"))
               .when(url == F.lit(""), F.lit("empty url"))
               .when(ts_val.isNull(), F.lit("bad time")))
    return F.struct(user.alias("user"), url.alias("url"), ts_val.alias("ts_ms"), reason.alias("reason"))


def parse_click_lines(lines: DataFrame, value: str = "value",
                      trim_chars: str = FIELD_TRIM, trim_first: bool = False) -> DataFrame:
    """Lines with their parse: ``user, url, ts_ms`` and ``reason`` (NULL for a good line)."""
    return lines.withColumn("_p", parse_click_fields(F.col(value), trim_chars, trim_first)) \
                .select(*lines.columns, "_p.user", "_p.url", "_p.ts_ms", "_p.reason")


def ingest_click_lines(lines: DataFrame, clicks_out: str | None = None,
                       quarantine_out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split parsed click lines into good clicks and quarantined lines.

    Every line lands in exactly one of the two.  With output paths, both are
    written as Parquet, replacing earlier runs.
    """
    parsed = parse_click_lines(lines)
    good = parsed.where(F.col("reason").isNull()).select("line_id", "path", "user", "url", "ts_ms")
    bad = parsed.where(F.col("reason").isNotNull()).select("line_id", "path", "value", "reason")
    if clicks_out:
        good.write.mode("overwrite").parquet(clicks_out)
    if quarantine_out:
        bad.write.mode("overwrite").parquet(quarantine_out)
    return good, bad


def declare_click_table(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Declare ``name`` as a typed view (user, url, ts_ms) over headerless click files.

    Lines that do not parse as exactly three fields with a non-empty user and
    url and an integer time are skipped.
    """
    lines = (spark.read.format("text").option("recursiveFileLookup", "true")
             .option("lineSep", "\n").load(folder))
    parsed = parse_click_lines(lines, trim_chars=FIELD_TRIM_PLAIN, trim_first=True)
    table = parsed.where(F.col("reason").isNull()).select("user", "url", "ts_ms")
    table.createOrReplaceTempView(name)
    return table


def declare_output_table(spark: SparkSession, name: str, columns: str, folder: str,
                         fmt: str = "parquet") -> None:
    """Declare an (initially empty) table with a fixed schema stored at ``folder``."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING {fmt} LOCATION '{folder}'")
