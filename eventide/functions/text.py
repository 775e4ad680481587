"""Column functions for text: Java-style splitting, UTF-16 lengths, hashes, rendering.

All of them are built from Spark's own expressions, so they run inside
whole-stage code generation rather than in Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def split_keep_inner(col: str | Column, sep: str) -> Column:
    """Split at every occurrence of the literal ``sep``, the way Java's ``String.split`` does.

    Empty pieces at the end are dropped, leading and inner ones stay; an empty
    string gives one empty piece and a string made only of separators gives none.
    """
    c = _c(col)
    esc = re.escape(sep)
    # trimming one character takes linear time also on long inner runs of it
    stripped = F.rtrim(c, F.lit(sep)) if len(sep) == 1 else F.regexp_replace(c, f"(?:{esc})++\\z", "")
    return (F.when(c == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, esc, -1)))


def utf16_length(col: str | Column) -> Column:
    """Length in UTF-16 code units (a character outside the basic plane counts twice)."""
    return (F.octet_length(F.encode(_c(col), "UTF-16BE")) / F.lit(2)).cast("int")


# The classic 32-bit polynomial string hash: h = 31 * h + c over UTF-16 code
# units, wrapping to a signed 32-bit integer.  Written in SQL so that it can be
# registered as a SQL function and evaluated inside the JVM.
STRING_HASH_SQL = """
CASE WHEN s IS NULL THEN NULL
     WHEN length(s) = 0 THEN 0
     ELSE CAST(
       (aggregate(
          sequence(0, octet_length(encode(s, 'UTF-16BE')) div 2 - 1),
          CAST(0 AS BIGINT),
          (h, i) -> pmod(31 * h + CAST(conv(substr(hex(encode(s, 'UTF-16BE')), 4 * i + 1, 4), 16, 10) AS BIGINT),
                         4294967296),
          h -> CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END)) AS INT)
END
"""


def string_hash(col: str | Column) -> Column:
    """Column form of the 32-bit polynomial hash (same result as ``STRING_HASH_SQL``)."""
    c = _c(col)
    units = F.encode(c, "UTF-16BE")
    n = (F.octet_length(units) / F.lit(2)).cast("int")
    hexed = F.hex(units)

    def step(h, i):
        code = F.conv(hexed.substr(i * 4 + 1, F.lit(4)), 16, 10).cast("long")
        return F.pmod(h * F.lit(31) + code, F.lit(4294967296))

    folded = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0).cast("long"), step,
                         lambda h: F.when(h >= F.lit(2147483648), h - F.lit(4294967296)).otherwise(h))
    return (F.when(c.isNull(), F.lit(None))
            .when(F.length(c) == 0, F.lit(0))
            .otherwise(folded).cast("int"))


def register_string_hash(spark: SparkSession, name: str = "string_hash") -> None:
    """Register the hash as a SQL function ``name(s STRING) RETURNS INT``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN "
              + STRING_HASH_SQL)


def java_timestamp_text(ts_ms: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.f`` in UTC; the fraction has no trailing zeros but at least one digit."""
    t = _c(ts_ms)
    millis = F.pmod(t, F.lit(1000))
    frac = F.regexp_replace(F.lpad(millis.cast("string"), 3, "0"), "0+\\z", "")
    frac = F.when(frac == F.lit(""), F.lit("0")).otherwise(frac)
    return F.concat(F.date_format(F.timestamp_millis(t), "yyyy-MM-dd HH:mm:ss"), F.lit("."), frac)


def event_text(user: str | Column = "user", url: str | Column = "url",
               ts_ms: str | Column = "ts_ms") -> Column:
    """Render a click as ``Event{user='..', url='..', timestamp=..}``; NULL prints null."""
    def txt(c):
        return F.coalesce(_c(c).cast("string"), F.lit("null"))
    ts = F.when(_c(ts_ms).isNull(), F.lit("null")).otherwise(java_timestamp_text(ts_ms))
    return F.concat(F.lit("Event{user='"), txt(user), F.lit("', url='"), txt(url),
                    F.lit("', timestamp="), ts, F.lit("}"))


def csv_field(col: str | Column) -> Column:
    """One CSV field: quoted (inner quotes doubled) when it holds a comma, quote,
    CR or LF, or is empty; NULL is written as nothing."""
    c = _c(col)
    needs = (c == F.lit("")) | c.rlike("[,\"\r\n]")
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(needs, quoted).otherwise(c)
