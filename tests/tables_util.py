"""Small tables built by the tests, written like the real ones (one Parquet dataset per table)."""

from __future__ import annotations

import math
from collections import Counter

from eventide.tables import SCHEMAS


def write_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder


def clicks_rows(items: list[tuple]) -> list[tuple]:
    """(user, url, ts_ms) in arrival order -> click_events rows with seq from 0."""
    return [(i, u, url, ts, ts) for i, (u, url, ts) in enumerate(items)]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if type(v).__name__ == "Decimal":
        return int(v)
    return v


def bag(rows, cols) -> Counter:
    return Counter(tuple(norm(r[c]) for c in cols) for r in rows)


def duck_bag(con, sql: str, cols) -> Counter:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return Counter(tuple(norm(r[names.index(c)]) for c in cols) for r in res.fetchall())
