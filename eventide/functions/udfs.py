"""User-function surfaces: chained text functions, a named aggregate, a table function.

Where the logic can be written with Column expressions it is, so Spark keeps it
in generated code; the Python forms exist for callers who must plug in opaque
code, and for SQL users who call functions by name.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DecimalType, LongType


def _suffix(text: str) -> Callable[[Column], Column]:
    return lambda c: F.concat(c, F.lit(text))


# The four steps of the function chain, applied in order.
CHAIN_STEPS: list[Callable[[Column], Column]] = [
    lambda user: F.concat(F.coalesce(user, F.lit("null")), F.lit(" function class | ")),
    _suffix(" anonymous |"),
    _suffix(" lambda |"),
    _suffix(" rich function class"),
]


def chain(col: Column, steps: list[Callable[[Column], Column]] | None = None) -> Column:
    """Apply column functions one after another."""
    out = col
    for step in steps or CHAIN_STEPS:
        out = step(out)
    return out


# Rows of a group that are turned into Python's integers at once.
SLICE = 1 << 16


def _values(column: pa.Array) -> list:
    """The column as Python's values.  Those of a column without nulls are converted in one go."""
    return column.to_pylist() if column.null_count else column.to_numpy(zero_copy_only=False).tolist()


@arrow_udf(ArrayType(DecimalType(38, 0)))
def weighted_sums(values: pa.Array, weights: pa.Array) -> list[Decimal]:
    """The sums of value * weight and of the weights over part of a group, without overflow."""
    total = weight = 0
    for i in range(0, len(values), SLICE):
        # Python's integers do not overflow, and most groups are too small for decimal arrays to pay
        some = _values(weights.slice(i, SLICE))
        total += sum(v * w for v, w in zip(_values(values.slice(i, SLICE)), some) if v is not None and w is not None)
        weight += sum(w for w in some if w is not None)
    return [Decimal(total), Decimal(weight)]


@arrow_udf(LongType())
def weighted_avg(parts: pa.Array) -> int | None:
    """The integer weighted mean over the sums of a group's parts; NULL when the weights sum to 0."""
    total, weight = (sum(int(x[i]) for x in parts.to_pylist()) for i in (0, 1))
    if weight == 0:
        return None
    mean = abs(total) // abs(weight)
    return mean if (total >= 0) == (weight > 0) else -mean


def register_weighted_avg(spark: SparkSession) -> None:
    """Register a weighted mean for SQL, as two aggregates.

    ``weighted_sums(value, weight)`` reduces any part of a group and ``weighted_avg(sums)`` merges
    the parts, so that a large group can be spread over many tasks.
    """
    spark.udf.register("weighted_sums", weighted_sums)
    spark.udf.register("weighted_avg", weighted_avg)


class SplitWords:
    """Table function: the pieces of a text cut at a separator, with UTF-16 lengths.

    Java split rules: empty pieces at the end are dropped, an empty text gives
    one empty piece.  This Python form serves SQL callers (``LATERAL
    split_words(url, '?')``); jobs use ``functions.text.split_keep_inner``,
    which Spark evaluates without Python.
    """

    def eval(self, text: str | None, sep: str = "?"):
        if text is None:
            return
        pieces = text.split(sep)
        if text != "":
            while pieces and pieces[-1] == "":
                pieces.pop()
        for w in pieces:
            yield w, len(w.encode("utf-16-le")) // 2


def register_split_words(spark: SparkSession, name: str = "split_words") -> None:
    """Register ``SplitWords`` as a SQL table function returning (word, length)."""
    from pyspark.sql.functions import udtf

    spark.udtf.register(name, udtf(SplitWords, returnType="word: string, length: int"))
