"""Grouped and running aggregates.

Grouped aggregates rely on Spark's partial (map-side) aggregation, so a hot key
is reduced before it is shuffled.  Running aggregates ("after every row, the
value so far for its key") use the two-level piece scan of
``eventide.operators.ordered`` so that one key never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import split_keep_inner
from eventide.operators.ordered import Spec, keyed_running, piece_of, seq_piece, stream_prefix


def tokens(df: DataFrame, text: str = "value", out: str = "word") -> DataFrame:
    """One row per token of ``text`` cut at single spaces (Java split rules)."""
    return df.select(F.explode(split_keep_inner(F.col(text), " ")).alias(out))


def word_count(lines: DataFrame, text: str = "value") -> DataFrame:
    """Occurrences of every word over all lines; words compare exactly."""
    return tokens(lines, text).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def group_stats(df: DataFrame, key: str, value: str, extra_count: str | None = None) -> DataFrame:
    """Count, non-NULL count of ``extra_count``, min, max, exact sum and truncated mean of ``value``."""
    total = F.sum(F.col(value).cast("decimal(38,0)"))
    aggs = [F.count(F.lit(1)).alias("rows")]
    if extra_count:
        aggs.append(F.count(extra_count).alias("url_cnt"))
    aggs += [F.min(value).alias("min_ts_ms"), F.max(value).alias("max_ts_ms"), total.alias("sum_ts_ms")]
    out = df.groupBy(key).agg(*aggs)
    return out.withColumn("avg_ts_ms", F.expr("sum_ts_ms div rows").cast("long"))


def weighted_average(value_sql: str, weight_sql: str) -> Column:
    """Integer weighted mean ``sum(v*w) div sum(w)``, NULL when the weights sum to 0.

    Arguments are SQL expressions.  Sums are exact decimals, so they never
    overflow, and the aggregate splits into partial sums that Spark combines
    across tasks; ``div`` truncates toward zero like integer division.
    """
    num = f"sum(CAST({value_sql} AS DECIMAL(38,0)) * CAST({weight_sql} AS DECIMAL(38,0)))"
    den = f"sum(CAST({weight_sql} AS DECIMAL(38,0)))"
    return F.expr(f"CASE WHEN {den} = 0 THEN NULL ELSE CAST({num} div {den} AS BIGINT) END")


def seq_running(df: DataFrame, key: str, specs: list[Spec], seq: str = "seq",
                piece_width: int | None = None) -> DataFrame:
    """Running values per key in arrival order (see ``keyed_running``)."""
    return keyed_running(df, [key], F.col(seq), piece_of(seq, piece_width or seq_piece(df)), specs)


def rolling_count(df: DataFrame, key: str, seq: str = "seq") -> DataFrame:
    """For every row, the key's rows so far including this one."""
    return seq_running(df, key, [Spec("running_count", "count")], seq)


def rolling_extremes(df: DataFrame, key: str, value: str, keep: str, seq: str = "seq") -> DataFrame:
    """Running min and max of ``value``; ``keep`` is taken from the key's first row.

    The result row mixes fields of different input rows, as a field-wise
    running min/max does.
    """
    return seq_running(df, key, [Spec("first_" + keep, "first", keep),
                                 Spec("min_" + value, "min", value),
                                 Spec("max_" + value, "max", value)], seq)


def rolling_extreme_rows(df: DataFrame, key: str, value: str, payload: list[str],
                         seq: str = "seq") -> DataFrame:
    """Running whole rows holding the smallest and largest ``value``; ties to the smaller seq."""
    lo = F.struct(F.col(value).alias("v"), F.col(seq).alias("s"), *[F.col(p) for p in payload])
    hi = F.struct(F.col(value).alias("v"), (-F.col(seq)).alias("ns"), *[F.col(p) for p in payload])
    return seq_running(df, key, [Spec("_min", "min", lo), Spec("_max", "max", hi)], seq)


def every_nth_average(df: DataFrame, key: str, value: str, n: int, seq: str = "seq") -> DataFrame:
    """On a key's every ``n``-th row, the truncated mean of all its values so far."""
    run = seq_running(df, key, [Spec("n", "count"), Spec("_s", "sum", F.col(value).cast("decimal(38,0)"))], seq)
    return (run.where(F.pmod(F.col("n"), F.lit(n)) == 0)
               .select(key, "n", F.expr("_s div n").cast("long").alias("avg_ts_ms")))


def running_leader(df: DataFrame, key: str, seq: str = "seq") -> DataFrame:
    """After every row, the key with the highest running count; ties go to the newest row.

    Each row carries (count of its key so far, seq); the leader is the
    stream-wide running maximum of that pair, computed in parallel pieces.
    """
    counted = rolling_count(df, key, seq)
    # copies share a seq; their counts differ, and the larger one comes last
    pair = F.struct(F.col("running_count").alias("c"), F.col(seq).alias("s"), F.col(key).alias("k"))
    led = stream_prefix(counted.withColumn("_p", pair), seq, F.col("_p"), "max", "_lead", inclusive=False)
    # the row's own pair beats every earlier pair with an equal count
    led = led.withColumn("_lead", F.greatest("_lead", "_p"))
    return led.select(seq, F.col("_lead.k").alias("leader_user"), F.col("_lead.c").alias("leader_cnt"))


def count_changelog(df: DataFrame, key: str, seq: str = "seq") -> DataFrame:
    """The running count per key as changelog rows: +I for the first, then -U old / +U new."""
    counted = rolling_count(df, key, seq)
    k = F.col("running_count")
    changes = F.when(k == 1, F.array(F.struct(F.lit("+I").alias("op"), k.alias("cnt")))).otherwise(
        F.array(F.struct(F.lit("-U").alias("op"), (k - 1).alias("cnt")),
                F.struct(F.lit("+U").alias("op"), k.alias("cnt"))))
    return counted.select(key, F.inline(changes), seq)
