"""Reading corpus tables and cutting lineage in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from eventide.session import prepare
from eventide.tables import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(table_path(folder, name))


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Later steps read it from there, also after executors were lost.  Spark removes
    the files when the frame is no longer used, if so configured.
    """
    return df.checkpoint(eager=True)


def in_turn(broadcasts: list) -> Iterator:
    """The values of several broadcasts in a task.  Only one at a time is in memory, unless there is a single
    one or Spark encrypts its files and has therefore loaded them all."""
    for part in broadcasts:
        path = getattr(part, "_path", None)
        yield part.load_from_path(path) if path and len(broadcasts) > 1 else part.value
