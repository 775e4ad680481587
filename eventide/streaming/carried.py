"""Streaming jobs that carry tables from one micro-batch to the next.

Spark's own watermark moves once per micro-batch, so what is late depends on where batches are
cut.  The jobs here judge each row by the rows that arrived before it.  For that, each micro-batch
leaves a few tables behind: how far each clock has come, and the counts of windows that are still open.
The next one reads them, adds its rows and leaves new ones.

Every table is written below ``folder`` in a part of its own per micro-batch.  A batch that is
replayed after a failure reads what the batch before it left and replaces only its own parts, so
nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


class CarriedTables:
    """The tables that the micro-batches of one job write and read."""

    def __init__(self, folder: str):
        self.folder = folder
        self._own: set[str] = set()

    def _part(self, name: str, batch_id: int) -> str:
        return f"{self.folder}/{name}/batch_id={batch_id}"

    def write(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Write the part of a batch and return it as stored."""
        part = self._part(name, batch_id)
        df.write.mode("overwrite").parquet(part)
        return df.sparkSession.read.schema(df.schema).parquet(part)

    def carry(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Write a table that only the next batch reads; the one before the last is removed."""
        stored = self.write(df, name, batch_id)
        self._own.add(self._part(name, batch_id))
        old = self._part(name, batch_id - 2)
        if old in self._own:
            _delete(df.sparkSession, old)
            self._own.discard(old)
        return stored

    def before(self, spark: SparkSession, name: str, batch_id: int, schema: str) -> DataFrame:
        """The table that the last batch left; empty for the first one."""
        if batch_id == 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self._part(name, batch_id - 1))

    def clocks(self, spark: SparkSession, batch_id: int, *names: str) -> dict[str, int | None]:
        """How far each clock had come before a batch; None if it had not started."""
        row = self.before(spark, "clocks", batch_id, ", ".join(f"{name} long" for name in names)).first()
        return row.asDict() if row else dict.fromkeys(names)

    def set_clocks(self, batch: DataFrame, batch_id: int, before: dict[str, int | None], **values) -> dict[str, int | None]:
        """Move each clock on to the largest of its values in the batch."""
        seen = batch.agg(*(F.max(value).alias(name) for name, value in values.items())).first().asDict()
        now = {name: max((x for x in (before[name], seen[name]) if x is not None), default=None) for name in values}
        schema = ", ".join(f"{name} long" for name in now)
        self.write(batch.sparkSession.createDataFrame([tuple(now.values())], schema), "clocks", batch_id)
        return now

    def last_batch(self, spark: SparkSession) -> int:
        return spark.read.parquet(f"{self.folder}/clocks").agg(F.max("batch_id")).first()[0]

    def all(self, spark: SparkSession, name: str) -> DataFrame:
        """A table over all batches."""
        return spark.read.parquet(f"{self.folder}/{name}")


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def start(stream: DataFrame, folder: str, step: Callable[[DataFrame, int, CarriedTables], None],
          every: str | None = None) -> StreamingQuery:
    """Run ``step`` on each micro-batch of ``stream``, with tables and checkpoint below ``folder``.

    Without ``every`` the query takes all input there is and ends; otherwise it looks for new
    rows at that interval.  Started again with the same folder, it goes on where it stopped.
    """
    tables = CarriedTables(folder)

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            step(batch, batch_id, tables)
        finally:
            batch.unpersist()

    writer = stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(run)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
