"""User functions in tasks, aggregates named in SQL, and outputs written in one pass."""

import os

import pandas as pd
import pytest

from eventide.functions.lifecycle import TaskFunction, map_in_tasks
from eventide.functions.udfs import register_weighted_avg
from eventide.sinks.external import in_topic_order


def logged(folder: str, bad: int) -> type[TaskFunction]:
    """A function that leaves a mark for each setup and teardown and fails at one value.

    The class is made here so that it is sent to the workers as a whole; they do not know this module.
    """

    class Logged(TaskFunction):
        def log(self, what: str) -> None:
            with open(os.path.join(folder, f"{what}-{self.task}"), "a", encoding="utf-8") as file:
                file.write("x")

        def open(self, task: int) -> None:
            self.task = task
            self.log("open")

        def map(self, rows: pd.DataFrame) -> pd.DataFrame:
            if (rows["id"] == bad).any():
                raise ValueError("made to fail")
            return rows

        def close(self) -> None:
            self.log("close")

    return Logged


@pytest.mark.parametrize("bad", [-1, 7])
def test_setup_and_teardown_once_per_task(spark, tmp_path, bad):
    folder = str(tmp_path)
    mapped = map_in_tasks(spark.range(0, 30_000, 1, 3), logged(folder, bad), "id long")
    if bad < 0:
        assert mapped.count() == 30_000
        assert {name: (tmp_path / name).read_text() for name in os.listdir(folder)} == {
            f"{what}-{task}": "x" for what in ("open", "close") for task in range(3)}
    else:
        with pytest.raises(Exception, match="made to fail"):
            mapped.count()
        assert (tmp_path / "close-0").read_text() == (tmp_path / "open-0").read_text()


def test_weighted_mean_of_one_large_group_is_spread(spark):
    register_weighted_avg(spark)
    big = 2 ** 62
    spark.range(0, 100_000, 1, 8).selectExpr("'a' AS k", f"{big} + id AS v", "IF(id % 2 = 0, 3L, -1L) AS w", "id % 50 AS part").union(
        spark.sql("SELECT 'zero', 5L, 0L, 0L")).createOrReplaceTempView("weighted")
    got = spark.sql("""WITH parts AS (SELECT k, weighted_sums(v, w) AS sums FROM weighted GROUP BY k, part)
                       SELECT k, weighted_avg(sums) AS mean FROM parts GROUP BY k""").collect()
    weights = [3 if i % 2 == 0 else -1 for i in range(100_000)]
    assert {r.k: r.mean for r in got} == {
        "a": sum((big + i) * w for i, w in enumerate(weights)) // sum(weights), "zero": None}


def test_weighted_mean_leaves_out_nulls(spark):
    register_weighted_avg(spark)
    rows = [("a", 10, 1), ("a", None, 3), ("a", 7, None), ("b", None, None), ("c", -7, 2), ("c", -8, 1)]
    spark.createDataFrame(rows, "k string, v long, w long").createOrReplaceTempView("weighted")
    got = spark.sql("""WITH parts AS (SELECT k, weighted_sums(v, w) AS sums FROM weighted GROUP BY k)
                       SELECT k, weighted_avg(sums) AS mean FROM parts GROUP BY k""").collect()
    assert {r.k: r.mean for r in got} == {"a": 2, "b": None, "c": -7}


def test_topic_partitions_hold_the_messages_in_order(spark):
    messages = spark.range(0, 5_000, 1, 7).selectExpr("(id * 7919) % 5000 AS seq", "'x' AS value")
    sent = in_topic_order(messages, 4).collect()
    assert [r.seq for r in sorted(sent, key=lambda r: r.partition)] == list(range(5_000))
    assert {r.partition for r in sent} == {0, 1, 2, 3}
