"""Mapping rows with a user's function that needs setup and teardown in each task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame


class TaskFunction:
    """A function with a life of its own in each task; override what is needed.

    ``open`` runs once before the task's first rows, for connections, models and the like.
    ``map`` turns a batch of rows into result rows.  ``close`` runs once after the last ones,
    also if the task fails or its rows are not all asked for.
    """

    def open(self, task: int) -> None:
        pass

    def map(self, rows: pd.DataFrame) -> pd.DataFrame:
        raise NotImplementedError

    def close(self) -> None:
        pass


def map_in_tasks(df: DataFrame, make: Callable[[], TaskFunction], schema: str) -> DataFrame:
    """Apply a function made anew in each task to the rows of ``df``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context = TaskContext.get()
        function = make()
        try:
            function.open(context.partitionId() if context else 0)
            for rows in batches:
                yield function.map(rows)
        finally:
            function.close()

    return df.mapInPandas(run, schema)
