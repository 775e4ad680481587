"""A user-defined source that reads an event log in parallel ranges, batch or streaming.

The log is a folder of Parquet files, each complete once it is visible.  A task reads
neighbouring row groups of one file, about ``rowsPerPartition`` rows, so every row group is
read once.  As a stream, a file that arrives later counts as new wherever its name sorts, and
a restarted query goes on with no gap and no repeat.

An offset lists the files handed out so far.  For a log of many files, ``progressPath`` names a
shared folder where the source notes them instead; an offset is then the number of notes.
``maxFilesPerBatch`` limits a batch and needs that folder, since a restarted source is not told how far its query came.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceStreamReader,
                                    InputPartition)

EVENT_LOG_SCHEMA = "seq long, user string, url string, ts_ms long, arrival_ms long"
_COLUMNS = [c.strip().split(" ")[0] for c in EVENT_LOG_SCHEMA.split(",")]


class LogRange(InputPartition):
    """Row groups ``[start, stop)`` of one file of the log at ``root``."""

    def __init__(self, root: str, file: str, start: int, stop: int):
        self.root, self.file, self.start, self.stop = root, file, start, stop


def _file_system(path: str):
    import pyarrow.fs as pafs

    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)


def _files(path: str, suffix: str = ".parquet") -> list[str]:
    import pyarrow.fs as pafs

    fs, root = _file_system(path)
    if fs.get_file_info(root).type == pafs.FileType.File:
        return [root]
    found = fs.get_file_info(pafs.FileSelector(root, recursive=True, allow_not_found=True))
    return sorted(i.path for i in found if i.type == pafs.FileType.File and i.path.endswith(suffix))


def plan_ranges(path: str, files: list[str], rows_per_partition: int) -> list[LogRange]:
    """Ranges of whole row groups that cover ``files``, from their footers."""
    import pyarrow.parquet as pq

    fs, _ = _file_system(path)

    def group_sizes(file: str) -> list[int]:
        with pq.ParquetFile(file, filesystem=fs) as log:
            return [log.metadata.row_group(g).num_rows for g in range(log.metadata.num_row_groups)]

    out = []
    with ThreadPoolExecutor(32) as pool:
        for file, sizes in zip(files, pool.map(group_sizes, files)):
            start = rows = 0
            for g, size in enumerate(sizes):
                if g > start and rows + size > rows_per_partition:
                    out.append(LogRange(path, file, start, g))
                    start, rows = g, 0
                rows += size
            if sizes:
                out.append(LogRange(path, file, start, len(sizes)))
    return out


def _read_range(part: LogRange):
    import pyarrow.parquet as pq

    fs, _ = _file_system(part.root)
    with pq.ParquetFile(part.file, filesystem=fs) as log:
        for batch in log.iter_batches(row_groups=range(part.start, part.stop), columns=_COLUMNS, use_threads=False):
            yield batch.select(_COLUMNS)


class EventLogReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.rows = int(options.get("rowsPerPartition", 1 << 20))

    def partitions(self):
        return plan_ranges(self.path, _files(self.path), self.rows)

    def read(self, partition: LogRange):
        yield from _read_range(partition)


class EventLogStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.rows = int(options.get("rowsPerPartition", 1 << 20))
        self.per_batch = int(options.get("maxFilesPerBatch", 0))
        self.progress = options.get("progressPath")
        if self.per_batch and not self.progress:
            raise ValueError("maxFilesPerBatch needs progressPath, a shared folder")
        self.notes: list[list[str]] = []

    def initialOffset(self) -> dict:
        return {"notes": 0} if self.progress else {"files": []}

    def latestOffset(self) -> dict:
        files = _files(self.path)
        if not self.progress:
            return {"files": files}
        handed = self._noted(0, None)
        new = sorted(set(files) - set(handed))[:self.per_batch or None]
        if new:
            # noted before the query learns of it: after a crash a batch can be larger, but none is skipped
            fs, folder = _file_system(self.progress)
            fs.create_dir(folder, recursive=True)
            with fs.open_output_stream(f"{folder}/{len(self.notes):012d}.json") as note:
                note.write(json.dumps(new).encode())
            self.notes.append(new)
        return {"notes": len(self.notes)}

    def _noted(self, start: int, end: int | None) -> list[str]:
        """The files that the notes ``start`` to ``end`` handed out; each note is read once."""
        fs, _ = _file_system(self.progress)
        for note in _files(self.progress, ".json")[len(self.notes):]:
            self.notes.append(json.loads(fs.open_input_stream(note).read()))
        return [file for new in self.notes[start:end] for file in new]

    def partitions(self, start: dict, end: dict):
        if self.progress:
            files = self._noted(start["notes"], end["notes"])
        else:
            files = set(end["files"]) - set(start["files"])
        return plan_ranges(self.path, sorted(files), self.rows)

    def read(self, partition: LogRange):
        yield from _read_range(partition)

    def commit(self, end: dict) -> None:
        pass


class EventLogSource(DataSource):
    """``spark.read.format("eventlog").option("path", ...)``: the click event log."""

    @classmethod
    def name(cls) -> str:
        return "eventlog"

    def schema(self) -> str:
        return EVENT_LOG_SCHEMA

    def reader(self, schema):
        return EventLogReader(self.options)

    def streamReader(self, schema):
        return EventLogStreamReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(EventLogSource)

