"""Passages of ``length`` bytes that occur more than once in a corpus.

1. About one in ``SAMPLE`` strings of ``GRAM`` bytes is counted over the whole corpus.  A
   repeated passage cannot hold one that occurs once, so only the stretches between such
   strings go on.
2. Each passage in a stretch has an anchor, its string of ``GRAM`` bytes with the lowest
   hash; equal passages have equal anchors at the same place.  Passages in a row with one
   anchor form a segment.  Spark brings the segments of an anchor together, equal ones once
   with their number.
3. The segments of an anchor are laid below each other and read column by column from the
   right.  Each round puts one more symbol before every segment's suffix and updates the sorted
   order of the suffixes (the rows of the collection's Burrows-Wheeler transform for that column)
   and the common prefix of neighbours.  A passage whose suffix shares ``length`` bytes
   with a neighbour is repeated.
4. An anchor with very many different segments is not gathered: its passages are
   counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.corpus import saved
from eventide.llm.texts import BYTE_VALUES, as_long, blocks, mix, powers, whole_groups
from eventide.session import run_folder

GRAM = 32
SAMPLE = 96
# Different segments of one anchor that a task may gather, about 0.6 kB each.
GROUP = 20_000
ROWS = 8192


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash for each string of ``GRAM`` bytes."""
    n = len(data) - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up, out=sums[1:])
    return mix((sums[GRAM:] - sums[:-GRAM]) * down[:n])


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(gram, text, place) for the sampled strings; which ones are, depends on their hash only."""
    for batch in batches:
        names = batch["text_hash"].to_numpy()
        for first, last, data, offsets in blocks(batch["text"]):
            grams = gram_hashes(data)
            places = np.flatnonzero(grams < np.uint64((1 << 64) // SAMPLE))
            rows = np.searchsorted(offsets, places, side="right") - 1
            inside = places + GRAM <= offsets[rows + 1]
            places, rows = places[inside], rows[inside]
            yield pa.RecordBatch.from_arrays(
                [as_long(grams[places]), pa.array(names[first + rows]), pa.array((places - offsets[rows]).astype(np.int32))],
                names=["gram", "text_hash", "place"])


def _stretches(length: int):
    """The parts of each text, at least ``length`` bytes long, without a string that occurs once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, breaks, found = batch["text_hash"].to_numpy(), batch["places"], []
            for first, last, data, offsets in blocks(batch["text"]):
                for row in range(first, last):
                    text = data[offsets[row - first]:offsets[row - first + 1]]
                    if len(text) < length:
                        continue
                    places = np.sort(np.array(breaks[row].as_py() or [], np.int64))
                    begins = np.concatenate([[0], places + 1])
                    ends = np.concatenate([places + GRAM - 1, [len(text)]])
                    for i in np.flatnonzero(ends - begins >= length):
                        found.append((names[row], int(begins[i]), text[begins[i]:ends[i]].tobytes()))
            columns = list(zip(*found)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.binary())],
                names=["text_hash", "begin", "bytes"])

    return run


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row."""
    n = len(values)
    padded = np.full(-(-n // width) * width, values.max(), values.dtype)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    left = np.minimum.accumulate(rows, axis=1).ravel()
    right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n - width + 1], left[width - 1:n])


def _segments(length: int, with_bytes: bool):
    """Cut stretches into segments: passages in a row that have the same anchor."""
    names = ["anchor", "segment", "shift", "bytes"] if with_bytes else ["segment", "text_hash", "begin"]
    place_bits = np.uint64(28)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                raw = batch["bytes"][row].as_py()
                data = np.frombuffer(raw, np.uint8)
                grams = gram_hashes(data)
                ranked = (grams >> place_bits << place_bits) | np.arange(len(grams), dtype=np.uint64)
                anchors = (_lowest(ranked, length - GRAM + 1) & np.uint64((1 << 28) - 1)).astype(np.int64)
                begins = np.flatnonzero(np.diff(anchors, prepend=-1))
                ends = np.append(begins[1:], len(anchors)) - 1 + length
                anchors = anchors[begins]
                shifts = (anchors - begins).astype(np.int32)
                up, down = powers(len(data))
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * up)])
                segments = mix((sums[ends] - sums[begins]) * down[begins] + (ends - begins).astype(np.uint64))
                segments = as_long(mix(segments ^ grams[anchors]) + shifts.astype(np.uint64))
                if with_bytes:
                    columns = [as_long(grams[anchors]), segments, pa.array(shifts),
                               pa.array([raw[a:b] for a, b in zip(begins, ends)], pa.binary())]
                else:
                    columns = [segments, pa.array(np.full(len(begins), batch["text_hash"][row].as_py())),
                               pa.array((begins + batch["begin"][row].as_py()).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def repeated_columns(groups: np.ndarray, rows: list[bytes], shifts: np.ndarray, counts: np.ndarray,
                     length: int) -> list[np.ndarray]:
    """For each row, whether the passage that starts at each of its bytes is repeated in its group.

    ``shifts`` tells where the anchor lies in a row; rows are aligned by it.  ``groups`` is
    ascending.  A row that stands for several equal ones (``counts``) is repeated throughout.
    """
    sizes = np.array([len(r) for r in rows])
    left = shifts.max() - shifts
    width = int((left + sizes).max())
    columns = np.zeros((width, len(rows)), np.uint8)
    for i, row in enumerate(rows):
        columns[left[i]:left[i] + sizes[i], i] = np.frombuffer(row, np.uint8)
    right = left + sizes
    repeated = np.zeros((width, len(rows)), bool)
    order = np.arange(len(rows))
    differs = np.full(len(rows), width)  # the column in which a suffix differs from the one before it
    place = np.empty(len(rows), np.int64)
    for column in range(width - 1, -1, -1):
        symbols = columns[column, order].astype(np.int64)
        moved = np.argsort(groups[order] * 256 + symbols, kind="stable")
        keys = (groups[order] * 256 + symbols)[moved]
        same = np.zeros(len(rows), bool)
        same[1:] = keys[1:] == keys[:-1]
        before = np.empty(len(rows), np.int64)
        before[1:] = moved[:-1]
        now = np.where(same, differs[moved], column)
        far = np.flatnonzero(same & (moved - before != 1))
        if len(far):
            # the common prefix of two suffixes is the least of those between them
            pairs = np.stack([before[far] + 1, moved[far] + 1], axis=1).ravel()
            now[far] = np.minimum.reduceat(np.append(differs, width), pairs)[::2]
        order, differs = order[moved], now
        # nothing is shared where one of two rows has ended or not begun
        absent = (right[order] <= column) | (left[order] > column)
        differs[absent] = column
        differs[1:][absent[:-1]] = column
        shared = differs - column >= length
        shared[:-1] |= shared[1:]
        place[order] = shared
        repeated[column] = place.astype(bool)
    repeated |= counts >= 2
    return [repeated[left[i]:right[i] - length + 1, i] for i in range(len(rows))]


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _sorted_columns(length: int):
    """(segment, first, last) for the runs of repeated passages in each segment."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["anchor"], ROWS):
            anchors = table["anchor"].to_numpy()
            groups = np.cumsum(np.diff(anchors, prepend=anchors[0]) != 0)
            flags = repeated_columns(groups, table["bytes"].to_pylist(), table["shift"].to_numpy().astype(np.int64),
                                     table["n"].to_numpy(), length)
            found = [np.zeros((3, 0), np.int64)]
            for segment, own in zip(table["segment"].to_numpy(), flags):
                begins, ends = _runs(own)
                found.append(np.stack([np.full(len(begins), segment), begins, ends - 1]))
            rows = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(r) for r in rows], names=["segment", "first", "last"])

    return run


def _passages(length: int):
    """(passage, segment, first) for every passage of the segments."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment, raw, n in zip(*(batch[c].to_pylist() for c in ("segment", "bytes", "n"))):
                data = np.frombuffer(raw, np.uint8)
                up, down = powers(len(data))
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * up)])
                hashes = mix((sums[length:] - sums[:-length]) * down[:len(data) - length + 1])
                yield pa.RecordBatch.from_arrays(
                    [as_long(hashes), pa.array(np.full(len(hashes), segment)), pa.array(np.arange(len(hashes))),
                     pa.array(np.full(len(hashes), n))], names=["passage", "segment", "first", "n"])

    return run


_CUT = T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()),
                     T.StructField("n_spans", T.LongType())])


def _without(length: int):
    @F.pandas_udf(_CUT)
    def cut(text: pd.Series, runs: pd.Series) -> pd.DataFrame:
        """Texts as bytes without the passages that start in the given runs."""
        rows = []
        for raw, own in zip(text, runs):
            if own is None or not len(own):
                rows.append((raw, 0, 0))
                continue
            edges = np.zeros(len(raw) + 1, np.int64)
            np.add.at(edges, [r["first"] for r in own], 1)
            np.add.at(edges, [r["last"] + length for r in own], -1)
            removed = np.cumsum(edges[:-1]) > 0
            rows.append((np.frombuffer(raw, np.uint8)[~removed].tobytes(), int(removed.sum()), len(_runs(removed)[0])))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    return cut


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes, kept, n_removed and n_spans.

    Texts are UTF-8 bytes; null is empty.  Every byte goes that lies in a string of ``length``
    bytes which also starts somewhere else, in the same text or another.  ``kept`` holds the
    remaining bytes, ``n_spans`` counts the removed stretches.  Repeated rows are repeats of each
    other; other columns are ignored.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))
    long = docs.where(F.octet_length("text") >= length).select("text", "text_hash")
    single = (long.mapInArrow(_samples, "gram long, text_hash long, place int").groupBy("gram")
              .agg(F.count("*").alias("n"), F.min("text_hash").alias("text_hash"), F.min("place").alias("place"))
              .where("n = 1"))
    breaks = single.groupBy("text_hash").agg(F.collect_list("place").alias("places"))
    stretches = long.join(breaks, "text_hash", "left").select("text_hash", "text", "places").mapInArrow(
        _stretches(length), "text_hash long, begin int, bytes binary")
    folder = run_folder(spark, "repeated-stretches")
    stretches.write.parquet(folder)
    stretches = spark.read.schema("text_hash long, begin int, bytes binary").parquet(folder)

    segments = (stretches.select("bytes").mapInArrow(
        _segments(length, True), "anchor long, segment long, shift int, bytes binary")
        .groupBy("anchor", "segment").agg(F.count("*").alias("n"), F.first("shift").alias("shift"),
                                          F.first("bytes").alias("bytes")))
    segments = saved(segments)
    hot = segments.groupBy("anchor").count().where(F.col("count") > GROUP).select("anchor")
    few = segments.join(hot, "anchor", "left_anti")
    runs = (few.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(_sorted_columns(length), "segment long, first long, last long"))
    passages = segments.join(hot, "anchor", "left_semi").mapInArrow(
        _passages(length), "passage long, segment long, first long, n long")
    repeated = passages.groupBy("passage").agg(F.sum("n").alias("n")).where("n > 1").select("passage")
    runs = runs.unionAll(passages.join(repeated, "passage").select("segment", "first", F.col("first").alias("last")))

    placed = stretches.mapInArrow(_segments(length, False), "segment long, text_hash long, begin int").distinct()
    removed = placed.join(runs, "segment").groupBy("text_hash").agg(F.collect_list(F.struct(
        (F.col("begin") + F.col("first")).alias("first"), (F.col("begin") + F.col("last")).alias("last"))).alias("runs"))
    result = docs.join(removed, "text_hash", "left").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
        _without(length)(F.col("text").cast("binary"), "runs").alias("cut"))
    return result.select("doc_id", "n_bytes", "cut.*")
