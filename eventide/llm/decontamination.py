"""Benchmark passages in documents, found by Wu-Manber search over words.

A benchmark item gives one window for every ``words`` consecutive words, or a single
one if it is shorter.  All windows of one length are searched at once.  A table
tells for the last two words of a position how far the search may move on without missing a
window; where it may not move, the windows with these last words are looked up
and compared word by word.

Documents are never shuffled.  The windows are sent to the tasks in blocks of at
most ``BLOCK_WINDOWS``.  A larger benchmark takes more than one pass over each batch of texts, for
which a worker reads one block after the other from its disk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.corpus import in_turn, saved
from eventide.llm.texts import ALPHANUMERIC, as_long, blocks, lists, mix, span_hashes, word_spans

# Windows in one broadcast: about 90 bytes each.
BLOCK_WINDOWS = 100_000
# Positions that one of the searches in a text block covers; many move in step.
STRIDE = 256


def _text_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, cuts = word_spans(data, offsets, ALPHANUMERIC)
    return span_hashes(data, starts, ends), cuts


def _last_words(words: np.ndarray, ends: np.ndarray, block: int) -> np.ndarray:
    """A hash of the last one or two words at each position."""
    own = words[ends]
    return mix(own + words[ends - 1] * np.uint64(3)) if block == 2 else own


class WindowSearch:
    """The shift table and suffix buckets for windows of one length."""

    def __init__(self, windows: np.ndarray, items: np.ndarray):
        """``windows`` holds one row of word hashes per window, ``items`` the item of each."""
        self.windows, inverse = np.unique(windows, axis=0, return_inverse=True)
        inverse = inverse.ravel()
        pairs = np.unique(np.stack([inverse, items]), axis=1)
        self.items = pairs[1]
        self.item_cuts = np.searchsorted(pairs[0], np.arange(len(self.windows) + 1))
        self.length = self.windows.shape[1]
        self.block = min(2, self.length)
        flat = self.windows.ravel()
        first = np.arange(len(self.windows)) * self.length
        # at least four slots for each entry, so that most positions are skipped
        self.shifts = np.full(1 << (4 * len(flat)).bit_length(), self.length - self.block + 1, np.int32)
        for i in range(self.block - 1, self.length):
            slots = self._slots(flat, first + i)
            self.shifts[slots] = np.minimum(self.shifts[slots], self.length - 1 - i)
        suffixes = _last_words(flat, first + self.length - 1, self.block)
        self.order = np.argsort(suffixes, kind="stable")
        self.suffixes = suffixes[self.order]

    def _slots(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (_last_words(words, ends, self.block) % np.uint64(len(self.shifts))).astype(np.int64)

    def find(self, words: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(last word of each occurrence, its window) within the texts that ``cuts`` bounds."""
        lows, highs = cuts[:-1] + self.length - 1, cuts[1:]
        counts = np.maximum(0, -(-(highs - lows) // STRIDE))
        at = np.repeat(lows, counts) + STRIDE * (
            np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts))
        stop = np.minimum(at + STRIDE, np.repeat(highs, counts))
        found = []
        while len(at):
            shift = self.shifts[self._slots(words, at)]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        ends = np.concatenate(found) if found else np.zeros(0, np.int64)
        suffixes = _last_words(words, ends, self.block)
        low, high = (np.searchsorted(self.suffixes, suffixes, side) for side in ("left", "right"))
        hits, windows = [], []
        # the n-th window of every bucket at once
        step = 0
        while len(ends):
            more = low + step < high
            ends, low, high = ends[more], low[more], high[more]
            window = self.order[low + step]
            same = np.ones(len(ends), dtype=bool)
            for i in range(self.length):
                same &= words[ends - i] == self.windows[window, self.length - 1 - i]
            hits.append(ends[same])
            windows.append(window[same])
            step += 1
        empty = np.zeros(0, np.int64)
        return np.concatenate([*hits, empty]), np.concatenate([*windows, empty])


def _windows(words: int):
    """The windows of each benchmark item as rows (item_id, word hashes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in blocks(batch["text"]):
                hashes, cuts = _text_words(data, offsets)
                ids, rows = [], []
                for row, item in enumerate(batch["item_id"].slice(first, last - first).to_pylist()):
                    own = hashes[cuts[row]:cuts[row + 1]]
                    size = min(words, len(own))
                    for i in range(len(own) - size + 1 if size else 0):
                        ids.append(item)
                        rows.append(own[i:i + size])
                sizes = [len(x) for x in rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()),
                     lists(as_long(np.concatenate([*rows, np.zeros(0, np.uint64)])), np.cumsum([0, *sizes]))],
                    names=["item_id", "words"])

    return run


def _searches(table: pa.Table) -> list[WindowSearch]:
    items = table["item_id"].to_numpy()
    rows = table["words"].combine_chunks()
    sizes = np.diff(np.asarray(rows.offsets)) if len(rows) else np.zeros(0, np.int64)
    flat = np.asarray(rows.flatten()).astype(np.int64).view(np.uint64)
    ends = np.cumsum(sizes)
    return [WindowSearch(flat[(ends[sizes == n] - n)[:, None] + np.arange(n)], items[sizes == n])
            for n in np.unique(sizes)]


def _window_blocks(benchmark: DataFrame, words: int) -> list:
    """The benchmark's windows as broadcasts of bounded size."""
    spark = benchmark.sparkSession
    windows = saved(benchmark.where("item_id IS NOT NULL").mapInArrow(_windows(words), "item_id long, words array<long>"))
    count = -(-windows.count() // BLOCK_WINDOWS)
    numbered = windows.withColumn("block", F.pmod(F.xxhash64("words"), F.lit(max(count, 1))))
    return [spark.sparkContext.broadcast(_searches(numbered.where(F.col("block") == i).drop("block").toArrow()))
            for i in range(count)]


def _scan(column: pa.Array, searches: list) -> Iterator[tuple]:
    """Per text block: first row, row after the last, words, hit words and (row, item) pairs."""
    texts = [(first, last, *_text_words(data, offsets)) for first, last, data, offsets in blocks(column)]
    marks = [np.zeros(len(words) + 1, np.int64) for _, _, words, _ in texts]
    pairs = [[np.zeros((2, 0), np.int64)] for _ in texts]
    for search in (search for block in in_turn(searches) for search in block):
        for (_, _, words, cuts), marked, found in zip(texts, marks, pairs):
            ends, windows = search.find(words, cuts)
            np.add.at(marked, ends - search.length + 1, 1)
            np.add.at(marked, ends + 1, -1)
            rows = np.searchsorted(cuts, ends, side="right") - 1
            known = np.unique(np.stack([rows, windows]), axis=1)
            counts = np.diff(search.item_cuts)[known[1]]
            at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            items = search.items[np.repeat(search.item_cuts[known[1]], counts) + at]
            found.append(np.stack([np.repeat(known[0], counts), items]))
    for (first, last, _, cuts), marked, found in zip(texts, marks, pairs):
        covered = np.concatenate([[0], np.cumsum(np.cumsum(marked[:-1]) > 0)])
        yield (first, last, np.diff(cuts), covered[cuts[1:]] - covered[cuts[:-1]], np.unique(np.concatenate(found, axis=1), axis=1))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, words: int = 10) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_hit and the sorted ``items`` that occur in it.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z in lower
    case.  A word is hit if it lies in an occurrence of any window of ``benchmark``
    (item_id, text).  Null and empty texts have no words; items without words, or with a
    null id, occur nowhere.  Repeated rows are judged alike.
    """
    searches = _window_blocks(benchmark.select(F.col("item_id").cast("long"), "text"), words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, counts, hits, pairs in _scan(batch["text"], searches):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, last - first), pa.array(counts), pa.array(hits),
                     lists(pa.array(pairs[1]), np.searchsorted(pairs[0], np.arange(last - first + 1)))],
                    names=["doc_id", "n_words", "n_hit", "items"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, n_hit long, items array<long>")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, words: int = 10) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which no benchmark window occurs."""
    searches = _window_blocks(benchmark.select(F.col("item_id").cast("long"), "text"), words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [hits for _, _, _, hits, _ in _scan(batch["text"], searches)]
            if hits:
                yield batch.filter(pa.array(np.concatenate(hits) == 0))

    return docs.mapInArrow(run, docs.schema)
