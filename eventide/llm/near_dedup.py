"""Near-duplicate documents: banded MinHash, odd sketches, then exact comparison.

A document is the set of its runs of ``words`` words.  Two documents are linked
when their sets overlap by at least ``percent`` of their union, and a group is all
that can be reached over links.

1. Documents with equal sets form a class; only one of each class goes on.
2. MinHash samples are hashed in bands; classes that share a band are candidates.
3. The same samples are folded into an odd sketch, a bitmap in which each sample
   flips one bit.  The bits in which two sketches differ count the samples that
   differ, which tells high similarities apart well.
4. Candidates whose sketches allow the similarity are compared on their full sets.

In each band's bucket all classes are first compared with the lowest one only, so
that a large group of copies costs one comparison per member.  Buckets that still
hold several groups after that are then compared across groups, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.components import component_labels
from eventide.llm.corpus import saved
from eventide.llm.texts import (
    NOT_BLANK, as_long, blocks, constants, lists, mix, shingles, span_hashes, whole_groups, word_spans)

# 32 bands of 4 samples find a pair of similarity 0.75 with probability 1 - 5e-6.
BANDS, ROWS = 32, 4
SAMPLES = BANDS * ROWS
SKETCH_BITS = 1024
# Members of a bucket that one task compares with each other.
BLOCK = 2048
# One document's partners are dealt over this many tasks.
PARTS = 32


def text_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, with their offsets."""
    starts, ends, word_offsets = word_spans(data, offsets, NOT_BLANK)
    hashes, cuts = shingles(span_hashes(data, starts, ends), word_offsets, words)
    for a, b in zip(cuts[:-1], cuts[1:]):
        hashes[a:b].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[cuts[:-1][np.diff(cuts) > 0]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[cuts]


def _signatures(words: int):
    scale = (constants(SAMPLES, 3) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    shift = (constants(SAMPLES, 4) >> np.uint64(32)).astype(np.uint32)
    weights = constants(ROWS, 5) | np.uint64(1)
    band_names, sample_names = constants(BANDS, 6), constants(SAMPLES, 7)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in blocks(batch["text"]):
                sets, cuts = text_sets(data, offsets, words)
                sizes = np.diff(cuts)
                full = np.flatnonzero(sizes)
                begins = cuts[:-1][full]
                samples = np.empty((len(full), SAMPLES), np.uint32)
                keys = np.zeros((2, len(sizes)), np.uint64)
                if len(full):
                    high = (sets >> np.uint64(32)).astype(np.uint32)
                    for i in range(SAMPLES):
                        samples[:, i] = np.minimum.reduceat(high * scale[i] + shift[i], begins)
                    keys[0, full] = np.add.reduceat(mix(sets), begins)
                    keys[1, full] = np.add.reduceat(mix(sets ^ band_names[0]), begins)
                wide = samples.astype(np.uint64)
                bands = mix((wide.reshape(-1, BANDS, ROWS) * weights).sum(axis=2, dtype=np.uint64) + band_names)
                flips = (mix(wide + sample_names) >> np.uint64(54)).astype(np.int64)
                flips += np.arange(len(full))[:, None] * SKETCH_BITS
                odd = np.bincount(flips.ravel(), minlength=len(full) * SKETCH_BITS) & 1
                sketches = np.packbits(odd.astype(np.uint8)).tobytes()
                width = SKETCH_BITS // 8
                column: list[bytes | None] = [None] * len(sizes)
                for i, row in enumerate(full):
                    column[row] = sketches[i * width:(i + 1) * width]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, last - first), pa.array(sizes), as_long(keys[0]), as_long(keys[1]),
                     lists(as_long(bands.ravel()), np.concatenate([[0], np.cumsum(sizes > 0)]) * BANDS),
                     pa.array(column, pa.binary())],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"])

    return run


def sketch_distance_limit(percent: int) -> int:
    """Differing sketch bits that a pair of the given similarity exceeds about once in a million.

    A pair of similarity J differs in about ``2 * SAMPLES * (1 - J)`` flips; the limit lies
    five standard deviations of the number of differing samples above that.
    """
    j = max(percent, 0) / 100
    flips = 2 * (SAMPLES * (1 - j) + 5 * (SAMPLES * j * (1 - j)) ** 0.5)
    return int(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** flips)) + 1


def _distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left ^ right).sum(axis=-1, dtype=np.int64)


def _as_words(sketches) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint64).reshape(-1, SKETCH_BITS // 64)


@F.pandas_udf(T.IntegerType())
def sketch_distance(left: pd.Series, right: pd.Series) -> pd.Series:
    """The number of bits in which two odd sketches differ."""
    return pd.Series(_distance(_as_words(left), _as_words(right)).astype(np.int32))


def _similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    union = len(np.union1d(left, right))
    return 100 * (len(left) + len(right) - union) >= percent * union


def _confirmed(words: int, percent: int):
    """Compare each document with the first of its group on their full sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, firsts = None, []
        for batch in batches:
            hubs, parts, ids = (batch[c].to_pylist() for c in ("hub", "part", "id"))
            found = []
            for first, last, data, offsets in blocks(batch["text"]):
                sets, cuts = text_sets(data, offsets, words)
                for row in range(first, last):
                    own = sets[cuts[row - first]:cuts[row - first + 1]]
                    if group != (hubs[row], parts[row]):
                        group, firsts = (hubs[row], parts[row]), []
                    if ids[row] == hubs[row]:
                        firsts.append(own.copy())
                        continue
                    if any(_similar(own, other, percent) for other in firsts):
                        found.append((hubs[row], ids[row]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return run


def confirm_links(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (a < b) whose full sets are similar enough.

    A document meets its partners in ``PARTS`` groups, read one row at a time.
    """
    part = F.pmod(F.hash("b"), F.lit(PARTS))
    members = pairs.select(F.col("b").alias("id"), F.col("a").alias("hub"), part.alias("part"))
    hubs = pairs.select(F.col("a").alias("id"), F.col("a").alias("hub"), part.alias("part")).distinct()
    wanted = members.unionAll(hubs)
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(wanted, "id")
    return (texts.repartition("hub", "part").sortWithinPartitions("hub", "part", "id")
            .mapInArrow(_confirmed(words, percent), "a long, b long"))


def _blocks(table: pa.Table, names: tuple[str, ...]) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """(rows of one side, rows of the other, whether both are the same) for each pair of blocks."""
    columns = [table[c].to_numpy() for c in names]
    change = np.zeros(table.num_rows - 1, bool)
    for column in columns:
        change |= column[1:] != column[:-1]
    cuts = np.concatenate([[0], np.flatnonzero(change) + 1, [table.num_rows]])
    left, right, side = (table[c].to_numpy() for c in ("left", "right", "side"))
    for a, b in zip(cuts[:-1], cuts[1:]):
        rows = np.arange(a, b)
        same = left[a] == right[a]
        yield (rows if same else rows[side[a:b] == left[a]]), (rows if same else rows[side[a:b] == right[a]]), same


def _with_close_partner(limit: int):
    """The members of each bucket whose sketch is close to one of another group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["key", "left", "right"]):
            hub, ids, label = (table[c].to_numpy() for c in ("hub", "id", "label"))
            sketches = _as_words(table["sketch"].to_pylist())
            wanted = np.zeros(table.num_rows, bool)
            for own, others, _ in _blocks(table, ("key", "left", "right")):
                for i in own:
                    rest = others[label[others] != label[i]]
                    near = rest[_distance(sketches[rest], sketches[i]) <= limit]
                    wanted[near] = True
                    wanted[i] |= len(near) > 0
            rows = np.unique(np.stack([hub[wanted], ids[wanted]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(rows[0]), pa.array(rows[1])], names=["hub", "id"])

    return run


def _links_across(limit: int, words: int, percent: int):
    """Links between different groups, at most one for each two groups that meet in a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["hub", "left", "right"], BLOCK):
            ids, label = table["id"].to_numpy(), table["label"].to_numpy().copy()
            sketches = _as_words(table["sketch"].to_pylist())
            sets = []
            for first, last, data, offsets in blocks(table["text"]):
                hashes, cuts = text_sets(data, offsets, words)
                sets += [hashes[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
            found = []
            for own, others, same in _blocks(table, ("hub", "left", "right")):
                for i in own:
                    rest = others[(others > i) | (not same)]
                    rest = rest[label[rest] != label[i]]
                    for j in rest[_distance(sketches[rest], sketches[i]) <= limit]:
                        if label[i] != label[j] and _similar(sets[i], sets[j], percent):
                            found.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
                            label[label == label[j]] = label[i]
            yield pa.RecordBatch.from_arrays([pa.array([int(x[k]) for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return run


def _remaining_links(docs: DataFrame, shared: DataFrame, sketches: DataFrame, labels: DataFrame, compared: DataFrame,
                     links: DataFrame, limits: tuple[int, int], words: int, percent: int) -> DataFrame:
    """Links between different groups that share a bucket.

    One minus the similarity is a metric.  So a class twice as far from
    the bucket's first member as a link allows (``limits[1]``) cannot be linked with those that are
    linked with that member, and these take part only where some other class is closer.
    A bucket of ``n`` members is cut into ``n / BLOCK`` blocks, and each pair of blocks is
    one unit of work, so no task holds a whole large bucket.
    """
    known = compared.join(links.withColumn("linked", F.lit(True)), ["a", "b"], "left").select(
        F.col("a").alias("hub"), F.col("b").alias("id"), F.coalesce("linked", F.lit(False)).alias("linked"),
        (~F.coalesce("linked", F.lit(False)) & (F.col("distance") <= limits[1])).alias("close"))
    labelled = saved(shared.where("id <> hub").join(known, ["hub", "id"])
                     .join(labels, F.col("id") == labels["node"], "left")
                     .select("key", "id", "hub", "linked", "close", F.coalesce("component", "id").alias("label")))
    other = F.when(~F.col("linked"), F.col("label"))
    open_buckets = labelled.groupBy("key").agg(
        F.max("close").alias("all"), F.min("label").alias("low"), F.max("label").alias("high"),
        F.min(other).alias("low_other"), F.max(other).alias("high_other"), F.count("*").alias("n"),
        F.count(other).alias("n_other"))
    open_buckets = open_buckets.where("(all AND low <> high) OR low_other <> high_other").select(
        "key", "all", F.ceil(F.when(F.col("all"), F.col("n")).otherwise(F.col("n_other")) / BLOCK).cast("int").alias("blocks"))
    rows = labelled.join(open_buckets, "key").where("all OR NOT linked").join(sketches, "id")
    wanted = saved(_in_blocks(rows, "key", ["hub", "id", "label", "sketch"]).mapInArrow(
        _with_close_partner(limits[0]), "hub long, id long").distinct())
    # all buckets with the same first member now form one unit, so each text is sent once for them
    sizes = wanted.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    rows = (wanted.join(sizes, "hub").join(sketches, "id").join(labels, F.col("id") == labels["node"], "left")
            .withColumn("label", F.coalesce("component", "id"))
            .join(docs.select(F.col("doc_id").alias("id"), "text"), "id"))
    return _in_blocks(rows, "hub", ["id", "label", "sketch", "text"]).mapInArrow(
        _links_across(limits[0], words, percent), "a long, b long")


def _in_blocks(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Deal the rows of each key out so that every two of its ``blocks`` blocks meet in one task."""
    rows = (rows.withColumn("side", F.pmod(F.hash("id"), F.col("blocks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return (rows.select(key, F.least("side", "other").alias("left"), F.greatest("side", "other").alias("right"), "side", *columns)
            .repartition(key, "left", "right").sortWithinPartitions(key, "left", "right"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest id that can be reached over links, the row's own
    included; ``kept`` marks the row that bears it.  Words are runs of non-blank
    characters with A-Z in lower case.  A text of fewer than ``words`` words is one
    shingle; a text that is null, empty or blank has none and is linked with nothing.
    Rows with a null id are compared with nothing either and form groups of their own
    (null).  Rows that repeat an id count as one document.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary"
    signatures = saved(docs.mapInArrow(_signatures(words), schema))
    named = signatures.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = named.groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("id"), F.min_by(F.struct("bands", "sketch"), "doc_id").alias("own"))
    classes = saved(classes.select("set_a", "set_b", "id", "own.bands", "own.sketch"))
    sketches = saved(classes.select("id", "sketch").dropDuplicates(["id"]))

    keyed = classes.select("id", F.explode("bands").alias("key"))
    buckets = keyed.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("top")).where("hub < top")
    shared = saved(keyed.join(buckets.select("key", "hub"), "key"))
    limits = sketch_distance_limit(percent), sketch_distance_limit(2 * percent - 100)
    compared = saved(shared.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
                     .join(sketches.select(F.col("id").alias("a"), F.col("sketch").alias("left")), "a")
                     .join(sketches.select(F.col("id").alias("b"), F.col("sketch").alias("right")), "b")
                     .select("a", "b", sketch_distance("left", "right").alias("distance")))
    candidates = compared.where(F.col("distance") <= limits[0]).select("a", "b")
    links = saved(confirm_links(docs, candidates, words, percent))
    labels = component_labels(links)
    further = saved(_remaining_links(docs, shared, sketches, labels, compared, links.distinct(), limits, words, percent))
    if not further.isEmpty():
        labels = component_labels(links.unionAll(further))

    members = classes.select("set_a", "set_b", "id").join(labels, F.col("id") == F.col("node"), "left").select(
        "set_a", "set_b", F.coalesce("component", "id").alias("component"))
    return (signatures.select("doc_id", "n_shingles", "set_a", "set_b")
            .join(members, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """The rows of ``docs``, with all their columns, that stand for a group of near duplicates.

    Rows without an id or without words belong to no group and stay.
    """
    dropped = near_duplicates(docs, words, percent).where("NOT kept").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")
