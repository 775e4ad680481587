"""Phrases whose words stand together more often than the frequency of their parts suggests.

1. Spark counts the words of each language.
2. Level by level, a longer run of words is a candidate only if the shorter runs in it are frequent.
   Hashes of such runs are counted over the corpus, and a Bloom filter of fixed size keeps the frequent ones.
   Both can only take a rare run for a frequent one, never the reverse, so no phrase is lost.
   Tasks send the sorted hashes as compressed gaps, about 3 bytes each.
3. The candidates in a block of texts are packed into double-array tries of bounded size.  A task
   starts one state at each word of the block and moves all of them on by a byte at a time, until
   none is left.  The states that accept a phrase are counted; the sums over all blocks are exact.
   So each text is read against its own phrases only, however many the corpus has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.corpus import saved
from eventide.llm.texts import FOLDED, as_long, blocks, constants, lists, mix, span_hashes, word_spans

# Phrases in one trie at most: about 100 bytes each.
BLOCK_PHRASES = 500_000
# A task holds about so many runs or phrases before it packs them.
HELD_RUNS = 1 << 21
HELD_PHRASES = 1 << 19
# Runs and phrases are dealt to one part for so many words of the corpus.
PART_WORDS = 1 << 21
# Runs are counted by so many bits of their hash.
RUN_BITS = 40
# The filter of frequent runs has 2 ** FILTER_BITS bits, of which each run sets those that these parts of its hash name.
FILTER_BITS = 28
SHIFTS = (36, 24, 12, 0)

BLANK, BREAK = 0x20, 0x0A
BREAKS = np.zeros(256, dtype=bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
WORD = ~BREAKS
WORD[[0x20, 0x09]] = False
NO_WORD = r"[.,;:!?\x09-\x0D\x20]+"


def _prepared(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))


def _word_counts(docs: DataFrame) -> DataFrame:
    folded = F.translate("text", ascii_uppercase, ascii_lowercase)
    return (docs.select("lang", F.explode(F.split(folded, NO_WORD)).alias("phrase")).where("phrase <> ''")
            .groupBy("lang", "phrase").agg(F.count("*").alias("a")))


def _keys(langs: pa.Array, rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Word hashes that differ between languages; ``rows`` has the row of each word."""
    _, _, data, offsets = next(blocks(langs, 1 << 62))
    return mix(hashes + span_hashes(data, offsets[:-1], offsets[1:])[rows] * np.uint64(3))


@F.pandas_udf(T.LongType())
def word_key(langs: pd.Series, words: pd.Series) -> pd.Series:
    """The key under which a word of a language is found in texts."""
    if not len(words):
        return pd.Series([], dtype="int64")
    _, _, data, offsets = next(blocks(pa.array(words, pa.string()), 1 << 62))
    keys = _keys(pa.array(langs, pa.string()), np.arange(len(words)), span_hashes(data, offsets[:-1], offsets[1:]))
    return pd.Series(mix(_short(keys)).view(np.int64))


class Words:
    """The words of a block of texts: where they lie, their row, and whether the next one follows in the same piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        # a break after each text
        self.data = np.insert(data, offsets[1:], BREAK)
        offsets = offsets + np.arange(len(offsets))
        self.starts, self.ends, _ = word_spans(self.data, np.array([0, len(self.data)]), WORD)
        self.rows = np.searchsorted(offsets, self.starts, side="right") - 1
        breaks = np.cumsum(BREAKS[self.data])
        self.joined = np.zeros(len(self.starts), dtype=bool)
        self.joined[:-1] = breaks[self.starts[1:]] == breaks[self.ends[:-1] - 1]

    def plain(self) -> tuple[np.ndarray, np.ndarray]:
        """The words in lower case, each followed by a blank or, at the end of a piece, a break; and their places."""
        inside = WORD[self.data]
        inside[self.ends] = True
        values = FOLDED[self.data]
        values[self.ends] = np.where(self.joined, BLANK, BREAK)
        return values[inside], (np.cumsum(inside) - 1)[self.starts]


def _run_keys(words: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    if size == 1:
        return words[at]
    weights = constants(size, 8) | np.uint64(1)
    return mix(reduce(np.add, (words[at + i] * weights[i] for i in range(size))))


def _short(runs: np.ndarray) -> np.ndarray:
    """The part of a hash by which runs are counted."""
    return runs >> np.uint64(64 - RUN_BITS)


def _filter(runs: DataFrame) -> np.ndarray:
    """The Bloom filter over the column ``run``; its size does not depend on the number of rows."""
    mask = (1 << FILTER_BITS) - 1
    bits = runs.select(F.explode(F.array(*(F.shiftrightunsigned("run", n).bitwiseAND(F.lit(mask)) + 1 for n in SHIFTS))).alias("bit"))
    parts = bits.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    found = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in parts.collect():
        own = np.frombuffer(bytes(row["bits"]), np.uint8)
        found[(row["part"] - 1) * len(own):row["part"] * len(own)] = own
    return found


def _likely(words: Words, keys: np.ndarray, size: int, frequent: np.ndarray) -> np.ndarray:
    """Where runs of ``size`` words of one piece begin that the filter knows."""
    joined = np.ones(max(len(keys) - size + 1, 0), dtype=bool)
    for i in range(size - 1):
        joined &= words.joined[i:i + len(joined)]
    at = np.flatnonzero(joined)
    runs = mix(_short(_run_keys(keys, at, size)))
    for shift in SHIFTS:
        bits = ((runs >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
        known = (frequent[bits >> 3] >> (bits & 7)) & 1 == 1
        at, runs = at[known], runs[known]
    return at


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, np.ndarray, pa.Array]]:
    """The words of each block of texts, their keys and the languages of its rows."""
    for batch in batches:
        for first, last, data, offsets in blocks(batch["text"]):
            words, langs = Words(data, offsets), batch["lang"].slice(first, last - first)
            if len(words.starts):
                yield words, _keys(langs, words.rows, span_hashes(words.data, words.starts, words.ends)), langs


def _packed_runs(runs: np.ndarray, parts: int, min_count: int) -> pa.RecordBatch:
    """The sorted runs of each part as compressed gaps.  Repeats stay, but ``min_count`` of them say enough."""
    runs = np.sort(runs)
    new = np.ones(len(runs), dtype=bool)
    new[min_count:] = runs[min_count:] != runs[:-min_count]
    runs = runs[new]
    part = (runs * np.uint64(parts)) >> np.uint64(RUN_BITS)
    edges = [*np.flatnonzero(np.diff(part, prepend=part[:1] + np.uint64(1))), len(runs)]
    packed = []
    for first, last in pairwise(edges):
        gaps = np.diff(runs[first:last], prepend=np.uint64(0))
        # the first bytes of all gaps, then the second ones: most of the higher ones are zero
        packed.append(pa.compress(gaps.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True))
    return pa.RecordBatch.from_arrays([pa.array(part[edges[:-1]].astype(np.int32)), pa.array(np.diff(edges)), pa.array(packed, pa.binary())],
                                      names=["part", "size", "packed"])


def _runs(size: int, shorter, parts: int, min_count: int):
    """All runs of ``size`` words whose two shorter runs may be frequent, packed by part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for words, keys, _ in _texts(batches):
            known = _likely(words, keys, size - 1, shorter.value)
            at = known[:-1][(known[1:] == known[:-1] + 1) & words.joined[known[:-1]]]
            held.append(_short(_run_keys(keys, at, size)))
            count += len(at)
            if count >= HELD_RUNS:
                yield _packed_runs(np.concatenate(held), parts, min_count)
                held, count = [], 0
        if count:
            yield _packed_runs(np.concatenate(held), parts, min_count)

    return run


def _frequent_runs(min_count: int):
    """The runs of a part that occur ``min_count`` times."""

    def run(part: pa.Table) -> pa.Table:
        runs = []
        for size, packed in zip(part["size"].to_pylist(), part["packed"]):
            planes = np.frombuffer(pa.decompress(packed.as_buffer(), 8 * size, "zstd"), np.uint8).reshape(8, size)
            runs.append(np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64))
        runs = np.sort(np.concatenate(runs))
        often = runs[min_count - 1:]
        return pa.table({"run": as_long(mix(np.unique(often[often == runs[:len(often)]])))})

    return run


def _frequent(docs: DataFrame, words: DataFrame, max_words: int, min_count: int, parts: int) -> dict:
    """For each size from 2 to ``max_words``, the filter of the runs that may occur ``min_count`` times."""
    context, min_count = docs.sparkSession.sparkContext, max(min_count, 1)
    frequent = {1: context.broadcast(_filter(words.select(word_key("lang", "phrase").alias("run"))))}
    for size in range(2, max_words + 1):
        runs = docs.mapInArrow(_runs(size, frequent[size - 1], parts, min_count), "part int, size long, packed binary")
        frequent[size] = context.broadcast(_filter(runs.groupBy("part").applyInArrow(_frequent_runs(min_count), "run long")))
    del frequent[1]
    return frequent


class DoubleArray:
    """A trie over bytes in two arrays: the child of state ``s`` by a byte of code ``c`` is ``base[s] + c``,
    if ``check`` names ``s`` as the parent there.  ``accepts`` has the number of the text that ends in a state."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        """The texts between ``offsets`` of ``data`` are sorted by their bytes and different."""
        # frequent bytes have neighbouring codes, so that the children of a state lie close together
        self.codes = np.empty(256, np.int64)
        self.codes[np.argsort(-np.bincount(data, minlength=256), kind="stable")] = np.arange(256)
        symbols = self.codes[data]
        begins, lengths = offsets[:-1], np.diff(offsets)
        state = np.zeros(len(lengths), np.int64)
        taken = np.ones(256, dtype=bool)
        bases, children = [], []
        depth = 0
        while (longer := np.flatnonzero(lengths > depth)).size:
            parent, symbol = state[longer], symbols[begins[longer] + depth]
            new = np.ones(len(longer), dtype=bool)
            new[1:] = (parent[1:] != parent[:-1]) | (symbol[1:] != symbol[:-1])
            source, symbol = parent[new], symbol[new]
            first = np.flatnonzero(np.concatenate([[True], source[1:] != source[:-1]]))
            counts = np.diff([*first, len(source)])
            low, high = np.minimum.reduceat(symbol, first), np.maximum.reduceat(symbol, first)
            # a state with several children gets a range of its own; those with one fill the gaps
            several = counts > 1
            widths = np.where(several, high - low + 1, 0)
            place = len(taken) + np.cumsum(widths) - widths - low
            taken = np.concatenate([taken, np.zeros(widths.sum(), dtype=bool)])
            taken[(np.repeat(place, counts) + symbol)[np.repeat(several, counts)]] = True
            gaps = np.flatnonzero(~taken)[:np.count_nonzero(~several)]
            more = np.count_nonzero(~several) - len(gaps)
            gaps = np.concatenate([gaps, len(taken) + np.arange(more)])
            taken = np.concatenate([taken, np.ones(more, dtype=bool)])
            taken[gaps] = True
            place[~several] = gaps - low[~several]
            target = np.repeat(place, counts) + symbol
            bases.append((source[first], place))
            children.append((target, source))
            state[longer] = target[np.cumsum(new) - 1]
            depth += 1
        self.base, self.check, self.accepts = (np.full(len(taken) + 256, -1, np.int32) for _ in range(3))
        for states, place in bases:
            self.base[states] = place
        for target, source in children:
            self.check[target] = source
        self.accepts[state] = np.arange(len(lengths))

    def step(self, states: np.ndarray, read: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next states after one byte each, and which of them exist."""
        target = self.base[states] + self.codes[read]
        return target, self.check[target] == states

    def root(self, prefix: bytes) -> int:
        """The state after ``prefix``, or -1."""
        state = np.zeros(1, np.int64)
        for symbol in prefix:
            state, known = self.step(state, np.array([symbol]))
            if not known[0]:
                return -1
        return int(state[0])


class PhraseTrie:
    """Phrases of several languages, found at all words of a block of texts at once."""

    def __init__(self, table: pa.Table):
        """``table`` has the columns lang and phrase."""
        texts = pc.binary_join_element_wise(table["lang"], table["phrase"], "\n").combine_chunks()
        order = pc.sort_indices(texts.cast(pa.binary()))
        _, _, data, offsets = next(blocks(texts.take(order), 1 << 62))
        self.trie = DoubleArray(data, offsets)
        self.langs, self.phrases = (table[c].combine_chunks().take(order) for c in ("lang", "phrase"))

    def add(self, counts: np.ndarray, text: np.ndarray, places: np.ndarray, langs: pa.Array, rows: np.ndarray) -> None:
        """Add the occurrences of each phrase to ``counts``.  ``places`` has the words of ``text`` that others
        follow, ``rows`` the row of each, whose language is in ``langs``."""
        langs = langs.dictionary_encode()
        roots = np.array([self.trie.root(f"{lang}\n".encode()) for lang in langs.dictionary.to_pylist()], np.int64)
        states = roots[langs.indices.to_numpy()[rows]]
        at, states = places[states >= 0], states[states >= 0]
        while len(at):
            byte = text[at]
            found = self.trie.accepts[states[(byte == BLANK) | (byte == BREAK)]]
            np.add.at(counts, found[found >= 0], 1)
            states, known = self.trie.step(states, byte)
            known &= byte != BREAK
            at, states = at[known] + 1, states[known]


def _occurrences(frequent: dict, size_of_trie: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """(lang, phrase, number of occurrences) in each block of texts, for all runs that a filter knows."""
    for words, keys, langs in _texts(batches):
        text, places = words.plain()
        plain, ends = text.tobytes(), places + words.ends - words.starts
        rows, phrases = [], []
        for size, known in frequent.items():
            at = _likely(words, keys, size, known.value)
            at = at[np.unique(_run_keys(keys, at, size), return_index=True)[1]]
            rows.append(words.rows[at])
            phrases += [plain[a:b] for a, b in zip(places[at], ends[at + size - 1])]
        found = pa.table({"lang": langs.take(pa.array(np.concatenate(rows))), "phrase": pa.array(phrases, pa.binary()).cast(pa.string())})
        for first in range(0, len(found), size_of_trie):
            trie = PhraseTrie(found.slice(first, size_of_trie))
            counts = np.zeros(len(trie.phrases), np.int64)
            trie.add(counts, text, places[words.joined], langs, words.rows[words.joined])
            yield pa.table({"lang": trie.langs, "phrase": trie.phrases, "n": counts})


def _summed(tables: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(tables).group_by(["lang", "phrase"]).aggregate([("n", "sum")]).rename_columns(["lang", "phrase", "n"])


def _packed_phrases(counts: pa.Table, parts: int) -> pa.RecordBatch:
    """The phrases of each language and part with their numbers, as compressed lines."""
    counts = counts.combine_chunks()
    hashes = np.concatenate([span_hashes(data, offsets[:-1], offsets[1:]) for _, _, data, offsets in blocks(counts["phrase"])])
    part = (((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int32)
    lang = counts["lang"].combine_chunks().dictionary_encode()
    group = lang.indices.to_numpy().astype(np.int64) * parts + part
    # phrases that begin alike lie together and take less room
    order = pc.sort_indices(pa.table({"group": group, "phrase": counts["phrase"]}), [("group", "ascending"), ("phrase", "ascending")])
    group = group[order.to_numpy()]
    firsts = np.flatnonzero(np.diff(group, prepend=-1))
    lines = pc.binary_join_element_wise(counts["phrase"], counts["n"].cast(pa.string()), "\t").combine_chunks().take(order)
    texts = pc.binary_join(lists(lines, np.append(firsts, len(group))), "\n").cast(pa.binary())
    packed = [pa.compress(text.as_buffer(), "zstd", asbytes=True) for text in texts]
    return pa.RecordBatch.from_arrays(
        [lang.dictionary.take(pa.array(group[firsts] // parts)), pa.array((group[firsts] % parts).astype(np.int32)),
         pc.binary_length(texts).cast(pa.int64()), pa.array(packed, pa.binary())], names=["lang", "part", "size", "packed"])


def _phrases(frequent: dict, size_of_trie: int, parts: int):
    """The occurrences of phrases, summed over many blocks of texts and packed by language and part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for found in _occurrences(frequent, size_of_trie, batches):
            held.append(found)
            count += len(found)
            if count >= HELD_PHRASES:
                held = [_summed(held)]
                count = len(held[0])
                if count >= HELD_PHRASES // 2:
                    yield _packed_phrases(held[0], parts)
                    held, count = [], 0
        if count:
            yield _packed_phrases(_summed(held), parts)

    return run


def _phrase_sums(min_count: int):
    """The phrases of a language and part that occur ``min_count`` times."""

    def run(part: pa.Table) -> pa.Table:
        tables = []
        for size, packed in zip(part["size"].to_pylist(), part["packed"]):
            text = pa.decompress(packed.as_buffer(), size, "zstd", asbytes=True).decode()
            fields = pc.split_pattern(pa.array([text.replace("\n", "\t")]), "\t").flatten()
            tables.append(pa.table({"phrase": fields[::2], "n": fields[1::2].cast(pa.int64())}))
        sums = pa.concat_tables(tables).group_by("phrase").aggregate([("n", "sum")])
        sums = sums.filter(pc.greater_equal(sums["n_sum"], min_count))
        return pa.table({"lang": pa.repeat(part["lang"][0], len(sums)), "phrase": sums["phrase"], "a": sums["n_sum"]})

    return run


def phrase_counts(docs: DataFrame, frequent: dict, min_count: int, parts: int) -> DataFrame:
    """(lang, phrase, a): how often each run that a filter knows occurs, if at least ``min_count`` times."""
    found = docs.mapInArrow(_phrases(frequent, BLOCK_PHRASES, parts), "lang string, part int, size long, packed binary")
    return found.groupBy("lang", "part").applyInArrow(_phrase_sums(min_count), "lang string, phrase string, a long")


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, cover_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Texts are cut into pieces at ``.,;:!?`` and line ends, and these into words at blanks and tabs, with A-Z
    in lower case.  A phrase is a run of 2 to ``max_words`` words of one piece that occurs ``a`` times,
    ``min_count`` at least.  Cut in two, its parts occur ``l`` and ``r`` times, and it scores
    1,000,000 * a * a / (l * r), rounded down; the cut with the lowest score counts, the first of equal ones.
    ``n`` is the number of words of the language.  Phrases of which at least ``cover_percent`` % lie
    in one and the same longer phrase are left out.

    Rows without a language count as ``und``; null and empty texts have no words.  Repeated rows count
    each time.  Further columns are ignored.
    """
    docs = _prepared(docs)
    counted = saved(_word_counts(docs))
    totals = counted.groupBy("lang").agg(F.sum("a").alias("n"))
    words = counted.where(F.col("a") >= min_count)
    parts = 1 + (totals.agg(F.sum("n")).first()[0] or 0) // PART_WORDS
    phrases = saved(phrase_counts(docs, _frequent(docs, words, max_words, min_count, parts), min_count, parts))
    split = F.split("phrase", " ")
    size = F.size(split)
    # every shorter phrase within a phrase, with the most frequent phrase around it
    inner = phrases.where(size > 2).select("lang", "a", split.alias("parts"), F.explode(F.sequence(F.lit(2), size - 1)).alias("long"))
    inner = inner.select("lang", "a", "parts", "long", F.explode(F.sequence(F.lit(1), F.size("parts") - F.col("long") + 1)).alias("from"))
    around = inner.groupBy("lang", F.array_join(F.slice("parts", F.col("from"), F.col("long")), " ").alias("phrase")).agg(
        F.max("a").alias("around"))
    kept = phrases.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < cover_percent * F.col("a")))

    # a phrase is its two sides with a blank between them, so it need not be shuffled beside them
    cuts = kept.select("lang", "a", split.alias("parts"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "a", "k", F.array_join(F.slice("parts", F.lit(1), F.col("k")), " ").alias("left"),
                       F.array_join(F.slice("parts", F.col("k") + 1, F.size("parts")), " ").alias("right"))
    known = words.unionAll(phrases.where(size < max_words))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    wide = {name: F.col(name).cast("decimal(38,0)") for name in ("a", "l", "r")}
    cuts = cuts.withColumn("top", wide["a"] * wide["a"] * 1_000_000).withColumn("bottom", wide["l"] * wide["r"])
    cuts = cuts.withColumn("score", F.expr("top div bottom")).withColumn("phrase", F.concat_ws(" ", "left", "right"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(F.broadcast(totals), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
