"""The best documents for each item of a query set, found by reading the texts themselves.

No index of the documents is built.  The terms of all items form one Aho-Corasick automaton,
each term guarded by a blank on both sides, which finds and counts them in a single run over
a text.  A first scan counts the documents that hold each term; a second one scores every
document for all items that share a term with it, and each task passes on its best ones only.

A set of items with more than ``BLOCK_TERMS`` terms is searched in blocks, so that what is sent
to the tasks stays small.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.corpus import saved
from eventide.llm.texts import ALPHANUMERIC, FOLDED, blocks, word_spans

# ASCII letters and digits, and everything beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK_TERMS = 500_000
# Scores that a task holds at once.
CELLS = 1 << 20
# Groups in which the best rows of all tasks are compared first.
PARTS = 64

# Bytes of terms in lower case, and a blank for all others.
PLAIN = np.where(ALPHANUMERIC, FOLDED, 0x20).astype(np.uint8)


class TermSearch:
    """The terms of a block of items, with the items that hold each."""

    def __init__(self, table: pa.Table):
        """``table`` has one row (item_id, term) for each term of each item."""
        terms, items = table["term"].combine_chunks().dictionary_encode(), table["item_id"].combine_chunks()
        ids = items.dictionary_encode(null_encoding="encode")
        self.terms = [term.encode().decode("latin-1") for term in terms.dictionary.to_pylist()]
        self.item_ids = ids.dictionary
        order = np.argsort(terms.indices.to_numpy(), kind="stable")
        self.items = ids.indices.to_numpy()[order].astype(np.int64)
        self.cuts = np.searchsorted(terms.indices.to_numpy()[order], np.arange(len(self.terms) + 1))

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Built in each worker when first used.  Bytes stand as characters in it."""
        automaton = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            automaton.add_word(f" {term} ", number)
        automaton.make_automaton()
        return automaton

    def counts(self, column: pa.Array) -> Iterator[tuple]:
        """Per text block: first row, row after the last, the length of each text in terms,
        and for each term found in a text its row, number and frequency."""
        for first, last, data, offsets in blocks(column):
            lengths = np.diff(word_spans(data, offsets, ALPHANUMERIC)[2])
            plain = PLAIN[data].tobytes().decode("latin-1")
            found = [Counter(map(itemgetter(1), self.automaton.iter(f" {plain[a:b]} ")))
                     for a, b in zip(offsets[:-1], offsets[1:])]
            size = sum(map(len, found))
            yield (first, last, lengths, np.repeat(np.arange(len(found)), [len(x) for x in found]),
                   np.fromiter((term for x in found for term in x), np.int64, size),
                   np.fromiter((n for x in found for n in x.values()), np.int64, size))


def _document_counts(search):
    """(term, documents with it); -1 stands for documents with any term, -2 for all their terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = search.value
        totals = np.zeros(len(terms.terms) + 2, np.int64)
        for batch in batches:
            for _, _, lengths, _, term, _ in terms.counts(batch["text"]):
                totals[:-2] += np.bincount(term, minlength=len(terms.terms))
                totals[-1] += np.count_nonzero(lengths)
                totals[-2] += lengths.sum()
        known = np.flatnonzero(totals)
        names = np.where(known < len(terms.terms), known, known - len(totals))
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(totals[known])], names=["term", "n"])

    return run


class Best:
    """The ``k`` highest-scoring documents of each item so far; equal scores by ascending id."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.item, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row for each document and a column for each item."""
        row, item = np.nonzero(scores >= self.least)
        if not len(row):
            return
        item = np.concatenate([self.item, item])
        doc, score = np.concatenate([self.doc, docs[row]]), np.concatenate([self.score, scores[row, item[len(self.item):]]])
        order = np.lexsort([doc, -score, item])
        item, doc, score = item[order], doc[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        full = place == self.k - 1
        self.least[item[full]] = score[full]
        stays = place < self.k
        self.item, self.doc, self.score = item[stays], doc[stays], score[stays]


def _best_documents(search, weights: np.ndarray, documents: int, length: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = search.value
        items = len(terms.item_ids)
        best = Best(items, k)
        step = max(CELLS // max(items, 1), 1)
        holders = np.diff(terms.cuts)
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for first, last, lengths, row, term, count in terms.counts(batch["text"]):
                damped = 10 + 90 * lengths * documents // max(length, 1)
                value = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * damped[row]))
                for low in range(0, last - first, step):
                    a, b = np.searchsorted(row, [low, low + step])
                    n = holders[term[a:b]]
                    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    item = terms.items[np.repeat(terms.cuts[term[a:b]], n) + at]
                    scores = np.zeros((min(step, last - first - low), items), np.int64)
                    np.add.at(scores.ravel(), np.repeat(row[a:b] - low, n) * items + item, np.repeat(value[a:b], n))
                    best.add(ids[first + low:first + low + len(scores)], scores)
        yield pa.RecordBatch.from_arrays(
            [terms.item_ids.take(pa.array(best.item)), pa.array(best.doc), pa.array(best.score)],
            names=["item_id", "doc_id", "score"])

    return run


def _search_blocks(items: DataFrame) -> list:
    """The items' terms as broadcasts; all terms of an item lie in one."""
    folded = F.translate("text", ascii_uppercase, ascii_lowercase)
    terms = saved(items.select("item_id", F.explode(F.regexp_extract_all(folded, F.lit(f"({TERM})"))).alias("term")).distinct())
    count = -(-2 * terms.count() // BLOCK_TERMS)
    dealt = terms.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(max(count, 1))))
    tables = (dealt.where(F.col("block") == i).drop("block").toArrow() for i in range(count))
    return [items.sparkSession.sparkContext.broadcast(TermSearch(table)) for table in tables if table.num_rows]


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of each item: item_id, rank (from 1), doc_id and score.

    A term is a run of ASCII letters, digits and characters beyond ASCII, with A-Z in lower
    case.  A document scores for each of the item's terms that it holds: more for rare
    terms, more for repeated ones, though ever less with each repetition, and less in long
    documents.  All figures but the logarithm of a term's rarity are whole numbers, so the order does
    not depend on how the work was split.

    Null and empty texts have no terms; items without terms are found nowhere.  Rows of
    ``items`` with the same id form one item.  Documents without an id count in the figures of the
    corpus but are not ranked; rows that repeat an id are ranked as documents of their own.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    kind = items.schema["item_id"].dataType.simpleString()
    schema = f"item_id {kind}, doc_id long, score long"
    found = docs.sparkSession.createDataFrame([], schema)
    for search in _search_blocks(items):
        counted = docs.select("text").mapInArrow(_document_counts(search), "term long, n long")
        known = {row["term"]: row["n"] for row in counted.groupBy("term").agg(F.sum("n").alias("n")).collect()}
        documents, length = known.get(-1, 0), known.get(-2, 0)
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * known.get(term, 0) + 1)))
                            for term in range(len(search.value.terms))], np.int64)
        found = found.unionAll(docs.where("doc_id IS NOT NULL").mapInArrow(
            _best_documents(search, weights, documents, length, k), schema))
    order = F.desc("score"), F.asc("doc_id")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", part).orderBy(*order))).where(F.col("rank") <= k)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")
