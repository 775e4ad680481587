"""Packing tokenised documents, in their order, into sequences of bounded length.

The cuts between sequences are chosen by dynamic programming over the places where a
cut may lie: ends of documents, ends of sentences and, at a price, places inside a
long sentence.  Of all ways to cut, it takes the one with the least padding plus
penalties.  The best last sequence for each place comes from a queue that is kept in
ascending order of cost, so the work is proportional to the number of places.

Every input partition is packed on its own, without a shuffle; only its last
sequence is left as short as the tokens that remain.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections import deque
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

# Tokens of padding that a cut inside a document, or inside a sentence, is worth.
SENTENCE_PENALTY, INNER_PENALTY = 2, 24
# And a sequence that is short but needs no padding.
SHORT_PENALTY = 8
# Longest stretch without a place to cut.
STEP = 64
# Texts that are tokenised at once, and after how many of them the cuts may be settled.
TEXTS, ROWS = 256, 1024
# Cuts are settled after about so many tokens.
SETTLE = 1 << 20


class ChunkTokenizer:
    """Token ids of texts, computed once for each distinct piece between blanks.

    Holds for tokenizers that drop white space, never join characters across it or letters
    with a mark behind them, and end the last token of a word with ``</w>``.  At most about
    ``most`` pieces are remembered; beyond that only the half that was met most often stays.
    """

    def __init__(self, path: str, most: int = 400_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_file(path), most
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closes[[i for word, i in self.tokenizer.get_vocab().items() if word.endswith("</w>")]] = True
        self.known: dict[str, int] = {}
        self.ids, self.cuts, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(0, bool)
        self.met = np.zeros(0, np.int64)  # how many calls had each piece

    def _forget(self) -> None:
        """Keep the pieces that were met most often."""
        kept = np.sort(np.argsort(-self.met, kind="stable")[:self.most // 2])
        pieces = list(self.known)
        self.known = {pieces[i]: n for n, i in enumerate(kept.tolist())}
        begins, sizes = self.cuts[kept], np.diff(self.cuts)[kept]
        self.cuts = np.concatenate([[0], np.cumsum(sizes)])
        self.ids = self.ids[np.repeat(begins - self.cuts[:-1], sizes) + np.arange(self.cuts[-1])]
        self.ends, self.met = self.ends[kept], self.met[kept]

    def _each(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [x.ids for x in self.tokenizer.encode_batch(pieces, add_special_tokens=False)]
        return np.array([i for x in ids for i in x], np.uint32), np.array([len(x) for x in ids], np.int64)

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for words of letters only, encoded as one text."""
        ids = np.array(self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids, np.uint32)
        sizes = np.diff(np.flatnonzero(self.closes[ids]), prepend=-1)
        return (ids, sizes) if len(sizes) == len(words) else self._each(words)

    def _learn(self, pieces: list[str]) -> None:
        words = [p for p in pieces if p.isalpha()]
        others = [p for p in pieces if not p.isalpha()]
        parts = [self._words(words[i:i + 2000]) for i in range(0, len(words), 2000)]
        parts += [self._each(others[i:i + 2000]) for i in range(0, len(others), 2000)]
        self.known.update(zip(words + others, range(len(self.known), len(self.known) + len(pieces))))
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in parts)])
        self.cuts = np.concatenate([self.cuts, self.cuts[-1] + np.cumsum(np.concatenate([n for _, n in parts]))])
        self.ends = np.concatenate([self.ends, np.zeros(len(words), bool),
                                    np.array([p == "\n" or p.endswith((".", "!", "?")) for p in others], bool)])
        self.met = np.concatenate([self.met, np.zeros(len(pieces), np.int64)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, offsets per text, whether a sentence ends with the id)."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), "\n", " \n ")
        texts = pc.replace_substring_regex(texts, r"(\pL)([.,!?])( |$)", r"\1 \2\3")
        pieces = pc.split_pattern(texts, " ")
        cuts = np.asarray(pieces.offsets).astype(np.int64)
        pieces = pieces.flatten().dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False)
        if len(self.known) > self.most:
            self._forget()
        index = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = distinct[index < 0].tolist()
        if new:
            self._learn(new)
            index[index < 0] = [self.known[p] for p in new]
        self.met[index] += 1
        index = index[pieces.indices.to_numpy()]
        begins = self.cuts[index]
        counts = self.cuts[index + 1] - begins
        after = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(begins - after[:-1], counts) + np.arange(after[-1])]
        last = np.zeros(len(ids), bool)
        closing = after[1:][self.ends[index]]
        last[closing[closing > 0] - 1] = True
        return ids, after[cuts - cuts[0]], last


@functools.lru_cache(maxsize=1)
def _tokenizer(path: str) -> ChunkTokenizer:
    """One tokenizer for all tasks of a Python worker, with the pieces it has met."""
    return ChunkTokenizer(path)


def sequence_cuts(places: np.ndarray, penalties: np.ndarray, size: int) -> list[int]:
    """Indices into ``places`` where sequences end, for the least padding plus penalties.

    ``places`` are ascending token counts with gaps of at most ``size``; the last one
    always is a cut.  A sequence is padded to ``size`` unless its length is a power of two;
    of those, the ones under an eighth of ``size`` are left out, as too many would be short.
    """
    exact = [1 << i for i in range(size.bit_length() - 1) if 8 << i >= size]
    spots = np.append(0, places)
    earlier: dict[int, list[int]] = {}  # places that lie one of these lengths before a place
    for length in exact:
        sources = np.searchsorted(spots, places - length)
        hits = np.flatnonzero(spots[sources] == places - length)
        for i, j in zip((hits + 1).tolist(), sources[hits].tolist()):
            earlier.setdefault(i, []).append(j)
    costs, back = [0], [-1]
    queue = deque([(0, 0, 0)])  # (cost + place, place, index), ascending in both
    for i, (place, penalty) in enumerate(zip(places.tolist(), penalties.tolist()), 1):
        while queue[0][1] < place - size:
            queue.popleft()
        best, _, source = queue[0]
        best += size - place
        for j in earlier.get(i, ()):
            if costs[j] + SHORT_PENALTY < best:
                best, source = costs[j] + SHORT_PENALTY, j
        best += penalty
        costs.append(best)
        back.append(source)
        while queue and queue[-1][0] >= best + place:
            queue.pop()
        queue.append((best + place, place, i))
    cuts, i = [], len(places)
    while i > 0:
        cuts.append(i - 1)
        i = back[i]
    return cuts[::-1]


def _places(total: int, documents: np.ndarray, sentences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places for cuts up to ``total`` and the penalty of each."""
    cost = np.full(total + 1, -1, np.int8)  # of a cut at each token, -1 where none may lie
    cost[total] = INNER_PENALTY
    cost[sentences[sentences <= total]] = SENTENCE_PENALTY
    cost[documents[documents <= total]] = 0
    cost[0] = -1
    fixed = np.flatnonzero(cost >= 0)
    gaps = np.diff(fixed, prepend=0)
    extra = (gaps - 1) // STEP
    inner = np.repeat(fixed - gaps, extra) + STEP * (
        1 + np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra))
    cost[inner] = INNER_PENALTY
    places = np.flatnonzero(cost >= 0)
    penalties = cost[places].astype(np.int64)
    return places, penalties


class _Packer:
    """Packs a run of documents, settling the cuts every ``SETTLE`` tokens."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.sequence = size, first_sequence
        self.ids: list[np.ndarray] = []
        self.ends: list[np.ndarray] = []
        self.documents: list[tuple] = []  # (id, tokens before the held ones, held tokens, all tokens)
        self.held = 0

    def add(self, doc_id, ids: np.ndarray, ends: np.ndarray) -> None:
        self.ids.append(ids)
        self.ends.append(ends)
        self.documents.append((doc_id, 0, len(ids), len(ids)))
        self.held += len(ids)

    def settle(self, final: bool) -> Iterator[tuple]:
        """Pieces (doc_id, start, length, crc32, doc_tokens, sequence_id, offset) of whole sequences."""
        if not self.held:
            return
        ids, ends = np.concatenate(self.ids), np.concatenate(self.ends)
        borders = np.cumsum([x[2] for x in self.documents])
        places, penalties = _places(len(ids), borders, np.flatnonzero(ends) + 1)
        cuts = places[sequence_cuts(places, penalties, self.size)]
        if not final:
            cuts = cuts[:-2]  # the last ones may change with the tokens to come
        at, left = 0, iter(self.documents)
        document = next(left, None)
        for cut in cuts.tolist():
            offset = 0
            while at < cut:
                doc_id, start, length, total = document
                take = min(length, cut - at)
                yield (doc_id, start, take, zlib.crc32(ids[at:at + take].astype("<u4").tobytes()), total,
                       self.sequence, offset)
                at += take
                offset += take
                document = (doc_id, start + take, length - take, total) if take < length else next(left, None)
            self.sequence += 1
        self.documents = ([document] if document else []) + list(left)
        self.ids, self.ends, self.held = [ids[at:]], [ends[at:]], len(ids) - at


PIECES = pa.schema([(name, pa.int64()) for name in (
    "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``size`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.  A
    document is its token ids followed by ``end_id``; null and empty texts, and repeated rows,
    are packed like any other.  ``start`` and ``length`` tell which ids of the document the
    piece holds, ``sequence_id`` and ``offset`` where they lie; ids keep the order of the rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        chunks = _tokenizer(tokenizer)
        packer = _Packer(size, TaskContext.get().partitionId() << 36)

        def batch_of(final: bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(PIECES.names, x)) for x in packer.settle(final)], schema=PIECES)

        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS):
                part = batch.slice(first, TEXTS)
                ids, cuts, ends = chunks.encode(part["text"])
                for doc_id, a, b in zip(part["doc_id"].to_pylist(), cuts[:-1], cuts[1:]):
                    packer.add(doc_id, np.append(ids[a:b], np.uint32(end_id)), np.append(ends[a:b], False))
                last = first + TEXTS
                if packer.held >= SETTLE and (last % ROWS == 0 or last >= batch.num_rows):
                    yield batch_of(False)
        yield batch_of(True)

    schema = ", ".join(f"{name} long" for name in PIECES.names)
    return docs.select("doc_id", "text").mapInArrow(run, schema)
