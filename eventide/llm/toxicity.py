"""Toxicity of texts by a support vector machine over a subsequence string kernel.

Two words are similar if they share subsequences of three characters; the further the
characters are spread, the less they count.  An insult with gaps or inserted characters
so stays close to the plain one.  The kernel is approximated from a few landmark words
(Nyström), and the machine is trained on the words of labelled sentences.  Since every landmark is
a vector of subsequences, so is the trained machine: scoring a word needs one table and
no landmarks.  A sentence is as toxic as its worst word, a text as its worst sentence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.corpus import saved

DECAY = 0.7
BALANCE = 4  # weight of toxic examples, which are fewer
PRIOR = 5  # sentences of average toxicity that every word is taken to have had before
LONGEST = 16  # longer words are read in windows of so many bytes, each half over the next
CLASSES = 32
# Bytes to character classes: letters, digits and marks that stand for letters, the rest.
CODES = np.full(256, 31, np.int64)
CODES[np.arange(97, 123)] = np.arange(1, 27)
CODES[np.arange(65, 91)] = np.arange(1, 27)
CODES[np.arange(128, 256)] = 27 + np.arange(128) % 3
START = b"^"  # stands before each word, so that its beginning counts more
CODES[ord(START)] = 30
for _mark, _letter in zip("013457@$!", "oieastasi"):
    CODES[ord(_mark)] = ord(_letter) - 96


@lru_cache(maxsize=None)
def _triples(size: int) -> tuple[np.ndarray, np.ndarray]:
    """All ascending places of three characters in a word of ``size``, and their weights."""
    places = np.array(list(combinations(range(size), 3)), np.int64).reshape(-1, 3).T
    return places, (DECAY ** (places[2] - places[0] + 1.0)).astype(np.float32)


def _norms(codes: np.ndarray) -> np.ndarray:
    """The length of each word's vector of subsequences, by the kernel's recursion."""
    rows, size = codes.shape
    inner = np.ones((size + 1, size + 1, rows), np.float32)
    total = np.zeros(rows, np.float32)
    equal = (codes[:, :, None] == codes[:, None, :]).transpose(1, 2, 0) * np.float32(DECAY ** 2)
    for step in range(3):
        if step == 2:
            total = (equal * inner[:-1, :-1]).sum(axis=(0, 1))
            break
        outer = np.zeros_like(inner)
        for i in range(1, size + 1):
            along = np.zeros(rows, np.float32)
            for j in range(1, size + 1):
                along = DECAY * along + equal[i - 1, j - 1] * inner[i - 1, j - 1]
                outer[i, j] = DECAY * outer[i - 1, j] + along
        inner = outer
    # the outermost characters count once for each word, like the rest
    return np.sqrt(total)


def _by_size(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(indices, character classes) of the words of each length."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    flat = CODES[np.frombuffer(b"".join(words), np.uint8)]
    ends = np.cumsum(sizes)
    for size in np.unique(sizes[sizes >= 3]):
        own = np.flatnonzero(sizes == size)
        for part in np.array_split(own, len(own) // 20_000 + 1):
            yield part, flat[(ends[part] - size)[:, None] + np.arange(size)]


def subsequences(words: list[bytes]) -> np.ndarray:
    """One row per word: its normalised weights over all subsequences of three characters."""
    out = np.zeros((len(words), CLASSES ** 3), np.float32)
    for own, codes in _by_size(words):
        places, weights = _triples(codes.shape[1])
        keys = (codes[:, places[0]] * CLASSES + codes[:, places[1]]) * CLASSES + codes[:, places[2]]
        for row, key in zip(own, keys):
            np.add.at(out[row], key, weights)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def word_values(words: list[bytes], table: np.ndarray) -> np.ndarray:
    """The product of each word's normalised vector with ``table``, which may have several columns.

    Words of fewer than three characters have the value 0.
    """
    out = np.zeros((len(words), *table.shape[1:]), np.float32)
    for own, codes in _by_size(words):
        places, weights = _triples(codes.shape[1])
        total = np.zeros((len(own), *table.shape[1:]), np.float32)
        for a, b, c, weight in zip(*places, weights):
            total += weight * table[(codes[:, a] * CLASSES + codes[:, b]) * CLASSES + codes[:, c]]
        out[own] = (total.T / np.maximum(_norms(codes), 1e-9)).T
    return out


def text_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """(distinct words, index of each word in order, offsets per text).

    Marks around and inside a word are dropped, letters that stand alone in a row are read as one
    word, and long words are cut into overlapping windows.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    # in this order: ascii_lower reads slices of an array wrongly, and the first step makes a new one
    texts = pc.ascii_lower(pc.replace_substring_regex(texts, r"[-*_~^+=#/\\']+", ""))
    pieces = pc.split_pattern_regex(texts, r"[ \t\n\r.,;:!?\"()|]+")
    cuts = np.asarray(pieces.offsets).astype(np.int64)
    cuts = cuts - cuts[0]
    flat = pieces.flatten()
    coded = flat.dictionary_encode()
    words = [START + w for w in coded.dictionary.cast(pa.large_binary()).to_pylist()]
    index = coded.indices.to_numpy().astype(np.int64)
    rows = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    more: list[tuple[int, bytes]] = []
    for i in np.flatnonzero(np.isin(index, [k for k, w in enumerate(words) if len(w) > LONGEST])):
        word = words[index[i]]
        more += [(rows[i], word[j:j + LONGEST]) for j in range(0, len(word) - LONGEST // 2, LONGEST // 2)]
    alone = pc.equal(pc.utf8_length(flat), 1).to_numpy(zero_copy_only=False)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], alone.astype(np.int8), [0]])))
    for a, b in zip(edges[::2], edges[1::2]):
        if b - a >= 3 and rows[a] == rows[b - 1]:
            word = START + b"".join(words[k][1:] for k in index[a:b])
            more += [(rows[a], word[j:j + LONGEST]) for j in range(0, max(1, len(word) - LONGEST // 2), LONGEST // 2)]
    words = [w if len(w) <= LONGEST else b"" for w in words]
    if more:
        rows = np.concatenate([rows, [r for r, _ in more]])
        index = np.concatenate([index, len(words) + np.arange(len(more))])
        words += [w for _, w in more]
        order = np.argsort(rows, kind="stable")
        rows, index = rows[order], index[order]
    return words, index, np.searchsorted(rows, np.arange(len(cuts)))


def _margins(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """The value of the worst word of each text."""
    words, index, cuts = text_words(texts)
    values = np.append(word_values(words, table)[index], 0)
    worst = np.zeros(len(cuts) - 1)
    full = np.flatnonzero(np.diff(cuts))
    if len(full):
        worst[full] = np.maximum.reduceat(values[:-1], cuts[:-1][full])
    return worst


class ToxicityModel:
    """A trained machine: its table over subsequences, its offset and the scale of its scores."""

    def __init__(self, table: np.ndarray, slope: float = 1.0, offset: float = 0.0):
        self.table, self.slope, self.offset = table, slope, offset

    def margin(self):
        table = self.table

        @F.pandas_udf(T.DoubleType())
        def worst_word(texts: pd.Series) -> pd.Series:
            parts = [_margins(pa.array(texts.iloc[i:i + 1024], pa.string()), table) for i in range(0, len(texts), 1024)]
            return pd.Series(np.concatenate([*parts, np.zeros(0)]))

        return worst_word

    def score(self, text):
        """The probability, as a column, that a text is toxic; that of an empty one is low."""
        return 1 / (1 + F.exp(-(self.margin()(text) * self.slope + self.offset)))


def _labelled_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, toxic) for the distinct words of each labelled sentence."""
    for batch in batches:
        for first in range(0, batch.num_rows, 1024):
            part = batch.slice(first, 1024)
            words, index, cuts = text_words(part["sentence"])
            rows = np.repeat(np.arange(part.num_rows), np.diff(cuts))
            pairs = np.unique(rows * len(words) + index) if words else np.zeros(0, np.int64)
            rows, index = np.divmod(pairs, max(len(words), 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array([words[i] for i in index], pa.binary()), part["toxic"].take(pa.array(rows))],
                names=["word", "toxic"])


def support_vectors(features: np.ndarray, positive: np.ndarray, negative: np.ndarray,
                    ridge: float = 0.2, steps: int = 30) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton's method.

    Each row counts ``positive`` times as toxic and ``negative`` times as clean.
    """
    x = np.concatenate([features, features])
    y = np.concatenate([np.ones(len(features)), -np.ones(len(features))])
    amount = np.concatenate([positive, negative])
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        active = y * (x @ weights) < 1
        scaled = x[active] * amount[active, None]
        new = np.linalg.solve(x[active].T @ scaled + ridge * np.eye(x.shape[1]), scaled.T @ y[active])
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


def _scale(margins: np.ndarray, toxic: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve through labelled margins."""
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    weights = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        weights = weights + np.linalg.solve(hessian, x.T @ (toxic - p) - 1e-3 * weights)
    return float(weights[0]), float(weights[1])


def _fit(rows: pd.DataFrame, basis: np.ndarray) -> np.ndarray:
    """The table of a machine trained on words with their number of toxic and clean sentences."""
    values, vectors = np.linalg.eigh(basis @ basis.T)
    usable = values > 1e-4
    to_features = vectors[:, usable] / np.sqrt(values[usable])
    kernel = word_values(list(map(bytes, rows["word"])), np.ascontiguousarray(basis.T))
    amount = np.log1p(rows["toxic"] + rows["clean"]).to_numpy()
    purity = rows["purity"].to_numpy()
    weights = support_vectors(np.c_[kernel @ to_features, np.ones(len(rows))], BALANCE * amount * purity, amount * (1 - purity))
    return (basis.T @ (to_features @ weights[:-1])).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, most_docs: int = 20_000, most_words: int = 16_000,
          landmarks: int = 192) -> ToxicityModel:
    """Fit a model on at most ``most_docs`` labelled documents and ``most_words`` of their words.

    A quarter of the words is typical of toxic sentences, a quarter common in clean ones, and a
    quarter any others; the last quarter are the clean words that a first model takes for
    toxic.  ``labels`` has doc_id and toxic (0 or 1); rows with nulls are left out, and of
    several labels of a document the highest counts.  A sentence has the label of its document.
    Without any toxic, or any clean, document every text scores alike.
    """
    known = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_docs))
    sample = saved(docs.select("doc_id", "text").join(known, "doc_id").select("text", F.col("toxic").cast("int")))
    share = sample.agg(F.avg("toxic")).first()[0]
    if share in (None, 0, 1):
        return ToxicityModel(np.zeros(CLASSES ** 3, np.float32), 0.0, 30.0 if share else -30.0)
    sentences = sample.select(F.explode(F.split(F.coalesce("text", F.lit("")), r"(?<=[.!?])\s+|\n")).alias("sentence"), "toxic")
    toxic, clean = F.col("toxic"), F.col("clean")
    words = (sentences.mapInArrow(_labelled_words, "word binary, toxic int").groupBy("word")
             .agg(F.sum("toxic").alias("toxic"), F.sum(1 - toxic).alias("clean")).where(F.length("word") > 3))
    words = saved(words.withColumn("purity", (toxic + PRIOR * share) / (toxic + clean + PRIOR)))
    quarter = most_words // 4
    typical = words.where("purity > 0.5").orderBy(F.desc(F.col("purity") * F.log1p(toxic)), "word").limit(quarter).toPandas()
    common = words.orderBy(F.desc("clean"), "word").limit(quarter).toPandas()
    others = words.orderBy(F.xxhash64("word"), "word").limit(quarter).toPandas()
    chosen = pd.concat([typical[:landmarks * 3 // 4], common[:landmarks // 4]])["word"]
    basis = subsequences(list(dict.fromkeys(map(bytes, chosen))))
    rows = pd.concat([typical, common, others])
    table = _fit(rows, basis)

    @F.pandas_udf(T.FloatType())
    def value(own: pd.Series) -> pd.Series:
        return pd.Series(word_values(list(map(bytes, own)), table))

    mistaken = words.where("purity < 0.3").orderBy(F.desc(value("word")), "word").limit(quarter).toPandas()
    model = ToxicityModel(_fit(pd.concat([rows, mistaken]).drop_duplicates("word"), basis))
    margins = sample.select(model.margin()("text").alias("margin"), "toxic").toPandas()
    model.slope, model.offset = _scale(margins["margin"].to_numpy(), margins["toxic"].to_numpy())
    return model
