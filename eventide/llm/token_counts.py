"""How many tokens each whole text has, without encoding the same words over and over.

The tokenizer never joins characters across white space, so a text has as many tokens as
its words together.  Two tables answer nearly all words:

1. The lengths of frequent words.  Each batch of texts names the words that make up at
   least one in ``FREQUENT`` of its own.  A word that frequent in the whole corpus is so
   in some batch, so none is missed, and only these names leave the tasks.  The table has
   at most ``FREQUENT`` words and is sent to every worker.
2. A cache in each worker for all others, which are encoded when first met.

The tables only save time: each word counts as the tokenizer encodes it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

FREQUENT = 50_000
# Words in a worker's cache, and the length in bytes from which words are not kept there.
CACHED = 1_000_000
LONG = 64


class TokenLengths(dict):
    """The number of tokens of each word (UTF-8 bytes); words not known yet are encoded."""

    def __init__(self, tokenizer: str, frequent: dict[bytes, int]):
        super().__init__(frequent)
        self.path, self.frequent, self.tokenizer = tokenizer, frequent, None

    def __reduce__(self):
        return TokenLengths, (self.path, self.frequent)

    def __missing__(self, word: bytes) -> int:
        if self.tokenizer is None:
            self.tokenizer = plain_tokenizer(self.path)
        length = len(self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False))
        if len(word) < LONG:
            if len(self) >= CACHED:
                self.clear()
                self.update(self.frequent)
            self[word] = length
        return length


def plain_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, which neither cuts nor fills up texts."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return batch["text"].cast(pa.large_binary()).to_pylist()


def _common_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for text in _texts(batch):
            # like the blanks of the texts' words, these are only the ASCII ones
            counts.update(text.split())
        least = max(counts.total() / FREQUENT, 2)
        common = [(word, n) for word, n in counts.items() if n >= least and len(word) < LONG]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[0] for x in common], pa.binary()), pa.array([x[1] for x in common], pa.int64())],
            names=["word", "n"])


def frequent_lengths(texts: DataFrame, tokenizer: str) -> dict[bytes, int]:
    """The most frequent words of the column ``text`` with their numbers of tokens."""
    named = texts.mapInArrow(_common_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = [bytes(row["word"]) for row in named.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()]
    encoded = plain_tokenizer(tokenizer).encode_batch(
        [word.decode("utf-8", "replace") for word in words], add_special_tokens=False)
    return {word: len(found) for word, found in zip(words, encoded)}


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_tokens and whether they are over ``limit``.

    ``tokenizer`` is the path of a file of the library tokenizers, on every executor, whose
    tokens do not reach over white space.  No tokens are added at the begin or end of a text;
    strings of special tokens within a text count as the library takes them.  A null or
    empty text has none.  Repeated rows and rows without an id are counted like others, and
    further columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lengths = docs.sparkSession.sparkContext.broadcast(
        TokenLengths(tokenizer, frequent_lengths(texts.select("text"), tokenizer)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length_of = lengths.value.__getitem__
        for batch in batches:
            rows = _texts(batch)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(text) for text in rows], pa.int64()),
                 pa.array([sum(map(length_of, text.split())) for text in rows], pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)
