"""Packed sequences hold every token id of every document once, in order.  The texts are made up."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from eventide.llm.packing import ChunkTokenizer, pack


def test_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["", None, "Don't stop. İstanbul's\tcafé naïve!\n\nE = mc2 <|endoftext|>", "word " * 5000, "x" * 3000, "a b.c, d!? é.", "a b.c"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    rows = pack(docs, path, size=256).collect()
    tokenizer, pieces, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
    assert pack(docs.limit(0), path).count() == 0


def test_remembered_pieces_are_bounded():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    chunks, tokenizer = ChunkTokenizer(path, most=20), Tokenizer.from_file(path)
    for i in range(12):
        texts = [f"often again. piece{i}x{j} naïve" for j in range(5)]
        ids, cuts, _ = chunks.encode(pa.array(texts))
        for text, a, b in zip(texts, cuts[:-1], cuts[1:]):
            assert ids[a:b].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert len(chunks.known) <= 30 and {"often", "again", "naïve"} <= set(chunks.known)
        assert len(chunks.cuts) == len(chunks.known) + 1 == len(chunks.ends) + 1
    chunks._forget()
    assert len(chunks.known) == 10 and {"often", "again", "naïve"} <= set(chunks.known)


def test_known_pieces_are_looked_up_once():
    class Counted(dict):
        lookups = 0

        def get(self, *args):
            self.lookups += 1
            return super().get(*args)

        def __contains__(self, key):
            self.lookups += 1
            return super().__contains__(key)

        def __getitem__(self, key):
            self.lookups += 1
            return super().__getitem__(key)

    chunks = ChunkTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = pa.array(["one two three", "three two one"])
    before = chunks.encode(texts)[0].tolist()
    chunks.known = Counted(chunks.known)
    assert chunks.encode(texts)[0].tolist() == before and chunks.known.lookups == 3
