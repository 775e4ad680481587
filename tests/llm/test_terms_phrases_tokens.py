"""Lexical search, phrases and token counts against direct versions of their rules, on made-up documents."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eventide.llm import collocations as phrases_module
from eventide.llm import lexical_search
from eventide.llm.collocations import collocations
from eventide.llm.lexical_search import ranked_documents
from eventide.llm.texts import mix
from eventide.llm.token_counts import token_counts

SCHEMA = "doc_id long, text string, lang string, word string, term string, n long, a long"
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
WORDS = ["The", "of", "Éa", "éa", "k2", "nûr", "zum", "über", "x", "Lorem", "ipsum", "dolor", "日本", "a-b", "it's", "\x00z"]


def text(seed, n):
    r = random.Random(seed)
    return "".join(r.choice(WORDS) + r.choice([" "] * 8 + ["\t ", ", ", ".", "\n", "  ", "; "]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    made = [(i, text(i, 20 + i % 60), [None, "und", "en", "de"][i % 4]) for i in range(300)]
    made += [(400, None, "en"), (401, "", None), (402, " ,. \n", "fr"), (403, text(7, 30_000), "en"), (404, text(5, 25), "en"),
             (405, text(5, 25), "en"), (405, text(5, 25), "en"), (406, "x" * 200_000, "en"), (407, "Lorem Ipsum " * 40, "la")]
    return made


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "x", "y", 1, 2) for row in rows], SCHEMA).repartition(5).cache()


def best_by_hand(rows, items, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counted = [(i, Counter(term.findall((t or "").translate(LOWER)))) for i, t, _ in rows]
    counted = [(i, c) for i, c in counted if c]
    total, length = len(counted), sum(c.total() for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    terms = defaultdict(set)
    for item, t in items:
        terms[item] |= set(term.findall((t or "").translate(LOWER)))
    found = []
    for item, wanted in terms.items():
        scores = []
        for i, c in counted:
            damped = 10 + 90 * c.total() * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * damped))
                        for t in wanted if t in c)
            scores.append((-score, i))
        found += [(item, n + 1, i, -score) for n, (score, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k])]
    return Counter(found)


@pytest.mark.parametrize("block", [500_000, 8])
def test_ranked_documents(spark, rows, docs, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block)
    items = [(1, "LOREM ipsum, the 日本 k2"), (2, "unheard"), (3, None), (4, "É éa"), (5, "it s b"), (5, "zum zum"), (None, "dolor nûr")]
    got = ranked_documents(docs, spark.createDataFrame(items, "item_id long, text string"), 7)
    assert Counter(map(tuple, got.collect())) == best_by_hand(rows, items, 7)
    assert ranked_documents(docs.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert ranked_documents(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def phrases_by_hand(rows, min_count, cover, top, longest):
    counts, totals = defaultdict(Counter), Counter()
    for _, t, lang in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (t or "").translate(LOWER)):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            totals[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = Counter()
    for lang, f in counts.items():
        wanted = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        around = Counter()
        for p, a in wanted.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                around[part] = max(around[part], a)
        ranked = []
        for p, a in wanted.items():
            if not around[p] or 100 * around[p] < cover * a:
                score, k = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found.update((lang, n + 1, p.decode(), -a, left, right, totals[lang], -score)
                     for n, (score, a, p, left, right) in enumerate(sorted(ranked)[:top]))
    return found


@pytest.mark.parametrize(("longest", "tries"), [(3, 200_000), (4, 50)])
def test_collocations(rows, docs, monkeypatch, longest, tries):
    monkeypatch.setattr(phrases_module, "BLOCK_PHRASES", tries)
    got = collocations(docs, longest, 10, 50, 100)
    assert Counter(map(tuple, got.collect())) == phrases_by_hand(rows, 10, 50, 100, longest)
    assert collocations(docs.limit(0)).count() == 0


def test_collocations_in_many_parts(rows, docs, monkeypatch):
    for name, value in (("HELD_RUNS", 500), ("HELD_PHRASES", 100), ("PART_WORDS", 1000)):
        monkeypatch.setattr(phrases_module, name, value)
    assert Counter(map(tuple, collocations(docs, 3, 10, 50, 100).collect())) == phrases_by_hand(rows, 10, 50, 100, 3)


def test_each_task_sends_only_its_best_phrases(docs):
    """The task that ranks a language does not get all of its phrases."""
    assert ", 2000, Partial" in collocations(docs)._jdf.queryExecution().executedPlan().toString()


def test_runs_of_words_are_sent_in_few_bytes():
    """A pair of words takes under 4 bytes on its way to where it is counted, and a very common one hardly any."""
    runs = np.random.default_rng(1).integers(0, 1 << phrases_module.RUN_BITS, 500_000, dtype=np.uint64)
    often = np.repeat(runs[:1000], 9)
    sent = phrases_module._packed_runs(np.concatenate([runs, often, np.repeat(runs[-1:], 500_000)]), 7, 10)
    assert sum(len(x.as_py()) for x in sent["packed"]) < 4 * len(runs)
    assert len(set(sent["part"].to_pylist())) == 7
    found = [phrases_module._frequent_runs(10)(pa.Table.from_batches([sent.slice(i, 1)]))["run"].to_numpy() for i in range(7)]
    assert set(np.concatenate(found).view(np.uint64)) == set(mix(np.append(runs[:1000], runs[-1])))


def test_token_counts(spark, rows, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = ["a\x1cb\x85c d", "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>", "don't I'LL", "e ́e", "İstanbul ΣΑΣ", " \n\t\x0b\x0c\r "]
    more = spark.createDataFrame([(500 + i, t, None, "x", "y", 1, 2) for i, t in enumerate(odd)], SCHEMA)
    got = token_counts(docs.unionAll(more), path, 100)
    expected = Counter()
    for i, t in [(i, t) for i, t, _ in rows] + [(500 + i, t) for i, t in enumerate(odd)]:
        n = len(tokenizer.encode(t or "", add_special_tokens=False))
        expected[i, len((t or "").encode()), n, n > 100] += 1
    assert Counter(map(tuple, got.collect())) == expected
    assert token_counts(docs.limit(0), path).count() == 0


def test_phrases_are_counted_where_the_texts_are(docs, monkeypatch):
    """Neither the candidates nor their tries pass through the driver, which has no room for those of a large corpus."""
    def refuse(*_):
        raise AssertionError("a trie was built outside a task")

    monkeypatch.setattr(phrases_module, "PhraseTrie", refuse)
    assert collocations(docs, 3, 10, 50, 100).count() > 0
