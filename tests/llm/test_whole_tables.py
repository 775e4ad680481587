"""What the corpus jobs return for whole tables, and the pipeline that chains them."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from eventide.llm import queries
from eventide.llm.corpus import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return [(r.doc_id, r.text or "") for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_common_lines(spark, folder, texts):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\x20\x09\x0a\x0b\x0c\x0d"))

    holders = defaultdict(set)
    for n, (_, text) in enumerate(texts):
        for line in text.split("\n"):
            holders[key(line)].add(n)
    common = {k for k, found in holders.items() if k and len(found) >= 10}
    expected = Counter()
    for i, text in texts:
        lines = text.split("\n")
        kept = [line for line in lines if key(line) not in common]
        expected[i, len(lines), len(lines) - len(kept), sha256("\n".join(kept))] += 1
    assert common
    assert Counter(map(tuple, queries.common_lines(spark, folder).collect())) == expected


def luhn(digits):
    return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def test_personal_data_spans(spark, folder, texts):
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(re.sub("[^0-9]", "", v)) <= 19 and luhn(re.sub("[^0-9]", "", v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(re.sub("[^0-9]", "", v)) <= 15)}
    expected = Counter()
    for i, text in texts:
        found = [(m.start(), rank, m.end(), kind) for rank, (kind, (pattern, valid)) in enumerate(patterns.items())
                 for m in re.finditer(pattern, text) if valid(m[0])]
        counts = Counter(kind for *_, kind in found)
        expected[i, *(counts[kind] for kind in patterns), sha256(",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(found)))] += 1
    got = queries.personal_data_spans(spark, folder).collect()
    assert Counter(tuple(r)[:6] for r in got) == expected
    for r in got:
        base = [s for s in r.spans.split(",") if s and not s.startswith("term:")]
        assert sha256(",".join(base)) == r.base_sha256


def test_pipeline(spark, folder, tmp_path):
    """Each stage works on what the one before it kept, and its decisions take effect."""
    docs = read_table(spark, folder, "documents")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        seen[name] = docs.collect()
        if name != "packing":
            assert docs.columns == columns
    sizes = [len(seen[name]) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0
    assert max(Counter(r.text or "" for r in seen["exact_dedup"]).values()) == 1
    left = {r.doc_id: r for r in seen["decontamination"]}
    pieces = defaultdict(list)
    for r in seen["packing"]:
        pieces[r.doc_id].append((r.start, r.length, r.doc_tokens))
    assert pieces.keys() == left.keys()
    for own in pieces.values():
        own.sort()
        assert [start for start, _, _ in own] == [sum(n for _, n, _ in own[:i]) for i in range(len(own))]
        assert sum(n for _, n, _ in own) == own[0][2]
    sequences = Counter()
    for r in seen["packing"]:
        sequences[r.sequence_id] += r.length
    assert max(sequences.values()) <= 2048
