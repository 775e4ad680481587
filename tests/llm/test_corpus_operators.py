"""The corpus operators against brute force on small, odd rows.  All texts are made up for these tests."""

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm import decontamination, near_dedup, quotations, repeated_passages
from eventide.llm.decontamination import benchmark_overlap, without_benchmark
from eventide.llm.exact_dedup import exact_copies, without_copies
from eventide.llm.licenses import known_licenses, license_notices
from eventide.llm.line_dedup import LineRuns, drop_common_lines, drop_lines
from eventide.llm.near_dedup import near_duplicates, without_near_copies
from eventide.llm.packing import _places, sequence_cuts
from eventide.llm.personal_data import listed, personal_data, sanitised
from eventide.llm.quotations import reply_order
from eventide.llm.repeated_passages import without_repeats
from eventide.llm.toxicity import subsequences, train, word_values

SCHEMA = "doc_id long, text string, n_words string, _digest int"
WORDS = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, texts):
    """Documents with two further columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    base, long = prose(1, 120), prose(2, 30_000)
    near = [re.sub(r"^\S+", f"new{i}", base) for i in range(6)]
    texts = [None, "", " \n\t ", "one", "one", base, base, *near, long, prose(3, 60) + "\n" + base, "two words", long[:5000]]
    rows = [*enumerate(texts), (6, base)]
    return rows, table(spark, rows)


def test_equal_texts(spark, odd):
    rows, docs = odd
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    got = exact_copies(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == Counter(
        (i, max(groups[t or ""]), len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)
    assert sum(r.kept for r in got) == len(groups)
    kept = without_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_copies(docs.limit(0)).count() == 0
    nothing = spark.createDataFrame([(None, None, None, None), (None, "", None, None)], SCHEMA)
    assert [r.group_size for r in exact_copies(nothing).collect()] == [2, 2]


def brute_components(rows, percent=75):
    sets = []
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append((i, {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()))
    label = {i: i for i, _ in sets}
    for i, a in sets:
        for j, b in sets:
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return Counter((i, len(s), label[i], label[i] == i) for i, s in sets)


def test_near_duplicates(odd, spark):
    rows, docs = odd
    assert Counter(map(tuple, near_duplicates(docs).collect())) == brute_components(rows)
    assert without_near_copies(docs).columns == docs.columns
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_that_only_chains_link(spark, monkeypatch):
    """The lowest member is far from the last ones; blocks are tiny, so groups span several."""
    monkeypatch.setattr(near_dedup, "BLOCK", 3)
    words = prose(9, 100).split()
    rows = [(i, " ".join([*[f"n{i}x{j}" for j in range(3 * i)], *words[3 * i:]])) for i in range(12)]
    rows += [(100 + i, " ".join([*words[:60], *prose(50 + i, 40).split()])) for i in range(12)]
    assert Counter(map(tuple, near_duplicates(table(spark, rows)).collect())) == brute_components(rows)


@pytest.mark.parametrize("group", [20_000, 0])
def test_repeated_passages(spark, odd, monkeypatch, group):
    """With no anchor gathered (group 0), passages are counted one by one, with the same result."""
    monkeypatch.setattr(repeated_passages, "GROUP", group)
    rows = [(i, (t or "")[:6000]) for i, t in odd[0]] + [(90, "ab" * 500), (91, "z" * 399), (92, "z" * 399)]
    texts, seen, length = [(i, t.encode()) for i, t in rows], Counter(), 400
    for _, t in texts:
        seen.update(t[j:j + length] for j in range(len(t) - length + 1))
    want = Counter()
    for i, t in texts:
        gone = np.zeros(len(t), bool)
        for j in range(len(t) - length + 1):
            if seen[t[j:j + length]] > 1:
                gone[j:j + length] = True
        want[i, len(t), bytes(np.frombuffer(t, np.uint8)[~gone]), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum())] += 1
    assert Counter((r[0], r[1], bytes(r[2]), r[3], r[4]) for r in without_repeats(table(spark, rows)).collect()) == want


def test_common_lines(spark, odd):
    rows = [(i, f"own {i}\n Shared\t\nshared\n\nrest") for i in range(4)] + [(9, None), (10, "SHARED"), (10, "shared\nx")]
    batches = [table(spark, [r]) for r in rows]
    got = {(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in drop_common_lines(spark, batches, min_docs=5).collect()}
    assert got == {*((i, f"own {i}\n\nrest", 5, 2) for i in range(4)), (9, "", 1, 0), (10, "", 1, 1), (10, "x", 2, 1)}


def test_runs_are_merged_by_level(spark):
    runs = LineRuns(spark, fanout=2)
    for i in range(5):
        runs.add(table(spark, [(i, f"a\nb{i}")]))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert runs.frequent(5).count() == 1 and runs.frequent(1).count() == 6
    assert drop_lines(table(spark, [(7, "A\nq")]), runs.frequent(5)).first().text == "q"


@pytest.mark.parametrize("block", [100_000, 7])
def test_benchmark_overlap(spark, odd, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", block)
    rows, docs = odd
    items = [(1, rows[5][1][:200]), (2, "two, WORDS"), (3, None), (4, "..."), (5, rows[5][1][:200]), (None, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    windows = defaultdict(set)
    for item, t in items:
        w = split(t)
        n = min(10, len(w))
        for j in range(len(w) - n + 1 if n and item else 0):
            windows[tuple(w[j:j + n])].add(item)
    want = Counter()
    for i, t in rows:
        w, hit, found = split(t), set(), set()
        for n in {len(k) for k in windows}:
            for j in range(len(w) - n + 1):
                if tuple(w[j:j + n]) in windows:
                    hit.update(range(j, j + n))
                    found |= windows[tuple(w[j:j + n])]
        want[i, len(w), len(hit), tuple(sorted(found))] += 1
    got = benchmark_overlap(docs, benchmark).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == want
    assert without_benchmark(docs, benchmark).count() == sum(n for k, n in want.items() if not k[2])
    assert without_benchmark(docs, benchmark.limit(0)).count() == len(rows)


def test_cuts_cost_the_least():
    """Every way to cut is tried for a small case."""
    size = 16
    places, penalties = _places(45, np.array([7, 20, 33, 45]), np.array([3, 12, 15, 29, 40]))

    def cost(previous, rest):
        if not rest:
            return 0
        best = 10 ** 9
        for k in range(len(rest)):
            n = rest[k][0] - previous
            if n > size:
                break
            pad = min(size - n, 8 if n in (2, 4, 8) else size)
            best = min(best, pad + rest[k][1] + cost(rest[k][0], rest[k + 1:]))
        return best

    cuts = sequence_cuts(places, penalties, size)
    total, before = 0, 0
    for c in cuts:
        n = int(places[c]) - before
        total += min(size - n, 8 if n in (2, 4, 8) else size) + int(penalties[c])
        before = int(places[c])
    assert before == 45 and total == cost(0, list(zip(places.tolist(), penalties.tolist())))


def test_personal_data(spark):
    # addresses and numbers are invented
    near = "call zorblat at ann@example.com today"
    rows = [(i, f"{near} {prose(i, 30)}") for i in range(4)] + [
        (10, "a@b.co_x@y.org 1.2.3.4.5.6.7.8 999.1.1.1; 4111 1111 1111 1111, +1 (202) 555-0101"), (11, None), (12, "9" * 5000)]
    rows += [(20 + i, prose(100 + i, 50)) for i in range(20)]
    docs = table(spark, rows)
    found = personal_data(docs)
    got = {r.doc_id: (r.base, r.spans) for r in found.select(
        "doc_id", listed(F.col("base")).alias("base"), listed(F.col("spans")).alias("spans")).collect()}
    assert got[10][0] == "email:0:6,email:6:14,ip:15:22,ip:23:30,card:42:61,phone:63:80"
    assert got[11] == got[12] == ("", "")
    assert got[0][0] == "email:16:31" and "term:5:12" in got[0][1]
    clean = docs.join(found, "doc_id").where("doc_id = 0").select(sanitised(F.col("text"), F.col("spans")).alias("t")).first().t
    assert "zorblat" not in clean and "<email>" in clean and clean.endswith(prose(0, 30))


def marked(spark, rows):
    """The revealing words per document, in lower case."""
    found = personal_data(table(spark, rows)).select("doc_id", "spans").collect()
    texts = dict(rows)
    return {r.doc_id: {texts[r.doc_id][s.start:s.end].lower() for s in r.spans if s.kind == "term"} for r in found}


def test_a_word_gives_away_an_entity_that_occurs_once(spark):
    # names and addresses are invented
    rows = [(i, f"please write to someone soon {prose(i, 30)}") for i in range(100)]
    rows += [(100, "please write to Quibbleworth at q@example.com soon"), (101, "please write to Snorvald soon")]
    got = marked(spark, rows)
    assert got[100] == {"quibbleworth"} and not any(words for i, words in got.items() if i != 100)


def test_ordinary_rare_words_stay(spark):
    # names and addresses are invented
    rows = [(i, f"please write to someone soon {prose(i, 30)}") for i in range(100)]
    rows += [(100, "Rarely do zephyrs quiver. Yonder, Li Quibbleworth gambols; write to hello@example.com")]
    assert marked(spark, rows)[100] == {"li", "quibbleworth"}


def test_many_addresses_in_one_text(spark):
    # addresses are made up; their places are found in one run over the text
    parts = [f"x{i}@example.com" for i in range(20_000)]
    found = personal_data(table(spark, [(1, " ".join(parts)), (2, "nothing here")])).where("doc_id = 1").first()
    ends = list(itertools.accumulate(len(p) + 1 for p in parts))
    assert [(s.start, s.end) for s in found.base] == [(end - len(p) - 1, end - 1) for p, end in zip(parts, ends)]


def test_words_anywhere_in_a_document_give_an_entity_away(spark):
    # names and addresses are invented
    rows = [(i, f"dear name phone {prose(i, 30)}") for i in range(100)]
    rows += [(100, f"Dear Quibbleworth,\n{prose(100, 500)}\nq.zabble@example.com"),
             (101, f"Name:Snorvald-Grubb\tPlimsy\nphone +1 (202) 555-0101 {prose(101, 30)}")]
    got = marked(spark, rows)
    assert got[100] == {"quibbleworth"} and got[101] == {"snorvald", "grubb", "plimsy"}


def test_license_notices(spark):
    rows = [(1, f"{prose(1, 500)}\nLicensed under the Apache License, Version 2.0. {prose(2, 500)}"), (2, prose(3, 900)),
            (3, None), (4, "released under THE MIT license")]
    got = {(r.doc_id, r.license, r.containment) for r in license_notices(table(spark, rows)).collect()}
    assert got == {(1, "Apache-2.0", 1.0), (4, "MIT", 1.0)}


def test_licenses_are_known_by_text_header_and_several_wordings(spark):
    texts = {name: wordings[-1] for name, wordings in known_licenses().items() if name.endswith("-text")}
    assert {"GPL-1.0-text", "GPL-2.0-text", "LGPL-2.1-text", "GFDL-1.3-text", "CC0-1.0-text", "MPL-1.1-text"} <= set(texts)
    header = """# This program is free software; you can redistribute it and/or modify
        # it under the terms of the GNU General Public License as published by
        # the Free Software Foundation; either version 2 of the License, or
        # (at your option) any later version."""
    rows = [(i, f"{prose(i, 300)}\n{text}\n{prose(i + 50, 300)}") for i, text in enumerate(texts.values())]
    rows += [(100, header), (101, "Licensed under the MIT License."), (102, f"{prose(7, 9)}. All rights reserved."),
             (103, "licensed under the GNU General Public License, version 2"), (104, "All rights are reserved")]
    got = defaultdict(set)
    for r in license_notices(table(spark, rows)).collect():
        got[r.doc_id].add(r.license)
    for i, name in enumerate(texts):
        assert {x for x in got[i] if x.endswith("-text")} == {name}
    assert [got[i] for i in range(100, 105)] == [{"GPL-2.0"}, {"MIT"}, {"all-rights-reserved"}, {"GPL-2.0"}, set()]


def test_replies_follow_quotations(spark):
    # an invented conversation
    rows = [(1, 0, "a", "Shall we meet?\nBring tea."), (1, 1, "b", "> bring  tea.\nWhich one?"), (1, 2, "c", "> Shall we meet?\nYes."),
            (1, 3, "a", "> > Bring tea.\n> Which one?\nGreen."), (1, 4, "b", "> never said\nHm."), (2, 7, "a", None), (None, 1, "a", "> x")]
    got = {(r.conv_id, r.turn): (r.reply_to, r.depth, r.thread, r.text) for r in reply_order(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {(1, 0): (None, 0, 0, "Shall we meet?\nBring tea."), (1, 1): (0, 1, 0, "Which one?"), (1, 2): (0, 1, 0, "Yes."),
                   (1, 3): (1, 2, 0, "Green."), (1, 4): (3, 3, 0, "Hm."), (2, 7): (None, 0, 7, ""), (None, 1): (None, 0, 1, "")}


def test_quotations_wrapped_anew(spark):
    # invented messages; mail programs wrap quotations at other places than the original
    rows = [(1, 0, "a", "The boat leaves at seven from the old pier,\nso bring your coat and the map."),
            (1, 1, "b", "Nobody told me about a boat or about a pier."),
            (1, 2, "c", "> The boat leaves at seven\n> from the old pier, so bring\n> your coat and the map.\nWill do."),
            (1, 3, "d", "> > The boat leaves at\n> > seven from the old pier\n> Will do.\nMe too.")]
    got = reply_order(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.turn: (r.reply_to, r.text) for r in got.collect()} == {
        0: (None, rows[0][3]), 1: (0, rows[1][3]), 2: (0, "Will do."), 3: (2, "Me too.")}
    assert reply_order(got.select("conv_id", "turn", "role", "text").limit(0)).count() == 0


def test_conversations_are_shuffled_once_as_texts(spark, monkeypatch):
    # invented messages that quote one of the last ones, some twice over, at other line ends
    rng, rows = random.Random(5), []
    for conv in range(6):
        for turn in range(conv * 4):
            lines = [f"{'> > ' if rng.random() < 0.2 else '> '}{line}" for c, t, _, text in rng.sample(rows, min(len(rows), 2)) if c == conv
                     for line in text.replace(" ", "\n", 1).split("\n")]
            rows.append((conv, turn, "a", "\n".join([*lines, prose(conv * 100 + turn, rng.randrange(9)), "", "so İ say"])))
    rows += [(3, 2, "b", prose(301, 7)), (3, None, "b", "> x"), (None, 2, "b", ">y"), (None, None, None, None), rows[-1]]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = reply_order(messages)
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    # long conversations are looked up by their hashes instead
    monkeypatch.setattr(quotations, "MESSAGES", 10)
    mixed = reply_order(messages)
    monkeypatch.setattr(quotations, "MESSAGES", 0)
    assert Counter(got.collect()) == Counter(mixed.collect()) == Counter(reply_order(messages).collect())
    assert got.where("reply_to < turn - 1").count() > 5


def test_word_values_equal_explicit_vectors():
    words = [b"^banana", b"^aaaaaa", b"ab", b"^strange"]
    weights = np.random.default_rng(1).normal(size=32 ** 3).astype(np.float32)
    assert np.allclose(word_values(words, weights), subsequences(words) @ weights, atol=1e-4)


def test_toxicity_of_held_out_texts(spark):
    # invented insults stand for toxic words
    bad = ["grobnik", "flumpwit", "snarzel"]
    rows = [(i, prose(i, 20) + (f" {bad[i % 3]}." if i % 4 == 0 else ".")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(1, None), (None, 1)], "doc_id long, toxic int")
    model = train(table(spark, rows), labels)
    tests = rows[300:] + [(500, "you gro-bn-ik"), (501, "f l u m p w i t"), (502, None), (503, "snarxzel " + prose(5, 9))]
    scores = {r.doc_id: r.score for r in table(spark, tests).select("doc_id", model.score(F.col("text")).alias("score")).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert min(scores[500], scores[501], scores[503]) > 0.5 > scores[502]
    assert train(table(spark, rows), labels.limit(0)).score is not None
